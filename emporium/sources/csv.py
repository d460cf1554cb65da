"""CSV exports: read with declared column names, as text first, then typed.

The exports carry a UTF-8 byte order mark, CRLF line ends, quoted fields that may
hold quotes (doubled) and line breaks, and empty fields for NULL. Reading every
column as text first keeps the original value of a field that fails to parse,
so the loader can say why it was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.schemas import SCHEMAS

BOM = "﻿"


def text_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in SCHEMAS[table].fields])


def read_csv_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every column of a table's CSV export as text, NULL for empty fields.

    ``multiLine`` lets quoted fields span lines (and keeps a file from being
    split inside one); the line end is detected per file, so CRLF leaves no
    carriage return behind and an inner CRLF is read as LF.
    """
    df = (
        spark.read.schema(text_schema(table))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    first = df.columns[0]
    # A byte order mark can only precede the header, which is skipped; strip it
    # anyway from the first field in case a file was written without a header.
    return df.withColumn(first, F.regexp_replace(F.col(first), f"^{BOM}", ""))


def typed_columns(table: str, prefix: str = "") -> list:
    """Each text column cast to its declared type; a field that does not parse becomes NULL."""
    return [
        (F.col(f.name) if isinstance(f.dataType, T.StringType)
         else F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")).alias(prefix + f.name)
        for f in SCHEMAS[table].fields
    ]


def typed(text: DataFrame, table: str) -> DataFrame:
    """Text columns cast to the table's declared types."""
    return text.select(*typed_columns(table))


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table's CSV export with its declared types (never inferred)."""
    return typed(read_csv_text(spark, path, table), table)
