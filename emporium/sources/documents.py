"""JSON document collections: write with NULL fields kept, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write one JSON document per row; NULL fields are written as null, dates as yyyy-MM-dd."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .json(path)
    )
    return path


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON document collection with its declared schema (never inferred)."""
    return (
        spark.read.schema(schema)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .json(path)
    )
