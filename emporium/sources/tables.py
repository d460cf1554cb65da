"""Typed reads of the stored marketplace tables (one Parquet file or folder per table)."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several stored tables into a name -> DataFrame mapping."""
    return {name: read_table(spark, tables_dir, name) for name in names}


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, in file order, with the declared schema.

    The path is given as a one-file glob so that a single Parquet file and a
    folder of Parquet files both work as a file stream source.
    """
    base = tables_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}/[{name[0]}]{name[1:]}.parquet")


def state_of_tables(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """A digest of the tables' folder and their files' names, sizes and times. It changes when a file does."""
    found = [tables_dir]
    for name in names:
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}.parquet")
        for file in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place):
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:32]


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Subfolders of ``root`` that Spark has finished writing."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(str(file.getPath().getParent()) for file in found or [])
