"""Versioned sets of tables that change together.

A change that touches several tables (a cascade, a re-key, a load) writes every
changed table under a new version folder and only then writes a one-row commit
record. The record names the folders of every table of the set, those that the change
left alone included; a table that only grew has its old folders and a new one. Readers follow the newest record, so a job that stops half-way
leaves the previous version in force, and rerunning it writes a fresh version.
Nothing is deleted or overwritten.

Layout under ``root``: ``versions/<version>/<table>/`` and ``commits/<version>/``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/versions/{version}"
    return f"{base}/{table}" if table else base


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_table_set(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> str:
    """Write ``tables`` as a new version and commit it; return the version."""
    version = new_version()
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(version_path(root, version, name))
    return commit_version(spark, root, version, list(tables))


def commit_version(spark: SparkSession, root: str, version: str, written: list[str], extend: bool = False) -> str:
    """Write the commit record that makes ``version`` the newest complete one.

    What was ``written`` replaces these tables or, with ``extend``, is added to them. Other
    tables stay as they were.
    """
    paths = committed_paths(spark, root)
    for name in written:
        paths[name] = [*(paths.get(name, []) if extend else []), version_path(root, version, name)]
    record = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).isoformat(), paths)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/commits/{version}")
    return version


def committed_paths(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Folders of every table in the newest committed version; empty when nothing is committed yet."""
    folder = f"{root.rstrip('/')}/commits"
    if not path_exists(spark, folder):
        return {}
    commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).json(folder)
    newest = commits.agg(F.max_by("tables", "version").alias("tables")).first()
    return newest["tables"] or {}


def read_committed(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of the newest committed version."""
    paths = committed_paths(spark, root)
    if table not in paths:
        raise FileNotFoundError(f"no committed table {table} under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths[table])
