"""Jobs that change stored tables: cascading deletes, set-null deletes, restricted
deletes, key changes, merges and the point-column migration.

Each job reads the tables from ``tables_dir``, never changes them, and writes the
changed tables together as a new committed version under ``out_root`` (a fresh
folder under the shared checkpoint root by default). The returned report is read
from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators import changes
from emporium.operators.integrity import union_all
from emporium.schemas import SCHEMAS
from emporium.sources.table_sets import version_path, write_table_set
from emporium.sources.tables import read_table, read_tables, table_path
from emporium.workspace import new_run_dir

ORDER_TABLES = ("store_orders", "order_items", "order_payments", "order_reviews")


def _row_counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    return union_all(
        df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
        for name, df in frames.items()
    )


def _read_version(spark: SparkSession, root: str, version: str, names) -> dict[str, DataFrame]:
    return {n: spark.read.schema(SCHEMAS[n]).parquet(version_path(root, version, n)) for n in names}


def delete_orders(spark: SparkSession, tables_dir: str, keys: DataFrame, out_root: str | None = None) -> DataFrame:
    """Delete the orders named in ``keys.order_id`` with all their items, payments and reviews.

    Returns table_name, rows_before, rows_after for the four order tables.
    """
    root = out_root or new_run_dir(spark, "delete_orders")
    tables = read_tables(spark, tables_dir, *ORDER_TABLES)
    changed = changes.delete_cascade(tables, "store_orders", keys, "order_id")
    version = write_table_set(spark, root, changed)
    after = _read_version(spark, root, version, ORDER_TABLES)
    return _row_counts(tables, "rows_before").join(_row_counts(after, "rows_after"), "table_name")


def delete_categories(spark: SparkSession, tables_dir: str, keys: DataFrame, out_root: str | None = None) -> DataFrame:
    """Delete the categories in ``keys.product_category_name`` and clear them from products.

    Returns product_id, product_category_name for every product, read from the written table.
    """
    root = out_root or new_run_dir(spark, "delete_categories")
    tables = read_tables(spark, tables_dir, "category_names", "products")
    changed = changes.delete_set_null(tables, "category_names", keys, "product_category_name")
    version = write_table_set(spark, root, changed)
    products = spark.read.schema(SCHEMAS["products"]).parquet(version_path(root, version, "products"))
    return products.select("product_id", "product_category_name")


def delete_zip_prefixes(spark: SparkSession, tables_dir: str, keys: DataFrame, out_root: str | None = None) -> DataFrame:
    """Delete the zip prefixes in ``keys.zip_code_prefix`` from the coordinates and clear them
    from customers and sellers.

    Returns party, party_id, zip_code_prefix for every customer and seller.
    """
    root = out_root or new_run_dir(spark, "delete_zip_prefixes")
    tables = read_tables(spark, tables_dir, "geolocation", "customers", "sellers")
    changed = changes.delete_set_null(
        tables, "geolocation", keys, "zip_code_prefix", parent_column="geolocation_zip_code_prefix"
    )
    version = write_table_set(spark, root, changed)
    after = _read_version(spark, root, version, ("customers", "sellers"))
    return after["customers"].select(
        F.lit("customer").alias("party"),
        F.col("customer_id").alias("party_id"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
    ).unionByName(
        after["sellers"].select(
            F.lit("seller").alias("party"),
            F.col("seller_id").alias("party_id"),
            F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        )
    )


def delete_sellers(spark: SparkSession, tables_dir: str, keys: DataFrame, out_root: str | None = None) -> DataFrame:
    """Delete the sellers in ``keys.seller_id`` unless an order item refers to one of them.

    Returns the blockers (seller_id, item_rows); when there are none the reduced
    sellers table is written and the result is empty.
    """
    root = out_root or new_run_dir(spark, "delete_sellers")
    tables = read_tables(spark, tables_dir, "sellers", "order_items")
    changed, blockers = changes.delete_restrict(tables, "sellers", keys, "seller_id")
    if changed:
        write_table_set(spark, root, changed)
    return blockers.groupBy(F.col("key").alias("seller_id")).agg(F.sum("rows").cast("long").alias("item_rows"))


def rekey_orders(spark: SparkSession, tables_dir: str, mapping: DataFrame, out_root: str | None = None) -> DataFrame:
    """Change order keys by ``mapping`` (old_key, new_key) in orders, items, payments and reviews.

    Old keys the orders table lacks are ignored. The whole mapping is refused,
    nothing is written and no rows are returned, if an old key repeats, a new key
    is NULL, or a new key equals another new key or an unchanged key. Returns
    table_name, old_order_id, new_order_id, rows.
    """
    root = out_root or new_run_dir(spark, "rekey_orders")
    tables = read_tables(spark, tables_dir, *ORDER_TABLES)
    orders = tables["store_orders"]
    usable = changes.applicable_mapping(orders, "order_id", mapping.select("old_key", "new_key"))
    problems = changes.key_mapping_problems(orders, "order_id", usable)
    empty = spark.createDataFrame([], "table_name string, old_order_id string, new_order_id string, rows bigint")
    if not problems.isEmpty():
        return empty
    changed, report = changes.update_key_cascade(tables, "store_orders", usable)
    version = write_table_set(spark, root, {**changed, "rekey_report": report})
    return spark.read.parquet(version_path(root, version, "rekey_report")).select(
        "table_name",
        F.col("old_key").alias("old_order_id"),
        F.col("new_key").alias("new_order_id"),
        "rows",
    )


def merge_orders(spark: SparkSession, stored: DataFrame, batch: DataFrame, out_root: str | None = None) -> DataFrame:
    """Insert the batch's orders whose order_id is not stored yet; stored rows stay as they were.

    Writes the merged table as a new version and returns it read back.
    """
    root = out_root or new_run_dir(spark, "merge_orders")
    merged = changes.merge_new_rows(stored, batch.select(*stored.columns), ["order_id"])
    version = write_table_set(spark, root, {"store_orders": merged})
    return spark.read.schema(SCHEMAS["store_orders"]).parquet(version_path(root, version, "store_orders"))


def migrate_geolocation_points(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Add and fill the point column of the coordinate samples; return the written table.

    A table that has the column already is read with it, and its points stay.
    """
    root = out_root or new_run_dir(spark, "geolocation_points")
    path = table_path(tables_dir, "geolocation")
    stored = spark.read.parquet(path).schema
    kept = [f for f in stored.fields if f.name == changes.POINT_COLUMN]
    schema = T.StructType([*SCHEMAS["geolocation"].fields, *kept])
    migrated = changes.with_point(spark.read.schema(schema).parquet(path))
    version = write_table_set(spark, root, {"geolocation": migrated})
    return spark.read.parquet(version_path(root, version, "geolocation"))


MIGRATE_GEOLOCATION_POINTS_SQL = """
SELECT *, CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  THEN struct_pack(x := geolocation_lng, y := geolocation_lat, srid := 4326) END AS geolocation_geom
FROM geolocation
"""
