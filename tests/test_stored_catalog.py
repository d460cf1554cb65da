import os

from oracle import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from emporium.operators import catalog as cat
from emporium.plans import catalog
from emporium.sources import table_sets
from emporium.sources.tables import read_tables

TABLES = ("products", "category_names", "order_items", "order_reviews")


def stored(spark, root):
    return spark.read.schema(cat.CATALOG_SCHEMA).parquet(*table_sets.committed_paths(spark, root)["catalog"])


def test_refreshed_catalog_equals_a_rebuilt_one(spark, odd_dir, tmp_path):
    t = read_tables(spark, odd_dir, *TABLES)
    products, names, items, reviews = (t[name] for name in TABLES)
    whole = cat.product_catalog(products, names, items, reviews)
    root = str(tmp_path)
    # Half of the rows come later, and with them some products.
    late = F.pmod(F.hash(*items.columns), F.lit(2)) == 0
    late_reviews = F.pmod(F.hash(*reviews.columns), F.lit(2)) == 0
    catalog.start_catalog(spark, root, products.where(F.hash("product_id") % 5 != 0), names, items.where(~late), reviews.where(~late_reviews))
    before = {r["_id"]: r["analytics"] for r in stored(spark, root).collect()}
    changes = catalog.refresh_catalog(spark, root, products, names, items, reviews, items.where(late), reviews.where(late_reviews)).collect()
    assert_same_rows(rows_of_spark(stored(spark, root)), rows_of_spark(whole))
    after = {r["_id"]: r["analytics"] for r in whole.collect()}
    assert {r["product_id"] for r in changes} == {p for p, figures in after.items() if figures != before.get(p)}

    paths = table_sets.committed_paths(spark, root)
    again = catalog.refresh_catalog(spark, root, products, names, items, reviews, items.limit(0), reviews.limit(0))
    assert again.columns == ["product_id", "old_total_sales", "new_total_sales", "old_total_reviews", "new_total_reviews",
                             "old_average_rating", "new_average_rating"]
    assert again.count() == 0 and table_sets.committed_paths(spark, root) == paths
    # The same rows sent once more are known already and change nothing.
    assert catalog.refresh_catalog(spark, root, products, names, items, reviews, items, reviews).count() == 0


def test_stored_catalog_is_kept_until_a_table_changes(spark, sf0001, tmp_path):
    for name, table in read_tables(spark, sf0001, *TABLES).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    first = catalog.current_catalog(spark, str(tmp_path))
    assert os.path.basename(catalog.current_catalog(spark, str(tmp_path))) == os.path.basename(first)
    items = read_tables(spark, sf0001, "order_items")["order_items"]
    items.limit(5).withColumn("order_item_id", F.lit(99)).write.mode("append").parquet(f"{tmp_path}/order_items.parquet")
    assert os.path.basename(catalog.current_catalog(spark, str(tmp_path))) != os.path.basename(first)


def test_leaderboard_keeps_an_empty_category_name(spark, tmp_path):
    rows = [("", 1, "a", 4.5, 3, 2), ("toys", 1, "b", None, 0, 0), ("a/b=c", 1, "c", 1.0, 1, 1)]
    board = spark.createDataFrame(rows, "category_en string, rank int, product_id string, average_rating double, total_sales long, total_reviews long")
    path = catalog.write_leaderboard(board, f"{tmp_path}/board")
    assert sorted(map(tuple, catalog.read_leaderboard(spark, path).collect())) == sorted(rows)
    for row in rows:
        assert list(map(tuple, catalog.read_leaderboard(spark, path, row[0]).collect())) == [row]
