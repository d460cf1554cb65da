"""Small hand-built cases: NULLs, ties, half-up rounding, rule statuses, meridian and pole."""

import math

from pyspark.sql import functions as F

from emporium.functions.columns import rounded_mean_2
from emporium.functions.text import trigrams
from emporium.operators import changes, integrity, sales, search
from emporium.schemas import SCHEMAS, check_rule

ITEM_COLS = "order_id string, order_item_id int, product_id string, seller_id string, price double"


def _items(spark, rows):
    return spark.createDataFrame(rows, ITEM_COLS).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.lit(None).cast("timestamp_ntz").alias("shipping_limit_date"), "price",
        F.lit(1.0).alias("freight_value"),
    )


def test_all_null_order_ranks_first_and_ties_break_on_id(spark):
    items = _items(spark, [
        ("b", 1, "p", "s", 10.0), ("a", 1, "p", "s", 10.0),
        ("n", 1, "p", "s", None), ("n", 2, "p", "s", None),
        ("c", 1, "p", "s", 5.0), ("c", 1, "p", "s", 5.0),  # an exact repeat counts once
    ])
    rows = [tuple(r) for r in sales.top_orders(items, k=10).collect()]
    assert rows == [("n", None), ("a", 10.0), ("b", 10.0), ("c", 5.0)]


def test_rating_rounds_half_up(spark):
    df = spark.createDataFrame([(917, 200), (201, 200), (0, 0), (7, 3)], "s long, n long")
    got = [r[0] for r in df.select(rounded_mean_2(F.col("s"), F.col("n"))).collect()]
    assert got == [4.59, 1.01, None, 2.33]


def test_check_rule_null_passes(spark):
    rule = check_rule("chk_order_items_price")
    df = spark.createDataFrame([(None, -1.0), (None, 1.0), (-2.0, None), (3.0, 0.0)],
                               "price double, freight_value double")
    flags = [r[0] for r in df.select(rule.violated()).collect()]
    assert flags == [True, False, True, False]


def _empty(spark, table):
    return spark.createDataFrame([], SCHEMAS[table])


def _tables(spark, geo_rows, customer_zips):
    t = {name: _empty(spark, name) for name in SCHEMAS}
    t["geolocation"] = spark.createDataFrame(geo_rows, SCHEMAS["geolocation"])
    t["customers"] = spark.createDataFrame(
        [(f"c{i}", f"u{i}", z, "x", "SP") for i, z in enumerate(customer_zips)], SCHEMAS["customers"]
    )
    return t


def test_zip_references_wait_for_the_zip_key(spark):
    repeated = [("01000", -23.0, -46.0, "a", "SP"), ("01000", -23.1, -46.1, "a", "SP")]
    status = {r.constraint_name: r.status for r in integrity.adopt_constraints(
        _tables(spark, repeated, ["01000", "99999"])).collect()}
    assert status["pk_geolocation"] == "skipped_violations"
    assert status["fk_customers_geolocation"] == "skipped_dependency"
    assert status["fk_sellers_geolocation"] == "skipped_dependency"
    assert status["chk_geolocation_lat"] == "adopted"

    unique = [("01000", -23.0, -46.0, "a", "SP"), ("02000", 95.0, -46.1, "a", "SP")]
    report = {r.constraint_name: (r.violations, r.status) for r in integrity.adopt_constraints(
        _tables(spark, unique, ["01000", "99999"])).collect()}
    assert report["pk_geolocation"] == (0, "adopted")
    assert report["fk_customers_geolocation"] == (1, "failed")
    assert report["fk_sellers_geolocation"] == (0, "adopted")
    assert report["chk_geolocation_lat"] == (1, "failed")

    again = {r.constraint_name: r.status for r in integrity.adopt_constraints(
        _tables(spark, unique, ["01000"]), in_force=["pk_geolocation", "fk_sellers_geolocation"]).collect()}
    assert again["pk_geolocation"] == "already_present"
    assert again["fk_sellers_geolocation"] == "already_present"


def test_restricted_delete_refuses_or_deletes(spark):
    sellers = spark.createDataFrame([("s1", "1", "x", "SP"), ("s2", "1", "x", "SP")], SCHEMAS["sellers"])
    items = _items(spark, [("o", 1, "p", "s1", 1.0), ("o", 2, "p", "s1", 1.0)])
    tables = {"sellers": sellers, "order_items": items}
    keys = spark.createDataFrame([("s1",), ("s2",), ("unknown",)], "seller_id string")
    changed, blockers = changes.delete_restrict(tables, "sellers", keys, "seller_id")
    assert changed == {}
    assert [(r.key, r.rows) for r in blockers.collect()] == [("s1", 2)]
    keys = spark.createDataFrame([("s2",)], "seller_id string")
    changed, blockers = changes.delete_restrict(tables, "sellers", keys, "seller_id")
    assert blockers.isEmpty()
    assert [r.seller_id for r in changed["sellers"].collect()] == ["s1"]


def test_trigram_example(spark):
    terms = spark.createDataFrame([("word",)], "term string")
    texts = spark.createDataFrame([("two words",), ("unrelated",)], "t string")
    rows = search.trigram_matches(terms, "term", texts, "t", 0.3).collect()
    assert [(r.text, r.similarity) for r in rows] == [("two words", 4 / 11)]
    sizes = spark.createDataFrame([("",), (None,)], "t string").select(F.size(trigrams(F.col("t")))).collect()
    assert [r[0] for r in sizes] == [0, 0]
