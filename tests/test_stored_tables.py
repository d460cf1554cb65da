import pytest
from pyspark.sql import functions as F

from emporium.functions.columns import distinct_estimate
from emporium.functions.text import packed_text, unpacked_text
from emporium.operators import basket
from emporium.plans import changes
from emporium.schemas import LOAD_ORDER, SCHEMAS
from emporium.sources import loader, table_sets
from emporium.sources.tables import read_table

# Rows of the odd tables that pass every check of a first load.
KEPT = {
    "geolocation": 3897, "category_names": 64, "customers": 3812, "sellers": 114, "products": 1138,
    "store_orders": 3796, "order_items": 5852, "order_payments": 3986, "order_reviews": 3759,
}


def texts_of(spark, folder, *tables):
    found = {t: read_table(spark, folder, t) for t in tables}
    return {t: df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]) for t, df in found.items()}


def counts(report):
    return {r["table_name"]: (r["rows_read"], r["rows_kept"], r["rows_rejected"], r["rows_stored"]) for r in report.collect()}


def test_deliveries_extend_the_store(spark, odd_dir, tmp_path):
    root = str(tmp_path / "store")
    first = counts(loader.deliver(spark, texts_of(spark, odd_dir, *LOAD_ORDER), root))
    assert {t: n[1] for t, n in first.items()} == KEPT
    assert all(read == kept + rejected for read, kept, rejected, _ in first.values())

    again = counts(loader.deliver(spark, texts_of(spark, odd_dir, "store_orders", "order_items"), root))
    assert all(again[t][1] == 0 for t in LOAD_ORDER)
    assert {t: n[3] for t, n in again.items()} == KEPT

    table_sets.write_table_set(spark, root, {"category_names": read_table(spark, odd_dir, "category_names").limit(3)})
    stored = {t: table_sets.read_committed(spark, root, t, SCHEMAS[t]).count() for t in LOAD_ORDER}
    assert stored == {**KEPT, "category_names": 3}


def test_delivery_that_stops_leaves_the_store_unchanged(spark, odd_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    loader.deliver(spark, texts_of(spark, odd_dir, "category_names"), root)

    def stopped(*_args, **_options):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(loader, "commit_version", stopped)
    with pytest.raises(RuntimeError):
        loader.deliver(spark, texts_of(spark, odd_dir, "sellers"), root)
    monkeypatch.undo()
    assert set(table_sets.committed_paths(spark, root)) == {"category_names"}
    assert counts(loader.deliver(spark, texts_of(spark, odd_dir, "category_names", "products"), root))["products"][1] == KEPT["products"]


def test_every_reason_is_reported_and_quarantined(spark, tmp_path):
    # Order rows made up for this test, one for each reason.
    names = SCHEMAS["store_orders"].fieldNames()
    rows = [("o1", "c1", " padded ", "2018-01-01 00:00:00"), ("o2", "c1", "x", "soon"), ("o3" * 26, "c1", "x", None), (None, "c1", "x", None),
            ("stored", "c1", "x", None), ("o1", "c1", "x", None), ("o4", "nobody", "x", None)]
    batch = spark.createDataFrame([(*r, None, None, None, None) for r in rows], ", ".join(f"{c} string" for c in names))
    stored = spark.createDataFrame([("stored",)], "order_id string")
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    report = loader.validate_order_batch(batch, stored, customers, str(tmp_path / "rejected")).collect()
    reasons = sorted((str(r["order_id"])[:6], *r["reasons"]) for r in report if not r["accepted"])
    assert reasons == sorted([
        ("o2", "bad_type:order_purchase_timestamp"), ("o3o3o3", "too_long:order_id"), ("None", "null_key"),
        ("stored", "duplicate_key"), ("o1", "duplicate_key"), ("o4", "missing_parent:customer_id"),
    ])
    kept = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert sorted((str(r["order_id"])[:6], *r["reasons"]) for r in kept) == reasons
    assert [r["order_status"] for r in report if r["accepted"]] == [" padded "]


def test_points_already_set_stay(spark, tmp_path):
    rows = [("01000", -23.0, -46.0, "a", "SP", (1.0, 2.0, 4326)), ("01001", -23.0, -46.0, "a", "SP", None), ("01002", None, None, "a", "SP", None)]
    schema = "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string, geolocation_geom struct<x:double,y:double,srid:int>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "geolocation.parquet"))
    points = {r[0]: r[5] for r in changes.migrate_geolocation_points(spark, str(tmp_path)).collect()}
    assert points == {"01000": (1.0, 2.0, 4326), "01001": (-46.0, -23.0, 4326), "01002": None}


def test_distinct_estimate_is_exact_while_small(spark):
    rows = spark.range(100_000).select(
        "id", (F.col("id") % 99).alias("few"), F.when(F.col("id") % 3 > 0, F.lit("")).alias("blank"), F.date_add(F.lit("2020-01-01"), (F.col("id") % 7).cast("int")).alias("day")
    )
    got = rows.agg(*[distinct_estimate(c).alias(c) for c in rows.columns]).first()
    assert (got["few"], got["blank"], got["day"]) == (99, 1, 7)
    assert abs(got["id"] - 100_000) < 5_000


def test_copurchase_of_long_chains_and_large_orders(spark):
    # Orders made up for this test: a chain of 2,000 products and one order of 1,200.
    chain = [(f"o{i}", f"p{j:05d}") for i in range(1999) for j in (i, i + 1)]
    found = basket.copurchase_components(spark.createDataFrame([*chain, ("x", "q"), (None, "r")], "order_id string, product_id string")).collect()
    assert {(r["component_id"], r["component_size"]) for r in found} == {("p00000", 2000), ("q", 1), ("r", 1)}
    assert len(found) == 2002
    large = spark.createDataFrame([("big", f"p{i:05d}") for i in range(1200)] + [("o", "p00001"), ("o", "p00000")], "order_id string, product_id string")
    pairs = basket.copurchase_pairs(large, 1)
    assert pairs.count() == 1200 * 1199 // 2
    assert [tuple(r) for r in pairs.where("orders > 1").collect()] == [("p00000", "p00001", 2)]


def test_checked_rows_carry_each_value_once(spark):
    # Category rows made up for this test.
    rows = spark.createDataFrame([("a", "b"), ("a", "c"), (None, "d")], "product_category_name string, product_category_name_english string")
    checked = loader.validate(rows, "category_names")
    assert checked.columns == [*rows.columns, "reasons", "accepted"]
    assert [tuple(r) for r in loader.accepted_rows(checked, "category_names").collect()] == [("a", "b")]


def test_whole_rows_are_not_shuffled_to_many_parents(spark, tmp_path, capsys):
    # Orders made up for this test; o1 comes three times, o3 has no customer.
    names = SCHEMAS["store_orders"].fieldNames()
    rows = [("o1", "1", "b"), ("o1", "1", "a"), ("o1", "1", "a"), ("o2", "2", "a"), ("o3", "none", "a"), ("o4", None, "a")]
    spark.createDataFrame([(*r, *[None] * 5) for r in rows], ", ".join(f"{c} string" for c in names)).write.parquet(str(tmp_path / "orders"))
    customers = spark.range(1_000_000).select(F.col("id").cast("string").alias("customer_id"))
    checked = loader.validate(spark.read.parquet(str(tmp_path / "orders")), "store_orders", parents={"fk_orders_customers": customers})
    checked.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted((r["order_id"], r["order_status"], *r["reasons"]) for r in checked.collect()) == [
        ("o1", "a"), ("o1", "a", "duplicate_key"), ("o1", "b", "duplicate_key"), ("o2", "a"), ("o3", "a", "missing_parent:customer_id"), ("o4", "a"),
    ]


def test_packed_texts_come_back(spark):
    texts = ["", "0", "00", "0a1b", "0A1B", "abc", "\u00e3o", "01", " 01", "zz", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed_text("t").alias("p")).select("t", "p", unpacked_text("p").alias("back"))
    found = rows.collect()
    assert [r["back"] for r in found] == texts
    assert len({r["p"] and bytes(r["p"]) for r in found}) == len(texts)
