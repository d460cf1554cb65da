from emporium.operators import layout
from emporium.sources.tables import read_tables


def test_filters_skip_files_without_the_person(spark, sf001, tmp_path):
    t = read_tables(spark, sf001, "store_orders", "customers")
    # So few rows would otherwise end up in one file.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    path = layout.write_person_orders(t["store_orders"], t["customers"], str(tmp_path / "orders"))
    spark.conf.unset(coalesce)
    stored = spark.read.parquet(path)
    plain = str(tmp_path / "plain")
    stored.repartition(8).write.parquet(plain)

    def rows_read(found):
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return scan.metrics().apply("numOutputRows").value()

    total = stored.count()
    person = stored.orderBy("order_id").first()["customer_unique_id"]
    assert rows_read(layout.with_values(stored, "customer_unique_id", [person])) <= total / 2
    assert rows_read(layout.with_values(spark.read.parquet(plain), "customer_unique_id", [person])) > total / 2


def test_any_number_of_values(spark):
    rows = spark.createDataFrame([(f"p{n}",) for n in range(30)] + [(None,)], "p string")
    assert layout.with_values(rows, "p", []).count() == 0
    asked = [f"p{n}" for n in range(25)] * 2 + [None, "unknown"]
    assert layout.with_values(rows, "p", asked).count() == 25
