from datetime import date, timedelta

import pytest
from oracle import duck

from emporium.operators import demand
from emporium.plans import trends

CUT = date(2018, 9, 3)
SALES = "category_en string, week_start date, item_lines long"

WEEKLY = """
SELECT product_category_name_english AS category, date_trunc('week', order_purchase_timestamp)::DATE AS week, count(*) AS n
FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM store_orders) USING (order_id)
JOIN products USING (product_id) JOIN category_names USING (product_category_name)
WHERE category IS NOT NULL AND week IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_forecast_is_no_worse_than_repeating_the_last_week(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    rows = trends.category_demand_forecast(spark, folder, out_dir=str(tmp_path / "out")).collect()
    sold = {(c, w): n for c, w, n in duck(folder).execute(WEEKLY).fetchall()}
    weeks = [CUT + timedelta(weeks=n) for n in range(8)]
    assert {(r["category_en"], r["week_start"]): r["item_lines"] for r in rows} == {
        (c, w): sold.get((c, w), 0) for c in {c for c, _ in sold} for w in weeks}
    assert len(rows) == 8 * len({c for c, _ in sold}) and all(r["forecast"] >= 0 for r in rows)
    last = {c: sold.get((c, CUT - timedelta(weeks=1)), 0) for c, _ in sold}
    assert sum((r["forecast"] - r["item_lines"]) ** 2 for r in rows) <= sum((last[r["category_en"]] - r["item_lines"]) ** 2 for r in rows)
    planned = spark.read.parquet(str(tmp_path / "out" / "planned")).collect()
    assert len(planned) == len(rows) and min(r["week_start"] for r in planned) == date(2018, 10, 29)


def test_memory_follows_the_past_and_never_the_future(spark):
    def forecast(sales):
        made = demand.forecast_weeks(spark.createDataFrame(sales, SALES), CUT).collect()
        return {(r["category_en"], r["week_start"]): r["forecast"] for r in made}

    past = [CUT - timedelta(weeks=n) for n in range(1, 61)]
    # Sales made up for the test: one category swings around 10, the other grew once and stays there.
    swings = [("toys", w, 5 if n % 2 else 15) for n, w in enumerate(past)]
    later = [("toys", CUT, 900), ("new", CUT + timedelta(weeks=1), 7)]
    assert forecast(swings)["toys", CUT] == 10
    assert forecast(swings + later) == forecast(swings) | {("new", CUT + timedelta(weeks=n)): 0 for n in range(8)}
    grown = [("toys", w, 100 if n < 49 else 1) for n, w in enumerate(past)]
    assert forecast(grown)["toys", CUT] == 100


def test_without_any_past(spark):
    assert demand.forecast_weeks(spark.createDataFrame([], SALES), CUT).count() == 0
    only_later = demand.forecast_weeks(spark.createDataFrame([("toys", CUT, 3)], SALES), CUT).collect()
    assert sorted((r["item_lines"], r["forecast"]) for r in only_later) == [(0, 0)] * 7 + [(3, 0)]
