"""Connected product sets against a brute-force union-find, and estimates within their bounds."""

import math
import os

import pytest

from oracle import duck

from emporium.plans import insights


def _tables(folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_equal_union_find(spark, folder):
    tables_dir = _tables(folder)
    got = {r.product_id: (r.component_id, r.component_size)
           for r in insights.copurchase_components(spark, tables_dir).collect()}
    rows = duck(tables_dir).execute(
        "SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = {}
    for o, p in rows:
        parent.setdefault(p, p)
        by_order.setdefault(o, []).append(p)
    for ps in by_order.values():
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    want = {}
    for ps in members.values():
        for p in ps:
            want[p] = (min(ps), len(ps))
    assert got == want


def test_daily_buyers_within_bounds(spark):
    tables_dir = _tables("sf0.01")
    got = {r.day: r.buyers for r in insights.approx_daily_distinct_buyers(spark, tables_dir).collect()}
    exact = dict(duck(tables_dir).execute("""
        SELECT CAST(o.order_purchase_timestamp AS DATE), count(DISTINCT c.customer_unique_id)
        FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.1 * n


def test_delivery_quantiles_within_rank_bounds(spark):
    tables_dir = _tables("sf0.01")
    got = {r.state: r for r in insights.approx_delivery_quantiles(spark, tables_dir).collect()}
    rows = duck(tables_dir).execute("""
        SELECT upper(trim(c.customer_state)),
               (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_approved_at)) / 86400000000.0
        FROM (SELECT DISTINCT * FROM store_orders) o JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_approved_at IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL""").fetchall()
    by_state = {}
    for s, d in rows:
        by_state.setdefault(s, []).append(d)
    assert set(got) == set(by_state)
    for s, ds in by_state.items():
        ds.sort()
        n = len(ds)
        assert got[s].orders == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[s].p50_days), (0.9, got[s].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ds) if abs(x - v) <= 1e-9 * max(1.0, abs(x))]
            assert ranks, f"{v} does not occur among the durations of {s}"
            assert any(abs(r - target) <= slack for r in ranks)


def test_heavy_sellers_bounds(spark):
    tables_dir = _tables("sf0.01")
    got = {r.seller_id: r.lines for r in insights.approx_heavy_sellers(spark, tables_dir).collect()}
    con = duck(tables_dir)
    total = con.execute("SELECT count(*) FROM order_items").fetchall()[0][0]
    counts = dict(con.execute(
        "SELECT seller_id, count(*) FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1").fetchall())
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.009 * total:
            assert s not in got
    for s, lines in got.items():
        assert abs(lines - counts[s]) <= 0.001 * total
