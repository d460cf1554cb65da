"""Column profiles against exact figures computed by DuckDB."""

import os

import pytest

from oracle import duck

from emporium.plans import layout


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_counts_and_extremes(spark, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    tables_dir = os.path.join(root, folder)
    con = duck(tables_dir)
    got = {(r.table_name, r.column_name): r for r in layout.profile_tables(spark, tables_dir).collect()}
    for table in ("store_orders", "order_reviews", "geolocation", "products"):
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        for c in cols:
            n, nulls, distinct = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}').fetchall()[0]
            r = got[(table, c)]
            assert (r.row_count, r.null_count) == (n, nulls)
            if distinct < 100:
                assert r.distinct_count == distinct
            else:
                assert abs(r.distinct_count - distinct) <= 0.05 * distinct
            lo, hi = con.execute(f'SELECT min("{c}"), max("{c}") FROM {table}').fetchall()[0]
            if lo is None:
                assert r.min_value is None and r.max_value is None
            elif isinstance(lo, str):
                assert (r.min_value, r.max_value) == (lo, hi)
            elif isinstance(lo, float):
                assert float(r.min_value) == lo and float(r.max_value) == hi
            elif isinstance(lo, int):
                assert int(r.min_value) == lo and int(r.max_value) == hi
            else:
                assert r.min_value == str(lo) and r.max_value == str(hi)
