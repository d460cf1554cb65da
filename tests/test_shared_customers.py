"""Shared customers: areas equal those worked out plainly, and nothing shared leads back to a person."""

from collections import defaultdict

import pytest

from emporium.operators.people import link_list
from emporium.plans.people import anonymize_customers
from emporium.sources.tables import read_table


def plain_areas(rows, least):
    """customer_id -> area for rows of (customer_id, person, zip)."""
    found, left = {}, list(rows)
    for length in (5, 4, 3, 2, 1):
        persons = defaultdict(set)
        for customer, person, zip_code in left:
            if zip_code is not None and len(zip_code) >= length:
                persons[zip_code[:length]].add(person or ("single", customer))
        large = {area for area, them in persons.items() if len(them) >= least}
        found |= {c: z[:length] for c, _, z in left if z is not None and len(z) >= length and z[:length] in large}
        left = [row for row in left if row[0] not in found]
    return found | {c: None for c, _, _ in left}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_written_tables(spark, folder, request, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    shared, private = str(tmp_path / "shared"), str(tmp_path / "private")
    links = anonymize_customers(spark, tables_dir, b"made up for the test", 20, shared, private).collect()
    rows = read_table(spark, tables_dir, "customers").collect()
    assert {r.customer_id: r.area for r in links} == plain_areas([(r[0], r[1], r[2]) for r in rows], 20)
    assert len(links) == len(rows)
    token = {r.customer_id: r.person_token for r in links}
    pairs = {(r.customer_unique_id or ("single", r.customer_id), token[r.customer_id]) for r in rows}
    assert len(pairs) == len({p for p, _ in pairs}) == len({t for _, t in pairs})

    customers = spark.read.parquet(f"{shared}/customers")
    orders = spark.read.parquet(f"{shared}/orders")
    assert customers.columns == ["customer_token", "person_token", "area"] and customers.count() == len(rows)
    stored = read_table(spark, tables_dir, "store_orders")
    assert orders.count() == orders.select("order_token").distinct().count() == stored.select("order_id").distinct().count()
    assert not {"order_id", "customer_id"} & set(orders.columns)
    known = stored.join(read_table(spark, tables_dir, "customers"), "customer_id").select("order_id").distinct().count()
    assert orders.join(customers, "customer_token").count() == known


def test_tokens_depend_on_the_secret_and_short_prefixes_are_kept_apart(spark):
    rows = [("a", "p", "12345"), ("b", "q", "12999"), ("c", "p", "12"), ("d", None, "1"), ("e", None, None), ("f", "r", "")]
    customers = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix string")
    one, two = (link_list(customers, secret, 2).collect() for secret in (b"one", b"two"))
    assert {r.customer_id: r.area for r in one} == plain_areas(rows, 2) == {"a": "12", "b": "12", "c": "12", "d": None, "e": None, "f": None}
    assert not {r.person_token for r in one} & {r.person_token for r in two}
    assert link_list(customers.limit(0), b"one", 2).count() == 0
