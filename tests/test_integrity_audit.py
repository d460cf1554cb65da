from oracle import duck

from emporium.operators import integrity
from emporium.plans import integrity as plans
from emporium.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STRING_LIMITS


def test_audit_counts_keys_references_and_lengths(spark, odd_dir):
    got = {r["rule_name"]: r["violations"] for r in plans.integrity_audit(spark, odd_dir).collect()}
    con = duck(odd_dir)

    def count(sql):
        return con.execute(sql).fetchall()[0][0]

    for table, keys in PRIMARY_KEYS.items():
        null = " OR ".join(f"{k} IS NULL" for k in keys)
        shared = f"count(*) OVER (PARTITION BY {', '.join(keys)}) > 1"
        assert got[f"pk_{table}"] == count(f"SELECT count(*) FILTER (WHERE bad) FROM (SELECT ({null}) OR {shared} AS bad FROM {table})"), table
    for fk in FOREIGN_KEYS:
        missing = f"{fk.child_column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
        assert got[fk.name] == count(f"SELECT count(*) FROM {fk.child} WHERE {missing}"), fk.name
    for table, limits in STRING_LIMITS.items():
        for column, n in limits.items():
            assert got[f"len_{table}_{column}"] == count(f"SELECT count(*) FROM {table} WHERE length(rtrim({column}, ' ')) > {n}")
    for rule, child in (("orders_without_items", "order_items"), ("orders_without_payments", "order_payments")):
        assert got[rule] == count(f"SELECT count(DISTINCT order_id) FROM store_orders WHERE order_id NOT IN (SELECT order_id FROM {child})"), rule
    one_review = "SELECT order_id FROM order_reviews JOIN (SELECT DISTINCT order_id FROM store_orders) USING (order_id) GROUP BY order_id"
    assert got["orders_with_several_reviews"] == count(f"SELECT count(*) FROM ({one_review} HAVING count(DISTINCT review_id) > 1)")


def test_long_values_count_without_trailing_spaces(spark):
    # City names made up for this test, around the declared length.
    limit = STRING_LIMITS["sellers"]["seller_city"]
    cities = ["x" * limit, "x" * limit + "   ", "x" * (limit + 1), "  " + "x" * (limit - 1), None, ""]
    table = spark.createDataFrame([(str(i), "01000", c, "SP") for i, c in enumerate(cities)],
                                  "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    assert integrity.length_violations(table, "sellers").count() == 2
    counted = {r["rule_name"]: r["violations"] for r in integrity.row_rule_counts(table, "sellers").collect()}
    assert counted["len_sellers_seller_city"] == 2
