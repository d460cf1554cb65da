from collections import Counter, defaultdict

from emporium.operators.deliveries import compare_tables

SCHEMA = "id string, n int, price double, note string"


def brute_force(old, new):
    sides = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate((old, new)):
        for row in rows:
            sides[row[:2]][side][row] += 1
    found = []
    for (row_id, line), (a, b) in sides.items():
        if a != b:
            both = bool(a) and bool(b)
            changed = [c for i, c in enumerate(("id", "n", "price", "note")) if both and {r[i] for r in a} != {r[i] for r in b}]
            found.append((row_id, line, "changed" if both else "deleted" if a else "inserted", a.total(), b.total(), sorted(changed)))
    return sorted(found, key=str)


def test_equals_brute_force(spark):
    # Made up for this test: copies, swapped values, NULLs that appear or stay, and a group without a key.
    old = [("a", 1, 1.0, "x"), ("a", 1, 1.0, "x"), ("b", 1, 1.0, None), ("c", 1, 2.0, "x"), ("c", 1, 3.0, "y"), ("d", 2, None, ""),
           ("e", 1, 1.0, "x"), (None, None, 1.0, "x"), ("g", 1, 0.1, "x"), ("h", 1, 1.0, "1:x-")]
    new = [("a", 1, 1.0, "x"), ("b", 1, 1.0, None), ("c", 1, 2.0, "y"), ("c", 1, 3.0, "x"), ("d", 2, None, None),
           ("f", 1, 1.0, "x"), (None, None, 2.0, "x"), ("g", 1, 0.1, "x"), ("h", 2, 1.0, "1:x-")]
    for a, b in ((old, new), (new, old), (old, old[::-1]), ([], new), (old, [])):
        found = compare_tables(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), "id", "n").collect()
        assert sorted(map(tuple, found), key=str) == brute_force(a, b)
