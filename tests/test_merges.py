"""Keyed merges on small made-up tables."""

from billwright.operators import merges


def test_upsert_inserts_updates_and_keeps(spark):
    stored = spark.createDataFrame([("A", "x", 1), ("B", "y", 2), ("C", None, 3)],
                                   "k string, name string, n int")
    incoming = spark.createDataFrame([("A", "x2", 9), ("C", None, 7), ("D", "z", 4)],
                                     "k string, name string, n int")
    out = {r["k"]: r for r in merges.upsert_by_key(stored, incoming, ["k"], ["name"]).collect()}
    assert (out["A"]["name"], out["A"]["n"], out["A"]["action"]) == ("x2", 1, "updated")
    assert out["B"]["action"] == "unchanged"
    assert (out["C"]["action"], out["C"]["n"]) == ("unchanged", 3)
    assert (out["D"]["name"], out["D"]["n"], out["D"]["action"]) == ("z", 4, "inserted")


def test_upsert_twice_changes_nothing(spark):
    stored = spark.createDataFrame([("A", "x")], "k string, name string")
    incoming = spark.createDataFrame([("A", "y"), ("B", "z")], "k string, name string")
    once = merges.upsert_by_key(stored, incoming, ["k"], ["name"]).drop("action")
    twice = merges.upsert_by_key(once, incoming, ["k"], ["name"])
    assert {r["action"] for r in twice.collect()} == {"unchanged"}


def test_insert_if_absent_takes_first_of_each_new_key(spark):
    stored = spark.createDataFrame([("A",)], "k string")
    incoming = spark.createDataFrame([("A", 1), ("B", 3), ("B", 2)], "k string, seq int")
    rows = merges.insert_if_absent(stored, incoming, ["k"], order=["seq"]).collect()
    assert [(r["k"], r["seq"]) for r in rows] == [("B", 2)]


def test_patch_updates_known_keys_and_lists_the_rest(spark):
    dim = spark.createDataFrame([("B1", "Old", "1 Main"), ("B2", "Two", "2 Main")],
                                "code string, name string, address string")
    fixes = spark.createDataFrame([("B1", "New", None), ("B9", "Nine", "9 Main")],
                                  "code string, name string, address string")
    out, skipped = merges.patch_dimension(dim, fixes, ["code"], ["name", "address"])
    got = {r["code"]: r for r in out.collect()}
    assert (got["B1"]["name"], got["B1"]["address"], got["B1"]["patched"]) == \
        ("New", "1 Main", True)
    assert got["B2"]["patched"] is False
    assert [r["code"] for r in skipped.collect()] == ["B9"]


def test_replace_lines_swaps_whole_invoices(spark):
    stored = spark.createDataFrame([("I1", 1), ("I1", 2), ("I2", 3)], "inv string, line int")
    new = spark.createDataFrame([("I1", 5)], "inv string, line int")
    got = sorted(tuple(r) for r in merges.replace_lines(stored, new, ["inv"]).collect())
    assert got == [("I1", 5), ("I2", 3)]


def test_new_lines_ignore_number_formatting_and_repeats(spark):
    cols = "invoice_no string, employee_id string, hours_total double, source_file string, " \
           "source_row int"
    stored = spark.createDataFrame([("I1", "E1", 8.0, "a", 1)], cols)
    incoming = spark.createDataFrame([("I1", "E1", 8.00, "b", 1), ("I2", "E1", 4.0, "b", 2),
                                      ("I2", "E1", 4.0, "b", 3)], cols)
    got = {r["source_row"]: r["action"] for r in merges.load_new_lines(stored, incoming).collect()}
    assert got == {1: "already_stored", 2: "new", 3: "repeated"}
