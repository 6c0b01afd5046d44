"""Expected rows of single rules, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from billwright.functions.names import split_person_name
from billwright.operators import files, lines, payment_sources, payments
from billwright.operators import shifts as shifts_ops
from billwright.operators.ordering import number_rows
from billwright.sources.store import VersionStore
from billwright.streaming import shifts as shift_stream
from billwright.streaming.lines import apply_line_batch, line_outcomes
from tests.helpers import rows_like


def test_positions_are_complete_and_unique(spark):
    n = 1_000_000
    shuffled = spark.range(n).withColumn("key", F.xxhash64("id"))
    out = number_rows(shuffled, [F.col("key"), F.col("id")], partitions=16)
    row = out.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert tuple(row) == (1, n, n)


def test_suffix_is_a_word_without_a_comma(spark):
    long = "Doe, Ann " + "x" * 200_000
    df = spark.createDataFrame([("John Doe III",), ("John Doe Jr.",), ("Doe, Jane A Jr.",), (long,)],
                               "name string").select(split_person_name("name").alias("s"))
    got = [tuple(r["s"]) for r in df.collect()]
    assert got == [("Doe III", "John", None), ("Doe", "John", "Jr"), ("Doe Jr.", "Jane", "A"),
                   ("Doe", "Ann", None)]


def test_a_line_without_any_bucket_has_a_row_of_zeros(spark, small):
    sheet = rows_like(spark, small, "bci_lines", [
        {"invoice_no": "1", "billed_regular_rate": "31.5", "source_file": "a", "source_row": 1}])
    row = lines.unify_bci_buckets(sheet).first()
    assert (row["pay_type"], row["hours"], row["rate"], row["amount"]) == ("Regular", 0, 0, 0)


def test_undated_remittance_rows_form_the_null_payment(spark, small):
    rows = [{"payment_id": "0000000001", "payment_date": date, "invoice_id": invoice,
             "payment_amount": "5", "net_amount": "5", "batch_seq": 1, "source_file": "a",
             "source_row": k} for k, (date, invoice) in enumerate([("2025-01-03", "7"), ("", "8")])]
    found = payments.reconcile_payments(rows_like(spark, small, "remit_rows", rows)).collect()
    assert {(r["payment_id"], r["detail_count"]) for r in found} == {("0000000001", 1), (None, 1)}


def test_feed_files_are_told_apart_by_their_rows(spark, small):
    feed = rows_like(spark, small, "invoice_feed", [
        {"source_file": f, "feed_kind": k, "invoice_no": "1", "release_date": "2025-01-03"}
        for f, k in [("a", "EDI"), ("b", "Add-On"), ("c", "EDI"), ("c", "Release")]])
    kinds = files.classify_files(files.file_headers(feed, "invoice_feed"))
    assert {r["source_file"]: r["kind"] for r in kinds.collect()} == {
        "a": "EDI", "b": "Add-On", "c": "EDI,Release"}


def test_a_batch_that_lands_in_parts_keeps_all_rows(spark, small, tmp_path):
    def sheet(row, invoice, batch):
        return rows_like(spark, small, "bci_lines", [
            {"invoice_no": invoice, "work_date": "2025-01-03", "source_file": f"f{row}",
             "source_row": row, "batch_seq": batch}])

    store = VersionStore(spark, str(tmp_path))
    apply_line_batch(store, sheet(1, "7", 1), 1, part=0)
    apply_line_batch(store, sheet(2, "7", 1), 1, part=1)
    apply_line_batch(store, sheet(3, "7", 2), 2, part=1)
    got = {(r["source_row"], r["batch_seq"], r["work_date"], r["outcome"])
           for r in line_outcomes(store).collect()}
    day = dt.date(2025, 1, 3)
    assert got == {(1, 1, day, "KEPT"), (2, 1, day, "KEPT"), (3, 2, day, "KNOWN_INVOICE")}


def test_line_outcomes_do_not_depend_on_the_order_of_landing(spark, small, tmp_path):
    def sheet(batch):
        # A late batch 1 makes invoice 7 known and turns the old line of batch 3 away.
        found = {1: [("7", "2025-03-01")], 2: [("7", "2025-03-02"), ("8", "2025-03-20")],
                 3: [("8", "2025-03-21"), ("9", "2025-03-01"), ("10", None)]}[batch]
        return rows_like(spark, small, "bci_lines", [
            {"invoice_no": invoice, "work_date": day, "source_file": f"b{batch}", "source_row": k,
             "batch_seq": batch} for k, (invoice, day) in enumerate(found)])

    want = {("b1", 0, "KEPT"), ("b2", 0, "KNOWN_INVOICE"), ("b2", 1, "KEPT"),
            ("b3", 0, "KNOWN_INVOICE"), ("b3", 1, "TOO_OLD"), ("b3", 2, "KEPT")}
    for order in ([1, 2, 3], [3, 1, 2]):
        store = VersionStore(spark, str(tmp_path / str(order[0])))
        for part, batch in enumerate(order):
            apply_line_batch(store, sheet(batch), batch, part)
        assert {tuple(r) for r in line_outcomes(store).select(
            "source_file", "source_row", "outcome").collect()} == want


def test_shift_loads_leave_other_periods_alone(spark, small, tmp_path):
    entities = spark.createDataFrame(
        [("client", 20, "C", "{}"), ("position", 30, "P", '{"account": 20}')],
        "entity_type string, entity_id long, custom_id string, payload_json string")
    staff = rows_like(spark, small, "staff_snapshots", [])

    def delivery(trigger, *shifts):
        shift_stream.apply_shift_batch(store, rows_like(spark, small, "shift_records", [
            {"shift_id": k, "employee_id": 1, "position_id": 30, "status": status,
             "start_date_time": f"{day}T08:00:00-08:00", "payable_hours": hours,
             "loaded_at": dt.datetime(2025, 6, 1 + trigger)} for k, status, day, hours in shifts]),
            trigger, entities, staff)
        return {(r["shift_id"], r["status"], str(r["shift_date"]), r["payable_hours"])
                for r in shift_stream.final_facts(store).collect()}

    store = VersionStore(spark, str(tmp_path))
    delivery(0, (1, "ACTIVE", "2025-01-02", 8.0), (2, "ACTIVE", "2025-03-03", 4.0))
    assert delivery(1, (1, "APPROVED", "2025-01-02", 9.0)) == {
        (1, "APPROVED", "2025-01-02", 8.0), (2, "ACTIVE", "2025-03-03", 4.0)}
    written = {p.parent.name for p in (tmp_path / "fact_shifts" / "facts" / "version=1").glob(
        "*/*.parquet")}
    assert written == {"period=2025_01"}
    moved = {(1, "APPROVED", "2025-01-02", 8.0), (2, "ACTIVE", "2025-01-03", 4.0)}
    assert delivery(2, (2, "ACTIVE", "2025-01-03", 5.0)) == moved
    assert delivery(2, (2, "ACTIVE", "2025-01-03", 5.0)) == moved


def test_hours_count_in_the_region_of_the_day(spark, small):
    entities = spark.createDataFrame(
        [("client", 20, "C", "{}"), ("position", 30, "P", '{"account": 20}'),
         ("region", 5, "R5", '{"name": "North"}')],
        "entity_type string, entity_id long, custom_id string, payload_json string")
    staff = rows_like(spark, small, "staff_snapshots", [
        {"batch_seq": k, "employee_id": 1, "synced_at": dt.datetime(2025, 1, day), "region_id": r}
        for k, day, r in ((1, 4, 5), (2, 6, 6))])
    shifts = rows_like(spark, small, "shift_records", [
        {"shift_id": k, "employee_id": employee, "position_id": 30, "payable_hours": hours,
         "loaded_at": dt.datetime(2025, 2, 1), "start_date_time": f"2025-01-0{day}T20:00:00-04:00"}
        for k, (employee, day, hours) in enumerate([(1, 3, 1.0), (1, 4, 2.0), (1, 5, 4.0),
                                                    (1, 6, None), (2, 6, 8.0)])])
    got = shifts_ops.region_hours_by_period(shifts, staff, entities)
    assert {tuple(r)[1:] for r in got.collect()} == {
        (5, "North", 2, 1, 3.0, 0.0), (6, None, 2, 1, 4.0, 0.0), (None, None, 1, 1, 8.0, 0.0)}


def test_stored_payments_are_repaired_from_their_sheets(spark, small):
    def stored(number, day, amount, *nets):
        return {"payment_id": number, "payment_date": dt.date(2025, 5, day), "payment_amount": amount,
                "loaded_at": dt.datetime(2025, 5, 9, 3), "details": [("1", n, 0.0, n) for n in nets]}

    payments_table = rows_like(spark, small, "stored_payments", [
        stored("11", 9, 30.0, 10.0), stored("0000000012", 2, 5.0, 5.0), stored("12", 2, 5.0, 5.0),
        stored("0000000013", 3, 7.0), stored("0000000014", 4, 7.0)])
    remit = rows_like(spark, small, "remit_rows", [
        {"payment_id": number, "payment_date": "2025-05-01", "net_amount": net, "source_file": "a",
         "source_row": k} for k, (number, net) in enumerate([("11", "10"), ("11", "20"),
                                                             ("13", "7")])])
    got = payments.repair_payments(*payments.stored_tables(payments_table), remit)
    assert {(r["stored_id"], r["payment_id"][-2:], r["payment_date"].day, r["details_after"],
             r["detail_action"]) for r in got.collect()} == {
        ("11", "11", 1, 2, "RELOAD_UNBALANCED"), ("0000000012", "12", 2, 1, "KEEP"),
        ("12", "12", 2, 0, "DROP_REPEATED"), ("0000000013", "13", 3, 1, "RELOAD_MISSING"),
        ("0000000014", "14", 4, 0, "NO_SOURCE")}


def test_each_payment_comes_from_one_source(spark):
    mail = spark.createDataFrame(
        [("m1", "P1", 1, 10, 10), ("m2", "P2", 2, 10, 4), ("m2", "P2", 2, 10, 6),
         ("m3", "P2", 1, 10, 9), ("m4", "P2", 3, 10, 10), ("m5", "P3", 1, 10, 9)],
        "message_id string, payment_id string, received_at int, payment_amount int, net_amount int")
    sheets = spark.createDataFrame([("P1",), ("P1",)], "payment_id string")
    assert {(r["message_id"], r["outcome"]) for r in payment_sources.mail_outcomes(
        mail, sheets).collect()} == {("m1", "IN_SHEETS"), ("m2", "LOADED"), ("m3", "UNBALANCED"),
                                     ("m4", "REPEATED"), ("m5", "UNBALANCED")}
