"""Invoice master replay and header-against-lines reconciliation on hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from billwright.operators import invoices
from billwright.plans import invoicing

from helpers import rows_like

W1, W2, W3 = dt.date(2025, 1, 3), dt.date(2025, 1, 10), dt.date(2025, 1, 17)


def feed_row(kind, week, invoice, row, file=None, **cols):
    return dict(feed_kind=kind, feed_date=week, invoice_no=invoice, batch_seq=week.toordinal(),
                source_file=file or f"feed_{week:%Y%m%d}.xlsx", source_row=row, **cols)


def master(spark, small, rows):
    feed = rows_like(spark, small, "invoice_feed", rows)
    return {r["invoice_no"]: r for r in invoices.merge_invoice_master(feed).collect()}


def test_edi_date_history_and_transmission_flag(spark, small):
    m = master(spark, small, [
        feed_row("EDI", W1, "40000001", 2, edi_date="2025-01-02", invoice_total="$100.00"),
        feed_row("EDI", W2, "40000001", 2, edi_date="1/9/2025"),
        feed_row("EDI", W1, "40000002", 3, edi_date="2025-01-02"),
        feed_row("Release", W2, "40000002", 3, release_date="45667"),
        feed_row("EDI", W3, "40000002", 4, edi_date="2025-01-02"),
    ])
    resent = m["40000001"]
    assert resent["edi_date"] == dt.date(2025, 1, 9)
    assert resent["original_edi_date"] == dt.date(2025, 1, 2)
    assert resent["not_transmitted"] is False
    assert resent["invoice_total"] == Decimal("100.00")
    same = m["40000002"]
    assert same["original_edi_date"] is None
    assert same["not_transmitted"] is True
    assert same["release_date"] == dt.date(2025, 1, 10)
    assert (same["first_feed_date"], same["last_feed_date"]) == (W1, W3)


def test_first_row_of_a_file_wins_and_kinds_apply_in_order(spark, small):
    m = master(spark, small, [
        feed_row("EDI", W1, " 40000003 ", 5, emid="E1"),
        feed_row("EDI", W1, "40000003", 9, emid="E9"),
        feed_row("Release", W2, "40000003", 1, file="rel.xlsx", emid="R"),
        feed_row("EDI", W2, "40000003", 1, file="edi.xlsx", emid="LAST"),
        feed_row("EDI", W2, None, 7),
    ])
    assert set(m) == {"40000003"}
    assert m["40000003"]["emid"] == "LAST"


def test_stated_original_wins_and_no_edi_means_null_flag(spark, small):
    m = master(spark, small, [
        feed_row("Add-On", W1, "40000004A", 1, add_on_date="2025-01-01",
                 original_add_on_date="2024-12-20"),
        feed_row("Add-On", W2, "40000004A", 1, add_on_date="2025-01-08"),
    ])
    r = m["40000004A"]
    assert r["original_add_on_date"] == dt.date(2024, 12, 20)
    assert r["add_on_date"] == dt.date(2025, 1, 8)
    assert r["not_transmitted"] is None


def test_feed_states_merge_to_the_full_replay(spark, medium):
    feed = spark.read.parquet(f"{medium}/invoice_feed.parquet")
    counted = invoices.first_row_per_file(invoices.typed_feed(feed))
    parts = [counted.where(F.col("batch_seq") % 3 == k) for k in range(3)]
    merged = invoices.master_from_state(
        invoices.merge_feed_states(*[invoices.feed_state(p) for p in parts]))
    full = invoices.merge_invoice_master(feed)
    assert merged.exceptAll(full).count() == 0
    assert full.exceptAll(merged).count() == 0


def test_reconciliation_statuses(spark, small):
    master_rows = spark.createDataFrame(
        [("A", Decimal("100.00")), ("B", Decimal("100.00")), ("C", Decimal("50.00")),
         ("D", None), ("E", Decimal("0.00"))],
        "invoice_no string, invoice_total decimal(12,2)")
    lines = spark.createDataFrame(
        [("A", Decimal("60.00"), "BCI"), ("A", Decimal("40.00"), "AUS"),
         ("B", Decimal("99.99"), "BCI"), ("D", Decimal("5.00"), "AUS"),
         ("E", None, "AUS"), ("Z", Decimal("1.00"), "BCI")],
        "invoice_no string, amount_total decimal(12,2), source string")
    got = {r["invoice_no"]: r for r in invoices.reconcile_invoice_totals(master_rows, lines)
           .collect()}
    assert set(got) == {"A", "B", "C", "D", "E"}
    assert (got["A"]["status"], got["A"]["sources"], got["A"]["line_count"]) == \
        ("MATCH", "AUS,BCI", 2)
    assert got["B"]["status"] == "MISMATCH"
    assert got["B"]["difference"] == Decimal("0.01")
    assert (got["C"]["status"], got["C"]["line_count"], got["C"]["sources"]) == \
        ("MISSING_DETAILS", 0, "")
    assert got["D"]["status"] == "MISMATCH" and got["D"]["difference"] is None
    assert got["E"]["status"] == "MISMATCH" and got["E"]["line_total"] is None


def test_every_status_appears_in_the_small_tables(spark, small):
    statuses = {r[0] for r in invoicing.reconcile_invoice_totals(spark, small)
                .select("status").distinct().collect()}
    assert statuses == {"MATCH", "MISMATCH", "MISSING_DETAILS"}
