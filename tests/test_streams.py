"""File-drop streams: equal to their batch jobs, and a restart loads nothing twice."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from billwright.operators import invoices, payments
from billwright.plans import invoicing, workforce
from billwright.sources.store import VersionStore
from billwright.streaming import feeds, lines
from billwright.streaming import payments as payment_stream
from billwright.streaming import shifts as shift_stream

from helpers import rows_like


def land(spark, df, folder, by="batch_seq"):
    df.write.mode("append").partitionBy(by).parquet(folder)
    return spark.read.parquet(folder).schema


def table(spark, d, name):
    return spark.read.parquet(os.path.join(d, f"{name}.parquet"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_invoice_feed_stream_equals_full_replay(spark, small, tmp_path):
    feed = table(spark, small, "invoice_feed")
    schema = land(spark, feed, str(tmp_path / "landing"))
    master = feeds.run_invoice_feeds(spark, str(tmp_path / "landing"), schema,
                                     str(tmp_path / "store"), str(tmp_path / "ck"))
    assert same(master, invoicing.merge_invoice_master(spark, small))


def test_payment_stream_restarts_without_loading_twice(spark, small, tmp_path):
    remit = table(spark, small, "remit_rows")
    cut = remit.agg(F.percentile_approx("batch_seq", 0.5)).first()[0]
    landing, store, ck = (str(tmp_path / n) for n in ("landing", "store", "ck"))
    schema = land(spark, remit.where(F.col("batch_seq") <= cut), landing)
    first = payment_stream.run_payment_folder(spark, landing, schema, store, ck).count()
    land(spark, remit.where(F.col("batch_seq") > cut), landing)
    # The same rows landing again must not be loaded again either.
    land(spark, remit.where(F.col("batch_seq") == cut), landing)
    done = payment_stream.run_payment_folder(spark, landing, schema, store, ck)
    expected = payments.stream_payment_result(remit)
    assert first > 0
    assert done.count() == expected.count()
    assert same(done, expected)


def in_parts(rows):
    """The rows in three loads, later batches first, with batches and files split between them."""
    late = F.col("batch_seq") > rows.agg(F.percentile_approx("batch_seq", 0.5)).first()[0]
    odd = F.col("source_row") % 2 == 1
    return [rows.where(late & odd), rows.where(~late & odd), rows.where(~odd)]


def test_payments_do_not_depend_on_how_sheets_land(spark, small, tmp_path):
    remit = table(spark, small, "remit_rows")
    store = VersionStore(spark, str(tmp_path / "store"))
    for version, part in enumerate(in_parts(remit)):
        payment_stream.apply_payment_batch(store, part, version)
    assert same(payment_stream.loaded_payment_details(store), payments.stream_payment_result(remit))


def test_master_does_not_depend_on_how_feeds_land(spark, small, tmp_path):
    feed = table(spark, small, "invoice_feed")
    store = VersionStore(spark, str(tmp_path / "store"))
    for version, part in enumerate(in_parts(feed)):
        feeds.apply_feed_batch(store, part, version)
    assert same(feeds.latest_master(store), invoicing.merge_invoice_master(spark, small))
    before = feeds.master_before(store, 5)
    assert same(before, invoices.merge_invoice_master(feed.where("batch_seq < 5")))
    assert 0 < before.count() < feeds.latest_master(store).count()


def test_shift_stream_equals_batch_facts(spark, small, tmp_path):
    pages = table(spark, small, "shift_records").withColumn(
        "load_day", shift_stream.load_day_key())
    schema = land(spark, pages, str(tmp_path / "landing"), by="load_day")
    facts = shift_stream.run_shift_loads(spark, str(tmp_path / "landing"), schema,
                                         str(tmp_path / "store"), str(tmp_path / "ck"),
                                         table(spark, small, "work_entities"),
                                         table(spark, small, "staff_snapshots"))
    batch = workforce.load_shift_facts(spark, small).select(*facts.columns)
    assert same(facts, batch)


def test_incremental_lines_keep_every_row_with_an_outcome(spark, small, tmp_path):
    bci = table(spark, small, "bci_lines")
    schema = land(spark, bci, str(tmp_path / "landing"))
    out = lines.run_incremental_lines(spark, str(tmp_path / "landing"), schema,
                                      str(tmp_path / "store"), str(tmp_path / "ck"))
    assert out.count() == bci.count()
    assert {r[0] for r in out.select("outcome").distinct().collect()} <= \
        {"KEPT", "TOO_OLD", "KNOWN_INVOICE"}
    known = out.where("outcome = 'KNOWN_INVOICE'").select("invoice_no", "batch_seq")
    earlier = out.where("outcome = 'KEPT'").select(
        "invoice_no", F.col("batch_seq").alias("kept_batch"))
    proof = known.join(earlier, "invoice_no").where("kept_batch < batch_seq")
    assert proof.select("invoice_no", "batch_seq").distinct().count() == \
        known.distinct().count()


def test_batches_landing_together_are_judged_in_order_at_once(spark, small, tmp_path):
    pick = random.Random(5)
    start, sheet = dt.date(2025, 1, 1), []
    for batch in range(40):  # made-up lines, some undated, without a number or far in the future
        for row in range(6):
            day = start + dt.timedelta(batch * 3 + pick.choice([-12, -8, -4, 0, 2, 40]))
            sheet.append((batch, row, pick.choice([None, *"abcdefghijklmnopqrstuvwxyz"]),
                          pick.choice([None, day, day, day, day])))
    want, known, last = set(), set(), None
    for batch in range(40):
        kept = []
        for _, row, invoice, day in (x for x in sheet if x[0] == batch):
            old = day and last and day < last - dt.timedelta(7)
            outcome = "TOO_OLD" if old else "KNOWN_INVOICE" if invoice in known else "KEPT"
            want.add((batch, row, outcome))
            kept += [(invoice, day)] * (outcome == "KEPT")
        known |= {invoice for invoice, _ in kept if invoice}
        last = max((day for day in (last, *(day for _, day in kept)) if day), default=None)
    rows = rows_like(spark, small, "bci_lines", [
        {"batch_seq": batch, "source_row": row, "source_file": f"b{batch}", "invoice_no": invoice,
         "work_date": day and str(day)} for batch, row, invoice, day in sheet])
    store = VersionStore(spark, str(tmp_path))
    spark.sparkContext.setJobGroup("landed lines", "")
    lines.apply_landed_rows(store, rows, 0)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("landed lines")
    spark.sparkContext.setJobGroup("", "")
    got = {tuple(r) for r in lines.line_outcomes(store).select(
        "batch_seq", "source_row", "outcome").collect()}
    assert got == want
    assert {outcome for *_, outcome in want} == {"KEPT", "TOO_OLD", "KNOWN_INVOICE"}
    assert len(jobs) < 2 * 40
