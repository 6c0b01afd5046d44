"""Load jobs write their tables as committed versions and agree with the result queries."""

from pyspark.sql import functions as F

from billwright import jobs
from billwright.plans import coverage as coverage_plans
from billwright.plans import finance, invoicing, workforce
from billwright.sources.store import VersionStore
from billwright.sources.tables import read_table
from helpers import rows_like


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jobs_write_versions_matching_the_queries(spark, small, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    counts = {r["category"]: r["rows"] for r in
              jobs.run_invoice_lines(spark, small, store, 1).collect()}
    assert counts["KEPT"] == invoicing.load_invoice_lines(spark, small).count()
    assert {"NO_INVOICE_NUMBER", "UNKNOWN_INVOICE", "REPEAT"} <= set(counts)
    again = {r["category"]: r["rows"] for r in
             jobs.run_invoice_lines(spark, small, store, 2).collect()}
    assert again == counts
    assert store.read_version("invoice_lines", "lines", 2).count() == 0

    master = jobs.run_invoice_master(spark, small, store, 1)
    assert same(master, invoicing.merge_invoice_master(spark, small))
    jobs.run_invoice_master(spark, small, store, 2)
    assert store.read_version("invoice_master", "master", 1).count() == master.count()

    details = jobs.run_payments(spark, small, store, 1)
    assert details.count() == finance.load_payments(spark, small).count()
    assert jobs.run_payments(spark, small, store, 2).count() == 0
    assert store.read_version("payments", "headers", 1).count() > 0

    facts = jobs.run_shift_facts(spark, small, store, 1)
    assert facts.count() == workforce.load_shift_facts(spark, small).count()

    outcomes = jobs.run_employee_sync(spark, small, store, 1)
    assert outcomes.agg(F.sum("inserted")).first()[0] > 0
    assert jobs.run_attribution(spark, small, store, 1).count() > 0
    assert jobs.run_workforce_audit(spark, small, store, 1).count() >= 0
    assert same(jobs.run_coverage(spark, small, store, 1),
                coverage_plans.build_coverage_schedule(spark, small))
    split = {r["category"] for r in jobs.run_orphan_split(spark, small, store, 1).collect()}
    assert "LOADABLE" in split
    first = jobs.run_emailed_invoices(spark, small, store, 1)
    second = jobs.run_emailed_invoices(spark, small, store, 2)
    assert first.count() == second.count()
    assert {r[0] for r in second.select("action").distinct().collect()} == {"unchanged"}
    jobs.run_remittances(spark, small, store, 1)
    assert store.read_version("remittance_emails", "details", 1).count() > 0


def test_lines_sent_again_in_another_file_are_not_stored_twice(spark, small, tmp_path):
    def landed(name, bci):
        folder = str(tmp_path / name)
        feed.write.parquet(f"{folder}/invoice_feed.parquet")
        bci.write.parquet(f"{folder}/bci_lines.parquet")
        aus.write.parquet(f"{folder}/aus_lines.parquet")
        return folder

    feed = read_table(spark, small, "invoice_feed")
    aus = read_table(spark, small, "aus_lines").limit(0)
    week_1 = read_table(spark, small, "bci_lines")
    sent_again = week_1.withColumn("source_file", F.lit("sent_again.xlsx")).withColumn(
        "batch_seq", F.col("batch_seq") + 1000)
    changed = sent_again.where("source_row % 5 = 0").withColumn("emp_no", F.lit("999999"))
    store = VersionStore(spark, str(tmp_path / "store"))
    jobs.run_invoice_lines(spark, landed("week_1", week_1), store, 1)
    first = store.read_version("invoice_lines", "lines", 1)
    assert first.count() > 0

    jobs.run_invoice_lines(spark, landed("week_2", sent_again.where("source_row % 5 != 0").union(
        changed)), store, 2)
    second = store.read_version("invoice_lines", "lines", 2)
    assert second.count() > 0
    assert {r[0] for r in second.select(F.col("source_row") % 5).distinct().collect()} == {0}
    assert store.read_version("invoice_lines", "already_stored", 2).count() > 0


def test_a_backfill_goes_on_when_a_file_fails(spark, small, tmp_path):
    def land(name, df, parts=1):
        df.coalesce(parts).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))

    feed = rows_like(spark, small, "invoice_feed", [
        {"feed_kind": "EDI", "invoice_no": n, "source_file": "feed", "source_row": k,
         "batch_seq": 1} for k, n in enumerate(["1", "1", None, "2"])])
    aus = [{"invoice_no": n, "source_file": file, "source_row": k, "batch_seq": 1, "hours": "8",
            "employee_number": str(k)} for k, (file, n) in enumerate([
                ("x", "1"), ("x", "9"), ("x", " 2 "), ("y", "1-ORG"), ("y", None)])]
    land("invoice_feed", feed)
    land("aus_lines", rows_like(spark, small, "aus_lines", aus))
    land("bci_lines", rows_like(spark, small, "bci_lines", []))
    land("coverage_sheet", rows_like(spark, small, "coverage_sheet", [
        {"building_code": "B1", "source_row": 2}, {"building_code": " ", "source_row": 3}]))
    land("site_lookup", rows_like(spark, small, "site_lookup", []))
    # Not a Parquet file, as after a broken transfer.
    (tmp_path / "in" / "aus_lines.parquet" / "part-broken.parquet").write_bytes(b"PAR1 no rows")
    report = jobs.run_backfill(spark, str(tmp_path / "in"),
                               VersionStore(spark, str(tmp_path / "store")), 1)
    found = sorted(tuple(r)[:5] for r in report.collect())
    assert found == [("AUS", "part-broken.parquet", None, None, None), ("AUS", "x", 3, 2, 1),
                     ("AUS", "y", 2, 0, 2), ("COVERAGE", "coverage_sheet", 2, 1, 1),
                     ("MASTER", "feed", 4, 2, 2)]
    assert report.where("failure is not null").count() == 1
    stored = spark.read.parquet(str(tmp_path / "store" / "invoice_lines" / "lines"))
    assert stored.count() == 2


def test_reviewed_lines_and_position_codes_are_written(spark, small, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    counts = {r["outcome"]: r["rows"] for r in jobs.run_review_load(spark, small, store, 1).collect()}
    assert store.read_version("reviewed_lines", "lines", 1).count() == counts.get("LOADED", 0)
    assert sum(counts.values()) == read_table(spark, small, "aus_lines").count()
    jobs.run_position_codes(spark, small, store, 1)
    assert same(store.read_version("position_codes", "matches", 1),
                coverage_plans.assign_position_codes(spark, small))
