"""Load jobs that write their results: each run is one committed version in a store.

The functions in :mod:`billwright.plans` return result DataFrames; the jobs
here run the same operators and write every table the load keeps (results,
set-aside rows with their reason, and counts) as one version of a
:class:`~billwright.sources.store.VersionStore` on shared storage. Jobs that
also run as streams apply the landed table as a single batch through the
stream's batch function, so a batch load and a stream write the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.operators import (attribution, backfill, clock_files, coverage, lines, mail, merges,
                                  quality, work_items, workforce)
from billwright.plans import quality as quality_plans
from billwright.sources.store import VersionStore
from billwright.sources.tables import Tables, read_sheet, readable_files, table_path
from billwright.streaming import feeds, payments as payment_stream, shifts as shift_stream


def _counts(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def run_invoice_lines(spark: SparkSession, tables_dir: str, store: VersionStore,
                      version: int) -> DataFrame:
    """Load both line layouts (declared text schemas) and append new kept lines.

    Rows without an invoice number are quarantined, ``-ORG`` lines and lines
    of unknown invoices are set aside, and repeats across batches dropped,
    each into its own table. So are kept lines whose content an earlier
    version stored, whatever file they come from; the others are appended as
    this version. Returns the row count per category.
    """
    bci, aus = read_sheet(spark, tables_dir, "bci_lines"), read_sheet(spark, tables_dir, "aus_lines")
    return _store_lines(store, version, bci, aus, Tables(spark, tables_dir).invoice_feed)


def _store_lines(store: VersionStore, version: int, bci: DataFrame, aus: DataFrame,
                 feed: DataFrame) -> DataFrame:
    tagged = lines.line_set_asides(bci, aus, feed).persist()
    kept = tagged.where(F.col("category") == "KEPT").drop("category")
    stored = kept.where(F.lit(False))
    if store.latest_version("invoice_lines", before=version) is not None:
        stored = store.read_committed("invoice_lines", "lines").where(F.col("version") < version)
    content = [c for c in lines.LINE_COLUMNS if c not in lines.SOURCE_COLS]
    compared = merges.load_new_lines(stored, kept, content)
    is_stored = F.col("action") == "already_stored"
    store.write_version({
        "lines": compared.where(~is_stored).select(kept.columns),
        "already_stored": compared.where(is_stored).select(kept.columns),
        "quarantine": tagged.where(F.col("category") == "NO_INVOICE_NUMBER"),
        "org_lines": tagged.where(F.col("category") == "ORG_INVOICE"),
        "orphans": tagged.where(F.col("category") == "UNKNOWN_INVOICE"),
        "repeats": tagged.where(F.col("category") == "REPEAT"),
        "counts": _counts(tagged, "category"),
    }, "invoice_lines", version)
    tagged.unpersist()
    return store.read_version("invoice_lines", "counts", version)


def run_invoice_master(spark: SparkSession, tables_dir: str, store: VersionStore,
                       version: int) -> DataFrame:
    """Replay the feed into a new master version; the previous version stays as the copy.

    Repeated invoice rows within one file are written as rejects.
    """
    feeds.apply_feed_batch(store, Tables(spark, tables_dir).invoice_feed, version)
    return store.read_version(feeds.MASTER, "master", version)


def run_payments(spark: SparkSession, tables_dir: str, store: VersionStore,
                 version: int) -> DataFrame:
    """Load remittance sheets, skipping stored payment ids; headers, details and rejects
    are written together as one version."""
    payment_stream.apply_payment_batch(store, Tables(spark, tables_dir).remit_rows, version)
    return store.read_version(payment_stream.PAYMENTS, "details", version)


def run_shift_facts(spark: SparkSession, tables_dir: str, store: VersionStore,
                    version: int) -> DataFrame:
    """Placeholder employees first, then facts partitioned by billing period, rejects with a
    reason, the batch outcome and the last sync per table."""
    t = Tables(spark, tables_dir)
    shift_stream.apply_shift_batch(store, t.shift_records, version, t.work_entities,
                                   t.staff_snapshots)
    return shift_stream.final_facts(store)


def run_employee_sync(spark: SparkSession, tables_dir: str, store: VersionStore,
                      version: int) -> DataFrame:
    """Write the employee dimension as a new version with inserted, changed and unchanged
    counts per run."""
    snaps = Tables(spark, tables_dir).staff_snapshots
    outcomes = workforce.sync_outcomes(snaps)
    store.write_version({"dimension": workforce.employee_versions(snaps), "outcomes": outcomes},
                        "dim_employees", version)
    return outcomes


def run_attribution(spark: SparkSession, tables_dir: str, store: VersionStore,
                    version: int) -> DataFrame:
    """Write the attributed line table and the line count per attribution method."""
    t = Tables(spark, tables_dir)
    attributed = attribution.attribute_invoice_lines(
        lines.loadable_lines_wide(t.bci_lines, t.aus_lines, t.invoice_feed,
                                  attribution.LINE_EXTRAS), t.edi_extract, t.site_lookup).persist()
    counts = attribution.method_counts(attributed)
    store.write_version({"lines": attributed, "method_counts": counts}, "attributed_lines",
                        version)
    attributed.unpersist()
    return store.read_version("attributed_lines", "method_counts", version)


def run_workforce_audit(spark: SparkSession, tables_dir: str, store: VersionStore,
                        version: int) -> DataFrame:
    """Write the issue table of landed shifts and employees."""
    t = Tables(spark, tables_dir)
    issues = quality.audit_workforce_rows(t.shift_records, t.staff_snapshots)
    store.write_version({"issues": issues}, "data_quality_issues", version)
    return store.read_version("data_quality_issues", "issues", version)


def run_coverage(spark: SparkSession, tables_dir: str, store: VersionStore,
                 version: int) -> DataFrame:
    """Write the buildings, posts and daily schedule tables of the coverage sheet."""
    t = Tables(spark, tables_dir)
    _store_coverage(store, version, t.coverage_sheet, t.site_lookup)
    return store.read_version("coverage", "schedule", version)


def _store_coverage(store: VersionStore, version: int, sheet: DataFrame,
                    site_lookup: DataFrame) -> None:
    store.write_version({"buildings": coverage.coverage_buildings(sheet),
                         "posts": coverage.extract_posts(sheet),
                         "schedule": coverage.build_coverage_schedule(sheet, site_lookup)},
                        "coverage", version)


def run_orphan_split(spark: SparkSession, tables_dir: str, store: VersionStore,
                     version: int) -> DataFrame:
    """Write loadable, unknown-invoice and no-invoice-number line rows as separate tables."""
    t = Tables(spark, tables_dir)
    split = lines.split_orphan_lines(t.bci_lines, t.aus_lines, t.invoice_feed).persist()
    store.write_version({c.lower(): split.where(F.col("category") == c)
                         for c in ("LOADABLE", "UNKNOWN_INVOICE", "NO_INVOICE_NUMBER")}
                        | {"counts": _counts(split, "category")}, "line_categories", version)
    split.unpersist()
    return store.read_version("line_categories", "counts", version)


def run_hours_files(spark: SparkSession, tables_dir: str, store: VersionStore,
                    version: int) -> DataFrame:
    """Write the combined clock exports, their repeated shifts apart, and a summary."""
    combined = clock_files.combine_hours_files(Tables(spark, tables_dir).clock_exports).persist()
    store.write_version({"hours": combined, "repeated": combined.where("repeated"),
                         "summary": clock_files.hours_files_summary(combined)}, "clocked_hours",
                        version)
    combined.unpersist()
    return store.read_version("clocked_hours", "summary", version)


def run_emailed_invoices(spark: SparkSession, tables_dir: str, store: VersionStore,
                         version: int) -> DataFrame:
    """Upsert the e-mailed invoices into their table as a new version."""
    found = mail.track_emailed_invoices(Tables(spark, tables_dir).mail_messages)
    previous = store.latest_version("emailed_invoices", before=version)
    if previous is None:
        table = found.withColumn("action", F.lit("inserted"))
    else:
        stored = store.read_version("emailed_invoices", "invoices", previous).drop("action")
        table = merges.upsert_by_key(stored, found, ["invoice_no"],
                                     [c for c in found.columns if c != "invoice_no"])
    store.write_version({"invoices": table}, "emailed_invoices", version)
    return store.read_version("emailed_invoices", "invoices", version)


def run_scd2_repair(dimension: DataFrame, store: VersionStore, version: int) -> DataFrame:
    """Write the repaired employee dimension and the list of conflicting employee ids."""
    store.write_version({"dimension": workforce.repair_scd2(dimension),
                         "conflicts": workforce.snapshot_conflicts(dimension)},
                        "dim_employees_repaired", version)
    return store.read_version("dim_employees_repaired", "conflicts", version)


def run_remittances(spark: SparkSession, tables_dir: str, store: VersionStore,
                    version: int) -> DataFrame:
    """Write accepted remittance details and the messages rejected for a missing id or date."""
    rows = mail.remittance_rows(Tables(spark, tables_dir).mail_messages).persist()
    accepted = rows.where(F.col("reject_reason").isNull() & F.col("detail_no").isNotNull())
    rejected = rows.where(F.col("reject_reason").isNotNull()).select(
        "message_id", "reject_reason", "received_at").distinct()
    store.write_version({"details": accepted.drop("reject_reason"), "rejected": rejected},
                        "remittance_emails", version)
    rows.unpersist()
    return store.read_version("remittance_emails", "rejected", version)


def run_backfill(spark: SparkSession, tables_dir: str, store: VersionStore,
                 version: int) -> DataFrame:
    """Load a folder of past files: invoice masters first, then lines and coverage.

    A file that can't be read is left out and listed with its failure; the others load. Returns what
    became of every file.
    """
    kinds = {"invoice_feed": "MASTER", "bci_lines": "BCI", "aus_lines": "AUS",
             "coverage_sheet": "COVERAGE"}
    tables, failures = {}, []
    for name, kind in kinds.items():
        tables[name], failed = readable_files(spark, table_path(tables_dir, name))
        failures += [(kind, path.rsplit("/", 1)[-1], reason) for path, reason in failed]
    feed, bci, aus, sheet = tables.values()
    feeds.apply_feed_batch(store, feed, version)
    _store_lines(store, version, bci, aus, feed)
    _store_coverage(store, version, sheet, Tables(spark, tables_dir).site_lookup)
    failed = spark.createDataFrame(failures, "kind string, source_file string, failure string")
    outcomes = backfill.file_outcomes(feed, bci, aus, sheet).unionByName(
        failed, allowMissingColumns=True)
    store.write_version({"files": outcomes}, "backfill", version)
    return store.read_version("backfill", "files", version)


def run_review_load(spark: SparkSession, tables_dir: str, store: VersionStore,
                    version: int) -> DataFrame:
    """Write approved lines that aren't stored yet, and every reviewed line's outcome apart."""
    outcomes = quality_plans.apply_review_decisions(spark, tables_dir).persist()
    store.write_version({"lines": outcomes.where("outcome = 'LOADED'").drop("outcome"),
                         "outcomes": outcomes, "counts": _counts(outcomes, "outcome")},
                        "reviewed_lines", version)
    outcomes.unpersist()
    return store.read_version("reviewed_lines", "counts", version)


def run_position_codes(spark: SparkSession, tables_dir: str, store: VersionStore,
                       version: int) -> DataFrame:
    """Write the posts' codes for matching with the billing system, and the names without one."""
    t = Tables(spark, tables_dir)
    coded = work_items.assign_position_codes(t.coverage_sheet, t.work_items)
    store.write_version({"matches": coded, "without_code": work_items.names_without_code(coded)},
                        "position_codes", version)
    return store.read_version("position_codes", "without_code", version)


def run_clock_exports(spark: SparkSession, folder: str, store: VersionStore,
                      version: int) -> DataFrame:
    """Write the rows of all usable clock exports in a folder, and the rejected files apart."""
    rows, rejects = clock_files.read_exports(spark, folder)
    store.write_version({"hours": rows, "rejected": rejects}, "clock_exports", version)
    return store.read_version("clock_exports", "rejected", version)
