"""Data-quality and summary jobs bound to a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import attribution, quality, review, summaries
from billwright.plans.invoicing import invoice_lines, invoice_lines_wide
from billwright.sources.tables import Tables

MEASURES = ("employee_id", "work_date", "pay_type", "hours", "amount_total", "batch_seq")


def _attributed(t: Tables) -> DataFrame:
    return attribution.attribute_invoice_lines(invoice_lines_wide(t, attribution.LINE_EXTRAS),
                                               t.edi_extract, t.site_lookup, extra=MEASURES)


def audit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule breaks of the unified lines."""
    return quality.audit_lines(invoice_lines(Tables(spark, tables_dir)))


def audit_workforce_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule breaks of landed shifts and employee snapshots."""
    t = Tables(spark, tables_dir)
    return quality.audit_workforce_rows(t.shift_records, t.staff_snapshots)


def classify_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated subcontractor line groups and their pattern."""
    return quality.classify_duplicates(Tables(spark, tables_dir).aus_lines)


def find_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of repeated invoice-employee-date keys of self-performed lines."""
    return quality.find_duplicate_keys(Tables(spark, tables_dir).bci_lines)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the invoice feed."""
    return quality.profile_invoice_feed(Tables(spark, tables_dir).invoice_feed)


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates of subcontractor lines under three keys."""
    return quality.profile_duplicates(Tables(spark, tables_dir).aus_lines)


def audit_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings on the building lookup, EDI extract and employee dimension."""
    t = Tables(spark, tables_dir)
    return quality.audit_dimensions(t.site_lookup, t.edi_extract, t.staff_snapshots)


def hours_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified lines in 50 bins of hours."""
    return quality.hours_histogram(invoice_lines(Tables(spark, tables_dir)))


def reconcile_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File against stored line counts per subcontractor invoice."""
    t = Tables(spark, tables_dir)
    return quality.reconcile_load_counts(t.aus_lines, invoice_lines(t))


def classify_missing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontractor file lines missing from the stored lines, classified."""
    t = Tables(spark, tables_dir)
    return quality.classify_missing_lines(t.aus_lines, invoice_lines(t))


def triage_missing_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing lines per invoice with a recommended action."""
    return quality.triage_missing_invoices(classify_missing_lines(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals per work date, source and pay type."""
    return summaries.daily_summary(invoice_lines(Tables(spark, tables_dir)))


def location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals per service area, business unit and source."""
    return summaries.location_summary(_attributed(Tables(spark, tables_dir)))


def employee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals per employee and source."""
    return summaries.employee_summary(invoice_lines(Tables(spark, tables_dir)))


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall and per-source line totals."""
    return summaries.line_totals(invoice_lines(Tables(spark, tables_dir)))


def weekly_org_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """-ORG invoice lines per week."""
    return summaries.weekly_org_summary(Tables(spark, tables_dir).aus_lines)


def top_emids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top EMIDs and largest subcontractor invoices."""
    return summaries.top_emids(_attributed(Tables(spark, tables_dir)))


def _reviewed(t: Tables) -> DataFrame:
    return review.cascade_review_decisions(review.lines_for_review(t.aus_lines),
                                           review.review_decisions(t.invoice_reviews))


def apply_review_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontracted lines with their invoice's decision and what a load makes of them."""
    t = Tables(spark, tables_dir)
    return review.apply_review_decisions(_reviewed(t), review.stored_lines(t.invoice_reviews))


def preview_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviewed lines are stored already, by decision, pattern and approved invoice."""
    t = Tables(spark, tables_dir)
    return review.preview_import(_reviewed(t), review.stored_lines(t.invoice_reviews),
                                 quality.classify_duplicates(t.aus_lines))


def load_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines loaded per source and batch, small employees and repeated keys."""
    return summaries.load_activity(invoice_lines(Tables(spark, tables_dir)))
