"""Invoice-side jobs bound to a landing folder.

Each function takes a session and the folder holding the landed tables and
returns the result DataFrame, lazily: nothing runs until the caller writes or
collects it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import invoices, lines, normalize, search, summaries
from billwright.sources.tables import Tables

SHEETS_WITH_TEXT = ["invoice_feed", "edi_extract", "bci_lines", "aus_lines", "remit_rows"]


def _sheets(t: Tables, names=SHEETS_WITH_TEXT) -> dict[str, DataFrame]:
    return {n: t.table(n) for n in names}


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of the sheets and the date it parses to."""
    return normalize.normalize_dates(_sheets(Tables(spark, tables_dir)))


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct money or number text with its line and payment values."""
    return normalize.normalize_amounts(_sheets(Tables(spark, tables_dir)))


def normalize_payment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct payment id text and its normalized id."""
    return normalize.normalize_payment_ids(Tables(spark, tables_dir).remit_rows)


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct clock text of the line sheets as a clock and minutes."""
    return normalize.normalize_times(_sheets(Tables(spark, tables_dir), ["bci_lines", "aus_lines"]))


def flag_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each subcontractor employee name names a company."""
    return normalize.flag_company_names(Tables(spark, tables_dir).aus_lines)


def split_person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontractor employee names split into last, first and initial."""
    return normalize.split_person_names(Tables(spark, tables_dir).aus_lines)


def classify_pay_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pay description and its unified pay type."""
    return normalize.classify_pay_types(Tables(spark, tables_dir).aus_lines)


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The self-performed line sheet, trimmed, placeholders nulled, empty rows dropped."""
    return normalize.clean_table(Tables(spark, tables_dir).bci_lines)


def flag_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers with revision letters and their base numbers."""
    return invoices.flag_revisions(Tables(spark, tables_dir).invoice_feed)


def link_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original and revised invoice pairs present in the feeds."""
    return invoices.link_revisions(Tables(spark, tables_dir).invoice_feed)


def find_capital_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital-project invoices with their project numbers."""
    return invoices.find_capital_invoices(Tables(spark, tables_dir).invoice_feed)


def merge_invoice_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice master replayed from every feed row."""
    return invoices.merge_invoice_master(Tables(spark, tables_dir).invoice_feed)


def invoice_lines(t: Tables) -> DataFrame:
    return lines.load_invoice_lines(t.bci_lines, t.aus_lines, t.invoice_feed)


def invoice_lines_wide(t: Tables, extras: Sequence[str] = lines.LINE_EXTRAS) -> DataFrame:
    return lines.loadable_lines_wide(t.bci_lines, t.aus_lines, t.invoice_feed, extras)


def load_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified, typed invoice-line table."""
    return invoice_lines(Tables(spark, tables_dir))


def reconcile_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice headers against the sum of their lines: MATCH, MISMATCH or MISSING_DETAILS."""
    t = Tables(spark, tables_dir)
    return invoices.reconcile_invoice_totals(invoices.merge_invoice_master(t.invoice_feed),
                                             invoice_lines(t))


def top_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten invoices whose header and lines differ the most."""
    return invoices.top_discrepancies(reconcile_invoice_totals(spark, tables_dir))


def invoice_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice and source: employees, lines, hours, amount and header gap."""
    t = Tables(spark, tables_dir)
    return invoices.invoice_line_summary(invoices.merge_invoice_master(t.invoice_feed),
                                         invoice_lines(t))


def service_area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice totals per service area of the master."""
    return invoices.service_area_summary(merge_invoice_master(spark, tables_dir))


def invoice_worklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest invoices and unreleased invoices."""
    return invoices.invoice_worklists(merge_invoice_master(spark, tables_dir))


def split_orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw line rows split into loadable, unknown-invoice and no-number sets."""
    t = Tables(spark, tables_dir)
    return lines.split_orphan_lines(t.bci_lines, t.aus_lines, t.invoice_feed)


def unify_bci_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-performed lines, one row per non-zero pay bucket."""
    return lines.unify_bci_buckets(Tables(spark, tables_dir).bci_lines)


def bucket_aus_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontracted hours spread into regular, overtime and holiday columns."""
    return lines.bucket_aus_hours(Tables(spark, tables_dir).aus_lines)


def split_org_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontracted ``-ORG`` invoices set aside with their totals."""
    return lines.split_org_invoices(Tables(spark, tables_dir).aus_lines)


def derive_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line id, display name and location key of each unified line."""
    return lines.derive_line_keys(invoice_lines_wide(Tables(spark, tables_dir)))


def search_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices of 1000 or more that mention "north", with their lines' totals."""
    t = Tables(spark, tables_dir)
    return search.search_invoices(invoices.merge_invoice_master(t.invoice_feed), invoice_lines(t))


def top_buildings_and_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings with most ledger combinations and the largest stored invoices."""
    t = Tables(spark, tables_dir)
    return search.top_buildings_and_invoices(t.edi_extract, t.invoice_reviews)


def invoice_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest invoices with line counts, sources, customer and unit."""
    t = Tables(spark, tables_dir)
    return summaries.invoice_overview(invoices.merge_invoice_master(t.invoice_feed),
                                      invoice_lines_wide(t))
