"""Landed file classification by name, then by the headers the file fills.

A file's headers are the sheet columns holding at least one value in that
file, found with one aggregation per landed table (grouped by file, so the
work spreads by file). The name test runs first: payment (Excel names),
BCI, AUS, Release, Add-On, EDI, SCR. Then the header test: payment (four of
six remittance headers), AUS, BCI, SCR, and an invoice feed, EDI by default.
``edi`` and ``scr`` match as whole name tokens, and both header spellings
of the self-performed layout are accepted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

META_COLUMNS = {"batch_seq", "source_file", "source_row"}

# Remittance headers; four of the six mark a payment sheet.
PAYMENT_HEADERS = ["payment id", "payment date", "payment amount", "invoice id", "gross amount",
                   "net amount"]
INVOICE_NUMBER_HEADERS = ["invoice number", "invoice no", "invoice no."]
PERSON_HEADERS = ["employee last name", "employee first name", "employee mi", "first", "last"]
EMPLOYEE_NUMBER_HEADERS = ["emp no", "employee number"]
# An Excel file is a payment sheet if its name says so.
PAYMENT_NAME = r"(payment|remittance).*\.xlsx?$"
COVERAGE_NAME_WORDS = ("scr",)


def file_headers(table: DataFrame, table_name: str) -> DataFrame:
    """One row per landed file of ``table``: rows, first batch and the headers it fills.

    ``feed_kinds`` lists the kinds that the rows of a feed sheet state themselves.
    """
    cols = [c for c in table.columns if c not in META_COLUMNS]
    filled = [F.max(F.col(c).isNotNull()).alias(c) for c in cols]
    stated = F.col("feed_kind") if "feed_kind" in cols else F.lit(None).cast("string")
    per_file = table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                                F.min("batch_seq").alias("first_batch"),
                                                F.array_sort(F.collect_set(stated))
                                                .alias("feed_kinds"), *filled)
    named = F.array(*[F.when(F.col(c), F.lit(c.replace("_", " "))) for c in cols])
    return per_file.select("source_file", F.lit(table_name).alias("source_table"), "rows",
                           "first_batch",
                           F.array_sort(F.filter(named, lambda x: x.isNotNull())).alias("headers"),
                           "feed_kinds")


def _has(headers: Column, names) -> Column:
    return F.exists(headers, lambda h: h.isin(*names))


def _contains(headers: Column, *parts: str) -> Column:
    return F.exists(headers, lambda h: reduce(lambda a, b: a & b, [F.instr(h, p) > 0
                                                                   for p in parts]))


def classify_files(manifest: DataFrame,
                   coverage_words: tuple[str, ...] = COVERAGE_NAME_WORDS) -> DataFrame:
    """Kind of each landed file and what decided it: its rows, its name or its headers.

    A feed sheet whose rows state several kinds lists them all.
    """
    name = F.lower(F.col("source_file"))
    tokens = F.split(name, r"[^a-z0-9]+")
    has_token = lambda t: F.array_contains(tokens, t)
    by_rows = F.when(F.size("feed_kinds") > 0, F.array_join("feed_kinds", ","))
    by_name = (F.when(name.rlike(PAYMENT_NAME), F.lit("payment"))
               .when((F.instr(name, "tlm_bci") > 0) | name.startswith("bci"), F.lit("BCI"))
               .when((F.instr(name, "aus_invoice") > 0) | name.startswith("aus"), F.lit("AUS"))
               .when(F.instr(name, "release") > 0, F.lit("Release"))
               .when(F.exists(F.array(*[F.lit(k) for k in ["addon", "add-on", "add_on"]]),
                              lambda k: F.instr(name, k) > 0), F.lit("Add-On"))
               .when(has_token("edi"), F.lit("EDI"))
               .when(F.arrays_overlap(tokens, F.array(*map(F.lit, coverage_words))), F.lit("SCR")))
    h = F.col("headers")
    payment_hits = F.size(F.filter(h, lambda x: x.isin(*PAYMENT_HEADERS)))
    invoice_no = _has(h, INVOICE_NUMBER_HEADERS)
    by_headers = (F.when(payment_hits >= 4, F.lit("payment"))
                  .when(_has(h, ["employee name"]) & invoice_no &
                        ~_has(h, ["first", "last"]), F.lit("AUS"))
                  .when(_has(h, PERSON_HEADERS) & invoice_no & _has(h, EMPLOYEE_NUMBER_HEADERS),
                        F.lit("BCI"))
                  .when(_has(h, ["building code", "gl loc"]) & _has(h, ["service area"]),
                        F.lit("SCR"))
                  .when(invoice_no & _contains(h, "release"), F.lit("Release"))
                  .when(invoice_no & (_contains(h, "add on") | _contains(h, "addon")),
                        F.lit("Add-On"))
                  .when(invoice_no & ~_has(h, ["employee number", "employee name", "first",
                                               "last"]), F.lit("EDI")))
    return manifest.select(
        "source_file", "source_table", "rows", "first_batch",
        F.array_join("headers", ",").alias("headers"),
        F.coalesce(by_rows, by_name, by_headers, F.lit("Unknown")).alias("kind"),
        F.when(by_rows.isNotNull(), F.lit("rows")).when(by_name.isNotNull(), F.lit("name")).when(by_headers.isNotNull(), F.lit("headers"))
        .otherwise(F.lit("none")).alias("decided_by"))
