"""Landed-file classification bound to a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import backfill, files
from billwright.sources.tables import Tables

CLASSIFIED_TABLES = ["bci_lines", "aus_lines", "invoice_feed", "remit_rows"]


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of every landed sheet file, from its name and the headers it fills."""
    t = Tables(spark, tables_dir)
    manifests = [files.file_headers(t.table(n), n) for n in CLASSIFIED_TABLES]
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    return files.classify_files(manifest)


def backfill_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every past file: rows read, loaded and rejected."""
    t = Tables(spark, tables_dir)
    return backfill.file_outcomes(t.invoice_feed, t.bci_lines, t.aus_lines, t.coverage_sheet)
