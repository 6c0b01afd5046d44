"""What became of every file of a backfill: its rows, those loaded and those left out.

All invoice masters count before any line, so a line finds its invoice whichever file holds it and
in whatever order the files were found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.text import blank_to_null
from billwright.operators.invoices import first_row_per_file, typed_feed
from billwright.operators.lines import load_invoice_lines

COVERAGE_FILE = "coverage_sheet"


def _per_file(kind: str | Column, table: DataFrame, read: int, loaded: int) -> DataFrame:
    return table.select((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
                        "source_file", F.lit(read).alias("read"), F.lit(loaded).alias("loaded"))


def file_outcomes(feed: DataFrame, bci: DataFrame, aus: DataFrame, sheet: DataFrame) -> DataFrame:
    """One row per kind and file, also for a file of which nothing loads.

    Of a master file the first row of each invoice loads, of a line file what the line load keeps,
    and of the coverage sheet the rows of a building.
    """
    coverage = sheet.select(F.lit("COVERAGE").alias("kind"), F.lit(COVERAGE_FILE)
                            .alias("source_file"), F.lit(1).alias("read"),
                            blank_to_null("building_code").isNotNull().cast("int").alias("loaded"))
    counted = [
        _per_file("MASTER", feed, 1, 0), _per_file("BCI", bci, 1, 0), _per_file("AUS", aus, 1, 0),
        _per_file("MASTER", first_row_per_file(typed_feed(feed)), 0, 1),
        _per_file(F.col("source"), load_invoice_lines(bci, aus, feed), 0, 1), coverage]
    totals = reduce(DataFrame.union, counted).groupBy("kind", "source_file").agg(
        F.sum("read").alias("rows_read"), F.sum("loaded").alias("rows_loaded"))
    return totals.withColumn("rows_rejected", F.col("rows_read") - F.col("rows_loaded"))
