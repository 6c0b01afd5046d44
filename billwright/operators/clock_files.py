"""Exports of clocked hours, combined into one ordered set.

Export files overlap and their names don't follow their dates, so files are
ordered by the latest clock-in date they hold, and shifts that occur more than
once are marked for review instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwright.functions.text import strip_all
from billwright.operators.ordering import number_rows
from billwright.sources.files import read_csv_feed

EXPORT_DATE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

# Columns that every export file must have.
EXPORT_COLUMNS = {"ShiftId": "shift_id", "DateClockIn": "date_clock_in",
                  "DateClockOut": "date_clock_out"}


def read_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all export files in a folder, and the files rejected with a reason.

    Texts stay as written, but blank ones are null. Further columns are ignored.
    """
    rows, rejects = read_csv_feed(spark, folder, list(EXPORT_COLUMNS))
    texts = [F.when(strip_all(header) != "", F.col(header)).alias(column)
             for header, column in EXPORT_COLUMNS.items()]
    typed = rows.select(_file_name(F.col("source_file")).alias("source_file"), *texts)
    return (typed.withColumn("shift_id", strip_all("shift_id").try_cast("bigint")),
            rejects.withColumn("source_file", _file_name(F.col("source_file"))))


def _file_name(path: Column) -> Column:
    """The name at the end of a path that is spelled as in a URL."""
    return F.url_decode(F.replace(F.regexp_extract(path, "[^/]+$", 0), F.lit("+"), F.lit("%2B")))


def _export_date(text: str) -> Column:
    """A month-day-year text as a date; null for anything else."""
    parsed = F.try_to_timestamp(F.when(F.col(text).rlike(EXPORT_DATE), F.col(text)),
                                F.lit("M-d-yyyy"))
    return parsed.cast("date")


def combine_hours_files(exports: DataFrame) -> DataFrame:
    """Every exported row with its file's rank, its position and whether its shift is repeated."""
    rows = exports.select("source_file", "source_row", "shift_id",
                          _export_date("date_clock_in").alias("clock_in"),
                          _export_date("date_clock_out").alias("clock_out"))
    # One row per file, so a window over all of them stays small.
    ranks = rows.groupBy("source_file").agg(F.max("clock_in").alias("latest")).select(
        "source_file", F.row_number().over(Window.orderBy(
            F.desc_nulls_last("latest"), "source_file")).alias("file_rank"))
    repeats = (rows.groupBy("shift_id").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("source_file")).alias("files"))
        .where("n > 1").select("shift_id", F.array_join("files", ",").alias("files")))
    placed = number_rows(rows.join(ranks, "source_file"),
                         [F.col("file_rank"), F.col("source_row")])
    return placed.join(repeats, "shift_id", "left").select(
        "position", "file_rank", "source_file", "source_row", "shift_id", "clock_in", "clock_out",
        F.col("files").isNotNull().alias("repeated"), "files")


def hours_files_summary(combined: DataFrame) -> DataFrame:
    """One row: files, rows, distinct shifts, first and last clock-in date, repeated rows."""
    return combined.agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shift_id").alias("shifts"), F.min("clock_in").alias("first_date"),
        F.max("clock_in").alias("last_date"), F.count_if("repeated").alias("repeated_rows"))
