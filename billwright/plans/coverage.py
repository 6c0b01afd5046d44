"""Coverage schedule jobs bound to a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import coverage, work_items
from billwright.sources.tables import Tables


def unpivot_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage rows turned into one row per day with hours."""
    return coverage.unpivot_schedule(Tables(spark, tables_dir).coverage_sheet)


def schedule(t: Tables) -> DataFrame:
    return coverage.build_coverage_schedule(t.coverage_sheet, t.site_lookup)


def build_coverage_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily schedule rows with shift times per building post."""
    return schedule(Tables(spark, tables_dir))


def extract_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts of the coverage sheet."""
    return coverage.extract_posts(Tables(spark, tables_dir).coverage_sheet)


def building_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage hours and posts per building."""
    t = Tables(spark, tables_dir)
    return coverage.building_coverage_summary(t.coverage_sheet, schedule(t))


def schedule_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over the whole coverage schedule."""
    return coverage.schedule_totals(schedule(Tables(spark, tables_dir)))


def master_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly schedule of each position, with overnight-corrected durations."""
    t = Tables(spark, tables_dir)
    return work_items.master_schedule(t.work_items, t.work_entities, t.staff_snapshots)


def schedule_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule templates as stored."""
    t = Tables(spark, tables_dir)
    return work_items.schedule_templates(t.work_items, t.work_entities, t.staff_snapshots)


def assign_position_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position codes of all building posts."""
    t = Tables(spark, tables_dir)
    return work_items.assign_position_codes(t.coverage_sheet, t.work_items)


def build_position_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all building posts in the scheduling system."""
    t = Tables(spark, tables_dir)
    return work_items.build_position_ids(t.coverage_sheet, t.work_items)
