"""Weekly coverage request sheets: posts, daily schedules and coverage totals.

The sheet is wide: one row per building post with a coverage text and an
hours text for each day from Friday to Thursday. ``unpivot_schedule`` turns
the seven pairs into rows with ``inline``; ``parse_coverage`` reads shift
times out of the coverage text with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.amounts import HOURS, parse_hours
from billwright.functions.text import blank_to_null, strip_all

# Sheet day columns in week order; day 0 is Friday.
DAYS = [("fri", "Friday"), ("sat", "Saturday"), ("sun", "Sunday"), ("mon", "Monday"),
        ("tue", "Tuesday"), ("wed", "Wednesday"), ("thu", "Thursday")]

_RANGE = r"(\d{1,2}):(\d{2})\s*-\s*(\d{1,2}):(\d{2})"
ALL_DAY_TEXT = "00:00 - 24:00"
MIDNIGHT_TEXT = "00:00 - 00:00"


def post_key(building_code: Column, post_id: Column) -> Column:
    """``building_post`` key; a missing post id is 0."""
    return F.concat_ws("_", strip_all(building_code),
                       F.coalesce(blank_to_null(post_id), F.lit("0")))


def unpivot_schedule(sheet: DataFrame) -> DataFrame:
    """One row per sheet row and day with positive hours."""
    days = F.array(*[F.struct(F.lit(i).alias("day_index"), F.lit(name).alias("day_name"),
                              strip_all(F.col(f"{d}_cov")).alias("coverage_text"),
                              parse_hours(f"{d}_hours").alias("hours"))
                     for i, (d, name) in enumerate(DAYS)])
    rows = sheet.select("source_row", strip_all("building_code").alias("building_code"),
                        blank_to_null("post_id").alias("post_id"), F.inline(days))
    return rows.where(F.col("hours") > 0).select(
        "source_row", F.col("day_index").cast("int").alias("day_index"), "day_name",
        "building_code", "post_id", "coverage_text", F.col("hours").cast(HOURS).alias("hours"))


def parse_coverage(text: Column, hours: Column) -> Column:
    """Struct of start_time, end_time, shift_count and all_day from a coverage text."""
    t = F.coalesce(text, F.lit(""))
    none = text.isNull() | (strip_all(text) == "0")
    all_day = F.instr(t, ALL_DAY_TEXT) > 0
    all_day = all_day | ((F.instr(t, MIDNIGHT_TEXT) > 0) & (hours == 24))
    count = F.size(F.regexp_extract_all(t, F.lit(_RANGE), 0))
    hh = lambda i: F.lpad(F.regexp_extract(t, _RANGE, i), 2, "0")
    start = F.when(count > 0, F.concat(hh(1), F.lit(":"), F.regexp_extract(t, _RANGE, 2)))
    end = F.when(count > 0, F.concat(hh(3), F.lit(":"), F.regexp_extract(t, _RANGE, 4)))
    null_s = F.lit(None).cast("string")
    return (F.when(none, F.struct(null_s.alias("start_time"), null_s.alias("end_time"),
                                  F.lit(0).alias("shift_count"), F.lit(False).alias("all_day")))
            .when(all_day, F.struct(F.lit("00:00").alias("start_time"),
                                    F.lit("24:00").alias("end_time"),
                                    F.lit(1).alias("shift_count"), F.lit(True).alias("all_day")))
            .otherwise(F.struct(start.alias("start_time"), end.alias("end_time"),
                                count.cast("int").alias("shift_count"),
                                F.coalesce((hours == 24) & (start == "00:00"), F.lit(False))
                                .alias("all_day"))))


def build_coverage_schedule(sheet: DataFrame, site_lookup: DataFrame) -> DataFrame:
    """One schedule row per building post and day with shift times."""
    days = unpivot_schedule(sheet)
    codes = site_lookup.select(F.upper(blank_to_null("building_code")).alias("_code")) \
        .where(F.col("_code").isNotNull()).distinct()
    parsed = days.withColumn("p", parse_coverage(F.col("coverage_text"), F.col("hours")))
    out = parsed.join(codes, F.upper("building_code") == F.col("_code"), "left")
    return out.select(
        "source_row", "day_index", "day_name", "building_code",
        post_key(F.col("building_code"), F.col("post_id")).alias("post_key"), "hours",
        F.col("p.start_time").alias("start_time"), F.col("p.end_time").alias("end_time"),
        F.col("p.shift_count").cast("int").alias("shift_count"),
        F.col("p.all_day").alias("all_day"), F.col("_code").isNotNull().alias("known_building"))


def first_post_rows(sheet: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Distinct posts with attributes from their first sheet row, and ``extra`` ones on request."""
    names = ["building_code", "building_name", "post_assignment", "post", *extra]
    rows = sheet.select(post_key(F.col("building_code"), F.col("post_id")).alias("post_key"),
                        "source_row", *[blank_to_null(c).alias(c) for c in names])
    rows = rows.withColumn("post", F.coalesce("post", F.lit("Unknown")))
    return rows.groupBy("post_key").agg(F.min(F.struct("source_row", *names)).alias("first"),
                                        F.count(F.lit(1)).alias("row_count")).select(
        "post_key", *[F.col(f"first.{c}").alias(c) for c in names], "row_count")


def extract_posts(sheet: DataFrame) -> DataFrame:
    """Distinct posts with attributes from their first sheet row."""
    return first_post_rows(sheet)


def coverage_buildings(sheet: DataFrame) -> DataFrame:
    """Distinct buildings of the sheet with their first row's name, address and area."""
    rows = sheet.select(strip_all("building_code").alias("building_code"), "source_row",
                        *[blank_to_null(c).alias(c) for c in
                          ["building_name", "building_address", "service_area", "region",
                           "zip_code"]])
    return rows.groupBy("building_code").agg(F.min(F.struct(
        "source_row", "building_name", "building_address", "service_area", "region", "zip_code"))
        .alias("f")).select("building_code", "f.building_name", "f.building_address",
                            "f.service_area", "f.region", "f.zip_code")


def building_coverage_summary(sheet: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per building: weekly hours, posts, all-week posts and mean hours per post."""
    per_post = schedule.groupBy("building_code", "post_key").agg(
        F.count_distinct(F.when(F.col("all_day"), F.col("day_index"))).alias("_all_days"))
    posts = per_post.groupBy("building_code").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("_all_days") == 7)
        .alias("all_week_posts"))
    hours = schedule.groupBy("building_code").agg(
        F.sum("hours").cast("decimal(20,2)").alias("weekly_hours"))
    buildings = sheet.select(strip_all("building_code").alias("building_code")).distinct()
    out = buildings.join(hours, "building_code", "left").join(posts, "building_code", "left")
    weekly = F.coalesce("weekly_hours", F.lit(0).cast("decimal(20,2)"))
    n = F.coalesce("posts", F.lit(0)).cast("bigint")
    return out.select("building_code", weekly.alias("weekly_hours"), n.alias("posts"),
                      F.coalesce("all_week_posts", F.lit(0)).cast("bigint").alias("all_week_posts"),
                      F.when(n > 0, weekly.cast("double") / n).alias("mean_post_hours"))


def schedule_totals(schedule: DataFrame) -> DataFrame:
    """Whole-schedule totals: weekly hours, all-day rows and posts, mean daily hours per post."""
    per_post = schedule.groupBy("post_key").agg(
        F.avg(F.col("hours").cast("double")).alias("_mean"),
        F.max(F.col("all_day").cast("int")).alias("_has_all_day"),
        F.sum("hours").alias("_hours"), F.count_if("all_day").alias("_all_day_rows"))
    return per_post.agg(
        F.sum("_hours").cast("decimal(20,2)").alias("weekly_hours"),
        F.sum("_all_day_rows").cast("bigint").alias("all_day_rows"),
        F.count_if(F.col("_has_all_day") == 1).alias("all_day_posts"),
        F.avg("_mean").alias("mean_daily_hours"))
