"""Further workforce items landed as JSON: schedule templates, position codes, one-off billing.

Items are delivered again when they change, so each job starts from the latest delivery of every
item. ``shift_template`` items say who works a position on which day of a week that starts on
Friday, ``position_code`` items how the billing system codes the posts of the coverage sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.amounts import parse_hours
from billwright.functions.clock import clock_minutes, span_minutes
from billwright.functions.text import blank_to_null
from billwright.operators.coverage import DAYS, first_post_rows
from billwright.operators.workforce import clients, current_employees, positions, regions

TEMPLATE = "shift_template"
POSITION_CODE = "position_code"
BILLING_ITEM = "billing_adhoc_item"

UNKNOWN_LOCATION, UNKNOWN_JOB, UNKNOWN_POSITION = "UNKNOWN", "XX00", "XX-XX"
# What the remarks of a post say about its kind of work; the first that fits counts.
CATEGORY_WORDS = (("002", ("special", "event")), ("001", ("temp", "one-time")))
DEFAULT_CATEGORY = "000"


def latest_items(items: DataFrame, entity_type: str, **fields: str) -> DataFrame:
    """The latest delivery of each item of a type, with the named JSON fields as columns.

    ``fields`` gives each column's JSON field and type, such as ``start="startTime string"``.
    A relation may be given as an id or as an object with an id.
    """
    own = items.where(F.col("entity_type") == entity_type).groupBy("entity_id").agg(
        F.max(F.struct("loaded_at", "payload_json")).alias("last"))
    record = F.try_parse_json("last.payload_json")

    def read(field: str, to_type: str) -> Column:
        value = F.try_variant_get(record, f"$.{field}", to_type)
        if to_type != "bigint":
            return value
        return F.coalesce(value, F.try_variant_get(record, f"$.{field}.id", to_type))

    return own.select("entity_id", F.col("last.loaded_at").alias("loaded_at"),
                      *[read(*spec.split()).alias(name) for name, spec in fields.items()])


def _templates(items: DataFrame, entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest templates with the names of their market, location, position and employee."""
    known = latest_items(
        items, TEMPLATE, position_id="position bigint", employee_id="employee bigint",
        start_day_index="startDayIndex int", end_day_index="endDayIndex int",
        starts_on="startDayLabel string", ends_on="endDayLabel string",
        start_time="startTime string", end_time="endTime string")
    uids = entities.where("entity_type = 'position'").select(
        F.col("entity_id").alias("position_id"), F.col("custom_id").alias("position_uid")
    ).dropDuplicates(["position_id"])
    places = clients(entities).select("client_id", F.col("client_name").alias("location"),
                                      "region_id")
    markets = regions(entities).select("region_id", F.col("region_name").alias("market"))
    employees = current_employees(snapshots).select("employee_id", "first_name", "last_name")
    minutes = clock_minutes("start_time"), clock_minutes("end_time")
    return (known.join(positions(entities).select("position_id", "position_name", "client_id"),
                       "position_id", "left")
            .join(uids, "position_id", "left").join(places, "client_id", "left")
            .join(markets, "region_id", "left").join(employees, "employee_id", "left")
            .withColumnRenamed("entity_id", "template_id")
            .withColumn("start_minute", minutes[0]).withColumn("end_minute", minutes[1]))


def schedule_templates(items: DataFrame, entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every schedule template as stored, by position and day.

    Day labels may disagree with the day numbers, and overnight shifts have negative hours.
    """
    return _templates(items, entities, snapshots).select(
        "template_id", "location", "position_uid", "position_name", "starts_on", "start_time",
        "end_time", ((F.col("end_minute") - F.col("start_minute")) / 60.0).alias("shift_hours"),
        "ends_on", "first_name", "last_name", "start_day_index", "end_day_index"
    ).orderBy("position_uid", "start_day_index", "template_id")


def master_schedule(items: DataFrame, entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The weekly schedule: who works each position from when to when, by position and day.

    Days are named by their numbers, 0 being Friday. A shift that ends at an earlier time than it
    starts runs into the next day.
    """
    days = F.array(*[F.lit(name) for _, name in DAYS])
    return _templates(items, entities, snapshots).select(
        "template_id", "market", "location", "position_uid", "position_name",
        F.get(days, "start_day_index").alias("start_day"), "start_time", "end_time",
        (span_minutes(F.col("start_minute"), F.col("end_minute")) / 60.0).alias("duration_hours"),
        F.get(days, "end_day_index").alias("end_day"), "first_name", "last_name",
        "start_day_index", "end_day_index"
    ).orderBy("position_uid", "start_day_index", "template_id")


def _code_items(items: DataFrame) -> DataFrame:
    return latest_items(
        items, POSITION_CODE, job="jobCode string", post_assignment="postAssignment string",
        assignment_code="postAssignmentCode string", post="post string", post_code="postCode string")


def _last_code(codes: DataFrame, names: list[str], code: str) -> DataFrame:
    """The last code delivered for each combination of names, which compare in any case."""
    filled = codes.where(F.col(code).isNotNull())
    for name in names:
        filled = filled.where(F.col(name).isNotNull())
    return filled.groupBy(*[F.upper(name).alias(f"{name}_matched") for name in names]).agg(
        F.max_by(code, F.struct("loaded_at", "entity_id")).alias(code))


def _with_code(posts: DataFrame, codes: DataFrame, names: list[str], code: str) -> DataFrame:
    known = _last_code(codes, names, code)
    same = [F.upper(posts[name]) == known[f"{name}_matched"] for name in names]
    return posts.join(known, same, "left").drop(*[f"{name}_matched" for name in names])


def assign_position_codes(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Every building post with its position code, such as ``B01001_FD-AR``.

    Assignments and posts are coded apart. A post without one of its codes stays, without a
    position code.
    """
    posts = first_post_rows(sheet, ["region", "service_area", "total_hours"])
    codes = _code_items(items)
    coded = _with_code(posts, codes, ["post_assignment"], "assignment_code")
    coded = _with_code(coded, codes, ["post"], "post_code")
    return coded.select(
        "post_key", "building_code", "post_assignment", "post", "assignment_code", "post_code",
        F.concat("building_code", F.lit("_"), "assignment_code", F.lit("-"), "post_code")
        .alias("position_code"), parse_hours("total_hours").alias("weekly_hours"), "region",
        "service_area")


def names_without_code(coded: DataFrame) -> DataFrame:
    """Assignments and posts that the code list lacks, with the number of posts they hold up."""
    missing = F.array(*[F.when(F.col(code).isNull(), F.struct(F.lit(kind).alias("kind"),
                                                              F.col(name).alias("name")))
                        for kind, name, code in (
                            ("assignment", "post_assignment", "assignment_code"),
                            ("post", "post", "post_code"))])
    return (coded.select(F.inline(F.array_compact(missing))).groupBy("kind", "name")
            .agg(F.count(F.lit(1)).alias("posts")))


def build_position_ids(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Every building post with its id in the scheduling system.

    The id joins location, job, kind of work, building and position, such as
    ``South Bay_J610_002_B01001_FD-AR``, with placeholders for what is unknown.
    """
    posts = first_post_rows(sheet, ["service_area", "remarks"])
    codes = _code_items(items)
    coded = _with_code(posts, codes, ["post_assignment", "post"], "job")
    coded = _with_code(coded, codes, ["post_assignment"], "assignment_code")
    coded = _with_code(coded, codes, ["post"], "post_code")
    category = F.lit(DEFAULT_CATEGORY)
    for code, words in reversed(CATEGORY_WORDS):
        category = F.when(F.lower("remarks").rlike("|".join(words)), code).otherwise(category)
    named = coded.select(
        "post_key", F.coalesce("service_area", F.lit(UNKNOWN_LOCATION)).alias("location"),
        F.coalesce("job", F.lit(UNKNOWN_JOB)).alias("job"), category.alias("category"),
        "building_code", F.coalesce(F.concat("assignment_code", F.lit("-"), "post_code"),
                                    F.lit(UNKNOWN_POSITION)).alias("position"))
    return named.select("post_key", "location", "job", "category", F.concat_ws(
        "_", "location", "job", "category", "building_code", "position").alias("position_id"))


def adhoc_billing_items(items: DataFrame, entities: DataFrame) -> DataFrame:
    """One-off billing items in their latest state; a credit has a negative quantity.

    ``account_custom_id`` and ``account_name`` are null for an account that isn't known.
    """
    billed = latest_items(
        items, BILLING_ITEM, account_id="account bigint", service_date="serviceDate string",
        quantity="quantity double", price="price double", bill_item="billItem string",
        description="description string", status="status string")
    accounts = entities.where("entity_type = 'client'").select(
        F.col("entity_id").alias("account_id"), F.col("custom_id").alias("account_custom_id"),
        F.try_variant_get(F.try_parse_json("payload_json"), "$.name", "string")
        .alias("account_name")).dropDuplicates(["account_id"])
    return billed.join(accounts, "account_id", "left").select(
        F.col("entity_id").alias("item_id"), "account_id", "account_custom_id", "account_name",
        F.substring(blank_to_null("service_date"), 1, 10).try_cast("date").alias("service_date"),
        "quantity", "price", "bill_item", "description", "status")
