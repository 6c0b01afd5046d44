"""Workforce entities and the versioned employee dimension.

Regions, clients and positions land as JSON documents; relations may be
given as a bare id or as an object with an id. Employees arrive as snapshots
from successive sync runs and become a type 2 dimension: one row per
employee version with ``[valid_from, valid_to)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.text import blank_to_null, strip_all

DEFAULT_CONTRACT_KEYWORD = "Contract West"
HEADCOUNT_KEYWORD = "Contract"

# Fields whose change opens a new employee version.
EMPLOYEE_TRACKED = ["custom_id", "first_name", "last_name", "email", "phone", "status", "region_id"]

ENTITY_COLUMNS = ["entity_type", "entity_id", "custom_id", "name", "status", "time_zone", "address",
                  "region_id", "parent_region_id", "company", "client_id", "position_type",
                  "holiday_mode", "holiday_multiplier", "holiday_rate"]


def _get(v, path: str, to_type: str):
    return F.try_variant_get(v, path, to_type)


def _relation_id(v, field: str):
    """A relation given as an id or as an object with an id."""
    return F.coalesce(_get(v, f"$.{field}", "bigint"), _get(v, f"$.{field}.id", "bigint"))


def entity_details(entities: DataFrame) -> DataFrame:
    """Typed entity fields, including holiday group, parent account and parent name."""
    v = F.try_parse_json("payload_json")
    t = F.col("entity_type")
    text = lambda path: blank_to_null(_get(v, path, "string"))
    street = text("$.address")
    tail = F.concat_ws(" ", text("$.state"), text("$.zip"))
    tail = F.when(tail == "", F.lit(None)).otherwise(tail)
    address = F.concat_ws(", ", street, text("$.city"), tail)
    address = F.when(address == "", F.lit(None)).otherwise(address)
    only = lambda kind, c: F.when(t == kind, c)
    return entities.select(
        "entity_type", "entity_id", "custom_id",
        _get(v, "$.name", "string").alias("name"),
        _get(v, "$.status", "string").alias("status"),
        only("client", _get(v, "$.timeZone", "string")).alias("time_zone"),
        only("client", address).alias("address"),
        _relation_id(v, "region").alias("region_id"),
        only("region", _relation_id(v, "parentRegion")).alias("parent_region_id"),
        only("region", F.coalesce(_get(v, "$.company", "string"), _get(v, "$.name", "string")))
        .alias("company"),
        only("position", _relation_id(v, "account")).alias("client_id"),
        only("position", _get(v, "$.type", "string")).alias("position_type"),
        only("position", _get(v, "$.holiday", "string")).alias("holiday_mode"),
        only("position", _get(v, "$.holidayMultiplier", "double")).alias("holiday_multiplier"),
        only("position", _get(v, "$.holidayRate", "double")).alias("holiday_rate"),
        only("position", _get(v, "$.holidayGroup", "string")).alias("holiday_group"),
        only("client", _relation_id(v, "parentAccount")).alias("parent_account"),
        only("region", _get(v, "$.parentRegion.name", "string")).alias("parent_object_name"),
    ).dropDuplicates(["entity_type", "entity_id"])


def flatten_entities(entities: DataFrame) -> DataFrame:
    """Regions, clients and positions as typed columns."""
    return entity_details(entities).select(*ENTITY_COLUMNS)


def positions(entities: DataFrame) -> DataFrame:
    d = entity_details(entities).where(F.col("entity_type") == "position")
    return d.select(F.col("entity_id").alias("position_id"), F.col("name").alias("position_name"),
                    "client_id", "holiday_mode", "holiday_multiplier", "holiday_rate",
                    "holiday_group")


def clients(entities: DataFrame) -> DataFrame:
    d = entity_details(entities).where(F.col("entity_type") == "client")
    return d.select(F.col("entity_id").alias("client_id"), F.col("name").alias("client_name"),
                    "time_zone", "region_id", "parent_account")


def regions(entities: DataFrame) -> DataFrame:
    """Regions with the name of their parent (object name, else the parent entity's name)."""
    d = entity_details(entities).where(F.col("entity_type") == "region")
    parents = d.select(F.col("entity_id").alias("_pid"), F.col("name").alias("_pname"))
    r = d.join(parents, d["parent_region_id"] == parents["_pid"], "left")
    return r.select(F.col("entity_id").alias("region_id"), F.col("name").alias("region_name"),
                    "company", "parent_region_id",
                    F.coalesce("parent_object_name", "_pname").alias("parent_region_name"))


def scope_regions(entities: DataFrame, keyword: str = DEFAULT_CONTRACT_KEYWORD) -> DataFrame:
    """Regions under the contract keyword with their level and their clients."""
    k = keyword.lower()
    r = regions(entities)
    own = (F.instr(F.lower(F.coalesce("company", F.lit(""))), k) > 0) | \
          (F.instr(F.lower(F.coalesce("region_name", F.lit(""))), k) > 0)
    parent = F.instr(F.lower(F.coalesce("parent_region_name", F.lit(""))), k) > 0
    level = F.when(own, F.lit(1)).when(parent, F.lit(2))
    scoped = r.withColumn("level", level).where(F.col("level").isNotNull())
    c = clients(entities).select("client_id", F.col("region_id").alias("_rid"))
    return scoped.join(c, scoped["region_id"] == c["_rid"], "left").select(
        "region_id", "region_name", F.col("level").cast("int").alias("level"), "client_id")


def typed_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per employee and run, with the tracked fields in stored form."""
    phone = F.coalesce(blank_to_null("primary_phone"), F.col("phone"))
    return snapshots.select(
        "employee_id", "batch_seq", "synced_at", "custom_id", "first_name", "last_name", "email",
        phone.alias("phone"), "status",
        F.coalesce(F.col("region_id"), F.col("region.id")).alias("region_id"),
    ).dropDuplicates(["employee_id", "batch_seq"])


def _tracked_key():
    return F.to_json(F.struct(*[strip_all(F.col(c).cast("string")).alias(c)
                                for c in EMPLOYEE_TRACKED]))


def employee_versions(snapshots: DataFrame) -> DataFrame:
    """Type 2 employee dimension: a new version whenever a tracked field changes.

    Fields compare as trimmed text with nulls equal; A, B, A is three
    versions. Each employee has one row per run, so the window over an
    employee is bounded by the number of runs.
    """
    runs = typed_snapshots(snapshots).withColumn("_key", _tracked_key())
    w = Window.partitionBy("employee_id").orderBy("batch_seq")
    changed = F.lag("_key").over(w).isNull() | (F.lag("_key").over(w) != F.col("_key"))
    runs = runs.withColumn("_new", changed.cast("int"))
    runs = runs.withColumn("version_no", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    first = F.min(F.struct("batch_seq", "synced_at", *EMPLOYEE_TRACKED)).alias("f")
    v = runs.groupBy("employee_id", "version_no").agg(first, F.max("batch_seq")
                                                      .alias("last_seen_batch"))
    vw = Window.partitionBy("employee_id").orderBy("version_no")
    out = v.select("employee_id", "version_no", *[F.col(f"f.{c}").alias(c) for c in EMPLOYEE_TRACKED],
                   F.col("f.synced_at").alias("valid_from"), "last_seen_batch")
    out = out.withColumn("valid_to", F.lead("valid_from").over(vw))
    return out.select("employee_id", "version_no", *EMPLOYEE_TRACKED, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), "last_seen_batch")


def employee_run_outcomes(snapshots: DataFrame) -> DataFrame:
    """Per employee and run: inserted (first seen), changed (new version) or unchanged."""
    runs = typed_snapshots(snapshots).withColumn("_key", _tracked_key())
    w = Window.partitionBy("employee_id").orderBy("batch_seq")
    prev = F.lag("_key").over(w)
    outcome = (F.when(prev.isNull(), F.lit("inserted"))
               .when(prev != F.col("_key"), F.lit("changed")).otherwise(F.lit("unchanged")))
    return runs.select("employee_id", "batch_seq", "region_id", outcome.alias("outcome"))


def sync_outcomes(snapshots: DataFrame) -> DataFrame:
    """Per run: employees inserted (first seen), changed (new version) and unchanged."""
    return (employee_run_outcomes(snapshots).groupBy("batch_seq")
            .pivot("outcome", ["inserted", "changed", "unchanged"]).agg(F.count(F.lit(1)))
            .na.fill(0))


def current_employees(snapshots: DataFrame) -> DataFrame:
    return employee_versions(snapshots).where("is_current")


def repair_scd2(dimension: DataFrame) -> DataFrame:
    """Close all but the latest of several current rows per employee at the next row's start.

    ``dimension`` has employee_id, surrogate, valid_from, valid_to, is_current.
    Rows of employees with one current row are returned unchanged.
    """
    cur = dimension.where("is_current")
    conflicts = cur.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= 2).select("employee_id", F.lit(True).alias("was_conflict"))
    w = Window.partitionBy("employee_id").orderBy("valid_from", "surrogate")
    fixed = (cur.join(conflicts, "employee_id")
             .withColumn("_next", F.lead("valid_from").over(w))
             .select("employee_id", "surrogate", "valid_from",
                     F.when(F.col("_next").isNotNull(), F.col("_next"))
                     .otherwise(F.col("valid_to")).alias("valid_to"),
                     F.col("_next").isNull().alias("is_current"), "was_conflict"))
    untouched = dimension.join(fixed.select("employee_id", "surrogate"),
                               ["employee_id", "surrogate"], "left_anti") \
        .join(conflicts, "employee_id", "left") \
        .select("employee_id", "surrogate", "valid_from", "valid_to", "is_current",
                F.coalesce("was_conflict", F.lit(False)).alias("was_conflict"))
    return fixed.unionByName(untouched)


def add_stub_employees(shifts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """ACTIVE placeholder employees for ids seen in shifts but absent from the employee data."""
    known = snapshots.select("employee_id").distinct()
    unknown = shifts.join(known, "employee_id", "left_anti")
    return unknown.groupBy("employee_id").agg(
        F.count_distinct("shift_id").alias("shift_count"),
        F.min("loaded_at").alias("first_seen")).select(
        "employee_id", F.lit("ACTIVE").alias("status"), F.lit("Unknown").alias("first_name"),
        F.col("employee_id").cast("string").alias("last_name"), "shift_count", "first_seen")


def region_headcount(snapshots: DataFrame, entities: DataFrame,
                     keyword: str = HEADCOUNT_KEYWORD) -> DataFrame:
    """Current employees per region whose parent (or own company, for a top region) names the keyword."""
    r = regions(entities)
    label = F.when(F.col("parent_region_id").isNotNull(), F.col("parent_region_name")) \
        .otherwise(F.col("company"))
    scoped = r.where(F.instr(F.lower(F.coalesce(label, F.lit(""))), keyword.lower()) > 0) \
        .select("region_id", "region_name")
    emp = current_employees(snapshots)
    return emp.join(scoped, "region_id").groupBy("region_id", "region_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("status") == "ACTIVE").alias("active"))


def audit_employee_overlaps(versions: DataFrame) -> DataFrame:
    """Employees with two versions whose validity ranges overlap."""
    w = Window.partitionBy("employee_id").orderBy("valid_from", "version_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    far = F.timestamp_seconds(F.lit(253402300799))
    ends = versions.withColumn("_end", F.coalesce("valid_to", far))
    ends = ends.withColumn("_prior_end", F.max("_end").over(w))
    return ends.where(F.col("_prior_end") > F.col("valid_from")).select("employee_id").distinct()


RECENT_SHIFT_DAYS = 30


def employee_readiness(snapshots: DataFrame, shifts: DataFrame,
                       recent_days: int = RECENT_SHIFT_DAYS) -> DataFrame:
    """Readiness of the employee data for loading shifts, per region and overall.

    Employees are the current dimension rows. ``named_share`` is the share
    with a non-blank first and last name, ``empty_share`` the share with no
    custom id, e-mail or phone. ``covered_share`` is the share of distinct
    employees on shifts of the last ``recent_days`` days (up to the latest
    shift date) that the dimension holds; it is one figure for every row.
    The overall row has a null ``region_id``.
    """
    emp = current_employees(snapshots).select(
        "employee_id", "region_id",
        (F.length(strip_all(F.col("first_name"))) > 0).alias("_named_first"),
        (F.length(strip_all(F.col("last_name"))) > 0).alias("_named_last"),
        (F.col("custom_id").isNull() & F.col("email").isNull() & F.col("phone").isNull())
        .alias("_empty"))
    named = F.coalesce(F.col("_named_first") & F.col("_named_last"), F.lit(False))
    measures = [F.count(F.lit(1)).alias("employees"),
                (F.count_if(named) / F.count(F.lit(1))).alias("named_share"),
                (F.count_if(F.col("_empty")) / F.count(F.lit(1))).alias("empty_share")]
    per_region = emp.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(*measures)
    overall = emp.agg(*measures).select(F.lit(None).cast("bigint").alias("region_id"), "*")
    shift_days = shifts.select("employee_id",
                               F.substring("start_date_time", 1, 10).try_cast("date")
                               .alias("shift_date"))
    as_of = shift_days.agg(F.max("shift_date")).scalar()
    recent = (shift_days.where(F.col("shift_date").between(F.date_sub(as_of, recent_days), as_of))
              .select("employee_id").distinct())
    known = emp.select("employee_id", F.lit(True).alias("_known"))
    covered = recent.join(known, "employee_id", "left").agg(
        F.try_divide(F.count_if(F.col("_known").isNotNull()).cast("double"),
                     F.count(F.lit(1)).cast("double"))).scalar()
    rows = per_region.unionByName(overall).withColumn("covered_share", covered)
    verdict = (F.when(F.col("empty_share") > 0.5, F.lit("sync_required"))
               .when(F.col("named_share") < 0.8, F.lit("sync_recommended"))
               .when(F.col("covered_share") < 1, F.lit("partial_sync_recommended"))
               .otherwise(F.lit("ready")))
    return rows.select("region_id", "employees", F.col("named_share").cast("double"),
                       F.col("empty_share").cast("double"),
                       F.col("covered_share").cast("double"), verdict.alias("verdict"))


def snapshot_conflicts(dimension: DataFrame) -> DataFrame:
    """Employee ids holding two or more current rows, with how many."""
    return (dimension.where("is_current").groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("current_rows"))
            .where(F.col("current_rows") >= 2))
