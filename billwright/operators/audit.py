"""Load audit: batch outcomes, last sync per table, and notifications.

Shift deliveries are grouped into load batches by load day; employee sync
runs are batches by ``batch_seq``. Each batch records rows read, loaded and
rejected; each table records its last sync; a batch that rejected rows
raises a notification. Finished batches older than ``retention_days``
before the latest finish are pruned. The result is one audit table with a
``record_type`` of ``batch``, ``last_sync`` or ``notification``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.operators import shifts as shift_ops
from billwright.operators import workforce

RETENTION_DAYS = 30

AUDIT_COLUMNS = ["record_type", "table_name", "batch_id", "started_at", "finished_at",
                 "rows_read", "rows_loaded", "rows_rejected", "status", "message"]


def shift_load_batches(shifts: DataFrame, entities: DataFrame) -> DataFrame:
    """One batch per shift load day: deliveries read, shifts loaded and rejected."""
    facts = shift_ops.shift_fact_rows(shifts, entities).select(
        "shift_id", "reject_reason", F.to_date("loaded_at").alias("_day"))
    per_day = facts.groupBy("_day").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"))
    read = shifts.groupBy(F.to_date("loaded_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.min("loaded_at").alias("started_at"),
        F.max("loaded_at").alias("finished_at"))
    b = read.join(per_day, "_day", "left")
    return b.select(F.lit("fact_shifts").alias("table_name"),
                    F.concat(F.lit("shifts_"), F.date_format("_day", "yyyyMMdd")).alias("batch_id"),
                    "started_at", "finished_at", "rows_read",
                    F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
                    F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"))


def employee_sync_batches(snapshots: DataFrame) -> DataFrame:
    """One batch per sync run: rows read, employees inserted or changed, none rejected."""
    outcomes = workforce.sync_outcomes(snapshots)
    read = snapshots.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("rows_read"),
                                              F.min("synced_at").alias("started_at"),
                                              F.max("synced_at").alias("finished_at"))
    b = read.join(outcomes, "batch_seq", "left")
    return b.select(F.lit("dim_employees").alias("table_name"),
                    F.concat(F.lit("employees_"), F.col("batch_seq").cast("string"))
                    .alias("batch_id"), "started_at", "finished_at", "rows_read",
                    (F.coalesce("inserted", F.lit(0)) + F.coalesce("changed", F.lit(0)))
                    .cast("bigint").alias("rows_loaded"),
                    F.lit(0).cast("bigint").alias("rows_rejected"))


def record_load_audit(shifts: DataFrame, entities: DataFrame, snapshots: DataFrame,
                      retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Batch outcomes within the retention window, last sync per table, and notifications."""
    batches = shift_load_batches(shifts, entities).unionByName(employee_sync_batches(snapshots))
    batches = batches.withColumn("status", F.when(F.col("rows_rejected") > 0,
                                                  F.lit("completed_with_rejects"))
                                 .otherwise(F.lit("completed")))
    latest = batches.agg(F.max("finished_at")).scalar()
    kept = batches.where(F.col("finished_at") >= latest - F.make_dt_interval(F.lit(retention_days)))
    batch_rows = kept.select(F.lit("batch").alias("record_type"), "*",
                             F.lit(None).cast("string").alias("message"))
    last_sync = batches.groupBy("table_name").agg(
        F.max_by("batch_id", "finished_at").alias("batch_id"),
        F.max("finished_at").alias("finished_at"),
        F.sum("rows_loaded").alias("rows_loaded")).select(
        F.lit("last_sync").alias("record_type"), "table_name", "batch_id",
        F.lit(None).cast("timestamp").alias("started_at"), "finished_at",
        F.lit(None).cast("bigint").alias("rows_read"), "rows_loaded",
        F.lit(None).cast("bigint").alias("rows_rejected"), F.lit("synced").alias("status"),
        F.lit(None).cast("string").alias("message"))
    notices = kept.where(F.col("rows_rejected") > 0).select(
        F.lit("notification").alias("record_type"), "table_name", "batch_id", "started_at",
        "finished_at", "rows_read", "rows_loaded", "rows_rejected", F.lit("open").alias("status"),
        F.format_string("batch %s rejected %d of %d rows", F.col("batch_id"),
                        F.col("rows_rejected"), F.col("rows_read")).alias("message"))
    return batch_rows.select(*AUDIT_COLUMNS).unionByName(last_sync.select(*AUDIT_COLUMNS)) \
        .unionByName(notices.select(*AUDIT_COLUMNS))


def region_load_summary(shifts: DataFrame, entities: DataFrame,
                        snapshots: DataFrame) -> DataFrame:
    """Per region and overall: shifts read, loaded and rejected; employees by sync outcome.

    A shift's region is its client's; deliveries count as read, and each
    shift counts once as loaded or rejected. An employee counts by the
    outcome of the latest run it appears in (inserted, changed or
    unchanged). Both sides are aggregated per region first, then one
    ``rollup`` adds the overall row, marked by ``is_total``.
    """
    regions = (workforce.positions(entities).select("position_id", "client_id")
               .join(workforce.clients(entities).select("client_id", "region_id"), "client_id",
                     "left").select("position_id", "region_id"))
    read = shifts.join(regions, "position_id", "left").groupBy("region_id").agg(
        F.count(F.lit(1)).alias("shifts_read"))
    facts = shift_ops.shift_fact_rows(shifts, entities).join(
        regions.withColumnRenamed("region_id", "_r"), "position_id", "left")
    done = facts.groupBy(F.col("_r").alias("region_id")).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("shifts_loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("shifts_rejected"))
    latest = workforce.employee_run_outcomes(snapshots).groupBy("employee_id").agg(
        F.max_by(F.struct("region_id", "outcome"), "batch_seq").alias("l"))
    emp = latest.groupBy(F.col("l.region_id").alias("region_id")).agg(
        *[F.count_if(F.col("l.outcome") == o).alias(f"employees_{o}")
          for o in ("inserted", "changed", "unchanged")])
    measures = ["shifts_read", "shifts_loaded", "shifts_rejected", "employees_inserted",
                "employees_changed", "employees_unchanged"]
    parts = [read, done, emp]
    rows = None
    for p in parts:
        filled = p.select("region_id", *[(F.col(m) if m in p.columns else F.lit(0)).cast("bigint")
                                         .alias(m) for m in measures])
        rows = filled if rows is None else rows.unionByName(filled)
    return rows.rollup("region_id").agg(
        *[F.sum(m).alias(m) for m in measures],
        F.grouping("region_id").cast("boolean").alias("is_total")).select(
        "region_id", "is_total", *measures)
