"""Shift load stream: landed shift pages upserted into the fact table as they arrive.

Each trigger applies the deliveries it picked up. It first writes the
dimensions it needs (flattened positions and clients, and placeholder
employees for ids the employee data lacks), then merges its deliveries into
the stored delivery state of the billing periods that they touch and rewrites
the facts of these periods. All other periods keep their files. A later delivery updates status and ``loaded_at`` but not
hours. Each batch also records its outcome and the last sync time of the
tables it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from billwright.operators import shifts as shift_ops
from billwright.operators import workforce
from billwright.sources.store import VersionStore
from billwright.streaming.runner import landing_stream, run_stream

FACTS = "fact_shifts"
PERIOD = "period"
NO_PERIOD = "none"
STUB_SCHEMA = StructType([StructField("employee_id", LongType()), StructField("trigger", LongType())])


def load_day_key(loaded_at="loaded_at"):
    """Batch key of a delivery: its load day as yyyymmdd."""
    return F.date_format(F.to_date(loaded_at), "yyyyMMdd").cast("long")


def apply_shift_batch(store: VersionStore, rows: DataFrame, day: int, entities: DataFrame,
                      snapshots: DataFrame) -> None:
    """Dimensions first, then the merged facts, then the batch record, as version ``day``.

    ``day`` is the trigger's micro-batch id; deliveries merge with max and
    min, so a trigger holding several load days gives the same facts as
    applying the days one by one.
    """
    store.write_version({"positions": workforce.positions(entities),
                         "clients": workforce.clients(entities)}, "dim_entities", day)
    known = snapshots.select("employee_id").unionByName(
        store.read_batches("employee_stubs", STUB_SCHEMA, "trigger", before=day)
        .select("employee_id")).distinct()
    stubs = workforce.add_stub_employees(rows, known)
    store.write_batch(stubs, "employee_stubs", "trigger", day)
    state = shift_ops.delivery_state(rows).withColumn(PERIOD, _period())
    stored = store.read_parts(FACTS, "state", before=day)
    touched = state.select(PERIOD)
    if stored is not None:
        # A delivery may move its shift to another period.
        left = stored.join(state.select("shift_id"), "shift_id", "left_semi").select(PERIOD)
        touched = touched.union(left)
    periods = [r[0] for r in touched.distinct().collect()]
    if stored is not None:
        state = shift_ops.merge_delivery_states(
            stored.where(F.col(PERIOD).isin(periods)).drop(PERIOD), state.drop(PERIOD)
        ).withColumn(PERIOD, _period())
    state = state.persist()
    facts = shift_ops.facts_from_state(state, entities).withColumn(PERIOD, F.coalesce(
        "billing_period_id", F.lit(NO_PERIOD)))
    store.write_parts({"state": state,
                       "facts": facts.where(F.col("reject_reason").isNull()).drop("reject_reason"),
                       "rejects": facts.where(F.col("reject_reason").isNotNull())},
                      FACTS, day, PERIOD, periods)
    outcome = rows.agg(F.count(F.lit(1)).alias("rows_read"),
                       F.max("loaded_at").alias("last_loaded_at")).select(
        "rows_read", "last_loaded_at", F.current_timestamp().alias("finished_at"))
    store.write_batch(outcome, "etl_batches", "trigger", day)
    last = outcome.select("last_loaded_at")
    sync = (last.select(F.lit(FACTS).alias("table_name"), F.col("last_loaded_at").alias("last_sync"))
            .unionByName(last.select(F.lit("dim_employee_stubs").alias("table_name"),
                                     F.col("last_loaded_at").alias("last_sync"))))
    store.write_version({"status": sync}, "etl_sync_status", day)
    state.unpersist()


def _period() -> Column:
    """The part of the fact table that a shift's latest delivery belongs to."""
    day = F.substring("last.start_date_time", 1, 10).try_cast("date")
    return F.coalesce(shift_ops.period_of(day)["period_id"], F.lit(NO_PERIOD))


def final_facts(store: VersionStore) -> DataFrame:
    """The whole fact table."""
    return store.read_parts(FACTS, "facts").drop(PERIOD)


def run_shift_loads(spark: SparkSession, landing_dir: str, schema: StructType, store_dir: str,
                    checkpoint: str, entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply every landed shift page in load-day order and return the final fact table."""
    store = VersionStore(spark, store_dir)
    run_stream(landing_stream(spark, landing_dir, schema),
               lambda rows, trigger: apply_shift_batch(store, rows, trigger, entities, snapshots),
               checkpoint)
    facts = final_facts(store)
    return facts.select("billing_period_id", "shift_id", "status", "payable_hours",
                        "billable_hours", "loaded_at")
