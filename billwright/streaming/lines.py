"""Incremental line loads: keep recent rows of new invoices, and keep the dropped rows too.

Before batch ``b`` the last processed date is the greatest work date kept
so far and the known invoices are those kept so far. A row is kept when it
has no work date, nothing was kept yet, or its date is at most
``overlap_days`` before the last processed date, and its invoice is not
already known. Dropped rows are written to their own table with the reason
(TOO_OLD is checked first, then KNOWN_INVOICE). No watermark is used, so no
row disappears silently.

Batches may land in any order. The rows of each batch are stored as they land and judged against
what the batches before it, by number, kept. When a batch lands late, the later ones are judged
again, so the outcome is that of batches landing in order. State per batch is small: its distinct
kept invoices and one row with the greatest date kept so far.

All batches of a trigger are judged together. Only the last processed dates tie one batch to the
next, so they are found first, from a small table of the dates of each invoice in each batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from billwright.functions.dates import parse_date_text
from billwright.functions.text import blank_to_null
from billwright.sources.scratch import written
from billwright.sources.store import VersionStore
from billwright.streaming.runner import landing_stream, run_stream

OVERLAP_DAYS = 7
KEY = "batch_seq"
JUDGED = "judged_lines"

ROW_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("source_row", LongType()),
    StructField("invoice_no", StringType()), StructField("work_date", DateType()),
    StructField(KEY, LongType())])
OUTCOME_SCHEMA = StructType([*ROW_SCHEMA.fields, StructField("outcome", StringType()),
                             StructField("row_set", StringType())])
STATE_SCHEMA = StructType([StructField("invoice_no", StringType()),
                           StructField("last_date", DateType()), StructField(KEY, LongType())])


def store_rows(store: VersionStore, rows: DataFrame, part: int) -> None:
    """Keep landed rows under their batch; a rerun of the same part replaces it."""
    typed = rows.select("source_file", "source_row",
                        blank_to_null("invoice_no").alias("invoice_no"),
                        parse_date_text("work_date").alias("work_date"), KEY)
    typed.write.mode("overwrite").partitionBy(KEY).parquet(store.path("line_rows", f"part={part}"))


def _judged(store: VersionStore, sub: str, schema: StructType) -> DataFrame:
    """The newest judgement of every batch: its ``rows``, or the ``state`` it left."""
    found = store.read_parts(JUDGED, sub)
    if found is None:
        return store.spark.createDataFrame([], schema)
    return found.withColumn(KEY, F.col(KEY).cast("long")).select(*schema.fieldNames())


def _recent(newest: Column, limit: Column, overlap_days: int) -> Column:
    return newest.isNull() | limit.isNull() | (newest >= F.date_sub(limit, overlap_days))


def _by_batch(dates: dict[int, date | None]) -> Column:
    return F.create_map(*[v for batch, day in dates.items()
                          for v in (F.lit(batch).cast("long"), F.lit(day).cast("date"))])


def keeping_batches(dates: DataFrame, last_dates: dict[int, date | None],
                    overlap_days: int) -> DataFrame:
    """For each invoice the first batch that keeps rows of it, and the newest date there."""
    limits = _by_batch(last_dates)
    keeps = F.filter("batches", lambda b: b.undated | _recent(b.newest, limits[b[KEY]],
                                                              overlap_days))
    return dates.select("invoice_no", F.get(keeps, 0).alias("kept")).where(
        F.col("kept").isNotNull()).select("invoice_no", f"kept.{KEY}", "kept.newest")


def find_last_dates(dates: DataFrame, batches: list[int], start: date | None,
                    overlap_days: int) -> tuple[dict[int, date | None], date | None]:
    """The last processed date before each batch, and that after all of them.

    A batch's date depends only on earlier batches. Each pass therefore settles at least one more
    batch, and dates that a pass leaves unchanged are right; this rarely takes over three passes.
    """
    last_dates = dict.fromkeys(batches, start)
    while True:
        newest = {r[0]: r[1] for r in keeping_batches(dates, last_dates, overlap_days)
                  .groupBy(KEY).agg(F.max("newest")).collect()}
        found, last = {}, start
        for batch in batches:
            found[batch] = last
            last = max((d for d in (last, newest.get(batch)) if d is not None), default=None)
        if found == last_dates:
            return found, last
        last_dates = found


def judge_batches(store: VersionStore, first: int, overlap_days: int = OVERLAP_DAYS) -> None:
    """Classify all stored rows from batch ``first`` on, and write them as a new version.

    The rows are split by ``row_set`` into a kept and a dropped folder, so dropped rows form their
    own table. Only one date for each batch goes to the driver.
    """
    rows = store.read_batches("line_rows", ROW_SCHEMA, KEY).where(F.col(KEY) >= first)
    state = _judged(store, "state", STATE_SCHEMA).where(F.col(KEY) < first)
    known = state.where(F.col("invoice_no").isNotNull()).select("invoice_no", KEY)
    batches = sorted(r[0] for r in rows.select(KEY).distinct().collect())
    per_batch = rows.join(known, "invoice_no", "left_anti").groupBy("invoice_no", KEY).agg(
        F.max("work_date").alias("newest"), F.bool_or(F.isnull("work_date")).alias("undated"))
    # Rows without an invoice number never make one known, so each of their batches stands alone.
    alone = F.when(F.col("invoice_no").isNull(), F.col(KEY)).alias("alone")
    dates = written(per_batch.groupBy("invoice_no", alone).agg(
        F.array_sort(F.collect_list(F.struct(KEY, "newest", "undated"))).alias("batches")))
    last_dates, last = find_last_dates(dates, batches, state.agg(F.max("last_date")).first()[0],
                                       overlap_days)
    kept = keeping_batches(dates, last_dates, overlap_days).where(
        F.col("invoice_no").isNotNull()).select("invoice_no", KEY)
    outcome = (F.when(~_recent(F.col("work_date"), _by_batch(last_dates)[F.col(KEY)],
                               overlap_days), F.lit("TOO_OLD"))
               .when(F.col("_kept_in") < F.col(KEY), F.lit("KNOWN_INVOICE"))
               .otherwise(F.lit("KEPT")))
    judged = rows.join(known.unionByName(kept).withColumnRenamed(KEY, "_kept_in"), "invoice_no",
                       "left").select(
        *ROW_SCHEMA.fieldNames(), outcome.alias("outcome"),
        F.when(outcome == "KEPT", F.lit("kept")).otherwise(F.lit("dropped")).alias("row_set"))
    after = [*last_dates.values(), last][1:]
    new_state = kept.select("invoice_no", F.lit(None).cast("date").alias("last_date"), KEY) \
        .unionByName(store.spark.createDataFrame(
            [(None, day, batch) for batch, day in zip(batches, after, strict=True)], STATE_SCHEMA))
    previous = store.latest_version(JUDGED)
    store.write_parts({"rows": judged.hint("rebalance", F.col(KEY)),
                       "state": new_state.hint("rebalance", F.col(KEY))},
                      JUDGED, 0 if previous is None else previous + 1, KEY,
                      [str(b) for b in batches], within={"rows": ["row_set"]})


def apply_landed_rows(store: VersionStore, rows: DataFrame, part: int,
                      overlap_days: int = OVERLAP_DAYS) -> None:
    """Store the rows of one trigger, then judge their batches and all later ones."""
    store_rows(store, rows, part)
    first = rows.agg(F.min(KEY)).first()[0]
    if first is not None:
        judge_batches(store, first, overlap_days)


def apply_line_batch(store: VersionStore, rows: DataFrame, batch: int, part: int = 0,
                     overlap_days: int = OVERLAP_DAYS) -> None:
    """Apply raw line rows as (part of) the given batch."""
    apply_landed_rows(store, rows.withColumn(KEY, F.lit(batch).cast("long")), part, overlap_days)


def line_outcomes(store: VersionStore) -> DataFrame:
    """Every processed row with its batch and outcome (KEPT, TOO_OLD or KNOWN_INVOICE)."""
    return _judged(store, "rows", OUTCOME_SCHEMA).select(
        "source_file", "source_row", KEY, "invoice_no", "work_date", "outcome")


def dropped_lines(store: VersionStore) -> DataFrame:
    """The dropped rows' own table."""
    return _judged(store, "rows", OUTCOME_SCHEMA).where(
        F.col("row_set") == "dropped").drop("row_set")


def run_incremental_lines(spark: SparkSession, landing_dir: str, schema: StructType,
                          store_dir: str, checkpoint: str,
                          overlap_days: int = OVERLAP_DAYS) -> DataFrame:
    """Process every landed line file as if batches came in order; return all row outcomes."""
    store = VersionStore(spark, store_dir)
    run_stream(landing_stream(spark, landing_dir, schema),
               lambda rows, part: apply_landed_rows(store, rows, part, overlap_days), checkpoint)
    return line_outcomes(store)
