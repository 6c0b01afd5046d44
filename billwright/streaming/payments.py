"""Payment folder stream: load remittance sheets as they land, each payment id once.

A payment is loaded from the rows of its least batch, whatever order the files
land in and however they are spread over triggers. Each trigger keeps the rows it
saw for the first time and decides anew only those payments that got rows of their
least batch; others are skipped in full. What a trigger decides about a payment
replaces earlier decisions, so a payment split over two triggers ends up whole, and
a restarted stream never loads a payment twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billwright.functions.ids import normalize_payment_id
from billwright.operators import payments
from billwright.sources.store import VersionStore
from billwright.streaming.runner import landing_stream, run_stream

KEY = "batch_seq"
ROW = [KEY, "source_file", "source_row"]
PAYMENTS = "payments"


def apply_payment_batch(store: VersionStore, rows: DataFrame, trigger: int) -> None:
    """Load a trigger's remittance rows as one version.

    The version holds the payments it decided with their headers, details and rejected rows, and
    the rows that were new, written together and committed once.
    """
    news = rows.dropDuplicates(ROW).withColumn("pid", normalize_payment_id("payment_id"))
    named = F.col("pid").isNotNull()
    if store.latest_version(PAYMENTS, before=trigger) is None:
        news = landed = news.persist()
        decided = news.where(named)
    else:
        earlier = store.read_committed(PAYMENTS, "landed").where(
            F.col("version") < trigger).drop("version")
        news = news.join(earlier.select(*ROW), ROW, "left_anti").persist()
        landed = earlier.unionByName(news)
        first = earlier.where(named).groupBy("pid").agg(F.min(KEY).alias("first_batch"))
        decided = news.where(named).join(first, "pid", "left").where(
            F.col("first_batch").isNull() | (F.col(KEY) <= F.col("first_batch")))
    decided = decided.select("pid").distinct()
    fresh = payments.first_batch_rows(
        landed.join(decided, "pid", "left_semi").drop("pid")).persist()
    details = payments.load_payments(fresh, extra=(KEY,)).select(
        "payment_id", KEY, "payment_date", "payment_amount", "detail_count", "invoice_id",
        "gross_amount", "discount", "net_amount", "source_file", "source_row")
    headers = payments.payment_outcomes(fresh).where(F.col("valid")).select(
        "payment_id", "payment_date", "payment_amount", "net_sum", "detail_count", "first_batch")
    unnamed = news.where(~named).select(*fresh.columns)
    store.write_version({"headers": headers, "details": details,
                         "rejects": payments.rejected_payment_rows(fresh.unionByName(unnamed)),
                         "decided": decided.withColumnRenamed("pid", "payment_id"),
                         "landed": news}, PAYMENTS, trigger)
    fresh.unpersist()
    news.unpersist()


def loaded_payment_details(store: VersionStore) -> DataFrame:
    """Every loaded detail row with the batch that loaded it."""
    latest = store.read_committed(PAYMENTS, "decided").groupBy("payment_id").agg(
        F.max("version").alias("version"))
    return (store.read_committed(PAYMENTS, "details")
            .join(latest, ["payment_id", "version"], "left_semi")
            .select("payment_id", F.col(KEY).cast("bigint").alias(KEY), "payment_date",
                    "payment_amount", "invoice_id", "net_amount", "source_file", "source_row"))


def run_payment_folder(spark: SparkSession, landing_dir: str, schema: StructType,
                       store_dir: str, checkpoint: str) -> DataFrame:
    """Process every landed remittance sheet and return the loaded details."""
    store = VersionStore(spark, store_dir)
    run_stream(landing_stream(spark, landing_dir, schema),
               lambda rows, trigger: apply_payment_batch(store, rows, trigger), checkpoint)
    return loaded_payment_details(store)
