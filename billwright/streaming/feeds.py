"""Invoice feed stream: apply weekly feed files to the invoice master as they land.

Each trigger keeps the rows that count (an invoice's first row in each file) and
writes the master replayed from all of them as a new version. The replay orders
rows by their feed, not by arrival, so files may land in any order, together or in
parts. The master as it was before a batch is the replay of the earlier batches'
rows, so it can be had for every batch, also where one trigger took several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billwright.operators import invoices
from billwright.sources.store import VersionStore
from billwright.streaming.runner import landing_stream, run_stream

KEY = "batch_seq"
MASTER = "invoice_master"


def apply_feed_batch(store: VersionStore, rows: DataFrame, version: int) -> None:
    """Merge landed feed rows into the stored master as ``version``."""
    typed = invoices.typed_feed(rows).where(F.col("invoice_no").isNotNull()).persist()
    news = invoices.first_row_per_file(typed)
    counted = news
    if store.latest_version(MASTER, before=version) is not None:
        earlier = store.read_committed(MASTER, "counted").where(F.col("version") < version)
        counted = invoices.first_row_per_file(earlier.drop("version").unionByName(news))
    place = ["invoice_no", "source_file", "source_row"]
    repeats = typed.join(counted.select(*place), place, "left_anti").withColumn(
        "reject_reason", F.lit("REPEATED_IN_FILE"))
    store.write_version({"counted": news, "master": invoices.replay_feeds(counted),
                         "rejects": repeats}, MASTER, version)
    typed.unpersist()


def latest_master(store: VersionStore) -> DataFrame:
    """The master after everything that landed."""
    return store.read_version(MASTER, "master", store.latest_version(MASTER))


def master_before(store: VersionStore, batch: int) -> DataFrame:
    """The master as the batches before ``batch`` left it."""
    counted = store.read_committed(MASTER, "counted").drop("version").where(F.col(KEY) < batch)
    return invoices.replay_feeds(invoices.first_row_per_file(counted))


def run_invoice_feeds(spark: SparkSession, landing_dir: str, schema: StructType, store_dir: str,
                      checkpoint: str) -> DataFrame:
    """Apply every landed feed file and return the final master."""
    store = VersionStore(spark, store_dir)
    run_stream(landing_stream(spark, landing_dir, schema),
               lambda rows, trigger: apply_feed_batch(store, rows, trigger), checkpoint)
    return latest_master(store)
