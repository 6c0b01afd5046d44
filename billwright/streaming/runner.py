"""Running a file-drop stream until the landed files are processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_FILES_PER_TRIGGER = 1000


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                   max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A file stream over a landing folder of Parquet drops with a declared schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(landing_dir))


def run_stream(stream: DataFrame, apply_trigger: Callable[[DataFrame, int], None],
               checkpoint: str, once: bool = True) -> None:
    """Apply every trigger's rows with ``apply_trigger(rows, micro_batch_id)``.

    A rerun after a failure replays the same files under the same micro-batch
    id, so writes keyed by that id are idempotent. With ``once`` the stream
    stops when every landed file is processed (``availableNow``); otherwise
    it keeps running and takes new files as they land.
    """
    writer = stream.writeStream.foreachBatch(apply_trigger).option("checkpointLocation",
                                                                   checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
