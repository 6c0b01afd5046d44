"""Intermediate tables on the storage that all executors share.

A table that several later steps read, or that ends a long lineage, is written as
Parquet under the folder that ``spark.checkpoint.dir`` names, so that losing an
executor costs no recomputation. Where the setting is absent the warehouse folder,
which is shared too, takes its place. What a session wrote here it removes when it
ends.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from billwright.session import checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for one table, not created yet."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints"
    folder = f"{base.rstrip('/')}/tables-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, folder)
    return folder


def _remove(spark: SparkSession, folder: str) -> None:
    try:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    except Exception:  # the session has ended before the process; the folder stays
        return


def written(df: DataFrame) -> DataFrame:
    """The same rows, written once and read back."""
    folder = new_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
