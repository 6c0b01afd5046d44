"""Building small test frames with the landed tables' schemas."""

import os

from pyspark.sql import DataFrame, SparkSession


def rows_like(spark: SparkSession, tables_dir: str, table: str, rows: list[dict]) -> DataFrame:
    """A frame with ``table``'s schema holding ``rows``; absent columns are null."""
    schema = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)
