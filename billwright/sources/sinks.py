"""Sinks and ad hoc SQL over named result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def export_reports(tables: dict[str, DataFrame], folder: str, fmt: str = "csv") -> list[str]:
    """Write each named table to ``folder/<name>`` as CSV (with a header) or Parquet."""
    written = []
    for name, df in tables.items():
        path = os.path.join(folder, name)
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.format(fmt).save(path)
        written.append(path)
    return written


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], query: str,
              args: dict | None = None) -> DataFrame:
    """Run parameterised SQL (``:name`` markers) over the given tables as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
