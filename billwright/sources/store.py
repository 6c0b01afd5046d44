"""Versioned Parquet tables on shared storage.

Plain Parquet has no transactions, so every write goes to a new version
folder (``<name>/<sub>/version=<n>``) and becomes visible only when a small
commit record is written after it. Readers take the latest committed
version, or every committed version for tables written one load at a time;
an interrupted write leaves an uncommitted folder that the rerun overwrites.
A plan never overwrites a path it reads: each version has its own folder,
and the previous version stays as the snapshot before the change. Per-batch
tables are written as ``<table>/<key>=<value>`` folders, so a rerun of a
batch replaces exactly its own folder and readers prune to the batches they
need.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionStore:
    """Versions and per-batch partitions of named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, sub: str | None = None, version: int | None = None) -> str:
        base = os.path.join(self.root, table) if sub is None else os.path.join(self.root, table, sub)
        return base if version is None else os.path.join(base, f"version={version}")

    def write_version(self, tables: dict[str, DataFrame], name: str, version: int,
                      partition_by: dict[str, list[str]] | None = None) -> str:
        """Write several tables as one version of ``name``, then commit it."""
        for sub, df in tables.items():
            writer = df.write.mode("overwrite")
            cols = (partition_by or {}).get(sub)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(self.path(name, sub, version))
        commit = self.spark.range(1).select(F.lit(version).cast("long").alias("version"),
                                            F.current_timestamp().alias("committed_at"))
        commit.write.mode("overwrite").parquet(
            os.path.join(self.root, "_commits", name, f"version={version}"))
        return self.path(name)

    def latest_version(self, name: str, before: int | None = None) -> int | None:
        """The greatest committed version of ``name`` (below ``before`` if given)."""
        try:
            commits = self.spark.read.parquet(os.path.join(self.root, "_commits", name))
        except AnalysisException:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read_version(self, name: str, sub: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, sub, version))

    def read_committed(self, name: str, sub: str) -> DataFrame:
        """Every committed version of ``name/sub`` together, with its ``version`` column.

        For tables written as one version per load (each holding only that
        load's rows), this is the whole table.
        """
        commits = self.spark.read.parquet(os.path.join(self.root, "_commits", name))
        rows = self.spark.read.parquet(self.path(name, sub))
        return rows.join(commits.select("version"), "version", "left_semi")

    def write_parts(self, tables: dict[str, DataFrame], name: str, version: int, key: str,
                    values: list[str], within: dict[str, list[str]] | None = None) -> None:
        """Replace the parts of a table set that hold the given values of ``key``.

        The version holds these parts alone; all others stay in the files that they are in.
        ``within`` names further columns by which a table's parts are split into folders.
        """
        touched = self.spark.createDataFrame([(v,) for v in values], f"{key} string")
        self.write_version(tables | {"parts": touched.coalesce(1)}, name, version,
                           partition_by={sub: [key, *(within or {}).get(sub, [])]
                                         for sub in tables})

    def read_parts(self, name: str, sub: str, before: int | None = None) -> DataFrame | None:
        """The newest committed rows of each part; none if nothing was written yet.

        Which version holds a part is known from a small list, so only its files are read.
        """
        if self.latest_version(name, before) is None:
            return None
        parts = self.read_committed(name, "parts")
        if before is not None:
            parts = parts.where(F.col("version") < before)
        key = next(c for c in parts.columns if c != "version")
        newest: dict[int, list[str]] = {}
        for row in parts.groupBy(key).agg(F.max("version").alias("version")).collect():
            newest.setdefault(row["version"], []).append(row[key])
        rows = self.spark.read.option("mergeSchema", False).parquet(self.path(name, sub))
        is_newest = [(F.col("version") == version) & F.col(key).cast("string").isin(values)
                     for version, values in sorted(newest.items())]
        return rows.where(reduce(Column.__or__, is_newest)).drop("version")

    def read_latest(self, name: str, sub: str, schema: StructType,
                    before: int | None = None) -> DataFrame:
        """The latest committed version of ``name/sub``, or an empty table of ``schema``."""
        v = self.latest_version(name, before)
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.read_version(name, sub, v)

    def write_batch(self, df: DataFrame, table: str, key: str, value: int, part: int = 0) -> None:
        """Replace one part of the ``key=value`` folder of a per-batch table."""
        df.write.mode("overwrite").parquet(
            os.path.join(self.root, table, f"{key}={value}", f"part={part}"))

    def read_batches(self, table: str, schema: StructType, key: str,
                     before: int | None = None) -> DataFrame:
        """All batches of a per-batch table (those below ``before`` if given)."""
        try:
            df = self.spark.read.schema(schema).parquet(os.path.join(self.root, table))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        df = df.select(*schema.fieldNames())
        return df if before is None else df.where(F.col(key) < before)
