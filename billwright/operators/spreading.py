"""Shuffles whose number of parts grows with the table.

Sorts and hash tables of a task hold its whole part of a shuffle. With a fixed number of
parts they grow with the table, so large tables are dealt into more parts. Joins and groupings
by the same key keep them. The number of parts is always stated, as Spark would otherwise merge
parts by their compressed size, which says little about the memory that their rows take.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_PART = 250_000


def spread(rows: DataFrame, key: str, *tables: DataFrame) -> DataFrame:
    """``rows`` shuffled by ``key``, in parts of about ``ROWS_PER_PART`` rows at most.

    ``tables`` are those that ``rows`` come from. Counting a Parquet table reads only its footers.
    """
    parts = ceil(sum(table.count() for table in tables) / ROWS_PER_PART)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), key)
