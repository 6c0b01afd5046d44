"""Exact copies by counting quotient filters.

Each partition's text fingerprints go into small filters, one for each range of
fingerprints: a fingerprint's high bits name its run, the rest is stored as a
sorted remainder with a count. Filters of one range merge without loss by merging
their sorted remainders. A fingerprint counted once in the whole corpus is that of
a unique text. Only texts with a repeated fingerprint are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.sources.scratch import written

RANGE_BITS = 12
RUN_BITS = 4
REMAINDER_BYTES = 6  # the other 48 bits
_FILTER_DDL = "range int, runs binary, remainders binary, counts binary"


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """A filter of ascending distinct fingerprints of one range."""
    runs = fingerprints >> np.uint64(8 * REMAINDER_BYTES) & np.uint64((1 << RUN_BITS) - 1)
    remainders = fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
    return {"runs": np.bincount(runs.astype(np.int64), minlength=1 << RUN_BITS)
            .astype("<u4").tobytes(),
            "remainders": remainders.tobytes(), "counts": counts.astype("<u4").tobytes()}


def unpack_filter(key: int, packed: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts of the filter of range ``key``."""
    stored = np.frombuffer(packed["remainders"], np.uint8).reshape(-1, REMAINDER_BYTES)
    wide = np.zeros((len(stored), 8), np.uint8)
    wide[:, :REMAINDER_BYTES] = stored
    runs = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64),
                     np.frombuffer(packed["runs"], "<u4"))
    high = np.uint64(key << RUN_BITS) | runs
    return (wide.view("<u8").ravel() | high << np.uint64(8 * REMAINDER_BYTES),
            np.frombuffer(packed["counts"], "<u4"))


def merge_counts(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct fingerprints with the sum of their counts."""
    if not len(fingerprints):
        return fingerprints, counts
    order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts.astype(np.uint64), first)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for batch in batches]
    if not held:
        return
    values = np.concatenate(held)
    values, counts = merge_counts(values, np.ones(len(values), np.uint64))
    ranges = (values >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(ranges)) + 1
    rows = [{"range": int(r[0]), **pack_filter(v, c)} for r, v, c in zip(
        np.split(ranges, cuts), np.split(values, cuts), np.split(counts, cuts), strict=True)
        if len(r)]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("range", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()),
            ("counts", pa.binary())]))


def _merge(table: pa.Table) -> pa.Table:
    filters = [unpack_filter(row["range"], row) for row in table.to_pylist()]
    values, counts = merge_counts(*(np.concatenate(x) for x in zip(*filters, strict=True)))
    return pa.table({"fingerprint": values[counts > 1].view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of a column of longs that occur more than once."""
    return (fingerprints.mapInArrow(_build, _FILTER_DDL).groupBy("range")
            .applyInArrow(_merge, "fingerprint long"))


def one_space(text: Column) -> Column:
    """The text with each run of ASCII blanks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(texts: DataFrame) -> DataFrame:
    """Groups of two or more equal texts: ``text_sha256``, ``keep_id``, ``group_size``.

    Takes ``doc_id`` and ``text``.
    """
    marked = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = written(repeated_fingerprints(marked.select("fingerprint")))
    return (marked.join(repeated, "fingerprint", "left_semi")
            .groupBy("fingerprint", "text")  # compares the bytes
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1")
            .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))


def mark_copies(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Every row with the id that stands for its text, and whether it stays.

    Texts are compared with each run of blanks as one space; null counts as empty. Of equal texts
    the smallest id stays. Rows that repeat both id and text share a verdict, and null ids stay
    only where no row of the group has an id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), one_space(F.col(text_column))
                        .alias("text"))
    return (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
            .join(copy_groups(texts), "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The documents without later copies, all columns kept; exactly one row of a group stays."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("doc_id"),
                       F.sha2(one_space(F.col(text_column)), 256).alias("text_sha256"))
    groups = copy_groups(docs.select(F.col(id_column).alias("doc_id"),
                                     one_space(F.col(text_column)).alias("text")))
    joined = rows.join(groups, "text_sha256", "left")
    unique = joined.where(F.col("group_size").isNull())
    copies = joined.where(F.col("group_size").isNotNull()
                          & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return (unique.select("row", "text_sha256")
            .unionByName(copies.select("row", "text_sha256").dropDuplicates(["text_sha256"]))
            .select("row.*"))
