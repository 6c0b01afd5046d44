"""Fingerprints of texts: the least hashes of their word shingles.

Of a text's distinct five-word shingles, a fingerprint keeps the ``SIZE`` with the least hashes.
That is an even sample, the same for equal texts, and fingerprints of parts merge into that of
the whole: the least hashes of all. Two fingerprints tell how much two texts, or two merged
sources, resemble each other, how much of one is in the other, and how many shingles each has.
Where a text has no more than ``SIZE`` shingles, the answers are exact.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from billwright.llm.near_copies import shingle_sets
from billwright.llm.words import runs

SIZE = 128


def pack(hashes: np.ndarray) -> str:
    """The least of ascending distinct hashes, as text."""
    return b64encode(hashes[:SIZE].astype("<u8").tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    """The hashes of a fingerprint; none for a null one."""
    return np.frombuffer(b64decode(fingerprint or ""), "<u8")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of two parts taken together."""
    return np.union1d(left, right)[:SIZE]


def resemblance_of(left: np.ndarray, right: np.ndarray) -> float:
    """Shared shingles as a part of all; two empty texts are equal."""
    both = merge(left, right)
    if not len(both):
        return 1.0
    return float((np.isin(both, left) & np.isin(both, right)).mean())


def containment_of(left: np.ndarray, right: np.ndarray) -> float:
    """The part of the left shingles that the right text has too; all of none."""
    if len(right) == SIZE:  # beyond its last hash nothing is known
        left = left[left <= right[-1]]
    return float(np.isin(left, right).mean()) if len(left) else 1.0


def count_of(hashes: np.ndarray) -> float:
    """The number of distinct shingles."""
    if len(hashes) < SIZE:
        return float(len(hashes))
    return (SIZE - 1) * 2.0**64 / (float(hashes[-1]) + 1)


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([pack(s) for run in runs(texts) for s in shingle_sets(run)], pa.string())


def fingerprint(text: Column) -> Column:
    """A text's fingerprint; A-Z count as a-z, and a null text as empty.

    A text of fewer than five words has all its words as its only shingle, and one without words
    none.
    """
    return _fingerprint(text)


def _measure(of: Callable[..., float]) -> Callable[..., Column]:
    @F.arrow_udf("double")
    def measured(*columns: pa.Array) -> pa.Array:
        return pa.array([of(*map(unpack, row)) for row in zip(
            *(c.to_pylist() for c in columns), strict=True)], pa.float64())
    return measured


def resemblance(left: Column, right: Column) -> Column:
    """Estimated Jaccard resemblance of two fingerprinted texts."""
    return _measure(resemblance_of)(left, right)


def containment(left: Column, right: Column) -> Column:
    """Estimated part of the left text's shingles that the right one has."""
    return _measure(containment_of)(left, right)


def distinct_shingles(of: Column) -> Column:
    """Estimated number of distinct shingles behind a fingerprint."""
    return _measure(count_of)(of)


def _merged(names: list, fingerprints: list) -> pa.Table:
    merged: dict = {}
    for name, own in zip(names, fingerprints, strict=True):
        merged[name] = merge(merged.get(name, np.empty(0, np.uint64)), unpack(own))
    return pa.table({"name": pa.array(list(merged), pa.string()),
                     "fingerprint": pa.array(map(pack, merged.values()), pa.string())})


def merge_fingerprints(rows: DataFrame, group: str, column: str = "fingerprint") -> DataFrame:
    """One row per text in ``group``, null among them: all its rows' fingerprints as one.

    Every batch is merged where it is read, so a large group meets as a few small rows.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _merged(*(c.to_pylist() for c in batch.columns)).to_batches()

    def whole(table: pa.Table) -> pa.Table:
        return _merged(*(c.to_pylist() for c in table.columns))

    ddl = "name string, fingerprint string"
    return (rows.select(F.col(group).alias("name"), F.col(column).alias("fingerprint"))
            .mapInArrow(parts, ddl).groupBy("name").applyInArrow(whole, ddl)
            .withColumnRenamed("name", group))
