"""How far the sources of a language diverge, and the terms that mark each of them.

A source's share of a term depends only on the term's count there, its level. So two sources are
compared by their joint table: for each pair of levels, how many terms have them. With one column
for each source and level that is 1 where a term has the level there, the product of this matrix
and its transpose holds all joint tables at once. Terms are taken in blocks of like frequency,
which keeps the columns few, and the products of the blocks add up. Pricing a joint table
multiplies each of its entries by the distance between the shares of its levels.

All arithmetic is on whole numbers: shares are parts of SCALE, and a block is too small for its
products to lose a unit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.sources.scratch import written

SCALE = 10**9
LEAST_DOCS = 10
TOP_TERMS = 10
BLOCK_TERMS = 256
HELD_TERMS = 400_000
# ASCII letters in lower case and the bytes of all other characters; the rest parts terms.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

_COUNTS_DDL = "lang string, source string, term binary, n long, docs long"
_VALUES_DDL = "lang string, source string, part string, item string, value long"


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in UTF-8, A-Z as a-z: runs of letters and non-ASCII characters."""
    return text.encode().translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's terms by language and source, passed on whenever many are held."""
    counts: dict = defaultdict(lambda: (Counter(), Counter()))

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(n), pa.string()),
                "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array(n.keys(), pa.binary()), "n": pa.array(n.values(), pa.int64()),
                "docs": pa.array([docs[t] for t in n], pa.int64())})
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            n, docs = counts[lang.as_py(), source.as_py()]
            terms = terms_of(text.as_py())
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
            yield from held()
    yield from held()


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang, term, total, counts`` for the terms in LEAST_DOCS or more documents of a language.

    ``counts`` holds the count in each source that has the term. Takes ``lang, source, text``.
    """
    return (docs.mapInArrow(_count_terms, _COUNTS_DDL)
            .repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                         F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= LEAST_DOCS).drop("docs"))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of two shares over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of one language, with the numbers that turn counts into shares."""

    def __init__(self, n_terms: int, totals: dict[str, int]):
        self.sources = sorted(totals)
        self.number = {s: k for k, s in enumerate(self.sources)}
        self.all = len(self.sources)  # the column of the whole language
        self.sizes = [totals[s] + 2 * n_terms for s in self.sources]
        self.sizes.append(sum(totals.values()) + 2 * n_terms)

    def shares(self, column: int, counts: np.ndarray) -> np.ndarray:
        """Each count as a smoothed share of its source, in parts of SCALE."""
        levels, at = np.unique(counts, return_inverse=True)
        return np.array([1 + SCALE * (n + 2) // self.sizes[column] for n in levels.tolist()],
                        np.int64)[at]

    def block(self, rows: list[dict]) -> np.ndarray:
        """Counts of some terms in each source and, in the last column, in all."""
        counts = np.zeros((len(rows), self.all + 1), np.int64)
        for k, row in enumerate(rows):
            for c in row["counts"]:
                counts[k, self.number[c["source"]]] = c["n"]
            counts[k, self.all] = row["total"]
        return counts


def price_pairs(shares: np.ndarray) -> np.ndarray:
    """Summed distances between all pairs of columns, by their joint tables.

    ``shares`` holds terms as rows and sources as columns.
    """
    levels = [np.unique(column, return_inverse=True) for column in shares.T]
    starts = np.cumsum([0, *(len(values) for values, _ in levels)])
    one_hot = np.zeros((len(shares), starts[-1]), np.float32)  # exact up to 2**24 terms
    for k, (_, at) in enumerate(levels):
        one_hot[np.arange(len(shares)), starts[k] + at] = 1
    every = np.concatenate([values for values, _ in levels])
    prices = np.zeros((len(levels), len(levels)), np.int64)
    for k, (values, _) in enumerate(levels[:-1]):
        later = starts[k + 1]
        joint = one_hot[:, starts[k]:later].T @ one_hot[:, later:]
        row, column = np.nonzero(joint)
        priced = joint[row, column].astype(np.int64) * distance(values[row], every[later + column])
        owner = np.searchsorted(starts, later + column, side="right") - 1
        np.add.at(prices[k], owner, priced)
    return prices + prices.T


def _compare_with(languages: dict[str, Language]) -> Callable:
    def top(block: list[dict], counts: np.ndarray, shares: np.ndarray, k: int) -> list[tuple]:
        marks = np.flatnonzero((counts[:, k] > 0) & (shares[:, k] > shares[:, -1]))
        values = distance(shares[marks, k], shares[marks, -1]).tolist()
        return sorted((-value, block[at]["term"]) for value, at in zip(
            values, marks.tolist(), strict=True))[:TOP_TERMS]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prices: dict[str, np.ndarray] = {}
        for name, block in _blocks(batches):
            known, found = languages[name], []
            counts = known.block(block)
            shares = np.stack([known.shares(k, c) for k, c in enumerate(counts.T)], axis=1)
            prices[name] = prices.get(name, 0) + price_pairs(shares[:, :-1])
            for k, source in enumerate(known.sources):
                found += [(name, source, "term", term.decode(), -value)
                          for value, term in top(block, counts, shares, k)]
            yield _value_rows(found)
        for name, matrix in prices.items():
            sources = languages[name].sources
            yield _value_rows([(name, a, "pair", b, value) for a, row in zip(
                sources, matrix.tolist(), strict=True) for b, value in zip(
                sources, row, strict=True) if a != b])

    return compare


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[dict]]]:
    """Neighbouring terms of one language, up to BLOCK_TERMS at a time."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, own in groupby(rows, key=lambda row: row["lang"]):
        while block := list(islice(own, BLOCK_TERMS)):
            yield name, block


def _value_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.string()) for c in columns[:4]), pa.array(columns[4], pa.int64())],
        ["lang", "source", "part", "item", "value"])


def _ranked(values: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  source_column: str = "source") -> DataFrame:
    """For each source of a language, all others by distance and the terms that mark it most.

    Rows of part ``pair`` name another source in ``item``, those of part ``term`` a term whose
    share in the source is above that in the language; only the first TOP_TERMS of these are
    listed. Null texts, languages and sources count as empty ones. A source without terms has
    distances too, and all distances are 0 where a language keeps no term. Repeated rows count each
    time, and other columns are ignored. Sources are collections of documents: their names and
    totals are listed on the driver.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(name) for c, name in (
        (lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    kept = written(kept_terms(texts))
    groups = texts.select("lang", "source").distinct().withColumn("n", F.lit(0)).union(
        kept.select("lang", F.inline("counts")))
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect():
        totals[row["lang"]][row["source"]] = row["n"]
    n_terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    languages = {name: Language(n_terms.get(name, 0), own) for name, own in totals.items()}
    values = written(kept.sortWithinPartitions("lang", "total").mapInArrow(
        _compare_with(languages), _VALUES_DDL))
    unpriced = docs.sparkSession.createDataFrame(
        [(name, a, "pair", b, 0) for name, known in languages.items() if name not in n_terms
         for a in known.sources for b in known.sources if a != b], _VALUES_DDL)
    pairs = values.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    terms = _ranked(values.where("part = 'term'")).where(F.col("rank") <= TOP_TERMS)
    return _ranked(pairs.union(unpriced)).union(terms)
