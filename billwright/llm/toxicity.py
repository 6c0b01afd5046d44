"""Toxicity by the nearest labelled examples.

Labelled texts that are held out from scoring errors serve as examples. Their words,
all of them, are the terms of a TF-IDF space with frequencies counted over the whole
corpus; the more clearly a word's use differs between toxic and other examples, the
more it weighs. A text's most similar examples by cosine vote, each by its
similarity, and a second labelled sample turns the vote into a probability. The
examples lie in an inverted index in blocks: a term's largest weight within a block
bounds what the block can reach, so blocks that cannot hold a near example are left
out, and the nearest ones found are exact. Terms that very many examples have are
multiplied as a dense matrix instead, which is faster and makes the bounds tighter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from billwright.llm.language import is_part
from billwright.llm.words import Run, runs

EXAMPLES_PER_LABEL = 2048
CALIBRATION_ROWS = 8192
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 4
TEXTS_AT_ONCE = 256
COMMON_PART = 32  # terms in more than one of so many examples have a dense row
VOTE_BINS = 20

_BETWEEN_WORDS = np.ones(256, bool)
_BETWEEN_WORDS[[*range(0x80, 0x100), *range(ord("a"), ord("z") + 1),
                *range(ord("A"), ord("Z") + 1)]] = False


def _words(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each run of letters, A-Z as a-z."""
    starts, ends, texts = run.spans(_BETWEEN_WORDS[run.data])
    return run.hashes(starts, ends, lower=True), texts


def _known(run: Run, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and count of the terms in each text, ordered by text."""
    hashes, texts = _words(run)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[at] == hashes
    pairs, counts = np.unique(texts[hit] * len(terms) + at[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


@F.arrow_udf(StructType([StructField("words", ArrayType(LongType())),
                         StructField("counts", ArrayType(LongType()))]))
def _word_counts(texts: pa.Array) -> pa.Array:
    words, counts = [], []
    for run in runs(texts):
        hashes, of = _words(run)
        for one in np.split(hashes, np.searchsorted(of, np.arange(1, run.n))):
            found, n = np.unique(one, return_counts=True)
            words.append(found.view(np.int64))
            counts.append(n)
    kind = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(words, kind), pa.array(counts, kind)],
                                      ["words", "counts"])


def clearness(term: np.ndarray, toxic: np.ndarray, rate: float, total: int) -> np.ndarray:
    """How clearly each term's toxic share differs from ``rate``, at least 1.

    Takes the term and label of each (example, term) pair. It is the root of the chi-squared
    statistic, so a word that no more toxic examples hold than chance explains weighs about 1.
    """
    n, bad = np.bincount(term), np.bincount(term, toxic)
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = (bad - n * rate) ** 2 * total / (n * (total - n) * rate * (1 - rate))
    return np.sqrt(np.maximum(np.nan_to_num(chi, posinf=0.0), 1.0))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after another, and the range that each comes from."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


class ExampleIndex:
    """Examples as unit vectors: for each term its blocks, for each of these its examples.

    ``example``, ``term`` and ``count`` are parallel, one entry for each term of each example;
    ``factors`` are the terms' weights.
    """

    def __init__(self, terms: np.ndarray, factors: np.ndarray, example: np.ndarray,
                 term: np.ndarray, count: np.ndarray, toxic: np.ndarray, doc_ids: np.ndarray):
        self.terms, self.factors = terms, factors
        weight = _unit(example, count, factors[term], len(toxic))
        # Examples with the same strongest term become neighbours, which keeps bounds tight.
        strongest = np.full(len(toxic), -1)
        by_weight = np.argsort(weight, kind="stable")
        strongest[example[by_weight]] = term[by_weight]
        order = np.argsort(strongest, kind="stable")
        self.toxic, self.doc_ids = toxic[order], doc_ids[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        example = place[example]
        often = np.bincount(term, minlength=len(terms)) * COMMON_PART > len(toxic)
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        self.common = np.zeros((often.sum(), len(toxic)), np.float32)
        is_common = often[term]
        self.common[self.row[term[is_common]], example[is_common]] = weight[is_common]
        example, term, weight = (x[~is_common] for x in (example, term, weight))
        by_term = np.lexsort((example, term))
        self.example, self.weight = example[by_term].astype(np.int32), weight[by_term]
        self.n_blocks = -(-len(toxic) // BLOCK)
        cell = term[by_term] * self.n_blocks + self.example // BLOCK
        first = np.flatnonzero(np.append(True, np.diff(cell) > 0)[:len(cell)])
        self.cell_start = np.append(first, len(cell))
        self.cell_block = (cell[first] % max(self.n_blocks, 1)).astype(np.int32)
        self.cell_max = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.term_start = np.searchsorted(cell[first], np.arange(len(terms) + 1) * self.n_blocks)

    def nearest(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples of each text and their cosines, best first."""
        like = np.zeros((run.n, NEIGHBOURS), np.float32)
        found = np.zeros((run.n, NEIGHBOURS), np.int64)
        if len(self.terms):
            text, term, weight = unit_vectors(run, self.terms, self.factors)
            for begin in range(0, run.n, TEXTS_AT_ONCE):
                n = min(TEXTS_AT_ONCE, run.n - begin)
                part = slice(*np.searchsorted(text, [begin, begin + n]))
                best, cosine = self._nearest(n, text[part] - begin, term[part], weight[part])
                found[begin:begin + n, :best.shape[1]] = best
                like[begin:begin + n, :best.shape[1]] = cosine
        return found, like

    def _nearest(self, n: int, text: np.ndarray, term: np.ndarray, weight: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
        cells, of = _ranges(self.term_start[term], self.term_start[term + 1])
        where, factor = text[of] * self.n_blocks + self.cell_block[cells], weight[of]
        row = self.row[term]
        common = np.zeros((n, len(self.common)), np.float32)
        common[text[row >= 0], row[row >= 0]] = weight[row >= 0]
        table = common @ self.common
        bound = np.maximum.reduceat(table, np.arange(0, len(self.toxic), BLOCK), axis=1)
        bound = bound + np.bincount(where, self.cell_max[cells] * factor,
                                    n * self.n_blocks).reshape(n, -1)
        cosine = table.reshape(-1)

        def search(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            use = np.flatnonzero(blocks[where])
            at, cell = _ranges(self.cell_start[cells[use]], self.cell_start[cells[use] + 1])
            np.add.at(cosine, (text[of[use]] * len(self.toxic))[cell] + self.example[at],
                      self.weight[at] * factor[use][cell])
            k = min(NEIGHBOURS, len(self.toxic))
            best = np.argpartition(-table, k - 1, axis=1)[:, :k]
            values = np.take_along_axis(table, best, 1)
            order = np.argsort(-values, axis=1, kind="stable")
            return np.take_along_axis(best, order, 1), np.take_along_axis(values, order, 1)

        some = min(FIRST_BLOCKS, self.n_blocks)
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argpartition(-bound, some - 1, axis=1)[:, :some], True, 1)
        best, values = search(first.ravel())
        # Only blocks that may beat the worst of the nearest so far are left to search.
        rest = ~first & (bound > (values[:, -1:] if values.shape[1] == NEIGHBOURS else 0))
        return search(rest.ravel()) if rest.any() else (best, values)


def _unit(text: np.ndarray, count: np.ndarray, factor: np.ndarray, n: int) -> np.ndarray:
    weight = (1 + np.log(count)) * factor
    return (weight / np.sqrt(np.bincount(text, weight ** 2, n))[text]).astype(np.float32)


def unit_vectors(run: Run, terms: np.ndarray, factors: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and weight of each text's vector of length one.

    Words that no example has are left out: they would shorten all cosines of a text alike.
    """
    text, term, count = _known(run, terms)
    return text, term, _unit(text, count, factors[term], run.n)


_VOTE = StructType([StructField("vote", DoubleType()),
                    StructField("nearest", ArrayType(LongType()))])


def _vote(docs: DataFrame, index: ExampleIndex, text: Column) -> Column:
    """The toxic share of the nearest examples' similarity, -1 without any, and their ids."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(_VOTE)
    def vote(texts: pa.Array) -> pa.Array:
        known, votes, ids = shared.value, [np.empty(0)], []
        for run in runs(texts):
            found, like = known.nearest(run)
            total = like.sum(1)
            toxic = known.toxic[found] if len(known.toxic) else like
            votes.append(np.where(total > 0, (like * toxic).sum(1) / np.maximum(total, 1e-9),
                                  -1.0))
            ids += [known.doc_ids[f[c > 0]] for f, c in zip(found, like, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(votes), pa.float64()), pa.array(ids, pa.list_(pa.int64()))],
            ["vote", "nearest"])

    return vote(text)


def _vote_bin(vote: Column) -> Column:
    return F.when(vote < 0, 0).otherwise(1 + F.floor(vote * (VOTE_BINS - 1))).cast("int")


def calibrate(counts: np.ndarray) -> np.ndarray:
    """Toxic share for each bin of votes, from (all, toxic) counts; never falls as votes rise.

    Neighbouring bins that would fall are pooled. The first bin, for texts without any known
    term, stands alone.
    """
    rate = (counts[:, 1].sum() + 1) / (counts[:, 0].sum() + 2)
    pools: list[list[float]] = []
    for n, bad in counts[1:]:
        pools.append([n + 0.5, bad + 0.5 * rate, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][0] >= pools[-1][1] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([(counts[0, 1] + rate) / (counts[0, 0] + 1)]
                    + [bad / n for n, bad, k in pools for _ in range(int(k))])


def _count_documents(terms: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for run in runs(batch.column(0)):
                total += np.bincount(_known(run, terms)[1], minlength=len(terms))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": np.append(some, len(terms)),
                                          "n": np.append(total[some], n)})

    return count


def _inverse_frequencies(docs: DataFrame, text_column: str, terms: np.ndarray) -> np.ndarray:
    """The terms' inverse document frequencies over all documents."""
    if not len(terms):
        return np.empty(0)
    counted = (docs.select(text_column).mapInArrow(_count_documents(terms), "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"])
    n = counted.reindex(range(len(terms) + 1), fill_value=0).to_numpy()
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def _index(docs: DataFrame, text_column: str, examples: pa.Table) -> ExampleIndex:
    """Examples given as ``doc_id, toxic, words, counts``, weighed by the whole corpus."""
    toxic = np.array(examples["toxic"].to_pylist(), float)
    words, counts = (examples[name].combine_chunks() for name in ("words", "counts"))
    terms, term = np.unique(words.flatten().to_numpy().view(np.uint64), return_inverse=True)
    example = np.repeat(np.arange(len(toxic)), words.value_lengths().to_numpy())
    factors = _inverse_frequencies(docs, text_column, terms)
    if len(terms):
        factors *= clearness(term, toxic[example], toxic.mean(), len(toxic))
    return ExampleIndex(terms, factors, example, term, counts.flatten().to_numpy(), toxic,
                        examples["doc_id"].to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Every row's probability of being toxic, with the ids of the examples that say so.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with a null in either are ignored, as are the
    labels of the fifth of ids that ``held_out`` marks. Up to EXAMPLES_PER_LABEL texts of either
    label are examples and up to CALIBRATION_ROWS others calibrate. Texts without a word of any
    example, null and empty ones among them, get the share of toxic ones among such texts. Rows
    that repeat an id are all returned. Without labels every score is 0; an empty table gives none.
    """
    held_out = is_part(id_column, 5, 0)
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                          & ~is_part("doc_id", 5, 0))
             .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
             .withColumn("turn", F.xxhash64("doc_id")))
    calibrates = F.col("turn") % 2 == 0

    def texts_of(rows: DataFrame) -> DataFrame:
        return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(
            F.broadcast(rows.select("doc_id", "toxic")), "doc_id")  # as many as the limits allow

    sides = [known.where(~calibrates & (F.col("toxic") == side)).orderBy("turn")
             .limit(EXAMPLES_PER_LABEL) for side in (True, False)]
    examples = (texts_of(sides[0].union(sides[1]))
                .select("doc_id", "toxic", _word_counts("text").alias("w"))
                .select("doc_id", "toxic", "w.*").toArrow())
    index = _index(docs, text_column, examples)
    votes = texts_of(known.where(calibrates).orderBy("turn").limit(CALIBRATION_ROWS))
    counts = np.zeros((VOTE_BINS + 1, 2))
    for r in (votes.select("toxic", _vote(docs, index, F.col("text")).alias("v"))
              .groupBy(_vote_bin(F.col("v.vote")).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("toxic").alias("bad")).collect()):
        counts[r["bin"]] = r["n"], r["bad"]
    chances = F.array(*map(F.lit, calibrate(counts).tolist())) if len(examples) else F.array(
        *[F.lit(0.0)] * (VOTE_BINS + 1))
    return (docs.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"),
                        _vote(docs, index, F.col(text_column)).alias("v"))
            .select("doc_id", "held_out", F.get(chances, _vote_bin(F.col("v.vote")))
                    .alias("score"), F.col("v.nearest").alias("nearest"))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int")
                    .alias("predicted"), "nearest"))
