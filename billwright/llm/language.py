"""Language identification with error-correcting output codes.

Every language gets a codeword, a row of a Hadamard matrix, so any two differ in
half of their bits. One binary classifier for each bit looks at a text's letter
n-grams and says how strongly the bit leans to either side. The text gets the
language whose codeword costs least, where a disagreeing bit costs more the surer
its classifier is; so a few wrong bits do no harm. Texts whose two best codewords
cost nearly the same are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from billwright.llm.words import Run, runs

UNDETERMINED = "und"
GRAM = 3
FEATURES = 1 << 13
AMBIGUOUS_BELOW = 0.5
_SHARPNESS = 6.0
_COUNTS_DDL = "lang string, grams array<double>"

_FOLD = np.zeros(256, np.uint32)  # not a letter: 0
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_HAS_ASCII_LETTER = (_FOLD > 0) & (np.arange(256) < 0x80)


def gram_counts(run: Run) -> np.ndarray:
    """Counts of hashed letter n-grams, a row for each text; blanks and marks act as one letter."""
    codes = _FOLD[run.data]
    if len(codes) < GRAM:
        return np.zeros((run.n, FEATURES), np.float32)
    hashed = np.zeros(len(codes) - GRAM + 1, np.uint32)
    for k in range(GRAM):
        hashed = hashed * np.uint32(0x9E3779B1) + codes[k:len(codes) - GRAM + 1 + k]
    hashed = (hashed * np.uint32(0x85EBCA6B) >> np.uint32(19)).astype(np.int64)
    cuts = np.minimum(run.bounds, len(hashed))
    # A text's last grams would reach into the next text.
    return np.stack([np.bincount(hashed[a:max(a, min(b, e - GRAM + 1))], minlength=FEATURES)
                     for a, b, e in zip(cuts[:-1], cuts[1:], run.bounds[1:], strict=True)]
                    ).astype(np.float32)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, at = batch.column("lang").to_pylist(), 0
        for run in runs(batch.column("text")):
            for lang, grams in zip(langs[at:at + run.n], gram_counts(run), strict=True):
                # A long text says no more about its language than a few hundred letters do.
                share = grams / max(grams.sum(), 1)
                totals[lang] = totals.get(lang, 0) + share.astype(np.float64)
            at += run.n
    for lang, grams in totals.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "grams": [grams]})


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1; any two differ in half of the bits, or one more."""
    matrix = np.ones((1, 1))
    while len(matrix) < max(n, 8):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:n, 1:]  # the first column is the same for all


@dataclass
class LanguageModel:
    """Languages in order, their codewords, and each n-gram's weight for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the cheapest codeword of each text, and its share of all likelihood."""
        leaning = grams @ self.weights / np.maximum(grams.sum(1, keepdims=True), 1)
        # log(1 + exp(-x)) and log(1 + exp(x)) differ by x, so that costs differ by a product only.
        cost = -_SHARPNESS / 2 * leaning @ self.codes.T
        chance = np.exp(cost.min(1, keepdims=True) - cost)
        return cost.argmin(1), 1 / chance.sum(1)


def language_totals(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages in order, and the summed n-gram shares of each one's texts, a row for each."""
    counted = (labelled.select("text", "lang").dropna().mapInArrow(_count_by_language, _COUNTS_DDL)
               .select("lang", F.posexplode("grams").alias("gram", "n"))
               .where("n > 0 or gram = 0")  # one row at least for each language
               .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toArrow()
    names = counted["lang"].combine_chunks().dictionary_encode()
    languages = names.dictionary.to_pylist()
    totals = np.zeros((len(languages), FEATURES))
    totals[names.indices.to_numpy(), counted["gram"].to_numpy()] = counted["n"].to_numpy()
    order = sorted(range(len(languages)), key=languages.__getitem__)
    return [languages[k] for k in order], totals[order]


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """The model of all rows of ``text`` and ``lang``; rows with a null are ignored.

    The driver gets one number for each language and n-gram it uses. No rows give no model.
    """
    languages, totals = language_totals(labelled)
    if not languages:
        return None
    usual = totals / np.maximum(totals.sum(1, keepdims=True), 1e-300) + 1e-6
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        for_one = ones.T @ usual / ones.sum(0)[:, None]
        for_zero = zeros.T @ usual / zeros.sum(0)[:, None]
        weights = np.nan_to_num(np.log(for_one) - np.log(for_zero), posinf=0, neginf=0)
    return LanguageModel(languages, codes, weights.T.astype(np.float32))


def _has_letter(run: Run) -> np.ndarray:
    found = run.count(run.text_of(np.flatnonzero(_HAS_ASCII_LETTER[run.data]))) > 0
    for k in np.flatnonzero(~found):
        text = run.data[run.bounds[k]:run.bounds[k + 1]].tobytes().decode("utf-8", "replace")
        found[k] = any(map(str.isalpha, text))
    return found


_PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                          StructField("ambiguous", BooleanType())])


def predict_language(docs: DataFrame, model: LanguageModel | None, text: Column) -> Column:
    """Struct of the predicted language, its score from 0 to 1, and whether it is ambiguous.

    ``und`` with score 0 if the text is null or has no letter, or if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], []
        for run in runs(texts):
            if known is None:
                names += [UNDETERMINED] * run.n
                scores.append(np.zeros(run.n))
                continue
            best, chance = known.predict(gram_counts(run))
            letters = _has_letter(run)
            names += [known.languages[b] if ok else UNDETERMINED
                      for b, ok in zip(best, letters, strict=True)]
            scores.append(np.where(letters, chance, 0.0))
        score = np.concatenate(scores) if scores else np.empty(0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score, pa.float64()),
             pa.array(score < AMBIGUOUS_BELOW)], ["lang_pred", "score", "ambiguous"])

    return predict(text)


def is_part(id_column: str, parts: int, part: int) -> Column:
    """Whether a row falls to one of ``parts`` fixed parts by a checksum of its id; null: none."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> DataFrame:
    """Every row's language, learned from two thirds of the labelled rows.

    ``held_out`` marks the third that taught nothing, for measuring accuracy. Other columns never
    enter a prediction.
    """
    held_out = is_part(id_column, 3, 1)
    model = fit_languages(docs.where(~held_out).select(F.col(text_column).alias("text"),
                                                       F.col(lang_column).alias("lang")))
    return (docs.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"),
                        predict_language(docs, model, F.col(text_column)).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def keep_identified(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    lang_column: str = "lang") -> DataFrame:
    """The documents in a known language, all columns kept; without any label all stay.

    Rejected are texts without a letter and those that fit two languages about equally.
    """
    model = fit_languages(docs.where(~is_part(id_column, 3, 1)).select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang")))
    if model is None:
        return docs
    return (docs.select(F.struct("*").alias("row"),
                        predict_language(docs, model, F.col(text_column)).alias("p"))
            .where((F.col("p.lang_pred") != UNDETERMINED) & ~F.col("p.ambiguous"))
            .select("row.*"))
