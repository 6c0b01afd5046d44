"""Quality rules whose cutoffs are held to a limit on false rejections.

Fixed rules drop texts that are very short or that mostly repeat themselves. Beyond
them each measure of a text gets a cutoff from labelled documents. One part of these
proposes, for every length class, sets of cutoffs from the mildest to the strictest:
each set is the best where rejecting a good document weighs as much as missing a
certain number of bad ones. On the other part an exact binomial bound must show that
a set, all its measures together, rejects at most a small share of the good
documents of the class. The first set that fails ends the row, so the bound needs
correcting only for the number of classes. The last set that passed is used; a class
without one rejects nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from billwright.llm.words import Run, runs
from billwright.sources.scratch import written

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
LENGTH_CLASSES = (100, 300, 1000)  # smallest number of words of each class
CUTOFF_STEPS = 100
PROPOSING_SHARE = 4  # one labelled document in so many proposes cutoffs, the others test them

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_upper", "n_marks")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True


def _repeated(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each entry in order: 0 if its text has it once, 1 for the first of several, 2 after."""
    order = np.lexsort((hashes, texts))
    same = (np.diff(hashes[order].view(np.int64)) == 0) & (np.diff(texts[order]) == 0)
    before, after = np.append(False, same), np.append(same, False)
    kinds = np.zeros(len(hashes), np.int8)
    kinds[order] = np.where(before, 2, np.where(after, 1, 0))
    return kinds


def measure(run: Run) -> dict[str, np.ndarray]:
    """The counts behind all rules for each text of a run."""
    n_words, data = run.count(run.text), run.data
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # bytes that begin a character
    lines, ends, of = run.spans(data == 0x0A)
    words_before = np.searchsorted(run.starts, np.stack([lines, ends]))
    full = words_before[1] > words_before[0]
    lines, ends, of = lines[full], ends[full], of[full]
    again = _repeated(run.hashes(lines, ends), of) == 2
    window, first = run.windows(run.hashes(run.starts, run.ends), REPEAT_WINDOW)
    found = first[_repeated(window, run.text[first]) > 0]
    covered = np.zeros(len(run.starts) + REPEAT_WINDOW, bool)
    for k in range(REPEAT_WINDOW):
        covered[found + k] = True
    each = {"n_symbols": _SYMBOL, "n_upper": _UPPER, "n_marks": _MARK}
    return {"n_words": n_words,
            "word_chars": run.count(run.text, letters[run.ends] - letters[run.starts]),
            "n_dup_lines": run.count(of[again]), "n_lines": run.count(of),
            "n_repeat_words": run.count(run.text[covered[:len(run.starts)]]),
            **{name: run.count(run.text_of(np.flatnonzero(mask[data])))
               for name, mask in each.items()}}


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _FIELDS]))
def text_measures(texts: pa.Array) -> pa.Array:
    """The counts of each text; null counts as empty."""
    found = [measure(run) for run in runs(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([f[name] for f in found]) if found else [], pa.int64())
         for name in _FIELDS], list(_FIELDS))


def rule_scores() -> dict[str, Column]:
    """What each cutoff applies to, from 0 (fine) to 1."""
    def share(part: str, whole: str) -> Column:
        return F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0))

    return {"symbols": share("n_symbols", "word_chars"), "marks": share("n_marks", "word_chars"),
            "repeated_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"),
            "capitals": share("n_upper", "word_chars")}


def length_class() -> Column:
    """The number of the text's length class."""
    return sum(((F.col("n_words") >= n).cast("int") for n in LENGTH_CLASSES), F.lit(0))


def binomial_tail(found: int, n: int, rate: float) -> float:
    """Probability of at most ``found`` among ``n`` draws of probability ``rate``, exactly."""
    terms = [lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(rate)
             + (n - k) * log1p(-rate) for k in range(found + 1)]
    top = max(terms)
    return min(1.0, exp(top) * sum(exp(t - top) for t in terms))


@dataclass(frozen=True)
class RiskLimit:
    """In each length class at most ``rate`` of good documents may be rejected, but for ``error``.

    ``error`` is the probability that any class breaks the limit. ``prices`` says how many missed
    bad documents one rejected good document outweighs, from the mildest set of cutoffs to the
    strictest.
    """

    rate: float = 0.01
    error: float = 0.05
    prices: tuple[int, ...] = (640, 320, 160, 80, 40, 20)


Cutoffs = dict[str, float]


def propose_cutoffs(labelled: DataFrame, limit: RiskLimit) -> dict[int, list[Cutoffs]]:
    """For each length class a set of cutoffs by price; a measure that gains nothing has none.

    Only counts of a fixed number of cells reach the driver, whatever the number of documents.
    """
    scores = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.ceil(s * CUTOFF_STEPS)
                                          .cast("int").alias("step"))
                                 for name, s in rule_scores().items()]))
    cells = (labelled.select(length_class().alias("stratum"), "good", scores.alias("cell"))
             .groupBy("stratum", "cell.rule", "cell.step")
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
             .collect())
    counts: dict[tuple[int, str], np.ndarray] = {}
    for c in cells:
        table = counts.setdefault((c["stratum"], c["rule"]), np.zeros((CUTOFF_STEPS + 1, 2), int))
        table[c["step"]] += (c["good"], c["bad"])
    proposed = {stratum: [{} for _ in limit.prices] for stratum, _ in sorted(counts)}
    for (stratum, rule), table in sorted(counts.items()):
        above = table.sum(0) - np.cumsum(table, 0)  # rejected at each cutoff: good, bad
        for cutoffs, price in zip(proposed[stratum], limit.prices, strict=True):
            worth = above[:, 1] - price * above[:, 0]
            if worth.max() > 0:
                cutoffs[rule] = int(np.flatnonzero(worth == worth.max())[-1]) / CUTOFF_STEPS
    return proposed


def _rejects(stratum: int, cutoffs: Cutoffs) -> Column:
    scores, above = rule_scores(), F.lit(False)
    for rule, cutoff in cutoffs.items():
        above |= scores[rule] > cutoff
    return (length_class() == stratum) & above


def safe_cutoffs(labelled: DataFrame, limit: RiskLimit) -> dict[int, Cutoffs]:
    """The strictest set of cutoffs of each length class that keeps the limit.

    Takes rows with ``doc_id``, the measures and ``good``. A score above its cutoff rejects.
    """
    proposes = F.pmod(F.xxhash64("doc_id"), F.lit(PROPOSING_SHARE)) == 0
    proposed = propose_cutoffs(labelled.where(proposes), limit)
    if not proposed:
        return {}
    tests = [F.count_if(_rejects(stratum, cutoffs)).alias(f"{stratum}_{k}")
             for stratum, sets in proposed.items() for k, cutoffs in enumerate(sets)]
    good = {r["stratum"]: r for r in labelled.where(~proposes & F.col("good")).groupBy(
        length_class().alias("stratum")).agg(F.count(F.lit(1)).alias("n"), *tests).collect()}
    chosen: dict[int, Cutoffs] = {}
    for stratum, sets in proposed.items():
        for k, cutoffs in enumerate(sets if stratum in good else []):
            found = good[stratum]
            if binomial_tail(found[f"{stratum}_{k}"], found["n"], limit.rate) > limit.error / (
                    len(LENGTH_CLASSES) + 1):
                break
            chosen[stratum] = cutoffs
    return chosen


def apply_quality_rules(docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit(),
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row with its counts, whether it fails a fixed rule, and whether it is kept.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null in either are
    ignored, and without labels only the fixed rules reject. Null texts count as empty. Rows that
    repeat an id are judged each by its own text; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    counted = written(texts.select("doc_id", text_measures("text").alias("m"))
                      .select("doc_id", "m.*"))  # labels meet the counts, so no text is shuffled
    judged = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good"))
    failed = ((F.col("n_words") < FEWEST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    labelled = written(counted.join(judged, "doc_id").where(~failed))
    rejected = F.lit(False)
    for stratum, cutoffs in safe_cutoffs(labelled, limit).items():
        rejected |= _rejects(stratum, cutoffs)
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept"))
