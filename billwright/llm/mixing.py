"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, shuffled, lie end to end on an endless tape that repeats
them, and the tape is cut into blocks of equally many words. The mix is a row of
slots. Slot i takes the fractional part of i times the golden ratio through the
sources' cumulative shares, so that any stretch of slots holds the sources close to
their shares. A source's k-th slot plays its tape's k-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwright.llm.words import WORD_PATTERN
from billwright.sources.scratch import written

WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_WORDS = 256
SLOTS_BEFORE_REPEAT = 1 << 31
_GOLDEN = 1_327_217_885  # odd, and next to SLOTS_BEFORE_REPEAT divided by the golden ratio
_SHUFFLE_BITS = 12
_SLOT_CHUNK = 1 << 16


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, total: float = 1.5,
                   most: float = 2.0) -> list[float]:
    """Words to take from each source, in the order of ``sizes``.

    The sources share ``total`` times all words by ``weights``, repeated as needed. A target stops
    at ``most`` times its source's size, and the others share the excess by their weights.
    """
    weight = [weights[k % len(weights)] for k in range(len(sizes))]
    left, open_, targets = total * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        share = left / sum(weight[k] for k in open_)
        above = {k for k in open_ if share * weight[k] > most * sizes[k]}
        if not above:
            for k in open_:
                targets[k] = share * weight[k]
            break
        for k in above:
            targets[k] = most * sizes[k]
        left -= sum(targets[k] for k in above)
        open_ -= above
    return targets


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], amount: str,
                   name: str) -> DataFrame:
    """Add the sum of ``amount`` over the group's earlier rows.

    ``chunk`` cuts each group into ordered ranges; totals of whole ranges are summed apart from
    the rows, so no task orders a whole group.
    """
    sums = rows.groupBy(group, chunk).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
                          .alias("_before"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(offsets, [group, chunk])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def _sources(sized: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source, null last, with its number, size and target.

    Sources are collections of documents, few enough to list on the driver.
    """
    found = [(r["source"], r["n"] or 0) for r in
             sized.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    found.sort(key=lambda s: (s[0] is None, s[0] or ""))
    targets = source_targets([n for _, n in found], weights)
    rows = [(k, s, n, t) for k, ((s, n), t) in enumerate(zip(found, targets, strict=True))]
    return sized.sparkSession.createDataFrame(
        rows, "source_no int, source string, source_size long, target double")


def schedule(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """Slots with their source's number and the rank of the slot within that source.

    Source k gets exactly ``quotas[k]`` slots: the sequence alone comes within a few slots of
    that, so its surplus is left out and what is missing follows at the end.
    """
    n, bounds, total = sum(quotas), [], 0
    for quota in quotas:
        total += quota
        bounds.append(total / max(n, 1))
    point = (F.col("slot") % SLOTS_BEFORE_REPEAT * _GOLDEN % SLOTS_BEFORE_REPEAT
             / SLOTS_BEFORE_REPEAT)
    number = F.size(F.filter(F.array(*map(F.lit, bounds[:-1] or [1.0])), lambda b: b <= point))
    drawn = (spark.range(n).withColumnRenamed("id", "slot").withColumn("source_no", number)
             .withColumn("chunk", F.floor(F.col("slot") / _SLOT_CHUNK)).withColumn("one", F.lit(1)))
    ranked = running_total(drawn, "source_no", "chunk", ["slot"], "one", "rank")
    quota = spark.createDataFrame(list(enumerate(quotas)), "source_no int, quota long")
    missing = (quota.join(drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("got")),
                          "source_no", "left").na.fill(0, ["got"]).where("got < quota")
               .select("source_no", F.explode(F.expr("sequence(got, quota - 1)")).alias("rank"))
               .withColumn("slot", n + F.col("rank")))
    return (ranked.join(F.broadcast(quota), "source_no").where("rank < quota")
            .select("slot", "source_no", "rank").unionByName(missing))


def _shuffle_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))


def _on_tape(sized: DataFrame, weights: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    """Documents with their place on their source's tape, and the schedule.

    Takes ``doc_id, source, size, shuffle``.
    """
    sources = _sources(sized, weights)
    known = sources.withColumnRenamed("source", "name")
    order = ["shuffle", "doc_id"]
    placed = (sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("range", F.shiftright("shuffle", 64 - _SHUFFLE_BITS))
              .withColumn("nth", F.row_number().over(
                  Window.partitionBy("source_no", "range").orderBy(*order))))
    placed = running_total(placed, "source_no", "range", order, "size", "begin")
    quotas = [-(-int(r["target"]) // BLOCK_WORDS) for r in sources.orderBy("source_no").collect()]
    return placed, schedule(sized.sparkSession, quotas)


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    return docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD_PATTERN))
        .cast("long").alias("size"), _shuffle_key(id_column, text_column).alias("shuffle"))


def _laps(most: float = 2.0) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(int(most) - 1)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix: each slot's pieces of documents, as a first word and a number of words.

    Every document is returned; one that the mix leaves out, or an empty one, has a row with a
    null slot and no words. ``document`` tells apart rows that repeat an id. A null source is a
    source of its own, null texts count as empty, and the same rows always give the same mix.
    """
    placed, slots = _on_tape(written(_sized(docs, id_column, text_column, source_column)), weights)
    first = F.col("begin") + F.col("lap") * F.col("source_size")
    end = F.least(first + F.col("size"), F.floor("target"))
    laps = (placed.withColumn("document", F.struct("source_no", "range", "nth"))
        .withColumn("lap", _laps()).withColumn("first", first).withColumn("end", end))
    block = F.when(F.col("end") > F.col("first"), F.sequence(
        F.floor(F.col("first") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS)))
    pieces = laps.withColumn("rank", F.explode_outer(block))
    begin = F.greatest(F.col("rank") * BLOCK_WORDS, F.col("first"))
    words = F.least((F.col("rank") + 1) * BLOCK_WORDS, F.col("end")) - begin
    return (pieces.join(slots, ["source_no", "rank"], "left")
            .select("slot", "document", "doc_id", "size", "source_size", "target",
                    (begin - F.col("first")).alias("first_word"),
                    F.when(F.col("slot").isNull(), 0).otherwise(words).alias("words")))


def words_taken(mix: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    return (mix.groupBy("document", "doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """The mix in whole documents, all columns kept.

    A document is played whole each time a slot plays the block that holds its first word, so it
    may be left out, stay, or appear twice. Empty documents go with the word that follows them,
    and rows that repeat id, text and source are played together.
    """
    sized = (_sized(docs, id_column, text_column, source_column)
             .groupBy("doc_id", "source", "shuffle").agg(F.sum("size").alias("size")))
    placed, slots = _on_tape(written(sized), weights)
    first = F.col("begin") + F.col("lap") * F.col("source_size")
    played = (placed.withColumn("lap", _laps()).where(first < F.floor("target"))
              .withColumn("rank", F.floor(first / BLOCK_WORDS))
              .join(slots, ["source_no", "rank"])
              .groupBy("doc_id", "source", "shuffle").agg(F.count(F.lit(1)).alias("times")))
    rows = docs.select(F.struct("*").alias("row"), _shuffle_key(id_column, text_column)
                       .alias("key"), F.col(id_column).alias("id"), F.col(source_column).alias("s"))
    return (rows.join(played, (F.col("key") == F.col("shuffle"))
                      & F.col("id").eqNullSafe(F.col("doc_id"))
                      & F.col("s").eqNullSafe(F.col("source")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))
