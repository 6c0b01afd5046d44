"""Near copies: documents whose sets of word shingles overlap by a Jaccard share.

1. A text becomes the set of its distinct five-word shingles. Equal sets are one
   point from then on. Shingles are hashed into groups, and the number of shingles in
   each group are the point's coordinates.
2. Two sets that reach the share have a shingle in common among the first of each in
   any fixed order. With shingles of common passages last, few other sets share one, and
   the sets that do form a block.
3. In each block the point with the least id is compared with the others, which joins
   most copies of a text to one component.
4. Of two near sets the smaller has the shared shingle even earlier, within its first
   ninth or so. Where a passage makes up less than eight ninths of every text that holds
   it, its block therefore needs no search, however many texts that are.
5. Other blocks that still hold several components index their points in R-trees. The sum
   of the smaller coordinates of two points bounds their overlap, and of a point and the
   upper corner of a node that with all points below. So far pairs go by whole nodes. A
   large block is cut into chunks, and each task searches one chunk for another's points.
6. Pairs that survive the bound meet a closer one with finer groups, and what is left is
   verified on the whole sets.

Pairs within a component are never listed, so a large group of copies costs no more
than its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from billwright.llm.components import components
from billwright.llm.words import WORD_PATTERN, Run, mix, runs
from billwright.sources.scratch import written

SHINGLE_WORDS = 5
GROUPS = 256
COMMON_SHINGLES = 1 << 16
COMMON_IN_RUN = 3
NODE_POINTS = 16
CHUNK_POINTS = 4096
_PLACES = np.array([3, 5, 7, 9], np.uint64)  # so that the order of few words counts


def _share_reached(overlap, sizes):
    """Whether the overlap is 0.8 of the union or more, given the sum of both sizes."""
    return 9 * overlap >= 4 * sizes


def shingle_sets(run: Run) -> list[np.ndarray]:
    """Ascending distinct shingle hashes of each text, A-Z as a-z.

    A text of fewer words than a shingle has all its words as its only one.
    """
    hashes = run.hashes(run.starts, run.ends, lower=True)
    shingles, first = run.windows(hashes, SHINGLE_WORDS)
    cuts = np.searchsorted(run.text[first], np.arange(run.n + 1))
    words = np.searchsorted(run.text, np.arange(run.n + 1))
    sets = []
    for k in range(run.n):
        own = shingles[cuts[k]:cuts[k + 1]]
        if len(own):
            own.sort()
            own = own[np.append(True, own[1:] != own[:-1])]
        elif words[k] < words[k + 1]:
            few = hashes[words[k]:words[k + 1]]
            own = mix((few * _PLACES[:len(few)]).sum(keepdims=True))
        sets.append(own)
    return sets


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name of the set; none for the empty set."""
    if not len(shingles):
        return None
    total = shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


_POINT = StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType()),
                     StructField("counts", BinaryType())])
_SET = StructType([StructField("set_id", LongType()),
                   StructField("shingles", ArrayType(LongType()))])


def pack_counts(shingles: np.ndarray) -> bytes:
    """The number of shingles in each group, in one byte each if that is enough, else in four."""
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=GROUPS)
    return counts.astype(np.uint8 if counts.max() < 256 else "<u4").tobytes()


def unpack_counts(packed: list[bytes]) -> np.ndarray:
    """A row of group counts for each set."""
    return np.stack([np.frombuffer(c, np.uint8 if len(c) == GROUPS else "<u4")
                     for c in packed]).astype(np.int64)


@F.arrow_udf(_POINT)
def _point(texts: pa.Array) -> pa.Array:
    rows = [(len(s), set_id(s), pack_counts(s)) for run in runs(texts) for s in shingle_sets(run)]
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
         pa.array(columns[2], pa.binary())], ["n_shingles", "set_id", "counts"])


@F.arrow_udf(_SET)
def _named_set(texts: pa.Array) -> pa.Array:
    sets = [s for run in runs(texts) for s in shingle_sets(run)]
    return pa.StructArray.from_arrays(
        [pa.array(map(set_id, sets), pa.int64()),
         pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"])


@F.arrow_udf(BooleanType())
def _near(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([bool(_share_reached(len(np.intersect1d(a, b, assume_unique=True)),
                                         len(a) + len(b)))
                     for a, b in ((a.values.to_numpy(), b.values.to_numpy())
                                  for a, b in zip(left, right, strict=True))], pa.bool_())


@F.arrow_udf(BinaryType())
def _fine_groups(sets: pa.Array) -> pa.Array:
    """Each shingle's group among 65536, in two bytes."""
    return pa.array([(s.values.to_numpy().view(np.uint64) >> np.uint64(48)).astype("<u2").tobytes()
                     for s in sets], pa.binary())


@F.arrow_udf(BooleanType())
def _may_be_near(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether enough shingles of both sets have a group that the other set has too."""
    rows = ((np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2"))
            for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True))
    return pa.array([bool(_share_reached(min(np.isin(a, b).sum(), np.isin(b, a).sum()),
                                         len(a) + len(b))) for a, b in rows], pa.bool_())


def _often_in_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch.column(0)):
            shingles, n = np.unique(np.concatenate(shingle_sets(run)), return_counts=True)
            often = n >= COMMON_IN_RUN
            yield pa.RecordBatch.from_pydict({"shingle": shingles[often].view(np.int64),
                                              "n": n[often]})


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Hashes of shingles that many texts hold, the rarest first.

    They only decide an order, so their bounded number loses no pair.
    """
    counted = texts.mapInArrow(_often_in_run, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect()
    return np.array([r["shingle"] for r in reversed(top)], np.int64).view(np.uint64)


def first_shingles(shingles: np.ndarray, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Enough of a set's shingles, in the fixed order, to share one with every near set.

    ``common`` is ascending and ``rank`` gives the place of each of them in the order.
    """
    n = len(shingles) - -(-4 * len(shingles) // 5) + 1 if len(shingles) else 0
    if not len(common):
        return shingles[:n]
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    is_common = common[at] == shingles
    first = shingles[~is_common][:n]
    if len(first) < n:
        late = np.argsort(rank[at[is_common]])[:n - len(first)]
        first = np.concatenate([first, shingles[is_common][late]])
    return first


def early_shingles(n: int) -> int:
    """How many first shingles of a set of ``n`` hold one of every near set that is no smaller."""
    return n - -(-8 * n // 9) + 1


def _block_entries(common: np.ndarray) -> Callable:
    order = np.argsort(common)
    ascending = common[order]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task need no second entry
        for batch in batches:
            for run in runs(batch.column(0)):
                found, ids, early, sizes = [np.empty(0, np.uint64)], [], [], []
                for shingles in shingle_sets(run):
                    name = set_id(shingles)
                    if name is not None and name not in seen:
                        seen.add(name)
                        found.append(first_shingles(shingles, ascending, order))
                        ids.append(np.full(len(found[-1]), name))
                        early.append(np.arange(len(found[-1])) < early_shingles(len(shingles)))
                        sizes.append(np.full(len(found[-1]), len(shingles)))
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate(found).view(np.int64),
                    "set_id": np.concatenate(ids or [np.empty(0, np.int64)]),
                    "early": np.concatenate(early or [np.empty(0, bool)]).astype(np.int64),
                    "size": np.concatenate(sizes or [np.empty(0, np.int64)])})

    return entries


_ENTRY_DDL = "shingle long, set_id long, early long, size long"
_BLOCK_DDL = _ENTRY_DDL + ", first long, first_size long"


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries in order, those whose shingle has several sets, with the least of them."""
    shingle = first = last = None
    for batch in batches:
        found = []
        for own, *entry in zip(*(c.to_numpy().tolist() for c in batch.columns), strict=True):
            if own != shingle:
                shingle, first, last = own, entry, entry[0]
            elif entry[0] != last:
                if last == first[0]:
                    found.append((own, *first, first[0], first[2]))
                found.append((own, *entry, first[0], first[2]))
                last = entry[0]
        columns = np.array(found, np.int64).reshape(-1, 6).T
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns],
            ["shingle", "set_id", "early", "size", "first", "first_size"])


class CountTree:
    """An R-tree of count vectors, packed by size and first coordinates."""

    def __init__(self, counts: np.ndarray):
        self.sizes = counts.sum(1)
        order = np.lexsort((counts[:, 0], self.sizes))
        self.levels = [(counts[order], self.sizes[order], order)]  # upper corner, least size
        while len(self.levels[-1][0]) > NODE_POINTS:
            upper, least, _ = self.levels[-1]
            starts = np.arange(0, len(upper), NODE_POINTS)
            self.levels.append((np.maximum.reduceat(upper, starts),
                                np.minimum.reduceat(least, starts), starts))

    def reachable(self, point: np.ndarray) -> np.ndarray:
        """Numbers of the points whose bound on the overlap allows the share."""
        size, nodes = point.sum(), np.arange(len(self.levels[-1][0]))
        for depth in reversed(range(len(self.levels))):
            upper, least, _ = self.levels[depth]
            bound = np.minimum(upper[nodes], point).sum(1)
            nodes = nodes[_share_reached(bound, size + least[nodes])]
            if depth:
                below = nodes[:, None] * NODE_POINTS + np.arange(NODE_POINTS)
                nodes = below[below < len(self.levels[depth - 1][0])]
        return self.levels[0][2][nodes]


def _search(table: pa.Table) -> pa.Table:
    """Pairs of different components, the smaller set early, that the bound lets pass.

    Rows that ``asks`` marks are compared with those that ``answers`` marks.
    """
    ids, component, early, asks, answers = (table[c].to_numpy() for c in (
        "set_id", "component", "early", "asks", "answers"))
    counts = unpack_counts(table["counts"].to_pylist())
    sizes, answering = counts.sum(1), np.flatnonzero(answers)
    tree, left, right = CountTree(counts[answering]), [np.empty(0, np.int64)], []
    for k in np.flatnonzero(asks):
        near = answering[tree.reachable(counts[k])]
        near = near[(component[near] != component[k])
                    & (np.where(sizes[near] < sizes[k], early[near], early[k]) > 0)]
        left.append(np.full(len(near), ids[k]))
        right.append(ids[near])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate([left[0], *right])})


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs whose whole sets reach the share; only their texts are read and compared."""
    pairs = written(pairs)
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = written(points.join(named, "set_id", "left_semi").select("text_hash"))
    sets = written(texts.withColumn("text_hash", F.xxhash64("text"))
                   .join(holders, "text_hash", "left_semi").dropDuplicates(["text_hash"])
                   .select(_named_set("text").alias("s")).select("s.*"))
    # Fine groups take a quarter of the sets' size, and few pairs that they let pass aren't near.
    fine = sets.select("set_id", _fine_groups("shingles"))
    likely = written(pairs.join(fine.toDF("a", "left"), "a").join(fine.toDF("b", "right"), "b")
                     .where(_may_be_near("left", "right")).select("a", "b"))
    return (likely.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .where(_near("left", "right")).select("a", "b"))


def _bounded(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs whose summed smaller counts allow the share."""
    @F.arrow_udf(BooleanType())
    def allowed(left: pa.Array, right: pa.Array) -> pa.Array:
        if not len(left):
            return pa.array([], pa.bool_())
        a, b = unpack_counts(left.to_pylist()), unpack_counts(right.to_pylist())
        return pa.array(_share_reached(np.minimum(a, b).sum(1), a.sum(1) + b.sum(1)))

    return (pairs.join(points.toDF("a", "left"), "a").join(points.toDF("b", "right"), "b")
            .where(allowed("left", "right")).select("a", "b"))


def search_groups(blocks: DataFrame, stars: DataFrame) -> DataFrame:
    """Members of the blocks that still hold several components, in groups to search.

    A group is a ``shingle`` with two chunks, ``x`` and ``y``, and holds no other rows; those of a
    block of up to CHUNK_POINTS members are one. Two members need no comparison if both belong to
    the block's most frequent component or neither has the shingle early. So a chunk holds members
    of one kind, and chunks whose kinds have a bit in common don't meet.
    """
    # A passage gives one block for each of its shingles, often with the same members. The first of
    # them in the order is early in all sets in which another is.
    members = (blocks.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("of"),
        F.sum("early").alias("early"))
        .where("members > 2 and early > 0").groupBy("members", "of")
        .agg(F.max(F.struct("early", "shingle")).alias("first")).select("first.shingle"))
    labelled = (blocks.join(members, "shingle").join(stars.withColumnRenamed("node", "set_id"),
                                                 "set_id", "left")
                .select("shingle", "set_id", "early",
                        F.coalesce("component", "set_id").alias("component")))
    most = (labelled.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum("early").alias("early"))
            .groupBy("shingle").agg(F.max(F.struct("n", "component", "early")).alias("most"),
                                    F.sum("n").alias("members"), F.sum("early").alias("early"),
                                    F.count(F.lit(1)).alias("parts"))
            .where("parts > 1"))
    main_early, main_late = F.col("most.early"), F.col("most.n") - F.col("most.early")
    other_early = F.col("early") - main_early
    other_late = F.col("members") - F.col("most.n") - other_early
    large = F.col("members") > CHUNK_POINTS
    chunks = F.transform(F.array(other_early, other_late, main_early, main_late),
                         lambda n: F.greatest(F.ceil(n / CHUNK_POINTS), F.lit(1)).cast("int"))
    most = most.select(
        "shingle", "members", F.col("most.component").alias("main"), chunks.alias("chunks"),
        F.when(large, F.flatten(F.transform(chunks, lambda n, kind: F.transform(
            F.sequence(F.lit(0), n - 1), lambda k: 4 * k + kind)))).otherwise(
                F.array(F.lit(0))).alias("all"))
    is_main = F.col("component") == F.col("main")
    kind = F.when(is_main, 2).otherwise(0) + F.when(F.col("early") > 0, 0).otherwise(1)
    own = F.when(large, 4 * F.pmod(F.xxhash64("set_id"), F.get("chunks", kind)) + kind).otherwise(
        0).cast("int")
    met = F.filter("all", lambda c: c.bitwiseAND(F.col("own")).bitwiseAND(3) == 0)
    x, y = F.least("own", "met"), F.greatest("own", "met")
    return (labelled.join(most, "shingle").withColumn("is_main", is_main).withColumn("own", own)
            .withColumn("met", F.explode(met)).select(
                "shingle", x.alias("x"), y.alias("y"), "set_id", "component", "early",
                ((F.col("own") == x) & ((x != y) | ~F.col("is_main"))).alias("asks"),
                (F.col("own") == y).alias("answers")))


def _left_pairs(blocks: DataFrame, points: DataFrame, stars: DataFrame) -> DataFrame:
    """Pairs across components that the search of the blocks finds."""
    return (search_groups(blocks, stars).join(points, "set_id").groupBy("shingle", "x", "y")
            .applyInArrow(_search, "a long, b long"))


def near_copy_links(texts: DataFrame, points: DataFrame) -> DataFrame:
    """Links that join all near sets into their components: ``a, b``, both set ids.

    ``texts`` holds ``text``, ``points`` one row of ``set_id, counts, text_hash`` for each set,
    the last for a text that has it.
    """
    common = common_shingles(texts.select("text"))
    entries = texts.select("text").mapInArrow(_block_entries(common), _ENTRY_DDL)
    blocks = written(entries.repartition("shingle").sortWithinPartitions("shingle", "set_id")
                     .mapInArrow(_shared, _BLOCK_DDL))
    # No overlap exceeds the smaller set, so most pairs go by their sizes alone.
    stars = _ordered(blocks.where((F.col("set_id") != F.col("first")) & _share_reached(
        F.least("size", "first_size"), F.col("size") + F.col("first_size"))).select(
        F.col("first").alias("a"), F.col("set_id").alias("b")))
    counts = points.drop("text_hash")
    links = written(_verified(_bounded(stars, counts), texts, points))
    rest = _ordered(_left_pairs(blocks, counts, components(links)))
    return links.union(_verified(rest.join(stars, ["a", "b"], "left_anti"), texts, points))


def _labelled(texts: DataFrame) -> DataFrame:
    """Each row of ``doc_id, text`` with its set, its text's hash and its component's least id."""
    known = written(texts.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                 _point("text").alias("p")).select("doc_id", "text_hash", "p.*"))
    points = known.where("set_id is not null").dropDuplicates(["set_id"]).select(
        "set_id", "counts", "text_hash")
    stars = components(near_copy_links(texts.select("text"), written(points)))
    named = (known.drop("counts").join(stars.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    least = named.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").withColumn(
        "component_id", F.when(F.col("component").isNull(), F.col("doc_id"))
        .otherwise(F.col("component_id")))


def near_copy_components(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Every row with the size of its shingle set and the least id it is linked to.

    Links are near or equal sets; texts without words, null ones among them, have no shingles and
    no links, and their own id. An id repeated with other text is another document. A null id
    names no component. Other columns are ignored.
    """
    return _labelled(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias(
        "text"))).select("doc_id", "n_shingles", "component_id", "set_id")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One document of each component, the one with the least id, with all columns.

    A null id comes after all others. Texts without words all stay.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    stays = (_labelled(texts).where("component is not null").groupBy("component")
             .agg(least.alias("kept"))
             .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")))
    # Kept rows are found by their texts' hashes, so that no text is shingled again.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                       F.xxhash64(text_column).alias("text_hash"),
                       F.coalesce(F.col(text_column), F.lit("")).rlike(WORD_PATTERN)
                       .alias("has_words"))
    kept = rows.where("has_words").join(
        stays, F.col("id").eqNullSafe(F.col("kept_id"))
        & (F.col("text_hash") == F.col("kept_hash"))).dropDuplicates(["id", "text_hash"])
    return rows.where("not has_words").select("row.*").unionByName(kept.select("row.*"))
