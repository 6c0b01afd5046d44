"""A Merkle manifest of a dataset: any changed row shows, with proof, in one root digest.

Rows are leaves. Each group's leaves, in the order of their ids, are hashed two by two until
one digest is left, and the groups' digests are hashed in the same way up to the root.

The levels are stored as rows of nodes. Each row links to the node ``LEVELS`` levels above it and
holds the neighbours that are hashed in on the way there, so a recursive query climbs from every
leaf to the root in few steps. Neighbours within those levels come from one small set of nodes,
which is hashed by one task, however many leaves a group has.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.llm.mixing import running_total
from billwright.sources.scratch import written

LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_TOP = "top"  # the tree of the groups' digests

# A step holds the digest hashed in before or after one's own; a node without a neighbour has none.
_FOLD = """aggregate({steps}, {start}, (digest, step) -> unhex(sha2(concat_ws('',
  lower(hex(step.before)), lower(hex(digest)), lower(hex(step.after))), 256)))"""
_NEIGHBOURS = """aggregate({steps}, X'', (all, step) -> concat(
  all, coalesce(step.before, step.after, X'')))"""

CLIMB_SQL = f"""
WITH RECURSIVE climb (doc_id, leaf, subroot, folded, proof, above) AS (
  SELECT doc_id, leaf, CAST(NULL AS BINARY), {_FOLD.format(steps="steps", start="found")},
         {_NEIGHBOURS.format(steps="steps")}, above
  FROM {{leaves}}
  UNION ALL
  SELECT climb.doc_id, climb.leaf, coalesce(climb.subroot, node.subroot),
         {_FOLD.format(steps="node.steps", start="climb.folded")},
         concat(climb.proof, {_NEIGHBOURS.format(steps="node.steps")}), node.above
  FROM climb JOIN {{nodes}} AS node ON climb.above = node.node
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, :root AS root,
       sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root,
       lower(hex(folded)) = :root AS verified
FROM climb WHERE above IS NULL
LIMIT ALL
"""


class Manifest(NamedTuple):
    """Stored leaves and nodes, and the root digest; none for a dataset without rows."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(columns: list[Column]) -> Column:
    """Hex SHA-256 of a row's values, each led by its length so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _pairs(digests: Column) -> Column:
    """The level above: every two neighbouring digests as one."""
    return F.transform(F.sequence(F.lit(0), F.size(digests) - 1, F.lit(2)), lambda i: F.unhex(
        F.sha2(F.concat_ws("", F.lower(F.hex(F.get(digests, i))),
                           F.lower(F.hex(F.get(digests, i + 1)))), 256)))


def _neighbours(levels: list[str], place: Column) -> Column:
    """What is hashed in at each level on the way up from a place on the lowest."""
    def step(k: int) -> Column:
        at = F.shiftright(place, k)
        is_second = at % 2 == 1
        return F.struct(F.when(is_second, F.get(levels[k], at - 1)).alias("before"),
                        F.when(~is_second, F.get(levels[k], at + 1)).alias("after"))
    return F.slice(F.array(*map(step, range(len(levels) - 1))), F.lit(1), F.col("height"))


def _climbed(nodes: DataFrame, widths: DataFrame) -> DataFrame:
    """Sets of up to 2**LEVELS neighbouring nodes with the levels above them.

    Takes ``tree, place, digest, item``; ``widths`` holds the number of nodes of each tree. A tree's
    last set is hashed up to its one digest, all others by LEVELS levels.
    """
    sets = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("set")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("members"))
    single = widths.where(F.col("width") <= 1 << LEVELS).select("tree", F.lit(0).cast("long")
                                                                .alias("set"), "width")
    height = F.coalesce(F.ceil(F.log2("width")), F.lit(LEVELS)).cast("int")
    levels = [f"level{k}" for k in range(LEVELS + 1)]
    sets = sets.join(single, ["tree", "set"], "left").withColumn("height", height).withColumn(
        levels[0], F.col("members.digest"))
    for k in range(LEVELS):
        sets = sets.withColumn(levels[k + 1], F.when(F.col("height") > k, _pairs(
            F.col(levels[k]))).otherwise(F.col(levels[k])))
    return sets.select(
        "tree", "set", F.get(levels[-1], F.lit(0)).alias("top"),
        F.col("width").isNotNull().alias("is_last"),
        F.transform("members", lambda m, i: F.struct(
            m["item"].alias("item"), m["digest"].alias("digest"),
            _neighbours(levels, i).alias("steps"))).alias("members"))


def _stored(nodes: DataFrame, above_top: Column) -> tuple[list[DataFrame], DataFrame]:
    """The rows of all bands of LEVELS levels, the lowest first, and each tree's one digest.

    ``above_top`` is the link of the nodes next below a tree's one digest.
    """
    widths = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    bands, tops = [], []
    while True:
        sets = written(_climbed(nodes, widths))
        name = F.concat_ws("/", "tree", F.lit(len(bands) + 1), "set")
        bands.append(sets.select(F.when(F.col("is_last"), above_top).otherwise(name)
                                 .alias("above"), F.inline("members")))
        tops.append(sets.where("is_last").select("tree", F.col("top").alias("digest")))
        higher = sets.where("not is_last")
        if higher.isEmpty():
            return bands, reduce(DataFrame.union, tops)
        nodes = higher.select("tree", F.col("set").alias("place"), F.col("top").alias("digest"),
                              name.alias("item"))
        widths = widths.where(F.col("width") > 1 << LEVELS).select(
            "tree", F.ceil(F.col("width") / (1 << LEVELS)).alias("width"))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each row's place in its tree, counted from 0 in the given order."""
    ranged = written(rows.repartitionByRange("tree", *order)
                     .withColumn("range", F.spark_partition_id()).withColumn("one", F.lit(1)))
    return written(running_total(ranged, "tree", "range", order, "one", "place")
                   .select("tree", "place", "digest", "item"))


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_column: str = "doc_id",
                   group_column: str = "lang", found: dict[str, str] | None = None) -> Manifest:
    """Hash all rows into a manifest.

    Leaves ascend by id within their group and groups by name, null first. Rows that repeat an id
    are ordered by their digests. ``found`` names, for some fields, columns that hold the values
    found in a later copy of the dataset; other fields are taken to be unchanged. Columns named in
    neither are ignored.
    """
    found = found or {}
    same = reduce(Column.__and__, [F.col(f).eqNullSafe(F.col(c)) for f, c in found.items()],
                  F.lit(True))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_column)), F.lit("")).alias("tree"),
        F.col(id_column).alias("doc_id"),
        F.unhex(row_digest([F.col(f) for f in fields])).alias("digest"),
        F.when(~same, F.unhex(row_digest([F.col(found.get(f, f)) for f in fields])))
        .alias("found")).withColumn("item", F.struct("doc_id", "found"))
    (lowest, *bands), tops = _stored(_placed(leaves, ["doc_id", "digest"]),
                                     F.concat(F.lit(f"{_TOP}/"), "tree"))
    groups = tops.select(F.lit(_TOP).alias("tree"), F.concat(F.lit(f"{_TOP}/"), "tree")
                         .alias("item"), "digest")
    top_bands, root = _stored(_placed(groups, ["item"]), F.lit(None).cast("string"))
    nodes = [band.select(F.col("item").alias("node"), "above", "steps", subroot.alias("subroot"))
             for some, subroot in ((bands, F.lit(None).cast("binary")),
                                   (top_bands[:1], F.col("digest")),
                                   (top_bands[1:], F.lit(None).cast("binary")))
             for band in some]
    found_root = root.select(F.lower(F.hex("digest"))).first()
    return Manifest(lowest.select("item.doc_id", F.col("digest").alias("leaf"),
                                  F.coalesce("item.found", "digest").alias("found"), "steps",
                                  "above"),
        written(reduce(DataFrame.union, nodes)), found_root[0] if found_root else None)


def verify_rows(manifest: Manifest) -> DataFrame:
    """Climb from every row, as found, to the root: which rows still lead to the root digest.

    ``folded_root`` is what the found row gives with the stored neighbours, ``proof_sha256`` the
    digest of these neighbours. No rows give no rows.
    """
    return manifest.leaves.sparkSession.sql(
        CLIMB_SQL, args={"root": manifest.root}, leaves=manifest.leaves, nodes=manifest.nodes)
