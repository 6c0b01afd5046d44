"""Secrets in text, told from copied examples by who owns them.

Patterns for assignments, access keys and long hex strings give the base findings.
Other long strings that mix letters and digits are candidates. For every value the
corpus is asked how many repositories and how many owners hold it: a value that
many owners share, or that one owner copied into many repositories, is an example
from some documentation or template; one that a few repositories hold looks live.
Live candidates become findings too.
All of it runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.sources.scratch import written

# kind: pattern, group with the secret's value, fewest characters of that value
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
CANDIDATE = "opaque"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_=-]{20,}"
FEWEST_DIGITS = FEWEST_LETTERS = 4
MOST_OWNERS = 2
MOST_REPOSITORIES = 20
_ORDER = [*KINDS, CANDIDATE]
_SPAN = "array<struct<start: int, rank: int, end: int, value: string>>"


def _spans(text: Column, kind: str, pattern: str, group: int, fewest: int) -> Column:
    """Matches of at least ``fewest`` characters as (start, rank of the kind, end, value hash).

    Built-in functions give no positions, but the text between matches does: a match starts
    after all earlier pieces and matches.
    """
    likely = pattern
    if kind in ("access", "hex"):  # a fixed prefix, which counts too, and one repeated class
        likely = f"{pattern[:-1]}{{{fewest - pattern.index('[')},}}"
    between = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                           between.alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPAN).alias("found"))
    empty = F.array().cast(_SPAN)

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(_ORDER.index(kind)).alias("rank"),
                        end.alias("end"), F.sha2(match["value"], 256).alias("value"))
        kept = F.length(match["value"]) >= fewest
        return F.struct(end.alias("at"), F.when(kept, F.concat(
            F.coalesce(state["found"], empty), F.array(span))).otherwise(state["found"])
            .alias("found"))

    found = F.aggregate(matches, start, add, lambda state: state["found"])
    return F.coalesce(F.when(text.rlike(likely), found), empty)


def _looks_live(value: Column) -> Column:
    digits = F.length(value) - F.length(F.translate(value, "0123456789", ""))
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    return (digits >= FEWEST_DIGITS) & (letters >= FEWEST_LETTERS)


def _candidates(text: Column, base: Column) -> Column:
    """Long mixed strings that touch no base finding."""
    mixed = r"(?=[A-Za-z+/_=-]*[0-9])" + CANDIDATE_PATTERN
    spans = _spans(text, CANDIDATE, CANDIDATE_PATTERN, 0, 20)
    free = F.filter(spans, lambda c: ~F.exists(
        base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    live = F.filter(free, lambda c: _looks_live(
        F.substring(text, c["start"] + 1, c["end"] - c["start"])))
    return F.coalesce(F.when(text.rlike(mixed), live), F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind."""
    kinds = F.array(*map(F.lit, _ORDER))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def value_owners(found: DataFrame) -> DataFrame:
    """How many repositories and owners hold each value; takes ``repository, owner, spans``.

    Counting within an owner first keeps a value that sits in a large share of all rows from
    meeting in one task.
    """
    held = found.select("repository", "owner", F.explode(
        F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
    by_owner = (held.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
                .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories")))
    return by_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"),
                                         F.count(F.lit(1)).alias("owners"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 owner_column: str = "source", repository_column: str = "doc_id",
                 most_owners: int = MOST_OWNERS,
                 most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Each row's base findings, and all findings with the owners of their values.

    ``base`` and ``spans`` are arrays of (start, rank of the kind, end, hash of the value), in
    characters with the end exclusive; ``n_shared`` counts the findings whose value more than
    ``most_owners`` owners or ``most_repositories`` repositories hold. Null texts count as empty,
    a null owner as one owner. Rows that repeat id and text are judged alike and all returned; an
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = F.concat(*[_spans(text, kind, *rule) for kind, rule in KINDS.items()])
    rows = (docs.select(F.col(id_column).alias("doc_id"), F.col(owner_column).alias("owner"),
                        F.col(repository_column).alias("repository"), text.alias("text"),
                        F.xxhash64(text).alias("text_hash"), base.alias("base"))
            .select("doc_id", "owner", "repository", "text_hash", "base",
                    _candidates(F.col("text"), F.col("base")).alias("more")))
    found = written(rows.withColumn("spans", F.concat("base", "more")).drop("more"))
    some = found.where(F.size("spans") > 0)
    is_copied = (F.col("owners") > most_owners) | (F.col("repositories") > most_repositories)
    # Each value has one row on the other side, so adaptive execution may split a very common one.
    judged = (some.select("doc_id", "text_hash", "spans").distinct()
              .select("doc_id", "text_hash", F.explode("spans").alias("span"))
              .withColumn("value", F.col("span.value"))
              .join(value_owners(some), "value")
              .where((F.col("span.rank") < _ORDER.index(CANDIDATE)) | ~is_copied)
              .groupBy("doc_id", "text_hash")
              .agg(F.collect_list("span").alias("judged"),
                   F.count_if(is_copied).alias("n_shared"))
              .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}))
    return (found.drop("spans")
            .join(judged, F.col("doc_id").eqNullSafe(F.col("id"))
                  & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "base", F.coalesce("judged", F.array().cast(_SPAN)).alias("spans"),
                    F.coalesce("n_shared", F.lit(0)).alias("n_shared")))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind, a checksum of the base findings, and all findings as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == _ORDER.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), "n_shared")
