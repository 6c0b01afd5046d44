"""Key matching against the building lookup: exact, suffix-stripped and containment.

Containment ("one key occurs inside the other") would be a nested-loop join.
Here it is an equi-join instead: every key is cut into its substrings of the
lengths that occur on the other side, and those substrings are joined on
equality. The table of distinct key lengths is bounded by the longest key, so
broadcasting it is safe; both key sides are distinct keys, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.text import blank_to_null, strip_trailing_t


def _substrings(df: DataFrame, key: str, lengths: DataFrame) -> DataFrame:
    """Rows of ``df`` repeated once per substring of ``key`` whose length is in ``lengths``."""
    positions = df.select("*", F.explode(F.sequence(F.lit(1), F.length(key))).alias("_pos"))
    cut = positions.join(F.broadcast(lengths), F.col("_pos") + F.col("_len") - 1 <= F.length(key))
    return cut.select("*", F.substring(F.col(key), F.col("_pos"), F.col("_len")).alias("_sub")) \
        .drop("_pos", "_len")


def contains_pairs(outer: DataFrame, outer_key: str, inner: DataFrame, inner_key: str) -> DataFrame:
    """Pairs (outer_key, inner_key) where the outer key contains the inner key; empty keys excluded."""
    o = outer.select(outer_key).where(F.col(outer_key).isNotNull() & (F.col(outer_key) != "")) \
        .distinct()
    i = inner.select(inner_key).where(F.col(inner_key).isNotNull() & (F.col(inner_key) != "")) \
        .distinct()
    lengths = i.select(F.length(inner_key).alias("_len")).distinct()
    subs = _substrings(o, outer_key, lengths)
    return subs.join(i, subs["_sub"] == i[inner_key]).select(outer_key, inner_key).distinct()


def either_contains(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Pairs (left_key, right_key) where either key contains the other."""
    a = contains_pairs(left, left_key, right, right_key)
    b = contains_pairs(right, right_key, left, left_key).select(left_key, right_key)
    return a.unionByName(b).distinct()


def lookup_jobs(site_lookup: DataFrame) -> DataFrame:
    """Lookup rows with key forms of their job number and building code."""
    return site_lookup.select(
        F.upper(blank_to_null("location_job_no")).alias("lookup_job"),
        F.upper(blank_to_null("building_code")).alias("building_code"),
        blank_to_null("emid").alias("emid"), "source_row")


def match_job_numbers(jobs: DataFrame, site_lookup: DataFrame, job_col: str = "job_number") -> DataFrame:
    """Match distinct job keys to lookup jobs: EXACT, STRIP_T, CONTAINS or NONE.

    ``jobs`` holds a ``job_col`` already in key form (trimmed, upper case).
    The result has the job, the matched lookup job, the method, and the
    building code and EMID of the first lookup row carrying the matched job.
    """
    keys = jobs.select(job_col).where(F.col(job_col).isNotNull() & (F.col(job_col) != "")) \
        .distinct().withColumnRenamed(job_col, "job")
    lk = lookup_jobs(site_lookup).where(F.col("lookup_job").isNotNull())
    first_row = lk.groupBy("lookup_job").agg(
        F.min(F.struct("source_row", "building_code", "emid")).alias("r"))
    first_row = first_row.select("lookup_job", F.col("r.building_code").alias("building_code"),
                                 F.col("r.emid").alias("emid"))
    lookup_keys = lk.select("lookup_job").distinct()

    exact = keys.join(lookup_keys, keys["job"] == lookup_keys["lookup_job"]) \
        .select("job", "lookup_job", F.lit(1).alias("_rank"))
    stripped = keys.withColumn("_bare", strip_trailing_t(F.col("job")))
    by_plain = stripped.join(lookup_keys, stripped["_bare"] == lookup_keys["lookup_job"]) \
        .select("job", "lookup_job", F.lit(2).alias("_rank"))
    lk_bare = lookup_keys.withColumn("_lbare", strip_trailing_t(F.col("lookup_job")))
    by_bare = stripped.join(lk_bare, stripped["_bare"] == lk_bare["_lbare"]) \
        .select("job", "lookup_job", F.lit(3).alias("_rank"))
    equal = exact.unionByName(by_plain).unionByName(by_bare)
    rest = keys.join(equal.select("job"), "job", "left_anti")
    contained = either_contains(rest, "job", lookup_keys, "lookup_job") \
        .select("job", "lookup_job", F.lit(4).alias("_rank"))
    cands = equal.unionByName(contained)
    best = cands.groupBy("job").agg(F.min(F.struct("_rank", "lookup_job")).alias("b"))
    method = (F.when(F.col("b._rank") == 1, F.lit("EXACT"))
              .when(F.col("b._rank") <= 3, F.lit("STRIP_T"))
              .when(F.col("b._rank") == 4, F.lit("CONTAINS")).otherwise(F.lit("NONE")))
    out = keys.join(best, "job", "left").select(
        F.col("job").alias(job_col), F.col("b.lookup_job").alias("matched_job_no"),
        method.alias("method"))
    return out.join(first_row, out["matched_job_no"] == first_row["lookup_job"], "left") \
        .select(job_col, "matched_job_no", "method", "building_code", "emid")


def match_job_number(aus_lines: DataFrame, site_lookup: DataFrame) -> DataFrame:
    """Each distinct subcontractor job number matched to a lookup job."""
    jobs = aus_lines.select(F.upper(blank_to_null("job_number")).alias("job_number"))
    return match_job_numbers(jobs, site_lookup).select(
        "job_number", "matched_job_no", "method", "building_code")


def match_location(bci_lines: DataFrame, site_lookup: DataFrame) -> DataFrame:
    """Each distinct BCI location matched by building code, numeric location reference, then name.

    References are compared as numbers, so leading zeros don't matter.
    """
    pairs = bci_lines.select(blank_to_null("location_number").alias("location_number"),
                             blank_to_null("location").alias("location")).distinct()
    lk = site_lookup.select(F.upper(blank_to_null("building_code")).alias("code"),
                            F.col("loc_ref"), blank_to_null("location_job_name").alias("name"),
                            "source_row")
    codes = lk.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.min("source_row").alias("_r")).select(F.col("code").alias("code_hit"))
    refs = lk.where(F.col("loc_ref") > 0).groupBy("loc_ref").agg(
        F.min(F.struct("source_row", "code")).alias("r")).select(
        F.col("loc_ref").cast("string").alias("ref_key"), F.col("r.code").alias("ref_code"))
    names = lk.where(F.col("name").isNotNull()).select(
        F.lower("name").alias("lname"), "source_row", "code")
    name_first = names.groupBy("lname").agg(F.min(F.struct("source_row", "code")).alias("r")) \
        .select("lname", F.col("r.code").alias("name_code"))
    locs = pairs.select(F.lower("location").alias("lloc")).where(F.col("lloc").isNotNull())
    hits = either_contains(locs, "lloc", name_first, "lname")
    name_match = hits.groupBy("lloc").agg(F.count_distinct("lname").alias("n_names"),
                                          F.min("lname").alias("lname"))
    name_match = name_match.join(name_first, "lname", "left")

    out = (pairs.withColumn("_code", F.upper("location_number"))
           .join(codes, F.col("_code") == F.col("code_hit"), "left")
           .join(refs, (F.col("location_number").rlike(r"^\d+$")) &
                 (F.regexp_replace("location_number", r"^0+(?=\d)", "") == F.col("ref_key")), "left")
           .withColumn("lloc", F.lower("location"))
           .join(name_match, "lloc", "left"))
    method = (F.when(F.col("code_hit").isNotNull(), F.lit("CODE"))
              .when(F.col("ref_code").isNotNull() | F.col("ref_key").isNotNull(), F.lit("LOC_REF"))
              .when(F.col("n_names") == 1, F.lit("NAME"))
              .when(F.col("n_names") > 1, F.lit("AMBIGUOUS")).otherwise(F.lit("NONE")))
    code = (F.when(method == "CODE", F.col("code_hit"))
            .when(method == "LOC_REF", F.col("ref_code"))
            .when(method == "NAME", F.col("name_code")))
    return out.select("location_number", "location", method.alias("method"),
                      code.alias("building_code"))
