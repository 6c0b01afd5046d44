"""Keyed merges of stored tables: upsert, insert if absent, patch, replace, and new-line loads.

All are joins on the key, so they spread by key across the cluster. Each
returns the whole new table (to be written as a new version, never over the
table it read) with an ``action`` column where the merge decides something,
so counts come from the data rather than from driver-side counters.
Incoming rows are reduced to one row per key first (the first by the given
order), so a repeated key cannot fan a join out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order``, as one aggregate over an ordered struct."""
    rest = [c for c in rows.columns if c not in key]
    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                           *[F.col(c) for c in rest])).alias("_r")
    return rows.groupBy(*key).agg(first).select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def upsert_by_key(stored: DataFrame, incoming: DataFrame, key: Sequence[str],
                  update: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys; overwrite the ``update`` columns of known keys; keep the rest.

    ``action`` is inserted, updated (some listed column changed, null-safely)
    or unchanged. Keys only in ``stored`` stay as they were.
    """
    inc = first_per_key(incoming, key, order or key) if order else incoming.dropDuplicates(key)
    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in stored.columns if c not in key],
                      F.lit(True).alias("_in_stored"))
    i = inc.select(*key, *[F.col(c).alias(f"_i_{c}") for c in inc.columns if c not in key],
                   F.lit(True).alias("_in_incoming"))
    j = s.join(i, list(key), "full_outer")
    cols = [c for c in stored.columns if c not in key]

    def value(c: str) -> Column:
        if c in update and c in inc.columns:
            return F.when(F.col("_in_incoming"), F.col(f"_i_{c}")).otherwise(F.col(f"_s_{c}"))
        if c in inc.columns:
            return F.when(F.col("_in_stored"), F.col(f"_s_{c}")).otherwise(F.col(f"_i_{c}"))
        return F.col(f"_s_{c}")

    changed = [~F.col(f"_s_{c}").eqNullSafe(F.col(f"_i_{c}")) for c in update if c in inc.columns]
    any_change = F.lit(False)
    for ch in changed:
        any_change = any_change | ch
    action = (F.when(F.col("_in_stored").isNull(), F.lit("inserted"))
              .when(F.col("_in_incoming").isNotNull() & any_change, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return j.select(*key, *[value(c).alias(c) for c in cols], action.alias("action"))


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: Sequence[str],
                     order: Sequence[str] | None = None) -> DataFrame:
    """Incoming rows whose key is not stored yet, one per key: the rows to append."""
    inc = first_per_key(incoming, key, order) if order else incoming.dropDuplicates(key)
    return inc.join(stored.select(*key).distinct(), list(key), "left_anti")


def patch_dimension(dimension: DataFrame, corrections: DataFrame, key: Sequence[str],
                    columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Correct ``columns`` of existing keys only; return the patched table and skipped keys.

    A null correction leaves the stored value. Corrections for unknown keys
    are returned as skipped, never inserted.
    """
    c = corrections.dropDuplicates(key).select(
        *key, *[F.col(x).alias(f"_c_{x}") for x in columns], F.lit(True).alias("_corrected"))
    j = dimension.join(c, list(key), "left")
    out = j.select(*key, *[F.coalesce(F.col(f"_c_{x}"), F.col(x)).alias(x) if x in columns
                           else F.col(x) for x in dimension.columns if x not in key],
                   F.coalesce("_corrected", F.lit(False)).alias("patched"))
    skipped = corrections.join(dimension.select(*key).distinct(), list(key), "left_anti")
    return out, skipped


def replace_lines(stored: DataFrame, replacement: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop the stored rows of every key present in ``replacement`` and add its rows."""
    keys = replacement.select(*key).distinct()
    kept = stored.join(keys, [stored[k].eqNullSafe(keys[k]) for k in key], "left_anti")
    return kept.unionByName(replacement.select(*stored.columns))


# Line fingerprint fields: invoice, employee, date, three hours, three amounts, position,
# location, in and out time, plus the line amount and total hours.
FINGERPRINT_FIELDS = ["invoice_no", "employee_id", "work_date", "regular_hours", "ot_hours",
                      "holiday_hours", "regular_amount", "ot_amount", "holiday_amount",
                      "position", "location", "shift_in", "shift_out", "amount_total",
                      "hours_total"]


def line_fingerprint(fields: Sequence[str]) -> Column:
    """A hash of the typed fields; numbers are cast to decimals first, so 8.0 equals 8.00."""
    parts = [F.col(f).cast("decimal(18,4)").alias(f) if f.endswith(("hours", "amount", "total"))
             else F.col(f).cast("string").alias(f) for f in fields]
    return F.md5(F.to_json(F.struct(*parts)))


def load_new_lines(stored: DataFrame, incoming: DataFrame,
                   fields: Sequence[str] = FINGERPRINT_FIELDS,
                   order: Sequence[str] = ("source_file", "source_row")) -> DataFrame:
    """Incoming lines with ``action``: new, already_stored or repeated in the batch."""
    present = [f for f in fields if f in incoming.columns]
    inc = incoming.withColumn("fingerprint", line_fingerprint(present))
    stored_fp = stored.select(line_fingerprint(present).alias("fingerprint")).distinct() \
        .withColumn("_stored", F.lit(True))
    firsts = inc.groupBy("fingerprint").agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    j = inc.join(stored_fp, "fingerprint", "left").join(firsts, "fingerprint")
    is_first = F.struct(*[F.col(c) for c in order]) == F.col("_first")
    action = (F.when(F.col("_stored").isNotNull(), F.lit("already_stored"))
              .when(~is_first, F.lit("repeated")).otherwise(F.lit("new")))
    return j.withColumn("action", action).drop("_stored", "_first")
