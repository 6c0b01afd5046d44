"""Review decisions on missing lines: cascade per-invoice decisions, then load approved lines.

A reviewer marks each subcontracted invoice TRUE (load), FALSE (skip) or
leaves it blank (pending); of several marks the last counts. The decision is copied to every line of the
invoice; approved lines that have a work date and whose (invoice, employee,
date, hours) is neither stored already nor repeated earlier in the batch
are loaded. Everything is a join on the invoice or line key, so the work
spreads by key and no list of invoices passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.amounts import HOURS
from billwright.functions.text import blank_to_null
from billwright.operators.lines import typed_aus

LOAD_KEY = ["invoice_no", "employee_id", "work_date", "hours"]


def review_decisions(reviews: DataFrame) -> DataFrame:
    """The decisions of each reviewed invoice in their order."""
    return reviews.select("invoice_no", F.posexplode("decisions").alias(
        "decision_seq", "auto_import"))


def stored_lines(reviews: DataFrame) -> DataFrame:
    """What earlier loads stored of the reviewed invoices."""
    return reviews.select("invoice_no", F.inline("stored_lines")).select(
        "invoice_no", "employee_id", "work_date", F.col("hours").cast(HOURS).alias("hours"))


def lines_for_review(aus: DataFrame) -> DataFrame:
    """All subcontracted lines, typed, as a reviewer decides on them."""
    return typed_aus(aus).select(
        "source_file", "source_row", "invoice_no", "employee_id", "work_date",
        blank_to_null("pay_description").alias("pay_description"), "hours",
        F.col("bill_amount").alias("amount_total"))


def cascade_review_decisions(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Copy each invoice's last TRUE or FALSE decision (any case) to ``force_import`` on its lines.

    ``decisions`` has invoice_no, auto_import and decision_seq (its order);
    lines of invoices with no such decision get an empty ``force_import``.
    """
    d = decisions.select("invoice_no", F.upper(F.trim("auto_import")).alias("_d"),
                         "decision_seq").where(F.col("_d").isin("TRUE", "FALSE"))
    last = d.groupBy("invoice_no").agg(F.max_by("_d", "decision_seq").alias("_decision"))
    return lines.join(last, "invoice_no", "left").withColumn(
        "force_import", F.coalesce("_decision", F.lit(""))).drop("_decision")


def apply_review_decisions(reviewed: DataFrame, stored: DataFrame) -> DataFrame:
    """Outcome of every reviewed line, loading approved new lines.

    Outcomes: LOADED, DECLINED, PENDING, NO_WORK_DATE, ALREADY_STORED and
    REPEATED (same load key as an earlier approved line of the batch, in
    source order).
    """
    stored_keys = stored.select(*LOAD_KEY).where(F.col("invoice_no").isNotNull()).distinct() \
        .withColumn("_stored", F.lit(True))
    cond = [reviewed[k].eqNullSafe(stored_keys[k]) for k in LOAD_KEY]
    r = reviewed.join(stored_keys, cond, "left").select(reviewed["*"], "_stored")
    approved = F.col("force_import") == "TRUE"
    w = Window.partitionBy(*LOAD_KEY).orderBy("source_file", "source_row")
    first_of_key = F.when(approved & F.col("work_date").isNotNull(),
                          F.row_number().over(w) == 1)
    outcome = (F.when(F.col("force_import") == "FALSE", F.lit("DECLINED"))
               .when(~approved, F.lit("PENDING"))
               .when(F.col("work_date").isNull(), F.lit("NO_WORK_DATE"))
               .when(F.col("_stored").isNotNull(), F.lit("ALREADY_STORED"))
               .when(~first_of_key, F.lit("REPEATED"))
               .otherwise(F.lit("LOADED")))
    return r.withColumn("outcome", outcome).drop("_stored")


def preview_import(reviewed: DataFrame, stored: DataFrame, duplicates: DataFrame) -> DataFrame:
    """What a load of the reviewed lines would find: lines already stored and new ones.

    Lines are counted in all, by decision, by the pattern of their repeated group (``duplicates``
    holds these groups, and NONE stands for lines that aren't repeated) and by approved invoice.
    A line without a work date is never stored. All counts come from one pass over the lines.
    """
    keys = stored.select(*LOAD_KEY).distinct().withColumn("is_stored", F.lit(True))
    groups = duplicates.select("invoice_no", F.col("employee_number").alias("employee_id"),
                               "work_date", F.col("pay_hours_description").alias("pay_description"),
                               "pattern")

    def same(other: DataFrame, names: list[str]) -> list[Column]:
        return [reviewed[name].eqNullSafe(other[name]) for name in names]

    known = (reviewed.join(keys, same(keys, LOAD_KEY), "left")
             .join(groups, same(groups, groups.columns[:-1]), "left")
             .select(reviewed["invoice_no"], "force_import", "pattern", F.coalesce(
                 F.col("is_stored") & reviewed["work_date"].isNotNull(), F.lit(False))
                 .alias("stored")))
    decision = F.when(F.col("force_import") == "", F.lit("PENDING")).otherwise(
        F.col("force_import"))
    sections = [("ALL", F.lit("ALL")), ("DECISION", decision),
                ("PATTERN", F.coalesce("pattern", F.lit("NONE"))),
                ("APPROVED_INVOICE", F.when(decision == "TRUE", F.col("invoice_no")))]
    return (known.select("stored", F.inline(F.array(*[
        F.struct(F.lit(name).alias("section"), item.alias("item")) for name, item in sections])))
        .where(F.col("item").isNotNull()).groupBy("section", "item").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("stored").alias("stored"),
            F.count_if(~F.col("stored")).alias("new")))
