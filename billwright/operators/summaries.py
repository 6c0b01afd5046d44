"""Summaries of unified and attributed invoice lines.

All are hash aggregates with map-side combining. Lists shown as text
(``pay_type=count`` pairs) are built from a first aggregate per pay type, so
no group collects its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.amounts import parse_hours, parse_money
from billwright.functions.dates import parse_date_text
from billwright.functions.text import blank_to_null
from billwright.operators.ordering import top_k
from billwright.sources.scratch import written

HOURS_SUM = "decimal(20,2)"
AMOUNT_SUM = "decimal(22,2)"


def daily_summary(lines: DataFrame) -> DataFrame:
    """Hours, amount, employees and lines per work date, source and pay type."""
    return lines.groupBy("work_date", "source", "pay_type").agg(
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount_total").cast(AMOUNT_SUM).alias("amount"),
        F.count_distinct("employee_id").alias("employees"), F.count(F.lit(1)).alias("lines"))


def location_summary(attributed: DataFrame) -> DataFrame:
    """Hours and amount per service area, business unit and source, with employees and dates."""
    return attributed.groupBy("service_area", "business_unit", "source").agg(
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount_total").cast(AMOUNT_SUM).alias("amount"),
        F.count_distinct("employee_id").alias("employees"),
        F.min("work_date").alias("first_date"), F.max("work_date").alias("last_date"))


def _pairs_text(df: DataFrame, keys: list[str], value) -> DataFrame:
    """``pay_type=value`` pairs per key, sorted by pay type and comma-joined."""
    pairs = df.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct("pay_type", value.alias("v")))).alias("_p"))
    return pairs.select(*keys, F.array_join(F.transform(
        "_p", lambda s: F.concat(s["pay_type"], F.lit("="), s["v"])), ",").alias("_text"))


def employee_summary(lines: DataFrame) -> DataFrame:
    """Hours, amount, days, lines and pay-type counts per employee and source."""
    keys = ["employee_id", "source"]
    base = lines.groupBy(*keys).agg(
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount_total").cast(AMOUNT_SUM).alias("amount"),
        F.count_distinct("work_date").alias("days"), F.count(F.lit(1)).alias("lines"))
    per_type = lines.groupBy(*keys, "pay_type").agg(F.count(F.lit(1)).alias("n"))
    text = _pairs_text(per_type, keys, F.col("n").cast("string"))
    text = text.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_text")
    out = base.join(text, [base[k].eqNullSafe(text[f"_t_{k}"]) for k in keys], "left")
    return out.select(*keys, "hours", "amount", "days", "lines",
                      F.col("_text").alias("pay_type_counts"))


def _share_text(share):
    fixed = F.format_string("%.4f", share)
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def line_totals(lines: DataFrame) -> DataFrame:
    """Totals per source and for ALL sources: counts, distinct keys, dates, sums, rates, shares."""
    both = lines.withColumn("source", F.explode(F.array(F.col("source"), F.lit("ALL"))))
    base = both.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("employee_id").alias("employees"),
        F.min("work_date").alias("first_date"), F.max("work_date").alias("last_date"),
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount_total").cast(AMOUNT_SUM).alias("amount"),
        F.avg(F.when(F.col("rate") > 0, F.col("rate").cast("double"))).alias("mean_rate_positive"),
        F.avg(F.col("rate").cast("double")).alias("mean_rate_all"))
    per_type = both.groupBy("source", "pay_type").agg(F.count(F.lit(1)).alias("n"))
    totals = base.select(F.col("source").alias("_s"), F.col("lines").alias("_lines"))
    per_type = per_type.join(totals, per_type["source"] == totals["_s"]).drop("_s")
    text = _pairs_text(per_type, ["source"],
                       _share_text(F.round(F.col("n") / F.col("_lines"), 4)))
    return base.join(text, "source", "left").select(
        "source", "lines", "invoices", "employees", "first_date", "last_date", "hours", "amount",
        "mean_rate_positive", "mean_rate_all", F.col("_text").alias("pay_type_shares"))


def weekly_org_summary(aus: DataFrame) -> DataFrame:
    """``-ORG`` invoice lines per Monday-to-Sunday week."""
    rows = aus.select(blank_to_null("invoice_no").alias("invoice_no"),
                      blank_to_null("employee_number").alias("employee"),
                      parse_date_text("work_date").alias("work_date"),
                      parse_money("bill_amount").alias("amount"), parse_hours("hours").alias("hours"))
    rows = rows.where(F.col("invoice_no").endswith("-ORG") & F.col("work_date").isNotNull())
    return rows.groupBy(F.to_date(F.date_trunc("week", "work_date")).alias("week_start")).agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("employee").alias("employees"),
        F.sum("amount").cast(AMOUNT_SUM).alias("amount"),
        F.sum("hours").cast(HOURS_SUM).alias("hours"))


def top_emids(attributed: DataFrame) -> DataFrame:
    """Top EMIDs by invoices and by lines, and the largest AUS invoices by line count.

    The lines are attributed once and stored as one row per source, invoice and EMID, from which
    all three lists come.
    """
    per = written(attributed.groupBy("source", "invoice_no", "emid").agg(
        F.count(F.lit(1)).alias("lines"), F.min("batch_seq").alias("first_batch"),
        F.max("batch_seq").alias("last_batch")))
    e = per.where(F.col("emid").isNotNull())
    by_inv = e.groupBy(F.col("emid").alias("item")).agg(
        F.count_distinct("invoice_no").alias("value"))
    by_lines = e.groupBy(F.col("emid").alias("item")).agg(F.sum("lines").alias("value"))
    aus = per.where(F.col("source") == "AUS").groupBy(F.col("invoice_no").alias("item")) \
        .agg(F.sum("lines").alias("value"), F.min("first_batch").alias("first_batch"),
             F.max("last_batch").alias("last_batch"))
    order = [F.col("value").desc(), F.col("item").asc()]
    no_batch = lambda df: df.withColumn("first_batch", F.lit(None).cast("bigint")) \
        .withColumn("last_batch", F.lit(None).cast("bigint"))
    parts = [("EMID_BY_INVOICES", no_batch(by_inv), 10), ("EMID_BY_LINES", no_batch(by_lines), 10),
             ("AUS_INVOICE_BY_LINES", aus, 20)]
    out = None
    for name, df, k in parts:
        ranked = top_k(df, order, k).select(F.lit(name).alias("list_name"),
                                            F.col("rank").cast("int").alias("rank"), "item",
                                            F.col("value").cast("bigint").alias("value"),
                                            "first_batch", "last_batch")
        out = ranked if out is None else out.unionByName(ranked)
    return out


OVERVIEW_LIMIT = 100


def invoice_overview(master: DataFrame, lines: DataFrame, date_from=None, date_to=None,
                     sources=None, text: str | None = None,
                     limit: int = OVERVIEW_LIMIT) -> DataFrame:
    """Invoices with their line count, sources and largest customer and unit; newest first.

    Lines are filtered by source before they are grouped, then aggregated per
    invoice and joined to the master (one row per invoice on each side).
    Filters: EDI date range, line sources, and a text found in the invoice
    number, EMID, service area or post. The newest ``limit`` invoices are the
    report.
    """
    if sources:
        lines = lines.where(F.col("source").isin(list(sources)))
    per = lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"),
        F.max("customer").alias("customer"), F.max("position_number").alias("unit"))
    m = master.hint("merge").join(per, "invoice_no", "inner" if sources else "left")
    if date_from is not None:
        m = m.where(F.col("edi_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        m = m.where(F.col("edi_date") <= F.lit(date_to).cast("date"))
    if text:
        needle = text.lower()
        m = m.where(F.exists(F.array("invoice_no", "emid", "service_area", "post_name"),
                             lambda v: F.instr(F.lower(v), needle) > 0))
    return (m.select("invoice_no", "emid", "service_area", "invoice_total", "edi_date",
                     "release_date", F.coalesce("line_count", F.lit(0)).alias("line_count"),
                     F.coalesce("sources", F.lit("")).alias("sources"), "customer", "unit")
            .orderBy(F.col("edi_date").desc_nulls_last(), F.col("invoice_no"))
            .limit(limit))


SMALL_EMPLOYEE_LINES = 5


def load_activity(lines: DataFrame, small: int = SMALL_EMPLOYEE_LINES) -> DataFrame:
    """Lines loaded per source and batch, with employees under ``small`` lines and repeats.

    ``repeated_keys`` counts (invoice, employee, date) keys holding more than
    one line within the batch and source.
    """
    per_emp = lines.groupBy("source", "batch_seq", "employee_id").agg(
        F.count(F.lit(1)).alias("_n"))
    keys = lines.groupBy("source", "batch_seq", "invoice_no", "employee_id", "work_date").agg(
        F.count(F.lit(1)).alias("_k"))
    emp = per_emp.groupBy("source", "batch_seq").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("_n") < small).alias("employees_under_threshold"))
    rep = keys.groupBy("source", "batch_seq").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_k") > 1).alias("repeated_keys"),
        F.sum("_k").alias("_rows"))
    return rep.join(emp, ["source", "batch_seq"]).select(
        "source", "batch_seq", F.col("_rows").alias("lines"), "employees",
        "employees_under_threshold", "repeated_keys")
