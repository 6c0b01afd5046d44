"""Finding invoices, capital projects and buildings, and what is known of their payment.

Searches filter the one-row-per-invoice tables first and join line totals, which
are aggregated per invoice, afterwards. Texts are compared without wildcards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.text import blank_to_null, strip_upper
from billwright.operators.ordering import top_k

SEARCHED_TEXTS = ("invoice_no", "emid", "service_area", "post_name")
CENT = 0.01


def _holds(column: str, text: str) -> Column:
    """Whether the column contains the text in any case; false for null."""
    return F.coalesce(F.lower(column).contains(text.lower()), F.lit(False))


def search_invoices(master: DataFrame, lines: DataFrame, term: str = "north",
                    min_amount: float | None = 1000, equal: dict | None = None) -> DataFrame:
    """Invoices that meet all conditions, with the number and sum of their lines.

    ``term`` must occur in the number, EMID, service area or post; an empty one matches all.
    ``equal`` maps columns of the master to the values they must have.
    """
    found = master
    if term:
        found = found.where(reduce(Column.__or__, [_holds(c, term) for c in SEARCHED_TEXTS]))
    if min_amount is not None:
        found = found.where(F.col("invoice_total") >= F.lit(min_amount))
    for column, value in (equal or {}).items():
        found = found.where(F.col(column) == F.lit(value))
    per = lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount_total").cast("decimal(14,2)").alias("line_total"))
    return found.hint("merge").join(per, "invoice_no", "left").select(
        "invoice_no", "emid", "service_area", "post_name", "invoice_date", "invoice_total",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "line_total")


def lines_of_invoice(lines: DataFrame, invoice_no: str) -> DataFrame:
    """One invoice's lines, newest work date first."""
    return lines.where(F.col("invoice_no") == invoice_no).orderBy(
        F.desc_nulls_last("work_date"), "source_file", "source_row")


def building_of_code(buildings: DataFrame, code: str) -> DataFrame:
    """The building with a given code, whatever its case and surrounding blanks."""
    return buildings.where(strip_upper("building_code") == code.strip().upper())


def search_capital_projects(capital: DataFrame, master: DataFrame, steps: DataFrame,
                            edi: DataFrame, invoice: str | None = None,
                            project: str | None = "cap", status: str | None = None,
                            released_from: str | None = "2025-03-01",
                            released_to: str | None = "2025-10-31") -> DataFrame:
    """Capital-project invoices that meet every condition given; a null value meets none.

    ``invoice`` and ``project`` are parts of the numbers, ``status`` is the whole workflow status,
    and the release date lies between the two dates or on one of them.
    """
    regions = (edi.select(blank_to_null("invoice_no").alias("invoice_no"), "source_row",
                          blank_to_null("region").alias("region"))
               .where(F.col("invoice_no").isNotNull()).groupBy("invoice_no")
               .agg(F.min(F.struct("source_row", F.isnull("region").alias("none"), "region"))
                    .alias("r")).select("invoice_no", "r.region"))
    found = capital
    if invoice is not None:
        found = found.where(_holds("invoice_no", invoice))
    if project is not None:
        found = found.where(_holds("project_number", project))
    found = (found.join(master.select("invoice_no", "edi_date", "release_date").hint("merge"),
                        "invoice_no", "left")
             .join(steps.select(F.col("vendor_invoice_ref").alias("invoice_no"), "current_step",
                                "status"), "invoice_no", "left"))
    if status is not None:
        found = found.where(F.col("status") == status)
    if released_from is not None:
        found = found.where(F.col("release_date") >= F.lit(released_from).cast("date"))
    if released_to is not None:
        found = found.where(F.col("release_date") <= F.lit(released_to).cast("date"))
    return found.join(regions, "invoice_no", "left").select(
        "invoice_no", "project_number", "invoice_total", "region", "edi_date", "release_date",
        "current_step", "status")


def capital_search_totals(found: DataFrame) -> DataFrame:
    """Count, total and mean amount and distinct projects of the matches.

    One row for ALL, and one for each region and each status (null where unknown).
    """
    groups = F.explode(F.array(
        F.struct(F.lit("ALL").alias("section"), F.lit("ALL").alias("item")),
        F.struct(F.lit("REGION").alias("section"), F.col("region").alias("item")),
        F.struct(F.lit("STATUS").alias("section"), F.col("status").alias("item"))))
    return found.withColumn("g", groups).groupBy("g.section", "g.item").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("invoice_total").cast("decimal(22,2)").alias("total_amount"),
        F.avg(F.col("invoice_total").cast("double")).alias("mean_amount"),
        F.count_distinct("project_number").alias("projects"))


def invoice_payment_status(master: DataFrame, details: DataFrame) -> DataFrame:
    """Every invoice that was billed or paid, with its balance and whether it is settled.

    ``details`` are the detail rows of loaded payments. The gross amount settles an invoice, as it
    includes a discount taken.
    """
    paid = details.where(F.col("invoice_id").isNotNull()).groupBy(
        F.col("invoice_id").alias("invoice_no")).agg(
        F.count_distinct("payment_id").alias("payments"),
        F.sum("gross_amount").cast("decimal(22,2)").alias("paid_gross"),
        F.min("payment_date").alias("first_paid"), F.max("payment_date").alias("last_paid"))
    both = (master.select("invoice_no", "invoice_total", "edi_date", F.lit(True).alias("billed"))
            .join(paid, "invoice_no", "full")
            .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))
            .withColumn("paid_gross", F.coalesce("paid_gross", F.lit(0)).cast("decimal(22,2)"))
            .withColumn("balance", (F.col("invoice_total") - F.col("paid_gross"))
                        .cast("decimal(22,2)")))
    status = (F.when(F.col("billed").isNull(), "NO_INVOICE").when(F.col("payments") == 0, "UNPAID")
              .when(F.col("invoice_total").isNull(), "NO_TOTAL")
              .when(F.abs("balance") < CENT, "PAID").when(F.col("balance") > 0, "PART_PAID")
              .otherwise("OVERPAID"))
    return both.select("invoice_no", "invoice_total", "payments", "paid_gross", "balance",
                       "first_paid", "last_paid",
                       F.datediff("first_paid", "edi_date").alias("days_to_pay"),
                       status.alias("status"))


def top_buildings_and_invoices(edi: DataFrame, reviews: DataFrame, buildings: int = 10,
                               invoices: int = 5, over_lines: int = 100) -> DataFrame:
    """Buildings with the most general-ledger combinations, and the largest stored invoices."""
    combinations = (edi.select(blank_to_null("edi_bldg").alias("item"), "gl_bu", "loc", "dept")
                    .where(F.col("item").isNotNull()).distinct()
                    .groupBy("item").agg(F.count(F.lit(1)).alias("value")))

    def of_lines(field: str) -> Column:
        return F.filter(F.col("stored_lines")[field], lambda v: v.isNotNull())

    stored = reviews.where(F.size("stored_lines") > over_lines).select(
        F.col("invoice_no").alias("item"), F.size("stored_lines").cast("bigint").alias("value"),
        F.size(F.array_distinct(of_lines("employee_id"))).cast("bigint").alias("employees"),
        F.size(F.array_distinct(of_lines("work_date"))).cast("bigint").alias("dates"),
        F.array_min(of_lines("loaded_at")).alias("first_loaded"),
        F.array_max(of_lines("loaded_at")).alias("last_loaded"))
    order = [F.desc("value"), F.asc("item")]
    lists = [top_k(combinations, order, buildings).withColumn("list_name", F.lit("BUILDING_BY_GL")),
             top_k(stored, order, invoices).withColumn(
                 "list_name", F.lit(f"INVOICE_OVER_{over_lines}"))]
    return lists[0].unionByName(lists[1], allowMissingColumns=True).select(
        "list_name", F.col("rank").cast("int").alias("rank"), "item", "value", "employees",
        "dates", "first_loaded", "last_loaded")
