"""Capital-project invoices: approval workflow, e-mail status and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.text import blank_to_null

NO_STEP = "NONE"
RELEASED_STEP = "Released"


def collapsed_steps(workflow: DataFrame) -> DataFrame:
    """Workflow rows with runs of the same adjacent step collapsed to their last row.

    Steps of one invoice are ordered by step date, then step text. A, B, A
    stays three steps; A, A, B is two. Each invoice's rows are few (one per
    approval step), so a window per invoice stays small.
    """
    rows = workflow.select(blank_to_null("vendor_invoice_ref").alias("vendor_invoice_ref"),
                           "current_step", "status", blank_to_null("project_number")
                           .alias("project_number"), "payment_reference", "step_date_created")
    order = [F.col("step_date_created"), F.col("current_step"), F.col("status")]
    w = Window.partitionBy("vendor_invoice_ref").orderBy(*order)
    nxt = F.lead("current_step").over(w)
    return rows.where(F.col("vendor_invoice_ref").isNotNull()).withColumn(
        "_last_of_run", nxt.isNull() | (nxt != F.col("current_step")))


def track_workflow_steps(workflow: DataFrame) -> DataFrame:
    """Per capital invoice: the current step and the two previous distinct steps."""
    rows = collapsed_steps(workflow)
    steps = rows.where("_last_of_run")
    w = Window.partitionBy("vendor_invoice_ref").orderBy(
        F.col("step_date_created").desc(), F.col("current_step").desc(), F.col("status").desc())
    ranked = steps.withColumn("_back", F.row_number().over(w))
    at = lambda k, c: F.max(F.when(F.col("_back") == k, F.col(c)))
    cur = ranked.groupBy("vendor_invoice_ref").agg(
        at(1, "current_step").alias("current_step"),
        at(1, "step_date_created").alias("current_step_date"),
        at(1, "status").alias("status"),
        at(2, "current_step").alias("previous_step"),
        at(3, "current_step").alias("second_previous_step"),
        F.count(F.lit(1)).cast("int").alias("step_count"))
    order = [F.col("step_date_created"), F.col("current_step"), F.col("status")]
    last_set = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))
                               )["v"].alias(c)
    refs = rows.groupBy("vendor_invoice_ref").agg(last_set("project_number"),
                                                  last_set("payment_reference"))
    return cur.join(refs, "vendor_invoice_ref").select(
        "vendor_invoice_ref", "current_step", "current_step_date", "status", "previous_step",
        "second_previous_step", "step_count", "project_number", "payment_reference")


def capital_status(capital: DataFrame, master: DataFrame, steps: DataFrame,
                   emailed: DataFrame) -> DataFrame:
    """Each capital invoice with release date, workflow step, last e-mail and a status."""
    out = (capital.join(master.select("invoice_no", "release_date").hint("merge"), "invoice_no",
                        "left")
           .join(steps.select(F.col("vendor_invoice_ref").alias("invoice_no"), "current_step"),
                 "invoice_no", "left")
           .join(emailed.select("invoice_no", "latest_sent"), "invoice_no", "left"))
    status = (F.when(F.col("latest_sent").isNotNull(), F.lit("Emailed"))
              .when(F.col("release_date").isNotNull(), F.lit("Ready to Email"))
              .otherwise(F.lit("Pending Release")))
    return out.select("invoice_no", "project_number", "invoice_total", "release_date",
                      "current_step", "latest_sent", status.alias("status"))


def capital_summary(capital: DataFrame, steps: DataFrame) -> DataFrame:
    """Capital invoices per current workflow step: count, sum, mean and distinct projects."""
    joined = capital.join(steps.select(F.col("vendor_invoice_ref").alias("invoice_no"),
                                       "current_step"), "invoice_no", "left")
    step = F.coalesce(F.col("current_step"), F.lit(NO_STEP))
    return joined.groupBy(step.alias("current_step")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("invoice_total").cast("decimal(22,2)").alias("total_amount"),
        F.avg(F.col("invoice_total").cast("double")).alias("mean_amount"),
        F.count_distinct("project_number").alias("projects"))


def pending_notifications(capital: DataFrame, master: DataFrame, steps: DataFrame,
                          sent: DataFrame | None = None) -> DataFrame:
    """Released capital invoices with no release notification recorded, newest release first.

    An invoice counts as released when the master has a release date or its
    workflow reached the Released step. ``sent`` holds (invoice_no,
    notification_type) rows of notifications already sent; with none given,
    every released invoice is pending.
    """
    joined = (capital.join(master.select("invoice_no", "release_date").hint("merge"), "invoice_no",
                           "left")
              .join(steps.select(F.col("vendor_invoice_ref").alias("invoice_no"), "current_step",
                                 "current_step_date", "status"), "invoice_no", "left"))
    released_on = F.coalesce(F.col("release_date"),
                             F.when(F.col("current_step") == RELEASED_STEP,
                                    F.to_date("current_step_date")))
    released = joined.withColumn("released_on", released_on).where(
        F.col("released_on").isNotNull())
    if sent is not None:
        done = sent.where(F.col("notification_type") == "RELEASE").select("invoice_no")
        released = released.join(done, "invoice_no", "left_anti")
    return released.select("invoice_no", "project_number", "invoice_total", "released_on",
                           "current_step", F.col("status").alias("workflow_status")).orderBy(
        F.desc("released_on"), "invoice_no")
