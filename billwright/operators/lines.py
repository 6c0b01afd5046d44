"""Vendor line sheets: typing, unification, set-asides and bucket views.

Self-performed (BCI) lines arrive in a wide layout with regular, overtime and
holiday buckets on one row; subcontracted (AUS) lines arrive in a narrow
layout with a pay description. ``typed_bci`` and ``typed_aus`` parse both into
typed columns; ``unified_lines`` projects them onto one line schema, and
``load_invoice_lines`` keeps the loadable, first-seen copy of each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.amounts import HOURS, MONEY, parse_hours, parse_money
from billwright.functions.dates import parse_date_text
from billwright.functions.names import split_person_name
from billwright.functions.paytype import bucket_pay_type, classify_pay_type
from billwright.functions.text import blank_to_null, strip_all
from billwright.operators.spreading import spread

SOURCE_COLS = ["batch_seq", "source_file", "source_row"]
ORG_SUFFIX = "-ORG"

LINE_COLUMNS = ["source", "invoice_no", "employee_id", "work_date", "pay_type", "hours", "rate",
                "amount_total", "location_code", "batch_seq", "source_file", "source_row"]

# Extra attributes carried next to each unified line for attribution and keys.
LINE_EXTRAS = ["job_number", "customer", "location_name", "position_number",
               "employee_last_name", "employee_first_name", "employee_mi", "employee_name",
               "job_description", "shift_in", "shift_out", "pay_description"]

BUCKETS = [("Regular", "regular"), ("Overtime", "ot"), ("Holiday", "holiday")]


def wage_fallback_total(total: Column, wages: list) -> Column:
    """Billed total, or the sum of bucket wages when the total is null or zero and that sum is not zero."""
    wage_sum = sum((F.coalesce(w, F.lit(0)) for w in wages[1:]), F.coalesce(wages[0], F.lit(0)))
    use_sum = (total.isNull() | (total == 0)) & (wage_sum != 0)
    return F.when(use_sum, wage_sum.cast(MONEY)).otherwise(total)


def typed_bci(bci: DataFrame) -> DataFrame:
    """Self-performed lines with trimmed texts and parsed dates, hours, rates and wages."""
    cols = {
        "invoice_no": blank_to_null("invoice_no"),
        "employee_id": blank_to_null("emp_no"),
        "work_date": parse_date_text("work_date"),
        "weekending_date": parse_date_text("weekending_date"),
        "location_code": blank_to_null("location_number"),
        "location_name": blank_to_null("location"),
        "customer": blank_to_null("customer"),
        "position_number": blank_to_null("position_number"),
        "employee_last_name": blank_to_null("employee_last_name"),
        "employee_first_name": blank_to_null("employee_first_name"),
        "employee_mi": blank_to_null("employee_mi"),
        "shift_in": blank_to_null("shift_in"),
        "shift_out": blank_to_null("shift_out"),
        "billing_code": blank_to_null("billing_code"),
        "total_hours": parse_hours("billed_total_hours"),
        "total_wages": parse_money("billed_total_wages"),
    }
    for _, b in BUCKETS:
        cols[f"{b}_hours"] = parse_hours(f"billed_{b}_hours")
        cols[f"{b}_rate"] = parse_hours(f"billed_{b}_rate")
        cols[f"{b}_wages"] = parse_money(f"billed_{b}_wages")
    return bci.select(*[v.alias(k) for k, v in cols.items()], *SOURCE_COLS)


def typed_aus(aus: DataFrame) -> DataFrame:
    """Subcontracted lines with trimmed texts, parsed values and split employee names."""
    name = split_person_name("employee_name")
    return aus.select(
        blank_to_null("invoice_no").alias("invoice_no"),
        blank_to_null("employee_number").alias("employee_id"),
        blank_to_null("employee_name").alias("employee_name"),
        name.last_name.alias("employee_last_name"),
        name.first_name.alias("employee_first_name"),
        name.middle_initial.alias("employee_mi"),
        blank_to_null("job_number").alias("job_number"),
        blank_to_null("job_description").alias("job_description"),
        blank_to_null("post_description").alias("post_description"),
        blank_to_null("customer_number").alias("customer_number"),
        blank_to_null("in_time").alias("shift_in"),
        blank_to_null("out_time").alias("shift_out"),
        F.col("pay_hours_description").alias("pay_description"),
        classify_pay_type("pay_hours_description").alias("pay_type"),
        parse_date_text("work_date").alias("work_date"),
        parse_date_text("week_ending").alias("week_ending"),
        parse_hours("hours").alias("hours"),
        parse_hours("lunch").alias("lunch"),
        parse_hours("bill_hours_qty").alias("bill_hours_qty"),
        parse_hours("pay_rate").alias("pay_rate"),
        parse_hours("bill_rate").alias("bill_rate"),
        parse_money("bill_amount").alias("bill_amount"),
        *SOURCE_COLS)


def unified_bci(bci: DataFrame) -> DataFrame:
    """BCI lines on the unified schema: one pay type per line from its largest bucket."""
    t = typed_bci(bci)
    pay_type = bucket_pay_type(F.col("holiday_hours"), F.col("ot_hours"))
    pick = lambda metric: (F.when(pay_type == "Holiday", F.col(f"holiday_{metric}"))
                           .when(pay_type == "Overtime", F.col(f"ot_{metric}"))
                           .otherwise(F.col(f"regular_{metric}")))
    total = wage_fallback_total(F.col("total_wages"),
                                [F.col(f"{b}_wages") for _, b in BUCKETS])
    return t.select(
        F.lit("BCI").alias("source"), "invoice_no", "employee_id", "work_date",
        pay_type.alias("pay_type"), pick("hours").cast(HOURS).alias("hours"),
        pick("rate").cast(HOURS).alias("rate"), total.cast(MONEY).alias("amount_total"),
        "location_code", *SOURCE_COLS,
        F.regexp_replace(F.substring_index(F.col("customer"), ":", -1), r"(?U)^\s+|\s+$", "")
        .alias("job_number_raw"),
        "customer", "location_name", "position_number", "employee_last_name",
        "employee_first_name", "employee_mi", F.lit(None).cast("string").alias("employee_name"),
        F.lit(None).cast("string").alias("job_description"), "shift_in", "shift_out",
        F.lit(None).cast("string").alias("pay_description"),
    ).withColumn("job_number", F.when(F.col("customer").contains(":"),
                                      blank_to_null("job_number_raw"))).drop("job_number_raw")


def unified_aus(aus: DataFrame) -> DataFrame:
    """AUS lines on the unified schema: pay type from the pay description."""
    t = typed_aus(aus)
    return t.select(
        F.lit("AUS").alias("source"), "invoice_no", "employee_id", "work_date", "pay_type",
        F.col("hours").cast(HOURS).alias("hours"), F.col("bill_rate").cast(HOURS).alias("rate"),
        F.col("bill_amount").cast(MONEY).alias("amount_total"),
        F.col("job_number").alias("location_code"), *SOURCE_COLS,
        "job_number", F.lit(None).cast("string").alias("customer"),
        F.lit(None).cast("string").alias("location_name"),
        F.lit(None).cast("string").alias("position_number"),
        "employee_last_name", "employee_first_name", "employee_mi", "employee_name",
        "job_description", "shift_in", "shift_out", "pay_description")


def unified_lines(bci: DataFrame, aus: DataFrame) -> DataFrame:
    """Both vendors' lines on one schema, duplicates kept."""
    cols = LINE_COLUMNS + LINE_EXTRAS
    return unified_bci(bci).select(*cols).unionByName(unified_aus(aus).select(*cols))


def feed_invoice_numbers(feed: DataFrame) -> DataFrame:
    """Distinct trimmed invoice numbers present in any invoice feed row."""
    return (feed.select(blank_to_null("invoice_no").alias("invoice_no"))
            .where(F.col("invoice_no").isNotNull()).distinct())


def line_category(invoice_no: Column) -> Column:
    """Set-aside reason of a unified line before the orphan check."""
    return (F.when(invoice_no.isNull(), F.lit("NO_INVOICE_NUMBER"))
            .when(invoice_no.endswith(ORG_SUFFIX), F.lit("ORG_INVOICE"))
            .otherwise(F.lit("CANDIDATE")))


def first_copies(lines: DataFrame, content_cols: list[str], carry: list[str]) -> DataFrame:
    """Keep, per group of rows equal in ``content_cols``, the first by batch, file and row."""
    first = F.min(F.struct(*[F.col(c) for c in SOURCE_COLS + carry])).alias("first")
    grouped = lines.groupBy(*content_cols).agg(first)
    return grouped.select(*content_cols, *[F.col(f"first.{c}").alias(c)
                                           for c in SOURCE_COLS + carry])


def loadable_lines_wide(bci: DataFrame, aus: DataFrame, feed: DataFrame,
                        extras: Sequence[str] = LINE_EXTRAS) -> DataFrame:
    """Kept unified lines with the extra attributes used by attribution and keys.

    Each attribute travels with its line through the whole load, so name only those needed.
    """
    lines = unified_lines(bci, aus)
    candidates = lines.where(line_category(F.col("invoice_no")) == "CANDIDATE")
    # An inner join with distinct numbers, as Spark would move a semi join ahead of the spreading.
    # Both sides are spread alike, or Spark would take the number of parts of the other side.
    numbers = spread(feed_invoice_numbers(feed), "invoice_no", bci, aus)
    known = spread(candidates, "invoice_no", bci, aus).join(numbers, "invoice_no")
    content = [c for c in LINE_COLUMNS if c not in SOURCE_COLS]
    return first_copies(known, content, [*extras]).select(*LINE_COLUMNS, *extras)


def load_invoice_lines(bci: DataFrame, aus: DataFrame, feed: DataFrame) -> DataFrame:
    """The unified, typed invoice-line table: loadable lines, first copy of each."""
    return loadable_lines_wide(bci, aus, feed, extras=())


def line_set_asides(bci: DataFrame, aus: DataFrame, feed: DataFrame) -> DataFrame:
    """Every unified line with the reason it was set aside, or ``KEPT``/``REPEAT``.

    Accepted plus set-aside rows equal the input rows.
    """
    lines = unified_lines(bci, aus).select(*LINE_COLUMNS)
    known = feed_invoice_numbers(feed).withColumn("known", F.lit(True))
    tagged = (lines.join(known, "invoice_no", "left")
              .withColumn("category", F.when(line_category(F.col("invoice_no")) != "CANDIDATE",
                                             line_category(F.col("invoice_no")))
                          .when(F.col("known").isNull(), F.lit("UNKNOWN_INVOICE"))
                          .otherwise(F.lit("CANDIDATE"))).drop("known"))
    kept = load_invoice_lines(bci, aus, feed).select(
        "source_file", "source_row", F.lit(True).alias("is_first"))
    return (tagged.join(kept, ["source_file", "source_row"], "left")
            .withColumn("category", F.when(F.col("category") != "CANDIDATE", F.col("category"))
                        .when(F.col("is_first"), F.lit("KEPT")).otherwise(F.lit("REPEAT")))
            .drop("is_first"))


def split_orphan_lines(bci: DataFrame, aus: DataFrame, feed: DataFrame) -> DataFrame:
    """Raw line rows split into loadable, unknown-invoice and no-invoice-number sets."""
    raw = (bci.select(F.lit("BCI").alias("source"), "source_file", "source_row",
                      blank_to_null("invoice_no").alias("invoice_no"))
           .unionByName(aus.select(F.lit("AUS").alias("source"), "source_file", "source_row",
                                   blank_to_null("invoice_no").alias("invoice_no"))))
    known = feed_invoice_numbers(feed).withColumn("known", F.lit(True))
    return (raw.join(known, "invoice_no", "left")
            .select("source", "source_file", "source_row", "invoice_no",
                    F.when(F.col("invoice_no").isNull(), F.lit("NO_INVOICE_NUMBER"))
                    .when(F.col("known").isNull(), F.lit("UNKNOWN_INVOICE"))
                    .otherwise(F.lit("LOADABLE")).alias("category")))


def unify_bci_buckets(bci: DataFrame) -> DataFrame:
    """One unified row per non-zero pay bucket of each BCI line, so no hours or wages are lost."""
    t = typed_bci(bci).where(F.col("invoice_no").isNotNull())
    line_total = wage_fallback_total(F.col("total_wages"),
                                     [F.col(f"{b}_wages") for _, b in BUCKETS])
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    buckets = F.array(*[F.struct(F.lit(label).alias("pay_type"),
                                 z(f"{b}_hours").cast(HOURS).alias("hours"),
                                 z(f"{b}_rate").cast(HOURS).alias("rate"),
                                 z(f"{b}_wages").cast(MONEY).alias("amount"))
                        for label, b in BUCKETS])
    nonzero = F.filter(buckets, lambda s: (s.hours != 0) | (s.amount != 0))
    zeros = F.struct(F.lit(BUCKETS[0][0]).alias("pay_type"), F.lit(0).cast(HOURS).alias("hours"),
                     F.lit(0).cast(HOURS).alias("rate"), F.lit(0).cast(MONEY).alias("amount"))
    chosen = F.when(F.size(nonzero) == 0, F.array(zeros)).otherwise(nonzero)
    return (t.select("source_file", "source_row", "invoice_no", "employee_id", "work_date",
                     line_total.cast(MONEY).alias("line_total"),
                     F.explode(chosen).alias("b"))
            .select("source_file", "source_row", "b.pay_type", "invoice_no", "employee_id",
                    "work_date", "b.hours", "b.rate", "b.amount", "line_total"))


def bucket_aus_hours(aus: DataFrame) -> DataFrame:
    """AUS hours spread into regular, overtime and holiday columns."""
    t = typed_aus(aus).where(F.col("invoice_no").isNotNull())
    hours = F.when(F.col("hours").isNull() | (F.col("hours") == 0),
                   F.col("bill_hours_qty")).otherwise(F.col("hours"))
    kind = (F.when(F.col("pay_type") == "Holiday", F.lit("holiday"))
            .when(F.col("pay_type") == "Overtime", F.lit("overtime")).otherwise(F.lit("regular")))
    zero = F.lit(0).cast(HOURS)
    out = [F.col("source_file"), F.col("source_row"), F.col("pay_type")]
    for b in ("regular", "overtime", "holiday"):
        out.append(F.when(kind == b, F.coalesce(hours, zero)).otherwise(zero)
                   .cast(HOURS).alias(f"{b}_hours"))
    filled = F.coalesce(hours, zero) > 0
    for b in ("regular", "overtime", "holiday"):
        out.append(F.when((kind == b) & filled, F.col("bill_rate")).cast(HOURS).alias(f"{b}_rate"))
    for b in ("regular", "overtime", "holiday"):
        out.append(F.when((kind == b) & filled, F.col("bill_amount")).cast(MONEY)
                   .alias(f"{b}_amount"))
    out.append(F.col("bill_amount").cast(MONEY).alias("amount_total"))
    return t.select(*out)


def split_org_invoices(aus: DataFrame) -> DataFrame:
    """AUS invoices numbered ``...-ORG``, with rows, hours, amount and work date range."""
    t = typed_aus(aus).where(F.col("invoice_no").endswith(ORG_SUFFIX))
    return t.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("hours").cast("decimal(14,2)").alias("hours"),
        F.sum("bill_amount").cast("decimal(14,2)").alias("amount"),
        F.min("work_date").alias("first_work_date"),
        F.max("work_date").alias("last_work_date"))


def derive_line_keys(lines_wide: DataFrame) -> DataFrame:
    """Line id, display name and location key of each unified line."""
    part = lambda c: F.coalesce(c, F.lit(""))
    line_id = F.concat_ws("_", part(F.col("invoice_no")), part(F.col("employee_id")),
                          part(F.date_format("work_date", "yyyy-MM-dd")), part(F.col("pay_type")))
    bci_name = F.when(
        F.col("employee_last_name").isNotNull() | F.col("employee_first_name").isNotNull(),
        F.concat(F.coalesce(F.col("employee_last_name"), F.lit("")), F.lit(", "),
                 F.coalesce(F.col("employee_first_name"), F.lit("")),
                 F.when(F.col("employee_mi").isNotNull(),
                        F.concat(F.lit(" "), F.col("employee_mi"))).otherwise(F.lit(""))))
    name = F.when(F.col("source") == "BCI", bci_name).otherwise(F.col("employee_name"))
    display = F.when(name.isNull() | (strip_all(name) == ""), F.lit("Unknown Employee")) \
        .otherwise(name)
    building_post = F.when(F.col("location_code").isNotNull() &
                           F.col("position_number").isNotNull() & (F.col("source") == "BCI"),
                           F.concat_ws("_", "location_code", "position_number"))
    location = F.when(F.col("source") == "BCI", F.col("location_name")) \
        .otherwise(F.col("job_description"))
    key = F.coalesce(building_post, location, F.col("job_number"), F.lit("UNKNOWN"))
    return lines_wide.select("source_file", "source_row", line_id.alias("line_id"),
                             display.alias("display_name"), key.alias("location_key"))

