"""Shifts: deliveries, local times, billing periods, facts and pay and bill reports.

Shift pages may be delivered again later with a new status; the latest
delivery of a shift (by ``loaded_at``) is its current state. Deliveries are
collapsed with one aggregate per shift over a struct led by ``loaded_at``.
Billing periods are 14-day spans counted from an anchor date, so a shift's
period is arithmetic on its local date rather than a range join.
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.operators.ordering import number_rows
from billwright.operators.workforce import (clients, current_employees, employee_versions, positions,
                                             regions)

ANCHOR_DATE = "2024-12-27"
PERIOD_DAYS = 14
PERIODS_PER_YEAR = 26
FIRST_PERIOD_YEAR = 2025
VALID_STATUSES = ["APPROVED", "ACTIVE", "PENDING", "CANCELLED", "COMPLETED"]
EXCLUDED_PARENT_ACCOUNT = 20000
OVERTIME_FACTOR = 1.5


def latest_deliveries(shifts: DataFrame) -> DataFrame:
    """One row per shift: its latest delivery by ``loaded_at``."""
    cols = [c for c in shifts.columns if c not in ("shift_id", "loaded_at")]
    last = F.max(F.struct("loaded_at", *cols)).alias("s")
    return shifts.groupBy("shift_id").agg(last).select(
        "shift_id", "s.loaded_at", *[f"s.{c}" for c in cols])


def with_times(shifts: DataFrame) -> DataFrame:
    """Add UTC instants and the shift date in the text's own offset."""
    return (shifts
            .withColumn("start_utc", F.col("start_date_time").try_cast("timestamp"))
            .withColumn("end_utc", F.col("end_date_time").try_cast("timestamp"))
            .withColumn("shift_date", F.substring("start_date_time", 1, 10).try_cast("date")))


def period_of(day: Column, anchor: str = ANCHOR_DATE) -> dict:
    """Billing period fields of a date: id, year, number, start and end."""
    n = F.floor(F.datediff(day, F.lit(anchor).cast("date")) / PERIOD_DAYS).cast("int")
    year = (F.lit(FIRST_PERIOD_YEAR) + F.floor(n / PERIODS_PER_YEAR)).cast("int")
    number = (F.pmod(n, F.lit(PERIODS_PER_YEAR)) + 1).cast("int")
    start = F.date_add(F.lit(anchor).cast("date"), n * PERIOD_DAYS)
    return {"n": n, "period_id": F.format_string("%d_%02d", year, number), "period_year": year,
            "period_number": number, "start_date": start, "end_date": F.date_add(start, 13)}


def build_billing_calendar(shifts: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """Every 14-day period from the one holding the first shift date to the one holding the last."""
    dates = with_times(latest_deliveries(shifts)).agg(F.min("shift_date").alias("lo"),
                                                      F.max("shift_date").alias("hi"))
    lo, hi = period_of(F.col("lo"), anchor)["n"], period_of(F.col("hi"), anchor)["n"]
    ns = dates.select(F.explode(F.sequence(lo, hi)).alias("n"))
    day = F.date_add(F.lit(anchor).cast("date"), F.col("n") * PERIOD_DAYS)
    p = period_of(day, anchor)
    return ns.select(p["period_id"].alias("period_id"), p["period_year"].alias("period_year"),
                     p["period_number"].alias("period_number"),
                     p["start_date"].alias("start_date"), p["end_date"].alias("end_date"),
                     F.ceil(p["period_number"] / 6.5).cast("int").alias("quarter"))


def assign_billing_period(shifts: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """Each shift's billing period from its local shift date."""
    s = with_times(latest_deliveries(shifts))
    p = period_of(F.col("shift_date"), anchor)
    return s.select("shift_id", "shift_date", p["period_id"].alias("period_id"),
                    p["start_date"].alias("period_start"), p["end_date"].alias("period_end"))


def shift_metrics(shifts: DataFrame) -> DataFrame:
    """Hour differences, ratios, duration and break time of each shift."""
    s = with_times(latest_deliveries(shifts))
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    sched, clocked, approved, billable = (z("planned_duration_hours"), z("clocked_hours"),
                                          z("approved_hours"), z("billable_hours"))
    pct = lambda a, b: F.when(b > 0, a / b * 100)
    duration = (F.unix_micros("end_utc") - F.unix_micros("start_utc")) / 3.6e9
    return s.select(
        "shift_id", (clocked - sched).alias("clocked_minus_scheduled"),
        (approved - sched).alias("approved_minus_scheduled"),
        (approved - clocked).alias("approved_minus_clocked"),
        pct(clocked, sched).alias("clocked_pct"), pct(approved, sched).alias("approved_pct"),
        pct(approved, clocked).alias("approved_of_clocked_pct"),
        pct(billable, approved).alias("billable_of_approved_pct"),
        duration.alias("duration_hours"),
        F.when(clocked > 0, F.greatest(F.lit(0.0), duration - clocked)).alias("break_hours"))


def zone_names(spark: SparkSession) -> DataFrame:
    """The IANA zone names known to the runtime, as a small fixed table."""
    return spark.createDataFrame([(z,) for z in sorted(available_timezones())], "zone string")


def shift_clients(shifts: DataFrame, entities: DataFrame) -> DataFrame:
    """Shifts with position name, client and the client's zone and parent account."""
    p = positions(entities)
    c = clients(entities)
    return (shifts.join(p, "position_id", "left").join(c, "client_id", "left"))


def localize_shift_times(shifts: DataFrame, entities: DataFrame) -> DataFrame:
    """UTC instants, local shift date, and clock times in the site's zone."""
    s = shift_clients(with_times(latest_deliveries(shifts)), entities)
    zones = zone_names(shifts.sparkSession).withColumn("_ok", F.lit(True))
    s = s.join(F.broadcast(zones), s["time_zone"] == zones["zone"], "left")
    valid = F.coalesce(F.col("_ok"), F.lit(False))
    zone = F.when(valid, F.col("time_zone"))
    local = lambda c: F.when(valid, F.date_format(F.from_utc_timestamp(c, zone), "HH:mm"))
    return s.select("shift_id", "start_utc", "end_utc", "shift_date", "time_zone",
                    valid.alias("zone_valid"), local(F.col("start_utc")).alias("local_start"),
                    local(F.col("end_utc")).alias("local_end"))


def attach_shift_client(shifts: DataFrame, entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each shift's client, with NO_CLIENT and UNKNOWN_EMPLOYEE outcomes."""
    s = latest_deliveries(shifts).join(positions(entities).select("position_id", "client_id"),
                                       "position_id", "left")
    known = snapshots.select("employee_id").distinct().withColumn("_known", F.lit(True))
    s = s.join(known, "employee_id", "left")
    outcome = (F.when(F.col("client_id").isNull(), F.lit("NO_CLIENT"))
               .when(F.col("_known").isNull(), F.lit("UNKNOWN_EMPLOYEE")).otherwise(F.lit("OK")))
    return s.select("shift_id", "employee_id", "position_id", "client_id", outcome.alias("outcome"))


FACT_HOURS = ["clocked_hours", "approved_hours", "billable_hours", "payable_hours",
              "planned_payable_hours"]


def delivery_state(shifts: DataFrame) -> DataFrame:
    """Per shift, its latest delivery's status and keys and its first delivery's hours.

    Both are ordered structs led by ``loaded_at``, so states of separate
    deliveries merge with max and min into the state of all of them.
    """
    return shifts.groupBy("shift_id").agg(
        F.max(F.struct("loaded_at", "status", "employee_id", "position_id", "start_date_time"))
        .alias("last"),
        F.min(F.struct("loaded_at", *FACT_HOURS)).alias("first"))


def merge_delivery_states(*states: DataFrame) -> DataFrame:
    both = states[0]
    for st in states[1:]:
        both = both.unionByName(st)
    return both.groupBy("shift_id").agg(F.max("last").alias("last"), F.min("first").alias("first"))


def facts_from_state(state: DataFrame, entities: DataFrame,
                     anchor: str = ANCHOR_DATE) -> DataFrame:
    """Every shift with its fact columns and a reject reason (null when loadable).

    Status and ``loaded_at`` come from the latest delivery, hours from the
    first one. Zero payable hours stay zero; null falls back to planned.
    """
    s = state.select("shift_id", "last.loaded_at", "last.status", "last.employee_id",
                     "last.position_id", "last.start_date_time",
                     *[f"first.{h}" for h in FACT_HOURS])
    s = s.withColumn("shift_date", F.substring("start_date_time", 1, 10).try_cast("date"))
    pos = positions(entities).select("position_id", "client_id", F.lit(True).alias("_pos"))
    cl = clients(entities).select("client_id", F.lit(True).alias("_cl"))
    s = s.join(pos, "position_id", "left").join(cl, "client_id", "left")
    reason = (F.when(F.col("_pos").isNull(), F.lit("UNKNOWN_POSITION"))
              .when(F.col("_cl").isNull(), F.lit("UNKNOWN_CLIENT")))
    p = period_of(F.col("shift_date"), anchor)
    return s.select(
        p["period_id"].alias("billing_period_id"), "shift_id", "shift_date", "employee_id",
        "position_id", "client_id", "status",
        F.upper("status").isin(VALID_STATUSES).alias("status_valid"),
        "clocked_hours", "approved_hours", "billable_hours",
        F.coalesce("payable_hours", "planned_payable_hours").alias("payable_hours"),
        "loaded_at", reason.alias("reject_reason"))


def shift_fact_rows(shifts: DataFrame, entities: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """Every shift with its fact columns and a reject reason (null when loadable)."""
    return facts_from_state(delivery_state(shifts), entities, anchor)


def load_shift_facts(shifts: DataFrame, entities: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """The shift fact table: loadable shifts keyed by billing period and shift."""
    return shift_fact_rows(shifts, entities, anchor).where(F.col("reject_reason").isNull()) \
        .drop("reject_reason")


def standby_shifts(shifts: DataFrame, entities: DataFrame, snapshots: DataFrame,
                   anchor: str = ANCHOR_DATE) -> DataFrame:
    """Shifts on standby and watch positions with employee, client and billing period."""
    s = latest_deliveries(shifts).join(positions(entities), "position_id")
    s = s.where(F.upper("position_name").contains("STAND") | F.upper("position_name")
                .contains("WATCH"))
    emp = current_employees(snapshots).select("employee_id", "first_name", "last_name")
    s = s.join(emp, "employee_id", "left")
    day = F.substring("start_date_time", 1, 10).try_cast("date")
    return s.select("shift_id", period_of(day, anchor)["period_id"].alias("period_id"),
                    "position_name", "client_id", "employee_id", "first_name", "last_name",
                    "start_date_time", "billable_hours", "pay_rate", "bill_rate")


def standby_report(shifts: DataFrame, entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Standby and watch shifts with local clock times, newest first."""
    sb = standby_shifts(shifts, entities, snapshots)
    loc = localize_shift_times(shifts, entities).select("shift_id", "start_utc", "shift_date",
                                                        "local_start", "local_end")
    joined = sb.join(loc, "shift_id")
    ranked = number_rows(joined, [F.col("start_utc").desc(), F.col("shift_id").asc()], "row_no")
    return ranked.select("row_no", "shift_id", "shift_date", "position_name", "employee_id",
                         "local_start", "local_end", "billable_hours", "pay_rate", "bill_rate")


def summarized_shifts(shifts: DataFrame) -> DataFrame:
    """Latest deliveries that carry a summary, with week fields (weeks start on Friday)."""
    s = with_times(latest_deliveries(shifts)).where(F.col("summary").isNotNull())
    from_friday = F.pmod(F.dayofweek("shift_date") - 6, F.lit(7))
    return (s.withColumn("weekday_index", from_friday.cast("int"))
            .withColumn("week_ending", F.date_add(F.date_sub("shift_date", from_friday), 6)))


def _earliest(*cols: str) -> Column:
    return F.min(F.struct("start_utc", "shift_id", *[F.col(c).alias(c.replace(".", "_"))
                                                     for c in cols]))


def actual_hours_worked(shifts: DataFrame, entities: DataFrame) -> DataFrame:
    """Per week, position and weekday: paid, billed, non-billed and overtime hours, rates, totals."""
    s = summarized_shifts(shifts)
    g = s.groupBy("week_ending", "position_id", "weekday_index").agg(
        F.sum("summary.pay_hours").alias("paid_hours"),
        F.sum("summary.bill_hours").alias("billed_hours"),
        F.sum("summary.pay_overtime_hours").alias("overtime_hours"),
        F.sum("summary.pay_total").alias("pay_total"),
        F.sum("summary.bill_total").alias("bill_total"),
        _earliest("summary.pay_base_rate", "summary.bill_base_rate").alias("e"))
    names = positions(entities).select("position_id", "position_name")
    return g.join(names, "position_id", "left").select(
        "week_ending", "position_id", "position_name", "weekday_index", "paid_hours",
        "billed_hours", (F.col("paid_hours") - F.col("billed_hours")).alias("non_billed_hours"),
        "overtime_hours", F.col("e.summary_pay_base_rate").alias("pay_rate"),
        F.col("e.summary_bill_base_rate").alias("bill_rate"), "pay_total", "bill_total")


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def approved_paid_billed(shifts: DataFrame) -> DataFrame:
    """Per week and position: approved, paid, billed and planned hours with non-billed overtime."""
    s = summarized_shifts(shifts)
    g = s.groupBy("week_ending", "position_id").agg(
        F.sum("approved_hours").alias("approved_hours"),
        F.sum("summary.pay_hours").alias("paid_hours"),
        F.sum("summary_actual.bill_hours").alias("billed_hours_shown"),
        F.sum("summary_planned.pay_hours").alias("planned_hours"),
        F.sum("summary.pay_overtime_hours").alias("paid_ot"),
        F.sum("summary.bill_overtime_hours").alias("billed_ot"),
        F.sum("summary.pay_overtime_impact").alias("_impact"))
    nbot = F.col("paid_ot") - F.col("billed_ot")
    return g.select(
        "week_ending", "position_id", "approved_hours", "paid_hours", "billed_hours_shown",
        "planned_hours", "paid_ot", "billed_ot", nbot.alias("nbot_hours"),
        (_div(F.col("_impact"), F.col("paid_ot")) * nbot).alias("nbot_cost"),
        _div(nbot, F.col("paid_hours")).alias("nbot_share"),
        (F.col("planned_hours") - F.col("paid_hours")).alias("planned_minus_paid"))


def billing_details(shifts: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """Per billed shift: regular hours and wages net of overtime and holiday, premium rates."""
    s = summarized_shifts(shifts).where(F.col("summary.bill_hours") > 0)
    sm = lambda f: F.col(f"summary.{f}")
    regular = sm("bill_hours") - sm("bill_overtime_hours") - sm("bill_holiday_hours")
    premium = lambda impact, hours: F.when(sm(hours) != 0, sm(impact) / sm(hours) +
                                           sm("bill_base_rate"))
    return s.select(
        "shift_id", "employee_id", "position_id",
        period_of(F.col("shift_date"), anchor)["period_id"].alias("period_id"), "week_ending",
        regular.alias("regular_hours"), (regular * sm("bill_base_rate")).alias("regular_wages"),
        sm("bill_overtime_hours").alias("overtime_hours"),
        premium("bill_overtime_impact", "bill_overtime_hours").alias("overtime_rate"),
        sm("bill_holiday_hours").alias("holiday_hours"),
        premium("bill_holiday_impact", "bill_holiday_hours").alias("holiday_rate"),
        sm("bill_total").alias("bill_total"), "start_utc")


def billing_summary(details: DataFrame) -> DataFrame:
    """Billing details summed per employee, position and billing period."""
    return details.groupBy("employee_id", "position_id", "period_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        *[F.sum(c).alias(c) for c in ["regular_hours", "regular_wages", "overtime_hours",
                                      "holiday_hours", "bill_total"]],
        _earliest("overtime_rate", "holiday_rate").alias("e")).select(
        "employee_id", "position_id", "period_id", "shifts", "regular_hours", "regular_wages",
        "overtime_hours", "holiday_hours", "bill_total", F.col("e.overtime_rate").alias(
            "overtime_rate"), F.col("e.holiday_rate").alias("holiday_rate"))


def premium_eligibility_hours(shifts: DataFrame, entities: DataFrame,
                              excluded_parent: int = EXCLUDED_PARENT_ACCOUNT) -> DataFrame:
    """Paid and billed hours per employee and week, leaving out one parent account."""
    s = shift_clients(summarized_shifts(shifts), entities)
    s = s.where(F.col("parent_account").isNotNull() & (F.col("parent_account") != excluded_parent))
    return s.groupBy("employee_id", "week_ending").agg(
        F.sum("summary.pay_hours").alias("paid_hours"),
        F.sum("summary.bill_hours").alias("billed_hours"))


def customer_profitability(shifts: DataFrame) -> DataFrame:
    """Per shift with a bill total: revenue, payroll, profit and overtime and holiday figures."""
    s = latest_deliveries(shifts).where(F.col("summary.bill_total").isNotNull())
    sm = lambda f: F.col(f"summary.{f}")
    revenue, payroll = sm("bill_total"), sm("pay_total")
    return s.select(
        "shift_id", "position_id", revenue.alias("revenue"), payroll.alias("payroll"),
        (_div(payroll, revenue) * 100).alias("payroll_pct"), (revenue - payroll).alias("profit"),
        (sm("pay_hours") - sm("bill_hours")).alias("non_billed_hours"),
        _div(sm("pay_overtime_impact"), sm("bill_overtime_impact")).alias("nbot_ratio"),
        _div(revenue, payroll).alias("bill_to_pay_ratio"),
        sm("pay_overtime_hours").alias("pay_overtime_hours"),
        sm("pay_holiday_hours").alias("pay_holiday_hours"))


def pay_vs_bill(shifts: DataFrame, entities: DataFrame) -> DataFrame:
    """Per shift: regular, overtime and holiday pay and bill amounts."""
    s = latest_deliveries(shifts).join(positions(entities), "position_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    ot, hol = z("overtime_hours"), z("holiday_hours")
    billable = F.coalesce(F.col("billable"), F.lit(False))
    has_group = F.col("holiday_group").isNotNull()
    holiday_pay = (F.when(F.col("holiday_mode") == "MULTIPLIER",
                          hol * F.col("pay_rate") * F.col("holiday_multiplier"))
                   .when(F.col("holiday_mode") == "RATE", hol * F.col("holiday_rate"))
                   .otherwise(hol * F.col("pay_rate")))
    reg_pay_hours = z("payable_hours") - ot - hol
    reg_bill_hours = z("billable_hours")
    return s.select(
        "shift_id", reg_pay_hours.alias("regular_pay_hours"),
        reg_bill_hours.alias("regular_bill_hours"),
        (reg_pay_hours * F.col("pay_rate")).alias("regular_pay"),
        F.when(billable, reg_bill_hours * F.col("bill_rate")).otherwise(F.lit(0.0))
        .alias("regular_bill"),
        (ot * F.col("pay_rate") * OVERTIME_FACTOR).alias("overtime_pay"),
        F.when(billable, ot * F.col("bill_rate") * OVERTIME_FACTOR).otherwise(F.lit(0.0))
        .alias("overtime_bill"),
        holiday_pay.alias("holiday_pay"),
        F.when(billable & has_group, hol * F.col("bill_rate") * OVERTIME_FACTOR)
        .otherwise(F.lit(0.0)).alias("holiday_bill"))


def weekly_hours(shifts: DataFrame, entities: DataFrame) -> DataFrame:
    """Billed hours per parent account and week."""
    s = shift_clients(summarized_shifts(shifts), entities)
    return s.groupBy("parent_account", "week_ending").agg(
        F.sum("summary.bill_hours").alias("billed_hours"), F.count(F.lit(1)).alias("shifts"))


def pay_bill_variance(shifts: DataFrame, entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per employee, position and shift start: local times and the loss from unbilled payable hours.

    loss = pay_rate x (payable_hours - billable_hours); ``hours_approved`` is
    the planned duration.
    """
    loc = localize_shift_times(shifts, entities).select("shift_id", "local_start", "local_end")
    s = latest_deliveries(shifts).join(positions(entities).select("position_id", "position_name"),
                                       "position_id", "left")
    emp = current_employees(snapshots).select("employee_id", "first_name", "last_name")
    s = s.join(emp, "employee_id", "left").join(loc, "shift_id", "left")
    name = F.concat_ws(" ", "first_name", "last_name")
    payable = F.coalesce("payable_hours", "planned_payable_hours")
    return s.select(
        "shift_id", "employee_id", F.when(name != "", name).alias("employee_name"),
        "position_id", "position_name", "start_date_time", "local_start", "local_end",
        F.col("planned_duration_hours").alias("hours_approved"), payable.alias("payable_hours"),
        "billable_hours", "pay_rate",
        (F.col("pay_rate") * (payable - F.col("billable_hours"))).alias("loss"))




def region_hours_by_period(shifts: DataFrame, snapshots: DataFrame,
                           entities: DataFrame) -> DataFrame:
    """Shifts and hours per billing period and the region of the employee when the shift began.

    An employee who moves counts in the old region before the move and in the new one after it. A
    shift before the employee's first known state takes the first. Unknown employees and those
    without a region share a row. An employee has at most one version for each sync run, so all of
    them travel as one row.
    """
    versions = employee_versions(snapshots).groupBy("employee_id").agg(F.sort_array(
        F.collect_list(F.struct("valid_from", "region_id"))).alias("versions"))
    starts = with_times(latest_deliveries(shifts.select(
        "shift_id", "loaded_at", "start_date_time", "end_date_time"))).select("shift_id", "start_utc")
    placed = (load_shift_facts(shifts, entities).join(starts, "shift_id", "left")
              .join(versions, "employee_id", "left"))
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("start_utc"))
    version = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get("versions", F.lit(0)))
    hours = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("payable_hours", "billable_hours")]
    totals = placed.withColumn("region_id", version["region_id"]).groupBy(
        "billing_period_id", "region_id").agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("employee_id").alias("employees"),
        *hours)
    names = regions(entities).select("region_id", "region_name")
    return totals.join(names, "region_id", "left").select(
        "billing_period_id", "region_id", "region_name", "shifts", "employees", "payable_hours",
        "billable_hours")


# Reference SQL (DuckDB dialect) stating what shift_metrics returns, over a
# ``shift_records`` table; tests compare the job with it.
SHIFT_METRICS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY loaded_at DESC) AS rn
    FROM shift_records) WHERE rn = 1
), h AS (
  SELECT shift_id,
         coalesce(planned_duration_hours, 0) AS sched, coalesce(clocked_hours, 0) AS clocked,
         coalesce(approved_hours, 0) AS approved, coalesce(billable_hours, 0) AS billable,
         epoch(CAST(end_date_time AS TIMESTAMPTZ) - CAST(start_date_time AS TIMESTAMPTZ))
           / 3600.0 AS duration
  FROM latest
)
SELECT shift_id,
       clocked - sched AS clocked_minus_scheduled,
       approved - sched AS approved_minus_scheduled,
       approved - clocked AS approved_minus_clocked,
       CASE WHEN sched > 0 THEN clocked / sched * 100 END AS clocked_pct,
       CASE WHEN sched > 0 THEN approved / sched * 100 END AS approved_pct,
       CASE WHEN clocked > 0 THEN approved / clocked * 100 END AS approved_of_clocked_pct,
       CASE WHEN approved > 0 THEN billable / approved * 100 END AS billable_of_approved_pct,
       duration AS duration_hours,
       CASE WHEN clocked > 0 THEN greatest(0, duration - clocked) END AS break_hours
FROM h
"""

# Reference SQL (DuckDB dialect) stating what build_billing_calendar returns
# for the default anchor.
BILLING_CALENDAR_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY loaded_at DESC) AS rn
    FROM shift_records) WHERE rn = 1
), span AS (
  SELECT CAST(floor((CAST(min(substr(start_date_time, 1, 10)) AS DATE) - DATE '2024-12-27')
                    / 14.0) AS BIGINT) AS lo,
         CAST(floor((CAST(max(substr(start_date_time, 1, 10)) AS DATE) - DATE '2024-12-27')
                    / 14.0) AS BIGINT) AS hi
  FROM latest
), n AS (SELECT unnest(range(lo, hi + 1)) AS n FROM span)
SELECT printf('%d_%02d', 2025 + CAST(floor(n / 26.0) AS BIGINT), ((n % 26) + 26) % 26 + 1)
         AS period_id,
       CAST(2025 + floor(n / 26.0) AS INTEGER) AS period_year,
       CAST(((n % 26) + 26) % 26 + 1 AS INTEGER) AS period_number,
       CAST(DATE '2024-12-27' + CAST(14 * n AS INTEGER) AS DATE) AS start_date,
       CAST(DATE '2024-12-27' + CAST(14 * n + 13 AS INTEGER) AS DATE) AS end_date,
       CAST(ceil((((n % 26) + 26) % 26 + 1) / 6.5) AS INTEGER) AS quarter
FROM n
"""
