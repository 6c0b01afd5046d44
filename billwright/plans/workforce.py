"""Workforce warehouse and report jobs bound to a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.operators import audit, clock_files, records, work_items
from billwright.operators import shifts as sh
from billwright.operators import workforce as wf
from billwright.sources.tables import Tables


def flatten_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions, clients and positions as typed columns."""
    return wf.flatten_entities(Tables(spark, tables_dir).work_entities)


def scope_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions under the contract keyword, their level and clients."""
    return wf.scope_regions(Tables(spark, tables_dir).work_entities)


def sync_employee_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned employee dimension from successive sync runs."""
    return wf.employee_versions(Tables(spark, tables_dir).staff_snapshots)


def add_stub_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder employees for ids seen only in shifts."""
    t = Tables(spark, tables_dir)
    return wf.add_stub_employees(t.shift_records, t.staff_snapshots)


def region_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees per contract region, largest first."""
    t = Tables(spark, tables_dir)
    return wf.region_headcount(t.staff_snapshots, t.work_entities).orderBy(
        F.col("employees").desc(), "region_id")


def build_billing_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing periods spanning the shift data."""
    return sh.build_billing_calendar(Tables(spark, tables_dir).shift_records)


def assign_billing_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shift's billing period."""
    return sh.assign_billing_period(Tables(spark, tables_dir).shift_records)


def shift_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shift hour differences, ratios, duration and breaks."""
    return sh.shift_metrics(Tables(spark, tables_dir).shift_records)


def localize_shift_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC instants, local date and site clock times of each shift."""
    t = Tables(spark, tables_dir)
    return sh.localize_shift_times(t.shift_records, t.work_entities)


def attach_shift_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client of each shift and its load outcome."""
    t = Tables(spark, tables_dir)
    return sh.attach_shift_client(t.shift_records, t.work_entities, t.staff_snapshots)


def load_shift_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shift fact table."""
    t = Tables(spark, tables_dir)
    return sh.load_shift_facts(t.shift_records, t.work_entities)


def standby_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standby and watch shifts with employee, client and period."""
    t = Tables(spark, tables_dir)
    return sh.standby_shifts(t.shift_records, t.work_entities, t.staff_snapshots)


def standby_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standby and watch shifts with local times, newest first."""
    t = Tables(spark, tables_dir)
    return sh.standby_report(t.shift_records, t.work_entities, t.staff_snapshots)


def actual_hours_worked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours worked per week, position and weekday."""
    t = Tables(spark, tables_dir)
    return sh.actual_hours_worked(t.shift_records, t.work_entities)


def approved_paid_billed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved, paid, billed and planned hours per week and position."""
    return sh.approved_paid_billed(Tables(spark, tables_dir).shift_records)


def billing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular and premium billing per billed shift."""
    return sh.billing_details(Tables(spark, tables_dir).shift_records).drop("start_utc")


def billing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing details per employee, position and period."""
    return sh.billing_summary(sh.billing_details(Tables(spark, tables_dir).shift_records))


def premium_eligibility_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and billed hours per employee and week, leaving out one parent account."""
    t = Tables(spark, tables_dir)
    return sh.premium_eligibility_hours(t.shift_records, t.work_entities)


def customer_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, payroll and profit per billed shift."""
    return sh.customer_profitability(Tables(spark, tables_dir).shift_records)


def pay_vs_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular, overtime and holiday pay and bill per shift."""
    t = Tables(spark, tables_dir)
    return sh.pay_vs_bill(t.shift_records, t.work_entities)


def weekly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed hours per parent account and week."""
    t = Tables(spark, tables_dir)
    return sh.weekly_hours(t.shift_records, t.work_entities)


def pay_bill_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss from payable hours above billable hours, per shift."""
    t = Tables(spark, tables_dir)
    return sh.pay_bill_variance(t.shift_records, t.work_entities, t.staff_snapshots)


def employee_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee data readiness per region and overall, with a verdict."""
    t = Tables(spark, tables_dir)
    return wf.employee_readiness(t.staff_snapshots, t.shift_records)


def adhoc_billing_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-off billing items with their account and status."""
    t = Tables(spark, tables_dir)
    return work_items.adhoc_billing_items(t.work_items, t.work_entities)


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the workforce entities by name."""
    return records.flatten_records(Tables(spark, tables_dir).work_entities)


def record_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch outcomes, last sync per table and notifications of the workforce loads."""
    t = Tables(spark, tables_dir)
    return audit.record_load_audit(t.shift_records, t.work_entities, t.staff_snapshots)


def combine_hours_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clocked-hours exports as one ordered set with repeated shifts marked."""
    return clock_files.combine_hours_files(Tables(spark, tables_dir).clock_exports)


def region_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts read, loaded and rejected and employees by sync outcome, per region and overall."""
    t = Tables(spark, tables_dir)
    return audit.region_load_summary(t.shift_records, t.work_entities, t.staff_snapshots)


def region_hours_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts and hours per billing period and the employees' region at the time."""
    t = Tables(spark, tables_dir)
    return sh.region_hours_by_period(t.shift_records, t.staff_snapshots, t.work_entities)
