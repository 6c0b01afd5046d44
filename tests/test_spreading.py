"""Large tables are dealt into more parts than the session's shuffle setting."""

import pytest
from pyspark.sql import functions as F

from billwright.operators import invoices, spreading
from billwright.plans import invoicing


def most_rows_in_a_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("job", [invoicing.load_invoice_lines, invoicing.merge_invoice_master,
                                 invoicing.invoice_line_summary,
                                 invoicing.reconcile_invoice_totals, invoicing.search_invoices])
def test_parts_grow_in_number_with_the_tables(spark, small, monkeypatch, job):
    before = job(spark, small)
    whole = most_rows_in_a_part(before)
    monkeypatch.setattr(spreading, "ROWS_PER_PART", 20)
    spread = job(spark, small)
    assert 2 * most_rows_in_a_part(spread) < whole
    assert spread.exceptAll(before).count() == before.exceptAll(spread).count() == 0


def test_top_discrepancies_do_not_depend_on_parts(spark, small, monkeypatch):
    before = invoicing.top_discrepancies(spark, small).collect()
    monkeypatch.setattr(spreading, "ROWS_PER_PART", 20)
    assert invoicing.top_discrepancies(spark, small).collect() == before


def test_parts_are_not_merged_where_the_session_has_more(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_PART", 100)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(4000)
        assert most_rows_in_a_part(spreading.spread(rows, "id", rows)) < 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


@pytest.mark.parametrize("report", [
    invoices.invoice_line_summary,
    lambda master, lines: invoices.top_discrepancies(
        invoices.reconcile_invoice_totals(master, lines))])
def test_no_task_holds_the_whole_master(spark, capsys, report):
    master = spark.sql("SELECT string(id) AS invoice_no, 9.5 AS invoice_total FROM range(3)")
    lines = spark.sql("SELECT string(id) AS invoice_no, 'BCI' AS source, '7' AS employee_id,"
                      " id AS hours, 2.5 AS amount_total FROM range(3)")
    report(master, lines).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
