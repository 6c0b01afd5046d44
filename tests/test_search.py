"""Searches, payment status, ranked lists and clock exports on rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from billwright.operators import clock_files, search


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def master(spark):
    day = date(2025, 5, 1)
    return spark.createDataFrame(
        [("1", "E1", "North Bay", None, Decimal("1000.00"), day, day, day),
         ("2", "E1", None, "100% up_north", Decimal("999.99"), day, day, date(2025, 11, 1)),
         ("3", "E2", "South", "Gate", Decimal("5000.00"), day, day, date(2025, 10, 31)),
         ("4", None, None, None, None, day, None, day)],
        "invoice_no string, emid string, service_area string, post_name string,"
        " invoice_total decimal(12,2), invoice_date date, edi_date date, release_date date")


def test_invoice_search(spark, master):
    lines = spark.createDataFrame([("1", Decimal("5.50")), ("1", None), ("3", None)],
                                  "invoice_no string, amount_total decimal(12,2)")
    found = search.search_invoices(master, lines)
    assert rows(found, "invoice_no", "line_count", "line_total") == [("1", 2, Decimal("5.50"))]

    def numbers(**conditions):
        return [n for n, in rows(search.search_invoices(master, lines, **conditions), "invoice_no")]

    assert numbers(min_amount=None) == ["1", "2"]
    assert numbers(term="0% UP_", min_amount=None) == ["2"]
    assert numbers(term="", min_amount=None) == ["1", "2", "3", "4"]
    assert numbers(term="", equal={"emid": "E2"}) == ["3"]
    assert numbers(term="", equal={"emid": "e2"}) == []


def test_capital_search(spark, master):
    capital = spark.createDataFrame(
        [("1", "CAP-1", Decimal("10.00")), ("2", "cap-1", None), ("3", "xCap", Decimal("30.00")),
         ("4", None, None)], "invoice_no string, project_number string, invoice_total decimal(12,2)")
    steps = spark.createDataFrame([("3", "Released", "Open")],
                                  "vendor_invoice_ref string, current_step string, status string")
    edi = spark.createDataFrame([(" 1 ", "B", 2), ("1", "A", 3), ("3", None, 1)],
                                "invoice_no string, region string, source_row long")
    found = search.search_capital_projects(capital, master, steps, edi)
    assert rows(found, "invoice_no", "region", "current_step", "status") == [
        ("1", "B", None, None), ("3", None, "Released", "Open")]
    assert rows(search.search_capital_projects(capital, master, steps, edi, status="Open"),
                "invoice_no") == [("3",)]
    assert rows(search.search_capital_projects(capital, master, steps, edi, project=None,
                                               released_to=None), "invoice_no") == [
        ("1",), ("2",), ("3",), ("4",)]
    totals = rows(search.capital_search_totals(found), "section", "item", "invoices", "projects")
    assert ("ALL", "ALL", 2, 2) in totals and ("STATUS", "Open", 1, 1) in totals


def test_payment_status(spark, master):
    paid = [("p1", "1", "400.00", date(2025, 5, 11)), ("p2", "1", "600.00", date(2025, 4, 30)),
            ("p2", "2", "1.00", date(2025, 5, 3)), ("p2", "4", "1.00", date(2025, 5, 3)),
            ("p3", "9", "1.00", date(2025, 5, 3)), ("p3", None, "7.00", date(2025, 5, 3))]
    details = spark.createDataFrame(
        [(p, i, Decimal(a), d) for p, i, a, d in paid],
        "payment_id string, invoice_id string, gross_amount decimal(12,2), payment_date date")
    found = search.invoice_payment_status(master, details)
    assert rows(found, "invoice_no", "payments", "balance", "days_to_pay", "status") == [
        ("1", 2, Decimal("0.00"), -1, "PAID"), ("2", 1, Decimal("998.99"), 2, "PART_PAID"),
        ("3", 0, Decimal("5000.00"), None, "UNPAID"), ("4", 1, None, None, "NO_TOTAL"),
        ("9", 1, None, None, "NO_INVOICE")]


def test_ranked_buildings_and_invoices(spark):
    edi = spark.createDataFrame(
        [("B", "1", None, "x"), ("B ", "1", None, "x"), ("B", "1", "2", "x"), ("A", None, None, None),
         (" ", "9", "9", "9")], "edi_bldg string, gl_bu string, loc string, dept string")
    line = (7, date(2025, 5, 1), datetime(2025, 6, 1))
    reviews = spark.createDataFrame(
        [("10", [line, line, (None, None, datetime(2025, 6, 2))]), ("11", [line]), ("12", [])],
        "invoice_no string, stored_lines array<struct<employee_id: long, work_date: date,"
        " loaded_at: timestamp>>")
    found = search.top_buildings_and_invoices(edi, reviews, over_lines=2)
    assert rows(found, "list_name", "rank", "item", "value", "employees", "dates") == [
        ("BUILDING_BY_GL", 1, "B", 2, None, None), ("BUILDING_BY_GL", 2, "A", 1, None, None),
        ("INVOICE_OVER_2", 1, "10", 3, 1, 1)]
    assert found.where("item = '10'").first()["last_loaded"] == datetime(2025, 6, 2)


def test_clock_exports(spark):
    exports = spark.createDataFrame(
        [("a", 2, 1, "05-30-2025", ""), ("a", 1, 2, "n/a", None), ("b", 1, 1, "6-1-2025", "6-2-2025"),
         ("c", 1, 3, "13-01-2025", "06-01-25")],
        "source_file string, source_row long, shift_id long, date_clock_in string,"
        " date_clock_out string")
    combined = clock_files.combine_hours_files(exports)
    assert rows(combined, "position", "file_rank", "source_file", "source_row", "clock_in",
                "clock_out", "files") == [
        (1, 1, "b", 1, date(2025, 6, 1), date(2025, 6, 2), "a,b"),
        (2, 2, "a", 1, None, None, None), (3, 2, "a", 2, date(2025, 5, 30), None, "a,b"),
        (4, 3, "c", 1, None, None, None)]
    assert clock_files.hours_files_summary(combined).first()["repeated_rows"] == 2
