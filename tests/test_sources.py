"""Sources and sinks on small files written by the tests."""

import json

from billwright.functions.report import format_report
from billwright.operators import clock_files, sheets
from billwright.sources import files, sinks


def test_csv_feed_tags_files_and_rejects_empty_ones(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ShiftId , DateClockIn\n1,01-02-2025\n2,01-03-2025\n")
    (tmp_path / "b.csv").write_text("ShiftId , DateClockIn\n")
    rows, rejects = files.read_csv_feed(spark, str(tmp_path), required=["ShiftId"])
    assert rows.count() == 2 and "DateClockIn" in rows.columns
    assert [r["reject_reason"] for r in rejects.collect()] == ["EMPTY"]
    _, missing = files.read_csv_feed(spark, str(tmp_path), required=["EmployeeId"])
    assert {r["reject_reason"] for r in missing.collect()} == {"MISSING_COLUMNS"}


def test_api_pages_explode_and_check_counts(spark, tmp_path):
    # Pages are made up for the test.
    pages = [{"endpoint": "shifts", "data": [{"id": 1}, {"id": 2}], "meta": {"count": 3}},
             {"endpoint": "shifts", "data": [{"id": 3}], "meta": {"count": 3}},
             {"endpoint": "regions", "data": [{"id": 9}], "meta": {"count": 2}}]
    for i, p in enumerate(pages):
        (tmp_path / f"page{i}.json").write_text(json.dumps(p))
    records, check = files.read_api_pages(spark, str(tmp_path))
    assert records.count() == 4
    got = {r["endpoint"]: r["complete"] for r in check.collect()}
    assert got == {"shifts": True, "regions": False}


def test_email_files_decode_bodies(spark, tmp_path):
    # A made-up message with a Latin-1 body that is not valid UTF-8.
    raw = (b"From: Payer <ap@example.com>\r\nTo: ar@example.com\r\nSubject: Remittance\r\n"
           b"Message-ID: <m1@example.com>\r\nMIME-Version: 1.0\r\n"
           b"Content-Type: text/html; charset=unknown-8bit\r\n"
           b"Content-Transfer-Encoding: 8bit\r\n\r\n<p>Caf\xe9 payment</p>\r\n")
    (tmp_path / "m1.eml").write_bytes(raw)
    row = files.read_emails(spark, str(tmp_path)).collect()[0]
    assert row["subject"] == "Remittance"
    assert row["encoding"] == "latin-1" and "Café" in row["body_html"]


def test_export_and_sql(spark, tmp_path):
    t = spark.createDataFrame([("A", 1.5), ("B", -5.0)], "k string, amount double")
    out = sinks.sql_query(spark, {"t": t}, "SELECT k FROM t WHERE amount > :lo", {"lo": 0})
    assert [r["k"] for r in out.collect()] == ["A"]
    written = sinks.export_reports({"t": t}, str(tmp_path))
    assert spark.read.option("header", True).csv(written[0]).count() == 2
    shown = format_report(t, money=["amount"]).orderBy("k").collect()
    assert [r["amount"] for r in shown] == ["$1.50", "-$5.00"]


def test_csv_files_differ_in_the_order_of_their_columns(spark, tmp_path):
    # File and cell texts are made up for the test.
    (tmp_path / "a b+[1].csv").write_text(
        'ShiftId,DateClockIn,DateClockOut\n1,01-02-2025,"a, ""b""\nc"\n1,01-02-2025, \n')
    (tmp_path / "b.csv").write_text("DateClockOut,Note,ShiftId,shiftid,DateClockIn\n\\,x,2,9,5\n")
    (tmp_path / "short.csv").write_text("ShiftId,DateClockIn\n3,01-02-2025\n")
    (tmp_path / "case.csv").write_text("shiftid,DateClockIn,DateClockOut\n4,5,6\n")
    (tmp_path / "bare.csv").write_text("ShiftId,DateClockIn,DateClockOut\n")
    (tmp_path / "nothing.csv").write_text("")
    rows, rejects = clock_files.read_exports(spark, str(tmp_path))
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("a b+[1].csv", 1, "01-02-2025", 'a, "b"\nc'), ("a b+[1].csv", 1, "01-02-2025", None),
        ("b.csv", 2, "5", "\\")]
    assert sorted(map(tuple, rejects.collect())) == [
        ("bare.csv", "EMPTY", None), ("case.csv", "MISSING_COLUMNS", "ShiftId"),
        ("nothing.csv", "EMPTY", None), ("short.csv", "MISSING_COLUMNS", "DateClockOut")]


def test_sheets_conform_whatever_their_headers(spark):
    table = spark.createDataFrame(
        [("a", 0, [" Hours ", "Extra", "Invoice Number", "Hours"]), ("a", 2, [" 8 ", "x", None, "9"]),
         ("b", 0, ["invoice number", "Invoice Number"]), ("b", 2, ["x", "1"]), ("b", 3, ["x"]),
         ("c", 2, ["1"])], "source_file string, source_row long, cells array<string>")
    got = sheets.conform_columns(table, {"Invoice Number": "invoice_no", "Hours": "hours"})
    assert got.columns == ["source_file", "source_row", "invoice_no", "hours"]
    assert sorted(map(tuple, got.collect())) == [
        ("a", 2, None, " 8 "), ("b", 2, "1", None), ("b", 3, None, None), ("c", 2, None, None)]
    assert len(sheets.conform_columns(table).columns) == 18
