"""Column functions on hand-built rows, including odd and broken values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from billwright.functions import (classify_pay_type, clock_minutes, clock_text, is_company_name,
                                  normalize_payment_id, parse_date_text, parse_money,
                                  payment_money, split_person_name)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_in_every_sheet_format(spark):
    got = one_column(spark, ["2025-05-30", "5/30/2025", "5/30/2025 12:00:00 AM", "20250530",
                             "45807", "45657", "", None, "n/a", "2025-13-45", "30-May-2025"],
                     parse_date_text)
    may30 = dt.date(2025, 5, 30)
    assert got[:5] == [may30] * 5
    assert got[5] == dt.date(2024, 12, 31)  # serials count from 1899-12-30
    assert got[6:10] == [None, None, None, None]
    assert got[10] == may30


def test_money_line_and_payment_syntax(spark):
    texts = ["1234.50", "$1,234.50", "-$5.00", "(12.00)", "", None, "n/a", "#VALUE!", "nan"]
    line = one_column(spark, texts, parse_money)
    pay = one_column(spark, texts, payment_money)
    assert line[:4] == [Decimal("1234.50"), Decimal("1234.50"), Decimal("-5.00"),
                        Decimal("-12.00")]
    assert line[4:] == [None] * 5
    assert pay[:4] == line[:4]
    assert pay[4:] == [Decimal("0.00")] * 5


def test_payment_ids(spark):
    got = one_column(spark, ["0010000000", "10000000", "10000000.0", "EMAIL_20250101_1", " 42 ",
                             None, "12345678901"], normalize_payment_id)
    assert got == ["0010000000", "0010000000", "0010000000", "EMAIL_20250101_1", "0000000042",
                   None, "12345678901"]


def test_clock_texts_honor_am_pm(spark):
    texts = ["6:00", "14:30", "2:30 PM", "12:15 AM", "12:00 PM", "", None, "junk"]
    assert one_column(spark, texts, clock_text) == [
        "06:00:00", "14:30:00", "14:30:00", "00:15:00", "12:00:00", None, None, None]
    assert one_column(spark, texts, clock_minutes)[:5] == [360, 870, 870, 15, 720]


def test_company_names(spark):
    names = ["Acme Security LLC", "Doe, Marco", "DOE, JANE A", "BIG BLUE GUARD SERVICES",
             "Jane Doe", "Special Buyback", "Smith (temp)", "", None]
    assert one_column(spark, names, is_company_name) == [
        True, False, False, True, False, True, True, None, None]


def test_split_person_names(spark):
    names = ["Doe, Jane A", "Jane Doe", "Jane Doe Q", "John A Doe", "Doe, Jane A Jr.",
             "Mary  Ann Van Dyke", "Acme Security LLC", None]
    got = one_column(spark, names, split_person_name)
    as_tuples = [None if r is None else tuple(r) for r in got]
    assert as_tuples == [("Doe", "Jane", "A"), ("Doe", "Jane", None), ("Doe", "Jane", "Q"),
                         ("A Doe", "John", None), ("Doe Jr.", "Jane", "A"),
                         ("Ann Van Dyke", "Mary", None), ("Acme Security LLC", None, None),
                         (None, None, None)]


def test_pay_types_match_whole_words(spark):
    texts = ["Regular", "OT", "Overtime 1.5", "Remote", "Holiday Pay", "CA-Sick", "", None,
             "Interrupted or Missed Meal Period", "Bonus"]
    assert one_column(spark, texts, classify_pay_type) == [
        "Regular", "Overtime", "Overtime", "Other", "Holiday", "Sick", "Regular", "Regular",
        "Meal Break Premium", "Other"]
