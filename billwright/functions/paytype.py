"""Pay description texts to unified pay types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered rules, first hit wins: (pattern on the lower-cased text, pay type).
# ``ot`` and ``overtime`` match as whole words so that ``remote`` is not Overtime.
PAY_TYPE_RULES = [
    (r"regular", "Regular"),
    (r"\bot\b|\bovertime\b", "Overtime"),
    (r"holiday", "Holiday"),
    (r"ca-regular", "Regular"),
    (r"ca-sick", "Sick"),
    (r"ca-vacation", "Vacation"),
    (r"ca-training", "Training"),
    (r"hourly-sick", "Sick"),
    (r"hourly-bereavement", "Bereavement"),
    (r"hourly-vacation", "Vacation"),
    (r"interrupted or missed rest break", "Rest Break Premium"),
    (r"interrupted or missed meal period", "Meal Break Premium"),
]

DEFAULT_PAY_TYPE = "Regular"
UNMATCHED_PAY_TYPE = "Other"


def classify_pay_type(col: Column | str, rules=PAY_TYPE_RULES) -> Column:
    """The unified pay type of a description; empty is Regular, no hit is Other."""
    raw = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    expr = F.when(text.isNull() | (text == ""), F.lit(DEFAULT_PAY_TYPE))
    for pattern, label in rules:
        expr = expr.when(text.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit(UNMATCHED_PAY_TYPE))


def bucket_pay_type(holiday_hours: Column, overtime_hours: Column) -> Column:
    """Pay type of a wide self-performed line: Holiday, else Overtime, else Regular."""
    return (F.when(F.coalesce(holiday_hours, F.lit(0)) > 0, F.lit("Holiday"))
            .when(F.coalesce(overtime_hours, F.lit(0)) > 0, F.lit("Overtime"))
            .otherwise(F.lit("Regular")))
