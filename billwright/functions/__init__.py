"""Column-level expressions: text, dates, money, ids, clocks, names, pay types.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation on the executors, never in a Python worker.
"""

from billwright.functions.amounts import parse_hours, parse_money, payment_money
from billwright.functions.clock import clock_minutes, clock_text
from billwright.functions.dates import parse_date_text
from billwright.functions.ids import normalize_payment_id
from billwright.functions.names import is_company_name, split_person_name
from billwright.functions.paytype import classify_pay_type
from billwright.functions.text import blank_to_null, clean_text, strip_all

__all__ = [
    "blank_to_null", "classify_pay_type", "clean_text", "clock_minutes", "clock_text",
    "is_company_name", "normalize_payment_id", "parse_date_text", "parse_hours",
    "parse_money", "payment_money", "split_person_name", "strip_all",
]
