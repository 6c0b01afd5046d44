"""Date text parsing for sheet cells.

Sheet exports write dates in many shapes: ISO text, US month-first text with
or without a time, compact ``yyyyMMdd``, month names, and bare Excel serial
numbers. ``parse_date_text`` tries a fixed list of patterns in order and takes
the first one that gives a valid calendar date; then it reads 1 to 5 digit
numbers as Excel serials. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwright.functions.text import strip_all

# Date patterns tried in order, as Spark datetime patterns. Month-first comes
# before day-first, so 1/2/2025 is 2 January.
DATE_PATTERNS = [
    "yyyy-M-d H:m:s",
    "yyyy-M-d",
    "M/d/yyyy h:m:s a",
    "M/d/yyyy",
    "M/d/yy",
    "d/M/yyyy",
    "M-d-yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "d-MMM-yyyy",
    "d-MMM-yy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
]

# Excel counts days from 1899-12-30 (45657 is 2024-12-31).
EXCEL_EPOCH = "1899-12-30"

# Two-digit years from 69 to 99 belong to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = 69

# Shape each pattern's text must have; Spark's parser is lenient about extra
# digits, so every pattern is guarded by a whole-text regular expression.
_SHAPES = {
    "yyyy-M-d H:m:s": r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$",
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "M/d/yyyy h:m:s a": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "M/d/yy": r"^\d{1,2}/\d{1,2}/\d{2}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "M-d-yyyy": r"^\d{1,2}-\d{1,2}-\d{4}$",
    "yyyy/M/d": r"^\d{4}/\d{1,2}/\d{1,2}$",
    "yyyyMMdd": r"^\d{8}$",
    "d-MMM-yyyy": r"^\d{1,2}-[A-Za-z]{3}-\d{4}$",
    "d-MMM-yy": r"^\d{1,2}-[A-Za-z]{3}-\d{2}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} \d{1,2}, \d{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]{3,9} \d{1,2}, \d{4}$",
}

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
                "september", "october", "november", "december"]


def _month_title(text: Column) -> Column:
    """Month names in title case, since the pattern parser is case sensitive."""
    return F.initcap(F.lower(text))


def _try_pattern(text: Column, pattern: str) -> Column:
    shape = _SHAPES[pattern]
    if "MMM" in pattern:
        words = F.lower(F.regexp_extract(text, r"([A-Za-z]+)", 1))
        names = _MONTH_NAMES if "MMMM" in pattern else _MONTHS
        valid_name = words.isin(names)
        parsed = F.try_to_date(_month_title(text), pattern)
        guard = text.rlike(shape) & valid_name
    else:
        if pattern.endswith(" a"):
            parsed = F.try_to_date(F.upper(text), pattern)
        else:
            parsed = F.try_to_date(text, pattern)
        guard = text.rlike(shape)
    if pattern.endswith("yy") and not pattern.endswith("yyyy"):
        yy = F.regexp_extract(text, r"(\d{2})$", 1).try_cast("int")
        parsed = F.when(yy >= CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(guard, parsed)


def parse_date_text(col: Column | str) -> Column:
    """Parse a date text cell into a date; null when nothing fits.

    The text is trimmed; empty text is null. Patterns are tried in order, then
    1 to 5 digit numbers (optionally ending ``.0``) are Excel serials. The
    texts are first sorted by shape, so each row evaluates only the patterns
    that can match it; the result is the same as trying all of them in order.
    """
    raw = F.col(col) if isinstance(col, str) else col
    text = strip_all(raw)
    tried = {p: _try_pattern(text, p) for p in DATE_PATTERNS}
    serial_text = F.regexp_extract(text, r"^(\d{1,5})(\.0)?$", 1)
    serial = F.date_add(F.lit(EXCEL_EPOCH).cast("date"), serial_text.try_cast("int"))
    return (F.when(text.rlike(r"^\d{4}-"), F.coalesce(tried["yyyy-M-d H:m:s"], tried["yyyy-M-d"]))
            .when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4} "), tried["M/d/yyyy h:m:s a"])
            .when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"),
                  F.coalesce(tried["M/d/yyyy"], tried["d/M/yyyy"]))
            .when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), tried["M/d/yy"])
            .when(text.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"), tried["M-d-yyyy"])
            .when(text.rlike(r"^\d{4}/"), tried["yyyy/M/d"])
            .when(text.rlike(r"^\d{8}$"), tried["yyyyMMdd"])
            .when(text.rlike(r"^\d{1,5}(\.0)?$"), serial)
            .when(text.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"), tried["d-MMM-yyyy"])
            .when(text.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{2}$"), tried["d-MMM-yy"])
            .when(text.rlike(r"^[A-Za-z]+ \d{1,2}, \d{4}$"),
                  F.coalesce(tried["MMM d, yyyy"], tried["MMMM d, yyyy"])))
