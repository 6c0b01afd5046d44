"""Text cleaning expressions shared by every sheet job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheets and pandas exports write for "no value".
PLACEHOLDER_TEXTS = ["nan", "NaN", "NULL", "NAT", "NONE"]

# The Unicode White_Space characters: tabs, line breaks, blanks, no-break and
# ideographic spaces.
WHITE_SPACE = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680,
                                       *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                                       0x3000])
_ANY_SPACE = r"(?U)\s+"


def strip_all(col: Column | str) -> Column:
    """Trim every kind of white space, tabs and line breaks included, from both ends.

    ``btrim`` with the white-space set, not a regular expression: the same
    result at a fraction of the cost on every text cell.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_spaces(col: Column | str) -> Column:
    """Trim and squeeze inner runs of white space to one blank."""
    return F.regexp_replace(strip_all(col), _ANY_SPACE, " ")


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, with empty text as null."""
    s = strip_all(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def clean_text(col: Column | str, placeholders=PLACEHOLDER_TEXTS) -> Column:
    """Trimmed text with empty text and placeholder words as null."""
    s = strip_all(col)
    return F.when((s == "") | s.isin(list(placeholders)), F.lit(None).cast("string")).otherwise(s)


def strip_upper(col: Column | str) -> Column:
    """Key form used for building codes: trimmed and upper case, empty as null."""
    return F.upper(blank_to_null(col))


def strip_trailing_t(col: Column | str) -> Column:
    """Drop one trailing ``T`` from a job number (subcontract job suffix)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "T$", "")


def joined_sorted(values: Column, sep: str = ",") -> Column:
    """Join an array column after sorting it ascending."""
    return F.array_join(F.array_sort(values), sep)
