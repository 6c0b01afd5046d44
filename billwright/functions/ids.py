"""Identifier normalization: payment ids and invoice numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwright.functions.text import blank_to_null, strip_all

PAYMENT_ID_WIDTH = 10
PLACEHOLDER_PREFIX = "EMAIL_"


def normalize_payment_id(col: Column | str) -> Column:
    """Payment id without a trailing ``.0``, numeric ids padded to ten digits.

    Longer numeric ids stay as they are (``lpad`` would cut them); other texts
    such as ``EMAIL_`` placeholders stay trimmed. Empty text is null.
    """
    s = F.regexp_replace(strip_all(col), r"\.0$", "")
    padded = F.when(s.rlike(r"^\d+$") & (F.length(s) < PAYMENT_ID_WIDTH),
                    F.lpad(s, PAYMENT_ID_WIDTH, "0")).otherwise(s)
    return F.when(s != "", padded)


def is_placeholder_id(col: Column | str) -> Column:
    """True for ``EMAIL_`` placeholder payment ids, any case."""
    return F.upper(strip_all(col)).startswith(PLACEHOLDER_PREFIX)


def invoice_key(col: Column | str) -> Column:
    """Invoice number as a join key: trimmed, empty as null."""
    return blank_to_null(col)


def is_revision(col: Column | str) -> Column:
    """True when the number ends in capital letters after at least one digit."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\d[A-Z]+$")


def base_invoice_no(col: Column | str) -> Column:
    """The number without its trailing revision letters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_revision(c), F.regexp_replace(c, r"[A-Z]+$", "")).otherwise(c)


def strict_invoice_from_attachment(name: Column) -> Column:
    """Invoice number from a ``<digits>_<8 digits>.pdf`` attachment name, else null."""
    digits = F.regexp_extract(name, r"(?i)^(\d+)_\d{8}\.pdf$", 1)
    return F.when(digits != "", digits)


def loose_invoice_from_attachment(name: Column) -> Column:
    """Text before the first underscore, or before ``.pdf`` when there is none."""
    base = F.regexp_replace(name, r"(?i)\.pdf$", "")
    return F.when(F.instr(base, "_") > 0, F.substring_index(base, "_", 1)).otherwise(base)
