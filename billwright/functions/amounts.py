"""Money and number text parsing.

Amount cells may read ``1234.50``, ``$1,234.50``, ``-$5.00``, ``(12.00)`` for a
credit, blank, or junk such as ``n/a`` and ``#VALUE!``. Invoice lines keep bad
values as null; payment sheets read them as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwright.functions.text import WHITE_SPACE

MONEY = "decimal(12,2)"
HOURS = "decimal(10,2)"

# Characters dropped before reading a number: white space, currency signs and
# thousands separators.
_DROPPED = WHITE_SPACE + "$€£,"
_NUMBER = r"^[-+]?(\d+(\.\d*)?|\.\d+)$"


def parse_number_text(col: Column | str, to_type: str = MONEY, default=None) -> Column:
    """Parse an amount text, rounded half up to 2 places, as ``to_type``.

    White space, currency signs and thousands separators are removed; text in
    parentheses is negative. Empty or bad text gives ``default``.
    """
    raw = F.col(col) if isinstance(col, str) else col
    s = F.translate(raw, _DROPPED, "")
    wrapped = s.startswith("(") & s.endswith(")")
    inner = F.when(wrapped, F.substring(s, F.lit(2), F.length(s) - 2)).otherwise(s)
    value = F.round(inner.try_cast("decimal(38,16)"), 2)
    value = F.when(wrapped, -value).otherwise(value)
    parsed = F.when(inner.rlike(_NUMBER), value.try_cast(to_type))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(to_type))


def parse_money(col: Column | str, default=None) -> Column:
    """Money text as ``decimal(12,2)``; bad values give ``default`` (null unless set)."""
    return parse_number_text(col, MONEY, default)


def parse_hours(col: Column | str, default=None) -> Column:
    """Hours or rate text as ``decimal(10,2)``."""
    return parse_number_text(col, HOURS, default)


def payment_money(col: Column | str) -> Column:
    """Payment-sheet amount: bad or empty text reads as 0."""
    return parse_money(col, default=0)
