"""Clock texts: ``H:MM``, ``HH:MM:SS`` and ``h:MM AM`` forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwright.functions.text import strip_all

_CLOCK = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?\s*([AaPp][Mm])?$"


def _parts(col: Column | str):
    s = strip_all(col)
    ok = s.rlike(_CLOCK)
    hour = F.regexp_extract(s, _CLOCK, 1).try_cast("int")
    minute = F.regexp_extract(s, _CLOCK, 2).try_cast("int")
    second_text = F.regexp_extract(s, _CLOCK, 3)
    second = F.when(second_text == "", F.lit(0)).otherwise(second_text.try_cast("int"))
    meridiem = F.upper(F.regexp_extract(s, _CLOCK, 4))
    hour24 = (F.when(meridiem == "AM", F.when(hour == 12, F.lit(0)).otherwise(hour))
              .when(meridiem == "PM", F.when(hour == 12, F.lit(12)).otherwise(hour + 12))
              .otherwise(hour))
    valid = ok & (minute < 60) & (second < 60) & (
        (hour24 <= 23) | ((hour24 == 24) & (minute == 0) & (second == 0)))
    return valid, hour24, minute, second


def clock_text(col: Column | str) -> Column:
    """The clock as ``HH:MM:SS``; null when the text is not a valid time."""
    valid, h, m, s = _parts(col)
    return F.when(valid, F.format_string("%02d:%02d:%02d", h, m, s))


def clock_minutes(col: Column | str) -> Column:
    """Minutes after midnight (``24:00`` is 1440); null when invalid."""
    valid, h, m, _ = _parts(col)
    return F.when(valid, h * 60 + m)


def hours_to_minutes(col: Column) -> Column:
    """Lunch or break hours (decimal) as whole minutes, rounded half up."""
    return F.round(col * 60, 0).try_cast("int")


def span_minutes(start_minutes: Column, end_minutes: Column) -> Column:
    """Length of a clock span; an end at or before the start runs past midnight."""
    d = end_minutes - start_minutes
    return F.when(d < 0, d + 1440).otherwise(d)
