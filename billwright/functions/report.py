"""Display formatting for report tables, applied as the last step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_report(df: DataFrame, money: Sequence[str] = (), dates: Sequence[str] = (),
                  date_pattern: str = "MM/dd/yyyy") -> DataFrame:
    """Money as ``$1,234.50`` (credits as ``-$5.00``) and dates in ``date_pattern``."""
    cols = []
    for c in df.columns:
        if c in money:
            v = F.col(c)
            text = F.concat(F.when(v < 0, F.lit("-$")).otherwise(F.lit("$")),
                            F.format_number(F.abs(v), 2))
            cols.append(F.when(v.isNotNull(), text).alias(c))
        elif c in dates:
            cols.append(F.date_format(c, date_pattern).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
