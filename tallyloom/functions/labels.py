"""Display labels for KPI cards, computed as columns.

A value is divided by 1000 while its magnitude is at least 1000, at most four
times, and printed with a unit. ``format_number`` rounds half to even on the
exact binary value of the double (0.25 prints as 0.2, 0.35 as 0.3), the same
as Python's ``format``; its thousands separators are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units for 10^0, 10^3, 10^6, 10^9 and 10^12.
UNITS = ["", "K", "M", "B", "T"]


def _number(x: Column, decimals: int) -> Column:
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def scaled_label(value: Column, decimals: int, prefix: str = "") -> Column:
    """``1234567`` -> ``'1.23M'`` with 2 decimals; null when the value is null
    or still at least 1000 after four divisions (1e15 and beyond)."""
    x = value.cast("double")
    expr = None
    scaled = x
    for unit in UNITS:
        test = F.abs(scaled) < 1000
        text = F.concat(F.lit(prefix), _number(scaled, decimals), F.lit(unit))
        expr = F.when(test, text) if expr is None else expr.when(test, text)
        scaled = scaled / F.lit(1000.0)
    return expr.otherwise(F.lit(None).cast("string"))


def percent_label(rate: Column, decimals: int = 0, suffix: str = "%") -> Column:
    """A rate as a percentage: ``0.8361`` -> ``'84%'``; null stays null."""
    return F.when(
        rate.isNotNull(), F.concat(_number(rate.cast("double") * 100.0, decimals), F.lit(suffix))
    )


def direction_label(change: Column) -> Column:
    """``'increase'`` when the change is positive, else ``'decrease'``; null stays null."""
    return F.when(change > 0, F.lit("increase")).when(change.isNotNull(), F.lit("decrease"))
