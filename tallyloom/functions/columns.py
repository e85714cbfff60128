"""Column-level functions: money text, dates, rule-based classification, ratios.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Exact money type: sums of price x units stay exact and are cast to double once.
MONEY = "decimal(18,4)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: ColumnOrName) -> Column:
    """Money text such as ``'$12.99 '`` as an exact decimal.

    Dollar signs and spaces are removed; anything else that is not a number
    fails the query under ANSI casting, so bad prices never turn silently null.
    Amounts with more than four decimals fail too instead of being rounded.
    """
    exact = F.translate(_col(c), "$ ", "").cast("decimal(38,18)")
    money = exact.cast(MONEY)
    finer = F.raise_error(F.concat(F.lit("money finer than four decimals: "), _col(c)))
    return F.when(exact.isNull() | (exact == money), money).otherwise(finer.cast(MONEY))


def parse_date(c: ColumnOrName, fmt: str = "M/d/yy") -> Column:
    """Strictly parse a date text. ``M/d/yy`` reads unpadded month/day and a
    two-digit year in 2000-2099; unparseable text fails the query."""
    return F.to_date(_col(c), fmt)


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def week_start_sunday(c: ColumnOrName) -> Column:
    """The Sunday on or before the date; a Sunday is its own week start.
    (``date_trunc('week')`` would give Monday.)"""
    d = _col(c)
    return F.date_sub(d, F.dayofweek(d) - 1)


def classify(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First true rule wins; a rule whose test is null falls through."""
    expr = None
    for test, label in rules:
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as double, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_change(current: ColumnOrName, past: ColumnOrName) -> Column:
    """``current / past - 1``; null when ``past`` is zero or missing."""
    return safe_ratio(current, past) - F.lit(1.0)


def select_positions(df, positions: Sequence[int]):
    """Columns chosen by zero-based position."""
    return df.select(*[df.columns[i] for i in positions])


def unnest(df, column: str):
    """Lift a struct column's fields to top-level columns (one level; call
    again for nested structs) and drop the struct."""
    return df.select("*", f"{column}.*").drop(column)


def coalesce_zero(c: ColumnOrName) -> Column:
    """A sum that is 0 rather than null when nothing was summed."""
    return F.coalesce(_col(c), F.lit(0))
