"""Row filters: optional slicers, inclusive ranges and extreme-value rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_slicers(df: DataFrame, selections: Mapping[str, Sequence | None] | None) -> DataFrame:
    """AND of optional membership filters.

    Each non-empty value list keeps rows whose column is in it (exact match);
    an empty or missing list filters nothing; a null value never matches a
    non-empty list.
    """
    for column, values in (selections or {}).items():
        if values:
            df = df.filter(F.col(column).isin(list(values)))
    return df


def merge_slicers(*levels: Mapping[str, Sequence | None] | None) -> list[tuple[str, list]]:
    """Flatten several filter levels into one list of (column, values) tests."""
    tests = []
    for level in levels:
        for column, values in (level or {}).items():
            if values:
                tests.append((column, list(values)))
    return tests


def apply_tests(df: DataFrame, tests: Sequence[tuple[str, list]]) -> DataFrame:
    for column, values in tests:
        df = df.filter(F.col(column).isin(values))
    return df


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi`` (inclusive)."""
    return df.filter(F.col(column).between(lo, hi))


def extreme_rows(df: DataFrame, column: str, which: str) -> DataFrame:
    """Every row tied at the column's minimum (``which='min'``) or maximum.

    The extreme is a one-row aggregate joined back on equality of the value,
    so ties are all kept and no row-by-row comparison is needed. Null values
    are ignored.
    """
    agg = F.min if which == "min" else F.max
    if which not in ("min", "max"):
        raise ValueError("which must be 'min' or 'max'")
    extreme = df.agg(agg(column).alias("__extreme"))
    return df.join(F.broadcast(extreme), F.col(column) == F.col("__extreme"), "left_semi")


def period_rows(df: DataFrame, period: str, months_back: int = 0) -> DataFrame:
    """Rows of the latest period (``months_back=0``) or of the period
    ``months_back`` months before it; the latest period is taken over ``df``
    as given, so after any filters. The target period is a one-row aggregate
    semi-joined on equality, so nothing is collected and nothing is crossed."""
    target = df.agg(F.add_months(F.max(period), -months_back).alias("__period"))
    return df.join(F.broadcast(target), F.col(period) == F.col("__period"), "left_semi")
