"""Ordered-series operators: period differences, activity runs, rolling means
and crossovers.

Every window here is partitioned by an entity key and ordered explicitly, so
each entity's series is sorted inside one task and entities spread over the
cluster. Callers reduce series to one row per entity and period (or day) first,
which bounds a partition by the length of the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def lag_diff(value: str, keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Value minus the previous row's value for the same entity (null first).

    The previous row is the previous *present* row, so gaps are not filled.
    """
    return F.col(value) - F.lag(value).over(_window(keys, order))


def run_numbers(df: DataFrame, keys: Sequence[str], day: str, out: str = "run") -> DataFrame:
    """Number runs of consecutive days per entity, starting at 1.

    Expects one row per entity and day. A new run starts on the entity's first
    day and whenever the gap to the previous day is not exactly one day.
    """
    w = _window(keys, [day])
    gap = F.datediff(F.col(day), F.lag(day).over(w))
    starts = F.when(gap.isNull() | (gap != 1), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(
        out, F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(out, F.col(out).cast("long"))


def _frame_full(value: str, keys: Sequence[str], order: Sequence[str | Column], n: int) -> Column:
    """True when the trailing ``n``-row frame exists and holds no null value.

    Uses the row position and a running count of non-null values (each row is
    added once) instead of two more sliding-frame counts.
    """
    w = _window(keys, order)
    seen = F.count(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_frame = seen - F.coalesce(F.lag(seen, n).over(w), F.lit(0))
    return (F.row_number().over(w) >= n) & (in_frame == n)


def rolling_mean(value: str, keys: Sequence[str], order: Sequence[str | Column], n: int) -> Column:
    """Mean of the row and the ``n - 1`` rows before it for the same entity.

    Null unless the frame holds ``n`` rows, none of them with a null value.
    Frames count rows, not calendar days.
    """
    frame = _window(keys, order).rowsBetween(-(n - 1), Window.currentRow)
    return F.when(_frame_full(value, keys, order, n), F.avg(value).over(frame))


def rolling_sum(value: str, keys: Sequence[str], order: Sequence[str | Column], n: int) -> Column:
    """Sum of the row and the ``n - 1`` before it; null unless ``n`` non-null values."""
    frame = _window(keys, order).rowsBetween(-(n - 1), Window.currentRow)
    return F.when(_frame_full(value, keys, order, n), F.sum(value).over(frame))


def crosses_above(
    fast: str, slow: str, keys: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """True where ``fast > slow`` on the row and ``fast <= slow`` on the
    entity's previous row, all four values non-null."""
    w = _window(keys, order)
    prev_fast, prev_slow = F.lag(fast).over(w), F.lag(slow).over(w)
    return (
        F.col(fast).isNotNull()
        & F.col(slow).isNotNull()
        & prev_fast.isNotNull()
        & prev_slow.isNotNull()
        & (F.col(fast) > F.col(slow))
        & (prev_fast <= prev_slow)
    )


def rolling_sum_exact(
    value: str, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> Column:
    """Same result as ``rolling_sum`` for exact (decimal or integer) values, in
    one pass: the running total minus the running total ``n`` rows earlier.

    A sliding frame re-adds all ``n`` rows for every row; the running totals
    add each row once. Only valid for exact types, where the subtraction loses
    nothing.
    """
    w = _window(keys, order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, seen = F.sum(value).over(upto), F.count(value).over(upto)
    position = F.row_number().over(w)
    frame_total = total - F.coalesce(F.lag(total, n).over(w), F.lit(0))
    frame_seen = seen - F.coalesce(F.lag(seen, n).over(w), F.lit(0))
    return F.when((position >= n) & (frame_seen == n), frame_total)
