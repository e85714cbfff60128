"""Grouped aggregations used across the analyses.

Counting rules: ``count(lit(1))`` counts rows (nulls included), ``count(c)``
counts non-null values, and sums that must read 0 on empty input are wrapped in
``coalesce``. All aggregates here are partial/final (map-side combined), so a
hot key is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import safe_ratio


def rows(weight: str | None = None) -> Column:
    """Row count, nulls included. Where each row already stands for several,
    ``weight`` names the column that says how many."""
    return F.coalesce(F.sum(weight), F.lit(0)) if weight else F.count(F.lit(1))


def rows_where(test: Column, weight: str | None = None) -> Column:
    """Number of rows that pass ``test``, counted like ``rows``."""
    return F.coalesce(F.sum(F.when(test, F.col(weight))), F.lit(0)) if weight else F.count_if(test)


def status_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Mapping[str, str],
    total: str = "total",
    weight: str | None = None,
) -> DataFrame:
    """Total rows plus one filtered count per value, in one aggregation.

    ``values`` maps an output column name to the value it counts. With no keys
    the result is exactly one row, also for empty input.
    """
    aggs = [rows(weight).alias(total)]
    aggs += [rows_where(F.col(column) == F.lit(v), weight).alias(name) for name, v in values.items()]
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(*aggs)


def with_rates(df: DataFrame, counts: Sequence[str], total: str, prefix: str = "pct_") -> DataFrame:
    """Add ``pct_<count> = count / total`` (null when the total is 0)."""
    return df.withColumns({f"{prefix}{c}": safe_ratio(c, total) for c in counts})


def share_of_total(df: DataFrame, column: str, out: str) -> DataFrame:
    """Each grouped row's share of the column's grand total.

    Meant for already-aggregated rows (one per group, a handful of groups), so
    the whole-table window runs over that small result, never over fact rows.
    """
    grand = F.sum(column).over(Window.partitionBy())
    return df.withColumn(out, safe_ratio(F.col(column), grand))


def first_by(order: Sequence[Column], value: Column, where: Column | None = None) -> Column:
    """The value on the row with the smallest ``order`` tuple (rows failing
    ``where`` or with a null in the order are skipped)."""
    return _extreme_by(F.min, order, value, where)


def last_by(order: Sequence[Column], value: Column, where: Column | None = None) -> Column:
    """The value on the row with the largest ``order`` tuple."""
    return _extreme_by(F.max, order, value, where)


def _extreme_by(agg, order: Sequence[Column], value: Column, where: Column | None) -> Column:
    test = F.lit(True)
    for o in order:
        test = test & o.isNotNull()
    if where is not None:
        test = test & where
    fields = [o.alias(f"k{i}") for i, o in enumerate(order)] + [value.alias("v")]
    return agg(F.when(test, F.struct(*fields)))["v"]


def ordered_list(value: Column, order: Sequence[Column]) -> Column:
    """Per-group list of ``value`` in ``order``, duplicates and nulls kept.

    ``collect_list`` drops nulls, so each value travels inside a struct with its
    order key; the structs are sorted and the values extracted.
    """
    fields = [o.alias(f"k{i}") for i, o in enumerate(order)] + [value.alias("v")]
    return F.transform(F.array_sort(F.collect_list(F.struct(*fields))), lambda s: s["v"])


def slicer_options(df: DataFrame, column: str, slicer: str) -> DataFrame:
    """Distinct values of a column as text, tagged with the slicer name; a null
    value is one option."""
    return df.select(
        F.lit(slicer).alias("slicer"), F.col(column).cast("string").alias("value")
    ).distinct()


def column_counts(df: DataFrame, columns: Sequence[str], row_name: str | None = None) -> DataFrame:
    """One row: the number of non-null values of each column (and optionally
    the row count under ``row_name``)."""
    aggs = [rows().alias(row_name)] if row_name else []
    aggs += [F.count(c).alias(c) for c in columns]
    return df.agg(*aggs)


def first_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Per group, the ``columns`` of the row with the smallest and with the
    largest ``order`` tuple, as ``first_<c>`` and ``last_<c>`` (rows failing
    ``where`` or with a null order value are skipped). One aggregation of
    structs, combined map-side."""
    order_cols = [F.col(o) for o in order]
    aggs = []
    for c in columns:
        aggs.append(first_by(order_cols, F.col(c), where).alias(f"first_{c}"))
        aggs.append(last_by(order_cols, F.col(c), where).alias(f"last_{c}"))
    return df.groupBy(*keys).agg(*aggs)


def dedup(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key. Without ``order`` any row survives
    (``dropDuplicates``); with ``order`` the row with the smallest order tuple
    survives. Both are aggregations combined map-side, so a key holding a third
    of the rows is reduced before the shuffle rather than sorted in one task."""
    if not order:
        return df.dropDuplicates(list(keys))
    rest = [c for c in df.columns if c not in keys]
    fields = [F.col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__row"))
    return best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)
