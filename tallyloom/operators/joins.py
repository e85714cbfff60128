"""Lookup, star and interval joins.

Dimension tables are broadcast only after a row-count check proves them small;
beyond the bound the join is left to the planner (shuffled sort-merge or hash
join, with adaptive execution splitting skewed keys).

Interval joins never use a nested-loop or cross join: each span is expanded
into the fixed-width date bins it covers, the point side is equi-joined on its
single bin, and the exact inclusive test is applied inside the join condition.
A point has exactly one bin and a span appears once per bin, so no duplicate
pairs arise and no dedup is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that may be shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

# Outcomes of earlier size checks of file-backed inputs.
_SMALL: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The check runs a small counting job that stops reading after
    ``max_rows + 1`` rows. For inputs read from files its outcome is remembered
    for the application, keyed by the canonical plan and the exact list of
    input files. Spark writes new data as new part files, which changes the
    key; a file overwritten in place under the same name by another writer is
    not noticed until the application restarts.
    """
    files = df.inputFiles()
    key = None
    if files:
        app = df.sparkSession.sparkContext.applicationId
        key = (app, df.semanticHash(), tuple(sorted(files)), max_rows)
    small = _SMALL.get(key) if key else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key:
            _SMALL[key] = small
    return F.broadcast(df) if small else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str] | None = None,
    rename: dict[str, str] | None = None,
    suffix: str = "_right",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join of a many-to-one dimension onto a fact table.

    Every fact row survives; unmatched ones get nulls. The dimension key is
    dropped, ``columns`` picks the dimension columns to attach (all by default),
    ``rename`` renames them, and a remaining name clash with the fact gets
    ``suffix``. Null keys never match.
    """
    rename = dict(rename or {})
    keep = [c for c in (columns or dim.columns) if c != dim_key]
    key_alias = "__lookup_key"
    out_cols = []
    for c in keep:
        name = rename.get(c, c)
        if name in fact.columns:
            name = f"{name}{suffix}"
        out_cols.append(F.col(c).alias(name))
    right = dim.select(F.col(dim_key).alias(key_alias), *out_cols)
    right = bounded_broadcast(right, max_broadcast_rows)
    return fact.join(right, fact[fact_key] == right[key_alias], "left").drop(key_alias)


def _span_bins(spans: DataFrame, start: str, end: str, bin_days: int) -> DataFrame:
    lo = F.floor(F.unix_date(F.col(start)) / bin_days)
    hi = F.floor(F.unix_date(F.col(end)) / bin_days)
    return spans.withColumn("__bin", F.explode(F.sequence(lo, F.greatest(lo, hi))))


def interval_join(
    points: DataFrame,
    spans: DataFrame,
    at: str,
    start: str,
    end: str,
    how: str = "inner",
    bin_days: int = 7,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join each point to every span with ``start <= at <= end`` (both inclusive).

    ``how`` is ``inner`` (matching pairs), ``left`` (also points in no span,
    once, with null span columns) or ``left_anti`` (only points in no span).
    Null dates match nothing. The expanded span table is broadcast when small;
    otherwise both sides shuffle on the bin.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"unsupported interval join type: {how}")
    binned = _span_bins(spans, start, end, bin_days)
    binned = bounded_broadcast(binned, max_broadcast_rows)
    pts = points.withColumn("__pbin", F.floor(F.unix_date(F.col(at)) / bin_days))
    cond = (
        (pts["__pbin"] == binned["__bin"])
        & (pts[at] >= binned[start])
        & (pts[at] <= binned[end])
    )
    out = pts.join(binned, cond, how).drop("__pbin")
    if how != "left_anti":
        out = out.drop("__bin")
    return out
