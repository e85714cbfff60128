"""Descriptive statistics: counts, nulls, mean, sample std, min, quartiles, max.

Exact quartiles follow the rule "the value at 0-based index round((n-1) q),
halves rounded up, among the n sorted non-null values" (on 1, 2, 3, 4 that
gives 2, 3, 3). Computing ranks with one window over a whole column would sort
every value in a single task, so ranks are built in pieces instead:

1. count rows per distinct value (partial aggregation, so a value that holds a
   third of the rows collapses to one row before the shuffle);
2. cut each column's distinct values into ``buckets`` ranges using approximate
   quantiles of the distinct values (a small array per column);
3. count rows per bucket and turn those counts into starting offsets (a table
   of columns x buckets rows);
4. rank values inside each bucket with a window partitioned by column and
   bucket, add the bucket offset, and pick the value whose rank range holds the
   target index.

The bucket bounds only balance the work; any monotone bucketing gives the same
exact answer, provided every step sees the same bounds, so they are
checkpointed once per call. ``approx_quantiles`` is the cheaper one-pass alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.joins import bounded_broadcast

QUARTILES = (0.25, 0.5, 0.75)
PROFILE_COLUMNS = [
    "column_name", "count", "null_count", "mean", "std", "min", "q25", "q50", "q75", "max",
]


def _qname(q: float) -> str:
    return f"q{round(q * 100):02d}"


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def long_values(df: DataFrame, columns: Sequence[str], key: str = "column_name") -> DataFrame:
    """One ``(key, value)`` row per non-null value of each listed column, as double."""
    items = F.array(
        *[F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return (
        df.select(F.explode(items).alias("__p"))
        .select(f"__p.{key}", "__p.value")
        .filter(F.col("value").isNotNull())
    )


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    qs: Sequence[float] = QUARTILES,
    buckets: int = 64,
    few_keys: bool = False,
) -> DataFrame:
    """Exact quantiles per key group: one row per key with ``q25``-style columns
    (named ``q`` + percent) and ``n``, the number of non-null values.

    ``few_keys`` states that the key groups are bounded by construction (for
    example one per profiled column), so the per-key bucket bounds are
    broadcast without a counting job; otherwise their size is checked first.
    """
    keys = list(keys)
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(value, probs, 1000).alias("__bounds"),
        F.sum("__cnt").alias("n"),
    )
    # Materialise the bounds once (a reliable checkpoint in the shared folder):
    # sketches merged in a different order could give slightly different
    # bounds, and both the bucket counts and the ranks must see the same ones.
    bounds = bounds.checkpoint(eager=True)
    bounds = F.broadcast(bounds) if few_keys else bounded_broadcast(bounds)
    bucketed = counts.join(bounds, keys).withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda b: b < F.col(value)))
    ).drop("__bounds")
    per_bucket = bucketed.groupBy(*keys, "__bucket").agg(F.sum("__cnt").alias("__bcnt"))
    before = Window.partitionBy(*keys).orderBy("__bucket")
    offsets = per_bucket.select(
        *keys, "__bucket", (F.sum("__bcnt").over(before) - F.col("__bcnt")).alias("__offset")
    )
    inside = (
        Window.partitionBy(*keys, "__bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = (
        bucketed.join(offsets, [*keys, "__bucket"])
        .withColumn("__last", F.col("__offset") + F.sum("__cnt").over(inside) - 1)
        .withColumn("__first", F.col("__last") - F.col("__cnt") + 1)
    )
    picks = []
    for q in qs:
        target = F.floor((F.col("n") - 1) * F.lit(float(q)) + F.lit(0.5))
        hit = (F.col("__first") <= target) & (F.col("__last") >= target)
        picks.append(F.max(F.when(hit, F.col(value))).alias(_qname(q)))
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *picks)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float] = QUARTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """One-pass approximate quantiles per group (Greenwald-Khanna sketches,
    merged map-side). Each result is an actual value whose rank is within
    ``n / accuracy`` of the exact position. Also returns ``n``, the exact number
    of non-null values."""
    qs = list(qs)
    arr = F.percentile_approx(value, qs, accuracy)
    out = df.groupBy(*keys).agg(F.count(value).alias("n"), arr.alias("__q"))
    return out.select(
        *keys, "n", *[F.col("__q")[i].alias(_qname(q)) for i, q in enumerate(qs)]
    )


def profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    numeric: Sequence[str] | None = None,
    buckets: int = 64,
) -> DataFrame:
    """One row per column: ``column_name, count, null_count, mean, std, min,
    q25, q50, q75, max``.

    ``count`` is non-null values and ``null_count`` nulls. The other statistics
    are computed for numeric columns (``numeric``, by default those with a
    numeric type) and are null for dates and text. ``std`` is the sample
    standard deviation (null below two values).
    """
    columns = list(columns or df.columns)
    if numeric is None:
        numeric = [c for c in columns if is_numeric(df.schema[c].dataType)]
    numeric = list(numeric)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"c{i}"), (F.count(F.lit(1)) - F.count(c)).alias(f"z{i}")]
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [
                F.avg(x).alias(f"m{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
    wide = df.agg(*aggs)
    null = F.lit(None).cast("double")
    entries = []
    for i, c in enumerate(columns):
        num = c in numeric
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"z{i}").alias("null_count"),
                (F.col(f"m{i}") if num else null).alias("mean"),
                (F.col(f"s{i}") if num else null).alias("std"),
                (F.col(f"lo{i}") if num else null).alias("min"),
                (F.col(f"hi{i}") if num else null).alias("max"),
            )
        )
    stats = wide.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")
    if not numeric:
        return stats.select(*[F.col(c) if c in stats.columns else null.alias(c) for c in PROFILE_COLUMNS])
    quart = exact_quantiles(
        long_values(df, numeric), ["column_name"], buckets=buckets, few_keys=True
    ).drop("n")
    return stats.join(F.broadcast(quart), "column_name", "left").select(*PROFILE_COLUMNS)


def profile_by(
    df: DataFrame, group: str, columns: Sequence[str], buckets: int = 64
) -> DataFrame:
    """``profile`` of numeric ``columns`` for every value of ``group``: one row
    per group and column (``group, column_name, count, null_count, mean, std,
    min, q25, q50, q75, max``). The statistics are one grouped aggregation;
    quartiles use the bucketed exact ranks keyed by group and column."""
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"c{i}"), (F.count(F.lit(1)) - F.count(c)).alias(f"z{i}"),
            F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    wide = df.groupBy(group).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
            F.col(f"z{i}").alias("null_count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    stats = wide.select(group, F.explode(F.array(*entries)).alias("__e")).select(group, "__e.*")
    items = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    values = (
        df.select(group, F.explode(items).alias("__p"))
        .select(group, "__p.column_name", "__p.value")
        .filter(F.col("value").isNotNull())
    )
    quart = exact_quantiles(values, [group, "column_name"], buckets=buckets).drop("n")
    return stats.join(quart, [group, "column_name"], "left").select(group, *PROFILE_COLUMNS)


def distribution(df: DataFrame, column: str, buckets: int = 64) -> DataFrame:
    """One-row profile of a single numeric column without the name:
    ``count, mean, std, min, q25, q50, q75, max``."""
    return profile(df.select(column), [column], [column], buckets).select(
        "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def profile_sql(source: str, columns: Sequence[str], numeric: Sequence[str]) -> str:
    """DuckDB SQL stating what ``profile`` returns over ``source`` (a SELECT),
    with quartiles taken from one global row numbering of the sorted values."""
    parts = []
    for c in columns:
        if c in numeric:
            x = f"CAST({c} AS DOUBLE)"
            picks = ", ".join(
                f"max(CASE WHEN i = floor((n - 1) * {q} + 0.5) THEN v END) AS {_qname(q)}"
                for q in QUARTILES
            )
            parts.append(
                f"""SELECT '{c}' AS column_name, s.cnt AS count, s.nulls AS null_count, s.mean, s.std,
       s.lo AS min, q.q25, q.q50, q.q75, s.hi AS max
FROM (SELECT count({c}) AS cnt, count(*) - count({c}) AS nulls, avg({x}) AS mean,
             stddev_samp({x}) AS std, min({x}) AS lo, max({x}) AS hi FROM ({source}) src) s,
     (SELECT {picks} FROM (SELECT {x} AS v, row_number() OVER (ORDER BY {x}) - 1 AS i,
             count(*) OVER () AS n FROM ({source}) src WHERE {c} IS NOT NULL) r) q"""
            )
        else:
            parts.append(
                f"""SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS null_count,
       NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25,
       NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max FROM ({source}) src"""
            )
    return "\nUNION ALL\n".join(parts)
