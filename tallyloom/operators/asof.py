"""As-of joins: each row with the last value known on its date.

Known values are laid out per key and month, every month beginning with what
held before it. A row then meets exactly one such month, however long the key's
history or the gap since the last value, and no key's rows gather in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_by_month(known: DataFrame, by: str, at: str, value: str, until) -> DataFrame:
    """``by``, ``month``, ``entries``: the dates and values of a month in order of
    date, after the last one before it. Months without values follow too, up to
    that of the date ``until``."""
    month, entry = F.trunc(at, "month").alias("month"), F.struct(F.col(at).alias("at"), F.col(value).alias("value"))
    # At most one entry a day.
    days = known.filter(F.col(by).isNotNull() & F.col(at).isNotNull() & F.col(value).isNotNull()).dropDuplicates([by, at])
    months = days.groupBy(by, month).agg(F.sort_array(F.collect_list(entry)).alias("own"))
    order = Window.partitionBy(by).orderBy("month")
    last = F.element_at("own", -1)
    months = months.withColumns({
        "before": F.lag(last).over(order),
        "next": F.coalesce(F.lead("month").over(order), F.add_months(F.greatest(F.trunc(F.lit(until), "month"), "month"), 1)),
    })
    own = F.when(F.col("before").isNull(), F.col("own")).otherwise(F.concat(F.array("before"), "own"))
    covered = F.explode(F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month")))
    spread = months.select(by, F.col("month").alias("first"), own.alias("own"), F.array(last).alias("last"), covered.alias("month"))
    return spread.select(by, "month", F.when(F.col("month") == F.col("first"), F.col("own")).otherwise(F.col("last")).alias("entries"))


def asof_join(df: DataFrame, known: DataFrame, by: str, at: str, known_at: str, value: str, names: tuple[str, str]) -> DataFrame:
    """``df`` with the latest date and non-null ``value`` of ``known`` for the same
    ``by`` on or before the date ``at``, as the columns ``names``.

    Rows without such a value, key or date keep nulls. If a key has several
    values on a day, any one of them is taken.
    """
    until = df.agg(F.max(at)).first()[0]
    if until is None:
        kinds = known.schema[known_at].dataType, known.schema[value].dataType
        return df.withColumns({name: F.lit(None).cast(kind) for name, kind in zip(names, kinds)})
    months = known_by_month(known, by, known_at, value, until).withColumnRenamed("month", "__month")
    joined = df.withColumn("__month", F.trunc(at, "month")).join(months, [by, "__month"], "left")
    found = F.element_at(F.filter("entries", lambda e: e["at"] <= F.col(at)), -1)
    found = F.when(F.size(F.filter("entries", lambda e: e["at"] <= F.col(at))) > 0, found)
    return joined.withColumn("__found", found).select(
        *df.columns, F.col("__found.at").alias(names[0]), F.col("__found.value").alias(names[1])
    )
