"""Sorts and top-k.

``orderBy(...).limit(k)`` plans as a single ``TakeOrderedAndProject``: each
partition keeps its own best ``k`` rows and only those reach the final merge,
so a top-k never sorts or shuffles the whole input. Every ranking takes an
explicit tie-break so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def tail_k(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """The last ``k`` rows in ascending order of the ``order`` columns,
    returned in that order.

    Taken as the top ``k`` of the reversed order (a per-partition top-k), then
    sorted back.
    """
    reverse = [F.col(c).desc_nulls_last() for c in order]
    return df.orderBy(*reverse).limit(k).orderBy(*[asc(c) for c in order])


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "number") -> DataFrame:
    """``df`` with its rows numbered from 0 in ``order``, without gathering them
    in one task: the sorted partitions are written, and each starts where the
    counts of those before it end."""
    placed = df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the id are the partition, the lower 33 the place in it.
    partition = F.shiftright("__at", 33).cast("int")
    start, starts = 0, []
    for row in placed.groupBy(partition.alias("part")).count().orderBy("part").collect():
        starts += [F.lit(row["part"]), F.lit(start)]
        start += row["count"]
    offset = F.create_map(*starts)[partition] if starts else F.lit(0)
    return placed.withColumn(name, (offset + F.col("__at").bitwiseAND((1 << 33) - 1)).cast("long")).drop("__at")
