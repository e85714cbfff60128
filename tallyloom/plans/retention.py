"""Active and returning users for any range of days, from one row per day.

Each day keeps a sketch of its users: a few kilobytes that estimate how many
different ones there are and can be united with those of other days. Ranges are
answered from this table alone. A user who was there before a range is counted in
the range and in the days before it but once in both together, so the overlap
follows from three such numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import bounded_broadcast
from tallyloom.session import fresh_dir
from tallyloom.sources import read_table

# 2^14 registers: a standard error of 0.8%.
PRECISION = 14


def daily_users(events: DataFrame) -> DataFrame:
    """``date`` and the sketch ``users`` of everyone active on it."""
    seen = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return seen.groupBy(F.to_date("ts").alias("date")).agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))


def retention(days: DataFrame) -> DataFrame:
    """``first_day``, ``last_day``, ``users``, ``returning_users`` for every pair
    of dates in ``days``; both numbers are estimates.

    Work grows with the square of the number of days, not with the users.
    """
    running = Window.orderBy("date")
    # One row per day, so this window is bounded by the calendar.
    ever = days.select("date", F.hll_sketch_estimate(F.hll_union_agg("users").over(running)).alias("so_far"))
    ever = ever.select("date", "so_far", F.coalesce(F.lag("so_far").over(running), F.lit(0)).alias("earlier")).checkpoint()
    ever = bounded_broadcast(ever)
    first = days.agg(F.min("date")).first()[0]
    begun = days.withColumn("first_day", F.explode(F.sequence(F.lit(first).cast("date"), "date")))
    begun = begun.join(ever.select(F.col("date").alias("first_day"), "earlier"), "first_day")
    within = F.hll_union_agg("users").over(Window.partitionBy("first_day").orderBy("date"))
    ranges = begun.select("first_day", "date", "earlier", F.hll_sketch_estimate(within).alias("users")).join(ever.select("date", "so_far"), "date")
    back = F.greatest(F.lit(0), F.least("users", F.col("users") + F.col("earlier") - F.col("so_far")))
    returning = F.when(F.col("earlier") == 0, 0).otherwise(back)
    return ranges.select("first_day", F.col("date").alias("last_day"), "users", returning.cast("long").alias("returning_users"))


def retention_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily sketches to ``<out_dir>/daily_users`` and answer every
    range from them."""
    folder = f"{out_dir or fresh_dir(spark, 'user_retention')}/daily_users"
    daily_users(read_table(spark, data_dir, "events")).write.parquet(folder)
    return retention(spark.read.parquet(folder))
