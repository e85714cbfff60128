"""Viewing metrics: per user, the first and last finished title with dates,
and counts of titles started and finished.

Input: ``users (user_id, created_at)`` and ``activity (id, user_id, date,
title, finished)``. Activity is reduced to one row per user first (a single
aggregation whose first/last picks are min/max over ``(date, id, title)``
structs, merged map-side), and only then joined to users, so the join sees
one row per user rather than one per activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import rows

METRIC_COLUMNS = [
    "user_id", "created_at", "first_date", "first_name", "last_date", "last_name", "started", "finished",
]


def viewing_metrics(users: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per user with at least one finished title. First is the earliest
    finished date (ties: smaller id), last the latest (ties: larger id); rows
    with a null date are never first or last. ``started`` counts all the user's
    rows, ``finished`` sums the flag. Activity of unknown users is dropped."""
    done = (F.col("finished") == 1) & F.col("date").isNotNull()
    pick = F.struct(F.col("date").alias("d"), F.col("id").alias("i"), F.col("title").alias("t"))
    per_user = activity.groupBy("user_id").agg(
        F.min(F.when(done, pick)).alias("first"),
        F.max(F.when(done, pick)).alias("last"),
        rows().alias("started"),
        F.sum("finished").cast("long").alias("finished"),
        F.count_if(F.col("finished") == 1).alias("__n_done"),
    )
    return (
        per_user.filter(F.col("__n_done") > 0)
        .join(users.select("user_id", "created_at"), "user_id")
        .select(
            "user_id", "created_at",
            F.col("first.d").alias("first_date"), F.col("first.t").alias("first_name"),
            F.col("last.d").alias("last_date"), F.col("last.t").alias("last_name"),
            "started", "finished",
        )
    )


def users_by_last_title(metrics: DataFrame, title: str) -> DataFrame:
    """Users whose most recent finished title is ``title`` (exact text)."""
    return metrics.filter(F.col("last_name") == F.lit(title))
