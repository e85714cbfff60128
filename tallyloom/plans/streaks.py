"""Activity streaks: runs of consecutive active days per user and leaderboards.

Input is an activity log with a user id, a user name and a calendar day; several
activities on one day count once. Plan: one aggregation to distinct user-days
(partial aggregation collapses same-day repeats before the shuffle), one
window per user over its days to number runs (a user's partition holds at most
one row per calendar day), then an aggregation per run. Leaderboards are
top-k selections over runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.ranking import asc, desc, top_k
from tallyloom.operators.series import run_numbers

RUN_COLUMNS = ["user_id", "user_name", "streak", "streak_len", "start", "end"]


def activity_streaks(
    activity: DataFrame, user: str = "user_id", name: str = "user_name", day: str = "date"
) -> DataFrame:
    """One row per run: ``user_id, user_name, streak, streak_len, start, end``.

    ``streak`` numbers a user's runs 1, 2, ... by start date; ``streak_len``
    counts distinct active days. Rows with a null user or day are ignored.
    """
    days = (
        activity.filter(F.col(user).isNotNull() & F.col(day).isNotNull())
        .select(user, name, day)
        .distinct()
    )
    numbered = run_numbers(days, [user, name], day, out="streak")
    runs = numbered.groupBy(user, name, "streak").agg(
        F.count(F.lit(1)).alias("streak_len"),
        F.min(day).alias("start"),
        F.max(day).alias("end"),
    )
    return runs.select(
        F.col(user).alias("user_id"),
        F.col(name).alias("user_name"),
        "streak",
        "streak_len",
        "start",
        "end",
    )


def longest_streaks(runs: DataFrame, k: int | None = 5) -> DataFrame:
    """The ``k`` longest runs, active or not (ties: user id, then start)."""
    return top_k(runs, [desc("streak_len"), asc("user_id"), asc("start")], k)


def streak_leaderboard(
    runs: DataFrame, as_of: dt.date, k: int | None = 10, mode: str = "ends_on"
) -> DataFrame:
    """Longest runs still active on ``as_of``.

    ``mode='ends_on'`` keeps runs ending exactly on ``as_of`` (a run that ended
    the day before is broken); ``mode='since'`` keeps every run ending on or
    after it. Ties go to the smaller user id.
    """
    end = F.col("end")
    if mode == "ends_on":
        kept = runs.filter(end == F.lit(as_of))
    elif mode == "since":
        kept = runs.filter(end >= F.lit(as_of))
    else:
        raise ValueError("mode must be 'ends_on' or 'since'")
    return top_k(kept, [desc("streak_len"), asc("user_id"), asc("start")], k)


def runs_active_since(runs: DataFrame, as_of: dt.date) -> DataFrame:
    """Every run ending on or after ``as_of``, without a limit."""
    return runs.filter(F.col("end") >= F.lit(as_of))


def streak_survival(runs: DataFrame) -> DataFrame:
    """``streak_len``, ``runs``, ``ended``, ``survival``: the estimated share of
    runs that last longer than each length.

    A run that reaches the latest day may still go on: it counts as long as its
    length is certain and never as ended. Runs from the earliest day may have begun
    before it and are left out. All windows are over one row per length.
    """
    span = runs.agg(F.min("start").alias("first_day"), F.max("end").alias("last_day"))
    known = runs.join(F.broadcast(span), F.col("start") > F.col("first_day"))
    ended = F.count_if(F.col("end") < F.col("last_day")).alias("ended")
    lengths = known.groupBy("streak_len").agg(F.count("*").alias("of_length"), ended)
    every = lengths.agg(F.max("streak_len").alias("longest")).filter("longest is not null")
    every = every.select(F.explode(F.sequence(F.lit(1).cast("long"), F.col("longest").cast("long"))).alias("streak_len"))
    table = every.join(lengths, "streak_len", "left").fillna(0, ["of_length", "ended"])
    longer = F.sum("of_length").over(Window.orderBy(F.desc("streak_len"))) - F.col("of_length")
    table = table.withColumn("runs", longer + F.col("ended")).filter("runs > 0")
    survival = F.product(1 - F.col("ended") / F.col("runs")).over(Window.orderBy("streak_len"))
    return table.select("streak_len", "runs", "ended", survival.alias("survival"))
