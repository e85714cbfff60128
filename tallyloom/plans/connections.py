"""How well airports are connected: earliest arrivals with changes of plane.

A day's flights form a graph ordered in time. Taken by departure, each flight
can only be boarded by travellers whose landing is already known, so one pass
finds the earliest arrival from every origin at every airport. Only the earliest
arrival is kept per origin and airport; later ones are never worth a row.

Days are independent and run as separate groups. A group holds a day's different
flights: repeats are removed before the shuffle, and for a pair of airports and
a minute only the earliest landing counts, so its size is bounded by the network
and not by how often flights are reported.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources import read_table

NEVER = 1 << 30


def day_flights(flights: DataFrame) -> DataFrame:
    """``date``, ``origin``, ``destination``, ``departs`` and ``lands`` (minutes
    after the date's midnight) of the flights that were not cancelled.

    The table has no landing times; a flight is taken to need half an hour and a
    minute for every eight miles. Per airport pair and minute only the earliest
    landing is kept.
    """
    departs = F.col("scheduled_departure")
    minutes = F.floor(departs / 100) * 60 + departs % 100
    flown = flights.filter("cancelled = 0").select(
        F.make_date("year", "month", "day").alias("date"),
        F.col("origin_airport").alias("origin"), F.col("destination_airport").alias("destination"),
        minutes.cast("int").alias("departs"),
        (minutes + 30 + F.floor(F.col("distance") / 8)).cast("int").alias("lands"),
    )
    return flown.groupBy("date", "origin", "destination", "departs").agg(F.min("lands").alias("lands"))


def earliest_arrivals(day: pd.DataFrame, change: int) -> pd.DataFrame:
    """``origin``, ``destination``, ``arrives``, ``direct`` for every connected
    pair of different airports within one day's flights."""
    airports, codes = np.unique(day[["origin", "destination"]].to_numpy(str).ravel(), return_inverse=True)
    start, end = codes.reshape(-1, 2).T
    # One row per airport, one column per origin of the journey.
    arrives = np.full((len(airports), len(airports)), NEVER, np.int32)
    np.fill_diagonal(arrives, -change)
    direct = np.zeros(arrives.shape, bool)
    direct[end, start] = True
    departs, lands = day["departs"].to_numpy(), day["lands"].to_numpy()
    for i in np.argsort(departs, kind="stable").tolist():
        reached = arrives[start[i]] <= departs[i] - change
        there = arrives[end[i]]
        there[reached & (there > lands[i])] = lands[i]
    np.fill_diagonal(arrives, NEVER)
    at, source = np.nonzero(arrives < NEVER)
    return pd.DataFrame({
        "origin": airports[source], "destination": airports[at],
        "arrives": arrives[at, source], "direct": direct[at, source].astype(np.int64),
    })


def connections(flights: DataFrame, change: int = 30) -> DataFrame:
    """``origin``, ``destination``, ``days`` with a journey, ``direct_days`` and
    ``avg_arrival`` (mean earliest landing, in minutes after midnight).

    A journey is one or more flights of the same date with at least ``change``
    minutes between landing and departure; the last may land after midnight.
    """
    found = day_flights(flights).groupBy("date").applyInPandas(
        lambda day: earliest_arrivals(day, change), "origin string, destination string, arrives int, direct long"
    )
    return found.groupBy("origin", "destination").agg(
        F.count("*").alias("days"), F.sum("direct").alias("direct_days"), F.avg("arrives").alias("avg_arrival")
    )


def run_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections(read_table(spark, data_dir, "flights"))


FLIGHT_CONNECTIONS_SQL = """
WITH RECURSIVE flown AS (
  SELECT DISTINCT make_date(year, month, day) AS date, origin_airport AS o, destination_airport AS d,
         scheduled_departure // 100 * 60 + scheduled_departure % 100 AS departs,
         scheduled_departure // 100 * 60 + scheduled_departure % 100 + 30 + distance // 8 AS lands
  FROM flights WHERE cancelled = 0
), journeys(date, o, d, lands) AS (
  SELECT date, o, d, lands FROM flown
  UNION
  SELECT j.date, j.o, f.d, f.lands FROM journeys j
  JOIN flown f ON f.date = j.date AND f.o = j.d AND f.departs >= j.lands + 30
), earliest AS (
  SELECT date, o, d, min(lands) AS lands FROM journeys WHERE o <> d GROUP BY date, o, d
), direct AS (SELECT o, d, count(DISTINCT date) AS days FROM flown GROUP BY o, d)
SELECT e.o AS origin, e.d AS destination, count(*) AS days, coalesce(any_value(direct.days), 0) AS direct_days,
       avg(e.lands) AS avg_arrival
FROM earliest e LEFT JOIN direct ON direct.o = e.o AND direct.d = e.d
GROUP BY e.o, e.d
"""
