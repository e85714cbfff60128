"""Flight-delay report: an enriched star model, two levels of slicers, status
summaries, KPIs and their display labels.

Model: each flight row gets a status, the carrier's name (airlines), the
origin airport's attributes (airports) and a cancellation description. The
dimensions are a few hundred rows and are broadcast behind a row-count check,
so the fact table (which has a hub airport holding about a tenth of all rows)
is never shuffled to join; only dimensions a query needs are joined.

Slicers: level 1 holds the user's city, carrier-name and weekday picks; level 2
adds the values picked from the level-1 summaries (top cities, carrier delay
rates, weekday cancellations), so those summaries never filter themselves.
Each level is a mapping ``{"city": [...], "airline_name": [...],
"day_of_week": [...]}``; an empty or missing list filters nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import classify, safe_ratio
from tallyloom.functions.labels import percent_label, scaled_label
from tallyloom.operators.aggregates import rows, rows_where, share_of_total, status_counts, with_rates
from tallyloom.operators.filters import apply_tests, merge_slicers
from tallyloom.operators.joins import lookup
from tallyloom.operators.profiling import approx_quantiles, profile, profile_sql
from tallyloom.operators.ranking import asc, desc, top_k
from tallyloom.session import fresh_dir, write_tables
from tallyloom.sources import read_table

Level = Mapping[str, Sequence] | None

CANCELED, DELAYED, ON_TIME = "Canceled", "Delayed", "On-Time"
# Cancellation reason codes and their descriptions.
CANCELLATION_DESCRIPTIONS = {
    "A": "Airline/Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}
STATUS_COUNTS = {"ontime": ON_TIME, "delayed": DELAYED, "canceled": CANCELED}
AIRPORT_COLUMNS = ["airport", "city", "state", "country", "latitude", "longitude"]

ENRICHED_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "tail_number",
    "origin_airport", "destination_airport", "scheduled_departure", "departure_delay",
    "arrival_delay", "distance", "cancelled", "cancellation_reason", "status", "airline_name",
    "airport", "city", "state", "country", "latitude", "longitude", "cancellation_description",
]
CROSS_FILTER_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "origin_airport",
    "departure_delay", "cancelled", "cancellation_reason", "status", "airline_name", "city",
    "cancellation_description",
]
KPI_COLUMNS = [
    "total", "ontime", "pct_ontime", "delayed", "pct_delayed", "canceled", "pct_canceled",
]


# What the summaries group by and the slicers filter on.
SUMMARY_KEYS = ["month", "day_of_week", "city", "airline_name", "status", "cancelled", "cancellation_description"]


def flight_status() -> F.Column:
    """'Canceled' if cancelled = 1, else 'Delayed' if the departure delay is
    positive, else 'On-Time' (a null delay is on time; no grace period)."""
    return classify(
        [(F.col("cancelled") == 1, CANCELED), (F.col("departure_delay") > 0, DELAYED)], ON_TIME
    )


def cancellation_description(code: str = "cancellation_reason") -> F.Column:
    expr = None
    for k, v in CANCELLATION_DESCRIPTIONS.items():
        test = F.col(code) == F.lit(k)
        expr = F.when(test, F.lit(v)) if expr is None else expr.when(test, F.lit(v))
    return expr


def flights_model(
    flights: DataFrame, airlines: DataFrame | None = None, airports: DataFrame | None = None
) -> DataFrame:
    """Flight rows with ``status`` and ``cancellation_description``, plus the
    carrier name when ``airlines`` is given and the origin airport's attributes
    when ``airports`` is given. Rows are never dropped or repeated."""
    df = flights.withColumns(
        {"status": flight_status(), "cancellation_description": cancellation_description()}
    )
    if airlines is not None:
        df = lookup(df, airlines, "airline", "iata_code", ["airline"], {"airline": "airline_name"})
    if airports is not None:
        df = lookup(df, airports, "origin_airport", "iata_code", AIRPORT_COLUMNS)
    return df


def filtered_flights(
    flights: DataFrame,
    airlines: DataFrame | None,
    airports: DataFrame | None,
    *levels: Level,
    attach: Sequence[str] = (),
) -> DataFrame:
    """The model after all slicer levels, joining only the dimensions that a
    filter or an ``attach`` entry ('airline_name', 'city') needs."""
    tests = merge_slicers(*levels)
    needed = {c for c, _ in tests} | set(attach)
    model = flights_model(
        flights,
        airlines if "airline_name" in needed else None,
        airports if needed & {"city", *AIRPORT_COLUMNS} else None,
    )
    return apply_tests(model, tests)


def enriched(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    return flights_model(flights, airlines, airports).select(*ENRICHED_COLUMNS)


def cross_filter(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame, level1: Level, level2: Level
) -> DataFrame:
    return filtered_flights(
        flights, airlines, airports, level1, level2, attach=("airline_name", "city")
    ).select(*CROSS_FILTER_COLUMNS)


# The summaries count flights. They take flight rows, or rows that each stand
# for the number of flights in the column ``weight``.
def monthly_status(rows_: DataFrame, weight: str | None = None) -> DataFrame:
    """Per month: total, per-status counts and their rates."""
    counts = status_counts(rows_, ["month"], "status", STATUS_COUNTS, weight=weight)
    return with_rates(counts, list(STATUS_COUNTS), "total").select(
        "month", "total", "ontime", "delayed", "canceled",
        "pct_ontime", "pct_delayed", "pct_canceled",
    )


def top_cities(rows_: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` origin cities with most flights; unmatched origins are left out
    and same-named cities in different states merge."""
    counts = rows_.filter(F.col("city").isNotNull()).groupBy("city").agg(rows(weight).alias("total"))
    return top_k(counts, [desc("total"), asc("city")], k)


def airline_delay_rate(rows_: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` carriers with the highest delayed share; cancelled flights count
    in the total, and codes with no carrier form one null-named group."""
    counts = rows_.groupBy("airline_name").agg(
        rows(weight).alias("total"), rows_where(F.col("status") == DELAYED, weight).alias("delayed")
    )
    rated = counts.withColumn("pct_delayed", safe_ratio("delayed", "total"))
    return top_k(rated, [desc("pct_delayed"), asc("airline_name")], k)


def cancel_by_weekday(rows_: DataFrame, weight: str | None = None) -> DataFrame:
    counts = (
        rows_.filter(F.col("cancelled") == 1).groupBy("day_of_week").agg(rows(weight).alias("canceled"))
    )
    return share_of_total(counts, "canceled", "pct_total")


def cancel_reasons(rows_: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and share per cancellation description; rows with no known reason
    are left out (the test is on the reason, not on the status)."""
    counts = (
        rows_.filter(F.col("cancellation_description").isNotNull())
        .groupBy("cancellation_description")
        .agg(rows(weight).alias("canceled"))
    )
    return share_of_total(counts, "canceled", "pct_total")


def status_share(rows_: DataFrame, weight: str | None = None) -> DataFrame:
    counts = rows_.groupBy("status").agg(rows(weight).alias("total"))
    return share_of_total(counts, "total", "pct_of_total")


def kpis(rows_: DataFrame, weight: str | None = None) -> DataFrame:
    """Exactly one row (also for empty input): total, per-status counts, rates
    (null when the total is 0)."""
    counts = status_counts(rows_, [], "status", STATUS_COUNTS, weight=weight)
    return with_rates(counts, list(STATUS_COUNTS), "total").select(*KPI_COLUMNS)


# Decimals shown on each KPI card.
KPI_LABEL_DECIMALS = {"total": 2, "delayed": 2, "canceled": 1}
RATE_MEASURES = ["pct_ontime", "pct_delayed", "pct_canceled"]


def kpi_labels(kpi_row: DataFrame) -> DataFrame:
    """``measure, label``: counts scaled with K/M/B/T units, rates as whole percents."""
    entries = [
        F.struct(F.lit(m).alias("measure"), scaled_label(F.col(m), d).alias("label"))
        for m, d in KPI_LABEL_DECIMALS.items()
    ] + [
        F.struct(F.lit(m).alias("measure"), percent_label(F.col(m), 0).alias("label"))
        for m in RATE_MEASURES
    ]
    return kpi_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def slicer_options(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct origin cities, carrier names and weekdays (as text), tagged by
    slicer. The fact table is first reduced to its distinct (origin, carrier,
    weekday) combinations, so the lookups run on a few thousand rows."""
    combos = flights.select("origin_airport", "airline", "day_of_week").distinct()
    model = lookup(combos, airlines, "airline", "iata_code", ["airline"], {"airline": "airline_name"})
    model = lookup(model, airports, "origin_airport", "iata_code", ["city"])
    tagged = F.array(
        F.struct(F.lit("city").alias("slicer"), F.col("city").alias("value")),
        F.struct(F.lit("airline_name").alias("slicer"), F.col("airline_name").alias("value")),
        F.struct(
            F.lit("day_of_week").alias("slicer"), F.col("day_of_week").cast("string").alias("value")
        ),
    )
    return model.select(F.explode(tagged).alias("o")).select("o.*").distinct()


def delay_profile(flights: DataFrame) -> DataFrame:
    cols = ["departure_delay", "arrival_delay", "distance"]
    return profile(flights.select(*cols), cols, cols)


def delay_median_approx(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median departure delay per carrier code (one pass, sketches
    merged map-side); ``flights`` counts the non-null delays exactly."""
    delays = flights.filter(F.col("departure_delay").isNotNull())
    q = approx_quantiles(delays, ["airline"], "departure_delay", [0.5], accuracy)
    return q.select("airline", F.col("n").alias("flights"), F.col("q50").alias("median_delay"))


def route_delays(rows_: DataFrame) -> DataFrame:
    """Per origin-destination route: flights (rows, cancelled included), mean
    arrival delay of flights that report one, and the share with status
    'Delayed'. One partial aggregation; the result has one row per route."""
    counts = rows_.groupBy("origin_airport", "destination_airport").agg(
        rows().alias("flights"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.count_if(F.col("status") == DELAYED).alias("delayed"),
    )
    return counts.select(
        "origin_airport", "destination_airport", "flights", "avg_arrival_delay",
        safe_ratio("delayed", "flights").alias("pct_delayed"),
    )


def delay_by_hour(rows_: DataFrame) -> DataFrame:
    """Per scheduled departure hour (0-23, from the ``hhmm`` time): flights,
    delayed flights, their share and the mean departure delay of flights that
    report one. One partial aggregation over at most 24 groups."""
    hour = (F.col("scheduled_departure") / 100).cast("int")
    counts = rows_.groupBy(hour.alias("hour")).agg(
        rows().alias("flights"),
        F.count_if(F.col("status") == DELAYED).alias("delayed"),
        F.avg("departure_delay").alias("avg_departure_delay"),
    )
    return counts.select(
        "hour", "flights", "delayed", safe_ratio("delayed", "flights").alias("pct_delayed"),
        "avg_departure_delay",
    )


def busiest_origin_city(flights: DataFrame, airports: DataFrame) -> list[str]:
    """The city of the origin airport with most flights (ties: smaller code), as
    a one-element slicer list. If that airport is unknown the list holds a null
    city, which matches no row; with no flights at all the list is empty."""
    counts = flights.groupBy("origin_airport").agg(rows().alias("n"))
    best = top_k(counts, [desc("n"), asc("origin_airport")], 1)
    city = lookup(best, airports, "origin_airport", "iata_code", ["city"]).select("city").first()
    return [] if city is None else [city["city"]]


# ---------------------------------------------------------------- runners


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airlines"),
        read_table(spark, data_dir, "airports"),
    )


def run_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(*_inputs(spark, data_dir))


def run_cross_filter(
    spark: SparkSession, data_dir: str, level1: Level = None, level2: Level = None
) -> DataFrame:
    """Both filter levels; by default weekend flights (level 1) from the busiest
    origin airport's city (level 2)."""
    flights, airlines, airports = _inputs(spark, data_dir)
    if level1 is None and level2 is None:
        level1 = {"day_of_week": [6, 7]}
        level2 = {"city": busiest_origin_city(flights, airports)}
    return cross_filter(flights, airlines, airports, level1, level2)


def run_monthly_status(spark: SparkSession, data_dir: str, level1: Level = None, level2: Level = None) -> DataFrame:
    return monthly_status(filtered_flights(*_inputs(spark, data_dir), level1, level2))


def run_top_cities(spark: SparkSession, data_dir: str, level1: Level = None, k: int = 10) -> DataFrame:
    return top_cities(filtered_flights(*_inputs(spark, data_dir), level1, attach=("city",)), k)


def run_airline_delay_rate(spark: SparkSession, data_dir: str, level1: Level = None, k: int = 10) -> DataFrame:
    rows_ = filtered_flights(*_inputs(spark, data_dir), level1, attach=("airline_name",))
    return airline_delay_rate(rows_, k)


def run_cancel_by_weekday(spark: SparkSession, data_dir: str, level1: Level = None) -> DataFrame:
    return cancel_by_weekday(filtered_flights(*_inputs(spark, data_dir), level1))


def run_cancel_reasons(spark: SparkSession, data_dir: str, level1: Level = None, level2: Level = None) -> DataFrame:
    return cancel_reasons(filtered_flights(*_inputs(spark, data_dir), level1, level2))


def run_status_share(spark: SparkSession, data_dir: str, level1: Level = None, level2: Level = None) -> DataFrame:
    return status_share(filtered_flights(*_inputs(spark, data_dir), level1, level2))


def run_kpis(spark: SparkSession, data_dir: str, level1: Level = None, level2: Level = None) -> DataFrame:
    return kpis(filtered_flights(*_inputs(spark, data_dir), level1, level2))


def run_route_delays(spark: SparkSession, data_dir: str, level1: Level = None, level2: Level = None) -> DataFrame:
    return route_delays(filtered_flights(*_inputs(spark, data_dir), level1, level2))


def run_delay_by_hour(
    spark: SparkSession, data_dir: str, level1: Level = None, level2: Level = None
) -> DataFrame:
    return delay_by_hour(filtered_flights(*_inputs(spark, data_dir), level1, level2))


def knock_on_delays(flights: DataFrame) -> DataFrame:
    """Per carrier: how many flights had an aircraft that came in late or on
    time, and the share of each that left late.

    The inbound flight is the aircraft's latest one scheduled earlier on the same
    day whose arrival delay is known; flights without one, cancelled flights and
    flights of unknown aircraft are left out. Exact repeats count once. Rows are
    shuffled once, by aircraft and day.
    """
    aircraft_day = ["tail_number", "year", "month", "day"]
    flown = flights.filter("tail_number IS NOT NULL AND cancelled != 1").repartition(*aircraft_day).distinct()
    earlier = Window.partitionBy(*aircraft_day).orderBy("scheduled_departure").rangeBetween(Window.unboundedPreceding, -1)
    arrived = F.when(F.col("arrival_delay").isNotNull(), F.struct("scheduled_departure", "arrival_delay"))
    paired = flown.withColumn("inbound", F.max(arrived).over(earlier)).filter("inbound IS NOT NULL")
    late, left_late = F.col("inbound.arrival_delay") > 0, F.coalesce(F.col("departure_delay") > 0, F.lit(False))
    counts = paired.groupBy("airline").agg(
        F.count_if(late).alias("after_late"), F.count_if(late & left_late).alias("late_late"),
        F.count_if(~late).alias("after_ontime"), F.count_if(~late & left_late).alias("ontime_late"),
    )
    return counts.select(
        "airline",
        "after_late", safe_ratio("late_late", "after_late").alias("pct_delayed_after_late"),
        "after_ontime", safe_ratio("ontime_late", "after_ontime").alias("pct_delayed_after_ontime"),
    )


def run_knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return knock_on_delays(read_table(spark, data_dir, "flights"))


def run_kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_labels(run_kpis(spark, data_dir))


def run_slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return slicer_options(*_inputs(spark, data_dir))


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_profile(read_table(spark, data_dir, "flights"))


def run_delay_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_median_approx(read_table(spark, data_dir, "flights"))


def delay_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level1: Level = None,
    level2: Level = None,
) -> DataFrame:
    """The whole dashboard job.

    Writes the enriched model once, counts its flights once by everything that
    a summary or slicer looks at, computes every summary from those counts, and
    writes them, the six summary tables and the KPI row under
    ``out_dir`` (a new folder under the shared folder by default), and returns
    the KPI row as read back from its table.
    """
    out = out_dir or fresh_dir(spark, "flights_delay_report")
    flights, airlines, airports = _inputs(spark, data_dir)
    flights_model(flights, airlines, airports).select(*ENRICHED_COLUMNS).write.parquet(
        f"{out}/enriched"
    )
    model = spark.read.parquet(f"{out}/enriched")
    model.groupBy(*SUMMARY_KEYS).agg(rows().alias("flights")).write.parquet(f"{out}/flight_counts")
    counts = spark.read.parquet(f"{out}/flight_counts")
    level1_rows = apply_tests(counts, merge_slicers(level1))
    both = apply_tests(counts, merge_slicers(level1, level2))
    tables = {
        "monthly_status": monthly_status(both, weight="flights"),
        "top_cities": top_cities(level1_rows, weight="flights"),
        "airline_delay_rate": airline_delay_rate(level1_rows, weight="flights"),
        "cancel_by_weekday": cancel_by_weekday(level1_rows, weight="flights"),
        "cancel_reasons": cancel_reasons(both, weight="flights"),
        "status_share": status_share(both, weight="flights"),
        "kpis": kpis(both, weight="flights"),
    }
    write_tables(tables, out)
    return spark.read.parquet(f"{out}/kpis")


def run_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_report(spark, data_dir)


# ---------------------------------------------------------------- oracles

KNOCK_ON_DELAYS_SQL = """
WITH flown AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER IS NOT NULL AND CANCELLED <> 1)
), paired AS (
  SELECT a.AIRLINE AS airline, coalesce(a.DEPARTURE_DELAY > 0, false) AS left_late, b.ARRIVAL_DELAY > 0 AS late
  FROM flown a JOIN flown b ON a.TAIL_NUMBER = b.TAIL_NUMBER AND a.YEAR = b.YEAR AND a.MONTH = b.MONTH AND a.DAY = b.DAY
   AND b.SCHEDULED_DEPARTURE < a.SCHEDULED_DEPARTURE AND b.ARRIVAL_DELAY IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.SCHEDULED_DEPARTURE DESC, b.ARRIVAL_DELAY DESC) = 1
)
SELECT airline, count(*) FILTER (late) AS after_late, avg(left_late::INT) FILTER (late) AS pct_delayed_after_late,
       count(*) FILTER (NOT late) AS after_ontime, avg(left_late::INT) FILTER (NOT late) AS pct_delayed_after_ontime
FROM paired GROUP BY airline
"""
# DuckDB SQL over the raw tables (registered under their names), stating what
# each query returns.

STATUS_SQL = (
    "CASE WHEN CANCELLED = 1 THEN 'Canceled' WHEN DEPARTURE_DELAY > 0 THEN 'Delayed' "
    "ELSE 'On-Time' END"
)
REASON_SQL = (
    "CASE CANCELLATION_REASON WHEN 'A' THEN 'Airline/Carrier' WHEN 'B' THEN 'Weather' "
    "WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' END"
)

ENRICHED_SQL = f"""
SELECT f.YEAR AS year, f.MONTH AS month, f.DAY AS day, f.DAY_OF_WEEK AS day_of_week,
       f.AIRLINE AS airline, f.FLIGHT_NUMBER AS flight_number, f.TAIL_NUMBER AS tail_number,
       f.ORIGIN_AIRPORT AS origin_airport, f.DESTINATION_AIRPORT AS destination_airport,
       f.SCHEDULED_DEPARTURE AS scheduled_departure, f.DEPARTURE_DELAY AS departure_delay,
       f.ARRIVAL_DELAY AS arrival_delay, f.DISTANCE AS distance, f.CANCELLED AS cancelled,
       f.CANCELLATION_REASON AS cancellation_reason, {STATUS_SQL} AS status,
       al.AIRLINE AS airline_name, ap.AIRPORT AS airport, ap.CITY AS city, ap.STATE AS state,
       ap.COUNTRY AS country, ap.LATITUDE AS latitude, ap.LONGITUDE AS longitude,
       {REASON_SQL} AS cancellation_description
FROM flights f
LEFT JOIN airlines al ON al.IATA_CODE = f.AIRLINE
LEFT JOIN airports ap ON ap.IATA_CODE = f.ORIGIN_AIRPORT
"""

BUSIEST_CITY_SQL = """
(SELECT ap.CITY FROM (SELECT ORIGIN_AIRPORT, count(*) AS n FROM flights GROUP BY ORIGIN_AIRPORT
  ORDER BY n DESC, ORIGIN_AIRPORT LIMIT 1) b JOIN airports ap ON ap.IATA_CODE = b.ORIGIN_AIRPORT)
"""

CROSS_FILTER_SQL = f"""
SELECT year, month, day, day_of_week, airline, flight_number, origin_airport, departure_delay,
       cancelled, cancellation_reason, status, airline_name, city, cancellation_description
FROM ({ENRICHED_SQL}) e
WHERE day_of_week IN (6, 7) AND city IN {BUSIEST_CITY_SQL}
"""

MONTHLY_STATUS_SQL = f"""
SELECT month, total, ontime, delayed, canceled,
       ontime / total AS pct_ontime, delayed / total AS pct_delayed, canceled / total AS pct_canceled
FROM (
  SELECT MONTH AS month, count(*) AS total,
         count(*) FILTER (WHERE {STATUS_SQL} = 'On-Time') AS ontime,
         count(*) FILTER (WHERE {STATUS_SQL} = 'Delayed') AS delayed,
         count(*) FILTER (WHERE {STATUS_SQL} = 'Canceled') AS canceled
  FROM flights GROUP BY MONTH
) t
"""

TOP_CITIES_SQL = """
SELECT ap.CITY AS city, count(*) AS total
FROM flights f JOIN airports ap ON ap.IATA_CODE = f.ORIGIN_AIRPORT
WHERE ap.CITY IS NOT NULL
GROUP BY ap.CITY ORDER BY total DESC, city ASC LIMIT 10
"""

AIRLINE_DELAY_RATE_SQL = f"""
SELECT airline_name, total, delayed, delayed / total AS pct_delayed FROM (
  SELECT al.AIRLINE AS airline_name, count(*) AS total,
         count(*) FILTER (WHERE {STATUS_SQL} = 'Delayed') AS delayed
  FROM flights f LEFT JOIN airlines al ON al.IATA_CODE = f.AIRLINE
  GROUP BY al.AIRLINE
) t ORDER BY pct_delayed DESC, airline_name ASC NULLS FIRST LIMIT 10
"""

CANCEL_BY_WEEKDAY_SQL = """
SELECT day_of_week, canceled, canceled / sum(canceled) OVER () AS pct_total FROM (
  SELECT DAY_OF_WEEK AS day_of_week, count(*) AS canceled FROM flights
  WHERE CANCELLED = 1 GROUP BY DAY_OF_WEEK
) t
"""

CANCEL_REASONS_SQL = f"""
SELECT cancellation_description, canceled, canceled / sum(canceled) OVER () AS pct_total FROM (
  SELECT {REASON_SQL} AS cancellation_description, count(*) AS canceled FROM flights
  WHERE {REASON_SQL} IS NOT NULL GROUP BY 1
) t
"""

STATUS_SHARE_SQL = f"""
SELECT status, total, total / (SELECT count(*) FROM flights) AS pct_of_total FROM (
  SELECT {STATUS_SQL} AS status, count(*) AS total FROM flights GROUP BY 1
) t
"""

KPIS_SQL = f"""
SELECT total, ontime, CASE WHEN total > 0 THEN ontime / total END AS pct_ontime,
       delayed, CASE WHEN total > 0 THEN delayed / total END AS pct_delayed,
       canceled, CASE WHEN total > 0 THEN canceled / total END AS pct_canceled
FROM (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE {STATUS_SQL} = 'On-Time') AS ontime,
         count(*) FILTER (WHERE {STATUS_SQL} = 'Delayed') AS delayed,
         count(*) FILTER (WHERE {STATUS_SQL} = 'Canceled') AS canceled
  FROM flights
) t
"""

FLIGHTS_DELAY_REPORT_SQL = KPIS_SQL

DELAY_BY_HOUR_SQL = f"""
SELECT CAST(floor(SCHEDULED_DEPARTURE / 100) AS INTEGER) AS hour, count(*) AS flights,
       count(*) FILTER (WHERE {STATUS_SQL} = 'Delayed') AS delayed,
       count(*) FILTER (WHERE {STATUS_SQL} = 'Delayed') / count(*) AS pct_delayed,
       avg(DEPARTURE_DELAY) AS avg_departure_delay
FROM flights GROUP BY 1
"""

ROUTE_DELAYS_SQL = f"""
SELECT ORIGIN_AIRPORT AS origin_airport, DESTINATION_AIRPORT AS destination_airport,
       count(*) AS flights, avg(ARRIVAL_DELAY) AS avg_arrival_delay,
       count(*) FILTER (WHERE {STATUS_SQL} = 'Delayed') / count(*) AS pct_delayed
FROM flights GROUP BY 1, 2
"""


def _scaled_sql(x: str, decimals: int) -> str:
    parts, scaled = [], f"CAST({x} AS DOUBLE)"
    for unit in ["", "K", "M", "B", "T"]:
        parts.append(f"WHEN abs({scaled}) < 1000 THEN printf('%.{decimals}f', {scaled}) || '{unit}'")
        scaled = f"({scaled} / 1000.0)"
    return "CASE " + " ".join(parts) + " END"


KPI_LABELS_SQL = f"""
WITH k AS ({KPIS_SQL})
SELECT 'total' AS measure, {_scaled_sql('total', 2)} AS label FROM k
UNION ALL SELECT 'delayed', {_scaled_sql('delayed', 2)} FROM k
UNION ALL SELECT 'canceled', {_scaled_sql('canceled', 1)} FROM k
UNION ALL SELECT 'pct_ontime', printf('%.0f', pct_ontime * 100) || '%' FROM k
UNION ALL SELECT 'pct_delayed', printf('%.0f', pct_delayed * 100) || '%' FROM k
UNION ALL SELECT 'pct_canceled', printf('%.0f', pct_canceled * 100) || '%' FROM k
"""

SLICER_OPTIONS_SQL = """
SELECT DISTINCT 'city' AS slicer, ap.CITY AS value
FROM flights f LEFT JOIN airports ap ON ap.IATA_CODE = f.ORIGIN_AIRPORT
UNION
SELECT DISTINCT 'airline_name', al.AIRLINE FROM flights f LEFT JOIN airlines al ON al.IATA_CODE = f.AIRLINE
UNION
SELECT DISTINCT 'day_of_week', CAST(DAY_OF_WEEK AS VARCHAR) FROM flights
"""


PROFILE_SQL = profile_sql(
    "SELECT * FROM flights",
    ["departure_delay", "arrival_delay", "distance"],
    ["departure_delay", "arrival_delay", "distance"],
)

