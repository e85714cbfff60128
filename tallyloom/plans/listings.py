"""Rental-listing analysis: data checks and price breakdowns for one city.

One city holds about a third of all listings, so per-city work is done with
partial aggregations (a hot city collapses map-side) rather than per-city
windows; the exact profile uses the bucketed ranks of ``profiling``. Zero
prices and capacities stay in every result; they are reported, not dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import coalesce_zero
from tallyloom.operators.aggregates import column_counts, rows
from tallyloom.operators.nearby import nearby_median
from tallyloom.operators.profiling import approx_quantiles, profile, profile_by, profile_sql
from tallyloom.operators.ranking import asc, desc, top_k
from tallyloom.session import fresh_dir, write_tables
from tallyloom.sources import read_table

DEFAULT_CITY = "Veloria"
ANALYSED = ["host_since", "neighbourhood", "city", "accommodates", "price"]
NUMERIC = ["accommodates", "price"]
# Overall rating (0-100) and the six review-score columns (0-10).
REVIEW_COLUMNS = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value",
]
DEDUP_COLUMNS = ["listing_id", "host_id", "city", "neighbourhood", "accommodates", "price", "host_since"]


def city_rows(listings: DataFrame, city: str) -> DataFrame:
    return listings.filter(F.col("city") == F.lit(city))


def listings_profile(listings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    return profile(city_rows(listings, city).select(*ANALYSED), ANALYSED, NUMERIC)


def zero_check(listings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """One row: the city's listings with zero capacity or zero price, and the
    non-null count of each analysed column among them."""
    zero = city_rows(listings, city).filter((F.col("accommodates") == 0) | (F.col("price") == 0))
    return column_counts(zero, ANALYSED, row_name="rows")


def price_by_area(listings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean price per neighbourhood of one city."""
    return city_rows(listings, city).groupBy("neighbourhood").agg(F.avg("price").alias("avg_price"))


def dearest_areas(listings: DataFrame, city: str = DEFAULT_CITY, k: int = 5) -> DataFrame:
    return top_k(price_by_area(listings, city), [desc("avg_price"), asc("neighbourhood")], k)


def price_by_capacity(
    listings: DataFrame, city: str = DEFAULT_CITY, area: str | None = None
) -> DataFrame:
    """Mean price per guest capacity in one neighbourhood (by default the
    city's dearest, ties to the smaller name). The chosen area is a one-row
    table semi-joined on the neighbourhood, never collected."""
    rows_ = city_rows(listings, city)
    if area is None:
        pick = dearest_areas(listings, city, 1).select("neighbourhood")
        rows_ = rows_.join(F.broadcast(pick), "neighbourhood", "left_semi")
    else:
        rows_ = rows_.filter(F.col("neighbourhood") == F.lit(area))
    return rows_.groupBy("accommodates").agg(F.avg("price").alias("avg_price"))


def by_host_year(listings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Listings (not distinct hosts) and mean price per year the host joined;
    rows with no join date are left out."""
    dated = city_rows(listings, city).filter(F.col("host_since").isNotNull())
    return dated.groupBy(F.year("host_since").alias("year")).agg(
        rows().alias("new_hosts"), F.avg("price").alias("avg_price")
    )


def review_profile(listings: DataFrame) -> DataFrame:
    """Per city, descriptive statistics of the rating and review-score columns
    (unreviewed listings count as nulls), repeats included."""
    return profile_by(listings, "city", REVIEW_COLUMNS)


def price_quartiles_approx(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per city in one pass."""
    return approx_quantiles(listings, ["city"], "price", accuracy=accuracy)


def listings_dedup(listings: DataFrame) -> DataFrame:
    """One row per listing id (repeated scrapes are exact copies, so any copy
    may survive); copies are dropped map-side before the shuffle."""
    return listings.dropDuplicates(["listing_id"]).select(*DEDUP_COLUMNS)


def area_prices_all_cities(listings: DataFrame) -> DataFrame:
    """Listing count and mean price per city and neighbourhood, in one aggregation."""
    return listings.groupBy("city", "neighbourhood").agg(
        rows().alias("listings"), F.avg("price").alias("avg_price")
    )


def price_factor_columns() -> dict[str, F.Column]:
    """What may move a listing's price beside its location."""
    def flag(column: str, value: str) -> F.Column:
        return F.coalesce((F.col(column) == value).cast("double"), F.lit(0.0))

    return {
        "capacity": F.ln("accommodates"),
        "private_room": flag("room_type", "Private room"),
        "shared_room": flag("room_type", "Shared room"),
        "superhost": flag("host_is_superhost", "t"),
        "instant_bookable": flag("instant_bookable", "t"),
    }


def price_factors(listings: DataFrame) -> DataFrame:
    """``factor, coefficient, listings``: a linear fit of the log price on the
    factors, with a constant of its own for every neighbourhood.

    Such constants drop out when everything is measured from its neighbourhood's
    mean, so each neighbourhood only adds its covariances to one small matrix,
    which is solved here. Repeated scrapes count once; listings without a price
    or capacity above 0 are left out. Coefficients are null when the factors
    can't be told apart.
    """
    factors = price_factor_columns()
    used = listings.filter("price > 0 and accommodates > 0").select(
        "listing_id", "city", "neighbourhood", F.ln("price").alias("price"), *[c.alias(n) for n, c in factors.items()]
    ).dropDuplicates(["listing_id"])
    names = [*factors, "price"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    areas = used.groupBy("city", "neighbourhood").agg(
        rows().alias("n"), *[F.covar_pop(a, b).alias(f"{a}:{b}") for a, b in pairs]
    )
    total = areas.agg(
        coalesce_zero(F.sum("n")).alias("n"), *[coalesce_zero(F.sum(F.col("n") * F.col(f"`{a}:{b}`"))).alias(f"{a}:{b}") for a, b in pairs]
    ).first()
    spread = np.zeros((len(names), len(names)))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        spread[i, j] = spread[j, i] = total[f"{a}:{b}"]
    weights = solve_scaled(spread[:-1, :-1], spread[:-1, -1])
    values = [(name, None if weights is None else float(w), total["n"]) for name, w in zip(factors, weights if weights is not None else factors)]
    return listings.sparkSession.createDataFrame(values, "factor string, coefficient double, listings long")


def solve_scaled(matrix: np.ndarray, right: np.ndarray, tolerance: float = 1e-9) -> np.ndarray | None:
    """Solution of normal equations, or None if it isn't unique. Columns are
    scaled to unit length first, so the test doesn't depend on units."""
    scale = np.sqrt(np.diag(matrix))
    if not scale.all():
        return None
    correlation = matrix / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < tolerance:
        return None
    return np.linalg.solve(correlation, right / scale) / scale


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Hosts grouped by how many distinct listings they have: ``listings``
    (per host), ``hosts``, the mean price over those hosts' listings and the
    share of those hosts marked superhost.

    Two partial aggregations: per host (repeated scrapes removed first), then
    per portfolio size; a host with hundreds of listings is one row after the
    first step.
    """
    per_host = (
        listings_dedup_full(listings)
        .groupBy("host_id")
        .agg(
            rows().alias("listings"),
            F.sum("price").alias("__sum"),
            F.count("price").alias("__n"),
            F.max((F.col("host_is_superhost") == "t").cast("int")).alias("__super"),
        )
    )
    return per_host.groupBy("listings").agg(
        rows().alias("hosts"),
        F.try_divide(F.sum("__sum"), F.sum("__n")).alias("avg_price"),
        F.avg(F.coalesce(F.col("__super"), F.lit(0))).alias("superhost_share"),
    )


def listings_dedup_full(listings: DataFrame) -> DataFrame:
    """One row per listing id with every column."""
    return listings.dropDuplicates(["listing_id"])


# ---------------------------------------------------------------- runners


def _listings(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def run_profile(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return listings_profile(_listings(spark, data_dir), city)


def run_zero_check(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return zero_check(_listings(spark, data_dir), city)


def run_price_by_area(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return price_by_area(_listings(spark, data_dir), city)


def run_dearest_areas(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, k: int = 5) -> DataFrame:
    return dearest_areas(_listings(spark, data_dir), city, k)


def run_price_by_capacity(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, area=None) -> DataFrame:
    return price_by_capacity(_listings(spark, data_dir), city, area)


def run_by_host_year(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return by_host_year(_listings(spark, data_dir), city)


def run_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_profile(_listings(spark, data_dir))


def run_price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quartiles_approx(_listings(spark, data_dir))


def run_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_factors(read_table(spark, data_dir, "listings"))


def run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings_dedup(_listings(spark, data_dir))


def run_host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_portfolio(_listings(spark, data_dir))


def run_area_prices_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_prices_all_cities(_listings(spark, data_dir))


def listings_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, city: str = DEFAULT_CITY
) -> DataFrame:
    """The whole listing analysis for one city: writes the profile, zero check,
    price by capacity and host-year tables and the price-by-area table under
    ``out_dir`` (a new folder under the shared folder by default) and returns
    price by area read back from its table. The city's rows are written once
    and every table is computed from that written slice."""
    out = out_dir or fresh_dir(spark, "listings_report")
    city_rows(_listings(spark, data_dir), city).write.parquet(f"{out}/city_listings")
    rows_ = spark.read.parquet(f"{out}/city_listings")
    tables = {
        "profile": listings_profile(rows_, city),
        "zero_check": zero_check(rows_, city),
        "price_by_capacity": price_by_capacity(rows_, city),
        "by_host_year": by_host_year(rows_, city),
        "price_by_area": price_by_area(rows_, city),
    }
    write_tables(tables, out)
    return spark.read.parquet(f"{out}/price_by_area")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings_report(spark, data_dir)


# ---------------------------------------------------------------- oracles

CITY_SQL = f"SELECT * FROM listings WHERE city = '{DEFAULT_CITY}'"

LISTINGS_PROFILE_SQL = profile_sql(CITY_SQL, ANALYSED, NUMERIC)

LISTINGS_ZERO_CHECK_SQL = f"""
SELECT count(*) AS rows, count(host_since) AS host_since, count(neighbourhood) AS neighbourhood,
       count(city) AS city, count(accommodates) AS accommodates, count(price) AS price
FROM ({CITY_SQL}) c WHERE accommodates = 0 OR price = 0
"""

LISTINGS_PRICE_BY_AREA_SQL = f"""
SELECT neighbourhood, avg(price) AS avg_price FROM ({CITY_SQL}) c GROUP BY neighbourhood
"""

LISTINGS_DEAREST_AREAS_SQL = f"""
SELECT * FROM ({LISTINGS_PRICE_BY_AREA_SQL}) a ORDER BY avg_price DESC, neighbourhood ASC LIMIT 5
"""

LISTINGS_PRICE_BY_CAPACITY_SQL = f"""
SELECT accommodates, avg(price) AS avg_price FROM ({CITY_SQL}) c
WHERE neighbourhood = (SELECT neighbourhood FROM ({LISTINGS_DEAREST_AREAS_SQL}) d LIMIT 1)
GROUP BY accommodates
"""

LISTINGS_BY_HOST_YEAR_SQL = f"""
SELECT CAST(year(host_since) AS INTEGER) AS year, count(*) AS new_hosts, avg(price) AS avg_price
FROM ({CITY_SQL}) c WHERE host_since IS NOT NULL GROUP BY 1
"""

LISTINGS_REPORT_SQL = LISTINGS_PRICE_BY_AREA_SQL

LISTINGS_DEDUP_SQL = """
SELECT DISTINCT listing_id, host_id, city, neighbourhood, accommodates, price, host_since FROM listings
"""

LISTINGS_AREA_PRICES_ALL_CITIES_SQL = """
SELECT city, neighbourhood, count(*) AS listings, avg(price) AS avg_price FROM listings GROUP BY 1, 2
"""

LISTINGS_HOST_PORTFOLIO_SQL = """
WITH l AS (SELECT DISTINCT listing_id, host_id, price, host_is_superhost FROM listings),
h AS (
  SELECT host_id, count(*) AS listings, sum(price) AS s, count(price) AS n,
         max(CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END) AS sup
  FROM l GROUP BY host_id
)
SELECT listings, count(*) AS hosts, CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS avg_price,
       avg(sup) AS superhost_share
FROM h GROUP BY listings
"""


def _review_profile_sql(column: str) -> str:
    x = f"CAST({column} AS DOUBLE)"
    return f"""
SELECT s.city, '{column}' AS column_name, s.cnt AS count, s.nulls AS null_count, s.mean, s.std,
       s.lo AS min, q.q25, q.q50, q.q75, s.hi AS max
FROM (SELECT city, count({column}) AS cnt, count(*) - count({column}) AS nulls, avg({x}) AS mean,
             stddev_samp({x}) AS std, min({x}) AS lo, max({x}) AS hi FROM listings GROUP BY city) s
LEFT JOIN (
  SELECT city,
         max(CASE WHEN i = floor((n - 1) * 0.25 + 0.5) THEN v END) AS q25,
         max(CASE WHEN i = floor((n - 1) * 0.5 + 0.5) THEN v END) AS q50,
         max(CASE WHEN i = floor((n - 1) * 0.75 + 0.5) THEN v END) AS q75
  FROM (SELECT city, {x} AS v, row_number() OVER (PARTITION BY city ORDER BY {x}) - 1 AS i,
               count(*) OVER (PARTITION BY city) AS n
        FROM listings WHERE {column} IS NOT NULL) r
  GROUP BY city
) q ON q.city IS NOT DISTINCT FROM s.city"""


LISTINGS_REVIEW_PROFILE_SQL = "\nUNION ALL\n".join(_review_profile_sql(c) for c in REVIEW_COLUMNS)


# ---------------------------------------------------------------- nearby prices


def nearby_prices(listings: DataFrame, metres: float = 500) -> DataFrame:
    """Each listing's price beside the median price of the other listings of its
    city within ``metres``; the ratio is null without neighbours or if their
    median is 0. Repeated scrapes count once."""
    once = listings.select("listing_id", "city", "latitude", "longitude", "price").dropDuplicates(["listing_id"]).checkpoint()
    around = nearby_median(once, "listing_id", "city", "latitude", "longitude", "price", metres)
    ratio = F.when(F.col("median") != 0, F.col("price") / F.col("median"))
    return once.select("listing_id", "price").join(around, "listing_id").select(
        "listing_id", "price", "neighbours", F.col("median").alias("median_nearby"), ratio.alias("price_ratio")
    )


def run_nearby_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearby_prices(read_table(spark, data_dir, "listings"))


LISTINGS_NEARBY_PRICES_SQL = """
WITH once AS (
  SELECT listing_id, any_value(city) AS city, any_value(radians(latitude)) AS lat, any_value(radians(longitude)) AS lon,
         any_value(price) AS price
  FROM listings GROUP BY listing_id
), around AS (
  SELECT a.listing_id, count(*) AS neighbours, median(b.price) AS median_nearby
  FROM once a JOIN once b ON a.city = b.city AND a.listing_id <> b.listing_id
   AND 2 * 6371000 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
                               + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 500
  GROUP BY a.listing_id
)
SELECT listing_id, price, coalesce(neighbours, 0) AS neighbours, median_nearby,
       CASE WHEN median_nearby <> 0 THEN price / median_nearby END AS price_ratio
FROM once LEFT JOIN around USING (listing_id)
"""


def regulation_effect(listings: DataFrame, city: str = DEFAULT_CITY, from_year: int = 2015) -> DataFrame:
    """Whether rules that came in ``from_year`` changed how many hosts join in
    ``city`` and what they charge, with the other cities as the measure.

    ``expected_hosts`` is what the city would have in a year had it grown like
    the others since the years before; ``host_effect`` and ``price_effect`` are
    the relative departures from that. Prices are measured in the city's own
    mean price before the rules, so currencies don't matter. Rows without a
    joining date are left out, repeated scrapes are not; a quotient without a
    part or with a divisor of 0 is null.
    """
    dated = listings.filter("host_since is not null").withColumn("year", F.year("host_since"))
    # One row per city and year is left before anything is compared.
    years = dated.groupBy("city", "year").agg(rows().alias("hosts"), F.sum("price").alias("price"), F.count("price").alias("priced")).checkpoint()
    early = F.col("year") < from_year
    own = F.col("city").eqNullSafe(F.lit(city))
    before = years.filter(early).groupBy("city").agg((F.sum("price") / nonzero(F.sum("priced"))).alias("usual")).filter("usual <> 0")
    relative = years.join(before.withColumnRenamed("city", "of"), F.col("city").eqNullSafe(F.col("of")), "left").withColumns({
        "relative": F.col("price") / F.col("usual"), "measured": F.when(F.col("usual").isNotNull(), F.col("priced")),
    })

    def total(column: str, where: Column) -> Column:
        return coalesce_zero(F.sum(F.when(where, F.col(column))))

    def mean(where: Column) -> Column:
        return F.sum(F.when(where, F.col("relative"))) / nonzero(total("measured", where))

    base = years.filter(early).agg(total("hosts", own).alias("own_before"), total("hosts", ~own).alias("others_before"))
    by_year = relative.groupBy("year").agg(
        total("hosts", own).alias("new_hosts"), total("hosts", ~own).alias("others"), mean(own).alias("price"), mean(~own).alias("others_price")
    )
    expected = F.col("others") * F.col("own_before") / nonzero(F.col("others_before"))
    return by_year.join(F.broadcast(base)).withColumn("expected_hosts", expected).select(
        "year", "new_hosts", "expected_hosts",
        (F.col("new_hosts") / nonzero(F.col("expected_hosts")) - 1).alias("host_effect"),
        (F.col("price") / nonzero(F.col("others_price")) - 1).alias("price_effect"),
    )


def nonzero(value: Column) -> Column:
    """``value``, or null if it is 0: a divisor that never fails."""
    return F.when(value != 0, value)


def run_regulation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return regulation_effect(read_table(spark, data_dir, "listings"))


REGULATION_EFFECT_SQL = f"""
WITH dated AS (
  SELECT year(host_since) AS year, city = '{DEFAULT_CITY}' AS own, price,
         avg(price) FILTER (year(host_since) < 2015) OVER (PARTITION BY city) AS usual
  FROM listings WHERE host_since IS NOT NULL
), base AS (
  SELECT count(*) FILTER (own) AS own_before, count(*) FILTER (NOT own) AS others_before FROM dated WHERE year < 2015
), by_year AS (
  SELECT year, count(*) FILTER (own) AS new_hosts, count(*) FILTER (NOT own) AS others,
         avg(price / nullif(usual, 0)) FILTER (own) AS price, avg(price / nullif(usual, 0)) FILTER (NOT own) AS others_price
  FROM dated GROUP BY year
)
SELECT CAST(year AS INTEGER) AS year, new_hosts, others * own_before / nullif(others_before, 0) AS expected_hosts,
       new_hosts / nullif(others * own_before / nullif(others_before, 0), 0) - 1 AS host_effect,
       price / nullif(others_price, 0) - 1 AS price_effect
FROM by_year, base
"""
