"""Closing-price signals: trailing moving averages and golden crosses.

Exact repeated rows count once. Each symbol's series is ordered by date and
windows count rows, not calendar days. The table is hash-partitioned by symbol
once; the de-duplication and both windows reuse that partitioning, so the
plan has a single shuffle. A symbol's partition holds at most one row per
trading day, so its size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators.asof import asof_join
from tallyloom.operators.series import crosses_above, rolling_mean, rolling_sum_exact
from tallyloom.sources import read_table

KEYS, ORDER = ["symbol"], ["date"]


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.select("symbol", "date", "close").repartition(*KEYS).distinct()


def rolling_close_means(quotes: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """``symbol, date, close, ma_50, ma_200``: means of the row and the rows
    before it; null until the window is full or while it holds a null close."""
    return distinct_quotes(quotes).withColumns(
        {
            "ma_50": rolling_mean("close", KEYS, ORDER, fast),
            "ma_200": rolling_mean("close", KEYS, ORDER, slow),
        }
    )


def _with_exact_means(quotes: DataFrame, fast: int, slow: int) -> DataFrame:
    """The rolling means, and beside them exact decimal sums ``__fast`` and
    ``__slow`` on one scale. Comparing those, rounding of the printed means
    makes no crossing where a price stays flat."""
    marked = rolling_close_means(quotes, fast, slow).withColumn("__exact", F.col("close").cast("decimal(20,8)"))
    return marked.withColumns(
        {
            "__fast": rolling_sum_exact("__exact", KEYS, ORDER, fast) * F.lit(slow),
            "__slow": rolling_sum_exact("__exact", KEYS, ORDER, slow) * F.lit(fast),
        }
    )


def _crossings(quotes: DataFrame, fast: int, slow: int, rising: bool) -> DataFrame:
    """Rows on which one mean has passed the other since the symbol's previous row."""
    marked = _with_exact_means(quotes, fast, slow)
    sides = ("__fast", "__slow") if rising else ("__slow", "__fast")
    marked = marked.withColumn("__cross", crosses_above(*sides, KEYS, ORDER))
    return marked.filter(F.col("__cross")).select("symbol", "date", "close", "ma_50", "ma_200")


def golden_cross(quotes: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Rows where the fast mean rises above the slow one (it was at or below
    on the symbol's previous row)."""
    return _crossings(quotes, fast, slow, rising=True).withColumn("golden_cross", F.col("ma_50"))


def death_cross(quotes: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Rows where the fast mean falls below the slow one (it was at or above
    on the symbol's previous row): the bearish counterpart of ``golden_cross``."""
    return _crossings(quotes, fast, slow, rising=False).withColumn("death_cross", F.col("ma_50"))


def crossover_backtest(quotes: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """What trading on crossings would have earned: one row per golden cross.

    A symbol is bought at the close of a golden cross and sold at that of its
    first later row on which the fast mean is no longer above the slow one.
    Sale and return are null while no such row exists; the return is also null
    for a purchase at 0.
    """
    marked = _with_exact_means(quotes, fast, slow)
    below = F.col("ma_50").isNotNull() & F.col("ma_200").isNotNull() & (F.col("__fast") <= F.col("__slow"))
    # Latest row first, so that the last one seen is the nearest later row.
    later = Window.partitionBy(*KEYS).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    marked = marked.withColumn("__cross", crosses_above("__fast", "__slow", KEYS, ORDER)).withColumn(
        "__sale", F.last(F.when(below, F.struct("date", "close")), ignorenulls=True).over(later)
    )
    return marked.filter("__cross").select(
        "symbol",
        F.col("date").alias("buy_date"),
        F.col("close").alias("buy_close"),
        F.col("__sale.date").alias("sell_date"),
        F.col("__sale.close").alias("sell_close"),
        (F.try_divide("__sale.close", "close") - F.lit(1.0)).alias("trade_return"),
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Per symbol: the largest fall from a running peak close to a later close
    (``max_drawdown`` = close / peak - 1, 0 when the price never fell), the
    earliest date it was reached, and the peak and trough closes. Null closes
    are skipped. One window per symbol (a row per trading day) for the running
    peak, then one aggregation per symbol."""
    w = Window.partitionBy(*KEYS).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    with_peak = distinct_quotes(quotes).filter(F.col("close").isNotNull()).withColumn(
        "peak", F.max("close").over(w)
    ).withColumn("dd", F.try_divide(F.col("close"), F.col("peak")) - F.lit(1.0))
    worst = F.min(F.when(F.col("dd").isNotNull(), F.struct("dd", "date", "peak", "close")))
    return with_peak.groupBy("symbol").agg(worst.alias("w")).select(
        "symbol",
        F.col("w.dd").alias("max_drawdown"),
        F.col("w.date").alias("trough_date"),
        F.col("w.peak").alias("peak_close"),
        F.col("w.close").alias("trough_close"),
    )


def last_close(rows: DataFrame, quotes: DataFrame, at: str) -> DataFrame:
    """``rows`` (with ``symbol``) and the symbol's last close on or before the
    date ``at``, as ``close_date`` and ``close``: weekends, holidays and days
    without a close take an earlier day's."""
    return asof_join(rows, quotes, "symbol", at, "date", "close", ("close_date", "close"))


def run_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_drawdown(read_table(spark, data_dir, "quotes"))


def run_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return crossover_backtest(read_table(spark, data_dir, "quotes"))


def run_death_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_cross(read_table(spark, data_dir, "quotes"))


def run_rolling_close_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_close_means(read_table(spark, data_dir, "quotes"))


def run_golden_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    return golden_cross(read_table(spark, data_dir, "quotes"))


# ---------------------------------------------------------------- oracles

CROSSOVER_BACKTEST_SQL = """
WITH q AS (SELECT DISTINCT symbol, date, close, CAST(close AS DECIMAL(20,8)) AS exact FROM quotes),
sums AS (
  SELECT symbol, date, close,
    CASE WHEN count(exact) OVER f50 = 50 THEN 4 * sum(exact) OVER f50 END AS fast,
    CASE WHEN count(exact) OVER f200 = 200 THEN sum(exact) OVER f200 END AS slow
  FROM q
  WINDOW f50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         f200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
), steps AS (
  SELECT *, lag(fast) OVER s AS fast_before, lag(slow) OVER s AS slow_before
  FROM sums WINDOW s AS (PARTITION BY symbol ORDER BY date)
), trades AS (
  SELECT b.symbol, b.date AS buy_date, b.close AS buy_close,
         (SELECT min(date) FROM sums s WHERE s.symbol = b.symbol AND s.date > b.date AND s.fast <= s.slow) AS sell_date
  FROM steps b WHERE b.fast > b.slow AND b.fast_before <= b.slow_before
)
SELECT t.*, s.close AS sell_close, s.close / nullif(t.buy_close, 0) - 1 AS trade_return
FROM trades t LEFT JOIN sums s ON s.symbol = t.symbol AND s.date = t.sell_date
"""

ROLLING_CLOSE_MEANS_SQL = """
WITH q AS (SELECT DISTINCT symbol, date, close FROM quotes)
SELECT symbol, date, close,
  CASE WHEN count(*) OVER f50 = 50 AND count(close) OVER f50 = 50 THEN avg(close) OVER f50 END AS ma_50,
  CASE WHEN count(*) OVER f200 = 200 AND count(close) OVER f200 = 200 THEN avg(close) OVER f200 END AS ma_200
FROM q
WINDOW f50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       f200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""

CROSSINGS_SQL = f"""
WITH m AS ({ROLLING_CLOSE_MEANS_SQL}), e AS (
  SELECT *, 4 * sum(CAST(close AS DECIMAL(20, 8))) OVER (PARTITION BY symbol ORDER BY date
                                                         ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS fast,
            sum(CAST(close AS DECIMAL(20, 8))) OVER (PARTITION BY symbol ORDER BY date
                                                     ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS slow
  FROM m
)
SELECT *, sign(fast - slow) AS side, lag(sign(fast - slow)) OVER (PARTITION BY symbol ORDER BY date) AS before,
       lag(ma_200) OVER (PARTITION BY symbol ORDER BY date) AS p200,
       lag(ma_50) OVER (PARTITION BY symbol ORDER BY date) AS p50
FROM e
"""

GOLDEN_CROSS_SQL = f"""
SELECT symbol, date, close, ma_50, ma_200, ma_50 AS golden_cross FROM ({CROSSINGS_SQL}) x
WHERE side > 0 AND before <= 0 AND ma_50 + ma_200 + p50 + p200 IS NOT NULL
"""

DEATH_CROSS_SQL = f"""
SELECT symbol, date, close, ma_50, ma_200, ma_50 AS death_cross FROM ({CROSSINGS_SQL}) x
WHERE side < 0 AND before >= 0 AND ma_50 + ma_200 + p50 + p200 IS NOT NULL
"""

MAX_DRAWDOWN_SQL = """
WITH q AS (SELECT DISTINCT symbol, date, close FROM quotes WHERE close IS NOT NULL),
p AS (
  SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM q
), d AS (
  SELECT *, CASE WHEN peak <> 0 THEN close / peak - 1 END AS dd FROM p
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY dd ASC NULLS LAST, date ASC) AS i FROM d
)
SELECT symbol, dd AS max_drawdown, date AS trough_date, peak AS peak_close, close AS trough_close
FROM r WHERE i = 1
"""
