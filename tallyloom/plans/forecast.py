"""Sales of the coming months for every store, with an error measured on months
that are already known.

A store's level follows its sales per day by exponential smoothing: every month
pulls it a quarter of the way. The calendar's effect (such as a busy December) is
taken from all stores together, as one store alone has too few sales to show it.

Stores are judged by the same method on the last full months, forecast from what
came before them. After the first aggregation there is one row per store, holding
one number per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import coalesce_zero, month_start
from tallyloom.operators.joins import lookup
from tallyloom.plans.retail import product_dim
from tallyloom.sources import read_table


def add_months(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def store_months(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``store_id`` and ``months``, its exact revenue by first day of the month."""
    priced = lookup(sales, product_dim(products), "product_id", "product_id", ["price_exact"])
    monthly = priced.groupBy("store_id", month_start("date").alias("month")).agg(
        coalesce_zero(F.sum(F.col("price_exact") * F.col("units"))).cast("double").alias("sales")
    )
    return monthly.groupBy("store_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias("months"))


def seasons(totals: dict[dt.date, float]) -> dict[int, float]:
    """How busy each calendar month is, as a factor on sales per day; 1 for all
    as long as less than a year is known."""
    rates: dict[int, list[float]] = {}
    for month, total in totals.items():
        rates.setdefault(month.month, []).append(total / (add_months(month, 1) - month).days)
    means = {month: sum(r) / len(r) for month, r in rates.items()}
    usual = sum(means.values()) / 12
    return {m: means[m] / usual if len(means) == 12 and means[m] > 0 else 1.0 for m in range(1, 13)}


def smoothed(stores: DataFrame, known: list[dt.date], ahead: int, pull: float) -> DataFrame:
    """``stores`` with ``forecast``, one number for each of the ``ahead`` months
    that follow the ``known`` ones. Nothing later than these is looked at."""
    if not known:
        return stores.withColumn("forecast", F.array_repeat(F.lit(0.0), ahead))
    rows = stores.select(F.explode("months").alias("month", "sales")).groupBy("month").agg(F.sum("sales")).collect()
    season = seasons({month: total for month, total in rows if known[0] <= month <= known[-1]})

    def scale(month: dt.date) -> float:
        return (add_months(month, 1) - month).days * season[month.month]

    per_day = F.array(*[F.coalesce(F.col("months")[F.lit(m)], F.lit(0.0)) / scale(m) for m in known])
    level = F.aggregate(per_day, F.element_at(per_day, 1), lambda at, rate: at + pull * (rate - at))
    return stores.withColumn("forecast", F.array(*[level * scale(add_months(known[-1], n)) for n in range(1, ahead + 1)]))


def sales_forecast(sales: DataFrame, products: DataFrame, ahead: int = 3, pull: float = 0.25) -> DataFrame:
    """``store_id``, ``month``, ``sales``, ``forecast``, ``backtest_error`` for the
    last ``ahead`` full months and the ``ahead`` months after them.

    A month is full when the last sale date is not before its end. ``sales`` is
    null in coming months. ``backtest_error`` is a store's summed miss over the
    known months as a share of its sales in them, null if it sold nothing.
    """
    first, last = sales.agg(F.min("date"), F.max("date")).first()
    stores = store_months(sales, products).checkpoint()
    if last is None:
        shown, full = [], []
    else:
        running = (last + dt.timedelta(days=1)).replace(day=1)
        known = (running.year - first.year) * 12 + running.month - first.month
        full = [add_months(running, n) for n in range(-known, 0)]
        shown = [add_months(running, n) for n in range(-ahead, ahead)]
    tested = smoothed(stores, full[:-ahead], ahead, pull).withColumnRenamed("forecast", "tested")
    found = smoothed(tested, full, ahead, pull)
    sold = F.array(*[F.coalesce(F.col("months")[F.lit(m)], F.lit(0.0)) for m in shown[:ahead]])
    both = F.arrays_zip(F.lit(shown).cast("array<date>").alias("month"), sold.alias("sales"), F.concat("tested", "forecast").alias("forecast"))
    missed = F.aggregate(F.zip_with(sold, "tested", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda a, b: a + b)
    total = F.aggregate(sold, F.lit(0.0), lambda a, b: a + b)
    error = F.when(total > 0, missed / total)
    return found.select("store_id", error.alias("backtest_error"), F.inline(both)).select(
        "store_id", "month", "sales", "forecast", "backtest_error"
    )


def run_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_forecast(read_table(spark, data_dir, "toy_sales"), read_table(spark, data_dir, "products"))
