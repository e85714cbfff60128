"""Streaming jobs on hand-built arrival files, stopped and restarted between
arrivals; the final tables must equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyloom.plans import flights, streaks, web_orders
from tallyloom.sources.schemas import FLIGHTS, WEB_ORDERS
from tallyloom.sources.tables import lower_names
from tallyloom.streaming import jobs, sinks

from tablecheck import assert_same_rows, spark_rows

D = dt.date
ACTIVITY = "user_id long, user_name string, date date"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_activity_runs_merge_late_days(spark):
    base = _scratch()
    src = f"{base}/src"
    # Day 3 arrives last and joins the runs 1-2 and 4-5 into one.
    arrivals = [
        [(1, "u1", D(2024, 1, 1)), (1, "u1", D(2024, 1, 2)), (2, "u2", D(2024, 1, 9))],
        [(1, "u1", D(2024, 1, 5)), (1, "u1", D(2024, 1, 4)), (1, "u1", D(2024, 1, 4))],
        [(1, "u1", D(2024, 1, 3)), (2, "u2", D(2024, 1, 7)), (None, "x", D(2024, 1, 1))],
    ]
    every = []
    for i, rows_ in enumerate(arrivals):
        every += rows_
        spark.createDataFrame(rows_, ACTIVITY).write.parquet(f"{src}/part-{i}")
        stream = spark.readStream.schema(ACTIVITY).parquet(f"{src}/*")
        sinks.run_to_end(jobs.start_activity_runs(stream, f"{base}/ckpt", f"{base}/out"))
    got = sinks.latest_per_key(spark, f"{base}/out", ["user_id"])
    want = streaks.activity_streaks(spark.createDataFrame(every, ACTIVITY))
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert sorted((r.user_id, r.streak_len) for r in got.collect()) == [(1, 5), (2, 1), (2, 1)]


def test_flights_monthly_status_restart(spark):
    base = _scratch()
    rows_ = [(2023, m, 1, 1, "AA", 1, None, "JFK", "LAX", 900, d, None, 10, c, None)
             for m, d, c in [(1, 5.0, 0), (1, None, 0), (2, 0.0, 1), (2, 3.0, 0), (1, 5.0, 0)]]
    df = spark.createDataFrame(rows_, FLIGHTS)
    for i, part in enumerate([rows_[:2], rows_[2:]]):
        spark.createDataFrame(part, FLIGHTS).write.parquet(f"{base}/src/part-{i}")
        sinks.run_to_end(jobs.start_flights_monthly_status(
            spark, f"{base}/src/*", f"{base}/ckpt", f"{base}/out", max_files=1))
    got = sinks.latest_snapshot(spark, f"{base}/out")
    want = flights.monthly_status(flights.flights_model(lower_names(df)))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_web_orders_flatten_exactly_once(spark):
    base = _scratch()
    # Made-up orders for the test, one with cut-off JSON text.
    orders = spark.createDataFrame(
        [(1, D(2024, 1, 1), "Online", '[{"product": {"product_name": "a", "product_price": 2.0}, "quantity": 3}]'),
         (2, D(2024, 1, 2), "Online", "[]"),
         (3, D(2024, 1, 3), "Curbside", '[{"product": {"product_name": "a"'),
         (1, D(2024, 1, 1), "Online", '[{"product": {"product_name": "a", "product_price": 2.0}, "quantity": 3}]')],
        WEB_ORDERS,
    )
    for i, ids in enumerate([[1], [2, 3]]):
        orders.filter(F.col("order_id").isin(ids)).write.parquet(f"{base}/src/part-{i}")
        sinks.run_to_end(jobs.start_web_orders_flatten(spark, f"{base}/src/*", f"{base}/ckpt", f"{base}/out"))
    # A third run with no new files must not add anything.
    sinks.run_to_end(jobs.start_web_orders_flatten(spark, f"{base}/src/*", f"{base}/ckpt", f"{base}/out"))
    lines, quarantine = web_orders.flatten(lower_names(orders))
    assert_same_rows(spark_rows(sinks.appended_rows(spark, f"{base}/out/lines")), spark_rows(lines))
    assert [r.order_id for r in sinks.appended_rows(spark, f"{base}/out/quarantine").collect()] == [3]


def test_retail_monthly_summary_takes_late_rows(spark):
    from tallyloom.plans import retail
    from tallyloom.sources.schemas import PRODUCTS, STORES, TOY_SALES

    base = _scratch()
    products = lower_names(spark.createDataFrame([(1, "Dino", "Toys", "$1.50 ", "$4.00 ")], PRODUCTS))
    stores = lower_names(spark.createDataFrame([(1, "Shop", "City", "Airport", D(2020, 1, 1))], STORES))
    arrivals = [
        [(1, D(2024, 3, 5), 1, 1, 2), (2, D(2024, 4, 1), 1, 36, 1)],
        [(3, D(2024, 2, 9), 1, 1, 3), (1, D(2024, 3, 5), 1, 1, 2)],  # a late row and a repeat
    ]
    every = []
    for i, rows_ in enumerate(arrivals):
        every += rows_
        spark.createDataFrame(rows_, TOY_SALES).write.parquet(f"{base}/src/part-{i}")
        sinks.run_to_end(jobs.start_retail_monthly_summary(
            spark, f"{base}/src/*", products, stores, f"{base}/ckpt", f"{base}/out"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(os.listdir(f"{base}/ckpt/state/0")) - 1 == min(jobs.STATE_PARTITIONS, usual)  # and its metadata
    got = sinks.latest_snapshot(spark, f"{base}/out")
    model = retail.sales_model(lower_names(spark.createDataFrame(every, TOY_SALES)), products, stores)
    assert_same_rows(spark_rows(got), spark_rows(retail.monthly_summary(model)))
    feb = [r for r in got.collect() if r.start_month == D(2024, 2, 1)][0]
    assert (feb.orders, feb.revenue, feb.profit) == (1, 12.0, 7.5)


def test_replayed_batch_counts_once(spark):
    base = _scratch()
    write = sinks.batch_writer(f"{base}/out")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    second = spark.createDataFrame([(3, "c")], "id long, v string")
    write(first, 0)
    write(first, 0)  # the same batch written again after a simulated crash
    write(second, 1)
    # Attempts that a crash cut short, with names before and after all others.
    for name in ("a0", "az"):
        spark.createDataFrame([(1, "a")], "id long, v string").write.parquet(f"{base}/out/batch_id=0/attempt={name}")
        spark.createDataFrame([], "id long, v string").write.parquet(f"{base}/out/batch_id=2/attempt={name}")
    got = sorted(tuple(r) for r in sinks.appended_rows(spark, f"{base}/out").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(tuple(r) for r in sinks.latest_snapshot(spark, f"{base}/out").collect()) == [(3, "c")]
