"""Laws that hold for any input, checked on the shared tables and on the copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import flights, listings, restaurant, retail, streaks
from tallyloom.sources import read_table

from tablecheck import assert_same_rows, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def _activity(spark, data):
    events = read_table(spark, data, "events")
    return events.select(
        "user_id",
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("user_name"),
        F.to_date("ts").alias("date"),
    )


def test_streak_lengths_sum_to_distinct_user_days(spark, data):
    activity = _activity(spark, data)
    runs = streaks.activity_streaks(activity)
    total = runs.agg(F.sum("streak_len")).first()[0]
    days = activity.dropna(subset=["user_id", "date"]).select("user_id", "date").distinct().count()
    assert total == days
    # Runs of one user never touch or overlap.
    gaps = runs.alias("a").join(
        runs.alias("b"),
        (F.col("a.user_id") == F.col("b.user_id")) & (F.col("b.streak") == F.col("a.streak") + 1),
    ).filter(F.datediff("b.start", "a.end") < 2)
    assert gaps.count() == 0


def test_results_do_not_depend_on_partitioning(spark, data):
    activity = _activity(spark, data)
    assert_same_rows(
        spark_rows(streaks.activity_streaks(activity)),
        spark_rows(streaks.activity_streaks(activity.repartition(7))),
    )
    sales, products, stores = (read_table(spark, data, t) for t in ("toy_sales", "products", "stores"))
    a = retail.monthly_summary(retail.sales_model(sales, products, stores))
    b = retail.monthly_summary(retail.sales_model(sales.repartition(5, "store_id"), products, stores))
    assert_same_rows(spark_rows(a), spark_rows(b), rel=0.0)


def test_category_counts_sum_to_lines(spark, data):
    lines, menu = read_table(spark, data, "order_lines"), read_table(spark, data, "menu_items")
    total = restaurant.category_popularity(lines, menu).agg(F.sum("category_freq")).first()[0]
    assert total == lines.count()
    sizes = restaurant.basket_sizes(lines)
    assert sizes.agg(F.sum("num_items")).first()[0] == lines.count()
    assert sizes.count() == lines.select("order_id").distinct().count()


def test_dedup_counts_equal_distinct_keys(spark, data):
    l = read_table(spark, data, "listings")
    assert listings.listings_dedup(l).count() == l.select("listing_id").distinct().count()
    s = read_table(spark, data, "toy_sales")
    assert retail.sales_dedup(s).count() == s.select("sale_id").distinct().count()


def test_flight_shares_and_status_laws(spark, data):
    f, al, ap = (read_table(spark, data, t) for t in ("flights", "airlines", "airports"))
    model = flights.flights_model(f)
    for share, col in ((flights.status_share(model), "pct_of_total"),
                       (flights.cancel_by_weekday(model), "pct_total"),
                       (flights.cancel_reasons(model), "pct_total")):
        assert abs(share.agg(F.sum(col)).first()[0] - 1.0) < 1e-12
    k = flights.kpis(model).first()
    assert k.ontime + k.delayed + k.canceled == k.total == f.count()
    assert flights.enriched(f, al, ap).count() == f.count()
