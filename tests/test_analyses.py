"""Analyses on small hand-built tables covering the semantic edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.segments import cluster_sums, gaussian_jitter, kmeans_cluster, nearest_center, pca_fit, pca_project
from tallyloom.plans import flights, listings, org_chart, restaurant, retail, streaks, viewing, web_orders
from tallyloom.sources.schemas import FLIGHTS
from tallyloom.sources.tables import lower_names

D = dt.date


def _flights(spark, rows_):
    full = [(2023, m, 1, dow, "AA", 1, None, "JFK", "LAX", 900, delay, None, 100, canc, reason)
            for m, dow, delay, canc, reason in rows_]
    return lower_names(spark.createDataFrame(full, FLIGHTS))


def test_flight_status_rule(spark):
    df = _flights(spark, [(1, 1, 30.0, 1, "A"), (1, 1, 1.0, 0, None), (1, 1, 0.0, 0, None), (1, 1, None, 0, None)])
    got = [r.status for r in flights.flights_model(df).collect()]
    assert got == ["Canceled", "Delayed", "On-Time", "On-Time"]


def test_kpis_on_empty_selection(spark):
    df = _flights(spark, [(1, 1, 5.0, 0, None)])
    airports = spark.createDataFrame([("JFK", "J", "New York", "NY", "USA", 1.0, 2.0)],
                                     "iata_code string, airport string, city string, state string, country string, latitude double, longitude double")
    rows_ = flights.filtered_flights(df, None, airports, {"city": ["Nowhere"]})
    k = flights.kpis(rows_).collect()
    assert len(k) == 1 and k[0].total == 0 and k[0].delayed == 0 and k[0].pct_delayed is None
    everything = flights.filtered_flights(df, None, airports, {"city": []})
    assert flights.kpis(everything).first().total == 1


def test_monthly_status_laws(spark):
    df = _flights(spark, [(m, 1, d, c, None) for m in (1, 2) for d, c in ((5.0, 0), (None, 0), (1.0, 1))])
    for r in flights.monthly_status(flights.flights_model(df)).collect():
        assert r.ontime + r.delayed + r.canceled == r.total
        assert abs(r.pct_ontime + r.pct_delayed + r.pct_canceled - 1) < 1e-12


def test_viewing_first_last_ties_and_unfinished_user(spark):
    users = spark.createDataFrame([(1, D(2020, 1, 1)), (2, D(2020, 1, 1))], "user_id long, created_at date")
    activity = spark.createDataFrame(
        [(1, 1, D(2024, 1, 1), "X", 1), (2, 1, D(2024, 1, 1), "Y", 1), (3, 1, None, "Z", 1),
         (4, 2, D(2024, 1, 2), "W", 0), (5, 9, D(2024, 1, 3), "V", 1)],
        "id long, user_id long, date date, title string, finished int",
    )
    got = viewing.viewing_metrics(users, activity).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.user_id, r.first_name, r.last_name, r.started, r.finished) == (1, "X", "Y", 3, 3)


def test_streaks_repeats_count_once(spark):
    act = spark.createDataFrame([(1, "u1", D(2024, 1, d)) for d in (1, 2, 2, 3, 5)] + [(None, "x", D(2024, 1, 1))],
                                "user_id long, user_name string, date date")
    runs = streaks.activity_streaks(act)
    got = sorted((r.streak, r.streak_len, r.start.day, r.end.day) for r in runs.collect())
    assert got == [(1, 3, 1, 3), (2, 1, 5, 5)]
    board = streaks.streak_leaderboard(runs, D(2024, 1, 5)).collect()
    assert [(r.streak, r.streak_len) for r in board] == [(2, 1)]


def test_monthly_sales_change_rule(spark):
    sales = spark.createDataFrame(
        [(1, D(2023, 11, 3), 1, 1, 10), (2, D(2023, 12, 3), 1, 1, 15), (3, D(2024, 2, 3), 1, 1, 12)],
        "sale_id long, date date, store_id long, product_id long, units long",
    )
    products = spark.createDataFrame([(1, "p", "c", "$0.50 ", "$1.00 ")],
                                     "product_id long, product_name string, product_category string, product_cost string, product_price string")
    stores = spark.createDataFrame([(1, "S", "City", "Airport", D(2020, 1, 1))],
                                   "store_id long, store_name string, store_city string, store_location string, store_open_date date")
    model = retail.sales_model(sales, products, stores)
    got = [r.mom_sales_diff for r in retail.monthly_sales_change(model).orderBy("year", "month").collect()]
    assert got == [None, 5.0, -3.0]
    k = retail.yoy_kpis(model).first()
    assert k.start_month == D(2024, 2, 1) and k.pct_delta_revenue is None


def test_yoy_change(spark):
    sales = spark.createDataFrame(
        [(1, D(2023, 5, 1), 1, 1, 100), (2, D(2024, 5, 9), 1, 1, 120)],
        "sale_id long, date date, store_id long, product_id long, units long",
    )
    products = spark.createDataFrame([(1, "p", "c", "$0.00 ", "$1.00 ")],
                                     "product_id long, product_name string, product_category string, product_cost string, product_price string")
    stores = spark.createDataFrame([(1, "S", "City", "Airport", D(2020, 1, 1))],
                                   "store_id long, store_name string, store_city string, store_location string, store_open_date date")
    k = retail.yoy_kpis(retail.sales_model(sales, products, stores)).first()
    assert abs(k.pct_delta_revenue - 0.2) < 1e-12 and k.pct_delta_orders == 0.0


def test_top_spend_lists_stay_aligned(spark):
    lines = spark.createDataFrame(
        [(1, 10, "1/2/24", "9:00:00 AM", 101), (2, 10, "1/2/24", "9:00:00 AM", None), (3, 10, "1/2/24", "9:00:00 AM", 101),
         (4, 11, "1/3/24", "1:00:00 PM", 102)],
        "order_details_id long, order_id long, order_date string, order_time string, item_id long",
    )
    menu = spark.createDataFrame([(101, "tea", "Drinks", 2.0), (102, "cake", "Sweets", 1.0)],
                                 "menu_item_id long, item_name string, category string, price double")
    top = restaurant.top_spend_orders(lines, menu, 1).first()
    assert top.order_id == 10 and top.order_rev == 4.0 and top.order_date == D(2024, 1, 2)
    assert top.items_ordered == ["tea", None, "tea"] and top.category_ordered == ["Drinks", None, "Drinks"]


def test_bad_order_date_fails(spark):
    lines = spark.createDataFrame([(1, 1, "13/45/24", "9:00:00 AM", 1)],
                                  "order_details_id long, order_id long, order_date string, order_time string, item_id long")
    with pytest.raises(Exception):
        restaurant.order_log_overview(lines).collect()


def test_flatten_empty_null_and_quarantine(spark):
    # Made-up orders for the test, one with cut-off JSON text.
    orders = spark.createDataFrame(
        [(1, D(2024, 1, 1), "Online", '[{"product": {"product_name": "été", "product_price": 2.0}, "quantity": 3}, '
                                     '{"product": {"product_name": "b", "product_price": null}, "quantity": 1}]'),
         (2, D(2024, 1, 1), "Online", "[]"), (3, D(2024, 1, 1), None, None),
         (4, D(2024, 1, 1), "Online", '[{"product": {"product_name": "a"')],
        "order_id long, order_date date, fulfillment string, line_items string",
    )
    lines, quarantine = web_orders.flatten(orders)
    got = sorted((r.order_id, r.product_name, r.sales) for r in lines.collect())
    assert got == [(1, "b", None), (1, "été", 6.0), (2, None, None), (3, None, None)]
    assert [r.order_id for r in quarantine.collect()] == [4]
    assert web_orders.channel_sales_total(lines, "online").first().total_sales == 0.0


def _blobs(spark):
    rng = np.random.default_rng(0)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    pts = [(i * 4 + j, (centers[j] + rng.normal(0, 0.3, 2)).tolist(), j) for i in range(25) for j in range(4)]
    return spark.createDataFrame(pts, "id long, v array<double>, blob int")


def test_kmeans_one_cluster_per_blob_and_fixed_point(spark):
    df = _blobs(spark)
    out = kmeans_cluster(df, "id", "v", k=4, keep=True).collect()
    by_blob = {}
    for r in out:
        by_blob.setdefault(r.blob, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_blob.values()) and len({next(iter(c)) for c in by_blob.values()}) == 4
    pts = np.array([r.v for r in out])
    labels = np.array([r.cluster for r in out])
    cents = np.array([pts[labels == c].mean(axis=0) for c in range(4)])
    assert list(np.argsort(cents[:, 0], kind="stable")) == sorted(range(4), key=lambda c: cents[c, 0])
    nearest = np.argmin(((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1), axis=1)
    assert (nearest == labels).all()


def test_pca_matches_numpy_and_centres_scores(spark):
    rng = np.random.default_rng(1)
    x = (rng.random((60, 4)) > 0.5).astype(int)
    df = spark.createDataFrame([(i, *map(int, row)) for i, row in enumerate(x)], "id long, a int, b int, c int, d int")
    model = pca_fit(df, ["a", "b", "c", "d"], 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(model.loadings[j], v, atol=1e-8)
        assert abs(model.ratios[j] - vals[order[j]] / vals.sum()) < 1e-9
    scores = pca_project(df, model, ["id"]).agg(F.avg("pca0"), F.avg("pca1")).first()
    assert abs(scores[0]) < 1e-9 and abs(scores[1]) < 1e-9


def test_jitter_is_small_and_repeatable(spark):
    df = spark.range(200).select(F.col("id"), (F.col("id") * 1.0).alias("s"))
    a = gaussian_jitter(df, ["s"], "id", 0.05, seed=3).collect()
    b = gaussian_jitter(df.repartition(7), ["s"], "id", 0.05, seed=3).collect()
    sd = float(np.std([r.s for r in a], ddof=1))
    assert {r.id: r.s_jitter for r in a} == {r.id: r.s_jitter for r in b}
    assert all(abs(r.s_jitter - r.s) <= 6 * 0.05 * sd for r in a)
    assert len({r.s_jitter - r.s for r in a}) > 100


def test_bad_order_date_fails_without_ansi(spark):
    lines = spark.createDataFrame([(1, 1, "3/7/24", "9:00:00 AM", 1), (2, 1, "7-3-2024", "9:00:00 AM", 1)],
                                  "order_details_id long, order_id long, order_date string, order_time string, item_id long")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="unparseable order date: 7-3-2024"):
            restaurant.order_log_overview(lines).collect()
        good = restaurant.order_log_overview(lines.filter("order_details_id = 1")).first()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert good.first_date == good.last_date == D(2024, 3, 7)


def test_busiest_origin_unknown_matches_nothing(spark):
    df = _flights(spark, [(1, 6, 1.0, 0, None)]).withColumn("origin_airport", F.lit("10397"))
    airports = spark.createDataFrame([("JFK", "J", "New York", "NY", "USA", 1.0, 2.0)],
                                     "iata_code string, airport string, city string, state string, country string, latitude double, longitude double")
    cities = flights.busiest_origin_city(df, airports)
    assert cities == [None]
    assert flights.cross_filter(df, airports.select("iata_code", F.lit("x").alias("airline")), airports,
                                {"day_of_week": [6, 7]}, {"city": cities}).count() == 0


def test_runs_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    first = D(2024, 2, 20)
    days = {u: [rnd.randint(0, 60) for _ in range(rnd.randint(1, 60))] for u in range(300)}
    log = [(u, "n", first + dt.timedelta(d)) for u, seen in days.items() for d in seen]
    want = set()
    for user, seen in days.items():
        runs = []
        for d in sorted(set(seen)):
            if runs and d == runs[-1][1] + 1:
                runs[-1][1] = d
            else:
                runs.append([d, d])
        want |= {(user, i + 1, b - a + 1, a, b) for i, (a, b) in enumerate(runs)}
    found = streaks.activity_streaks(spark.createDataFrame(log, "user_id long, user_name string, date date")).collect()
    assert {(r.user_id, r.streak, r.streak_len, (r.start - first).days, (r.end - first).days) for r in found} == want


def test_reporting_lines_set_broken_ones_aside(spark):
    deep = [(i, f"E{i}", i - 1) for i in range(2, 41)]
    broken = [(50, "lost", 99), (51, "below lost", 50), (60, "self", 60), (70, "a", 71), (71, "b", 70), (72, "c", 70)]
    chart = spark.createDataFrame([(1, "E1", None), (100, "E1", None), *deep, *broken],
                                  "employee_id long, employee_name string, manager_id long")
    placed, quarantine = org_chart.reporting_lines(chart)
    got = {r.employee_id: r for r in placed.collect()}
    assert {r.employee_id for r in quarantine.collect()} == {b[0] for b in broken}
    assert set(got) == {*range(1, 41), 100}
    for i in range(1, 41):
        assert got[i].chain == list(range(1, i)) and got[i].level == i
        assert (got[i].direct_reports, got[i].all_reports) == (int(i < 40), 40 - i)
    assert (got[100].level, got[100].chain, got[100].all_reports) == (1, [], 0)


def test_reporting_lines_without_a_head(spark):
    chart = spark.createDataFrame([(1, "a", 2), (2, "b", 1)], "employee_id long, employee_name string, manager_id long")
    placed, quarantine = org_chart.reporting_lines(chart)
    assert placed.count() == 0 and quarantine.count() == 2


LISTING = "listing_id long, city string, neighbourhood string, room_type string, host_is_superhost string, instant_bookable string, accommodates int, price double"


def _listings(rng, n):
    kinds, flags = ["Private room", "Shared room", "Entire place", None], ["t", "f", None]
    return [(i, "AB"[i % 2], [None, "x", "y"][i % 3], kinds[rng.integers(4)], flags[rng.integers(3)], flags[rng.integers(3)],
             int(rng.integers(0, 7)), float(rng.integers(0, 200))) for i in range(n)]


def test_price_factors_match_a_fit_with_one_constant_per_area(spark):
    data = _listings(np.random.default_rng(1), 400)
    used = [r for r in data if r[6] > 0 and r[7] > 0]
    areas = sorted({r[1:3] for r in used}, key=str)
    x = np.array([[np.log(r[6]), r[3] == "Private room", r[3] == "Shared room", r[4] == "t", r[5] == "t",
                   *[r[1:3] == a for a in areas]] for r in used], float)
    want = np.linalg.lstsq(x, np.log([r[7] for r in used]), rcond=None)[0][:5]
    got = listings.price_factors(spark.createDataFrame(data + data[:50], LISTING)).collect()
    assert [r.factor for r in got] == ["capacity", "private_room", "shared_room", "superhost", "instant_bookable"]
    assert np.allclose([r.coefficient for r in got], want, atol=1e-9) and {r.listings for r in got} == {len(used)}


def test_price_factors_without_a_unique_fit(spark):
    same = [(i, "A", "x", "Private room", "t", "f", 2, 50.0 + i) for i in range(9)]
    for data in (same, []):
        got = listings.price_factors(spark.createDataFrame(data, LISTING)).collect()
        assert [r.coefficient for r in got] == [None] * 5 and {r.listings for r in got} == {len(data)}


def test_promotion_lift_counts_quiet_days(spark):
    orders = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 1, 4)), (3, D(2024, 1, 10))], "order_id long, order_date date")
    lines = spark.createDataFrame([(D(2024, 1, 1), 10.0, 1), (D(2024, 1, 4), 30.0, 2), (D(2024, 1, 4), None, 1)],
                                  "order_date date, product_price double, quantity long")
    promotions = spark.createDataFrame(
        [("a", "A", D(2024, 1, 3), D(2024, 1, 5)), ("b", "B", D(2024, 1, 4), D(2024, 1, 5)), ("c", "C", D(2025, 1, 1), D(2025, 1, 2))],
        "promo_id string, promo_name string, start_date date, end_date date")
    got = {r.promo_id: r for r in web_orders.promo_lift(orders, promotions, lines).collect()}
    normal = 10 / 7
    assert (got["a"].days, got["a"].sales, got["a"].sales_per_day) == (3, 60.0, 20.0)
    assert got["b"].days == 2 and abs(got["b"].lift - (30 / normal - 1)) < 1e-12
    assert (got["c"].days, got["c"].sales, got["c"].sales_per_day, got["c"].lift) == (0, 0.0, None, None)
    assert {r.normal_per_day for r in got.values()} == {normal}


def test_cluster_sums_follow_the_nearest_centres(spark):
    rnd = np.random.default_rng(3)
    points = rnd.normal(size=(500, 6))
    centers, before = rnd.normal(size=(2, 4, 6)).tolist()
    df = spark.createDataFrame([(p.tolist(),) for p in points], "__a array<double>")
    labels = df.select("__a", nearest_center(F.col("__a"), centers).alias("now"), nearest_center(F.col("__a"), before).alias("old")).collect()
    for row in cluster_sums(df, centers, before).collect():
        own = [r for r in labels if r.now == row.cluster]
        assert (row.n, row.moved) == (len(own), sum(r.old != r.now for r in own))
        assert np.allclose(row.total, np.sum([r["__a"] for r in own], axis=0))
