"""Connections, nearby prices, as-of joins, retention, corrections and visits on
rows written by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.asof import asof_join
from tallyloom.operators.nearby import nearby_median
from tallyloom.operators.ranking import asc, number_rows
from tallyloom.plans import corrections
from tallyloom.plans.connections import connections
from tallyloom.plans.retention import daily_users, retention
from tallyloom.plans.streaks import streak_survival
from tallyloom.streaming import jobs, sinks


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


FLIGHT = (
    "year int, month int, day int, origin_airport string, destination_airport string, scheduled_departure int, "
    "distance int, cancelled int"
)


def test_connections_change_planes_in_time(spark):
    flights = [
        # A to B lands at 8:40; the plane at 9:09 leaves too early, that at 9:10 does not.
        (2023, 1, 1, "A", "B", 800, 80, 0), (2023, 1, 1, "B", "C", 909, 8, 0), (2023, 1, 1, "B", "C", 910, 80, 0),
        (2023, 1, 1, "A", "C", 900, 800, 0), (2023, 1, 1, "C", "A", 2350, 80, 0), (2023, 1, 1, "A", "B", 800, 80, 0),
        # Another day: no direct flight, and a cancelled one.
        (2023, 1, 2, "A", "B", 600, 80, 0), (2023, 1, 2, "B", "C", 1200, 80, 0), (2023, 1, 2, "C", "A", 1400, 80, 1),
    ]
    found = {r[:2]: r[2:] for r in rows(connections(spark.createDataFrame(flights, FLIGHT)))}
    assert found["A", "C"] == (2, 1, (9 * 60 + 50 + 12 * 60 + 40) / 2)
    assert found["A", "B"] == (2, 2, (520 + 400) / 2)
    assert found["C", "A"] == (1, 1, 24 * 60 + 30)
    assert found["B", "A"] == (1, 0, 24 * 60 + 30)
    assert ("C", "B") not in found and ("A", "A") not in found
    assert connections(spark.createDataFrame([], FLIGHT)).count() == 0


def test_nearby_median_crosses_the_meridian_and_the_pole(spark):
    step = 0.004  # about 445 m of latitude
    places = [
        (1, "x", 10.0, 180.0, 1.0), (2, "x", 10.0, -179.997, 5.0), (3, "x", 10.0 + step, 180.0, 7.0), (4, "y", 10.0, 180.0, 9.0),
        (5, "x", 89.999, 0.0, 2.0), (6, "x", 89.999, 180.0, 4.0), (7, "x", None, 0.0, 3.0),
    ]
    df = spark.createDataFrame(places, "id long, city string, lat double, lon double, price double")
    found = {r[0]: r[1:] for r in rows(nearby_median(df, "id", "city", "lat", "lon", "price", 500))}
    assert found == {1: (2, 6.0), 2: (1, 1.0), 3: (1, 1.0), 4: (0, None), 5: (1, 4.0), 6: (1, 2.0), 7: (0, None)}


def test_nearby_median_of_a_crowded_cube_equals_brute_force(spark):
    rnd = np.random.default_rng(3)
    lat, lon, price = 48 + rnd.random(400) * 0.03, 2 + rnd.random(400) * 0.03, rnd.integers(0, 9, 400).astype(float)
    data = [(i, "x", float(a), float(b), float(p)) for i, (a, b, p) in enumerate(zip(lat, lon, price))]
    df = spark.createDataFrame(data, "id long, city string, lat double, lon double, price double")
    la, lo = np.radians(lat), np.radians(lon)
    half = np.sin((la[:, None] - la) / 2) ** 2 + np.cos(la[:, None]) * np.cos(la) * np.sin((lo[:, None] - lo) / 2) ** 2
    near = 2 * 6_371_000 * np.arcsin(np.sqrt(half)) <= 500
    np.fill_diagonal(near, False)
    want = {i: (int(n.sum()), float(np.median(price[n])) if n.any() else None) for i, n in enumerate(near)}
    for task_points in (20_000, 30):
        found = nearby_median(df, "id", "city", "lat", "lon", "price", 500, task_points=task_points)
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


def test_asof_join_over_gaps(spark):
    day = dt.date.fromisoformat
    known = [("a", day("2020-01-15"), 1.0), ("a", day("2020-01-20"), None), ("a", day("2020-06-01"), 2.0), ("a", day("2020-06-01"), 2.0), ("b", day("2024-01-01"), 3.0), (None, day("2020-01-01"), 4.0)]
    asked = [("a", "2020-01-14"), ("a", "2020-01-15"), ("a", "2020-01-31"), ("a", "2020-05-31"), ("a", "2023-07-09"), ("b", "2023-12-31"), ("c", "2024-01-01"), (None, "2024-01-01")]
    left = spark.createDataFrame([(s, day(d)) for s, d in asked] + [("a", None)], "symbol string, on date")
    right = spark.createDataFrame(known, "symbol string, date date, close double")
    found = asof_join(left, right, "symbol", "on", "date", "close", ("known_on", "value"))
    want = [None, 1.0, 1.0, 1.0, 2.0, None, None, None, None]
    assert rows(found.select("symbol", "on", "value")) == sorted([(*r, v) for r, v in zip(map(tuple, left.collect()), want)], key=str)
    assert asof_join(left.limit(0), right, "symbol", "on", "date", "close", ("known_on", "value")).count() == 0


def test_rows_are_numbered_in_order(spark):
    names = [f"n{i:03d}" for i in range(300)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    assert rows(number_rows(df, [asc("name")])) == [(n, i) for i, n in enumerate(names)]
    assert number_rows(df.limit(0), [asc("name")]).count() == 0


def test_retention_counts_returning_users(spark):
    days = {1: range(0, 100), 2: range(50, 130), 5: [0, 1, 129, 500]}
    events = [(u, dt.datetime(2024, 1, d, 12)) for d, users in days.items() for u in users] * 2 + [(None, dt.datetime(2024, 1, 9)), (1, None)]
    found = {(r[0].day, r[1].day): tuple(r[2:]) for r in retention(daily_users(spark.createDataFrame(events, "user_id long, ts timestamp_ntz"))).collect()}
    assert found.keys() == {(1, 1), (1, 2), (1, 5), (2, 2), (2, 5), (5, 5)}
    for (first, last), (users, returning) in found.items():
        active = {u for d, us in days.items() if first <= d <= last for u in us}
        before = {u for d, us in days.items() if d < first for u in us}
        assert abs(users - len(active)) <= 2 and abs(returning - len(active & before)) <= 2
    assert found[1, 5][1] == 0


SALES = "sale_id long, date date, product_id long, units long"


def test_corrections_apply_once_and_spare_other_months(spark):
    day = dt.date.fromisoformat
    sales = spark.createDataFrame([(1, day("2024-01-05"), 1, 2), (1, day("2024-01-05"), 1, 2), (2, day("2024-02-05"), 1, 1), (3, day("2024-03-05"), 9, 1), (4, day("2024-04-01"), 1, 5)], SALES)
    products = spark.createDataFrame([(1, "toy", "toys", "$1.50 ", "$2.00 ")], "product_id long, product_name string, product_category string, product_cost string, product_price string")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    corrections.write_months(sales, products, store)
    kind = "sale_id long, cancelled boolean, date date, units long"
    first = spark.createDataFrame([(2, False, day("2024-01-09"), 3), (2, False, day("2024-01-09"), 3), (3, True, day("2024-03-05"), 1), (77, False, day("2024-01-01"), 1)], kind)
    second = spark.createDataFrame([(2, False, day("2024-01-09"), 3), (4, False, day("2024-04-01"), 6)], kind)
    merge = lambda delivery, number: corrections.merge_corrections(delivery, sales, products, store, number)
    merge(first, 1)
    merge(first, 2)
    merge(second, 3)
    merge(second, 3)
    want = [(day("2024-01-01"), 2, 10.0, 2.5), (day("2024-04-01"), 1, 12.0, 3.0)]
    assert rows(corrections.months(spark, store)) == want
    touched = spark.read.parquet(f"{store}/months").groupBy("start_month").agg(F.max("batch_id")).collect()
    assert {r[0].month: r[1] for r in touched} == {1: 1, 2: 1, 3: 1, 4: 3}


def test_late_events_join_visits(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 31, hour, minute)
    kind = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrivals = [
        [(1, at(1), 7, "view"), (2, at(9), 7, "purchase"), (3, at(2, 30), 8, None), (4, None, 7, "view"), (5, at(3), None, "view")],
        [(6, at(5), 7, "purchase"), (7, at(8, 30), 8, "view"), (7, at(8, 30), 8, "view")],
    ]
    for number, part in enumerate(arrivals):
        spark.createDataFrame(part, kind).coalesce(1).write.parquet(f"{folder}/in/{number}")
        stream = spark.readStream.schema(kind).parquet(f"{folder}/in/*")
        sinks.run_to_end(jobs.start_visits(stream, f"{folder}/checkpoint", f"{folder}/out"))
    found = rows(sinks.latest_per_key(spark, f"{folder}/out", ["user_id"]))
    assert found == [(7, at(1), at(9), 3, 2), (8, at(2, 30), at(2, 30), 1, 0), (8, at(8, 30), at(8, 30), 2, 0)]


@pytest.mark.parametrize("gap", [1, 5])
def test_merging_visits_in_any_order(gap):
    rnd = np.random.default_rng(gap)
    times = np.sort(rnd.integers(0, 100, 40))
    single = np.column_stack([times, times, np.ones((40, 2), np.int64)])
    whole = jobs.merge_visits(single, gap)
    parts = [jobs.merge_visits(single[p], gap) for p in np.split(rnd.permutation(40), 4)]
    assert (jobs.merge_visits(np.concatenate(parts), gap) == whole).all()


def test_runs_still_going_are_not_ended(spark):
    day = lambda n: dt.date(2024, 1, n)
    # Lengths 3 (from the first day: left out), 1 and 3 (ended), 2 (still going).
    spans = [(1, 3), (2, 2), (4, 6), (9, 10)]
    runs = spark.createDataFrame([(b - a + 1, day(a), day(b)) for a, b in spans], "streak_len long, start date, end date")
    found = rows(streak_survival(runs))
    assert [r[:3] for r in found] == [(1, 3, 1), (2, 1, 0), (3, 1, 1)]
    assert np.allclose([r[3] for r in found], [2 / 3, 2 / 3, 0])
    assert streak_survival(runs.limit(0)).count() == 0


def test_visits_of_many_users_in_one_batch():
    rnd = np.random.default_rng(6)
    events = pd.DataFrame({"user_id": rnd.integers(0, 30, 400), "ts": rnd.integers(0, 300, 400).astype("datetime64[us]"), "bought": rnd.random(400) < 0.3})
    found = jobs.visits_of_events(events, 7)
    for user, rows in events.groupby("user_id"):
        at = rows["ts"].to_numpy().astype("datetime64[us]").astype(np.int64)
        want = jobs.merge_visits(np.column_stack([at, at, np.ones(len(at), np.int64), rows["bought"].astype(np.int64)]), 7)
        pd.testing.assert_frame_equal(found[found["user_id"] == user].reset_index(drop=True), jobs.visit_frame(user, want))
    assert jobs.visits_of_events(events[:0], 7).empty
