"""Operators on small hand-built rows, including nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.functions.columns import parse_date, parse_money, pct_change, week_start_sunday
from tallyloom.functions.json import LINE_ITEM, decode_array
from tallyloom.functions.labels import percent_label, scaled_label
from tallyloom.operators.aggregates import ordered_list, rows, share_of_total
from tallyloom.operators.filters import apply_slicers, extreme_rows
from tallyloom.operators.joins import bounded_broadcast, interval_join, lookup
from tallyloom.operators.profiling import approx_quantiles, exact_quantiles, profile
from tallyloom.operators.ranking import asc, desc, top_k
from tallyloom.operators.series import crosses_above, lag_diff, rolling_mean, rolling_sum_exact, run_numbers

D = dt.date


def test_null_group_counts_and_sum(spark):
    df = spark.createDataFrame([("g", None), ("g", None)], "k string, v double")
    row = df.groupBy("k").agg(
        rows().alias("n"), F.count("v").alias("c"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("s")
    ).first()
    assert (row.n, row.c, row.s) == (2, 0, 0.0)


def test_top_k_breaks_ties_on_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1)], "k string, v int")
    assert [r.k for r in top_k(df, [desc("v"), asc("k")], 1).collect()] == ["a"]


def test_interval_join_inclusive_overlapping(spark):
    spans = spark.createDataFrame(
        [("p1", D(2024, 1, 1), D(2024, 1, 5)), ("p2", D(2024, 1, 5), D(2024, 1, 7))],
        "promo_id string, start_date date, end_date date",
    )
    pts = spark.createDataFrame(
        [(1, D(2024, 1, 1)), (2, D(2024, 1, 5)), (3, D(2024, 1, 8)), (4, None)],
        "order_id long, order_date date",
    )
    left = interval_join(pts, spans, "order_date", "start_date", "end_date", "left")
    got = sorted((r.order_id, r.promo_id) for r in left.collect())
    assert got == [(1, "p1"), (2, "p1"), (2, "p2"), (3, None), (4, None)]
    anti = interval_join(pts, spans, "order_date", "start_date", "end_date", "left_anti")
    assert sorted(r.order_id for r in anti.collect()) == [3, 4]


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(3)
    base = D(2024, 1, 1)
    spans = []
    for i in range(40):
        s = base + dt.timedelta(days=rnd.randint(0, 300))
        spans.append((f"s{i}", s, s + dt.timedelta(days=rnd.randint(0, 40))))
    points = [(i, base + dt.timedelta(days=rnd.randint(-10, 360))) for i in range(500)]
    points += [(1000 + i, points[0][1]) for i in range(50)]  # a hot day
    want = sorted(
        (pid, sid) for pid, d in points for sid, s, e in spans if s <= d <= e
    )
    sdf = spark.createDataFrame(spans, "sid string, start_date date, end_date date")
    pdf = spark.createDataFrame(points, "pid long, d date")
    for bin_days in (1, 7, 30):
        got = interval_join(pdf, sdf, "d", "start_date", "end_date", "inner", bin_days=bin_days)
        assert sorted((r.pid, r.sid) for r in got.collect()) == want


def test_lookup_keeps_every_fact_row_and_suffixes_clashes(spark):
    fact = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z"), (1, "w")], "k long, name string")
    dim = spark.createDataFrame([(1, "one")], "id long, name string")
    out = lookup(fact, dim, "k", "id")
    assert out.columns == ["k", "name", "name_right"]
    assert sorted((r.name, r.name_right) for r in out.collect()) == [
        ("w", "one"), ("x", "one"), ("y", None), ("z", None)
    ]


def test_bounded_broadcast_only_below_limit(spark):
    small = spark.range(10)
    assert "broadcast" in bounded_broadcast(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert bounded_broadcast(small, 5) is small


def test_ordered_list_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([(1, 3, "tea"), (1, 1, "tea"), (1, 2, None)], "o long, line long, item string")
    got = df.groupBy("o").agg(ordered_list(F.col("item"), [F.col("line")]).alias("l")).first().l
    assert got == ["tea", None, "tea"]


def test_profile_quartile_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profile(df, ["x"]).first()
    assert (r["count"], r.null_count, r.mean, r.q25, r.q50, r.q75, r["min"], r["max"]) == (
        4, 1, 2.5, 2.0, 3.0, 3.0, 1.0, 4.0
    )


def test_profile_text_and_date_columns_have_null_statistics(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 1)), (None, None)], "s string, d date")
    rows_ = {r.column_name: r for r in profile(df).collect()}
    assert rows_["s"]["count"] == 1 and rows_["s"].null_count == 1 and rows_["s"].mean is None
    assert rows_["d"].q50 is None


@pytest.mark.parametrize("buckets", [2, 8, 64])
def test_exact_quantiles_match_sorted_index(spark, buckets):
    rnd = random.Random(buckets)
    values = [float(rnd.choice([0, 0, 0, 1, 2, 5, 7, 7, 100])) for _ in range(300)]
    values += [rnd.uniform(-50, 50) for _ in range(200)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 9.0)], "k string, value double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], buckets=buckets).collect()}
    for key, vals in (("a", values), ("b", [9.0])):
        s = sorted(vals)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            idx = int(np.floor((len(s) - 1) * q + 0.5))
            assert got[key][name] == s[idx]
        assert got[key].n == len(vals)


def test_approx_quantiles_within_rank_bound(spark):
    rnd = random.Random(5)
    values = [rnd.lognormvariate(3, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "price double").withColumn("city", F.lit("c"))
    r = approx_quantiles(df, ["city"], "price").first()
    s = sorted(values)
    for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        rank = s.index(r[name])
        assert abs(rank - q * len(s)) <= max(1, 0.01 * len(s))


def test_lag_diff_crosses_gaps(spark):
    df = spark.createDataFrame([("s", 2023, 11, 10.0), ("s", 2023, 12, 15.0), ("s", 2024, 2, 12.0)],
                               "store string, year int, month int, v double")
    got = [r.d for r in df.withColumn("d", lag_diff("v", ["store"], ["year", "month"])).orderBy("year", "month").collect()]
    assert got == [None, 5.0, -3.0]


def test_run_numbers(spark):
    days = spark.createDataFrame([(1, D(2024, 1, d)) for d in (1, 2, 3, 5)], "u long, day date")
    got = [(r.day.day, r.run) for r in run_numbers(days, ["u"], "day").orderBy("day").collect()]
    assert got == [(1, 1), (2, 1), (3, 1), (5, 2)]


def test_rolling_mean_and_crossover(spark):
    df = spark.createDataFrame([("x", i, c) for i, c in enumerate([3.0, 2.0, 1.0, 2.0, 3.0], 1)],
                               "k string, i int, close double")
    means = df.withColumns({"fast": rolling_mean("close", ["k"], ["i"], 2), "slow": rolling_mean("close", ["k"], ["i"], 3)})
    crossed = means.withColumn("x", crosses_above("fast", "slow", ["k"], ["i"])).filter("x").collect()
    assert [(r.i, r.fast) for r in crossed] == [(5, 2.5)]


def test_rolling_mean_null_inside_window(spark):
    df = spark.createDataFrame([("x", i, c) for i, c in enumerate([1.0, None, 3.0, 4.0], 1)], "k string, i int, c double")
    got = [r.m for r in df.withColumn("m", rolling_mean("c", ["k"], ["i"], 2)).orderBy("i").collect()]
    assert got == [None, None, None, 3.5]


def test_rolling_sum_exact_equals_frame_sum(spark):
    rnd = random.Random(1)
    data = [(k, i, rnd.randint(0, 1000)) for k in ("a", "b") for i in range(60)]
    df = spark.createDataFrame(data, "k string, i int, v long").withColumn("v", F.col("v").cast("decimal(18,2)"))
    out = df.withColumns({"a": rolling_sum_exact("v", ["k"], ["i"], 7)}).collect()
    by = {(r.k, r.i): r.a for r in out}
    for k, i, _ in data:
        frame = [v for kk, ii, v in data if kk == k and i - 6 <= ii <= i]
        assert (by[(k, i)] is None) == (i < 6)
        if i >= 6:
            assert float(by[(k, i)]) == float(sum(frame))


def test_share_of_total_sums_to_one(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1)], "k string, n long")
    assert abs(sum(r.s for r in share_of_total(df, "n", "s").collect()) - 1.0) < 1e-12


def test_slicers_empty_list_means_no_filter(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "c string")
    assert apply_slicers(df, {"c": []}).count() == 3
    assert apply_slicers(df, {"c": ["a"]}).count() == 1
    assert apply_slicers(df, {"c": ["zzz"]}).count() == 0


def test_extreme_rows_keep_ties(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0), (4, None)], "id long, price double")
    assert sorted(r.id for r in extreme_rows(df, "price", "min").collect()) == [1, 2]
    assert [r.id for r in extreme_rows(df, "price", "max").collect()] == [3]


def test_money_dates_and_week_start(spark):
    r = spark.createDataFrame([("$4.50 ", "3/7/23", D(2022, 1, 1), D(2022, 1, 2))], "m string, t string, a date, b date").select(
        parse_money("m").alias("m"), parse_date("t").alias("t"),
        week_start_sunday("a").alias("a"), week_start_sunday("b").alias("b"),
    ).first()
    assert float(r.m) == 4.5 and r.t == D(2023, 3, 7)
    assert r.a == D(2021, 12, 26) and r.b == D(2022, 1, 2)


def test_bad_money_text_fails(spark):
    df = spark.createDataFrame([("$1x.2",)], "m string")
    with pytest.raises(Exception):
        df.select(parse_money("m")).collect()


def test_pct_change(spark):
    r = spark.createDataFrame([(120.0, 100.0, 0.0, None)], "a double, b double, z double, n double").select(
        pct_change("a", "b").alias("x"), pct_change("a", "z").alias("y"), pct_change("a", "n").alias("w")
    ).first()
    assert abs(r.x - 0.2) < 1e-12 and r.y is None and r.w is None


@pytest.mark.parametrize(
    "value, decimals, want",
    [(999.0, 1, "999.0"), (1500.0, 1, "1.5K"), (999950.0, 1, "1000.0K"), (1e15, 1, None),
     (1234567.0, 2, "1.23M"), (0.25, 1, "0.2"), (None, 1, None)],
)
def test_scaled_labels(spark, value, decimals, want):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(scaled_label(F.col("v"), decimals).alias("l")).first().l == want


def test_percent_label(spark):
    df = spark.createDataFrame([(0.8361,), (None,)], "r double")
    assert [r.l for r in df.select(percent_label(F.col("r")).alias("l")).collect()] == ["84%", None]


def test_decode_array_validity(spark):
    # Made-up payloads for the test: a good array, empty, null, cut off, a bare object, scalars.
    texts = [
        '[{"product": {"product_name": "a", "product_price": 2.5}, "quantity": 2}]',
        "[]", None, '[{"product": {"product_name": "a"', '{"a": 1}', "[1, 2]",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed, valid = decode_array(F.col("t"), LINE_ITEM)
    got = [r.v for r in df.select(valid.alias("v")).collect()]
    assert got == [True, True, True, False, False, False]


def test_period_rows_latest_and_year_before(spark):
    from tallyloom.operators.filters import period_rows

    df = spark.createDataFrame([(D(2024, 5, 1), 1), (D(2023, 5, 1), 2), (D(2024, 4, 1), 3), (D(2024, 5, 1), 4)],
                               "m date, id int")
    assert sorted(r.id for r in period_rows(df, "m").collect()) == [1, 4]
    assert [r.id for r in period_rows(df, "m", 12).collect()] == [2]


def test_money_is_never_rounded(spark):
    from tallyloom.functions.columns import parse_money

    df = spark.createDataFrame([("$12.99 ",), ("0.1234",), ("1.50000",), (None,)], "price string")
    assert [str(r[0]) for r in df.select(parse_money("price")).collect()] == ["12.9900", "0.1234", "1.5000", "None"]
    with pytest.raises(Exception, match="finer than four decimals"):
        spark.createDataFrame([("$0.12345",)], "price string").select(parse_money("price")).collect()


def test_tail_k(spark):
    from tallyloom.operators.ranking import tail_k

    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    assert [r.v for r in tail_k(df, ["v"], 3).collect()] == [7, 8, 9]


def test_first_last_and_ordered_dedup(spark):
    from tallyloom.operators.aggregates import dedup, first_last

    df = spark.createDataFrame([(1, D(2024, 1, 2), 5, "b"), (1, D(2024, 1, 1), 7, "a"), (1, D(2024, 1, 2), 6, "c"),
                                (2, None, 1, "z")], "u long, d date, id long, t string")
    fl = {r.u: r for r in first_last(df, ["u"], ["d", "id"], ["t"]).collect()}
    assert (fl[1].first_t, fl[1].last_t) == ("a", "c") and fl[2].first_t is None
    kept = {r.u: r.t for r in dedup(df, ["u"], ["d", "id"]).collect()}
    assert kept[1] == "a" and set(kept) == {1, 2}
    assert dedup(df, ["u"]).count() == 2


def test_select_positions_and_unnest(spark):
    from tallyloom.functions.columns import select_positions, unnest

    df = spark.createDataFrame([(1, (2, (3, 4)))], "a int, s struct<b:int, c:struct<d:int, e:int>>")
    assert select_positions(df, [1]).columns == ["s"]
    flat = unnest(unnest(df, "s"), "c")
    assert flat.columns == ["a", "b", "d", "e"] and tuple(flat.first()) == (1, 2, 3, 4)


SCALED_LABELS = [
    (0.0, "$0.0", "0.00"), (0.25, "$0.2", "0.25"), (2.5, "$2.5", "2.50"), (-7.0, "$-7.0", "-7.00"),
    (999.9, "$999.9", "999.90"), (1000.0, "$1.0K", "1.00K"), (-1500.0, "$-1.5K", "-1.50K"),
    (12345.0, "$12.3K", "12.35K"), (1234567.0, "$1.2M", "1.23M"), (9.87e9, "$9.9B", "9.87B"),
    (3.5e12, "$3.5T", "3.50T"), (1e15, None, None), (None, None, None),
]


def test_scaled_labels_over_magnitudes(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(SCALED_LABELS)], "i int, v double")
    got = df.select("i", scaled_label(F.col("v"), 1, "$").alias("a"), scaled_label(F.col("v"), 2).alias("b"))
    assert {r.i: (r.a, r.b) for r in got.collect()} == {i: row[1:] for i, row in enumerate(SCALED_LABELS)}


def test_only_one_whole_json_array_is_valid(spark):
    # Texts made up for this test; most are broken on purpose.
    line = '{"product": {"product_name": "Dino", "product_price": 2.5}, "quantity": 2}'
    good = [f"[{line}]", f" [{line}, {line}] ", "[]", None]
    broken = [f"[{line}] xyz", f"[{line}]]", f"[{line}] [{line}]", f"[{line}]".replace('"', "'"), f"[{line}", line,
              "7", "", f'[{line}], "w": 1']
    df = spark.createDataFrame([(t,) for t in good + broken], "t string")
    parsed, valid = decode_array(F.col("t"), LINE_ITEM)
    rows_ = df.select("t", valid.alias("ok"), F.size(parsed).alias("n")).collect()
    assert {r.t for r in rows_ if r.ok} == set(good)
    assert [r.n for r in rows_[:3]] == [1, 2, 0]


def test_flat_prices_cross_nothing(spark):
    from tallyloom.plans.quotes import death_cross, golden_cross

    prices = [20.0] * 210 + [10.1] * 260
    quotes = spark.createDataFrame(
        [("AAAA", D(2020, 1, 1) + dt.timedelta(days=i), p) for i, p in enumerate(prices)], "symbol string, date date, close double"
    )
    assert golden_cross(quotes).count() == 0
    assert [r.date for r in death_cross(quotes).collect()] == [D(2020, 1, 1) + dt.timedelta(days=210)]


def test_equal_baskets_rank_by_order_id(spark):
    from tallyloom.plans.restaurant import top_orders

    menu = spark.createDataFrame(
        [(1, "a", "c", 0.1), (2, "b", "c", 0.2), (3, "d", "c", 0.3)], "menu_item_id long, item_name string, category string, price double"
    )
    items = {1: [1, 2, 3], 2: [3, 2, 1], 3: [2, 3, 1]}
    lines = spark.createDataFrame(
        [(10 * o + i, o, "1/1/24", "1:00:00 PM", item) for o, its in items.items() for i, item in enumerate(its)],
        "order_details_id long, order_id long, order_date string, order_time string, item_id long",
    ).coalesce(1)
    assert [(r.order_id, r.order_rev) for r in top_orders(lines, menu, 3).collect()] == [(1, 0.6), (2, 0.6), (3, 0.6)]


def test_kmeans_stops_only_at_a_stable_assignment(spark):
    from tallyloom.operators.segments import kmeans_cluster

    rnd = np.random.default_rng(4)
    vectors = rnd.normal(size=(600, 3)).tolist()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, v array<double>")
    found = {r.id: r.cluster for r in kmeans_cluster(df, "id", "v", k=5, max_iter=1).collect()}
    labels, points = np.array([found[i] for i in range(600)]), np.array(vectors)
    means = np.array([points[labels == c].mean(axis=0) for c in range(5)])
    assert (((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels).all()
    same = spark.createDataFrame([(i, [float(i % 2), 0.0]) for i in range(10)], "id long, v array<double>")
    assert {r.cluster for r in kmeans_cluster(same, "id", "v", k=4).collect()} == {0, 1}


def test_profile_by_groups_nulls_and_single_values(spark):
    from tallyloom.operators.profiling import profile_by

    df = spark.createDataFrame(
        [("a", 1.0, 5), ("a", 2.0, 5), ("a", 3.0, None), ("a", 4.0, 7), ("b", None, 1), ("b", 9.0, None)],
        "g string, x double, y int",
    )
    got = {(r.g, r.column_name): r for r in profile_by(df, "g", ["x", "y"]).collect()}
    ax = got[("a", "x")]
    assert (ax["count"], ax.null_count, ax.q25, ax.q50, ax.q75) == (4, 0, 2.0, 3.0, 3.0)
    ay = got[("a", "y")]
    assert (ay["count"], ay.null_count, ay.q25, ay.q50, ay["max"]) == (3, 1, 5.0, 5.0, 7.0)
    bx = got[("b", "x")]
    assert (bx["count"], bx.null_count, bx.std, bx.q50) == (1, 1, None, 9.0)
    assert len(got) == 4


def test_interval_join_property_against_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    base = D(2024, 1, 1)
    day = st.one_of(st.none(), st.integers(0, 90).map(lambda n: base + dt.timedelta(days=n)))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(day, day), max_size=8), st.lists(day, max_size=25), st.sampled_from([1, 7, 30]))
    def check(spans, points, bin_days):
        sdf = spark.createDataFrame([(f"s{i}", a, b) for i, (a, b) in enumerate(spans)],
                                    "sid string, start_date date, end_date date")
        pdf = spark.createDataFrame([(i, d) for i, d in enumerate(points)], "pid long, d date")

        def inside(d, a, b):
            return d is not None and a is not None and b is not None and a <= d <= b

        pairs = sorted((i, f"s{j}") for i, d in enumerate(points) for j, (a, b) in enumerate(spans) if inside(d, a, b))
        got = interval_join(pdf, sdf, "d", "start_date", "end_date", "inner", bin_days=bin_days)
        assert sorted((r.pid, r.sid) for r in got.collect()) == pairs
        matched = {i for i, _ in pairs}
        left = interval_join(pdf, sdf, "d", "start_date", "end_date", "left", bin_days=bin_days)
        want_left = pairs + [(i, None) for i in range(len(points)) if i not in matched]
        assert sorted((r.pid, r.sid) for r in left.collect()) == sorted(want_left, key=lambda t: (t[0], t[1] or ""))
        anti = interval_join(pdf, sdf, "d", "start_date", "end_date", "left_anti", bin_days=bin_days)
        assert sorted(r.pid for r in anti.collect()) == [i for i in range(len(points)) if i not in matched]

    check()
