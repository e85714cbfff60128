"""Physical plans: no Python UDFs or cartesian/nested-loop joins, filters pushed
into the scan and only needed columns read."""

from __future__ import annotations

import re

import pytest

from tallyloom.plans import flights, listings, quotes, restaurant, retail, web_orders
from tallyloom.sources import read_table

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = {
    "flights_monthly_status": flights.run_monthly_status,
    "flights_cross_filter": flights.run_cross_filter,
    "flights_slicer_options": flights.run_slicer_options,
    "flights_profile": flights.run_profile,
    "retail_yoy_kpis": retail.run_yoy_kpis,
    "store_revenue_golden_cross": retail.run_store_revenue_golden_cross,
    "top_spend_orders": restaurant.run_top_spend_orders,
    "listings_price_by_capacity": listings.run_price_by_capacity,
    "promo_tagged_orders": web_orders.run_promo_tagged_orders,
    "promo_missed_orders": web_orders.run_promo_missed_orders,
    "golden_cross": quotes.run_golden_cross,
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_or_nested_loop(spark, sf_dir, name):
    text = plan(QUERIES[name](spark, sf_dir))
    for op in BANNED:
        assert op not in text, f"{name} plans {op}"


def test_filter_pushed_and_columns_pruned(spark, sf_dir):
    df = listings.price_by_area(read_table(spark, sf_dir, "listings"), "Veloria")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Veloria)]" in text
    assert "ReadSchema: struct<neighbourhood:string,city:string,price:double>" in text


def test_unneeded_dimensions_not_joined(spark, sf_dir):
    text = plan(flights.run_monthly_status(spark, sf_dir))
    assert "Join" not in text


def test_top_k_is_a_single_take_ordered(spark, sf_dir):
    text = plan(flights.run_top_cities(spark, sf_dir))
    assert "TakeOrderedAndProject" in text


def _count(text: str, op: str) -> int:
    return text.count(op)


def test_enriched_model_broadcasts_both_dimensions_without_shuffle(spark, sf_dir):
    text = plan(flights.run_enriched(spark, sf_dir))
    assert _count(text, "BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in text


def test_golden_cross_has_one_shuffle(spark, sf_dir):
    text = plan(quotes.run_golden_cross(spark, sf_dir))
    assert _count(text, "Exchange hashpartitioning(symbol") == 1
    assert _count(text, "Exchange") == 1


def test_interval_join_is_an_equi_join_on_the_bin(spark, sf_dir):
    text = plan(web_orders.run_promo_order_matches(spark, sf_dir))
    assert "BroadcastHashJoin" in text and "__pbin" in text


def test_quality_check_shuffles_the_rows_once(spark, sf_dir):
    tables = [read_table(spark, sf_dir, name) for name in ("toy_sales", "products", "stores")]
    text = plan(retail.quality_check(*tables)[0])
    assert "Expand" not in text and _count(text, "Exchange hashpartitioning") == 1


def test_quality_check_uses_more_tasks_for_more_rows(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(retail, "TASK_ROWS", 1_000)
    tables = [read_table(spark, sf_dir, name) for name in ("toy_sales", "products", "stores")]
    tasks = re.search(r"hashpartitioning\(sale_id#\w+, (\d+)\)", plan(retail.quality_check(*tables)[0]))
    assert int(tasks[1]) > tables[0].count() / 1_000


def test_knock_on_delays_shuffle_the_flights_once(spark, sf_dir):
    text = plan(flights.run_knock_on_delays(spark, sf_dir))
    assert _count(text, "Exchange hashpartitioning(tail_number") == 1
    assert _count(text, "Exchange hashpartitioning") == 2
