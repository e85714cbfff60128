"""The report jobs: every side table they write equals the standalone query of
the same name, and the returned rows are read back from the written table."""

from __future__ import annotations

import tempfile

import pytest

from tallyloom.plans import flights, listings, restaurant, retail
from tallyloom.sources import read_table

from tablecheck import assert_same_rows, spark_rows

REPORTS = {
    "flights": (
        flights.delay_report,
        {
            "enriched": flights.run_enriched,
            "monthly_status": flights.run_monthly_status,
            "top_cities": flights.run_top_cities,
            "airline_delay_rate": flights.run_airline_delay_rate,
            "cancel_by_weekday": flights.run_cancel_by_weekday,
            "cancel_reasons": flights.run_cancel_reasons,
            "status_share": flights.run_status_share,
            "kpis": flights.run_kpis,
        },
    ),
    "toy_store": (
        retail.kpi_report,
        {
            "sales_model": retail.run_sales_model,
            "totals": retail.run_totals,
            "monthly_summary": retail.run_monthly_summary,
            "orders_by_category": retail.run_orders_by_category,
            "kpis": retail.run_yoy_kpis,
        },
    ),
    "restaurant": (
        restaurant.order_report,
        {
            "menu_category_summary": restaurant.run_menu_category_summary,
            "order_log_overview": restaurant.run_order_log_overview,
            "basket_sizes": restaurant.run_basket_sizes,
            "item_popularity": restaurant.run_item_popularity,
            "category_popularity": restaurant.run_category_popularity,
            "top_orders_breakdown": restaurant.run_top_orders_breakdown,
            "top_spend_orders": restaurant.run_top_spend_orders,
        },
    ),
    "listings": (
        listings.listings_report,
        {
            "profile": listings.run_profile,
            "zero_check": listings.run_zero_check,
            "price_by_capacity": listings.run_price_by_capacity,
            "by_host_year": listings.run_by_host_year,
            "price_by_area": listings.run_price_by_area,
        },
    ),
}


@pytest.mark.parametrize("report", sorted(REPORTS))
def test_side_tables_equal_standalone_queries(spark, sf_dir, report):
    job, tables = REPORTS[report]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    returned = job(spark, sf_dir, out)
    for name, run in tables.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == run(spark, sf_dir).columns, name
        assert_same_rows(spark_rows(written), spark_rows(run(spark, sf_dir)))
    assert returned.inputFiles() and all(f.find(out) >= 0 for f in returned.inputFiles())


def test_report_refuses_an_existing_output_folder(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    listings.listings_report(spark, sf_dir, out)
    with pytest.raises(Exception):
        listings.listings_report(spark, sf_dir, out)


def test_the_top_orders_own_categories_are_written(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    restaurant.run_top_orders_category_spend(spark, sf_dir, out_dir=folder)
    written = spark.read.parquet(f"{folder}/top_order_category_spend")
    lines = read_table(spark, sf_dir, "order_lines"), read_table(spark, sf_dir, "menu_items")
    assert_same_rows(spark_rows(written), spark_rows(restaurant.top_orders_category_spend(*lines, k=1)))
