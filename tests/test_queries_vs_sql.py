"""Every analysis that has a SQL statement of its result is compared with that
SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tallyloom.plans import connections, flights, listings, org_chart, quotes, restaurant, retail, web_orders

from tablecheck import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "flights_enriched": (flights.run_enriched, flights.ENRICHED_SQL),
    "flights_cross_filter": (flights.run_cross_filter, flights.CROSS_FILTER_SQL),
    "flights_monthly_status": (flights.run_monthly_status, flights.MONTHLY_STATUS_SQL),
    "flights_top_cities": (flights.run_top_cities, flights.TOP_CITIES_SQL),
    "flights_airline_delay_rate": (flights.run_airline_delay_rate, flights.AIRLINE_DELAY_RATE_SQL),
    "flights_cancel_by_weekday": (flights.run_cancel_by_weekday, flights.CANCEL_BY_WEEKDAY_SQL),
    "flights_cancel_reasons": (flights.run_cancel_reasons, flights.CANCEL_REASONS_SQL),
    "flights_status_share": (flights.run_status_share, flights.STATUS_SHARE_SQL),
    "flights_knock_on_delays": (flights.run_knock_on_delays, flights.KNOCK_ON_DELAYS_SQL),
    "crossover_backtest": (quotes.run_crossover_backtest, quotes.CROSSOVER_BACKTEST_SQL),
    "toy_stock_report": (retail.run_stock_report, retail.TOY_STOCK_REPORT_SQL),
    "web_products_bought_together": (web_orders.run_bought_together, web_orders.WEB_PRODUCTS_BOUGHT_TOGETHER_SQL),
    "flights_kpis": (flights.run_kpis, flights.KPIS_SQL),
    "flights_kpi_labels": (flights.run_kpi_labels, flights.KPI_LABELS_SQL),
    "flights_slicer_options": (flights.run_slicer_options, flights.SLICER_OPTIONS_SQL),
    "flights_profile": (flights.run_profile, flights.PROFILE_SQL),
    "flights_delay_report": (flights.run_delay_report, flights.FLIGHTS_DELAY_REPORT_SQL),
    "flights_route_delays": (flights.run_route_delays, flights.ROUTE_DELAYS_SQL),
    "flights_delay_by_hour": (flights.run_delay_by_hour, flights.DELAY_BY_HOUR_SQL),
    "retail_sales_model": (retail.run_sales_model, retail.SALES_MODEL_SQL),
    "retail_calendar": (retail.run_calendar, retail.CALENDAR_SQL),
    "retail_totals": (retail.run_totals, retail.TOTALS_SQL),
    "retail_yoy_kpis": (retail.run_yoy_kpis, retail.YOY_KPIS_SQL),
    "retail_store_location_kpis": (retail.run_location_kpis, retail.LOCATION_KPIS_SQL),
    "retail_monthly_summary": (retail.run_monthly_summary, retail.MONTHLY_SUMMARY_SQL),
    "retail_orders_by_category": (retail.run_orders_by_category, retail.ORDERS_BY_CATEGORY_SQL),
    "retail_slicer_options": (retail.run_slicer_options, retail.SLICER_OPTIONS_SQL),
    "monthly_sales_change": (retail.run_monthly_sales_change, retail.MONTHLY_SALES_CHANGE_SQL),
    "retail_kpi_labels": (retail.run_kpi_labels, retail.KPI_LABELS_SQL),
    "retail_weekly_revenue": (retail.run_weekly_revenue, retail.WEEKLY_REVENUE_SQL),
    "store_revenue_golden_cross": (
        retail.run_store_revenue_golden_cross, retail.STORE_REVENUE_GOLDEN_CROSS_SQL
    ),
    "toy_sales_dedup": (retail.run_sales_dedup, retail.TOY_SALES_DEDUP_SQL),
    "toy_sales_quality_check": (retail.run_quality_check, retail.TOY_SALES_QUALITY_CHECK_SQL),
    "toy_store_kpi_report": (retail.run_kpi_report, retail.TOY_STORE_KPI_REPORT_SQL),
    "menu_profile": (restaurant.run_menu_profile, restaurant.MENU_PROFILE_SQL),
    "menu_price_extremes": (restaurant.run_menu_price_extremes, restaurant.MENU_PRICE_EXTREMES_SQL),
    "menu_category_summary": (
        restaurant.run_menu_category_summary, restaurant.MENU_CATEGORY_SUMMARY_SQL
    ),
    "order_log_overview": (restaurant.run_order_log_overview, restaurant.ORDER_LOG_OVERVIEW_SQL),
    "basket_sizes": (restaurant.run_basket_sizes, restaurant.BASKET_SIZES_SQL),
    "basket_size_profile": (restaurant.run_basket_size_profile, restaurant.BASKET_SIZE_PROFILE_SQL),
    "large_baskets": (restaurant.run_large_baskets, restaurant.LARGE_BASKETS_SQL),
    "item_popularity": (restaurant.run_item_popularity, restaurant.ITEM_POPULARITY_SQL),
    "category_popularity": (restaurant.run_category_popularity, restaurant.CATEGORY_POPULARITY_SQL),
    "top_spend_orders": (restaurant.run_top_spend_orders, restaurant.TOP_SPEND_ORDERS_SQL),
    "restaurant_orders_by_hour": (restaurant.run_orders_by_hour, restaurant.ORDERS_BY_HOUR_SQL),
    "top_order_lines": (restaurant.run_top_order_lines, restaurant.TOP_ORDER_LINES_SQL),
    "top_orders_category_spend": (
        restaurant.run_top_orders_category_spend, restaurant.TOP_ORDERS_CATEGORY_SPEND_SQL
    ),
    "top_orders_breakdown": (restaurant.run_top_orders_breakdown, restaurant.TOP_ORDERS_BREAKDOWN_SQL),
    "restaurant_order_report": (restaurant.run_order_report, restaurant.RESTAURANT_ORDER_REPORT_SQL),
    "listings_profile": (listings.run_profile, listings.LISTINGS_PROFILE_SQL),
    "listings_zero_check": (listings.run_zero_check, listings.LISTINGS_ZERO_CHECK_SQL),
    "listings_price_by_area": (listings.run_price_by_area, listings.LISTINGS_PRICE_BY_AREA_SQL),
    "listings_dearest_areas": (listings.run_dearest_areas, listings.LISTINGS_DEAREST_AREAS_SQL),
    "listings_price_by_capacity": (
        listings.run_price_by_capacity, listings.LISTINGS_PRICE_BY_CAPACITY_SQL
    ),
    "listings_by_host_year": (listings.run_by_host_year, listings.LISTINGS_BY_HOST_YEAR_SQL),
    "listings_dedup": (listings.run_dedup, listings.LISTINGS_DEDUP_SQL),
    "listings_area_prices_all_cities": (
        listings.run_area_prices_all_cities, listings.LISTINGS_AREA_PRICES_ALL_CITIES_SQL
    ),
    "listings_report": (listings.run_report, listings.LISTINGS_REPORT_SQL),
    "listings_host_portfolio": (listings.run_host_portfolio, listings.LISTINGS_HOST_PORTFOLIO_SQL),
    "listings_review_profile": (listings.run_review_profile, listings.LISTINGS_REVIEW_PROFILE_SQL),
    "web_orders_flatten": (web_orders.run_flatten, web_orders.WEB_ORDERS_FLATTEN_SQL),
    "online_sales_total": (web_orders.run_online_sales_total, web_orders.ONLINE_SALES_TOTAL_SQL),
    "product_monthly_sales_change": (
        web_orders.run_product_monthly_sales_change, web_orders.PRODUCT_MONTHLY_SALES_CHANGE_SQL
    ),
    "promo_tagged_orders": (web_orders.run_promo_tagged_orders, web_orders.PROMO_TAGGED_ORDERS_SQL),
    "promo_order_matches": (web_orders.run_promo_order_matches, web_orders.PROMO_ORDER_MATCHES_SQL),
    "promo_missed_orders": (web_orders.run_promo_missed_orders, web_orders.PROMO_MISSED_ORDERS_SQL),
    "promo_sales_summary": (web_orders.run_promo_sales_summary, web_orders.PROMO_SALES_SUMMARY_SQL),
    "web_promo_report": (web_orders.run_promo_report, web_orders.WEB_PROMO_REPORT_SQL),
    "org_chart_overhaul": (org_chart.run_overhaul, org_chart.OVERHAUL_SQL),
    "golden_cross": (quotes.run_golden_cross, quotes.GOLDEN_CROSS_SQL),
    "death_cross": (quotes.run_death_cross, quotes.DEATH_CROSS_SQL),
    "quotes_max_drawdown": (quotes.run_max_drawdown, quotes.MAX_DRAWDOWN_SQL),
    "flight_connections": (connections.run_connections, connections.FLIGHT_CONNECTIONS_SQL),
    "listings_nearby_prices": (listings.run_nearby_prices, listings.LISTINGS_NEARBY_PRICES_SQL),
    "listings_regulation_effect": (listings.run_regulation_effect, listings.REGULATION_EFFECT_SQL),
    "rolling_close_means": (quotes.run_rolling_close_means, quotes.ROLLING_CLOSE_MEANS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, name):
    run, sql = CASES[name]
    assert_same_rows(spark_rows(run(spark, sf_dir)), duckdb_rows(sf_dir, sql))


@pytest.mark.parametrize("name", [
    "flights_monthly_status", "top_spend_orders", "promo_tagged_orders", "web_promo_report", "org_chart_overhaul",
    "listings_regulation_effect",
])
def test_odd_rows_match_sql(spark, data_root, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    run, sql = CASES[name]
    assert_same_rows(spark_rows(run(spark, odd)), duckdb_rows(odd, sql))
