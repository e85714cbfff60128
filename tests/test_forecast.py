"""Store forecasts: steady sales, coming months, no look ahead, better than repeating."""

from __future__ import annotations

import datetime as dt

from tallyloom.plans.forecast import run_sales_forecast, sales_forecast
from tallyloom.sources import read_table

SALES = "sale_id long, date date, store_id long, product_id long, units long"
PRODUCTS = "product_id long, product_name string, product_category string, product_cost string, product_price string"


def test_steady_sales_are_forecast_exactly(spark):
    start = dt.date(2024, 1, 1)
    sales = [(n, start + dt.timedelta(n), 1, 1, 2) for n in range(190)] + [(999, dt.date(2024, 7, 1), 2, 9, 5)]
    products = spark.createDataFrame([(1, "toy", "toys", "$1.00", "$3.00 ")], PRODUCTS)
    found = {(r.store_id, r.month.month): r for r in sales_forecast(spark.createDataFrame(sales, SALES), products).collect()}
    assert sorted(found) == [(s, m) for s in (1, 2) for m in range(4, 10)]
    for month, days in {4: 30, 5: 31, 6: 30, 7: 31, 8: 31, 9: 30}.items():
        row = found[1, month]
        assert abs(row.forecast - 6 * days) < 1e-9 and row.sales == (6.0 * days if month < 7 else None)
        assert abs(row.backtest_error) < 1e-12
        assert found[2, month].forecast == 0 and found[2, month].backtest_error is None
    assert sales_forecast(spark.createDataFrame([], SALES), products).count() == 0


def test_tested_months_do_not_look_ahead_and_beat_repeating(spark, sf_dir):
    rows = run_sales_forecast(spark, sf_dir).collect()
    known = [r for r in rows if r.sales is not None]
    first = min(r.month for r in known)
    sales, products = read_table(spark, sf_dir, "toy_sales"), read_table(spark, sf_dir, "products")
    last = sales.filter(f"date < '{first}'").selectExpr("max(date)").first()[0]
    # The months before the tested ones, as if nothing was known of these.
    earlier = sales_forecast(sales.filter(f"date < '{first}'"), products).collect()
    assert last < first
    coming = {(r.store_id, r.month): r.forecast for r in earlier if r.sales is None}
    assert all(abs(r.forecast - coming[r.store_id, r.month]) < 1e-6 for r in known)
    before = {r.store_id: r.sales for r in earlier if r.sales is not None and (r.month.year, r.month.month) == (last.year, last.month)}
    assert sum(abs(r.forecast - r.sales) for r in known) < sum(abs(before[r.store_id] - r.sales) for r in known)
