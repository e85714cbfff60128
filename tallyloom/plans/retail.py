"""Toy-store sales report: a star model of sale lines with product, store and
calendar attributes, revenue and profit, period KPIs with year-over-year
change, monthly and weekly summaries, data-quality checks and a moving-average
revenue signal per store.

Money arrives as text (``'$12.99 '``). It is parsed to an exact decimal, and
revenue and profit are summed as decimals and cast to double once at the end,
so totals do not depend on summation order. Products and stores are fixed-size
dimensions broadcast behind a row-count check; stores and products are skewed
in the sales, which partial aggregation absorbs before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    MONEY,
    coalesce_zero,
    month_start,
    parse_money,
    pct_change,
    week_start_sunday,
)
from tallyloom.functions.labels import direction_label, percent_label, scaled_label
from tallyloom.operators.aggregates import rows, slicer_options as options
from tallyloom.operators.joins import bounded_broadcast, lookup
from tallyloom.operators.series import lag_diff, rolling_sum_exact
from tallyloom.session import fresh_dir, write_tables
from tallyloom.sources import read_table


def product_dim(products: DataFrame) -> DataFrame:
    """Products with cost and price parsed from money text to exact decimals."""
    return products.select(
        "product_id", "product_name", "product_category",
        parse_money("product_cost").alias("cost_exact"),
        parse_money("product_price").alias("price_exact"),
    )


def check_money(products: DataFrame) -> None:
    """Fail when a product's cost or price text is not a money amount."""
    def bad(c: str):
        return F.col(c).isNotNull() & F.translate(c, "$ ", "").try_cast(MONEY).isNull()

    found = products.filter(bad("product_cost") | bad("product_price")).select(
        "product_id", "product_cost", "product_price"
    ).take(5)
    if found:
        raise ValueError(f"unparseable money text in products: {found}")


def sales_model(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per sale row (repeats kept) with product, store and calendar
    attributes and exact ``revenue_exact`` / ``profit_exact`` (null for unknown
    products). Keeps ``product_id`` and ``store_id`` for further joins."""
    model = lookup(sales, product_dim(products), "product_id", "product_id")
    model = lookup(
        model, stores, "store_id", "store_id",
        ["store_name", "store_city", "store_location", "store_open_date"],
    )
    return model.withColumns(
        {
            "start_month": month_start("date"),
            "start_week": week_start_sunday("date"),
            "revenue_exact": F.col("price_exact") * F.col("units"),
            "profit_exact": (F.col("price_exact") - F.col("cost_exact")) * F.col("units"),
        }
    )


def model_output(model: DataFrame) -> DataFrame:
    """The published model: ids dropped, money as double."""
    return model.select(
        "sale_id", "date", "units", "product_name", "product_category",
        F.col("cost_exact").cast("double").alias("product_cost"),
        F.col("price_exact").cast("double").alias("product_price"),
        "store_name", "store_city", "store_location", "store_open_date",
        "start_month", "start_week",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("profit_exact").cast("double").alias("profit"),
    )


def filter_model(
    model: DataFrame, location: str | None = None, categories: Sequence[str] | None = None
) -> DataFrame:
    """Rows of one store location (None = all) and a category set (empty = all)."""
    if location is not None:
        model = model.filter(F.col("store_location") == F.lit(location))
    if categories:
        model = model.filter(F.col("product_category").isin(list(categories)))
    return model


def _money_sums() -> list:
    return [
        coalesce_zero(F.sum("revenue_exact")).alias("revenue_exact"),
        coalesce_zero(F.sum("profit_exact")).alias("profit_exact"),
    ]


def _as_double(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key, "orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("profit_exact").cast("double").alias("profit"),
    )


def monthly_cells(model: DataFrame) -> DataFrame:
    """The model summed by month, store location and product category: few rows
    from which every summary by these columns follows exactly."""
    return model.groupBy("start_month", "store_location", "product_category").agg(
        rows().alias("orders"), F.count("sale_id").alias("sale_ids"), *_money_sums()
    )


def totals(model: DataFrame, weight: str | None = None) -> DataFrame:
    """One row: sale rows with a sale id, total revenue and profit (0 if none)."""
    sales = F.count("sale_id") if weight is None else rows(weight)
    out = model.agg(sales.alias("orders"), *_money_sums())
    return out.select(
        "orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("profit_exact").cast("double").alias("profit"),
    )


def period_summary(model: DataFrame, period: str, weight: str | None = None) -> DataFrame:
    """Orders (rows), revenue and profit per ``period`` column value."""
    out = model.groupBy(period).agg(rows(weight).alias("orders"), *_money_sums())
    return _as_double(out, period)


def monthly_summary(model: DataFrame, location=None, categories=None, weight: str | None = None) -> DataFrame:
    return period_summary(filter_model(model, location, categories), "start_month", weight)


def weekly_revenue(model: DataFrame) -> DataFrame:
    return period_summary(model, "start_week")


def yoy_kpis(
    model: DataFrame, location=None, categories=None, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """The latest month's orders, revenue and profit, each with its change on
    the same month a year earlier (null when that month is missing or zero).
    The latest month is taken after filtering and may be partial.

    Without ``by`` the result is one row (also for empty input); with ``by``
    (for example ``["store_location"]``) it is one row per group, each with its
    own latest month. Rows are first reduced to one per group and month; the
    latest month is then found with a window over those few monthly rows.
    """
    by = list(by)
    monthly = (
        filter_model(model, location, categories)
        .groupBy(*by, "start_month")
        .agg(rows(weight).alias("orders"), *_money_sums())
        .withColumn("__latest", F.max("start_month").over(Window.partitionBy(*by)))
    )
    cur = F.col("start_month") == F.col("__latest")
    past = F.col("start_month") == F.add_months(F.col("__latest"), -12)
    aggs = [
        F.max("__latest").alias("start_month"),
        coalesce_zero(F.sum(F.when(cur, F.col("orders")))).alias("orders"),
        F.sum(F.when(past, F.col("orders"))).alias("past_orders"),
        coalesce_zero(F.sum(F.when(cur, F.col("revenue_exact")))).alias("revenue"),
        F.sum(F.when(past, F.col("revenue_exact"))).alias("past_revenue"),
        coalesce_zero(F.sum(F.when(cur, F.col("profit_exact")))).alias("profit"),
        F.sum(F.when(past, F.col("profit_exact"))).alias("past_profit"),
    ]
    row = monthly.groupBy(*by).agg(*aggs) if by else monthly.agg(*aggs)
    return row.select(
        *by,
        "start_month",
        F.col("orders").cast("long").alias("orders"),
        pct_change("orders", "past_orders").alias("pct_delta_orders"),
        F.col("revenue").cast("double").alias("revenue"),
        pct_change("revenue", "past_revenue").alias("pct_delta_revenue"),
        F.col("profit").cast("double").alias("profit"),
        pct_change("profit", "past_profit").alias("pct_delta_profit"),
    )


def location_kpis(model: DataFrame) -> DataFrame:
    """Latest-month KPIs with year-over-year change for every store location
    in one pass (each location's own latest month)."""
    return yoy_kpis(model, by=["store_location"])


def kpi_labels(kpi_row: DataFrame) -> DataFrame:
    """``measure, value_label, change_label, direction`` for the three KPI cards."""
    entries = []
    for measure, prefix in [("orders", ""), ("revenue", "$"), ("profit", "$")]:
        change = F.col(f"pct_delta_{measure}")
        entries.append(
            F.struct(
                F.lit(measure).alias("measure"),
                scaled_label(F.col(measure), 1, prefix).alias("value_label"),
                percent_label(change, 1, "% change Y-o-Y").alias("change_label"),
                direction_label(change).alias("direction"),
            )
        )
    return kpi_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def orders_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sale rows per product category; unknown products form a null group."""
    model = lookup(sales.select("product_id"), products, "product_id", "product_id", ["product_category"])
    return model.groupBy("product_category").agg(rows().alias("orders"))


def slicer_options(stores: DataFrame, products: DataFrame) -> DataFrame:
    return options(stores, "store_location", "store_location").unionByName(
        options(products, "product_category", "product_category")
    )


def calendar(sales: DataFrame) -> DataFrame:
    """Every day from the first to the last sale date, with month start and the
    Sunday-based week start. Only the two end dates leave the aggregation, so
    the expansion is one short sequence, whatever the volume of sales."""
    span = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date", month_start("date").alias("start_month"), week_start_sunday("date").alias("start_week")
    )


def monthly_sales_change(model: DataFrame, store: str | None = None) -> DataFrame:
    """Monthly revenue per store and its change from the store's previous month
    with sales (gaps are not filled; null for the first month)."""
    if store is not None:
        model = model.filter(F.col("store_name") == F.lit(store))
    monthly = model.groupBy(
        F.col("store_name").alias("store"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    ).agg(coalesce_zero(F.sum("revenue_exact")).alias("sales_exact"))
    diff = lag_diff("sales_exact", ["store"], ["year", "month"])
    return monthly.select(
        "store", "year", "month",
        F.col("sales_exact").cast("double").alias("monthly_sales"),
        diff.cast("double").alias("mom_sales_diff"),
    )


def store_revenue_golden_cross(
    sales: DataFrame, products: DataFrame, stores: DataFrame, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Days on which a store's ``fast``-row mean of daily revenue rises above its
    ``slow``-row mean. Daily revenue is reduced to one row per store and day
    before the per-store window, and the crossing is tested on exact decimal
    sums (``sum_fast * slow > sum_slow * fast``)."""
    model = lookup(sales, product_dim(products), "product_id", "product_id", ["price_exact"])
    model = lookup(model, stores, "store_id", "store_id", ["store_name"])
    daily = model.groupBy("store_name", "date").agg(
        coalesce_zero(F.sum(F.col("price_exact") * F.col("units"))).alias("rev")
    )
    keys, order = ["store_name"], ["date"]
    w = Window.partitionBy(*keys).orderBy(*order)
    sums = daily.withColumns(
        {
            "s_fast": rolling_sum_exact("rev", keys, order, fast),
            "s_slow": rolling_sum_exact("rev", keys, order, slow),
        }
    )
    above = F.col("s_fast") * F.lit(slow) > F.col("s_slow") * F.lit(fast)
    sums = sums.withColumn("__above", F.when(F.col("s_fast").isNotNull() & F.col("s_slow").isNotNull(), above))
    crossing = F.col("__above") & ~F.lag("__above").over(w)
    return sums.withColumn("__cross", crossing).filter(F.col("__cross")).select(
        "store_name", "date",
        F.col("rev").cast("double").alias("revenue"),
        (F.col("s_fast").cast("double") / F.lit(float(fast))).alias("ma_50"),
        (F.col("s_slow").cast("double") / F.lit(float(slow))).alias("ma_200"),
    )


def sales_dedup(sales: DataFrame) -> DataFrame:
    """One row per sale id (rows sharing a sale id are copies, so any survives).
    Partial aggregation drops copies map-side before the shuffle."""
    return sales.dropDuplicates(["sale_id"]).select("sale_id", "date", "store_id", "product_id", "units")


# Sale rows that one task compares, so that its memory doesn't grow with the table.
TASK_ROWS = 500_000


def quality_check(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``(stats, quarantine)``: one row of counts (rows, distinct sale ids,
    repeated rows, rows with an unknown product or store; a null id is
    unknown) and the rows whose product or store is unknown. The rows are
    shuffled once, by sale id, to as many tasks as their number asks for; equal
    rows and equal ids then meet in place."""
    known_p = bounded_broadcast(products.select(F.col("product_id").alias("__pid"), F.lit(True).alias("__p_ok")))
    known_s = bounded_broadcast(stores.select(F.col("store_id").alias("__sid"), F.lit(True).alias("__s_ok")))
    flagged = (
        sales.join(known_p, sales["product_id"] == known_p["__pid"], "left")
        .join(known_s, sales["store_id"] == known_s["__sid"], "left")
        .withColumns({"unknown_product": F.col("__p_ok").isNull(), "unknown_store": F.col("__s_ok").isNull()})
        .drop("__pid", "__sid", "__p_ok", "__s_ok")
    )
    unknown = ["unknown_product", "unknown_store"]
    per_row = flagged.repartition(sales.count() // TASK_ROWS + 2, "sale_id").groupBy(*sales.columns).agg(
        rows().alias("n"), *[F.count_if(c).alias(c) for c in unknown]
    )
    per_sale = per_row.groupBy("sale_id").agg(
        F.sum("n").alias("n"), (F.sum("n") - rows()).alias("repeats"), *[F.sum(c).alias(c) for c in unknown]
    )
    stats = per_sale.agg(
        coalesce_zero(F.sum("n")).alias("row_count"),
        F.count("sale_id").alias("distinct_sale_ids"),
        coalesce_zero(F.sum("repeats")).alias("repeat_rows"),
        *[coalesce_zero(F.sum(c)).alias(f"{c}_rows") for c in unknown],
    )
    quarantine = flagged.filter(F.col("unknown_product") | F.col("unknown_store"))
    return stats, quarantine


def stock_cover(
    inventory: DataFrame, sales: DataFrame, products: DataFrame, stores: DataFrame, days: int = 30
) -> DataFrame:
    """Stock on hand, its exact value and the months it lasts, per store and product.

    Recent sales are those of the ``days`` days up to the latest sale date, that
    day included. There is a row for everything in stock or recently sold,
    unknown ids too. Copies of an inventory row count once. Cover is null without
    a stock count or recent sales, the value without a stock count or cost.
    """
    keys = ["store_id", "product_id"]
    last_day = sales.agg(F.max("date")).first()[0]
    recent = sales.filter(F.col("date") > F.date_sub(F.lit(last_day).cast("date"), days))
    sold = recent.groupBy(*keys).agg(coalesce_zero(F.sum("units")).alias("recent_units"))
    stock = inventory.dropDuplicates(keys).join(sold, keys, "full")
    stock = lookup(stock, product_dim(products), "product_id", "product_id", ["product_name", "cost_exact"])
    stock = lookup(stock, stores, "store_id", "store_id", ["store_name"])
    return stock.select(
        *keys, "store_name", "product_name", "stock_on_hand",
        coalesce_zero("recent_units").alias("recent_units"),
        F.try_divide("stock_on_hand", F.col("recent_units").cast("double")).alias("months_cover"),
        (F.col("stock_on_hand") * F.col("cost_exact")).alias("value_exact"),
    )


def stock_by_store(stock: DataFrame) -> DataFrame:
    """Per store: the value of its stock, and how many products are sold out
    though they sold recently."""
    return stock.groupBy("store_id").agg(
        F.sum("value_exact").cast("double").alias("stock_value"),
        F.count_if((F.col("stock_on_hand") == 0) & (F.col("recent_units") > 0)).alias("sold_out_products"),
    )


def stock_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole stock job: fails on bad money text, writes the tables ``stock``
    and ``stores`` under ``out_dir`` (a new folder under the shared folder by
    default) and returns the stock table as written."""
    out = out_dir or fresh_dir(spark, "toy_stock_report")
    sales, products, stores = _inputs(spark, data_dir)
    check_money(products)
    stock_cover(read_table(spark, data_dir, "inventory"), sales, products, stores).write.parquet(f"{out}/stock")
    stock = spark.read.parquet(f"{out}/stock")
    stock_by_store(stock).write.parquet(f"{out}/stores")
    return stock.withColumn("stock_value", F.col("value_exact").cast("double")).drop("value_exact")


# ---------------------------------------------------------------- runners


def run_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_report(spark, data_dir)


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "toy_sales"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "stores"),
    )


def _model(spark, data_dir) -> DataFrame:
    return sales_model(*_inputs(spark, data_dir))


def run_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_output(_model(spark, data_dir))


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar(read_table(spark, data_dir, "toy_sales"))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals(_model(spark, data_dir))


def run_yoy_kpis(spark: SparkSession, data_dir: str, location: str | None = None, categories=None) -> DataFrame:
    return yoy_kpis(_model(spark, data_dir), location, categories)


def run_monthly_summary(spark: SparkSession, data_dir: str, location: str | None = None, categories=None) -> DataFrame:
    return monthly_summary(_model(spark, data_dir), location, categories)


def run_orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, products, _ = _inputs(spark, data_dir)
    return orders_by_category(sales, products)


def run_slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    _, products, stores = _inputs(spark, data_dir)
    return slicer_options(stores, products)


def run_monthly_sales_change(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return monthly_sales_change(_model(spark, data_dir), store)


def run_location_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_kpis(_model(spark, data_dir))


def run_kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_labels(run_yoy_kpis(spark, data_dir))


def run_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_revenue(_model(spark, data_dir))


def run_store_revenue_golden_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_revenue_golden_cross(*_inputs(spark, data_dir))


def run_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_dedup(read_table(spark, data_dir, "toy_sales"))


def sales_quality_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sale rows with an unknown product or store to a quarantine table
    and return the one-row check."""
    out = out_dir or fresh_dir(spark, "toy_sales_quality_check")
    stats, quarantine = quality_check(*_inputs(spark, data_dir))
    quarantine.write.parquet(f"{out}/quarantine")
    return stats


def run_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_quality_job(spark, data_dir)


def kpi_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    location: str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """The whole toy-store report job.

    Validates money text (failing on bad values), writes the sales model once
    and sums it up once; computes totals, the monthly summary, category counts
    and the KPI row from those sums, writes them under ``out_dir`` (a new folder under the
    shared folder by default) and returns the KPI row read back from its table.
    """
    out = out_dir or fresh_dir(spark, "toy_store_kpi_report")
    sales, products, stores = _inputs(spark, data_dir)
    check_money(products)
    model_output(sales_model(sales, products, stores)).write.parquet(f"{out}/sales_model")
    written = spark.read.parquet(f"{out}/sales_model").withColumns(
        {
            "revenue_exact": F.col("revenue").cast("decimal(38,4)"),
            "profit_exact": F.col("profit").cast("decimal(38,4)"),
        }
    )
    monthly_cells(written).write.parquet(f"{out}/monthly_cells")
    cells = spark.read.parquet(f"{out}/monthly_cells")
    tables = {
        "totals": totals(cells, weight="sale_ids"),
        "monthly_summary": monthly_summary(cells, location, categories, weight="orders"),
        "orders_by_category": cells.groupBy("product_category").agg(rows("orders").alias("orders")),
        "kpis": yoy_kpis(cells, location, categories, weight="orders"),
    }
    write_tables(tables, out)
    return spark.read.parquet(f"{out}/kpis")


def run_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_report(spark, data_dir)


# ---------------------------------------------------------------- oracles

TOY_STOCK_REPORT_SQL = """
WITH sold AS (
  SELECT Store_ID, Product_ID, sum(Units) AS units FROM toy_sales
  WHERE Date > (SELECT max(Date) FROM toy_sales) - 30 GROUP BY ALL
), stock AS (
  SELECT coalesce(i.Store_ID, s.Store_ID) AS store_id, coalesce(i.Product_ID, s.Product_ID) AS product_id,
         i.Stock_On_Hand AS stock_on_hand, CAST(coalesce(s.units, 0) AS BIGINT) AS recent_units
  FROM (SELECT DISTINCT * FROM inventory) i FULL JOIN sold s ON i.Store_ID = s.Store_ID AND i.Product_ID = s.Product_ID
)
SELECT k.store_id, k.product_id, st.Store_Name AS store_name, p.Product_Name AS product_name, stock_on_hand, recent_units,
       stock_on_hand / nullif(recent_units, 0) AS months_cover,
       CAST(stock_on_hand * CAST(replace(replace(p.Product_Cost, '$', ''), ' ', '') AS DECIMAL(18,4)) AS DOUBLE) AS stock_value
FROM stock k LEFT JOIN stores st ON st.Store_ID = k.store_id LEFT JOIN products p ON p.Product_ID = k.product_id
"""
MONEY_SQL = "CAST(replace(replace({c}, '$', ''), ' ', '') AS DECIMAL(18,4))"
MODEL_SQL = f"""
SELECT s.Sale_ID AS sale_id, s.Date AS date, s.Units AS units, p.Product_Name AS product_name,
       p.Product_Category AS product_category,
       {MONEY_SQL.format(c='p.Product_Cost')} AS cost_exact,
       {MONEY_SQL.format(c='p.Product_Price')} AS price_exact,
       st.Store_Name AS store_name, st.Store_City AS store_city,
       st.Store_Location AS store_location, st.Store_Open_Date AS store_open_date,
       CAST(date_trunc('month', s.Date) AS DATE) AS start_month,
       CAST(s.Date - CAST(dayofweek(s.Date) AS INTEGER) AS DATE) AS start_week,
       {MONEY_SQL.format(c='p.Product_Price')} * s.Units AS revenue_exact,
       ({MONEY_SQL.format(c='p.Product_Price')} - {MONEY_SQL.format(c='p.Product_Cost')}) * s.Units AS profit_exact
FROM toy_sales s
LEFT JOIN products p ON p.Product_ID = s.Product_ID
LEFT JOIN stores st ON st.Store_ID = s.Store_ID
"""

SALES_MODEL_SQL = f"""
SELECT sale_id, date, units, product_name, product_category,
       CAST(cost_exact AS DOUBLE) AS product_cost, CAST(price_exact AS DOUBLE) AS product_price,
       store_name, store_city, store_location, store_open_date, start_month, start_week,
       CAST(revenue_exact AS DOUBLE) AS revenue, CAST(profit_exact AS DOUBLE) AS profit
FROM ({MODEL_SQL}) m
"""

CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(date_trunc('month', d) AS DATE) AS start_month,
       CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS start_week
FROM (SELECT unnest(generate_series(min(Date)::TIMESTAMP, max(Date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
      FROM toy_sales) t
"""

TOTALS_SQL = f"""
SELECT count(sale_id) AS orders, CAST(coalesce(sum(revenue_exact), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(profit_exact), 0) AS DOUBLE) AS profit
FROM ({MODEL_SQL}) m
"""


def _period_sql(period: str, where: str = "") -> str:
    return f"""
SELECT {period}, count(*) AS orders, CAST(coalesce(sum(revenue_exact), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(profit_exact), 0) AS DOUBLE) AS profit
FROM ({MODEL_SQL}) m {where} GROUP BY {period}
"""


MONTHLY_SUMMARY_SQL = _period_sql("start_month")
WEEKLY_REVENUE_SQL = _period_sql("start_week")

YOY_KPIS_SQL = f"""
WITH monthly AS (
  SELECT start_month, count(*) AS orders, sum(revenue_exact) AS revenue, sum(profit_exact) AS profit
  FROM ({MODEL_SQL}) m GROUP BY start_month
), cur AS (SELECT * FROM monthly WHERE start_month = (SELECT max(start_month) FROM monthly)),
past AS (SELECT * FROM monthly WHERE start_month = (SELECT CAST(max(start_month) - INTERVAL 12 MONTH AS DATE) FROM monthly))
SELECT cur.start_month, cur.orders,
       CASE WHEN past.orders <> 0 THEN cur.orders / past.orders - 1 END AS pct_delta_orders,
       CAST(cur.revenue AS DOUBLE) AS revenue,
       CASE WHEN past.revenue <> 0 THEN CAST(cur.revenue AS DOUBLE) / CAST(past.revenue AS DOUBLE) - 1 END AS pct_delta_revenue,
       CAST(cur.profit AS DOUBLE) AS profit,
       CASE WHEN past.profit <> 0 THEN CAST(cur.profit AS DOUBLE) / CAST(past.profit AS DOUBLE) - 1 END AS pct_delta_profit
FROM cur LEFT JOIN past ON TRUE
"""

TOY_STORE_KPI_REPORT_SQL = YOY_KPIS_SQL

LOCATION_KPIS_SQL = f"""
WITH monthly AS (
  SELECT store_location, start_month, count(*) AS orders, sum(revenue_exact) AS revenue,
         sum(profit_exact) AS profit
  FROM ({MODEL_SQL}) m GROUP BY store_location, start_month
), latest AS (
  SELECT store_location, max(start_month) AS start_month FROM monthly GROUP BY store_location
)
SELECT l.store_location, l.start_month, c.orders,
       CASE WHEN p.orders <> 0 THEN c.orders / p.orders - 1 END AS pct_delta_orders,
       CAST(c.revenue AS DOUBLE) AS revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(c.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS pct_delta_revenue,
       CAST(c.profit AS DOUBLE) AS profit,
       CASE WHEN p.profit <> 0 THEN CAST(c.profit AS DOUBLE) / CAST(p.profit AS DOUBLE) - 1 END AS pct_delta_profit
FROM latest l
JOIN monthly c ON c.store_location IS NOT DISTINCT FROM l.store_location AND c.start_month = l.start_month
LEFT JOIN monthly p ON p.store_location IS NOT DISTINCT FROM l.store_location
  AND p.start_month = CAST(l.start_month - INTERVAL 12 MONTH AS DATE)
"""

ORDERS_BY_CATEGORY_SQL = """
SELECT p.Product_Category AS product_category, count(*) AS orders
FROM toy_sales s LEFT JOIN products p ON p.Product_ID = s.Product_ID GROUP BY 1
"""

SLICER_OPTIONS_SQL = """
SELECT DISTINCT 'store_location' AS slicer, Store_Location AS value FROM stores
UNION ALL
SELECT DISTINCT 'product_category', Product_Category FROM products
"""


def _scaled_sql(x: str, prefix: str) -> str:
    parts, scaled = [], f"CAST({x} AS DOUBLE)"
    for unit in ["", "K", "M", "B", "T"]:
        parts.append(f"WHEN abs({scaled}) < 1000 THEN '{prefix}' || printf('%.1f', {scaled}) || '{unit}'")
        scaled = f"({scaled} / 1000.0)"
    return "CASE " + " ".join(parts) + " END"


KPI_LABELS_SQL = f"""
WITH k AS ({YOY_KPIS_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, {_scaled_sql(m, p)} AS value_label,
       printf('%.1f', pct_delta_{m} * 100) || '% change Y-o-Y' AS change_label,
       CASE WHEN pct_delta_{m} > 0 THEN 'increase' WHEN pct_delta_{m} IS NOT NULL THEN 'decrease' END AS direction
FROM k"""
    for m, p in [("orders", ""), ("revenue", "$"), ("profit", "$")]
)

MONTHLY_SALES_CHANGE_SQL = f"""
WITH monthly AS (
  SELECT store_name AS store, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         coalesce(sum(revenue_exact), 0) AS sales
  FROM ({MODEL_SQL}) m GROUP BY 1, 2, 3
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY year, month) AS i FROM monthly
)
SELECT a.store, a.year, a.month, CAST(a.sales AS DOUBLE) AS monthly_sales,
       CAST(a.sales - b.sales AS DOUBLE) AS mom_sales_diff
FROM numbered a LEFT JOIN numbered b
  ON b.store IS NOT DISTINCT FROM a.store AND b.i = a.i - 1
"""

STORE_REVENUE_GOLDEN_CROSS_SQL = """
WITH daily AS (
  SELECT st.Store_Name AS store_name, s.Date AS date,
         coalesce(sum(CAST(replace(replace(p.Product_Price, '$', ''), ' ', '') AS DECIMAL(18,4)) * s.Units), 0) AS rev
  FROM toy_sales s LEFT JOIN products p ON p.Product_ID = s.Product_ID
  LEFT JOIN stores st ON st.Store_ID = s.Store_ID GROUP BY 1, 2
), w AS (
  SELECT *,
    CASE WHEN count(*) OVER f50 = 50 THEN sum(rev) OVER f50 END AS s50,
    CASE WHEN count(*) OVER f200 = 200 THEN sum(rev) OVER f200 END AS s200
  FROM daily
  WINDOW f50 AS (PARTITION BY store_name ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         f200 AS (PARTITION BY store_name ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
), x AS (
  SELECT *, lag(s50) OVER (PARTITION BY store_name ORDER BY date) AS p50,
            lag(s200) OVER (PARTITION BY store_name ORDER BY date) AS p200
  FROM w
)
SELECT store_name, date, CAST(rev AS DOUBLE) AS revenue, CAST(s50 AS DOUBLE) / 50 AS ma_50,
       CAST(s200 AS DOUBLE) / 200 AS ma_200
FROM x WHERE s50 * 4 > s200 AND p50 * 4 <= p200
"""

TOY_SALES_DEDUP_SQL = """
SELECT DISTINCT Sale_ID AS sale_id, Date AS date, Store_ID AS store_id, Product_ID AS product_id, Units AS units
FROM toy_sales
"""

TOY_SALES_QUALITY_CHECK_SQL = """
SELECT count(*) AS row_count, count(DISTINCT Sale_ID) AS distinct_sale_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM toy_sales) d) AS repeat_rows,
       count(*) FILTER (WHERE Product_ID IS NULL OR Product_ID NOT IN (SELECT Product_ID FROM products WHERE Product_ID IS NOT NULL)) AS unknown_product_rows,
       count(*) FILTER (WHERE Store_ID IS NULL OR Store_ID NOT IN (SELECT Store_ID FROM stores WHERE Store_ID IS NOT NULL)) AS unknown_store_rows
FROM toy_sales
"""
