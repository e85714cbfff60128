"""Restaurant order analysis: menu summaries, order-log checks, basket sizes,
item and category popularity, and the highest-spend orders.

Order lines match the menu on ``item_id = menu_item_id``; a null or unknown id
matches nothing but the line still counts. The menu is a small dimension,
broadcast behind a row-count check. Top-spend reports first reduce lines to
one spend figure per order, take the top ``k`` orders (a per-partition top-k
merge, never a global sort), and only then gather the item lists of those
``k`` orders, so lists are built for ``k`` orders, not for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import coalesce_zero, parse_date
from tallyloom.operators.aggregates import ordered_list, rows
from tallyloom.operators.filters import extreme_rows
from tallyloom.operators.joins import lookup
from tallyloom.operators.profiling import distribution, profile, profile_sql
from tallyloom.operators.ranking import asc, desc, top_k
from tallyloom.session import fresh_dir, write_tables
from tallyloom.sources import read_table

# Order dates are month/day/two-digit year, meaning 20yy (for example 3/7/24).
ORDER_DATE_FORMAT = "M/d/yy"
MENU_COLUMNS = ["menu_item_id", "item_name", "category", "price"]


def _menu_for(menu: DataFrame, category: str | None) -> DataFrame:
    return menu if category is None else menu.filter(F.col("category") == F.lit(category))


def menu_profile(menu: DataFrame, category: str | None = None) -> DataFrame:
    """Profile of every menu column (statistics for the id and price only)."""
    return profile(_menu_for(menu, category), MENU_COLUMNS, ["menu_item_id", "price"])


def menu_price_extremes(menu: DataFrame, category: str | None = None) -> DataFrame:
    """Every cheapest (``extreme='min'``) and dearest (``'max'``) item, ties kept."""
    items = _menu_for(menu, category).filter(F.col("price").isNotNull())
    parts = [
        extreme_rows(items, "price", which).select(F.lit(which).alias("extreme"), *MENU_COLUMNS)
        for which in ("min", "max")
    ]
    return parts[0].unionByName(parts[1])


def menu_category_summary(menu: DataFrame) -> DataFrame:
    return menu.groupBy("category").agg(
        rows().alias("num_dish"), F.avg("price").alias("avg_price")
    )


def lines_with_menu(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Order lines with the matched ``item_name, category, price`` (null when
    the id is null or unknown); every line survives."""
    return lookup(lines, menu, "item_id", "menu_item_id", ["item_name", "category", "price"])


def order_day() -> Column:
    """The order date. Text that is not month/day/two-digit year fails the job,
    whatever the session's ANSI setting."""
    text = F.col("order_date")
    day = F.try_to_timestamp(text, F.lit(ORDER_DATE_FORMAT)).cast("date")
    bad = F.raise_error(F.concat(F.lit("unparseable order date: "), text)).cast("date")
    return F.when(text.isNull() | day.isNotNull(), day).otherwise(bad)


def order_log(lines: DataFrame, *more: Column) -> DataFrame:
    """One row per order: lines, first and last date, missing values and the
    aggregates in ``more``."""
    return lines.groupBy("order_id").agg(
        rows().alias("num_items"), F.min(order_day()).alias("first_date"), F.max(order_day()).alias("last_date"),
        *[(rows() - F.count(c)).alias(f"null_{c}") for c in ("order_date", "order_time", "item_id")],
        *more,
    )


def log_overview(orders: DataFrame) -> DataFrame:
    """One row over an ``order_log``: first and last order date, distinct
    orders, lines and null counts."""
    return orders.agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count("order_id").alias("distinct_orders"),
        rows("num_items").alias("line_count"),
        *[rows(c).alias(c) for c in ("null_order_date", "null_order_time", "null_item_id")],
    )


def order_log_overview(lines: DataFrame) -> DataFrame:
    """The overview of the orders in ``lines``."""
    return log_overview(order_log(lines))


# Order times are 12-hour clock text such as 1:05:09 PM.
ORDER_TIME_FORMAT = "h:mm:ss a"


def orders_by_hour(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Per hour of the day (0-23, parsed from the 12-hour time text): distinct
    orders, lines and revenue of matched menu prices (0 if none). Text order of
    times is not time order, so the hour is parsed, not cut from the text."""
    hour = F.hour(F.to_timestamp(F.col("order_time"), ORDER_TIME_FORMAT))
    joined = lines_with_menu(lines.select("order_id", "order_time", "item_id"), menu)
    return joined.groupBy(hour.alias("hour")).agg(
        F.count_distinct("order_id").alias("orders"),
        rows().alias("lines"),
        coalesce_zero(F.sum("price")).alias("revenue"),
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Lines per order, null and unknown items included."""
    return lines.groupBy("order_id").agg(rows().alias("num_items"))


def basket_size_profile(lines: DataFrame) -> DataFrame:
    return distribution(basket_sizes(lines), "num_items")


def large_baskets(lines: DataFrame, above: int = 12) -> DataFrame:
    """Orders with strictly more than ``above`` lines."""
    return basket_sizes(lines).filter(F.col("num_items") > above)


def item_counts(lines: DataFrame) -> DataFrame:
    """Lines per item id, so that the menu is joined to one row per id rather
    than to every line."""
    return lines.groupBy("item_id").agg(rows().alias("n"))


def popular_items(counts: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines per item name with its (smallest) category, from ``item_counts``;
    unmatched lines form one null-named group."""
    return lines_with_menu(counts, menu).groupBy("item_name").agg(
        F.sum("n").alias("item_freq"), F.min("category").alias("category")
    )


def popular_categories(counts: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines per menu category, from ``item_counts``; unmatched lines form one null group."""
    return lines_with_menu(counts, menu).groupBy("category").agg(F.sum("n").alias("category_freq"))


def item_popularity(lines: DataFrame, menu: DataFrame) -> DataFrame:
    return popular_items(item_counts(lines), menu)


def category_popularity(lines: DataFrame, menu: DataFrame) -> DataFrame:
    return popular_categories(item_counts(lines), menu)


def spend() -> Column:
    """Exact sum of matched menu prices (0 if none match), so that equal baskets
    tie whatever the order of their lines."""
    return coalesce_zero(F.sum(F.col("price").cast("decimal(18,4)"))).alias("order_rev")


def best_orders(orders: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``order_rev`` (ties: smaller order id)."""
    best = top_k(orders.select("order_id", "order_rev"), [desc("order_rev"), asc("order_id")], k)
    return best.withColumn("order_rev", F.col("order_rev").cast("double"))


def top_orders(lines: DataFrame, menu: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` orders with the highest spend."""
    priced = lines_with_menu(lines.select("order_id", "item_id"), menu)
    return best_orders(priced.groupBy("order_id").agg(spend()), k)


def _lines_of(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of a few chosen orders, which are few enough to broadcast."""
    return lines.join(F.broadcast(orders.select("order_id")), "order_id", "left_semi")


def top_spend_orders(lines: DataFrame, menu: DataFrame, k: int = 5) -> DataFrame:
    """The top ``k`` orders with date, smallest time text and the item and
    category lists of all their lines in line order (nulls kept, so the two
    lists stay aligned)."""
    best = top_orders(lines, menu, k)
    detail = lines_with_menu(_lines_of(lines, best), menu).groupBy("order_id").agg(
        F.min(parse_date("order_date", ORDER_DATE_FORMAT)).alias("order_date"),
        F.min("order_time").alias("order_time"),
        ordered_list(F.col("item_name"), [F.col("order_details_id")]).alias("items_ordered"),
        ordered_list(F.col("category"), [F.col("order_details_id")]).alias("category_ordered"),
    )
    return F.broadcast(best).join(detail, "order_id").select(
        "order_id", "order_rev", "order_date", "order_time", "items_ordered", "category_ordered"
    )


def top_order_lines(lines: DataFrame, menu: DataFrame, order_id: int | None = None) -> DataFrame:
    """All lines of one order (by default the highest-spend one) with menu attributes."""
    if order_id is None:
        chosen = top_orders(lines, menu, 1)
        picked = _lines_of(lines, chosen)
    else:
        picked = lines.filter(F.col("order_id") == F.lit(order_id))
    return lines_with_menu(picked, menu).select(
        "order_details_id", "order_id",
        parse_date("order_date", ORDER_DATE_FORMAT).alias("order_date"),
        "order_time", "item_id", "item_name", "category", "price",
    )


def top_orders_category_spend(lines: DataFrame, menu: DataFrame, k: int = 5) -> DataFrame:
    """Spend and lines per category over the lines of the top ``k`` orders."""
    picked = lines_with_menu(_lines_of(lines, top_orders(lines, menu, k)), menu)
    return picked.groupBy("category").agg(
        coalesce_zero(F.sum("price")).alias("spend"), rows().alias("count")
    )


def top_orders_breakdown(lines: DataFrame, menu: DataFrame, k: int = 5) -> DataFrame:
    """Spend and lines per top order and category."""
    picked = lines_with_menu(_lines_of(lines, top_orders(lines, menu, k)), menu)
    return picked.groupBy("order_id", "category").agg(
        coalesce_zero(F.sum("price")).alias("spend"), rows().alias("count")
    )


# ---------------------------------------------------------------- runners


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "menu_items")


def run_menu_profile(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    return menu_profile(read_table(spark, data_dir, "menu_items"), category)


def run_menu_price_extremes(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    return menu_price_extremes(read_table(spark, data_dir, "menu_items"), category)


def run_menu_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_category_summary(read_table(spark, data_dir, "menu_items"))


def run_order_log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_log_overview(read_table(spark, data_dir, "order_lines"))


def run_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_sizes(read_table(spark, data_dir, "order_lines"))


def run_basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_size_profile(read_table(spark, data_dir, "order_lines"))


def run_large_baskets(spark: SparkSession, data_dir: str, above: int = 12) -> DataFrame:
    return large_baskets(read_table(spark, data_dir, "order_lines"), above)


def run_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_popularity(*_inputs(spark, data_dir))


def run_category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_popularity(*_inputs(spark, data_dir))


def run_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_hour(*_inputs(spark, data_dir))


def run_top_spend_orders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_spend_orders(*_inputs(spark, data_dir), k)


def run_top_order_lines(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    return top_order_lines(*_inputs(spark, data_dir), order_id)


def run_top_orders_category_spend(
    spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """The table for the top ``k`` orders; that for the single top order is
    written to ``<out_dir>/top_order_category_spend`` beside it."""
    lines, menu = _inputs(spark, data_dir)
    folder = out_dir or fresh_dir(spark, "top_orders_category_spend")
    top_orders_category_spend(lines, menu, 1).write.parquet(f"{folder}/top_order_category_spend")
    return top_orders_category_spend(lines, menu, k)


def run_top_orders_breakdown(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_orders_breakdown(*_inputs(spark, data_dir), k)


def order_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The whole restaurant job.

    Reads the order lines three times: for one row per order, for the lines per
    item, and for the lines of the ``k`` orders that spent most. The menu
    summary, order-log check, basket sizes, item and category popularity and
    the top-order tables are derived from those and written under ``out_dir``
    (a new folder under the shared folder by default). An order date that does
    not parse fails the job. Returns the top-spend orders read back.
    """
    out = out_dir or fresh_dir(spark, "restaurant_order_report")
    lines, menu = _inputs(spark, data_dir)
    write_tables({"orders": order_log(lines_with_menu(lines, menu), spend()), "item_counts": item_counts(lines)}, out)
    orders, counts = spark.read.parquet(f"{out}/orders"), spark.read.parquet(f"{out}/item_counts")
    _lines_of(lines, best_orders(orders, k)).write.parquet(f"{out}/top_lines")
    top_lines = spark.read.parquet(f"{out}/top_lines")
    tables = {
        "menu_category_summary": menu_category_summary(menu),
        "order_log_overview": log_overview(orders),
        "basket_sizes": orders.select("order_id", "num_items"),
        "item_popularity": popular_items(counts, menu),
        "category_popularity": popular_categories(counts, menu),
        "top_orders_breakdown": top_orders_breakdown(top_lines, menu, k),
        "top_spend_orders": top_spend_orders(top_lines, menu, k),
    }
    write_tables(tables, out)
    return spark.read.parquet(f"{out}/top_spend_orders")


def run_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_report(spark, data_dir)


# ---------------------------------------------------------------- oracles

DATE_SQL = (
    "make_date(2000 + CAST(split_part(order_date, '/', 3) AS INTEGER), "
    "CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER))"
)
JOINED_SQL = """
SELECT l.*, m.item_name, m.category, m.price
FROM order_lines l LEFT JOIN menu_items m ON m.menu_item_id = l.item_id
"""

MENU_PROFILE_SQL = profile_sql("SELECT * FROM menu_items", MENU_COLUMNS, ["menu_item_id", "price"])

MENU_PRICE_EXTREMES_SQL = """
SELECT 'min' AS extreme, menu_item_id, item_name, category, price FROM menu_items
WHERE price = (SELECT min(price) FROM menu_items)
UNION ALL
SELECT 'max', menu_item_id, item_name, category, price FROM menu_items
WHERE price = (SELECT max(price) FROM menu_items)
"""

MENU_CATEGORY_SUMMARY_SQL = """
SELECT category, count(*) AS num_dish, avg(price) AS avg_price FROM menu_items GROUP BY category
"""

ORDER_LOG_OVERVIEW_SQL = f"""
SELECT min({DATE_SQL}) AS first_date, max({DATE_SQL}) AS last_date,
       count(DISTINCT order_id) AS distinct_orders, count(*) AS line_count,
       count(*) - count(order_date) AS null_order_date, count(*) - count(order_time) AS null_order_time,
       count(*) - count(item_id) AS null_item_id
FROM order_lines
"""

BASKET_SIZES_SQL = "SELECT order_id, count(*) AS num_items FROM order_lines GROUP BY order_id"

BASKET_SIZE_PROFILE_SQL = (
    "SELECT count, mean, std, min, q25, q50, q75, max FROM ("
    + profile_sql(BASKET_SIZES_SQL, ["num_items"], ["num_items"])
    + ") p"
)

LARGE_BASKETS_SQL = f"SELECT * FROM ({BASKET_SIZES_SQL}) b WHERE num_items > 12"

ITEM_POPULARITY_SQL = f"""
SELECT item_name, count(*) AS item_freq, min(category) AS category FROM ({JOINED_SQL}) j GROUP BY item_name
"""

CATEGORY_POPULARITY_SQL = f"""
SELECT category, count(*) AS category_freq FROM ({JOINED_SQL}) j GROUP BY category
"""

TOP_IDS_SQL = f"""
SELECT order_id, CAST(exact AS DOUBLE) AS order_rev FROM (
  SELECT order_id, coalesce(sum(CAST(price AS DECIMAL(18, 4))), 0) AS exact FROM ({JOINED_SQL}) j GROUP BY order_id
) s ORDER BY exact DESC, order_id ASC LIMIT {{k}}
"""


def _top_spend_sql(k: int) -> str:
    return f"""
SELECT t.order_id, t.order_rev, min({DATE_SQL}) AS order_date, min(j.order_time) AS order_time,
       list(j.item_name ORDER BY j.order_details_id) AS items_ordered,
       list(j.category ORDER BY j.order_details_id) AS category_ordered
FROM ({TOP_IDS_SQL.format(k=k)}) t JOIN ({JOINED_SQL}) j ON j.order_id = t.order_id
GROUP BY t.order_id, t.order_rev
"""


TOP_SPEND_ORDERS_SQL = _top_spend_sql(5)
RESTAURANT_ORDER_REPORT_SQL = TOP_SPEND_ORDERS_SQL

TOP_ORDER_LINES_SQL = f"""
SELECT j.order_details_id, j.order_id, {DATE_SQL} AS order_date, j.order_time, j.item_id,
       j.item_name, j.category, j.price
FROM ({JOINED_SQL}) j WHERE j.order_id = (SELECT order_id FROM ({TOP_IDS_SQL.format(k=1)}) t)
"""

TOP_ORDERS_CATEGORY_SPEND_SQL = f"""
SELECT category, coalesce(sum(price), 0) AS spend, count(*) AS count
FROM ({JOINED_SQL}) j WHERE order_id IN (SELECT order_id FROM ({TOP_IDS_SQL.format(k=5)}) t)
GROUP BY category
"""

TOP_ORDERS_BREAKDOWN_SQL = f"""
SELECT order_id, category, coalesce(sum(price), 0) AS spend, count(*) AS count
FROM ({JOINED_SQL}) j WHERE order_id IN (SELECT order_id FROM ({TOP_IDS_SQL.format(k=5)}) t)
GROUP BY order_id, category
"""

ORDERS_BY_HOUR_SQL = f"""
SELECT CAST(hour(strptime(order_time, '%I:%M:%S %p')) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders, count(*) AS lines, coalesce(sum(price), 0) AS revenue
FROM ({JOINED_SQL}) j GROUP BY 1
"""
