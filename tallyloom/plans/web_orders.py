"""Web orders: JSON line items flattened to rows, channel totals, product
trends and promotion matching.

``line_items`` holds a JSON array of ``{product: {product_name,
product_price}, quantity}``. Text that is not a JSON array of such objects
(cut-off text, a bare object, scalars) is set aside in a quarantine table
instead of turning into silent nulls; a null or empty array keeps its order as
one row with null item fields.

Promotions are inclusive date spans. Orders are matched to spans with the
binned interval join of ``operators.joins`` (no nested-loop join), so the work
grows with the number of orders, not with orders x spans.

Money sums are taken over exact decimals (price rounded to 6 places x
quantity) and cast to double at the end, so totals do not depend on the order
in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import coalesce_zero, month_start, pct_change, safe_ratio
from tallyloom.functions.json import LINE_ITEM, decode_array
from tallyloom.operators.aggregates import rows
from tallyloom.operators.joins import interval_join
from tallyloom.operators.series import lag_diff
from tallyloom.session import fresh_dir, write_tables
from tallyloom.sources import read_table

FLAT_COLUMNS = [
    "order_id", "order_date", "fulfillment", "product_name", "product_price", "quantity", "sales",
]


def exact_sales() -> F.Column:
    """Line sales as an exact decimal (null if price or quantity is null)."""
    return F.col("product_price").cast("decimal(20,6)") * F.col("quantity")


def decode_orders(web_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(decoded, quarantine)``: valid orders with a parsed ``items`` array,
    and invalid orders with their original text."""
    parsed, valid = decode_array(F.col("line_items"), LINE_ITEM)
    tagged = web_orders.withColumns({"items": parsed, "__valid": valid})
    quarantine = tagged.filter(~F.col("__valid")).select(
        "order_id", "order_date", "fulfillment", "line_items"
    )
    decoded = tagged.filter(F.col("__valid")).drop("__valid", "line_items")
    return decoded, quarantine


def flatten(web_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, quarantine)``: one row per line item (repeated order rows give
    repeated lines), ``sales = product_price x quantity``."""
    decoded, quarantine = decode_orders(web_orders)
    lines = decoded.select(
        "order_id", "order_date", "fulfillment", F.explode_outer("items").alias("item")
    ).select(
        "order_id", "order_date", "fulfillment",
        F.col("item.product.product_name").alias("product_name"),
        F.col("item.product.product_price").alias("product_price"),
        F.col("item.quantity").alias("quantity"),
    ).withColumn("sales", F.col("product_price") * F.col("quantity"))
    return lines.select(*FLAT_COLUMNS), quarantine


def channel_sales_total(lines: DataFrame, channel: str = "Online") -> DataFrame:
    """One row: total sales of lines whose fulfilment equals ``channel``
    exactly (case and spaces matter); 0 if none."""
    picked = lines.filter(F.col("fulfillment") == F.lit(channel))
    return picked.agg(coalesce_zero(F.sum(exact_sales())).cast("double").alias("total_sales"))


def product_monthly_sales_change(lines: DataFrame) -> DataFrame:
    """Monthly sales per product and the change from the product's previous
    month with sales (missing months are skipped, first month null)."""
    monthly = (
        lines.filter(F.col("product_name").isNotNull())
        .groupBy(
            "product_name", F.year("order_date").alias("year"), F.month("order_date").alias("month")
        )
        .agg(coalesce_zero(F.sum(exact_sales())).alias("sales_exact"))
    )
    diff = lag_diff("sales_exact", ["product_name"], ["year", "month"])
    return monthly.select(
        "product_name", "year", "month",
        F.col("sales_exact").cast("double").alias("monthly_sales"),
        diff.cast("double").alias("mom_sales_diff"),
    )


def products_distinct_approx(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct product names per month (HyperLogLog++, merged
    map-side) with the exact line count."""
    named = lines.filter(F.col("product_name").isNotNull())
    return named.groupBy(month_start("order_date").alias("month_start")).agg(
        F.approx_count_distinct("product_name", rsd).alias("distinct_products"),
        rows().alias("lines"),
    )


def _spans(promotions: DataFrame) -> DataFrame:
    return promotions.select("promo_id", "start_date", "end_date")


def promo_tagged_orders(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Every order row with each promotion covering its date, or once with a
    null ``promo_id`` when none does."""
    pts = orders.select("order_id", "order_date", "fulfillment")
    return interval_join(pts, _spans(promotions), "order_date", "start_date", "end_date", "left").select(
        "order_id", "order_date", "fulfillment", "promo_id"
    )


def promo_order_matches(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    pts = orders.select("order_id", "order_date")
    return interval_join(pts, _spans(promotions), "order_date", "start_date", "end_date").select(
        "order_id", "order_date", "promo_id"
    )


def promo_missed_orders(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """One row: non-null counts of order columns over orders in no promotion;
    ``promo_id`` is 0 by construction."""
    pts = orders.select("order_id", "order_date", "fulfillment")
    missed = interval_join(pts, _spans(promotions), "order_date", "start_date", "end_date", "left_anti")
    return missed.agg(
        F.count("order_id").alias("order_id"),
        F.count("order_date").alias("order_date"),
        F.count("fulfillment").alias("fulfillment"),
        F.lit(0).cast("long").alias("promo_id"),
    )


def promo_sales_summary(orders: DataFrame, promotions: DataFrame, lines: DataFrame) -> DataFrame:
    """Per promotion (including those with no orders): distinct orders placed
    in its span and total sales of their flattened lines."""
    spans = _spans(promotions)
    order_counts = (
        interval_join(orders.select("order_id", "order_date"), spans, "order_date", "start_date", "end_date")
        .groupBy("promo_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    sales = (
        interval_join(
            lines.select("order_date", exact_sales().alias("s")), spans,
            "order_date", "start_date", "end_date",
        )
        .groupBy("promo_id")
        .agg(F.sum("s").alias("s"))
    )
    return (
        promotions.select("promo_id", "promo_name", "start_date", "end_date")
        .join(order_counts, "promo_id", "left")
        .join(sales, "promo_id", "left")
        .select(
            "promo_id", "promo_name", "start_date", "end_date",
            coalesce_zero(F.col("orders")).cast("long").alias("orders"),
            coalesce_zero(F.col("s")).cast("double").alias("sales"),
        )
    )


def promo_lift(orders: DataFrame, promotions: DataFrame, lines: DataFrame) -> DataFrame:
    """Per promotion: its days within the period of ``orders``, their sales and
    sales a day, and the lift over a day without any promotion.

    Lines are summed to one exact figure a day first; promotions are then
    matched with the days of the calendar, so days without orders count.
    """
    period = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    daily = lines.groupBy("order_date").agg(F.sum(exact_sales()).alias("s"))
    days = period.select(F.explode(F.sequence("lo", "hi")).alias("order_date")).join(daily, "order_date", "left")
    matched = interval_join(days, _spans(promotions), "order_date", "start_date", "end_date", "left")
    per = matched.groupBy("promo_id").agg(
        rows().alias("days"), coalesce_zero(F.sum("s")).cast("double").alias("sales")
    )
    # Days in no promotion are the one row without a promotion, which survives the full join.
    free = F.max(F.when(F.col("promo_id").isNull(), safe_ratio("sales", "days"))).over(Window.partitionBy())
    found = promotions.select("promo_id", "promo_name").join(per, "promo_id", "full").withColumn("normal_per_day", free)
    return found.filter("promo_id is not null").select(
        "promo_id", "promo_name",
        coalesce_zero("days").alias("days"), coalesce_zero("sales").cast("double").alias("sales"),
        safe_ratio("sales", "days").alias("sales_per_day"), "normal_per_day",
        pct_change(safe_ratio("sales", "days"), "normal_per_day").alias("lift"),
    )


# ---------------------------------------------------------------- runners


def _orders(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "web_orders")


def _lines(spark, data_dir) -> DataFrame:
    return flatten(_orders(spark, data_dir))[0]


def flatten_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read web orders with the declared schema, write invalid orders (with
    their text) to ``quarantine`` and the flattened lines to ``lines`` under
    ``out_dir`` (a new folder under the shared folder by default); return the
    lines read back from their table."""
    out = out_dir or fresh_dir(spark, "web_orders_flatten")
    lines, quarantine = flatten(_orders(spark, data_dir))
    write_tables({"lines": lines, "quarantine": quarantine}, out)
    return spark.read.parquet(f"{out}/lines")


def promo_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole promotion job: writes invalid orders to ``quarantine``, the
    flattened ``lines``, the ``tagged_orders`` and the ``promotions`` table with
    each promotion's lift under ``out_dir`` (a new folder under the shared
    folder by default); returns the promotions read back from their table."""
    out = out_dir or fresh_dir(spark, "web_promo_report")
    lines = flatten_job(spark, data_dir, out)
    promotions = read_table(spark, data_dir, "promotions")
    promo_tagged_orders(_orders(spark, data_dir), promotions).write.parquet(f"{out}/tagged_orders")
    tagged = spark.read.parquet(f"{out}/tagged_orders")
    promo_lift(tagged, promotions, lines).write.parquet(f"{out}/promotions")
    return spark.read.parquet(f"{out}/promotions")


def run_promo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_report(spark, data_dir)


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, however rare.

    A basket is an order with its distinct product names. ``share_a`` and
    ``share_b`` are the parts of each product's baskets that hold both; ``lift``
    says how much oftener the pair occurs than it would by chance. Baskets are
    built with one shuffle and kept in the shared folder for the three counts.
    """
    named = lines.filter(F.col("product_name").isNotNull())
    baskets = named.groupBy("order_id").agg(F.array_sort(F.collect_set("product_name")).alias("names")).checkpoint()
    total = baskets.count()
    first = baskets.select("names", F.posexplode("names").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(rows().alias("orders"))
    single = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(rows().alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("name").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    both = F.col("orders").cast("double")
    return pairs.select(
        "product_a", "product_b", "orders",
        (both / F.col("n_a")).alias("share_a"), (both / F.col("n_b")).alias("share_b"),
        (both * F.lit(total) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def run_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(flatten(read_table(spark, data_dir, "web_orders"))[0])


def run_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir)


def run_online_sales_total(spark: SparkSession, data_dir: str, channel: str = "Online") -> DataFrame:
    return channel_sales_total(_lines(spark, data_dir), channel)


def run_product_monthly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_monthly_sales_change(_lines(spark, data_dir))


def run_products_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_distinct_approx(_lines(spark, data_dir))


def _promos(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "promotions")


def run_promo_tagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_tagged_orders(_orders(spark, data_dir), _promos(spark, data_dir))


def run_promo_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_order_matches(_orders(spark, data_dir), _promos(spark, data_dir))


def run_promo_missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_missed_orders(_orders(spark, data_dir), _promos(spark, data_dir))


def run_promo_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    return promo_sales_summary(orders, _promos(spark, data_dir), flatten(orders)[0])


# ---------------------------------------------------------------- oracles

JSON_TYPE = '[{"product": {"product_name": "VARCHAR", "product_price": "DOUBLE"}, "quantity": "BIGINT"}]'

FLAT_SQL = f"""
WITH typed AS (
  SELECT *, json_type(CASE WHEN json_valid(line_items) THEN line_items END) AS jt FROM web_orders
), arrays AS (
  SELECT *, CASE WHEN jt = 'ARRAY' THEN line_items END AS arr FROM typed
), valid AS (
  SELECT order_id, order_date, fulfillment, from_json(arr, '{JSON_TYPE}') AS items
  FROM arrays
  WHERE line_items IS NULL
     OR (arr IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS e(x)
                         WHERE json_type(x) NOT IN ('OBJECT', 'NULL')))
), items AS (
  SELECT order_id, order_date, fulfillment,
         CASE WHEN items IS NULL OR len(items) = 0 THEN [NULL] ELSE items END AS items
  FROM valid
), lines AS (
  SELECT order_id, order_date, fulfillment, unnest(items) AS item FROM items
)
SELECT order_id, order_date, fulfillment, item.product.product_name AS product_name,
       item.product.product_price AS product_price, item.quantity AS quantity,
       item.product.product_price * item.quantity AS sales
FROM lines
"""

WEB_ORDERS_FLATTEN_SQL = FLAT_SQL

ONLINE_SALES_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(CAST(product_price AS DECIMAL(20,6)) * quantity), 0) AS DOUBLE) AS total_sales
FROM ({FLAT_SQL}) f WHERE fulfillment = 'Online'
"""

PRODUCT_MONTHLY_SALES_CHANGE_SQL = f"""
WITH monthly AS (
  SELECT product_name, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         coalesce(sum(CAST(product_price AS DECIMAL(20,6)) * quantity), 0) AS sales
  FROM ({FLAT_SQL}) f WHERE product_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT product_name, year, month, CAST(sales AS DOUBLE) AS monthly_sales,
       CAST(sales - lag(sales) OVER (PARTITION BY product_name ORDER BY year, month) AS DOUBLE) AS mom_sales_diff
FROM monthly
"""

PROMO_TAGGED_ORDERS_SQL = """
SELECT o.order_id, o.order_date, o.fulfillment, p.promo_id
FROM web_orders o LEFT JOIN promotions p ON o.order_date BETWEEN p.start_date AND p.end_date
"""

PROMO_ORDER_MATCHES_SQL = """
SELECT o.order_id, o.order_date, p.promo_id
FROM web_orders o JOIN promotions p ON o.order_date BETWEEN p.start_date AND p.end_date
"""

PROMO_MISSED_ORDERS_SQL = """
SELECT count(order_id) AS order_id, count(order_date) AS order_date, count(fulfillment) AS fulfillment,
       CAST(0 AS BIGINT) AS promo_id
FROM web_orders o
WHERE NOT EXISTS (SELECT 1 FROM promotions p WHERE o.order_date BETWEEN p.start_date AND p.end_date)
"""

PROMO_SALES_SUMMARY_SQL = f"""
SELECT p.promo_id, p.promo_name, p.start_date, p.end_date,
       (SELECT count(DISTINCT o.order_id) FROM web_orders o
         WHERE o.order_date BETWEEN p.start_date AND p.end_date) AS orders,
       (SELECT CAST(coalesce(sum(CAST(f.product_price AS DECIMAL(20,6)) * f.quantity), 0) AS DOUBLE)
          FROM ({FLAT_SQL}) f WHERE f.order_date BETWEEN p.start_date AND p.end_date) AS sales
FROM promotions p
"""

WEB_PROMO_REPORT_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(min(order_date)::TIMESTAMP, max(order_date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS d
  FROM web_orders
), daily AS (
  SELECT d, coalesce((SELECT sum(CAST(f.product_price AS DECIMAL(20,6)) * f.quantity) FROM ({FLAT_SQL}) f WHERE f.order_date = d), 0) AS s
  FROM days
), free AS (
  SELECT CAST(sum(s) AS DOUBLE) / count(*) AS normal FROM daily
  WHERE NOT EXISTS (SELECT 1 FROM promotions p WHERE d BETWEEN p.start_date AND p.end_date)
), per AS (
  SELECT p.promo_id, p.promo_name, count(d) AS days, CAST(coalesce(sum(s), 0) AS DOUBLE) AS sales
  FROM promotions p LEFT JOIN daily ON d BETWEEN p.start_date AND p.end_date GROUP BY ALL
)
SELECT per.*, sales / nullif(days, 0) AS sales_per_day, normal AS normal_per_day,
       sales / nullif(days, 0) / nullif(normal, 0) - 1 AS lift
FROM per CROSS JOIN free
"""

WEB_PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT order_id, product_name AS p FROM ({WEB_ORDERS_FLATTEN_SQL}) WHERE product_name IS NOT NULL),
single AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.p < b.p GROUP BY ALL
)
SELECT product_a, product_b, orders, orders / a.n AS share_a, orders / b.n AS share_b,
       orders * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.p = product_a JOIN single b ON b.p = product_b
"""
