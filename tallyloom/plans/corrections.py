"""A monthly sales table that stays right when sales are corrected later.

The table is written once from all sales. A delivery of corrections then only
adds what it changes: the old form of each sale is taken out of its month, the new
form is added to its own, and the months concerned get a new row. Other months
stay as they were written.

The store also keeps the last correction of every sale. A correction that comes
again finds the sale in its new form already and changes nothing, whether it is
repeated within a delivery or in a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import coalesce_zero, month_start
from tallyloom.operators.joins import lookup
from tallyloom.plans.retail import product_dim
from tallyloom.streaming.sinks import batch_writer, latest_per_key

SALE = ["sale_id", "date", "product_id", "units"]
SUMS = ["orders", "revenue_exact", "profit_exact"]


def _monthly(sales: DataFrame, products: DataFrame, sign: str) -> DataFrame:
    """Signed orders and exact money per month; unknown products bring no money."""
    priced = lookup(sales, product_dim(products), "product_id", "product_id", ["price_exact", "cost_exact"])
    units = F.col(sign) * F.col("units")
    return priced.groupBy(month_start("date").alias("start_month")).agg(
        F.sum(sign).alias("orders"),
        coalesce_zero(F.sum(F.col("price_exact") * units)).cast("decimal(38,4)").alias("revenue_exact"),
        coalesce_zero(F.sum((F.col("price_exact") - F.col("cost_exact")) * units)).cast("decimal(38,4)").alias("profit_exact"),
    )


def write_months(sales: DataFrame, products: DataFrame, store: str) -> None:
    """Make the monthly table in the folder ``store``; equal sale ids are copies."""
    once = sales.select(*SALE).dropDuplicates(["sale_id"]).withColumn("sign", F.lit(1).cast("long"))
    batch_writer(f"{store}/months")(_monthly(once, products, "sign"), 0)


def merge_corrections(corrections: DataFrame, sales: DataFrame, products: DataFrame, store: str, delivery: int) -> None:
    """Merge the delivery with the number ``delivery`` (1, 2, ...) into the table.

    ``corrections`` has ``sale_id``, ``cancelled`` and the sale's new ``date`` and
    ``units``; those of unknown sales are ignored, and of several different ones
    for a sale the latest date counts, then the most units. A delivery that failed
    can be merged again under its number: it starts from what those before it left.
    """
    spark = corrections.sparkSession
    order = F.struct("cancelled", "date", "units")
    new = corrections.groupBy("sale_id").agg(F.max(order).alias("new"))
    now = sales.select(*SALE).join(new.select("sale_id"), "sale_id", "left_semi").dropDuplicates(["sale_id"])
    now = now.withColumn("cancelled", F.lit(False))
    if delivery > 1:
        known = latest_per_key(spark, f"{store}/corrected", ["sale_id"], before=delivery)
        changed = known.select("sale_id", F.struct("date", "units", "cancelled").alias("known"))
        current = F.coalesce("known", F.struct("date", "units", "cancelled"))
        now = now.join(changed, "sale_id", "left").withColumn("current", current)
        now = now.select("sale_id", "product_id", "current.*")
    pairs = now.join(new, "sale_id").checkpoint()
    old_form = pairs.filter("not cancelled").select(*SALE, F.lit(-1).cast("long").alias("sign"))
    new_form = pairs.filter("not new.cancelled").select("sale_id", "new.date", "product_id", "new.units", F.lit(1).cast("long").alias("sign"))
    change = _monthly(old_form.unionByName(new_form), products, "sign").filter("orders != 0 or revenue_exact != 0 or profit_exact != 0")
    # A few rows per month from here on.
    change = change.checkpoint()
    table = latest_per_key(spark, f"{store}/months", ["start_month"], before=delivery)
    merged = table.join(change.select("start_month"), "start_month", "left_semi").unionByName(change)
    merged = merged.groupBy("start_month").agg(*[F.sum(c).cast(table.schema[c].dataType).alias(c) for c in SUMS])
    batch_writer(f"{store}/months")(merged, delivery)
    batch_writer(f"{store}/corrected")(pairs.select("sale_id", "new.*"), delivery)


def months(spark: SparkSession, store: str) -> DataFrame:
    """The table as it stands: months with at least one sale."""
    return latest_per_key(spark, f"{store}/months", ["start_month"]).filter("orders > 0").select(
        "start_month", "orders",
        F.col("revenue_exact").cast("double").alias("revenue"), F.col("profit_exact").cast("double").alias("profit"),
    )
