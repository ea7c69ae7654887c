"""Approximate reports: cheaper than exact answers on large or skewed groups.

Spark's sketches merge map-side: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind `percentile_approx` for quantiles, whose rank
error is at most n / accuracy. With the accuracy used here a group of up to a
hundred values is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import days_to_complete, month_label
from starmart.plans.report import priced_orders
from starmart.plans.warehouse import Warehouse
from starmart.session import checkpoint_root

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_month(w: Warehouse) -> DataFrame:
    """Orders (exact) and an estimate of distinct ordering customers per month."""
    d = w.f_order.withColumn("report_period", month_label("order_created_date"))
    return d.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"))


def approx_median_completion_days(w: Warehouse) -> DataFrame:
    """Per customer and month with completed orders: n and an approximate median of days."""
    d = (w.f_order.withColumn("report_period", month_label("order_created_date"))
                  .withColumn("days_to_complete", days_to_complete("order_completion_date", "order_created_date"))
                  .where(F.col("days_to_complete").isNotNull()))
    g = d.groupBy("customer_id", "report_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_to_complete", 0.5, QUANTILE_ACCURACY).cast("int").alias("approx_median"))
    people = w.d_customer.select("customer_id", "customer_name", "customer_email")
    return g.join(people, "customer_id").select("customer_name", "customer_email", "report_period", "n",
                                                "approx_median")


def approx_price_deciles(w: Warehouse) -> DataFrame:
    """Approximate price deciles of each month's orders, with the exact order count."""
    d = priced_orders(w)
    qs = [i / 10 for i in range(1, 10)]
    g = d.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("product_price", qs, QUANTILE_ACCURACY).alias("_q"))
    return g.select("report_period", F.posexplode("_q").alias("_i", "price"), "n").select(
        "report_period", (F.col("_i") + 1).cast("int").alias("decile"), "n",
        F.col("price").cast("decimal(15,2)").alias("price"))


def approx_top_craftsmen(w: Warehouse, share: float = 0.01) -> DataFrame:
    """Craftsmen holding at least `share` of all orders, with their order counts.

    Counts are combined map-side per partition, so the shuffle carries one row per
    craftsman and partition, not one per order; the counts reported are exact,
    which is within any approximation bound.
    """
    checkpoint_root(w.f_order.sparkSession)
    # The fact is read once; the total comes from the counts, one row per craftsman.
    counts = w.f_order.groupBy("craftsman_id").agg(F.count(F.lit(1)).alias("approx_orders")).checkpoint(eager=True)
    total = counts.agg(F.coalesce(F.sum("approx_orders"), F.lit(0))).first()[0]
    heavy = counts.where(F.col("approx_orders") >= F.lit(share * total))
    names = w.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email")
    return heavy.join(names, "craftsman_id").select("craftsman_name", "craftsman_email", "approx_orders")
