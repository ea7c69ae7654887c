"""The monthly customer report.

Per customer and month of order creation: 90% of the summed price as the
customer's expenses, the platform's 10% rounded to a whole unit, order count,
exact mean price, exact median days to completion, status counts and the
customer's favourite craftsman over all months.

Metrics are aggregated on member ids first and only then joined to the customer
dimension for names, so the joins see one row per customer-month, not per order.
The median is Spark's exact `percentile`, whose buffer holds one counter per
distinct day count, so even a very large customer needs little memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import (
    customer_expenses, days_to_complete, mean_half_up, median_days, month_label, platform_money,
    status_counts,
)
from starmart.operators.ids import assign_ids
from starmart.plans.erasure import is_erased
from starmart.plans.warehouse import Warehouse
from starmart.schemas import MART_COLS, MART_SCHEMA

REPORT_ID_ORDER = ("report_period", "customer_id")


def dated_orders(fact: DataFrame) -> DataFrame:
    """Fact rows with their days to completion and report month; no join."""
    return (fact.withColumn("days_to_complete", days_to_complete("order_completion_date", "order_created_date"))
                .withColumn("report_period", month_label("order_created_date")))


def priced_orders(w: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the product price, days to completion and report month."""
    f = fact if fact is not None else w.f_order
    return dated_orders(f.join(w.d_product.select("product_id", "product_price"), "product_id", "inner"))


def monthly_metrics(orders: DataFrame, by=("customer_id",)) -> DataFrame:
    """Spend, platform share, counts, mean and median per `by` and report month.

    Decimals keep a wide type here; `to_mart_types` narrows them after the
    constraint check, so an overflow is reported instead of raised mid-write.
    """
    agg = orders.groupBy(*by, "report_period").agg(
        F.sum("product_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("count_order"),
        median_days("days_to_complete").alias("_median"),
        *status_counts("order_status"),
    )
    return agg.select(
        *by, "report_period",
        customer_expenses("_price_sum", "decimal(38,2)").alias("customer_expenses"),
        platform_money("_price_sum").alias("platform_money"),
        "count_order",
        mean_half_up("_price_sum", "count_order", 2, 38).alias("avg_price_order"),
        F.col("_median").cast("decimal(38,1)").alias("median_time_order_completed"),
        "count_order_created", "count_order_in_progress", "count_order_delivery",
        "count_order_done", "count_order_not_done",
    )


def craftsman_order_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per customer and craftsman member, across all months and statuses."""
    return fact.groupBy("customer_id", "craftsman_id").agg(F.count(F.lit(1)).alias("orders"))


def top_craftsman(fact: DataFrame, d_craftsman: DataFrame) -> DataFrame:
    """Each customer's favourite craftsman: most fact rows, ties to the smallest name.

    Counts are reduced per (customer, craftsman) before names are joined, and the
    pick is a map-side `min` over (-count, name, email, id), never a sorted window.
    """
    counts = craftsman_order_counts(fact).join(
        d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email"), "craftsman_id", "inner")
    pick = F.struct((-F.col("orders")).alias("neg"), "craftsman_name", "craftsman_email", "craftsman_id")
    best = counts.groupBy("customer_id").agg(F.min(pick).alias("_b"))
    return best.select(
        "customer_id",
        F.col("_b.craftsman_name").alias("top_master"),
        (-F.col("_b.neg")).alias("top_count"),
    )


def report_rows(w: Warehouse, fact: DataFrame | None = None, top_fact: DataFrame | None = None) -> DataFrame:
    """Report rows (without `id`) for the customers of `fact` (default: all).

    `top_fact` chooses which orders the favourite craftsman is counted over; by
    default the same orders as the metrics, i.e. the customers' whole history.
    Customers erased on request have no rows.
    """
    f = fact if fact is not None else w.f_order
    metrics = monthly_metrics(priced_orders(w, f))
    top = top_craftsman(top_fact if top_fact is not None else f, w.d_craftsman)
    people = w.d_customer.where(~is_erased()).select("customer_id", "customer_name", "customer_address",
                                 "customer_birthday", "customer_email")
    rows = metrics.join(top, "customer_id", "left").join(people, "customer_id", "inner")
    return rows.select(*[c for c in MART_COLS if c != "id"])


def to_mart_types(rows: DataFrame) -> DataFrame:
    """Cast report rows to the mart's declared column types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields
                         if f.name in rows.columns])


def latest_month(rows: DataFrame) -> DataFrame:
    """One row per customer: its row with the greatest report month."""
    others = [c for c in rows.columns if c not in ("customer_id", "report_period")]
    best = rows.groupBy("customer_id").agg(F.max(F.struct("report_period", *others)).alias("_r"))
    return best.select("customer_id", *[F.col(f"_r.{c}").alias(c) for c in ["report_period"] + others])


def customer_report(w: Warehouse) -> DataFrame:
    """The whole report, ids numbered by month then customer id."""
    rows = to_mart_types(report_rows(w))
    return assign_ids(rows, REPORT_ID_ORDER, "id").select(*MART_COLS)
