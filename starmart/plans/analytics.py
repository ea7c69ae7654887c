"""Reports over the loaded warehouse beyond the customer mart.

They aggregate the fact on member ids and join names, types and prices to the few
rows that remain; only what needs a price per order joins the product first. Ranking inside a group uses map-side
aggregates or Spark's window group limit, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import (
    PLATFORM_RATE, customer_expenses, mean_half_up, median_days, platform_money,
)
from starmart.plans.report import dated_orders, monthly_metrics, priced_orders, top_craftsman
from starmart.plans.warehouse import Warehouse, order_details

CRAFTSMAN_KEY = ("craftsman_name", "craftsman_email")
CUSTOMER_KEY = ("customer_name", "customer_email")
PRODUCT_KEY = ("product_name", "product_description", "product_price")


def craftsman_monthly_report(w: Warehouse) -> DataFrame:
    """Per craftsman and month: revenue, 90% share, platform share, counts, median, favourite type."""
    monthly = priced_orders(w).groupBy("craftsman_id", "report_period").agg(
        F.sum("product_price").alias("revenue"),
        F.count(F.lit(1)).alias("count_order"),
        median_days("days_to_complete").alias("_median"),
        F.count_if(F.col("order_status") == "done").alias("count_order_done"),
        F.count_if(F.col("order_status").isNotNull() & (F.col("order_status") != "done")).alias("count_order_not_done"),
        F.count_distinct("customer_id").alias("count_customers"),
    )
    types = w.d_product.where(F.col("product_type").isNotNull()).select("product_id", "product_type")
    type_counts = (w.f_order.groupBy("craftsman_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
                    .join(types, "product_id")
                    .groupBy("craftsman_id", "product_type").agg(F.sum("n").alias("n")))
    top_type = (type_counts.groupBy("craftsman_id")
                .agg(F.min(F.struct((-F.col("n")).alias("neg"), "product_type")).alias("_t"))
                .select("craftsman_id", F.col("_t.product_type").alias("top_product_type")))
    names = w.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY)
    return (monthly.join(top_type, "craftsman_id", "left").join(names, "craftsman_id")
            .select(*CRAFTSMAN_KEY, "report_period",
                    F.col("revenue").cast("decimal(25,2)").alias("revenue"),
                    customer_expenses("revenue").alias("craftsman_money"),
                    platform_money("revenue").alias("platform_money"),
                    "count_order",
                    mean_half_up("revenue", "count_order").alias("avg_price_order"),
                    F.col("_median").cast("decimal(10,1)").alias("median_time_order_completed"),
                    "count_order_done", "count_order_not_done", "count_customers", "top_product_type"))


def product_type_monthly_revenue(w: Warehouse) -> DataFrame:
    """Revenue, orders and mean price per product type as stored (null its own group) and month."""
    sold = dated_orders(w.f_order).groupBy("product_id", "report_period").agg(F.count(F.lit(1)).alias("orders"))
    g = (sold.join(w.d_product.select("product_id", "product_type", "product_price"), "product_id")
             .groupBy("product_type", "report_period")
             .agg(F.sum(F.col("product_price") * F.col("orders")).cast("decimal(25,2)").alias("revenue"),
                  F.sum("orders").alias("orders")))
    return g.select("product_type", "report_period", "revenue", "orders", mean_half_up("revenue", "orders").alias("avg_price"))


def platform_revenue_by_month(w: Warehouse) -> DataFrame:
    """Gross order value and the exact 10% commission per month, with distinct counts."""
    g = priced_orders(w).groupBy("report_period").agg(
        F.sum("product_price").alias("gross"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("craftsman_id").alias("craftsmen"))
    return g.select("report_period", F.col("gross").cast("decimal(25,2)").alias("gross"),
                    (F.col("gross") * F.lit(PLATFORM_RATE)).cast("decimal(26,3)").alias("platform_money"),
                    "orders", "customers", "craftsmen")


def reported_orders_by_month(w: Warehouse, mart: DataFrame) -> DataFrame:
    """Per month, all orders and their gross value, beside the orders that the customer mart reports.

    The difference, `erased_orders`, are those of customers erased on request.
    """
    all_orders = priced_orders(w).groupBy("report_period").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_price").cast("decimal(25,2)").alias("gross"))
    reported = mart.groupBy("report_period").agg(F.sum("count_order").alias("_reported"))
    both = all_orders.join(reported, "report_period", "left").withColumn("report_orders", F.coalesce("_reported", F.lit(0).cast("long")))
    return both.select("report_period", "orders", "gross", "report_orders", (F.col("orders") - F.col("report_orders")).alias("erased_orders"))


def status_funnel_by_month(w: Warehouse) -> DataFrame:
    """Orders per month and status value as stored, with the share of the month."""
    g = dated_orders(w.f_order).groupBy("report_period", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("report_period")
    return g.select("report_period", "order_status", "orders",
                    (F.col("orders") / F.sum("orders").over(month)).cast("double").alias("share"))


def craftsman_completion_percentiles(w: Warehouse) -> DataFrame:
    """Exact quartiles and 90th percentile of days to completion per craftsman."""
    d = dated_orders(w.f_order).where(F.col("days_to_complete").isNotNull())
    g = d.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("days_to_complete", F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.9)])).alias("_p"))
    names = w.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY)
    return g.join(names, "craftsman_id").select(
        *CRAFTSMAN_KEY, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])


def top_products_by_revenue(w: Warehouse, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in each year of order creation."""
    d = priced_orders(w).withColumn("year", F.year("order_created_date"))
    g = d.groupBy("year", "product_id").agg(F.sum("product_price").alias("revenue"),
                                            F.count(F.lit(1)).alias("orders"))
    g = g.join(w.d_product.select("product_id", *PRODUCT_KEY), "product_id")
    rank = F.row_number().over(Window.partitionBy("year").orderBy(
        F.desc("revenue"), F.desc("orders"), *[F.asc(c) for c in PRODUCT_KEY]))
    return (g.withColumn("rank", rank).where(F.col("rank") <= k)
             .select("year", F.col("rank").cast("int").alias("rank"), *PRODUCT_KEY,
                     F.col("revenue").cast("decimal(25,2)").alias("revenue"), "orders"))


def top_craftsmen_per_month(w: Warehouse, k: int = 3) -> DataFrame:
    """The k craftsmen with most orders per month and their share of the month."""
    d = dated_orders(w.f_order)
    g = d.groupBy("report_period", "craftsman_id").agg(F.count(F.lit(1)).alias("orders"))
    g = g.join(w.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
    totals = d.groupBy("report_period").agg(F.count(F.lit(1)).alias("_month_orders"))
    # row_number with a rank filter becomes a window group limit: each task keeps
    # only its k best rows per month before the shuffle.
    rank = F.row_number().over(Window.partitionBy("report_period").orderBy(
        F.desc("orders"), *[F.asc(c) for c in CRAFTSMAN_KEY]))
    top = g.withColumn("rank", rank).where(F.col("rank") <= k)
    return (top.join(totals, "report_period")
               .select("report_period", F.col("rank").cast("int").alias("rank"), *CRAFTSMAN_KEY, "orders",
                       (F.col("orders") / F.col("_month_orders")).cast("double").alias("share")))


def customer_lifetime_summary(w: Warehouse) -> DataFrame:
    """Per customer over all time: spend, orders, active months, first and last order, favourite."""
    g = priced_orders(w).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_price").alias("_sum"),
        F.count_distinct("report_period").alias("active_months"),
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"))
    top = top_craftsman(w.f_order, w.d_craftsman)
    people = w.d_customer.select("customer_id", *CUSTOMER_KEY)
    return (g.join(top, "customer_id", "left").join(people, "customer_id")
             .select(*CUSTOMER_KEY, "orders", customer_expenses("_sum").alias("customer_expenses"),
                     platform_money("_sum").alias("platform_money"), "active_months",
                     "first_order_date", "last_order_date", "top_master"))


def _customer_months(w: Warehouse) -> DataFrame:
    """Distinct (customer, month index) pairs with a fact row; month index = year*12+month."""
    f = w.f_order
    return (f.select("customer_id", (F.year("order_created_date") * 12 + F.month("order_created_date") - 1)
                     .alias("m")).distinct())


def _label(m) -> F.Column:
    return F.format_string("%04d-%02d", (m / 12).cast("int"), (m % 12 + 1).cast("int"))


def customer_cohort_retention(w: Warehouse) -> DataFrame:
    """Of customers whose first order fell in a month, how many ordered k months later."""
    cm = _customer_months(w)
    first = cm.groupBy("customer_id").agg(F.min("m").alias("c"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (cm.join(first, "customer_id")
                .groupBy("c", (F.col("m") - F.col("c")).alias("months_after"))
                .agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "c")
                  .select(_label(F.col("c")).alias("cohort"), F.col("months_after").cast("int").alias("months_after"),
                          "cohort_size", "active",
                          (F.col("active") / F.col("cohort_size")).cast("double").alias("retention")))


def repeat_customer_rate(w: Warehouse) -> DataFrame:
    """Per month, the share of ordering customers who had ordered in an earlier month."""
    cm = _customer_months(w)
    first = cm.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    g = (cm.join(first, "customer_id")
           .groupBy("m").agg(F.count(F.lit(1)).alias("customers"),
                             F.count_if(F.col("m") > F.col("first_m")).alias("returning")))
    return g.select(_label(F.col("m")).alias("report_period"), "customers", "returning",
                    (F.col("returning") / F.col("customers")).cast("double").alias("rate"))


def craftsman_customer_share(w: Warehouse) -> DataFrame:
    """Per craftsman: orders, distinct customers and the share of its largest customer."""
    pair = w.f_order.groupBy("craftsman_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    g = pair.groupBy("craftsman_id").agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("customers"),
                                         F.max("n").alias("top_customer_orders"))
    return (g.join(w.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
             .select(*CRAFTSMAN_KEY, F.col("orders").cast("bigint").alias("orders"), "customers",
                     "top_customer_orders",
                     (F.col("top_customer_orders") / F.col("orders")).cast("double").alias("top_share")))


def backdated_orders(w: Warehouse, before_year: int = 2022) -> DataFrame:
    """Fact rows created before the main reporting span, per year."""
    f = w.f_order.where(F.col("order_created_date") < F.lit(f"{before_year}-01-01").cast("date"))
    f = f.join(w.d_product.select("product_id", "product_price"), "product_id")
    return (f.groupBy(F.year("order_created_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                  F.sum("product_price").cast("decimal(25,2)").alias("revenue")))


def negative_duration_orders(w: Warehouse) -> DataFrame:
    """Fact rows completed before they were created."""
    d = order_details(w).where(F.col("days_to_complete") < 0)
    return d.select(*CRAFTSMAN_KEY, *PRODUCT_KEY, *CUSTOMER_KEY, "order_created_date",
                    "order_completion_date", "order_status", "days_to_complete")


def month_over_month_customer_spend(w: Warehouse) -> DataFrame:
    """Each customer-month's expenses beside those of the customer's previous active month."""
    spend = priced_orders(w).groupBy("customer_id", "report_period").agg(
        customer_expenses(F.sum("product_price")).alias("customer_expenses"))
    prev = Window.partitionBy("customer_id").orderBy("report_period")
    spend = spend.withColumns({"prev_period": F.lag("report_period").over(prev),
                               "prev_expenses": F.lag("customer_expenses").over(prev)})
    return spend.join(w.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id").select(
        *CUSTOMER_KEY, "report_period", "customer_expenses", "prev_period", "prev_expenses",
    ).withColumn("change", (F.col("customer_expenses") - F.col("prev_expenses")).cast("decimal(16,2)"))


def craftsman_order_counts(w: Warehouse) -> DataFrame:
    """Fact rows per customer and craftsman member across all months."""
    g = w.f_order.groupBy("customer_id", "craftsman_id").agg(F.count(F.lit(1)).alias("orders"))
    return (g.join(w.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id")
             .join(w.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
             .select(*CUSTOMER_KEY, *CRAFTSMAN_KEY, "orders"))


def customer_top_craftsman(w: Warehouse) -> DataFrame:
    top = top_craftsman(w.f_order, w.d_craftsman)
    return (top.join(w.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id")
               .select(*CUSTOMER_KEY, "top_master", "top_count"))


def customer_monthly_metrics(w: Warehouse) -> DataFrame:
    """Per customer and month: the report's metrics without ids or favourite craftsman."""
    m = monthly_metrics(priced_orders(w))
    people = w.d_customer.select("customer_id", *CUSTOMER_KEY)
    cols = ["customer_expenses", "platform_money", "count_order", "avg_price_order",
            "median_time_order_completed", "count_order_created", "count_order_in_progress",
            "count_order_delivery", "count_order_done", "count_order_not_done"]
    types = {"customer_expenses": "decimal(15,2)", "avg_price_order": "decimal(10,2)",
             "median_time_order_completed": "decimal(10,1)"}
    return m.join(people, "customer_id").select(
        *CUSTOMER_KEY, "report_period", *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                                          for c in cols])

