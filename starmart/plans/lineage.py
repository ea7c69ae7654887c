"""Following source orders into the warehouse.

The crosswalk names, for every order of a feed, the fact rows that its conformed rows
carry the key of. The trace adds the orders that have none, with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import digest
from starmart.plans.warehouse import Warehouse, accepted, order_details
from starmart.schemas import FACT_ATTRS, FACT_BUSINESS_KEY, FEED_ORDER_TABLES
from starmart.sources.feeds import Feeds, conformed_by_feed

ORDER = ["feed", "source_order_id"]


def order_crosswalk(feeds: Feeds, w: Warehouse) -> DataFrame:
    """One row per source order and fact row of the same key: feed, source_order_id, order_id, shown.

    `shown` is true if the fact row has the completion date and status of the source order.
    """
    # Names and descriptions are compared by digest, so the join does not move them.
    key = digest(*FACT_BUSINESS_KEY).alias("_key")
    rows = (accepted(conformed_by_feed(feeds)).withColumnRenamed("order_id", "source_order_id")
            .select(*ORDER, key, F.struct(*FACT_ATTRS).alias("_state")).distinct())
    fact = order_details(w).select("order_id", key, F.struct(*FACT_ATTRS).alias("_kept"))
    return (rows.join(fact, "_key").groupBy(*ORDER, "order_id")
            .agg(F.max(F.col("_state").eqNullSafe(F.col("_kept"))).alias("shown")))


def sharing_orders(crosswalk: DataFrame) -> DataFrame:
    """Per source order, how many other orders have a fact row in common with it.

    Orders with the same set of fact rows are counted as one class, so a fact row that very
    many orders carry is compared once per class, not once per pair of orders.
    """
    row = F.col("order_id")
    orders = (crosswalk.groupBy(*ORDER)
              .agg(F.struct(F.count(row).alias("n"), F.bit_xor(F.xxhash64(row)).alias("a"),
                            F.bit_xor(F.xxhash64(row, F.lit(1))).alias("b")).alias("facts")))
    sizes = orders.groupBy("facts").agg(F.count(F.lit(1)).alias("orders"), F.min(F.struct(*ORDER)).alias("first"))
    firsts = sizes.select("facts", "orders", "first.*")
    classes = (crosswalk.alias("c").join(firsts.alias("f"), _same_order("c", "f"))
               .select("f.facts", "f.orders", "c.order_id"))
    others = classes.select("order_id", F.col("facts").alias("other"), F.col("orders").alias("others"))
    met = classes.join(others, "order_id").select("facts", "other", "others").distinct()
    shared = met.groupBy("facts").agg((F.sum("others") - 1).alias("sharing_orders"))
    return orders.join(shared, "facts").select(*ORDER, "sharing_orders")


def _same_order(a: str, b: str) -> F.Column:
    """A source order id may be null, which is an order like any other."""
    return ((F.col(f"{a}.feed") == F.col(f"{b}.feed"))
            & F.col(f"{a}.source_order_id").eqNullSafe(F.col(f"{b}.source_order_id")))


def source_order_trace(feeds: Feeds, crosswalk: DataFrame) -> DataFrame:
    """One row per source order: its fact rows, the orders sharing them, and what became of it.

    Outcomes: 'orphan' (the feed's joins drop it), 'null key' (no row has all key columns),
    'loaded' (the warehouse shows its state) or 'superseded' (it shows another order's or a later state).
    """
    def seen(rows, conformed):
        return rows.select("feed", F.col("order_id").alias("source_order_id"), F.lit(conformed).alias("conformed"),
                           F.lit(0).alias("facts"), F.lit(False).alias("shown"), F.lit(0).alias("sharing"))
    stored = [seen(feeds[table].withColumn("feed", F.lit(feed)), False) for feed, table in FEED_ORDER_TABLES.items()]
    matched = crosswalk.select(*ORDER, F.lit(True).alias("conformed"), F.lit(1).alias("facts"), "shown",
                               F.lit(0).alias("sharing"))
    shared = sharing_orders(crosswalk).select(*ORDER, F.lit(True).alias("conformed"), F.lit(0).alias("facts"),
                                              F.lit(False).alias("shown"), F.col("sharing_orders").alias("sharing"))
    rows = reduce(DataFrame.unionByName, [*stored, seen(conformed_by_feed(feeds), True), matched, shared])
    orders = rows.groupBy(*ORDER).agg(
        F.max("conformed").alias("conformed"), F.sum("facts").alias("fact_rows"), F.max("shown").alias("shown"),
        F.max("sharing").cast("bigint").alias("sharing_orders"))
    outcome = (F.when(~F.col("conformed"), "orphan").when(F.col("fact_rows") == 0, "null key")
                .when(F.col("shown"), "loaded").otherwise("superseded"))
    return orders.select("feed", F.col("source_order_id").alias("order_id"), outcome.alias("outcome"),
                         "fact_rows", "sharing_orders")
