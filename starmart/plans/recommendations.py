"""Related craftsmen: those whose customers overlap most.

Pairs of craftsmen that share a customer come from a self-join on the customer. A customer
of k craftsmen would give k * k pairs, so customers of more than `WIDE` craftsmen are
treated apart, without losing any: each craftsman carries the set of its wide customers, and
two sets tell how many of these they have in common. Craftsmen with equal sets differ for
others only in how many customers they have, and fewer is closer. So of each set only the
first few need to be considered as partners that share nothing but wide customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse
from starmart.session import stored

WIDE = 100


def _first(rows: DataFrame, by: list, order: list, n: int) -> DataFrame:
    """The first `n` rows of each group; tasks cut their groups to that length before they are shuffled."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= n)


def related_craftsmen(w: Warehouse, top: int = 10, wide: int = WIDE) -> DataFrame:
    """Per craftsman the `top` others by the share of common customers among the customers of either.

    Ties go to more common customers, then to the smaller name and e-mail address.
    """
    pairs = stored(w.f_order.select("craftsman_id", "customer_id").distinct(), "craftsman-customers")
    breadth = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("breadth"))
    pairs = pairs.join(breadth, "customer_id").withColumn("is_wide", F.col("breadth") > wide)
    names = w.d_craftsman.select("craftsman_id", F.col("craftsman_name").alias("name"), F.col("craftsman_email").alias("email"))
    craftsmen = stored(pairs.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list(F.when(F.col("is_wide"), F.col("customer_id")))).alias("wide"))
        .join(names, "craftsman_id"), "craftsmen")

    # Two craftsmen are as close one way as the other, so each pair is counted and compared once, the smaller id first.
    narrow = pairs.where("NOT is_wide").select("craftsman_id", "customer_id")
    shared = (narrow.join(narrow.withColumnRenamed("craftsman_id", "related_id"), "customer_id").where("craftsman_id < related_id")
                    .select("craftsman_id", "related_id", F.lit(1).alias("narrow")))

    # One craftsman of the first top + 1 may be the one that looks for partners.
    closest = ["customers", "name", "email"]
    partners = _first(craftsmen.where(F.size("wide") > 0), ["wide"], closest, top + 1).drop("rank")
    sets = partners.select("wide").distinct()
    one = sets.select("wide", F.explode("wide").alias("customer_id"))
    common = (one.join(one.withColumnRenamed("wide", "other"), "customer_id").groupBy("wide", "other").agg(F.count(F.lit(1)).alias("common")))
    near = _first(common.join(partners.withColumnRenamed("wide", "other"), "other"), ["wide", "common"], closest, top + 1)
    by_wide = (craftsmen.select("craftsman_id", "wide").join(near.select("wide", F.col("craftsman_id").alias("related_id")), "wide")
                        .where("craftsman_id <> related_id")
                        .select(F.least("craftsman_id", "related_id").alias("craftsman_id"),
                                F.greatest("craftsman_id", "related_id").alias("related_id"), F.lit(0).alias("narrow")))

    found = shared.unionByName(by_wide).groupBy("craftsman_id", "related_id").agg(F.sum("narrow").alias("narrow"))
    this, other = (craftsmen.select(*[F.col(c).alias(f"{side}_{c}") for c in craftsmen.columns]) for side in ("this", "other"))
    both = (found.join(this, F.col("craftsman_id") == F.col("this_craftsman_id")).join(other, F.col("related_id") == F.col("other_craftsman_id"))
                 .withColumn("common_customers", F.col("narrow") + F.size(F.array_intersect("this_wide", "other_wide")))
                 .withColumn("similarity", F.col("common_customers") / (F.col("this_customers") + F.col("other_customers") - F.col("common_customers"))))
    ways = [F.struct(F.col(f"{a}_craftsman_id").alias("craftsman_id"), F.col(f"{b}_name").alias("related_name"),
                     F.col(f"{b}_email").alias("related_email")) for a, b in (("this", "other"), ("other", "this"))]
    related = both.select(F.inline(F.array(*ways)), "common_customers", "similarity")
    order = [F.desc("similarity"), F.desc("common_customers"), "related_name", "related_email"]
    return _first(related, ["craftsman_id"], order, top).join(names, "craftsman_id").select(
        F.col("name").alias("craftsman_name"), F.col("email").alias("craftsman_email"), F.col("rank").cast("int").alias("rank"),
        "related_name", "related_email", "common_customers", "similarity")
