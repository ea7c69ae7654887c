"""Data-quality audits of the feeds and of what the load does with them.

The feeds are dirty by nature: repeated rows, restated orders, copies across
feeds, lookup ids listed twice, keys that differ only by case or spaces, unknown
statuses, missing partners. These reports make each of those visible. They are
grouped aggregations and anti/semi joins over the feed tables or the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import fold
from starmart.operators.checks import column_profile
from starmart.plans.warehouse import (
    Warehouse, accepted, fact_key_conflicts, member_conflicts, null_key_rejects,
)
from starmart.schemas import (
    CONFORMED_COLS, CRAFTSMAN, CUSTOMER, FEED_ORDER_TABLES, FEED_TABLES, KNOWN_STATUSES, MEMBERS, PRODUCT,
)
from starmart.sources.feeds import CONFORMERS, Feeds, conformed_by_feed


def feed_schema_validation(feeds: Feeds) -> DataFrame:
    """Per feed table and declared column: rows, nulls and distinct non-null values."""
    parts = [column_profile(feeds[t], t) for t in FEED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_orphan_orders(feeds: Feeds) -> DataFrame:
    """Order rows dropped by their feed's joins for lack of a lookup partner."""
    cols = ["order_id", "order_created_date"]
    oc, mp = feeds["src2_orders_customers"], feeds["src2_masters_products"]
    catalogue = (oc.join(mp.select("product_id", "craftsman_id").distinct(), ["product_id", "craftsman_id"], "left_anti")
                   .select(F.lit("catalogue").alias("feed"), F.lit("product").alias("missing"), *cols))
    o3 = feeds["src3_orders"]
    crafts = feeds["src3_craftsmen"].select("craftsman_id").distinct()
    custs = feeds["src3_customers"].select("customer_id").distinct()
    no_craftsman = (o3.join(crafts, "craftsman_id", "left_anti")
                      .select(F.lit("normalised").alias("feed"), F.lit("craftsman").alias("missing"), *cols))
    no_customer = (o3.join(crafts, "craftsman_id", "left_semi").join(custs, "customer_id", "left_anti")
                     .select(F.lit("normalised").alias("feed"), F.lit("customer").alias("missing"), *cols))
    ext = (feeds["ext_products_orders"]
           .join(feeds["ext_customers"].select("customer_id").distinct(), "customer_id", "left_anti")
           .select(F.lit("external").alias("feed"), F.lit("customer").alias("missing"), *cols))
    return catalogue.unionByName(no_craftsman).unionByName(no_customer).unionByName(ext)


def cross_feed_duplicates(feeds: Feeds) -> DataFrame:
    """Conformed rows occurring more than once overall, with the feeds they occur in."""
    g = (conformed_by_feed(feeds).groupBy(*CONFORMED_COLS)
         .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("feed")).alias("feeds")))
    return g.where(F.col("occurrences") > 1).select("order_id", "order_created_date", "occurrences", "feeds")


def _member_rows(feeds: Feeds) -> DataFrame:
    """Distinct conformed rows with the set of feeds each came from."""
    return (conformed_by_feed(feeds).groupBy(*CONFORMED_COLS)
            .agg(F.collect_set("feed").alias("_feeds")))


def member_feed_overlap(feeds: Feeds) -> DataFrame:
    """Per customer and craftsman key: feeds it occurs in, distinct source ids, rows.

    Every row is turned into its customer and its craftsman, so the feeds are conformed
    and grouped once. Feed sets are gathered with `collect_set`, so a key carried by a large share of
    the rows still holds at most the fifteen possible sets of the four feeds.
    """
    both = F.array(*[F.struct(F.lit(spec.kind).alias("member_kind"), F.col(spec.keys[0]).alias("member_name"),
                              F.col(spec.keys[1]).alias("member_email"), F.col(spec.id_col).alias("_id"))
                     for spec in (CUSTOMER, CRAFTSMAN)])
    return (_member_rows(feeds).select(F.array_sort("_feeds").alias("_feeds"), F.inline(both))
            .where(F.col("member_name").isNotNull() & F.col("member_email").isNotNull())
            .groupBy("member_kind", "member_name", "member_email")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_feeds")))).alias("feeds"),
                 F.count_distinct("_id").alias("source_ids"), F.count(F.lit(1)).alias("orders")))


def restated_orders(feeds: Feeds) -> DataFrame:
    """Per feed and source order id with more than one (completion, status) state."""
    rows = _member_rows(feeds).select("order_id", "order_completion_date", "order_status",
                                      F.explode("_feeds").alias("feed"))
    g = (rows.groupBy("feed", "order_id")
             .agg(F.count_distinct(F.struct("order_completion_date", "order_status")).alias("states"),
                  F.max(F.struct("order_completion_date", "order_status")).alias("_k")))
    return g.where(F.col("states") > 1).select(
        "feed", "order_id", "states", F.col("_k.order_status").alias("kept_status"),
        F.col("_k.order_completion_date").alias("kept_completion_date"))


def business_key_variants(staged: DataFrame) -> DataFrame:
    """Folded (trimmed, lower-cased) member keys covering more than one exact key."""
    parts = []
    for spec in (CUSTOMER, CRAFTSMAN):
        name, email = spec.keys
        g = (staged.where(F.col(name).isNotNull() & F.col(email).isNotNull())
                   .groupBy(fold(name).alias("folded_name"), fold(email).alias("folded_email"))
                   .agg(F.count_distinct(name, email).alias("variants"), F.count(F.lit(1)).alias("orders")))
        parts.append(g.where(F.col("variants") > 1)
                      .select(F.lit(spec.kind).alias("member_kind"), "folded_name", "folded_email",
                              "variants", "orders"))
    return parts[0].unionByName(parts[1])


def status_value_audit(feeds: Feeds) -> DataFrame:
    """Order status values as stored in each feed's order table, flagged known or not."""
    parts = []
    for table in FEED_ORDER_TABLES.values():
        g = feeds[table].groupBy("order_status").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(g.select(F.lit(table).alias("table_name"), "order_status", "rows",
                              F.coalesce(F.col("order_status").isin(*KNOWN_STATUSES), F.lit(False)).alias("known")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_duplicate_ids(feeds: Feeds) -> DataFrame:
    """Ids listed more than once in the lookup tables, with occurrences and distinct versions."""
    specs = [("src3_craftsmen", "craftsman_id", None), ("src3_customers", "customer_id", None),
             ("ext_customers", "customer_id", None), ("src2_masters_products", "product_id", "craftsman_id")]
    parts = []
    for table, id_col, second in specs:
        df = feeds[table]
        sec = F.col(second) if second else F.lit(None).cast("bigint")
        g = (df.groupBy(F.col(id_col).alias("id"), sec.alias("second_id"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(F.struct(*FEED_TABLES[table])).alias("versions")))
        parts.append(g.where(F.col("rows") > 1).select(F.lit(table).alias("table_name"), "id", "second_id",
                                                       "rows", "versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def address_change_log(staged: DataFrame) -> DataFrame:
    """Customers whose address differs across rows: count, first and last address by date."""
    rows = staged.where(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull()
                        & F.col("customer_address").isNotNull() & F.col("order_created_date").isNotNull())
    g = rows.groupBy("customer_name", "customer_email").agg(
        F.count_distinct("customer_address").alias("addresses"),
        F.min(F.struct("order_created_date", "customer_address")).alias("_first"),
        F.max(F.struct("order_created_date", "customer_address")).alias("_last"))
    return g.where(F.col("addresses") > 1).select(
        "customer_name", "customer_email", "addresses",
        F.col("_first.customer_address").alias("first_address"),
        F.col("_last.customer_address").alias("last_address"))


def product_price_changes(staged: DataFrame, w: Warehouse) -> DataFrame:
    """Product names and descriptions listed at more than one price, with their fact rows."""
    members = (staged.where(F.col("product_name").isNotNull() & F.col("product_description").isNotNull()
                            & F.col("product_price").isNotNull())
                     .select("product_name", "product_description", "product_price").distinct())
    g = members.groupBy("product_name", "product_description").agg(
        F.count(F.lit(1)).alias("prices"), F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"))
    g = g.where(F.col("prices") > 1)
    per_product = w.f_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = (w.d_product.join(per_product, "product_id")
              .groupBy("product_name", "product_description").agg(F.sum("n").alias("orders")))
    return (g.join(orders, ["product_name", "product_description"], "left")
             .select("product_name", "product_description", "prices", "min_price", "max_price",
                     F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))


def dim_key_conflicts(staged: DataFrame) -> DataFrame:
    """Member keys arriving with more than one attribute set, and the value chosen."""
    parts = []
    for spec in MEMBERS:
        c = member_conflicts(staged, spec)
        if spec is PRODUCT:
            sel = [F.col("product_name").alias("key_1"), F.col("product_description").alias("key_2"),
                   F.col("product_price").alias("key_price"), "attribute_sets",
                   F.col("product_type").alias("chosen")]
        else:
            name, email = spec.keys
            sel = [F.col(name).alias("key_1"), F.col(email).alias("key_2"),
                   F.lit(None).cast("decimal(15,2)").alias("key_price"), "attribute_sets",
                   F.col(spec.attrs[0]).alias("chosen")]
        parts.append(c.select(F.lit(spec.kind).alias("member_kind"), *sel))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_reconciliation(feeds: Feeds, staged: DataFrame, w: Warehouse) -> DataFrame:
    """Row counts through the load; consolidated = rejects + conflicts + fact rows."""
    counts = []
    for feed, table in FEED_ORDER_TABLES.items():
        counts.append((f"feed_rows:{feed}", feeds[table]))
    for feed, conform in CONFORMERS.items():
        counts.append((f"conformed:{feed}", conform(feeds)))
    ok = accepted(staged)
    counts += [("consolidated", staged), ("null_key_rejects", null_key_rejects(staged)),
               ("fact_key_conflicts", fact_key_conflicts(ok)), ("fact_rows", w.f_order),
               ("craftsman_members", w.d_craftsman), ("product_members", w.d_product),
               ("customer_members", w.d_customer)]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")
             for stage, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
