"""Feed reading and conforming on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from feedrows import build_feeds, order
from starmart.plans.warehouse import load_warehouse
from starmart.session import new_work_root
from starmart.sources.feeds import Feeds, SchemaMismatch, consolidate, conform_catalogue, conform_normalised
from starmart.sources.store import TableStore


def frames(spark):
    return dict(build_feeds(spark, [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")]).tables)


def test_wrong_type_fails_before_anything_is_written(spark):
    bad = frames(spark)
    bad["src3_orders"] = bad["src3_orders"].withColumn("product_price", F.col("product_price").cast("double"))
    with pytest.raises(SchemaMismatch, match="src3_orders.product_price"):
        Feeds.from_frames(bad)


def test_missing_column_fails(spark):
    bad = frames(spark)
    bad["ext_customers"] = bad["ext_customers"].drop("customer_email")
    with pytest.raises(SchemaMismatch, match="ext_customers.customer_email: missing"):
        Feeds.from_frames(bad)


def test_extra_columns_are_ignored(spark):
    ok = frames(spark)
    ok["src1_wide_orders"] = ok["src1_wide_orders"].withColumn("note", F.lit("x"))
    feeds = Feeds.from_frames(ok)
    assert "note" not in feeds["src1_wide_orders"].columns


def test_a_failed_check_leaves_the_store_untouched(spark):
    dwh = TableStore(spark, f"{new_work_root(spark, 'feeds')}/dwh")
    good = build_feeds(spark, [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")])
    load_warehouse(spark, good, dwh, "2024-03-01 00:00:00")
    bad = dict(good.tables)
    bad["src2_orders_customers"] = bad["src2_orders_customers"].withColumn("order_id", F.col("order_id").cast("string"))
    with pytest.raises(SchemaMismatch):
        load_warehouse(spark, Feeds.from_frames(bad), dwh, "2024-03-02 00:00:00")
    assert dwh.manifest().seq == 1


def test_lookup_ids_listed_twice_multiply_orders_and_the_union_removes_copies(spark):
    rows = [order(1, "catalogue", "Cy", "Mug", "2024-01-05", None, "created"),
            order(2, "normalised", "Di", "Rug", "2024-01-06", None, "created")]
    feeds = build_feeds(spark, rows)
    # a second, differing catalogue row for the same product and craftsman ids
    extra = feeds["src2_masters_products"].withColumn("craftsman_address", F.lit("moved"))
    doubled = dict(feeds.tables, src2_masters_products=feeds["src2_masters_products"].unionByName(extra))
    assert conform_catalogue(Feeds.from_frames(doubled)).count() == 2
    assert conform_normalised(feeds).count() == 1
    copies = [order(3, "wide", "Ed", "Vase", "2024-01-07", None, None),
              order(3, "external", "Ed", "Vase", "2024-01-07", None, None),
              order(3, "wide", "Ed", "Vase", "2024-01-07", None, None)]
    assert consolidate(build_feeds(spark, copies)).count() == 1
