"""What a refresh reads and rewrites, refreshes that overlap, stamps with offsets, and the change feed, on hand-built feeds."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedrows import build_feeds, order
from starmart.plans.changes import change_feed
from starmart.plans.refresh import (
    bucket_folders, buckets_with_origin, commit_refresh, plan_refresh, read_log, read_mart, refresh_mart, setup_mart,
)
from starmart.plans.warehouse import load_warehouse
from starmart.sources.store import StoreChanged, TableStore

CY = order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")
CY_DONE = {**CY, "order_status": "done", "order_completion_date": dt.date(2024, 1, 9)}
DI = order(2, "wide", "Di", "Rug", "2024-02-06", None, "created")
ED = order(3, "wide", "Ed", "Rug", "2024-02-07", None, "created")
DAYS = ["2024-03-01", "2024-03-02", "2024-03-03"]


@pytest.fixture
def stores(spark, work):
    return TableStore(spark, f"{work}/dwh"), TableStore(spark, f"{work}/marts")


def unreadable(df):
    """The same columns, failing as soon as a row is read."""
    return df.select(*[F.raise_error(F.lit("read")).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def test_a_refresh_reads_and_rewrites_only_what_changed(spark, stores):
    dwh, marts = stores
    setup_mart(marts, buckets=1000)
    w = load_warehouse(spark, build_feeds(spark, [CY, DI, ED]), dwh, DAYS[0])
    refresh_mart(w, marts, DAYS[0])
    before = marts.manifest()
    assert len(bucket_folders(before)) == 3
    # Nothing was loaded: neither fact nor dimensions are read.
    sealed = replace(w, **{t: unreadable(getattr(w, t)) for t in ("d_craftsman", "d_product", "d_customer", "f_order")})
    assert refresh_mart(sealed, marts, DAYS[1]).customers_recomputed == 0
    assert marts.manifest().seq == before.seq
    # One customer's order changes; and a craftsman moves, which touches the two customers of that craftsman.
    w = load_warehouse(spark, build_feeds(spark, [CY_DONE, DI, ED]), dwh, DAYS[1])
    assert refresh_mart(w, marts, DAYS[1]).customers_recomputed == 1
    rows = {r.customer_name: r for r in buckets_with_origin(marts, before).collect()}
    assert {name: r.rewritten for name, r in rows.items()} == {"Cy": True, "Di": False, "Ed": False}
    assert sorted(r.id for r in rows.values()) == [1, 2, 3] and rows["Cy"].count_order_done == 1
    moved = [{**o, "craftsman_address": "9 Loom Road"} for o in (DI, ED)]
    w = load_warehouse(spark, build_feeds(spark, [CY_DONE, *moved]), dwh, DAYS[2])
    assert {r.customer_id for r in w.touched.where(F.col("load_dttm") == DAYS[2]).collect()} == {rows["Di"].customer_id, rows["Ed"].customer_id}


@pytest.mark.parametrize("slow_first", [True, False])
def test_overlapping_refreshes_keep_the_later_values(spark, stores, slow_first):
    dwh, marts = stores
    setup_mart(marts)
    old = load_warehouse(spark, build_feeds(spark, [CY]), dwh, DAYS[0])
    slow = plan_refresh(old, marts, DAYS[0])
    new = load_warehouse(spark, build_feeds(spark, [CY_DONE, DI]), dwh, DAYS[1])
    quick = plan_refresh(new, marts, DAYS[1])
    first, second, again = (slow, quick, new) if slow_first else (quick, slow, old)
    commit_refresh(first, marts)
    with pytest.raises(StoreChanged):
        commit_refresh(second, marts)
    refresh_mart(again, marts, DAYS[1])
    assert {(r.customer_name, r.count_order_done) for r in read_mart(marts).collect()} == {("Cy", 1), ("Di", 0)}
    assert str(read_log(marts).agg(F.max("load_dttm")).first()[0])[:10] == DAYS[1]
    assert refresh_mart(new, marts, DAYS[2]).customers_recomputed == 0


def test_stamps_are_compared_as_times(spark, stores):
    dwh, marts = stores
    refresh_mart(load_warehouse(spark, build_feeds(spark, [CY]), dwh, "2024-03-01 10:00:00+00:00"), marts, DAYS[0])
    with pytest.raises(ValueError, match="not later"):  # 08:00 in UTC
        load_warehouse(spark, build_feeds(spark, [CY, DI]), dwh, "2024-03-01 11:00:00+03:00")
    later = load_warehouse(spark, build_feeds(spark, [CY, DI]), dwh, "2024-03-01 09:00:00-02:00")  # 11:00
    assert refresh_mart(later, marts, DAYS[1]).customers_recomputed == 1
    assert read_mart(marts).count() == 2


def test_the_change_feed_names_every_changed_value(spark, stores):
    dwh, _ = stores
    load_warehouse(spark, build_feeds(spark, [CY, {**ED, "customer_address": None}]), dwh, DAYS[0])
    load_warehouse(spark, build_feeds(spark, [CY_DONE, {**ED, "customer_birthday": None}, DI]), dwh, DAYS[1])
    load_warehouse(spark, build_feeds(spark, [CY_DONE, {**ED, "customer_birthday": None}, DI]), dwh, DAYS[2])
    feed = change_feed(dwh, DAYS[1]).collect()
    assert {(r.table_name, r.customer_name, r.product_name, r.column_name, r.change, r.old_value, r.new_value) for r in feed} == {
        ("d_customer", "Ed", None, "customer_address", "updated", None, "5 Ash Street"),
        ("d_customer", "Ed", None, "customer_birthday", "updated", "1992-03-03", None),
        ("d_customer", "Di", None, "customer_address", "inserted", None, "4 Oak Street"),
        ("d_customer", "Di", None, "customer_birthday", "inserted", None, "1991-02-02"),
        ("f_order", "Cy", "Mug", "order_completion_date", "updated", None, "2024-01-09"),
        ("f_order", "Cy", "Mug", "order_status", "updated", "created", "done"),
        ("f_order", "Di", "Rug", "order_completion_date", "inserted", None, None),
        ("f_order", "Di", "Rug", "order_status", "inserted", None, "created")}
    assert change_feed(dwh, DAYS[2]).count() == 0
    with pytest.raises(ValueError, match="no committed load"):
        change_feed(dwh, "2024-05-01")
