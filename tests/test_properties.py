"""Properties of load and refresh over randomly generated small batches."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedrows import CUSTOMERS, PRODUCTS, build_feeds, order
from starmart.plans.refresh import read_mart, refresh_mart, setup_mart
from starmart.plans.report import customer_report
from starmart.plans.warehouse import load_warehouse
from starmart.session import new_work_root
from starmart.sources.store import TableStore

FEEDS = ("wide", "catalogue", "normalised", "external")
STATUSES = ("created", "in progress", "delivery", "done", "cancelled", None)

order_rows = st.lists(
    st.tuples(st.integers(1, 40), st.sampled_from(FEEDS), st.sampled_from(sorted(CUSTOMERS)),
              st.sampled_from(sorted(PRODUCTS)), st.integers(1, 28), st.integers(1, 4),
              st.one_of(st.none(), st.integers(-3, 20)), st.sampled_from(STATUSES)),
    min_size=1, max_size=12)


def rows_of(spec):
    out = []
    for oid, feed, cust, prod, day, month, days, status in spec:
        created = f"2024-{month:02d}-{day:02d}"
        done = None
        if days is not None:
            done = str(dt.date(2024, month, day) + dt.timedelta(days=days))
        out.append(order(oid, feed, cust, prod, created, done, status))
    return out


def bag(df, drop=()):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(order_rows, order_rows)
def test_incremental_refresh_equals_full_rebuild(spark, first, second):
    root = new_work_root(spark, "prop")
    dwh, marts = TableStore(spark, f"{root}/dwh"), TableStore(spark, f"{root}/marts")
    setup_mart(marts)
    batch1 = rows_of(first)
    w = load_warehouse(spark, build_feeds(spark, batch1), dwh, "2024-06-01 00:00:00")
    refresh_mart(w, marts, "2024-06-01 00:00:00")
    w = load_warehouse(spark, build_feeds(spark, batch1 + rows_of(second)), dwh, "2024-06-02 00:00:00")
    refresh_mart(w, marts, "2024-06-02 00:00:00")
    mart = read_mart(marts)
    assert bag(mart, ("id",)) == bag(customer_report(w), ("id",))
    assert mart.select("id").distinct().count() == mart.count()
    total = mart.agg(F.sum("count_order")).first()[0] or 0
    assert total == w.f_order.count()


def test_results_do_not_depend_on_partitioning(spark):
    rows = rows_of([(i, FEEDS[i % 4], sorted(CUSTOMERS)[i % 3], sorted(PRODUCTS)[i % 3], 1 + i % 27,
                     1 + i % 4, (i % 7) - 2, STATUSES[i % 6]) for i in range(1, 30)])
    results = []
    for parts in ("2", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            root = new_work_root(spark, "parts")
            w = load_warehouse(spark, build_feeds(spark, rows), TableStore(spark, f"{root}/dwh"),
                               "2024-06-01 00:00:00")
            results.append((bag(w.d_customer), bag(w.d_product), bag(w.f_order), bag(customer_report(w))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
