"""Approximate reports within their bounds, identity clusters against a brute
force, and the month-partitioned export."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.export import PUBLISHED, publish_by_month, read_published
from starmart.sources.store import TableStore


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def details(spark, sf):
    return jobs.order_details(spark, sf).cache()


def test_distinct_customer_estimate_within_five_percent(spark, sf):
    s = jobs.shared_load(spark, sf)
    exact = {r.report_period: r.n for r in
             s.warehouse.f_order.groupBy(F.date_format("order_created_date", "yyyy-MM").alias("report_period"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in jobs.approx_distinct_customers_per_month(spark, sf).collect():
        assert abs(r.approx_customers - exact[r.report_period]) <= 0.05 * exact[r.report_period]


def test_approx_median_rank_within_one_percent(spark, sf, details):
    vals = defaultdict(list)
    for r in details.where("days_to_complete is not null").collect():
        vals[(r.customer_name, r.customer_email, r.report_period)].append(r.days_to_complete)
    for r in jobs.approx_median_completion_days(spark, sf).collect():
        v = sorted(vals[(r.customer_name, r.customer_email, r.report_period)])
        assert r.n == len(v)
        target = math.ceil(len(v) / 2)
        tol = max(1, 0.01 * len(v))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.approx_median]
        assert any(abs(k - target) <= tol for k in ranks)


def test_price_deciles_rank_within_one_percent(spark, sf, details):
    prices = defaultdict(list)
    for r in details.select("report_period", "product_price").collect():
        prices[r.report_period].append(r.product_price)
    for r in jobs.approx_price_deciles(spark, sf).collect():
        v = sorted(prices[r.report_period])
        target = math.ceil(r.decile * len(v) / 10)
        tol = max(1, 0.01 * len(v))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.price]
        assert r.n == len(v) and any(abs(k - target) <= tol for k in ranks)


def test_heavy_hitters(spark, sf, details):
    exact = {(r.craftsman_name, r.craftsman_email): r["count"]
             for r in details.groupBy("craftsman_name", "craftsman_email").count().collect()}
    n = sum(exact.values())
    got = {(r.craftsman_name, r.craftsman_email): r.approx_orders
           for r in jobs.approx_top_craftsmen(spark, sf).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(exact[k] - c) <= 0.001 * n for k, c in got.items())


def _fold(s):
    return s.strip().lower()


def test_identity_clusters_match_union_find(spark, sf):
    staged = jobs.feeds_consolidated(spark, sf).where("customer_name is not null and customer_email is not null")
    keys, links = set(), defaultdict(set)
    for r in staged.select("customer_name", "customer_email", "customer_address").collect():
        k = (r.customer_name, r.customer_email)
        keys.add(k)
        links[("e", _fold(r.customer_email))].add(k)
        if r.customer_address is not None:
            links[("n", _fold(r.customer_name), r.customer_address)].add(k)
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for members in links.values():
        first, *rest = list(members)
        for m in rest:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b, key=lambda t: (t[0].encode(), t[1].encode()))] = \
                    min(a, b, key=lambda t: (t[0].encode(), t[1].encode()))
    groups = defaultdict(list)
    for k in keys:
        groups[find(k)].append(k)
    want = {}
    for members in groups.values():
        head = min(members, key=lambda t: (t[0].encode(), t[1].encode()))
        for k in members:
            want[k] = (head, len(members))
    got = {(r.customer_name, r.customer_email): ((r.cluster_name, r.cluster_email), r.cluster_size)
           for r in jobs.customer_identity_clusters(spark, sf).collect()}
    assert got == want


def test_export_publishes_only_changed_months(spark, sf, work):
    mart = jobs.customer_report(spark, sf)
    store = TableStore(spark, work)
    months = {r[0] for r in mart.select("report_period").distinct().collect()}
    assert set(publish_by_month(mart, store)) == months
    opened, folders = read_published(store), set(store.manifest().tables[PUBLISHED])
    rows = Counter(tuple(r) for r in mart.collect())
    # One month gets another address, one loses all rows.
    later = mart.where("report_period <> '2024-05'").withColumn(
        "customer_address", F.when(F.col("report_period") == "2024-03", F.lit("moved")).otherwise(F.col("customer_address")))
    assert publish_by_month(later, store) == ["2024-03"] and publish_by_month(later, store) == []
    assert len(folders & set(store.manifest().tables[PUBLISHED])) == len(months) - 2
    assert Counter(tuple(r) for r in read_published(store).collect()) == Counter(tuple(r) for r in later.collect())
    assert Counter(tuple(r) for r in opened.collect()) == rows
