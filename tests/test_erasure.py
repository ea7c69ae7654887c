"""Erasure of customers on hand-built feeds: what is stored afterwards, and what later loads bring."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedrows import build_feeds, order
from starmart.plans.erasure import erase_customers, is_erased
from starmart.plans.refresh import read_mart, refresh_mart, setup_mart
from starmart.plans.warehouse import WarehouseLoad, load_warehouse, order_details
from starmart.sources.store import TableStore

CY = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created"),
      order(4, "external", "Cy", "Rug", "2024-02-05", None, "created"),
      order(5, "wide", "Cy", "Mug", None, None, "created")]  # rejected: no date
DI = [order(2, "wide", "Di", "Rug", "2024-02-06", None, "created")]
ED = [order(3, "wide", "Ed", "Rug", "2024-02-07", None, "created")]
MOVED = [{**o, "customer_address": "8 Elm Street"} for o in CY]
DAYS = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"]
PERSONAL = ("Cy", "cy@example.com", "3 Elm Street", "8 Elm Street", "1990-01-01")


def stored_values(root):
    """Every value in every Parquet file below a folder, as text."""
    found = set()

    def add(v):
        for x in v.values() if isinstance(v, dict) else [v]:
            found.add(str(x))
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".parquet"):
                for row in pq.ParquetFile(f"{folder}/{name}").read().to_pylist():
                    for v in row.values():
                        add(v)
    return found


def requests(spark, *pairs):
    return spark.createDataFrame(list(pairs), "customer_name string, customer_email string")


@pytest.fixture
def stores(spark, work):
    dwh, marts = TableStore(spark, f"{work}/dwh"), TableStore(spark, f"{work}/marts")
    setup_mart(marts, buckets=2)
    for day, rows in zip(DAYS, ([*CY, *DI, *ED], [*MOVED, *DI, *ED])):
        refresh_mart(load_warehouse(spark, build_feeds(spark, rows), dwh, day), marts, day)
    return dwh, marts


def test_nothing_personal_is_stored_and_nobody_comes_back(spark, stores, work):
    dwh, marts = stores
    assert set(PERSONAL) <= stored_values(work)
    # A load that stopped left its staged rows behind.
    WarehouseLoad(spark, build_feeds(spark, CY), dwh, DAYS[2]).stage()
    others = read_mart(marts).where("customer_name <> 'Cy'").orderBy("id").collect()
    asked = requests(spark, ("Cy", "cy@example.com"), ("Di", None), (None, None), ("Ed", "other@example.com"), ("Fay", "fay@example.com"))
    assert erase_customers(asked, dwh, (marts,)) == []
    assert not stored_values(work) & set(PERSONAL)
    assert read_mart(marts).orderBy("id").collect() == others

    # The same feeds again, with a new order of the erased customer and the first one of a customer erased in advance.
    fay = order(7, "wide", "Di", "Mug", "2024-03-01", None, "created", customer_name="Fay", customer_email="fay@example.com")
    late = order(6, "wide", "Cy", "Rug", "2024-03-01", None, "created")
    w = load_warehouse(spark, build_feeds(spark, [*MOVED, *DI, *ED, late, fay]), dwh, DAYS[3])
    refresh_mart(w, marts, DAYS[3])
    assert not stored_values(work) & {*PERSONAL, "Fay", "fay@example.com"}
    assert {r.customer_name for r in read_mart(marts).collect()} == {"Di", "Ed"}
    orders = order_details(w).groupBy("customer_id").agg(F.count("*").alias("n"), F.first(is_erased()).alias("erased"))
    assert sorted((r.n, r.erased) for r in orders.collect()) == [(1, False), (1, False), (1, True), (3, True)]
