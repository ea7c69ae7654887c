"""Earlier states, member versions, run logs and the way of source orders, on hand-built feeds."""

import datetime as dt

import pytest

from feedrows import build_feeds, order
from starmart.plans.lineage import order_crosswalk, source_order_trace
from starmart.plans.refresh import read_mart
from starmart.plans.warehouse import load_warehouse
from starmart.sources.store import TableStore

CY = order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")
CY_DONE = {**CY, "order_status": "done", "order_completion_date": dt.date(2024, 1, 9)}
DI = order(2, "wide", "Di", "Rug", "2024-02-06", None, "created")
DAYS = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"]


def test_every_source_order_is_accounted_for(spark, work):
    rows = [CY, CY_DONE, {**CY_DONE, "order_id": 7}, {**CY, "order_id": 8},
            # One order of two fact rows, one of them that of the orders above.
            {**CY, "order_id": 9}, {**DI, "order_id": 9}, {**DI, "order_id": None},
            order(4, "wide", None, "Mug", "2024-01-05", None, "created"),
            order(1, "normalised", "Ed", "Rug", "2024-01-05", None, "created"),
            order(5, "normalised", "Di", "Vase", "2024-01-05", None, "created")]
    feeds = build_feeds(spark, rows, orphan_customers=(33,))
    w = load_warehouse(spark, feeds, TableStore(spark, work), DAYS[0])
    got = {(r.feed, r.order_id): (r.outcome, r.fact_rows, r.sharing_orders)
           for r in source_order_trace(feeds, order_crosswalk(feeds, w)).collect()}
    assert got == {
        ("wide", 1): ("loaded", 1, 3), ("wide", 7): ("loaded", 1, 3), ("wide", 8): ("superseded", 1, 3),
        ("wide", 9): ("loaded", 2, 4), ("wide", None): ("loaded", 1, 1), ("wide", 4): ("null key", 0, 0),
        ("normalised", 1): ("orphan", 0, 0), ("normalised", 5): ("loaded", 1, 0)}
