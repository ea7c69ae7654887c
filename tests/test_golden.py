"""The golden scenario: two small batches with a hand-computed mart."""

from decimal import Decimal

import pytest

from feedrows import build_feeds, order
from starmart.plans.refresh import read_log, read_mart, refresh_mart, setup_mart
from starmart.plans.warehouse import load_warehouse
from starmart.sources.store import TableStore

B1, B2 = "2024-03-01 10:00:00", "2024-03-05 10:00:00"


def batch1_rows():
    return [
        order(1, "wide", "Cy", "Mug", "2024-01-05", "2024-01-07", "done"),
        order(1, "external", "Cy", "Mug", "2024-01-05", "2024-01-07", "done"),
        order(2, "catalogue", "Cy", "Vase", "2024-01-10", "2024-01-15", "done"),
        order(3, "normalised", "Cy", "Rug", "2024-02-03", None, "delivery"),
        order(4, "external", "Di", "Rug", "2024-01-20", None, "created"),
        order(5, "normalised", None, "Mug", "2024-01-21", None, "created"),
    ]


def batch2_rows():
    rows = [r for r in batch1_rows() if r["order_id"] != 3]
    rows += [
        order(3, "normalised", "Cy", "Rug", "2024-02-03", "2024-02-09", "done"),
        order(6, "wide", "Ed", "Mug", "2024-03-02", None, "in progress"),
        order(7, "wide", "Cy", "Rug", "2024-03-03", None, "cancelled"),
    ]
    return rows


def mart_rows(marts):
    cols = ["id", "customer_name", "report_period", "customer_expenses", "platform_money", "count_order",
            "avg_price_order", "median_time_order_completed", "top_master", "count_order_created",
            "count_order_in_progress", "count_order_delivery", "count_order_done", "count_order_not_done"]
    return sorted(tuple(r) for r in read_mart(marts).select(*cols).collect())


def M(v):
    return None if v is None else Decimal(v)


AFTER_1 = [
    (1, "Cy", "2024-01", M("22.50"), 3, 2, M("12.50"), M("3.5"), "Ada", 0, 0, 0, 2, 0),
    (2, "Di", "2024-01", M("22.50"), 3, 1, M("25.00"), None, "Bo", 1, 0, 0, 0, 1),
    (3, "Cy", "2024-02", M("22.50"), 3, 1, M("25.00"), None, "Ada", 0, 0, 1, 0, 1),
]
AFTER_2 = [
    (1, "Cy", "2024-01", M("22.50"), 3, 2, M("12.50"), M("3.5"), "Ada", 0, 0, 0, 2, 0),
    (2, "Di", "2024-01", M("22.50"), 3, 1, M("25.00"), None, "Bo", 1, 0, 0, 0, 1),
    (3, "Cy", "2024-02", M("22.50"), 3, 1, M("25.00"), M("6.0"), "Ada", 0, 0, 0, 1, 0),
    (4, "Cy", "2024-03", M("22.50"), 3, 1, M("25.00"), None, "Ada", 0, 0, 0, 0, 1),
    (5, "Ed", "2024-03", M("9.05"), 1, 1, M("10.05"), None, "Ada", 0, 1, 0, 0, 1),
]


@pytest.fixture(scope="module")
def golden(spark):
    from starmart.session import new_work_root
    root = new_work_root(spark, "golden")
    dwh, marts = TableStore(spark, f"{root}/dwh"), TableStore(spark, f"{root}/marts")
    setup_mart(marts)
    w1 = load_warehouse(spark, build_feeds(spark, batch1_rows(), orphan_customers=(99,)), dwh, B1)
    r1 = refresh_mart(w1, marts, B1)
    state = {"fact1": w1.f_order.count(), "mart1": mart_rows(marts), "r1": r1}
    w2 = load_warehouse(spark, build_feeds(spark, batch2_rows(), orphan_customers=(99,)), dwh, B2)
    r2 = refresh_mart(w2, marts, B2)
    state.update(fact2=w2.f_order.count(), mart2=mart_rows(marts), r2=r2,
                 log=[str(r[0]) for r in read_log(marts).orderBy("id").select("load_dttm").collect()])
    return state


def test_fact_rows(golden):
    assert golden["fact1"] == 4
    assert golden["fact2"] == 6


def test_mart_after_first_batch(golden):
    assert golden["mart1"] == AFTER_1


def test_mart_after_second_batch(golden):
    assert golden["mart2"] == AFTER_2


def test_second_refresh_only_recomputes_changed_customers(golden):
    # orders 3, 6 and 7 changed: Cy and Ed are recomputed, Di is not
    assert golden["r2"].customers_recomputed == 2


def test_log_holds_both_batch_stamps(golden):
    assert golden["log"] == ["2024-03-01 10:00:00", "2024-03-05 10:00:00"]


def test_favourite_from_the_delta_only(spark):
    """As-written option: the favourite craftsman counted over the changed orders only."""
    from starmart.session import new_work_root
    root = new_work_root(spark, "golden-delta")
    dwh, marts = TableStore(spark, f"{root}/dwh"), TableStore(spark, f"{root}/marts")
    w1 = load_warehouse(spark, build_feeds(spark, batch1_rows(), orphan_customers=(99,)), dwh, B1)
    refresh_mart(w1, marts, B1, top="delta")
    w2 = load_warehouse(spark, build_feeds(spark, batch2_rows(), orphan_customers=(99,)), dwh, B2)
    refresh_mart(w2, marts, B2, top="delta")
    got = {(r.customer_name, r.report_period): r.top_master for r in read_mart(marts).collect()}
    # Cy's changed orders (3 and 7) are both rugs by Bo; Di was not recomputed
    assert got == {("Cy", "2024-01"): "Bo", ("Cy", "2024-02"): "Bo", ("Cy", "2024-03"): "Bo",
                   ("Di", "2024-01"): "Bo", ("Ed", "2024-03"): "Ada"}
