"""Reports over a few hand-built orders, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as N

import pytest

from feedrows import build_feeds, order
from starmart import jobs
from starmart.plans import analytics
from starmart.plans.warehouse import load_warehouse
from starmart.sources.store import TableStore

ADA, BO = ("Ada", "ada@example.com"), ("Bo", "bo@example.com")
CY, DI, ED = ("Cy", "cy@example.com"), ("Di", "di@example.com"), ("Ed", "ed@example.com")
D = dt.date

# Made up for the test: mugs cost 10.05, vases 14.95 (both Ada's ceramics), rugs 25.00 (Bo's textiles).
ORDERS = [
    order(1, "wide", "Cy", "Mug", "2024-01-05", "2024-01-10", "done"),
    order(2, "wide", "Cy", "Rug", "2024-02-01", None, "created"),
    order(3, "normalised", "Di", "Mug", "2024-01-20", "2024-01-21", "done"),
    order(4, "normalised", "Di", "Vase", "2024-01-25", None, "delivery"),
    order(5, "external", "Ed", "Mug", "2024-02-10", "2024-02-09", "done"),
]

EXPECTED = {
    "product_type_monthly_revenue": [
        ("ceramics", "2024-01", N("35.05"), 3, N("11.68")), ("ceramics", "2024-02", N("10.05"), 1, N("10.05")),
        ("textiles", "2024-02", N("25.00"), 1, N("25.00"))],
    "platform_revenue_by_month": [("2024-01", N("35.05"), N("3.505"), 3, 2, 1), ("2024-02", N("35.05"), N("3.505"), 2, 2, 2)],
    "status_funnel_by_month": [("2024-01", "delivery", 1, 1 / 3), ("2024-01", "done", 2, 2 / 3),
                               ("2024-02", "created", 1, 0.5), ("2024-02", "done", 1, 0.5)],
    "craftsman_completion_percentiles": [(*ADA, 3, 0.0, 1.0, 3.0, pytest.approx(4.2))],
    "top_craftsmen_per_month": [("2024-01", 1, *ADA, 3, 1.0), ("2024-02", 1, *ADA, 1, 0.5), ("2024-02", 2, *BO, 1, 0.5)],
    "customer_lifetime_summary": [
        (*CY, 2, N("31.55"), 4, 2, D(2024, 1, 5), D(2024, 2, 1), "Ada"),
        (*DI, 2, N("22.50"), 3, 1, D(2024, 1, 20), D(2024, 1, 25), "Ada"),
        (*ED, 1, N("9.05"), 1, 1, D(2024, 2, 10), D(2024, 2, 10), "Ada")],
    "craftsman_monthly_report": [
        (*ADA, "2024-01", N("35.05"), N("31.55"), 4, 3, N("11.68"), N("3.0"), 2, 1, 2, "ceramics"),
        (*ADA, "2024-02", N("10.05"), N("9.05"), 1, 1, N("10.05"), N("-1.0"), 1, 0, 1, "ceramics"),
        (*BO, "2024-02", N("25.00"), N("22.50"), 3, 1, N("25.00"), None, 0, 1, 1, "textiles")],
    "month_over_month_customer_spend": [
        (*CY, "2024-01", N("9.05"), None, None, None), (*CY, "2024-02", N("22.50"), "2024-01", N("9.05"), N("13.45")),
        (*DI, "2024-01", N("22.50"), None, None, None), (*ED, "2024-02", N("9.05"), None, None, None)],
    "customer_cohort_retention": [("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 2, 1, 0.5), ("2024-02", 0, 1, 1, 1.0)],
    "repeat_customer_rate": [("2024-01", 2, 0, 0.0), ("2024-02", 2, 1, 0.5)],
    "craftsman_customer_share": [(*ADA, 4, 3, 2, 0.5), (*BO, 1, 1, 1, 1.0)],
    "backdated_orders": [],
}

# Joins that a report may take: names to its groups, and prices where each order needs one.
MOST_JOINS = {"product_type_monthly_revenue": 1, "platform_revenue_by_month": 1, "status_funnel_by_month": 0,
              "craftsman_completion_percentiles": 1, "top_craftsmen_per_month": 2, "customer_lifetime_summary": 4,
              "craftsman_monthly_report": 4, "month_over_month_customer_spend": 2}


@pytest.fixture(scope="module")
def warehouse(spark):
    from starmart.session import new_work_root
    store = TableStore(spark, new_work_root(spark, "analytics"))
    return load_warehouse(spark, build_feeds(spark, ORDERS), store, "2025-01-01")


@pytest.mark.parametrize("name", EXPECTED)
def test_report(warehouse, name):
    report = getattr(analytics, name)(warehouse)
    assert sorted((tuple(r) for r in report.collect()), key=lambda r: [str(x) for x in r[:4]]) == EXPECTED[name]
    joins = report._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins <= MOST_JOINS.get(name, joins)


def test_lasting_warehouse(spark, work, monkeypatch):
    feeds = {"first": build_feeds(spark, ORDERS[:4]), "second": build_feeds(spark, ORDERS)}
    monkeypatch.setattr(jobs, "read_feeds", lambda spark, folder: feeds[folder])
    assert jobs.update_marts(spark, "first", work, "2025-01-01") == ["2024-01", "2024-02"]
    marts = TableStore(spark, f"{work}/marts")
    ids = {(r.customer_name, r.report_period): r.id for r in jobs.read_mart(marts).collect()}
    assert jobs.update_marts(spark, "second", work, "2025-01-02") == ["2024-02"]
    assert jobs.update_marts(spark, "second", work, "2025-01-03") == []
    after = {(r.customer_name, r.report_period): r.id for r in jobs.read_mart(marts).collect()}
    assert after == ids | {("Ed", "2024-02"): max(ids.values()) + 1}
