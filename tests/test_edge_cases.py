"""One case per tricky rule of the load and the refresh."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedrows import build_feeds, order
from starmart.operators.checks import MartConstraintError
from starmart.plans.refresh import (
    GRAIN_CUSTOMER, PRECISION_DATE, mark_value, plan_refresh, read_log, read_mart, refresh_mart, setup_mart,
    write_mart,
)
from starmart.plans.warehouse import KeyConflict, load_warehouse, open_warehouse, read_rejects
from starmart.session import new_work_root
from starmart.sources.store import TableStore

T1, T2, T3 = "2024-03-01 10:00:00", "2024-03-05 10:00:00", "2024-03-09 10:00:00"


def stores(spark):
    root = new_work_root(spark, "edge")
    return TableStore(spark, f"{root}/dwh"), TableStore(spark, f"{root}/marts")


def load(spark, dwh, rows, ts, **kw):
    return load_warehouse(spark, build_feeds(spark, rows), dwh, ts, **kw)


def test_two_addresses_for_one_key_keep_the_later_order(spark):
    dwh, _ = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created", customer_address="old"),
            order(2, "wide", "Cy", "Vase", "2024-02-05", None, "created", customer_address="new")]
    w = load(spark, dwh, rows, T1)
    assert [r.customer_address for r in w.d_customer.collect()] == ["new"]
    dwh2, _ = stores(spark)
    with pytest.raises(KeyConflict):
        load(spark, dwh2, rows, T1, on_conflict="error")


def test_null_key_is_rejected_on_every_load(spark):
    dwh, _ = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created", customer_email=None),
            order(2, "wide", "Di", "Mug", "2024-01-06", None, "created")]
    for ts in (T1, T2):
        w = load(spark, dwh, rows, ts)
        assert w.f_order.count() == 1
        assert [r.customer_name for r in w.d_customer.collect()] == ["Di"]
        assert [r.reason for r in read_rejects(dwh).collect()] == ["customer_email"]


def test_reload_gives_empty_delta_unless_touch_always(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created"),
            order(2, "wide", "Di", "Rug", "2024-01-06", None, "created")]
    w = load(spark, dwh, rows, T1)
    refresh_mart(w, marts, T1)
    w = load(spark, dwh, rows, T2)
    assert refresh_mart(w, marts, T2).customers_recomputed == 0
    assert read_log(marts).count() == 1
    w = load(spark, dwh, rows, T3, touch="always")
    assert w.f_order.where(F.col("load_dttm") == F.to_timestamp(F.lit(T3))).count() == 2
    assert refresh_mart(w, marts, T3).customers_recomputed == 2


def test_same_fact_key_twice_keeps_one_and_rejects_the_other(spark):
    dwh, _ = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "delivery"),
            order(2, "wide", "Cy", "Mug", "2024-01-05", "2024-01-09", "done")]
    w = load(spark, dwh, rows, T1)
    facts = w.f_order.collect()
    assert [(str(r.order_completion_date), r.order_status) for r in facts] == [("2024-01-09", "done")]
    rejects = read_rejects(dwh).collect()
    assert [(r.order_id, r.reason) for r in rejects] == [(1, "fact_key_conflict")]
    dwh2, _ = stores(spark)
    with pytest.raises(KeyConflict):
        load(spark, dwh2, rows, T1, on_conflict="error")


def test_row_stamped_at_the_mark_is_not_read_again(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")]
    w = load(spark, dwh, rows, T1)
    refresh_mart(w, marts, T1)
    assert mark_value(read_log(marts)).startswith("2024-03-01 10:00:00")
    assert plan_refresh(w, marts, T2).customers.count() == 0


def test_date_precision_reads_the_same_day_again(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")]
    w = load(spark, dwh, rows, T1)
    r = refresh_mart(w, marts, T1, precision=PRECISION_DATE)
    assert r.logged.startswith("2024-03-01 00:00:00")
    assert plan_refresh(w, marts, T2).customers.count() == 1


def test_customer_grain_keeps_the_latest_month(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created"),
            order(2, "wide", "Cy", "Rug", "2024-03-03", None, "created"),
            order(3, "wide", "Di", "Rug", "2024-01-20", None, "created")]
    w = load(spark, dwh, rows, T1)
    refresh_mart(w, marts, T1, grain=GRAIN_CUSTOMER)
    got = sorted((r.customer_name, r.report_period, r.top_master) for r in read_mart(marts).collect())
    assert got == [("Cy", "2024-03", "Ada"), ("Di", "2024-01", "Bo")]


def test_customer_grain_keeps_ids_when_the_month_moves(spark):
    dwh, marts = stores(spark)
    first = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")]
    w = load(spark, dwh, first, T1)
    refresh_mart(w, marts, T1, grain=GRAIN_CUSTOMER)
    before = {r.customer_name: r.id for r in read_mart(marts).collect()}
    w = load(spark, dwh, first + [order(2, "wide", "Cy", "Rug", "2024-03-03", None, "created")], T2)
    refresh_mart(w, marts, T2, grain=GRAIN_CUSTOMER)
    after = [(r.customer_name, r.id, r.report_period) for r in read_mart(marts).collect()]
    assert after == [("Cy", before["Cy"], "2024-03")]


def test_setup_twice_keeps_data_and_reset_empties_both(spark):
    dwh, marts = stores(spark)
    w = load(spark, dwh, [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")], T1)
    refresh_mart(w, marts, T1)
    setup_mart(marts)
    assert read_mart(marts).count() == 1 and read_log(marts).count() == 1
    setup_mart(marts, reset=True)
    assert read_mart(marts).count() == 0 and read_log(marts).count() == 0


def test_null_and_unknown_statuses(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, None),
            order(2, "wide", "Cy", "Vase", "2024-01-06", None, "cancelled")]
    refresh_mart(load(spark, dwh, rows, T1), marts, T1)
    r = read_mart(marts).collect()[0]
    assert r.count_order == 2
    assert (r.count_order_created, r.count_order_in_progress, r.count_order_delivery,
            r.count_order_done, r.count_order_not_done) == (0, 0, 0, 0, 1)


def test_median_counts_negative_durations_whatever_the_status(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", "2024-01-03", "done"),
            order(2, "wide", "Cy", "Vase", "2024-01-06", "2024-01-11", "delivery")]
    refresh_mart(load(spark, dwh, rows, T1), marts, T1)
    assert read_mart(marts).collect()[0].median_time_order_completed == Decimal("1.5")


def test_new_price_is_a_new_product_and_fact_row(spark):
    dwh, _ = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")]
    load(spark, dwh, rows, T1)
    w = load(spark, dwh, rows + [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created",
                                       product_price=Decimal("11.00"))], T2)
    assert w.d_product.count() == 2 and w.f_order.count() == 2


def test_missing_order_stays_and_completion_can_return_to_null(spark):
    dwh, _ = stores(spark)
    load(spark, dwh, [order(1, "wide", "Cy", "Mug", "2024-01-05", "2024-01-09", "done"),
                      order(2, "wide", "Di", "Rug", "2024-01-06", None, "created")], T1)
    w = load(spark, dwh, [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "delivery")], T2)
    rows = {r.order_status: r for r in w.f_order.collect()}
    assert set(rows) == {"delivery", "created"}
    assert rows["delivery"].order_completion_date is None
    assert str(rows["delivery"].load_dttm) == T2
    assert str(rows["created"].load_dttm) == T1


def test_dimension_only_change_updates_all_months_and_keeps_ids(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created"),
            order(2, "wide", "Cy", "Rug", "2024-02-05", None, "created")]
    refresh_mart(load(spark, dwh, rows, T1), marts, T1)
    before = sorted((r.id, r.report_period, r.customer_expenses) for r in read_mart(marts).collect())
    moved = [dict(r, customer_address="9 New Road") for r in rows]
    refresh_mart(load(spark, dwh, moved, T2), marts, T2)
    after = read_mart(marts).collect()
    assert {r.customer_address for r in after} == {"9 New Road"}
    assert sorted((r.id, r.report_period, r.customer_expenses) for r in after) == before


def test_constraint_violation_stops_the_refresh_before_any_write(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created", customer_address=None)]
    w = load(spark, dwh, rows, T1)
    setup_mart(marts)
    with pytest.raises(MartConstraintError):
        refresh_mart(w, marts, T1)
    assert read_mart(marts).count() == 0 and read_log(marts).count() == 0


def test_mean_overflow_stops_the_refresh(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created", product_price=Decimal("100000000.00"))]
    w = load(spark, dwh, rows, T1)
    setup_mart(marts)
    with pytest.raises(MartConstraintError):
        refresh_mart(w, marts, T1)
    assert read_log(marts).count() == 0


def test_empty_feeds_give_empty_tables_and_no_log_entry(spark):
    dwh, marts = stores(spark)
    w = load(spark, dwh, [], T1)
    r = refresh_mart(w, marts, T1)
    assert w.f_order.count() == 0 and w.d_customer.count() == 0
    assert r.logged is None and read_log(marts).count() == 0 and read_mart(marts).count() == 0


def test_replay_after_the_mart_was_written_but_not_the_log(spark):
    dwh, marts = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")]
    w = load(spark, dwh, rows, T1)
    refresh_mart(w, marts, T1)
    w = load(spark, dwh, rows + [order(2, "wide", "Di", "Rug", "2024-02-05", None, "created")], T2)
    write_mart(plan_refresh(w, marts, T2), marts)
    stopped = sorted(tuple(r) for r in read_mart(marts).collect())
    refresh_mart(w, marts, T2)
    assert sorted(tuple(r) for r in read_mart(marts).collect()) == stopped
    assert [str(r.load_dttm) for r in read_log(marts).orderBy("id").collect()] == [T1, T2]


def test_orders_without_lookup_partner_are_dropped(spark):
    dwh, _ = stores(spark)
    rows = [order(1, "normalised", "Cy", "Mug", "2024-01-05", None, "created"),
            order(2, "external", "Di", "Rug", "2024-01-06", None, "created")]
    w = load_warehouse(spark, build_feeds(spark, rows, orphan_customers=(32,)), dwh, T1)
    assert [r.customer_name for r in w.d_customer.collect()] == ["Cy"]


def test_interrupted_load_leaves_the_previous_state_and_rerun_matches(spark):
    from starmart.plans.warehouse import WarehouseLoad
    dwh, _ = stores(spark)
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")]
    feeds = build_feeds(spark, rows)
    stopped = WarehouseLoad(spark, feeds, dwh, T1)
    stopped.stage()
    stopped.members()
    assert open_warehouse(dwh).d_customer.count() == 0
    assert "d_customer" in dwh.unfinished()
    w = load_warehouse(spark, feeds, dwh, T1)
    assert w.d_customer.count() == 1 and w.f_order.count() == 1
