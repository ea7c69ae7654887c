"""Changes must reach the mart however close loads are and wherever a stream stops."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedrows import build_feeds, order
from starmart.operators.checks import mart_violations
from starmart.plans.models import completion_days_model, with_cancel_rate
from starmart.plans.refresh import read_mart, refresh_mart, setup_mart
from starmart.plans.report import report_rows
from starmart.plans.warehouse import load_warehouse
from starmart.schemas import CONFORMED_SCHEMA
from starmart.sources.store import TableStore

FIRST = order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created")
SECOND = order(2, "wide", "Di", "Rug", "2024-01-06", None, "created")


@pytest.fixture
def tables(spark, work):
    marts = TableStore(spark, f"{work}/marts")
    setup_mart(marts)
    return TableStore(spark, f"{work}/dwh"), marts


def test_two_loads_within_a_second_both_reach_the_mart(spark, tables):
    dwh, marts = tables
    at = dt.datetime(2024, 3, 1, 10, 0, 0, 250_000)
    for i, rows in enumerate(([FIRST], [FIRST, SECOND])):
        ts = at + dt.timedelta(milliseconds=i)
        refresh_mart(load_warehouse(spark, build_feeds(spark, rows), dwh, ts), marts, ts)
    assert {r.customer_name for r in read_mart(marts).collect()} == {"Cy", "Di"}


@pytest.mark.parametrize("again", ["2024-03-01 10:00:00", "2024-03-01 10:00:00.000000", dt.datetime(2024, 3, 1, 10)])
def test_a_load_with_the_stamp_of_the_last_one_is_refused(spark, tables, again):
    dwh, _ = tables
    load_warehouse(spark, build_feeds(spark, [FIRST]), dwh, "2024-03-01 10:00:00")
    with pytest.raises(ValueError, match="not later"):
        load_warehouse(spark, build_feeds(spark, [FIRST, SECOND]), dwh, again)


def stream(spark, folder, checkpoint, loader):
    (spark.readStream.schema(CONFORMED_SCHEMA).parquet(folder).writeStream.option("checkpointLocation", checkpoint)
          .foreachBatch(loader.process).trigger(availableNow=True).start().awaitTermination())


def test_an_oversized_price_is_reported(spark, tables):
    rows = [order(1, "wide", "Cy", "Mug", "2024-01-05", None, "created", product_price=Decimal("100000000.00"))]
    w = load_warehouse(spark, build_feeds(spark, rows), tables[0], "2024-03-01")
    assert "overflow:avg_price_order" in {r.rule for r in mart_violations(report_rows(w)).collect()}


def test_a_craftsman_who_is_new_in_the_validation_quarter(spark, tables):
    rows = [order(i, "wide", "Cy", "Mug", f"2024-0{i}-05", f"2024-0{i}-09", "done") for i in range(1, 5)]
    rows += [order(10 + i, "wide", "Di", "Rug", f"2024-0{i}-07", f"2024-0{i}-08", "done") for i in range(5, 10)]
    w = load_warehouse(spark, build_feeds(spark, rows), tables[0], "2024-12-01")
    assert completion_days_model(w, "2024-08-01").where("predicted_days IS NULL").count() == 0


def test_a_training_row_does_not_see_its_own_outcome(spark):
    def rate(label):
        train = spark.createDataFrame([(1, 0, label), (1, 1, 1.0), (1, 2, 0.0)], "member int, id int, label double")
        return with_cancel_rate(train, train, "member", "m", 0.1, True).where(F.col("id") == 0).first()["m_rate"]
    assert rate(0.0) == rate(1.0) == 0.5
