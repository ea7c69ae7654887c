"""What the load and its reports move between tasks: no order takes its product's description along."""

import re

import pytest
from pyspark.sql import functions as F

from feedrows import build_feeds, order
from starmart.functions.columns import digest
from starmart.operators.upsert import upsert
from starmart.plans.warehouse import (
    WarehouseLoad, accepted, fact_digest, fact_groups, load_warehouse, lookup_member_ids, order_details,
)
from starmart.schemas import CONFORMED_COLS, FACT_KEY, MEMBERS
from starmart.sources.feeds import conformed_rows, consolidate
from starmart.sources.store import TableStore


@pytest.fixture
def joins_by_shuffle(spark):
    """Tables as small as these would be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_with_orders(df, capsys) -> set[str]:
    """The columns, as stored, that some shuffle in the plan of `df` moves together with the orders' status."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    stored = {c for cols in re.findall(r"\) (?:LocalTable)?Scan.*\nOutput \[\d+\]: \[(.*)\]", plan) for c in cols.split(", ")}
    moved = [cols.split(", ") for cols in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]
    return {c.partition("#")[0] for cols in moved if any(c.startswith("order_status#") for c in cols) for c in cols if c in stored}


def feeds(spark):
    return build_feeds(spark, [order(1, "wide", "Cy", "Mug", "2024-01-05", "2024-01-07", "done"),
                               order(1, "external", "Cy", "Mug", "2024-01-05", "2024-01-07", "done"),
                               order(2, "catalogue", "Cy", "Vase", "2024-01-10", None, "created"),
                               order(3, "normalised", "Di", "Rug", "2024-02-03", None, "delivery")])


def test_descriptions_do_not_travel_with_orders(spark, work, joins_by_shuffle, capsys):
    w = load_warehouse(spark, feeds(spark), TableStore(spark, f"{work}/dwh"), "2024-03-01 00:00:00")
    for df in (consolidate(feeds(spark)), order_details(w)):
        moved = shuffled_with_orders(df, capsys)
        assert "order_status" in moved and "product_description" not in moved


def test_consolidated_rows_are_the_distinct_conformed_ones(spark):
    """Also where descriptions are missing, empty or differ in white space only."""
    some = feeds(spark)
    changed = [some["src1_wide_orders"].withColumn("product_description", F.lit(d).cast("string")) for d in (None, "", " ", "a", None)]
    wide = some["src1_wide_orders"]
    for df in changed:
        wide = wide.unionByName(df).unionByName(df.withColumn("order_id", F.lit(None).cast("long")))
    some.tables["src1_wide_orders"] = wide
    got, want = consolidate(some), conformed_rows(some).distinct()
    assert got.columns == list(CONFORMED_COLS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def exchanges(df, capsys) -> int:
    df.explain("formatted")
    return len(re.findall(r"\) Exchange\n", capsys.readouterr().out))


def test_fact_keys_are_grouped_where_the_customer_join_left_them(spark, work, joins_by_shuffle, capsys, monkeypatch):
    monkeypatch.setattr("starmart.session.BROADCAST_BYTES", 0)
    w = load_warehouse(spark, feeds(spark), TableStore(spark, f"{work}/dwh"), "2024-03-01 00:00:00")
    rows = lookup_member_ids(accepted(consolidate(feeds(spark))), {spec.table: w.dim(spec) for spec in MEMBERS})
    groups = fact_groups(rows)
    assert exchanges(groups, capsys) == exchanges(rows, capsys)
    assert groups.columns == [*FACT_KEY, "_best", "_n"] and groups.count() == 3


def test_staged_rows_give_keys_without_their_descriptions(spark, work, capsys):
    run = WarehouseLoad(spark, feeds(spark), TableStore(spark, f"{work}/dwh"), "2024-03-01 00:00:00")
    rows = accepted(run.stage())
    keys = rows.select("order_id", fact_digest(rows).alias("key"))
    keys.explain("formatted")
    assert "product_description#" not in capsys.readouterr().out
    read = run.staged.select(*CONFORMED_COLS)
    assert keys.exceptAll(read.select("order_id", fact_digest(read))).count() == 0


@pytest.mark.parametrize("missing", [None, "a"])
def test_upsert_by_digest_matches_the_same_rows(spark, missing):
    """Keys with a missing part match nothing, as in joins on the key itself."""
    columns = "id long, name string, email string, address string"
    old = spark.createDataFrame([(1, "a", "x", "old"), (2, "b", "x", "same"), (3, missing, None, "old")], columns)
    new = spark.createDataFrame([("a", "x", "new"), ("b", "x", "same"), (missing, None, "new"), ("ax", "", "new")],
                                "name string, email string, address string")
    by_key, by_digest = (upsert(old, new, ("name", "email"), ("address",), "id", "2024-03-01", stamp_col=None, match_by=m)
                         for m in (None, digest("name", "email")))
    assert by_digest.count() == 5 and by_key.exceptAll(by_digest).count() == 0


def test_customers_are_joined_before_rows_carry_other_names(spark, work, joins_by_shuffle, capsys):
    w = load_warehouse(spark, feeds(spark), TableStore(spark, f"{work}/dwh"), "2024-03-01 00:00:00")
    details = order_details(w, w.f_order.withColumn("is_late", F.lit(False)), keep=("is_late",))
    details.explain("formatted")
    plan = capsys.readouterr().out
    to_customers = [cols for cols, by in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)#", plan)
                    if by == "customer_id" and "order_status#" in cols]
    assert len(to_customers) == 1 and "craftsman_name#" not in to_customers[0]
    assert details.where("NOT is_late").count() == 3


@pytest.mark.parametrize("last_id", [None, 7])
def test_upsert_shuffles_long_rows_once(spark, joins_by_shuffle, capsys, last_id):
    columns = "id long, name string, month string, address string"
    old = spark.createDataFrame([(1, "a", "01", "old"), (2, "b", "01", None), (3, "c", "01", "kept")], columns)
    new = spark.createDataFrame([("a", "01", "new"), ("b", "01", None), ("d", "02", "x"), ("e", "01", None)],
                                "name string, month string, address string")
    plain, long = (upsert(old, new, ("name", "month"), ("address",), "id", "2024-03-01", id_order=("month", "name"),
                          stamp_col=None, last_id=last_id, long_rows=flag) for flag in (False, True))
    long.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("_s_address#" in cols for cols in moved) == 1 and sum("_t_address#" in cols for cols in moved) == 1
    assert long.count() == 5 and plain.exceptAll(long).count() == 0
