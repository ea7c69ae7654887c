"""Generic operators: id assignment, upsert, exact mean and median, folding."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.columns import fold, mean_half_up, median_days
from starmart.operators.ids import assign_ids
from starmart.operators.upsert import upsert


def test_ids_follow_key_order_for_any_partitioning(spark):
    # made-up keys, including case and space variants that must stay apart
    keys = ["b", "a", "B", " a", "ä", "z", "Ж", "a "] * 1
    expected = {k: i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
        got = {r.k: r.id for r in assign_ids(df, ["k"], "id").collect()}
        assert got == expected


def test_ids_start_above_the_given_offset(spark):
    df = spark.range(50).select(F.col("id").alias("k"))
    got = sorted(r.id for r in assign_ids(df, ["k"], "id", start=100).collect())
    assert got == list(range(101, 151))


def test_ids_of_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_ids(df, ["k"], "id").count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=40, unique=True),
       st.integers(min_value=1, max_value=6))
def test_ids_are_a_rank_whatever_the_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k int").repartition(parts)
    got = {r.k: r.id for r in assign_ids(df, ["k"], "id").collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


def test_upsert_updates_inserts_and_never_deletes(spark):
    target = spark.createDataFrame(
        [(1, "a", "x", None), (2, "b", "y", None), (3, "c", None, None)],
        "id long, k string, v string, load_dttm timestamp")
    target = target.withColumn("load_dttm", F.to_timestamp(F.lit("2024-01-01 00:00:00")))
    source = spark.createDataFrame([("a", "x"), ("b", "changed"), ("c", "now set"), ("d", "new")],
                                   "k string, v string")
    out = {r.k: r for r in upsert(target, source, ["k"], ["v"], "id", "2024-02-01 00:00:00").collect()}
    assert {k: (r.id, r.v, str(r.load_dttm), r._restamped) for k, r in out.items()} == {
        "a": (1, "x", "2024-01-01 00:00:00", False),
        "b": (2, "changed", "2024-02-01 00:00:00", True),
        "c": (3, "now set", "2024-02-01 00:00:00", True),
        "d": (4, "new", "2024-02-01 00:00:00", True),
    }


def test_upsert_can_set_a_value_back_to_null(spark):
    target = spark.createDataFrame([(1, "a", "x")], "id long, k string, v string")
    source = spark.createDataFrame([("a", None)], "k string, v string")
    out = upsert(target, source, ["k"], ["v"], "id", "2024-02-01 00:00:00", stamp_col=None).collect()
    assert [(r.id, r.v, r._restamped) for r in out] == [(1, None, True)]


def test_upsert_touch_always_restamps_unchanged_rows(spark):
    target = spark.createDataFrame([(1, "a", "x", None)], "id long, k string, v string, load_dttm timestamp")
    source = spark.createDataFrame([("a", "x")], "k string, v string")
    out = upsert(target, source, ["k"], ["v"], "id", "2024-02-01 00:00:00", touch="always").collect()
    assert str(out[0].load_dttm) == "2024-02-01 00:00:00"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10 ** 7), min_size=1, max_size=30))
def test_mean_rounds_half_up_exactly(spark, cents):
    df = spark.createDataFrame([(Decimal(c) / 100,) for c in cents], "p decimal(15,2)")
    got = df.agg(mean_half_up(F.sum("p"), F.count("p"))).first()[0]
    n, s = len(cents), sum(cents)
    assert got == Decimal((2 * s + n) // (2 * n)) / 100


def test_mean_of_a_large_group_is_not_rounded_twice(spark):
    # 20001 prices summing to 0.xx4999.. of a cent per row: one rounding gives .00
    n = 20001
    df = spark.range(n).select(F.when(F.col("id") < 10000, F.lit(Decimal("0.01")))
                               .otherwise(F.lit(Decimal("0.00"))).cast("decimal(15,2)").alias("p"))
    got = df.agg(mean_half_up(F.sum("p"), F.count("p"))).first()[0]
    assert got == Decimal("0.00")


def test_median_interpolates_and_skips_nulls(spark):
    df = spark.createDataFrame([(2,), (5,), (None,)], "d int")
    assert df.agg(median_days("d")).first()[0] == 3.5
    assert spark.createDataFrame([(None,)], "d int").agg(median_days("d")).first()[0] is None


def test_fold_trims_white_space_and_lower_cases(spark):
    df = spark.createDataFrame([(" Ада@Example.COM \t",)], "s string")
    assert df.select(fold("s")).first()[0] == "ада@example.com"
