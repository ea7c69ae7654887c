"""Physical plans: no Python in the hot path, no cartesian products, pushdown."""

import pytest

from starmart import jobs
from starmart.plans.refresh import changed_fact
from starmart.plans.report import report_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    return jobs.shared_load(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("name", ["customer_report", "order_details", "craftsman_monthly_report",
                                  "customer_cohort_retention", "top_products_by_revenue"])
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_change_detection_pushes_stamp_filters_to_the_scans(loaded):
    text = plan_text(changed_fact(loaded.warehouse, "2024-01-01 00:00:00.000000"))
    assert text.count("PushedFilters: [IsNotNull(load_dttm), GreaterThan(load_dttm") >= 3


def test_report_reads_only_needed_columns_of_the_product_dimension(loaded):
    text = plan_text(report_rows(loaded.warehouse))
    assert "ReadSchema: struct<product_id:bigint,product_price:decimal(15,2)>" in text


@pytest.mark.parametrize("name", ["top_products_by_revenue", "top_craftsmen_per_month"])
def test_top_k_keeps_only_k_rows_per_group_before_the_shuffle(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_favourite_craftsman_is_a_map_side_aggregate(loaded):
    from starmart.plans.report import top_craftsman
    text = plan_text(top_craftsman(loaded.warehouse.f_order, loaded.warehouse.d_craftsman))
    assert "partial_min" in text and "Window" not in text
