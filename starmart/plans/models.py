"""Learned estimates over the warehouse, with Spark ML.

Both models train on orders created before a cutoff and score the orders created
from it, so the evaluation never sees the future. Per-member statistics (target
encodings, medians) are computed from the training rows only, with grouped
aggregates, and joined on by member id; the classifier is a Spark ML pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse, order_details
from starmart.schemas import FACT_BUSINESS_KEY

COMPLETION_CUTOFF = "2024-10-01"
CANCELLATION_CUTOFF = "2024-07-01"
MAX_DAYS = 365


def _timing(d: DataFrame) -> DataFrame:
    return (d.withColumn("month", F.month("order_created_date").cast("double"))
             .withColumn("weekday", F.dayofweek("order_created_date").cast("double"))
             .withColumn("price", F.col("product_price").cast("double"))
             .withColumn("type", F.coalesce(F.col("product_type"), F.lit(""))))


def completion_rows(w: Warehouse) -> DataFrame:
    """Done orders with a completion date 0 to 365 days after creation."""
    d = order_details(w)
    return d.where((F.col("order_status") == "done") & F.col("days_to_complete").between(0, MAX_DAYS))


def craftsman_median_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Each craftsman's training median of days (overall median when it has none)."""
    overall = train.agg(F.percentile("days_to_complete", 0.5)).first()[0]
    med = train.groupBy("craftsman_id").agg(F.percentile("days_to_complete", 0.5).alias("baseline_days"))
    return (rows.join(med, "craftsman_id", "left")
                .withColumn("baseline_days", F.coalesce("baseline_days", F.lit(float(overall or 0.0)))))


# Candidate shrinkage strengths, in pseudo-orders of the overall median.
SHRINK_GRID = (0.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0, 200.0, 500.0, 1000.0, 1e9)


def _shrunk(overall: float, k: float) -> F.Column:
    """The craftsman's median drawn towards the overall one, which new craftsmen get."""
    n = F.coalesce(F.col("c_n"), F.lit(0.0))
    total = F.coalesce(F.col("c_median"), F.lit(overall)) * n + F.lit(overall) * F.lit(k)
    return F.coalesce(F.try_divide(total, n + F.lit(k)), F.lit(overall))


def _craftsman_stats(train: DataFrame) -> DataFrame:
    return train.groupBy("craftsman_id").agg(F.percentile("days_to_complete", 0.5).alias("c_median"),
                                            F.count(F.lit(1)).cast("double").alias("c_n"))


def completion_days_model(w: Warehouse, cutoff: str = COMPLETION_CUTOFF) -> DataFrame:
    """Predicted days to completion for the orders created from `cutoff` (the holdout).

    Days to completion are long-tailed, so the estimate is a median: each
    craftsman's training median, pulled toward the overall median by a strength k
    (in pseudo-orders) that is learned on the last quarter of the training span,
    so craftsmen with few orders are not judged by a handful of them. All
    statistics are grouped aggregates over the training rows.
    """
    rows = completion_rows(w)
    cut = F.lit(cutoff).cast("date")
    train = rows.where(F.col("order_created_date") < cut)
    hold = rows.where(F.col("order_created_date") >= cut)
    valid_from = F.add_months(cut, -3)
    fit = train.where(F.col("order_created_date") < valid_from)
    valid = train.where(F.col("order_created_date") >= valid_from)
    fit_overall = float(fit.agg(F.percentile("days_to_complete", 0.5)).first()[0] or 0.0)
    scored = valid.join(_craftsman_stats(fit), "craftsman_id", "left")
    errors = scored.agg(*[F.avg(F.abs(F.col("days_to_complete") - _shrunk(fit_overall, k)))
                          .alias(f"e{i}") for i, k in enumerate(SHRINK_GRID)]).first()
    best = min(range(len(SHRINK_GRID)), key=lambda i: (errors[i] if errors[i] is not None else float("inf"), i))
    k = SHRINK_GRID[best]
    overall = float(train.agg(F.percentile("days_to_complete", 0.5)).first()[0] or 0.0)
    out = hold.join(_craftsman_stats(train), "craftsman_id", "left")
    return out.select(*FACT_BUSINESS_KEY, F.col("days_to_complete").alias("actual_days"),
                      _shrunk(overall, k).cast("double").alias("predicted_days"))


def completion_model_error(w: Warehouse, cutoff: str = COMPLETION_CUTOFF) -> dict:
    """Holdout mean absolute error of the model and of the per-craftsman median baseline."""
    rows = completion_rows(w)
    train = rows.where(F.col("order_created_date") < F.lit(cutoff).cast("date"))
    hold = rows.where(F.col("order_created_date") >= F.lit(cutoff).cast("date"))
    base = craftsman_median_baseline(train, hold).agg(
        F.avg(F.abs(F.col("days_to_complete") - F.col("baseline_days")))).first()[0]
    pred = completion_days_model(w, cutoff).agg(
        F.avg(F.abs(F.col("actual_days") - F.col("predicted_days")))).first()[0]
    return {"model_mae": pred, "baseline_mae": base}


def with_cancel_rate(df: DataFrame, train: DataFrame, member: str, name: str, base_rate: float,
                     in_training: bool) -> DataFrame:
    """Add `<name>_rate` and `<name>_volume`: how often and how much a member's training orders were cancelled.

    A training row is left out of its own rate, or the model would learn from the outcome.
    """
    stats = train.groupBy(member).agg(F.sum("label").alias("_cancelled"), F.count(F.lit(1)).alias("_n"))
    own = F.lit(int(in_training))
    n = F.coalesce(F.col("_n"), F.lit(0)) - own
    rate = F.try_divide(F.col("_cancelled") - own * F.col("label"), n)
    return (df.join(stats, member, "left")
              .withColumn(f"{name}_rate", F.coalesce(rate, F.lit(float(base_rate))))
              .withColumn(f"{name}_volume", F.log1p(n)).drop("_cancelled", "_n"))


def order_cancellation_model(w: Warehouse, cutoff: str = CANCELLATION_CUTOFF) -> DataFrame:
    """Probability that an order created from `cutoff` ends cancelled.

    Logistic regression on: the craftsman's and the customer's training cancel
    rates and order volumes, product type,
    price, creation month and weekday. Training uses orders created before the
    cutoff; each holdout order gets `cancelled` (its actual status) and
    `probability`.
    """
    d = _timing(order_details(w)).withColumn(
        "label", (F.coalesce(F.col("order_status"), F.lit("")) == "cancelled").cast("double"))
    before = F.col("order_created_date") < F.lit(cutoff).cast("date")
    train, hold = d.where(before), d.where(~before)
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0

    def enrich(df, in_training: bool):
        for member, name in (("craftsman_id", "c"), ("customer_id", "u")):
            df = with_cancel_rate(df, train, member, name, base_rate, in_training)
        return df

    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_ix"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["c_rate", "c_volume", "u_rate", "u_volume", "type_vec", "price",
                                   "month", "weekday"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(enrich(train, True))
    scored = model.transform(enrich(hold, False))
    return scored.select(*FACT_BUSINESS_KEY, "order_status", (F.col("label") == 1.0).alias("cancelled"),
                         vector_to_array("probability")[1].alias("probability"))
