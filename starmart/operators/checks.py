"""Constraint checks that stand in for NOT NULL, numeric ranges and primary keys.

Parquet enforces none of them, so rows are checked before they are written and a
violation stops the write. Every check is one pass of column expressions plus
grouped counts for the unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import FEED_TABLES, MART_DECIMAL_DIGITS, MART_REQUIRED

REPORT_KEY_COLS = ("customer_name", "customer_email", "report_period")


class MartConstraintError(ValueError):
    """Report rows break the mart's declared constraints; nothing was written."""

    def __init__(self, violations):
        self.violations = violations
        super().__init__(f"{len(violations)} or more constraint violations, e.g. {violations[:3]}")


def mart_violations(rows: DataFrame, key=("customer_id", "report_period")) -> DataFrame:
    """One row per violation: rule, customer_name, customer_email, report_period.

    Rules: null:<column> for a required column, overflow:<column> for a decimal
    with more integer digits than declared, duplicate:id for an id used twice and
    duplicate:key for a customer and month present twice.
    """
    checks = []
    for c in MART_REQUIRED:
        if c in rows.columns and c != "id":
            checks.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
    for c, digits in MART_DECIMAL_DIGITS.items():
        if c in rows.columns:
            checks.append(F.when(F.abs(F.col(c)) >= F.lit(10 ** digits), F.lit(f"overflow:{c}")))
    if "id" in rows.columns:
        checks.append(F.when(F.col("id").isNull(), F.lit("null:id")))
    flagged = (rows.select(*REPORT_KEY_COLS, F.array_compact(F.array(*checks)).alias("_rules"))
                   .select(F.explode("_rules").alias("rule"), *REPORT_KEY_COLS))
    key = [k for k in key if k in rows.columns]
    dup_key = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.first(c).alias(c) for c in REPORT_KEY_COLS if c not in key])
                   .where(F.col("_n") > 1)
                   .select(F.lit("duplicate:key").alias("rule"), *REPORT_KEY_COLS))
    out = flagged.unionByName(dup_key)
    if "id" in rows.columns:
        dup_id = (rows.where(F.col("id").isNotNull())
                      .join(rows.groupBy("id").count().where(F.col("count") > 1), "id", "left_semi")
                      .select(F.lit("duplicate:id").alias("rule"), *REPORT_KEY_COLS))
        out = out.unionByName(dup_id)
    return out


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per declared column: the table's rows, nulls and distinct non-null values.

    Rows become (column, value) pairs that are counted map-side, so the exact distinct
    counts shuffle each value once per task, whatever the number of columns.
    """
    cols = FEED_TABLES[table]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A pair that counts nothing keeps the columns of an empty table.
    none = df.sparkSession.createDataFrame([(c, None, 0) for c in cols], "column_name string, value string, n long")
    return (counts.unionByName(none).groupBy("column_name")
                  .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                       F.count_distinct("value").alias("distinct_values"))
                  .select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values"))
