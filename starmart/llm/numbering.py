"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ids import assign_ids


def with_positions(df: DataFrame, group: str, order_by: list[str], position: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order.

    All rows are numbered together in ranges, so a large group is spread over many
    tasks; each group's first number is then taken off. `group` must have few values.
    """
    numbered = assign_ids(df, [group, *order_by], position)
    first = numbered.groupBy(group).agg(F.min(position).alias("_first")).collect()
    if not first:
        return numbered
    starts = df.sparkSession.createDataFrame([(r[0], r[1]) for r in first], f"{group} {dict(df.dtypes)[group]}, _first long")
    return (numbered.join(F.broadcast(starts), group)
                    .withColumn(position, F.col(position) - F.col("_first")).drop("_first"))
