"""Stable surrogate ids without a global single-partition sort.

New rows get `start + rank`, where rank is the row's position in the order of its
(unique) sort key. The rows are range-partitioned and sorted by the key, which puts
every key of partition i before every key of partition i+1; the count of each
partition gives the offset of the next, and a row's rank is its partition's offset
plus its place inside the partition. Only the per-partition counts, one small row
per partition, reach the driver. The sorted rows are checkpointed to the shared
checkpoint folder first, so that counting and numbering see exactly the same
partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

_PID = "_sm_pid"
_POS = "_sm_pos"


def assign_ids(df: DataFrame, order_by, id_col: str, start: int = 0,
               above: DataFrame | None = None) -> DataFrame:
    """Add `id_col` = start + 1, 2, 3... in the order of `order_by` (which must be unique).

    With `above`, a table holding `id_col`, numbering starts after its largest id
    instead; that maximum is read in the same job as the partition counts.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_by = list(order_by)
    ordered = (df.repartitionByRange(*order_by)
                 .sortWithinPartitions(*order_by)
                 .withColumn(_PID, F.spark_partition_id())
                 .withColumn(_POS, F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31 bits and
    # the row's place within the partition in the lower 33.
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"))
    if above is not None:
        top = above.agg(F.lit(-1).alias(_PID), F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("n"))
        counts = counts.unionByName(top)
    rows = counts.collect()
    running = start + sum(r["n"] for r in rows if r[_PID] == -1)
    offsets = []
    for row in sorted((r for r in rows if r[_PID] != -1), key=lambda r: r[_PID]):
        offsets.append((row[_PID], running))
        running += row["n"]
    if not offsets:
        return ordered.drop(_PID, _POS).withColumn(id_col, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, _sm_offset long")
    place = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    # One row per partition: its size is bounded by the partition count, not the data.
    return (ordered.join(F.broadcast(offset_df), _PID)
                   .withColumn(id_col, F.col("_sm_offset") + place + F.lit(1))
                   .drop(_PID, _POS, "_sm_offset"))


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in use, 0 for an empty table."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0
