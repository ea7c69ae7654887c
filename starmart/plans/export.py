"""Publishing the customer mart as files partitioned by report month.

Downstream readers want one folder per month, and a refresh changes only some months.
A publication compares a checksum of every month with that of the month published last,
writes the months that differ to new folders, and makes them current together by one
manifest. Readers therefore see all of the old or all of the new publication, and a run
that stopped before it published leaves nothing behind for the next one to miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import MART_COLS, MART_SCHEMA
from starmart.sources.store import TableStore

PUBLISHED = "customer_report_by_month"


def month_checksums(mart: DataFrame) -> dict[str, str]:
    """Row count and combined row hash per report month, from one map-side aggregate."""
    # As JSON, since a hash of the columns would skip nulls without a trace.
    row = F.xxhash64(F.to_json(F.struct(*MART_COLS)))
    months = mart.groupBy("report_period").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("hash"))
    return {r.report_period: f"{r.n}:{r.hash}" for r in months.collect()}


def publish_by_month(mart: DataFrame, store: TableStore) -> list[str]:
    """Publish the months of `mart` that changed since the last publication; returns them.

    Months that the mart no longer has are withdrawn. Large months are written by several
    tasks: adaptive execution splits and joins the rebalanced partitions by their size.
    """
    base = store.manifest()
    before, now = base.meta.get("checksums", {}), month_checksums(mart)
    changed = sorted(m for m in now if now[m] != before.get(m))
    if not changed and before.keys() == now.keys():
        return []
    folders = {p.rpartition("=")[2]: p for p in base.tables.get(PUBLISHED) or []}
    if changed:
        rows = mart.where(F.col("report_period").isin(changed)).select(*MART_COLS, F.col("report_period").alias("month"))
        path = store.write(PUBLISHED, rows.hint("rebalance", F.col("month")), ("month",))
        folders.update({m: f"{path}/month={m}" for m in changed})
    store.commit({PUBLISHED: [folders[m] for m in sorted(now)]}, {"checksums": now}, base)
    return changed


def read_published(store: TableStore) -> DataFrame:
    """All published rows, with the mart's declared types and column order."""
    return store.read(PUBLISHED, MART_SCHEMA)
