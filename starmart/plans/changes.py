"""What a warehouse load changed, written together with the load.

Two kinds of tables grow by one part per load, under the same commit:

- per warehouse table the rows that the load inserted or restamped, with the values they
  had before. `change_feed` hands these on value by value, so that other systems can
  follow the warehouse without comparing its versions;
- the customers with a fact row that changed itself or belongs to a changed member. The
  mart's refresh starts from these and need not look at the fact to find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import stamp, stamp_text
from starmart.schemas import FACT_ATTRS, FACT_BUSINESS_KEY, FACT_KEY, MEMBERS, STAMP_TYPE, column_type, struct_of
from starmart.session import broadcast_if_small
from starmart.sources.store import Manifest, TableStore

FACT = "f_order"
TOUCHED = "touched_customers"
TOUCHED_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("load_dttm", STAMP_TYPE)])

#: Per table: its id, the columns that identify a row, and those that a load may change.
TRACKED = {spec.table: (spec.id_col, spec.keys, spec.attrs) for spec in MEMBERS} | {FACT: ("order_id", FACT_KEY, FACT_ATTRS)}


def changes_table(table: str) -> str:
    return f"{table}_changes"


def changes_schema(table: str) -> T.StructType:
    id_col, keys, attrs = TRACKED[table]
    return (struct_of((id_col, *keys, *attrs)).add("load_dttm", STAMP_TYPE).add("is_new", T.BooleanType())
            .add("was", struct_of(attrs)))


def changed_rows(before: DataFrame, after: DataFrame, table: str, batch_ts) -> DataFrame:
    """Rows of `after` stamped by the load, and what they held in `before`.

    The stamp's filter reaches the scan of the new version, and only its few rows are joined to the old one.
    """
    id_col, _, attrs = TRACKED[table]
    was = before.select(id_col, F.struct(*attrs).alias("was"))
    rows = after.where(F.col("load_dttm") == stamp(batch_ts)).join(was, id_col, "left")
    return rows.withColumn("is_new", F.col("was").isNull()).select(*changes_schema(table).fieldNames())


def write_changes(store: TableStore, base: Manifest, before: DataFrame, after: DataFrame, table: str, batch_ts) -> list[str]:
    """Write what the load changes in one table; returns the parts that its changes then have."""
    path = store.write(changes_table(table), changed_rows(before, after, table, batch_ts))
    return store.appended(changes_table(table), path, base)


def write_touched(store: TableStore, base: Manifest, fact: DataFrame, written: dict, batch_ts) -> list[str]:
    """Write the customers with a fact row that the load changed, or whose craftsman, product or customer it changed.

    `written` holds the load's changes of the dimensions. In a store whose earlier loads kept no such list, all customers count.
    """
    touched = (F.col("load_dttm") == stamp(batch_ts)) | F.lit(TOUCHED not in base.tables)
    for spec in MEMBERS:
        # New members have new fact rows only.
        changes = store.spark.read.schema(changes_schema(spec.table)).parquet(written[changes_table(spec.table)][-1])
        updated = broadcast_if_small(changes.where("NOT is_new").select(spec.id_col, F.lit(True).alias(spec.kind)), 16)
        fact = fact.join(updated, spec.id_col, "left")
        touched = touched | F.col(spec.kind).isNotNull()
    customers = fact.where(touched).select("customer_id").distinct().withColumn("load_dttm", stamp(batch_ts))
    return store.appended(TOUCHED, store.write(TOUCHED, customers), base)


def load_changes(store: TableStore, table: str, manifest: Manifest | None = None) -> DataFrame:
    """The changes of all loads up to `manifest` to one table."""
    return store.read(changes_table(table), changes_schema(table), manifest)


def change_feed(store: TableStore, batch_ts) -> DataFrame:
    """What the load stamped `batch_ts` changed: one row per value, with its row's business key.

    Inserted rows give all their attributes, without an old value; others those whose value differs, nulls compared as
    values. Keys that a table lacks are null.
    """
    load = store.find("batch_ts", stamp_text(batch_ts))
    parts = []
    for table, (_, _, attrs) in TRACKED.items():
        rows = load_changes(store, table, load).where(F.col("load_dttm") == stamp(batch_ts))
        if table == FACT:
            for spec in MEMBERS:
                member = store.read(spec.table, struct_of((spec.id_col, *spec.keys)), load)
                rows = rows.join(member, spec.id_col)
        values = F.array(*[F.struct(F.lit(a).alias("column_name"), F.col(f"was.{a}").cast("string").alias("old_value"),
                                    F.col(a).cast("string").alias("new_value")) for a in attrs])
        keys = [(F.col(k) if k in rows.columns else F.lit(None).cast(column_type(k))).alias(k) for k in FACT_BUSINESS_KEY]
        parts.append(rows.select(F.lit(table).alias("table_name"), *keys, "is_new", F.inline(values))
                         .where(F.col("is_new") | ~F.col("old_value").eqNullSafe(F.col("new_value")))
                         .select("table_name", *FACT_BUSINESS_KEY, "column_name",
                                 F.when(F.col("is_new"), "inserted").otherwise("updated").alias("change"), "old_value", "new_value"))
    feed = parts[0]
    for part in parts[1:]:
        feed = feed.unionByName(part)
    return feed
