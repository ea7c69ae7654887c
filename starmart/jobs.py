"""Runnable jobs: each takes a Spark session and the folder holding the feed
tables, runs its part of the pipeline and returns the resulting DataFrame.

Jobs that only read the warehouse share one committed load per session and
input folder (a data team loads once and runs many reports); jobs that load or
refresh build their own warehouse under a fresh folder of the shared checkpoint
root, so they never disturb each other.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.checks import mart_violations
from starmart.operators.ids import assign_ids
from starmart.plans import analytics, approximate, audits, export, history, identity, lineage, models, recommendations
from starmart.plans.refresh import read_log, read_mart, refresh_mart, setup_mart
from starmart.plans.report import customer_report as build_customer_report
from starmart.plans.report import latest_month, report_rows, to_mart_types
from starmart.plans.warehouse import (
    STAGED, accepted, business_fact, fact_key_conflicts as find_fact_key_conflicts,
    fact_groups, fact_winners, load_warehouse, lookup_member_ids, null_key_rejects as find_null_key_rejects,
    open_warehouse, order_details as build_order_details, read_rejects, with_member_keys,
)
from starmart.schemas import CONFORMED_SCHEMA, FACT_BUSINESS_KEY, FEED_TABLES, MART_COLS, MEMBERS
from starmart.session import new_work_root, stored
from starmart.sources import feeds as feed_ops
from starmart.sources.feeds import Feeds, read_feeds
from starmart.sources.store import TableStore
from starmart.streaming.dedup import REVENUE, start_dedup, start_monthly_revenue
from starmart.streaming.sources import stream_table
from starmart.streaming.warehouse import start_warehouse_stream

REVENUE_SCHEMA = T.StructType([T.StructField("report_period", T.StringType()),
                               T.StructField("orders", T.LongType()),
                               T.StructField("gross", T.DecimalType(25, 2))])

# Stamps of the one-off full load and of the refresh that follows it.
FIRST_LOAD_TS = "2025-01-01 00:00:00"
FIRST_REFRESH_TS = "2025-01-01 01:00:00"


class LoadedWarehouse:
    """A committed first load of the feeds in `sf_dir`: feeds, store, warehouse, staged rows."""

    def __init__(self, spark: SparkSession, sf_dir: str, label: str = "load"):
        self.feeds = read_feeds(spark, sf_dir)
        self.root = new_work_root(spark, label)
        self.store = TableStore(spark, f"{self.root}/dwh")
        self.warehouse = load_warehouse(spark, self.feeds, self.store, FIRST_LOAD_TS)
        self.manifest = self.store.manifest()
        self.staged = self.store.read(STAGED, CONFORMED_SCHEMA, self.manifest)


_shared: dict = {}
_lock = threading.Lock()


def _fingerprint(spark: SparkSession, sf_dir: str) -> tuple:
    """Paths, sizes and modification times of the feed files: a changed feed is a new load."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for table in sorted(FEED_TABLES):
        p = jvm.org.apache.hadoop.fs.Path(f"{sf_dir.rstrip('/')}/{table}.parquet")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            s = fs.getContentSummary(p)
            out.append((table, s.getLength(), s.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return tuple(out)


def shared_load(spark: SparkSession, sf_dir: str) -> LoadedWarehouse:
    """The session's committed first load of `sf_dir`, built on first use and
    rebuilt when a feed file changes."""
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), _fingerprint(spark, sf_dir))
    with _lock:
        if key not in _shared:
            _shared[key] = LoadedWarehouse(spark, sf_dir, "shared")
        return _shared[key]


# -- feeds -------------------------------------------------------------------------
def feed_wide_conform(spark, sf_dir) -> DataFrame:
    """The wide feed as conformed 19-column order rows, repeats kept."""
    return feed_ops.conform_wide(read_feeds(spark, sf_dir))


def feed_catalogue_conform(spark, sf_dir) -> DataFrame:
    """Catalogue orders joined to the catalogue on product and craftsman id."""
    return feed_ops.conform_catalogue(read_feeds(spark, sf_dir))


def feed_normalised_conform(spark, sf_dir) -> DataFrame:
    """Normalised orders joined to craftsmen and customers by id."""
    return feed_ops.conform_normalised(read_feeds(spark, sf_dir))


def feed_external_conform(spark, sf_dir) -> DataFrame:
    """External-store orders joined to the external store's customers."""
    return feed_ops.conform_external(read_feeds(spark, sf_dir))


def feeds_consolidated(spark, sf_dir) -> DataFrame:
    """The staged input of the load: union of the four feeds, one row per distinct row."""
    return shared_load(spark, sf_dir).staged


# -- warehouse ---------------------------------------------------------------------
def warehouse_first_load(spark, sf_dir) -> DataFrame:
    """Load the feeds into an empty warehouse; fact rows by business key."""
    return business_fact(LoadedWarehouse(spark, sf_dir, "first-load").warehouse)


def null_key_rejects(spark, sf_dir) -> DataFrame:
    """Consolidated rows that cannot enter the fact, with the first null key column."""
    return find_null_key_rejects(shared_load(spark, sf_dir).staged)


def fact_key_conflicts(spark, sf_dir) -> DataFrame:
    """Accepted rows losing to another row with the same fact key."""
    return find_fact_key_conflicts(accepted(shared_load(spark, sf_dir).staged))


def fact_key_lookup(spark, sf_dir) -> DataFrame:
    """Every accepted consolidated row with its three member ids."""
    s = shared_load(spark, sf_dir)
    dims = {spec.table: s.warehouse.dim(spec) for spec in MEMBERS}
    rows = with_member_keys(lookup_member_ids(accepted(s.staged), dims), dims)
    return rows.select("craftsman_id", "product_id", "customer_id", *FACT_BUSINESS_KEY[:-1],
                       "order_created_date", "order_completion_date", "order_status")


def fact_candidates(spark, sf_dir) -> DataFrame:
    """One candidate per fact key with member ids: what the fact upsert receives."""
    s = shared_load(spark, sf_dir)
    dims = {spec.table: s.warehouse.dim(spec) for spec in MEMBERS}
    rows = with_member_keys(fact_winners(fact_groups(lookup_member_ids(accepted(s.staged), dims))), dims)
    return rows.select("craftsman_id", "product_id", "customer_id", *FACT_BUSINESS_KEY[:-1],
                       "order_created_date", "order_completion_date", "order_status")


def warehouse_reload_idempotent(spark, sf_dir) -> DataFrame:
    """Load the same feeds twice with different stamps; count rows changed by the second."""
    feeds = read_feeds(spark, sf_dir)
    store = TableStore(spark, f"{new_work_root(spark, 'reload')}/dwh")
    first = load_warehouse(spark, feeds, store, FIRST_LOAD_TS)
    load_warehouse(spark, feeds, store, "2025-01-02 00:00:00")
    second = open_warehouse(store)
    parts = []
    for name in ("d_craftsman", "d_product", "d_customer", "f_order"):
        a, b = getattr(first, name), getattr(second, name)
        key = a.columns[0]
        rest = [c for c in a.columns if c != key]
        both = (a.select(key, F.lit(True).alias("_a"), F.struct(*rest).alias("_va"))
                 .join(b.select(key, F.lit(True).alias("_b"), F.struct(*rest).alias("_vb")), key, "full"))
        parts.append(both.agg(
            F.lit(name).alias("table_name"),
            F.count("_a").alias("rows_first"), F.count("_b").alias("rows_second"),
            F.count_if(~F.col("_va").eqNullSafe(F.col("_vb"))).alias("rows_changed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_touch_always(spark, sf_dir) -> DataFrame:
    """Reload the same feeds in restamp-always mode: every matched row takes the new stamp."""
    feeds = read_feeds(spark, sf_dir)
    store = TableStore(spark, f"{new_work_root(spark, 'touch-always')}/dwh")
    load_warehouse(spark, feeds, store, FIRST_LOAD_TS)
    w = load_warehouse(spark, feeds, store, "2025-01-02 00:00:00", touch="always")
    d = build_order_details(w)
    return d.select(*FACT_BUSINESS_KEY, "order_completion_date", "order_status",
                    F.col("order_load_dttm").alias("load_dttm"))


# -- report ------------------------------------------------------------------------
def order_details(spark, sf_dir) -> DataFrame:
    """Every fact row with its members' current values, days to completion and month."""
    d = build_order_details(shared_load(spark, sf_dir).warehouse)
    return d.select(*FACT_BUSINESS_KEY, "product_type", "customer_address", "customer_birthday",
                    "order_completion_date", "order_status", "days_to_complete", "report_period")


def customer_monthly_metrics(spark, sf_dir) -> DataFrame:
    """Per customer and month: spend, platform share, counts, mean price, median days."""
    return analytics.customer_monthly_metrics(shared_load(spark, sf_dir).warehouse)


def customer_top_craftsman(spark, sf_dir) -> DataFrame:
    """Each customer's favourite craftsman over all months, and its order count."""
    return analytics.customer_top_craftsman(shared_load(spark, sf_dir).warehouse)


def craftsman_order_counts(spark, sf_dir) -> DataFrame:
    """Orders per customer and craftsman across all months."""
    return analytics.craftsman_order_counts(shared_load(spark, sf_dir).warehouse)


def customer_report(spark, sf_dir) -> DataFrame:
    """The monthly customer report over the whole warehouse, with unique ids."""
    return build_customer_report(shared_load(spark, sf_dir).warehouse)


def customer_report_latest(spark, sf_dir) -> DataFrame:
    """The customer report at customer grain: each customer's latest month only."""
    w = shared_load(spark, sf_dir).warehouse
    rows = to_mart_types(latest_month(report_rows(w)))
    return assign_ids(rows, ("report_period", "customer_id"), "id").select(*MART_COLS)


def mart_constraint_violations(spark, sf_dir) -> DataFrame:
    """Constraint violations of the report rows before they are written (none expected)."""
    # Before the cast to the mart's types, in which an overflow could not be told any more.
    rows = report_rows(shared_load(spark, sf_dir).warehouse)
    return mart_violations(assign_ids(rows, ("report_period", "customer_id"), "id"))


def mart_full_build(spark, sf_dir) -> DataFrame:
    """First refresh of an empty mart over a fresh first load; returns the mart."""
    loaded = LoadedWarehouse(spark, sf_dir, "mart-full")
    marts = TableStore(spark, f"{loaded.root}/marts")
    setup_mart(marts)
    refresh_mart(loaded.warehouse, marts, FIRST_REFRESH_TS)
    return read_mart(marts)


def load_and_refresh_entry(spark, sf_dir) -> DataFrame:
    """One run: check the feeds, load an empty warehouse, refresh a new mart."""
    loaded = LoadedWarehouse(spark, sf_dir, "entry")
    marts = TableStore(spark, f"{loaded.root}/marts")
    refresh_mart(loaded.warehouse, marts, FIRST_LOAD_TS)
    return read_mart(marts)


def load_and_refresh(spark, feeds: Feeds, root: str, batch_ts) -> DataFrame:
    """Load the feeds into the lasting warehouse under `root` and refresh its mart.

    The first run creates both. Run it again with a later stamp whenever the feeds change: ids
    are kept and only changed customers recomputed. What a stopped run left undone, the next
    one does. Returns per table the rows that this run inserted and updated; they are counted
    only when the result is read.
    """
    dwh, marts = TableStore(spark, f"{root}/dwh"), TableStore(spark, f"{root}/marts")
    before, mart_before = open_warehouse(dwh), read_mart(marts)
    warehouse = load_warehouse(spark, feeds, dwh, batch_ts)
    refresh_mart(warehouse, marts, batch_ts)
    return history.run_log(before, warehouse, mart_before, read_mart(marts))


def publish_marts(spark, root: str) -> list[str]:
    """Publish the months in which the mart under `root` changed since the last time; returns them."""
    return export.publish_by_month(read_mart(TableStore(spark, f"{root}/marts")), TableStore(spark, f"{root}/published"))


def update_marts(spark, feed_dir: str, root: str, batch_ts) -> list[str]:
    """Bring the lasting warehouse, mart and publication under `root` up to date with the feeds.

    See `load_and_refresh`. Returns the published months.
    """
    load_and_refresh(spark, read_feeds(spark, feed_dir), root, batch_ts)
    return publish_marts(spark, root)


def mart_load_log(spark, sf_dir) -> DataFrame:
    """The load log after a full build: one entry with the load stamp."""
    loaded = LoadedWarehouse(spark, sf_dir, "mart-log")
    marts = TableStore(spark, f"{loaded.root}/marts")
    refresh_mart(loaded.warehouse, marts, FIRST_REFRESH_TS)
    return read_log(marts)


# -- analytics ---------------------------------------------------------------------
def _report(fn):
    def job(spark, sf_dir) -> DataFrame:
        return fn(shared_load(spark, sf_dir).warehouse)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


craftsman_monthly_report = _report(analytics.craftsman_monthly_report)
product_type_monthly_revenue = _report(analytics.product_type_monthly_revenue)
platform_revenue_by_month = _report(analytics.platform_revenue_by_month)
status_funnel_by_month = _report(analytics.status_funnel_by_month)
craftsman_completion_percentiles = _report(analytics.craftsman_completion_percentiles)
top_products_by_revenue = _report(analytics.top_products_by_revenue)
top_craftsmen_per_month = _report(analytics.top_craftsmen_per_month)
customer_lifetime_summary = _report(analytics.customer_lifetime_summary)
customer_cohort_retention = _report(analytics.customer_cohort_retention)
repeat_customer_rate = _report(analytics.repeat_customer_rate)
craftsman_customer_share = _report(analytics.craftsman_customer_share)
backdated_orders = _report(analytics.backdated_orders)
negative_duration_orders = _report(analytics.negative_duration_orders)


def month_over_month_customer_spend(spark, sf_dir) -> DataFrame:
    """Each customer-month's expenses beside the previous active month's."""
    return analytics.month_over_month_customer_spend(shared_load(spark, sf_dir).warehouse)


# -- audits ------------------------------------------------------------------------
def feed_schema_validation(spark, sf_dir) -> DataFrame:
    """Check the feed schemas (raises on a mismatch) and profile every declared column."""
    return audits.feed_schema_validation(read_feeds(spark, sf_dir))


def feed_orphan_orders(spark, sf_dir) -> DataFrame:
    """Order rows the feed joins drop for lack of a lookup partner."""
    return audits.feed_orphan_orders(read_feeds(spark, sf_dir))


def cross_feed_duplicates(spark, sf_dir) -> DataFrame:
    """Conformed rows occurring more than once, with the feeds they occur in."""
    return audits.cross_feed_duplicates(read_feeds(spark, sf_dir))


def member_feed_overlap(spark, sf_dir) -> DataFrame:
    """Per customer and craftsman key: feeds, distinct source ids and rows."""
    return audits.member_feed_overlap(read_feeds(spark, sf_dir))


def restated_orders(spark, sf_dir) -> DataFrame:
    """Source orders carried in more than one state, and the state the warehouse keeps."""
    return audits.restated_orders(read_feeds(spark, sf_dir))


def status_value_audit(spark, sf_dir) -> DataFrame:
    """Status values as stored per order table, flagged known or unknown."""
    return audits.status_value_audit(read_feeds(spark, sf_dir))


def lookup_duplicate_ids(spark, sf_dir) -> DataFrame:
    """Ids listed more than once in the lookup tables."""
    return audits.lookup_duplicate_ids(read_feeds(spark, sf_dir))


def business_key_variants(spark, sf_dir) -> DataFrame:
    """Member keys that differ only by case or outer white space."""
    return audits.business_key_variants(shared_load(spark, sf_dir).staged)


def address_change_log(spark, sf_dir) -> DataFrame:
    """Customers with several addresses: first and last by order date."""
    return audits.address_change_log(shared_load(spark, sf_dir).staged)


def product_price_changes(spark, sf_dir) -> DataFrame:
    """Products listed at more than one price, each price its own member."""
    s = shared_load(spark, sf_dir)
    return audits.product_price_changes(s.staged, s.warehouse)


def dim_key_conflicts(spark, sf_dir) -> DataFrame:
    """Member keys arriving with several attribute sets in one load, with the winner."""
    return audits.dim_key_conflicts(shared_load(spark, sf_dir).staged)


def load_reconciliation(spark, sf_dir) -> DataFrame:
    """Row counts through the load, from feed rows to fact rows and members."""
    s = shared_load(spark, sf_dir)
    return audits.load_reconciliation(s.feeds, s.staged, s.warehouse)


def source_order_trace(spark, sf_dir) -> DataFrame:
    """Every source order with its fact rows, or the reason why the warehouse does not show it."""
    s = shared_load(spark, sf_dir)
    return lineage.source_order_trace(s.feeds, stored(lineage.order_crosswalk(s.feeds, s.warehouse), "crosswalk"))


def warehouse_rejects(spark, sf_dir) -> DataFrame:
    """Rejected rows written by the load, with their reason."""
    s = shared_load(spark, sf_dir)
    return read_rejects(s.store, s.manifest)



# -- approximate, identity, export, models -------------------------------------------
approx_distinct_customers_per_month = _report(approximate.approx_distinct_customers_per_month)
approx_median_completion_days = _report(approximate.approx_median_completion_days)
approx_price_deciles = _report(approximate.approx_price_deciles)
approx_top_craftsmen = _report(approximate.approx_top_craftsmen)
related_craftsmen = _report(recommendations.related_craftsmen)
completion_days_model = _report(models.completion_days_model)
order_cancellation_model = _report(models.order_cancellation_model)


def customer_identity_clusters(spark, sf_dir) -> DataFrame:
    """Customer keys grouped transitively by folded email or folded name plus address."""
    return identity.customer_identity_clusters(shared_load(spark, sf_dir).staged)


def mart_export_by_month(spark, sf_dir) -> DataFrame:
    """Publish a fully built mart by report month and read every row back."""
    loaded = LoadedWarehouse(spark, sf_dir, "export")
    marts = TableStore(spark, f"{loaded.root}/marts")
    refresh_mart(loaded.warehouse, marts, FIRST_REFRESH_TS)
    published = TableStore(spark, f"{loaded.root}/published")
    export.publish_by_month(read_mart(marts), published)
    return export.read_published(published)


# -- streaming ---------------------------------------------------------------------
def streaming_feed_dedup(spark, sf_dir) -> DataFrame:
    """Stream the wide feed and emit each distinct row once; returns everything emitted."""
    root = new_work_root(spark, "stream-dedup")
    stream = stream_table(spark, sf_dir, "src1_wide_orders")
    start_dedup(stream, f"{root}/distinct_rows", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(CONFORMED_SCHEMA).parquet(f"{root}/distinct_rows")


def streaming_monthly_revenue(spark, sf_dir) -> DataFrame:
    """Running order count and gross value per creation month over the streamed wide feed."""
    root = new_work_root(spark, "stream-revenue")
    store = TableStore(spark, f"{root}/results")
    stream = stream_table(spark, sf_dir, "src1_wide_orders")
    start_monthly_revenue(stream, store, f"{root}/_checkpoint").awaitTermination()
    return store.read(REVENUE, REVENUE_SCHEMA)


def streaming_warehouse_load(spark, sf_dir) -> DataFrame:
    """Load the streamed order tables into the warehouse per micro-batch; fact rows by business key."""
    root = new_work_root(spark, "stream-load")
    store = TableStore(spark, f"{root}/dwh")
    start_warehouse_stream(spark, sf_dir, store, f"{root}/_checkpoint").awaitTermination()
    return business_fact(open_warehouse(store))


def streaming_mart_refresh(spark, sf_dir) -> DataFrame:
    """Keep the customer mart current while order rows stream in; returns the final mart."""
    root = new_work_root(spark, "stream-mart")
    store, marts = TableStore(spark, f"{root}/dwh"), TableStore(spark, f"{root}/marts")
    setup_mart(marts)
    start_warehouse_stream(spark, sf_dir, store, f"{root}/_checkpoint", marts=marts).awaitTermination()
    return read_mart(marts)
