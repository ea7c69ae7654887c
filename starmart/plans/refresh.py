"""Incremental refresh of the customer mart from the warehouse.

The load log holds high-water marks. A refresh reads the latest mark and the customers
that later loads touched, which the loads have recorded, and recomputes these customers
over their whole history: a median and a favourite craftsman cannot be updated from a
delta. The recomputed rows are upserted into the mart on (customer, month), keeping the
ids of rows already there.

The mart is stored in buckets by customer. A refresh reads and rewrites only the buckets
of its customers; the others' files stay as they are. Mart and mark become current by one
commit, and only if no other refresh has committed since this one began: it would put
values read earlier over later ones. In that case the refresh starts over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import EPOCH_MARK, stamp, utc_text
from starmart.operators.checks import MartConstraintError, mart_violations
from starmart.operators.upsert import upsert
from starmart.plans.report import REPORT_ID_ORDER, latest_month, report_rows, to_mart_types
from starmart.plans.warehouse import Warehouse, order_details
from starmart.schemas import LOAD_LOG_SCHEMA, MART_COLS, MART_SCHEMA, MEMBERS
from starmart.session import checkpoint_root
from starmart.sources.store import Manifest, StoreChanged, TableStore

MART = "customer_report_datamart"
LOG = "load_dates_customer_report_datamart"

GRAIN_MONTH = "month"
GRAIN_CUSTOMER = "customer"
PRECISION_TIMESTAMP = "timestamp"
PRECISION_DATE = "date"
TOP_HISTORY = "history"
TOP_DELTA = "delta"

#: Customer buckets of a mart, unless it is set up with another number. More let a refresh rewrite less of a large mart.
BUCKETS = 32

#: How often a refresh starts over because others committed before it.
ATTEMPTS = 10


def setup_mart(store: TableStore, reset: bool = False, buckets: int = BUCKETS) -> None:
    """Create the empty mart and load log if missing; `reset` empties both together.

    The number of customer buckets is fixed here.
    """
    base = store.manifest()
    if MART in base.tables and LOG in base.tables and not reset:
        return
    store.commit({MART: [], LOG: store.write(LOG, store.spark.createDataFrame([], LOAD_LOG_SCHEMA))},
                 {"action": "reset" if reset else "setup", "buckets": buckets, "last_id": 0}, base)


def read_log(store: TableStore, manifest: Manifest | None = None) -> DataFrame:
    return store.read(LOG, LOAD_LOG_SCHEMA, manifest)


def read_mart(store: TableStore, manifest: Manifest | None = None) -> DataFrame:
    return store.read(MART, MART_SCHEMA, manifest)


def bucket_of(buckets: int) -> F.Column:
    """A customer's bucket, which depends on the customer's id alone."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def bucket_folders(mart: Manifest) -> dict[int, str]:
    """The folder of each bucket that has rows."""
    return {int(path.rpartition("=")[2]): path for path in mart.tables.get(MART) or []}


def buckets_with_origin(store: TableStore, before: Manifest) -> DataFrame:
    """The mart with each row's `bucket`, and `rewritten`: whether that bucket was stored anew after `before`."""
    now = store.manifest()
    old, new = bucket_folders(before), bucket_folders(now)
    rewritten = [b for b, path in new.items() if old.get(b) != path]
    return (read_mart(store, now).withColumn("bucket", bucket_of(now.meta["buckets"]))
                                 .withColumn("rewritten", F.col("bucket").isin(rewritten)))


def read_mark(log: DataFrame) -> DataFrame:
    """One-row frame: the latest logged stamp, or 1900-01-01 for an empty log."""
    return log.agg(F.coalesce(F.max("load_dttm"), stamp(EPOCH_MARK)).alias("mark"))


def mark_value(log: DataFrame) -> str:
    """The mark as text in UTC (a scalar, safe to hand to later plans)."""
    return utc_text(read_mark(log).select(F.unix_micros("mark")).first()[0])


def changed_fact(w: Warehouse, mark, keep_stamps: bool = False) -> DataFrame:
    """Fact rows whose own stamp, or a member's stamp, is strictly later than `mark`.

    Each dimension is filtered on its own stamp (pushed to the scan), and only the
    members that moved are joined back to the fact. With `keep_stamps` the moved
    members' stamps stay on the rows as `<kind>_moved_dttm` (null if not moved).
    """
    m = stamp(mark)
    f = w.f_order
    cond = F.col("load_dttm") > m
    moved_cols = []
    for spec in MEMBERS:
        name = f"{spec.kind}_moved_dttm"
        moved = (w.dim(spec).where(F.col("load_dttm") > m)
                 .select(spec.id_col, F.col("load_dttm").alias(name)))
        f = f.join(moved, spec.id_col, "left")
        cond = cond | F.col(name).isNotNull()
        moved_cols.append(name)
    out = f.where(cond)
    return out if keep_stamps else out.drop(*moved_cols)


def changed_orders(w: Warehouse, mark) -> DataFrame:
    """Changed fact rows with their members' values (see `changed_fact`)."""
    return order_details(w, changed_fact(w, mark))


def changed_customers(changed: DataFrame, mart: DataFrame | None = None) -> DataFrame:
    """Customer ids of the changed rows, with `last_stamp`, the latest fact or moved-member stamp among
    their changed rows, and `known` if the given mart holds them.
    """
    moved = [F.col(c) for c in changed.columns if c.endswith("_moved_dttm")]
    latest = F.greatest(F.col("load_dttm"), *moved) if moved else F.col("load_dttm")
    ids = changed.groupBy("customer_id").agg(F.max(latest).alias("last_stamp"))
    if mart is None:
        return ids
    held = mart.select("customer_id").distinct().withColumn("known", F.lit(True))
    return ids.join(held, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("known"), F.lit(False)).alias("known"), "last_stamp")


def touched_customers(w: Warehouse, mark) -> DataFrame:
    """(customer_id, last_stamp) of the customers that loads after `mark` touched.

    Read from what the loads recorded; only a warehouse without such records is searched for later stamps.
    """
    if w.touched is None:
        return changed_customers(changed_fact(w, mark, keep_stamps=True)).select("customer_id", "last_stamp")
    return w.touched.where(F.col("load_dttm") > stamp(mark)).groupBy("customer_id").agg(F.max("load_dttm").alias("last_stamp"))


def new_mark(w: Warehouse, mark, batch_ts, precision: str, customers: DataFrame) -> DataFrame:
    """One-row frame with the log value for a refresh of `customers` changed since `mark`.

    timestamp: the greatest stamp among the changes (null if none).
    date: the greatest member stamp of the changed order rows, or the batch time if there
    are none, cut to midnight.
    """
    if precision == PRECISION_TIMESTAMP:
        return customers.agg(F.max("last_stamp").alias("mark"))
    if precision == PRECISION_DATE:
        member_stamps = [F.col(f"{s.kind}_load_dttm") for s in MEMBERS]
        v = F.coalesce(F.max(F.greatest(*member_stamps)), stamp(batch_ts))
        return changed_orders(w, mark).agg(F.date_trunc("day", v).alias("mark"))
    raise ValueError("precision must be 'timestamp' or 'date'")


@dataclass
class RefreshPlan:
    """What one refresh would write, as lazy frames over the committed state."""

    base: Manifest              # the state of the mart's store that the refresh started from
    mark: str
    batch_ts: object
    customers: DataFrame        # changed customer ids with their `bucket`
    known: DataFrame            # those that the mart holds already
    rows: DataFrame             # recomputed report rows, wide types, without ids
    keys: list                  # upsert key of the mart
    log_value: DataFrame        # one-row frame with the value to log


def plan_refresh(w: Warehouse, mart_store: TableStore, batch_ts, grain: str = GRAIN_MONTH,
                 precision: str = PRECISION_TIMESTAMP, top: str = TOP_HISTORY) -> RefreshPlan:
    """Read the mark, find the changed customers and describe their report rows.

    The changed-customer list (one id per customer) is checkpointed, so the
    recomputation and the count read it instead of looking for changes again.
    """
    if grain not in (GRAIN_MONTH, GRAIN_CUSTOMER):
        raise ValueError("grain must be 'month' or 'customer'")
    if top not in (TOP_HISTORY, TOP_DELTA):
        raise ValueError("top must be 'history' or 'delta'")
    checkpoint_root(mart_store.spark)
    base = mart_store.manifest()
    mark = mark_value(read_log(mart_store, base))
    customers = touched_customers(w, mark).withColumn("bucket", bucket_of(base.meta["buckets"])).checkpoint(eager=True)
    known = customers.join(read_mart(mart_store, base), "customer_id", "left_semi")
    history = w.f_order.join(customers.select("customer_id"), "customer_id", "left_semi")
    rows = report_rows(w, history, changed_fact(w, mark) if top == TOP_DELTA else None)
    keys = ["customer_id", "report_period"]
    if grain == GRAIN_CUSTOMER:
        rows = latest_month(rows)
        keys = ["customer_id"]
    rows = rows.select(*[c for c in MART_COLS if c != "id"])
    return RefreshPlan(base, mark, batch_ts, customers, known, rows, keys, new_mark(w, mark, batch_ts, precision, customers))


def next_rows(plan: RefreshPlan, mart_store: TableStore, buckets: list[int]) -> DataFrame:
    """The mart's rows in `buckets` after upserting the recomputed ones; existing rows keep their ids."""
    folders = bucket_folders(plan.base)
    old = [folders[b] for b in buckets if b in folders]
    current = mart_store.read(MART, MART_SCHEMA, Manifest(0, {MART: old}))
    attrs = [c for c in plan.rows.columns if c not in plan.keys]
    snapshot = upsert(current, to_mart_types(plan.rows), plan.keys, attrs, "id", plan.batch_ts,
                      id_order=REPORT_ID_ORDER, stamp_col=None, last_id=plan.base.meta["last_id"], long_rows=True)
    return snapshot.select(*MART_COLS)


@dataclass
class RefreshResult:
    mark: str
    logged: str | None
    customers_recomputed: int


def _mart_version(plan: RefreshPlan, mart_store: TableStore) -> tuple[int, dict, dict]:
    """Check the recomputed rows and write the buckets they belong to.

    Returns the number of customers, the mart's folders and what the commit has to note. The constraint check
    runs before anything is written; a violation raises and leaves mart and log as they were.
    """
    found = {r.bucket: r.n for r in plan.customers.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    meta = {"action": "refresh", "mark": plan.mark, "buckets": plan.base.meta["buckets"], "last_id": plan.base.meta["last_id"]}
    if not found:
        return 0, {}, meta
    # The recomputed rows are materialised once and read by the check and the upsert.
    plan.rows = plan.rows.checkpoint(eager=True)
    bad = mart_violations(plan.rows).limit(20).collect()
    if bad:
        raise MartConstraintError([tuple(r) for r in bad])
    rows = next_rows(plan, mart_store, sorted(found)).withColumn("bucket", bucket_of(meta["buckets"]))
    path = mart_store.write(MART, rows.hint("rebalance", F.col("bucket")), ("bucket",))
    written = mart_store.folders(path)
    kept = {b: folder for b, folder in bucket_folders(plan.base).items() if b not in found}
    folders = kept | {int(b): folder for b, folder in written.items()}
    if written:
        new = mart_store.read(MART, MART_SCHEMA, Manifest(0, {MART: [*written.values()]}))
        meta["last_id"] = max(meta["last_id"], new.agg(F.max("id")).first()[0])
    return sum(found.values()), {MART: [folders[b] for b in sorted(folders)]}, meta


def _log_version(plan: RefreshPlan, mart_store: TableStore) -> tuple[str | None, dict]:
    """Write the log with the refresh's mark appended; nothing if there is none to log."""
    value = plan.log_value.select(F.unix_micros("mark")).first()[0]
    if value is None:
        return None, {}
    log = read_log(mart_store, plan.base)
    next_id = (log.agg(F.max("id")).first()[0] or 0) + 1
    entry = mart_store.spark.createDataFrame([(next_id,)], "id long").select("id", stamp(utc_text(value)).alias("load_dttm"))
    return utc_text(value), {LOG: mart_store.write(LOG, log.unionByName(entry).coalesce(1))}


def write_mart(plan: RefreshPlan, mart_store: TableStore) -> int:
    """Commit the new mart without its mark: the next refresh recomputes the same customers again."""
    n, tables, meta = _mart_version(plan, mart_store)
    if n:
        mart_store.commit(tables, meta, plan.base)
    return n


def commit_refresh(plan: RefreshPlan, mart_store: TableStore) -> RefreshResult:
    """Write what the plan recomputes and make it current together with its mark.

    Raises StoreChanged if another refresh has committed since the plan read the mart.
    """
    n, tables, meta = _mart_version(plan, mart_store)
    logged, log = _log_version(plan, mart_store)
    if tables or log:
        mart_store.commit(tables | log, meta, plan.base)
    return RefreshResult(plan.mark, logged, n)


def refresh_mart(w: Warehouse, mart_store: TableStore, batch_ts, grain: str = GRAIN_MONTH,
                 precision: str = PRECISION_TIMESTAMP, top: str = TOP_HISTORY) -> RefreshResult:
    """Recompute changed customers and commit the mart together with the new mark.

    With precision='timestamp' a refresh that finds no change writes nothing. With
    precision='date' every refresh logs a value cut to midnight, so rows stamped
    later that day are read again by the next refresh. If another refresh commits
    first, this one starts over from the mart and the mark which that one left.
    """
    setup_mart(mart_store)
    for _ in range(ATTEMPTS - 1):
        try:
            return commit_refresh(plan_refresh(w, mart_store, batch_ts, grain, precision, top), mart_store)
        except StoreChanged:
            continue
    return commit_refresh(plan_refresh(w, mart_store, batch_ts, grain, precision, top), mart_store)
