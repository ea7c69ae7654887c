"""Warehouse load: consolidated feed rows into three dimensions and the order fact.

One load is a sequence of steps, each writing a new, not yet visible table
version; the final commit makes them current together:

1. stage   - conform and consolidate the feeds once, and write the result;
2. members - per dimension, one row per business key, upserted with stable ids;
3. fact    - member ids looked up, one candidate per fact key, upserted;
4. commit  - the new versions become the warehouse, with the batch's rejects and a record
             of what the load changed.

A run that stops before the commit changes nothing readers see, and rerunning it
recomputes the same ids from the same committed state.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import days_to_complete, digest, month_label, stamp_text
from starmart.operators.upsert import TOUCH_CHANGED, upsert
from starmart.plans.changes import TOUCHED, TOUCHED_SCHEMA, changes_table, write_changes, write_touched
from starmart.plans.erasure import without_erased
from starmart.schemas import (
    CONFORMED_COLS, FACT_ATTRS, FACT_BUSINESS_KEY, FACT_KEY, CRAFTSMAN, CUSTOMER, FACT_SCHEMA, MEMBERS, PRODUCT,
    REJECT_SCHEMA, REQUIRED_FOR_FACT, STAGED_SCHEMA, TEXT_DIGEST, MemberSpec, dimension_schema,
)
from starmart.session import broadcast_if_small, checkpoint_root, is_small, stored
from starmart.sources.feeds import Feeds, consolidate
from starmart.sources.store import Manifest, TableStore

STAGED = "staged_orders"
REJECTS = "rejects"
FACT = "f_order"

RESOLVE = "resolve"
ERROR = "error"


class KeyConflict(ValueError):
    """A business key arrived with more than one set of values and on_conflict='error'."""


@dataclass
class Warehouse:
    """The committed star schema: three dimensions and the order fact, and the customers that each load touched."""

    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame
    touched: DataFrame | None = None

    def dim(self, spec: MemberSpec) -> DataFrame:
        return getattr(self, spec.table)


def open_warehouse(store: TableStore, manifest: Manifest | None = None) -> Warehouse:
    m = manifest or store.manifest()
    dims = {spec.table: store.read(spec.table, dimension_schema(spec), m) for spec in MEMBERS}
    # Stores that were last loaded before customers were recorded have no list of them.
    touched = store.read(TOUCHED, TOUCHED_SCHEMA, m) if TOUCHED in m.tables or not m.tables else None
    return Warehouse(f_order=store.read(FACT, FACT_SCHEMA, m), touched=touched, **dims)


# -- row-level rules -------------------------------------------------------------
def all_present(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def member_digest(spec: MemberSpec, rows: DataFrame | None = None) -> F.Column:
    """16 bytes that stand for a row's business key in one dimension; null if a part of it is.

    A description counts by its own digest. `rows` that carry it already need not read the description.
    """
    text = F.col(TEXT_DIGEST) if rows is not None and TEXT_DIGEST in rows.columns else digest("product_description")
    others = [k for k in spec.keys if k != "product_description"]
    return digest(*others, digests=[text] if len(others) < len(spec.keys) else [])


def fact_digest(rows: DataFrame | None = None) -> F.Column:
    """16 bytes that stand for a row's FACT_BUSINESS_KEY; null if a part of it is."""
    return _fact_digest([member_digest(spec, rows) for spec in MEMBERS])


def _fact_digest(member_digests: list) -> F.Column:
    return digest("order_created_date", digests=member_digests)


def _known(key: F.Column) -> F.Column:
    """A digest that is empty instead of null, and so equals no other: Spark need not look for nulls before a join."""
    return F.coalesce(key, F.lit(b""))


def members(staged: DataFrame, spec: MemberSpec) -> DataFrame:
    """One row per non-null business key, attributes from the winning row.

    The winner has the latest created date, then the greatest attribute values,
    nulls lowest. Rows rejected for other reasons still name members. Rows with the
    same values are reduced first, by hash and map-side, so that only different ones
    are shuffled and ranked.
    """
    rank = F.struct(F.col("order_created_date"), *[F.col(a) for a in spec.attrs])
    best = (staged.where(all_present(spec.keys))
                  .groupBy(*spec.keys, *spec.attrs)
                  .agg(F.max("order_created_date").alias("order_created_date"))
                  .groupBy(*spec.keys)
                  .agg(F.max(rank).alias("_w")))
    return best.select(*spec.keys, *[F.col(f"_w.{a}").alias(a) for a in spec.attrs])


def member_conflicts(staged: DataFrame, spec: MemberSpec) -> DataFrame:
    """Keys carrying more than one distinct attribute set (nulls equal), with the winner."""
    rank = F.struct(F.col("order_created_date"), *[F.col(a) for a in spec.attrs])
    return (staged.where(all_present(spec.keys))
                  .groupBy(*spec.keys)
                  .agg(F.count_distinct(F.struct(*spec.attrs)).alias("attribute_sets"),
                       F.max(rank).alias("_w"))
                  .where(F.col("attribute_sets") > 1)
                  .select(*spec.keys, "attribute_sets",
                          *[F.col(f"_w.{a}").alias(a) for a in spec.attrs]))


def null_key_rejects(staged: DataFrame) -> DataFrame:
    """Rows that cannot enter the fact, with the first null required column as reason."""
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FOR_FACT])
    return staged.drop(TEXT_DIGEST).withColumn("reason", reason).where(F.col("reason").isNotNull())


def accepted(staged: DataFrame) -> DataFrame:
    """Rows with all values that the fact requires."""
    known = {"product_description": TEXT_DIGEST} if TEXT_DIGEST in staged.columns else {}
    return staged.where(all_present([known.get(c, c) for c in REQUIRED_FOR_FACT]))


def fact_groups(rows: DataFrame, key=FACT_KEY) -> DataFrame:
    """Per fact key: the best (completion date, status) pair and the number of rows.

    The best pair has the latest completion date (nulls last), then the greatest
    status (null lowest). `max` over a struct aggregates map-side, so hot keys
    shrink before the shuffle. Both the fact winners and the conflict report are
    read from this one aggregate. Rows of `lookup_member_ids` may still lie by the
    customer's digest, and are grouped where they are.
    """
    by = [c for c in (CUSTOMER.kind,) if c in rows.columns]
    return rows.groupBy(*by, *key).agg(F.max(F.struct(*FACT_ATTRS)).alias("_best"),
                                       F.count(F.lit(1)).alias("_n")).drop(*by)


def fact_winners(groups: DataFrame) -> DataFrame:
    """One row per fact key of `fact_groups`, with its winning completion date and status."""
    return groups.select(*FACT_KEY, *[F.col(f"_best.{a}").alias(a) for a in FACT_ATTRS])


def contested_keys(groups: DataFrame, dims: dict) -> DataFrame:
    """The fact keys of `fact_groups` with more than one row, as `fact_key_conflicts` takes them."""
    rows = groups.where(F.col("_n") > 1)
    for spec in MEMBERS:
        rows = rows.join(dims[spec.table].select(spec.id_col, member_digest(spec).alias(spec.kind)), spec.id_col)
    return rows.select(_fact_digest([F.col(spec.kind) for spec in MEMBERS]).alias("_key"), "_best")


def fact_key_conflicts(rows: DataFrame, contested: DataFrame | None = None) -> DataFrame:
    """Accepted rows sharing a fact key with a better row: the losers, 19 columns.

    Rank: completion date descending nulls last, status descending null last, then
    the 19 columns ascending nulls first. Only keys with more than one row are
    joined back, and the tie-break among rows with the best pair is a map-side
    `min` over the 19 columns, so a hot key is never one sorted group.

    The contested keys (found here unless given) are few. Their hashes go to every
    task, as long as they fit, and let only rows that may carry one into the joins.
    """
    keyed = rows.withColumn("_key", _known(fact_digest(rows)))
    if contested is None:
        contested = fact_groups(keyed, ("_key",)).where((F.col("_n") > 1) & (F.length("_key") > 0)).drop("_n")
    checkpoint_root(rows.sparkSession)
    contested = contested.checkpoint(eager=True)
    hashes = broadcast_if_small(contested.select(F.xxhash64("_key").alias("_hash")), 16)
    candidates = (keyed.join(hashes, F.xxhash64("_key") == F.col("_hash"), "left_semi")
                       .join(contested, "_key"))
    pair = F.struct(*FACT_ATTRS)
    # Rows of one key differ in the other columns only, so descriptions need not be compared.
    others = F.struct(*[c for c in CONFORMED_COLS if c not in FACT_BUSINESS_KEY])
    top = (candidates.where(pair.eqNullSafe(F.col("_best")))
                     .groupBy("_key")
                     .agg(F.min(others).alias("_keep")))
    losers = (candidates.drop("_best").join(top, "_key")
                        .where(~others.eqNullSafe(F.col("_keep"))))
    return losers.select(*CONFORMED_COLS)


def lookup_member_ids(rows: DataFrame, dims: dict) -> DataFrame:
    """Each row's three member ids by business-key equality (inner joins), its dates and its status.

    Keys are compared by digest, so the joins move no names and descriptions. If there are too
    many customers to send them to every task, the last join deals the rows by the customer's digest. It is
    then kept, in the column `customer`, so that `fact_groups` need not deal them again.
    """
    keys = [_known(member_digest(spec, rows)).alias(spec.kind) for spec in MEMBERS]
    out = rows.select(*keys, "order_created_date", *FACT_ATTRS)
    for spec in (CRAFTSMAN, PRODUCT, CUSTOMER):
        d = dims[spec.table].select(member_digest(spec).alias(spec.kind), spec.id_col)
        small = is_small(d, 24)
        out = out.join(F.broadcast(d) if small else d, spec.kind, "inner")
        if small or spec is not CUSTOMER:
            out = out.drop(spec.kind)
    return out


#: Dimensions in the order in which rows are joined to them. Customers are too many to be sent to every task, so they come
#: first, while rows are short. Descriptions come last, so no later join moves them.
JOIN_ORDER = (CUSTOMER, CRAFTSMAN, PRODUCT)


def with_member_keys(rows: DataFrame, dims: dict) -> DataFrame:
    """Rows with member ids, and the business keys of these members."""
    for spec in JOIN_ORDER:
        rows = rows.join(dims[spec.table].select(spec.id_col, *spec.keys), spec.id_col, "inner")
    return rows


def order_details(w: Warehouse, fact: DataFrame | None = None, keep=()) -> DataFrame:
    """Every fact row with its members' current values, days to completion and month.

    `keep` names further columns of `fact`. Join these to the fact, not to the result, whose rows are long.
    """
    f = (fact if fact is not None else w.f_order).select(
        "order_id", *FACT_KEY, *FACT_ATTRS, F.col("load_dttm").alias("order_load_dttm"), *keep)
    for spec in JOIN_ORDER:
        d = w.dim(spec).withColumnRenamed("load_dttm", f"{spec.kind}_load_dttm")
        f = f.join(d, spec.id_col, "inner")
    return (f.withColumn("days_to_complete", days_to_complete("order_completion_date", "order_created_date"))
             .withColumn("report_period", month_label("order_created_date")))


# -- the load ----------------------------------------------------------------------
def _concurrently(tasks: dict) -> dict:
    """Run independent Spark jobs from separate driver threads; results by name.

    The scheduler interleaves their stages, so small jobs overlap instead of
    queueing one after another. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass
class WarehouseLoad:
    """One load of a feed snapshot into the warehouse, run step by step."""

    spark: SparkSession
    feeds: Feeds
    store: TableStore
    batch_ts: object
    touch: str = TOUCH_CHANGED
    on_conflict: str = RESOLVE
    base: Manifest = None
    written: dict = field(default_factory=dict)
    dims: dict = field(default_factory=dict)
    staged: DataFrame = None

    def __post_init__(self):
        if self.on_conflict not in (RESOLVE, ERROR):
            raise ValueError("on_conflict must be 'resolve' or 'error'")
        self.base = self.store.manifest()
        # Folders of a run that stopped before its commit: never read, never reused.
        self.abandoned = self.store.unfinished()
        last = self.base.meta.get("batch_ts")
        # A refresh looks for stamps after its mark, so two loads must not share one.
        if last is not None and stamp_text(self.batch_ts) <= stamp_text(last):
            raise ValueError(f"the stamp {self.batch_ts} is not later than that of the last load, {last}")
        self.current = open_warehouse(self.store, self.base)

    def stage(self) -> DataFrame:
        rows = consolidate(self.feeds, lambda rows: without_erased(rows, self.store, self.base), digests=True)
        path = self.store.write(STAGED, rows)
        self.written[STAGED] = path
        self.staged = self.spark.read.schema(STAGED_SCHEMA).parquet(path)
        if self.on_conflict == ERROR:
            self._refuse_conflicts()
        return self.staged

    def _refuse_conflicts(self) -> None:
        for spec in MEMBERS:
            bad = member_conflicts(self.staged, spec).limit(1).collect()
            if bad:
                raise KeyConflict(f"{spec.kind} key {tuple(bad[0][k] for k in spec.keys)} has several attribute sets")
        bad = fact_key_conflicts(accepted(self.staged)).limit(1).collect()
        if bad:
            raise KeyConflict(f"fact key of order {bad[0]['order_id']} arrives more than once")

    def _member_table(self, spec: MemberSpec) -> str:
        # One row per key, materialised once: the upsert reads it for matches and new keys.
        incoming = members(self.staged, spec).checkpoint(eager=True)
        snap = upsert(self.current.dim(spec), incoming, spec.keys, spec.attrs,
                      spec.id_col, self.batch_ts, self.touch, match_by=member_digest(spec))
        path = self.store.write(spec.table, snap.select(*spec.columns))
        after = self.spark.read.schema(dimension_schema(spec)).parquet(path)
        self.written[changes_table(spec.table)] = write_changes(
            self.store, self.base, self.current.dim(spec), after, spec.table, self.batch_ts)
        return path

    def _reject_table(self, groups: DataFrame) -> str:
        losers = fact_key_conflicts(accepted(self.staged), contested_keys(groups, self.dims))
        rejects = null_key_rejects(self.staged).unionByName(losers.withColumn("reason", F.lit("fact_key_conflict")))
        return self.store.write(REJECTS, rejects.select(*REJECT_SCHEMA.fieldNames()))

    def _fact_table(self, groups: DataFrame) -> str:
        snap = upsert(self.current.f_order, fact_winners(groups), FACT_KEY, FACT_ATTRS, "order_id",
                      self.batch_ts, self.touch)
        return self.store.write(FACT, snap.select(*FACT_SCHEMA.fieldNames()))

    def members(self) -> dict:
        """Upsert the three dimensions, which are independent of each other, as concurrent Spark jobs."""
        if self.staged is None:
            self.stage()
        done = _concurrently({spec.table: (lambda spec=spec: self._member_table(spec)) for spec in MEMBERS})
        for spec in MEMBERS:
            self.written[spec.table] = done[spec.table]
            self.dims[spec.table] = self.spark.read.schema(dimension_schema(spec)).parquet(done[spec.table])
        return self.dims

    def fact(self) -> DataFrame:
        """Look up the rows' member ids, choose one row per fact key, and upsert the fact; the others are rejects."""
        if not self.dims:
            self.members()
        # Stored once: the upsert reads them for matches and new keys, the rejects for contested keys.
        groups = stored(fact_groups(lookup_member_ids(accepted(self.staged), self.dims)), "fact-keys")
        self.written |= _concurrently({FACT: lambda: self._fact_table(groups), REJECTS: lambda: self._reject_table(groups)})
        after = self.spark.read.schema(FACT_SCHEMA).parquet(self.written[FACT])
        self.written |= _concurrently({
            changes_table(FACT): lambda: write_changes(self.store, self.base, self.current.f_order, after, FACT, self.batch_ts),
            TOUCHED: lambda: write_touched(self.store, self.base, after, self.written, self.batch_ts)})
        return after

    def commit(self) -> Manifest:
        if FACT not in self.written:
            self.fact()
        meta = {"batch_ts": stamp_text(self.batch_ts), "touch": self.touch,
                "abandoned_folders": sum(len(v) for v in self.abandoned.values())}
        return self.store.commit(self.written, meta, base=self.base)


def load_warehouse(spark: SparkSession, feeds: Feeds, store: TableStore, batch_ts,
                   touch: str = TOUCH_CHANGED, on_conflict: str = RESOLVE) -> Warehouse:
    """Load one feed snapshot and return the committed warehouse."""
    run = WarehouseLoad(spark, feeds, store, batch_ts, touch, on_conflict)
    run.stage()
    run.members()
    run.fact()
    return open_warehouse(store, run.commit())


def read_rejects(store: TableStore, manifest: Manifest | None = None) -> DataFrame:
    return store.read(REJECTS, REJECT_SCHEMA, manifest)


def business_fact(w: Warehouse) -> DataFrame:
    """Fact rows by business keys: the seven key columns, created, completion, status."""
    d = order_details(w)
    return d.select(*FACT_BUSINESS_KEY, *FACT_ATTRS)

