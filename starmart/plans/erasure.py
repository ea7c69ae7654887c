"""Erasure of customers' personal data, in all stored states and for all later loads.

An erased customer's name and email are replaced by a keyed hash of both, address and
birthday by null. The hash is the customer's business key from then on, so orders stay in
the fact, apart per customer, and revenue figures stay whole. Later loads hash the customers
they read and look them up in the list of erased ones: their rows meet the member that is
there already, and no name comes back.

Earlier states can still be read, with the hashes in place of the names. Tables that consist
of reports about customers, like the mart, lose the rows altogether.

The hash key is random and lies beside the list. Whoever can read both can test whether a
person they know was erased, but can't read names from them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import CUSTOMER
from starmart.session import broadcast_if_small
from starmart.sources.store import Manifest, TableStore, as_list

ERASED = "erased_customers"
ERASED_SCHEMA = T.StructType([T.StructField("hash_key", T.StringType()), T.StructField("digest", T.StringType())])

_PREFIX = "erased:"
_VERSION = r"/([^/]+/v\d+-[0-9a-f]+(?:/[^/=]+=[^/]+)*)/[^/]+$"


def _digest(hash_key: str) -> F.Column:
    """Keyed hash of a customer's name and email; null if one of them is."""
    both = F.concat(F.length("customer_name").cast("string"), F.lit(":"), "customer_name", "customer_email")
    inner = F.sha2(F.concat(F.lit(hash_key), both), 256)
    return F.concat(F.lit(_PREFIX), F.sha2(F.concat(F.lit(hash_key), inner), 256))


def is_erased() -> F.Column:
    """Whether a row with a customer's name and email belongs to an erased customer."""
    return (F.coalesce(F.col("customer_name") == F.col("customer_email"), F.lit(False))
            & F.col("customer_name").rlike(f"^{_PREFIX}[0-9a-f]{{64}}$"))


def _marked(rows: DataFrame, erased: DataFrame, hash_key: str) -> DataFrame:
    """The rows with `_digest`, which is null unless their customer is in the list."""
    listed = broadcast_if_small(erased.select(F.col("digest").alias("_digest")).distinct(), 100)
    return (rows.withColumn("_hash", _digest(hash_key))
                .join(listed, F.col("_hash") == F.col("_digest"), "left").drop("_hash"))


def _anonymous(marked: DataFrame) -> DataFrame:
    """Marked rows with the hash for name and email and nothing for the other personal values."""
    hit = F.col("_digest").isNotNull()
    out = marked
    for c in CUSTOMER.keys:
        out = out.withColumn(c, F.coalesce("_digest", c))
    # `was` holds a change's earlier values.
    for c in [c for c in (*CUSTOMER.attrs, "was") if c in marked.columns]:
        out = out.withColumn(c, F.when(~hit, F.col(c)))
    return out.drop("_digest")


def without_erased(rows: DataFrame, store: TableStore, manifest: Manifest) -> DataFrame:
    """Rows about to be loaded, with erased customers' personal data replaced; unchanged if nobody was erased."""
    if ERASED not in manifest.tables:
        return rows
    erased = store.read(ERASED, ERASED_SCHEMA, manifest)
    return _anonymous(_marked(rows, erased, erased.first().hash_key)).select(*rows.columns)


def _rewrite(store: TableStore, table: str, paths: list[str], erased: DataFrame, hash_key: str, drop: bool) -> dict:
    """Write those of a table's folders anew that hold an erased customer; returns each one's successor.

    One job finds the folders and one writes them all, however many states the store has kept.
    """
    rows = store.spark.read.parquet(*paths)
    if not set(CUSTOMER.keys) <= set(rows.columns):
        return {}
    columns = rows.columns
    marked = _marked(rows.withColumn("_folder", F.regexp_extract("_metadata.file_path", _VERSION, 1)), erased, hash_key)
    held = {r[0] for r in marked.where("_digest IS NOT NULL").select("_folder").distinct().collect()}
    hits = [p for p in paths if p.removeprefix(f"{store.root}/") in held]
    if not hits:
        return {}
    # A bucket's folder keeps its name, as readers take the bucket from it.
    leaves = [p.rpartition("/")[2].partition("=") for p in hits]
    by = leaves[0][0] if leaves[0][1] and leaves[0][0] != "part" else None
    places = store.spark.createDataFrame(
        [(p.removeprefix(f"{store.root}/"), i, leaf[2]) for i, (p, leaf) in enumerate(zip(hits, leaves))],
        f"_folder string, part int, {by or '_none'} string")
    # One row per stored folder.
    placed = marked.join(F.broadcast(places), "_folder")
    clean = placed.where("_digest IS NULL").drop("_digest") if drop else _anonymous(placed)
    parts = ["part", by] if by else ["part"]
    path = store.write(table, clean.select(*columns, *parts).hint("rebalance", F.col("part")), tuple(parts))
    written = store.folders(path)
    return {p: (f"{written[str(i)]}/{by}={leaf[2]}" if by else written[str(i)]) if str(i) in written else None
            for i, (p, leaf) in enumerate(zip(hits, leaves))}


def _erase(store: TableStore, erased: DataFrame, hash_key: str, drop: bool, tables: dict) -> list[str]:
    base, states = store.manifest(), store.history()
    # Whatever is being written now can't be committed after this erasure.
    old = store.unnamed()
    old = [p for p in old if not any(p in as_list(t) for t in tables.values())]
    replaced = {}
    for table in sorted({t for m in states for t in m.tables} - {ERASED}):
        paths = sorted({p for m in states for p in as_list(m.tables.get(table) or []) if p})
        if paths:
            replaced |= _rewrite(store, table, paths, erased, hash_key, drop)
    if replaced or tables:
        store.commit(tables, base.meta, base, replaced)
    return store.remove([*replaced, *old])


def erase_customers(requests: DataFrame, warehouse: TableStore, reports: tuple[TableStore, ...] = ()) -> list[str]:
    """Erase the customers with the requested (customer_name, customer_email) pairs for good.

    `warehouse` keeps their orders under a hash, in all its states; `reports` are stores of marts, which lose the
    customers' rows. Pairs with a null name nobody. A customer that isn't stored yet is kept out of later loads too.
    The list is committed with the warehouse first; if the run stops after that, repeat it with the same requests.
    A load or refresh that began before fails at its commit and has to start over.

    Returns the folders that still hold erased data because an earlier run wrote them: no reader finds them any more,
    but this function removes only what its own process has written. Remove them with the tools of the storage, and
    publish exported reports again. Loads also leave checkpoint files, which Spark removes itself if the session sets
    spark.cleaner.referenceTracking.cleanCheckpoints; otherwise empty spark.checkpoint.dir between runs.
    """
    base = warehouse.manifest()
    known = warehouse.read(ERASED, ERASED_SCHEMA, base)
    first = known.first()
    hash_key = first.hash_key if first else secrets.token_hex(32)
    digests = requests.select(_digest(hash_key).alias("digest")).where("digest IS NOT NULL").distinct()
    part = warehouse.write(ERASED, digests.select(F.lit(hash_key).alias("hash_key"), "digest"))
    erased = warehouse.spark.read.schema(ERASED_SCHEMA).parquet(part)
    if erased.isEmpty():
        return warehouse.remove([part])
    left = _erase(warehouse, erased, hash_key, False, {ERASED: warehouse.appended(ERASED, part, base)})
    for store in reports:
        left += _erase(store, erased, hash_key, True, {})
    return left
