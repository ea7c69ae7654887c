"""The four order feeds: reading with declared schemas, conforming, consolidating.

Each feed describes the same facts in its own shape. Conforming turns every feed
into rows of the same 19 columns; consolidating unions them and removes rows that
are equal in all 19 columns. Joins inside a feed are plain inner equi-joins: an
order without its lookup partner is dropped, and a lookup id listed twice yields
the order twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import digest
from starmart.schemas import (
    CONFORMED_COLS, CRAFTSMAN_COLS, CUSTOMER_COLS, FEED_NAMES, FEED_ORDER_TABLES, FEED_TABLES,
    ORDER_COLS, PRODUCT_COLS, TEXT_DIGEST, column_type,
)


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def schema_problems(df: DataFrame, table: str) -> list[str]:
    """Declared columns that are missing or typed differently; extra columns are fine."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for c in FEED_TABLES[table]:
        want = column_type(c)
        if c not in have:
            problems.append(f"{table}.{c}: missing")
        elif have[c] != want:
            problems.append(f"{table}.{c}: {have[c].simpleString()} instead of {want.simpleString()}")
    return problems


@dataclass
class Feeds:
    """The eight feed tables, each projected to its declared columns."""

    tables: dict

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @classmethod
    def from_frames(cls, frames: dict) -> "Feeds":
        problems = [p for name, df in frames.items() for p in schema_problems(df, name)]
        missing = [name for name in FEED_TABLES if name not in frames]
        if missing or problems:
            raise SchemaMismatch("; ".join([f"{m}: table missing" for m in missing] + problems))
        return cls({name: frames[name].select(*FEED_TABLES[name]) for name in FEED_TABLES})

    def map(self, fn) -> "Feeds":
        return Feeds({name: fn(name, df) for name, df in self.tables.items()})


def read_tables(spark: SparkSession, path: str, names) -> dict:
    base = path.rstrip("/")
    return {name: spark.read.parquet(f"{base}/{name}.parquet") for name in names}


def read_feeds(spark: SparkSession, path: str) -> Feeds:
    """Read the eight feed tables from `path` and check them before anything is written."""
    return Feeds.from_frames(read_tables(spark, path, FEED_TABLES))


def _pick(alias: str, cols) -> list:
    return [F.col(f"{alias}.{c}").alias(c) for c in cols]


def conform_wide(feeds: Feeds) -> DataFrame:
    """The wide feed already carries all 19 columns."""
    return feeds["src1_wide_orders"].select(*CONFORMED_COLS)


def conform_catalogue(feeds: Feeds) -> DataFrame:
    """Orders with customers, joined to the catalogue on product and craftsman id."""
    o = feeds["src2_orders_customers"].alias("o")
    m = feeds["src2_masters_products"].alias("m")
    joined = o.join(m, (F.col("o.product_id") == F.col("m.product_id"))
                    & (F.col("o.craftsman_id") == F.col("m.craftsman_id")), "inner")
    return joined.select(*_pick("o", ORDER_COLS), *_pick("m", CRAFTSMAN_COLS),
                         *_pick("m", PRODUCT_COLS), *_pick("o", CUSTOMER_COLS))


def conform_normalised(feeds: Feeds) -> DataFrame:
    """Orders carrying their product, joined to craftsmen and customers by id."""
    o = feeds["src3_orders"].alias("o")
    c = feeds["src3_craftsmen"].alias("c")
    u = feeds["src3_customers"].alias("u")
    joined = (o.join(c, F.col("o.craftsman_id") == F.col("c.craftsman_id"), "inner")
               .join(u, F.col("o.customer_id") == F.col("u.customer_id"), "inner"))
    return joined.select(*_pick("o", ORDER_COLS), *_pick("c", CRAFTSMAN_COLS),
                         *_pick("o", PRODUCT_COLS), *_pick("u", CUSTOMER_COLS))


def conform_external(feeds: Feeds) -> DataFrame:
    """External-store orders, joined to the external store's customers by id."""
    o = feeds["ext_products_orders"].alias("o")
    u = feeds["ext_customers"].alias("u")
    joined = o.join(u, F.col("o.customer_id") == F.col("u.customer_id"), "inner")
    return joined.select(*_pick("o", ORDER_COLS), *_pick("o", CRAFTSMAN_COLS),
                         *_pick("o", PRODUCT_COLS), *_pick("u", CUSTOMER_COLS))


CONFORMERS = {
    "wide": conform_wide,
    "catalogue": conform_catalogue,
    "normalised": conform_normalised,
    "external": conform_external,
}


def conformed_by_feed(feeds: Feeds) -> DataFrame:
    """All conformed rows with a `feed` column naming where each came from (repeats kept)."""
    parts = [CONFORMERS[name](feeds).withColumn("feed", F.lit(name)) for name in FEED_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conformed_rows(feeds: Feeds) -> DataFrame:
    """Union of the four conformed feeds, repeats kept."""
    parts = [CONFORMERS[name](feeds) for name in FEED_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def consolidate(feeds: Feeds, change=None, digests: bool = False) -> DataFrame:
    """Union of the four conformed feeds, one row per distinct 19-column row.

    Product descriptions are most of a row's bytes, and many orders share one. Rows
    are joined and compared with a digest of theirs, and the descriptions follow
    apart, each once per task. Rows with the same one end up next to each other, where
    Parquet stores it in little space.

    `change` may alter the conformed rows, apart from their description, before
    repeated ones are removed. With `digests` the rows keep the digest of their
    description, in the column TEXT_DIGEST.
    """
    text = "product_description"
    held = [df.select(text) for df in feeds.tables.values() if text in df.columns]
    texts = held[0]
    for df in held[1:]:
        texts = texts.unionByName(df)
    texts = texts.where(F.col(text).isNotNull()).distinct().select(digest(text).alias("_text"), text)
    rows = conformed_rows(feeds.map(lambda _, df: df.withColumn(text, digest(text)) if text in df.columns else df))
    rows = change(rows) if change else rows
    # Rows without a description are spread by their order, not gathered in one task. 20 bytes are no digest.
    alone = F.lpad(F.col("order_id").cast("string"), 20, " ").cast("binary")
    rows = rows.withColumn("_text", F.coalesce(text, alone)).drop(text).repartition("_text").distinct()
    kept = [F.when(F.length("_text") == 16, F.col("_text")).alias(TEXT_DIGEST)] if digests else []
    return rows.join(texts.hint("merge"), "_text", "left").select(*CONFORMED_COLS, *kept)


def orders_before(feeds: Feeds, cutoff) -> Feeds:
    """The feeds as they stood before `cutoff`: order rows created on or after it are
    left out, rows without a created date kept; lookup tables are unchanged."""
    order_tables = set(FEED_ORDER_TABLES.values())

    def cut(name, df):
        if name not in order_tables:
            return df
        created = F.col("order_created_date")
        return df.where(created.isNull() | (created < F.lit(cutoff).cast("date")))

    return feeds.map(cut)
