"""Balanced shards: vector bin packing of groups of equal texts by bytes, words and rows.

A group's demand is its share of the corpus in each of the three measures. Groups are
placed from the largest to the smallest on the shard whose free capacity has the
highest dot product with the demand. Only a bounded number of demands is placed one by
one, whatever the size of the corpus: groups below a fixed share of it are first put
into bundles by their hash, and groups beyond the capacity of a shard are cut into
pieces that fit.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.numbering import with_positions
from starmart.session import stored

#: Small groups share this many bundles. A group with more than 1 / BUNDLES of any measure is
#: placed by itself; there are at most 3 * BUNDLES of those.
BUNDLES = 8192

#: What a row takes in a shard besides its text.
ROW_BYTES = 16

#: Weight of bytes, words and rows. Shards must come out with equal bytes, so these count most.
WEIGHTS = np.array([1.0, 0.002, 0.002])


def place(demands: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each demand; `demands` (items x measures) sum to 1 in every measure."""
    out = np.zeros(len(demands), np.int32)
    free = np.full((shards, demands.shape[1]), 1 / shards)
    for i in np.argsort(-(demands * WEIGHTS).sum(1), kind="stable"):
        out[i] = (free @ (demands[i] * WEIGHTS)).argmax()
        free[out[i]] -= demands[i]
    return out


def balanced_shards(documents: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into a shard so that all shards have nearly the same bytes, words and rows.

    Returns (doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row:
    `size` counts the text's UTF-8 bytes and 16 more, `law` is 'bytes' (what is kept
    equal first), `slot` numbers a shard's rows from 0, `grown_shard` is null, since
    this law moves rows freely when the number of shards changes. Equal texts share a
    shard unless they exceed its capacity. A null text counts as an empty one.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(documents.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        # Words, as one more than the blanks between them.
        (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words")), "shard-rows")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.sum("n_words").alias("words"),
                                          F.count(F.lit(1)).alias("rows"))
    measures = ["bytes", "words", "rows"]
    total = groups.agg(*[F.sum(m).alias(m) for m in measures]).first()
    share = F.greatest(*[F.col(m) / F.lit(float(total[m] or 1)) for m in measures])
    large = stored(groups.withColumn("share", share).where(F.col("share") > 1 / BUNDLES)
                         .select("text_key", F.when(F.col("share") * shards > 1, shards).otherwise(1).alias("pieces")), "large-groups")
    # Large groups go by their key and piece, all others by their bundle.
    rows = (rows.join(F.broadcast(large), "text_key", "left")
                .withColumn("item", F.when(F.col("pieces").isNull(), F.pmod("text_key", F.lit(BUNDLES))).otherwise(F.col("text_key")))
                .withColumn("piece", F.when(F.col("pieces").isNull(), F.lit(-1))
                                      .otherwise(F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).cast("long")))
    items = rows.groupBy("item", "piece").agg(F.sum("size"), F.sum("n_words"), F.count(F.lit(1))).orderBy("item", "piece").toArrow()
    columns = [c.to_numpy() for c in items.columns]
    demands = np.stack(columns[2:], 1) / np.array([float(total[m] or 1) for m in measures])
    placed = spark.createDataFrame([(int(i), int(p), int(s)) for i, p, s in zip(*columns[:2], place(demands, shards))],
                                   "item long, piece long, shard int")
    sharded = rows.join(F.broadcast(placed), ["item", "piece"]).select("doc_id", "size", "text_crc32", "shard")
    return (with_positions(sharded, "shard", ["doc_id", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
