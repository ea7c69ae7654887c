"""Training batches with little padding: optimal length buckets, then batches of a token budget.

Every sequence in a batch is padded to its bucket's length. Dynamic programming over
the histogram of all lengths finds the bucket lengths with the least padding. The
histogram stays small for any corpus: lengths are rounded up to `PRECISION` leading
bits, less than half a percent. Within its bucket, every document gets a batch that
holds as many sequences as the token budget allows, at least one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.numbering import with_positions
from starmart.session import broadcast_if_small, stored

PRECISION = 9


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The `buckets` upper bounds, or fewer, that pad the given lengths (ascending) least."""
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    below = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    # best[j]: padded tokens of the j smallest lengths; each round allows one bucket more.
    best = np.concatenate([[0.0], lengths * below[1:]])
    cuts = []
    for _ in range(buckets - 1):
        cut, now = np.zeros(n + 1, int), np.zeros(n + 1)
        for j in range(1, n + 1):
            padded = best[:j] + lengths[j - 1] * (below[j] - below[:j])
            cut[j] = padded.argmin()
            now[j] = padded[cut[j]]
        cuts.append(cut)
        best = now
    ends, j = [], n
    for cut in reversed(cuts):
        ends.append(j)
        j = cut[j]
    return sorted({int(lengths[e - 1]) for e in (*ends, j) if e})


def packed_batches(documents: DataFrame, buckets: int = 16, batch_tokens: int = 65_536, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Assign every document to a padded batch.

    Tokens are runs without white space. Returns (doc_id, n_tokens, bucket_tokens,
    batch, slot, text) for every row: the padded length, a batch number that is unique
    in the result, the place in the batch, and the whole text. Documents longer than
    the budget have a batch of their own; null and empty texts have no tokens and go to
    the bucket of the shortest ones. The rows are stored once together with their
    numbers, since reading `documents` again may give other partitions and numbers.
    """
    n_tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    step = F.expr(f"shiftleft(1L, greatest(0, length(bin(n_tokens)) - {PRECISION}))")
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                                   F.col(text_col).alias("text")).withColumn("n_tokens", n_tokens), "numbered-texts")
    sizes = rows.select("row", "n_tokens", (F.ceil(F.col("n_tokens") / step) * step).cast("long").alias("rounded"))
    histogram = sizes.groupBy("rounded").count().orderBy("rounded").toArrow()
    bounds = bucket_lengths(histogram["rounded"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bucket = F.lit(bounds[-1] if bounds else 0).cast("long")
    for bound in reversed(bounds[:-1]):
        bucket = F.when(F.col("rounded") <= bound, F.lit(bound).cast("long")).otherwise(bucket)
    placed = with_positions(sizes.withColumn("bucket_tokens", bucket).drop("rounded"), "bucket_tokens", ["row"], "position")
    per_batch = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(batch_tokens) / F.greatest(F.lit(1), F.col("bucket_tokens"))))
    # Batches of the k-th bucket are numbered k, k + buckets, k + 2 * buckets...
    rank = F.array_position(F.array(*[F.lit(b).cast("long") for b in bounds or [0]]), F.col("bucket_tokens")) - 1
    placed = placed.select("row", "bucket_tokens",
                           (F.floor(F.col("position") / per_batch) * max(1, len(bounds)) + rank).alias("batch"),
                           (F.col("position") % per_batch).cast("int").alias("slot"))
    return (rows.join(broadcast_if_small(placed, 40), "row")
                .select("doc_id", "n_tokens", "bucket_tokens", "batch", "slot", "text"))
