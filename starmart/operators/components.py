"""Connected components of large graphs given as a table of links.

Links are rewired in alternating steps until every node hangs directly on the
smallest node of its component. In the large-star step a node's larger neighbours
move to its smallest neighbour; in the small-star step its smaller neighbours and
the node itself do. Both keep the components, and paths shorten by halves, so the
number of rounds grows with the logarithm of the longest chain. Minima are combined
map-side before the shuffle, so a node with a large share of all links is no hot
spot. Each round is checkpointed in the shared checkpoint folder: lineage stays
short, and an executor lost mid-way only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """`links` (node, other) with `low`, the smallest of the node and all its others."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node").withColumn("low", F.least("node", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    down = _to_smallest(links)
    return (down.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
                .where("node > other").distinct())


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link, component being its smallest reachable node.

    `links` holds pairs of long ids; loops, repeats and either direction are fine,
    pairs with a null are ignored. Nodes without a link to another one are not returned.
    """
    checkpoint_root(links.sparkSession)
    now = (links.where(f"{a} <> {b}")
                .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
                .checkpoint(eager=True))
    mark = None
    while True:
        # An exact sum of hashes tells whether the set of links has changed.
        was, mark = mark, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == was or mark[0] == 0:
            break
        now = _small_star(_large_star(now)).checkpoint(eager=True)
    return (now.select("node", F.col("other").alias("component"))
               .unionByName(now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))


def connected_components(edges: DataFrame, item: str = "item", token: str = "token") -> DataFrame:
    """Label every item with the smallest item id of its component; items link when they share a token.

    `edges` holds (item: long, token) pairs; items without a token are not listed
    and should be added by the caller as their own component. Returns (item, label).
    """
    pairs = edges.select(F.col(item).alias("item"), F.col(token).alias("token"))
    # Linking a token's items to its smallest item joins the same components as linking them all.
    hubs = pairs.groupBy("token").agg(F.min("item").alias("hub"))
    found = linked_components(pairs.join(hubs, "token"), "item", "hub").withColumnRenamed("node", "item")
    return (pairs.select("item").distinct().join(found, "item", "left")
                 .select("item", F.coalesce("component", "item").alias("label")))
