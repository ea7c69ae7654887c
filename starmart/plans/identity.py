"""Customer keys that probably denote one person.

Exact business keys keep "Ann", " Ann" and "ANN" apart, as they must for the
warehouse. This report groups keys transitively: two keys are linked when their
folded emails are equal, or when their folded names are equal and a row of each
carries the same non-null address. Clusters are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import fold
from starmart.operators.components import connected_components
from starmart.operators.ids import assign_ids

# Separates the folded name from the address inside a link token.
_SEP = "\u0001"


def customer_identity_clusters(staged: DataFrame) -> DataFrame:
    """One row per customer key with its cluster's smallest key and size."""
    rows = staged.where(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull())
    keys = assign_ids(rows.select("customer_name", "customer_email").distinct(),
                      ["customer_name", "customer_email"], "key_id")
    by_email = rows.select("customer_name", "customer_email",
                           F.concat(F.lit("e"), fold("customer_email")).alias("token"))
    by_address = (rows.where(F.col("customer_address").isNotNull())
                      .select("customer_name", "customer_email",
                              F.concat(F.lit("n"), fold("customer_name"), F.lit(_SEP),
                                       F.col("customer_address")).alias("token")))
    edges = (by_email.unionByName(by_address).distinct()
             .join(keys, ["customer_name", "customer_email"]).select("key_id", "token"))
    labels = connected_components(edges, "key_id", "token")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    heads = keys.select(F.col("key_id").alias("label"), F.col("customer_name").alias("cluster_name"),
                        F.col("customer_email").alias("cluster_email"))
    return (labels.withColumnRenamed("item", "key_id")
                  .join(keys, "key_id").join(heads, "label").join(sizes, "label")
                  .select("customer_name", "customer_email", "cluster_name", "cluster_email", "cluster_size"))
