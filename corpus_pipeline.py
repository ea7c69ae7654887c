"""Prepare a corpus of documents for training, stage by stage.

Every stage takes the documents that the one before it kept. All but the last return the
columns of the documents table; the last assigns what is left to padded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import contamination
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import packed_batches
from starmart.llm.repeated_passages import without_repeats
from starmart.llm.toxicity import fit_toxicity, labelled, toxicity_scores
from starmart.session import broadcast_if_small, stored

#: Documents with this probability of being toxic, or more, are rejected.
TOXIC = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = stored(ids.select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_small(ids, 8), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones takes for toxic."""
    model = fit_toxicity(labelled(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return toxicity_scores(docs, model, keep_text=True).where(F.col("score") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose sets of five-word shingles are 80 % alike."""
    return _without(docs, near_duplicates(docs, shingle_words=5, percent=80).where("NOT kept"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; documents that become empty stay as such."""
    cut = without_repeats(docs, characters=True).select("given.*", F.col("kept").alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, items).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a batch with little padding."""
    return packed_batches(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, each result stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
