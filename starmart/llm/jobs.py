"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import contamination
from starmart.llm.languages import detect_languages, fit_languages
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import packed_batches
from starmart.llm.periodic_runs import collapse_runs
from starmart.llm.personal_data import KINDS, find_personal_data
from starmart.llm.repeated_passages import without_repeats
from starmart.llm.sharding import balanced_shards
from starmart.llm.token_alignment import add_rare_links, align_tokens, link_counts
from starmart.llm.tokenizers import TokenizerFile
from starmart.llm.toxicity import fit_toxicity, labelled, toxicity_scores
from starmart.llm.url_rules import Rule, judge_urls
from starmart.llm.web_pages import main_texts

URL_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(of: int, fold: int):
    """Whether a document is in the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its main language, from models learned on two thirds of the documents."""
    documents = _table(spark, folder, "documents")
    model = fit_languages(documents.where(~_fold(3, 1)))
    found = detect_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", _fold(3, 1).alias("held_out"), "lang_pred", "score", "languages")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in padded training batches."""
    return packed_batches(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it lies in passages of benchmark items."""
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by near-equal sets of word pairs, and the one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and whether URL_RULES allow it."""
    return (judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what remains without passages of documents with a smaller id."""
    return (without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("given.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal size."""
    return balanced_shards(_table(spark, folder, "documents"), shards=40)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability that it is toxic, from models learned on three quarters of the labels."""
    documents = _table(spark, folder, "documents")
    texts = labelled(documents, _table(spark, folder, "labels"))
    model = fit_toxicity(texts.withColumn("label", F.when(~_fold(4, 2), F.col("label"))))
    return (toxicity_scores(documents.select("doc_id", "text"), model)
            .select("doc_id", _fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (main_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and hashes of all runs and of the collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text"))
    # The longest run; of several the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
                 .select("given.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                         (-F.col("longest.period")).alias("period"),
                         F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256")))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of a byte-level and of a piece vocabulary match.

    `tokenizers` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [TokenizerFile.read(f"{tokenizers}/{name}") for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    counts = link_counts(documents, *files)
    digest = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(documents, *files, counts).select(
        "given.doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", digest, "rare")
    return add_rare_links(aligned, counts)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the plainly written identifiers by kind, and the places of these and of disguised ones."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places("spans").alias("spans"))
