"""Near-duplicate documents: SetSketch bands find candidates, full shingle sets confirm them.

1. One pass over the texts gives every document's set size, a fingerprint of its set
   and its SetSketch registers. Documents with equal sets form a class, of which only
   the smallest id goes on, so thousands of copies cost no more than one.
2. Bands of registers put similar sets into common buckets. Each bucket compares its
   members with its smallest one by the likelihood of their sketches. Members far from
   it are compared with each other in the next step, in blocks of bounded size, so the
   buckets' pairs are covered without being listed. By the triangle inequality of the
   Jaccard distance, two linked sets are either both near the smallest member or both
   among the far ones.
3. What hangs together by these estimates forms a candidate group. Within a group, full
   sets confirm links between documents that are not yet connected; blocks of bounded
   size keep a very large group out of a single task.
4. Confirmed links give the connected components.

A linked pair shares no band with a probability of about 3e-10.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import setsketch
from starmart.llm.text import NOT_SPACE, mix, shingles, text_chunks, words
from starmart.operators.components import linked_components
from starmart.session import broadcast_if_small, stored

#: Documents of one bucket or candidate group that a task compares with as many others at most.
BLOCK = 1024

#: Estimates of similarity stray by 0.024 on average; this is more than five times that.
MARGIN = 0.13


def _sets(batches, length):
    """(rows, sorted distinct shingles per row, sketches of the rows that have any) by chunk."""
    for rows, data, offsets in text_chunks(batches):
        hashes, ends = shingles(*words(data, offsets, NOT_SPACE), length)
        full = np.flatnonzero(np.diff(ends))
        sketches = setsketch.registers(hashes, np.append(ends[full], ends[-1])) if len(full) else None
        yield rows, [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])], full, sketches


def _packed(sketches: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in sketches]


def _profiles(documents: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for rows, sets, full, sketches in _sets(batches, length):
            packed = [None] * len(sets)
            for i, sketch in zip(full, _packed(sketches) if len(full) else []):
                packed[i] = sketch
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(packed, pa.binary())], ["doc_id", "n_shingles", "set_key", "sketch"])
    return documents.mapInArrow(run, "doc_id long, n_shingles long, set_key long, sketch binary")


def _unpack(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int16).reshape(-1, setsketch.REGISTERS)


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """`pairs` (rep, hub) with the likeliest similarity of their sketches."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                likely = setsketch.likeliest_similarity(
                    _unpack(part.column(2)), _unpack(part.column(4)),
                    part.column(3).to_numpy(), part.column(5).to_numpy())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(likely)],
                                                 ["rep", "hub", "likely"])
    hubs = classes.select(F.col("rep").alias("hub"), F.col("sketch").alias("hub_sketch"),
                          F.col("n_shingles").alias("hub_size"))
    return (pairs.join(classes.select("rep", "sketch", "n_shingles"), "rep").join(hubs, "hub")
                 .select("rep", "hub", "sketch", "n_shingles", "hub_sketch", "hub_size")
                 .mapInArrow(run, "rep long, hub long, likely double"))


class _Groups:
    """Disjoint sets of the positions 0 to n - 1, as an array of labels."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.label[self.label == self.label[b]] = self.label[a]


def _block_pairs(members: DataFrame) -> DataFrame:
    """`members` (rep, blocks...) dealt to pairs of blocks (low, high), so that any two members of a group meet in one."""
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    return (members.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
                   .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))


def _far_links(least: float):
    """For far members of one bucket that meet in a pair of blocks: links that connect all whose sketches are similar enough."""
    def run(table: pa.Table) -> pa.Table:
        ids, sketches, sizes = table["rep"].to_numpy(), _unpack(table["sketch"]), table["n_shingles"].to_numpy()
        groups, links = _Groups(len(ids)), []
        for i in range(len(ids) - 1):
            others = i + 1 + np.flatnonzero((sketches[i + 1:] == sketches[i]).mean(1) >= least - 0.05)
            others = others[groups.label[others] != groups.label[i]]
            if len(others):
                likely = setsketch.likeliest_similarity(
                    sketches[others], np.broadcast_to(sketches[i], (len(others), setsketch.REGISTERS)),
                    sizes[others], np.full(len(others), sizes[i]))
                for j in others[likely >= least]:
                    groups.join(i, j)
                    links.append((ids[i], ids[j]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def _candidate_groups(classes: DataFrame, threshold: float) -> DataFrame:
    """(rep, group): classes that may be linked, directly or through others, share a group."""
    width = 2 * setsketch.ROWS
    bands = stored(classes.select("rep", F.posexplode(F.expr(
        f"transform(sequence(0, {setsketch.BANDS - 1}), i -> xxhash64(i, substring(sketch, i * {width} + 1, {width})))"
    )).alias("band", "bucket")).select("rep", "bucket"), "bands")
    hubs = bands.groupBy("bucket").agg(F.min("rep").alias("hub"), F.max("rep").alias("top")).where("hub < top")
    shared = stored(bands.join(hubs.select("bucket", "hub"), "bucket").where("rep <> hub"), "shared-buckets")
    likely = stored(_estimated(shared.select("rep", "hub").distinct(), classes), "likely")
    # A set linked to one at least this near is itself within `reach` of the hub.
    reach = 2 * threshold - 1 - MARGIN / 2
    far = (shared.join(likely.where(F.col("likely") < reach + 1 - threshold + MARGIN / 2), ["rep", "hub"])
                 .select("bucket", "rep"))
    sizes = far.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = (_block_pairs(far.join(sizes, "bucket")).join(classes.select("rep", "sketch", "n_shingles"), "rep")
              .select("bucket", "low", "high", "rep", "sketch", "n_shingles"))
    links = blocks.groupBy("bucket", "low", "high").applyInArrow(_far_links(threshold - MARGIN), "a long, b long")
    near = likely.where(F.col("likely") >= reach).select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    return linked_components(near.unionByName(links)).select(F.col("node").alias("rep"),
                                                             F.col("component").alias("group"))


def _confirmed(percent: int):
    """For one block of a candidate group: links, confirmed on full sets, that connect all linked documents."""
    least = percent / 100 - MARGIN

    def run(table: pa.Table) -> pa.Table:
        ids, sketches = table["rep"].to_numpy(), _unpack(table["sketch"])
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        groups, links = _Groups(len(ids)), []

        def linked(i, others):
            every = np.concatenate([sets[j] for j in others])
            found = sets[i][np.minimum(np.searchsorted(sets[i], every), sizes[i] - 1)] == every
            common = np.add.reduceat(found, np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)
            return 100 * common >= percent * (sizes[others] + sizes[i] - common)

        for i in range(1, len(ids)):
            equal = (sketches[:i] == sketches[i]).mean(1)
            others = np.flatnonzero(equal >= least)
            others = others[np.argsort(-equal[others], kind="stable")]
            step = 1
            while len(others := others[groups.label[others] != groups.label[i]]):
                for j in others[:step][linked(i, others[:step])]:
                    if groups.label[i] != groups.label[j]:
                        groups.join(i, j)
                        links.append((ids[i], ids[j]))
                others, step = others[step:], min(4 * step, 256)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def _full_sets(members: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for rows, sets, full, sketches in _sets(batches, length):
            if len(full):
                kept = rows.take(pa.array(full))
                yield pa.RecordBatch.from_arrays(
                    [kept.column(0), kept.column(2), kept.column(3), pa.array(_packed(sketches), pa.binary()),
                     pa.array([sets[i].tobytes() for i in full], pa.binary())],
                    ["rep", "group", "blocks", "sketch", "shingles"])
    return members.mapInArrow(run, "rep long, group long, blocks long, sketch binary, shingles binary")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of `percent` or more.

    Words are runs without white space, A-Z lower-cased. Returns, for every row of
    `documents`, (doc_id, n_shingles, component_id, kept): the set size, the smallest
    id reachable over links, and whether that is the document itself. A text of fewer
    words is one shingle; a null, empty or blank text has none and is linked with
    nothing. Rows that repeat an id count as one document with the links of all of them.
    A row without an id is in no component and kept.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(texts, shingle_words), "set-profiles")
    usable = profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = usable.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("rep"))
    sketches = stored(usable.join(classes.withColumnRenamed("rep", "doc_id"), ["set_key", "n_shingles", "doc_id"])
                            .select(F.col("doc_id").alias("rep"), "n_shingles", "sketch")
                            .dropDuplicates(["rep", "n_shingles"]), "set-classes")
    groups = _candidate_groups(sketches, percent / 100)
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = stored(groups.join(sizes, "group").select(F.col("rep").alias("doc_id"), "group", "blocks"), "groups")
    sets = _full_sets(texts.join(broadcast_if_small(members, 24), "doc_id").select("doc_id", "text", "group", "blocks"), shingle_words)
    links = (_block_pairs(sets).select("group", "low", "high", "rep", "sketch", "shingles")
                               .groupBy("group", "low", "high").applyInArrow(_confirmed(percent), "a long, b long"))
    same_set = (usable.join(classes, ["set_key", "n_shingles"]).where("doc_id <> rep")
                      .select(F.col("doc_id").alias("a"), F.col("rep").alias("b")))
    found = linked_components(links.unionByName(same_set))
    component = F.coalesce("component", "doc_id")
    return (profiles.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .select("doc_id", "n_shingles", component.alias("component_id"),
                            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
