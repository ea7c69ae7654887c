"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered join.

A window is `window` consecutive words of a benchmark item, or the whole of a shorter
item. A document contains a window only if it contains every word shingle of it, so it
is enough to look for one: the shingle that is rarest in the whole corpus (the prefix,
in order of rarity). The steps are:

1. count the windows' shingles over all documents and choose each window's rarest one;
   a window with a shingle that never occurs is done;
2. find the chosen shingles in all documents, each with the words around it;
3. join them with the windows, keep places where the window fits between the document's
   first and last word, and confirm the window word by word.

Tasks recognise wanted shingles by a bit map of fixed size; what it lets through
wrongly, the joins remove. Benchmarks of any size therefore need no broadcast of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import ALNUM, joined, text_chunks, words
from starmart.session import stored

#: Bits of the map of wanted shingles (2 MB).
MAP_BITS = 1 << 24

#: Words in a prefix shingle; shorter windows use all their words.
SHINGLE = 3


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words, shingles): every window's word hashes and the hashes of its shingles."""
    def run(batches):
        for rows, data, offsets in text_chunks(batches):
            hashes, ends = words(data, offsets, ALNUM)
            ids, found, parts = [], [], []
            for item, first, end in zip(rows.column(0).to_pylist(), ends[:-1], ends[1:]):
                length = min(window, end - first)
                for at in range(first, end - length + 1 if length else first):
                    own = hashes[at:at + length]
                    ids.append(item)
                    found.append(own.view(np.int64))
                    parts.append(joined(own, min(SHINGLE, length)).view(np.int64))
            long_lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(found, long_lists), pa.array(parts, long_lists)],
                ["item_id", "words", "shingles"])
    return items.mapInArrow(run, "item_id string, words array<long>, shingles array<long>")


def _bit_map(shingles: DataFrame) -> np.ndarray:
    """Bit `shingle mod MAP_BITS` is set for each shingle; the driver gets MAP_BITS / 64 rows at most."""
    bit = F.pmod("shingle", F.lit(MAP_BITS))
    words64 = (shingles.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, int(pmod(shingle, 64)))").alias("bit"))
                       .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(MAP_BITS // 64, np.uint64)
    out[words64["at"].to_numpy()] = words64["bits"].to_numpy().view(np.uint64)
    return out


def _places(data, offsets, lengths, bits):
    """Word hashes and offsets of a chunk; places and hashes of all shingles that the map holds."""
    hashes, ends = words(data, offsets, ALNUM)
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(hashes))
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in lengths:
        own = joined(hashes, length)
        slot = own & np.uint64(MAP_BITS - 1)
        hit = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
        at = np.flatnonzero(hit.astype(bool) & (left[:len(own)] >= length))
        places.append(at)
        found.append(own[at])
    return hashes, ends, np.concatenate(places), np.concatenate(found)


def _counted(documents: DataFrame, lengths: list[int], bits) -> DataFrame:
    """How often each wanted shingle occurs in all documents."""
    def run(batches):
        for _, data, offsets in text_chunks(batches):
            found, n = np.unique(_places(data, offsets, lengths, bits.value)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])
    return documents.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _scanned(documents: DataFrame, lengths: list[int], bits, window: int) -> DataFrame:
    """One row per document with its number of words, and one per place of a wanted shingle.

    `around` has the window - 1 words before the place, its own and the window - 1 after it.
    """
    reach = np.arange(1 - window, window)
    schema = "row long, doc_id long, n_words long, at long, shingle long, around array<long>"

    def run(batches):
        for rows, data, offsets in text_chunks(batches):
            hashes, ends, places, found = _places(data, offsets, lengths, bits.value)
            n, row, doc = np.diff(ends), rows.column(0), rows.column(1)
            none = pa.nulls(len(n), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [row, doc, pa.array(n), none, none, pa.nulls(len(n), pa.list_(pa.int64()))],
                ["row", "doc_id", "n_words", "at", "shingle", "around"])
            for i in range(0, len(places), 20_000):
                at = places[i:i + 20_000]
                own = np.searchsorted(ends, at, "right") - 1
                near = hashes[np.clip(at[:, None] + reach, 0, len(hashes) - 1)].view(np.int64).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(reach), pa.int32()), pa.array(near))
                yield pa.RecordBatch.from_arrays(
                    [row.take(pa.array(own)), doc.take(pa.array(own)), pa.array(n[own]), pa.array(at - ends[own]),
                     pa.array(found[i:i + 20_000].view(np.int64)), lists],
                    ["row", "doc_id", "n_words", "at", "shingle", "around"])
    return documents.select("row", "doc_id", "text").mapInArrow(run, schema)


def contamination(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """For every document, the words that lie in a passage of a benchmark item.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z
    lower-cased. Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated)
    for every row of `documents`: `n_items` counts the item ids with a window in the
    document, `items_sha256` hashes them, sorted as strings and joined by commas, and
    `contaminated` holds if one word in twenty or more is hit. Null and empty texts have
    no words and hit nothing; items that repeat an id count once, items without an id
    hit words but aren't counted. With an empty benchmark nothing is hit.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                             F.col(text_col).alias("text"))
    named = stored(_windows(items.select(F.col(item_col).cast("string").alias("item_id"),
                                         F.col(item_text_col).alias("text")), window), "windows")
    windows = named.select("words", "shingles").distinct()
    parts = windows.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    lengths = [r[0] for r in named.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]

    counts = _counted(texts, lengths, context.broadcast(_bit_map(parts)))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    prefixes = stored(parts.join(counts, "shingle", "left").groupBy("words").agg(F.min(rarity).alias("rarest"))
                           .where("rarest.n > 0").select("words", "rarest.shingle", "rarest.offset"), "prefixes")

    scanned = stored(_scanned(texts, lengths, context.broadcast(_bit_map(prefixes)), window), "scanned")
    start, length = F.col("at") - F.col("offset"), F.size("words")
    hits = (scanned.where("shingle IS NOT NULL").join(prefixes, "shingle")
                   .where((start >= 0) & (start + length <= F.col("n_words")))
                   .where(F.slice("around", F.lit(window) - F.col("offset"), length) == F.col("words"))
                   .select("row", start.alias("start"), (start + length).alias("end"), "words"))
    hits = stored(hits, "hits")
    # Windows overlap: walk through them in order and count each word once.
    covered = F.expr("""aggregate(array_sort(collect_set(struct(start, end))), struct(0L AS n, 0L AS done),
        (a, x) -> struct(a.n + greatest(0L, x.end - greatest(x.start, a.done)) AS n, greatest(a.done, x.end) AS done)).n""")
    items_found = (hits.select("row", "words").distinct().join(named.select("item_id", "words"), "words")
                       .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (scanned.where("shingle IS NULL").select("row", "doc_id", "n_words")
                   .join(hits.groupBy("row").agg(covered.alias("n_hit")), "row", "left")
                   .join(items_found, "row", "left")
                   .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                           F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                           ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))
