"""Remove passages that occur in an earlier document, by sorted suffixes of what may repeat.

A passage is `LENGTH` bytes. Sorting the suffixes of a whole corpus would take as many
rounds as its longest document has bytes, so only surroundings of possible repeats are
sorted:

1. Documents whose whole text occurs in an earlier one need no search.
2. Every passage has an anchor: the 24 bytes in it whose hash is smallest. Equal
   passages have equal anchors at equal places, and neighbouring passages mostly share
   theirs. Anchors that occur in one document only are dropped.
3. Around each remaining anchor a document gives one string that holds all passages
   with this anchor. Strings with equal anchors meet in one task, which sorts their
   suffixes column by column. Neighbours with a common prefix of `LENGTH` bytes are
   equal passages, and all but those of the smallest document id are repeats.
4. Each document loses the bytes that its repeats cover.

Tasks send an anchor once for all documents they have seen it in, so an anchor in a
large share of all documents arrives once from each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.suffix_columns import sorted_columns
from starmart.llm.text import mix, text_chunks
from starmart.session import broadcast_if_small, stored

LENGTH = 50
ANCHOR = 24
_BEFORE = LENGTH - ANCHOR
WIDTH = LENGTH + _BEFORE

#: Bytes of text whose anchors meet in one task.
SHARE_BYTES = 16 << 20

_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_NO_ID = np.iinfo(np.int64).max - 1
_NOT_HERE = _NO_ID + 1


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and 64-bit keys of the anchors of all passages that lie within one document."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _VALUES[data]
    for i, reach in enumerate((1, 2, 4)):
        hashes = (hashes[:-reach] * np.uint32(0x9E3779B1 + 2 * i)) ^ (hashes[reach:] + (hashes[:-reach] >> np.uint32(15)))
    hashes = (hashes[:-16] * np.uint32(0x85EBCA6B)) ^ (hashes[8:-8] * np.uint32(0xC2B2AE35)) ^ (hashes[16:] >> np.uint32(3)) ^ hashes[16:]
    hashes = (hashes ^ (hashes >> np.uint32(16))) * np.uint32(0x7FEB352D)
    low = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    for reach in (1, 2, 4, 8):
        low = np.minimum(low[:-reach], low[reach:])
    low = np.minimum(low[:-11], low[11:])
    inside = np.ones(len(low), bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        inside[max(start, end - LENGTH + 1):end] = False
    places = (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])] if len(places) else places
    parts = np.ascontiguousarray(data[places[:, None] + np.arange(ANCHOR)]).view(np.uint64)
    return places, mix(mix(mix(parts[:, 0]) + parts[:, 1]) + parts[:, 2])


def _split(share: np.ndarray, *arrays: np.ndarray):
    """(share, bytes of each array's values in it) for every share that occurs."""
    order = np.argsort(share, kind="stable")
    share, arrays = share[order], [a[order] for a in arrays]
    starts = np.flatnonzero(np.append(True, share[1:] != share[:-1])) if len(share) else []
    for start, end in zip(starts, [*starts[1:], len(share)]):
        yield int(share[start]), [a[start:end].tobytes() for a in arrays]


def _by_row(found: DataFrame, kind, shares: int) -> DataFrame:
    """(row, found): collect the values of each row from (rows, found), packed arrays of equal length."""
    def deal(batches):
        for batch in batches:
            for rows, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = np.frombuffer(rows, np.int64)
                out = [(s, *v) for s, v in _split(rows % shares, rows, np.frombuffer(values, kind))]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["share", "rows", "found"])

    def gather(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["rows"].to_pylist()), np.int64)
        packed = list(_split(rows, np.frombuffer(b"".join(table["found"].to_pylist()), kind)))
        return pa.table({"row": pa.array([r for r, _ in packed], pa.int64()),
                         "found": pa.array([v[0] for _, v in packed], pa.binary())})
    return (found.mapInArrow(deal, "share long, rows binary, found binary")
                 .groupBy("share").applyInArrow(gather, "row long, found binary"))


def _repeated_anchors(texts: DataFrame, shares: int) -> DataFrame:
    """(row, anchors): the anchors of each document that other documents have too, as packed 32-bit keys."""
    def send(batches):
        for rows, data, offsets in text_chunks(batches):
            places, keys = _anchors(data, offsets)
            own = rows.column(0).to_numpy()
            doc = np.searchsorted(offsets, places, "right") - 1
            order = np.lexsort((doc, keys))
            keys, doc = keys[order], doc[order]
            first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            distinct = first | np.append(True, doc[1:] != doc[:-1])[:len(keys)]
            keys, doc, first = keys[distinct], doc[distinct], first[distinct]
            # In several documents of this chunk: known to repeat; others need to hear of it once.
            several = np.repeat(np.diff(np.append(np.flatnonzero(first), len(keys))), 1) > 1
            known = several[np.cumsum(first) - 1] if len(keys) else first
            short = (keys >> np.uint64(32)).astype(np.uint32)
            share = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64) % shares
            # In document order, a share's rows repeat and compress well.
            order = np.argsort(doc, kind="stable")
            share, short, known, first, doc = (x[order] for x in (share, short, known, first, doc))
            row = own[doc]
            out = [(s, True, *v) for s, v in _split(share[first], short[first], row[first], known[first])]
            if known.any():
                at = int(rows.column(0)[0].as_py()) % shares
                out.append((at, False, short[known].tobytes(), row[known].tobytes(), known[known].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)] if out else
                                             [pa.array([], t) for t in (pa.int64(), pa.bool_(), *[pa.binary()] * 3)],
                                             ["share", "ask", "keys", "rows", "known"])

    def meet(table: pa.Table) -> pa.Table:
        ask = table["ask"].to_numpy()
        unpack = lambda name, kind, of: np.frombuffer(b"".join(x for x, a in zip(table[name].to_pylist(), ask) if a == of), kind)
        keys, rows, known = (unpack(n, k, True) for n, k in (("keys", np.uint32), ("rows", np.int64), ("known", bool)))
        order = np.argsort(keys, kind="stable")
        keys, rows, known = keys[order], rows[order], known[order]
        same = keys[1:] == keys[:-1]
        found = (np.append(same, False) | np.append(False, same))[:len(keys)] & ~known
        keys = np.concatenate([keys[found], unpack("keys", np.uint32, False)])
        rows = np.concatenate([rows[found], unpack("rows", np.int64, False)])
        return pa.table({"rows": [rows.tobytes()], "found": [keys.tobytes()]})

    found = (texts.select("row", "text").mapInArrow(send, "share long, ask boolean, keys binary, rows binary, known binary")
                  .groupBy("share").applyInArrow(meet, "rows binary, found binary"))
    return _by_row(found, np.uint32, shares).withColumnRenamed("found", "anchors")


def _repeats(texts: DataFrame, shares: int) -> DataFrame:
    """(row, spans): packed starts and ends of what is covered by passages that smaller document ids have too."""
    def send(batches):
        for rows, data, offsets in text_chunks(batches):
            places, keys = _anchors(data, offsets)
            doc = np.searchsorted(offsets, places, "right") - 1
            wanted = [np.frombuffer(x, np.uint32) for x in rows.column(3).to_pylist()]
            wanted = np.concatenate([w.astype(np.uint64) | np.uint64(i << 32) for i, w in enumerate(wanted)])
            hit = np.isin((keys >> np.uint64(32)) | (doc.astype(np.uint64) << np.uint64(32)), wanted)
            places, keys, doc = places[hit], keys[hit], doc[hit]
            begin = places - _BEFORE
            around = np.concatenate([np.zeros(WIDTH, np.uint8), data, np.zeros(WIDTH, np.uint8)])
            strings = around[begin[:, None] + np.arange(WIDTH, 2 * WIDTH)]
            # Passages before the document's start or beyond its end don't count.
            low = np.clip(offsets[doc] - begin, 0, None).astype(np.uint8)
            high = np.minimum(offsets[doc + 1] - LENGTH - begin, _BEFORE).astype(np.uint8)
            ids = rows.column(1).fill_null(_NO_ID).to_numpy()[doc]
            out = [(s, *v) for s, v in _split((keys % np.uint64(shares)).astype(np.int64), strings,
                                              rows.column(0).to_numpy()[doc], ids, begin - offsets[doc], low, high)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)] if out else
                                             [pa.array([], t) for t in (pa.int64(), *[pa.binary()] * 6)],
                                             ["share", "strings", "rows", "ids", "begins", "lows", "highs"])

    def meet(table: pa.Table) -> pa.Table:
        unpack = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        strings = unpack("strings", np.uint8).reshape(-1, WIDTH)
        ids, low, high = unpack("ids", np.int64), unpack("lows", np.uint8), unpack("highs", np.uint8)
        rows, begins = unpack("rows", np.int64), unpack("begins", np.int64)
        repeated = np.zeros(len(strings), np.int64)  # a bit for each passage of the string
        for column, order, common in sorted_columns(strings, _BEFORE):
            here = np.where((low <= column) & (column <= high), ids, _NOT_HERE)[order]
            new = common < LENGTH
            new[0] = True
            smallest = np.minimum.reduceat(here, np.flatnonzero(new))[np.cumsum(new) - 1]
            repeat = order[(smallest < here) & (here != _NOT_HERE) & (smallest != _NO_ID)]
            repeated[repeat] |= 1 << column
        found = repeated > 0
        return pa.table({"rows": [rows[found].tobytes()],
                         "found": [((begins[found] << 32) | repeated[found]).tobytes()]})

    schema = "share long, strings binary, rows binary, ids binary, begins binary, lows binary, highs binary"
    found = (texts.select("row", "doc_id", "text", "anchors").mapInArrow(send, schema)
                  .groupBy("share").applyInArrow(meet, "rows binary, found binary"))
    return (_by_row(found, np.int64, shares).mapInArrow(_merged, "row long, spans binary"))


def _merged(batches):
    """Join the repeats of each document to spans that don't touch."""
    for batch in batches:
        spans = []
        for repeats in batch.column(1).to_pylist():
            packed = np.frombuffer(repeats, np.int64)
            bits = (packed[:, None] >> np.arange(_BEFORE + 1)) & 1
            starts = np.unique(((packed >> 32)[:, None] + np.arange(_BEFORE + 1))[bits > 0])
            gap = np.diff(starts) > LENGTH
            ends = starts[np.append(gap, True)] + LENGTH
            spans.append(np.concatenate([starts[np.append(True, gap)], ends]).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.binary())], ["row", "spans"])


def _whole(text: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """`covered`, but only for characters whose bytes are all covered."""
    first = np.flatnonzero((text & 0xC0) != 0x80)
    if not len(first):
        return covered
    return np.repeat(np.logical_and.reduceat(covered, first), np.diff(np.append(first, len(text))))


def _cut(batches, characters: bool):
    """Remove what the repeats cover; a copy of an earlier document loses everything."""
    for rows, data, offsets in text_chunks(batches):
        kept, removed, spans = [], [], []
        for start, end, repeated, copy in zip(offsets[:-1], offsets[1:], rows.column(3).to_pylist(),
                                             rows.column(4).to_pylist()):
            text = data[start:end]
            edge = np.zeros(len(text) + 1, np.int64)
            if copy and len(text) >= LENGTH:
                edge[0], edge[-1] = 1, -1
            elif repeated:
                starts, ends = np.frombuffer(repeated, np.int64).reshape(2, -1)
                edge[starts], edge[ends] = 1, -1
            covered = np.cumsum(edge[:-1]) > 0
            kept.append(text[~(_whole(text, covered) if characters else covered)].tobytes())
            removed.append(int(covered.sum()))
            spans.append(int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string() if characters else pa.binary())], ["given", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte passage that also starts in a document with a smaller id.

    Returns (given, n_bytes, n_removed, n_spans, kept) for every row: its other columns as
    a struct, the text's UTF-8 bytes, those removed, the runs they form, and the remaining
    bytes end to end, which may hold parts of characters. With `characters`, partly covered
    characters stay whole in `kept`, which then is a string. Passages are judged on the texts as given. A null text
    is an empty one. Rows with equal ids don't repeat each other; rows without an id
    repeat all others and are repeated by none.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                             F.struct(*[c for c in documents.columns if c != text_col]).alias("given"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    same = [F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two")]
    marks = stored(texts.select("row", "doc_id", F.octet_length("text").alias("n"), *same), "text-marks")
    first = marks.groupBy("one", "two").agg(F.min("doc_id").alias("first"))
    copies = stored(marks.join(first, ["one", "two"]).where("doc_id > first").select("row").distinct(), "copies")
    size = marks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARE_BYTES)

    copies = broadcast_if_small(copies, 8)
    originals = texts.join(copies, "row", "left_anti")
    anchors = stored(_repeated_anchors(originals, shares), "repeated-anchors")
    spans = stored(_repeats(originals.join(anchors.hint("merge"), "row"), shares), "repeated-spans")
    span_width = spans.agg(F.coalesce(F.avg(16 + F.length("spans")), F.lit(1))).first()[0]
    return (texts.join(broadcast_if_small(spans, int(span_width)), "row", "left")
                 .join(copies.withColumn("copy", F.lit(True)), "row", "left")
                 .select("given", "text", "row", "spans", "copy")
                 .mapInArrow(lambda batches: _cut(batches, characters),
                             texts.select("given").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
                                  .add("kept", "string" if characters else "binary")))
