"""Find and collapse periodic runs: stretches of a text in which the same words come round again and again.

A run is a longest stretch in which every word equals the one a period later. Its
repeating part can be read from any of its words; one of these readings is a Lyndon
word, which is smaller than all its own endings. So the longest Lyndon words that start
at each place, for an order of words and its reverse, give all candidate periods. The
suffix trees of a stretch and of its reversal tell in constant time how far each
candidate extends to the right and to the left.

Most texts have no run, so trees are built only for stretches that may hold one: within a
run of period q, every word but the last q comes again within q words. Stretches are
searched for this at periods of 1, 2, 3-4, 5-8 and so on, which misses none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.llm.suffix_tree import SuffixTree
from starmart.llm.text import EXACT_BYTE_VALUES, NOT_SPACE, mix, span_hashes, text_chunks, word_bounds

RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))
_NEVER = np.iinfo(np.int64).max


def _next_larger(values: list[int]) -> np.ndarray:
    """For each place the next one with a larger value, or -1."""
    out, waiting = [-1] * len(values), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] < value:
            out[waiting.pop()] = i
        waiting.append(i)
    return np.array(out)


def find_runs(symbols: np.ndarray, least: int, exponent: int) -> np.ndarray:
    """(start, length, period) of all runs of at least `least` symbols and `exponent` periods, in this order."""
    n = len(symbols)
    order = np.unique(symbols, return_inverse=True)[1] + 1
    ahead = SuffixTree(order.tolist())
    place = ahead.place
    start = np.tile(np.arange(n), 2)
    again = np.concatenate([_next_larger((-place).tolist())[:n], _next_larger(place.tolist())[:n]])
    start, again = start[again >= 0], again[again >= 0]
    right = again + ahead.common(start, again)
    del ahead
    left = start - SuffixTree(order[::-1].tolist()).common(n - start, n - again)
    period, length = again - start, right - left
    found = np.stack([left, length, period], 1)[length >= np.maximum(least, exponent * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _stretches(again: np.ndarray, limit: np.ndarray, longest: int, least: int, exponent: int) -> list[tuple[int, int]]:
    """Disjoint stretches that hold all runs, for words that come again `again` words later in a text ending at `limit`."""
    change, reach = np.zeros(len(again) + 1, np.int64), 1
    while exponent * (reach // 2 + 1) <= longest:
        edge = np.diff(np.concatenate([[0], again <= reach, [0]]).astype(np.int8))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        shortest = reach // 2 + 1
        long = ends - starts >= max(least - reach, (exponent - 1) * shortest)
        change[starts[long]] += 1
        np.add.at(change, np.minimum(ends[long] + reach, limit[starts[long]]), -1)
        reach *= 2
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]]).astype(np.int8)
    edge = np.diff(inside)
    return [*zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())]


def _chunk_runs(hashes: np.ndarray, ends: np.ndarray, least: int, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in a chunk of documents, and the document of each."""
    document = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    own = mix(hashes + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    again = np.full(len(own), _NEVER)
    same = own[order[1:]] == own[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    found = [np.zeros((0, 3), np.int64)]
    for first, last in _stretches(again, ends[document + 1], int(np.diff(ends).max(initial=0)), least, exponent):
        # Stretches of neighbouring documents may touch.
        for cut in np.unique(document[first:last]):
            a, b = max(first, ends[cut]), min(last, ends[cut + 1])
            if b - a >= max(least, exponent):
                found.append(find_runs(own[a:b], least, exponent) + [a, 0, 0])
    runs = np.concatenate(found)
    return runs, document[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)


def collapse_runs(documents: DataFrame, text_col: str = "text", least_words: int = 6, exponent: int = 4) -> DataFrame:
    """Find all runs of at least `least_words` words and `exponent` periods, and keep one period of each.

    Returns (given, n_words, runs, kept) for every row: its other columns as a struct, the number of
    words, the runs by start and period, as word numbers from 0, and the words that no run repeats, joined by one
    blank. Words end at ASCII white space and are compared exactly. Runs may overlap; a word stays if no run
    has it after its first period. A null text is an empty one.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")

    def run(batches):
        for rows, data, offsets in text_chunks(batches):
            starts, stops = word_bounds(data, offsets, NOT_SPACE)
            ends = np.searchsorted(starts, offsets)
            runs, document = _chunk_runs(span_hashes(data, starts, stops, EXACT_BYTE_VALUES), ends, least_words, exponent)
            repeated = np.zeros(len(starts) + 1, np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
            # Each kept word takes the byte behind it along as its blank, but for a document's last one.
            owner = np.searchsorted(ends, kept, "right")
            blank = np.zeros(len(kept), bool)
            blank[:-1] = owner[1:] == owner[:-1]
            edge = np.zeros(len(data) + 1, np.int8)
            edge[starts[kept]] += 1
            edge[stops[kept]] -= 1
            stay = np.cumsum(edge[:-1], dtype=np.int8) > 0
            data = data.copy()
            data[stops[kept[blank]]] = 32
            stay[stops[kept[blank]]] = True
            text_ends = np.concatenate([[0], np.cumsum(stay)])[offsets]
            runs[:, 0] -= ends[document]
            run_ends = np.searchsorted(document, np.arange(len(ends)))
            spans = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), spans),
                 pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(text_ends), pa.py_buffer(data[stay])).cast(pa.string())],
                ["given", "n_words", "runs", "kept"])
    texts = documents.select(F.struct(*[c for c in documents.columns if c != text_col]).alias("given"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, texts.select("given").schema.add("n_words", "long").add("runs", RUNS).add("kept", "string"))
