"""Whole texts as arrays: words, word shingles and their 64-bit hashes, many documents at a time.

Python tasks receive Arrow batches. `text_chunks` cuts them into runs of whole
documents of a megabyte, so memory follows the chunk and never the partition;
only a single document larger than that makes a chunk of its own size. Texts stay
UTF-8 bytes throughout: every word rule used here separates at ASCII characters, so
byte tables decide it. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_U = np.uint64
_RNG = np.random.default_rng(20)
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A random odd number for every byte; A-Z take those of a-z."""
    values = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()

#: The same with a value of its own for every byte.
EXACT_BYTE_VALUES = np.append(BYTE_VALUES[:65], [*(BYTE_VALUES[65:91] ^ _U(1 << 40)), *BYTE_VALUES[91:]])

#: Letters and digits: 0-9, A-Z, a-z and every character beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES,
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, their texts' bytes end to end, n + 1 offsets) for runs of whole documents."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, 2... modulo 2^64, at least n of them; longer tables are kept for the next chunk."""
    if len(_powers[kind]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind]


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words end at a document's end."""
    inside = in_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of byte spans: differences of one running polynomial over the bytes' `values`.

    By default ASCII case is folded.
    """
    running = np.zeros(len(data) + 1, np.uint64)
    np.multiply(values[data], _power_table("up", _BASE, len(data))[:len(data)], out=running[1:])
    np.cumsum(running, out=running)
    return mix((running[ends] - running[starts]) * _power_table("down", _BASE_INVERSE, len(data) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and n + 1 offsets that give each document's words."""
    starts, ends = word_bounds(data, offsets, in_word)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def joined(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out * _BASE + hashes[i:i + n]
    return mix(out)


def shingles(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every document's shingles with repeats, and their offsets.

    A document of fewer words has one shingle, its whole sequence; one without words has none.
    """
    n = np.diff(offsets)
    counts = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(ends[-1], np.uint64)
    full = np.repeat(n >= length, counts)
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    out[full] = joined(hashes, length)[at[full]]
    for short in range(1, length):
        docs = np.flatnonzero(n == short)
        if len(docs):
            value = np.full(len(docs), short, np.uint64)
            for i in range(short):
                value = value * _BASE + hashes[offsets[docs] + i]
            out[ends[docs]] = mix(value)
    return out, ends


def _folded() -> np.ndarray:
    table = np.where(ALNUM, np.arange(256), 32).astype(np.uint8)
    table[65:91] += 32
    return table


_FOLDED = _folded()


def byte_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of `length` bytes, eight at most, as numbers, and each document's offsets.

    A-Z are lower-cased, all that is no letter, digit or character beyond ASCII is a
    blank. Runs don't cross documents, so shorter texts have none.
    """
    n = max(0, len(data) - length + 1)
    code = _codes(data, np.s_[:n], length)
    inside = np.ones(n, bool)
    across = (offsets[1:-1, None] - np.arange(1, length)).ravel()
    inside[across[(across >= 0) & (across < n)]] = False
    return code[inside], np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - length + 1, 0))])


def first_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first of `byte_runs` of each document that has any, and which documents these are."""
    some = np.diff(offsets) >= length
    return _codes(data, offsets[:-1][some], length), some


def _codes(data: np.ndarray, starts: slice | np.ndarray, length: int) -> np.ndarray:
    """The runs of `length` bytes that begin at `starts`, as numbers."""
    code = _FOLDED[data[starts]].astype(np.uint64)
    for i in range(1, length):
        code <<= _U(8)
        code |= _FOLDED[data[i:][starts]]
    return code


def byte_grams(data: np.ndarray, offsets: np.ndarray, length: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The same runs hashed to slots below `slots`, a power of two."""
    code, ends = byte_runs(data, offsets, length)
    return ((code * _BASE) >> _U(64 - slots.bit_length() + 1)).astype(np.int64), ends
