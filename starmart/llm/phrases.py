"""Lempel-Ziv phrase fingerprints: texts that would compress each other well have similar ones.

A text is parsed from left to right into the shortest phrases not met before; symbols
are runs of ASCII letters and digits, and single other characters. Texts with common
passages build many of the same phrases. The set of phrase hashes is summarised by the
smallest value under each of `VALUES` hash functions, of which one byte is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starmart.llm.text import ALNUM, NOT_SPACE, span_hashes, text_chunks

VALUES = 128

_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ASCII_RUN = ALNUM & (np.arange(256) < 128)
_INSIDE_CHARACTER = (np.arange(256) >= 128) & (np.arange(256) < 192)
_BITS = (1 << 30) - 1


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """30-bit hashes of all symbols, and each text's offsets."""
    run = _ASCII_RUN[data]
    start = NOT_SPACE[data] & ~_INSIDE_CHARACTER[data]
    start[1:] &= ~(run[1:] & run[:-1])
    edges = offsets[:-1][offsets[:-1] < len(data)]
    start[edges] = NOT_SPACE[data[edges]]
    stops = start | ~NOT_SPACE[data]
    stops[edges] = True
    stops = np.append(np.flatnonzero(stops), len(data))
    starts = np.flatnonzero(start)
    hashes = span_hashes(data, starts, stops[np.searchsorted(stops, starts, "right")])
    return (hashes & np.uint64(_BITS)).astype(np.int64), np.searchsorted(starts, offsets)


def _phrases(symbols: list[int]) -> set[int]:
    """Hashes of the phrases; a text without symbols has the empty phrase."""
    seen, phrase = set(), 0
    for symbol in symbols:
        phrase = (phrase * 48271 + symbol + 1) & _BITS
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen or {0}


def with_fingerprint(documents: DataFrame, text_col: str, fingerprint: str) -> DataFrame:
    """`documents` with the hexadecimal fingerprint of the whole text in column `fingerprint`.

    Equal texts have equal fingerprints; a null text counts as an empty one. A column of
    that name is replaced.
    """
    documents = documents.drop(fingerprint)
    def run(batches):
        for rows, data, offsets in text_chunks(batches, text_col):
            symbols, ends = _symbols(data, offsets)
            sets = [_phrases(symbols[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
            values = np.fromiter((p for s in sets for p in s), np.uint32)
            values = (values ^ (values >> np.uint32(13))) * np.uint32(0x85EBCA6B)
            starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
            low = np.stack([np.minimum.reduceat(values * f, starts) for f in _FACTORS], 1)
            packed = ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([p.tobytes().hex() for p in packed])],
                                             [*rows.schema.names, fingerprint])
    return documents.mapInArrow(run, documents.select("*").schema.add(fingerprint, "string"))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of common phrases of two fingerprints, 0 to 1; null if one is missing."""
    known = (a.notna() & b.notna()).to_numpy()
    one, two = (np.frombuffer("".join(s[known]).encode(), np.uint16).reshape(-1, VALUES) for s in (a, b))
    equal = np.full(len(a), np.nan)
    # Bytes of different phrases are equal once in 256.
    equal[known] = np.maximum(0, ((one == two).mean(1) - 1 / 256) / (1 - 1 / 256))
    return pd.Series(equal).where(known, None)
