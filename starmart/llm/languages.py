"""Language identification for texts that mix languages.

Every language has a model of byte trigrams, learned from labelled texts. A text is cut
into pieces of `PIECE` bytes, each assumed to be in one language, and expectation
maximisation estimates how much of the text is in which: pieces are shared out by the
likelihood of their trigrams and the current proportions, which are then set to the mean
of the shares. This is done for the one, two... likeliest languages; a further language
is accepted only if the likelihood rises by more than a penalty for it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from starmart.llm.text import byte_grams, text_chunks

GRAM = 3
SLOTS = 1 << 15
PIECE = 64
ROUNDS = 15

#: Most languages that one text may mix.
MOST = 4


@dataclass
class LanguageModel:
    """Log-probabilities of trigram slots (languages x SLOTS)."""

    languages: list[str]
    logs: np.ndarray


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang) that have a language."""
    def run(batches):
        counts = {}
        for rows, data, offsets in text_chunks(batches):
            slots, ends = byte_grams(data, offsets, GRAM, SLOTS)
            names, codes = np.unique(rows.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            owner = np.repeat(codes, np.diff(ends))
            for i, name in enumerate(names):
                counts[name] = counts.get(name, 0) + np.bincount(slots[owner == i], minlength=SLOTS)
        for name, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])],
                                             ["lang", "slot", "n"])
    table = (texts.where("lang IS NOT NULL").select("text", "lang").mapInArrow(run, "lang string, slot long, n long")
                  .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    names, codes = np.unique(np.array(table["lang"].to_pylist(), str), return_inverse=True)
    counts = np.full((len(names), SLOTS), 0.5)
    np.add.at(counts, (codes, table["slot"].to_numpy()), table["n"].to_numpy())
    return LanguageModel([str(n) for n in names], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _mixtures(fits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (texts x languages) and log-likelihoods of texts whose pieces have these fits.

    A language with a fit of minus infinity is not considered.
    """
    n = np.diff(np.append(starts, len(fits)))
    top = fits.max(1, keepdims=True)
    likely = np.exp(fits - top)
    share = np.add.reduceat(likely > 0, starts, axis=0) > 0
    share = share / share.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = likely * np.repeat(share, n, axis=0)
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, starts, axis=0) / n[:, None]
    fit = np.log((likely * np.repeat(share, n, axis=0)).sum(1)) + top[:, 0]
    return share, np.add.reduceat(fit, starts)


def _proportions(data: np.ndarray, offsets: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: language proportions after selection, and how sure the main language is."""
    slots, ends = byte_grams(data, offsets, GRAM, SLOTS)
    out, sure = np.full((len(offsets) - 1, len(logs)), 1 / len(logs)), np.full(len(offsets) - 1, 1 / len(logs))
    full = np.flatnonzero(np.diff(ends))
    if not len(full):
        return out, sure
    pieces = -(-np.diff(ends)[full] // PIECE)
    starts = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    cuts = np.repeat(ends[full] - starts * PIECE, pieces) + np.arange(pieces.sum()) * PIECE
    fits = np.stack([np.add.reduceat(own[slots], cuts) for own in logs], 1).astype(float)
    share, _ = _mixtures(fits, starts)
    total = np.add.reduceat(fits, starts, axis=0)
    rank = np.argsort(np.argsort(-share - 1e-6 * (total == total.max(1, keepdims=True)), axis=1), axis=1)
    best = np.full(len(full), -np.inf)
    for k in range(1, min(MOST, len(logs)) + 1):
        chosen, fit = _mixtures(np.where(np.repeat(rank < k, pieces, axis=0), fits, -np.inf), starts)
        # Each further language costs its proportion's description and at least a clear piece of text.
        value = fit - (k - 1) * (0.5 * np.log(pieces) + 5)
        better = value > best
        out[full[better]], best[better] = chosen[better], value[better]
    main = out[full].argmax(1)
    others = np.where(out[full] > 0, -np.inf, total - total[np.arange(len(full)), main][:, None])
    sure[full] = out[full].max(1) / (1 + np.exp(np.minimum(others, 50)).sum(1))
    return out, sure


def detect_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`documents` with the languages of each text instead of the text.

    Adds `lang_pred`, the language of the largest part, `score`, that part's share times
    the certainty of the choice, and `languages`, a map of all languages found to their
    shares. A text without a letter, null or empty, or a model without languages, gives
    'und', 0 and no languages. Columns of the documents with these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.logs))
    others = [c for c in documents.columns if c not in (text_col, "lang_pred", "score", "languages")]
    schema = documents.select(others).schema.add("lang_pred", "string").add("score", "double")
    schema = schema.add("languages", MapType(StringType(), DoubleType()))

    def run(batches):
        names, logs = shared.value
        for rows, data, offsets in text_chunks(batches, text_col):
            share, sure = _proportions(data, offsets, logs) if names else (np.zeros((rows.num_rows, 0)), np.zeros(rows.num_rows))
            known = rows.column(rows.schema.get_field_index("_letters")).fill_null(False).to_numpy(zero_copy_only=False)
            known = known.astype(bool) & bool(names)
            main = [names[i] if k else "und" for i, k in zip(share.argmax(1) if names else known, known)]
            found = [[(names[j], float(s[j])) for j in np.flatnonzero(s > 0.005)] if k else [] for s, k in zip(share, known)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(rows.schema.get_field_index(c)) for c in others), pa.array(main, pa.string()),
                 pa.array(np.where(known, sure, 0.0)), pa.array(found, pa.map_(pa.string(), pa.float64()))],
                [*others, "lang_pred", "score", "languages"])
    return documents.withColumn("_letters", F.col(text_col).rlike(r"\p{L}")).mapInArrow(run, schema)
