"""Toxicity by class-conditional Kneser-Ney models of short runs of letters.

Insults are inflected and compounded, so expressions are runs of `GRAM` bytes, which
the forms of a word share. Labelled texts give their counts in toxic and in ordinary
language. Both classes discount their counts and spread what they took off by the same
distribution, which the whole corpus gives, labelled or not: an expression's share of all
kinds of places it continues (Kneser-Ney continuation). So one that is rare in both
classes is about as likely in either.

Even a toxic text is mostly ordinary language. It is modelled as one of whose expressions
a small share is toxic, which keeps chance differences of subject or language small and
lets a few insults count. A text's score follows from the difference of its
log-likelihoods as a toxic and as an ordinary text, normalised by length and calibrated on
labelled texts that the counts had left out.

Expressions and what precedes them are counted exactly, in a table that grows with the
corpus. Scoring sends it to the tasks in parts of bounded size; a score is a sum over all
parts, so a larger table takes more steps over the texts but no shuffle of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import byte_runs, first_runs, text_chunks
from starmart.session import broadcast_if_small, stored

GRAM = 6
_MASK = (1 << (8 * GRAM)) - 1

#: Taken off every class count and given back by the shared distribution.
DISCOUNT = 0.75

#: Share of toxic language in a toxic text.
TOXIC_SHARE = 0.003

#: Expressions in one broadcast, of twelve bytes each.
PART = 2 << 20

#: Texts are taken in chunks of this size. Arrays over a chunk's expressions have eight bytes for each of its own.
CHUNK_BYTES = 1 << 19

#: One labelled text in this many is left out of the counts and calibrates the score, up to CALIBRATION of them.
LEFT_OUT = 5
CALIBRATION = 50_000


@dataclass
class ToxicityModel:
    """`parts`: sorted expressions with their log-likelihood ratios above `unknown`, that of all others; `weights`: calibration."""

    parts: list[tuple[np.ndarray, np.ndarray]]
    unknown: float
    weights: np.ndarray


def expression_counts(texts: DataFrame) -> DataFrame:
    """(expression, toxic, ordinary, places): counts in texts of either label, and the different bytes that precede it in all texts."""
    def run(batches):
        for rows, data, offsets in text_chunks(batches, limit=CHUNK_BYTES):
            label = rows.column(1).fill_null(2).to_numpy().astype(np.uint64)
            # Each expression with the byte before it; the first of a text has none. The text's label takes the last two bits.
            code, ends = byte_runs(data, offsets, GRAM + 1)
            first, some = first_runs(data, offsets, GRAM)
            code = np.concatenate([code << 2 | np.repeat(label, np.diff(ends)), first << 2 | label[some]])
            code.sort()
            owner = (code & 3).astype(np.uint8)
            code >>= 2
            starts = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
            kinds = code[starts]
            toxic, ordinary = (np.add.reduceat(owner == y, starts, dtype=np.int64) if len(starts) else starts for y in (1, 0))
            for part in np.array_split(np.arange(len(kinds)), len(kinds) // 100_000 + 1):
                yield pa.RecordBatch.from_arrays([pa.array(kinds[part].astype(np.int64)), pa.array(toxic[part]), pa.array(ordinary[part])],
                                                 ["code", "toxic", "ordinary"])
    sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
    return (texts.mapInArrow(run, "code long, toxic long, ordinary long").groupBy("code").agg(*sums)
                 .groupBy(F.col("code").bitwiseAND(F.lit(_MASK)).alias("expression")).agg(*sums, F.count(F.lit(1)).alias("places")))


def likelihood_ratios(counts: DataFrame) -> tuple[DataFrame, float]:
    """(expression, ratio) of toxic to ordinary texts, as logarithms, and the ratio of an expression without any count."""
    total = counts.agg(F.sum("places").alias("places"), *[f(c).alias(f"{name}_{c}") for c in ("toxic", "ordinary") for name, f in
                                                         (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))]).first()
    if not total.places or not total.all_toxic or not total.all_ordinary:
        return counts.select("expression", F.lit(0.0).alias("ratio")).limit(0), 0.0
    spread = {c: DISCOUNT * total[f"kinds_{c}"] / total[f"all_{c}"] for c in ("toxic", "ordinary")}

    def likelihood(c):
        return F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / total[f"all_{c}"] + spread[c] * F.col("places") / total.places
    ratio = F.log(1 - TOXIC_SHARE + TOXIC_SHARE * likelihood("toxic") / likelihood("ordinary"))
    return counts.select("expression", ratio.alias("ratio")), float(np.log(1 - TOXIC_SHARE + TOXIC_SHARE * spread["toxic"] / spread["ordinary"]))


class _Ratios:
    """Ratios by expression: one slot for each hash, and a sorted list of those that found their slot taken."""

    def __init__(self, expressions: np.ndarray, ratios: np.ndarray):
        self.shift = np.uint64(64 - max(8, len(expressions).bit_length() + 1))
        slot = self._slot(expressions)
        self.keys = np.full(1 << (64 - int(self.shift)), -1)
        self.ratios = np.zeros(len(self.keys), np.float32)
        self.keys[slot], self.ratios[slot] = expressions, ratios
        late = self.keys[slot] != expressions
        self.late, self.late_ratios = np.append(expressions[late], _MASK + 1), np.append(ratios[late], np.float32(0))

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The ratio of each code, 0 for unknown ones."""
        slot = self._slot(codes)
        found, other = self.ratios[slot], np.flatnonzero(self.keys[slot] != codes)
        at = np.searchsorted(self.late, codes[other])
        found[other] = np.where(self.late[at] == codes[other], self.late_ratios[at], 0)
        return found


def _evidence(data: np.ndarray, offsets: np.ndarray, ratios: _Ratios) -> tuple[np.ndarray, np.ndarray]:
    """Per text the sum of its expressions' ratios above the unknown one, and their number."""
    codes, ends = byte_runs(data, offsets, GRAM)
    return np.diff(np.concatenate([[0.0], np.cumsum(ratios.of(codes.astype(np.int64)), dtype=float)])[ends]), np.diff(ends)


def _features(total: np.ndarray, n: np.ndarray, unknown: float) -> np.ndarray:
    """Per text: 1, and the sum of its ratios in hundredths, divided by their spread by chance, which grows with the square root of their number."""
    return np.stack([np.ones(len(n)), 100 * (total + n * unknown) / np.sqrt(np.maximum(n, 1))], 1)


def _calibrated(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a weak pull towards 0."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (p - y) + 1e-2 * w)
    return w


def _with_evidence(texts: DataFrame, parts: list, finish=None, schema=None) -> DataFrame:
    """Add what each part knows about the column `_text` to `_evidence`; `finish` turns the last batch's arrays into other columns."""
    context = texts.sparkSession.sparkContext
    for i, part in enumerate(parts):
        shared, last = context.broadcast(part), finish if i == len(parts) - 1 else None

        def run(batches, shared=shared, last=last):
            ratios = _Ratios(*shared.value)
            for rows, data, offsets in text_chunks(batches, "_text", CHUNK_BYTES):
                total, n = _evidence(data, offsets, ratios)
                total += rows.column(0).to_numpy()
                yield last(rows, total, n) if last else rows.set_column(0, "_evidence", pa.array(total))
        texts = texts.mapInArrow(run, schema if last else texts.schema)
    return texts


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learn from (text, label): 1 toxic, 0 ordinary, null for texts that only add to the shared counts."""
    out = F.pmod(F.xxhash64("text", F.lit(9)), F.lit(LEFT_OUT)) == 0
    counts = stored(expression_counts(texts.select("text", F.when(~out, F.col("label")).cast("int").alias("label"))), "expressions")
    ratios, unknown = likelihood_ratios(counts)
    n = ratios.count() // PART + 1
    parts = []
    for i in range(n):
        table = ratios.where(F.pmod(F.xxhash64("expression"), F.lit(n)) == i).toArrow().sort_by("expression")
        above = (table["ratio"].to_numpy() - unknown).astype(np.float32)
        # Expressions of unlabelled texts alone tell no more than unknown ones.
        parts.append((table["expression"].to_numpy()[above != 0], above[above != 0]))

    def finish(rows, total, n):
        return pa.RecordBatch.from_arrays([rows.column(2), *map(pa.array, _features(total, n, unknown).T)], ["label", "one", "evidence"])
    sample = texts.where(out & F.col("label").isNotNull()).select(F.lit(0.0).alias("_evidence"), F.col("text").alias("_text"), F.col("label").cast("int").alias("label"))
    label, *x = (c.to_numpy() for c in _with_evidence(sample, parts, finish, "label int, one double, evidence double").limit(CALIBRATION).toArrow().columns)
    return ToxicityModel(parts, unknown, _calibrated(np.stack(x, 1), label) if len(label) else np.zeros(2))


def toxicity_scores(documents: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """`documents` with `score`, the probability that the text is toxic; without the text unless `keep_text`.

    A column `score` of the documents is replaced.

    A text shorter than an expression, null included, gets the score of texts about which nothing is known.
    """
    others = [c for c in documents.columns if c not in ("score", text_col)]
    kept = [c for c in documents.columns if c in others or keep_text and c == text_col]
    # The text goes to the tasks once, whether it is kept or not.
    at = [1 if c == text_col else 2 + others.index(c) for c in kept]
    unknown, weights = model.unknown, model.weights

    def finish(rows, total, n):
        score = 1 / (1 + np.exp(-np.clip(_features(total, n, unknown) @ weights, -30, 30)))
        return pa.RecordBatch.from_arrays([*(rows.column(i) for i in at), pa.array(score)], [*kept, "score"])
    texts = documents.select(F.lit(0.0).alias("_evidence"), F.col(text_col).alias("_text"), *others)
    return _with_evidence(texts, model.parts, finish, documents.select(kept).schema.add("score", "double"))


def labelled(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """(doc_id, text, label) for all documents; a document with contradicting labels has none."""
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
    return documents.select("doc_id", "text").join(broadcast_if_small(stored(known, "labels"), 12), "doc_id", "left")
