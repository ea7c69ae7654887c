"""URL rules as one bit-parallel automaton: all wildcard patterns run over a URL at the same time.

A pattern is a glob over the canonical URL, which is the lower-case host followed by the
path: `?` stands for any byte, `*` for any run without a slash and `**` for any run.
Every place between two symbols of every pattern is one bit. Reading a byte moves all
bits to the next place where the byte fits (Shift-And) and keeps those that stand at a
wildcard. The bits of many patterns fill several 64-bit words, with carries between
them, and whole batches of URLs advance together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, for paths that begin with the rule's: `example.org/en/`."""

    verdict: str
    site: str

    def globs(self) -> list[str]:
        return [f"{self.site}**", f"*.{self.site}**"]


class Automaton:
    """Simulates all `globs`; `owners` names the rule that each belongs to."""

    def __init__(self, globs: list[str], owners: list[int]):
        tokens = [re.findall(rb"\*\*|.", g.encode(), re.S) for g in globs]
        places = sum(1 + sum(t not in (b"*", b"**") for t in ts) for ts in tokens)
        step, stay = np.zeros((256, places), bool), np.zeros((256, places), bool)
        start, self.ends, self.owners, at = np.zeros(places, bool), [], owners, 0
        for ts in tokens:
            start[at] = True
            for t in ts:
                if t == b"**":
                    stay[:, at] = True
                elif t == b"*":
                    stay[np.arange(256) != ord("/"), at] = True
                else:
                    at += 1
                    step[slice(None) if t == b"?" else t[0], at] = True
            self.ends.append(at)
            at += 1
        self.step, self.stay, self.start = map(self._pack, (step, stay, start[None]))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """(urls x rules) whether a pattern of the rule fits the whole URL."""
        sizes = np.array([len(u) for u in urls])
        order = np.argsort(-sizes, kind="stable")
        data, starts = np.frombuffer(b"".join(urls), np.uint8), np.cumsum(sizes) - sizes
        starts, sizes = starts[order], sizes[order]
        state = np.repeat(self.start, len(urls), axis=0)
        for i in range(sizes[0] if len(sizes) else 0):
            n = np.searchsorted(-sizes, -i, "left")  # URLs longer than i
            now, byte = state[:n], data[starts[:n] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
            if not state[:n].any():
                break
        out = np.zeros((len(urls), max(self.owners, default=-1) + 1), bool)
        for end, owner in zip(self.ends, self.owners):
            out[order, owner] |= (state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)).astype(bool)
        return out


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """`pages` with host, path, the longest fitting rule and its verdict.

    The host is what follows the first `://` up to `/`, `?`, `#` or the end, A-Z
    lower-cased; the path goes on up to `?`, `#` or the end. A null URL or one without
    `://` has neither. URLs that no rule fits have a null rule and the verdict `otherwise`. Columns of the pages
    with these names are replaced.
    """
    pages = pages.drop("rule", "verdict")
    rules = sorted(rules, key=lambda r: -len(r.site))
    automaton = Automaton([g for r in rules for g in r.globs()], [i for i, r in enumerate(rules) for _ in r.globs()])
    at = F.instr(F.col(url_col), "://")
    rest = F.when(at > 0, F.substring(F.col(url_col), at + 3, F.length(url_col))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pages = (pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
                  .withColumn("host", F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), upper, upper.lower()))
                  .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)).drop("_rest"))

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                rows = batch.slice(first, 4096)
                host, path = (rows.column(rows.schema.get_field_index(c)).to_pylist() for c in ("host", "path"))
                fits = automaton.matches([(h + p).encode() for h, p in zip(host, path)])
                found = [rules[i] if hit else None for i, hit in zip(fits.argmax(1), fits.any(1))] if rules else [None] * len(host)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([r and r.site for r in found], pa.string()),
                     pa.array([r.verdict if r else otherwise for r in found], pa.string())],
                    [*rows.schema.names, "rule", "verdict"])
    return pages.mapInArrow(run, pages.select("*").schema.add("rule", "string").add("verdict", "string"))
