"""Suffix trees of integer sequences, and the longest common extension of any two places in one.

Ukkonen's construction reads a sequence once and keeps the tree of all suffixes read so
far. Two suffixes agree as far as their leaves' lowest common ancestor is deep, which is
the smallest depth between them on an Euler tour of the tree. Queries come in batches and
are answered one row of the tour's sparse table at a time, so memory follows the
length of the sequence.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Suffixes of `symbols` (integers above 0), each ended by a smallest symbol of its own."""

    def __init__(self, symbols: list[int]):
        self.n = len(symbols)
        self._build([*symbols, 0])
        self._tour()

    def _build(self, text: list[int]) -> None:
        width = max(text) + 1
        child: dict[int, int] = {}  # node * width + first symbol of the edge -> node
        start, end, link = [0], [0], [0]
        open_end = len(text)
        node, edge, length, pending = 0, 0, 0, 0  # where the longest suffix that isn't a leaf yet ends
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i), end.append(open_end), link.append(0)
                    if unlinked:
                        link[unlinked] = node
                    unlinked = node
                else:
                    first = start[below]
                    span = end[below] - first
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(start)
                    start.append(first), end.append(first + length), link.append(0)
                    start[below] = first + length
                    child[key] = split
                    child[split * width + text[first + length]] = below
                    child[split * width + symbol] = split + 1
                    start.append(i), end.append(open_end), link.append(0)
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        self._children = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        self._first = np.searchsorted(keys[order], np.arange(len(start) + 1) * width).tolist()
        self._span = (np.array(end) - np.array(start)).tolist()

    def _tour(self) -> None:
        """Depths along the Euler tour, and each suffix's place on it, which grows with its rank."""
        children, first, span, n = self._children, self._first, self._span, self.n
        following = first[:-1]
        above, tour, place = [], [], [0] * (n + 1)
        node, depth = 0, 0
        while True:
            at = following[node]
            if at < first[node + 1]:
                tour.append(depth)
                following[node] = at + 1
                above.append(node)
                node = children[at]
                depth += span[node]
                continue
            if first[node] == first[node + 1]:
                place[n + 1 - depth] = len(tour)
            tour.append(depth)
            if not above:
                break
            depth -= span[node]
            node = above.pop()
        self.place = np.array(place)
        self._depths = np.array(tour, np.int32)
        del self._children, self._first, self._span

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """For different places, how many symbols agree from there on; the place after the last has none."""
        low, high = np.sort([self.place[one], self.place[two]], axis=0)
        power = np.frexp(high - low + 1)[1] - 1
        out = np.zeros(len(low), np.int64)
        row = self._depths
        for k in range(int(power.max(initial=-1)) + 1):
            asked = np.flatnonzero(power == k)
            out[asked] = np.minimum(row[low[asked]], row[high[asked] - (1 << k) + 1])
            row = np.minimum(row[:-(1 << k)], row[1 << k:])
        return out
