"""Sorted suffixes of many short strings at once, built column by column.

All strings have the same width. Starting from the last column, every round puts one
more symbol in front of each string's suffix: the symbols before the sorted suffixes
are the Burrows-Wheeler transform of the column, and sorting by them, stably, gives
the order of the longer suffixes. The common prefix of two neighbours grows by one
over the shortest prefix that lay between them. Each round reads the arrays of the
previous one in sequence and replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sorted_columns(strings: np.ndarray, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For columns `last` down to 0: (column, order, common).

    `order` sorts the strings by what follows from this column on; `common[i]` is the
    number of symbols that the i-th shares with the one before it.
    """
    n, width = strings.shape
    order, common = np.arange(n), np.zeros(n + 1, np.uint8)
    columns = np.ascontiguousarray(strings.T)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        step = np.argsort(symbols, kind="stable")
        between = np.empty(2 * n - 2, np.int64)
        between[::2], between[1::2] = step[:-1] + 1, step[1:] + 1
        grown = np.zeros(n + 1, np.uint8)
        if n > 1:
            same = symbols[step[1:]] == symbols[step[:-1]]
            grown[1:n] = np.where(same, np.minimum.reduceat(common, between)[::2] + 1, 0)
        order, common = order[step], grown
        if column <= last:
            yield column, order, common[:n]
