"""Suffix trees and periodic runs against comparisons of all places."""

import random
import re

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.periodic_runs import collapse_runs
from starmart.llm.suffix_tree import SuffixTree


def test_suffix_trees_know_order_and_common_extensions():
    rng = random.Random(1)
    for _ in range(60):
        s = [rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 20))]
        n, tree = len(s), SuffixTree(s)
        assert list(np.argsort(tree.place)) == sorted(range(n + 1), key=lambda i: s[i:] + [0])
        one, two = np.array([(i, j) for i in range(n + 1) for j in range(n + 1) if i != j]).T
        common = [next(k for k in range(n + 1) if max(i, j) + k >= n or s[i + k] != s[j + k]) for i, j in zip(one, two)]
        assert tree.common(one, two).tolist() == common


def expected_runs(text, least, exponent):
    """All runs, found by comparing the words with themselves at every distance, and the words that remain."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, repeated = {}, set()
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, exponent * period) and (start, length) not in runs:
                runs[start, length] = period
                repeated.update(range(start + period, start + length))
            start = end + 1
    return sorted((s, n, p) for (s, n), p in runs.items()), " ".join(w for i, w in enumerate(words) if i not in repeated)


@pytest.fixture(scope="module")
def circling_texts(odd_texts):
    """Texts made up for the tests, with runs of all periods, nested, overlapping and touching."""
    rng = random.Random(5)
    words = lambda n, kinds: [rng.choice("abcdefghijklmnopqrstuvwxyz"[:kinds]) for _ in range(n)]
    texts = [" ".join(words(rng.randint(0, 80), rng.choice([1, 2, 3]))) for _ in range(60)]
    for _ in range(40):
        unit = words(rng.randint(1, 30), 20)
        texts.append("  ".join(words(9, 20) + unit * rng.randint(2, 7) + unit[:rng.randint(0, len(unit))] + words(5, 20)) + "\n")
    return texts + ["x x x x x", "x x x x x x", "X x " * 4, "é\té\té\té\té\té", "a b " * 30_000, "a a a a a a b " * 9] + odd_texts


@pytest.mark.parametrize("least, exponent", [(6, 4), (2, 2)])
def test_runs_equal_a_comparison_at_every_distance(documents, circling_texts, least, exponent):
    texts = [t for t in circling_texts if len(t or "") < 5000]
    found = collapse_runs(documents(texts), least_words=least, exponent=exponent).orderBy("given.doc_id").collect()
    assert [([tuple(x) for x in r.runs], r.kept) for r in found] == [expected_runs(t, least, exponent) for t in texts]
    assert found[0].given.kept is None and [r.n_words for r in found] == [len((t or "").split()) for t in texts]


def test_digests_name_the_longest_run(documents):
    rows = jobs.periodic_run_digests(documents(["a b c", "x " + "a b " * 5 + "c c c c c c c", None])).orderBy("doc_id").collect()
    assert [tuple(r[:6]) for r in rows] == [(0, 0, None, None, None, None), (1, 2, 1, 10, 2, 5000), (2, 0, None, None, None, None)]
    assert rows[0].runs_sha256 == rows[2].runs_sha256 != rows[1].runs_sha256
    assert jobs.periodic_run_digests(documents([]).limit(0)).count() == 0
    long = jobs.periodic_run_digests(documents(["a b " * 30_000])).first()
    assert (long.start, long.length, long.period) == (0, 60_000, 2)
