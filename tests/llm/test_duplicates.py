"""Duplicate and contamination search against plain Python versions."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import near_duplicates as nd
from starmart.llm.decontamination import contamination
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.repeated_passages import without_repeats
from starmart.llm.setsketch import likeliest_similarity, registers
from starmart.llm.text import mix


def expected_groups(texts, n, lower):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, label))]


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents, odd_texts, lower, monkeypatch):
    for n, block in ((2, 1024), (5, 2)):
        monkeypatch.setattr(nd, "BLOCK", block)
        found = near_duplicates(documents(odd_texts), shingle_words=n).orderBy("doc_id").collect()
        assert [tuple(r) for r in found] == expected_groups(odd_texts, n, lower)


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark, documents):
    assert near_duplicates(documents([]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "A b")], "doc_id long, text string")
    found = sorted(near_duplicates(rows).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]


def test_sketches_merge_and_estimate():
    values = mix(np.arange(3000, dtype=np.uint64))
    one, two = registers(np.concatenate([values[:2000], values[500:2500]]), np.array([0, 2000, 4000]))
    assert (registers(values[:2500], np.array([0, 2500]))[0] == np.maximum(one, two)).all()
    near = likeliest_similarity(one[None], two[None], np.array([2000]), np.array([2000]))[0]
    assert abs(near - 1500 / 2500) < 0.12


def test_repeated_passages_equal_a_dictionary_of_all_passages(documents, odd_texts):
    first, expected = {}, []
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                covered[at:at + 50] = True
        spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
        expected.append((i, len(data), int(covered.sum()), spans, np.frombuffer(data, np.uint8)[~covered].tobytes()))
    found = without_repeats(documents(odd_texts)).orderBy("given.doc_id").collect()
    assert [(r.given.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected
    assert without_repeats(documents([]).limit(0)).count() == 0


def test_partly_covered_characters_stay(documents):
    text = "é" * 25  # 50 bytes
    found = without_repeats(documents(["ab" + text, "cdé"[:2] + text + "ê"]), characters=True).orderBy("given.doc_id").collect()
    assert [r.kept for r in found] == ["ab" + text, "cdê"]


def test_contamination_equals_a_search_for_all_windows(spark, documents, odd_texts, lower):
    items = [("7", odd_texts[1]), ("10", odd_texts[2][40:140]), ("7", "ka"), (None, "lo mi"), ("8", None), ("9", ".,"), ("6", odd_texts[1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for at in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[at:at + n]), set()).add(item)
    expected = []
    for i, text in enumerate(odd_texts):
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[at:at + n])):
                    hit.update(range(at, at + n))
                    found |= ids - {None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((i, len(w), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert [tuple(r) for r in contamination(documents(odd_texts), benchmark).orderBy("doc_id").collect()] == expected
    assert contamination(documents(odd_texts), benchmark.limit(0)).where(F.col("n_hit") > 0).count() == 0
    assert contamination(documents([]).limit(0), benchmark).count() == 0


def test_documents_with_common_boilerplate_meet_in_blocks(documents, lower, monkeypatch):
    common = " ".join(f"common{i}" for i in range(300))
    texts = [common + "".join(f" own{i}x{j}" for j in range(70)) for i in range(120)]
    texts += [text + " more" for text in texts[50:60]]
    far_links = nd._far_links

    def bounded(least):
        run = far_links(least)

        def check(table):
            assert table.num_rows <= 60
            return run(table)
        return check
    monkeypatch.setattr(nd, "BLOCK", 10)
    monkeypatch.setattr(nd, "_far_links", bounded)
    rows = near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == expected_groups(texts, 5, lower)
