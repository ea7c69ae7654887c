"""Aligned tokens against a walk through both token lists."""

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import token_alignment
from starmart.llm.token_alignment import add_rare_links, align_tokens, link_counts
from starmart.llm.tokenizers import TokenizerFile


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def expected(texts, paths, token_bytes):
    """Per text its numbers of tokens, groups, links and best links, its groups and the sum of counts."""
    left = Tokenizer.from_file(paths[0])
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    found = []
    for text in texts:
        sides = [left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)] if text else [[], []]
        if any(b"".join(names[i] for i in ids) != f" {text}".encode() for ids, names in zip(sides, token_bytes)):
            sides = [[], []]
        spans = []
        for ids, names in zip(sides, token_bytes):
            end, here = 0, []
            for i in ids:
                here.append((end, end := end + len(names[i]), i))
            spans.append(here)
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for a, b, i in side if start <= a and b <= end) for side in spans)
                  for start, end in zip([0, *common], common)]
        links, k = [], 0
        for a, b, i in spans[0]:
            while k and spans[1][k - 1][1] > a:
                k -= 1
            while k < len(spans[1]) and spans[1][k][0] < b:
                if spans[1][k][1] > a:
                    links.append((i, spans[1][k][2]))
                k += 1
        found.append((len(sides[0]), len(sides[1]), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, right_token), n in counts.items():
        most[right_token] = max(n, most.get(right_token, 0))
    return [(a, b, len(groups), len(links), ";".join(groups), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
            for a, b, groups, links in found]


@pytest.mark.parametrize("frequent", [1 << 20, 200])
def test_alignment_equals_a_walk_through_both_lists(documents, odd_texts, paths, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = [t for t in odd_texts if len(t or "") < 5000]
    # Odd white space, a character that one side reads as a blank, bytes without a piece, and the name of a special token.
    texts += [" ", "  a   b ", "a\n\n  b  c　 d\u0085 e", "x▁y z", "\x00 ｆ 😀 ﬁ\x1c q", "<|endoftext|> </s>", "word " * 3000, "it's 12345 ... ok\t"]
    files = [TokenizerFile.read(p) for p in paths]
    counts = link_counts(documents(texts), *files)
    rows = add_rare_links(align_tokens(documents(texts), *files, counts), counts).orderBy("given.doc_id").collect()
    token_bytes = [f.tokenizer().token_bytes.to_pylist() for f in files]
    assert [tuple(r[1:]) for r in rows] == expected(texts, paths, token_bytes)
    assert counts.where(F.col("links") < 1).count() == 0


def test_alignment_of_nothing(documents, paths):
    files, none = [TokenizerFile.read(p) for p in paths], documents([]).limit(0)
    counts = link_counts(none, *files)
    assert counts.count() == add_rare_links(align_tokens(none, *files, counts), counts).count() == 0
