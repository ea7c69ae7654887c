"""Plain identifiers against their patterns, disguised ones by written-out cases. All identifiers are made up for the tests."""

import random
import re

import pytest

from starmart.llm import jobs
from starmart.llm.personal_data import find_personal_data, identifiers, normalised

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def expected(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(8)
    made = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for signs in ("a@.-é ", "12.5", "0123456789 -", "+12 ().-", "a@.1+ -") * 80]
    return made + ["4111 1111 1111 1111 x", "write to a.b@c.example.org.", "+1 (017) 555-7713", "9" * 5000, "1.2.3." + "0" * 4000, *odd_texts]


def test_plain_identifiers_equal_their_patterns(documents, texts):
    rows = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[tuple(s)[:3] for s in r.spans if not s.disguised] for r in rows] == [expected(t) for t in texts]
    assert rows[0].kept is None and "text" not in rows[0]


@pytest.mark.parametrize("text, kind, part", [
    ("mail john.doe (at) example dot com!", "email", "john.doe (at) example dot com"),
    ("mail jo at mail dot example dot org now", "email", "jo at mail dot example dot org"),
    ("jo[arroba]ejemplo[punto]es", "email", "jo[arroba]ejemplo[punto]es"),
    ("an jоhn@exаmple.com,", "email", "jоhn@exаmple.com"),  # two Cyrillic letters
    ("tel ＋１ ２３４ ５６７ ８９０１ ok", "phone", "＋１ ２３４ ５６７ ８９０１"),
    ("call four one five five five five one two three four ok", "phone", "four one five five five five one two three four"),
    ("plus vier neun eins sieben sechs double five un deux trois", "phone", "plus vier neun eins sieben sechs double five un deux trois"),
    ("at one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
    ("card 4111​1111 1111 1111.", "card", "4111​1111 1111 1111")])
def test_disguised_identifiers_lead_back_to_their_source(documents, text, kind, part):
    found = find_personal_data(documents([text])).first().spans
    assert [(s.kind, text[s.start:s.end], s.disguised) for s in found] == [(kind, part, True)]


def test_ordinary_texts_have_no_identifiers(odd_texts):
    ordinary = ["we met at the house, at one point", "one two three, go", "look at this dot", "um eins, zwei oder drei", "in 2024 – 12.5 % more"]
    assert not any(identifiers(t) for t in ordinary)
    for text in ordinary:
        copy, source = normalised(text)
        assert source.shape == (2, len(copy)) and (source[0] < source[1]).all()


def test_digests(spark, documents, tmp_path):
    documents(["a@b.co +1 (017) 555-7713 x (at) y.com", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(rows[0][1:5]) == (1, 0, 0, 1) and rows[0].spans == "email:0:6,phone:7:24,email:25:37"
    assert tuple(rows[1][1:5]) == (0, 0, 0, 0) and rows[1].spans == ""
    assert find_personal_data(documents([]).limit(0)).count() == 0
