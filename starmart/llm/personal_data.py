"""Find e-mail addresses, IP addresses, payment cards and phone numbers, plainly written or disguised.

Plain identifiers are found in the text as it is. Disguised ones are found in a
normalised copy, which a chain of transducers makes: characters that look like ASCII
ones become these and invisible ones vanish; digits spelled in words become digits;
"at" and "dot" in brackets or between words become signs. Each transducer is a list of
edits and carries along where in the source every character of its output comes from,
so a span of the copy leads back to the characters that stand for it.

Vectorised searches first set aside the texts that can't hold any identifier.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.llm.text import text_chunks

KINDS = ("email", "ip", "card", "phone")
SPANS = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long").add("disguised", "boolean"))

Edit = tuple[int, int, str]

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("авеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαοινρυκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abeopcyxijsdhqwABEKMHOPCTYXIJSaoivpukABEZHIKMNOPTYX", strict=True))
#: Other signs used for a dot, a hyphen and a blank, and characters without width.
LOOKALIKES |= dict.fromkeys("․。｡·•", ".") | dict.fromkeys("‐‑‒–—−", "-") | dict.fromkeys("    ", " ")
INVISIBLE = "­​‌‍⁠﻿"

#: Digits in English, German, French and Spanish.
DIGIT_WORDS = [("zero", "null", "zéro", "cero"), ("one", "eins", "un", "uno"), ("two", "zwei", "deux", "dos"),
               ("three", "drei", "trois", "tres"), ("four", "vier", "quatre", "cuatro"), ("five", "fünf", "cinq", "cinco"),
               ("six", "sechs", "seis"), ("seven", "sieben", "sept", "siete"), ("eight", "acht", "huit", "ocho"),
               ("nine", "neun", "neuf", "nueve")]
AT_WORDS = ("at", "arroba", "arobase")
DOT_WORDS = ("dot", "punkt", "point", "punto")


def _equivalents() -> dict[int, str]:
    """Characters that stand for a single ASCII one: lookalikes, all decimal digits, and compatible forms."""
    table = {}
    for code in (*range(0x80, 0x3400), *range(0xF900, 0x10000), *range(0x1D400, 0x1D800), *range(0x1F100, 0x1FC00)):
        plain = unicodedata.normalize("NFKC", chr(code))
        digit = unicodedata.decimal(chr(code), None)
        if digit is not None:
            table[code] = str(digit)
        elif len(plain) == 1 and " " < plain < "\x7f":
            table[code] = plain
    return table | {ord(c): plain for c, plain in LOOKALIKES.items()}


_EQUIVALENT = _equivalents()
_VALUE = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words}
_any = lambda words: "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"
_GAP = r"[\s,-]{1,3}"
_DIGIT_WORD = rf"(?:{_any(_VALUE)}|(?:double|triple) {_any(_VALUE)})"
_SPELLED = re.compile(rf"(?<!\w)(?:plus{_GAP})?{_DIGIT_WORD}(?:{_GAP}(?:{_DIGIT_WORD}|{_any(DOT_WORDS)}(?={_GAP}{_any(_VALUE)}\b)))++(?!\w)", re.I)

_bracketed = lambda words: rf"\s{{0,3}}[(\[{{<]\s{{0,3}}{_any(words)}\s{{0,3}}[)\]}}>]\s{{0,3}}"
_between = lambda words: rf"\s{{1,3}}{_any(words)}\s{{1,3}}"
_AT = re.compile(rf"{_bracketed(AT_WORDS)}|(?P<word>{_between(AT_WORDS)})|\s?@\s?", re.I)
_DOT = re.compile(rf"{_bracketed(DOT_WORDS)}|{_between(DOT_WORDS)}", re.I)
_HOST = re.compile(rf"[a-z0-9-]++(?:(?:\.|{_DOT.pattern})[a-z0-9-]++)+", re.I)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_UNIT = "[0-9" + "".join(re.escape(chr(c)) for c, plain in _EQUIVALENT.items() if plain.isdigit()) + "]"
_INVISIBLE = f"[{INVISIBLE}]*"
_SIGN = "[^0-9A-Za-z]"
#: A text without any of these holds no identifier, plain or disguised.
SIGNS = [f"[@{''.join(chr(c) for c, plain in _EQUIVALENT.items() if plain == '@')}]",
         rf"{_SIGN}*[^0-9A-Za-z\s]{_SIGN}*{_any(AT_WORDS)}{_SIGN}*[^0-9A-Za-z\s]|{_SIGN}{_any(AT_WORDS)}{_SIGN}+[a-z0-9-]+{_SIGN}+{_any(DOT_WORDS)}{_SIGN}",
         f"[+{''.join(chr(c) for c, plain in _EQUIVALENT.items() if plain == '+')}]{_INVISIBLE}{_UNIT}",
         f"{_UNIT}(?:{_SIGN}{{0,3}}{_UNIT}){{11}}", f"{_UNIT}{_SIGN}+{_UNIT}+{_SIGN}+{_UNIT}+{_SIGN}+{_UNIT}",
         rf"{_any(_VALUE)}{_SIGN}+(?:{_any((*_VALUE, *DOT_WORDS, 'double', 'triple'))}{_SIGN}+){{2}}"]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and a host with a dot, in time proportional to the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all identifiers in plain writing; kinds are numbered as in KINDS.

    Each kind's matches don't overlap and are found from the left; one that fails its check is dropped
    with all its characters: parts of an IP address are 255 at most, cards have 12 to 19 digits that pass
    the Luhn check, phone numbers 9 to 15.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() > 11 and 12 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _without_invisible(text: str) -> Iterator[Edit]:
    return ((m.start(), m.end(), "") for m in re.finditer(f"[{INVISIBLE}]+", text))


def _spelled_digits(text: str) -> Iterator[Edit]:
    """Three or more spelled digits in a row; as many as a phone number has count as one without a plus."""
    for m in _SPELLED.finditer(text):
        out, times = [], 1
        for word in re.findall(r"\w+", m[0].lower()):
            if word in ("double", "triple"):
                times = 2 if word == "double" else 3
                continue
            out.append("+" if word == "plus" else _VALUE.get(word, ".") * times)
            times = 1
        number = "".join(out)
        if sum(c.isdigit() for c in number) >= 3:
            yield m.start(), m.end(), "+" * (number.isdigit() and 9 <= len(number) <= 15) + number


def _address_signs(text: str) -> Iterator[Edit]:
    """"at" and "dot" where a host follows; "at" between blanks only if the host has a written-out dot too."""
    free = 0
    for at in _AT.finditer(text):
        host = _HOST.match(text, at.end()) if at.start() > free and text[at.start() - 1] in _LOCAL else None
        dots = [*_DOT.finditer(text, at.end(), host.end())] if host else []
        if host and (dots or not at["word"]):
            yield at.start(), at.end(), "@"
            yield from ((d.start(), d.end(), ".") for d in dots)
            free = host.end()


def normalised(text: str) -> tuple[str, np.ndarray]:
    """The text in plain writing, and for each of its characters where its source starts and ends."""
    source = np.arange(len(text)) + [[0], [1]]
    text = text.translate(_EQUIVALENT)
    for transducer in (_without_invisible, _spelled_digits, _address_signs):
        at, pieces, places = 0, [], []
        for start, end, out in transducer(text):
            pieces += text[at:start], out
            places += source[:, at:start], np.repeat([[source[0, start]], [source[1, end - 1]]], len(out), 1)
            at = end
        if pieces:
            text, source = "".join([*pieces, text[at:]]), np.concatenate([*places, source[:, at:]], 1)
    return text, source


def identifiers(text: str) -> list[dict]:
    """All identifiers of a text by start, kind and end. What plain ones of its kind cover is no disguised one."""
    plain = plain_identifiers(text)
    found = [(*p, False) for p in plain]
    copy, source = normalised(text)
    if copy != text:
        for start, kind, end in plain_identifiers(copy):
            start, end = int(source[0, start]), int(source[1, end - 1])
            if not any(k == kind and a <= start and end <= b for a, k, b in plain):
                found.append((start, kind, end, True))
    return [{"kind": KINDS[kind], "start": start, "end": end, "disguised": new} for start, kind, end, new in sorted(found)]


def find_personal_data(documents: DataFrame, text_col: str = "text", spans: str = "spans") -> DataFrame:
    """`documents` with the column `spans` of all identifiers instead of the text.

    A span has its kind, its first character and the one after its last, counted in code points of the given
    text, and whether it was disguised. Spans of different kinds may overlap. A null text is an empty one; a
    column named like `spans` is replaced.
    """
    others = [c for c in documents.columns if c not in (text_col, spans)]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def run(batches):
        for rows, _, _ in text_chunks(batches, "_text"):
            texts = pc.fill_null(rows.column(0), "")
            maybe = np.logical_or.reduce([pc.match_substring_regex(texts, sign, ignore_case=True).to_numpy(zero_copy_only=False) for sign in SIGNS])
            found = [identifiers(t.as_py()) if m else [] for t, m in zip(texts, maybe)]
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(found, kind)], [*others, spans])
    return documents.select(F.col(text_col).alias("_text"), *others).mapInArrow(run, documents.select(others).schema.add(spans, SPANS))
