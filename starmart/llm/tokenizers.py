"""Tokenizers read from their public vocabulary files on the driver and rebuilt inside tasks.

A tokenizer encodes pieces of text that begin with a blank, many at a time, and knows
the bytes of each of its tokens. Executors need no access to the files.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tiktoken

#: Where byte-level vocabularies split a text before they merge bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.Array


@lru_cache(maxsize=4)
def _byte_level(content: bytes) -> Tokenizer:
    """From the JSON file of a byte-level BPE, whose ids must follow the order of its merges."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in plain}  # other bytes are written as the characters from 256 on
    value.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))})
    model = json.loads(content)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    ranks = {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if all(c in value for c in token)}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
    names = dict(zip(ranks.values(), ranks))
    return Tokenizer(lambda texts: [encoding.encode_ordinary(t) for t in texts],
                     pa.array([names.get(i) for i in range(max(names) + 1)], pa.binary()))


@lru_cache(maxsize=4)
def _pieces(content: bytes) -> Tokenizer:
    """From a SentencePiece model, which puts a blank before each text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(i) for i in range(len(model))]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("the model has pieces that go beyond a word")
    blank = [model.piece_to_id("▁")]  # an empty text gets no blank
    return Tokenizer(lambda texts: [ids if t != " " else blank for t, ids in zip(texts, model.encode([t[1:] for t in texts], num_threads=1))],
                     pa.array([bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                               for i, name in enumerate(names)], pa.binary()))


class TokenizerFile(NamedTuple):
    """The content of a vocabulary file: JSON of a byte-level BPE, or a SentencePiece model."""

    content: bytes
    is_json: bool

    @staticmethod
    def read(path: str) -> TokenizerFile:
        return TokenizerFile(Path(path).read_bytes(), path.endswith(".json"))

    def tokenizer(self) -> Tokenizer:
        return (_byte_level if self.is_json else _pieces)(self.content)
