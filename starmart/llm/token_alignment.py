"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers' tokens cover the bytes of a text. Where tokens of both end at the same
byte, a group ends: the smallest stretches that both cut alike. Two tokens are linked if
their bytes overlap. Every stretch between two neighbouring ends, of whichever side, is
the overlap of exactly one link, so links follow from joining the ends of both sides.

Neither tokenizer has tokens that go on behind a visible character into a blank. So
texts are cut there, and each different word of a chunk is encoded and aligned once, on
Arrow columns: token lists are flattened, running sums of token lengths, started anew for
each list, give their ends, and a hash join on these brings both sides together.

How often a pair of tokens is linked in the whole corpus is summed by Spark from counts
of each chunk. Pairs with at least one in `FREQUENT` links, which are no more than
`FREQUENT`, are sent to the tasks that need their counts; links of rarer pairs are few
and joined to theirs by shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.llm.text import text_chunks
from starmart.llm.tokenizers import Tokenizer, TokenizerFile
from starmart.session import stored

FREQUENT = 1 << 20
CHUNK = 8 << 20

#: Words that a tokenizer gets at once.
ROW = 1000

RARE = ArrayType(StructType().add("left", "integer").add("right", "integer").add("links", "long"))

_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(9, 14), *range(28, 33)]] = False


def _visible_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a visible character ends at each of `ends`; doubtful ones count as white space.

    White space beyond ASCII takes two bytes from C2 or three from E1, E2 or E3 on.
    """
    one, two, three = (data[np.maximum(ends - i, 0)] for i in (1, 2, 3)) if len(data) else (data, data, data)
    return _VISIBLE[one] & ((two != 0xC2) | (one < 0x80)) & ((three < 0xE1) | (three > 0xE3) | (one < 0x80))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts with a blank in front, cut before each blank behind a visible character, and each text's offsets."""
    filled = np.diff(offsets) > 0
    starts = offsets[:-1][filled]
    data = np.insert(data, starts, 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    blanks = np.flatnonzero(data == 32)
    first = np.isin(blanks, starts + np.arange(len(starts)), assume_unique=True)
    bounds = np.append(blanks[first | _visible_end(data, blanks)], len(data))
    words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(bounds, offsets)


def _offsets(counts) -> pa.Array:
    return pa.array(np.concatenate([[0], np.asarray(counts)]), pa.int32())


def _token_ends(text: np.ndarray, starts: np.ndarray, stops: np.ndarray, tokenizer: Tokenizer, side: str) -> tuple[pa.Table, np.ndarray]:
    """(end, token) of the tokens of some parts of `text`, and which parts the tokens spell; others have none."""
    parts = [text[a:b].tobytes() for a, b in zip(starts, stops)]
    lists = pa.array(tokenizer.encode([p.decode() for p in parts]), pa.list_(pa.int32()))
    tokens, part = lists.flatten(), pc.list_parent_indices(lists)
    spelled = tokenizer.token_bytes.take(tokens)
    right = pc.equal(pc.binary_join(pa.ListArray.from_arrays(lists.offsets, spelled), b""), pa.array(parts, pa.binary()))
    running = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.binary_length(spelled).cast(pa.int64()))])
    before = pc.subtract(running.take(lists.offsets.slice(0, len(lists))), pa.array(starts, pa.int64()))
    ends = pa.table({"end": pc.subtract(running.slice(1), before.take(part)), side: tokens})
    return ends.filter(right.take(part)), right.to_numpy(zero_copy_only=False)


def _tokens(text: np.ndarray, bounds: np.ndarray, tokenizer: Tokenizer, side: str) -> tuple[pa.Table, np.ndarray]:
    """(end, token) of the tokens of all words in `text`, which end at `bounds`, and which words the tokens spell.

    Words are encoded in rows of many. A word that ends in white space ends its row, as it may
    only be cut at the end of a text.
    """
    last = (np.arange(1, len(bounds)) % ROW == 0) | ~_visible_end(text, bounds[1:])
    last[-1:] = True
    rows = np.concatenate([[0], np.flatnonzero(last) + 1])
    ends, right = _token_ends(text, bounds[rows[:-1]], bounds[rows[1:]], tokenizer, side)
    spelled = np.repeat(right, np.diff(rows))
    alone = np.flatnonzero(~spelled)
    if len(alone):
        more, spelled[alone] = _token_ends(text, bounds[alone], bounds[alone + 1], tokenizer, side)
        ends = pa.concat_tables([ends, more])
    return ends, spelled


def _links(words: pa.StringArray, left: Tokenizer, right: Tokenizer) -> tuple[pa.Table, np.ndarray]:
    """All links by word and place, and which words both sides spell; other words have no links.

    `left_ends` and `right_ends` tell whether the token ends with the link.
    """
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    (one, one_spelled), (two, two_spelled) = _tokens(text, bounds, left, "left"), _tokens(text, bounds, right, "right")
    links = one.join(two, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    word = np.searchsorted(bounds, links["end"].to_numpy()) - 1
    spelled = one_spelled & two_spelled
    links = links.drop_columns("end").append_column("word", pa.array(word)).filter(pa.array(spelled[word])).combine_chunks()
    for side in ("left", "right"):
        links = links.append_column(f"{side}_ends", pc.is_valid(links[side]))
        links = links.set_column(links.schema.get_field_index(side), side, pc.fill_null_backward(links[side]))
    return links, spelled


def _groups(links: pa.Table, n_words: int) -> tuple[pa.Array, np.ndarray]:
    """Per word its groups as text, like `1,2|3;4|5,6`, and their number."""
    ends = {side: links[f"{side}_ends"].to_numpy() for side in ("left", "right")}
    both = ends["left"] & ends["right"]
    sides = []
    for side, mask in ends.items():
        tokens = links[side].filter(pa.array(mask)).combine_chunks().cast(pa.string())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(_offsets(np.cumsum(mask)[both]), tokens), ","))
    count = np.bincount(links["word"].to_numpy()[both], minlength=n_words)
    groups = pc.binary_join_element_wise(*sides, "|")
    return pc.binary_join(pa.ListArray.from_arrays(_offsets(np.cumsum(count)), groups), ";"), count


def _aligned_texts(spelled: np.ndarray, word: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which texts have only words that both sides spell."""
    wrong = np.concatenate([[0], np.cumsum(~spelled[word])])[ends]
    return np.diff(wrong) == 0


def link_counts(documents: DataFrame, left: TokenizerFile, right: TokenizerFile, text_col: str = "text") -> DataFrame:
    """(left, right, links, best): how often each pair of tokens is linked in all texts, and if no other is more often for its right token.

    The table is stored. Texts that the tokens of one side don't spell have no links.
    """
    files = documents.sparkSession.sparkContext.broadcast((left, right))

    def run(batches):
        tokenizers = [f.tokenizer() for f in files.value]
        for _, data, offsets in text_chunks(batches, limit=CHUNK):
            words, ends = _words(data, offsets)
            links, spelled = _links(words.dictionary, *tokenizers)
            word = words.indices.to_numpy()
            used = word[np.repeat(_aligned_texts(spelled, word, ends), np.diff(ends))]
            times = pa.array(np.bincount(used, minlength=len(words.dictionary)))
            pairs = links.select(["left", "right"]).append_column("links", times.take(links["word"].combine_chunks()))
            counts = pairs.group_by(["left", "right"], use_threads=False).aggregate([("links", "sum")])
            yield from counts.select(["left", "right", "links_sum"]).rename_columns(["left", "right", "links"]).to_batches()
    counts = (documents.select(F.col(text_col).alias("text")).mapInArrow(run, "left int, right int, links long")
                       .groupBy("left", "right").agg(F.sum("links").alias("links")).where("links > 0"))
    counts = stored(counts, "token-pairs")
    most = counts.groupBy("right").agg(F.max("links").alias("most"))
    return stored(counts.join(most, "right").select("left", "right", "links", (F.col("links") == F.col("most")).alias("best")), "token-pair-counts")


def align_tokens(documents: DataFrame, left: TokenizerFile, right: TokenizerFile, counts: DataFrame, text_col: str = "text") -> DataFrame:
    """Align the tokens of every text, and sum up how usual its links are by `counts`, the result of `link_counts`.

    Returns for every row `given`, its other columns as a struct; `n_left`, `n_right`, `n_groups` and
    `n_links`; `groups` as text, like `1,2|3;4|5,6`, with the left tokens of a group before the bar;
    `n_best`, the links whose pair is among the most frequent of its right token; `count_sum`, the counts of
    all links' pairs; and `rare`, the links of rare pairs, which `add_rare_links` adds to the last two.
    Tokenizers see each text behind a blank. Texts that are null or empty, or that the tokens of
    one side don't spell, have no tokens.
    """
    context = documents.sparkSession.sparkContext
    total = counts.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("links") * FREQUENT >= total).toArrow()
    shared = context.broadcast((left, right, frequent.combine_chunks()))

    def run(batches):
        *files, known = shared.value
        tokenizers = [f.tokenizer() for f in files]
        for rows, data, offsets in text_chunks(batches, limit=CHUNK):
            words, ends = _words(data, offsets)
            n = len(words.dictionary)
            links, spelled = _links(words.dictionary, *tokenizers)
            text, n_groups = _groups(links, n)
            word = links["word"].to_numpy()
            rated = links.select(["word", "left", "right"]).join(known, ["left", "right"], use_threads=False)
            rated_word = rated["word"].to_numpy()
            sums = [np.bincount(word[links["left_ends"].to_numpy()], minlength=n), np.bincount(word[links["right_ends"].to_numpy()], minlength=n),
                    n_groups, np.bincount(word, minlength=n), np.bincount(rated_word[rated["best"].fill_null(False).to_numpy()], minlength=n)]
            count_sum = np.zeros(n, np.int64)
            np.add.at(count_sum, rated_word, rated["links"].fill_null(0).to_numpy())

            index = words.indices.to_numpy()
            aligned = _aligned_texts(spelled, index, ends)
            totals = [np.diff(np.concatenate([[0], np.cumsum(s[index])])[ends]) * aligned for s in (*sums, count_sum)]
            # Texts without tokens keep an empty list of words.
            used = np.repeat(aligned, np.diff(ends))
            groups = pc.binary_join(pa.ListArray.from_arrays(_offsets(np.cumsum(np.diff(ends) * aligned)), text.take(pa.array(index[used]))), ";")
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, totals[:4]), groups, *map(pa.array, totals[4:]),
                                              _rare(rated, index[used], np.repeat(np.arange(len(aligned)), np.diff(ends) * aligned), len(aligned))],
                                             ["given", "n_left", "n_right", "n_groups", "n_links", "groups", "n_best", "count_sum", "rare"])
    texts = documents.select(F.struct(*[c for c in documents.columns if c != text_col]).alias("given"), F.col(text_col).alias("text"))
    schema = texts.select("given").schema
    for name in ("n_left", "n_right", "n_groups", "n_links"):
        schema = schema.add(name, "long")
    return texts.mapInArrow(run, schema.add("groups", "string").add("n_best", "long").add("count_sum", "long").add("rare", RARE))


def _rare(rated: pa.Table, word: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """Per text its links without a known count."""
    rare = rated.filter(pc.is_null(rated["links"])).select(["word", "left", "right"])
    some = np.isin(word, rare["word"].to_numpy())
    where = pa.table({"word": word[some].astype(np.int64), "text": text[some]})
    found = (where.join(rare, "word", join_type="inner", use_threads=False).group_by(["text", "left", "right"], use_threads=False)
                  .aggregate([("word", "count")]).sort_by("text").combine_chunks())
    counts = np.bincount(found["text"].to_numpy(), minlength=n_texts)
    columns = [found[c].combine_chunks() for c in ("left", "right", "word_count")]
    return pa.ListArray.from_arrays(_offsets(np.cumsum(counts)), pa.StructArray.from_arrays(columns, ["left", "right", "links"]))


def add_rare_links(aligned: DataFrame, counts: DataFrame, label: str = "aligned") -> DataFrame:
    """Store the result of `align_tokens`, or columns made from it, with the links of rare pairs counted in.

    Needs the columns `n_best`, `count_sum` and `rare`; the last is dropped.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), label)
    rare = rows.select("_row", F.inline("rare")).withColumnRenamed("links", "here")
    sums = (rare.join(counts, ["left", "right"]).groupBy("_row")
                .agg(F.sum(F.col("here") * F.col("links")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("here")).otherwise(0)).alias("_best")))
    more = lambda name, extra: (F.col(name) + F.coalesce(F.col(extra), F.lit(0))).alias(name)
    columns = {"n_best": more("n_best", "_best"), "count_sum": more("count_sum", "_sum")}
    return rows.join(sums, "_row", "left").select(*[columns.get(c, c) for c in aligned.columns if c != "rare"])
