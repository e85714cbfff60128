"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both encodings of a text are lists of byte offsets at which tokens end. Where
both lists have an end, the text is cut into groups. Most groups are one token
against one; only the others are listed. Many texts are aligned at once as if
they were one: every text ends a token of both tokenizers, so no group reaches
into the next text.

Tokens of the same group are linked. How many documents link two ids says how
well one translates into the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.splitting import Splitter, letters_and_digits_unknown_to
from tallyloom.llm.text import batch_slices, text_bytes
from tallyloom.llm.token_counts import PATTERN
from tallyloom.operators.joins import bounded_broadcast
from tallyloom.session import fresh_dir
from tallyloom.sources.tables import read_table

# Groups with more links than this are linked id by id, not token by token.
CROWDED = 1 << 12
REMEMBERED = 1 << 18
# Characters of a text above which it is split first: ranks fail on a million spaces in a row.
LONG = 1 << 18
# Bytes of text aligned at once. Their tokens and links take some seventy times as much memory.
SLICE = 1 << 20
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])


def irregular_groups(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Groups other than one token against one, as ``(from, to, from, to)`` in
    the two rising lists of token ends, which have the same last entry."""
    a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
    at = np.searchsorted(b, a)
    common = b[at] == a
    i1, j1 = np.flatnonzero(common) + 1, at[common] + 1
    i0, j0 = (np.concatenate([[0], ends[:-1]])[: len(ends)] for ends in (i1, j1))
    irregular = (i1 - i0 > 1) | (j1 - j0 > 1)
    return list(zip(*(side[irregular].tolist() for side in (i0, i1, j0, j1))))


def within(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All indexes of the ranges from ``start`` to ``end``, range by range."""
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())


def group_text(a: Sequence[str], b: Sequence[str], groups: Sequence[tuple[int, int, int, int]]) -> str:
    """All groups in order, as ``a1,a2|b1;a3|b2,b3``."""
    i0, i1, j0, j1 = np.array(groups, np.int64).reshape(-1, 4).T
    last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
    last_a[within(i0, i1 - 1)] = last_b[within(j0, j1 - 1)] = False
    # Before a token stand those of its own side and the other side's up to the end of a group.
    ends_a, ends_b = np.flatnonzero(last_a) + 1, np.concatenate([[0], np.flatnonzero(last_b) + 1])
    at_a = np.arange(len(a)) + ends_b[np.cumsum(last_a) - last_a]
    at_b = np.arange(len(b)) + ends_a[np.cumsum(last_b) - last_b]
    out = np.empty((len(a) + len(b), 2), object)
    out[at_a, 0], out[at_b, 0] = a, b
    out[at_a, 1], out[at_b, 1] = np.array([",", "|"], object)[last_a.astype(int)], np.array([",", ";"], object)[last_b.astype(int)]
    return "".join(out.ravel()[:-1].tolist())


def links(a: np.ndarray, b: np.ndarray, groups: Sequence[tuple[int, int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct linked ids ``a`` and ``b`` in rising order, and how often each pair occurs."""
    i0, i1, j0, j1 = np.array(groups, np.int64).reshape(-1, 4).T
    single_a, single_b = np.ones(len(a), bool), np.ones(len(b), bool)
    single_a[within(i0, i1)] = single_b[within(j0, j1)] = False
    size = (i1 - i0) * (j1 - j0)
    few = size <= CROWDED
    group = np.repeat(np.flatnonzero(few), size[few])
    nth = within(np.zeros_like(size[few]), size[few])
    width = (j1 - j0)[group]
    base = int(b.max(initial=0)) + 1
    codes = np.concatenate([a[single_a] * base + b[single_b], a[i0[group] + nth // width] * base + b[j0[group] + nth % width]])
    pairs, times = np.unique(codes, return_counts=True)
    if not few.all():
        codes, counts = [pairs], [times]
        for at in np.flatnonzero(~few):
            ids_a, many_a = np.unique(a[i0[at] : i1[at]], return_counts=True)
            ids_b, many_b = np.unique(b[j0[at] : j1[at]], return_counts=True)
            codes.append((ids_a[:, None] * base + ids_b).ravel())
            counts.append((many_a[:, None] * many_b).ravel())
        pairs, place = np.unique(np.concatenate(codes), return_inverse=True)
        times = np.bincount(place, np.concatenate(counts), len(pairs)).astype(np.int64)
    return pairs // base, pairs % base, times


def byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteLevel(dict):
    """Ids of text pieces by a byte-level vocabulary of the tokenizers library."""

    def __init__(self, model: bytes):
        # Spark already keeps all cores busy.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Tokenizer.from_buffer(model)
        self.model.encode_special_tokens = True
        code = byte_level_characters()
        self.bytes = {i: bytes(map(code.__getitem__, t)) for t, i in self.model.get_vocab(with_added_tokens=False).items() if set(t) <= code.keys()}
        self.ranks = encoding_by_ranks(json.loads(model), self.model, self.bytes)

    def encode(self, texts: list[str], split: Splitter) -> list[list[int]]:
        """The ids of every text."""
        if self.ranks and max(map(len, texts), default=0) <= LONG:
            return list(map(self.ranks.encode_ordinary, texts))
        if len(self) > REMEMBERED:
            self.clear()
        texts = list(map(split, texts))
        new = [piece for piece in set(chain.from_iterable(texts)) if piece not in self]
        self.update(zip(new, (e.ids for e in self.model.encode_batch_fast(new, add_special_tokens=False))))
        return [list(chain.from_iterable(map(self.__getitem__, pieces))) for pieces in texts]


def encoding_by_ranks(file: dict, loaded: Tokenizer, tokens: dict[int, bytes]) -> tiktoken.Encoding | None:
    """The vocabulary of a tokenizers ``file``, already ``loaded``, as ranks, which encode whole texts
    several times faster; None if they might give other ids.

    Ranks join any two tokens whose bytes together are a token, the file only
    the pairs it lists. Both do the same if the pairs are listed in the order of
    the ids they make, and joining them makes every token of its own bytes.
    """
    model, first = file["model"], file.get("pre_tokenizer") or {}
    if model.get("type") != "BPE":
        return None
    ids = model["vocab"]
    made = [ids.get("".join(pair if isinstance(pair, list) else pair.split(" "))) for pair in model["merges"]]
    usual = (
        first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space", True) and not file.get("normalizer")
        and not any(model.get(option) for option in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and all(token["special"] for token in file.get("added_tokens", []))
        and len(tokens) == len(ids) == len(made) + 256 and all(x < y for x, y in zip(made, made[1:]))
    )
    if not usual:
        return None
    alone = Tokenizer(loaded.model).encode_batch_fast(list(ids), add_special_tokens=False)
    if any(found.ids != [i] for found, i in zip(alone, ids.values())):
        return None
    ranks = {token: i for i, token in tokens.items()}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes that each id of a piece vocabulary stands for."""
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return {i: bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}


class Spelling:
    """The bytes, the length and the decimal digits of every id of a vocabulary."""

    def __init__(self, tokens: dict[int, bytes]):
        ids = range(max(tokens) + 1)
        self.bytes = pa.array(map(tokens.get, ids), pa.binary())
        self.lengths = np.array([len(tokens.get(i, b"")) for i in ids])
        self.digits = np.array(list(map(str, ids)), object)

    def gives(self, ids: np.ndarray, sizes: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Whether the next ``sizes`` of the ids spell each text."""
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        spelled = pc.binary_join(pa.ListArray.from_arrays(offsets, self.bytes.take(pa.array(ids))), b"")
        return pc.equal(spelled, texts).fill_null(False).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def _models(byte_level: bytes, pieces: bytes, unknown: str):
    words, model = ByteLevel(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    return Splitter(unknown), words, model, Spelling(words.bytes), Spelling(piece_bytes(model))


def joined(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each text has."""
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.int64, sizes.sum()), sizes


def aligned_batches(
    batches: Iterator[pa.RecordBatch], split: Splitter, words: ByteLevel, model: sentencepiece.SentencePieceProcessor, of_a: Spelling, of_b: Spelling
) -> Iterator[pa.RecordBatch]:
    """The rows of ``align_tokens`` for batches of ``id`` and ``text`` (bytes),
    a slice of texts at a time."""
    for batch in batch_slices(batches, max_bytes=SLICE):
        texts = [data.decode("utf-8", "replace") for data in batch.column("text").to_pylist()]
        a, n_a = joined(words.encode([text and " " + text for text in texts], split))
        b, n_b = joined(model.encode(texts, num_threads=1))
        # An empty text has no tokens to spell the space.
        spaced = pc.binary_join_element_wise(b" ", batch.column("text"), b"")
        kept = of_a.gives(a, n_a, spaced) & of_b.gives(b, n_b, spaced)
        a, b, n_a, n_b = a[np.repeat(kept, n_a)], b[np.repeat(kept, n_b)], n_a * kept, n_b * kept
        found = irregular_groups(np.cumsum(of_a.lengths[a]), np.cumsum(of_b.lengths[b]))
        found = np.array(found, np.int64).reshape(-1, 4)

        row = np.repeat(np.arange(len(texts)), n_a)
        merged = np.bincount(row[found[:, 0]], found[:, 1] - found[:, 0] - 1, len(texts))
        n_groups = n_a - merged.astype(np.int64)
        text = group_text(of_a.digits[a], of_b.digits[b], found) + ";"
        stops = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(";")) + 1
        cuts = np.concatenate([[0], stops])[np.cumsum([0, *n_groups])].tolist()
        groups = [text[start:end][:-1] for start, end in zip(cuts, cuts[1:])]

        # Ids of different texts are told apart by the text's number.
        linked_a, linked_b, times = links(row * len(of_a.digits) + a, b, found)
        offsets = np.searchsorted(linked_a, np.arange(len(texts) + 1) * len(of_a.digits))
        items = [pa.array(x, f.type) for x, f in zip((linked_a % len(of_a.digits), linked_b, times), LINK)]
        linked = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(items, fields=list(LINK)))
        columns = [batch.column("id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), linked]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of every row's tokens by two tokenizers.

    ``byte_level`` is a byte-level vocabulary of the tokenizers library (A),
    ``pieces`` a sentencepiece model (B) that puts a space before the text; A
    gets that space too. Returns ``id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups`` (as ``a1,a2|b1;a3|b2,b3``) and ``links``, the
    distinct linked ids with how often they occur in the text. Null and empty
    texts, and those that either tokenizer changes, have no tokens. Rows with
    equal or null ids are aligned one by one; other columns are left out,
    whatever their names. A long text takes memory in proportion to its length
    and its distinct links.
    """
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast((*files, letters_and_digits_unknown_to()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aligned_batches(batches, *_models(*shared.value))

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string"
    return rows.mapInArrow(run, f"{schema}, links array<struct<a:int,b:int,times:long>>")


def translations(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``docs`` (rows of ``aligned`` that link the two ids) and
    ``best``: whether no other ``b`` shares more rows with this ``a``."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    # A window holds at most one row per id of the second vocabulary.
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Per ``key``, a column unique to each row of ``aligned``: ``n_links``,
    ``n_best`` (links that are a best translation) and ``count_sum`` (the
    ``docs`` of all links), each counting every occurrence. Rows without links
    are left out.

    ``table`` comes from ``translations``. It is broadcast if it is small;
    otherwise links meet it in a shuffle, where skewed ids are split.
    """
    rows = aligned.select(key, F.inline("links")).join(bounded_broadcast(table), ["a", "b"])
    return rows.groupBy(key).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )


def run_align_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How every document's tokens align between the two tokenizers, and how
    common its links are in the corpus. ``tokenizers`` is the folder of the
    vocabularies, by default ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs, out = read_table(spark, data_dir, "documents"), fresh_dir(spark, "aligned")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # Written once, so that counting and scoring read the same rows and keys.
    keyed = aligned.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups")
    keyed.write.parquet(out)
    aligned = spark.read.parquet(out)
    scores = score_links(aligned, translations(aligned).checkpoint(), "row")
    found = aligned.drop("links").join(scores, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
