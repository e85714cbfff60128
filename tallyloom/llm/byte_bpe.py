"""Byte-level BPE by a table of last tokens.

For every prefix of a byte string exactly one token can end its encoding, and
the encoding of the prefix is that of what stands before this token, plus the
token. So a table with the last token of every prefix holds the encodings of
all prefixes: new bytes only add entries, and after an edit the entries before
it stay and those after it return to the old ones once they no longer reach
back into it.

Two tokens can stand side by side if merging their bytes, lowest rank first and
leftmost on a tie, never joins them. That is settled from how each of the two
is made of its own bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.splitting import Splitter, letters_and_digits_unknown_to
from tallyloom.llm.text import slices, text_bytes
from tallyloom.llm.token_counts import MAX_VOCABULARY
from tallyloom.sources.tables import read_table

NEVER = 1 << 62
# Entries that a worker remembers before it starts anew.
REMEMBERED = 1 << 17


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Vocabulary:
    """Tokens with their ranks, and which of them can follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [i for i in range(256) if bytes([i]) not in ranks]
        if missing:
            raise ValueError(f"not a byte-level vocabulary: {len(missing)} single bytes have no token")
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.made: dict[bytes, list[tuple[int, int, int]] | None] = {}
        possible = {token for token in ranks if self.merges(token) is not None}
        self.made.clear()

        def ending(data: bytes) -> bytes:
            """The longest token at the end of ``data`` that merging can make."""
            while data and data not in possible:
                data = data[1:]
            return data

        # For every beginning of a token the longest token it ends with, and for every token the next shorter one.
        self.ending = {data: ending(data) for data in {token[:i] for token in ranks for i in range(1, len(token) + 1)}}
        self.shorter = {token: ending(token[1:]) for token in possible}
        # For each token, those that were tried after it.
        self.after: dict[bytes, dict[bytes, bool]] = {token: {} for token in (b"", *ranks)}
        self.tried = 0

    def merges(self, token: bytes) -> list[tuple[int, int, int]] | None:
        """The merges that make ``token`` of its bytes, in order: the rank, and
        where the first part ends and the last one starts afterwards. None if
        merging never arrives at the whole token."""
        if token not in self.made:
            edges, steps = list(range(len(token) + 1)), []
            while len(edges) > 2:
                rank, at = min((self.ranks.get(token[a:b], NEVER), i) for i, (a, b) in enumerate(zip(edges, edges[2:]), 1))
                if rank == NEVER:
                    steps = None
                    break
                del edges[at]
                steps.append((rank, edges[1], edges[-2]))
            self.made[token] = steps
        return self.made[token]

    def side_by_side(self, left: bytes, right: bytes) -> bool:
        """Whether the bytes of both tokens encode to just these two tokens;
        any token can follow the empty beginning."""
        known = self.after[left].get(right)
        if known is None:
            if self.tried == REMEMBERED:
                self.after, self.tried = {token: {} for token in self.after}, 0
            known = self.after[left][right] = self._stay_apart(left, right)
            self.tried += 1
        return known

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        if not left:
            return True
        end, start = left[-1:], right[:1]
        lefts, rights = iter(self.merges(left)), iter(self.merges(right))
        ours, theirs = next(lefts, None), next(rights, None)
        while True:
            across = self.ranks.get(end + start, NEVER)
            rank_left, rank_right = ours[0] if ours else NEVER, theirs[0] if theirs else NEVER
            if across < rank_left and across <= rank_right:
                return False
            if ours and rank_left <= rank_right:
                end, ours = left[ours[2] :], next(lefts, None)
            elif theirs:
                start, theirs = right[: theirs[1]], next(rights, None)
            else:
                return True


class LastTokens:
    """The last token of every prefix of a byte string; none for the empty one.

    Beside it stands the longest beginning of a token that the prefix ends with:
    the tokens that can come last are among its endings.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last, self.begun = vocabulary, b"", [b""], [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier entries stay as they are."""
        data = self.data = self.data + more
        last, begun, words = self.last, self.begun, self.vocabulary
        ending, shorter, part = words.ending, words.shorter, begun[-1]
        for end in range(len(last), len(data) + 1):
            part += data[end - 1 : end]
            while part not in ending:
                part = part[1:]
            token = ending[part]
            # Most neighbours are known; asking for them here saves a call for every byte.
            while not (words.after[last[end - len(token)]].get(token) or words.side_by_side(last[end - len(token)], token)):
                token = shorter[token]
            last.append(token)
            begun.append(part)

    def cut(self, end: int) -> None:
        """Keep the first ``end`` bytes."""
        self.data = self.data[:end]
        del self.last[end + 1 :], self.begun[end + 1 :]

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``.
        Returns how many entries were worked out anew."""
        rest, reach = self.data[end:], self.vocabulary.longest
        old, old_begun = self.last[end + 1 :], self.begun[end + 1 :]
        self.cut(start)
        self.append(data)
        done = 0
        while done < len(rest):
            self.append(rest[done : done + reach])
            done = min(done + reach, len(rest))
            # An entry depends on no more bytes and earlier entries than the
            # longest token has bytes. Once so many agree, so does the rest.
            if done >= reach and self.last[-reach:] == old[done - reach : done]:
                break
        self.data += rest[done:]
        self.last += old[done:]
        self.begun += old_begun[done:]
        return len(data) + done

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, by default of all."""
        end, found = len(self.data) if end is None else end, []
        while end:
            found.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return found[::-1]


class Pieces(dict):
    """Ids of the pieces met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are new. In sorted order each of them only
        adds to the table what it doesn't share with the one before."""
        if len(self) > REMEMBERED:
            self.clear()
        table, ranks = LastTokens(self.vocabulary), self.vocabulary.ranks
        for data in sorted(piece.encode() for piece in pieces - self.keys()):
            # A piece that is itself a token is taken whole, even if merging would not make it.
            whole = ranks.get(data)
            if whole is None:
                same = len(os.path.commonprefix((table.data, data)))
                table.cut(same)
                table.append(data[same:])
            self[data.decode()] = table.ids() if whole is None else [whole]

    def encode(self, texts: list[list[str]]) -> list[list[int]]:
        """The ids of texts that are split into pieces."""
        self.learn(set(chain.from_iterable(texts)))
        return [list(chain.from_iterable(map(self.__getitem__, pieces))) for pieces in texts]


@lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> Pieces:
    """One memory of pieces for all tasks of a worker."""
    return Pieces(Vocabulary(read_ranks(ranks)))


@lru_cache(maxsize=1)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks).items()}


def _rank_file(path: str) -> bytes:
    if os.path.getsize(path) > MAX_VOCABULARY:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY} bytes")
    with open(path, "rb") as file:
        return file.read()


def _encode(frames: Iterable[pd.DataFrame], ranks: bytes, unknown: str) -> Iterator[pd.DataFrame]:
    split, pieces = Splitter(unknown), _pieces(ranks)
    for frame in slices(frames):
        frame["tokens"] = pieces.encode([split(text.decode("utf-8", "replace")) for text in frame.pop("text")])
        yield frame


def _decode(frames: Iterable[pd.DataFrame], ranks: bytes) -> Iterator[pd.DataFrame]:
    token_of = _token_bytes(ranks).__getitem__
    for frame in frames:
        frame["decoded"] = [None if ids is None else b"".join(map(token_of, ids)) for ids in frame["tokens"]]
        yield frame


def encode_texts(docs: DataFrame, vocabulary: str, decode: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` (an array of ids) for every row of ``docs``.

    ``vocabulary`` is a ``.tiktoken`` rank file that the driver can open; its
    content travels to the executors. With ``decode`` the ids are decoded again in
    the same pass, as ``decode_tokens`` does. Special tokens inside texts are plain
    text. Null and empty texts have no tokens, rows with equal or null ids are
    encoded one by one, other columns are left out, whatever their names, and
    a long text takes memory in proportion to its own length.
    """
    shared = docs.sparkSession.sparkContext.broadcast((_rank_file(vocabulary), letters_and_digits_unknown_to()))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoded = _encode(frames, *shared.value)
        return _decode(encoded, shared.value[0]) if decode else encoded

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>"
    return rows.mapInPandas(run, f"{schema}, decoded binary" if decode else schema)


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of each row's ``tokens``; null for
    null tokens. An id that the vocabulary lacks is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(_rank_file(vocabulary))
    rows = encoded.drop("decoded")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields)
    return rows.mapInPandas(lambda frames: _decode(frames, shared.value), f"{kept}decoded binary")


def run_encode_texts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    ``vocabulary`` defaults to the many-language one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_texts(read_table(spark, data_dir, "documents"), path, decode=True)
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
