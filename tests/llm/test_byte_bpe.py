"""Byte-level BPE against the tokenizer library, on real and tiny vocabularies."""

from __future__ import annotations

import base64
import os
import random
import tempfile

import pytest
import tiktoken

from tallyloom.llm.byte_bpe import LastTokens, Pieces, Vocabulary, decode_tokens, encode_texts, read_ranks
from tallyloom.llm.token_counts import PATTERN, encoding

ODD_TEXTS = [
    None, "", " ", "\n\n  x", "a" * 3000, " " * 500 + "end", "it's <|endoftext|> ’tis", "naïve Größe 東京都 ไทย 123٣", "՘a 1꟎",
    "é \U0001f469‍\U0001f680", "\x00\x1c\x85", "word " * 2000, "=-" * 300, "same text", "same text",
]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    return f"{folder}/byte_bpe_multi_50k.tiktoken"


def library(path):
    with open(path, "rb") as file:
        return encoding(file.read())


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, vocabulary):
    rows = [(i % 12 or None, t, "x") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    found = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    encode = library(vocabulary).encode_ordinary
    want = [(i, encode(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert sorted(((r.id, r.tokens, bytes(r.decoded)) for r in found), key=str) == sorted(want, key=str)
    assert sorted(map(str, encode_texts(docs, vocabulary, decode=True).collect())) == sorted(map(str, found))
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def random_vocabulary(rnd):
    """Merges in any order, so that some tokens can't be made of their bytes."""
    ranks = {bytes([i]): i for i in range(256)}
    while len(ranks) < 300:
        token = b"".join(rnd.choice([t for t in ranks if set(t) <= set(b"abc")]) for _ in range(2))
        if len(token) < 9:
            ranks.setdefault(token, len(ranks) if rnd.random() < 0.8 else rnd.randint(300, 10**6))
    return {token: i for i, token in enumerate(sorted(ranks, key=lambda t: (len(t) > 1, ranks[t])))}


def test_last_tokens_on_random_vocabularies():
    rnd = random.Random(4)
    for _ in range(20):
        ranks = random_vocabulary(rnd)
        words = Vocabulary(ranks)
        # Letters after a space are one piece, so the library merges them all.
        encode = tiktoken.Encoding("random", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for _ in range(40):
            text = "".join(rnd.choice("abc") for _ in range(rnd.randint(1, 60)))
            assert Pieces(words).encode([[text], [text[:9], text]]) == [encode(text), encode(text[:9]) + encode(text)]
            table = LastTokens(words, text.encode())
            end = rnd.randint(0, len(text))
            if text[:end].encode() not in ranks:
                assert table.ids(end) == encode(text[:end])


def test_appends_and_edits_equal_a_fresh_table(vocabulary):
    with open(vocabulary, "rb") as file:
        words = Vocabulary(read_ranks(file.read()))
    rnd = random.Random(2)
    text = "".join(rnd.choice(["the", "ing", "tion", "e", "q", "xx"]) for _ in range(2000)).encode()
    table = LastTokens(words, text[:700])
    table.append(text[700:])
    assert table.last == LastTokens(words, text).last
    for _ in range(30):
        start = rnd.randint(0, len(text))
        end = min(len(text), start + rnd.randint(0, 5))
        new = rnd.choice([b"", b"zz", b"ation"])
        text = text[:start] + new + text[end:]
        anew = table.replace(start, end, new)
        assert (table.data, table.last) == (text, LastTokens(words, text).last)
        assert anew < 300
    assert table.ids() == LastTokens(words, text).ids()


def test_a_vocabulary_without_all_bytes_is_refused():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/v.tiktoken", "wb") as file:
        file.write(base64.b64encode(b"a") + b" 0\n")
    with open(f"{folder}/v.tiktoken", "rb") as file, pytest.raises(ValueError):
        Vocabulary(read_ranks(file.read()))
