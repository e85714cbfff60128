"""Token alignment against a plain version that compares byte ranges."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyloom.llm import alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", None, "", " ", "  two spaces\tand\n\nlines ", "Größe naïve façade",
    "東京都の天気 ไทย 😀👩‍🚀", "x" * 400, "the the the the", "the the the the", "<s> </s> <unk> <0x41> <|endoftext|>", "a ▁ b", "\x00 \x01",
    "ﬁne print", "՘꟎ new letters", "1234567890 " * 50,
]


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    return found


def test_irregular_groups_and_links():
    rnd = random.Random(8)
    for _ in range(300):
        total = rnd.randint(1, 80)
        ends = [sorted({*rnd.sample(range(1, total + 1), rnd.randint(0, total)), total}) for _ in "ab"]
        both = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = [[[k for k, e in enumerate(side) if low < e <= high] for side in ends] for low, high in zip(both, both[1:])]
        want = [(a[0], a[-1] + 1, b[0], b[-1] + 1) for a, b in groups if len(a) > 1 or len(b) > 1]
        found = alignment.irregular_groups(*ends)
        assert found == want
        ids = [np.array([rnd.randint(0, 5) for _ in side]) for side in ends]
        pairs = Counter((ids[0][x], ids[1][y]) for a, b in groups for x in a for y in b)
        usual = alignment.CROWDED
        for limit in (usual, 3):
            alignment.CROWDED = limit
            a, b, times = alignment.links(*ids, found)
            assert dict(zip(zip(a, b), times)) == pairs
        alignment.CROWDED = usual
        text = ";".join(",".join(str(ids[0][x]) for x in a) + "|" + ",".join(str(ids[1][y]) for y in b) for a, b in groups)
        assert alignment.group_text(*[[str(i) for i in side] for side in ids], found) == text


def plain(texts, folder):
    """Rows as the query returns them, from byte ranges of single tokens."""
    words = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    words.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    code, of_b = alignment.byte_level_characters(), alignment.piece_bytes(model)
    rows, holders = [], defaultdict(set)
    for n, text in enumerate(texts):
        linked, groups, a, b = Counter(), [], [], []
        if text:
            a = words.encode(" " + text, add_special_tokens=False).ids
            b = model.encode(text)
            sides = [[bytes(code[c] for c in words.id_to_token(i)) for i in a], [of_b[i] for i in b]]
            if {b"".join(s) for s in sides} != {(" " + text).encode()}:
                a, b = [], []
        if a:
            ends = [list(accumulate(map(len, s))) for s in sides]
            both = [0, *sorted(set(ends[0]) & set(ends[1]))]
            for low, high in zip(both, both[1:]):
                x, y = ([i for i, e in zip(ids, side) if low < e <= high] for ids, side in zip((a, b), ends))
                groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
                linked.update((i, j) for i in x for j in y)
        for pair in linked:
            holders[pair].add(n)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((n, len(a), len(b), len(groups), linked, digest))
    best = defaultdict(int)
    for (i, _), docs in holders.items():
        best[i] = max(best[i], len(docs))
    for n, n_a, n_b, n_groups, linked, digest in rows:
        n_best = sum(t for (i, j), t in linked.items() if len(holders[i, j]) == best[i])
        yield n, n_a, n_b, n_groups, sum(linked.values()), n_best, sum(t * len(holders[p]) for p, t in linked.items()), digest


def test_documents_equal_the_plain_version(spark, folder, tmp_path):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links int").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in alignment.run_align_tokens(spark, str(tmp_path), folder).collect()]
    assert sorted(found) == list(plain(TEXTS, folder))


def test_no_documents(spark, folder, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.run_align_tokens(spark, str(tmp_path), folder).count() == 0


def test_few_texts_are_held_at_once(folder):
    files = [open(f"{folder}/{name}", "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = pa.array([b"the end " * 8_000] * 50)
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), texts], ["id", "text"])
    found = list(alignment.aligned_batches(iter([batch]), *alignment._models(*files, "")))
    assert [i for b in found for i in b.column("id").to_pylist()] == list(range(50))
    assert max(b.num_rows for b in found) * 64_000 <= (1 << 20) + 64_000


def test_texts_are_aligned_together(folder, monkeypatch):
    """Many short texts cost one round of array work, and each keeps its own groups and links."""
    files = [open(f"{folder}/{name}", "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    models, calls, find = alignment._models(*files, ""), [], alignment.links
    monkeypatch.setattr(alignment, "links", lambda *given: calls.append(1) or find(*given))

    def aligned(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["id", "text"])
        return [tuple(row.values())[1:] for b in alignment.aligned_batches(iter([batch]), *models) for row in b.to_pylist()]

    # The last but one is deliberately no UTF-8.
    texts = [b"", *((t or "").encode() for t in TEXTS), b"broken \xff text", b""]
    together = aligned(texts)
    assert len(calls) == 1
    assert together == [row for text in texts for row in aligned([text])]
    assert together[-2:] == [(0, 0, 0, "", [])] * 2
    assert aligned([b"", b""]) == [(0, 0, 0, "", [])] * 2


def test_ranks_encode_only_where_they_give_the_same_ids(folder):
    with open(f"{folder}/byte_bpe_50k.json", "rb") as file:
        data = file.read()
    words, split = alignment.ByteLevel(data), alignment.Splitter(alignment.letters_and_digits_unknown_to())
    texts = [" " + text for text in TEXTS if text] + [" " * 5000 + "a", "\n" * 5000, "ab" * 5000]
    by_ranks, words.ranks = words.encode(texts, split), None
    assert by_ranks == words.encode(texts, split) == [e.ids for e in words.model.encode_batch_fast(texts, add_special_tokens=False)]
    for spaces in (" " * alignment.LONG, " " * 1_500_000):
        assert alignment.ByteLevel(data).encode([spaces], split) == [words.model.encode(spaces, add_special_tokens=False).ids]
    # Pairs out of the order of their ids: ranks would join others first.
    other = json.loads(data)
    other["model"]["merges"][:2] = other["model"]["merges"][1::-1]
    other = alignment.ByteLevel(json.dumps(other).encode())
    assert other.ranks is None and alignment.ByteLevel(data).ranks
    assert other.encode(texts, split) == [e.ids for e in other.model.encode_batch_fast(texts, add_special_tokens=False)]
