"""Token totals kept by signed batches equal a fresh count."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import token_counts
from tallyloom.llm.token_counts import KEYS, commit_batch, count_tokens, totals

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    return f"{folder}/byte_bpe_50k.tiktoken"


def test_batches_add_up(spark, vocabulary):
    texts = ["one two three", "Äpfel und Birnen", None, "", "x" * 5000, "one two three"]
    docs = spark.createDataFrame([(i, t, "en", "a" if i % 2 else None) for i, t in enumerate(texts)], DOCS)
    counted = count_tokens(docs, vocabulary)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert totals(spark, store).count() == 0
    signed = lambda rows, sign: rows.withColumn("sign", F.lit(sign))
    assert commit_batch(signed(counted, 1), store, "load")
    assert not commit_batch(signed(counted, 1), store, "load")
    # What a writer that died before its commit has left is not read.
    signed(counted, 1).groupBy(*KEYS).agg(F.sum("sign").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(
        f"{store}/deltas/attempt=lost"
    )
    gone = counted.filter("doc_id in (1, 4)")
    revised = counted.filter("doc_id = 3")
    commit_batch(signed(gone, -1).union(signed(revised, -1)).union(signed(revised.withColumn("tokens", F.lit(9)), 1)), store, "change")
    left = counted.withColumn("tokens", F.when(F.col("doc_id") == 3, 9).otherwise(F.col("tokens"))).filter("doc_id not in (1, 4)")
    want = left.groupBy(*KEYS).agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens"))
    assert sorted(map(str, totals(spark, store).collect())) == sorted(map(str, want.collect()))


def test_failed_and_doubled_commits_count_once(spark, monkeypatch):
    rows = [(1, "a", "en", "t", 5), (1, "a", "en", "t", 7)]
    changes = spark.createDataFrame(rows, "sign int, source string, lang string, tokenizer string, tokens long")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A commit that died while it was written leaves only a temporary file.
    os.makedirs(f"{store}/commits/_temporary/0")
    assert commit_batch(changes, store, "load")
    # A second writer that looked before the first had committed.
    with monkeypatch.context() as patch:
        patch.setattr(token_counts, "_committed", lambda spark, store: spark.createDataFrame([], token_counts.COMMITS))
        assert commit_batch(changes, store, "load")
    assert [tuple(r) for r in totals(spark, store).collect()] == [("a", "en", "t", 2, 12)]
