"""Stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)


def left(stage, spark, docs, folder=""):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_one_row_of_a_near_duplicate_group_stays(spark):
    texts = [" ".join(f"{c}{i}" for i in range(40)) for c in "abc"]
    rows = [(5, texts[0]), (5, texts[0]), (7, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2])]
    found = left(corpus_pipeline.drop_near_duplicates, spark, documents(spark, rows))
    assert found == sorted([(5, texts[0]), (None, texts[1]), (5, texts[2])], key=str)


def test_leaks_and_toxic_texts_without_an_id_are_dropped(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    item = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, f"x {item} y"), (None, "clean text"), (3, f"{item} z"), (3, "other text")]
    found = left(corpus_pipeline.drop_leaks, spark, documents(spark, rows), folder)
    assert found == sorted([(None, "clean text"), (3, "other text")], key=str)
    # Made-up texts; "zork" stands for abuse.
    rows = [(i, f"w{i % 7} w{i % 11} " + ("zork" if i % 4 == 0 else "else")) for i in range(400)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = left(corpus_pipeline.drop_poor, spark, documents(spark, [*rows, (None, "w1 w2 zork"), (None, "w1 w2 else")]), folder)
    assert len(found) == 301 and (None, "w1 w2 else") in found and not any("zork" in t for _, t in found)


def test_secrets_are_blacked_out_and_sources_mixed(spark):
    # A made-up password.
    rows = [(1, "password = hunter2hunter2hunter2 end"), (1, "one two three"), (None, None), (3, "")]
    docs = documents(spark, rows)
    found = corpus_pipeline.black_out_secrets(spark, docs, "")
    assert found.columns == docs.columns and found.count() == 4
    assert all("hunter2" not in (r.text or "") and (r.text is None or r.n_chars == len(r.text)) for r in found.collect())
    mixed = corpus_pipeline.mix(spark, docs.withColumnRenamed("lang", "taken"), "")
    assert sorted((r.text or "", r["size"], r.taken) for r in mixed.collect()) == sorted((t or "", n, n) for t, n in [(rows[0][1], 4), (rows[1][1], 3), (None, 0), ("", 0)])


def test_the_whole_pipeline_leaves_clean_texts(spark):
    # Made-up texts; "zork" stands for abuse.
    clean = [" ".join(f"w{(i * 37 + k * k) % 997}" for k in range(60)) for i in range(40)]
    texts = [*clean, clean[0], clean[1] + " zork zork", " ".join(f"q{k}" for k in range(30))]
    for kept in (texts, []):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        documents(spark, list(enumerate(kept))).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1, int("zork" in t)) for i, t in enumerate(kept)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, texts[-1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder)
        assert sorted(r.doc_id for r in found.collect()) == (list(range(40)) if kept else [])


def test_copies_with_row_keys_take_less_room_than_the_documents(spark, tmp_path):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("aeionrst", k=rnd.randint(2, 9))) for _ in range(3000)]
    docs = documents(spark, [(i, " ".join(rnd.choices(words, k=300))) for i in range(1000)]).coalesce(1)
    docs.write.parquet(f"{tmp_path}/plain", compression="snappy")
    keyed = corpus_pipeline.with_row_keys(spark, docs)
    assert keyed.drop(corpus_pipeline.ROW).exceptAll(docs).isEmpty() and keyed.select(corpus_pipeline.ROW).distinct().count() == 1000
    copied = sum(Path(f.removeprefix("file:")).stat().st_size for f in keyed.inputFiles())
    assert copied < 0.8 * sum(f.stat().st_size for f in Path(f"{tmp_path}/plain").glob("*.parquet"))
