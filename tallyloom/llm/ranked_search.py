"""The documents that match each item best, by words.

Rare words count more, further occurrences of a word count less and less, and
long documents need more of them. Only words that stand in some item matter, so
a document is reduced to how often each of these occurs. Documents that agree in
that and in their length class have the same scores for all items: they are
grouped (by hash, then by comparing the whole vectors), scored once, and only the
best groups are opened again.

Each task keeps the best groups of every item; nothing else is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.text import slices, text_bytes
from tallyloom.session import fresh_dir
from tallyloom.sources.tables import read_table

# ASCII letters and digits and all other characters beyond ASCII make terms; only A-Z is lower-cased.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
VECTOR = ["m", "terms", "times"]
# Stands for a missing document id, so that it comes last.
LAST = 2**63 - 1


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order, with repeats."""
    return text.translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n`` (terms with repeats), and the numbers and counts of those
    terms that ``vocabulary`` has, as aligned arrays ``terms`` and ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for frame in slices(frames):
            words = [terms_of(text) for text in frame["text"]]
            found = [sorted((t, n) for t, n in Counter(map(number, w)).items() if t is not None) for w in words]
            yield pd.DataFrame({
                "id": frame["id"], "n": [len(w) for w in words],
                "terms": [[t for t, _ in f] for f in found], "times": [[n for _, n in f] for f in found],
            })

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, n long, terms array<int>, times array<long>")


def term_weights(vectors: DataFrame, docs: int, size: int) -> np.ndarray:
    """The weight of each of ``size`` terms, from how many of ``docs`` documents hold it."""
    held = np.zeros(size, np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)


def best_groups(groups: DataFrame, items: list[dict[int, int]], weights: np.ndarray, top: int) -> DataFrame:
    """For each item (its terms with their repeats) the ``top`` groups of every
    task: ``item``, ``score``, ``first`` and the group's vector."""
    wanted = [(np.array(list(i), np.int64), np.array(list(i.values()), np.int64)) for i in items]
    shared = groups.sparkSession.sparkContext.broadcast((wanted, weights))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, weights = shared.value
        best = pd.DataFrame({"item": [], "score": []})
        least = np.ones(len(wanted), np.int64)
        width = max(1, (1 << 22) // max(len(weights), len(wanted), 1))
        for frame in frames:
            for at in range(0, len(frame), width):
                some = frame.iloc[at : at + width].reset_index(drop=True)
                row = np.repeat(np.arange(len(some)), some["terms"].str.len())
                term, times = (np.concatenate(some[c].to_list()).astype(np.int64) for c in ("terms", "times"))
                said = np.zeros((len(weights), len(some)), np.int64)
                said[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * some["m"].to_numpy()[row]))
                scores = np.array([repeats @ said[terms] for terms, repeats in wanted])
                item, place = np.nonzero(scores >= least[:, None])
                if len(item):
                    new = some.iloc[place].assign(item=item, score=scores[item, place])
                    best = pd.concat([best, new]) if len(best) else new
                    best = best.sort_values(["item", "score", "first"], ascending=[True, False, True])
                    best = best[best.groupby("item").cumcount() < top]
                    full = best.groupby("item")["score"].agg(["size", "min"])
                    full = full[full["size"] == top]
                    least[full.index.to_numpy(int)] = full["min"]
        if len(best):
            yield best[["item", "score", "first", *VECTOR]]

    return groups.mapInPandas(run, "item int, score long, first long, m long, terms array<int>, times array<long>")


def first_rows(rows: DataFrame, by: str, order: list, top: int) -> DataFrame:
    """The first ``top`` rows of each ``by``, numbered by ``rank``. Spark cuts
    each task's rows to ``top`` before it shuffles them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).filter(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents with a score above 0 for every row of ``items``:
    ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Equal scores are ranked by ascending document id, rows without an id last.
    Null and word-free texts match nothing. Repeated items are answered one by
    one, and so are repeated documents; other columns are left out, whatever
    their names. Items are searched in blocks of about ``block_bytes`` of text,
    which bounds what is broadcast; each block reads the documents once. A long
    text takes memory in proportion to its length.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).alias("item_id"), text_bytes(item_text_col).alias("text")).checkpoint()
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))).checkpoint()
    found = None
    for block in range(blocks):
        part = _search_block(spark, docs, asked.filter(F.col("block") == block).collect(), top, asked.schema["item_id"].dataType, id_col, text_col)
        found = part if found is None else found.union(part)
    return found


def _search_block(spark: SparkSession, docs: DataFrame, asked: list, top: int, kind, id_col: str, text_col: str) -> DataFrame:
    words = [Counter(terms_of(bytes(row["text"]))) for row in asked]
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*words)))}
    folder = fresh_dir(spark, "term-vectors")
    term_vectors(docs, vocabulary, id_col, text_col).filter("n > 0").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    total, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = term_weights(vectors, total, len(vocabulary))
    share = F.expr(f"(75 * n * {total}L) div {max(length, 1)}L")
    vectors = vectors.filter(F.size("terms") > 0).select(F.coalesce("id", F.lit(LAST)).alias("id"), (25 + share).alias("m"), "terms", "times")

    groups = vectors.groupBy(*VECTOR).agg(F.min("id").alias("first"))
    numbered = [{vocabulary[t]: n for t, n in w.items()} for w in words]
    # A document among the first ``top`` lies in one of the first ``top`` groups.
    best = first_rows(best_groups(groups, numbered, weights, top), "item", [F.desc("score"), "first"], top).drop("rank").checkpoint()
    chosen = best.select(*VECTOR).distinct().withColumn("group", F.monotonically_increasing_id()).checkpoint()
    # At most ``top`` groups an item, and of each no more than ``top`` members.
    chosen = F.broadcast(chosen)
    members = first_rows(vectors.join(chosen, VECTOR).select("group", "id"), "group", ["id"], top).drop("rank")
    opened = best.join(chosen, VECTOR).select("item", "score", "group").join(members, "group")
    names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(asked)], f"item int, item_id {kind.simpleString()}")
    ranked = first_rows(opened, "item", [F.desc("score"), "id"], top).join(F.broadcast(names), "item")
    doc_id = F.when(F.col("id") != LAST, F.col("id"))
    return ranked.select("item_id", "rank", doc_id.alias("doc_id"), "score")


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
