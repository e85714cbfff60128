"""Find benchmark items that leaked into documents.

A document is compared in windows of an item's own size. Each window gets a
SimHash fingerprint; with fingerprints cut into one more block than the radius
has bits, two within the radius agree in at least one whole block, so looking
up blocks finds every item within the radius. The exact similarity of the
weighted shingles, each counted as often as it occurs, then decides.

A window that shares no shingle with an item has similarity 0, so windows are
only laid where some shingle of an item occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.simhash import distance, majority_bits, shingle_hashes
from tallyloom.llm.text import text_bytes
from tallyloom.sources.tables import read_table

MATCHES = "id long, item_id long, similarity double, first_word int, words int"


class BlockIndex:
    """Items by the value of each block of their fingerprint."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        edges = np.linspace(0, 64, min(radius, 63) + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.items: list[dict[int, np.ndarray]] = []
        for shift, mask in self.blocks:
            values = (prints >> shift) & mask
            self.items.append({int(v): np.flatnonzero(values == v) for v in np.unique(values)})

    def within(self, mark: np.uint64) -> np.ndarray:
        """All items whose fingerprint differs from ``mark`` in at most ``radius`` bits."""
        none = np.zeros(0, np.int64)
        found = [at.get(int((mark >> s) & m), none) for at, (s, m) in zip(self.items, self.blocks)]
        near = np.unique(np.concatenate(found))
        return near[distance(self.prints[near], mark) <= self.radius]


class Benchmark:
    """Shingles, fingerprints and block index of a set of items."""

    def __init__(self, ids: list[int], texts: list[bytes], shingle_words: int, radius: int):
        # Items shorter than a shingle, by their number of words and their hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        sizes = [len(t.split()) for t in texts]
        for item, text, size in zip(ids, texts, sizes):
            if size < shingle_words:
                self.short.setdefault(size, {}).setdefault(int(shingle_hashes(text, size)[0]), []).append(item)
        ids = [i for i, size in zip(ids, sizes) if size >= shingle_words]
        texts = [t for t, size in zip(texts, sizes) if size >= shingle_words]
        self.ids, self.shingle_words = ids, shingle_words
        hashes = [shingle_hashes(t, shingle_words) for t in texts]
        self.weights = [Counter(h.tolist()) for h in hashes]
        self.sizes = np.array([len(h) for h in hashes], np.int64)
        self.index = BlockIndex(np.array([majority_bits(h) for h in hashes], np.uint64), radius)
        every = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(ids)), self.sizes)
        order = np.argsort(every, kind="stable")
        self.shingles, self.owners = every[order], owner[order]

    def leaks(self, text: bytes, least: float) -> Iterator[tuple[int, float, int, int]]:
        """Each item that some window of the text resembles, with its best window."""
        for size, items in self.short.items():
            marks = shingle_hashes(text, size)
            same, first = np.unique(marks, return_index=True)
            for at in first[np.isin(same, np.array(list(items), np.uint64))].tolist():
                for item in items[int(marks[at])]:
                    yield item, 1.0, at, size
        hashes = shingle_hashes(text, self.shingle_words)
        left = np.searchsorted(self.shingles, hashes)
        hits = np.flatnonzero(self.shingles[np.minimum(left, len(self.shingles) - 1)] == hashes) if len(self.shingles) else []
        if not len(hits):
            return
        starts: dict[int, set[int]] = {}
        ends = np.searchsorted(self.shingles, hashes[hits], side="right")
        for at, a, b in zip(hits.tolist(), left[hits].tolist(), ends.tolist()):
            for size in set(np.minimum(self.sizes[self.owners[a:b]], len(hashes)).tolist()):
                starts.setdefault(size, set()).update(range(max(0, at - size + 1), min(at, len(hashes) - size) + 1))
        best: dict[int, tuple[float, int, int]] = {}
        for size, at in starts.items():
            for start in sorted(at):
                window = hashes[start : start + size]
                near = self.index.within(majority_bits(window))
                near = near[np.minimum(self.sizes[near], len(hashes)) == size]
                if len(near):
                    weights = Counter(window.tolist())
                    for item in near.tolist():
                        same = (weights & self.weights[item]).total()
                        alike = same / (size + self.sizes[item] - same)
                        if alike >= least and alike > best.get(item, (0.0,))[0]:
                            best[item] = (alike, start, size)
        for item, (alike, start, size) in sorted(best.items()):
            yield self.ids[item], float(alike), start, size + self.shingle_words - 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, radius: int = 16, block_items: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and item it contains: ``id``, ``item_id``,
    ``similarity`` of the best window, its ``first_word`` and ``words``.

    ``benchmark`` has ``item_id`` and ``text``. It is shipped to the tasks in
    blocks of at most about ``block_items`` items; a larger one costs one pass
    over ``docs`` per block. Items and documents without words never match, nor
    do items without an id. An item whose copy still has the wanted similarity
    but a fingerprint beyond ``radius`` is missed; at 16 of 64 bits that is
    about one in a hundred at similarity 0.8 and none for plain copies. Items
    of fewer than ``shingle_words`` words are found wherever all their words
    stand in a row.
    """
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long"), text_bytes("text").alias("text"))
    parts = items.count() // block_items + 1
    found = None
    for part in range(parts):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toPandas()
        some = some[some["text"].map(lambda t: bool(t.split())).astype(bool)]
        known = Benchmark(some["item_id"].tolist(), some["text"].tolist(), shingle_words, radius)
        rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
        leaks = rows.mapInPandas(_searcher(docs.sparkSession.sparkContext.broadcast(known), similarity), MATCHES)
        found = leaks if found is None else found.union(leaks)
    return found


def _searcher(known, similarity: float):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in MATCHES.split(", ")]
        for frame in frames:
            rows = [(i, *leak) for i, t in zip(frame["id"], frame["text"]) for leak in known.value.leaks(t, similarity)]
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return search


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
