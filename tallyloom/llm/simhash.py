"""SimHash near-duplicates, found exactly with a vantage-point tree.

A fingerprint has one bit for every bit position that is set in over half of
the text's shingle hashes. Two documents are linked when their fingerprints
differ in few bits, and a group is everything reachable over links.

Two fingerprints within ``radius`` bits agree in all bits of at least one of
``radius + 1`` bands. So for every band there is a vantage-point tree that cuts
the space into shards by the Hamming distance of the band's bits, fitted on a
bounded sample: each fingerprint is sent to one shard a band, however many there
are, and any close pair meets in one of them. The sample only balances the
shards: any tree gives the same links.

Within a shard a second tree splits by the distance of all bits. By the triangle
inequality a neighbour can only lie on the other side when the distance to the
vantage point is within ``radius`` of the split, so only overlapping parts are
searched. A shard reports one link per fingerprint to its local group, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.text import text_bytes
from tallyloom.sources.tables import read_table

SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 of every word shingle of a UTF-8 text, A-Z lower-cased, repeats
    included. A text of fewer words is one shingle; no words give none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n].tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, n)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text; 0 without words."""
    return int(majority_bits(shingle_hashes(text, shingle_words)))


def majority_bits(hashes: np.ndarray) -> np.uint64:
    """The bits set in over half of the 64-bit hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0]


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (the 64 bits as a long) for every row; a null
    text counts as empty."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in frame["text"]), np.uint64, len(frame))
            yield pd.DataFrame({"id": frame["id"], "fingerprint": bits.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


# A tree is a shard number or (vantage point, split distance, near side, far side).
Tree = int | tuple


def split(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray] | None:
    """Vantage point, split distance and near-side mask; None if all points
    are equally far from it."""
    vantage = points[len(points) // 2]
    away = distance(points, vantage)
    cut = int(np.median(away))
    if cut >= away.max():
        cut = int(away.max()) - 1
    near = away <= cut
    return (vantage, cut, near) if near.any() and not near.all() else None


def fit_tree(sample: np.ndarray, shards: int) -> tuple[Tree, int]:
    """A tree with at most ``shards`` leaves, and its number of leaves."""

    def grow(points: np.ndarray, leaves: int, first: int) -> tuple[Tree, int]:
        found = split(points) if leaves > 1 and len(points) > 1 else None
        if not found:
            return first, first + 1
        vantage, cut, near = found
        left, after = grow(points[near], leaves // 2, first)
        right, last = grow(points[~near], leaves - leaves // 2, after)
        return (vantage, cut, left, right), last

    return grow(sample, shards, 0)


def route(tree: Tree, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the positions of its points; equal points share one."""

    def go(node: Tree, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if isinstance(node, int):
            yield node, at
        elif len(at):
            vantage, cut, near, far = node
            inside = distance(points[at], vantage) <= cut
            yield from go(near, at[inside])
            yield from go(far, at[~inside])

    yield from go(tree, np.arange(len(points)))


def bands(count: int) -> list[np.uint64]:
    """Masks that deal the 64 bits into ``count`` runs of about equal length."""
    edges = [64 * i // count for i in range(count + 1)]
    return [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]


class Links:
    """Union-find over positions, fed with whole arrays of pairs."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        root = self.parent[at]
        while not np.array_equal(up := self.parent[root], root):
            root = up
        self.parent[at] = root
        return root

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.roots(a), self.roots(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            self.parent[np.maximum(ra, rb)] = np.minimum(ra, rb)


def link_within(points: np.ndarray, members: np.ndarray, queries: np.ndarray, radius: int, links: Links, leaf: int = 256) -> None:
    """Link every query position to all member positions within ``radius``."""
    if not len(members) or not len(queries):
        return
    found = split(points[members]) if len(members) > leaf else None
    if found:
        vantage, cut, near = found
        away = distance(points[queries], vantage).astype(np.int16)
        link_within(points, members[near], queries[away <= cut + radius], radius, links, leaf)
        link_within(points, members[~near], queries[away > cut - radius], radius, links, leaf)
        return
    rows = max(1, (1 << 20) // len(members))
    for at in range(0, len(queries), rows):
        some = queries[at : at + rows]
        q, m = np.nonzero(distance(points[some][:, None], points[members][None, :]) <= radius)
        links.add(some[q], members[m])


def near_links(points: DataFrame, radius: int, shard_points: int = 20_000, sample_points: int = 50_000) -> DataFrame:
    """Links ``u``, ``v`` that join the distinct fingerprints in ``points``
    within ``radius`` bits into the right groups.

    ``sample_points`` bounds what the driver sees to fit the trees;
    ``shard_points`` is the intended number of fingerprints in a shard.
    """
    shards = max(1, -(-points.count() // shard_points))
    masks, trees = bands(min(radius, 63) + 1) if shards > 1 else [np.uint64(2**64 - 1)], []
    if shards > 1:
        sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_points)
        sample = sample.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
        trees = [fit_tree(sample & mask, shards)[0] for mask in masks]

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for band, (mask, tree) in enumerate(zip(masks, trees or [0])):
                for shard, at in route(tree, bits & mask):
                    yield pd.DataFrame({"shard": band * shards + shard, "fingerprint": bits[at].view(np.int64)})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        bits = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        every = np.arange(len(bits))
        links = Links(len(bits))
        link_within(bits, every, every, radius, links)
        root = links.roots(every)
        linked = root != every
        return pd.DataFrame({"u": bits[linked].view(np.int64), "v": bits[root[linked]].view(np.int64)})

    sent = points.select("fingerprint").mapInPandas(send, "shard int, fingerprint long")
    return sent.groupBy("shard").applyInPandas(search, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint``, ``component`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links of at most ``radius``
    differing bits. Null and word-free texts have fingerprint 0 and link like
    any other. Repeated ids are separate rows, each grouped by its own text;
    null ids are ignored when the smallest is taken, so a group without any id
    has a null component.
    """
    marks = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    points = marks.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    links = connected_components(near_links(points, radius))
    rooted = points.join(links, F.col("fingerprint") == F.col("node"), "left")
    rooted = rooted.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component"))
    groups = rooted.join(names, "root").select("fingerprint", "component")
    return marks.join(groups, "fingerprint").select("id", "fingerprint", "component")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document (three-word shingles, 3 bits)."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
