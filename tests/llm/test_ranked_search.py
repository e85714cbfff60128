"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tallyloom.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    total, length = len(bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * total // length
            score = 0
            for t in terms(text):
                if t in bag:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                    score += weight * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score:
                scored.append((-score, i is None, i, score))
        out += [(item, n, i, score) for n, (_, _, i, score) in enumerate(sorted(scored)[:top], 1)]
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_search_equals_scoring_everything(spark):
    rnd = random.Random(6)
    pool = ["Apple", "apple", "pear", "plum", "FIG", "straße", "東京", "x1", "a", "the", "É", "é"]
    texts = [rnd.choice(" ,-\n").join(rnd.choices(pool, k=rnd.randint(0, 12))) for _ in range(150)]
    texts += ["apple pear plum"] * 40 + [None, "", "...", "apple " * 3000, "fig fig"]
    rnd.shuffle(texts)
    docs = [(None if i == 7 else i // 2 if i > 190 else i, t) for i, t in enumerate(texts)]
    items = [(1, "apple pear, plum"), (2, "fig FIG straße unseen"), (2, "fig FIG straße unseen"), (3, None), (None, "the É"), (5, "nothing known")]
    left = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, id int, terms int")
    right = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    want = sorted(plain(docs, items, 10), key=str)
    assert rows(search(left, right)) == want
    assert rows(search(left, right, block_bytes=20)) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "apple")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "apple")], "item_id long, text string")
    assert rows(search(docs.limit(0), items)) == []
    assert rows(search(docs, items.limit(0))) == []
    assert [r[:3] for r in rows(search(docs, items))] == [(1, 1, 1)]
