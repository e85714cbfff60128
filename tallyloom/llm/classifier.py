"""A quality classifier taught by weak labels.

Several heuristics vote on every text, and human labels vote where there are
any; a heuristic that does not know a text's language abstains.
Expectation-maximisation over the counts of all vote patterns estimates
how often each labeller is right, without knowing the truth, and so how likely
a text is bad. Texts on which that is clear teach a linear scorer over hashed
words, word beginnings and how often these occur, which also finds bad texts
that no heuristic knows. In scripts without spaces, short runs of characters
stand in for words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.text import text_bytes
from tallyloom.sources.tables import read_table

# Words of abuse that the heuristic for insults looks for.
INSULTS = "clown disgusting dumb idiot jerk loser moron pathetic scum stupid trash worthless".split()
# Words that stand in nearly every text of the insults' language.
LANGUAGE = {"the", "The", "and", "of"}
SYMBOLS = "#$%&*|<>"
FAULTS = ("abuse", "markup", "shouting", "repetition")
# Each heuristic and the fault it looks for.
LABELLERS = {
    "insult": ("abuse",), "symbols": ("markup",), "bars": ("markup",),
    "capitals": ("shouting",), "exclaims": ("shouting",), "stutters": ("repetition",),
}
# What people may have marked, where they looked.
PEOPLE = {"poor": ("markup", "shouting", "repetition"), "toxic": ("abuse",)}
FEATURES = 1 << 20
# Characters of a word's beginning that make a feature.
STEM = 4
# A beginning seen this often in a text makes a further feature.
REPEATS = (2, 3)
# Thai to Myanmar, Khmer, kana and Chinese put no spaces between words; every
# run of so many characters counts as a beginning there.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
WINDOWS = (2, 4)


def votes(text: str, lower: str) -> list[int]:
    """How each of the ``LABELLERS`` votes: 1 (bad), 0 (good) or -1 (abstains)."""
    words = text.split()
    tenth = len(words) / 10
    insulted = any(insult in lower for insult in INSULTS)
    return [
        -1 if not insulted and LANGUAGE.isdisjoint(words) else int(insulted),
        int(sum(map(text.count, SYMBOLS)) > tenth),
        int(words.count("|") > tenth),
        int(sum(map(str.isupper, words)) > 5 * tenth),
        int(text.count("!!") > tenth),
        int(sum(map(eq, words, words[1:])) > tenth),
    ]


class Hasher:
    """Feature numbers of a text: its distinct words and word beginnings, the
    beginnings that are repeated, and the heuristics that fired."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, lower: str, found: Sequence[int]) -> np.ndarray:
        words = lower.split()
        starts = Counter([w[:STEM] for w in words])
        for run in [] if lower.isascii() else UNSPACED.findall(lower):
            for size in WINDOWS:
                starts.update([run[i : i + size] for i in range(len(run) - size + 1)])
        marks = {*words, *starts}
        marks |= {f"{least} {start}" for start, n in starts.items() if n > 1 for least in REPEATS if n >= least}
        marks |= {"vote " + name for name, vote in zip(LABELLERS, found) if vote == 1}
        if len(self.known) > 1 << 19:
            self.known.clear()
        out = []
        for mark in marks:
            number = self.known.get(mark)
            if number is None:
                number = zlib.crc32(mark.encode("utf-8", "replace")) % FEATURES
                if len(mark) <= 32:
                    self.known[mark] = number
            out.append(number)
        return np.array(out, np.int32)


def estimate_faults(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for labellers that err independently.

    ``patterns`` has a row per vote pattern and a column per labeller, the
    heuristics before the people: 1 (bad), 0 (good) or -1 (no vote). A text is
    good or has one fault; labellers start out as likely to see their own fault,
    people more so.
    Returns each pattern's probability of any fault, and for good texts and
    each fault (rows) how often each labeller calls such a text bad.
    """
    voted, bad = patterns >= 0, patterns == 1
    claims = [*LABELLERS.values(), *PEOPLE.values()]
    trust = [(0.02, 0.7)] * len(LABELLERS) + [(0.001, 0.95)] * len(PEOPLE)
    start = np.array([[t[fault in c] for c, t in zip(claims, trust)] for fault in ("", *FAULTS)])
    rates = start
    prior = np.array([0.8] + [0.2 / len(FAULTS)] * len(FAULTS))
    for _ in range(rounds):
        chance = np.array([np.log(np.where(bad, r, 1 - r)).sum(axis=1, where=voted) for r in rates])
        chance += np.log(prior)[:, None]
        posterior = np.exp(chance - chance.max(axis=0, initial=-np.inf))
        posterior /= posterior.sum(axis=0)
        shares = posterior * counts
        # One imagined vote at the first rate settles what the votes leave open.
        rates = (shares @ bad + start) / (shares @ voted + 1)
        prior = (shares.sum(axis=1) + 1) / (counts.sum() + len(prior))
    return 1 - posterior[0], rates


def feature_scales(lessons: DataFrame, least: int = 3) -> np.ndarray:
    """How much each feature may say, from ``features`` and ``target`` of texts.

    That is its log odds between bad and good texts, less two standard errors:
    a rare but telling feature gets its full say, while those that may differ by
    chance, or have fewer than ``least`` texts, stay at 0.
    """
    texts, bad = lessons.agg(F.count("target"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    seen = lessons.select(F.explode("features").alias("feature"), "target").groupBy("feature")
    seen = seen.agg(F.count("target").alias("texts"), F.sum("target").alias("bad")).filter(F.col("texts") >= least).toPandas()
    with_bad, with_good = seen["bad"] + 1, seen["texts"] - seen["bad"] + 1
    odds = np.log(with_bad / (bad + 2)) - np.log(with_good / (texts - bad + 2))
    scales = np.zeros(FEATURES)
    scales[seen["feature"].to_numpy(int)] = np.maximum(np.abs(odds) - 2 * np.sqrt(1 / with_bad + 1 / with_good), 0)
    return scales


def fit_linear(rows: Sequence[np.ndarray], target: np.ndarray, scales: np.ndarray, rounds: int = 100, rate: float = 0.3, penalty: float = 3e-4) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression over sets of scaled features by adaptive gradient
    steps. Returns the features used and their weights; the bias comes last, as
    feature number ``FEATURES``. Texts of one kind only are all of that kind, and
    without any texts every text is good."""
    if not len(rows) or target.min() > 0.5 or target.max() < 0.5:
        return np.array([FEATURES]), np.array([9.0 if len(rows) and target.min() > 0.5 else -9.0])
    used = np.flatnonzero(scales)
    telling = [row[scales[row] > 0] for row in rows]
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in telling])
    columns = np.searchsorted(used, np.concatenate(telling)).astype(np.int32)
    scale = np.append(scales[used], 1.0)
    found, squares = np.zeros(len(scale)), np.full(len(scale), 1e-8)
    for _ in range(rounds):
        scaled = found * scale
        score = np.bincount(owner, scaled[columns], len(rows)) + scaled[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) / len(rows)
        slope = np.append(np.bincount(columns, error[owner], len(used)), error.sum()) * scale + penalty * found
        squares += slope**2
        found -= rate * slope / np.sqrt(squares)
    return np.append(used, FEATURES), found * scale


def classify(docs: DataFrame, labels: DataFrame | None = None, sample_docs: int = 25_000, sure: float = 0.95, reject: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 good to 1 bad), ``kept`` for every row of ``docs``.

    ``labels`` (``id``, ``poor``, ``toxic`` booleans) are people's votes; nulls
    are none. Accuracies come from the votes on all texts. The scorer learns
    from about ``sample_docs`` texts, drawn from those that people judged or, if
    there are none, from all; of these it takes the ones that are bad or good
    with a probability of at least ``sure``. Null and empty texts have no
    features, so they score the bias alone. Rows that share an id share its
    votes, and one of them teaches; rows without an id have no votes of people.
    """
    people = list(PEOPLE)
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    judged = 0
    if labels is not None:
        marks = labels.groupBy("id").agg(*[F.max(F.col(p).cast("int")).alias(p) for p in people])
        pool = marks.filter(F.greatest(*people).isNotNull()).select("id").join(ids, "id", "left_semi")
        judged = pool.count()
    share = min(1.0, sample_docs / max(judged or ids.count(), 1))

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for frame in frames:
            texts = [t.decode("utf-8", "replace") for t in frame.pop("text")]
            found = [votes(t, t.lower()) for t in texts]
            frame["votes"] = [sum((vote + 1) * 3**i for i, vote in enumerate(v)) for v in found]
            frame["features"] = [hasher(t.lower(), v) if c else None for t, v, c in zip(texts, found, frame["chosen"])]
            yield frame

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, weights = Hasher(), model.value
        for frame in frames:
            out = []
            for text in frame.pop("text"):
                text = text.decode("utf-8", "replace")
                lower = text.lower()
                out.append(weights[hasher(lower, votes(text, lower))].sum() + weights[-1])
            frame["score"] = 1 / (1 + np.exp(-np.clip(np.array(out, float), -50, 50)))
            yield frame

    text = text_bytes(text_col).alias("text")
    voted = docs.select(F.col(id_col).cast("long").alias("id"), text)
    if judged:
        # At most about ``sample_docs`` ids, whatever the size of the labels.
        part = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40))
        drawn = F.broadcast(pool.filter(part).withColumn("chosen", F.lit(True)))
        voted = voted.join(drawn, "id", "left").fillna(False, ["chosen"])
    else:
        voted = voted.withColumn("chosen", F.rand(7) < share)
    voted = voted.select("id", "chosen", "text").mapInPandas(vote, "id long, chosen boolean, votes int, features array<int>")
    if labels is None:
        voted = voted.withColumns({p: F.lit(-1) for p in people})
    else:
        voted = voted.join(marks, "id", "left").fillna(-1, people)
    voted = voted.checkpoint()
    counted = voted.groupBy("votes", *people).count().toPandas()
    heard = counted["votes"].to_numpy(int)[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    weight, by_people = counted["count"].to_numpy(float), counted[people].max(axis=1).to_numpy() >= 0
    if by_people.any() and not by_people.all():
        # Texts that nobody judged say how heuristics agree, but must not drown the others.
        weight[~by_people] *= min(1.0, weight[by_people].sum() / weight[~by_people].sum())
    counted["bad"], _ = estimate_faults(np.column_stack([heard, counted[people]]), weight)
    clear = counted[np.maximum(counted["bad"], 1 - counted["bad"]) >= sure]
    truth = docs.sparkSession.createDataFrame(clear[["votes", *people, "bad"]], "votes int, poor int, toxic int, target double")
    # Silent heuristics prove little: where people judged texts, only those teach.
    taught = voted.filter("chosen")
    if judged:
        taught = taught.dropDuplicates(["id"])
    lessons = taught.join(F.broadcast(truth), ["votes", *people]).select("features", "target")
    lessons = lessons.checkpoint()
    scales = docs.sparkSession.sparkContext.broadcast(feature_scales(lessons))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        feature, weight = fit_linear(frame["features"].tolist(), frame["target"].to_numpy(float), scales.value)
        return pd.DataFrame({"feature": feature, "weight": weight})

    # One task fits the bounded sample; only the weights reach the driver.
    fitted = lessons.groupBy().applyInPandas(fit, "feature int, weight double").toPandas()
    weights = np.zeros(FEATURES + 1)
    weights[-1] = -9.0
    weights[fitted["feature"].to_numpy(int)] = fitted["weight"]
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    scored = docs.select(F.col(id_col).cast("long").alias("id"), text).mapInPandas(score, "id long, score double")
    return scored.withColumn("kept", F.col("score") < reject)


def people_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that people called poor or toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 0).alias("poor"), (F.col("toxic") == 1).alias("toxic"))


def run_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    found = classify(read_table(spark, data_dir, "documents"), people_labels(spark, data_dir))
    return found.withColumnRenamed("id", "doc_id")
