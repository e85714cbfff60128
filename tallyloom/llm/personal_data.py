"""Find personal data: strict patterns, and boosted trees for what they miss.

Strict patterns with their own checks (octets, Luhn digits, digit counts) give
spans that always stand. Loose generators propose many more, overlapping spans.
Where a proposal meets a strict span it is a right or a wrong cut of it, which
teaches gradient-boosted trees to tell the two from the span's format and its
surroundings. The trees then judge the proposals that no strict pattern covers,
at a threshold calibrated on examples that were held out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.spans import count_kind, listing
from tallyloom.llm.text import code_point_offsets, text_bytes
from tallyloom.sources.tables import read_table

STRICT = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its start: long runs stay linear.
IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = {
    "number": re.compile(rb"(?<![0-9])[0-9]{7,19}(?![0-9])"),
    "grouped": re.compile(rb"(?<![0-9])\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,6}){1,4}(?![0-9])"),
    "account": re.compile(rb"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Z0-9])"),
    "address": re.compile(rb"[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9.-]{1,64}"),
}
HINTS = re.compile(rb"(?i)phone|tel|call|fax|mobil|card|visa|mail|contact|iban|account|ssn|passport|\bid\b|\bip\b")
CANDIDATES = "id long, kind string, start int, end int, label int, features array<double>"


def digits_of(data: bytes) -> list[int]:
    return [b - 48 for b in data if 48 <= b <= 57]


def luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, found from each @."""
    done, at = 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find(b"@", max(at + 1, done))


def strict_spans(text: bytes) -> list[tuple[str, int, int]]:
    """Checked matches, leftmost and without overlap within a kind."""

    def checked(kind: str, pattern: re.Pattern, fits: Callable[[bytes], bool]) -> list[tuple[str, int, int]]:
        return [(kind, *m.span()) for m in pattern.finditer(text) if fits(m[0])]

    return [
        *(("email", a, b) for a, b in emails(text)),
        *checked("ip", IP, lambda m: all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in m.split(b"."))),
        *checked("card", CARD, lambda m: 16 <= len(d := digits_of(m)) <= 19 and luhn(d)),
        *checked("phone", PHONE, lambda m: 8 <= len(digits_of(m)) <= 15),
    ]


def features(text: bytes, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span = text[start:end]
    digits, groups = digits_of(span), [len(g) for g in re.findall(rb"[0-9]+", span)] or [0]
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    values = (
        len(span), len(digits), len(groups), max(groups), min(groups), span.count(b"."), span.count(b"-"), span.count(b" "),
        b"+" in span, b"(" in span, b"@" in span or b"at" in span, sum(65 <= b <= 90 for b in span),
        bool(digits) and luhn(digits), before.isspace() or not before, after.isspace() or not after,
        before.isdigit() or before in b"+.-(@", after.isdigit() or after in b"-@", HINTS.search(text, max(0, start - 40), start) is not None,
    )
    return [float(v) for v in values]


def candidates(text: bytes) -> Iterator[tuple[str, int, int, int, list[float]]]:
    """``kind, start, end, label, features`` of all spans: strict ones and
    right cuts of them have label 1, what can't be right 0, the rest -1."""
    strict = strict_spans(text)
    sure = {(a, b) for _, a, b in strict}
    for kind, a, b in strict:
        yield kind, a, b, 1, features(text, a, b)
    loose = {(m.span(), kind) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)}
    # Cuts without the first or last group of a strict span are wrong on purpose.
    for a, b in sure:
        inner = [a + m.end() for m in re.finditer(rb"[0-9A-Za-z]+[^0-9A-Za-z]+", text[a:b])]
        loose |= {((inner[0], b), "cut"), ((a, inner[-1] - 1), "cut")} if inner else {((a, (a + b) // 2), "cut")}
    ends = sorted(sure)
    for (a, b), kind in sorted(loose):
        if a < b and (a, b) not in sure:
            # A number as long as a card's that fails its check digit isn't one.
            wrong = 16 <= len(digits_of(text[a:b])) <= 19 or any(x < b and a < y for x, y in ends)
            yield kind, a, b, 0 if wrong else -1, features(text, a, b)


def judge(found: DataFrame, precision: float) -> DataFrame:
    """The undecided candidates that the trees accept."""
    # Many spans look alike: each format is one row that weighs as much as its
    # spans, so that every one of them counts.
    held_out = F.pmod(F.xxhash64("id", "start", "end"), F.lit(4)) == 0
    known = found.filter("label >= 0").groupBy("features", "label", held_out.alias("held_out")).agg(F.count("*").cast("double").alias("n"))
    known = known.sortWithinPartitions("features", "label").withColumn("input", array_to_vector("features")).checkpoint()
    undecided = found.filter("label < 0")
    lessons = known.filter("not held_out")
    if lessons.select("label").distinct().count() < 2:
        return undecided.filter(F.lit(False))
    trees = GBTClassifier(featuresCol="input", labelCol="label", weightCol="n", maxIter=8, maxDepth=3, seed=7).fit(lessons)

    def scored(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("score", F.round(vector_to_array("probability")[1], 3))

    by_score = scored(known.filter("held_out")).groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    curve = by_score.toPandas().sort_values("score", ascending=False)
    good = curve["score"][curve["right"].cumsum() >= precision * curve["n"].cumsum()]
    least = max(float(good.min()), 0.5) if len(good) else 2.0
    return scored(undecided.withColumn("input", array_to_vector("features"))).filter(F.col("score") >= least)


def find_personal_data(docs: DataFrame, precision: float = 0.98, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``strict`` and ``added`` spans (kind, start, end in code points)
    for every row of ``docs``.

    Strict spans never depend on the model. It learns from three quarters of all
    decided candidates and accepts a span where the others reach the wanted
    ``precision``; without examples of both sorts it adds nothing. Added spans
    may overlap each other. Null and empty texts have no spans; rows that
    share an id share the union of their spans.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"], frame["text"]):
                some = list(candidates(text))
                points = code_point_offsets(text, [o for c in some for o in c[1:3]]) if some else []
                rows += [(key, c[0], a, b, *c[3:]) for c, a, b in zip(some, points[::2], points[1::2])]
            if rows:
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in CANDIDATES.split(", ")])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    found = rows.mapInPandas(run, CANDIDATES).checkpoint()
    strict = found.filter(F.col("kind").isin(*STRICT)).withColumn("sort", F.lit("strict"))
    added = judge(found, precision).select(found.columns).withColumn("sort", F.lit("added"))
    span = F.struct("kind", "start", "end")
    lists = [F.collect_set(F.when(F.col("sort") == s, span)).alias(s) for s in ("strict", "added")]
    spans = strict.union(added).groupBy(F.col("id").alias("key")).agg(*lists)
    joined = docs.select(F.col(id_col).cast("long").alias("id")).join(spans, F.col("id").eqNullSafe(F.col("key")), "left")
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>)")
    return joined.select("id", *[F.coalesce(s, none).alias(s) for s in ("strict", "added")])


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and listing of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    found = found.withColumn("every", F.concat("strict", "added"))
    return found.select(
        F.col("id").alias("doc_id"),
        *[count_kind("strict", kind).alias(f"n_{kind}") for kind in STRICT],
        F.sha2(listing("strict", STRICT, by_kind=True), 256).alias("base_sha256"),
        listing("every", [*STRICT, *LOOSE], by_kind=True).alias("spans"),
    )
