"""Secret scans that read only the texts a rule can match.

Each rule's regular expression is turned into a Boolean query of trigrams that
every match must contain. Texts are indexed in segments: for the trigrams of
all queries, a segment's postings say which of its texts hold them. A rule then
runs only on the texts its query leaves over; a rule without mandatory trigrams
runs on all of them. Segments are built where the rows are, so nothing is
shuffled and memory follows the segment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.spans import SPANS, count_kind, listing
from tallyloom.llm.text import code_point_offsets, slices, text_bytes
from tallyloom.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern`` whose ``group`` has at
    least ``min_length`` bytes. Patterns see UTF-8 and stay within ASCII."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
ADDED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("github_pat", r"github_pat_[A-Za-z0-9_]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]*+:[^\s/:@]{3,}+@"),
)
RULES = BASE_RULES + ADDED_RULES

# All alternatives of a clause's trigram sets; a match satisfies every clause.
Clause = list[frozenset[bytes]]
# Longest list of strings that a part of a pattern is spelled out to.
MAX_STRINGS = 64


def trigrams(text: str) -> frozenset[bytes]:
    data = text.lower().encode()
    return frozenset(data[i : i + 3] for i in range(len(data) - 2))


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses of lower-cased trigrams that every text with a match satisfies;
    none if the pattern has no mandatory trigram."""
    strings, clauses = _required(regex_parser.parse(pattern))
    return clauses + _clause(strings)


def _clause(strings: set[str] | None) -> list[Clause]:
    sets = [trigrams(s) for s in strings or {""}]
    return [sets] if all(sets) else []


def _required(items) -> tuple[set[str] | None, list[Clause]]:
    """The strings a part matches if they are few, or else clauses for it."""
    now, clauses, exact = {""}, [], True
    for kind, value in items:
        strings, more = _one(kind, value)
        clauses += more
        if strings is not None and len(now) * len(strings) <= MAX_STRINGS:
            now = {a + b for a in now for b in strings}
            continue
        clauses += _clause(now)
        now, exact = strings or {""}, False
    return (now, clauses) if exact else (None, clauses + _clause(now))


def _one(kind, value) -> tuple[set[str] | None, list[Clause]]:
    if kind is op.LITERAL:
        return {chr(value)}, []
    if kind is op.AT:
        return {""}, []
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}, []
    if kind is op.SUBPATTERN:
        return _required(value[3])
    if kind is op.BRANCH:
        parts = [_required(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), []
        each = [clauses + _clause(strings) for strings, clauses in parts]
        return None, [[s for clauses in each for s in clauses[0]]] if all(each) else []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, part = value
        strings, clauses = _required(part)
        if strings is not None and most == 1:
            return strings | ({""} if least == 0 else set()), []
        return None, clauses + _clause(strings) if least else []
    return None, []


class Segment:
    """Postings of the wanted trigrams over a run of texts, letters folded to lower case."""

    def __init__(self, texts: Sequence[bytes], numbers: dict[bytes, int], table: np.ndarray):
        self.numbers = numbers
        self.has = np.zeros((len(numbers), len(texts)), bool)
        data = np.frombuffer(b"\0".join(texts).lower(), np.uint8).astype(np.int32)
        if len(data) > 2:
            found = table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
            at = np.flatnonzero(found >= 0)
            ends = np.cumsum([len(t) + 1 for t in texts])
            self.has[found[at], np.searchsorted(ends, at, side="right")] = True

    def candidates(self, query: list[Clause]) -> np.ndarray:
        """Positions of the texts that satisfy every clause."""
        left = np.ones(self.has.shape[1], bool)
        for clause in query:
            left &= np.logical_or.reduce([self.has[[self.numbers[t] for t in every]].all(axis=0) for every in clause])
        return np.flatnonzero(left)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``id``, ``spans`` (kind, start, end in code points) for every row of
    ``docs``, with the columns named in ``keep`` (none of them ``id`` or ``spans``).

    Matches of one rule never overlap; those of different rules may. Null and
    empty texts have no spans.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted({t for query in queries for clause in query for every in clause for t in every})
    numbers = {t: i for i, t in enumerate(wanted)}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        table = np.full(1 << 24, -1, np.int16)
        for trigram, number in numbers.items():
            table[int.from_bytes(trigram, "big")] = number
        for frame in slices(frames, "__text"):
            texts = frame.pop("__text").tolist()
            segment = Segment(texts, numbers, table)
            found: list[list[dict]] = [[] for _ in texts]
            for rule, pattern, query in zip(rules, patterns, queries):
                for i in segment.candidates(query):
                    matches = [m for m in pattern.finditer(texts[i]) if len(m[rule.group]) >= rule.min_length]
                    offsets = code_point_offsets(texts[i], [o for m in matches for o in m.span()]) if matches else []
                    found[i] += [{"kind": rule.kind, "start": a, "end": b} for a, b in zip(offsets[::2], offsets[1::2])]
            frame["spans"] = found
            yield frame

    rows = docs.select(F.col(id_col).alias("id"), *keep, text_bytes(text_col).alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(run, f"{kept}, spans {SPANS}")


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; overlapping
    secrets share one mark. Other columns and null texts stay as they are."""
    # Numbered names, as the columns of ``docs`` may clash with those of the spans.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    column = numbered.columns[[c.lower() for c in docs.columns].index(text_col.lower())]
    found = find_secrets(numbered.withColumn("none", F.lit(0)), rules, "none", column, numbered.columns)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("a"), s["end"].alias("b"))))
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def copy(done, span):
        gap = F.substring(column, done["at"] + 1, F.greatest(span["a"] - done["at"], F.lit(0)))
        text = F.when(span["a"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], span["b"]).alias("at"))

    clean = F.aggregate(ordered, nothing, copy, lambda d: F.concat(d["text"], F.substr(column, d["at"] + 1)))
    found = found.withColumn(column, F.when(F.size("spans") > 0, clean).otherwise(F.col(column)))
    return found.select(numbered.columns).toDF(*docs.columns)


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and listing of the secrets in every document."""
    base = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        *[count_kind("spans", kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listing("spans", base), 256).alias("base_sha256"),
        listing("spans", [rule.kind for rule in RULES]).alias("spans"),
    )
