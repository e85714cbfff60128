"""Quality rules on whole texts, with repetition measured on a suffix array.

Words that are neighbours in suffix order share the longest prefixes, so the
common prefix with either neighbour is the longest repeat that starts at a
word. These repeats, the intervals of the prefix array, are united into covered
spans; a text fails when too much of it is covered or when one repeat is long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.suffixes import common_prefixes, suffix_ranks
from tallyloom.llm.text import CONTINUATION, slices, text_bytes
from tallyloom.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """What a text may show and still be kept."""

    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30
    max_longest_repeat: int = 50


def repeated_spans(texts: list[list[bytes]], repeat_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words covered by repeats of at least ``repeat_words``
    words inside that text, and the longest repeat."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    covered, longest = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if not lengths.sum():
        return covered, longest
    words, _ = pd.factorize(np.array([w for t in texts for w in t], dtype=object))
    owner = np.repeat(np.arange(len(texts)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    order, levels = suffix_ranks(owner * (words.max() + 1) + words, ends)
    probe = levels[min(len(levels) - 1, int(repeat_words).bit_length() - 1)]
    near = np.flatnonzero(probe[order[1:]] == probe[order[:-1]])
    a, b = order[near], order[near + 1]
    shared = common_prefixes(a, b, levels)
    long = shared >= repeat_words
    a, b, shared = a[long], b[long], shared[long]
    reach = np.zeros(len(words) + 1, np.int64)
    for start in (a, b):
        np.maximum.at(reach, start, shared)
        np.maximum.at(longest, owner[start], shared)
    starts = np.flatnonzero(reach)
    edge = np.bincount(starts, minlength=len(reach)) - np.bincount(starts + reach[starts], minlength=len(reach))
    return np.bincount(owner, np.cumsum(edge)[:-1] > 0, len(texts)).astype(np.int64), longest


def measure(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """Words, code points in words, symbols, and lines equal to an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    chars = len(text.translate(None, WHITE_SPACE + CONTINUATION))
    return len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))


def quality_report(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its measures and the verdict ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeated; such
    texts are never kept. Null texts are empty and fail. Repeated rows are
    judged alike.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            texts = [t.split() for t in frame["text"]]
            out = pd.DataFrame(
                [measure(t, w) for t, w in zip(frame["text"], texts)],
                columns=["n_words", "word_chars", "n_symbols", "n_dup_lines"],
            )
            out.insert(0, "id", frame["id"])
            out["n_repeat_words"], out["longest_repeat"] = repeated_spans(texts, limits.repeat_words)
            yield out

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    found = rows.mapInPandas(run, "id long, " + ", ".join(f"{m} long" for m in measures))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    fits = F.col("longest_repeat") <= limits.max_longest_repeat
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & fits)


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
