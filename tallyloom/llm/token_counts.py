"""Token totals that are kept up to date by signed changes.

Every batch of changes is summed into one small row per source, language and
tokenizer version and added to a store. Totals are the sum of all committed
batches, so inserts, deletes and recounts never touch older rows. A batch is
committed under its own name once: repeating it after a failure changes
nothing, and what an unfinished attempt left behind is never read.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where byte-level BPE vocabularies of this family split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string"
DELTAS = "source string, lang string, tokenizer string, docs long, tokens long"
# Largest vocabulary file, in bytes, that is sent to every executor.
MAX_VOCABULARY = 64 << 20


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file."""
    lines = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def count_tokens(docs: DataFrame, vocabulary: str, version: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with ``tokenizer`` (the version, by default
    the vocabulary's file name) and ``tokens``. Null texts have 0 tokens.

    ``vocabulary`` is a ``.tiktoken`` rank file that the driver can open; its
    content travels to the executors.
    """
    if os.path.getsize(vocabulary) > MAX_VOCABULARY:
        raise ValueError(f"{vocabulary} is larger than {MAX_VOCABULARY} bytes")
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoding(ranks.value).encode_ordinary
        for frame in frames:
            frame["tokens"] = [len(encode(t)) for t in frame.pop("__text")]
            yield frame

    keep = [c for c in docs.columns if c.lower() not in (text_col.lower(), "tokens", "tokenizer")]
    rows = docs.select(*keep, F.coalesce(text_col, F.lit("")).alias("__text"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    name = version or os.path.splitext(os.path.basename(vocabulary))[0]
    return rows.mapInPandas(run, f"{kept}tokens long").withColumn("tokenizer", F.lit(name))


def _committed(spark: SparkSession, store: str) -> DataFrame:
    """One attempt of every committed batch, also if several writers committed it."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{store}/commits")
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMITS)


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals in the folder ``store``.

    ``changes`` has ``sign``, ``source``, ``lang``, ``tokenizer``, ``tokens``:
    sign 1 adds a document's count, -1 takes an earlier count back, and a
    revised count is one row of each. Returns False, and changes nothing, if
    ``batch`` is already committed. A batch that failed at any point can be
    committed again, and of two writers that commit it at once one is counted.
    """
    spark = changes.sparkSession
    if not _committed(spark, store).filter(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(
        F.sum(F.col("sign").cast("long")).alias("docs"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )
    sums.write.parquet(f"{store}/deltas/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``docs``, ``tokens`` over all
    committed batches; null sources and languages are groups of their own and
    groups without documents left are gone."""
    commits = _committed(spark, store)
    if commits.isEmpty():
        return spark.createDataFrame([], DELTAS)
    deltas = spark.read.schema(f"{DELTAS}, attempt string").parquet(f"{store}/deltas")
    summed = deltas.join(commits, "attempt", "left_semi").groupBy(*KEYS).agg(
        F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    return summed.filter("docs != 0 or tokens != 0")
