"""Exactly-once output for Structured Streaming jobs.

Each micro-batch is written by ``foreachBatch`` into a new folder,
``<output>/batch_id=<n>/attempt=<unique>``, and nothing is ever overwritten or
deleted. When the write is complete, a one-row record of the attempt is added
to the table ``<output>.finished``. A crash can leave an attempt with only some
of its files, but then it has no record. The streaming checkpoint marks a batch
as done only after both writes return, so the batch (same input offsets, same
state) is replayed under a new attempt. Readers keep one recorded attempt per
batch: nothing is lost or counted twice.

Three kinds of tables are kept this way:

* appended rows (stateless jobs): the table is the union of all batches;
* complete snapshots (running aggregates): each batch holds the whole current
  table and readers take the newest one;
* per-key replacement (stateful jobs emitting a key's full current rows): a
  key's current rows are those in the newest batch that mentions it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import bounded_broadcast

BATCH = "batch_id"
ATTEMPT = "attempt"
RECORD = f"{BATCH} long, {ATTEMPT} string"


def batch_writer(
    path: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        attempt = "a" + uuid.uuid4().hex
        out.write.mode("errorifexists").parquet(f"{path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
        record = batch.sparkSession.createDataFrame([(batch_id, attempt)], RECORD)
        record.coalesce(1).write.mode("append").parquet(finished_path(path))

    return write


def finished_path(path: str) -> str:
    """Where the records of finished attempts are kept."""
    return f"{path.rstrip('/')}.finished"


def finished_attempts(spark: SparkSession, path: str) -> DataFrame:
    """One finished attempt per batch (finished attempts of a batch are equal)."""
    records = spark.read.schema(RECORD).parquet(finished_path(path))
    return records.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))


def _one_attempt(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Rows of a single finished attempt per batch, only of batches numbered
    below ``before`` if it is given."""
    finished = finished_attempts(spark, path)
    finished = bounded_broadcast(finished if before is None else finished.filter(F.col(BATCH) < before))
    return spark.read.parquet(path).join(finished, [BATCH, ATTEMPT], "left_semi")


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by an appending job."""
    return _one_attempt(spark, path).drop(BATCH, ATTEMPT)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot written by a running aggregate.

    The records of finished attempts name the newest folder; only that one is
    read.
    """
    newest = finished_attempts(spark, path).orderBy(F.desc(BATCH)).first()
    return spark.read.parquet(f"{path}/{BATCH}={newest[BATCH]}/{ATTEMPT}={newest[ATTEMPT]}")


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """For each key, the rows of the newest batch (below ``before``, if given)
    that emitted that key."""
    rows = _one_attempt(spark, path, before)
    newest = rows.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [*keys, BATCH], "left_semi").drop(BATCH, ATTEMPT)


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has processed all input, then
    re-raise any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

