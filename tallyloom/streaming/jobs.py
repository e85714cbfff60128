"""Streaming versions of the monthly flight status, the monthly toy-store
summary, the web-order flattening, the activity runs and users' visits.

Every job reads files from a folder as they arrive (declared schema, no
inference), keeps its progress and state in ``checkpoint`` (a folder under
the shared checkpoint directory on a cluster) and writes through
``sinks.batch_writer``, so a stop and restart neither loses nor double-counts
input. Jobs start with an ``availableNow`` trigger by default: they process
everything present and stop, which suits scheduled runs; pass
``trigger={"processingTime": "1 minute"}`` to keep one running.

State stays bounded by the result size: the aggregates keep one row per
month, and the activity job keeps, per user, the distinct active days (not the
events).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyloom.functions.columns import coalesce_zero
from tallyloom.operators.aggregates import rows, status_counts, with_rates
from tallyloom.plans.flights import STATUS_COUNTS, flights_model
from tallyloom.plans.retail import sales_model
from tallyloom.plans.streaks import activity_streaks
from tallyloom.plans.web_orders import flatten
from tallyloom.sources.schemas import FLIGHTS, TOY_SALES, WEB_ORDERS
from tallyloom.sources.tables import lower_names
from tallyloom.streaming.sinks import batch_writer

AVAILABLE_NOW = {"availableNow": True}


def file_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or glob), read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return lower_names(reader.parquet(source))


# State partitions of a new stream. A stream keeps the number it starts with
# and runs that many tasks a batch, however many shuffles of stored tables use.
STATE_PARTITIONS = 16
# The same for state that is kept per user.
USER_STATE_PARTITIONS = 2000
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def _start(
    df: DataFrame, mode: str, writer, checkpoint: str, trigger: dict | None, name: str,
    state_partitions: int = STATE_PARTITIONS,
):
    conf = df.sparkSession.conf
    usual = conf.get(PARTITIONS_CONF)
    conf.set(PARTITIONS_CONF, min(state_partitions, int(usual)))
    try:
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW))
            .queryName(name)
            .start()
        )
    finally:
        conf.set(PARTITIONS_CONF, usual)


# ---------------------------------------------------------------- flights


def _monthly_rates(counts: DataFrame) -> DataFrame:
    return with_rates(counts, list(STATUS_COUNTS), "total").select(
        "month", "total", "ontime", "delayed", "canceled", "pct_ontime", "pct_delayed", "pct_canceled"
    )


def start_flights_monthly_status(
    spark: SparkSession, source: str, checkpoint: str, output: str,
    trigger: dict | None = None, max_files: int | None = None,
):
    """Running per-month status counts over arriving flight files; each batch
    writes the complete monthly table (read it with ``latest_snapshot``)."""
    stream = file_stream(spark, source, FLIGHTS, max_files)
    counts = status_counts(flights_model(stream), ["month"], "status", STATUS_COUNTS)
    return _start(counts, "complete", batch_writer(output, _monthly_rates), checkpoint, trigger,
                  "flights_monthly_status")


# ---------------------------------------------------------------- toy store


def _monthly_money(df: DataFrame) -> DataFrame:
    return df.select(
        "start_month", "orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("profit_exact").cast("double").alias("profit"),
    )


def start_retail_monthly_summary(
    spark: SparkSession, source: str, products: DataFrame, stores: DataFrame,
    checkpoint: str, output: str, trigger: dict | None = None, max_files: int | None = None,
):
    """Running monthly orders, revenue and profit over arriving sale files.

    Products and stores are static tables joined to the stream. No watermark
    is set, so a late row (an old date arriving after newer ones) still lands
    in its own month; the state holds one row per month.
    """
    stream = file_stream(spark, source, TOY_SALES, max_files)
    model = sales_model(stream, products, stores)
    monthly = model.groupBy("start_month").agg(
        rows().alias("orders"),
        coalesce_zero(F.sum("revenue_exact")).alias("revenue_exact"),
        coalesce_zero(F.sum("profit_exact")).alias("profit_exact"),
    )
    return _start(monthly, "complete", batch_writer(output, _monthly_money), checkpoint, trigger,
                  "retail_monthly_summary")


# ---------------------------------------------------------------- web orders


def start_web_orders_flatten(
    spark: SparkSession, source: str, checkpoint: str, output: str,
    trigger: dict | None = None, max_files: int | None = None,
):
    """Flatten arriving web-order files: line rows go to ``<output>/lines`` and
    orders whose text is not a valid line-item array to
    ``<output>/quarantine``, each batch once."""
    stream = file_stream(spark, source, WEB_ORDERS, max_files)
    write_lines = batch_writer(f"{output}/lines")
    write_quarantine = batch_writer(f"{output}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lines, quarantine = flatten(batch)
            write_lines(lines, batch_id)
            write_quarantine(quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, "append", write, checkpoint, trigger, "web_orders_flatten")


# ---------------------------------------------------------------- activity runs

def active_days(activity: DataFrame) -> DataFrame:
    """Each user's distinct active days, kept current in streaming state.

    ``activity`` is a streaming frame with ``user_id, user_name, date``; rows
    without a user or date are ignored. A user known by several names keeps the
    first in text order.
    """
    known = activity.filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return known.groupBy("user_id").agg(F.min("user_name").alias("user_name"), F.collect_set("date").alias("days"))


def _runs_of_days(users: DataFrame) -> DataFrame:
    return activity_streaks(users.select("user_id", "user_name", F.explode("days").alias("date")))


def start_activity_runs(
    activity: DataFrame, checkpoint: str, output: str, trigger: dict | None = None,
    state_partitions: int = USER_STATE_PARTITIONS,
):
    """Maintain activity runs from a streaming activity frame; read the current
    run table with ``latest_per_key(spark, output, ['user_id'])``. State grows
    with the users, so ``state_partitions`` should too."""
    days = active_days(activity)
    return _start(days, "update", batch_writer(output, _runs_of_days), checkpoint, trigger, "activity_runs",
                  state_partitions)


# ---------------------------------------------------------------- visits

VISIT = "user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, events long, purchases long"
VISIT_STATE = "starts array<long>, ends array<long>, events array<long>, purchases array<long>"


def merge_visits(visits: np.ndarray, gap: int) -> np.ndarray:
    """Join visits that are less than ``gap`` apart. Columns: start, end, events,
    purchases."""
    if not len(visits):
        return visits
    visits = visits[np.argsort(visits[:, 0], kind="stable")]
    ends = np.maximum.accumulate(visits[:, 1])
    first = np.flatnonzero(np.append(True, visits[1:, 0] - ends[:-1] >= gap))
    last = np.append(first[1:], len(visits)) - 1
    sums = np.add.reduceat(visits[:, 2:], first)
    return np.column_stack([visits[first, 0], ends[last], sums])


def visits_of_events(events: pd.DataFrame, gap: int) -> pd.DataFrame:
    """The visits among ``events`` (``user_id``, ``ts``, ``bought``), for all
    users at once: most have few events in a batch."""
    events = events.sort_values(["user_id", "ts"])
    user, at = events["user_id"].to_numpy(), events["ts"].to_numpy("datetime64[us]").astype(np.int64)
    begins = np.append(len(at) > 0, (user[1:] != user[:-1]) | (np.diff(at) >= gap))
    first = np.flatnonzero(begins)
    size = np.diff(first, append=len(at))
    bought = np.diff(np.append(0, np.cumsum(events["bought"].to_numpy(np.int64)))[np.append(first, len(at))])
    return visit_frame(user[first], np.column_stack([at[first], at[first + size - 1], size, bought]))


def start_visits(
    events: DataFrame, checkpoint: str, output: str, gap_hours: float = 6, trigger: dict | None = None,
    state_partitions: int = USER_STATE_PARTITIONS,
):
    """Maintain every user's visits from a streaming frame with ``user_id``, ``ts``
    and ``event_type``; read them with ``latest_per_key(spark, output, ['user_id'])``.

    Events less than ``gap_hours`` apart belong to one visit. An event may come
    late by any time and then extend a visit or join two, so visits never expire;
    the state holds one entry per visit, not per event. Events are joined to
    partial visits before the shuffle, which keeps busy users small.
    """
    gap = int(gap_hours * 3_600_000_000)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield visits_of_events(frame, gap)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.array(state.get if state.exists else [[]] * 4, np.int64).T
        for frame in frames:
            times = [frame[c].to_numpy("datetime64[us]").astype(np.int64) for c in ("visit_start", "visit_end")]
            new = np.column_stack([*times, frame["events"], frame["purchases"]])
            known = merge_visits(np.concatenate([known, new]), gap)
        state.update(tuple(column.tolist() for column in known.T))
        yield visit_frame(key[0], known)

    known = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    visits = known.select("user_id", "ts", bought.alias("bought")).mapInPandas(partial, VISIT)
    merged = visits.groupBy("user_id").applyInPandasWithState(update, VISIT, VISIT_STATE, "update", GroupStateTimeout.NoTimeout)
    return _start(merged, "update", batch_writer(output), checkpoint, trigger, "visits", state_partitions)


def visit_frame(user: int | np.ndarray, visits: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({
        "user_id": np.full(len(visits), user), "visit_start": visits[:, 0].astype("datetime64[us]"),
        "visit_end": visits[:, 1].astype("datetime64[us]"), "events": visits[:, 2], "purchases": visits[:, 3],
    })
