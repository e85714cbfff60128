"""Session construction and shared-folder helpers.

Jobs that write tables or keep streaming progress need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library reads it from the session and never invents a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for large inputs on a cluster. Shuffles start with many partitions
# and adaptive execution coalesces them to about the advisory size, so one
# setting serves both a daily slice and a full history; skewed join partitions
# are split; scans are cut into 512 MB splits.
CLUSTER_CONF = {
    **DEFAULT_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app_name: str = "tallyloom", extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session for a cluster, using ``CLUSTER_CONF`` plus ``extra_conf``.

    The master, executors and ``spark.checkpoint.dir`` come from the
    submitting environment; the library only reads the shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def local_session(
    app_name: str = "tallyloom",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local-mode session with the settings the library is tuned for.

    ``checkpoint_dir`` is applied only when the environment has not already
    named one, so a cluster's shared folder always wins.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder from ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or keep "
            "streaming progress need a folder shared by all executors"
        )
    return value


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/tallyloom/{name}/{uuid.uuid4().hex}"


def write_tables(tables: dict, out_dir: str, parallel: int = 4) -> None:
    """Write independent result tables as Parquet under ``out_dir/<name>``.

    Each write is its own Spark job; they are submitted from a few driver
    threads so small summary jobs run side by side instead of leaving
    executors idle between them. The first failure is re-raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(df.write.parquet, f"{out_dir}/{name}") for name, df in tables.items()]
        for f in futures:
            f.result()
