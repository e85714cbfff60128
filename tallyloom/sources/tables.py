"""Parquet table reads with declared schemas and lower-case column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.schemas import SCHEMAS


def lower_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (Spark matches names case-insensitively,
    so names differing only by case would otherwise be ambiguous)."""
    return df.toDF(*[c.lower() for c in df.columns])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The scan is lazy: later projections and filters are pruned and pushed into
    the Parquet reader by the optimizer.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return lower_names(reader.parquet(table_path(data_dir, name)))
