"""Prepare a training corpus: drop poor and toxic texts, near-duplicates and
benchmark leaks, black out secrets, and draw the final mix of sources.

Each stage reads what the one before it wrote and, but for the last, returns
documents with all their columns.

Stages that drop documents tell rows apart by a key of their own, not by
``doc_id``: rows that share an id, or have none, are judged one by one. Null
texts count as empty ones, which are near-duplicates of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import classifier, decontamination, mixing, secrets, simhash
from tallyloom.session import fresh_dir
from tallyloom.sources.tables import read_table


# Column that holds the key of a row within a stage.
ROW = "__row"


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row, written once so that all later reads
    and repeated tasks see the same keys. The copy stays until the corpus is
    done, so it is packed more tightly than usual."""
    folder = fresh_dir(spark, "keyed")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    return spark.read.parquet(folder)


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is no ``id`` of ``found``, without their keys."""
    return docs.join(found.select(F.col("id").alias(ROW)), ROW, "left_anti").drop(ROW)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    docs = with_row_keys(spark, docs)
    labels = classifier.people_labels(spark, sf_dir).withColumnRenamed("id", "doc_id")
    labels = docs.select(F.col(ROW).alias("id"), "doc_id").join(labels, "doc_id").drop("doc_id")
    return without(docs, classifier.classify(docs, labels, id_col=ROW).filter("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: that with the smallest id,
    or any one of several such rows. Null ids come last."""
    docs = with_row_keys(spark, docs)
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=3, id_col=ROW).select("id", "component")
    groups = groups.join(docs.select(F.col(ROW).alias("id"), "doc_id"), "id").checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "id")).alias("first")
    kept = groups.groupBy("component").agg(first).select("first.id")
    return without(docs, groups.join(kept, "id", "left_anti"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    docs = with_row_keys(spark, docs)
    return without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), id_col=ROW))


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``taken``: how many of a document's ``size`` words the
    mix of sources uses, repeats counted. Incoming columns of these names, or named
    ``source_size`` or ``target``, are replaced."""
    docs = with_row_keys(spark, docs.drop("size", "source_size", "target", "taken"))
    return docs.join(mixing.mixed_documents(docs, id_col=ROW), ROW).drop(ROW)


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", black_out_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
