"""Mix sources to target weights by drawing fixed-length token blocks.

Each source's documents are laid end to end and cut into blocks of equal
length. A source gets as many output slots as its target has blocks; every slot
draws its output shard at random, so the counts of a source over the shards are
multinomial while its total stays on target. The n-th slot of a source takes
the block that a pseudorandom permutation of the source's block numbers puts
there: a pass uses every block once before any block comes again.

Everything is a DataFrame expression: sizes, offsets, draws and permutations
come from hashes, so reruns and repeated tasks give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.text import WORD_PATTERN
from tallyloom.operators.joins import bounded_broadcast
from tallyloom.sources.tables import read_table

# Rounds of the swap-or-not shuffle behind the block permutation.
SHUFFLE_ROUNDS = 16
# Output slots generated by one row before they are spread over tasks.
SLOT_CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``source``, ``source_no``, ``source_size``, ``target`` per source.

    ``weights`` repeat over the sources in code-point order, null last. Targets
    share all words by weight; none exceeds ``max_repeats`` times its source,
    and what is cut off is shared again by weight among the others. The table
    has one row per source, so its windows run over few rows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("source_no", F.row_number().over(by_name) - 1)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    per = per.withColumn("weight", F.element_at(listed, (F.col("source_no") % len(weights) + 1).cast("int")))
    per = per.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    per = per.withColumn("room", F.col("most") / F.col("weight"))
    # Filling in order of room: what each source would get if all before it were full.
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    per = per.withColumn("level", left / F.sum("weight").over(rest))
    per = per.withColumn("level", F.max("level").over(everything))
    return per.select("source", "source_no", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Position of ``index`` in a pseudorandom permutation of ``0..size-1``.

    Each round pairs the numbers up by a keyed reflection and swaps a pair or
    not by a keyed bit, which is a bijection for any size.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        coin = F.xxhash64(turn, F.greatest(x, other), *key).bitwiseAND(F.lit(1))
        return F.when(coin == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(0), F.lit(SHUFFLE_ROUNDS - 1)), index, swap)


def laid_out(sizes: DataFrame, bucket_rows: int = 2_000) -> DataFrame:
    """``sizes`` with ``start``, the document's word offset in its source, and
    ``bucket``, ``place``, which number the rows of a source.

    Running totals are taken inside hashed buckets and then over the bucket
    totals, so a source that holds most rows is still spread over many tasks.
    """
    buckets = sizes.count() // bucket_rows + 1
    rows = sizes.withColumn("bucket", F.pmod(F.xxhash64("id", "size"), F.lit(buckets)))
    inside = Window.partitionBy("source_no", "bucket").orderBy("id", "size")
    rows = rows.withColumn("place", F.row_number().over(inside)).withColumn(
        "start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    over = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    bases = sizes.withColumn("bucket", F.pmod(F.xxhash64("id", "size"), F.lit(buckets))).groupBy("source_no", "bucket")
    bases = bases.agg(F.sum("size").alias("words")).withColumn("base", F.sum("words").over(over) - F.col("words"))
    placed = rows.join(bases.drop("words"), ["source_no", "bucket"])
    return placed.withColumn("start", F.col("start") + F.col("base")).drop("base")


def output_slots(targets: DataFrame, block_words: int, shard_slots: int = 4096) -> DataFrame:
    """``source_no``, ``block``, ``shard``, ``slot``: which block each output
    slot takes and the output shard it was drawn into."""
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - passes * F.col("source_size")) / block_words)
    plan = targets.filter("source_size > 0").withColumn("blocks", blocks)
    plan = plan.withColumn("slots", (passes * F.col("blocks") + F.least(rest, F.col("blocks"))).cast("long"))
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots)
    plan = plan.withColumn("shards", shards).filter("slots > 0").select("source_no", "blocks", "slots", "shards")
    chunks = plan.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOT_CHUNK})")))
    words = targets.agg(F.sum("target")).first()[0] or 0
    chunks = chunks.repartition(int(words / block_words / SLOT_CHUNK) + 1, "source_no", "chunk")
    last = f"least(slots, (chunk + 1) * {SLOT_CHUNK}) - 1"
    slots = chunks.withColumn("slot", F.explode(F.expr(f"sequence(chunk * {SLOT_CHUNK}, {last})")))
    turn = F.expr("slot div blocks")
    return slots.select(
        "source_no",
        permuted(F.expr("slot % blocks"), F.col("blocks"), F.col("source_no"), turn).alias("block"),
        F.pmod(F.xxhash64("source_no", "slot"), F.col("shards")).alias("shard"),
        "slot",
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    max_repeats: float = 3,
    block_words: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The mix as two tables.

    The first lists every row of ``docs`` once (``id``, ``size`` in words,
    ``source``, ``source_size``, ``target``, ``taken`` words with repeats).
    The second is the mix itself: one row per document piece (``shard``,
    ``slot``, ``source``, ``id``, ``first_word``, ``words``).

    Null texts have size 0 and are never taken; null sources are one source,
    last in order; repeated rows count as documents of their own.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes, weights, max_repeats).checkpoint()
    named = bounded_broadcast(targets.withColumnRenamed("source", "name"))
    rows = laid_out(sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    spread = f"if(size > 0, sequence(start div {block_words}, (start + size - 1) div {block_words}), array())"
    pieces = rows.withColumn("block", F.explode_outer(F.expr(spread)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.withColumn("first_word", begin - F.col("start")).withColumn("words", end - begin)
    drawn = pieces.join(output_slots(targets, block_words).hint("merge"), ["source_no", "block"], "left")
    taken = F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("words"))), F.lit(0))
    same = [F.first(c).alias(c) for c in ("id", "size", "source", "source_size", "target")]
    per_row = drawn.groupBy("source_no", "bucket", "place").agg(*same, taken.alias("taken"))
    mix = drawn.filter("slot is not null").select("shard", "slot", "source", "id", "first_word", "words")
    return per_row.drop("source_no", "bucket", "place"), mix


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of all documents takes from each of them."""
    return mixed_documents(read_table(spark, data_dir, "documents"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``size``, ``source_size``, ``target``, ``taken`` in the 5:2:1 mix."""
    taken, _ = mix_sources(docs, weights=(5, 2, 1), max_repeats=3, block_words=64, id_col=id_col)
    return taken.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")
