"""Mixing sources to target weights by repeating and thinning out documents.

Sizes are summed per source, the budget is shared out by weight, and the
quotient of the two is the source's repetition rate. Each document is taken
the whole part of the rate times, and once more with a probability equal to
the rest, by a draw that a hash of its id decides. For each source, of several
seeds for the hash the one is used whose sum comes closest to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.llm.text import words_of
from grainline.operators.joins import bounded_broadcast
from grainline.session import workspace

# Seeds tried for each source.
SEEDS = 64


def _ranked_sources(spark: SparkSession, totals: DataFrame, path: str) -> DataFrame:
    """Source totals with their place (from 0) in code-point order, null last.

    Sources are sorted over all tasks; only each task's count of sources is
    summed up in one place.
    """
    in_order = F.col("source").asc_nulls_last()
    totals.repartitionByRange(in_order).withColumn("slot", F.spark_partition_id()).write.parquet(path)
    sources = spark.read.parquet(path)
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = sources.groupBy("slot").agg(F.count("*").alias("n"))
    slots = slots.select("slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("slot").orderBy(in_order)) - 1
    return sources.withColumn("place", place).join(slots, "slot").withColumn("place", F.col("place") + F.col("before"))


def source_targets(
    spark: SparkSession, sized: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: float
) -> DataFrame:
    """``(source, source_size, target)`` for rows of ``(source, size)``.

    Sources take the ``weights`` in turn, in code-point order with null last,
    and share ``budget_share`` times all sizes by them. A target stops at
    ``max_repeats`` times its source's size; what is over goes to the others by
    weight, until none is above its limit.
    """
    root = workspace(spark, "mixing")
    totals = sized.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size")
    )
    turn = F.array(*[F.lit(float(w)) for w in weights])[F.pmod("place", F.lit(len(weights))).cast("int")]
    limits = _ranked_sources(spark, totals, f"{root}/totals").select(
        "source", "source_size", turn.alias("weight"), (F.col("source_size") * max_repeats).alias("limit")
    )
    limits.write.parquet(f"{root}/limits")
    limits = spark.read.parquet(f"{root}/limits")
    left = (limits.agg(F.sum("source_size")).first()[0] or 0) * float(budget_share)
    # A source whose limit is below its share at some level stays there at every higher level.
    level = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * level
        at_limit, open_weight = limits.agg(
            F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        higher = (left - (at_limit or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return limits.select(
        "source", "source_size", F.least("limit", F.col("weight") * level).alias("target")
    )


def _drawn(seed: int, number: Column, part: Column) -> Column:
    """Whether a document gets the copy that ``part`` of its source's documents get."""
    return F.pmod(F.xxhash64(F.lit(seed), number, "doc_id", "size"), F.lit(1 << 30)) / float(1 << 30) < part


def repetition_rates(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with each source's repetition rate (``whole`` and ``part``) and the ``number`` of its seed.

    All seeds are tried in one pass over the sizes; each source gets the one
    that brings its sum closest to the target.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.select(
        F.col("source").alias("rated"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")
    )
    drawn = [F.coalesce(F.sum(F.when(_drawn(seed, F.lit(i), F.col("part")), F.col("size"))), F.lit(0)) for i in range(SEEDS)]
    wanted = F.first(F.col("part") * F.col("source_size"))
    misses = F.array(*[F.struct(F.abs(total - wanted).alias("miss"), F.lit(i).alias("number")) for i, total in enumerate(drawn)])
    tried = sized.join(bounded_broadcast(rates), F.col("source").eqNullSafe(F.col("rated")))
    chosen = tried.groupBy(F.col("source").alias("seeded")).agg(F.array_min(misses)["number"].alias("number"))
    return rates.join(chosen, F.col("rated").eqNullSafe(F.col("seeded"))).drop("seeded")


def with_copies(sized: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, the times each row is taken.

    Every draw is decided by a hash of the document's id, its size and the
    source's seed, so it comes out alike in every run.
    """
    copies = F.col("whole") + _drawn(seed, F.col("number"), F.col("part")).cast("int")
    joined = sized.join(bounded_broadcast(rates), F.col("source").eqNullSafe(F.col("rated")))
    return joined.withColumn("copies", copies.cast("int")).drop("rated", "whole", "part", "number")


def _size() -> Column:
    return F.size(words_of(F.col("text"))).cast("long").alias("size")


def _sizes_and_rates(
    spark: SparkSession, docs: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    root = workspace(spark, "mixing")
    docs.select("doc_id", "source", _size()).write.parquet(f"{root}/sizes")
    sized = spark.read.parquet(f"{root}/sizes")
    repetition_rates(sized, source_targets(spark, sized, weights, budget_share, max_repeats), seed).write.parquet(f"{root}/rates")
    return sized, spark.read.parquet(f"{root}/rates")


def mixing_plan(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    Size is the number of words. A null or blank text has size 0 and a null
    source is a source of its own. Rows with the same id and size are drawn alike.
    Other columns are not read.
    """
    sized, rates = _sizes_and_rates(spark, docs, weights, budget_share, max_repeats, seed)
    return with_copies(sized, rates, seed).select("doc_id", "size", "source_size", "target", "copies")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, with all its columns.

    The same documents are taken as in :func:`mixing_plan` with the same
    settings. They come in random order, so that sources are mixed throughout
    and the copies of a document lie apart.
    """
    _, rates = _sizes_and_rates(spark, docs, weights, budget_share, max_repeats, seed)
    rows = docs.select("doc_id", "source", _size(), F.struct("*").alias("row"))
    taken = with_copies(rows, rates, seed).where("copies > 0")
    copies = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed), "copy", "row.doc_id", "row.text")
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select(*[F.col("row")[name].alias(name) for name in docs.columns])
