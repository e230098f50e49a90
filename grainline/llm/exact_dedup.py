"""Exact duplicates by sorting whole texts.

Texts are dealt into ranges whose borders Spark samples from the data, and
sorted within each range, spilling to disk where they do not fit in memory.
Equal texts then stand side by side, where they are compared in full. A very
common text is sorted in several runs, whose results are put together by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.llm.text import UNEVEN_SPACE_PATTERN
from grainline.operators.joins import bounded_broadcast
from grainline.session import workspace

# Copies of one text that are sorted in one run, about; more are dealt to
# several runs, so that no task has to sort a large part of all rows.
RUN_ROWS = 2_000


def normalised(text: Column | str) -> Column:
    """``text`` with every run of white space as one blank; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE_PATTERN, " ")


def duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when their normalised forms are; null counts as empty. Of
    equal texts the row with the smallest ``doc_id`` is kept: exactly one, also
    among rows that repeat the ``doc_id`` or have none (which come last). Only
    ``doc_id`` and ``text`` are read. Hashes only say how many runs a text may
    need; which texts are equal is decided by the texts.
    """
    root = workspace(spark, "exact-dedup")
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content")).withColumn("print", F.xxhash64("content"))
    common = texts.groupBy("print").agg(F.ceil(F.count("*") / RUN_ROWS).alias("runs")).where("runs > 1")
    common.write.parquet(f"{root}/common")
    common = bounded_broadcast(spark.read.parquet(f"{root}/common"))
    texts = texts.join(common, "print", "left").withColumn("run", F.coalesce(F.pmod(F.xxhash64("doc_id"), "runs"), F.lit(0)))

    run = Window.partitionBy("content", "run").orderBy(F.col("doc_id").asc_nulls_last())
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(run) == 1
    texts.repartitionByRange("content", "run").withColumn("row", F.monotonically_increasing_id()).select(
        "doc_id",
        first.alias("first"),
        F.first("row").over(whole_run).alias("run_id"),
        F.first("doc_id").over(whole_run).alias("smallest"),
        F.count("*").over(whole_run).alias("copies"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(first & F.col("runs").isNotNull(), F.col("content")).alias("shared_text"),
    ).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")

    best = F.min(F.struct(F.col("smallest").isNull(), "smallest", "run_id"))
    together = rows.where("shared_text is not null").groupBy("shared_text").agg(
        best.alias("best"), F.sum("copies").alias("all_copies"), F.collect_list("run_id").alias("runs")
    )
    together = together.select(
        F.explode("runs").alias("run_id"), F.col("best.smallest").alias("keep_id"), F.col("best.run_id").alias("kept_run"), "all_copies"
    )
    in_runs = F.col("kept_run").isNotNull()
    return rows.join(bounded_broadcast(together), "run_id", "left").select(
        "doc_id",
        F.when(in_runs, F.col("keep_id")).otherwise(F.col("smallest")).alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("kept_run") == F.col("run_id"), F.lit(True))).alias("kept"),
        "text_sha256",
    )
