"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.session import workspace


def _pointed_at_least(edges: DataFrame) -> DataFrame:
    """Large step: every neighbour above a node is tied to the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _folded_to_least(edges: DataFrame) -> DataFrame:
    """Small step: a node's lower neighbours are tied to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    lower = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.unionByName(least.withColumnRenamed("least", "low"))


def connected_components(spark: SparkSession, links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; the component is its least node.

    Alternates the two star steps until the edges stop changing, which takes a
    number of rounds logarithmic in the longest path. A round's edges are
    written to the shared checkpoint folder, so a lost executor costs one
    round at most and the lineage stays short. Nulls and links of a node with
    itself are ignored; a graph without links gives no rows.
    """
    root = workspace(spark, "components")
    edges = (
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    seen, turn = None, 0
    while True:
        edges.write.parquet(f"{root}/{turn}")
        edges = spark.read.parquet(f"{root}/{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen, turn = state, turn + 1
        edges = _folded_to_least(_pointed_at_least(edges).distinct()).distinct()
