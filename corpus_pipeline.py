"""A corpus made ready for training, from stored documents to packed sequences.

``run(spark, folder)`` applies the stages to the ``documents`` table. Each
stage works on all that the one before it kept, written and read again, so a
lost executor never costs more than the running stage. Null texts pass every
stage as if they were empty; of all empty ones, near-duplicate removal keeps
the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.llm import line_dedup, mixing, packing, queries, simhash
from grainline.session import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not judged toxic."""
    judged = queries.toxicity_model(spark, docs, folder).column("text")
    return docs.where(judged["score"] < queries.TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one has; near copies become empty, and go in the next stage."""
    return line_dedup.drop_repeated_lines(spark, docs, least_left=queries.LEAST_LEFT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(spark, docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out to the target weights of their sources."""
    return mixing.mix_sources(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, placed in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus; every stage's result stays in the shared checkpoint folder."""
    root = workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
