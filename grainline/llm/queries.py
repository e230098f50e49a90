"""The document operators applied to the stored ``documents`` table, with production settings.

Each function takes ``(spark, folder)``; the result covers the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm import (
    collocations, exact_dedup, host_quality, language_id, licenses, line_dedup, mixing, packing, simhash, surrogates, toxicity,
)
from grainline.llm.text import read_documents

SHINGLE_WORDS = 4
MAX_BITS = 4
TOXIC_SCORE = 0.3
# What a text must keep of its characters when repeated lines go, or the rest goes too.
LEAST_LEFT = 0.2


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """A fixed quarter of the documents whose labels are kept for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model learnt from the labels that are not held out."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity.fit(docs, labels.where(~held_out()))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by SimHash: fingerprint and group of every document."""
    return simhash.near_duplicate_groups(spark, read_documents(spark, folder), SHINGLE_WORDS, MAX_BITS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = mixing.mixing_plan(spark, read_documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with personal data replaced.

    The secret key comes from SURROGATE_KEY; without it a new one is made, and
    another run gives other surrogates.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(spark, read_documents(spark, folder), key)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of which documents repeat earlier lines."""
    return line_dedup.repeated_lines(spark, read_documents(spark, folder)).select("doc_id", F.array_sort("repeated").alias("repeated"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_dedup.duplicate_groups(spark, read_documents(spark, folder))


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; its source is its host."""
    judged = host_quality.judge_by_host(spark, read_documents(spark, folder))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "host_rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    docs = read_documents(spark, folder)
    judged = docs.select("doc_id", held_out().alias("held_out"), toxicity_model(spark, docs, folder).column("text").alias("judged"))
    score = F.col("judged.score")
    return judged.select("doc_id", "held_out", score.alias("score"), (score >= TOXIC_SCORE).cast("int").alias("predicted"), "judged.passages")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.pack_documents(read_documents(spark, folder), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.find_licenses(read_documents(spark, folder), licenses.standard_templates(spark))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = read_documents(spark, folder)
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.fit(docs.where(~held_out())).column("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(spark, read_documents(spark, folder))
