"""The corpus pipeline on small invented documents: what each stage leaves, and that nothing is left of near copies."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from grainline.llm.line_dedup import drop_repeated_lines

CLASHING = ["dropped_id", "repeating_id", "repeated", "text_hash", "size", "copies", "row", "place", "component_id", "source_size"]


def lines(seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("ka lo mi ren sto ver plu".split()) for _ in range(3))
    return [" ".join(word() for _ in range(9)) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Twelve pairs of near copies, some other documents, and odd rows; labels and insults are made up for the test."""
    rows = []
    for i in range(12):
        text = lines(i, 40)
        rows += [(i, "\n".join(text)), (100 + i, "\n".join([*text[:-2], *lines(1000 + i, 2)]))]
    rows += [(200 + i, "\n".join(lines(200 + i, 30)) + (" grumblix snorfle grumblix" if i % 5 == 0 else "")) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "one"), (903, "one")]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit("x"))
    root = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 0, int(200 <= i < 400 and i % 5 == 0)) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages(spark, folder, tmp_path):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    toxic = {i for i in range(200, 400) if i % 5 == 0}
    assert set(left["toxicity"]) == set(range(12)) | set(range(100, 112)) | set(range(200, 400)) - toxic | {900, 901, 902, 903}
    assert len(left["line dedup"]) == len(left["toxicity"])
    unique = set(left["near duplicates"])
    # Nothing is left of the near copies but one empty text for all.
    assert unique - {100} == set(range(12)) | set(range(200, 400)) - toxic | {902}
    mixed = left["source mix"]
    assert set(mixed) <= unique and max(mixed.count(i) for i in unique) == 2
    twice = [i for i in unique if mixed.count(i) == 2]
    assert sum(abs(mixed.index(i) - (len(mixed) - 1 - mixed[::-1].index(i))) > 3 for i in twice) > 0.8 * len(twice)


def test_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert pieces and {r.doc_id for r in pieces} <= set(range(12)) | {100} | set(range(200, 400)) | {902}
    assert os.environ["TOKENIZER_DIR"]


def test_what_little_is_left_goes_too(spark):
    docs = spark.createDataFrame([(1, "a b c d e f\ng h i j k l"), (2, "a b c d e f\ng h i j k l\nm"), (3, "a b c d e f\nnew words here")], "doc_id long, text string")
    kept = lambda share: [r.text for r in drop_repeated_lines(spark, docs, least_left=share).orderBy("doc_id").collect()][1:]
    assert kept(0.0) == ["m", "new words here"] and kept(0.2) == ["", "new words here"]
