"""Language prediction on held-out texts in languages made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from grainline.llm import language_id

SYLLABLES = {
    "aa": "ka lo mi ren sto ver plu".split(), "bb": "schu mer ten ung ver lich".split(), "cc": "été ou ai que eaux le".split(),
    "dd": "ка то не ра ми".split(), "ee": "ción la os que el mi".split(),
}


def said(language, seed, words):
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)) + "."


def rows(seeds, words):
    return [(language, said(language, i, words)) for language in SYLLABLES for i in seeds]


def test_held_out_texts(spark):
    learnt = rows(range(60), 30) + rows(range(300, 301), 9000) + [("aa", None), ("bb", ""), (None, said("aa", 1, 9))] + 200 * [("aa", said("aa", 7, 40))]
    model = language_id.fit(spark.createDataFrame(learnt, "lang string, text string"))
    unseen = rows(range(100, 160), 12)
    odd = [(None, None), (None, ""), (None, " 12, 3! \n")]
    docs = spark.createDataFrame(unseen + odd, "lang string, text string").select("lang", "text", model.column("text").alias("found"))
    got = [(r.lang, r.text, *r.found) for r in docs.collect()]
    right = [lang == found and 0 < score <= 1 for lang, _, found, score, _ in got if lang]
    assert sum(right) >= 0.99 * len(unseen)
    assert all(g[2:] == ("und", 0.0, False) for g in got if g[0] is None)
    mixed = model.predict(pd.Series(["Que!", said("aa", 5, 20)]))  # two of the languages have the word
    assert mixed["ambiguous"].tolist() == [True, False] and mixed["score"][0] < 0.9 < mixed["score"][1]


def test_without_languages(spark):
    nothing = spark.createDataFrame([(None, "some text")], "lang string, text string")
    assert nothing.select(language_id.fit(nothing).column("text").alias("f")).first().f.lang == "und"
    single = nothing.select(F.lit("xx").alias("lang"), "text")
    assert single.select(language_id.fit(single).column("text").alias("f")).first().f[:2] == ("xx", 1.0)


def test_codewords_lie_apart():
    for languages in (2, 4, 6, 30, 180):
        codes = language_id.codewords(languages).astype(int)
        distance = (codes.shape[1] - codes @ codes.T) // 2 + 10**6 * np.eye(languages, dtype=int)
        assert distance.min() >= codes.shape[1] // 4 and (abs(codes.sum(axis=0)) < languages).all()
