"""The language of a text by error-correcting output codes.

Every language has a codeword. For each bit, one binary classifier over hashed
letter n-grams tells the languages whose bit is set from those where it is
not. The nearest codeword, with each bit weighing what its classifier would
lose by being wrong, is the language; two nearly as near make it ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.llm.text import Numbering, in_slices, ship_by_value

UNKNOWN_LANGUAGE = "und"
# Bytes in an n-gram. They are hashed into so many buckets, which bounds the model.
GRAM_BYTES = (1, 2, 3, 4)
BUCKET_BITS = 16
# How common an n-gram counts as beside what was seen of it.
PRIOR_SHARE = 1e-6
# Codewords of so many bits at most list every way to part the languages in two.
ALL_PARTINGS = 63
# What the mean log-odds of a text's n-grams weigh, and the n-grams without any
# that are added to them, so that a few letters never make a text sure.
MEAN_WEIGHT = 4.0
NEUTRAL_GRAMS = 10
# A runner-up that loses less than so much more makes a text ambiguous.
CLEAR_LOSS = 1.0
LANGUAGES_AT_ONCE = 16

PREDICTION_SCHEMA = "lang string, score double, ambiguous boolean"


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language: every parting of few languages in two, or random halves of many."""
    if languages < 2:
        return np.ones((languages, 1), np.int8)
    if 2 ** (languages - 1) - 1 <= ALL_PARTINGS:
        return np.array([bits for bits in product((1, -1), repeat=languages) if bits[0] == 1][1:], np.int8).T
    rng = np.random.default_rng(0)
    halves = np.where(np.arange(languages) % 2, 1, -1).astype(np.int8)
    return np.array([rng.permutation(halves) for _ in range(max(ALL_PARTINGS, 12 * languages.bit_length()))]).T


def number_words(text: str | None, numbers: Numbering) -> np.ndarray:
    words = (text or "").lower().split()
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all n-grams of ``words``, the word of each, and which words have letters.

    Everything but letters counts as a blank, and a blank stands before and after each word.
    """
    letters = [w if w.isalpha() else "".join(c if c.isalpha() else " " for c in w) for w in words]
    padded = [f" {w} ".encode() for w in letters]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    raw, word = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint64), np.repeat(np.arange(len(words)), lengths)
    code, buckets, owners = np.zeros(len(raw), np.uint64), [], []
    for n in range(1, max(GRAM_BYTES) + 1):
        code = code[: len(raw) - n + 1] << np.uint64(8) | raw[n - 1 :]
        whole = np.flatnonzero(word[: len(code)] == word[n - 1 :])
        if n in GRAM_BYTES:
            mixed = (code[whole] + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            owners.append(word[whole])
    return np.concatenate(buckets), np.concatenate(owners), np.array([not w.isspace() and w != "" for w in letters], bool)


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of ``(lang, text)`` to ``(lang, bucket, n)``."""
    totals: dict[str, np.ndarray] = {}

    def results():
        for language, found in totals.items():
            seen = np.flatnonzero(found)
            yield pd.DataFrame({"lang": language, "bucket": seen, "n": found[seen]})
        totals.clear()

    for docs in (part for batch in batches for part in in_slices(batch, batch["text"])):
        for language, texts in docs.groupby("lang")["text"]:
            numbers = Numbering()
            counts = np.bincount(np.concatenate([number_words(text, numbers) for text in texts]))
            if numbers:
                buckets, word, _ = letter_grams(list(numbers))
                found = np.bincount(buckets, weights=counts[word], minlength=1 << BUCKET_BITS).astype(np.int64)
                totals[language] = totals.get(language, 0) + found
            if len(totals) >= LANGUAGES_AT_ONCE:
                yield from results()
    yield from results()


class LanguageModel:
    """The codeword of each language, and the log-odds that each bucket gives to each bit."""

    def __init__(self, languages: list[str], codes: np.ndarray, odds: np.ndarray):
        self.languages, self.codes, self.odds = np.array([*languages, UNKNOWN_LANGUAGE], object), codes, odds

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang, score, ambiguous`` of each text; the unknown language and 0 without letters."""
        numbers = Numbering()
        words = [number_words(text, numbers) for text in texts]
        language, score, close = np.full(len(words), len(self.languages) - 1), np.zeros(len(words)), np.zeros(len(words), bool)
        if numbers and len(self.codes):
            buckets, word, lettered = letter_grams(list(numbers))
            evidence = np.array([np.bincount(word, weights=bit[buckets], minlength=len(numbers)) for bit in self.odds]).T
            grams = np.bincount(word, minlength=len(numbers))
            for i, own in enumerate(words):
                if lettered[own].any():
                    bits = MEAN_WEIGHT * evidence[own].sum(axis=0) / (grams[own].sum() + NEUTRAL_GRAMS)
                    loss = np.logaddexp(0, -self.codes * bits).sum(axis=1)
                    likely = np.exp(loss.min() - loss)
                    language[i], score[i] = loss.argmin(), 1 / likely.sum()
                    close[i] = (loss < loss.min() + CLEAR_LOSS).sum() > 1
        return pd.DataFrame({"lang": self.languages[language], "score": score, "ambiguous": close})

    def column(self, text: Column | str) -> Column:
        """:meth:`predict` as a column."""
        return F.pandas_udf(self.predict_batches, PREDICTION_SCHEMA)(text)

    def predict_batches(self, batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([self.predict(part) for part in in_slices(texts, texts)])


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from all ``docs`` (``text``, ``lang``) with a language.

    Each language counts the same, however much text it has. Null texts are
    empty; a language without any letter-bearing or other word is not learnt.
    Without any language every text gets the unknown one.
    """
    known = docs.where("lang is not null").select("lang", "text")
    counts = known.mapInPandas(_gram_counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    try:
        totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        languages = sorted(totals)
        codes = codewords(len(languages))
        share = F.element_at(F.create_map(*[F.lit(x) for item in (totals or {"": 1}).items() for x in item]), F.col("lang"))

        def log_odds(bit: np.ndarray) -> Column:
            side = lambda sign: [language for language, code in zip(languages, bit) if code == sign]
            mean = lambda own: F.sum(F.when(F.col("lang").isin(own), F.col("n") / share).otherwise(0)) / max(1, len(own))
            return F.log((mean(side(1)) + PRIOR_SHARE) / (mean(side(-1)) + PRIOR_SHARE))

        rows = counts.groupBy("bucket").agg(F.array(*[log_odds(bit) for bit in codes.T]).alias("odds")).collect() if totals else []
    finally:
        counts.unpersist()
    odds = np.zeros((codes.shape[1], 1 << BUCKET_BITS), np.float32)
    for row in rows:
        odds[:, row["bucket"]] = row["odds"]
    return LanguageModel(languages, codes, odds)


ship_by_value(__name__)
