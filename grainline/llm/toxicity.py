"""Toxic passages by maximum-scoring segments of token log-odds.

Words and beginnings of words get the log-odds of standing in a toxic against
a clean labelled document, held back by a Dirichlet prior. A linear scan over
a text finds every passage whose summed score cannot be raised by lengthening
or shortening it. How high such sums rise by chance follows an extreme-value
law whose rate comes from the clean documents; it turns a passage's score into
the number of equally high ones expected by chance, and the passages of a
document into the probability that it is toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.llm.text import ship_by_value

# Beginnings of words that count as tokens beside the whole word: inflected
# and compound words share them.
STEM_LENGTHS = (4, 5, 6, 7)
# Documents' worth of prior evidence that a token is as common among toxic as among clean documents.
PRIOR_DOCUMENTS = 20.0
# Least log-odds of a token that counts: in large corpora tokens that are
# hardly more common in toxic documents are also sure to be so. Chosen by
# cross-validation on training documents alone.
LEAST_LOG_ODDS = 1.5
# What a word without a score takes from a passage, at least; more where clean
# text has so many scores that their sum would go on rising.
GAP_COST = 0.02
# A text is searched as if it had so many words at least.
LEAST_WORDS = 20
REMEMBERED_WORDS = 400_000

_LETTERS = re.compile(r"[^\W\d_]+")

JUDGEMENT_SCHEMA = "score double, words long, passages array<struct<first: long, words: long, log_rarity: double>>"


def tokens_of(word: str) -> list[str]:
    """The tokens of a lower-case word of letters: the word, marked as whole, and its beginnings."""
    return [f"{word}$", *[word[:n] for n in STEM_LENGTHS if len(word) >= n]]


def words_in(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


class WordScores(dict):
    """Scores of words as they stand in a text: of their most telling token, 0 for most words."""

    def __init__(self, tokens: dict[str, tuple[float, float]]):
        super().__init__()
        self.tokens = tokens

    def __missing__(self, word: bytes) -> float:
        found = [self.tokens[t] for run in _LETTERS.findall(word.decode()) for t in tokens_of(run) if t in self.tokens]
        score = max(found)[1] if found else 0.0
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = score
        return score


def maximal_segments(scored: list[tuple[int, float]], gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, end, score)``, in linear time.

    ``scored`` lists the positions with positive scores, in order; every other
    position costs ``gap_cost``. A segment is maximal if no shorter or longer
    one that overlaps it scores more.
    """
    open_segments: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    total, reached = 0.0, 0
    for at, score in scored:
        before = total - gap_cost * (at - reached)
        total, reached = before + score, at + 1
        first, end, low, high = at, at + 1, before, total
        while True:
            k = len(open_segments) - 1
            while k >= 0 and open_segments[k][2] >= low:
                k -= 1
            if k < 0 or open_segments[k][3] >= high:
                open_segments.append((first, end, low, high))
                break
            first, low = open_segments[k][0], open_segments[k][2]
            del open_segments[k:]
    return [(first, end, high - low) for first, end, low, high in open_segments]


def _token_counts(batches):
    """Batches of ``(text, toxic)`` to ``(token, toxic, documents)``."""
    from collections import Counter

    for docs in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(docs["text"], docs["toxic"]):
            words = {run for word in set(words_in(text)) for run in _LETTERS.findall(word.decode())}
            counts[toxic].update({token for word in words for token in tokens_of(word)})
        for toxic, found in counts.items():
            yield pd.DataFrame({"token": list(found), "toxic": toxic, "documents": list(found.values())})


class ToxicityModel:
    """Token scores and the extreme-value rate, learnt from labelled documents."""

    def __init__(self, tokens: dict[str, tuple[float, float]], rate: float, gap_cost: float, toxic_share: float):
        self.tokens, self.rate, self.gap_cost, self.toxic_share = tokens, rate, gap_cost, toxic_share

    def judge(self, text: str | None, scores: WordScores) -> tuple[float, int, list[tuple[int, int, float]]]:
        """The probability of being toxic, the number of words, and the passages that chance would not explain."""
        words = words_in(text)
        scored = [(i, score) for i, score in enumerate([scores[word] for word in words]) if score]
        expected = math.log(max(len(words), LEAST_WORDS))
        rarity = [(first, end - first, self.rate * score - expected) for first, end, score in maximal_segments(scored, self.gap_cost)]
        passages = [p for p in rarity if p[2] > 0]
        evidence = sum(p[2] for p in passages) if passages else max((p[2] for p in rarity), default=-expected)
        odds = math.log(self.toxic_share / (1 - self.toxic_share)) + evidence
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))), len(words), passages

    def column(self, text: Column | str) -> Column:
        """``(score, words, passages)`` of a text; passages are counted in words from 0."""
        model = self

        def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            scores = WordScores(model.tokens)
            for texts in batches:
                found = [model.judge(text, scores) for text in texts]
                passages = [[{"first": a, "words": n, "log_rarity": r} for a, n, r in p] for *_, p in found]
                yield pd.DataFrame({"score": [f[0] for f in found], "words": [f[1] for f in found], "passages": passages})

        return F.pandas_udf(judged, JUDGEMENT_SCHEMA)(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    max_tokens: int = 50_000,
    least_z: float = 4.0,
) -> ToxicityModel:
    """Learn from the ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most ``max_documents`` labelled documents are read, chosen by a hash of
    their id. Of the tokens whose log-odds lie ``least_z`` standard deviations
    above zero, the ``max_tokens`` surest are kept, which bounds the model.
    Labels that are null or of unknown documents are passed over; without any,
    every text gets the same low score per length.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_documents)
    )
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
    totals = {row["toxic"]: row["n"] for row in training.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 5)
    if not toxic or not clean:
        return ToxicityModel({}, 1.0, GAP_COST, share)

    counts = training.mapInPandas(_token_counts, "token string, toxic int, documents long").groupBy("token").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("documents")).otherwise(0)).alias("t"),
        F.sum(F.when(F.col("toxic") == 0, F.col("documents")).otherwise(0)).alias("c"),
    )
    prior = PRIOR_DOCUMENTS * (F.col("t") + F.col("c")) / (toxic + clean) + 0.01
    in_toxic, in_clean = F.col("t") + F.col("prior"), F.col("c") + F.col("prior")
    rest = lambda documents, found: F.greatest(F.lit(documents + PRIOR_DOCUMENTS) - found, F.lit(0.01))
    log_odds = F.log(in_toxic / rest(toxic, in_toxic)) - F.log(in_clean / rest(clean, in_clean))
    best = (
        counts.where("t > 1").withColumn("prior", prior).withColumns({"score": log_odds, "error": F.sqrt(1 / in_toxic + 1 / in_clean)})
        .withColumn("z", F.col("score") / F.col("error"))
        .where((F.col("z") >= least_z) & (F.col("score") >= LEAST_LOG_ODDS))
        .orderBy(F.desc("z"), "token")
        .limit(max_tokens)
    )
    tokens = {row["token"]: (row["z"], row["score"]) for row in best.collect()}
    return ToxicityModel(tokens, *_rate_and_gap_cost(training.where("toxic = 0"), tokens), share)


def _rate_and_gap_cost(clean: DataFrame, tokens: dict[str, tuple[float, float]]) -> tuple[float, float]:
    """The rate at which high scores become rare in clean text, and the cost of a word without a score.

    It is the positive solution of ``sum(p(s) * exp(rate * s)) = 1`` over the
    scores s of single words, including the cost of a word without one.
    """

    def histogram(batches):
        scores = WordScores(tokens)
        for docs in batches:
            found = pd.Series([round(scores[word], 1) for text in docs["text"] for word in words_in(text)], dtype=float)
            counts = found.value_counts()
            yield pd.DataFrame({"score": counts.index.astype(float), "words": counts.to_numpy()})

    rows = clean.select("text").mapInPandas(histogram, "score double, words long").groupBy("score").agg(F.sum("words").alias("words")).collect()
    total = sum(row["words"] for row in rows) or 1
    scored = {row["score"]: row["words"] / total for row in rows if row["score"]}
    if not scored:
        return 1.0, GAP_COST
    gap_cost = max(GAP_COST, 2 * sum(score * chance for score, chance in scored.items()))
    chances = [*scored.items(), (-gap_cost, 1 - sum(scored.values()))]
    low, high = 0.0, 5.0
    for _ in range(60):
        rate = (low + high) / 2
        above = sum(chance * math.exp(rate * score) for score, chance in chances) > 1
        low, high = (low, rate) if above else (rate, high)
    return low, gap_cost


ship_by_value(__name__)
