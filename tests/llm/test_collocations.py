"""Phrases against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from grainline.llm.collocations import PhraseTrie, collocations, number_words
from grainline.llm.text import Numbering


def brute_collocations(docs, max_words, least, top):
    counts, totals = Counter(), Counter()
    for text, language in docs:
        language = language or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            counts.update((language, tuple(words[i : i + n])) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    phrases = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    rows = {}
    for (language, words), a in phrases.items():
        holds = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(x == language and len(w) > len(words) and 100 * b >= 80 * a and holds(w) for (x, w), b in phrases.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[language, words[:k]], counts[language, words[k:]]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        rows.setdefault(language, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (language, rank, phrase.decode(), -a, left, right, totals[language], -score)
        for language, found in rows.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    ]


def invented(seed):
    rng = random.Random(seed)
    words = ["a", "B", "été", "New", "york", " x", "的", "c\x1fd", "z\x01"]
    said = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randrange(60)))
    docs = [(said(), rng.choice(["en", "en", "fr", None])) for _ in range(150)]
    return docs + [(None, "en"), ("", None), ("...", "de"), (" ".join(["new york city"] * 3000), "en"), ("x y x y x y", "en")] + docs[:20]


def test_phrases_match_brute_force(spark):
    docs = invented(1)
    stored = spark.createDataFrame([(i, t, x, "p", 1) for i, (t, x) in enumerate(docs)], "doc_id long, text string, lang string, phrase string, n long")
    expected = sorted(brute_collocations(docs, 4, 5, 50))
    assert len(expected) > 100
    for per_trie in (10**6, 40):
        got = collocations(spark, stored, least=5, top=50, phrases_per_trie=per_trie)
        assert sorted(map(tuple, got.collect())) == expected
    assert collocations(spark, stored.limit(0)).count() == 0 and collocations(spark, stored, least=10**6).count() == 0


def test_passes_over_the_texts_do_not_grow_with_the_phrases(spark, monkeypatch):
    docs = spark.createDataFrame([(text, language) for text, language in invented(3)], "text string, lang string")
    passes = Counter()
    original = type(docs).mapInPandas

    def counted(self, *args, **kwargs):
        passes[least] += 1
        return original(self, *args, **kwargs)

    monkeypatch.setattr(type(docs), "mapInPandas", counted)
    for least in (30, 3):
        assert collocations(spark, docs, least=least, phrases_per_trie=5).count()
    assert passes[3] == passes[30] < 12


def test_trie_finds_its_phrases_and_no_others():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    phrases = sorted({" ".join(rng.choice(words[: rng.choice([5, 3000])]) for _ in range(rng.randint(1, 4))) for _ in range(5000)})
    trie, numbers = PhraseTrie(phrases), Numbering()
    text = " ".join(rng.choice([*phrases, "other", "."]) for _ in range(3000))
    tokens = text.split(" ")
    found = {(int(i), n) for n, (at, _) in enumerate(trie.matches(number_words([text], numbers), list(numbers)), 1) for i in at}
    known = set(phrases)
    assert found == {(i + 1, n) for i in range(len(tokens)) for n in range(1, 5) if " ".join(tokens[i : i + n]) in known and i + n <= len(tokens)}
    assert np.count_nonzero(trie.ends >= 0) == len(phrases)
