"""Exact duplicates against a brute-force version, with texts so common that several runs sort them."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from grainline.llm import exact_dedup


def brute_groups(rows):
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = {}
    for i, text in rows:
        groups.setdefault(plain(text), []).append(i)
    return sorted(
        (i, min(groups[plain(text)]), len(groups[plain(text)]), i == min(groups[plain(text)]), hashlib.sha256(plain(text).encode()).hexdigest())
        for i, text in rows
    )


@pytest.mark.parametrize("run_rows", [2000, 7])
def test_groups_match_brute_force(spark, documents, monkeypatch, run_rows):
    monkeypatch.setattr(exact_dedup, "RUN_ROWS", run_rows)
    rng = random.Random(run_rows)
    texts = ["common  text", "common text", "common\ttext", " common text", "été", "", None, "a b", "a b"] + [f"t{i}" for i in range(40)]
    rows = [(i, texts[0] if rng.random() < 0.3 else rng.choice(texts)) for i in rng.sample(range(10**6), 600)]
    got = exact_dedup.duplicate_groups(spark, documents(rows)).collect()
    assert sorted(map(tuple, got)) == brute_groups(rows)


def test_one_of_repeated_ids_stays(spark, documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "RUN_ROWS", 3)
    got = exact_dedup.duplicate_groups(spark, documents([(4, "x")] * 9 + [(None, "x")] * 9 + [(None, "y")] * 9)).collect()
    assert sorted((r.text_sha256, r.keep_id, r.group_size) for r in got if r.kept) == sorted(
        (hashlib.sha256(text.encode()).hexdigest(), keep, size) for text, keep, size in (("x", 4, 18), ("y", None, 9))
    )
