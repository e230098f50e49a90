"""The guarded refresh, the rebuilt store and name suggestions, against plain versions of them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from grainline.plans import checks, guard
from grainline.sources.tables import Tables
from tests.helpers import assert_same_bag, spark_rows


def test_years_must_agree_between_rollups(spark):
    one = spark.createDataFrame([(2025, 5.0), (2025, 5.0), (2026, None), (None, 1.0)], "reporting_year int, yearly_exports double")
    other = spark.createDataFrame([(2025, 10.000001), (2027, 3.0), (None, 2.0)], "reporting_year int, yearly_exports double")
    assert {r[0] for r in guard.unequal_years(one, other).collect()} == {2027, None}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("seed", [1, 2])
def test_suggested_names_match_brute_force(spark, seed):
    rng = random.Random(seed)
    letters = "abcdeé 的😀"
    known = ["".join(rng.choice(letters) for _ in range(rng.randrange(0, 31))) for _ in range(120)] + [None, "Corn", "corn", "Wheat flour"]

    def misspelt(name):  # made-up typing errors
        for _ in range(rng.randrange(0, 7)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", rng.choice(letters)]) + name[at + rng.randrange(2) :]
        return rng.choice([name, name.upper(), f" {name}\t"])

    sheet = [misspelt(rng.choice(known) or "") for _ in range(300)] + [None, "", "  ", "CORN", "Corn", "CORN", "Weat flour"]
    plain = lambda name: name.strip().lower()
    expected = []
    for name in {n for n in sheet if n is not None} - set(known):
        near = []
        for code, other in enumerate(known):
            if other is not None:
                distance = edits(plain(name), plain(other))
                if 5 * distance <= max(len(plain(name)), len(plain(other))):
                    near.append((distance, code, other))
        distance, code, other = min(near, default=(None, None, None))
        expected.append((name, code, other, distance))
    assert sum(r[3] is not None and r[3] > 1 for r in expected) > 20
    got = checks.nearest_names(
        spark.createDataFrame([(n,) for n in sheet], "name string"),
        spark.createDataFrame(list(enumerate(known)), "commodity_code long, commodity_name string"),
    )
    assert_same_bag(spark_rows(got), expected)
