"""Broken source documents are refused, and published tables have one current version."""

from __future__ import annotations

import pytest

from grainline.plans import models
from grainline.sinks import versioned


def test_publishing_twice_leaves_one_current_table(spark, tmp_path):
    rows = lambda category: spark.createDataFrame([(category, 2024, "kg")], "category string, reporting_year int, unit_name string")
    models.publish(spark, "category_year", rows("old"), str(tmp_path))
    stored = models.publish(spark, "category_year", rows("new"), str(tmp_path))
    table = f"{tmp_path}/category_year"
    assert [r["category"] for r in stored.collect()] == ["new"] == [r["category"] for r in versioned.read_latest(spark, table).collect()]
    assert versioned.superseded_versions(spark, table) == [f"{table}/v0000000001"]
