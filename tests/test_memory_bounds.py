"""Aggregates over many groups: right results, from plans that can spill."""

from __future__ import annotations

import datetime as dt

from helpers import spark_rows

from grainline.plans import analytics
from grainline.schemas import EXPORT_WEEKS

WEEK, FIRST, LATER = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 9), dt.datetime(2020, 2, 6)


def stored(spark, folder, records) -> str:
    """Writes records, made up for the test, as the stored table."""
    rows = [tuple(record.get(field.name) for field in EXPORT_WEEKS.fields) for record in records]
    spark.createDataFrame(rows, EXPORT_WEEKS).write.parquet(f"{folder}/export_weeks.parquet")
    return str(folder)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_destinations_of_many_slices(spark, tmp_path):
    records = [
        {"commodity_code": code, "market_year": 2020, "country_code": country}
        for code in range(300) for country in [None, *range(code % 7)] * 2
    ]
    got = analytics.approx_distinct_destinations(spark, stored(spark, tmp_path, records))
    assert "ObjectHashAggregate" in plan_of(got)  # goes over to sorting when a task has many groups
    assert sorted(spark_rows(got)) == [(code, 2020, float(code % 7)) for code in range(300)]


def test_revisions_with_missing_exports_and_copies(spark, tmp_path):
    key = {"market_year": 2020, "country_code": 1, "week_ending_date": WEEK}
    said = {1: [(FIRST, 5), (FIRST, None), (FIRST, 7), (LATER, 9), (LATER, 9)], 2: [(FIRST, None), (LATER, 3)], 3: [(FIRST, 1), (FIRST, 2)]}
    records = [
        {**key, "commodity_code": code, "data_release_date": release, "weekly_exports": exports}
        for code, releases in said.items() for release, exports in releases
    ]
    got = analytics.revised_records(spark, stored(spark, tmp_path, records))
    assert "SortAggregate" in plan_of(got) and "HashAggregate" not in plan_of(got)
    assert sorted((row.commodity_code, row.versions, row.first_release, row.latest_release, row.weekly_exports_change) for row in got.collect()) == [
        (1, 2, FIRST, LATER, 2), (2, 2, FIRST, LATER, None),
    ]
