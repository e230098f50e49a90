"""Reports over a row of refresh runs, season pace, pruned store reads and the flow from source to rollups."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from grainline.plans import seasons
from grainline.plans.ingest import RefreshState, flatten_payload_records
from grainline.schemas import SCHEMAS
from tests.helpers import spark_rows

D = dt.datetime
RUNS = [D(2027, 1, day) for day in (1, 8, 9, 20)]
# Made-up bodies of one slice: two records, one, broken off, and withdrawn.
TWO, ONE, BROKEN, NONE = '[{"commodityCode":1},{"commodityCode":1}]', '[{"commodityCode":1}]', '[{"comm', "[]"


def test_season_pace_agrees_with_a_plain_count(spark):
    rows = [(c, year, D(year, month, day), float(year % 7 + month + c))
            for c in (1, 2) for year in (2018, 2020, 2021, 2023, 2024) for month, day in ((1, 4), (2, 28), (3, 2 + year % 5))]
    rows.append((1, 2024, D(2024, 2, 29), 3.0))
    rows.append((3, 2024, D(2024, 5, 2), 0.0))
    got = {(r[0], r[2]): r[3:] for r in spark_rows(seasons.season_pace_of(
        spark.createDataFrame(rows, "commodity_code long, market_year int, week_ending_date timestamp_ntz, tons double")))}
    by_year = defaultdict(list)
    for code, year, week, tons in rows:
        by_year[code, year].append((week, tons))
    expected = {}
    for code, year, week, _ in rows:
        if year != 2024:
            continue
        earlier = []
        for back in range(1, 6):
            leap = (week.month, week.day) == (2, 29) and (year - back) % 4
            until = week.replace(year=year - back, day=28 if leap else week.day) + dt.timedelta(days=3)
            if weeks := by_year.get((code, year - back)):
                earlier.append(sum(tons for w, tons in weeks if w <= until))
        shipped = sum(tons for w, tons in by_year[code, year] if w <= week)
        average = sum(earlier) / len(earlier) if earlier else None
        expected[code, week] = (shipped, average, shipped / average if average else None)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key


def test_keys_that_differ_in_case_keep_their_values(spark, tmp_path):
    body = '[{"weekEndingDate": "a"}, {"weekendingDate": "b"}]'  # made up for the test
    payloads = spark.createDataFrame([(1, 2023, D(2027, 1, 8), body)], SCHEMAS["slice_payloads"])
    flat = flatten_payload_records(spark, payloads, str(tmp_path / "records"))
    assert {tuple(r)[3:] for r in flat.collect()} == {("a", None), (None, "b")}
    assert len({name.lower() for name in flat.columns}) == len(flat.columns)
