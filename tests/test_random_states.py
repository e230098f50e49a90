"""Incremental refresh on randomly generated states against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute_force as B
from helpers import assert_same_bag, spark_rows

from grainline.plans import ingest

D = dt.datetime
RELEASES = [D(2023, 1, 5, 8, 30), D(2023, 1, 12, 8, 30), D(2023, 1, 19, 8, 30)]


def _ts(d):
    return None if d is None else d.strftime("%Y-%m-%dT%H:%M:%S")


def _record(rng, code, year):
    return {
        "commodityCode": code,
        "countryCode": rng.choice([10, 20, None]),
        "weeklyExports": rng.choice([1, 2.5, None, 300]),
        "weekEndingDate": f"{year}-10-0{rng.randint(1, 9)}T00:00:00",
        "unitId": rng.choice([1, 2, None]),
    }


def _body(rng, code, year):
    kind = rng.choice(["ok", "ok", "ok", "empty", "truncated", "undeclared", "bad_number"])
    records = [_record(rng, code, year) for _ in range(rng.randint(1, 3))]
    if kind == "empty":
        return "[]"
    if kind == "undeclared":
        records[0]["transportMode"] = "sea"
    if kind == "bad_number":
        records[0]["weeklyExports"] = "many"
    text = json.dumps(records)
    return text[: len(text) // 2] if kind == "truncated" else text


def _write(folder, rng):
    """Made-up manifest, ledger, payloads and records for a handful of slices."""
    slices = [(c, y) for c in (1, 2, 3, 4) for y in (2021, 2022)]
    manifest, ledger, payloads, weeks = [], [], [], []
    for c, y in slices:
        for _ in range(rng.choice([0, 1, 1, 2])):
            manifest.append((c, y, f"{y}-09-01T00:00:00", f"{y + 1}-08-31T00:00:00", _ts(rng.choice(RELEASES + [None]))))
        if rng.random() < 0.6:
            ledger.append((c, y, rng.choice(RELEASES + [None])))
        for i in range(rng.choice([0, 1, 1, 2])):
            payloads.append((c, y, D(2027, 1, 8, 6, i * 7 + rng.randint(0, 5)), _body(rng, c, y)))
        for _ in range(rng.randint(0, 3)):
            weeks.append((c, 10, 5, None, 1, 2, 3, 4, 5, 6, D(y, 10, 1), 1, D(y, 10, 8), y))
    manifest.append((None, 2022, None, None, _ts(RELEASES[0])))
    weeks.append((None, 10, 1, 1, 1, 1, 1, 1, 1, 1, D(2022, 10, 1), 1, None, 2022))
    payloads = list({(c, y, f): b for c, y, f, b in payloads}.items())
    tables = {
        "release_dates": (manifest, ["commodity_code", "market_year", "market_year_start", "market_year_end", "release_time_stamp"]),
        "release_ledger": (ledger, ["commodity_code", "market_year", "release_time_stamp"]),
        "slice_payloads": ([(*k, b) for k, b in payloads], ["commodity_code", "market_year", "fetched_at", "body"]),
        "export_weeks": (weeks, ingest.SCHEMAS["export_weeks"].fieldNames()),
    }
    types = {"commodity_code": pa.int64(), "market_year": pa.int32(), "fetched_at": pa.timestamp("us"),
             "release_time_stamp": pa.timestamp("us"), "week_ending_date": pa.timestamp("us"),
             "data_release_date": pa.timestamp("us")}
    for name, (rows, cols) in tables.items():
        schema = []
        for col in cols:
            if name == "release_dates" and col not in ("commodity_code", "market_year"):
                schema.append((col, pa.string()))
            elif col == "body":
                schema.append((col, pa.string()))
            else:
                schema.append((col, types.get(col, pa.int64())))
        data = {col: [r[i] for r in rows] for i, col in enumerate(cols)}
        pq.write_table(pa.table(data, schema=pa.schema(schema)), folder / f"{name}.parquet")


@pytest.mark.parametrize("seed", range(6))
def test_refresh_on_random_states(spark, tmp_path, seed):
    _write(tmp_path, random.Random(seed))
    folder = str(tmp_path)
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-random-refresh"))
    ingest.seed_state(spark, state, [tables.path("export_weeks")], tables["release_ledger"])
    out = ingest.run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    assert_same_bag(spark_rows(out), [(*k, *v) for k, v in B.outcomes(folder).items()], f"outcomes {seed}")
    assert_same_bag(spark_rows(ingest.S.read_store(spark, state.store)), B.refreshed_store(folder), f"store {seed}")
    assert_same_bag(spark_rows(ingest.read_ledger(spark, state)), B.next_ledger(folder), f"ledger {seed}")
