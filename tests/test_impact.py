"""Refresh impact, rollback, forecast test and as-of season totals, against versions worked out in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from grainline.plans import impact, ingest, modeling
from grainline.plans.models import fact_of
from grainline.schemas import EXPORT_WEEKS, SCHEMAS
from grainline.sources.tables import Tables
from tests.helpers import assert_same_bag, data_folder, spark_rows

D = dt.datetime
WEEK = dt.timedelta(days=7)


def records(spark, rows):
    """Weekly records from dicts; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in EXPORT_WEEKS) for r in rows], EXPORT_WEEKS)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_impact_equals_a_full_comparison(spark, folder):
    folder = data_folder(folder)
    tables = Tables(spark, folder)
    got = spark_rows(impact.refresh_impact(spark, folder))

    def weekly(exports):
        # The factor is left out, so that sums are compared before conversion.
        sums = fact_of(tables, exports).where("category_total_marker is null").groupBy("category", "week_ending_date", "unit_name")
        return {tuple(r[:3]): tuple(r[3:]) for r in sums.sum("weekly_exports", "gross_new_sales", "outstanding_sales").collect()}

    before, after = weekly(tables["export_weeks"]), weekly(ingest.refreshed_store(spark, folder))
    expected = []
    for key in before.keys() | after.keys():
        if before.get(key) != after.get(key):
            factor = 0.0004535924 if "pound" in (key[2] or "") else 1
            pairs = zip(before.get(key, (None,) * 3), after.get(key, (None,) * 3))
            expected.append((*key, *[None if v is None else v * factor for pair in pairs for v in pair]))
    assert expected
    assert_same_bag(got, expected)


def test_impact_tells_null_from_zero(spark):
    tables = Tables(spark, data_folder("odd"))
    code = tables["commodity_categories"].where("commodity_code is not null and category_total_marker is null").first()["commodity_code"]
    week = lambda n, exports: {"commodity_code": code, "market_year": 2020, "week_ending_date": D(2020, 1, 2) + n * WEEK, "weekly_exports": exports}
    outcomes = spark.createDataFrame([(code, 2020, "replaced")], "commodity_code long, market_year int, outcome string")
    before = records(spark, [week(0, None), week(1, 5), week(2, 7)])
    after = records(spark, [week(0, 0), week(1, 5), week(3, None)])
    got = {r.week_ending_date: (r.exports_before, r.exports_after) for r in impact.impact_of(tables, before, after, outcomes).collect()}
    assert set(got) == {week(n, 0)["week_ending_date"] for n in (0, 2, 3)}
    assert got[D(2020, 1, 2)] == (None, 0.0) and got[D(2020, 1, 23)] == (None, None)


@pytest.fixture()
def refreshed(spark, tmp_path):
    """Two refreshes of one slice; its records tell them apart."""
    # Made-up bodies of one slice, one for each run.
    bodies = ['[{"commodityCode":1,"weeklyExports":10}]', '[{"commodityCode":1,"weeklyExports":20}]']
    state = ingest.RefreshState(str(tmp_path / "state"))
    old = records(spark, [{"commodity_code": 1, "market_year": 2026, "weekly_exports": 1}, {"commodity_code": None, "market_year": 2026}])
    ingest.seed_state(spark, state, old, spark.createDataFrame([], SCHEMAS["release_ledger"]))
    runs = []
    for i, body in enumerate(bodies):
        at = D(2027, 1, 1 + i)
        manifest = spark.createDataFrame([(1, 2026, None, None, f"{at:%Y-%m-%dT%H:%M:%S}")], SCHEMAS["release_dates"])
        runs.append((manifest, spark.createDataFrame([(1, 2026, at, body)], SCHEMAS["slice_payloads"])))
        ingest.run_incremental_refresh(spark, state, *runs[-1])
    return state, runs


def test_backtest_of_known_weeks(spark):
    last = D(2026, 12, 31)
    row = lambda code, country, weeks_ago, n: {
        "commodity_code": code, "country_code": country, "week_ending_date": last - weeks_ago * WEEK, "weekly_exports": n,
        "data_release_date": last, "market_year": 2026,
    }
    steady = [row(1, 1, w, 10) for w in range(30)]
    other = [row(1, 2, 0, 8), row(1, 2, 1, None), row(1, 2, 2, 6)] + [row(1, 3, 0, 99), row(1, 4, 70, 5), row(2, 1, 60, 4)]
    backtest = lambda rows: {(r.commodity_code, r.horizon): r for r in modeling.backtest_forecast(modeling.weekly_series(records(spark, rows)), 2).collect()}
    got = backtest(steady + other)
    assert set(got) == {(1, 1), (1, 2)}  # country 3 is new, country 4 and commodity 2 have no record in time
    assert [(got[1, h].series, got[1, h].actual, got[1, h].naive_error) for h in (1, 2)] == [(2, 10, 3.0), (2, 18, 1.0)]
    assert got[1, 1].forecast_error == pytest.approx(3.0) and got[1, 2].forecast_error == pytest.approx(1.0)
    changed = backtest([r | {"weekly_exports": 1000} if r["week_ending_date"] > last - 2 * WEEK else r for r in steady] + other)
    # The forecasts stay at 10 and 6, whatever the held-out weeks hold.
    assert changed[1, 1].forecast_error == pytest.approx((990 + 6) / 2)


def test_known_at_matches_brute_force(spark):
    t = Tables(spark, data_folder("odd"))
    store_rows = t["export_weeks"].collect()
    commodities = {r.commodity_code: r.unit_id for r in t["commodities"].collect()}
    units = {r.unit_id: (r.unit_names or "").lower() for r in t["units"].collect()}
    ends = {}
    for r in t["release_dates"].collect():
        if r.commodity_code is not None and r.market_year is not None and r.market_year_end:
            end = D.fromisoformat(r.market_year_end)
            ends[r.commodity_code, r.market_year] = max(end, ends.get((r.commodity_code, r.market_year), end))
    newest = max(r.data_release_date for r in store_rows if r.data_release_date)

    def seasons(rows):
        low = lambda v: (v is not None, v or 0)
        rank = lambda r: ((r.data_release_date is not None, r.data_release_date or newest), *map(low, (r.weekly_exports, r.gross_new_sales, r.outstanding_sales, r.market_year, r.unit_id)))
        best = {}
        for r in rows:
            key = (r.commodity_code, r.country_code, r.week_ending_date)
            if None not in key and (key not in best or rank(r) > rank(best[key])):
                best[key] = r
        tons = defaultdict(float)
        for r in best.values():
            unit = units.get(r.unit_id if r.unit_id is not None else commodities.get(r.commodity_code), "")
            if "pound" in unit or "ton" in unit:
                tons[r.commodity_code, r.market_year] += (r.weekly_exports or 0) * (0.0004535924 if "pound" in unit else 1)
        return tons

    current, expected = seasons(store_rows), []
    for days in impact.DAYS_AFTER:
        for season, end in ends.items():
            as_of = end + dt.timedelta(days=days)
            if season in current and as_of <= newest:
                known = seasons([r for r in store_rows if r.commodity_code == season[0] and r.data_release_date and r.data_release_date <= as_of])
                expected.append((*season, days, as_of, known.get(season, 0.0), current[season]))
    assert expected
    assert_same_bag(spark_rows(impact.exports_as_of(spark, data_folder("odd"))), expected)
