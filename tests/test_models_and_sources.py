"""Sketches against exact answers, forecasts on held-out weeks, clusters, fetches and flattening."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from helpers import data_folder, duck_rows, spark_rows

from grainline.functions.json import flatten
from grainline.plans import analytics as A
from grainline.plans import ingest as I
from grainline.plans import modeling as MO
from grainline.plans import models as M
from grainline.schemas import EXPORT_WEEKS, SCHEMAS
from grainline.session import workspace
from grainline.sources.tables import Tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])
D = dt.datetime


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_distinct_destinations_within_five_percent(spark, name):
    folder = data_folder(name)
    exact = dict(
        ((c, m), n)
        for c, m, n in duck_rows(
            folder,
            "select commodity_code, market_year, count(distinct country_code) from export_weeks "
            "where commodity_code is not null group by all",
        )
    )
    got = {(r[0], r[1]): r[2] for r in spark_rows(A.approx_distinct_destinations(spark, folder))}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error_within_one_percent(spark):
    folder = data_folder("sf0.01")
    tons = spark_rows(
        M.fact_in_tons(spark, folder).where(F.col("weekly_tons").isNotNull()).select("category", "weekly_tons")
    )
    by_cat: dict = {}
    for cat, v in tons:
        by_cat.setdefault(cat, []).append(v)
    for cat, n, p50, p90 in spark_rows(A.approx_weekly_quantiles(spark, folder)):
        values = sorted(by_cat[cat])
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_approx_top_destinations(spark):
    folder = data_folder("odd")
    counts = duck_rows(
        folder, "select country_code, count(*) from export_weeks where country_code is not null group by all"
    )
    total = sum(n for _, n in counts)
    got = {r[0]: r[1] for r in spark_rows(A.approx_top_destinations(spark, folder))}
    must = {c for c, n in counts if n > 0.02 * total}
    may = {c for c, n in counts if n > 0.019 * total}
    assert must <= set(got) <= may
    exact = dict(counts)
    assert all(abs(got[c] - exact[c]) <= 0.001 * total for c in got)


def test_accumulated_running_check_against_python(spark):
    folder = data_folder("sf0.001")
    rows = duck_rows(
        folder,
        "select commodity_code, country_code, market_year, week_ending_date, data_release_date, "
        "weekly_exports, accumulated_exports from export_weeks "
        "where commodity_code is not null and country_code is not null and week_ending_date is not null",
    )
    current: dict = {}
    for c, k, my, w, rel, we, ae in rows:
        key = (c, k, my, w)
        cand = (rel is not None, rel or D.min, we is not None, we or 0, ae is not None, ae or 0)
        if key not in current or cand > current[key][0]:
            current[key] = (cand, we, ae)
    series: dict = {}
    for (c, k, my, w), (_, we, ae) in current.items():
        series.setdefault((c, k, my), []).append((w, we, ae))
    expected = {}
    for key, weeks in series.items():
        running, mismatches, checked = 0, 0, 0
        for w, we, ae in sorted(weeks):
            running += we or 0
            if ae is not None:
                checked += 1
                mismatches += ae != running
        expected[key] = (len(weeks), checked, mismatches)
    got = {
        (r["commodity_code"], r["country_code"], r["market_year"]): (r["weeks"], r["checked"], r["mismatches"])
        for r in A.accumulated_running_check(spark, folder).collect()
    }
    assert got == expected


def test_forecast_beats_simple_baselines_on_held_out_weeks(spark):
    folder = data_folder("sf0.01")
    series = MO.weekly_series(Tables(spark, folder)["export_weeks"]).where(F.col("weekly_exports").isNotNull())
    # Every series is moved to end in the same week, so that its own last weeks are the coming ones.
    own_end = series.groupBy("commodity_code", "country_code").agg(F.max("week_ending_date").alias("_end"))
    days = F.datediff(F.lit("2024-01-04").cast("date"), F.col("_end"))
    moved = F.date_add(F.col("week_ending_date"), days).cast("timestamp_ntz")
    series = series.join(own_end, ["commodity_code", "country_code"]).withColumn("week_ending_date", moved).drop("_end")
    last = series.groupBy("commodity_code", "country_code").agg(F.max("week_ending_date").alias("_last"))
    cut = F.date_sub(F.col("_last"), 28).cast("timestamp_ntz")
    joined = series.join(last, ["commodity_code", "country_code"])
    train = joined.where(F.col("week_ending_date") <= cut).drop("_last")
    test = joined.where(F.col("week_ending_date") > cut).drop("_last")
    fc = MO.forecast_exports(train, horizon=4)
    scored = test.join(
        fc.select("commodity_code", "country_code", F.col("forecast_week").alias("week_ending_date"), "forecast_exports"),
        ["commodity_code", "country_code", "week_ending_date"],
    )
    means = train.groupBy("commodity_code", "country_code").agg(
        F.avg("weekly_exports").alias("mean"),
        F.max_by("weekly_exports", "week_ending_date").alias("last_value"),
    )
    scored = scored.join(means, ["commodity_code", "country_code"])
    err = scored.agg(
        F.avg(F.abs(F.col("weekly_exports") - F.col("forecast_exports"))).alias("model"),
        F.avg(F.abs(F.col("weekly_exports") - F.col("mean"))).alias("mean"),
        F.avg(F.abs(F.col("weekly_exports") - F.col("last_value"))).alias("last_value"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err["n"] > 100
    assert err["model"] < err["mean"]
    assert err["model"] < err["last_value"]


def test_forecast_starts_after_the_newest_week_and_stopped_series_fade(spark):
    rows = [(1, 1, f"2024-01-{d:02d}", 100) for d in (4, 11, 18, 25)] + [(1, 2, "2014-01-02", 100), (1, 3, "2024-01-25", None)]
    series = spark.createDataFrame(rows, "commodity_code long, country_code long, week string, weekly_exports long")
    got = MO.forecast_exports(series.withColumn("week_ending_date", F.col("week").cast("timestamp_ntz"))).collect()
    assert {str(r["forecast_week"].date()) for r in got} == {"2024-02-01", "2024-02-08", "2024-02-15", "2024-02-22"}
    levels = {r["country_code"]: r["forecast_exports"] for r in got}
    assert levels.keys() == {1, 2} and abs(levels[1] - 100) < 1e-9 and levels[2] < 0.01


def test_profile_clusters_separate_planted_seasons(spark):
    # Made-up records: destinations 1 to 3 ship early in the market year, 4 to 6 late.
    rows = []
    for country in range(1, 7):
        early = country <= 3
        for year in (2020, 2021):
            start = D(year, 9, 1)
            for week in range(52):
                amount = (100 if week < 10 else 1) if early else (100 if week > 40 else 1)
                rows.append((7, country, amount, 0, 0, 0, 0, 0, 0, 0, start + dt.timedelta(days=7 * week + 6), 1, start, year))
    store = spark.createDataFrame(rows, EXPORT_WEEKS)
    manifest = spark.createDataFrame(
        [(7, y, f"{y}-09-01T00:00:00", f"{y + 1}-08-31T00:00:00", None) for y in (2020, 2021)],
        SCHEMAS["release_dates"],
    )
    clusters = {r["country_code"]: r["cluster"] for r in MO.cluster_profiles(MO.seasonal_profiles(store, manifest), k=2).collect()}
    assert len(clusters) == 6
    assert len({clusters[c] for c in (1, 2, 3)}) == 1
    assert len({clusters[c] for c in (4, 5, 6)}) == 1
    assert clusters[1] != clusters[4]


def test_flatten_nested_records_round_trip(spark, tmp_path):
    # A made-up payload with a nested object and an undeclared key.
    record = {"commodityCode": 1, "weekEndingDate": "2023-01-05T00:00:00", "detail": {"mode": "sea", "leg": {"n": 2}}}
    payloads = spark.createDataFrame(
        [(1, 2023, D(2027, 1, 8), json.dumps([record, {"commodityCode": 2}])), (2, 2023, D(2027, 1, 8), "[{")],
        SCHEMAS["slice_payloads"],
    )
    flat = I.flatten_payload_records(spark, payloads, str(tmp_path / "records"))
    assert {"commodityCode", "detail.mode", "detail.leg.n", "weekEndingDate"} <= set(flat.columns)
    rows = sorted(flat.collect(), key=lambda r: r["commodityCode"])
    assert [r["commodityCode"] for r in rows] == [1, 2]
    assert rows[0]["detail.mode"] == "sea" and rows[0]["detail.leg.n"] == 2
    assert rows[1]["detail.mode"] is None
    nested = spark.createDataFrame([(1, (2, (3,)))], "id int, a struct<b:int, c:struct<d:int>>")
    assert flatten(nested, keep=["id"]).columns == ["id", "a.b", "a.c.d"]


def test_workspace_is_under_checkpoint_root(spark):
    root = workspace(spark, "x")
    assert "grainline/x/" in root and not os.path.exists(root.removeprefix("file:"))


def test_seasonal_profiles_against_python(spark):
    folder = data_folder("sf0.001")
    rows = duck_rows(
        folder,
        "select commodity_code, country_code, week_ending_date, data_release_date, weekly_exports, market_year "
        "from export_weeks where commodity_code is not null and country_code is not null and week_ending_date is not null",
    )
    current: dict = {}
    for c, k, w, rel, we, my in rows:
        cand = (rel is not None, rel or D.min, we is not None, we or 0, my)
        if (c, k, w) not in current or cand > current[(c, k, w)][0]:
            current[(c, k, w)] = (cand, we, my)
    starts: dict = {}
    for c, my, start in duck_rows(folder, "select commodity_code, market_year, market_year_start from release_dates "
                                          "where commodity_code is not null and market_year is not null"):
        if start is not None:
            s = D.strptime(start, "%Y-%m-%dT%H:%M:%S")
            starts[(c, my)] = min(starts.get((c, my), s), s)
    shipped = [(c, w.year if my is None else my, w) for (c, _, w), (_, we, my) in current.items() if we is not None and we > 0]
    first = {(c, my): w for c, my, w in sorted(shipped, key=lambda s: s[2], reverse=True)}
    placed = []
    for (c, k, w), (_, we, my) in current.items():
        if we is not None and we > 0:
            my = w.year if my is None else my
            pos = (w.date() - starts.get((c, my), first[c, my]).date()).days % 365 // 7
            placed.append((c, k, my, pos, we))
    totals: dict = {}
    for c, k, my, _, we in placed:
        totals[(c, k, my)] = totals.get((c, k, my), 0) + we
    sums: dict = {}
    series: dict = {}
    for c, k, my, pos, we in placed:
        sums.setdefault(k, [0.0] * 53)[pos] += we / totals[(c, k, my)]
        series.setdefault(k, set()).add((c, my))
    t = Tables(spark, folder)
    got = {r["country_code"]: (r["series"], r["profile"]) for r in MO.seasonal_profiles(t["export_weeks"], t["release_dates"]).collect()}
    assert got.keys() == sums.keys()
    for k, profile in sums.items():
        n, values = got[k]
        assert n == len(series[k])
        assert all(abs(a - b / n) <= 1e-9 for a, b in zip(values, profile))


def test_each_destination_is_in_its_nearest_cluster(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    t = Tables(spark, data_folder("sf0.01"))
    profiles = MO.seasonal_profiles(t["export_weeks"], t["release_dates"]).collect()
    data = spark.createDataFrame(profiles).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=4, seed=7, featuresCol="features", predictionCol="cluster").fit(data)
    centers = [list(c) for c in model.clusterCenters()]
    assigned = {r["country_code"]: r["cluster"] for r in MO.cluster_profiles(spark.createDataFrame(profiles), k=4).collect()}
    for row in profiles:
        dists = [sum((a - b) ** 2 for a, b in zip(row["profile"], c)) for c in centers]
        assert dists[assigned[row["country_code"]]] <= min(dists) + 1e-12
