"""A full refresh that tests its results before anything is published.

The new fact table and rollups are written as versions without their commit
marker, which no reader sees. Only when the tests pass are the slices, these
versions and, last, the ledger committed. A refused run leaves all of them as
they were, and the next run meets the same slices again.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.operators.enrich import categorize, enrich_exports
from grainline.plans import models as M
from grainline.plans.checks import not_null_check_of, repeated_keys
from grainline.plans.ingest import (
    RefreshState,
    StagedRefresh,
    _deployment,
    next_ledger_of,
    refresh_lookups_into,
    refreshed_store_of,
    snapshot_tables,
    stage_refresh,
    write_ledger,
)
from grainline.plans.refresh import ROLLUPS
from grainline.schemas import SLICE_KEY
from grainline.sinks import store as S
from grainline.sinks import versioned
from grainline.sinks.files import write_clustered
from grainline.sources.tables import Tables

log = logging.getLogger(__name__)

# Tests that stop a refresh; the others only warn.
STOPPING = ["shrunk_slice", "unequal_year"]
# Share by which the exports of a year may differ between two rollups, for rounding.
YEAR_TOLERANCE = 1e-6


def shrunk_slices(store: DataFrame, touched: DataFrame) -> DataFrame:
    """Slices of ``touched`` with fewer than half as many new ``records`` as they have rows in ``store``."""
    rows = store.groupBy(*SLICE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return touched.join(rows, SLICE_KEY).where(F.col("records") * 2 < F.col("rows"))


def unequal_years(one: DataFrame, other: DataFrame) -> DataFrame:
    """Years whose exports differ between two yearly rollups; a year that one lacks counts as 0 there."""
    exports = F.coalesce("yearly_exports", F.lit(0)).cast("double")
    sides = one.select("reporting_year", exports.alias("a"), F.lit(0.0).alias("b")).unionByName(
        other.select("reporting_year", F.lit(0.0).alias("a"), exports.alias("b"))
    )
    years = sides.groupBy("reporting_year").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return years.where(F.abs(F.col("a") - F.col("b")) > F.greatest(F.abs("a"), F.abs("b")) * YEAR_TOLERANCE)


def run_guarded_refresh(spark: SparkSession, state: RefreshState, tables: Tables, allowed_shrunk: int = 0) -> DataFrame:
    """Refresh, test and, unless a test fails with an error, publish; one row per test.

    Up to ``allowed_shrunk`` slices may lose over half of their rows.
    """
    refresh_lookups_into(spark, state, tables)
    lookups, categories = snapshot_tables(spark, state, tables), tables["commodity_categories"]
    staged = stage_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    landed = f"{state.run(staged.token)}/records"
    staged.records.write.parquet(landed)
    records = spark.read.parquet(landed)
    before = S.read_store(spark, state.store)
    after = refreshed_store_of(before, staged.outcomes, records)

    drafts = {}

    def draft(name: str, df: DataFrame) -> DataFrame:
        drafts[name] = versioned.next_version_path(spark, state.table(name))
        write_clustered(df, drafts[name], *M.CLUSTERING[name])
        return spark.read.parquet(drafts[name])

    names = ("commodities", "countries", "regions", "units")
    fact = draft("export_fact", categorize(enrich_exports(after, *[lookups[name] for name in names]), categories))
    with ThreadPoolExecutor(max_workers=len(ROLLUPS)) as pool:
        rollups = dict(zip(ROLLUPS, pool.map(lambda name: draft(name, ROLLUPS[name](fact)), ROLLUPS)))

    count = lambda df: df.agg(F.count(F.lit(1)).alias("failures"))
    seeds = categories.where(F.col("commodity_code").isNotNull()).groupBy("commodity_code").count()
    tests = {
        "null_commodity": not_null_check_of(after).select("failures"),
        "repeated_key": count(repeated_keys(after)),
        "repeated_seed_code": count(seeds.where(F.col("count") > 1)),
        "shrunk_slice": count(shrunk_slices(before, staged.touched)),
        "unequal_year": count(unequal_years(rollups["category_year"], rollups["country_year"])),
    }
    failures = reduce(DataFrame.unionByName, [df.withColumn("test", F.lit(name)) for name, df in tests.items()])
    found = {r["test"]: r["failures"] for r in failures.collect()}  # one row per test
    allowed = {"shrunk_slice": allowed_shrunk}
    status = {
        test: "pass" if n <= allowed.get(test, 0) else "error" if test in STOPPING else "warn" for test, n in found.items()
    }
    published = "error" not in status.values()
    if published:
        _publish(spark, state, staged, records, list(drafts.values()))
    else:
        log.error("refresh not published: %s", {test: found[test] for test in found if status[test] == "error"})
    rows = [(test, n, status[test], published) for test, n in found.items()]
    return spark.createDataFrame(rows, "test string, failures long, status string, published boolean")


def _publish(spark: SparkSession, state: RefreshState, staged: StagedRefresh, records: DataFrame, drafts: list[str]) -> None:
    """Commit slices, tables and ledger; stopped before the ledger, the next run does the same again."""
    S.replace_slices(spark, state.store, staged.touched, records, staged.token)
    for path in drafts:
        versioned.commit(spark, path)
    write_ledger(spark, state, next_ledger_of(staged.diff, staged.outcomes))


def guarded_refresh(spark: SparkSession, folder: str, allowed_shrunk: int = 0) -> DataFrame:
    """Run a guarded refresh on a fresh deployment seeded from the folder; returns its tests."""
    state, tables = _deployment(spark, folder, "guarded_refresh")
    return run_guarded_refresh(spark, state, tables, allowed_shrunk)
