"""The full refresh: lookups, incremental ingest, fact table and rollups in one run.

Steps, each writing new versions and committing last, so a run stopped at
any step and started again ends with the same stored tables and ledger:

1. type and snapshot the four lookups;
2. run the incremental refresh of the slice store and ledger;
3. warn when stored records have a null commodity code;
4. rebuild the fact table from the refreshed store and the snapshots, and
   store it clustered by destination and category;
5. rebuild the weekly and yearly rollups from the stored fact (read once
   from disk rather than recomputed three times) and store them clustered,
   as three concurrent Spark jobs.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.operators.enrich import categorize, enrich_exports
from grainline.operators.releases import changed_releases, release_diff, typed_manifest
from grainline.plans import models as M
from grainline.plans.checks import not_null_check_of
from grainline.plans.ingest import (
    RefreshState,
    _deployment,
    read_ledger,
    refresh_lookups_into,
    run_incremental_refresh,
    snapshot_tables,
)
from grainline.plans.lookups import fetch_lookups, read_manifest
from grainline.schemas import LOOKUPS, SCHEMAS
from grainline.session import run_token
from grainline.sinks import store as S
from grainline.sinks import versioned
from grainline.sinks.files import write_clustered
from grainline.sources.fetch import fetched_payloads, keyed_fetch, land_fetched
from grainline.sources.tables import Tables

log = logging.getLogger(__name__)

ROLLUPS = {
    "category_week": M.category_week_of,
    "category_year": M.category_year_of,
    "country_year": M.country_year_of,
}


def _publish(spark: SparkSession, state: RefreshState, name: str, df: DataFrame) -> DataFrame:
    cluster_by, tiebreak = M.CLUSTERING[name]
    path = versioned.write_version(
        spark, state.table(name), lambda p: write_clustered(df, p, cluster_by, tiebreak)
    )
    return spark.read.parquet(path)


def run_full_refresh(spark: SparkSession, state: RefreshState, tables: Tables) -> DataFrame:
    """Run every step and return the stored fact table."""
    refresh_lookups_into(spark, state, tables)
    run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    return publish_tables(spark, state, snapshot_tables(spark, state, tables), tables["commodity_categories"])


def publish_tables(
    spark: SparkSession, state: RefreshState, lookups: Mapping[str, DataFrame], categories: DataFrame
) -> DataFrame:
    """Rebuild and store the fact table and its rollups from the slice store; return the stored fact."""
    store = S.read_store(spark, state.store)
    enriched = enrich_exports(
        store, lookups["commodities"], lookups["countries"], lookups["regions"], lookups["units"]
    )
    # The null-code check (one column of the store) runs beside the fact write.
    with ThreadPoolExecutor(max_workers=2) as pool:
        check = pool.submit(lambda: not_null_check_of(store).first())
        fact = _publish(spark, state, "export_fact", categorize(enriched, categories))
        result = check.result()
    if result is not None and result["status"] == "warn":
        log.warning("%d stored records have a null commodity_code", result["failures"])
    # The rollups are independent: submit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(ROLLUPS)) as pool:
        futures = [pool.submit(_publish, spark, state, name, plan(fact)) for name, plan in ROLLUPS.items()]
        for f in futures:
            f.result()
    return fact


def run_source_refresh(
    spark: SparkSession,
    state: RefreshState,
    categories: DataFrame,
    base_url: str,
    document_paths: dict[str, str],
    slice_path: str,
    extra_headers: dict[str, str] | None = None,
    **fetch_options,
) -> DataFrame:
    """The whole flow, from the live source to the stored fact and rollups, in one call.

    ``document_paths`` names the manifest (``release_dates``) and the four
    lookups under ``base_url``, and ``slice_path`` is a template over
    ``commodity_code`` and ``market_year``. A broken document stops the run
    before anything is stored; a slice that cannot be fetched keeps its rows
    and is tried again by the next run. Other options are those of
    :func:`grainline.sources.fetch.fetch_each`. Returns the stored fact.
    """
    fetch_options["extra_headers"] = {"Accept": "application/json"} | (extra_headers or {})
    fetch_lookups(spark, state, base_url, document_paths, **fetch_options)
    manifest = read_manifest(spark, state)
    work = changed_releases(release_diff(typed_manifest(manifest), read_ledger(spark, state)))
    url = (base_url.rstrip("/") + "/" if base_url else "") + slice_path
    landed = land_fetched(spark, keyed_fetch(work, url, **fetch_options), f"{state.root}/fetches/{run_token()}")
    run_incremental_refresh(spark, state, manifest, fetched_payloads(landed))
    lookups = {name: versioned.read_latest(spark, state.lookup(name), schema=SCHEMAS[name]) for name in LOOKUPS}
    return publish_tables(spark, state, lookups, categories)


def stored_rollups(spark: SparkSession, state: RefreshState) -> DataFrame:
    """The newest stored rollups in one table; ``rollup`` tells which one a row belongs to."""
    none = lambda kind: F.lit(None).cast(kind)
    parts = []
    for rollup in ROLLUPS:
        weekly = rollup.endswith("_week")
        parts.append(
            versioned.read_latest(spark, state.table(rollup)).select(
                F.lit(rollup).alias("rollup"),
                F.col("country_name" if rollup.startswith("country") else "category").alias("name"),
                (F.col("week_ending_date") if weekly else none("timestamp_ntz")).alias("week_ending_date"),
                (none("int") if weekly else F.col("reporting_year")).alias("reporting_year"),
                "unit_name",
                "gross_new_sales",
                "outstanding_sales",
                F.col("weekly_exports" if weekly else "yearly_exports").alias("exports"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full refresh on a fresh deployment seeded from the folder; returns the stored fact."""
    state, tables = _deployment(spark, folder, "full_refresh")
    return run_full_refresh(spark, state, tables)
