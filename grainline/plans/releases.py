"""Queries over the release manifest and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.operators import releases as R
from grainline.sources.tables import Tables


def typed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The release manifest with declared types; invalid timestamp text fails the job."""
    return R.typed_manifest(Tables(spark, folder)["release_dates"])


def distinct_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct slice keys the manifest names."""
    return R.distinct_slices(Tables(spark, folder)["release_dates"])


def busiest_commodity(manifest: DataFrame) -> DataFrame:
    """One row: the commodity with the most manifest rows, smallest code on ties."""
    counts = manifest.where(F.col("commodity_code").isNotNull()).groupBy("commodity_code").count()
    return counts.orderBy(F.col("count").desc(), F.col("commodity_code").asc()).limit(1)


def releases_for_commodity(spark: SparkSession, folder: str, code: int | None = None) -> DataFrame:
    """One commodity's market years and releases.

    Without ``code``, the commodity with the most manifest rows is taken; the
    choice is joined in as a one-row table rather than collected.
    """
    manifest = Tables(spark, folder)["release_dates"]
    typed = R.typed_manifest(manifest)
    if code is not None:
        return R.releases_for_commodity(typed, code)
    # The pick is one row (an ordered limit 1), so broadcasting it is always safe.
    pick = F.broadcast(busiest_commodity(manifest).select("commodity_code"))
    return typed.join(pick, "commodity_code", "left_semi").drop("commodity_code")


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each slice's current release against the ledger's."""
    t = Tables(spark, folder)
    return R.release_diff(R.typed_manifest(t["release_dates"]), t["release_ledger"])


def changed_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The work list of an incremental refresh."""
    t = Tables(spark, folder)
    return R.changed_releases(R.release_diff(R.typed_manifest(t["release_dates"]), t["release_ledger"]))


def first_run_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """The work list of a first run: every released slice."""
    return R.first_run_work_list(R.typed_manifest(Tables(spark, folder)["release_dates"]))


TYPED_MANIFEST_SQL = """
select commodity_code, market_year,
    strptime(market_year_start, '%Y-%m-%dT%H:%M:%S') as market_year_start,
    strptime(market_year_end, '%Y-%m-%dT%H:%M:%S') as market_year_end,
    strptime(release_time_stamp, '%Y-%m-%dT%H:%M:%S') as release_time_stamp
from release_dates
where commodity_code is not null and market_year is not null
"""

DISTINCT_SLICES_SQL = "select distinct commodity_code, market_year from release_dates"

RELEASES_FOR_COMMODITY_SQL = f"""
with pick as (
    select commodity_code from release_dates where commodity_code is not null
    group by commodity_code order by count(*) desc, commodity_code limit 1
)
select market_year, market_year_start, market_year_end, release_time_stamp
from ({TYPED_MANIFEST_SQL}) m
where commodity_code = (select commodity_code from pick)
"""

RELEASE_DIFF_SQL = f"""
with cur as (
    select commodity_code, market_year, max(release_time_stamp) as release_time_stamp
    from ({TYPED_MANIFEST_SQL}) m group by all
), prev as (
    select commodity_code, market_year, max(release_time_stamp) as release_time_stamp
    from release_ledger group by all
)
select coalesce(c.commodity_code, p.commodity_code) as commodity_code,
    coalesce(c.market_year, p.market_year) as market_year,
    c.release_time_stamp, p.release_time_stamp as previous_release_time_stamp,
    c.commodity_code is not null as in_manifest,
    p.commodity_code is not null as in_ledger
from cur c full join prev p
    on c.commodity_code = p.commodity_code and c.market_year = p.market_year
"""

CHANGED_RELEASES_SQL = f"""
select commodity_code, market_year, release_time_stamp, previous_release_time_stamp
from ({RELEASE_DIFF_SQL}) d
where release_time_stamp is not null
  and release_time_stamp is distinct from previous_release_time_stamp
"""

FIRST_RUN_WORK_LIST_SQL = f"""
select commodity_code, market_year, max(release_time_stamp) as release_time_stamp
from ({TYPED_MANIFEST_SQL}) m group by all
having max(release_time_stamp) is not null
"""
