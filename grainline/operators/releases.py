"""Release manifest, ledger and the diff that decides which slices to fetch.

A slice (one commodity and market year) is fetched again only when the
publisher's current release of it is present and differs from the release
recorded in the ledger by the last successful run. The comparison is
null-safe: a slice absent from the ledger is new and is fetched, and a release
that moved backwards counts as a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.time import parse_source_timestamp_strict
from grainline.schemas import SCHEMAS, SLICE_KEY

LEDGER_COLUMNS = ["commodity_code", "market_year", "release_time_stamp"]


def typed_manifest(manifest: DataFrame) -> DataFrame:
    """The manifest with its timestamp text parsed strictly.

    Rows with a null slice key are rejected. Text that is not exactly
    ``yyyy-MM-ddTHH:mm:ss`` fails the job with an error naming the value;
    repeated rows are kept.
    """
    return manifest.where(
        F.col("commodity_code").isNotNull() & F.col("market_year").isNotNull()
    ).select(
        F.col("commodity_code").cast("bigint").alias("commodity_code"),
        F.col("market_year").cast("int").alias("market_year"),
        parse_source_timestamp_strict(F.col("market_year_start"), "market_year_start").alias(
            "market_year_start"
        ),
        parse_source_timestamp_strict(F.col("market_year_end"), "market_year_end").alias(
            "market_year_end"
        ),
        parse_source_timestamp_strict(F.col("release_time_stamp"), "release_time_stamp").alias(
            "release_time_stamp"
        ),
    )


def current_releases(typed: DataFrame) -> DataFrame:
    """One row per manifest slice with its latest non-null release (null if none)."""
    return typed.groupBy(*SLICE_KEY).agg(F.max("release_time_stamp").alias("release_time_stamp"))


def ledger_slices(ledger: DataFrame) -> DataFrame:
    """One row per ledger slice; exact copies of a ledger row collapse."""
    return ledger.where(
        F.col("commodity_code").isNotNull() & F.col("market_year").isNotNull()
    ).groupBy(*SLICE_KEY).agg(F.max("release_time_stamp").alias("release_time_stamp"))


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger with no slices, as a first run sees it."""
    return spark.createDataFrame([], SCHEMAS["release_ledger"])


def release_diff(typed: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Each slice known to the manifest or the ledger, with both releases.

    ``in_manifest`` and ``in_ledger`` tell an absent slice from one that is
    present with a null release. A missing ledger (first run) is empty.

    This is a full outer match on the slice key, computed as one grouped
    union of the two sides: a single shuffle of small rows, combined
    map-side, instead of a sort-merge full outer join.
    """
    if ledger is None:
        ledger = empty_ledger(typed.sparkSession)
    none = F.lit(None).cast("timestamp_ntz")
    cur = typed.select(
        *SLICE_KEY,
        F.col("release_time_stamp").alias("_cur"),
        none.alias("_prev"),
        F.lit(1).alias("_m"),
        F.lit(0).alias("_l"),
    )
    prev = ledger.where(F.col("commodity_code").isNotNull() & F.col("market_year").isNotNull()).select(
        *SLICE_KEY,
        none.alias("_cur"),
        F.col("release_time_stamp").alias("_prev"),
        F.lit(0).alias("_m"),
        F.lit(1).alias("_l"),
    )
    return (
        cur.unionByName(prev)
        .groupBy(*SLICE_KEY)
        .agg(
            F.max("_cur").alias("release_time_stamp"),
            F.max("_prev").alias("previous_release_time_stamp"),
            (F.max("_m") == 1).alias("in_manifest"),
            (F.max("_l") == 1).alias("in_ledger"),
        )
    )


def changed_releases(diff: DataFrame) -> DataFrame:
    """The work list: current release present and not equal to the ledger's."""
    cur, prev = F.col("release_time_stamp"), F.col("previous_release_time_stamp")
    return diff.where(cur.isNotNull() & ~cur.eqNullSafe(prev)).select(
        *SLICE_KEY, "release_time_stamp", "previous_release_time_stamp"
    )


def first_run_work_list(typed: DataFrame) -> DataFrame:
    """Every released manifest slice, as a first run with no ledger sees it."""
    return current_releases(typed).where(F.col("release_time_stamp").isNotNull())


def advance_ledger(diff: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """The next ledger: the current release where the slice was ingested, else the old one.

    ``failed`` lists slices (key columns) whose fetch did not land a usable
    payload; they keep their previous value so that the next run fetches them
    again. Slices absent from the manifest, unreleased and unchanged ones keep
    their old value, and a never-released new slice gets a null row.
    """
    d = diff
    if failed is not None:
        flag = failed.select(*SLICE_KEY).distinct().withColumn("_failed", F.lit(True))
        d = d.join(flag, SLICE_KEY, "left")
    else:
        d = d.withColumn("_failed", F.lit(None).cast("boolean"))
    take_current = F.col("release_time_stamp").isNotNull() & F.col("_failed").isNull()
    return d.select(
        *SLICE_KEY,
        F.when(take_current, F.col("release_time_stamp"))
        .otherwise(F.col("previous_release_time_stamp"))
        .alias("release_time_stamp"),
    )


def releases_for_commodity(typed: DataFrame, code) -> DataFrame:
    """One commodity's manifest rows, for a targeted fetch of that commodity."""
    return typed.where(F.col("commodity_code") == F.lit(code)).drop("commodity_code")


def distinct_slices(manifest: DataFrame) -> DataFrame:
    """Distinct slice keys named in the manifest; a null key is a value here."""
    return manifest.select(*SLICE_KEY).distinct()
