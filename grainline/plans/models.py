"""The staging view, the fact table and the unit rollups built on it.

Each ``*_of`` function is a pure DataFrame plan over its inputs, so the same
rollup runs on the stored tables or on a freshly refreshed store. The query
functions named like the tables (``category_week(spark, folder)``) read the
stored tables of ``folder`` and, where the table is published, write it as a
new clustered version under the session's checkpoint root before returning
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions import units as U
from grainline.functions.time import reporting_year
from grainline.operators.enrich import categorize, enrich_exports
from grainline.operators.enrich import limit_for_test_run
from grainline.operators.rollup import non_totals, tons_rows, unit_rollup, weight_units
from grainline.session import checkpoint_root
from grainline.sinks import versioned
from grainline.sinks.files import write_clustered
from grainline.sources.tables import Tables

SALES = {
    "gross_new_sales": "gross_new_sales",
    "outstanding_sales": "outstanding_sales",
    "weekly_exports": "weekly_exports",
}
YEARLY_SALES = {
    "gross_new_sales": "gross_new_sales",
    "outstanding_sales": "outstanding_sales",
    "yearly_exports": "weekly_exports",
}
NET_SALES = {
    "current_my_net_sales": "current_my_net_sales",
    "next_my_net_sales": "next_my_net_sales",
    "next_my_outstanding_sales": "next_my_outstanding_sales",
}


# --- plans over DataFrames ---------------------------------------------------


def enriched_of(t: Tables, store: DataFrame | None = None, extra: list[str] | None = None) -> DataFrame:
    """The staging view over ``store`` (default: the folder's record table)."""
    exports = t["export_weeks"] if store is None else store
    return enrich_exports(
        exports, t["commodities"], t["countries"], t["regions"], t["units"], extra_columns=extra
    )


def fact_of(t: Tables, store: DataFrame | None = None, extra: list[str] | None = None) -> DataFrame:
    """The fact over ``store`` (default: the folder's record table), with ``extra`` record columns."""
    return categorize(enriched_of(t, store, extra), t["commodity_categories"])


def category_week_of(fact: DataFrame) -> DataFrame:
    """Weekly totals per category and source unit; all units, no category totals."""
    return unit_rollup(
        non_totals(fact), ["category", "week_ending_date"], SALES, U.WEEKLY_TONS_LABEL
    )


def category_year_of(fact: DataFrame) -> DataFrame:
    """Calendar-year totals per category and weight unit.

    ``outstanding_sales`` is a weekly balance summed over the weeks of the
    year, not a year-end balance (see ``year_end_balance`` for that).
    """
    rows = weight_units(non_totals(fact))
    return unit_rollup(
        rows,
        ["category", reporting_year(F.col("week_ending_date")).alias("reporting_year")],
        YEARLY_SALES,
        U.YEARLY_TONS_LABEL,
    )


def country_year_of(fact: DataFrame) -> DataFrame:
    """Calendar-year totals per destination name and weight unit."""
    rows = weight_units(non_totals(fact))
    return unit_rollup(
        rows,
        ["country_name", reporting_year(F.col("week_ending_date")).alias("reporting_year")],
        YEARLY_SALES,
        U.YEARLY_TONS_LABEL,
    )


def region_year_of(fact: DataFrame) -> DataFrame:
    """Calendar-year totals per destination region and weight unit; unknown regions share one name."""
    rows = weight_units(non_totals(fact))
    return unit_rollup(
        rows,
        ["region_name", reporting_year(F.col("week_ending_date")).alias("reporting_year")],
        YEARLY_SALES,
        U.YEARLY_TONS_LABEL,
    )


def commodity_year_of(fact: DataFrame) -> DataFrame:
    """Calendar-year totals per commodity and weight unit; a commodity seeded twice counts twice."""
    rows = weight_units(non_totals(fact))
    return unit_rollup(
        rows,
        [
            "commodity_code",
            "commodity_name",
            reporting_year(F.col("week_ending_date")).alias("reporting_year"),
        ],
        YEARLY_SALES,
        U.YEARLY_TONS_LABEL,
    )


def commodity_country_year_of(fact: DataFrame) -> DataFrame:
    """Calendar-year totals per commodity, destination name and weight unit."""
    rows = weight_units(non_totals(fact))
    return unit_rollup(
        rows,
        [
            "commodity_code",
            "commodity_name",
            "country_name",
            reporting_year(F.col("week_ending_date")).alias("reporting_year"),
        ],
        YEARLY_SALES,
        U.YEARLY_TONS_LABEL,
    )


def category_market_year_of(fact_with_market_year: DataFrame) -> DataFrame:
    """Totals per category and market year (the slice key) instead of calendar year, weight units only."""
    rows = weight_units(non_totals(fact_with_market_year))
    return unit_rollup(rows, ["category", "market_year"], YEARLY_SALES, U.YEARLY_TONS_LABEL)


def commodity_market_year_of(fact_with_market_year: DataFrame) -> DataFrame:
    """Market-year totals per commodity and weight unit, pounds converted after summing."""
    rows = weight_units(non_totals(fact_with_market_year))
    return unit_rollup(
        rows, ["commodity_code", "commodity_name", "market_year"], YEARLY_SALES, U.YEARLY_TONS_LABEL
    )


def region_week_of(fact: DataFrame) -> DataFrame:
    """Weekly totals per destination region and source unit; all units, no category totals."""
    return unit_rollup(
        non_totals(fact), ["region_name", "week_ending_date"], SALES, U.WEEKLY_TONS_LABEL
    )


def category_year_sales_of(fact: DataFrame) -> DataFrame:
    """Calendar-year net sales (current and next market year) per category and weight unit; net sales can be negative."""
    rows = weight_units(non_totals(fact))
    return unit_rollup(
        rows,
        ["category", reporting_year(F.col("week_ending_date")).alias("reporting_year")],
        NET_SALES,
        U.YEARLY_TONS_LABEL,
    )


def country_week_of(fact: DataFrame) -> DataFrame:
    """Weekly totals per destination name and source unit; all units, no category totals."""
    return unit_rollup(
        non_totals(fact), ["country_name", "week_ending_date"], SALES, U.WEEKLY_TONS_LABEL
    )


def commodity_week_of(fact: DataFrame) -> DataFrame:
    """Weekly totals per commodity and source unit; all units, no category totals."""
    return unit_rollup(
        non_totals(fact),
        ["commodity_code", "commodity_name", "week_ending_date"],
        SALES,
        U.WEEKLY_TONS_LABEL,
    )


TONS = ["weekly_tons", "gross_new_sales_tons", "outstanding_sales_tons"]


def category_week_tons_of(tons: DataFrame) -> DataFrame:
    """Metric tons per category and week over all weight units, for one chart series each."""
    return tons.groupBy("category", "week_ending_date").agg(*[F.sum(c).alias(c) for c in TONS])


def country_year_tons_of(tons: DataFrame) -> DataFrame:
    """Metric tons per destination and calendar year over all weight units combined."""
    return tons.groupBy(
        "country_name", reporting_year(F.col("week_ending_date")).alias("reporting_year")
    ).agg(*[F.sum(c).alias(c) for c in TONS])


# --- published tables ----------------------------------------------------------

# Each published table: its clustering columns and extra range-split columns.
CLUSTERING = {
    "export_fact": (["country_name", "category"], ["commodity_code", "week_ending_date"]),
    "category_week": (["category"], ["week_ending_date", "unit_name"]),
    "category_year": (["category", "reporting_year"], ["unit_name"]),
    "country_year": (["country_name", "reporting_year"], ["unit_name"]),
}


def publish(spark: SparkSession, name: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Write ``df`` in full as the newest version of table ``name`` under ``root``; return the stored rows.

    Without ``root`` the table lies in ``grainline/tables`` under the shared
    checkpoint folder, so a second call replaces what the first one stored.
    """
    cluster_by, tiebreak = CLUSTERING[name]
    table = f"{root or checkpoint_root(spark) + '/grainline/tables'}/{name}"
    path = versioned.write_version(spark, table, lambda new: write_clustered(df, new, cluster_by, tiebreak))
    return spark.read.parquet(path)


# --- queries over a folder of stored tables -----------------------------------


def enriched_exports(spark: SparkSession, folder: str, view_name: str = "enriched_exports") -> DataFrame:
    """Staging view: every stored weekly record with its lookup names.

    Published as a temporary view, recomputed on every read.
    """
    df = enriched_of(Tables(spark, folder))
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def export_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, rebuilt in full and clustered by destination and category."""
    return publish(spark, "export_fact", fact_of(Tables(spark, folder)))


def category_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly category rollup, stored in full clustered by category."""
    return publish(spark, "category_week", category_week_of(fact_of(Tables(spark, folder))))


def category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year category rollup, stored in full clustered by category and year."""
    return publish(spark, "category_year", category_year_of(fact_of(Tables(spark, folder))))


def country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year destination rollup, stored in full clustered by destination and year."""
    return publish(spark, "country_year", country_year_of(fact_of(Tables(spark, folder))))


def region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year totals per destination region, for regional dashboards."""
    return region_year_of(fact_of(Tables(spark, folder)))


def commodity_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year totals per commodity, for commodity dashboards."""
    return commodity_year_of(fact_of(Tables(spark, folder)))


def commodity_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year totals per commodity and destination, the finest yearly grain."""
    return commodity_country_year_of(fact_of(Tables(spark, folder)))


def category_market_year(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals per market year, matching how the source slices its releases."""
    return category_market_year_of(fact_of(Tables(spark, folder), extra=["market_year"]))


def commodity_market_year(spark: SparkSession, folder: str) -> DataFrame:
    """Market-year totals per commodity: the season view of each commodity's shipments."""
    return commodity_market_year_of(fact_of(Tables(spark, folder), extra=["market_year"]))


def region_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly totals per destination region, for regional shipment charts."""
    return region_week_of(fact_of(Tables(spark, folder)))


def category_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly net sales per category, for tracking forward commitments."""
    return category_year_sales_of(fact_of(Tables(spark, folder)))


def country_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly totals per destination, for destination charts."""
    return country_week_of(fact_of(Tables(spark, folder)))


def commodity_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly totals per commodity, for commodity charts."""
    return commodity_week_of(fact_of(Tables(spark, folder)))


def fact_in_tons(spark: SparkSession, folder: str) -> DataFrame:
    """Record-level fact in metric tons (weight units of non-total commodities)."""
    return tons_rows(fact_of(Tables(spark, folder)))


def category_week_tons(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly metric tons per category across weight units: one chart series per category."""
    return category_week_tons_of(tons_rows(fact_of(Tables(spark, folder))))


def country_year_tons(spark: SparkSession, folder: str) -> DataFrame:
    """Metric tons per destination and calendar year across weight units."""
    return country_year_tons_of(tons_rows(fact_of(Tables(spark, folder))))


def test_run_limit(spark: SparkSession, folder: str, is_test_run: bool = True) -> DataFrame:
    """The staging view capped to its first 100 rows in key order when testing."""
    return limit_for_test_run(enriched_of(Tables(spark, folder)), is_test_run)
