"""Yearly sales with all subtotals, and checks of single weeks and of category totals against what is usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions import units as U
from grainline.functions.time import reporting_year
from grainline.operators.rollup import weight_units
from grainline.plans.analytics import deduplicated_exports
from grainline.plans.models import TONS, fact_in_tons, fact_of
from grainline.sources.tables import Tables

LEVELS = {0: "detail", 1: "category", 2: "country", 3: "year"}  # by which of category (2) and country (1) are added over


def subtotals_of(tons: DataFrame) -> DataFrame:
    """Tons per year by category and destination, with the totals over either and over both.

    ``level`` tells a subtotal from a group without a category. Records are
    first summed in full detail, and only these few sums are added up further.
    """
    year = reporting_year(F.col("week_ending_date")).alias("reporting_year")
    detail = tons.where("week_ending_date is not null").groupBy(year, "category", "country_name").agg(*[F.sum(c).alias(c) for c in TONS])
    by, category, country = F.col("reporting_year"), F.col("category"), F.col("country_name")
    sums = detail.groupingSets([[by, category, country], [by, category], [by, country], [by]], by, category, country).agg(
        F.grouping_id(by, category, country).alias("added_over"), *[F.sum(c).alias(c) for c in TONS]
    )
    level = F.element_at(F.create_map(*[F.lit(x) for item in LEVELS.items() for x in item]), F.col("added_over").cast("int"))
    total = sums.where("added_over = 3").select("reporting_year", F.col("weekly_tons").alias("year_tons"))
    return sums.join(total, "reporting_year").select(
        level.alias("level"), "reporting_year", "category", "country_name", *TONS, F.try_divide("weekly_tons", "year_tons").alias("share")
    )


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """One drill-down table: yearly sales by category and destination, all subtotals, and each one's share of the year."""
    return subtotals_of(fact_in_tons(spark, folder))


def anomalies_of(records: DataFrame, min_records: int = 10, limit: float = 5.0, least_spread: float = 0.1) -> DataFrame:
    """Weeks whose exports lie far from what the destination takes of the commodity in that calendar month.

    Distances are taken between logarithms, from the median over all years and
    in units of the median distance (``least_spread`` at least), so a regular
    peak is no anomaly and single wild values do not hide each other. A group
    has a few weeks for each year.
    """
    month = Window.partitionBy("commodity_code", "country_code", F.month("week_ending_date"))
    logs = records.where("weekly_exports > 0").select(
        "commodity_code", "country_code", "week_ending_date", "weekly_exports", F.log("weekly_exports").alias("log")
    )
    centred = logs.withColumns({"centre": F.percentile("log", F.lit(0.5)).over(month), "records": F.count("*").over(month)})
    distance = F.abs(F.col("log") - F.col("centre"))
    spread = centred.withColumn("distance", distance).withColumn("spread", F.percentile("distance", F.lit(0.5)).over(month))
    far = (F.col("records") >= min_records) & (F.col("distance") > limit * F.greatest("spread", F.lit(least_spread)))
    typical = F.exp("centre")
    return spread.where(far).select(
        "commodity_code", "country_code", "week_ending_date", "weekly_exports", typical.alias("typical"), (F.col("weekly_exports") / typical).alias("factor")
    )


def export_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly exports far from what a destination usually takes at that time of year, such as slipped units or digits."""
    return anomalies_of(deduplicated_exports(spark, folder))


def category_totals_of(fact: DataFrame) -> DataFrame:
    """Each commodity that is marked as its category's total, beside the sum of the category's other commodities, by year."""
    rows = weight_units(fact.dropna(subset=["category", "week_ending_date"]))
    tons = U.to_metric_tons(F.col("weekly_exports"), U.pound_flag(F.col("unit_name")))
    is_total = F.col("category_total_marker").isNotNull()
    sums = rows.groupBy("category", reporting_year(F.col("week_ending_date")).alias("reporting_year"), F.when(is_total, F.col("commodity_code")).alias("commodity_code"), is_total.alias("is_total"))
    sums = sums.agg(F.sum(tons).alias("tons"))
    parts = sums.where("not is_total").select("category", "reporting_year", F.col("tons").alias("parts_tons"))
    totals = sums.where("is_total").join(parts, ["category", "reporting_year"], "left")
    return totals.select(
        "commodity_code", "category", "reporting_year", F.col("tons").alias("total_tons"), "parts_tons", F.try_divide("tons", "parts_tons").alias("ratio")
    )


def category_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether commodities marked as category totals equal the sum of their category, since every rollup leaves them out."""
    return category_totals_of(fact_of(Tables(spark, folder)))
