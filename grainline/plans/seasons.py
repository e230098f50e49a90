"""How a commodity's current season compares with the seasons before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions import units as U
from grainline.operators.enrich import resolve_units
from grainline.plans.analytics import deduplicated_exports
from grainline.sources.tables import Tables

# A week of an earlier year counts if it ends this many days after the same date, so that the nearest week does.
NEAREST_WEEK_DAYS = 3


def weekly_tons(records: DataFrame) -> DataFrame:
    """Metric tons per commodity, market year and week, from records with a weight unit in ``unit_name``."""
    tons = U.to_metric_tons(F.coalesce("weekly_exports", F.lit(0)), U.pound_flag(F.col("unit_name")))
    return (
        records.where(U.weight_flag(F.col("unit_name")))
        .groupBy("commodity_code", "market_year", "week_ending_date")
        .agg(F.sum(tons).alias("tons"))
    )


def season_pace_of(weekly: DataFrame, years: int = 5) -> DataFrame:
    """Tons shipped by each week of a commodity's newest market year, against the mean of the ``years`` before.

    ``weekly`` is the result of :func:`weekly_tons`. Only earlier years with
    records count; one whose weeks all come later in the season counts as 0.
    Every season's running sum, and where the newest season's weeks fall in
    it, comes from one pass over its weeks in order.
    """
    newest = F.max("market_year").over(Window.partitionBy("commodity_code"))
    placed = weekly.withColumn("season", newest).withColumn("back", F.col("season") - F.col("market_year"))
    placed = placed.where(F.col("back") <= years)
    day = F.to_date("week_ending_date")
    shipped = placed.select("commodity_code", "season", "back", day.alias("day"), "tons", F.lit(None).cast("timestamp_ntz").alias("week"))
    asked = (
        placed.where("back = 0")
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(years))))
        .select(
            "commodity_code", "season", "back",
            F.date_add(F.add_months(day, -12 * F.col("back")), F.when(F.col("back") > 0, NEAREST_WEEK_DAYS).otherwise(0)).alias("day"),
            F.lit(0.0).alias("tons"), F.col("week_ending_date").alias("week"),
        )
    )
    season = Window.partitionBy("commodity_code", "back")
    sums = shipped.unionByName(asked).withColumns(
        {"so_far": F.sum("tons").over(season.orderBy("day")), "known": F.max(F.col("week").isNull()).over(season)}
    )
    pace = sums.where(F.col("week").isNotNull() & F.col("known")).groupBy("commodity_code", "season", "week").agg(
        F.max(F.when(F.col("back") == 0, F.col("so_far"))).alias("shipped_tons"),
        F.avg(F.when(F.col("back") > 0, F.col("so_far"))).alias("average_tons"),
    )
    return pace.select(
        "commodity_code", F.col("season").alias("market_year"), F.col("week").alias("week_ending_date"),
        "shipped_tons", "average_tons", F.try_divide("shipped_tons", "average_tons").alias("pace"),
    )


def season_pace(spark: SparkSession, folder: str) -> DataFrame:
    """How far each commodity's season runs ahead of or behind the average of the five before, week by week."""
    t = Tables(spark, folder)
    return season_pace_of(weekly_tons(resolve_units(deduplicated_exports(spark, folder), t["commodities"], t["units"])))
