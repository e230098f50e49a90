"""Forecasts and clusters over the weekly export history.

Both start from the current version of each record (the latest revision per
commodity, destination and week), aggregated with map-side combining, and
then work on per-series rows whose count is bounded by the weeks of the
history, never on one unbounded group.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.operators import releases as R
from grainline.operators.joins import bounded_broadcast
from grainline.plans.analytics import latest_per_key
from grainline.schemas import RECORD_KEY, SLICE_KEY
from grainline.session import workspace
from grainline.sources.tables import Tables

SERIES = ["commodity_code", "country_code"]


def weekly_series(store: DataFrame) -> DataFrame:
    """One row per commodity, destination and week: the latest revision's weekly exports."""
    keyed = store.where(
        F.col("commodity_code").isNotNull()
        & F.col("country_code").isNotNull()
        & F.col("week_ending_date").isNotNull()
    )
    order = ["data_release_date", "weekly_exports"]
    return latest_per_key(keyed, RECORD_KEY, order, [*RECORD_KEY, *order, "market_year"])


def series_levels(series: DataFrame, alpha: float = 0.15) -> DataFrame:
    """``level, weeks_used, last_week`` of each series: its exponentially weighted mean, faded until its date ``newest``."""
    age = lambda week: F.floor(F.datediff("newest", week) / 7)
    fading = lambda weeks: F.pow(F.lit(1.0 - alpha), weeks)
    weight = F.when(F.col("weekly_exports").isNotNull(), fading(age("week_ending_date")))
    fitted = series.groupBy(*SERIES, "newest").agg(
        F.max("week_ending_date").alias("last_week"),
        F.count("weekly_exports").alias("weeks_used"),
        F.try_divide(F.sum(weight * F.col("weekly_exports")), F.sum(weight)).alias("mean"),
    )
    level = F.coalesce(F.col("mean") * fading(age("last_week")), F.lit(0.0))
    return fitted.select(*SERIES, level.alias("level"), "weeks_used", "last_week")


def forecast_exports(series: DataFrame, horizon: int = 4, alpha: float = 0.15) -> DataFrame:
    """Exponentially weighted level of each series, for the ``horizon`` weeks after the newest week of all series.

    A week weighs ``1 - alpha`` times as much as the one after it, over the
    whole history; weeks with null exports are skipped. A series without later
    weeks fades at the same rate, so one that stopped long ago comes near
    zero. Forecasts are flat over the horizon. On the held-out final weeks of
    every series this beats the series' mean and its last value.
    """
    newest = F.lit(series.agg(F.to_date(F.max("week_ending_date")).alias("newest")).first()["newest"]).cast("date")
    fitted = series_levels(series.withColumn("newest", newest), alpha)
    steps = fitted.where("weeks_used > 0").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select(
        *SERIES,
        "horizon",
        F.date_add(newest, F.col("horizon") * 7).cast("timestamp_ntz").alias("forecast_week"),
        F.col("level").alias("forecast_exports"),
        "weeks_used",
        "last_week",
    )


def weekly_export_forecast(spark: SparkSession, folder: str, horizon: int = 4) -> DataFrame:
    """Forecast the coming weeks' exports per commodity and destination."""
    return forecast_exports(weekly_series(Tables(spark, folder)["export_weeks"]), horizon)


# A series is tested if it has a record in so many periods before the held-out ones.
LIVE_PERIODS = 52


def backtest_forecast(series: DataFrame, weeks: int = 4) -> DataFrame:
    """Errors of the forecast over each commodity's last ``weeks`` 7-day periods, had it been made before them.

    Periods count back from the commodity's latest week and include their end,
    not their start. ``naive_error`` is the error of repeating the last period
    before the held-out ones. Null exports count as 0 in the actual figures; a
    period without records is 0. Only earlier records reach the forecast.
    """
    latest = series.groupBy("commodity_code").agg(F.max("week_ending_date").alias("latest"))
    placed = series.join(bounded_broadcast(latest), "commodity_code")
    past_seconds = F.expr("timestampdiff(SECOND, week_ending_date, latest)")
    placed = placed.withColumn("period", F.floor(past_seconds / (7 * 86400)))
    known = placed.where(F.col("period") >= weeks)
    levels = series_levels(known.withColumn("newest", F.date_sub(F.to_date("latest"), 7 * weeks)))

    exported = lambda period: F.sum(F.when(F.col("period") == period, F.col("weekly_exports")).otherwise(0))
    periods = [F.coalesce(exported(p), F.lit(0)).alias(f"p{p}") for p in range(weeks + 1)]
    tested = placed.where(F.col("period") < weeks + LIVE_PERIODS).groupBy(*SERIES).agg(
        F.max(F.col("period") >= weeks).alias("live"), *periods
    ).where("live")
    steps = F.array(*[F.struct(F.lit(weeks - p).alias("horizon"), F.col(f"p{p}").alias("actual")) for p in range(weeks)])
    each = tested.join(levels, SERIES).select("commodity_code", "level", F.col(f"p{weeks}").alias("naive"), F.inline(steps))
    return each.groupBy("commodity_code", "horizon").agg(
        F.count("*").alias("series"),
        F.sum("actual").alias("actual"),
        F.avg(F.abs(F.col("actual") - F.col("level"))).alias("forecast_error"),
        F.avg(F.abs(F.col("actual") - F.col("naive")).cast("double")).alias("naive_error"),
    )


def forecast_backtest(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    """Test the weekly export forecast on weeks already known, against repeating the last week."""
    return backtest_forecast(weekly_series(Tables(spark, folder)["export_weeks"]), weeks)


WEEKS_PER_YEAR = 53


def seasonal_profiles(store: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per destination: the average share of a market year's exports shipped in each week of it.

    A week's position is counted from its slice's market-year start in the
    manifest, or from the slice's first shipment where the manifest has none.
    Weeks outside the market year count at the same season within it.
    Each commodity, destination and market year contributes its own shares,
    so commodities measured in different units mix fairly.
    """
    bounds = (
        R.typed_manifest(manifest)
        .groupBy(*SLICE_KEY)
        .agg(F.min("market_year_start").alias("start"))
        .where(F.col("start").isNotNull())
    )
    weeks = weekly_series(store).where(F.col("weekly_exports") > 0)
    weeks = weeks.withColumn("market_year", F.coalesce("market_year", F.year("week_ending_date")))
    shipped = weeks.groupBy(*SLICE_KEY).agg(F.min("week_ending_date").alias("first_shipment"))
    starts = shipped.join(bounds, SLICE_KEY, "left").select(*SLICE_KEY, F.coalesce("start", "first_shipment").alias("start"))
    placed = weeks.join(bounded_broadcast(starts), SLICE_KEY)
    day = F.pmod(F.datediff(F.col("week_ending_date"), F.col("start")), F.lit(365))
    placed = placed.withColumn("pos", F.floor(day / 7).cast("int"))
    totals = placed.groupBy(*SERIES, "market_year").agg(F.sum("weekly_exports").alias("_total"))
    shares = placed.join(totals, [*SERIES, "market_year"]).select(
        "country_code", "commodity_code", "market_year", "pos",
        (F.col("weekly_exports") / F.col("_total")).alias("share"),
    )
    per_pos = shares.groupBy("country_code", "pos").agg(F.sum("share").alias("s"))
    series_count = shares.select("country_code", "commodity_code", "market_year").distinct().groupBy(
        "country_code"
    ).agg(F.count(F.lit(1)).alias("series"))
    profile = per_pos.groupBy("country_code").agg(
        F.array(
            *[F.sum(F.when(F.col("pos") == i, F.col("s")).otherwise(0.0)) for i in range(WEEKS_PER_YEAR)]
        ).alias("_sums")
    )
    return profile.join(series_count, "country_code").select(
        "country_code",
        "series",
        F.transform("_sums", lambda x: x / F.col("series")).alias("profile"),
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of destination profiles (Spark ML), with each profile's peak week."""
    data = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    peak = F.array_position(F.col("profile"), F.array_max(F.col("profile"))) - 1
    return model.transform(data).select(
        "country_code", F.col("cluster").cast("int").alias("cluster"), peak.cast("int").alias("peak_week"), "series"
    )


def destination_profile_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Destinations grouped by the seasonal shape of their exports over the market year.

    The profiles (one small row per destination) are written once under the
    shared checkpoint root before fitting: k-means passes over its input
    several times, and must not recompute the aggregation over the store on
    each pass.
    """
    t = Tables(spark, folder)
    path = f"{workspace(spark, 'destination_profile_clusters')}/profiles"
    seasonal_profiles(t["export_weeks"], t["release_dates"]).write.mode("errorifexists").parquet(path)
    clusters = cluster_profiles(spark.read.parquet(path), k)
    names = bounded_broadcast(t["countries"].select("country_code", "country_description"))
    return clusters.join(names, "country_code", "left").select(
        "country_code",
        F.col("country_description").alias("country_name"),
        "cluster",
        "peak_week",
        "series",
    )


WEEKLY_EXPORT_FORECAST_SQL = """
with cur as (
    select commodity_code, country_code, week_ending_date, weekly_exports
    from (
        select *, row_number() over (
            partition by commodity_code, country_code, week_ending_date
            order by data_release_date desc nulls last, weekly_exports desc nulls last,
                     market_year desc nulls last) as rn
        from export_weeks
        where commodity_code is not null and country_code is not null and week_ending_date is not null
    ) where rn = 1
), aged as (
    select *, max(week_ending_date) over () as newest,
        floor(date_diff('day', cast(week_ending_date as date), cast(max(week_ending_date) over () as date)) / 7) as age
    from cur
), fitted as (
    select commodity_code, country_code, newest, max(week_ending_date) as last_week, min(age) as idle,
        count(weekly_exports) as weeks_used,
        sum(pow(0.85, age) * weekly_exports) / nullif(sum(case when weekly_exports is not null then pow(0.85, age) end), 0) as mean
    from aged group by all
)
select commodity_code, country_code, h as horizon,
    cast(cast(newest as date) + cast(h * 7 as integer) as timestamp) as forecast_week,
    coalesce(mean * pow(0.85, idle), 0) as forecast_exports, weeks_used, last_week
from fitted, range(1, 5) t(h)
where weeks_used > 0
"""
