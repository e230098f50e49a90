"""What a refresh changed in the published weekly totals, and how early season figures held up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions import units as U
from grainline.operators import releases as R
from grainline.operators.enrich import resolve_units
from grainline.operators.joins import bounded_broadcast
from grainline.operators.rollup import non_totals
from grainline.plans.ingest import TOUCHING_OUTCOMES, _deployment, run_incremental_refresh
from grainline.plans.models import fact_of
from grainline.schemas import RECORD_KEY, SLICE_KEY
from grainline.sinks.store import read_store
from grainline.sources.tables import Tables

COMPARED = {"exports": "weekly_exports", "gross_new_sales": "gross_new_sales", "outstanding_sales": "outstanding_sales"}
DAYS_AFTER = (0, 30, 90, 365)


def impact_of(lookups: Tables, before: DataFrame, after: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The weekly category totals that differ between the stores ``before`` and ``after`` a refresh.

    ``outcomes`` are those of the refresh. Records of slices that it neither
    replaced nor cleared are the same in both stores and are read once, from
    the one before; of ``after`` only the touched slices are read. All sums
    come from one pass. A sum without any number is null and differs from 0.
    """
    touched = outcomes.where(F.col("outcome").isin(*TOUCHING_OUTCOMES)).select(*SLICE_KEY)
    marked = bounded_broadcast(touched.withColumn("touched", F.lit(True)))
    old = before.join(marked, SLICE_KEY, "left").select(
        *before.columns, F.lit(True).alias("in_before"), F.col("touched").isNull().alias("in_after")
    )
    new = after.join(bounded_broadcast(touched), SLICE_KEY, "left_semi").select(
        *before.columns, F.lit(False).alias("in_before"), F.lit(True).alias("in_after")
    )
    records = non_totals(fact_of(lookups, old.unionByName(new), ["in_before", "in_after"]))
    sides = ["before", "after"]
    sums = records.groupBy("category", "week_ending_date", F.col("unit_name").alias("source_unit")).agg(
        *[F.max(f"in_{side}").alias(f"has_{side}") for side in sides],
        *[F.sum(F.when(F.col(f"in_{side}"), F.col(m))).alias(f"{name}_{side}") for name, m in COMPARED.items() for side in sides],
    )
    same = F.col("has_before") & F.col("has_after")
    for name in COMPARED:
        same &= F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    pounds = U.pound_flag(F.col("source_unit"))
    return sums.where(~same).select(
        "category", "week_ending_date", "source_unit",
        *[U.to_metric_tons(F.col(f"{name}_{side}"), pounds).alias(f"{name}_{side}") for name in COMPARED for side in sides],
    )


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Which weekly category totals the current refresh changes, with the figures before and after."""
    state, tables = _deployment(spark, folder, "refresh_impact")
    outcomes = run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    return impact_of(tables, tables["export_weeks"], read_store(spark, state.store), outcomes)


def known_at(
    store: DataFrame, manifest: DataFrame, commodities: DataFrame, units: DataFrame, days_after: tuple[int, ...] = DAYS_AFTER
) -> DataFrame:
    """Metric tons of each season as known some days after its end, beside those known today.

    A season is a commodity's market year; it ends with the latest end in the
    manifest. A revision of a record holds from its release until the next
    one of the same record, so each season's dates only have to be placed
    among these times. Records without a release date are never known.
    """
    order = ["weekly_exports", "gross_new_sales", "outstanding_sales", "market_year", "unit_id"]
    keyed = store.dropna(subset=RECORD_KEY)
    revisions = keyed.groupBy(*RECORD_KEY, "data_release_date").agg(F.max(F.struct(*order)).alias("row"))
    in_order = Window.partitionBy(*RECORD_KEY).orderBy(F.col("data_release_date").asc_nulls_first())
    revisions = revisions.select(
        *RECORD_KEY, "row.*", F.col("data_release_date").alias("known_from"), F.lead("data_release_date").over(in_order).alias("known_until")
    )
    named = resolve_units(revisions, commodities, units).where(U.weight_flag(F.col("unit_name")))
    tons = U.to_metric_tons(F.coalesce("weekly_exports", F.lit(0)), U.pound_flag(F.col("unit_name")))

    newest = store.agg(F.max("data_release_date").cast("string").alias("newest")).first()["newest"]
    ends = R.typed_manifest(manifest).groupBy(*SLICE_KEY).agg(F.max("market_year_end").alias("end")).where("end is not null")
    dates = ends.select(*SLICE_KEY, "end", F.explode(F.array(*map(F.lit, days_after))).alias("days_after"))
    dates = dates.select(*SLICE_KEY, "days_after", (F.col("end") + F.make_dt_interval("days_after")).alias("as_of"))
    dates = dates.where(F.col("as_of") <= F.lit(newest).cast("timestamp_ntz"))

    current = F.col("known_until").isNull()
    known = (F.col("known_from") <= F.col("as_of")) & (current | (F.col("as_of") < F.col("known_until")))
    placed = named.withColumn("tons", tons).join(bounded_broadcast(dates), SLICE_KEY)
    return (
        placed.groupBy(*SLICE_KEY, "days_after", "as_of")
        .agg(
            F.max(current).alias("has_current"),
            F.sum(F.when(known, F.col("tons")).otherwise(0.0)).alias("known_tons"),
            F.sum(F.when(current, F.col("tons")).otherwise(0.0)).alias("current_tons"),
        )
        .where("has_current").drop("has_current")
    )


def exports_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals as known at the season's end and 30, 90 and 365 days later, beside today's."""
    t = Tables(spark, folder)
    return known_at(t["export_weeks"], t["release_dates"], t["commodities"], t["units"])
