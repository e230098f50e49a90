"""Enrichment of weekly export records with lookup names and curated categories.

All lookups are small and joined by broadcast (behind a row bound), so the
record side is never shuffled: the whole staging view is one scan of the
store followed by map-side hash joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.functions import units as U
from grainline.operators.joins import bounded_broadcast, bounded_broadcasts
from grainline.schemas import MEASURES

ENRICHED_COLUMNS = [
    "commodity_code",
    "commodity_name",
    "country_code",
    "country_name",
    "region_id",
    "region_name",
    *MEASURES,
    "week_ending_date",
    "unit_id",
    "unit_name",
]
FACT_COLUMNS = [*ENRICHED_COLUMNS, "category", "category_total_marker"]


def resolve_units(
    records: DataFrame, commodities: DataFrame, units: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Attach ``unit_name`` to records: the row's unit, or the commodity's when
    the row's ``unit_id`` is null. An unknown row unit does not fall back.

    The fallback is written as an equi-join on ``coalesce(row unit, commodity
    unit)``, which plans as a broadcast hash join rather than a nested loop.
    """
    c, u = bounded_broadcasts(
        commodities.select(F.col("commodity_code").alias("_c_code"), F.col("unit_id").alias("_c_unit")),
        units.select(F.col("unit_id").alias("_u_id"), F.col("unit_names").alias("_u_names")),
    )
    out = records.join(c, records["commodity_code"] == c["_c_code"], "left")
    out = out.join(u, F.coalesce(out["unit_id"], out["_c_unit"]) == u["_u_id"], "left")
    out = out.withColumn("unit_name", U.normalize_unit_name(F.col("_u_names")))
    cols = keep if keep is not None else [*records.columns, "unit_name"]
    return out.select(*cols)


def enrich_exports(
    exports: DataFrame,
    commodities: DataFrame,
    countries: DataFrame,
    regions: DataFrame,
    units: DataFrame,
    extra_columns: list[str] | None = None,
) -> DataFrame:
    """The staging view: one row per export record with names attached.

    Unmatched lookups keep the record and default the name. ``region_id`` is
    the region table's own key, so it is null when the country's region is
    unknown. Repeated records and repeated lookup keys are kept as they are
    (bag semantics). ``extra_columns`` passes more record columns through,
    such as ``market_year``.
    """
    c, k, r, u = bounded_broadcasts(
        commodities.select(
            F.col("commodity_code").alias("_c_code"),
            F.col("commodity_name").alias("_c_name"),
            F.col("unit_id").alias("_c_unit"),
        ),
        countries.select(
            F.col("country_code").alias("_k_code"),
            F.col("country_description").alias("_k_name"),
            F.col("region_id").alias("_k_region"),
        ),
        regions.select(F.col("region_id").alias("_r_id"), F.col("region_name").alias("_r_name")),
        units.select(F.col("unit_id").alias("_u_id"), F.col("unit_names").alias("_u_names")),
    )
    e = exports
    out = (
        e.join(c, e["commodity_code"] == c["_c_code"], "left")
        .join(k, e["country_code"] == k["_k_code"], "left")
        .join(r, F.col("_k_region") == r["_r_id"], "left")
        .join(u, F.coalesce(e["unit_id"], F.col("_c_unit")) == u["_u_id"], "left")
    )
    return out.select(
        e["commodity_code"],
        F.coalesce(F.col("_c_name"), F.lit(U.NO_COMMODITY_NAME)).alias("commodity_name"),
        e["country_code"],
        F.coalesce(F.col("_k_name"), F.lit(U.NO_COUNTRY_NAME)).alias("country_name"),
        F.col("_r_id").alias("region_id"),
        F.coalesce(F.col("_r_name"), F.lit(U.NO_REGION_NAME)).alias("region_name"),
        *[e[m] for m in MEASURES],
        e["week_ending_date"],
        e["unit_id"],
        U.normalize_unit_name(F.col("_u_names")).alias("unit_name"),
        *[e[x] for x in (extra_columns or [])],
    )


def categorize(enriched: DataFrame, categories: DataFrame) -> DataFrame:
    """The fact: enriched rows matched to the category seed by commodity code.

    Only matched rows survive (an inner join), so null codes and commodities
    missing from the seed drop out, and a code listed n times yields n rows.
    Category totals are kept; rollups filter them.
    """
    seed = bounded_broadcast(
        categories.where(F.col("commodity_code").isNotNull()).select(
            F.col("commodity_code").alias("_s_code"), "category", "category_total_marker"
        )
    )
    out = enriched.join(seed, enriched["commodity_code"] == seed["_s_code"], "inner")
    return out.drop("_s_code")


def limit_for_test_run(enriched: DataFrame, is_test_run: bool = True, rows: int = 100) -> DataFrame:
    """A cheap development slice of the staging view.

    When ``is_test_run`` is on, the first ``rows`` rows in ascending order of
    the record key and then every other column (nulls first), so the slice is
    repeatable; otherwise the whole view. Spark plans the ordered limit as a
    per-partition top-k, so only ``rows`` rows per task reach the final merge.
    """
    if not is_test_run:
        return enriched
    order = ["commodity_code", "country_code", "week_ending_date", "unit_id"]
    order += [c for c in enriched.columns if c not in order]
    return enriched.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(rows)
