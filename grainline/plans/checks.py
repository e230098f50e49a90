"""Data tests over the slice store, the lookups, the seed and the curated sheet.

Checks report and never fail the job. Each one aggregates before it joins: the
store is reduced to one row per code or slice with map-side partial
aggregation, and only those small results meet the lookups, so a code that
holds a third of all rows costs one row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.time import hours_between
from grainline.operators import releases as R
from grainline.operators.enrich import resolve_units
from grainline.operators.joins import bounded_broadcast
from grainline.functions import units as U
from grainline.schemas import EXPORT_WEEKS, RECORD_KEY, SLICE_KEY
from grainline.sources.tables import Tables

ALL_STORE_COLUMNS = [f.name for f in EXPORT_WEEKS.fields]


def not_null_check_of(store: DataFrame, column: str = "commodity_code") -> DataFrame:
    """Warn-only test: rows with a null ``column``; status ``warn`` or ``pass``."""
    # As a filter, the test lets Spark pass over files and partitions without a null.
    failures = store.where(F.col(column).isNull()).agg(F.count(F.lit(1)).alias("failures"))
    return failures.select(
        F.lit(column).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") > 0, "warn").otherwise("pass").alias("status"),
    )


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Warn-only test of the store: how many records have a null commodity code."""
    return not_null_check_of(Tables(spark, folder)["export_weeks"])


def row_multiplicity(store: DataFrame) -> DataFrame:
    """Distinct full rows (nulls equal) with how often each occurs."""
    return store.groupBy(*ALL_STORE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def composite_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys (commodity, country, week) held by more than one stored row."""
    return repeated_keys(Tables(spark, folder)["export_weeks"])


def repeated_keys(store: DataFrame) -> DataFrame:
    """Complete record keys that several rows of ``store`` hold, with the number of rows and of distinct rows."""
    keyed = store.where(
        F.col("commodity_code").isNotNull()
        & F.col("country_code").isNotNull()
        & F.col("week_ending_date").isNotNull()
    )
    per_row = row_multiplicity(keyed)
    return (
        per_row.groupBy(*RECORD_KEY)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def _codes(kind: str, code) -> object:
    return F.struct(F.lit(kind).alias("kind"), code.cast("bigint").alias("code"))


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used by records (or countries) that their lookup table lacks.

    One scan of the store emits a (kind, code) pair per referenced code and
    counts them with map-side combining; only those counts meet the lookups,
    in one broadcast anti-join against all known (kind, code) pairs.
    """
    t = Tables(spark, folder)
    refs = t["export_weeks"].select(
        F.explode(
            F.array(
                _codes("commodity", F.col("commodity_code")),
                _codes("country", F.col("country_code")),
                _codes("unit", F.col("unit_id")),
            )
        ).alias("r")
    ).select("r.kind", "r.code")
    refs = refs.unionByName(t["countries"].select(F.lit("region").alias("kind"), F.col("region_id").alias("code")))
    counts = refs.where(F.col("code").isNotNull()).groupBy("kind", "code").agg(F.count(F.lit(1)).alias("rows"))
    known = (
        t["commodities"].select(F.lit("commodity").alias("kind"), F.col("commodity_code").alias("code"))
        .unionByName(t["countries"].select(F.lit("country").alias("kind"), F.col("country_code").alias("code")))
        .unionByName(t["units"].select(F.lit("unit").alias("kind"), F.col("unit_id").alias("code")))
        .unionByName(t["regions"].select(F.lit("region").alias("kind"), F.col("region_id").alias("code")))
    )
    return counts.join(bounded_broadcast(known), ["kind", "code"], "left_anti").select("kind", "code", "rows")


def commitment_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per slice: rows whose total commitment is not accumulated exports plus outstanding sales."""
    store = Tables(spark, folder)["export_weeks"]
    tc, ae, os_ = (
        F.col("current_my_total_commitment"),
        F.col("accumulated_exports"),
        F.col("outstanding_sales"),
    )
    checked = tc.isNotNull() & ae.isNotNull() & os_.isNotNull()
    return store.groupBy(*SLICE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (tc != ae + os_)).alias("mismatches"),
    )


def out_of_year_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records whose week lies outside their slice's market-year bounds."""
    t = Tables(spark, folder)
    bounds = (
        R.typed_manifest(t["release_dates"])
        .groupBy(*SLICE_KEY)
        .agg(F.min("market_year_start").alias("market_year_start"), F.max("market_year_end").alias("market_year_end"))
        .where(F.col("market_year_start").isNotNull() & F.col("market_year_end").isNotNull())
    )
    store = t["export_weeks"].select(
        "commodity_code", "market_year", "country_code", "week_ending_date", "data_release_date"
    )
    joined = store.join(bounded_broadcast(bounds), SLICE_KEY, "inner")
    week = F.col("week_ending_date")
    outside = (week < F.col("market_year_start")) | (
        week >= F.date_add(F.col("market_year_end"), 1).cast("timestamp_ntz")
    )
    return joined.where(outside).select(
        "commodity_code",
        "market_year",
        "country_code",
        "week_ending_date",
        "data_release_date",
        "market_year_start",
        "market_year_end",
    )


DEFAULT_AS_OF = _dt.datetime(2027, 1, 8, 0, 0, 0)


def source_freshness(
    spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF, max_age_hours: float = 6.0
) -> DataFrame:
    """Per commodity: age of its newest published record against a limit in hours."""
    store = Tables(spark, folder)["export_weeks"]
    latest = store.where(F.col("commodity_code").isNotNull()).groupBy("commodity_code").agg(
        F.max("data_release_date").alias("latest_release")
    )
    # The as-of time is parsed from text, so no time zone enters the literal.
    as_of_ntz = F.to_timestamp_ntz(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    age = hours_between(as_of_ntz, F.col("latest_release"))
    return latest.select(
        "commodity_code",
        "latest_release",
        age.alias("age_hours"),
        F.when(age.isNull() | (age > F.lit(float(max_age_hours))), "error")
        .otherwise("pass")
        .alias("status"),
    )


def uncategorized_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Commodities with stored records that the category seed lacks."""
    t = Tables(spark, folder)
    counts = (
        t["export_weeks"]
        .where(F.col("commodity_code").isNotNull())
        .groupBy("commodity_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    seeded = bounded_broadcast(
        t["commodity_categories"].where(F.col("commodity_code").isNotNull()).select("commodity_code")
    )
    names = bounded_broadcast(t["commodities"].select("commodity_code", "commodity_name"))
    return (
        counts.join(seeded, "commodity_code", "left_anti")
        .join(names, "commodity_code", "left")
        .select("commodity_code", "commodity_name", "rows")
    )


def unit_weight_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved unit names with row counts and how the yearly rollups treat them."""
    t = Tables(spark, folder)
    resolved = resolve_units(
        t["export_weeks"].select("commodity_code", "unit_id"),
        t["commodities"],
        t["units"],
        keep=["unit_name"],
    )
    counts = resolved.groupBy("unit_name").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "unit_name",
        "rows",
        U.weight_flag(F.col("unit_name")).alias("is_weight"),
        U.pound_flag(F.col("unit_name")).alias("is_pound"),
    )


def seed_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null, repeated and unknown commodity codes in the category seed."""
    t = Tables(spark, folder)
    seed = t["commodity_categories"]
    nulls = seed.agg(F.count_if(F.col("commodity_code").isNull()).alias("rows")).where(
        F.col("rows") > 0
    ).select(F.lit("null_code").alias("check"), F.lit(None).cast("bigint").alias("commodity_code"), "rows")
    per_code = seed.where(F.col("commodity_code").isNotNull()).groupBy("commodity_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    repeated = per_code.where(F.col("rows") > 1).select(
        F.lit("repeated_code").alias("check"), "commodity_code", "rows"
    )
    known = bounded_broadcast(t["commodities"].select("commodity_code"))
    unknown = per_code.join(known, "commodity_code", "left_anti").select(
        F.lit("unknown_code").alias("check"), "commodity_code", "rows"
    )
    return nulls.unionByName(repeated).unionByName(unknown)


def _squash(name):
    """Lower-case a name and strip surrounding white space (Unicode spaces included)."""
    return F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def sheet_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet names that miss a commodity only through case or surrounding blanks."""
    t = Tables(spark, folder)
    sheet = t["category_sheet"].where(F.col("name").isNotNull()).select(
        "name", _squash(F.col("name")).alias("_k")
    )
    names = t["commodities"].where(F.col("commodity_name").isNotNull()).select(
        "commodity_code", "commodity_name", _squash(F.col("commodity_name")).alias("_k")
    )
    return (
        sheet.join(bounded_broadcast(names), "_k", "inner")
        .where(F.col("name") != F.col("commodity_name"))
        .select("name", "commodity_code", "commodity_name")
    )


# Longest piece that a name is cut into to look for similar ones.
_PIECE = 4


def nearest_names(sheet: DataFrame, commodities: DataFrame) -> DataFrame:
    """For each sheet name that no commodity has, the commodity whose name is nearest.

    Case and surrounding white space do not count. Names are near if at most a
    fifth of the longer one's characters must be changed. Then at most a
    quarter of the commodity's ``m`` characters are, so of ``m // 4 + 1``
    pieces one is left unchanged and hardly moved: only names that share such
    a piece are compared. Null names are left out; a name without a near
    commodity has nulls.
    """
    known = commodities.where(F.col("commodity_name").isNotNull()).select("commodity_code", "commodity_name")
    names = sheet.where(F.col("name").isNotNull()).select("name").distinct()
    names = names.join(known, F.col("name") == F.col("commodity_name"), "left_anti")

    start, size, edits = F.col("start"), F.char_length("own"), F.floor(F.char_length("other") / _PIECE).cast("int")
    own = names.withColumn("own", _squash(F.col("name")))
    own = own.withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(size, F.lit(1)))))
    own = own.withColumn("length", F.explode(F.sequence(F.lit(1), F.least(F.greatest(size - start + 1, F.lit(1)), F.lit(_PIECE)))))
    own = own.select("name", "own", "start", F.substring("own", start, F.col("length")).alias("piece"))

    border = lambda i: F.floor(i * F.char_length("other") / (edits + 1)).cast("int")
    other = known.withColumn("other", _squash(F.col("commodity_name"))).withColumn("i", F.explode(F.sequence(F.lit(0), edits)))
    other = other.withColumn("other_start", border(F.col("i")) + 1)
    other = other.withColumn("piece", F.substring("other", F.col("other_start"), border(F.col("i") + 1) + 1 - F.col("other_start")))

    close = (F.abs(start - F.col("other_start")) <= edits) & (F.abs(size - F.char_length("other")) <= edits)
    pairs = own.join(other, "piece").where(close).select("name", "own", "commodity_code", "commodity_name", "other").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("own", "other"))
    near = pairs.where(F.col("distance") * 5 <= F.greatest(size, F.char_length("other")))
    best = near.groupBy("name").agg(F.min(F.struct("distance", "commodity_code", "commodity_name")).alias("best"))
    return names.join(best, "name", "left").select("name", "best.commodity_code", "best.commodity_name", "best.distance")


def sheet_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The commodity that each unmatched name of the curated sheet most probably means."""
    t = Tables(spark, folder)
    return nearest_names(t["category_sheet"], t["commodities"])


NOT_NULL_CHECK_SQL = """
select 'commodity_code' as column_name, count(*) filter (where commodity_code is null) as failures,
    case when count(*) filter (where commodity_code is null) > 0 then 'warn' else 'pass' end as status
from export_weeks
"""

COMPOSITE_KEY_CHECK_SQL = """
select commodity_code, country_code, week_ending_date, count(*) as rows,
    count(distinct (commodity_code, country_code, weekly_exports, accumulated_exports,
        outstanding_sales, gross_new_sales, current_my_net_sales, current_my_total_commitment,
        next_my_outstanding_sales, next_my_net_sales, week_ending_date, unit_id,
        data_release_date, market_year)) as distinct_rows
from export_weeks
where commodity_code is not null and country_code is not null and week_ending_date is not null
group by all having count(*) > 1
"""

ORPHAN_CODES_SQL = """
select 'commodity' as kind, commodity_code as code, count(*) as rows from export_weeks
where commodity_code is not null and commodity_code not in (select commodity_code from commodities)
group by all
union all
select 'country', country_code, count(*) from export_weeks
where country_code is not null and country_code not in (select country_code from countries)
group by all
union all
select 'unit', unit_id, count(*) from export_weeks
where unit_id is not null and unit_id not in (select unit_id from units)
group by all
union all
select 'region', region_id, count(*) from countries
where region_id is not null and region_id not in (select region_id from regions)
group by all
"""

COMMITMENT_IDENTITY_CHECK_SQL = """
select commodity_code, market_year, count(*) as rows,
    count(*) filter (where current_my_total_commitment is not null
        and accumulated_exports is not null and outstanding_sales is not null) as checked,
    count(*) filter (where current_my_total_commitment is not null
        and accumulated_exports is not null and outstanding_sales is not null
        and current_my_total_commitment <> accumulated_exports + outstanding_sales) as mismatches
from export_weeks group by all
"""

OUT_OF_YEAR_WEEKS_SQL = """
with m as (
    select commodity_code, market_year,
        min(strptime(market_year_start, '%Y-%m-%dT%H:%M:%S')) as market_year_start,
        max(strptime(market_year_end, '%Y-%m-%dT%H:%M:%S')) as market_year_end
    from release_dates where commodity_code is not null and market_year is not null
    group by all
)
select e.commodity_code, e.market_year, e.country_code, e.week_ending_date, e.data_release_date,
    m.market_year_start, m.market_year_end
from export_weeks e join m on e.commodity_code = m.commodity_code and e.market_year = m.market_year
where m.market_year_start is not null and m.market_year_end is not null
  and (e.week_ending_date < m.market_year_start
       or e.week_ending_date >= cast(cast(m.market_year_end as date) + interval 1 day as timestamp))
"""

SOURCE_FRESHNESS_SQL = """
select commodity_code, max(data_release_date) as latest_release,
    epoch_us(timestamp '2027-01-08 00:00:00' - max(data_release_date)) / 3600000000.0 as age_hours,
    case when max(data_release_date) is null
           or epoch_us(timestamp '2027-01-08 00:00:00' - max(data_release_date)) / 3600000000.0 > 6
         then 'error' else 'pass' end as status
from export_weeks where commodity_code is not null group by all
"""

UNCATEGORIZED_COMMODITIES_SQL = """
select e.commodity_code, c.commodity_name, count(*) as rows
from export_weeks e left join commodities c on e.commodity_code = c.commodity_code
where e.commodity_code is not null
  and e.commodity_code not in (select commodity_code from commodity_categories
                               where commodity_code is not null)
group by all
"""

SEED_CHECK_SQL = """
select 'null_code' as "check", cast(null as bigint) as commodity_code, count(*) as rows
from commodity_categories where commodity_code is null having count(*) > 0
union all
select 'repeated_code', commodity_code, count(*) from commodity_categories
where commodity_code is not null group by commodity_code having count(*) > 1
union all
select 'unknown_code', commodity_code, count(*) from commodity_categories
where commodity_code is not null and commodity_code not in (select commodity_code from commodities)
group by commodity_code
"""

SHEET_NAME_MISMATCHES_SQL = """
select s.name, c.commodity_code, c.commodity_name
from category_sheet s join commodities c
  on lower(trim(s.name)) = lower(trim(c.commodity_name))
where s.name is not null and c.commodity_name is not null and s.name <> c.commodity_name
"""
