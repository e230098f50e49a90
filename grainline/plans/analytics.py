"""Analytics over the slice store: inventories, revisions, balances, rankings and sketches.

"Latest row per key" questions are answered with an aggregate of a struct
(``max(struct(order..., payload...))``) rather than a window: the aggregate is
combined on the map side, so a key repeated millions of times, or a
destination holding a third of all rows, never gathers in one task. Windows
are used only on already aggregated rows, whose partitions are bounded (the
weeks of one year, or the destinations of one category and year).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.operators import releases as R
from grainline.operators.enrich import resolve_units
from grainline.operators.rollup import tons_rows
from grainline.plans.models import (
    category_week_tons_of,
    fact_of,
)
from grainline.plans.checks import row_multiplicity
from grainline.schemas import EXPORT_WEEKS, RECORD_KEY, SLICE_KEY
from grainline.sources.tables import Tables

ALL_STORE_COLUMNS = [f.name for f in EXPORT_WEEKS.fields]


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """For each key, the row greatest in ``order`` (nulls lowest), then in ``cols``.

    Implemented as one ``max(struct(...))`` aggregate: partial aggregation
    keeps one candidate per key per task before the shuffle.
    """
    rest = [c for c in cols if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = rows.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols if c not in keys])


def deduplicated_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per record key: the latest published revision.

    Ties on the release are broken by the greatest weekly exports, gross new
    sales and outstanding sales (nulls lowest), then by the remaining columns,
    so the choice is deterministic; exact copies collapse.
    """
    store = Tables(spark, folder)["export_weeks"].where(
        F.col("commodity_code").isNotNull()
        & F.col("country_code").isNotNull()
        & F.col("week_ending_date").isNotNull()
    )
    order = ["data_release_date", "weekly_exports", "gross_new_sales", "outstanding_sales"]
    out = latest_per_key(store, RECORD_KEY, order, ALL_STORE_COLUMNS)
    return out.select(*ALL_STORE_COLUMNS)


def year_end_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Closing position per commodity, destination and market year: the last reported week."""
    store = Tables(spark, folder)["export_weeks"].where(
        F.col("commodity_code").isNotNull() & F.col("country_code").isNotNull()
    )
    order = [
        "week_ending_date",
        "data_release_date",
        "outstanding_sales",
        "accumulated_exports",
        "current_my_total_commitment",
        "unit_id",
    ]
    out = latest_per_key(store, ["commodity_code", "country_code", "market_year"], order, order)
    return out.select(
        "commodity_code",
        "country_code",
        "market_year",
        F.col("week_ending_date").alias("last_week"),
        "outstanding_sales",
        "accumulated_exports",
        "current_my_total_commitment",
        "unit_id",
    )


def mixed_unit_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Slices whose records resolve to more than one unit name."""
    t = Tables(spark, folder)
    rows = t["export_weeks"].where(F.col("commodity_code").isNotNull()).select(
        "commodity_code", "market_year", "unit_id"
    )
    resolved = resolve_units(
        rows, t["commodities"], t["units"], keep=["commodity_code", "market_year", "unit_name"]
    )
    per_unit = resolved.groupBy(*SLICE_KEY, "unit_name").agg(F.count(F.lit(1)).alias("n"))
    # The main unit has the most rows; the smallest name wins ties.
    main = F.min(F.struct(F.negative(F.col("n")).alias("neg_rows"), F.col("unit_name")))
    return (
        per_unit.groupBy(*SLICE_KEY)
        .agg(
            F.count(F.lit(1)).alias("unit_names"),
            F.sum("n").alias("rows"),
            main.alias("_main"),
        )
        .where(F.col("unit_names") > 1)
        .select(*SLICE_KEY, "unit_names", "rows", F.col("_main.unit_name").alias("main_unit"))
    )


def _store_counts(store: DataFrame) -> DataFrame:
    return store.where(F.col("commodity_code").isNotNull()).groupBy(*SLICE_KEY).agg(
        F.count(F.lit(1)).alias("store_rows")
    )


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which slices the manifest, the ledger and the store each know, with stored row counts.

    The three key sets are tagged and unioned, then grouped once: one shuffle
    of small rows instead of two full outer joins.
    """
    t = Tables(spark, folder)
    nonnull = F.col("commodity_code").isNotNull() & F.col("market_year").isNotNull()
    manifest = t["release_dates"].where(nonnull).select(
        *SLICE_KEY, F.lit(1).alias("m"), F.lit(0).alias("l"), F.lit(0).cast("bigint").alias("s")
    )
    ledger = t["release_ledger"].where(nonnull).select(
        *SLICE_KEY, F.lit(0).alias("m"), F.lit(1).alias("l"), F.lit(0).cast("bigint").alias("s")
    )
    store = _store_counts(t["export_weeks"]).where(F.col("market_year").isNotNull()).select(
        *SLICE_KEY, F.lit(0).alias("m"), F.lit(0).alias("l"), F.col("store_rows").alias("s")
    )
    return (
        manifest.unionByName(ledger)
        .unionByName(store)
        .groupBy(*SLICE_KEY)
        .agg(
            (F.max("m") == 1).alias("in_manifest"),
            (F.max("l") == 1).alias("in_ledger"),
            F.sum("s").alias("store_rows"),
        )
    )


def withdrawn_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Slices the ledger knows but the manifest no longer lists, with their stored rows."""
    t = Tables(spark, folder)
    diff = R.release_diff(R.typed_manifest(t["release_dates"]), t["release_ledger"])
    gone = diff.where(F.col("in_ledger") & ~F.col("in_manifest")).select(
        *SLICE_KEY, "previous_release_time_stamp"
    )
    return gone.join(_store_counts(t["export_weeks"]), SLICE_KEY, "left").select(
        *SLICE_KEY,
        "previous_release_time_stamp",
        F.coalesce(F.col("store_rows"), F.lit(0)).cast("bigint").alias("store_rows"),
    )


def slice_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of every stored slice: size, distinct rows, coverage and latest publication."""
    per_row = row_multiplicity(Tables(spark, folder)["export_weeks"])
    return per_row.groupBy(*SLICE_KEY).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("country_code").alias("countries"),
        F.min("week_ending_date").alias("first_week"),
        F.max("week_ending_date").alias("last_week"),
        F.max("data_release_date").alias("latest_release"),
    )


def new_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """When each commodity first shipped to each destination."""
    store = Tables(spark, folder)["export_weeks"].where(
        F.col("commodity_code").isNotNull()
        & F.col("country_code").isNotNull()
        & (F.col("weekly_exports") > 0)
    )
    return store.groupBy("commodity_code", "country_code").agg(
        F.min("market_year").alias("first_market_year"), F.min("week_ending_date").alias("first_week")
    )


def export_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Per commodity, market year and week: shipped so far against total commitments."""
    store = Tables(spark, folder)["export_weeks"].where(F.col("commodity_code").isNotNull())
    agg = store.groupBy(*SLICE_KEY, "week_ending_date").agg(
        F.sum("accumulated_exports").alias("accumulated"),
        F.sum("current_my_total_commitment").alias("commitment"),
    )
    pace = F.when(F.col("commitment") != 0, F.col("accumulated") / F.col("commitment"))
    return agg.withColumn("pace", pace.cast("double"))


def revised_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys published more than once, with first and latest release and the change."""
    store = Tables(spark, folder)["export_weeks"].where(
        F.col("commodity_code").isNotNull()
        & F.col("country_code").isNotNull()
        & F.col("week_ending_date").isNotNull()
        & F.col("data_release_date").isNotNull()
    )
    # Nearly every record is a group of its own. The greatest struct is found in sorted
    # rows, which spill to disk, where a plain maximum keeps all groups of a task in memory.
    per_release = store.groupBy(*RECORD_KEY, "data_release_date").agg(
        F.max(F.struct("weekly_exports"))["weekly_exports"].alias("w")
    )
    out = per_release.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("data_release_date", "w")).alias("_first"),
        F.max(F.struct("data_release_date", "w")).alias("_last"),
    )
    return out.where(F.col("versions") >= 2).select(
        *RECORD_KEY,
        "versions",
        F.col("_first.data_release_date").alias("first_release"),
        F.col("_last.data_release_date").alias("latest_release"),
        (F.col("_last.w") - F.col("_first.w")).alias("weekly_exports_change"),
    )


def destination_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per slice: number of destinations and the top destination's share of exports."""
    store = Tables(spark, folder)["export_weeks"].where(F.col("commodity_code").isNotNull())
    per_country = store.groupBy(*SLICE_KEY, "country_code").agg(
        F.sum("weekly_exports").alias("exports")
    )
    positive = F.col("country_code").isNotNull() & (F.col("exports") > 0)
    # Largest exports first, then the smallest code.
    top = F.max(
        F.when(
            positive,
            F.struct(F.col("exports"), F.negative(F.col("country_code")).alias("neg_code")),
        )
    )
    agg = per_country.groupBy(*SLICE_KEY).agg(
        F.count_if(positive).alias("destinations"),
        F.coalesce(F.sum("exports"), F.lit(0)).cast("bigint").alias("total_exports"),
        top.alias("_top"),
    )
    top_code = F.negative(F.col("_top.neg_code"))
    share = F.when(F.col("total_exports") != 0, F.col("_top.exports") / F.col("total_exports"))
    return agg.select(
        *SLICE_KEY,
        "destinations",
        "total_exports",
        top_code.alias("top_country_code"),
        F.when(top_code.isNotNull(), share).cast("double").alias("top_share"),
    )


def top_destinations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` destinations taking the most metric tons per category and calendar year."""
    tons = tons_rows(fact_of(Tables(spark, folder)))
    per = (
        tons.groupBy("category", F.year("week_ending_date").alias("reporting_year"), "country_name")
        .agg(F.sum("weekly_tons").alias("tons"))
        .where(F.col("tons").isNotNull())
    )
    w = Window.partitionBy("category", "reporting_year").orderBy(
        F.col("tons").desc(), F.col("country_name").asc()
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "reporting_year", "rank", "country_name", "tons")
    )


def category_ytd_tons(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year-to-date metric tons per category, week by week."""
    weekly = category_week_tons_of(tons_rows(fact_of(Tables(spark, folder))))
    w = (
        Window.partitionBy("category", F.year("week_ending_date"))
        .orderBy("week_ending_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weekly.select(
        "category",
        "week_ending_date",
        "weekly_tons",
        F.sum(F.coalesce(F.col("weekly_tons"), F.lit(0.0))).over(w).alias("ytd_tons"),
    )


def accumulated_running_check(spark: SparkSession, folder: str) -> DataFrame:
    """Does accumulated exports equal the running sum of weekly exports?

    Per commodity, destination and market year, the current version of each
    week (latest release, as in ``deduplicated_exports``) is taken, weekly
    exports are summed in week order, and the running sum is compared with
    the reported accumulated exports. One row per series: weeks checked,
    weeks that disagree, the first such week and the largest difference.
    """
    store = Tables(spark, folder)["export_weeks"].where(
        F.col("commodity_code").isNotNull()
        & F.col("country_code").isNotNull()
        & F.col("week_ending_date").isNotNull()
    )
    key = ["commodity_code", "country_code", "market_year"]
    order = ["data_release_date", "weekly_exports", "accumulated_exports"]
    current = latest_per_key(
        store, [*key, "week_ending_date"], order, [*key, "week_ending_date", *order]
    )
    w = Window.partitionBy(*key).orderBy("week_ending_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = current.withColumn(
        "running", F.sum(F.coalesce(F.col("weekly_exports"), F.lit(0))).over(w)
    )
    checked = F.col("accumulated_exports").isNotNull()
    bad = checked & (F.col("accumulated_exports") != F.col("running"))
    return running.groupBy(*key).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(checked).alias("checked"),
        F.count_if(bad).alias("mismatches"),
        F.min(F.when(bad, F.col("week_ending_date"))).alias("first_mismatch_week"),
        F.max(F.when(checked, F.abs(F.col("accumulated_exports") - F.col("running")))).alias(
            "max_abs_difference"
        ),
    )


# --- sketches -------------------------------------------------------------------


def approx_distinct_destinations(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct destinations per slice (1% standard error).

    A sketch takes memory only for the destinations it has met, so many slices
    fit in a task, and a task with more of them sorts its rows by slice.
    """
    store = Tables(spark, folder)["export_weeks"].where(F.col("commodity_code").isNotNull())
    sketch = F.hll_sketch_agg("country_code", math.ceil(2 * math.log2(1.04 / rsd)))
    return store.groupBy(*SLICE_KEY).agg(F.hll_sketch_estimate(sketch).cast("double").alias("destinations"))


def approx_weekly_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of weekly metric tons per record, per category.

    ``percentile_approx`` keeps a mergeable quantile summary per task, with a
    rank error of about ``1 / accuracy``.
    """
    tons = tons_rows(fact_of(Tables(spark, folder))).where(F.col("weekly_tons").isNotNull())
    q = F.percentile_approx("weekly_tons", [0.5, 0.9], accuracy)
    return (
        tons.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_destinations(spark: SparkSession, folder: str, share: float = 0.02) -> DataFrame:
    """Heavy-hitter destinations: countries holding more than ``share`` of all records.

    Counting per destination is a grouped count with map-side combining, whose
    output is bounded by the number of destinations, so the counts are exact
    at the cost of a sketch. The total is a scalar subquery, not a join.
    """
    store = Tables(spark, folder)["export_weeks"].where(F.col("country_code").isNotNull())
    counts = store.groupBy("country_code").agg(F.count(F.lit(1)).alias("records"))
    total = store.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("records") > F.lit(share) * total).select(
        "country_code", F.col("records").cast("double").alias("records")
    )


STORE_RECONCILIATION_SQL = """
with m as (select distinct commodity_code, market_year from release_dates
           where commodity_code is not null and market_year is not null),
l as (select distinct commodity_code, market_year from release_ledger),
s as (select commodity_code, market_year, count(*) as n from export_weeks
      where commodity_code is not null and market_year is not null group by all),
k as (select * from m union select * from l union select commodity_code, market_year from s)
select k.commodity_code, k.market_year,
    m.commodity_code is not null as in_manifest, l.commodity_code is not null as in_ledger,
    coalesce(s.n, 0) as store_rows
from k
left join m using (commodity_code, market_year)
left join l using (commodity_code, market_year)
left join s using (commodity_code, market_year)
"""

YEAR_END_BALANCE_SQL = """
select commodity_code, country_code, market_year, week_ending_date as last_week,
    outstanding_sales, accumulated_exports, current_my_total_commitment, unit_id
from (
    select *, row_number() over (partition by commodity_code, country_code, market_year
        order by week_ending_date desc nulls last, data_release_date desc nulls last,
                 outstanding_sales desc nulls last, accumulated_exports desc nulls last,
                 current_my_total_commitment desc nulls last, unit_id desc nulls last) as rn
    from export_weeks where commodity_code is not null and country_code is not null
) where rn = 1
"""

DEDUPLICATED_EXPORTS_SQL = """
select commodity_code, country_code, weekly_exports, accumulated_exports, outstanding_sales,
    gross_new_sales, current_my_net_sales, current_my_total_commitment,
    next_my_outstanding_sales, next_my_net_sales, week_ending_date, unit_id,
    data_release_date, market_year
from (
    select *, row_number() over (partition by commodity_code, country_code, week_ending_date
        order by data_release_date desc nulls last, weekly_exports desc nulls last,
                 gross_new_sales desc nulls last, outstanding_sales desc nulls last,
                 accumulated_exports desc nulls last, current_my_net_sales desc nulls last,
                 current_my_total_commitment desc nulls last,
                 next_my_outstanding_sales desc nulls last, next_my_net_sales desc nulls last,
                 unit_id desc nulls last, market_year desc nulls last) as rn
    from export_weeks
    where commodity_code is not null and country_code is not null and week_ending_date is not null
) where rn = 1
"""

FULL_ROW_SQL = """(commodity_code, country_code, weekly_exports, accumulated_exports,
        outstanding_sales, gross_new_sales, current_my_net_sales, current_my_total_commitment,
        next_my_outstanding_sales, next_my_net_sales, week_ending_date, unit_id,
        data_release_date, market_year)"""

SLICE_CATALOG_SQL = f"""
select commodity_code, market_year, count(*) as rows,
    count(distinct {FULL_ROW_SQL}) as distinct_rows,
    count(distinct country_code) as countries,
    min(week_ending_date) as first_week, max(week_ending_date) as last_week,
    max(data_release_date) as latest_release
from export_weeks group by all
"""

WITHDRAWN_SLICES_SQL = """
with l as (select commodity_code, market_year, max(release_time_stamp) as p
           from release_ledger group by all),
m as (select distinct commodity_code, market_year from release_dates
      where commodity_code is not null and market_year is not null)
select l.commodity_code, l.market_year, l.p as previous_release_time_stamp,
    (select count(*) from export_weeks e
     where e.commodity_code = l.commodity_code and e.market_year = l.market_year) as store_rows
from l anti join m using (commodity_code, market_year)
"""

NEW_DESTINATIONS_SQL = """
select commodity_code, country_code, min(market_year) as first_market_year,
    min(week_ending_date) as first_week
from export_weeks
where commodity_code is not null and country_code is not null and weekly_exports > 0
group by all
"""

EXPORT_PACE_SQL = """
select commodity_code, market_year, week_ending_date,
    sum(accumulated_exports) as accumulated, sum(current_my_total_commitment) as commitment,
    case when sum(current_my_total_commitment) <> 0
         then cast(sum(accumulated_exports) as double) / cast(sum(current_my_total_commitment) as double)
    end as pace
from export_weeks where commodity_code is not null group by all
"""

REVISED_RECORDS_SQL = """
with r as (
    select commodity_code, country_code, week_ending_date, data_release_date,
        max(weekly_exports) as w
    from export_weeks
    where commodity_code is not null and country_code is not null
      and week_ending_date is not null and data_release_date is not null
    group by all
), k as (
    select commodity_code, country_code, week_ending_date, count(*) as versions,
        min(data_release_date) as first_release, max(data_release_date) as latest_release
    from r group by all having count(*) >= 2
)
select k.commodity_code, k.country_code, k.week_ending_date, k.versions,
    k.first_release, k.latest_release, l.w - f.w as weekly_exports_change
from k
join r l on l.commodity_code = k.commodity_code and l.country_code = k.country_code
    and l.week_ending_date = k.week_ending_date and l.data_release_date = k.latest_release
join r f on f.commodity_code = k.commodity_code and f.country_code = k.country_code
    and f.week_ending_date = k.week_ending_date and f.data_release_date = k.first_release
"""

DESTINATION_CONCENTRATION_SQL = """
with p as (
    select commodity_code, market_year, country_code, sum(weekly_exports) as exports
    from export_weeks where commodity_code is not null group by all
), t as (
    select commodity_code, market_year,
        count(*) filter (where country_code is not null and exports > 0) as destinations,
        coalesce(sum(exports), 0) as total_exports
    from p group by all
), top as (
    select commodity_code, market_year,
        arg_max(country_code, (exports, -country_code)) as top_country_code,
        max(exports) as top_exports
    from p where country_code is not null and exports > 0 group by all
)
select t.commodity_code, t.market_year, t.destinations, t.total_exports, top.top_country_code,
    case when t.total_exports <> 0 and top.top_country_code is not null
         then top.top_exports / t.total_exports end as top_share
from t left join top
  on t.commodity_code is not distinct from top.commodity_code and t.market_year = top.market_year
"""


ACCUMULATED_RUNNING_CHECK_SQL = """
with cur as (
    select commodity_code, country_code, market_year, week_ending_date, weekly_exports, accumulated_exports
    from (
        select *, row_number() over (
            partition by commodity_code, country_code, market_year, week_ending_date
            order by data_release_date desc nulls last, weekly_exports desc nulls last,
                     accumulated_exports desc nulls last) as rn
        from export_weeks
        where commodity_code is not null and country_code is not null and week_ending_date is not null
    ) where rn = 1
), r as (
    select *, sum(coalesce(weekly_exports, 0)) over (
        partition by commodity_code, country_code, market_year order by week_ending_date
        rows between unbounded preceding and current row) as running
    from cur
)
select commodity_code, country_code, market_year, count(*) as weeks,
    count(*) filter (where accumulated_exports is not null) as checked,
    count(*) filter (where accumulated_exports is not null and accumulated_exports <> running) as mismatches,
    min(week_ending_date) filter (where accumulated_exports is not null and accumulated_exports <> running)
        as first_mismatch_week,
    max(abs(accumulated_exports - running)) filter (where accumulated_exports is not null) as max_abs_difference
from r group by all
"""

APPROX_TOP_DESTINATIONS_SQL = """
select country_code, cast(count(*) as double) as records
from export_weeks where country_code is not null
group by all
having count(*) > 0.02 * (select count(*) from export_weeks where country_code is not null)
"""
