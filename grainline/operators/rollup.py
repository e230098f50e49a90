"""The shared rollup of the fact table by keys and source unit.

Rows are summed by the grouping keys and the *source* unit name, and only then
converted: pound sums are multiplied once by the pound to metric ton factor
and relabelled. Units are never regrouped after relabelling, so a group that
holds both pounds and tons yields two rows that may share a key and label; the
output key is not unique by design.

Spark pre-aggregates each partition before the shuffle (partial then final
hash aggregate), so a hot key such as one large destination costs one small
row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.functions import units as U


def non_totals(fact: DataFrame) -> DataFrame:
    """Fact rows of commodities that are not themselves a category total."""
    return fact.where(F.col("category_total_marker").isNull())


def weight_units(df: DataFrame, column: str = "unit_name") -> DataFrame:
    """Rows whose unit name contains ``pound`` or ``ton`` (``cartons`` passes)."""
    return df.where(U.weight_flag(F.col(column)))


def unit_rollup(
    rows: DataFrame,
    keys: list[str | Column],
    measures: dict[str, str],
    label: str,
    factor: float = U.LB_TO_MT,
) -> DataFrame:
    """Sum ``measures`` (output name to input column) by ``keys`` and source unit.

    Sums ignore nulls and are null when every input is null. Pound groups are
    converted after summing and their unit becomes ``label``; all measures are
    returned as doubles.
    """
    grouped = rows.groupBy(*keys, F.col("unit_name").alias("_src_unit")).agg(
        *[F.sum(src).alias(out) for out, src in measures.items()]
    )
    return convert_sums(grouped, grouped.columns[: len(keys)], "_src_unit", list(measures), label, factor)


def convert_sums(
    sums: DataFrame,
    keys: list[str],
    unit_column: str,
    measures: list[str],
    label: str,
    factor: float = U.LB_TO_MT,
) -> DataFrame:
    """Convert already summed measures of pound units and relabel them."""
    is_pound = U.pound_flag(F.col(unit_column))
    return sums.select(
        *keys,
        U.converted_label(F.col(unit_column), is_pound, label).alias("unit_name"),
        *[U.to_metric_tons(F.col(m), is_pound, factor).alias(m) for m in measures],
    )


def tons_rows(fact: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Record-level metric tons: weight-unit rows of non-total commodities.

    ``weekly_tons``, ``gross_new_sales_tons`` and ``outstanding_sales_tons``
    are doubles, converted on pound rows, whose unit becomes ``metric tons``.
    """
    rows = weight_units(non_totals(fact))
    is_pound = U.pound_flag(F.col("unit_name"))
    return rows.select(
        "commodity_code",
        "country_code",
        "country_name",
        "week_ending_date",
        "category",
        U.converted_label(F.col("unit_name"), is_pound, U.YEARLY_TONS_LABEL).alias("unit_name"),
        U.to_metric_tons(F.col("weekly_exports"), is_pound).alias("weekly_tons"),
        U.to_metric_tons(F.col("gross_new_sales"), is_pound).alias("gross_new_sales_tons"),
        U.to_metric_tons(F.col("outstanding_sales"), is_pound).alias("outstanding_sales_tons"),
        *(extra or []),
    )
