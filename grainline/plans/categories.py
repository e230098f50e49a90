"""The category seed: curated sheet rows matched to commodity codes by name.

The sheet names commodities; the seed needs codes. Commodities and sheet are
fully outer-joined on the exact name, so unmatched commodities stay (with a
null category, which later rollups keep as its own group) and unmatched sheet
rows stay (with a null code, which the fact join then drops). Null names
match nothing, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.recode import CATEGORY_RECODES, recode
from grainline.session import workspace
from grainline.sinks import versioned
from grainline.sinks.files import CSV_OPTIONS, write_csv
from grainline.sources.tables import Tables

SEED_COLUMNS = ["commodity_code", "commodity_name", "category", "category_total_marker"]


def build_categories_of(commodities: DataFrame, sheet: DataFrame) -> DataFrame:
    """The seed rows: one per matched pair, plus every unmatched row of either side."""
    c = commodities.select("commodity_code", "commodity_name")
    s = sheet.select(
        F.col("name").alias("_name"),
        F.col("category").alias("_category"),
        F.col("category_total_marker").alias("_marker"),
    )
    matched = c.join(s, c["commodity_name"] == s["_name"], "full")
    return matched.select(
        "commodity_code",
        "commodity_name",
        recode(F.col("_category"), CATEGORY_RECODES).alias("category"),
        F.col("_marker").alias("category_total_marker"),
    )


def write_seed(spark: SparkSession, seed: DataFrame, root: str) -> str:
    """Write the seed as a new headed CSV version (no index column)."""
    return versioned.write_version(
        spark, root, lambda path: write_csv(seed, path)
    )


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a seed CSV by its header names and cast to the declared types.

    Columns are bound by name, not position, so a reordered file still reads
    correctly; an empty marker reads as null.
    """
    raw = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    return raw.select(
        F.col("commodity_code").cast("bigint").alias("commodity_code"),
        F.col("commodity_name").cast("string").alias("commodity_name"),
        F.col("category").cast("string").alias("category"),
        F.col("category_total_marker").cast("string").alias("category_total_marker"),
    )


def build_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category seed from the curated sheet and store it as CSV."""
    t = Tables(spark, folder)
    seed = build_categories_of(t["commodities"], t["category_sheet"])
    write_seed(spark, seed, workspace(spark, "build_categories"))
    return seed


BUILD_CATEGORIES_SQL = """
select c.commodity_code, c.commodity_name,
    case when s.category = 'Oil' then 'Grain/Seed Oil' else s.category end as category,
    s.category_total_marker
from commodities c full join category_sheet s on c.commodity_name = s.name
"""
