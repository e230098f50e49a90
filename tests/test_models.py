"""The stored models against rows worked out in Python."""

from __future__ import annotations

import pytest
from expected_models import fact_rows, rollup_rows, staging_rows
from helpers import assert_same_bag, data_folder, duck_rows, spark_rows

from grainline.plans import ingest, models, refresh

SALES = ["gross_new_sales", "outstanding_sales", "weekly_exports"]
week, year = lambda row: row["week_ending_date"], lambda row: row["week_ending_date"] and row["week_ending_date"].year
named = lambda column: lambda row: row[column]
ROLLUPS = {
    "category_week": ([named("category"), week], False),
    "country_week": ([named("country_name"), week], False),
    "region_week": ([named("region_name"), week], False),
    "category_year": ([named("category"), year], True),
    "country_year": ([named("country_name"), year], True),
    "region_year": ([named("region_name"), year], True),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_staging_and_fact(spark, folder_name):
    folder = data_folder(folder_name)
    staging = models.enriched_exports(spark, folder)
    assert_same_bag(spark_rows(staging), [tuple(r[c] for c in staging.columns) for r in staging_rows(folder)], "staging")
    fact = models.export_fact(spark, folder)
    assert_same_bag(spark_rows(fact), [tuple(r[c] for c in fact.columns) for r in fact_rows(folder)], "fact")


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ROLLUPS))
def test_rollup(spark, name, folder_name):
    folder = data_folder(folder_name)
    keys, yearly = ROLLUPS[name]
    assert_same_bag(spark_rows(getattr(models, name)(spark, folder)), list(rollup_rows(folder, keys, SALES, yearly)), name)


def test_full_refresh(spark):
    folder = data_folder("sf0.001")
    columns = [field.name for field in ingest.SCHEMAS["export_weeks"].fields]
    store = [dict(zip(columns, row)) for row in duck_rows(folder, ingest.REFRESHED_STORE_SQL)]
    fact = refresh.full_refresh(spark, folder)
    assert_same_bag(spark_rows(fact), [tuple(r[c] for c in fact.columns) for r in fact_rows(folder, store)], "full refresh")
