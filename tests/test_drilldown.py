"""Subtotals, anomalies and category totals against versions worked out in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import median

import pytest

from grainline.plans import drilldown
from grainline.plans.analytics import deduplicated_exports
from grainline.plans.models import export_fact, fact_in_tons
from tests.helpers import assert_same_bag, data_folder, spark_rows

FOLDERS = ["odd", "sf0.001"]


def total(values):
    known = [v for v in values if v is not None]
    return math.fsum(known) if known else None


def ratio(a, b):
    return None if a is None or not b else a / b


@pytest.mark.parametrize("folder", FOLDERS)
def test_subtotals(spark, folder):
    groups = defaultdict(list)
    for r in fact_in_tons(spark, data_folder(folder)).collect():
        if r.week_ending_date:
            year, tons = r.week_ending_date.year, (r.weekly_tons, r.gross_new_sales_tons, r.outstanding_sales_tons)
            for key in (("detail", year, r.category, r.country_name), ("category", year, r.category, None), ("country", year, None, r.country_name), ("year", year, None, None)):
                groups[key].append(tons)
    sums = {key: [total(v) for v in zip(*rows)] for key, rows in groups.items()}
    expected = [(*key, *v, ratio(v[0], sums["year", key[1], None, None][0])) for key, v in sums.items()]
    assert_same_bag(spark_rows(drilldown.sales_subtotals(spark, data_folder(folder))), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_anomalies(spark, folder):
    groups, expected = defaultdict(list), []
    for r in deduplicated_exports(spark, data_folder(folder)).collect():
        if (r.weekly_exports or 0) > 0:
            groups[r.commodity_code, r.country_code, r.week_ending_date.month].append(r)
    for rows in groups.values():
        logs = [math.log(r.weekly_exports) for r in rows]
        centre = median(logs)
        spread = max(0.1, median(abs(x - centre) for x in logs))
        if len(rows) >= 10:
            expected += [
                (r.commodity_code, r.country_code, r.week_ending_date, r.weekly_exports, math.exp(centre), r.weekly_exports / math.exp(centre))
                for r, x in zip(rows, logs) if abs(x - centre) > 5 * spread
            ]
    assert_same_bag(spark_rows(drilldown.export_anomalies(spark, data_folder(folder))), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_totals(spark, folder):
    totals, parts = defaultdict(list), defaultdict(list)
    for r in export_fact(spark, data_folder(folder)).collect():
        unit = r.unit_name or ""
        if r.category is not None and r.week_ending_date and ("pound" in unit or "ton" in unit):
            tons = None if r.weekly_exports is None else r.weekly_exports * (0.0004535924 if "pound" in unit else 1)
            key = (r.category, r.week_ending_date.year)
            (parts[key] if r.category_total_marker is None else totals[(r.commodity_code, *key)]).append(tons)
    expected = [(*key, total(v), total(parts[key[1:]]), ratio(total(v), total(parts[key[1:]]))) for key, v in totals.items()]
    assert_same_bag(spark_rows(drilldown.category_total_check(spark, data_folder(folder))), expected)
