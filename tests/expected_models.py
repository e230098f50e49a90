"""The staging view, the fact and its rollups, worked out row by row in Python from the stored tables."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

MEASURES = [
    "weekly_exports", "accumulated_exports", "outstanding_sales", "gross_new_sales",
    "current_my_net_sales", "current_my_total_commitment", "next_my_outstanding_sales", "next_my_net_sales",
]
TONS_PER_POUND = 0.0004535924


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _lookup(folder, name, key):
    return {row[key]: row for row in _table(folder, name) if row[key] is not None}


def staging_rows(folder, exports=None):
    commodities, countries = _lookup(folder, "commodities", "commodity_code"), _lookup(folder, "countries", "country_code")
    regions, units = _lookup(folder, "regions", "region_id"), _lookup(folder, "units", "unit_id")
    for row in exports if exports is not None else _table(folder, "export_weeks"):
        commodity, country = commodities.get(row["commodity_code"], {}), countries.get(row["country_code"], {})
        region = regions.get(country.get("region_id"), {})
        unit_id = commodity.get("unit_id") if row["unit_id"] is None else row["unit_id"]
        named = lambda value, default: default if value is None else value
        yield {
            "commodity_code": row["commodity_code"],
            "commodity_name": named(commodity.get("commodity_name"), "No Commodity Name"),
            "country_code": row["country_code"],
            "country_name": named(country.get("country_description"), "No Country Name"),
            "region_id": region.get("region_id"),
            "region_name": named(region.get("region_name"), "No region Name"),
            **{measure: row[measure] for measure in MEASURES},
            "week_ending_date": row["week_ending_date"],
            "unit_id": row["unit_id"],
            "unit_name": named(units.get(unit_id, {}).get("unit_names"), "no unit name").lower(),
        }


def fact_rows(folder, exports=None):
    seed = defaultdict(list)
    for row in _table(folder, "commodity_categories"):
        if row["commodity_code"] is not None:
            seed[row["commodity_code"]].append({k: row[k] for k in ("category", "category_total_marker")})
    return [row | listed for row in staging_rows(folder, exports) for listed in seed[row["commodity_code"]]]


def rollup_rows(folder, keys, measures, yearly):
    """Sums per ``keys`` and unit; ``keys`` map a fact row to its group."""
    sums = defaultdict(lambda: [None] * len(measures))
    for row in fact_rows(folder):
        weight = "pound" in row["unit_name"] or "ton" in row["unit_name"]
        if row["category_total_marker"] is None and (weight or not yearly):
            total = sums[(*[key(row) for key in keys], row["unit_name"])]
            for i, measure in enumerate(measures):
                if row[measure] is not None:
                    total[i] = (total[i] or 0) + row[measure]
    for (*group, unit), total in sums.items():
        factor = TONS_PER_POUND if "pound" in unit else 1.0
        label = ("metric tons" if yearly else "Metric Tons") if "pound" in unit else unit
        yield (*group, label, *[None if value is None else value * factor for value in total])
