"""Properties: row preservation, agreeing rollups, and payload classification on generated bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as B
from helpers import data_folder, duck_rows

from grainline.operators import payloads as P
from grainline.plans import models as M
from grainline.schemas import SCHEMAS
from grainline.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_staging_keeps_one_row_per_record(spark, name):
    folder = data_folder(name)
    (records,) = duck_rows(folder, "select count(*) from export_weeks")[0:1]
    assert M.enriched_exports(spark, folder).count() == records[0]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_yearly_rollups_agree_on_totals(spark, name):
    fact = M.fact_of(Tables(spark, data_folder(name)))
    by_category = M.category_year_of(fact).groupBy("reporting_year", "unit_name").agg(
        F.sum("yearly_exports").alias("a"), F.sum("outstanding_sales").alias("b")
    )
    by_country = M.country_year_of(fact).groupBy("reporting_year", "unit_name").agg(
        F.sum("yearly_exports").alias("a"), F.sum("outstanding_sales").alias("b")
    )
    left = {(r[0], r[1]): (r[2], r[3]) for r in by_category.collect()}
    right = {(r[0], r[1]): (r[2], r[3]) for r in by_country.collect()}
    assert left.keys() == right.keys()
    for k, (a, b) in left.items():
        for x, y in ((a, right[k][0]), (b, right[k][1])):
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))


# Generated payload bodies: made-up records with right and wrong keys, types and timestamps.
_number = st.one_of(st.integers(-10**12, 10**12), st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False))
_value = st.one_of(
    _number,
    st.none(),
    st.booleans(),
    st.text(max_size=5),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2),
)
_timestamp = st.one_of(
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%dT%H:%M:%S")
    ),
    st.sampled_from(["2023-01-05", "2023-01-05T08:30:00.5", "2023-02-30T00:00:00", "", "junk"]),
    st.integers(0, 10**8),
    st.none(),
)
_keys = st.sampled_from(B.WIRE_KEYS + ["transportMode", "note"])


@st.composite
def _record(draw):
    keys = draw(st.lists(_keys, max_size=6, unique=True))
    out = {}
    for k in keys:
        if k == "weekEndingDate":
            out[k] = draw(_timestamp)
        elif k in B.WIRE_KEYS and draw(st.booleans()):
            out[k] = draw(st.one_of(_number, st.none()))
        else:
            out[k] = draw(_value)
    return out


@st.composite
def _body(draw):
    records = draw(st.lists(_record(), max_size=4))
    text = json.dumps(records)
    kind = draw(st.sampled_from(["whole", "whole", "whole", "truncated", "object", "scalars"]))
    if kind == "truncated" and len(text) > 2:
        return text[: draw(st.integers(1, len(text) - 1))]
    if kind == "object":
        return json.dumps(records[0] if records else {})
    if kind == "scalars":
        return json.dumps([1, "x"])
    return text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(_body(), min_size=20, max_size=40))
def test_classification_matches_the_rules_on_generated_bodies(spark, bodies):
    rows = [(i, 2023, dt.datetime(2027, 1, 8), b) for i, b in enumerate(bodies)]
    got = {r["commodity_code"]: (r["status"], r["records"]) for r in P.payload_validation_of(
        spark.createDataFrame(rows, SCHEMAS["slice_payloads"])
    ).collect()}
    expected = {i: B.classify(b) for i, b in enumerate(bodies)}
    assert got == expected
