"""File sources and sinks: JSON documents, CSV ledgers, per-slice files, schema registries."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import spark_rows

from grainline.operators import releases as R
from grainline.schemas import SCHEMAS, empty_table, registry_from_json, union_by_name

D = dt.datetime


def test_registry_and_union_by_name(spark):
    registry = registry_from_json(json.dumps({"units": {"unit_id": "int64", "unit_names": "str"},
                                              "times": {"at": "datetime", "ok": "bool"}}))
    assert registry["units"].simpleString() == "struct<unit_id:bigint,unit_names:string>"
    assert registry["times"].simpleString() == "struct<at:timestamp_ntz,ok:boolean>"
    with pytest.raises(ValueError):
        registry_from_json(json.dumps({"x": {"a": "complex128"}}))
    template = empty_table(spark, SCHEMAS["units"])
    records = spark.createDataFrame([(1,), (1,)], "unit_id long")
    merged = union_by_name(template, records)
    assert merged.columns == ["unit_id", "unit_names"]
    assert spark_rows(merged) == [(1, None), (1, None)]


def _write_documents(folder, extra_key=False):
    # Made-up source documents: a manifest and the four lookups.
    docs = {
        "releases.json": [{"commodityCode": 101, "marketYear": 2023, "marketYearStart": "2022-09-01T00:00:00",
                           "marketYearEnd": "2023-08-31T00:00:00", "releaseTimeStamp": "2023-01-12T08:30:00"}],
        "commodities.json": [{"commodityCode": 101, "commodityName": "Wheat A", "unitId": 1.0},
                             {"commodityCode": 107, "commodityName": None}],
        "countries.json": [{"countryCode": 10, "countryDescription": "Japan ", "regionId": 1}],
        "regions.json": [{"regionId": 1, "regionName": "Asia"}],
        "units.json": [{"unitId": 1, "unitNames": "Metric Tons", **({"note": "x"} if extra_key else {})}],
    }
    for name, rows in docs.items():
        (folder / name).write_text(json.dumps(rows, indent=2))


PATHS = {"release_dates": "releases.json", "commodities": "commodities.json", "countries": "countries.json",
         "regions": "regions.json", "units": "units.json"}


def test_versioned_tables_commit_without_success_files(spark, tmp_path):
    import os

    from grainline.sinks import versioned

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        root = str(tmp_path / "table")
        first = versioned.save_new_version(spark, spark.createDataFrame([(1,)], "n int"), root)
        second = versioned.save_new_version(spark, spark.createDataFrame([(2,)], "n int"), root)
        assert not os.path.exists(os.path.join(second, "_SUCCESS"))
        assert versioned.latest_version(spark, root) == second != first
        assert spark_rows(versioned.read_latest(spark, root)) == [(2,)]
        os.makedirs(os.path.join(root, "v0000000009"))  # an interrupted write: never read
        assert versioned.latest_version(spark, root) == second
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
