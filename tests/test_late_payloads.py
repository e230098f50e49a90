"""Releases without data in time are reported once, in one run or in many."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_bag, data_folder, duck_rows, spark_rows

from grainline.schemas import SCHEMAS
from grainline.session import workspace
from grainline.streaming import late as L

START = dt.datetime(2024, 1, 1, 6)
DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_sql(spark, name):
    folder = data_folder(name)
    assert_same_bag(spark_rows(L.late_payloads_stream(spark, folder)), duck_rows(folder, L.LATE_PAYLOADS_SQL), name)
