"""Numbers in payloads lose their fraction, never their last digit."""

from __future__ import annotations

import datetime as dt
import re

from grainline.operators import payloads
from grainline.schemas import SCHEMAS

# Numbers as a source might write them, with what they load as; None is refused.
NUMBERS = {
    "1.9999999": 1, "-1.9999999": -1, "-0.5": 0, "0.99999999999999999": 0, "100.0": 100, "1.5e3": 1500, "25E-1": 2,
    "-19.99e0": -19, "9223372036854775807.5": 2**63 - 1, "-9223372036854775808.9": -(2**63), "9223372036854775807": 2**63 - 1,
    "9223372036854775808": None, "-9223372036854775809": None, "1e30": None, "9.3e18": None,
}


def test_numbers(spark):
    at = dt.datetime(2027, 1, 1)
    # Payloads made up for the test, one for each number.
    rows = [(i, 2026, at, f'[{{"weeklyExports":{number}}}]') for i, number in enumerate(NUMBERS)]
    classified = payloads.classify(spark.createDataFrame(rows, SCHEMAS["slice_payloads"]))
    status = {r.commodity_code: r.status for r in classified.collect()}
    assert status == {i: "bad_number" if n is None else "ok" for i, n in enumerate(NUMBERS.values())}
    for i, (number, expected) in enumerate(NUMBERS.items()):
        if expected is not None:
            assert payloads.records_of(classified.where(f"commodity_code = {i}")).first().weekly_exports == expected, number


def test_whole_and_other_numbers_load_alike(spark):
    at = dt.datetime(2027, 1, 1)
    # Payloads made up for the test: whole numbers only, and the same ones beside a fraction.
    records = '{"weeklyExports":7,"weekEndingDate":"2026-12-31T00:00:00"},{"weeklyExports":null,"unitId":9007199254740993},{}'
    rows = [(1, 2026, at, f"[{records}]"), (2, 2026, at, f'[{records},{{"unitId":1.9}}]')]
    loaded = payloads.records_of(payloads.classify(spark.createDataFrame(rows, SCHEMAS["slice_payloads"])))
    values = [(r.weekly_exports, r.unit_id, r.week_ending_date) for r in loaded.collect()]
    expected = [(7, None, dt.datetime(2026, 12, 31)), (None, 2**53 + 1, None), (None, None, None)]
    assert values == [*expected, *expected, (None, 1, None)]


def test_code_for_records_is_short_enough_to_be_compiled(spark, capsys):
    """The Java virtual machine only ever interprets methods of more than 8,000 bytes, which is many times slower."""
    rows = [(1, 2026, dt.datetime(2027, 1, 1), '[{"weeklyExports":7}]')]
    payloads.records_of(spark.createDataFrame(rows, SCHEMAS["slice_payloads"])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
