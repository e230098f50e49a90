"""Unit names, weight tests and the pound to metric ton conversion.

Unit names are matched by substring on the lower-cased name: any name holding
``pound`` is a pound unit, and any name holding ``pound`` or ``ton`` counts as
a weight. The substring rule is deliberate and kept: ``cartons`` passes as a
weight unit but is never converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pounds to metric tons, as the published rollups round it (exact: 0.00045359237).
LB_TO_MT = 0.0004535924

# Default labels of the staging view for unmatched or unnamed lookups.
NO_COMMODITY_NAME = "No Commodity Name"
NO_COUNTRY_NAME = "No Country Name"
NO_REGION_NAME = "No region Name"
NO_UNIT_NAME = "No Unit Name"

# Label of converted rows: the weekly rollups capitalise it, the yearly ones do not.
WEEKLY_TONS_LABEL = "Metric Tons"
YEARLY_TONS_LABEL = "metric tons"

POUND_PATTERN = "pound"
WEIGHT_PATTERNS = ("pound", "ton")


def normalize_unit_name(name: Column) -> Column:
    """Lower-cased unit name, with ``no unit name`` when it is missing."""
    return F.lower(F.coalesce(name, F.lit(NO_UNIT_NAME)))


def pound_flag(unit_name: Column, pattern: str = POUND_PATTERN) -> Column:
    """True when the lower-cased unit name contains ``pound``; never null."""
    return F.coalesce(F.lower(unit_name).contains(pattern), F.lit(False))


def weight_flag(unit_name: Column, patterns: tuple[str, ...] = WEIGHT_PATTERNS) -> Column:
    """True when the unit name contains any weight pattern; never null."""
    test = None
    for p in patterns:
        part = unit_name.contains(p)
        test = part if test is None else (test | part)
    return F.coalesce(test, F.lit(False))


def to_metric_tons(value: Column, is_pound: Column, factor: float = LB_TO_MT) -> Column:
    """The value as a double, multiplied by ``factor`` on pound rows; null stays null."""
    return F.when(is_pound, value * F.lit(factor)).otherwise(value.cast("double"))


def converted_label(unit_name: Column, is_pound: Column, label: str) -> Column:
    """``label`` on pound rows, otherwise the unit name unchanged."""
    return F.when(is_pound, F.lit(label)).otherwise(unit_name)
