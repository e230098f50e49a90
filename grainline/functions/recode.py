"""Whole-value recoding of curated text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category recodes applied when the seed is built from the curated sheet.
CATEGORY_RECODES = {"Oil": "Grain/Seed Oil"}


def recode(column: Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values (and nulls) pass through.

    Only exact, whole values match: with ``{"Oil": ...}``, ``Oilseed`` is unchanged.
    """
    out = column
    for old, new in mapping.items():
        out = F.when(column == F.lit(old), F.lit(new)).otherwise(out)
    return out
