"""Join helpers: broadcast only behind a proven size bound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side that is shipped whole to every task. Lookups of commodities,
# countries, regions, units and categories are a few thousand short rows; a
# larger side falls back to a shuffled join, where adaptive execution splits
# skewed partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20
# What a value takes in a broadcast table beside its text.
_VALUE_BYTES = 16


def _text_bytes(field: T.StructField) -> Column | None:
    """Length of a column's variable part; None for types of fixed size."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.octet_length(column)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.octet_length(F.to_json(F.struct(column)))
    return None


def _measured(df: DataFrame) -> DataFrame:
    """One row ``(rows, bytes)``, added up within the tasks that read ``df``."""
    texts = [size for size in map(_text_bytes, df.schema.fields) if size is not None]
    per_row = reduce(lambda a, b: a + F.coalesce(b, F.lit(0)), texts, F.lit(_VALUE_BYTES * len(df.columns)).cast("long"))
    return df.select(per_row.alias("bytes")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")
    )


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when ``df`` stays within both bounds, else ``df``.

    Rows and bytes are measured first, so a lookup that grows beyond a bound,
    by number or by length, is joined by shuffle instead of exhausting
    executor memory.
    """
    return bounded_broadcasts(df, max_rows=max_rows, max_bytes=max_bytes)[0]


def bounded_broadcasts(
    *dfs: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several sides, measured in one small job."""
    sides = [_measured(df).withColumn("side", F.lit(i)) for i, df in enumerate(dfs)]
    fits = {r["side"]: r["rows"] <= max_rows and r["bytes"] <= max_bytes for r in reduce(DataFrame.unionByName, sides).collect()}
    return [F.broadcast(df) if fits[i] else df for i, df in enumerate(dfs)]
