"""Flattening of nested JSON records into one column per leaf field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Every leaf field of a (possibly nested) struct schema, as a path of names."""
    out = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path))
        else:
            out.append(path)
    return out


def _column(root: str | None, path: tuple[str, ...]) -> Column:
    col = F.col(f"`{root}`") if root else F.col(f"`{path[0]}`")
    for name in path if root else path[1:]:
        col = col.getField(name)
    return col


def flatten(df: DataFrame, struct_column: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """One column per leaf of ``struct_column`` (or of every struct column), named by its dotted path.

    ``{"a": {"b": 1}}`` becomes a column named ``a.b``; arrays and maps stay
    as they are. ``keep`` columns pass through unchanged.
    """
    keep = keep or []
    cols = [F.col(f"`{k}`") for k in keep]
    if struct_column is not None:
        schema = df.schema[struct_column].dataType
        for path in leaf_paths(schema):
            cols.append(_column(struct_column, path).alias(".".join(path)))
    else:
        rest = T.StructType([f for f in df.schema.fields if f.name not in keep])
        for path in leaf_paths(rest):
            cols.append(_column(None, path).alias(".".join(path)))
    return df.select(*cols)
