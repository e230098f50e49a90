"""Clustered table writes and headed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.functions.time import SOURCE_TIMESTAMP_FORMAT


ROW_TIEBREAK = "_row_tiebreak"


def clustered(df: DataFrame, cluster_by: list[str], tiebreak: list[str] | None = None) -> DataFrame:
    """Range-partition and sort rows so each output file holds a disjoint key range.

    ``tiebreak`` columns extend the range key, so one very large cluster value
    (a destination holding a third of all rows) is split over several tasks
    and files instead of landing in a single one. A per-row id closes the
    key, so even a hot group of identical rows is split. No partition count
    is fixed: adaptive execution sizes the range exchange from the data.
    """
    order = [*cluster_by, *(tiebreak or [])]
    with_id = df.withColumn(ROW_TIEBREAK, F.monotonically_increasing_id())
    ranged = with_id.repartitionByRange(*[F.col(c) for c in order], F.col(ROW_TIEBREAK))
    return ranged.sortWithinPartitions(*order).drop(ROW_TIEBREAK)


def write_clustered(
    df: DataFrame, path: str, cluster_by: list[str], tiebreak: list[str] | None = None
) -> None:
    """Write ``df`` as Parquet clustered by ``cluster_by`` into a new folder."""
    clustered(df, cluster_by, tiebreak).write.mode("errorifexists").parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": SOURCE_TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV without an index column; timestamps as ``yyyy-MM-ddTHH:mm:ss``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row; used to land raw payloads before parsing."""
    df.write.mode("errorifexists").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)
