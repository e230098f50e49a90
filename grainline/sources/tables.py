"""Named Parquet tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    The declared schema is bound instead of inferred, and Spark prunes columns
    and pushes filters into the Parquet scan from whatever the plan selects.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """The tables of one folder, read lazily and at most once per name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def as_stored(self, name: str) -> DataFrame:
        """A table with the columns its file has, declared or not."""
        return self.spark.read.parquet(self.path(name))

    def register_views(self, names: list[str]) -> None:
        """Publish tables as temporary views, for users who prefer SQL."""
        for name in names:
            self[name].createOrReplaceTempView(name)
