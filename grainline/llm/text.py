"""Words and reading helpers shared by the document operators.

A word is a maximal run of characters other than the six ASCII white-space
characters (tab to carriage return, and the blank); Unicode spaces belong to
words. Python's ``bytes.split()`` cuts at the same six characters.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# White space that is not a single blank between words: what normalising changes.
UNEVEN_SPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Higher-order functions evaluate outer expressions again for each element;
    a lambda variable is bound once.
    """
    return F.transform(F.array(value), body)[0]


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers whole, so that these need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def per_worker(name: str, build):
    """An object built once in each Python worker process and kept for its later tasks."""
    kept = sys.modules.setdefault("_grainline_worker", type(sys)("_grainline_worker"))
    if not hasattr(kept, name):
        setattr(kept, name, build())
    return getattr(kept, name)


class Numbering(dict):
    """Numbers things from 0 in the order in which they are first looked up."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def in_slices(docs, texts, characters: int = 2 << 20) -> list:
    """``docs`` (a pandas frame or series) cut, in order, where its ``texts`` pass each multiple of ``characters``.

    What is worked out for a slice then stays small, however long the texts of a batch are.
    """
    import numpy as np

    upto = np.cumsum([len(text or "") for text in texts], dtype=np.int64)
    cuts = np.flatnonzero(np.diff(upto // characters)) + 1
    return [docs.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(upto)])]


ship_by_value(__name__)
