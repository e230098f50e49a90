"""Versioned tables: every write is a new folder, committed by a marker written after it.

No installed table format gives atomic replacement, and overwriting a path
while a plan still reads it fails. So a table is a root folder of numbered
versions, ``<root>/v0000000001`` and so on. A writer always creates the next
number and never touches older ones; readers take the newest version that
carries the commit marker ``_COMMITTED``, which is written only after
Spark's write job has finished (so it does not depend on whether the
cluster writes Spark's own ``_SUCCESS`` files). A write interrupted half way leaves an uncommitted
folder that readers ignore, so a stopped job can simply be run again.
Old versions are kept; pruning them is a retention decision for operators.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Ranges of version numbers, first and last, that readers pass over.
Undone = Sequence[tuple[int, int]]

_PREFIX = "v"
_DIGITS = 10


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


COMMIT_MARKER = "_COMMITTED"


def commit(spark: SparkSession, path: str, note: str = "") -> None:
    """Mark the finished write in ``path`` as committed, by a marker file that holds ``note``.

    The marker is renamed into place, so it is there with its note or not at all.
    """
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")
    _, draft = _fs(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(note.encode()))
    out.close()
    if not fs.rename(draft, marker):
        raise RuntimeError(f"could not commit {path}")


def commit_note(spark: SparkSession, path: str) -> str:
    """The note that the version in ``path`` was committed with."""
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")
    stream = fs.open(marker)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def version_number(path: str) -> int:
    """The number in a version's path."""
    return int(path.rstrip("/").rsplit("/", 1)[-1][len(_PREFIX) :])


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished and was marked committed."""
    return path_exists(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and path of every version, committed or not, in order."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(jroot))
    names = [path.getName() for path in paths]
    names = [name for name in names if name.startswith(_PREFIX) and name[len(_PREFIX) :].isdigit()]
    return sorted((int(name[len(_PREFIX) :]), f"{root.rstrip('/')}/{name}") for name in names)


def _in_use(number: int, undone: Undone) -> bool:
    return not any(first <= number <= last for first, last in undone)


def last_number(spark: SparkSession, root: str) -> int:
    """The highest number of any version under ``root``, committed or not; 0 without one."""
    return max((number for number, _ in _versions(spark, root)), default=0)


def committed_versions(spark: SparkSession, root: str, undone: Undone = ()) -> list[str]:
    """Paths of all committed versions under ``root``, oldest first, but those in a range of ``undone``."""
    return [path for number, path in _versions(spark, root) if _in_use(number, undone) and is_committed(spark, path)]


def latest_version(spark: SparkSession, root: str, undone: Undone = ()) -> str | None:
    """Path of the newest committed version under ``root`` that is not ``undone``, or None."""
    newest_first = reversed(_versions(spark, root))
    return next((path for number, path in newest_first if _in_use(number, undone) and is_committed(spark, path)), None)


def superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed versions that a newer one has replaced, oldest first; nothing is deleted."""
    return committed_versions(spark, root)[:-1]


def next_version_path(spark: SparkSession, root: str) -> str:
    """Path for the next version: one past every existing folder, committed or not."""
    versions = _versions(spark, root)
    number = versions[-1][0] + 1 if versions else 1
    return f"{root.rstrip('/')}/{_PREFIX}{number:0{_DIGITS}d}"


def write_version(
    spark: SparkSession, root: str, write: Callable[[str], None], note: str = ""
) -> str:
    """Run ``write(path)`` against a fresh version folder, commit it with ``note`` and return the path."""
    path = next_version_path(spark, root)
    write(path)
    if not path_exists(spark, path):
        raise RuntimeError(f"write to {path} produced nothing")
    commit(spark, path, note)
    return path


def parquet_writer(df: DataFrame) -> Callable[[str], None]:
    """A writer of ``df`` as Parquet into a new folder."""
    return lambda path: df.write.mode("errorifexists").parquet(path)


def save_new_version(spark: SparkSession, df: DataFrame, root: str, note: str = "") -> str:
    """Write ``df`` as the next Parquet version of ``root``."""
    return write_version(spark, root, parquet_writer(df), note)


def read_latest(
    spark: SparkSession, root: str, schema=None, fmt: str = "parquet", undone: Undone = (), **options
) -> DataFrame | None:
    """The newest committed version of a table that is not ``undone``, or None when there is none."""
    path = latest_version(spark, root, undone)
    if path is None:
        return None
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)

