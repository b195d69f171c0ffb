"""Versions of a stored warehouse: readers see all tables of one version or of the next, never a mix.

A version's tables are written to a folder of their own. What belongs to it is listed in one
small file, ``CURRENT``, which is replaced last, in one step. A job that stops before that
leaves the old version whole and current. Tables of older versions stay where they are, so
that readers who started on them can finish; removing them is left to the storage's retention
rules.

A table may consist of several parts. A later load then adds the folder of its own rows,
and lists rows of earlier parts that it replaces, instead of writing the whole table again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.feeds import LINE_NO

POINTER = "CURRENT"


class MissingTableError(LookupError):
    """A stored table that a job needs is not there."""


@dataclass
class Version:
    """What one version of the warehouse consists of; all paths are relative to its root."""

    parts: dict[str, list[str]] = field(default_factory=dict)
    # Rows of earlier parts that no longer count, as (key, line_no), by table.
    replaced: dict[str, list[str]] = field(default_factory=dict)
    keys: dict[str, str] = field(default_factory=dict)
    loaded: list[str] = field(default_factory=list)

    def copy(self) -> "Version":
        return Version(**json.loads(json.dumps(asdict(self))))


def hadoop_path(spark: SparkSession, location: str):
    """A location in any storage that Spark can open, and the file system it is on."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The version that readers should use now, or None before the first one."""
    path, files = hadoop_path(spark, f"{root}/{POINTER}")
    if not files.exists(path):
        return None
    stream = files.open(path)
    try:
        return Version(**json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def make_current(spark: SparkSession, root: str, version: Version) -> None:
    """Switch all readers to ``version``, by renaming a finished file over the pointer."""
    fs = spark._jvm.org.apache.hadoop.fs
    new, files = hadoop_path(spark, f"{root}/{POINTER}.{uuid.uuid4().hex}")
    stream = files.create(new, True)
    stream.write(bytearray(json.dumps(asdict(version)).encode()))
    stream.close()
    old, _ = hadoop_path(spark, f"{root}/{POINTER}")
    kind = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(
        files.makeQualified(new), files.makeQualified(old), options
    )


def new_folder() -> str:
    """A folder name for the tables that one run writes."""
    return f"versions/{uuid.uuid4().hex}"


def add_part(df: DataFrame, root: str, version: Version, folder: str, name: str, replace: bool = True) -> None:
    """Write a part of table ``name`` for ``version``; with ``replace`` it is the whole table."""
    df.write.mode("overwrite").parquet(f"{root}/{folder}/{name}")
    earlier = [] if replace else version.parts.get(name, [])
    version.parts[name] = [*earlier, f"{folder}/{name}"]
    if replace:
        version.replaced.pop(name, None)


def read_rows(spark: SparkSession, root: str, version: Version, name: str) -> DataFrame:
    """All rows of a table that count, with the ``line_no`` they came from where it is stored."""
    if name not in version.parts:
        raise MissingTableError(f"the warehouse at {root} has no table {name}")
    rows = spark.read.parquet(*[f"{root}/{p}" for p in version.parts[name]])
    gone = version.replaced.get(name)
    if gone:
        rows = rows.join(spark.read.parquet(*[f"{root}/{p}" for p in gone]), [version.keys[name], LINE_NO], "left_anti")
    return rows


def read_version(spark: SparkSession, root: str, version: Version, names: Iterable[str]) -> dict[str, DataFrame]:
    """Tables of one version with their published columns; a missing one is an error that names it."""
    names = list(names)
    missing = [n for n in names if n not in version.parts]
    if missing:
        raise MissingTableError(f"the warehouse at {root} has no table {', '.join(missing)}")
    return {n: read_rows(spark, root, version, n).drop(LINE_NO) for n in names}


def read_current(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Tables of the current version, all from the same one."""
    return read_version(spark, root, current_version(spark, root) or Version(), names)


def changed_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every distinct row of two states of a table with how often each holds it.

    Rows are equal if all columns are, nulls included. ``_earlier`` and ``_later`` count a row's
    copies; both states are added up in one aggregate, so neither is joined to the other. Rows are
    brought together before they are added up: nearly all differ within a state, so adding up
    each task's rows first would make none fewer.
    """
    counts = lambda a, b: (F.lit(a).cast("long").alias("_earlier"), F.lit(b).cast("long").alias("_later"))
    both = earlier.select("*", *counts(1, 0)).unionByName(later.select("*", *counts(0, 1)))
    return both.repartition(*earlier.columns).groupBy(*earlier.columns).agg(F.sum("_earlier").alias("_earlier"), F.sum("_later").alias("_later"))
