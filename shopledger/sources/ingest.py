"""Reading the landed feeds.

Feeds bind by column name, never by position: every declared business column must be
present (a missing one is an error), extra columns pass through, business columns are
read as text and the missing-value tokens become NULL in every column, ids included.
``line_no`` (the landing order) and ``received_at`` are kept, because first-row-wins
rules depend on them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.parsing import text_or_null
from shopledger.sources.feeds import ALL_FEEDS, LINE_NO, RECEIVED_AT, Feed


class MissingColumnError(ValueError):
    """A landed feed lacks a column its declaration requires."""


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, feed: Feed, keep_raw: bool = False) -> DataFrame:
    """Check the declared columns, cast business columns to text and null out missing tokens.

    With ``keep_raw`` the texts as typed are carried along in ``raw_values``, a map by column.
    """
    present = set(df.columns)
    missing = [c for c in feed.required_columns if c not in present]
    if missing:
        raise MissingColumnError(f"feed {feed.table} lacks required column(s): {', '.join(missing)}")
    landing = set(feed.landing_columns)
    out = []
    for name in df.columns:
        if name == LINE_NO:
            out.append(F.col(name).cast("bigint").alias(name))
        elif name == RECEIVED_AT and name in landing:
            out.append(F.col(name).cast("timestamp").alias(name))
        else:
            out.append(text_or_null(name).alias(name))
    if keep_raw:
        typed = [x for c in feed.column_names for x in (F.lit(c), F.col(c).cast("string"))]
        out.append(F.create_map(*typed).alias("raw_values"))
    return df.select(*out)


def read_feed(spark: SparkSession, source_dir: str, feed: Feed, keep_raw: bool = False) -> DataFrame:
    """Read one landed parquet feed by column name (see module docstring)."""
    return conform(spark.read.parquet(table_path(source_dir, feed.table)), feed, keep_raw)


class LandedFeeds(Mapping):
    """Landed feeds of one folder, keyed by raw table name, each read on first use.

    A report touching two feeds then reads (and lists, and resolves the schema of) only
    those two tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str, feeds=ALL_FEEDS, keep_raw: bool = False):
        self._spark = spark
        self._source_dir = source_dir
        self._keep_raw = keep_raw
        self._feeds = {f.table: f for f in feeds}
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._read:
            self._read[table] = read_feed(self._spark, self._source_dir, self._feeds[table], self._keep_raw)
        return self._read[table]

    def __iter__(self):
        return iter(self._feeds)

    def __len__(self) -> int:
        return len(self._feeds)


def read_feeds(spark: SparkSession, source_dir: str, feeds=ALL_FEEDS, keep_raw: bool = False) -> LandedFeeds:
    """All landed feeds, keyed by raw table name (each read when first used)."""
    return LandedFeeds(spark, source_dir, feeds, keep_raw)


# The dialect of the shops' exports: a header in every file, quotes inside a field doubled, spaces
# kept, nothing inferred. A file whose header differs from the first one's is an error, so
# that no column is ever read under another one's name.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "inferSchema": False,
    "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_feed_csv(spark: SparkSession, path: str, feed: Feed, multi_line: bool = False) -> DataFrame:
    """Read a landed CSV feed that carries ``line_no`` and, for transactions, ``received_at``.

    Every column is text until the cleaner parses it. ``multi_line`` allows quoted line
    breaks, at the cost of reading each file in one task.
    """
    return conform(spark.read.options(**CSV_DIALECT, multiLine=multi_line).csv(path), feed)


def land_csv_feed(spark: SparkSession, path: str, feed: Feed, place: str, multi_line: bool = True) -> DataFrame:
    """Store a CSV export without line numbers under ``place`` and return it numbered in file order.

    ``path`` is one file or a folder of files whose names follow each other in time. A row's
    ``line_no`` is its place in the feed: large files are read in several splits at once, so
    rows are numbered within their split, and each split starts where the rows of all earlier
    ones end. Only one short row per split is sorted for that. Transactions count as
    received when their file was last written.

    With ``multi_line`` fields may hold line breaks and a task reads a whole file; without it
    large files are split.
    """
    rows = spark.read.options(**CSV_DIALECT, multiLine=multi_line).csv(path)
    business = [c for c in rows.columns if c not in feed.landing_columns]
    read = rows.select(
        *[F.col(f"`{c}`") for c in business],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("_metadata.file_modification_time").alias(RECEIVED_AT),
    )
    # Ids of rows hold only within one reading, so what was read is stored before it is numbered.
    read.write.mode("overwrite").parquet(f"{place}/rows")
    stored = spark.read.parquet(f"{place}/rows")
    splits = stored.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    offsets.write.mode("overwrite").parquet(f"{place}/splits")
    numbered = stored.join(spark.read.parquet(f"{place}/splits"), ["_file", "_start"]).withColumn(
        LINE_NO, F.col("_before") + F.col("_row") - F.col("_first") + 1
    )
    return conform(numbered.select(*business, *feed.landing_columns), feed)


def ingest_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed: rows read and NULL values after token handling (landing columns excluded).

    Each feed is summarised by a single aggregate pass; the per-feed rows are unioned.
    """
    parts = []
    for table, df in feeds.items():
        business = [c for c in df.columns if c not in (LINE_NO, RECEIVED_AT)]
        nulls = sum((F.count_if(F.col(c).isNull()) for c in business), F.lit(0).cast("bigint"))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"), nulls.cast("bigint").alias("missing_values"))
            .select(F.lit(table).alias("feed"), "rows_read", "missing_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
