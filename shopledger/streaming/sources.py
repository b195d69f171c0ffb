"""Landed feeds as streams.

A landing location is either a folder that receives one file per delivery, or a single
parquet file (then its folder is watched with a file-name filter, so that only that
table's files are picked up).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shopledger.sources.feeds import LINE_NO, RECEIVED_AT, Feed
from shopledger.sources.ingest import conform


def landed_schema(feed: Feed) -> StructType:
    """Business columns as text plus the landing columns."""
    fields = [StructField(c, StringType()) for c in feed.column_names]
    fields.append(StructField(LINE_NO, LongType()))
    if feed.transactional:
        fields.append(StructField(RECEIVED_AT, TimestampType()))
    return StructType(fields)


def is_single_file(spark: SparkSession, location: str) -> bool:
    """Whether a table is stored as one file of that name, not as a folder of part files."""
    if not location.endswith(".parquet"):
        return False
    files = spark.read.schema("line_no long").parquet(location).inputFiles()
    return len(files) == 1 and posixpath.basename(files[0]) == posixpath.basename(location)


def landed_stream(
    spark: SparkSession, location: str, feed: Feed, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of one feed's landed rows, conformed like the batch reader (tokens -> NULL)."""
    reader = spark.readStream.schema(landed_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, location):
        folder, name = posixpath.split(location.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(location)
    return conform(stream, feed)
