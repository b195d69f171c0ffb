"""Small landed feeds built in the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shopledger.sources.feeds import Feed
from shopledger.sources.ingest import conform

LANDED_AT = dt.datetime(2025, 3, 10, 9, 0, 0)


def landed(spark: SparkSession, feed: Feed, rows: list[tuple], start_line: int = 1, keep_raw: bool = False) -> DataFrame:
    """Rows of business text values, numbered in order; transaction feeds get ``received_at``."""
    fields = [StructField(c, StringType()) for c in feed.column_names] + [StructField("line_no", LongType())]
    if feed.transactional:
        fields.append(StructField("received_at", TimestampType()))
    data = []
    for i, r in enumerate(rows):
        values = list(r) + [start_line + i]
        if feed.transactional:
            values.append(LANDED_AT + dt.timedelta(minutes=start_line + i))
        data.append(tuple(values))
    return conform(spark.createDataFrame(data, StructType(fields)), feed, keep_raw)
