"""Loading newly landed till lines into the stored clean sales without a rebuild.

The store is a folder with two tables:

* ``sales`` - clean sales with their ``line_no``, one sub-folder per loaded batch;
* ``batches`` - one row per loaded batch with its counts.

A batch adds only its first valid line per sale id, and only for sale ids not stored
yet (found by reading just the stored ``sale_id`` column). The batch folder is
written before the log row, and the anti-join excludes the batch's own folder, so a load
that stopped half way can be repeated; once the log row exists, loading the same batch
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopledger.operators import cleaning
from shopledger.operators.analysis import attach_scalars
from shopledger.operators.cleaning import INVALID
from shopledger.sources.feeds import LINE_NO, SALES

BATCH = "batch"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None. Batch names stay text, so ``001`` and ``01`` are two batches."""
    try:
        found = spark.read.parquet(path)
        if found.schema[BATCH].dataType == StringType():
            return found
        fields = [StructField(f.name, StringType()) if f.name == BATCH else f for f in found.schema]
        return spark.read.schema(StructType(fields)).parquet(path)
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def stored_sales(spark: SparkSession, store: str) -> DataFrame | None:
    return _read(spark, f"{store}/sales")


def load_sales_batch(spark: SparkSession, store: str, batch: DataFrame, batch_name: str) -> DataFrame:
    """Merge one batch of landed ``shop_sales`` rows (conformed) into the store.

    Returns the batch's log row: input, invalid, duplicate (valid but not added) and
    added row counts.
    """
    log = _read(spark, f"{store}/batches")
    if log is not None and log.where(F.col(BATCH) == batch_name).limit(1).count() > 0:
        return log.where(F.col(BATCH) == batch_name)
    # The counts, the ids to look up and the rows to add all read the parsed batch: it is read and parsed once.
    parsed = cleaning.parse_feed(batch, SALES).drop(cleaning.REASONS).persist()
    try:
        _add_sales(spark, store, parsed, batch_name)
        _log_batch(spark, store, parsed, batch_name)
    finally:
        parsed.unpersist()
    return _read(spark, f"{store}/batches").where(F.col(BATCH) == batch_name)


def _add_sales(spark: SparkSession, store: str, parsed: DataFrame, batch_name: str) -> None:
    """Write the batch's first valid row of each sale id that no other batch has stored."""
    candidates = cleaning.first_valid_rows(parsed, SALES.key)
    existing = stored_sales(spark, store)
    if existing is not None:
        # First find which of the batch's ids are stored already: a semi-join of the stored
        # id column against the batch's ids, which Spark can run by broadcasting the
        # batch's ids when its measured size allows instead of shuffling the whole store.
        # Only that small overlap is then removed from the batch.
        stored_keys = existing.where(F.col(BATCH) != batch_name).select(SALES.key)
        overlap = stored_keys.join(parsed.select(SALES.key), SALES.key, "left_semi")
        candidates = candidates.join(overlap, SALES.key, "left_anti")
    columns = SALES.column_names + [LINE_NO]
    candidates.select(*columns).write.mode("overwrite").parquet(f"{store}/sales/{BATCH}={batch_name}")


def _log_batch(spark: SparkSession, store: str, parsed: DataFrame, batch_name: str) -> None:
    """Count what the batch brought and added, which marks it as loaded."""
    added = spark.read.parquet(f"{store}/sales/{BATCH}={batch_name}").agg(F.count(F.lit(1)).alias("added_rows"))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col(INVALID)).alias("invalid_rows"),
    )
    row = attach_scalars(counts, added).select(
        F.lit(batch_name).alias(BATCH),
        "input_rows",
        "invalid_rows",
        (F.col("input_rows") - F.col("invalid_rows") - F.col("added_rows")).alias("duplicate_rows"),
        "added_rows",
    )
    row.write.mode("append").parquet(f"{store}/batches")


def clean_sales_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored clean sales with their published columns."""
    return stored_sales(spark, store).select(*SALES.column_names)
