"""The streaming jobs run over a folder of landed feeds, each to the end of its input.

Every function takes ``(spark, source_dir)``, reads the landed tables of ``source_dir``
as streams, runs its streaming queries until all available input is processed
(``availableNow``), and returns the table the queries keep current. Each call uses a fresh
job folder (checkpoints, stored tables) under the session's shared checkpoint root; to
resume a stopped job, call the ``run_*`` functions with the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import cleaning
from shopledger.session import fresh_location
from shopledger.sources import ingest
from shopledger.sources.feeds import CREDIT, PAYMENTS, PRODUCTS, PURCHASES, SALES, TRANSACTION_FEEDS, Feed
from shopledger.streaming import jobs
from shopledger.streaming.jobs import StreamFolders, SummedTable
from shopledger.streaming.sources import landed_stream


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def run_first_rows(
    spark: SparkSession, source: str, feed: Feed, folders: StreamFolders, products: DataFrame | None = None,
    with_counts: bool = False, max_files_per_trigger: int | None = None,
) -> None:
    """Process all landed rows of ``feed`` at ``source`` into its clean table (and counts)."""
    started = [
        jobs.start_first_rows(
            spark, landed_stream(spark, source, feed, max_files_per_trigger), feed, folders, products
        )
    ]
    if with_counts:
        started.append(
            jobs.start_counts(spark, landed_stream(spark, source, feed, max_files_per_trigger), feed, folders)
        )
    _await(started)


def _clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_products(ingest.read_feed(spark, source_dir, PRODUCTS))


def _source(source_dir: str, feed: Feed) -> str:
    return ingest.table_path(source_dir, feed.table)


def sales_stream_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = StreamFolders(fresh_location(spark, "sales_stream_clean"))
    run_first_rows(spark, _source(source_dir, SALES), SALES, folders, with_counts=True)
    return jobs.stored_clean(spark, folders, SALES)


def payments_stream_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = StreamFolders(fresh_location(spark, "payments_stream_clean"))
    run_first_rows(spark, _source(source_dir, PAYMENTS), PAYMENTS, folders, with_counts=True)
    return jobs.stored_clean(spark, folders, PAYMENTS)


def run_table(spark: SparkSession, folders: StreamFolders, table: SummedTable) -> DataFrame:
    """Process all new clean rows into ``table`` and return its current sums."""
    _await([jobs.start_table(spark, folders, table)])
    return jobs.table_rows(spark, folders, table)


def run_daily_revenue(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return jobs.daily_revenue(run_table(spark, folders, jobs.DAILY_REVENUE))


def daily_revenue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = StreamFolders(fresh_location(spark, "daily_revenue_stream"))
    run_first_rows(spark, _source(source_dir, SALES), SALES, folders)
    return run_daily_revenue(spark, folders).orderBy("sale_date")


def run_reconciliation(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return jobs.reconciliation(run_table(spark, folders, jobs.RECONCILIATION))


def reconciliation_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = StreamFolders(fresh_location(spark, "reconciliation_stream"))
    run_first_rows(spark, _source(source_dir, SALES), SALES, folders)
    run_first_rows(spark, _source(source_dir, PAYMENTS), PAYMENTS, folders)
    return run_reconciliation(spark, folders)


def run_inventory(spark: SparkSession, folders: StreamFolders, products: DataFrame) -> DataFrame:
    return jobs.inventory(run_table(spark, folders, jobs.PRODUCT_UNITS), products)


def inventory_stream_update(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = StreamFolders(fresh_location(spark, "inventory_stream_update"))
    products = _clean_products(spark, source_dir)
    run_first_rows(spark, _source(source_dir, SALES), SALES, folders)
    run_first_rows(spark, _source(source_dir, PURCHASES), PURCHASES, folders, products=products)
    return run_inventory(spark, folders, products)


def run_outstanding(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return jobs.outstanding(run_table(spark, folders, jobs.OUTSTANDING))


def outstanding_credit_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = StreamFolders(fresh_location(spark, "outstanding_credit_stream"))
    run_first_rows(spark, _source(source_dir, CREDIT), CREDIT, folders)
    return run_outstanding(spark, folders).orderBy(F.col("outstanding").desc(), F.col("customer_id").asc_nulls_last())


def quality_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = StreamFolders(fresh_location(spark, "quality_counts_stream"))
    products = _clean_products(spark, source_dir)
    for feed in TRANSACTION_FEEDS:
        run_first_rows(spark, _source(source_dir, feed), feed, folders,
                       products=products if feed is PURCHASES else None, with_counts=True)
    return jobs.stored_quality(spark, folders, TRANSACTION_FEEDS)
