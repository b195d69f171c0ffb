"""Continuous cleaning and continuously updated tables, on Structured Streaming.

Three kinds of streaming queries are combined, each with its own checkpoint under one job
folder, so a stopped job resumes where it left off:

* **first rows** (stateful): landed rows are parsed and validated; Spark's state store keeps
  the first valid line of each id, whatever order rows arrive in. A row remembers the batch that
  brought it, so a batch knows which first lines are new without looking at what is
  stored. They are added to the clean table with ``change`` 1 (folder ``batch_id=<n>``). Where
  a new line comes before one that counted so far, the old row is looked up and added
  once more with ``change`` -1.
* **counts** (stateless): each batch's input and invalid row counts, stored per batch id.
* **tables** (stateless): the changes of the clean tables are read as a stream and added up per
  key. A batch writes only the sums of the keys that it touches; the table is the total of
  these, and every ``MERGE_EVERY`` batches the totals so far are stored as one.

A batch writes under its own id, so one that is repeated after a failure writes the same
again. Nothing is dropped for lateness: no watermark limits state by event time, because a
late line must still update its old day. State grows with the number of ids, as any exact
first-row rule must, and lives in the state store partitioned across executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.operators import analysis, cleaning
from shopledger.operators.cleaning import COST_WAS_MISSING, INVALID, REASONS
from shopledger.sources.feeds import CREDIT, LINE_NO, PAYMENTS, PURCHASES, RECEIVED_AT, SALES, Feed
from shopledger.sources.ingest import conform
from shopledger.sources.versions import hadoop_path
from shopledger.streaming.sources import landed_schema

BATCH = "batch_id"
CHANGE = "change"
BROUGHT = "_brought"
ROWS = "_rows"
#: After so many batches the sums of a table are merged into one.
MERGE_EVERY = 50


class StreamFolders:
    """Folder layout of one streaming job under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def clean(self, feed: Feed) -> str:
        return f"{self.root}/clean/{feed.dataset}"

    def counts(self, feed: Feed) -> str:
        return f"{self.root}/counts/{feed.dataset}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def merged(self, name: str) -> str:
        return f"{self.root}/merged/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


# --- first valid rows ------------------------------------------------------------------------


def first_row_state(raw_stream: DataFrame, feed: Feed) -> DataFrame:
    """Per id in the batch: its first valid line so far, and whether that is new or replaces another.

    Invalid rows contribute NULL to the minimum, so validity is tested in the same
    projection that parses the row, and ids with only invalid lines never reach the table.
    """
    now = F.current_timestamp()  # the same for all rows of a batch
    parsed = cleaning.parse_feed(raw_stream, feed).drop(REASONS).withColumn(BROUGHT, now)
    payload = [c for c in parsed.columns if c not in (LINE_NO, feed.key, INVALID, BROUGHT)]
    row = F.struct(LINE_NO, BROUGHT, *payload)
    brought = F.when(~F.col(INVALID), F.col(BROUGHT))
    state = parsed.groupBy(feed.key).agg(
        F.min(F.when(~F.col(INVALID), row)).alias("first"), F.min(brought).alias("_from"), F.max(brought).alias("_to")
    )
    return state.select(
        feed.key, "first", (F.col(f"first.{BROUGHT}") == now).alias("is_new"),
        ((F.col("_from") != now) | (F.col("_to") != now)).alias("has_earlier"),
    )


def clean_changes(rows: DataFrame, feed: Feed, products: DataFrame | None) -> DataFrame:
    """First rows as they are stored: cleaned, with helper columns and ``change`` 1."""
    if feed is PURCHASES and products is not None:
        rows = cleaning.fill_purchase_costs(rows, products)
    if feed is CREDIT:
        rows = cleaning.add_outstanding(rows)
    ordered = [c for c in cleaning.published_columns(feed) if c in rows.columns]
    helpers = [c for c in (LINE_NO, RECEIVED_AT, COST_WAS_MISSING) if c in rows.columns]
    return rows.select(*ordered, *helpers, F.lit(1).alias(CHANGE))


def _apply_first_rows(spark: SparkSession, folders: StreamFolders, feed: Feed, products: DataFrame | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("is_new") & F.col(feed.key).isNotNull()).persist()
        changes = clean_changes(new.select(feed.key, "first.*"), feed, products)
        replacing = new.where("has_earlier").select(feed.key)
        if not replacing.isEmpty():
            stored = spark.read.parquet(folders.clean(feed)).where((F.col(BATCH) < batch_id) & (F.col(CHANGE) == 1))
            before = stored.join(replacing, feed.key, "left_semi").groupBy(feed.key)
            old = before.agg(F.min_by(F.struct("*"), LINE_NO).alias("row")).select("row.*")
            changes = changes.unionByName(old.withColumn(CHANGE, F.lit(-1)).select(*changes.columns))
        changes.write.mode("overwrite").parquet(f"{folders.clean(feed)}/{BATCH}={batch_id}")
        new.unpersist()

    return handle


def prepare_clean_table(spark: SparkSession, folders: StreamFolders, feed: Feed, products: DataFrame | None) -> None:
    """Store an empty clean table if there is none, so that it can be read before any row lands."""
    if _read_or_none(spark, folders.clean(feed)) is None:
        landed = conform(spark.createDataFrame([], landed_schema(feed)), feed)
        rows = cleaning.parse_feed(landed, feed).drop(REASONS, INVALID)
        clean_changes(rows, feed, products).coalesce(1).write.mode("overwrite").parquet(f"{folders.clean(feed)}/{BATCH}=-1")


def start_first_rows(
    spark: SparkSession,
    raw_stream: DataFrame,
    feed: Feed,
    folders: StreamFolders,
    products: DataFrame | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stateful query that appends each id's first valid line to the clean table.

    Purchases get their missing unit costs filled from ``products`` (a static clean
    master) as they are appended.
    """
    prepare_clean_table(spark, folders, feed, products)
    writer = (
        first_row_state(raw_stream, feed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint(f"first_rows_{feed.dataset}"))
        .foreachBatch(_apply_first_rows(spark, folders, feed, products))
    )
    return _trigger(writer, available_now, interval).start()


# --- counts ------------------------------------------------------------------------------------


def start_counts(
    spark: SparkSession, raw_stream: DataFrame, feed: Feed, folders: StreamFolders,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Start the stateless query that stores each batch's input and invalid row counts."""
    parsed = cleaning.parse_feed(raw_stream, feed).select(INVALID)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.agg(
            F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col(INVALID)).alias("invalid_rows")
        ).write.mode("overwrite").parquet(f"{folders.counts(feed)}/{BATCH}={batch_id}")

    writer = (
        parsed.writeStream.option("checkpointLocation", folders.checkpoint(f"counts_{feed.dataset}"))
        .foreachBatch(handle)
    )
    return _trigger(writer, available_now, interval).start()


# --- tables kept current ---------------------------------------------------------------------------


def current_rows(spark: SparkSession, folders: StreamFolders, feed: Feed) -> DataFrame:
    """The first valid row of every id seen so far, whichever batch brought it."""
    stored = spark.read.parquet(folders.clean(feed))
    gone = stored.where(F.col(CHANGE) == -1).select(feed.key, LINE_NO)
    return stored.where(F.col(CHANGE) == 1).join(gone, [feed.key, LINE_NO], "left_anti").drop(CHANGE)


@dataclass(frozen=True)
class SummedTable:
    """A table of sums per key over the clean rows of some feeds.

    ``rows`` turns the clean rows of each feed into the keys and the amounts to add up; a key
    is in the table while any such row counts.
    """

    name: str
    keys: tuple[str, ...]
    sums: tuple[tuple[str, str], ...]  # (column, type)
    rows: dict[Feed, Callable[[DataFrame], DataFrame]]

    def total(self, df: DataFrame) -> DataFrame:
        added = [F.sum(c).cast(kind).alias(c) for c, kind in self.sums]
        return df.groupBy(*self.keys).agg(*added, F.sum(ROWS).cast("bigint").alias(ROWS))


def start_table(
    spark: SparkSession, folders: StreamFolders, table: SummedTable, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep ``table`` current from the changes of its feeds' clean rows.

    A batch costs as much as it brings: stored rows and the sums of other keys are not read.
    """
    signed = []
    for feed, rows in table.rows.items():
        changes = spark.readStream.schema(spark.read.parquet(folders.clean(feed)).schema).parquet(folders.clean(feed))
        amounts = [(F.col(c) * F.col(CHANGE)).cast(kind).alias(c) for c, kind in table.sums]
        signed.append(rows(changes).select(*table.keys, *amounts, F.col(CHANGE).alias(ROWS)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.total(batch).write.mode("overwrite").parquet(f"{folders.table(table.name)}/{BATCH}={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            totals = table.total(_stored_sums(spark, folders, table))
            totals.write.mode("overwrite").parquet(f"{folders.merged(table.name)}/{batch_id}")

    writer = (
        reduce(DataFrame.union, signed)
        .writeStream.option("checkpointLocation", folders.checkpoint(f"table_{table.name}"))
        .foreachBatch(handle)
    )
    return _trigger(writer, available_now, interval).start()


def _stored_sums(spark: SparkSession, folders: StreamFolders, table: SummedTable) -> DataFrame:
    """The latest finished merge and the sums of all batches after it."""
    path, files = hadoop_path(spark, folders.merged(table.name))
    merged = [int(f.getPath().getName()) for f in files.listStatus(path)] if files.exists(path) else []
    finished = [n for n in merged if files.exists(hadoop_path(spark, f"{folders.merged(table.name)}/{n}/_SUCCESS")[0])]
    sums = spark.read.parquet(folders.table(table.name))
    if not finished:
        return sums.drop(BATCH)
    later = sums.where(F.col(BATCH) > max(finished)).drop(BATCH)
    return later.unionByName(spark.read.parquet(f"{folders.merged(table.name)}/{max(finished)}"))


def table_rows(spark: SparkSession, folders: StreamFolders, table: SummedTable) -> DataFrame:
    """The current keys of a table with their sums."""
    return table.total(_stored_sums(spark, folders, table)).where(F.col(ROWS) > 0)


MONEY_SUM, UNIT_SUM = "decimal(28,2)", "decimal(28,3)"

DAILY_REVENUE = SummedTable(
    "daily_revenue", ("sale_date",), (("sales_amount", MONEY_SUM),), {SALES: lambda sales: sales}
)


def daily_revenue(sums: DataFrame) -> DataFrame:
    return sums.select("sale_date", F.coalesce(F.col("sales_amount"), F.lit(0)).cast(analysis.TOTAL).alias("revenue"))


def _day_amounts(day: str, to: str, other: str, amount: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.select(
        F.col(day).alias("date"), F.col(amount).alias(to), F.lit(None).cast(MONEY_SUM).alias(other), CHANGE
    )


RECONCILIATION = SummedTable(
    "payment_reconciliation", ("date",), (("sales_total", MONEY_SUM), ("payment_total", MONEY_SUM)),
    {
        SALES: lambda df: _day_amounts("sale_date", "sales_total", "payment_total", "sales_amount")(
            df.where(~F.col("payment_method").eqNullSafe("CREDIT"))
        ),
        PAYMENTS: _day_amounts("transaction_date", "payment_total", "sales_total", "amount"),
    },
)


def reconciliation(sums: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(analysis.TOTAL)
    out = sums.select(
        "date",
        F.coalesce(F.col("sales_total"), zero).cast(analysis.TOTAL).alias("sales_total"),
        F.coalesce(F.col("payment_total"), zero).cast(analysis.TOTAL).alias("payment_total"),
    ).withColumn("difference", F.col("sales_total") - F.col("payment_total"))
    status = F.when(F.abs(F.col("difference")) <= F.lit(1).cast("decimal(3,2)"), "RECONCILED").otherwise("MISMATCH")
    return out.withColumn("status", status)


# Units sold are kept per day as well, as the days on which anything sold set the rate of sales.
PRODUCT_UNITS = SummedTable(
    "product_units", ("product_id", "sale_date"), (("bought", UNIT_SUM), ("sold", UNIT_SUM)),
    {
        SALES: lambda df: df.select("product_id", "sale_date", F.lit(None).cast(UNIT_SUM).alias("bought"), F.col("quantity").alias("sold"), CHANGE),
        PURCHASES: lambda df: df.select(
            "product_id", F.lit(None).cast("date").alias("sale_date"), F.col("quantity").alias("bought"),
            F.lit(None).cast(UNIT_SUM).alias("sold"), CHANGE,
        ),
    },
)


def inventory(sums: DataFrame, products: DataFrame) -> DataFrame:
    totals = sums.groupBy("product_id").agg(F.sum("bought").alias("units_purchased"), F.sum("sold").alias("units_sold"))
    return analysis.inventory_from_totals(products, totals, analysis.sales_span(sums))


OUTSTANDING = SummedTable(
    "outstanding_by_customer", ("customer_id",), (("outstanding_amount", MONEY_SUM),),
    {CREDIT: lambda credit: credit.where(F.col("outstanding_amount") > 0)},
)


def outstanding(sums: DataFrame) -> DataFrame:
    return sums.select("customer_id", F.col("outstanding_amount").cast("decimal(38,2)").alias("outstanding"))


# --- reading results ---------------------------------------------------------------------------------


def stored_clean(spark: SparkSession, folders: StreamFolders, feed: Feed) -> DataFrame:
    """The clean rows appended so far (published columns)."""
    cols = cleaning.published_columns(feed)
    return current_rows(spark, folders, feed).select(*cols)


def stored_quality(spark: SparkSession, folders: StreamFolders, feeds: tuple[Feed, ...]) -> DataFrame:
    """The quality report rows of streamed feeds, from stored counts and clean rows."""
    parts = []
    for feed in feeds:
        zero = F.lit(0)
        counted = _read_or_none(spark, folders.counts(feed))
        if counted is None:  # nothing has landed yet
            counted = spark.createDataFrame([], "input_rows bigint, invalid_rows bigint")
        counts = counted.agg(
            F.coalesce(F.sum("input_rows"), zero).cast("bigint").alias("input_rows"),
            F.coalesce(F.sum("invalid_rows"), zero).cast("bigint").alias("invalid_rows"),
        )
        clean = current_rows(spark, folders, feed)
        missing = F.count_if(F.col(COST_WAS_MISSING)) if feed is PURCHASES else F.lit(0).cast("bigint")
        out = clean.agg(F.count(F.lit(1)).alias("output_rows"), missing.alias("missing_critical_values"))
        row = analysis.attach_scalars(counts, out).withColumn("dataset", F.lit(feed.dataset))
        dup = F.col("input_rows") - F.col("invalid_rows") - F.col("output_rows")
        status = F.when((F.col("invalid_rows") == 0) & (F.col("missing_critical_values") == 0), "PASS").otherwise("WARN")
        parts.append(
            row.select(
                "dataset", "input_rows", "output_rows", dup.alias("duplicates_removed"), "invalid_rows",
                "missing_critical_values", status.alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
