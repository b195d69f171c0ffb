"""Data quality: the per-feed quality report, quarantine, parse profiling, duplicate audit
and the warehouse's declared constraints.

All counts are single aggregate passes (``count_if`` over flags computed on the fly);
per-feed results are unioned, never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.parsing import is_missing
from shopledger.operators.analysis import attach_scalars
from shopledger.operators.cleaning import COST_WAS_MISSING, INVALID, REASONS, parse_feed, parse_value
from shopledger.sources.feeds import PURCHASES, RECEIVED_AT, Feed


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """One row: rows in (re-deliveries included) and rows the cleaner counts invalid."""
    parsed = parse_feed(raw, feed)
    return parsed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col(INVALID)).alias("invalid_rows"),
    ).select(F.lit(feed.dataset).alias("dataset"), "input_rows", "invalid_rows")


def output_counts(clean: DataFrame, feed: Feed) -> DataFrame:
    """One row: clean rows and missing critical values.

    A master's critical values are its id and name; for purchases they are the unit
    costs that had to be filled; other feeds report 0.
    """
    if feed.name_column:
        missing = F.count_if(F.col(feed.key).isNull() | F.col(feed.name_column).isNull())
    elif feed is PURCHASES:
        missing = F.count_if(F.col(COST_WAS_MISSING))
    else:
        missing = F.lit(0).cast("bigint")
    return clean.agg(
        F.count(F.lit(1)).alias("output_rows"), missing.alias("missing_critical_values")
    ).select(F.lit(feed.dataset).alias("dataset"), "output_rows", "missing_critical_values")


def quality_row(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Combine the two one-row count tables of a feed into its quality-report row (no join)."""
    row = attach_scalars(inputs, outputs.drop("dataset"))
    dup = (F.col("input_rows") - F.col("invalid_rows") - F.col("output_rows")).alias("duplicates_removed")
    status = F.when((F.col("invalid_rows") == 0) & (F.col("missing_critical_values") == 0), "PASS").otherwise("WARN")
    return row.select(
        "dataset", "input_rows", "output_rows", dup, "invalid_rows", "missing_critical_values", status.alias("status")
    )


def transaction_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """The quality row of a sales, payments or credit feed from one aggregate pass.

    Its clean rows are exactly the distinct ids among valid rows, so no ranking is needed:
    a two-level distinct count (combined per task before the shuffle) gives the output.
    """
    parsed = parse_feed(raw, feed)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col(INVALID)).alias("invalid_rows"),
        F.count_distinct(F.when(~F.col(INVALID), F.col(feed.key))).alias("output_rows"),
    ).select(
        F.lit(feed.dataset).alias("dataset"), "input_rows", "invalid_rows", "output_rows",
        F.lit(0).cast("bigint").alias("missing_critical_values"),
    )
    dup = (F.col("input_rows") - F.col("invalid_rows") - F.col("output_rows")).alias("duplicates_removed")
    status = F.when(F.col("invalid_rows") == 0, "PASS").otherwise("WARN")
    return counts.select(
        "dataset", "input_rows", "output_rows", dup, "invalid_rows", "missing_critical_values", status.alias("status")
    )


def quality_report(raw, clean: dict[str, DataFrame], feeds: tuple[Feed, ...]) -> DataFrame:
    """One row per feed (keyed by raw table name in ``raw`` and by dataset name in ``clean``).

    Masters and purchases report missing values of the rows the cleaner keeps, so they
    count their clean tables; the other transaction feeds need only one aggregate.
    """
    rows = []
    for f in feeds:
        if f.transactional and f is not PURCHASES:
            rows.append(transaction_counts(raw[f.table], f))
        else:
            rows.append(quality_row(input_counts(raw[f.table], f), output_counts(clean[f.dataset], f)))
    return _union(rows)


def rejected_rows(raw: dict[str, DataFrame], feeds: tuple[Feed, ...], keep_raw: bool = False) -> DataFrame:
    """Every raw transaction row that validation rejects, with the rules it failed.

    Each re-delivered copy gives its own row. With ``keep_raw`` (for feeds read so) the row's
    texts as typed are carried along as a map by column, with the time it was received, for
    review and correction; ``record_id`` is then the id as typed, else NULL for a missing-value token.
    """
    parts = []
    for f in feeds:
        parsed = parse_feed(raw[f.table], f, keep_raw=keep_raw).where(F.col(INVALID))
        record = F.col("raw_values")[f.key] if keep_raw else F.col(f.key)
        cols = [F.lit(f.table).alias("feed"), "line_no", record.alias("record_id"), REASONS]
        parts.append(parsed.select(*cols, *(["raw_values", RECEIVED_AT] if keep_raw else [])))
    return _union(parts)


def parse_failures_by_column(raw: dict[str, DataFrame], feeds: tuple[Feed, ...]) -> DataFrame:
    """Per feed and typed column: missing values, present values, and present values that fail to parse.

    One aggregate pass per feed computes all its columns' counts; the wide row is then
    unpivoted into one row per column.
    """
    parts = []
    for f in feeds:
        typed = f.typed_columns
        if not typed:
            continue
        df = raw[f.table]
        aggs = []
        for c, kind in typed:
            aggs += [
                F.count_if(~is_missing(c)).alias(f"{c}__present"),
                F.count_if(is_missing(c)).alias(f"{c}__missing"),
                F.count_if(~is_missing(c) & parse_value(c, kind).isNull()).alias(f"{c}__bad"),
            ]
        wide = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__present").alias("present_values"),
                        F.col(f"{c}__missing").alias("missing_values"),
                        F.col(f"{c}__bad").alias("unparseable"),
                    )
                    for c, _ in typed
                ]
            )
        ).alias("r")
        parts.append(wide.select(rows).select(F.lit(f.table).alias("feed"), "r.*"))
    return _union(parts)


def duplicate_key_audit(raw: dict[str, DataFrame], feeds: tuple[Feed, ...]) -> DataFrame:
    """Ids that occur on several *valid* rows whose parsed business values differ.

    ``copies`` counts the valid rows of the id (re-deliveries included), ``versions`` the
    distinct parsed contents, ``kept_line_no`` the row the cleaner keeps and
    ``last_line_no`` the latest. An id repeated only by exact re-delivery is absent. The
    grouping is a two-level aggregate (id, content) -> id, so a heavily repeated id is
    combined on the map side.
    """
    parts = []
    for f in feeds:
        parsed = parse_feed(raw[f.table], f).where(~F.col(INVALID))
        content = F.struct(*[F.col(c) for c in f.column_names if c != f.key])
        per = parsed.groupBy(f.key).agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(content).alias("versions"),
            F.min("line_no").alias("kept_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        parts.append(
            per.where(F.col("versions") > 1).select(
                F.lit(f.table).alias("feed"),
                F.col(f.key).alias("record_id"),
                "copies",
                "versions",
                "kept_line_no",
                "last_line_no",
            )
        )
    return _union(parts)


# Declared constraints of the published warehouse: (table, primary key, required columns,
# maximum text lengths).
TABLE_CONTRACTS = (
    ("dim_product", "product_id", ("product_name", "category"),
     (("product_id", 20), ("product_name", 150), ("category", 100))),
    ("dim_customer", "customer_id", ("customer_name",),
     (("customer_id", 20), ("customer_name", 150), ("phone", 20), ("customer_type", 30))),
    ("dim_supplier", "supplier_id", ("supplier_name",),
     (("supplier_id", 20), ("supplier_name", 150))),
    ("fact_sales", "sale_id", ("sale_date", "product_id", "quantity"),
     (("sale_id", 30), ("product_id", 20), ("customer_id", 20), ("payment_method", 20))),
)


def table_contract_violations(tables: dict[str, DataFrame], contracts=TABLE_CONTRACTS) -> DataFrame:
    """Violations per declared rule; rules without violations are listed with 0.

    A primary key is violated by each NULL key and by every row beyond the first of a
    repeated key: that is ``rows - distinct non-NULL keys``. Each table is scanned once
    for NOT NULL and length rules; keys are counted with a grouped aggregate.
    """
    parts = []
    for name, key, required, lengths in contracts:
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"nn__{c}") for c in required]
        aggs += [F.count_if(F.char_length(F.col(c)) > n).alias(f"len__{c}") for c, n in lengths]
        scan = df.agg(*aggs)
        keys = df.where(F.col(key).isNotNull()).groupBy(key).count().agg(F.count(F.lit(1)).alias("_keys"))
        wide = attach_scalars(scan, keys)
        rules = [F.struct(F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"),
                          (F.col("_rows") - F.col("_keys")).alias("violations"))]
        rules += [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                           F.col(f"nn__{c}").alias("violations")) for c in required]
        rules += [F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"),
                           F.col(f"len__{c}").alias("violations")) for c, _ in lengths]
        parts.append(
            wide.select(F.explode(F.array(*rules)).alias("r")).select(
                F.lit(name).alias("table_name"), "r.column_name", "r.rule", F.col("r.violations").cast("bigint").alias("violations")
            )
        )
    return _union(parts)

