"""Remove long lines that recur across documents, keeping each in one document.

Hashes of the lines are partitioned by range and sorted by hash, document and position, so
that each task streams the lines of a hash with the document that keeps them first. What
comes back is, per document, which of its lines stay: a bitmap compressed to its runs of kept
lines. Texts themselves are read only when the runs are applied.

A line that very many documents hold would all land in one task. The most frequent ones
(never more than ``FREQUENT_LINES``) are therefore found by a sketch first; they are counted
by map-side aggregation and judged by a broadcast of that short list. Which lines take this way
decides only where the work is done, not what is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import read_table
from shopledger.session import fresh_location

MIN_CHARS = 40
MIN_DOCUMENTS = 5
FREQUENT_LINES, SKETCH_ITEMS = 1_000, 20_000

SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """A row per long line: doc_id, version (a hash of the whole text), line (from 0), h1 and h2.

    Lines are compared without white space at their ends and with A-Z in lower case, by two
    64-bit hashes.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(split_lines(docs["text"])).alias("line", "key"))
    trimmed = lines.withColumn("key", F.btrim("key", F.lit(SPACES))).where(F.char_length("key") >= min_chars)
    # lower() also changes letters beyond ASCII, so it serves only for texts without them
    ascii_only = F.octet_length("key") == F.char_length("key")
    key = F.when(ascii_only, F.lower("key")).otherwise(F.translate("key", CAPITALS, CAPITALS.lower()))
    return trimmed.withColumn("key", key).select(
        "doc_id", "version", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def repeats_in_order(hashes: DataFrame, min_documents: int) -> DataFrame:
    """The lines to drop, found by streaming the lines of each hash in order of documents."""
    line = ["h1", "h2"]
    dealt = hashes.repartitionByRange(*line).sortWithinPartitions(*line, F.desc("doc_id"), "line")
    nth = F.dense_rank().over(Window.partitionBy(*line).orderBy(F.desc("doc_id")))
    documents = F.max("_nth").over(Window.partitionBy(*line))
    ranked = dealt.withColumn("_nth", nth).withColumn("_documents", documents)
    return ranked.where((F.col("_nth") > 1) & (F.col("_documents") >= min_documents)).select("doc_id", "version", "line")


def repeats_of_frequent(hashes: DataFrame, min_documents: int) -> DataFrame:
    """The same for at most ``FREQUENT_LINES`` hashes that occur very often."""
    line = ["h1", "h2"]
    holders = hashes.groupBy(*line, "doc_id").agg(F.lit(1).alias("_one")).groupBy(*line)
    shared = holders.agg(F.count("*").alias("_documents"), F.max("doc_id").alias("_keeper"))
    shared = shared.where(F.col("_documents") >= min_documents)
    joined = hashes.join(F.broadcast(shared), line)
    return joined.where(~F.col("doc_id").eqNullSafe(F.col("_keeper"))).select("doc_id", "version", "line")


def kept_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For every text that loses lines: doc_id, version, ``n_dropped`` and ``keep``.

    ``keep`` is the bitmap of its lines as runs of kept ones, (start, lines) with start from 0;
    the last run has no length and reaches to the end of the text. Lines of at least
    ``min_chars`` characters found in at least ``min_documents`` documents are dropped from all
    but the largest doc_id. Rows that repeat a doc_id are one document; a null doc_id is
    smaller than all others. Where nothing is shared, the result is empty.
    """
    spark = docs.sparkSession
    stored = fresh_location(spark, "line-hashes")
    line_hashes(docs, min_chars).write.parquet(stored)
    hashes = spark.read.parquet(stored)
    sketch = F.expr(f"approx_top_k(h1, {FREQUENT_LINES}, {SKETCH_ITEMS})")
    (found, total), = hashes.agg(sketch, F.count("*")).collect()
    frequent = [f["item"] for f in found or [] if f["count"] * FREQUENT_LINES > total]
    is_frequent = F.col("h1").isin(frequent)
    dropped = repeats_in_order(hashes.where(~is_frequent), min_documents)
    if frequent:
        dropped = dropped.union(repeats_of_frequent(hashes.where(is_frequent), min_documents))
    gone = dropped.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("gone"))
    runs = """filter(transform(concat(array(-1), gone), (d, i) -> struct(d + 1 as start, get(gone, i) - d - 1 as lines)),
                     run -> run.lines is null or run.lines > 0)"""
    return gone.select("doc_id", "version", F.size("gone").cast("long").alias("n_dropped"), F.expr(runs).alias("keep"))


def apply_runs(lines: str, keep: str) -> Column:
    """The lines of the runs, joined to a text again."""
    part = f"slice({lines}, run.start + 1, coalesce(run.lines, greatest(size({lines}) - run.start, 0)))"
    return F.expr(f"array_join(flatten(transform({keep}, run -> {part})), '\n')")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with n_lines, n_dropped and the text that stays.

    ``docs`` needs doc_id and text; other columns may have any name.
    """
    keep = kept_lines(docs, min_chars, min_documents).withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        docs["doc_id"].alias("_id"),
        F.xxhash64(docs["text"]).alias("_text_version"),
    )
    same = F.col("_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_version") == F.col("_version"))
    joined = rows.join(keep, same, "left").withColumn("_lines", split_lines(F.col("doc.text")))
    whole = F.coalesce(F.col("doc.text"), F.lit(""))
    return joined.select(
        "doc",
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), whole).otherwise(apply_runs("_lines", "keep")).alias("kept_text"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, how many of them go, and the SHA-256 of what stays."""
    kept = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
