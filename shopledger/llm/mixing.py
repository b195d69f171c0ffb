"""Mix the sources of a corpus to target weights by repeating and thinning documents.

A source's rate is its target size over its own size. Each of its documents is taken
floor(rate) times, and once more with the remaining fraction as its probability. Those extra
draws are seeded by hashes, so reruns agree. They are also spread evenly: the documents of a
source fall into cells of about a thousand, and within a cell one hashed offset decides every
draw along the documents in order of size. Each document keeps its own probability, while the
words taken stay much closer to the target than with independent draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import read_table
from shopledger.session import fresh_location

WORD = r"[^\x20\x09-\x0D]+"
CELL_DOCUMENTS = 1000
#: Up to so many sources (one short row each) are sent to every task; more are joined by shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Per source: ``source_docs``, ``source_size`` and ``target``, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share the total size
    by them. No target passes ``most_repeats`` times its source's size; what is cut off is
    shared among the others by weight. Only one row per source reaches the final windows.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("source_docs"), F.sum("size").alias("source_size"))
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    weighed = weighed.withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))
    # Sources that meet their limit first come first; what they leave is shared by the rest.
    # The level rises until the first source below its limit, so the highest level holds for all.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rest = lambda c, total: F.sum(total).over(everything) - F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = rest("most", "source_size") / rest("weight", "weight")
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_docs", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def draw_copies(docs: DataFrame, sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` rows (as the struct ``doc``) with size, source_size, target and ``copies``."""
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    rows = docs.select(row, sizes.alias("size"), docs["source"].alias("_source"), docs["doc_id"].alias("_id"))
    t = targets.withColumnRenamed("source", "_target_source")
    joined = rows.join(t, F.col("_source").eqNullSafe(F.col("_target_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cells = F.ceil(F.col("source_docs") / CELL_DOCUMENTS)
    dealt = joined.select(
        "doc", "size", "source_size", "target", rate.alias("_rate"), "_source", "_id",
        F.pmod(F.xxhash64(F.lit(seed), "_id"), cells).alias("_cell"),
        F.xxhash64(F.lit(seed + 1), "_id").alias("_order"),
    )
    nth = F.row_number().over(Window.partitionBy("_source", "_cell").orderBy("size", "_order", "_id"))
    offset = F.pmod(F.xxhash64(F.lit(seed + 2), "_source", "_cell"), F.lit(1 << 30)) / float(1 << 30)
    fraction = F.col("_rate") - F.floor("_rate")
    extra = F.floor(offset + fraction * F.col("_nth")) - F.floor(offset + fraction * (F.col("_nth") - 1))
    return dealt.withColumn("_nth", nth).select(
        "doc", "size", "source_size", "target", (F.floor("_rate") + extra).cast("long").alias("copies")
    )


def mix_sources(docs: DataFrame, weights=(1, 2, 3), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix: every row of ``docs`` as many times as it is taken.

    ``docs`` needs doc_id, source and text; all its columns are returned, whatever their
    names. Null sources are one source, the last. Null, empty and blank texts have size 0 and
    are repeated like the others of their source; if a whole source has size 0, it is left
    out. An empty table gives an empty mix.
    """
    targets = source_targets(docs.select("source", word_count().alias("size")), weights, most_repeats)
    stored = fresh_location(docs.sparkSession, "mixing-targets")
    targets.write.parquet(stored)
    drawn = draw_copies(docs, word_count(), docs.sparkSession.read.parquet(stored), seed)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return drawn.where("copies > 0").select("doc", repeats).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its size in words, its source's size and target, and the words taken."""
    stored = fresh_location(spark, "mixing-sizes")
    read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")).write.parquet(stored)
    sizes = spark.read.parquet(stored)
    drawn = draw_copies(sizes, F.col("size"), source_targets(sizes))
    return drawn.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
