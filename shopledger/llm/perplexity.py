"""Keep documents whose text a model of trusted text finds likely enough.

The model is an interpolated modified Kneser-Ney model over runs of four characters, of any
script. Its counts grow with the corpus, so they stay in shards. Documents are dealt into
batches; each batch asks once for every run that its texts hold, a shuffled join answers, and
the answers meet the texts in one task. A language's documents are held to a high quantile of
the perplexities that trusted documents of that language have.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from shopledger.llm.texts import read_table
from shopledger.session import fresh_location

#: Characters in a run, and bytes of a character in it (UTF-32).
ORDER, WIDTH = 4, 4
#: How many characters there can be.
CHARACTERS = 0x110000
#: Characters of text in a batch, on average, and runs looked up at once.
BATCH_CHARS, RUNS_AT_ONCE = 8_000_000, 1_000_000
QUANTILE = 0.99
#: How far above the quantile a document may lie; short ones stray further by chance, so the
#: second number over the root of their length is added.
ALLOWANCE, SHORT_TEXT_ALLOWANCE = 1.1, 2.0
#: A language needs so many trusted documents for a quantile of its own; others share one.
MIN_TRUSTED_DOCS = 50


def runs_of(texts: Sequence[str]) -> Iterator[pa.Array]:
    """Every run of four characters of each text, set between blanks: one more than it has characters."""
    data = np.frombuffer("".join(f"   {t} " for t in texts).encode("utf-32-le", "replace"), dtype="<u4")
    ends = np.cumsum([len(t) + ORDER for t in texts])
    whole = np.ones(len(data), dtype=bool)
    for i in range(1, ORDER):  # these would reach into the next text
        whole[ends - i] = False
    starts = np.flatnonzero(whole)
    for a in range(0, len(starts), RUNS_AT_ONCE):
        rows = data[starts[a : a + RUNS_AT_ONCE, None] + np.arange(ORDER)]
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * (ORDER * WIDTH)
        yield pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def text_groups(column: pa.ChunkedArray) -> Iterator[list[str]]:
    """The texts of packed ones in order, in lists of about ``RUNS_AT_ONCE`` characters."""
    out, size = [], 0
    for value in column:
        out.append(zlib.decompress(value.as_py()).decode())
        size += len(out[-1])
        if size >= RUNS_AT_ONCE:
            yield out
            out, size = [], 0
    if out:
        yield out


def in_batches(docs: DataFrame, trusted_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``batch``, a number that depends on the row's values only.

    The documents keep doc_id, lang and ``packed``, their compressed text (null as empty): texts
    are shuffled twice, and packed one by one they take two thirds of the space.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            packed = [zlib.compress((t.as_py() or "").encode("utf-8", "replace"), 1) for t in rows.column("text")]
            columns = [rows.column(c) for c in ("doc_id", "lang", "batch")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], names=["doc_id", "lang", "batch", "packed"])

    chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    dealt = lambda c: F.pmod(F.xxhash64(c), F.lit(math.ceil(chars / BATCH_CHARS) or 1)).alias("batch")
    # rows without doc_id are never trusted and may go anywhere
    read = docs.select("doc_id", "lang", "text", F.when(F.col("doc_id").isNull(), dealt("text")).otherwise(dealt("doc_id")).alias("batch"))
    schema = StructType([read.schema[c] for c in ("doc_id", "lang", "batch")] + [StructField("packed", BinaryType())])
    ids = trusted_ids.where("doc_id is not null").select("doc_id", dealt("doc_id"))
    return read.mapInArrow(pack, schema), ids


def count_runs(dealt: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every run of each batch: batch, run, n (how often trusted texts of the batch hold it)."""

    def count(key: tuple[pa.Scalar], rows: pa.Table, ids: pa.Table) -> pa.Table:
        found = [pa.table({"run": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})]
        is_trusted = pc.is_in(rows["doc_id"], value_set=ids["doc_id"].combine_chunks())
        for trains in (True, False):
            for texts in text_groups(rows["packed"].filter(pc.equal(is_trusted, trains))):
                for runs in runs_of(texts):
                    seen, n = pc.value_counts(runs).flatten()
                    found.append(pa.table({"run": seen, "n": n if trains else pa.array(np.zeros(len(n), dtype=np.int64))}))
        total = pa.concat_tables(found).group_by("run").aggregate([("n", "sum")])
        batch = pa.array(np.full(len(total), key[0].as_py(), dtype=np.int64))
        return pa.table({"batch": batch, "run": total["run"], "n": total["n_sum"]})

    together = dealt.select("batch", "doc_id", "packed").groupBy("batch").cogroup(trusted.groupBy("batch"))
    return together.applyInArrow(count, "batch long, run binary, n long")


def discounts(of: Sequence[int]) -> list[float]:
    """What to take from counts of 1, 2 and more, by how many runs have a count of 1, 2, 3 and 4."""
    of = [max(1.0, float(n)) for n in of]
    y = of[0] / (of[0] + 2 * of[1])
    return [min(i, max(0.0, i - (i + 1) * y * of[i] / of[i - 1])) for i in (1, 2, 3)]


def log_probabilities(runs: DataFrame) -> DataFrame:
    """run, ``log``: log2 of the probability of its last character after the others.

    ``runs`` has run and n; runs with n = 0 train nothing but are answered too. Each order
    passes what its discounts save on to the next lower order, which counts different left
    neighbours; the lowest passes it to all characters alike.
    """
    spark = runs.sparkSession
    ends = F.explode(F.expr(f"transform(sequence(0, {ORDER - 1}), i -> substring(run, i * {WIDTH} + 1))")).alias("part")
    size = F.octet_length("part")
    parts = runs.groupBy("run").agg(F.sum("n").alias("n")).select(ends, "n").groupBy("part").agg(F.sum("n").alias("n"))
    shorter = F.expr(f"substring(part, {WIDTH + 1})").alias("part")
    neighbours = parts.where((F.col("n") > 0) & (size > WIDTH)).groupBy(shorter).agg(F.count("*").alias("left"))
    count = F.when(size == ORDER * WIDTH, F.col("n")).otherwise(F.coalesce("left", F.lit(0)))
    stored = fresh_location(spark, "run-counts")
    parts.join(neighbours, "part", "left").select("part", size.alias("size"), count.alias("c")).write.parquet(stored)
    counts = spark.read.parquet(stored)

    of = {r[0]: r[1:] for r in counts.groupBy("size").agg(*(F.count_if(F.col("c") == i) for i in range(1, 5))).collect()}
    taken = F.lit(0.0)
    for order, n in of.items():
        for i, d in enumerate(discounts(n), 1):
            taken = F.when((F.col("size") == order) & (F.least("c", F.lit(3)) == i), d).otherwise(taken)
    after = Window.partitionBy(F.expr(f"substring(part, 1, size - {WIDTH})"))
    total = F.sum("c").over(after)
    terms = counts.withColumn("taken", taken).select(
        "part",
        "size",
        F.when(total > 0, (F.col("c") - F.col("taken")) / total).otherwise(0.0).alias("own"),
        F.when(total > 0, F.sum("taken").over(after) / total).otherwise(1.0).alias("saved"),
    )
    asked = counts.where(F.col("size") == ORDER * WIDTH).select(F.col("part").alias("run"))
    orders = range(WIDTH, ORDER * WIDTH + 1, WIDTH)
    of_order = [F.max(F.when(F.col("size") == k, F.col(c))).alias(f"{c}{k}") for k in orders for c in ("own", "saved")]
    met = asked.select("run", ends).join(terms, "part").groupBy("run").agg(*of_order)
    p = F.lit(1 / CHARACTERS)
    for k in orders:
        # a character never seen after any run keeps a small chance
        p = (F.col(f"own{k}") + F.col(f"saved{k}") * p) * (1 - 1e-6) + 1e-6 / CHARACTERS
    return met.select("run", F.log2(p).alias("log"))


def score_perplexity(dealt: DataFrame, runs: DataFrame) -> DataFrame:
    """doc_id, lang, ``n_signs`` and ``perplexity`` (null for blank texts) of every row."""

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, logs = answers["run"].combine_chunks(), answers["log"].to_numpy()
        sizes, values = [], []
        for texts in text_groups(rows["packed"]):
            found = np.concatenate([logs[pc.index_in(r, value_set=known).to_numpy()] for r in runs_of(texts)])
            n = np.array([len(t) + 1 for t in texts])
            mean = np.add.reduceat(found, np.cumsum(n) - n) / n
            blank = [not t or t.isspace() for t in texts]
            sizes.append(np.where(blank, 0, n))
            values += [None if b else 2.0**-m for b, m in zip(blank, mean.tolist())]
        new = {"n_signs": pa.array(np.concatenate(sizes or [[]]).astype(np.int64)), "perplexity": pa.array(values, pa.float64())}
        return pa.table({"doc_id": rows["doc_id"], "lang": rows["lang"], **new})

    answers = runs.select("batch", "run").join(log_probabilities(runs), "run")
    new = [StructField("n_signs", LongType()), StructField("perplexity", DoubleType())]
    schema = StructType([dealt.schema["doc_id"], dealt.schema["lang"], *new])
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, schema)


def judge_perplexity(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """doc_id, n_signs, perplexity, its language's ``threshold`` and ``kept``, for every row of ``docs``.

    ``docs`` has doc_id, text and lang; ``trusted_ids`` the doc_id of trusted documents, which
    train the model. Null, empty and blank texts are not kept. Languages with few trusted
    documents, and the null language, share a threshold from all trusted documents; without
    any trusted document nothing but blank texts is rejected. Repeated rows are judged each.
    """
    spark = docs.sparkSession
    ids = trusted_ids.select("doc_id").distinct()
    dealt, trusted_in = in_batches(docs, ids)
    counted = fresh_location(spark, "runs")
    count_runs(dealt, trusted_in).write.parquet(counted)
    stored = fresh_location(spark, "perplexity")
    score_perplexity(dealt, spark.read.parquet(counted)).write.parquet(stored)
    scored = spark.read.parquet(stored)
    trusted = scored.join(ids, "doc_id", "left_semi").where("perplexity is not null")
    limit = (F.percentile_approx("perplexity", QUANTILE, 10_000)).alias("limit")
    by_language = trusted.groupBy(F.col("lang").alias("of")).agg(limit, F.count("*").alias("n"))
    # Stored, so that Spark knows the size of this row per language and needn't deal all documents by theirs.
    limits = fresh_location(spark, "perplexity-limits")
    by_language.where(F.col("n") >= MIN_TRUSTED_DOCS).drop("n").coalesce(1).write.parquet(limits)
    by_language = spark.read.parquet(limits)
    joined = scored.join(by_language, F.col("lang") == F.col("of"), "left")
    stray = ALLOWANCE + SHORT_TEXT_ALLOWANCE / F.sqrt(F.greatest("n_signs", F.lit(1)))
    threshold = F.coalesce("limit", trusted.agg(limit).scalar()) * stray
    likely = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return joined.withColumn("threshold", threshold).select(
        "doc_id", "n_signs", "perplexity", "threshold", (F.col("perplexity").isNotNull() & likely).alias("kept")
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people labelled as good and not toxic."""
    return read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document, by a model of the labelled good ones."""
    return judge_perplexity(read_table(spark, folder, "documents"), trusted_documents(spark, folder))
