"""What text filters remove in every order they could run in, and how much they overlap.

Texts that fail the same filters leave every order at the same steps, so only counts per
failure pattern are kept. The step at which a pattern leaves an order is the smallest place
of a filter that it fails: the min-plus product of the patterns' masks (0 where failed,
infinite elsewhere) with the places of the filters in each order (the inverse permutations).
Counts are then added up at those steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import read_table
from shopledger.session import fresh_location

WEIGHTS = ("n", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each pattern leaves each order; the number of filters if it stays."""
    places = np.argsort(orders, axis=1)
    masks = np.where(fails, 0, orders.shape[1])
    return np.minimum((masks[:, None, :] + places[None, :, :]).min(axis=2), orders.shape[1])


def step_counts(fails: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """Each of ``COUNTS`` for every order (row) and step (column).

    ``fails`` has a row per pattern and a column per filter, ``weights`` a row per pattern with
    its numbers of all, good and toxic texts.
    """
    steps = removal_steps(fails, orders)
    number, length = orders.shape
    lost = np.zeros((3, number, length + 1), np.int64)
    for weight, at in zip(weights, steps):
        lost[:, np.arange(number), at] += weight[:, None]
    removed, good, toxic = lost[:, :, :length]
    failing = (fails * weights[:, :1]).sum(axis=0)
    alone = (fails * weights[:, :1])[fails.sum(axis=1) == 1].sum(axis=0)
    by_filter = np.zeros(length, np.int64)
    np.add.at(by_filter, orders, removed)
    values = (
        weights[:, 0].sum() - removed.cumsum(axis=1), removed, failing[orders] - removed, alone[orders],
        good, toxic, by_filter[orders],
    )
    return dict(zip(COUNTS, values))


def audit_orders(patterns: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of ``filters`` and step, with the ``COUNTS`` of that step.

    ``patterns`` has ``part``, a boolean column per filter (true: failed) and the numbers
    ``n``, ``good`` and ``toxic`` of texts; rows of one pattern are added up first, so a task
    gets at most 2^filters rows of a part. All orders are listed, so the number of filters
    must stay small. An empty table gives an empty result.
    """
    names = list(filters)
    orders = np.array(list(permutations(range(len(names)))))
    labels = np.repeat(["".join(names[i] for i in order) for order in orders], len(names))
    step = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        fails, weights = rows[names].to_numpy(bool), rows[list(WEIGHTS)].to_numpy(np.int64)
        counts = {k: v.ravel() for k, v in step_counts(fails, weights, orders).items()}
        return pd.DataFrame({"part": rows["part"].iloc[0], "filter_order": labels, "step": step, **counts})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    totals = patterns.groupBy("part", *names).agg(*[F.sum(w).alias(w) for w in WEIGHTS])
    return totals.groupBy("part").applyInPandas(count, schema)


def text_failures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, part (its source), a digest of the text, and whether it fails A, B, C and D.

    A: under 50 words; B: under 65 % of the words distinct; C: over 5 % capitals A-Z; D: holds
    any of ``#$%&*|``. Null texts count as empty, null sources as the empty string.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    part = F.coalesce(docs["source"], F.lit(""))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    # a generator's output is worked out once, however often later columns use it
    once = docs.select(docs["doc_id"], part.alias("part"), text.alias("text")).select(
        "*", F.inline(F.array(F.struct(words.alias("words"))))
    )
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    return once.select(
        "doc_id",
        "part",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * capitals > 5 * F.char_length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )


def failure_patterns(marked: DataFrame, plain: Sequence[str], copies: str) -> DataFrame:
    """Rows for :func:`audit_orders`, with ``copies`` as one more filter beside the ``plain`` ones.

    A text fails ``copies`` if a smaller doc_id has the same one. Only the first texts are
    looked for - ranking cuts a large group of copies to its first in every task before it
    moves - and all others follow by subtraction.
    """
    by_id = Window.partitionBy("digest").orderBy("doc_id")
    known = marked.where("doc_id is not null")
    first = known.withColumn("_rank", F.rank().over(by_id)).where("_rank = 1").drop("_rank")
    first = first.unionByName(marked.where("doc_id is null"))

    def counted(rows: DataFrame, is_copy: bool, sign: int) -> DataFrame:
        sums = [F.sum(F.lit(sign) * F.col(w)).alias(w) for w in WEIGHTS]
        return rows.groupBy("part", *plain).agg(*sums).withColumn(copies, F.lit(is_copy))

    return counted(marked, True, 1).unionByName(counted(first, False, 1)).unionByName(counted(first, True, -1))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the filters A to D and of E (a smaller doc_id has the same text), by source.

    ``docs`` needs doc_id, text and source, ``labels`` doc_id, quality and toxic; a text counts
    as good or toxic if any of its labels says 1. Texts without a doc_id have no labels and
    are neither copies nor originals of others. Rows that repeat a doc_id count each.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality").eqNullSafe(1).cast("long")).alias("good"),
        F.max(F.col("toxic").eqNullSafe(1).cast("long")).alias("toxic"),
    )
    stored = fresh_location(docs.sparkSession, "filter-failures")
    text_failures(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).withColumn("n", F.lit(1)).write.parquet(stored)
    marked = docs.sparkSession.read.parquet(stored)
    return audit_orders(failure_patterns(marked, "ABCD", "E"), "ABCDE")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder."""
    return audit_text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
