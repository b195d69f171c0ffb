"""Count a text's byte-pair tokens without producing them.

The bytes of a piece form a linked list; a heap holds its mergeable neighbours by rank. Each
step pops the lowest rank (the leftmost among equals) and joins the pair. The count is the
number of bytes less the number of merges, so no identifiers are kept.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from shopledger.llm.texts import map_texts, read_table
from shopledger.llm.vocabulary import Memo, Vocabulary, pieces, read_definition, vocabulary, words


def merged_length(symbols: list[int], merges: dict) -> int:
    """How many tokens remain when all merges are applied, lowest rank first."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(m[0], i, m[1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if (m := merges.get(pair))]
    heapify(heap)
    left = n
    symbols = [*symbols, -1]
    while heap:
        rank, i, merged = heappop(heap)
        j = after[i]
        # the pair may have changed since it was put on the heap
        if symbols[i] < 0 or j >= n or (m := merges.get((symbols[i], symbols[j]))) is None or m[0] != rank:
            continue
        symbols[i], symbols[j] = merged, -1
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if m := merges.get((merged, symbols[k])):
                heappush(heap, (m[0], i, m[1]))
        h = before[i]
        if h >= 0 and (m := merges.get((symbols[h], merged))):
            heappush(heap, (m[0], h, m[1]))
    return left


@lru_cache(maxsize=2)
def _counter(definition: str):
    v: Vocabulary = vocabulary(definition)
    by_piece = Memo(lambda piece: merged_length(v.symbols(piece), v.merges))
    by_word = Memo(lambda word: sum(map(by_piece.__getitem__, pieces(word))))

    def count(text: str) -> tuple[int]:
        total = 0
        for part, special in v.segments(text):
            total += 1 if special else sum(map(by_word.__getitem__, words(part)))
        return (total,)

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``n_tokens`` (long) of every row.

    ``tokenizer_file`` is read once where the job starts and sent to the tasks. Null and
    empty texts have 0 tokens; strings of special tokens inside a text count as one each.
    Repeated rows are counted each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    return map_texts(docs, [StructField("n_tokens", LongType())], lambda: _counter(shared.value), keep, text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes, tokens and whether the token limit is passed, for every document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return count_tokens(docs, tokenizer_file, keep=("doc_id", "n_bytes")).withColumn("over_limit", F.col("n_tokens") > limit)
