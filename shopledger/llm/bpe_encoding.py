"""Encode texts to byte-pair ids and back, cutting at pairs that no token contains.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be merged over:
it marks a certain cut. Each fragment between such cuts is encoded by itself and the ids are
put together, which gives the same ids as encoding the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from shopledger.llm.texts import map_texts, read_table
from shopledger.llm.vocabulary import Memo, Vocabulary, pieces, read_definition, vocabulary, words


def joined_pairs(v: Vocabulary) -> set[tuple[int, int]]:
    """All pairs of neighbouring byte symbols that occur inside a token."""
    inner = {v.strings[i]: i for i in v.inner}
    last = {v.strings[i]: i for i in v.last}
    found = set()
    for token in v.strings:
        if not token or token in v.special:
            continue
        whole = token.endswith(v.end)
        body = token[: -len(v.end)] if whole else token
        ids = [inner[c] for c in body]
        if whole:
            ids[-1] = last[body[-1] + v.end]
        found.update(zip(ids, ids[1:]))
    return found


def fragments(symbols: list[int], joined: set[tuple[int, int]]) -> list[tuple[int, ...]]:
    """The symbols cut between every two neighbours that no token joins."""
    out, start = [], 0
    for i, pair in enumerate(zip(symbols, symbols[1:]), 1):
        if pair not in joined:
            out.append(tuple(symbols[start:i]))
            start = i
    return [*out, tuple(symbols[start:])]


def merge_fragment(symbols: tuple[int, ...], merges: dict) -> list[int]:
    """Join the pair of lowest rank, everywhere from the left, until none is left."""
    ids = list(symbols)
    while len(ids) > 1:
        found = [m for pair in zip(ids, ids[1:]) if (m := merges.get(pair))]
        if not found:
            break
        best = min(found)
        out, i, n = [], 0, len(ids)
        while i < n:
            if i + 1 < n and merges.get((ids[i], ids[i + 1])) == best:
                out.append(best[1])
                i += 2
            else:
                out.append(ids[i])
                i += 1
        ids = out
    return ids


class Codec:
    """Encoder and decoder of one vocabulary; ids are packed as little-endian unsigned 32-bit."""

    def __init__(self, v: Vocabulary):
        self.vocabulary = v
        joined = joined_pairs(v)
        pack = lambda ids: np.array(ids, dtype="<u4").tobytes()
        by_fragment = Memo(lambda f: pack(merge_fragment(f, v.merges)), 200_000)
        cut = lambda piece: b"".join(map(by_fragment.__getitem__, fragments(v.symbols(piece), joined)))
        self.by_word = Memo(lambda word: b"".join(map(cut, pieces(word))))

    def encode(self, text: str) -> bytes:
        out = []
        for part, special in self.vocabulary.segments(text):
            if special:
                out.append(self.vocabulary.special[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.by_word.__getitem__, words(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with a space between each two, as this kind of file decodes."""
        return " ".join(map(self.vocabulary.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(vocabulary(definition))


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``ids`` (binary, 4 bytes an id) and ``decoded`` (string) of every row.

    Null and empty texts give no ids and an empty string. Strings of special tokens inside a
    text become that token. Repeated rows are each encoded; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def setup():
        c = codec(shared.value)

        def both(value: str) -> tuple[bytes, str]:
            ids = c.encode(value)
            return ids, c.decode(ids)

        return both

    fields = [StructField("ids", BinaryType()), StructField("decoded", StringType())]
    return map_texts(docs, fields, setup, keep, text)


def with_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests in place of the ids and the decoded text."""
    return encoded.select(
        *[c for c in encoded.columns if c not in ("ids", "decoded")],
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text, for every document."""
    return with_digests(encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file))
