"""Find passages that repeat across a corpus, by chunks that the text itself cuts.

A gear hash rolls over the last 16 bytes of a text; a chunk ends where the hash is the
smallest of some 64 neighbouring ones. Cuts depend on nearby text only, so after an insertion
the chunks of a copied passage soon fall as before, and there is one every 64 bytes at most:
of a passage of n bytes, chunks that hold n - 143 bytes or more are the same in all copies.
Chunks with equal digests are copies, and neighbouring copied chunks make up a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import read_table
from shopledger.session import fresh_location

WINDOW = 16
#: A cut has the smallest hash of so many neighbours, a power of two.
NEIGHBOURS = 64
#: A chunk ends after so many bytes at the latest, where a text repeats the same few signs.
MAX_CHUNK = 1000
#: More than the letters or words of any chunk; start, length and words are one number.
PACKED = 1 << 10
#: Repeated chunks in a row count as a passage from so many words on. Chunks hold as many of any
#: passage of 50 words or more that take five bytes each, spaces included.
MIN_PASSAGE_WORDS = 20

GEAR = np.random.default_rng(20_240_229).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(data: np.ndarray) -> list[int]:
    """Where the chunks of UTF-8 bytes end, always between two letters; the last is the text's end."""
    h = GEAR[data]
    for step in (1, 2, 4, 8):  # sums of the last 2, 4, 8 and 16 bytes, each older byte two bits further up
        older = h[:-step] << np.uint32(2 * step)
        h = h.copy()
        h[step:] += older
    ends_letter = np.append((data[1:] & 0xC0) != 0x80, True)
    h[~ends_letter] = np.iinfo(np.uint32).max
    least = h.astype(np.uint64) << np.uint64(32) | np.arange(len(h), dtype=np.uint64)
    step = 1
    while step < NEIGHBOURS and len(least) > step:  # the least of 2, 4, ... neighbours, with its place
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    # neighbours share their least hash mostly, so places repeat, but never go back
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])]
    # the same few signs over and over give equal hashes everywhere: cut them into equal pieces
    again = np.append(False, (h[places[1:]] == h[places[:-1]]) & (np.diff(places) < WINDOW))
    out, last = [], 0
    for cut, near in [*zip((places + 1).tolist(), again.tolist()), (len(data), False)]:
        if near and cut - last < WINDOW or cut == last:
            continue
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            while not ends_letter[last - 1]:
                last -= 1
            out.append(last)
        out.append(cut)
        last = cut
    return out


def chunks(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every chunk of every text: doc_id, place and digest.

    ``place`` holds its start, code points and words in one number (see :func:`unpack`): short
    rows, as all chunks of a corpus are shuffled. The digest of 64 bits covers the chunk and the
    16 bytes before it, which decided on its start, so that a chunk of few letters says enough.
    """

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0), [[], [], []]
            for doc, value in zip(ids, batch.column(1)):
                raw = (value.as_py() or "").encode("utf-8", "replace")
                if not raw:
                    continue
                data = np.frombuffer(raw, dtype=np.uint8)
                ends = cuts(data)
                letters = np.cumsum((data & 0xC0) != 0x80)
                blank = (data == 32) | ((data >= 9) & (data <= 13))
                words = np.cumsum(~blank & np.append(True, blank[:-1]))
                e = np.array(ends)
                start = np.append(0, letters[e[:-1] - 1])
                length, held = np.diff(letters[e - 1], prepend=0), np.diff(words[e - 1], prepend=0)
                out[0].append(np.full(len(e), doc.as_py()))
                out[1].append((start * PACKED + length) * PACKED + held)
                out[2].extend(blake2b(raw[max(a - WINDOW, 0) : b], digest_size=8).digest() for a, b in zip([0, *ends], ends))
                if len(out[2]) > 100_000:
                    yield _batch(out)
                    out = [[], [], []]
            if out[2]:
                yield _batch(out)

    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text)
    return known.mapInArrow(cut_up, "doc_id long, place long, digest long")


def _batch(out: list[list]) -> pa.RecordBatch:
    columns = [*(np.concatenate(c).astype(np.int64) for c in out[:2]), np.frombuffer(b"".join(out[2]), dtype="<i8")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "place", "digest"])


def unpack(found: DataFrame) -> list[Column]:
    """doc_id, start, end and n_words of chunks."""
    start = F.shiftright("place", 20)
    length = F.shiftright("place", 10) % PACKED
    return [found["doc_id"], start.alias("start"), (start + length).alias("end"), (F.col("place") % PACKED).alias("n_words")]


def repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Every passage of ``min_words`` or more that occurs more than once in the corpus.

    One row for each place, or for each part of it that is or isn't to be kept: doc_id, start and end (code points, end exclusive), n_words,
    first_doc_id (the smallest id of a document that holds the passage's first chunk) and
    ``is_first`` (whether this place is the one to keep). The ends of a passage may miss up to
    a chunk. Null and empty texts and rows without doc_id have no passages; rows that repeat a
    doc_id are read as one document; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    stored = fresh_location(spark, "chunks")
    chunks(docs).write.parquet(stored)
    found = spark.read.parquet(stored)
    copies = (
        found.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
        .where("n > 1")
    )
    repeated = found.join(copies, "digest").select(
        *unpack(found), F.col("first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "place") == F.col("first")).alias("is_first"),
    ).distinct()
    place = Window.partitionBy("doc_id").orderBy("start")
    apart = ~F.lag("end").over(place).eqNullSafe(F.col("start"))
    turns = F.lag("is_first").over(place) != F.col("is_first")
    count = lambda c: F.sum(F.when(F.col(c), 1).otherwise(0)).over(place)
    # a passage may hold chunks whose first place is here and others; its whole length counts
    runs = (
        repeated.withColumns({"apart": apart, "opens": apart | turns})
        .withColumns({"passage": count("apart"), "run": count("opens")})
        .groupBy("doc_id", "passage", "run")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"),
            F.min_by("first_doc_id", "start").alias("first_doc_id"), F.first("is_first").alias("is_first"),
        )
    )
    whole = F.sum("n_words").over(Window.partitionBy("doc_id", "passage"))
    return runs.withColumn("whole", whole).where(F.col("whole") >= min_words).drop("whole", "passage", "run")


def remove_repeats(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``, but for its first place."""
    spans = repeated_passages(docs, min_words).where("not is_first").groupBy(F.col("doc_id").alias("_of"))
    spans = spans.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    joined = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("_of"), "left")
    piece = "substring(doc.text, int(if(i = 0, 0, get(_cut, i - 1).end) + 1), int(coalesce(get(_cut, i).start, length(doc.text)) - if(i = 0, 0, get(_cut, i - 1).end)))"
    kept = F.expr(f"array_join(transform(sequence(0, size(_cut)), i -> {piece}), '')")
    text = F.when(F.col("_cut").isNull(), F.col("doc.text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of every passage that repeats in the documents."""
    return repeated_passages(read_table(spark, folder, "documents"))
