"""Group texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from PartEnum signatures. Sets of similar size share a size band, and a band
fixes how many shingles two similar sets can differ in. The shingles are dealt into so many
groups of three parts that two similar sets differ at most once in some group, and so agree on
two of its three parts: every pair of parts of every group is one signature. An agreement on
empty parts says nothing, so there are some groups to spare; a set with too many thin groups in
a band also gives its rarest fifth of shingles, one of which a similar set must share. No similar
pair is missed.

Passages that many texts share would bring all of these together. Common shingles are therefore
counted beforehand, and those of widespread passages are left out of the parts: two sets don't
differ in more shingles without them. Sets that mostly consist of such passages, like those of a
large group of near copies, keep them. Their share in two similar sets differs by 20 % at most,
so sets with a share of 70 to 90 % give both kinds of signatures. Which shingles count as common
or rare changes only the number of candidates.

A pair is ruled out early by sketches: one bit for each hash range, set where a set has an odd
number of shingles. Two sets differ in at least as many shingles as their sketches in bits. What
is left is checked on the whole sets.

Texts with equal sets are one class from the start. Within a signature, classes are first
compared with the smallest one only. Once linked classes are joined, only pairs that are still
in different groups are compared, so a large group of near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from shopledger.llm.texts import map_texts, read_table
from shopledger.session import fresh_location

WORDS = 5
#: Two sets are similar if SHARED / OF of their union is common to both.
SHARED, OF = 4, 5
#: Sizes in a band run from its start to twice that; the next band starts 1.6 times higher, so
#: two similar sizes always have a band in common.
BAND_STEP, BAND_WIDTH = 1.6, 2.0
SPARE_GROUPS = 0.3
#: So many of the most frequent shingles are known to all tasks (16 bytes each), if they occur at
#: least so often in a batch of texts.
COMMON_SHINGLES, COMMON_IN_BATCH = 200_000, 4
#: A common shingle of at least so many texts belongs to a widespread passage.
WIDESPREAD = 100
#: Up to so many ids (8 bytes each) are sent to every task to pick out their texts.
BROADCAST_IDS = 2_000_000

#: 64-bit words of the smallest sketch; a larger set has two to four bits for each shingle.
SKETCH_WORDS = 8

FACTOR = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES[[32, *range(9, 14)]] = 0
BYTE_CODES[65:91] = BYTE_CODES[97:123]
PLACE_CODES = np.random.default_rng(8).integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd factor and their inverses modulo 2^64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 16)
            steps = lambda f: np.cumprod(np.append(np.uint64(1), np.full(size - 1, f, dtype=np.uint64)), dtype=np.uint64)
            self.up, self.down = steps(FACTOR), steps(pow(FACTOR, -1, 1 << 64))
        return self.up[:n], self.down


POWERS = Powers()


def shingles(text: str) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct five-word shingles, A-Z read as a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    codes = BYTE_CODES[data]
    in_word = codes != 0
    starts = np.flatnonzero(in_word & ~np.append(False, in_word[:-1]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = POWERS.of(len(data))
    words = mix(np.add.reduceat(codes * up, starts) * down[starts])
    n = max(1, len(words) - WORDS + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        total += words[i : i + n] * PLACE_CODES[i]
    return np.unique(mix(total + np.uint64(min(WORDS, len(words)))))


def set_id(elements: np.ndarray) -> int:
    """A number for a set of shingles: equal sets have the same."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))], dtype=np.uint64))[0].view(np.int64))


class Common:
    """Common shingles, sorted, with how often each occurs; ``passages`` are the widespread ones."""

    def __init__(self, known: np.ndarray, numbers: np.ndarray):
        self.known, self.numbers = known, numbers
        self.passages = known[numbers >= WIDESPREAD]


NONE_COMMON = Common(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))


def occurrences(elements: np.ndarray, common: Common) -> np.ndarray:
    """How often each shingle occurs if it is a common one; 0 for the others."""
    known, numbers = common.known, common.numbers
    if not len(known):
        return np.zeros(len(elements), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, elements), len(known) - 1)
    return np.where(known[at] == elements, numbers[at], 0)


def rarest(elements: np.ndarray, often: np.ndarray) -> np.ndarray:
    """As many shingles as a similar set cannot lack altogether, those that occur often last."""
    wanted = len(elements) - -(-len(elements) * SHARED // OF) + 1
    return elements[np.argsort(often, kind="stable")[:wanted]]


def signatures(elements: np.ndarray, common: Common = NONE_COMMON) -> np.ndarray:
    """The signatures of a set; two similar, unequal sets have at least one in common."""
    own, out = elements, []
    if len(common.passages):
        at = np.minimum(np.searchsorted(common.passages, elements), len(common.passages) - 1)
        own = elements[common.passages[at] != elements]
    spread = len(elements) - len(own)
    if 10 * spread >= 7 * len(elements):
        out += part_signatures(elements, elements, common, 0)
    if 10 * spread < 9 * len(elements):
        out += part_signatures(elements, own, common, 1)
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def part_signatures(elements: np.ndarray, dealt: np.ndarray, common: Common, kind: int) -> list[np.ndarray]:
    """Signatures of a set in all of its bands, from parts that hold the shingles in ``dealt``."""
    size, out = len(elements), []
    sums = np.append(np.uint64(0), np.cumsum(mix(dealt ^ np.uint64(FACTOR)), dtype=np.uint64))
    band, start = 0, 1.0
    while start <= size:
        most = int(start * BAND_WIDTH)
        differ = 2 * most * (OF - SHARED) // (OF + SHARED)
        if size <= most and differ:
            spare = int(differ / 2 * SPARE_GROUPS)
            groups = differ // 2 + 1 + spare
            # hashes are sorted, so each part is a stretch of them
            part = ((dealt >> np.uint64(32)) * np.uint64(3 * groups)) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(3 * groups + 1, dtype=np.uint64))
            a, b, c = (sums[ends[1:]] - sums[ends[:-1]]).reshape(groups, 3).T
            na, nb, nc = np.diff(ends).reshape(groups, 3).T
            pairs = np.concatenate([mix(a) + b, mix(b) + c, mix(c) + a])
            full = np.concatenate([na + nb, nb + nc, nc + na]) > 0
            tags = np.arange(3 * groups, dtype=np.uint64) * np.uint64(128) + np.uint64(2 * band + kind)
            out.append(mix(pairs + mix(tags))[full])
            if (~full).reshape(3, groups).any(axis=0).sum() > spare:
                out.append(mix(rarest(elements, occurrences(elements, common)) + np.uint64(2 * band + kind + 1)))
        band, start = band + 1, start * BAND_STEP
    return out


def sketch(elements: np.ndarray) -> np.ndarray:
    """Which hash ranges hold an odd number of shingles, a bit each, in 64-bit words."""
    bits = 64 * SKETCH_WORDS
    while bits < 2 * len(elements):
        bits *= 2
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """In how many shingles two sets differ at least, by their sketches; the longer one is folded."""
    words = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, words), axis=0) for x in (a, b))
    return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and sketch (both null without words) of every row."""

    def describe(text: str) -> tuple[int, int | None, np.ndarray | None]:
        found = shingles(text)
        return (len(found), set_id(found), sketch(found)) if len(found) else (0, None, None)

    fields = [("n_shingles", LongType()), ("set_id", LongType()), ("sketch", ArrayType(LongType()))]
    return map_texts(docs, [StructField(*f) for f in fields], lambda: describe)


def common_shingles(docs: DataFrame) -> Common:
    """The most frequent shingles of all texts, sorted, and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for value in batch.column(0):
                if len(found := shingles(value.as_py() or "")):
                    sets.setdefault((len(found), int(found[0]), int(found[-1])), found)
            shingle, n = np.unique(np.concatenate([*sets.values(), NONE_COMMON.known]), return_counts=True)
            often = n >= COMMON_IN_BATCH
            arrays = [pa.array(shingle[often].view(np.int64)), pa.array(n[often].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, names=["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
    known = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    return Common(known[order], top["n"].to_numpy(np.int64)[order])


def document_signatures(docs: DataFrame) -> DataFrame:
    """Rows of (signature, set_id); a set that comes up again in the same task is left out."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, rows, owners, held = set(), [], [], 0
        made = lambda: pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (rows, owners)], names=["signature", "set_id"]
        )
        for batch in batches:
            for value in batch.column(0):
                elements = shingles(value.as_py() or "")
                if not len(elements) or (own := set_id(elements)) in done:
                    continue
                done.add(own)
                rows.append(signatures(elements, common.value))
                owners.append(np.full(len(rows[-1]), own, dtype=np.int64).view(np.uint64))
                held += len(rows[-1])
                if held > 200_000:
                    yield made()
                    rows, owners, held = [], [], 0
        if held:
            yield made()

    return docs.select("text").mapInArrow(sign, "signature long, set_id long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read from there, so that it is made once."""
    place = fresh_location(df.sparkSession, name)
    df.write.parquet(place)
    return df.sparkSession.read.parquet(place)


def shared_signatures(docs: DataFrame) -> DataFrame:
    """(signature, set_id, least) for signatures of several sets; ``least`` is the smallest of them."""
    rows = document_signatures(docs).repartition("signature")
    several = rows.groupBy("signature").agg(F.min("set_id").alias("least"), F.max("set_id").alias("last"))
    several = several.where("least < last").drop("last")
    return rows.join(several.hint("shuffle_hash"), "signature").distinct()


def joined_groups(links: DataFrame) -> DataFrame:
    """set_id and ``group`` for every end of a link; linked sets get the same group.

    Each set moves to its smallest neighbour, and links move along, until none is left. Ids
    are hashes, so every round leaves a fraction of the sets only.
    """
    links = stored(links.select("a", "b"), "links")
    labels = stored(links.select(F.col("a").alias("set_id")).union(links.select("b")).distinct().withColumn("group", F.col("set_id")), "labels")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("at"), F.least("a", "b").alias("to")), "moves")
        labels = stored(
            labels.join(moves, F.col("group") == F.col("at"), "left").select("set_id", F.coalesce("to", "group").alias("group")), "labels"
        )
        to = lambda end: moves.select(F.col("at").alias(end), F.col("to").alias(f"{end}_to"))
        moved = links.join(to("a"), "a").join(to("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = stored(moved.where("a != b").distinct(), "links")
    return labels


def may_be_similar(difference):
    """Whether sets a and b can be similar if they differ in at least so many shingles."""
    sizes = OF * F.least("a_n", "b_n") >= SHARED * F.greatest("a_n", "b_n")
    return sizes & ((OF + SHARED) * difference <= (OF - SHARED) * (F.col("a_n") + F.col("b_n")))


def are_similar(x: bytes, y: bytes) -> bool:
    a, b = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return OF * common >= SHARED * (len(a) + len(b) - common)


def side(sets: DataFrame, end: str, *columns: str) -> DataFrame:
    return sets.select(F.col("set_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns])


def elements_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and elements (packed hashes) of the documents in ``wanted`` (doc_id, set_id), once each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                found = [(own, shingles(v.as_py() or "")) for own, v in zip(part.column(0).to_pylist(), part.column(1))]
                # a repeated doc_id can have other texts
                found = [(own, e) for own, e in found if len(e) and set_id(e) == own]
                arrays = [pa.array([own for own, _ in found], pa.int64()), pa.array([e.tobytes() for _, e in found], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["set_id", "elements"])

    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "text")
    packed = stored(texts.mapInArrow(pack, "set_id long, elements binary"), "elements")
    repeated = packed.groupBy("set_id").count().where("count > 1")
    return packed if repeated.isEmpty() else packed.dropDuplicates(["set_id"])


def similar(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar; ``sets`` has set_id, doc_id, n and sketch."""

    @F.arrow_udf("long")
    def difference(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array((least_difference(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(x, y)), type=pa.int64())

    @F.arrow_udf("boolean")
    def certain(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array((are_similar(a.as_py(), b.as_py()) for a, b in zip(x, y)), type=pa.bool_())

    ends = pairs.join(side(sets, "a", "n", "sketch"), "a").join(side(sets, "b", "n", "sketch"), "b")
    near = stored(ends.where(may_be_similar(difference("a_sketch", "b_sketch"))).select("a", "b"), "near-pairs")
    wanted = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    elements = elements_of(docs, sets.select("doc_id", "set_id").join(wanted, "set_id", "left_semi"))
    second = side(elements, "b", "elements").join(near.select("b").distinct(), "b", "left_semi")
    both = near.join(side(elements, "a", "elements"), "a").join(second, "b")
    return stored(both.where(certain("a_elements", "b_elements")).select("a", "b"), "links")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    ``docs`` has doc_id and text. A text of one to four words is a single shingle; null, empty
    and blank texts have none, are linked with nothing and keep their own id. Repeated rows
    are copies of each other; an empty table gives an empty result.
    """
    described = stored(document_sets(docs), "document-sets")
    shared = stored(shared_signatures(docs), "shared-signatures")
    classes = described.where("set_id is not null").groupBy("set_id")
    classes = classes.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    sets = stored(classes.join(shared.select("set_id").distinct(), "set_id", "left_semi"), "candidate-sets")

    # 1. each set with the smallest set that it shares any signature with
    with_least = shared.where("set_id != least").groupBy(F.col("set_id").alias("a"))
    links = similar(docs, sets, with_least.agg(F.min("least").alias("b")))
    apart = F.coalesce("a_group", "a") != F.coalesce("b_group", "b")

    # 2. with the smallest set of its other signatures, where they are still in different groups
    groups = stored(joined_groups(links), "groups")
    pairs = shared.where("set_id != least").select(F.col("set_id").alias("a"), F.col("least").alias("b")).distinct()
    pairs = pairs.join(side(groups, "a", "group"), "a", "left").join(side(groups, "b", "group"), "b", "left")
    links = links.union(similar(docs, sets, pairs.where(apart).select("a", "b")))

    # 3. with all sets of its signatures, where they are still in different groups
    groups = stored(joined_groups(links), "groups")
    placed = shared.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    mixed = placed.groupBy("signature").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).where("g1 != g2")
    rest = placed.join(mixed.select("signature"), "signature", "left_semi").where("set_id != least")
    # Sketches folded into a few plain columns rule out pairs within the join's generated code.
    wide = [f"w{i}" for i in range(SKETCH_WORDS)]
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = [F.aggregate(F.filter("sketch", lambda _, j: j % SKETCH_WORDS == i), F.lit(0).cast("long"), xor).alias(w) for i, w in enumerate(wide)]
    rest = stored(rest.join(sets.select("set_id", "n", *folded), "set_id"), "apart")
    end = lambda e: side(rest, e, "group", "n", "signature", *wide).withColumnRenamed(f"{e}_signature", "signature")
    near = may_be_similar(sum(F.bit_count(xor(F.col(f"a_{w}"), F.col(f"b_{w}"))) for w in wide))
    pairs = end("a").join(end("b"), "signature").where((F.col("a") < F.col("b")) & apart & near).select("a", "b").distinct()
    links = links.union(similar(docs, sets, pairs))

    groups = joined_groups(links)
    placed = described.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = placed.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, F.col("group") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
