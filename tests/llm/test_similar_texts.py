"""Groups of similar texts against comparing all pairs."""

import os
import random
import re

import numpy as np
import pytest

from shopledger.llm.similar_texts import (
    NONE_COMMON,
    WIDESPREAD,
    Common,
    document_groups,
    least_difference,
    signatures,
    shared_signatures,
    similar_groups,
    sketch,
)


def word_sets(texts):
    out = {}
    for doc, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        out[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    return out


def compared_all(texts):
    sets = word_sets(texts)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    for a, b in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return sorted((d, len(sets[d]), find(d)) for d in sets)


def test_every_similar_pair_shares_a_signature():
    rng = np.random.default_rng(11)
    for size in [*range(1, 60), 75, 100, 130, 200, 333, 500, 1000, 2500]:
        for _ in range(60 if size < 60 else 12):
            base = rng.integers(0, 1 << 64, size, dtype=np.uint64)
            drop = int(rng.integers(0, size // 5 + 1))
            add = max(0, int((size - drop) / 0.8) - size)  # as different as similar sets can be
            other = np.concatenate([base[drop:], rng.integers(0, 1 << 64, add, dtype=np.uint64)])
            a, b = np.unique(base), np.unique(other)
            common = len(np.intersect1d(a, b))
            if 5 * common < 4 * (len(a) + len(b) - common) or len(a) == len(b) == common:
                continue
            some = np.sort(rng.permutation(np.union1d(a, b))[: size // 2])
            numbers = [rng.integers(1, most, len(some)) for most in (99, 2 * WIDESPREAD)]
            # shares of widespread shingles from none to all, so that both kinds of signatures are met
            part = np.union1d(a, b)[rng.random(len(np.union1d(a, b))) < rng.choice([0.5, 0.7, 0.8, 0.9, 1])]
            for common in (NONE_COMMON, *(Common(some, n) for n in numbers), Common(part, np.full(len(part), WIDESPREAD))):
                assert len(np.intersect1d(signatures(a, common), signatures(b, common))), (size, drop, add)
            assert 9 * least_difference(sketch(a), sketch(b)) <= len(a) + len(b)


def test_chains_copies_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    texts, n = {}, 0
    for length in (3, 5, 6, 9, 12, 20, 40, 90, 200, 400):
        for _ in range(6):
            words = [word() for _ in range(length)]
            for _ in range(8):  # each text is a change of the one before it
                texts[n] = " ".join(words)
                n += 1
                at = rng.randrange(length)
                words = [*words[:at], *[word() for _ in range(rng.choice([1, 1, length // 30 + 1]))], *words[at + 1 :]]
    line = " ".join(word() for _ in range(30))
    for _ in range(80):  # unlike texts that share a passage
        texts[n] = line + " " + " ".join(word() for _ in range(rng.randint(5, 60)))
        n += 1
    for text in (None, "", " \t\n", "One", "one", "ONE two", "É a b c d e", "é a b c d e", "x " * 30_000):
        texts[n] = text
        n += 1
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, set_id string")
    assert sorted(map(tuple, similar_groups(docs).collect())) == compared_all(texts)
    assert similar_groups(docs.limit(0)).count() == 0


def test_widespread_passage_brings_few_texts_together(spark):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdefg", k=7)) for _ in range(n))
    passage = words(30)
    compared = []
    for n in (400, 1600):
        texts = [(i, f"{passage} {words(rng.randint(15, 60))}") for i in range(n)]
        shared = shared_signatures(spark.createDataFrame(texts, "doc_id long, text string"))
        compared.append(sum(r["count"] * (r["count"] - 1) // 2 for r in shared.groupBy("signature").count().collect()))
    assert compared[0] <= 400 and compared[1] <= 1600


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_documents(spark, data_root, table):
    folder = os.path.join(data_root, table)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert sorted(map(tuple, document_groups(spark, folder).collect())) == compared_all(texts)
