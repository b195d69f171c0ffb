"""Planted passages are found whatever surrounds them, and unrelated texts are left alone."""

import os
import random

import numpy as np

from shopledger.llm.passages import MAX_CHUNK, NEIGHBOURS, WINDOW, cuts, document_passages, remove_repeats, repeated_passages


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(words))


def test_copies_share_all_but_the_ends_of_their_chunks():
    rng = random.Random(5)
    for _ in range(2000):
        passage = made_up_text(rng, rng.randint(50, 60)).encode()
        shared = []
        for _ in range(2):
            before = made_up_text(rng, rng.randint(0, 40)).encode()
            data = before + passage + made_up_text(rng, rng.randint(0, 40)).encode()
            ends = [0, *cuts(np.frombuffer(data, dtype=np.uint8))]
            spans = {(a - len(before), b - len(before)) for a, b in zip(ends, ends[1:])}
            shared.append({(a, b) for a, b in spans if a >= WINDOW and b <= len(passage)})
        assert sum(b - a for a, b in shared[0] & shared[1]) >= len(passage) - (WINDOW - 1) - 2 * NEIGHBOURS


def test_chunks_of_monotonous_texts():
    for text in ("a" * 50_000, "- " * 20_000, "语" * 9_000, "\n", "x", "ab" * 40 + "é"):
        data = text.encode()
        ends = cuts(np.frombuffer(data, dtype=np.uint8))
        assert ends[-1] == len(data) and all(0 < b - a <= MAX_CHUNK for a, b in zip([0, *ends], ends))
        assert len(ends) <= 2 + len(data) / WINDOW
        assert "".join(data[a:b].decode() for a, b in zip([0, *ends], ends)) == text


def test_planted_passages(spark):
    rng = random.Random(3)
    rows, planted = [], set()
    for i in range(0, 400, 2):
        passage = made_up_text(rng, 55)
        for doc in (i, i + 1):
            planted.add(doc)
            rows.append((doc, made_up_text(rng, rng.randint(0, 200)) + " " + passage + " " + made_up_text(rng, 30), None))
    rows += [(i, made_up_text(rng, 300), 1) for i in range(1000, 1300)] + [(2000, None, 1), (2001, "", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, end int")
    found = repeated_passages(docs).collect()
    texts = {r[0]: r[1] for r in rows}
    assert {r.doc_id for r in found} == planted
    for r in found:
        assert r.first_doc_id == r.doc_id // 2 * 2 and r.is_first == (r.doc_id % 2 == 0)
        assert texts[r.doc_id][r.start : r.end] in texts[r.first_doc_id]
    kept = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    for r in found:
        if not r.is_first:
            assert kept[r.doc_id] == texts[r.doc_id][: r.start] + texts[r.doc_id][r.end :]
    assert kept[1000] == texts[1000] and kept[2000] is None
    assert repeated_passages(docs.limit(0)).count() == 0


def test_exact_copies_are_repeated_whole(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = {r.doc_id for r in document_passages(spark, folder).collect()}
    by_text = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        by_text.setdefault(r.text, []).append(r.doc_id)
    copied = {d for t, ids in by_text.items() if t and len(ids) > 1 and len(t.split()) >= 30 for d in ids}
    assert copied <= found
