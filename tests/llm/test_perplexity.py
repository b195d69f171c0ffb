"""The character model sums to one, and tells good from bad documents that it has not seen."""

import os
import random

from shopledger.llm.perplexity import CHARACTERS, count_runs, in_batches, judge_perplexity, log_probabilities


def test_probabilities_sum_to_one(spark):
    texts = ["the cat sat on the mat. " * 9, None, "", "x" * 70_000, "ÄÖ 12 \x00 猫"]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    runs = count_runs(*in_batches(docs, docs.select("doc_id"))).select("run", "n")
    letters = sorted(set("".join(t or "" for t in texts)) | {" "})
    heads = ["the", " ca", "xxx", "qqq", "   ", "猫猫猫"]
    asked = [(bytearray((h + c).encode("utf-32-le")), 0) for h in heads for c in [*letters, "\u0416"]]
    found = log_probabilities(runs.union(spark.createDataFrame(asked, "run binary, n int"))).collect()
    p = {bytes(r.run).decode("utf-32-le"): 2.0**r.log for r in found}
    for h in heads:  # all characters never seen are as likely as the last one
        total = sum(p[h + c] for c in letters) + (CHARACTERS - len(letters)) * p[h + "\u0416"]
        assert abs(total - 1) < 1e-4


def test_every_script_is_read(spark):
    # Made up for the test: sentences of a few words, and the same letters in random order.
    rng, rows = random.Random(5), []
    scripts = {"ru": "мама мыла раму каждый вечер после работы дома", "el": "η γάτα κάθεται στο χαλί και κοιτάζει έξω", "EN": "THE CAT SAT ON A MAT AND LOOKED OUT"}
    for lang, words in scripts.items():
        for i in range(120):
            text = " ".join(rng.choices(words.split(), k=60))
            rows.append((len(rows), lang, text if i < 110 else "".join(rng.sample(text, len(text))), i < 110))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, good boolean")
    kept = {r.doc_id: r.kept for r in judge_perplexity(docs, docs.where("good and doc_id % 2 = 0").select("doc_id")).collect()}
    assert kept == {i: good for i, _, _, good in rows}


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0").select("doc_id")
    held_out = labels.where("doc_id % 2 = 1")
    rows = judge_perplexity(docs, trusted).join(held_out, "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(clean) >= 0.995 * len(clean)
    assert sum(junk) <= 0.2 * len(junk)


def test_odd_rows(spark):
    rows = [(1, None, "en", "a"), (2, " \n", None, "b"), (3, "some words", None, "c"), (3, "some words", None, "c"), (4, "w " * 200_000, "en", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity string")
    for ids in (docs.select("doc_id"), docs.limit(0).select("doc_id")):
        got = {(r.doc_id, r.kept) for r in judge_perplexity(docs, ids).collect()}
        assert got == {(1, False), (2, False), (3, True), (4, True)}
    assert judge_perplexity(docs.limit(0), docs.select("doc_id")).count() == 0
