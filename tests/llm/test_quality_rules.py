"""Surface counts against plain Python, and the verdict on labelled documents."""

import os
import re
from collections import Counter

from shopledger.llm.quality_rules import document_quality, surface_verdicts


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, again = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            again.update((i, i + 1, i + 2))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    failed = n < 50 or 100 * len(again) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


# Made up for the test: blanks, repeats that touch or overlap, long and unusual texts.
TEXTS = [
    None, "", " \n\t", "a", "a b c", "a b c a b c", "a a a a a", "x y z q x y z\n\nx\nx\n", "é b 🙂 $5 | <b>" * 30, "one two three " * 20_000,
    " ".join(f"w{i}" for i in range(30_000)), "line\r\nline\r\nline",
]


def test_counts_equal_plain_python(spark):
    rows = [(i, t, lang, "extra") for i, t in enumerate(TEXTS) for lang in ("en", None, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    got = surface_verdicts(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:7] == plain_counts(TEXTS[r.doc_id] or ""), r.doc_id
        assert r.kept is (not r.base_failed)
    assert surface_verdicts(docs.limit(0)).count() == 0


def test_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("not base_failed").collect()
    clean, junk = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(clean) >= 0.998 * len(clean)
    assert sum(junk) <= 0.1 * len(junk)
