"""The audit of filters against running every order one after the other."""

import itertools
import random
import re

from shopledger.llm.filter_audit import audit_text_filters

DOCS = "doc_id long, text string, source string, part string, n long"
LABELS = "doc_id long, quality int, toxic int"


def failures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def by_running_all_orders(docs, labels):
    good = {d for d, quality, _ in labels if quality == 1} - {None}
    toxic = {d for d, _, is_toxic in labels if is_toxic == 1} - {None}
    rows = []
    for doc_id, text, source, *_ in docs:
        text = text or ""
        copies = [d for d, t, *_ in docs if (t or "") == text and None not in (d, doc_id) and d < doc_id]
        failed = {f for f, fails in {**failures(text), "E": bool(copies)}.items() if fails}
        rows.append((source or "", failed, doc_id in good, doc_id in toxic))
    out = {}
    for part in {r[0] for r in rows}:
        of_filter = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                failing = [r for r in rows if r[0] == part and f in r[1]]
                of_filter[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {f} for r in failing),
                    sum(r[2] for r in gone), sum(r[3] for r in gone),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(of_filter[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_counts_equal_running_every_order(spark):
    random.seed(3)
    words = ["rice", "Soap", "tea", "OIL", "salt", "milk", "*", "bread", "sugar", "5%"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(random.choices(words[: random.choice([6, 30, 70])], k=random.choice([0, 3, 49, 50, 80]))) for _ in range(60)]
    texts += [None, "", " ", "x" * 200_000, "same text", "same text", "same text"]
    docs = [(i, t, random.choice(["shop", "web", None, ""]), "x", 7) for i, t in enumerate(texts)]
    docs += [(None, "same text", "web", "x", 7), (3, docs[3][1], "shop", "x", 7), (90, docs[2][1], "shop", None, None)]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 60, 2)] + [(None, 1, 1)]
    got = audit_text_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == by_running_all_orders(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert audit_text_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
