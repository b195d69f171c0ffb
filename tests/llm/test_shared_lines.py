"""Dropping shared lines against a plain loop over all texts."""

import random
from collections import defaultdict

import pytest

from shopledger.llm import shared_lines
from shopledger.llm.shared_lines import drop_shared_lines

SPACES = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, keep string, line int"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def by_looping(docs):
    holders = defaultdict(set)
    for doc_id, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        stay = [
            line for line in lines
            if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == (-1 if doc_id is None else doc_id)
        ]
        out.append((-1 if doc_id is None else doc_id, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out)


def made_up_documents():
    random.seed(5)
    shared = [f"This line number {i} is shared by some texts of the test" for i in range(12)]
    shared += ["É" + "ü" * 38 + "A", "short line", ""]
    docs = []
    for i in range(80):
        lines = [random.choice(shared) if random.random() < 0.5 else f"{i} {random.random()} only found in this one text" for _ in range(random.randint(0, 9))]
        lines = [random.choice([line, line.upper() if line.isascii() else line, f" \t{line}\r"]) for line in lines]
        docs.append((i, "\n".join(lines), "x", 1))
    everywhere = "A licence line that every single text of this test repeats"
    docs += [(i, f"{everywhere}\n{everywhere}\nand text {i}\n", "x", 1) for i in range(100, 180)]
    docs += [(200, None, "x", 1), (201, "", None, None), (None, f"{everywhere}\nno id", "x", 1)]
    docs += [docs[2], (3, f"{everywhere}\nanother text of document 3", "x", 1), (202, f"{everywhere}\n" * 5_000, "x", 1)]
    return docs


@pytest.mark.parametrize("frequent", [1_000, 3])
def test_texts_equal_those_of_a_plain_loop(spark, monkeypatch, frequent):
    monkeypatch.setattr(shared_lines, "FREQUENT_LINES", frequent)
    docs = made_up_documents()
    rows = drop_shared_lines(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    got = sorted((-1 if r.doc.doc_id is None else r.doc.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in rows)
    assert got == by_looping(docs)


def test_no_documents_give_no_rows(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lines_are_looked_at_without_python(spark):
    df = drop_shared_lines(spark.createDataFrame(made_up_documents(), SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
