"""Source targets against a plain loop, and the mix that is drawn for them."""

import os
import re

from shopledger.llm.mixing import document_mix, mix_sources, source_targets


def shared_out(sizes: dict, most: int = 3) -> dict:
    """Targets by sharing the excess again and again until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in open_))
        above = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not above:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: float(most * sizes[s]) for s in above}


def test_targets_equal_a_plain_loop(spark):
    for sizes in ({"a": 900, "b": 5, "c": 20, "d": 70, None: 4, "é": 1}, {"a": 10}, {"x": 0, "y": 7}, {"a": 1, "B": 1000, "b": 3}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        want = shared_out(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_documents_mix(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = document_mix(spark, folder).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert sorted(docs) == sorted(r.doc_id for r in rows)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or ""))
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        s = docs[r.doc_id].source
        sizes[s], taken[s], target[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
    want = shared_out(sizes)
    for s in want:
        assert abs(target[s] - want[s]) < 1e-3
        assert abs(taken[s] - want[s]) < 0.25 * want[s] + 500
    assert abs(sum(taken.values()) - sum(sizes.values())) < 0.05 * sum(sizes.values())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, document_mix(spark, folder).collect()))


def test_odd_rows(spark):
    rows = [(1, "a b c", "s", 1), (2, None, None, 2), (None, "", "s", 3), (3, "x " * 5000, "t", 4), (1, "a b c", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and {r.source for r in mixed.collect()} <= {"s", "t", None}
    assert mix_sources(docs.limit(0)).count() == 0
