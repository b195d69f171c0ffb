"""Nearest vectors against comparing all pairs."""

import os

import numpy as np
import pytest

from shopledger.llm.neighbours import VantageTree, distances, embedding_neighbours, nearest_neighbours


def brute_force(rows, queries, k=5):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=float)
    out = {}
    for q, v in queries:
        v = np.array(v, dtype=float)
        s = (x * v).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((v * v).sum()))
        keep = ids != q
        best = np.lexsort((ids[keep], -s[keep]))[:k]
        out[q] = list(zip(ids[keep][best].tolist(), s[keep][best].tolist()))
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_factor_one_is_exact(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=8) + 3 * (i % 7 == 0)).tolist()) for i in range(900)]
    rows += [(i, rows[3][1]) for i in range(900, 1300)]  # one vector many times
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    got = answers(nearest_neighbours(df, df.where("vec_id % 50 = 0"), relax=1.0, shard_rows=300))
    want = brute_force(exact, [r for r in exact if r[0] % 50 == 0])
    assert {q: [v for v, _ in a] for q, a in got.items()} == {q: [v for v, _ in a] for q, a in want.items()}


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_recall_with_the_usual_factor(spark, data_root, table):
    folder = os.path.join(data_root, table)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    want = brute_force(rows, [r for r in rows if r[0] % 50 == 0])
    got = answers(embedding_neighbours(spark, folder))
    assert got.keys() == want.keys()
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    recall = hits / sum(map(len, want.values()))
    print("recall", table, recall)
    assert recall >= 0.97


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (50, [2.0, 0.0]), (5, []), (6, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_neighbours(df, df).orderBy("query_id").collect()] == [(0, 1, 50, 1.0), (50, 1, 0, 1.0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_a_relaxed_search_keeps_what_its_first_pass_found():
    """Two tight clusters far apart, and queries between and beside them."""
    rng = np.random.default_rng(4)
    centres = np.array([[1.0, 0.0, 0.0], [0.0, 1.0, 0.0]])
    vectors = np.repeat(centres, 300, axis=0) + rng.normal(0, 1e-3, (600, 3))
    tree = VantageTree(np.arange(600), vectors, most_equal=6)
    queries = np.vstack([rng.normal(0, 1, (300, 3)), vectors[::7]])
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    found = tree.search(queries, 6, relax=1.5)
    assert (found >= 0).all() and all(len(set(row)) == 6 for row in found.tolist())
    nearest = np.sort(distances(queries, tree.unit), axis=1)[:, 0]
    exact = tree.search(queries, 6, relax=1.0)
    assert np.allclose(distances(queries, tree.unit)[np.arange(len(queries)), exact[:, 0]], nearest, atol=1e-7)
