"""Nearest neighbours against comparing each query with every vector."""

import numpy as np
from pyspark.sql import functions as F

from gridfall.llm.neighbours import nearest


def brute(data, k):
    kept = {i: np.array(v, dtype=np.float64) for i, v in data if v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 16}
    ids = np.array(sorted(kept))
    points = np.stack([kept[i] for i in ids])
    out = {}
    for q in ids[ids % 100 == 0]:
        score = np.sqrt(((points - kept[q]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, score)) if ids[j] != q][:k]
        out[int(q)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def search(rows, data, **options):
    found = {}
    frame = rows([(i, v, 1) for i, v in data], "vec_id long, embedding array<float>, rank int")
    for r in nearest(frame, F.col("vec_id") % 100 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_and_ties(rows):
    rng = np.random.default_rng(5)
    data = [(i, rng.normal(size=16).astype(np.float32).tolist()) for i in range(4000)]
    data += [(i, data[300][1]) for i in range(5000, 5300)]  # many equal vectors
    data += [(6000, None), (6100, []), (6200, [0.0] * 16), (6300, [float("nan")] * 16), (6400, [1.0, None] * 8), (6500, [float("inf")] * 16), (6600, [1.0, 2.0])]
    want, got = brute(data, 10), search(rows, data, cell_rows=300)
    assert set(got) == set(want) and all(len(x) == 10 for x in got.values())
    assert got[300] == want[300] and got[5200] == want[5200]
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (10 * len(want)) > 0.9
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(exact.get((q, i), s) == s for q in got for i, s in got[q])


def test_few_vectors(rows):
    data = [(i * 50, [float(i + 1)] * 16) for i in range(5)]
    assert search(rows, data) == brute(data, 10)
    assert search(rows, [(0, None)]) == {} and search(rows, []) == {}
    assert search(rows, [(1, [1.0] * 16)]) == {} and search(rows, [(100, [1.0] * 16)]) == {}
