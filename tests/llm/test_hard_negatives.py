"""Hard negatives against comparing each anchor with every row."""

import numpy as np
from pyspark.sql import functions as F

from gridfall.llm.hard_negatives import hard_negatives


def brute(data):
    kept = {i: (label, np.floor(256 * np.array(v, dtype=np.float32).astype(np.float64)).astype(int)) for i, v, label in data
            if label is not None and v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in kept.items():
        if a % 100:
            continue
        ranked = sorted((-int(v @ w), i) for i, (_, w) in kept.items() if i != a)
        for p, i in [(-s, i) for s, i in ranked if kept[i][0] == label][:5]:
            some = [(-s, j) for s, j in ranked if kept[j][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(a, i, nth + 1, j, p, s) for nth, (s, j) in enumerate(some)}
    return out


def test_equals_full_comparison(rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8))
    data = [(i, (centres[i % 30] + rng.normal(scale=0.3, size=8)).astype(np.float32).tolist(), i % 4) for i in range(3000)]
    data += [(i, data[17][1], i % 2) for i in range(4000, 5001)]  # many equal vectors
    data += [(6000, None, 1), (6100, [1.0] * 8, None), (6200, [float("nan")] * 8, 1), (6300, [1.0] * 4, 1), (6400, [0.0] * 8, 1), (6500, [-3.0] * 8, 9), (6600, [1.0, None] * 4, 2)]
    frame = rows([(i, v, label, 0) for i, v, label in data], "vec_id long, embedding array<float>, label int, leaf int")
    found = hard_negatives(frame, F.col("vec_id") % 100 == 0, block_anchors=20, leaf_rows=100, task_rows=700)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute(data)


def test_few_rows(rows):
    schema = "vec_id long, embedding array<float>, label int"
    one = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (1, [0.9, 0.1], 1), (2, [0.5, 0.5], 2), (3, [0.99, 0.0], 2), (None, [0.5, 0.5], 2)]
    found = hard_negatives(rows(one, schema), F.col("vec_id") % 100 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 230 * 256, 128 * 256)]
    for data in ([], [(0, None, 1)], [(0, [1.0, 1.0], 1)], [(1, [1.0, 1.0], 1)]):
        assert hard_negatives(rows(data, schema), F.col("vec_id") % 100 == 0).count() == 0
