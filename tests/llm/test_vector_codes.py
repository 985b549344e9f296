"""Vector codes against k-means that compares every part with every entry."""

import numpy as np
import pytest

from gridfall.llm.vector_codes import Near, compress


def brute(data, parts, entries, rounds):
    kept = sorted((i, v) for i, v in data if v and all(x is not None and np.isfinite(x) for x in v))
    values = np.floor(256 * np.array([v for _, v in kept], dtype=np.float32).astype(np.float64)).astype(int).reshape(len(kept), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        gaps = ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
        own = gaps.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in set(own[:, p]):
                    books[p, e] = values[own[:, p] == e, p].sum(axis=0) // (own[:, p] == e).sum()
    error = gaps.min(axis=2).sum(axis=1)
    return {i: (bytes(o.tolist()), int(e)) for (i, _), o, e in zip(kept, own, error)}, books


@pytest.mark.parametrize(("rounds", "entries"), [(0, 16), (2, 64), (6, 32)])
def test_equals_full_comparison(rows, rounds, entries):
    rng = np.random.default_rng(rounds)
    centres = rng.normal(size=(40, 16))
    data = [(i, (centres[i % 40] + rng.normal(scale=0.2, size=16)).astype(np.float32).tolist()) for i in range(3, 1500)]
    data += [(i, data[50][1]) for i in range(2000, 2400)]  # many equal vectors
    data += [(0, None), (1, [float("nan")] + [0.0] * 15), (2, [1.0, None] * 8), (5000, [float("inf")] * 16), (5001, [0.0] * 16), (5002, [])]
    frame = rows([(i, v, i % 3, "x") for i, v in data], "vec_id long, embedding array<float>, label int, own string")
    conf, name = frame.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(name)
    conf.set(name, 100)  # each batch adapts on its own
    codes, books = compress(frame, parts=4, entries=entries, rounds=rounds)
    conf.set(name, usual)
    want, want_books = brute(data, 4, entries, rounds)
    assert np.array_equal(books, want_books)
    assert {r.vec_id: (bytes(r.own), r.error) for r in codes.collect()} == want


def test_few_or_no_vectors(rows):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = compress(rows([(7, [0.5] * 4, None), (7, [0.5] * 4, None), (None, [-0.25] * 4, 1)], schema), parts=2)
    assert sorted((r.vec_id or 0, bytes(r.own), r.error) for r in codes.collect()) == [(0, b"\x02\x02", 0), (7, b"\x00\x00", 0), (7, b"\x00\x00", 0)]
    assert books.shape == (2, 3, 2)
    for data in ([], [(1, None, 2)]):
        codes, books = compress(rows(data, schema))
        assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress(rows([(1, [0.5] * 3, 1)], schema), parts=2)


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(1)
    entries = rng.integers(-300, 300, (64, 4))
    parts = entries[rng.integers(0, 64, 5000)] + rng.integers(-20, 20, (5000, 4))
    state, _ = Near.measured(parts, entries, 16)
    later = entries + rng.integers(-5, 6, entries.shape)
    state, squares, looked = state.moved(parts, later, np.sqrt(((later - entries) ** 2).sum(axis=1)))
    gaps = ((parts[:, None] - later) ** 2).sum(axis=2)
    assert np.array_equal(state.ids[:, 0], gaps.argmin(axis=1)) and np.array_equal(squares, gaps.min(axis=1))
    assert looked.mean() < 4
