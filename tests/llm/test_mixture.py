"""Targets and totals of the mix against their definition."""

import random

import pytest

from gridfall.llm.mixture import mix


def expected_targets(sizes, weights=(5, 2, 1), cap=3):
    """Share by weight; give on what capped sources can't take until none is above."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        target = {s: left * w[s] / sum(w[x] for x in free) for s in free} | capped
        over = [s for s in free if target[s] > cap * sizes[s]]
        if not over:
            return target
        capped |= {s: cap * sizes[s] for s in over}


def test_targets_are_met(rows):
    rng = random.Random(3)
    docs = [(i, "w " * (3000 if i == 7 else rng.randint(0, 40)), rng.choice(["a"] * 30 + ["b", "c", "ä", "z", "Z", None])) for i in range(3000)]
    docs += [(9000, None, "a"), (9001, " \n\t", "only blank"), (9002, "one word", "\U0001f600")]
    size = {i: len((t or "").replace(" ", "_").split()) for i, t, _ in docs}
    sizes = {}
    for i, _, s in docs:
        sizes[s] = sizes.get(s, 0) + size[i]
    target = expected_targets(sizes)
    source = {i: s for i, _, s in docs}
    frame = rows([(*d, 1.5) for d in docs], "doc_id long, text string, source string, rate double")
    got = mix(frame, group_rows=300).collect()
    assert len(got) == len(docs)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["size"] == size[r.doc_id] and 0 <= r.copies <= 3
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]], rel=1e-6)
        taken[source[r.doc_id]] += r.copies * r["size"]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 40, s
    again = mix(frame.repartition(5), group_rows=300)
    assert sorted((r.doc_id, r.copies) for r in again.collect()) == sorted((r.doc_id, r.copies) for r in got)


def test_empty_table(rows):
    assert mix(rows([], "doc_id long, text string, source string")).count() == 0
    assert [r.copies * r["size"] for r in mix(rows([(1, None, None)], "doc_id long, text string, source string")).collect()] == [0]
