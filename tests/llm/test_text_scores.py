"""Scores of texts: counts by brute force, probabilities that add up to one, held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridfall.llm.log_bilinear import LogBilinear
from gridfall.llm.text_scores import score_texts

SCHEMA = "doc_id long, text string, rare int"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["<end>"]


def texts(seed, count):
    """Made-up sentences in two invented languages; the next word depends on the last."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(count):
        word, said = int(rng.integers(10)), []
        for _ in range(60):
            word = (3 * word + int(rng.integers(2))) % 10
            said.append(f"{'ab'[i % 2]}{word}{'on' if i % 2 else 'um'}" if rng.random() > 0.05 else f"n{rng.integers(10**6)}")
        out.append(" ".join(said))
    return out


@pytest.mark.parametrize("shared", [40, 1 << 20])
def test_counts_and_held_out_texts(rows, shared):
    data = [(i, t, 1) for i, t in enumerate(texts(1, 600))]
    data += [(1000, None, 1), (1001, "", 1), (1002, " \n", 1), (1003, "Ünd A0UM\ta0um " * 3000, 1), (1004, data[3][1], 1), (1004, data[3][1], 1), (None, "b1on", 1)]
    found = score_texts(rows(data, SCHEMA), F.col("doc_id") % 5 != 1, words=25, kinds=8, shared_words=shared).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i, _, _ in data)
    counts = Counter(w for i, t, _ in data if i is not None and i % 5 != 1 for w in tokens(t))
    n, text = sum(counts.values()), {i: t for i, t, _ in data}
    for r in found:
        words = tokens(text[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in words))
        assert r.score < 0
    held = [r for r in found if r.doc_id is not None and r.doc_id < 600 and not r.trained]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_shared_counts_do_not_change_scores(rows):
    docs = rows([(i, t, 1) for i, t in enumerate(texts(2, 50))], SCHEMA, 1)
    few, all_ = ({r.doc_id: r.score for r in score_texts(docs, F.lit(True), words=20, kinds=5, shared_words=n).collect()} for n in (30, 10_000))
    assert few == pytest.approx(all_)


def test_nothing_to_learn_from(rows):
    assert score_texts(rows([], SCHEMA), F.lit(True)).count() == 0
    found = score_texts(rows([(1, "some words", 1), (2, None, 1)], SCHEMA), F.lit(False), words=5, kinds=3).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}


def test_model_learns_and_is_normalised():
    rng = np.random.default_rng(0)
    true = np.cumsum(rng.integers(1, 3, 60_000)) % 12  # one or two steps on
    last, before = np.roll(true, 1).astype(np.int32), np.roll(true, 2).astype(np.int32)
    model = LogBilinear(np.bincount(true), size=16)
    for seed in range(8):
        model.learn(last, before, true.astype(np.int32), seed, batch=256)
    logs = model.log_normalisers(np.arange(12))
    every = np.arange(12)
    shares = np.exp(model.scores(np.full(12, 4), np.full(12, 3), every) - logs[4, 3])
    assert shares.sum() == pytest.approx(1, abs=1e-4) and shares[5] + shares[6] > 0.8
    assert (model.scores(last, before, true) - logs[last, before]).mean() > -1.2  # ln 12 is 2.5, ln 2 is 0.7
