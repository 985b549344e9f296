"""A log-bilinear neural language model in NumPy, trained with noise-contrastive estimation.

The two symbols before a place each have a vector; their sum predicts the next symbol by its
inner product with that symbol's own vector, plus a bias. Training only tells true symbols
from random ones (the noise), so no step sums over all symbols. Once trained, batched matrix
products give the exact normaliser of every pair of symbols.
"""

from __future__ import annotations

import numpy as np


def _summed(slots: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Rows of the same slot added up."""
    order = np.argsort(slots, kind="stable")
    ordered = slots[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total = np.zeros((size, rows.shape[1]), dtype=np.float32)
    total[ordered[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return total


class LogBilinear:
    """Vectors for the last symbol, the one before it and the next one, and a bias."""

    def __init__(self, shares: np.ndarray, size: int = 32, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.shares = shares.astype(np.float64) / shares.sum()
        draw = lambda: rng.normal(scale=0.1, size=(len(shares), size)).astype(np.float32)
        self.weights = [draw(), draw(), draw(), np.log(self.shares).astype(np.float32)[:, None]]
        self.seen = [np.full_like(w, 0.1) for w in self.weights]

    def learn(self, last: np.ndarray, before: np.ndarray, true: np.ndarray, seed: int, rate: float = 0.3, batch: int = 4096, noise: int = 100) -> None:
        """One pass over places, each given by its two symbols before and the true one."""
        rng = np.random.default_rng(seed)
        limits, symbols = np.cumsum(self.shares), len(self.shares)
        expected = np.log(noise * self.shares).astype(np.float32)
        order = rng.permutation(len(true))
        for at in range(0, len(true), batch):
            some = order[at : at + batch]
            a, b, w = last[some], before[some], true[some]
            lasts, befores, nexts, bias = self.weights
            hidden = lasts[a] + befores[b]
            fake = np.minimum(np.searchsorted(limits, rng.random(noise)), symbols - 1)
            vectors = nexts[w]
            # How far each decision between data and noise is off.
            off_true = 1 / (1 + np.exp(np.clip(expected[w] - (hidden * vectors).sum(axis=1) - bias[w, 0], -30, 30))) - 1
            off_fake = 1 / (1 + np.exp(np.clip(expected[fake] - hidden @ nexts[fake].T - bias[fake, 0], -30, 30)))
            back = off_true[:, None] * vectors + off_fake @ nexts[fake]
            to_next = _summed(np.concatenate([w, fake]), np.concatenate([off_true[:, None] * hidden, off_fake.T @ hidden]), symbols)
            to_bias = np.bincount(w, off_true, symbols) + np.bincount(fake, off_fake.sum(axis=0), symbols)
            steps = [_summed(a, back, symbols), _summed(b, back, symbols), to_next, to_bias.astype(np.float32)[:, None]]
            for weight, seen, step in zip(self.weights, self.seen, steps):
                step /= np.float32(len(some)) ** 0.5
                seen += step * step
                weight -= rate * step / np.sqrt(seen)

    def with_values(self, weights: np.ndarray, seen: np.ndarray) -> LogBilinear:
        """The same model with other weights, one after another."""
        cuts = np.cumsum([w.size for w in self.weights])[:-1]
        for name, values in (("weights", weights), ("seen", seen)):
            setattr(self, name, [v.astype(np.float32).reshape(w.shape) for v, w in zip(np.split(values, cuts), self.weights)])
        return self

    def scores(self, last: np.ndarray, before: np.ndarray, true: np.ndarray) -> np.ndarray:
        """Natural logarithms of the true symbols' shares, before they are normalised."""
        lasts, befores, nexts, bias = self.weights
        return np.einsum("ij,ij->i", lasts[last] + befores[before], nexts[true]) + bias[true, 0]

    def log_normalisers(self, lasts: np.ndarray) -> np.ndarray:
        """Natural logarithm of the sum over all next symbols, after each of ``lasts`` and every symbol before."""
        out = np.empty((len(lasts), len(self.shares)), dtype=np.float32)
        for i, last in enumerate(lasts):
            scores = (self.weights[0][last] + self.weights[1]) @ self.weights[2].T + self.weights[3][:, 0]
            top = scores.max(axis=1)
            out[i] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return out
