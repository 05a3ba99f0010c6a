"""Linear-chain conditional random fields over sparse token features.

Label 0 is "outside"; every sequence is preceded by an outside token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Field(NamedTuple):
    weights: np.ndarray      # features x labels
    bias: np.ndarray         # labels
    transitions: np.ndarray  # from label x to label


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def fit(sequences: list[list[list[int]]], labels: list[list[int]], n_features: int, n_labels: int,
        steps: int = 120, rate: float = 0.3, penalty: float = 1e-4) -> Field:
    """Fit weights to labelled sequences by gradient ascent on their likelihood.

    A sequence lists the feature numbers of each token.  Sequences of one length are
    handled together."""
    groups: dict[int, list[int]] = {}
    for i, sequence in enumerate(sequences):
        if sequence:
            groups.setdefault(len(sequence), []).append(i)
    batches = []
    for length, members in groups.items():
        tokens = [sequences[i][t] for i in members for t in range(length)]
        owner = np.repeat(np.arange(len(tokens)), [len(f) for f in tokens])
        batches.append((length, owner, np.array([f for fs in tokens for f in fs], np.int64),
                        np.array([labels[i] for i in members])))
    total = max(1, sum(map(len, sequences)))
    values = [np.zeros((n_features, n_labels)), np.zeros(n_labels), np.zeros((n_labels, n_labels))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        weights, bias, transitions = values
        slopes = [-penalty * v for v in values]
        for length, owner, used, gold in batches:
            scores = np.zeros((gold.size, n_labels))
            np.add.at(scores, owner, weights[used])
            scores = scores.reshape(-1, length, n_labels) + bias
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0] + transitions[0]
            for t in range(1, length):
                ahead[:, t] = scores[:, t] + _sum_exp(ahead[:, t - 1, :, None] + transitions, 1)
            for t in range(length - 2, -1, -1):
                back[:, t] = _sum_exp(transitions + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            norm = _sum_exp(ahead[:, -1], 1)
            off = np.eye(n_labels)[gold] - np.exp(ahead + back - norm[:, None, None])
            np.add.at(slopes[0], used, off.reshape(-1, n_labels)[owner] / total)
            slopes[1] += off.sum((0, 1)) / total
            before = np.concatenate([np.zeros((len(gold), 1), int), gold[:, :-1]], 1)
            np.add.at(slopes[2], (before, gold), 1 / total)
            slopes[2][0] -= np.exp(ahead + back - norm[:, None, None])[:, 0].sum(0) / total
            for t in range(1, length):
                pair = ahead[:, t - 1, :, None] + transitions + (scores[:, t] + back[:, t])[:, None, :]
                slopes[2] -= np.exp(pair - norm[:, None, None]).sum(0) / total
        for v, slope, m, s in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            v += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return Field(*values)


def best_labels(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """The likeliest labels of one sequence (Viterbi); scores are tokens x labels."""
    reached, back = scores[0] + transitions[0], []
    for row in scores[1:]:
        through = reached[:, None] + transitions
        back.append(through.argmax(0))
        reached = through.max(0) + row
    labels = [int(reached.argmax())]
    for origin in reversed(back):
        labels.append(int(origin[labels[-1]]))
    return labels[::-1]


class PairChain:
    """Marginals of a field with two labels over long texts.

    Tokens without features share one transfer matrix, so a run of them is one power of it;
    only tokens with features are visited."""

    def __init__(self, field: Field):
        lift = np.clip(field.weights[:, 1] - field.weights[:, 0], -30, 30) if len(field.weights) else np.zeros(0)
        self.lift = lift
        plain = np.exp(np.clip(field.bias[1] - field.bias[0], -30, 30))
        (self.oo, self.ot), (self.to, self.tt) = np.exp(np.clip(field.transitions, -30, 30)).tolist()
        self.plain = float(plain)
        self.step = np.array([[self.oo, self.ot * plain], [self.to, self.tt * plain]])
        self.known = {0: (1.0, 0.0, 0.0, 1.0)}

    def run(self, length: int) -> tuple[float, float, float, float]:
        """Transfer matrix over ``length`` tokens without features, up to a factor."""
        if length not in self.known:
            if len(self.known) > 50_000:
                self.known = {0: self.known[0]}
            out, base, left = np.eye(2), self.step / self.step.max(), length
            while left:
                if left & 1:
                    out = out @ base
                    out /= out.max()
                base = base @ base
                base /= base.max()
                left >>= 1
            self.known[length] = tuple(out.ravel().tolist())
        return self.known[length]

    def marginals(self, lifts: list[float], gaps: list[int]) -> list[float]:
        """Chance of label 1 for each visited token; ``gaps`` counts the tokens without
        features before each of them, and after the last."""
        odds = [self.plain * float(np.exp(min(x, 60.0))) for x in lifts]
        ahead, o, t = [], 1.0, 0.0
        for odd, gap in zip(odds, gaps):
            a, b, c, d = self.run(gap)
            o, t = o * a + t * c, o * b + t * d
            o, t = o * self.oo + t * self.to, (o * self.ot + t * self.tt) * odd
            total = o + t
            o, t = o / total, t / total
            ahead.append((o, t))
        out = [0.0] * len(odds)
        a, b, c, d = self.run(gaps[-1])
        o, t = a + b, c + d
        for i in range(len(odds) - 1, -1, -1):
            x, y = ahead[i][0] * o, ahead[i][1] * t
            out[i] = y / (x + y)
            o, t = self.oo * o + self.ot * odds[i] * t, self.to * o + self.tt * odds[i] * t
            a, b, c, d = self.run(gaps[i])
            o, t = a * o + b * t, c * o + d * t
            total = o + t
            o, t = o / total, t / total
        return out
