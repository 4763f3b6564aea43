"""A linear-chain conditional random field over sparse text features, in numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

Sequence = list[list[str]]  # the features of each place


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class ChainModel:
    """Scores for features and for neighbouring labels; label 0 is the usual one."""

    def __init__(self, names: dict[str, int], labels: int):
        self.names = names
        self.weights = np.zeros((len(names) + 1, labels))  # the last row is for unknown features
        self.steps = np.zeros((labels, labels))

    def scores(self, places: Sequence) -> np.ndarray:
        unknown = len(self.names)
        return np.array([self.weights[[self.names.get(f, unknown) for f in features]].sum(axis=0) for features in places])

    @classmethod
    def train(cls, sequences: list[Sequence], truth: list[list[int]], labels: int,
              rounds: int = 300, rate: float = 0.1, penalty: float = 0.02) -> ChainModel:
        """Fit to labelled sequences by gradient steps on the penalised likelihood."""
        names: dict[str, int] = {}
        for places in sequences:
            for features in places:
                for feature in features:
                    names.setdefault(feature, len(names))
        model = cls(names, labels)
        n, longest = len(sequences), max(map(len, sequences))
        held = np.zeros((n, longest, len(names) + 1))
        real = np.zeros((n, longest), dtype=bool)
        wanted = np.zeros((n, longest, labels))
        for i, (places, marks) in enumerate(zip(sequences, truth)):
            for j, (features, mark) in enumerate(zip(places, marks)):
                np.add.at(held[i, j], [names[f] for f in features], 1)
                real[i, j], wanted[i, j, mark] = True, 1
        pairs_wanted = np.einsum("ija,ijb->ab", wanted[:, :-1], wanted[:, 1:])
        held_flat = held.reshape(-1, held.shape[2])
        moments = [np.zeros_like(x) for x in (model.weights, model.steps) for _ in range(2)]
        for turn in range(1, rounds + 1):
            score = (held_flat @ model.weights).reshape(n, longest, labels)
            ahead, behind = score.copy(), np.zeros_like(score)
            for j in range(1, longest):
                step = score[:, j] + _total(ahead[:, j - 1, :, None] + model.steps, 1)
                ahead[:, j] = np.where(real[:, j, None], step, ahead[:, j - 1])
            for j in range(longest - 2, -1, -1):
                step = _total(model.steps + (score[:, j + 1] + behind[:, j + 1])[:, None, :], 2)
                behind[:, j] = np.where(real[:, j + 1, None], step, 0)
            whole = _total(ahead[:, -1], 1)[:, None, None]
            single = np.exp(ahead + behind - whole) * real[:, :, None]
            double = np.exp(ahead[:, :-1, :, None] + model.steps + (score + behind)[:, 1:, None, :] - whole[..., None])
            gradients = (held_flat.T @ (wanted - single).reshape(-1, labels) - penalty * model.weights,
                         pairs_wanted - (double * real[:, 1:, None, None]).sum(axis=(0, 1)) - penalty * model.steps)
            for k, (values, gradient) in enumerate(zip((model.weights, model.steps), gradients)):
                mean, square = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                values += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
        model.weights[-1] = 0
        return model

    def decode(self, sequences: list[Sequence]) -> list[np.ndarray]:
        """The best labels of each sequence (Viterbi), for all sequences of a length at once."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        alike = defaultdict(list)
        for i, places in enumerate(sequences):
            alike[len(places)].append(i)
        for length, members in alike.items():
            if not length:
                continue
            score = np.stack([self.scores(sequences[i]) for i in members])
            best, came = score[:, 0], []
            for j in range(1, length):
                paths = best[:, :, None] + self.steps
                came.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + score[:, j]
            labels = np.empty((len(members), length), dtype=int)
            labels[:, -1] = best.argmax(axis=1)
            for j in range(length - 1, 0, -1):
                labels[:, j - 1] = came[j - 1][np.arange(len(members)), labels[:, j]]
            for i, found in zip(members, labels):
                out[i] = found
        return out
