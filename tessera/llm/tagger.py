"""A character-level bidirectional LSTM with a conditional random field on top, in numpy.

It gives every character of a window one of a few tags.  All windows of a batch
are of one length and are worked through together, both directions at once.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags sequences of symbols; ``fit`` trains it, ``tag`` applies it."""

    def __init__(self, symbols: int, tags: int, width: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape, scale):
            return rng.normal(0, scale, shape).astype(np.float32)

        # The leading 2 is the direction; gates lie side by side: input, forget, output, candidate.
        self.weights = {
            "input": start(2, symbols, 4 * width, scale=0.3),
            "state": start(2, width, 4 * width, scale=width ** -0.5),
            "out": start(2, width, tags, scale=width ** -0.5),
            "bias": np.zeros(tags, np.float32),
            "first": np.zeros(tags, np.float32),
            "next": np.zeros((tags, tags), np.float32),
        }
        self.weights["input"][:, :, width:2 * width] += 1  # remember at first
        self.width = width

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (direction, step, window, width), each direction in its own order."""
        w, n = self.weights, self.width
        both = np.stack([x, x[:, ::-1]])
        h = c = np.zeros((2, len(x), n), np.float32)
        known = np.stack([w["input"][d][both[d].T] for d in (0, 1)])
        kept, hidden = [], np.empty((2, x.shape[1], len(x), n), known.dtype)
        for t in range(x.shape[1]):
            z = known[:, t] + h @ w["state"]
            gates, new = _sigmoid(z[..., :3 * n]), np.tanh(z[..., 3 * n:])
            before, c = c, gates[..., n:2 * n] * c + gates[..., :n] * new
            out = np.tanh(c)
            kept.append((before, gates, new, out))
            h = gates[..., 2 * n:] * out
            hidden[:, t] = h
        return hidden, kept

    def _scores(self, hidden: np.ndarray) -> np.ndarray:
        """Score of each tag (step, window, tag)."""
        w = self.weights
        return hidden[0] @ w["out"][0] + hidden[1, ::-1] @ w["out"][1] + w["bias"]

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each row of ``x``."""
        score = self._scores(self._states(x)[0])
        best = self.weights["first"] + score[0]
        came = np.empty((len(score), len(x), score.shape[2]), np.int8)
        for t in range(1, len(score)):
            ways = best[:, :, None] + self.weights["next"]
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + score[t]
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(score) - 1, 0, -1):
            tags[:, t - 1] = came[t, np.arange(len(x)), tags[:, t]]
        return tags

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags ``y`` and its gradient."""
        w, n, rows = self.weights, self.width, np.arange(len(x))
        hidden, kept = self._states(x)
        score = self._scores(hidden)
        steps = len(score)
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = w["first"] + score[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + w["next"], 1) + score[t]
        for t in range(steps - 1, 0, -1):
            behind[t - 1] = _log_sum(w["next"] + (score[t] + behind[t])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[:, None])  # chance of each tag
        pairs = np.exp(ahead[:-1, :, :, None] + w["next"] + (score + behind)[1:, :, None, :] - total[:, None, None])
        grad = {"next": pairs.sum(axis=(0, 1))}
        np.subtract.at(grad["next"], (y[:, :-1], y[:, 1:]), 1)
        right = w["first"][y[:, 0]] + w["next"][y[:, :-1], y[:, 1:]].sum(axis=1)
        for t in range(steps):
            right = right + score[t, rows, y[:, t]]
            slope[t, rows, y[:, t]] -= 1
        grad["first"], grad["bias"] = slope[0].sum(axis=0), slope.sum(axis=(0, 1))
        turned = np.stack([slope, slope[::-1]])
        grad["out"] = np.einsum("dtbh,dtbk->dhk", hidden, turned)
        down = turned @ w["out"].transpose(0, 2, 1)[:, None]
        inner = np.empty((2, steps, len(x), 4 * n), hidden.dtype)
        dh = dc = np.zeros((2, len(x), n), np.float32)
        for t in range(steps - 1, -1, -1):
            before, gates, new, out = kept[t]
            dh = dh + down[:, t]
            dc = dc + dh * gates[..., 2 * n:] * (1 - out * out)
            dz = inner[:, t]
            dz[..., :n], dz[..., n:2 * n], dz[..., 2 * n:3 * n] = dc * new, dc * before, dh * out
            dz[..., :3 * n] *= gates * (1 - gates)
            dz[..., 3 * n:] = dc * gates[..., :n] * (1 - new * new)
            dh, dc = dz @ w["state"].transpose(0, 2, 1), dc * gates[..., n:2 * n]
        flat = inner.reshape(2, -1, 4 * n)
        earlier = np.concatenate([np.zeros_like(hidden[:, :1]), hidden[:, :-1]], axis=1).reshape(2, -1, n)
        grad["state"] = earlier.transpose(0, 2, 1) @ flat
        symbols = np.eye(w["input"].shape[1], dtype=hidden.dtype)
        grad["input"] = np.stack([symbols[seen.T.ravel()].T @ part for seen, part in zip((x, x[:, ::-1]), flat)])
        return float((total - right).mean()), {k: v / len(x) for k, v in grad.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.03,
            seed: int = 0) -> Tagger:
        """Train on windows ``x`` with tags ``y`` by Adam on random batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1 if len(x) else 1):
            some = rng.integers(0, len(x), min(batch, len(x)))
            grads = self.loss(x[some], y[some])[1]
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1, 5 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                pace = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
                self.weights[k] -= (pace * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self
