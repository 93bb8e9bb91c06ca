"""A small byte-level convolutional network in numpy.

Every byte is looked up in a learned table, learned filters run over
overlapping chunks of the whole text, each filter's strongest response is
kept, and a logistic unit combines the responses into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes from one chunk to the next; a chunk is CHUNK_STEPS of them wide, so chunks overlap.
STRIDE = 4
CHUNK_STEPS = 4
CHUNK = STRIDE * CHUNK_STEPS
#: Bytes convolved at once, so that memory does not grow with the text.
SEGMENT = 1 << 17


@dataclass
class ByteConvNet:
    table: np.ndarray  # (256, width) numbers for each byte
    filters: np.ndarray  # (CHUNK * width, filters)
    shift: np.ndarray  # (filters,)
    weights: np.ndarray  # (filters,)
    bias: np.ndarray  # (1,)

    @classmethod
    def fresh(cls, width: int, filters: int, seed: int) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        return cls(
            draw(256, width, scale=0.5), draw(CHUNK * width, filters, scale=(CHUNK * width) ** -0.5),
            np.zeros(filters, np.float32), draw(filters, scale=0.3), np.zeros(1, np.float32),
        )

    def pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response over the whole text, and the byte where that chunk starts."""
        width = self.table.shape[1]
        parts = self.filters.reshape(CHUNK_STEPS, STRIDE * width, -1)
        best = np.full(len(self.shift), -np.inf, np.float32)
        where = np.zeros(len(self.shift), np.int64)
        for start in range(0, max(1, len(text)), SEGMENT):
            piece = padded(text[start : start + SEGMENT + CHUNK - STRIDE])
            rows = self.table[piece].reshape(-1, STRIDE * width)
            n = len(rows) - CHUNK_STEPS + 1
            out = rows[:n] @ parts[0]
            for k in range(1, CHUNK_STEPS):
                out += rows[k : k + n] @ parts[k]
            at = out.argmax(0)
            top = out[at, np.arange(out.shape[1])]
            better = top > best
            best[better], where[better] = top[better], start + at[better] * STRIDE
        return best, where

    def score(self, text: np.ndarray) -> float:
        """Probability of the positive class for one whole text, given as bytes; also for an empty one."""
        best, _ = self.pool(text)
        return float(sigmoid(np.maximum(best + self.shift, 0) @ self.weights + self.bias)[0])


def padded(text: np.ndarray) -> np.ndarray:
    """Zeros behind the text, up to whole steps and one chunk at least."""
    size = max(CHUNK, -(-len(text) // STRIDE) * STRIDE)
    return text if len(text) == size else np.concatenate([text, np.zeros(size - len(text), np.uint8)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray,
    width: int = 8, filters: int = 32, epochs: int = 20, batch: int = 32, rate: float = 0.01, seed: int = 7,
) -> ByteConvNet:
    """Learn all parameters by Adam on the weighted logistic loss; the same input gives the same network.

    Only a filter's strongest chunk has a gradient, so a step costs little more than scoring.
    """
    net = ByteConvNet.fresh(width, filters, seed)
    rng = np.random.default_rng(seed)
    names = ("table", "filters", "shift", "weights", "bias")
    first, second, step = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2)), None, 0
    first, second = first
    for epoch in range(epochs):
        for at in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            pooled = [net.pool(texts[i]) for i in at]
            response = np.stack([p[0] for p in pooled]) + net.shift
            chunks = np.stack([_chunks(texts[i], p[1]) for i, p in zip(at, pooled)])  # (texts, filters, CHUNK)
            active = np.maximum(response, 0)
            error = (sigmoid(active @ net.weights + net.bias) - labels[at]) * weights[at] / weights[at].sum()
            back = (error[:, None] * net.weights * (response > 0)).astype(np.float32)
            by_filter = net.filters.reshape(CHUNK, width, -1).transpose(2, 0, 1)
            table = np.zeros_like(net.table)
            np.add.at(table, chunks, back[:, :, None, None] * by_filter)
            slopes = {
                "table": table,
                "filters": np.einsum("bf,bfcw->cwf", back, net.table[chunks]).reshape(net.filters.shape),
                "shift": back.sum(0), "weights": error @ active + 1e-4 * net.weights, "bias": error.sum(keepdims=True),
            }
            step += 1
            pace = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
            for n, slope in slopes.items():
                first[n] = 0.9 * first[n] + 0.1 * slope
                second[n] = 0.99 * second[n] + 0.01 * slope**2
                change = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - pace * change).astype(np.float32))
    return net


def _chunks(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < len(text)
    return np.where(inside, text[np.minimum(at, max(len(text) - 1, 0))] if len(text) else 0, 0)
