"""Passage features and a gated-attention classifier over bags of passages, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PASSAGE_BYTES = 512
BLOCK_BYTES = 4096 * PASSAGE_BYTES  # text whose features are in memory at once while scoring
PAIR_BITS = 12
N_FEATURES = 256 + 3


def passages(texts: list[bytes], size: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of whole texts, and the number of passages of each text.

    A passage is ``size`` bytes, the last one shorter; a text has one at least. Features: the share of each byte value,
    the entropy of those shares, the share of byte pairs that are distinct, and the length.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(1, -(-lengths // size))
    first = np.concatenate([[0], np.cumsum(counts)])
    features = np.zeros((int(first[-1]), N_FEATURES), np.float32)
    for text, start, n in zip(texts, first.tolist(), counts.tolist(), strict=False):
        if not text:
            continue
        for at in range(0, n, 4096):  # long texts take bounded memory
            values = np.frombuffer(text, np.uint8, min(4096 * size, len(text) - at * size), at * size).astype(np.int64)
            owner = np.arange(len(values)) // size
            rows = int(owner[-1]) + 1
            out = features[start + at:start + at + rows]
            length = np.bincount(owner).astype(np.float32)
            out[:, :256] = np.bincount(owner << 8 | values, minlength=rows << 8).reshape(rows, 256) / length[:, None]
            seen = np.zeros((rows, 1 << PAIR_BITS), bool)
            pair = (values[:-1] * 61 + values[1:] * 7) & ((1 << PAIR_BITS) - 1)
            seen[owner[1:], pair] = True
            out[:, 257] = seen.sum(axis=1) / length
            out[:, 258] = length / size
    shares = features[:, :256]
    features[:, 256] = -(shares * np.log(np.maximum(shares, 1e-9))).sum(axis=1)
    return features, counts


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists of at most ``size`` bytes; longer texts are cut between passages."""
    block, room = [], size
    for text in texts:
        for at in range(0, max(1, len(text)), size):
            piece = text[at:at + size]
            if len(piece) > room or len(block) == 256:
                yield block
                block, room = [], size
            block.append(piece)
            room -= len(piece)
    if block:
        yield block


def spread_passages(text: bytes, most: int, size: int = PASSAGE_BYTES) -> bytes:
    """The text, or ``most`` passages evenly spread over a longer one."""
    n = -(-len(text) // size)
    if n <= most:
        return text
    return b"".join(text[i * size:(i + 1) * size] for i in np.linspace(0, n - 1, most).astype(int).tolist())


class AttentionClassifier:
    """A document's label from its passages: encode each, weight them by learned gated attention, score the mean.

    ``h = tanh(x W)``, ``a = softmax(w · (tanh(V h) * sigmoid(U h)))`` over the passages of a document, and
    ``score = sigmoid(c · sum(a h))``.
    """

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        shapes = {"W": (N_FEATURES + 1, hidden), "V": (hidden, gate), "U": (hidden, gate), "w": (gate,),
                  "c": (hidden + 1,)}
        self.weights = {k: random.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shapes.items()}
        self.mean = np.zeros(N_FEATURES, np.float32)
        self.scale = np.ones(N_FEATURES, np.float32)

    def _encode(self, x: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        h = np.tanh(x @ p["W"][:-1] + p["W"][-1])
        tanh, gate = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        return {"h": h, "tanh": tanh, "gate": gate, "logit": (tanh * gate) @ p["w"]}

    def _pool(self, h: np.ndarray, logit: np.ndarray, first: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        power = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), counts))
        attention = power / np.repeat(np.add.reduceat(power, first), counts)
        z = np.add.reduceat(attention[:, None] * h, first, axis=0)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"][:-1] + p["c"][-1], -30, 30)))
        return {"attention": attention, "z": z, "score": score}

    def _forward(self, x: np.ndarray, first: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        encoded = self._encode(x)
        return encoded | self._pool(encoded["h"], encoded["logit"], first, counts)

    def _gradients(self, x: np.ndarray, first: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict:
        p, f = self.weights, self._forward(x, first, counts)
        error = (f["score"] - labels) / len(labels)
        to_z = np.repeat(error[:, None] * p["c"][:-1], counts, axis=0)
        pull = (to_z * f["h"]).sum(axis=1)
        centre = np.repeat(np.add.reduceat(f["attention"] * pull, first), counts)
        to_logit = f["attention"] * (pull - centre)
        to_gate = to_logit[:, None] * p["w"]
        to_v = to_gate * f["gate"] * (1 - f["tanh"] ** 2)
        to_u = to_gate * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_h = (to_z * f["attention"][:, None] + to_v @ p["V"].T + to_u @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": np.concatenate([x.T @ to_h, to_h.sum(axis=0)[None]]), "V": f["h"].T @ to_v, "U": f["h"].T @ to_u,
                "w": (f["tanh"] * f["gate"]).T @ to_logit, "c": np.append(f["z"].T @ error, error.sum())}

    def fit(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 64,
            rate: float = 0.004, decay: float = 1e-4) -> AttentionClassifier:
        """Adam over shuffled batches of documents; the same input gives the same model."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, first = np.clip((features - self.mean) / self.scale, -8, 8), np.cumsum(counts) - counts
        random, step = np.random.default_rng(11), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = random.permutation(len(counts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                sizes = counts[chosen]
                starts = np.cumsum(sizes) - sizes
                rows = np.arange(sizes.sum()) + np.repeat(first[chosen] - starts, sizes)
                step += 1
                for k, g in self._gradients(x[rows], starts, sizes, labels[chosen]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    change = (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                    self.weights[k] -= (rate * (1 - epoch / epochs) * (change + decay * self.weights[k])).astype(np.float32)
        return self

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores of whole texts. Only the short codes of passages are kept for all of them, not their features."""
        if not texts:
            return np.zeros(0)
        codes, logits = [], []
        for block in blocks(texts):
            encoded = self._encode(np.clip((passages(block)[0] - self.mean) / self.scale, -8, 8))
            codes.append(encoded["h"])
            logits.append(encoded["logit"])
        counts = np.array([max(1, -(-len(t) // PASSAGE_BYTES)) for t in texts], np.int64)
        pooled = self._pool(np.concatenate(codes), np.concatenate(logits), np.cumsum(counts) - counts, counts)
        return pooled["score"].astype(np.float64)
