"""A small causal self-attention model in numpy.

One attention layer over embeddings of ids and places predicts the next id.
Windows are rows of ids; masked attention handles a batch of them at once.
"""

from __future__ import annotations

import numpy as np

WIDTH = 16
WINDOW = 64
RATE = 0.01
BATCH = 64

Weights = dict[str, np.ndarray]


def shapes(ids: int) -> dict[str, tuple[int, ...]]:
    return {"ids": (ids, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
            "value": (WIDTH, WIDTH), "out": (WIDTH, ids), "bias": (ids,)}


def start(ids: int) -> Weights:
    rng = np.random.Generator(np.random.PCG64(5))
    return {k: (rng.normal(size=s) * (0.25 if len(s) > 1 else 0)).astype(np.float32) for k, s in shapes(ids).items()}


def pack(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unpack(flat: np.ndarray, ids: int) -> Weights:
    out, at = {}, 0
    for name, shape in shapes(ids).items():
        size = int(np.prod(shape))
        out[name] = np.asarray(flat[at : at + size], np.float32).reshape(shape)
        at += size
    return out


def softmax(x: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Shares along the last axis, in place, over the entries where ``seen`` is 1."""
    if not -80 < x.min() <= x.max() < 80:  # else no power leaves the range of 32-bit floats
        if seen is not None:
            x += (seen - 1) * np.float32(1e9)
        x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    if seen is not None:
        x *= seen
    x *= 1 / (x @ np.ones(x.shape[-1], np.float32))[..., None]
    return x


def forward(w: Weights, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Likelihoods of the id after each place of the windows ``before``, and what the gradient needs."""
    n = before.shape[1]
    x = w["ids"][before] + w["places"][:n]
    q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
    a = softmax((q / np.float32(np.sqrt(WIDTH))) @ k.transpose(0, 2, 1), np.tri(n, dtype=np.float32))
    h = np.tanh(x + a @ v)
    return softmax(h @ w["out"] + w["bias"]), h, a, x, q, k, v


def gradient(w: Weights, before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> Weights:
    """Slope of the mean log loss over the places where ``counts`` is true."""
    p, h, a, x, q, k, v = forward(w, before)
    n = before.shape[1]
    scale = np.float32(1 / max(1, counts.sum()))
    d = p
    np.put_along_axis(d, after[..., None], np.take_along_axis(d, after[..., None], 2) - 1, 2)
    d *= counts[..., None] * scale
    out = {"out": np.tensordot(h, d, ([0, 1], [0, 1])), "bias": d.sum(axis=(0, 1))}
    dh = (d @ w["out"].T) * (1 - h * h)
    da = dh @ v.transpose(0, 2, 1)
    dv = a.transpose(0, 2, 1) @ dh
    da -= (dh * (a @ v)).sum(axis=-1, keepdims=True)
    da *= a
    root = np.float32(np.sqrt(WIDTH))
    dq, dk = da @ k / root, da.transpose(0, 2, 1) @ q / root
    dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    for name, part in (("query", dq), ("key", dk), ("value", dv)):
        out[name] = np.tensordot(x, part, ([0, 1], [0, 1]))
    out["places"] = np.zeros_like(w["places"])
    out["places"][:n] = dx.sum(axis=0)
    is_id = (before.ravel() == np.arange(len(w["ids"]))[:, None]).astype(np.float32)
    out["ids"] = is_id @ dx.reshape(-1, WIDTH)
    return out


def descend(w: Weights, before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> Weights:
    """One pass of Adam over the windows, in order."""
    w = {k: v.copy() for k, v in w.items()}
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for step, i in enumerate(range(0, len(before), BATCH), 1):
        for name, g in gradient(w, before[i : i + BATCH], after[i : i + BATCH], counts[i : i + BATCH]).items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            w[name] -= RATE * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
    return w
