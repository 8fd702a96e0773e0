"""A small convolutional network over characters, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WIDTH = 5


class Weights(NamedTuple):
    """Character embeddings, filters over WIDTH characters, and the output layer, biases last."""

    letters: np.ndarray
    filters: np.ndarray
    out: np.ndarray


class Fitted(NamedTuple):
    """Weights, the scale and shift that turn the output into a probability, and the cutoff."""

    weights: Weights
    scale: float
    shift: float
    cutoff: float


def codes(windows: list[str]) -> np.ndarray:
    """Windows of equal length as character numbers below 128; 127 stands for all others."""
    points = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(windows), -1)
    return np.minimum(points, 127).astype(np.int64)


def forward(w: Weights, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """The output for each window, and the layers below it."""
    size = w.letters.shape[1]
    seen = np.lib.stride_tricks.sliding_window_view(w.letters[x], WIDTH, axis=1).transpose(0, 1, 3, 2)
    seen = np.ascontiguousarray(seen).reshape(len(x), -1, WIDTH * size)
    found = seen @ w.filters[:-1] + w.filters[-1]
    best = found.argmax(1)
    top = np.maximum(np.take_along_axis(found, best[:, None], 1)[:, 0], 0)
    return top @ w.out[:-1] + w.out[-1], top, best, seen


def slopes(w: Weights, x: np.ndarray, label: np.ndarray) -> Weights:
    """Gradients of the mean logistic loss."""
    y, top, best, seen = forward(w, x)
    d = (1 / (1 + np.exp(-np.clip(y, -30, 30))) - label) / len(x)
    to_top = np.outer(d, w.out[:-1]) * (top > 0)
    used = np.take_along_axis(seen, best[:, :, None], 1)  # window, filter, what the filter saw
    to_filters = np.vstack([np.einsum("bfi,bf->if", used, to_top), to_top.sum(0)])
    to_seen = np.einsum("bf,if->bfi", to_top, w.filters[:-1]).reshape(*best.shape, WIDTH, -1)
    to_letters = np.zeros_like(w.letters)
    at = best[:, :, None] + np.arange(WIDTH)
    np.add.at(to_letters, x[np.arange(len(x))[:, None, None], at], to_seen)
    return Weights(to_letters, to_filters, np.append(d @ top, d.sum()))


def train(x: np.ndarray, label: np.ndarray, size: int = 8, filters: int = 24, steps: int = 500, rate: float = 0.01, seed: int = 1) -> Weights:
    """Fit by Adam on batches with as many windows of either label."""
    rng = np.random.default_rng(seed)
    w = Weights(rng.normal(0, 0.5, (128, size)), rng.normal(0, 0.2, (WIDTH * size + 1, filters)), rng.normal(0, 0.2, filters + 1))
    groups = [np.flatnonzero(label == k) for k in (0, 1)]
    means, squares = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for k in range(1, steps + 1):
        rows = np.concatenate([rng.choice(g, 32) for g in groups])
        for v, g, m, s in zip(w, slopes(w, x[rows], label[rows]), means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * m / (1 - 0.9**k) / (np.sqrt(s / (1 - 0.99**k)) + 1e-8)
    return w


def chances(fitted: Fitted, x: np.ndarray) -> np.ndarray:
    """Probability of each window."""
    out = [forward(fitted.weights, x[k: k + 2048])[0] for k in range(0, len(x), 2048)]
    return 1 / (1 + np.exp(-np.clip(fitted.scale * np.concatenate([np.zeros(0), *out]) + fitted.shift, -30, 30)))


def calibrate(weights: Weights, x: np.ndarray, label: np.ndarray, recall: float, false_rate: float) -> Fitted:
    """Scale the output on held-back windows and set the cutoff: even odds, or less where ``recall`` needs it.

    Where that would accept more than ``false_rate`` of the windows labelled 0, the cutoff is higher.
    """
    y = forward(weights, x)[0]
    scale, shift = 1.0, 0.0
    for _ in range(500):
        d = 1 / (1 + np.exp(-np.clip(scale * y + shift, -30, 30))) - label
        scale, shift = scale - 0.1 * np.mean(d * y) / (1 + np.mean(y * y)), shift - 0.1 * np.mean(d)
    fitted = Fitted(weights, float(scale), float(shift), 0.0)
    p = chances(fitted, x)
    good, bad = np.sort(p[label == 1]), np.sort(p[label == 0])
    least = float(np.nextafter(bad[int((1 - false_rate) * (len(bad) - 1))], 1))
    return fitted._replace(cutoff=max(least, min(0.5, float(good[int((1 - recall) * len(good))]))))
