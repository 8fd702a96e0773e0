"""A gated recurrent network over symbols with a class-factored output softmax, in numpy.

A symbol's probability is that of its class, given the state, times its share within the class,
given the state. Symbol s belongs to class s // width.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS = 48


class Network(NamedTuple):
    """inputs: symbol to gate inputs; states: state to gates; the rest: both output layers."""

    inputs: np.ndarray
    states: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @property
    def hidden(self) -> int:
        return self.states.shape[0]


def new_network(n_classes: int, width: int, hidden: int, seed: int = 1) -> Network:
    """Small random weights; the last row of both output layers is the bias."""
    draw = lambda *shape: np.random.default_rng(seed).normal(0, 0.1, shape).astype(np.float32)
    return Network(draw(n_classes * width, 3 * hidden), draw(hidden, 3 * hidden),
                   draw(hidden + 1, n_classes), draw(n_classes, hidden + 1, width))


def start_from(net: Network, counts: np.ndarray) -> Network:
    """The network with biases that give every symbol its share of ``counts``."""
    shares = (counts + 0.1).reshape(len(net.members), -1)
    classes, members = net.classes.copy(), net.members.copy()
    classes[-1] = np.log(shares.sum(1) / shares.sum())
    members[:, -1] = np.log(shares / shares.sum(1, keepdims=True))
    return net._replace(classes=classes, members=members)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(net: Network, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and the gates, candidate and recurrent part that it came from."""
    n = net.hidden
    a = h @ net.states
    gates = sigmoid(x[:, : 2 * n] + a[:, : 2 * n])
    new = np.tanh(x[:, 2 * n:] + gates[:, :n] * a[:, 2 * n:])
    return new + gates[:, n:] * (h - new), gates, new, a[:, 2 * n:]


def log_totals(logits: np.ndarray) -> np.ndarray:
    """Log of the sum of each row's exponentials; clipped far outside what trained logits reach."""
    np.clip(logits, -60, 60, out=logits)
    return np.log(np.exp(logits) @ np.ones(logits.shape[1], logits.dtype))


def log_chances(net: Network, h: np.ndarray, target: np.ndarray, slopes: list | None = None) -> np.ndarray:
    """Natural log of each target symbol's probability; slopes gets the gradients of their negative sum."""
    width = net.members.shape[2]
    kind, slot = target // width, target % width
    h = np.hstack([h, np.ones((len(h), 1), np.float32)])
    logits = h @ net.classes
    total = log_totals(logits)
    out = logits[np.arange(len(h)), kind] - total
    order = np.argsort(kind, kind="stable")
    edges = np.searchsorted(kind[order], np.arange(len(net.members) + 1))
    if slopes is not None:
        shares = np.exp(logits - total[:, None])
        shares[np.arange(len(h)), kind] -= 1
        to_h, to_members = shares @ net.classes.T, np.zeros_like(net.members)
    for k in range(len(net.members)):
        own = order[edges[k]: edges[k + 1]]
        if len(own):
            logits = h[own] @ net.members[k]
            total = log_totals(logits)
            out[own] += logits[np.arange(len(own)), slot[own]] - total
            if slopes is not None:
                within = np.exp(logits - total[:, None])
                within[np.arange(len(own)), slot[own]] -= 1
                to_members[k] = h[own].T @ within
                to_h[own] += within @ net.members[k].T
    if slopes is not None:
        slopes += [h.T @ shares, to_members, to_h[:, :-1]]
    return out


def window_slopes(net: Network, before: np.ndarray, target: np.ndarray, h: np.ndarray, start: int) -> tuple[float, Network, np.ndarray]:
    """Loss and gradients over one window of steps (rows: steps), and the state after it.

    Truncated backpropagation: gradients end at the window's first step, the state goes on. The
    state is cleared where the symbol before is ``start``.
    """
    n, kept, states = net.hidden, [], []
    x = net.inputs[before]
    for t in range(len(before)):
        h = h * (before[t] != start)[:, None].astype(np.float32)
        after, gates, new, a = step(net, x[t], h)
        kept.append((h, gates, new, a))
        states.append(after)
        h = after
    slopes: list[np.ndarray] = []
    loss = -log_chances(net, np.concatenate(states), target.ravel(), slopes).sum()
    to_states, to_x = np.zeros_like(net.states), np.empty_like(x)
    from_out, back = slopes[2].reshape(*target.shape, n), np.zeros_like(h)
    for t in range(len(before) - 1, -1, -1):
        old, gates, new, a = kept[t]
        reset, keep = gates[:, :n], gates[:, n:]
        d = from_out[t] + back
        d_new = d * (1 - keep) * (1 - new * new)
        d_a = np.hstack([d_new * a * reset * (1 - reset), d * (old - new) * keep * (1 - keep), d_new * reset])
        to_x[t] = np.hstack([d_a[:, : 2 * n], d_new])
        to_states += old.T @ d_a
        back = (d * keep + d_a @ net.states.T) * (before[t] != start)[:, None]
    to_inputs = np.zeros_like(net.inputs)
    order = np.argsort(before, axis=None, kind="stable")
    used, first = np.unique(before.ravel()[order], return_index=True)
    to_inputs[used] = np.add.reduceat(to_x.reshape(-1, 3 * n)[order], first, axis=0)
    return float(loss), Network(to_inputs, to_states, slopes[0], slopes[1]), h


def train(net: Network, symbols: np.ndarray, start: int, streams: int | None = None, passes: int | None = None,
          rate: float = 0.01) -> Network:
    """Fit by Adam on texts that stand one after the other, each ended by the symbol ``start``.

    By default up to 256 streams run side by side, and short inputs are passed up to ten times.
    """
    streams = max(1, min(streams or max(4, min(256, len(symbols) // (200 * STEPS))), len(symbols) // STEPS))
    passes = passes or max(1, min(10, 300_000 // len(symbols)))
    length = len(symbols) // streams
    target = symbols[: streams * length].reshape(streams, length).T
    before = np.vstack([np.full((1, streams), start), target[:-1]])
    means, squares = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    weights, count, total = [w.copy() for w in net], 0, passes * -(-length // STEPS)
    for _ in range(passes):
        h = np.zeros((streams, net.hidden), np.float32)
        for at in range(0, length, STEPS):
            _, slopes, h = window_slopes(Network(*weights), before[at: at + STEPS], target[at: at + STEPS], h, start)
            count += 1
            pace = rate * (1 - 0.95 * count / total) * np.sqrt(1 - 0.99**count) / (1 - 0.9**count)
            for w, g, m, s in zip(weights, slopes, means, squares, strict=True):
                g /= streams * STEPS
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * m / (np.sqrt(s) + 1e-6)
    return Network(*(w.astype(np.float32) for w in weights))


def score(net: Network, symbols: np.ndarray, edges: np.ndarray, start: int) -> np.ndarray:
    """Natural log of the probability of each whole text symbols[edges[i]:edges[i + 1]].

    Texts run side by side, window after window, and each keeps its state from one to the next.
    """
    size = np.diff(edges)
    order = np.argsort(-size, kind="stable")
    size, begin = size[order], edges[:-1][order]
    out, h = np.zeros(len(size)), np.zeros((len(size), net.hidden), np.float32)
    for at in range(0, int(size.max(initial=0)), STEPS):
        live = int(np.searchsorted(-size, -at, side="left"))
        steps = np.arange(at, min(at + STEPS, int(size[0])))[:, None]
        where = np.minimum(begin[:live] + steps, len(symbols) - 1)
        target = symbols[where]
        x = net.inputs[np.where(steps > 0, symbols[where - 1], start)]
        h, states = h[:live], np.empty((len(steps), live, net.hidden), np.float32)
        for t in range(len(steps)):
            states[t] = h = step(net, x[t], h)[0]
        real = steps < size[:live]
        found = np.zeros(real.shape)
        found[real] = log_chances(net, states[real], target[real])
        out[:live] += found.sum(0)
    result = np.empty(len(size))
    result[order] = out
    return result
