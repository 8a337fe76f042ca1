"""A gated recurrent word model in numpy, with a class-factored output.

The probability of a word is that of its class times that of the word within the
class, so each step normalises over a few dozen values instead of the vocabulary.
Many documents run side by side in *lanes*; a lane's state is set to zero where a
document begins and carried from window to window until it ends.

Arrays have a row per feature and a column per word, so gates and softmaxes work on
unbroken rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
CLASSES = 32
#: Steps that gradients flow back through.
WINDOW = 16
#: Training starts a longer document's state anew after this many words, so that it fills several lanes.
STRETCH = 1024
#: Words whose probabilities are computed together.
TOGETHER = 4096


def class_bounds(shares: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Cut words, most frequent first, into classes of about equal square-rooted frequency."""
    mass = np.cumsum(np.sqrt(shares))
    cuts = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes) + 1
    return np.unique(np.concatenate([[0], np.minimum(cuts, len(shares)), [len(shares)]]))


@dataclass
class Network:
    """Weights by name, and the first word of each class plus the number of words."""

    weights: dict[str, np.ndarray]
    bounds: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, hidden: int = HIDDEN) -> Network:
        """Random recurrent weights; output biases that give each word its share in the corpus."""
        rng, bounds = np.random.default_rng(1), class_bounds(shares)
        of_class = np.add.reduceat(shares, bounds[:-1])
        weights = {
            "input": rng.normal(0, 0.3, (3 * hidden, len(shares))), "state": rng.normal(0, hidden ** -0.5, (3 * hidden, hidden)),
            "class": np.zeros((len(of_class), hidden)), "class_bias": np.log(of_class),
            "word": np.zeros((len(shares), hidden)), "word_bias": np.log(shares / np.repeat(of_class, np.diff(bounds))),
        }
        return cls({k: v.astype(np.float32) for k, v in weights.items()}, bounds)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_flat(self, values: np.ndarray) -> Network:
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(values.astype(np.float32), ends[:-1])
        return Network({k: p.reshape(w.shape) for (k, w), p in zip(self.weights.items(), parts)}, self.bounds)

    def step(self, state: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Read one word per lane; ``read`` holds the words' input weights."""
        hidden = len(state)
        own = self.weights["state"] @ state
        gates = 1 / (1 + np.exp(-(read[:2 * hidden] + own[:2 * hidden])))
        reset, keep = gates[:hidden], gates[hidden:]
        fresh = np.tanh(read[2 * hidden:] + reset * own[2 * hidden:])
        return fresh + keep * (state - fresh), (own[2 * hidden:], reset, keep, fresh)

    def outputs(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target; with ``gradients``, adds to them and returns the states' own."""
        of = (np.searchsorted(self.bounds, targets, "right") - 1).astype(np.int16)
        order = np.argsort(of, kind="stable")
        of, inside, states = of[order], targets[order], states[:, order]
        ends = np.searchsorted(of, np.arange(len(self.bounds)))
        logs, share = _log_softmax(self.weights["class"] @ states + self.weights["class_bias"][:, None], of)
        back = None
        if gradients is not None:
            share[of, np.arange(len(of))] -= 1
            gradients["class"] += share @ states.T
            gradients["class_bias"] += share.sum(1)
            back = self.weights["class"].T @ share
        for k in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.bounds) > 1)):
            words, at = slice(self.bounds[k], self.bounds[k + 1]), slice(ends[k], ends[k + 1])
            own = inside[at] - self.bounds[k]
            log, share = _log_softmax(self.weights["word"][words] @ states[:, at] + self.weights["word_bias"][words, None], own)
            logs[at] += log
            if gradients is not None:
                share[own, np.arange(len(own))] -= 1
                gradients["word"][words] += share @ states[:, at].T
                gradients["word_bias"][words] += share.sum(1)
                back[:, at] += self.weights["word"][words].T @ share
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return logs[places], None if back is None else back[:, places]


def _log_softmax(values: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values -= values.max(0)
    picked = values[chosen, np.arange(len(chosen))]
    np.exp(values, out=values)
    total = values.sum(0)
    values /= total
    return picked - np.log(total), values


def _dealt(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal pieces to lanes: the pieces in order of their lanes, and the lanes' lengths, longest first.

    Longest first, each piece goes to the lane that ends first, so lanes end together.
    """
    count = int(np.clip(sizes.sum() // sizes.max(), min(32, len(sizes)), most))
    loads = [(0, lane) for lane in range(count)]
    own: list[list[int]] = [[] for _ in loads]
    for piece in np.argsort(-sizes, kind="stable"):
        at, lane = heapq.heappop(loads)
        own[lane].append(piece)
        heapq.heappush(loads, (at + int(sizes[piece]), lane))
    loads.sort(reverse=True)
    return np.concatenate([own[lane] for _, lane in loads]), np.array([at for at, _ in loads])


def windows(documents: list[np.ndarray], end: int, most: int, longest: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents side by side, ``WINDOW`` steps at a time, each array by step and lane.

    Yields the words, their documents' numbers (-1: none), the word before each word (at a
    document's start, the end token) and where a state begins: at each document's start and,
    with ``longest``, after every so many words. Lanes that are over are left out, so one very
    long document takes no room in the others' lanes.
    """
    sizes = np.array([len(d) for d in documents])
    first = np.cumsum(sizes) - sizes
    words = np.concatenate(documents)
    before = np.concatenate([[end], words[:-1]])
    before[first] = end
    longest = longest or int(sizes.max())
    pieces = -(-sizes // longest)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    skipped = longest * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    lengths = np.minimum(longest, sizes[doc] - skipped)
    order, loads = _dealt(lengths, most)
    lengths, begins = lengths[order], (first[doc] + skipped)[order]
    ends = np.cumsum(lengths)
    place = np.arange(len(words)) + np.repeat(begins - ends + lengths, lengths)
    starts = np.zeros(len(words), bool)
    starts[ends - lengths] = True
    owner = np.repeat(doc[order], lengths)
    words, before = words[place], before[place]
    lane = np.cumsum(loads) - loads
    for at in range(0, int(loads[0]), WINDOW):
        active = int(np.searchsorted(-loads, -at))
        steps = np.arange(at, min(at + WINDOW, int(loads[0])))[:, None]
        real = steps < loads[:active]
        here = np.where(real, lane[:active] + steps, 0)
        yield words[here], np.where(real, owner[here], -1), before[here], starts[here] & real


def log_likelihoods(network: Network, documents: list[np.ndarray], end: int, most_lanes: int = 512) -> np.ndarray:
    """Natural log probability of each whole document; a document is never empty."""
    total = np.zeros(len(documents))
    state = np.zeros((network.weights["state"].shape[1], most_lanes), np.float32)
    waiting: list[tuple[np.ndarray, ...]] = []

    def judge() -> None:
        states, targets, owners = (np.concatenate(parts, axis=-1) for parts in zip(*waiting))
        logs, _ = network.outputs(states, targets)
        total[:] += np.bincount(owners, logs, len(total))
        waiting.clear()

    for words, owner, before, starts in windows(documents, end, most_lanes):
        state = state[:, :words.shape[1]]
        inputs = network.weights["input"][:, before]
        states = np.empty((len(state), *words.shape), state.dtype)
        for t in range(len(words)):
            state, _ = network.step(state * ~starts[t], inputs[:, t])
            states[:, t] = state
        real = np.flatnonzero(owner.ravel() >= 0)
        waiting.append((states.reshape(len(state), -1)[:, real], words.ravel()[real], owner.ravel()[real]))
        if sum(len(targets) for _, targets, _ in waiting) >= TOGETHER:
            judge()
    if waiting:
        judge()
    return total


class Trainer:
    """Truncated backpropagation through time with Adam steps."""

    def __init__(self, network: Network, rate: float = 0.01) -> None:
        self.network, self.rate, self.updates = network, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
        self.spread = {k: np.zeros_like(w) for k, w in network.weights.items()}

    def learn(self, documents: list[np.ndarray], end: int, most_lanes: int = 256) -> None:
        state = np.zeros((self.network.weights["state"].shape[1], most_lanes), np.float32)
        for window in windows(documents, end, most_lanes, STRETCH):
            state = self._window(state[:, :window[0].shape[1]], *window)

    def _window(self, state, words, owner, before, starts) -> np.ndarray:
        network, hidden, shape = self.network, len(state), words.shape
        gradients = {k: np.zeros_like(w) for k, w in network.weights.items()}
        inputs = network.weights["input"][:, before]
        old, states = np.empty((2, hidden, *shape), state.dtype)
        kept = []
        for t in range(len(words)):
            old[:, t] = state * ~starts[t]
            state, memory = network.step(old[:, t], inputs[:, t])
            states[:, t] = state
            kept.append(memory)
        real = np.flatnonzero(owner.ravel() >= 0)
        back = np.zeros((hidden, words.size), state.dtype)
        _, back[:, real] = network.outputs(states.reshape(hidden, -1)[:, real], words.ravel()[real], gradients)
        back = back.reshape(hidden, *shape)
        later = np.zeros_like(state)
        read, through = np.empty((2, 3 * hidden, *shape), state.dtype)
        for t in reversed(range(len(words))):
            own, reset, keep, fresh = kept[t]
            change = back[:, t] + later
            raw = change * (1 - keep) * (1 - fresh * fresh)
            read[:hidden, t] = raw * own * reset * (1 - reset)
            read[hidden:2 * hidden, t] = change * (old[:, t] - fresh) * keep * (1 - keep)
            read[2 * hidden:, t] = raw
            through[:2 * hidden, t] = read[:2 * hidden, t]
            through[2 * hidden:, t] = raw * reset
            later = (change * keep + network.weights["state"].T @ through[:, t]) * ~starts[t]
        gradients["state"] += through.reshape(3 * hidden, -1) @ old.reshape(hidden, -1).T
        for row, values in zip(gradients["input"], read.reshape(3 * hidden, -1)):
            row += np.bincount(before.ravel(), values, len(row)).astype(row.dtype)
        self._update(gradients, max(1, len(real)))
        return state

    def _update(self, gradients: dict[str, np.ndarray], tokens: int) -> None:
        self.updates += 1
        for name, weight in self.network.weights.items():
            slope = gradients[name] / tokens
            self.mean[name] += 0.1 * (slope - self.mean[name])
            self.spread[name] += 0.01 * (slope * slope - self.spread[name])
            mean, spread = self.mean[name] / (1 - 0.9 ** self.updates), self.spread[name] / (1 - 0.99 ** self.updates)
            weight -= (self.rate * mean / (np.sqrt(spread) + 1e-6)).astype(weight.dtype)
