"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It scores windows of words. Each word enters as the sum of embeddings for itself
and for all character groups in it, wherever they stand, so that unseen words with
known parts still count.
"""

from __future__ import annotations

import numpy as np

from tilewise.llm.words import KEEP, TextSlice, mix, rolling

WINDOW, STRIDE = 32, 16
BUCKETS, WIDTH, HIDDEN = 1 << 16, 12, 8
GROUPS = (3, 4, 5)  # characters


class Features:
    """Embedding rows of words: ``word`` has each word's place among the distinct ones, whose rows begin at ``first``."""

    def __init__(self, word: np.ndarray, rows: np.ndarray, first: np.ndarray):
        self.word, self.rows, self.first = word, rows, first

    def __getitem__(self, words: np.ndarray) -> Features:
        distinct, word = np.unique(self.word[words], return_inverse=True)
        at, first = spans(self.first[distinct], np.diff(self.first)[distinct])
        return Features(word, self.rows[at], first)


def spans(begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of spans one after another, and where each span begins there."""
    first = np.append(0, np.cumsum(sizes))
    return np.repeat(begin - first[:-1], sizes) + np.arange(first[-1]), first


def word_features(part: TextSlice) -> Features:
    """Embedding rows of every word: its own and those of its character groups."""
    own, at, word = np.unique(part.hashes(), return_index=True, return_inverse=True)
    sizes = part.ends[at] - part.starts[at]
    places, _ = spans(part.starts[at], sizes)
    leads = (part.normal[places] & 0xC0) != 0x80  # a character's first byte
    places, owner = places[leads], np.repeat(np.arange(len(at)), sizes)[leads]
    eights = np.ndarray(len(part.data) + 1, dtype="<u8", buffer=part.normal, strides=(1,))
    lead = part.normal[places]
    letters = mix(eights[places] & KEEP[1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)])
    keys, owners = [own], [np.arange(len(at))]
    for size in GROUPS:
        groups = rolling(letters, size)
        inside = owner[: len(groups)] == owner[size - 1 :][: len(groups)]
        keys.append(groups[inside])
        owners.append(owner[: len(groups)][inside])
    owners = np.concatenate(owners)
    rows = (np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int32)[np.argsort(owners, kind="stable")]
    return Features(word, rows, np.append(0, np.cumsum(np.bincount(owners, minlength=len(at)))))


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all words: their documents, word positions and which of these are filled (both [step, window])."""
    counts = np.diff(first)
    per_doc = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    docs = np.repeat(np.arange(len(counts)), per_doc)
    turn = np.arange(len(docs)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    at = (first[docs] + turn * STRIDE)[:, None] + np.arange(WINDOW)
    filled = at < first[docs + 1][:, None]
    return docs, np.ascontiguousarray(np.where(filled, at, 0).T), np.ascontiguousarray(filled.T)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Arrays are laid out unit first and window last, so that numpy runs along many windows at once."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        # Embeddings begin near zero, so that character groups that training never met add hardly anything.
        self.p = {"embed": draw(BUCKETS, WIDTH) * 0.03, "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"{side}_in": draw(3 * HIDDEN, WIDTH), f"{side}_own": draw(3 * HIDDEN, HIDDEN), f"{side}_bias": np.zeros((3 * HIDDEN, 1), np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def inputs(self, features: Features) -> np.ndarray:
        """[unit, word]: the summed embeddings."""
        total = np.add.reduceat(self.p["embed"][features.rows], features.first[:-1], axis=0)
        return total.T.take(features.word, axis=1)

    def run(self, side: str, x: np.ndarray, at: np.ndarray, filled: np.ndarray, states: np.ndarray, trace: list | None) -> None:
        """Fills in the hidden states [step, unit, window] of one direction; empty places keep the state."""
        own, n = self.p[f"{side}_own"], HIDDEN
        gates = self.p[f"{side}_in"] @ x + self.p[f"{side}_bias"]
        h = np.zeros((n, at.shape[1]), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            g, u = gates.take(at[t], axis=1), own @ h
            both = sigmoid(g[: 2 * n] + u[: 2 * n])
            z, r = both[:n], both[n:]
            new = np.tanh(g[2 * n :] + r * u[2 * n :])
            if trace is not None:
                trace.append((t, h, z, r, new, u[2 * n :]))
            moved = new + z * (h - new)
            h = moved if filled[t].all() else np.where(filled[t], moved, h)
            states[t] = h

    def forward(self, x: np.ndarray, at: np.ndarray, filled: np.ndarray, traces: dict | None = None):
        """Scores of windows, whose word positions ``at`` are [step, window]."""
        states = np.empty((WINDOW, 2 * HIDDEN, at.shape[1]), np.float32)
        for k, side in enumerate("fb"):
            self.run(side, x, at, filled, states[:, k * HIDDEN : (k + 1) * HIDDEN], None if traces is None else traces.setdefault(side, []))
        weight = np.where(filled, self.p["attend"] @ states, np.float32(-1e9))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.zeros(states.shape[1:], np.float32)
        for t in range(WINDOW):
            pooled += weight[t] * states[t]
        return sigmoid(self.p["out"] @ pooled + self.p["bias"]), states, weight, pooled

    def learn(self, features: Features, at: np.ndarray, filled: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of Adam on the windows' cross-entropy, by backpropagation through time."""
        used, place = np.unique(at, return_inverse=True)
        features, at = features[used], place.reshape(at.shape)
        x, traces = self.inputs(features), {}
        score, states, weight, pooled = self.forward(x, at, filled, traces)
        d = ((score - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled @ d, "bias": d.sum(keepdims=True)}
        d_pooled = self.p["out"][:, None] * d
        along = (states * d_pooled).sum(1)
        d_weight = weight * (along - (weight * along).sum(0))
        g["attend"] = np.einsum("tw,thw->h", d_weight, states)
        d_states = weight[:, None] * d_pooled + d_weight[:, None] * self.p["attend"][:, None]
        d_x, n = np.zeros_like(x), HIDDEN
        for k, side in enumerate("fb"):
            own, d_h = self.p[f"{side}_own"], np.zeros((n, at.shape[1]), np.float32)
            g_own, d_steps = np.zeros_like(own), np.empty((3 * n, *at.shape), np.float32)
            for t, h, z, r, new, u in reversed(traces[side]):
                d_h = d_h + d_states[t, k * n : (k + 1) * n]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_both = np.concatenate((d_h * (h - new) * z * (1 - z), d_new * u * r * (1 - r))) * filled[t]
                d_steps[:, t] = np.concatenate((d_both, d_new * filled[t]))
                d_u = np.concatenate((d_both, d_new * r * filled[t]))
                g_own += d_u @ h.T
                d_h = np.where(filled[t], d_h * z, d_h) + own.T @ d_u
            d_gates = np.stack([np.bincount(at.ravel(), row.ravel(), x.shape[1]) for row in d_steps]).astype(np.float32)
            g |= {f"{side}_own": g_own, f"{side}_in": d_gates @ x.T, f"{side}_bias": d_gates.sum(1, keepdims=True)}
            d_x += self.p[f"{side}_in"].T @ d_gates
        d_words = [np.bincount(features.word, unit, len(features.first) - 1) for unit in d_x]
        g["embed"] = np.stack([np.bincount(features.rows, np.repeat(unit, np.diff(features.first)), BUCKETS) for unit in d_words], 1).astype(np.float32)
        self.steps += 1
        for name, grad in g.items():
            first, second = self.moments[name]
            first += 0.1 * (grad - first)
            second += 0.01 * (grad * grad - second)
            self.p[name] -= rate * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6)

    def document_scores(self, part: TextSlice) -> np.ndarray:
        """The highest score of any window of each document; 0 for one without words."""
        scores = np.zeros(len(part))
        docs, at, filled = windows(part.first)
        if len(docs):
            np.maximum.at(scores, docs, self.forward(self.inputs(word_features(part)), at, filled)[0])
        return scores


def trained(part: TextSlice, labels: np.ndarray, rounds: int = 12, seed: int = 7) -> Network:
    """Learns from documents' labels which windows make a document positive.

    Each round takes every document's highest-scoring window and a random one of
    the negative documents (at first random windows of all). Few documents are taken
    in smaller steps, so that there are enough of these.
    """
    rng, network = np.random.default_rng(seed), Network(seed)
    features = word_features(part)
    docs, at, filled = windows(part.first)
    batch = min(max(len(labels) // 12, 16), 128)
    for turn in range(rounds):
        if turn < 3:
            chosen = rng.permutation(len(docs))[: 6 * len(labels)]
        else:
            score = network.forward(network.inputs(features), at, filled)[0]
            order = np.lexsort((score, docs))
            top = order[np.flatnonzero(np.append(docs[order][1:] != docs[order][:-1], True))]
            other = rng.permutation(np.flatnonzero(labels[docs] == 0))[: len(labels)]
            chosen = rng.permutation(np.concatenate((top, top[labels[docs[top]] == 1], other)))
        for k in range(0, len(chosen), batch):
            part_of = chosen[k : k + batch]
            network.learn(features, at[:, part_of], filled[:, part_of], labels[docs[part_of]], 0.01 if turn < rounds // 2 else 0.004)
    return network
