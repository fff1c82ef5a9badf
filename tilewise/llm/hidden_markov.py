"""A hidden Markov model over token classes, in numpy, for many texts at once.

Texts are cut into stretches of tokens that advance side by side. What happens
between the ends of a stretch is a matrix from the state before it to the state
after it; chaining a text's matrices gives its exact likelihood, however long it is.

Emissions are kept as ratios: how much likelier a state makes a class than the
whole corpus does. Values so stay near 1 and need rescaling only now and then.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN, RESCALE = 64, 8
MIXED_IN = 0.02  # share of the corpus's own distribution in every state's; bounds the ratios from below


@dataclass
class Model:
    """``start`` is the state before the first token; ``move[i, j]`` leads from state i to j; ``ratio[j, c]`` weighs class c."""

    start: np.ndarray
    move: np.ndarray
    ratio: np.ndarray

    @staticmethod
    def drawn(share: np.ndarray, states: int, seed: int = 11) -> Model:
        """A model to begin training with; ``share`` is each class's share of the corpus."""
        ratio = np.exp(np.random.default_rng(seed).normal(0, 0.5, (states, len(share))))
        return Model(np.full(states, 1 / states), np.eye(states) * 0.9 + 0.1 / states, ratio / (ratio @ share)[:, None])


@dataclass
class Counts:
    """Expected numbers of starts, moves and emissions, which can be summed over parts of a corpus."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def model(self, share: np.ndarray) -> Model:
        """The model under which these counts are likeliest, slightly smoothed."""
        states = len(self.start)
        move = self.move + 1.0
        emit = (self.emit + share) / (self.emit.sum(1, keepdims=True) + 1)
        return Model((self.start + 1) / (self.start.sum() + states), move / move.sum(1, keepdims=True), MIXED_IN + (1 - MIXED_IN) * emit / share)


class Stretches:
    """The stretches of texts whose tokens are ``first[d]:first[d + 1]``, the longest first. Every text needs a token."""

    def __init__(self, first: np.ndarray):
        lengths = np.diff(first)
        per_text = -(-lengths // SPAN)
        text = np.repeat(np.arange(len(lengths)), per_text)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begin = first[text] + turn * SPAN
        size = np.minimum(SPAN, first[text + 1] - begin)
        order = np.argsort(-size, kind="stable")
        self.begin, self.text, self.texts = begin[order], text[order], len(lengths)
        self.active = np.searchsorted(-size[order], -np.arange(SPAN), side="left")  # how many have a token at each step
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by_turn = np.argsort(turn, kind="stable")
        self.turns = np.split(place[by_turn], np.cumsum(np.bincount(turn))[:-1]) if len(turn) else []  # each text's first stretch, second, ...


def transfers(model: Model, classes: np.ndarray, parts: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Each stretch's matrix [after, before, stretch], scaled to a sum of 1, and the logarithm of its scale."""
    k, n = len(model.start), len(parts.begin)
    through = np.empty((k, k, n), model.move.dtype)
    through[:] = np.eye(k)[:, :, None]
    scale = np.zeros(n)
    for t, n in enumerate(parts.active):
        weight = model.ratio[:, classes[parts.begin[:n] + t]]
        moved = (model.move.T @ through[:, :, :n].reshape(k, -1)).reshape(k, k, n)
        np.multiply(moved, weight[:, None], out=through[:, :, :n])
        if t % RESCALE == RESCALE - 1:
            total = through[:, :, :n].sum((0, 1))
            through[:, :, :n] /= total
            scale[:n] += np.log(total)
    return through, scale


def chained(model: Model, parts: Stretches, through: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities [state, stretch] before each stretch, given all tokens so far, and each text's log-likelihood ratio."""
    before = np.empty((len(model.start), len(scale)), model.move.dtype)
    likelihood = np.zeros(parts.texts)
    now = np.repeat(model.start[:, None], parts.texts, 1)
    for at in parts.turns:
        text = parts.text[at]
        before[:, at] = now[:, text]
        after = (through[:, :, at] * before[:, at]).sum(1)
        total = after.sum(0)
        now[:, text] = after / total
        likelihood[text] += np.log(total) + scale[at]
    return before, likelihood


def log_ratios(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """By how much (natural logarithm) each text is likelier than under independent draws of its classes."""
    parts = Stretches(first)
    return chained(model, parts, *transfers(model, classes, parts))[1]


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray) -> Counts:
    """One step of Baum-Welch: what the states probably did in the given texts."""
    parts = Stretches(first)
    through, scale = transfers(model, classes, parts)
    before, _ = chained(model, parts, through, scale)
    after = np.ones_like(before)  # how well each state before the next stretch explains the rest
    for here, following in zip(parts.turns[-2::-1], parts.turns[:0:-1]):
        here = here[np.isin(parts.text[here], parts.text[following])]
        value = (through[:, :, following] * after[:, None, following]).sum(0)
        after[:, here] = value / value.sum(0)
    moved, k = np.zeros_like(model.move), len(model.start)
    state = np.empty((SPAN, *before.shape), before.dtype)
    now = before.copy()
    for t, n in enumerate(parts.active):
        state[t, :, :n] = now[:, :n]
        now[:, :n] = (model.move.T @ now[:, :n]) * model.ratio[:, classes[parts.begin[:n] + t]]
        if t % RESCALE == RESCALE - 1:
            now[:, :n] /= now[:, :n].sum(0)
    posterior = np.empty((k, len(classes)), before.dtype)
    for t in range(SPAN - 1, -1, -1):
        n = parts.active[t]
        at = parts.begin[:n] + t
        value = model.ratio[:, classes[at]] * after[:, :n]
        arrived = (model.move.T @ state[t, :, :n]) * value
        total = arrived.sum(0)
        posterior[:, at] = arrived / total
        moved += (state[t, :, :n] / total) @ value.T
        after[:, :n] = model.move @ value
        if t % RESCALE == 0:
            after[:, :n] /= after[:, :n].sum(0)
    first_ones = parts.turns[0] if parts.turns else slice(0, 0)
    begun = before[:, first_ones] * after[:, first_ones]
    emit = np.stack([np.bincount(classes, p, model.ratio.shape[1]) for p in posterior])
    return Counts((begun / begun.sum(0)).sum(1), moved * model.move, emit)
