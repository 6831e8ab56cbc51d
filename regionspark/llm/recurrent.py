"""A gated recurrent network over words with a class-factored softmax, in NumPy.

The network reads many texts side by side.  Its state runs through a text from
one window to the next, so every prediction rests on all words before it, while
learning looks back only to the start of the window.  A word's probability is
that of its class times that of the word within the class; only classes of
frequent words have a softmax of their own, words of the others are drawn by
their count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
WINDOW = 32
#: Words in each class that has its own softmax.
CLASS_WORDS = 128
RATE = 0.2
#: Where the sums of squared gradients start, which keeps the first steps small.
FIRST_SQUARES = 0.01

Parameters = dict[str, np.ndarray]


@dataclass
class Tokens:
    """Words of texts end to end: what the network reads, their class, and their place in it (-1: drawn by count)."""

    ids: np.ndarray
    classes: np.ndarray
    slots: np.ndarray


def start(class_counts: np.ndarray, word_counts: np.ndarray, inputs: int) -> Parameters:
    """Parameters that predict by frequency alone; ``word_counts`` has one row for each class of frequent words."""
    rng = np.random.default_rng(3)

    def random(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.1).astype(np.float32)

    return {
        "input": random(inputs, 3 * HIDDEN),
        "state": random(HIDDEN, 3 * HIDDEN),
        "class": np.zeros((HIDDEN, len(class_counts)), np.float32),
        "class_bias": np.log(np.maximum(class_counts, 1e-3) / max(class_counts.sum(), 1)).astype(np.float32),
        "word": np.zeros((len(word_counts), HIDDEN, CLASS_WORDS), np.float32),
        "word_bias": np.log(np.maximum(word_counts, 1e-9) / np.maximum(word_counts.sum(axis=1, keepdims=True), 1)).astype(np.float32),
    }


def lanes(lengths: np.ndarray, most: int, each: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of texts read side by side: token positions, and whether each starts its text.

    Both have a row for each step and a column for each lane.  A lane reads
    texts one after another.  Lanes are ordered by length, and those at their
    end leave, so only the last columns go away from one window to the next; -1
    fills up a lane's last window.  There are at most ``most`` lanes, of about
    ``each`` tokens or more.
    """
    total = int(lengths.sum())
    n = int(np.clip(total // each, 1, most))
    ends = np.cumsum(lengths)
    lane = np.minimum((ends - lengths) * n // max(total, 1), n - 1)
    size = np.bincount(lane, lengths, n).astype(np.int64)
    first = np.cumsum(size) - size
    order = np.argsort(-size, kind="stable")
    size, first = size[order], first[order]
    opens = np.zeros(total + 1, bool)
    opens[(ends - lengths)[lengths > 0]] = True
    for at in range(0, int(size.max(initial=0)), WINDOW):
        active = int(np.searchsorted(-size, -at, "left"))
        step = at + np.arange(min(WINDOW, int(size[0]) - at))[:, None]
        position = np.where(step < size[:active], first[:active] + step, -1)
        yield position, opens[position] & (position >= 0)


def _read(p: Parameters, state: np.ndarray, ids: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after each step, and what learning needs of it.

    Arrays have a row for each unit and a column for each lane.  The gates are
    logistic functions, taken as tanh of half the value.
    """
    steps, width = ids.shape
    given = np.ascontiguousarray(p["input"][ids].transpose(0, 2, 1))
    given[:, : 2 * HIDDEN] *= 0.5
    weights = p["state"].T.copy()
    weights[: 2 * HIDDEN] *= 0.5
    after, before, own, new = np.empty((4, steps, HIDDEN, width), np.float32)
    gates, goes_on = np.empty((steps, 2 * HIDDEN, width), np.float32), (~opens).astype(np.float32)
    for t in range(steps):
        np.multiply(state, goes_on[t], out=before[t])
        drive, gate, fresh, state = weights @ before[t], gates[t], new[t], after[t]
        np.add(drive[: 2 * HIDDEN], given[t, : 2 * HIDDEN], out=gate)
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        own[t] = drive[2 * HIDDEN :]
        np.multiply(gate[HIDDEN:], own[t], out=fresh)
        fresh += given[t, 2 * HIDDEN :]
        np.tanh(fresh, out=fresh)
        np.subtract(before[t], fresh, out=state)
        state *= gate[:HIDDEN]
        state += fresh
    return after, (before, gates, own, new, goes_on)


def _softmax(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's chosen column, and the sum of the row's exponentials, which replace ``x``."""
    found = x[np.arange(len(x)), chosen]
    np.exp(np.minimum(x, 80, out=x), out=x)
    total = x @ np.ones(x.shape[1], np.float32)
    return found - np.log(total), total


def _predict(p: Parameters, states: np.ndarray, classes: np.ndarray, slots: np.ndarray, gradient: Parameters | None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each word given its state; fills ``gradient`` and returns the states' share of it."""
    chances = states @ p["class"]
    chances += p["class_bias"]
    found, total = _softmax(chances, classes)
    back = states
    if gradient is not None:
        error = np.divide(chances, total[:, None], out=chances)
        error[np.arange(len(states)), classes] -= 1
        gradient["class"], gradient["class_bias"] = states.T @ error, error.sum(axis=0)
        back = error @ p["class"].T
        gradient["word"], gradient["word_bias"] = np.zeros_like(p["word"]), np.zeros_like(p["word_bias"])
    own = np.flatnonzero(slots >= 0)
    own = own[np.argsort(classes[own].astype(np.int16), kind="stable")]
    kinds, first = np.unique(classes[own], return_index=True)
    for kind, part in zip(kinds.tolist(), np.split(own, first[1:])):
        here = states[part]
        chances = here @ p["word"][kind]
        chances += p["word_bias"][kind]
        logs, total = _softmax(chances, slots[part])
        found[part] += logs
        if gradient is not None:
            error = np.divide(chances, total[:, None], out=chances)
            error[np.arange(len(part)), slots[part]] -= 1
            gradient["word"][kind], gradient["word_bias"][kind] = here.T @ error, error.sum(axis=0)
            back[part] += error @ p["word"][kind].T
    return found, back


def _learn_back(p: Parameters, ids: np.ndarray, read: tuple, back: np.ndarray, gradient: Parameters) -> np.ndarray:
    """Gradients through the window's steps, last to first; returns which rows of the input table have one."""
    before, gates, own, new, goes_on = read
    steps, _, width = before.shape
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    to_new = (1 - keep) * (1 - new * new)
    through_reset = to_new * reset
    # How the state after a step changes with what the state before it adds to each gate and to the new state.
    slopes = np.stack([(before - new) * keep * (1 - keep), through_reset * own * (1 - reset), through_reset], axis=1)
    drives, wanted = np.empty_like(slopes), np.empty_like(before)
    kept, later = keep * goes_on[:, None], np.zeros((HIDDEN, width), np.float32)
    for t in range(steps - 1, -1, -1):
        np.add(later, back[t], out=wanted[t])
        np.multiply(slopes[t], wanted[t], out=drives[t])
        later = p["state"] @ drives[t].reshape(3 * HIDDEN, width)
        later *= goes_on[t]
        later += wanted[t] * kept[t]
    gradient["state"] = (before @ drives.reshape(steps, 3 * HIDDEN, width).transpose(0, 2, 1)).sum(axis=0)
    np.multiply(to_new, wanted, out=drives[:, 2])  # words reach the new state without the reset gate
    flat, given = ids.ravel(), drives.reshape(steps, 3 * HIDDEN, width).transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
    order = np.argsort(flat.astype(np.int16), kind="stable")
    seen, first = np.unique(flat[order], return_index=True)
    gradient["input"] = np.add.reduceat(given[order], first, axis=0)
    return seen


def _windows(tokens: Tokens, lengths: np.ndarray, first_id: int, most: int, each: int) -> Iterator[tuple]:
    """For each window: positions, which are real, text starts, and the word read before each prediction."""
    for position, opens in lanes(lengths, most, each):
        yield position, position >= 0, opens, np.where(opens, first_id, tokens.ids[np.maximum(position - 1, 0)])


def _steps(p: Parameters, tokens: Tokens, lengths: np.ndarray, first_id: int, most: int, each: int) -> Iterator[tuple]:
    """Reads the texts window by window: positions, which are real, the words read, the states after them and what learning needs."""
    state = np.zeros((HIDDEN, most), np.float32)
    for position, real, opens, ids in _windows(tokens, lengths, first_id, most, each):
        after, read = _read(p, state[:, : position.shape[1]], ids, opens)
        state = after[-1]
        yield position[real], real, ids, after.transpose(0, 2, 1)[real], read


def learn(p: Parameters, squares: Parameters, tokens: Tokens, lengths: np.ndarray, first_id: int) -> None:
    """One pass over the texts by truncated backpropagation; changes ``p`` and the sums of squared gradients."""
    for chosen, real, ids, states, read in _steps(p, tokens, lengths, first_id, 256, 2000):
        gradient: Parameters = {}
        back = np.zeros((*ids.shape, HIDDEN), np.float32)
        back[real] = _predict(p, states, tokens.classes[chosen], tokens.slots[chosen], gradient)[1]
        seen = _learn_back(p, ids, read, back.transpose(0, 2, 1), gradient)
        for name, g in gradient.items():
            rows = seen if name == "input" else slice(None)
            g /= np.float32(np.sqrt(len(chosen)))
            squares[name][rows] += g * g
            p[name][rows] -= RATE * g / np.sqrt(squares[name][rows] + np.float32(1e-6))


def score(p: Parameters, tokens: Tokens, lengths: np.ndarray, first_id: int) -> np.ndarray:
    """Natural log-probability of every token, given all before it in its text."""
    out = np.zeros(int(lengths.sum()))
    for chosen, _, _, states, _ in _steps(p, tokens, lengths, first_id, 512, 500):
        out[chosen] = _predict(p, states, tokens.classes[chosen], tokens.slots[chosen], None)[0]
    return out
