"""The network's windows and lanes against a plain word-by-word calculation."""

import numpy as np

from regionspark.llm import recurrent
from regionspark.llm.recurrent import CLASS_WORDS, HIDDEN, Tokens

INPUTS = 12


def made_up_texts(seed: int = 1):
    """Random words of three classes, the first with a softmax of its own, in texts of uneven length."""
    rng = np.random.default_rng(seed)
    lengths = np.array([1, 700, 3, 40, 33, 1, 900, 64])
    ids = rng.integers(0, INPUTS - 1, lengths.sum())
    return Tokens(ids, np.minimum(ids // 4, 2), np.where(ids < 4, ids, -1)), lengths


def parameters():
    p = recurrent.start(np.array([5.0, 3.0, 2.0]), np.ones((1, CLASS_WORDS)), INPUTS)
    rng = np.random.default_rng(2)
    return {name: (values + 0.3 * rng.standard_normal(values.shape)).astype(np.float32) for name, values in p.items()}


def word_by_word(p, tokens, lengths):
    """Log-probability of every word, one at a time."""
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    chance = lambda scores, chosen: scores[chosen] - np.log(np.exp(scores).sum())
    out, at = [], 0
    for length in lengths:
        state, read = np.zeros(HIDDEN), INPUTS - 1
        for i in range(at, at + length):
            drive, own = p["input"][read], state @ p["state"]
            keep, reset = sigmoid((drive + own)[:HIDDEN]), sigmoid((drive + own)[HIDDEN : 2 * HIDDEN])
            state = keep * state + (1 - keep) * np.tanh(drive[2 * HIDDEN :] + reset * own[2 * HIDDEN :])
            kind, slot = tokens.classes[i], tokens.slots[i]
            log = chance(state @ p["class"] + p["class_bias"], kind)
            out.append(log + (chance(state @ p["word"][kind] + p["word_bias"][kind], slot) if slot >= 0 else 0))
            read = tokens.ids[i]
        at += length
    return np.array(out)


def test_scores_carry_the_state_through_whole_texts():
    (tokens, lengths), p = made_up_texts(), parameters()
    np.testing.assert_allclose(recurrent.score(p, tokens, lengths, INPUTS - 1), word_by_word(p, tokens, lengths), atol=2e-4)


def test_gradients_match_differences():
    """Within one window the gradient is that of the summed loss."""
    p, ids = parameters(), np.array([3, 1, 7, 3, 9, 2, 0, 5])
    tokens, lengths = Tokens(ids, np.minimum(ids // 4, 2), np.where(ids < 4, ids, -1)), np.array([5, 3])
    before = {name: values.copy() for name, values in p.items()}
    squares = {name: np.full_like(values, 1e6) for name, values in p.items()}  # steps in proportion to the gradient
    recurrent.learn(p, squares, tokens, lengths, INPUTS - 1)
    for name, place in [("state", (2, 5)), ("state", (1, 20)), ("state", (4, 40)), ("input", (3, 3)), ("input", (3, 18)), ("input", (11, 45)), ("class", (3, 1)), ("word", (0, 2, 1))]:
        losses = []
        for step in (1e-3, -1e-3):
            moved = {n: v.astype(np.float64) for n, v in before.items()}
            moved[name][place] += step
            losses.append(-word_by_word(moved, tokens, lengths).sum())
        slope = (losses[0] - losses[1]) / 2e-3
        moved = float(before[name][place] - p[name][place]) * 1e3 * np.sqrt(len(ids)) / recurrent.RATE
        assert abs(moved - slope) < 0.02 + 0.05 * abs(slope), (name, place)
