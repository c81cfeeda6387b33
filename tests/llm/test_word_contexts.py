"""Gains of word pairs keep probabilities whole and find words that follow each other."""

import collections

import numpy as np
import pytest

from wxstar.llm import word_contexts as C


def test_gains_keep_the_sum_of_probabilities():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 8, 5000)
    words[1::2] = (words[::2] + 1) % 8  # every second word follows from the one before
    common = 5
    classes = np.minimum(words, common)
    row = np.repeat(np.arange(50), 100)
    keys, counts = np.unique(C.pairs(classes, row, common), return_counts=True)
    mass, texts = 5000 + 50 + 9, 50
    gains = C.gains(keys, counts, common, mass, texts).reshape(common + 1, common + 1)
    times = collections.Counter(classes.tolist())
    share = np.array([times[k] / mass for k in range(common)])
    share = np.append(share, 1 - texts / mass - share.sum())
    assert gains @ share == pytest.approx(np.full(common + 1, 1 - texts / mass), rel=1e-5)
    assert gains[0, 1] > 2 > 1 > gains[0, 3]


def test_a_text_starts_without_a_word_before():
    row = np.array([0, 0, 2, 2])
    assert C.pairs(np.array([1, 0, 1, 2]), row, 2).tolist() == [2 * 3 + 1, 1 * 3 + 0, 2 * 3 + 1, 1 * 3 + 2]


def test_no_training_text_gives_no_gain():
    none = np.zeros(0, np.uint64)
    assert C.gains(none, none, 0, 0, 0).tolist() == [1.0]
    assert C.classes(none, np.array([5, 7], np.uint64)).tolist() == [0, 0]
