"""Word probabilities against a sum over every segmentation, and on very large counts."""

import math

import numpy as np
import pandas as pd
import pytest

from tabstat.llm.language import LanguageModel, WordTable, letter_pieces

PIECES = letter_pieces([b"th", b"the", b"he", b"en", b"then", "ß".encode(), b" and"])


def chance(word: bytes, column: np.ndarray) -> float:
    """All ways to cut the word, one by one."""
    if not word:
        return 1.0
    total = 0.0
    for size in range(1, min(7, len(word)) + 1):
        at = np.flatnonzero(PIECES == (size << 56 | int.from_bytes(word[:size], "big")))
        if len(at):
            total += column[at[0]] * chance(word[size:], column)
    return total


def test_words_sum_over_all_segmentations():
    counts = np.random.default_rng(1).integers(0, 50, (len(PIECES), 2)).astype(float)
    model, words = LanguageModel(PIECES, ["a", "b"], counts), ["then", "hethen", "andthe", "groß", "x"]
    table = WordTable(words)
    got = model.word_scores(table, pd.Index(PIECES))[table.word]
    want = [[math.log(chance(w.encode(), model.chances[:, i])) for i in range(2)] for w in words]
    assert got == pytest.approx(np.array(want))


@pytest.mark.parametrize("total", [0.0, 1e6, 1e12, 1e17])
def test_scores_stay_in_range(total):
    """A long word of letters that no language has, after any amount of text."""
    counts = np.zeros((len(PIECES), 2))
    counts[ord("a")], counts[ord("b"), 1] = total, 1.0
    model = LanguageModel(PIECES, ["a", "b"], counts)
    names, scores = model.predict(["語" * 40 + " zzzzzzzz", "a" * 500, "b" * 64, "?"], pd.Index(PIECES))
    assert names[-1] == "und" and all(0 <= s <= 1 for s in scores)
