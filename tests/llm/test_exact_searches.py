"""The language model's probabilities and the edit distance of leaks, against searches of every possibility."""

from __future__ import annotations

import itertools
import random

import numpy as np

from sunvault.llm import language, leaks


def test_marginals_equal_the_sum_over_all_label_paths():
    rng = np.random.default_rng(3)
    for size, labels in ((1, 2), (4, 3), (7, 2), (6, 3)):
        scores, move = rng.random((size, labels)) + 0.05, rng.random((labels, labels)) + 0.05
        first = rng.random(size) < 0.3
        first[0] = True
        chance, moves, total = np.zeros((size, labels)), np.zeros((labels, labels)), 0.0
        for path in itertools.product(range(labels), repeat=size):
            steps = [(a, b) for a, b, new in zip(path, path[1:], first[1:]) if not new]
            weight = np.prod([scores[i, k] for i, k in enumerate(path)]) * np.prod([move[s] for s in steps])
            total += weight
            for i, k in enumerate(path):
                chance[i, k] += weight
            for s in steps:
                moves[s] += weight
        found, found_moves = language.marginals(scores, first, move)
        np.testing.assert_allclose(found, chance / total, rtol=1e-9)
        np.testing.assert_allclose(found_moves, moves / total, rtol=1e-9, atol=1e-12)


def least_edits(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edits to any beginning of ``text``, the shortest such beginning first."""
    row = list(range(len(item) + 1))
    best = (row[-1], 0)
    for j, b in enumerate(text, 1):
        new = [j]
        for i, a in enumerate(item, 1):
            new.append(min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (a != b)))
        row = new
        best = min(best, (row[-1], j))
    return best


def test_edit_distance_equals_the_full_table():
    draw = random.Random(9)
    for size in [1, 5, 20, 64, 65, 130] * 12:
        item = bytes(draw.choices(b"abc ", k=size))
        text = bytearray(item)
        for _ in range(draw.randrange(1 + size // 10)):
            at = draw.randrange(len(text) + 1)
            text[at : at + draw.randrange(2)] = bytes(draw.choices(b"abc", k=draw.randrange(2)))
        text += bytes(draw.choices(b"abc ", k=5))
        most = size // 10 + 1
        expected, found = least_edits(item, bytes(text)), leaks.edit_distance(item, bytes(text), most)
        assert found == expected if expected[0] <= most else found[0] > most
