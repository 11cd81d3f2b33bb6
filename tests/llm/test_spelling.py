"""Spelling variants against a plain comparison of all words."""

import numpy as np
import pytest

from carechain.llm import spelling


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts, least_length, least_count):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if _one_apart(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("place_words", [2048, 7])
def test_forms_equal_brute_force(spark, place_words):
    # Made-up words of few letters, so that many are one letter apart, and two very long ones.
    random = np.random.default_rng(7)
    words = {"".join(random.choice(list("abéÿ"), random.integers(1, 9))) for _ in range(500)} | {"ab" * 4000, "ab" * 3999 + "b"}
    counts = {w: int(2 ** random.integers(0, 7)) for w in words}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 5
    got = spelling.variant_forms(spark.createDataFrame(rows, "word string"), 3, 2, place_words).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _expected(counts, 3, 2)


def test_runs_of_letters(spark):
    rows = [(1, "Don't ÉTÉ x2yĀz × ÷", "w"), (2, None, None), (3, "", "w")]
    got = spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()
    assert sorted(r["word"] for r in got) == sorted(["don", "t", "ÉtÉ", "x", "y", "z", "×", "÷"])


def test_no_words(spark):
    assert spelling.variant_forms(spark.createDataFrame([], "word string")).isEmpty()
