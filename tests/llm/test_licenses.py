"""Licence notices against a plain search over the words, and expressions worked out by hand."""

import random
import re

import pytest
from pyspark.sql import functions as F

from carechain.llm import licenses


@pytest.mark.parametrize("expression, labels, strictness", [
    ("MIT", {"mit"}, 0.1),
    ("MIT OR GPL-3.0-or-later", {"mit", "gpl"}, 0.1),
    ("MIT AND GPL-3.0-only", {"mit", "gpl"}, 0.8),
    ("MIT OR Apache-2.0 AND GPL-2.0+", {"mit", "apache", "gpl"}, 0.1),
    ("(MIT OR Apache-2.0) AND GPL-2.0", {"mit", "apache", "gpl"}, 0.8),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.4),
    ("((CC-BY-NC-4.0) or BSD-3-Clause) and", {"cc-by-nc", "bsd"}, 0.1),
    ("MIT) OR GPL-2.0", {"mit"}, 0.1),
    ("MIT or (", {"mit"}, 0.1),
    ("MIT\nOR GPL-2.0", {"mit"}, 0.1),
    ("MIT. and more prose", {"mit"}, 0.1),
])
def test_expressions(expression, labels, strictness):
    assert licenses.evaluate(expression) == (frozenset(labels), pytest.approx(strictness))


def test_no_expression():
    assert licenses.evaluate("") is licenses.evaluate("and MIT") is licenses.evaluate("((") is None


def _places(text):
    """Word count and places of the base phrases, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted((k, label) for phrase, label in licenses.BASE_PHRASES.items()
                              for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())


def test_notices_equal_a_plain_search(spark):
    # Made-up texts of the phrases' own words, in any order and with any signs between them.
    rng = random.Random(3)
    parts = ["MIT", "License", "license", "apache", "General", "public", "é", "emit", "lesser", "x1", "CC", "BY"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ", ", "\n", "", " ", "-", "\x7f"]) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " \n", "MIT License " * 50_000, "The Lesser General Public License", "SPDX-License-Identifier: MIT OR GPL-2.0\nfree"]
    rows = [(k, t, k) for k, t in enumerate(texts)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, label long")
    got = licenses.find_licenses(table).collect()
    assert len(got) == len(rows)
    for r in got:
        base = sorted((n["word"], n["label"]) for n in r["notices"] if n["base"])
        assert (r["n_words"], base) == _places(texts[r["doc_id"]] or "")
    last, lesser = [next(r for r in got if r["doc_id"] == len(texts) - k) for k in (1, 2)]
    assert {(n["label"], n["word"]) for n in last["notices"]} == {("mit", 0), ("gpl", 0)} and last["strictness"] == pytest.approx(0.1)
    assert {(n["label"], n["word"]) for n in lesser["notices"]} == {("lgpl", 1), ("gpl", 2)}
    assert licenses.find_licenses(table.filter(F.lit(False))).isEmpty()
