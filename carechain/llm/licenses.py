"""Licence notices and identifier tags in texts, and how strictly they bind.

An automaton finds all notice phrases and tags of a text in one pass over its words.  What follows a tag is a
licence expression such as ``(MIT OR GPL-2.0-only) AND Apache-2.0``; it is evaluated with a stack of values and a
stack of operators.  Of alternatives the least strict licence counts, of joint terms the strictest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notice phrases by label, in words as they are compared: lower case, without punctuation.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "affero general public license": "agpl", "all rights reserved": "reserved", "bsd license": "bsd", "cc by": "cc-by", "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc0": "cc0",
    "creative commons attribution": "cc-by", "eclipse public license": "epl", "isc license": "isc",
    "lesser general public license": "lgpl", "mozilla public license": "mpl", "licensed under gpl": "gpl", "licensed under mit": "mit",
    "licensed under the gpl": "gpl", "licensed under the mit": "mit",
}
TAG_PHRASE = "spdx license identifier"
# How strictly a licence binds those who reuse a text: 0 not at all, 1 no reuse.
STRICTNESS = {
    "agpl": 0.9, "apache": 0.2, "bsd": 0.1, "cc-by": 0.2, "cc-by-nc": 0.8, "cc-by-nc-nd": 0.95, "cc-by-nc-sa": 0.9, "cc-by-nd": 0.9,
    "cc-by-sa": 0.6, "cc0": 0.05, "epl": 0.5, "gpl": 0.8, "isc": 0.1, "lgpl": 0.6, "mit": 0.1, "mpl": 0.5, "reserved": 1.0,
}
UNKNOWN_STRICTNESS = 0.7

_WORD = "0-9A-Za-z\x80-\U0010ffff"
_TAG = re.compile(f"(?<![{_WORD}])spdx[^{_WORD}]+license[^{_WORD}]+identifier(?![{_WORD}])[ \t:]*", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[^\S\r\n]*([()]|[0-9A-Za-z.+:-]+)")
# Letters in lower case; a space for everything in ASCII that is no letter or digit.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_GAPS = re.compile(b"  +")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """The family of a licence identifier: ``GPL-3.0-or-later`` is ``gpl``, ``CC-BY-NC-4.0`` is ``cc-by-nc``."""
    return re.split(r"-v?\d|-only$|-or-later$|\+$", identifier.lower())[0]


def _combined(operator: str, left: tuple[frozenset, float], right: tuple[frozenset, float]) -> tuple[frozenset, float]:
    if operator == "with":   # an exception frees from some of the terms
        return left[0], left[1] / 2
    pick = min if operator == "or" else max
    return left[0] | right[0], pick(left[1], right[1])


def evaluate(expression: str, start: int = 0) -> tuple[frozenset, float] | None:
    """(labels, strictness) of the licence expression at ``start``; what doesn't continue it is left out.

    ``with`` binds closest, then ``and``, then ``or``.  None if no identifier comes first.
    """
    values: list[tuple[frozenset, float]] = []
    operators: list[str] = []
    operand_next = True

    def reduce() -> None:
        right, left = values.pop(), values.pop()
        values.append(_combined(operators.pop(), left, right))

    while (token := _TOKEN.match(expression, start)) is not None:
        text, start = token[1].lower(), token.end()
        if operand_next:
            if text == "(":
                operators.append(text)
            elif text == ")" or text in PRECEDENCE:
                break
            else:
                label = label_of(text.rstrip(".:"))
                values.append((frozenset([label]), STRICTNESS.get(label, UNKNOWN_STRICTNESS)))
                operand_next = False
                if text[-1] in ".:":   # the sentence ends here
                    break
        elif text == ")":
            while operators and operators[-1] != "(":
                reduce()
            if not operators:
                break
            operators.pop()
        elif text in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[text]:
                reduce()
            operators.append(text)
            operand_next = True
        else:
            break
    while operand_next and operators:   # an operator without a right side says nothing
        operand_next = operators.pop() == "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            reduce()
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrases, base in ((MORE_PHRASES, False), (BASE_PHRASES, True), ({TAG_PHRASE: ""}, False)):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (len(phrase) + 1, label, base))
    found.make_automaton()
    return found


def scan(text: str) -> tuple[int, list[dict], float]:
    """(number of words, notices in order of their last word, strictness) of one text.

    A notice has a label, the number of its first word, and whether it is one of the base phrases.
    """
    words = _GAPS.sub(b" ", b" %b " % text.encode("utf-8", "replace").translate(_PLAIN))
    notices, strictness, tags, counted, word = [], 0.0, None, 0, -1
    for end, (length, label, base) in _automaton().iter(words.decode("latin-1")):
        start = end - length
        # Phrases that end later may start earlier, so spaces are counted forth or back.
        word += words.count(b" ", counted, start + 1) if start >= counted else -words.count(b" ", start + 1, counted)
        counted = start + 1
        if label:
            notices.append({"label": label, "word": word, "base": base})
            strictness = max(strictness, STRICTNESS[label])
            continue
        tags = tags or _TAG.finditer(text)
        tag = next(tags, None)
        stated = evaluate(text, tag.end()) if tag else None
        if stated:
            notices += [{"label": x, "word": word, "base": False} for x in sorted(stated[0])]
            strictness = max(strictness, stated[1])
    return words.count(b" ") - 1, notices, strictness


NOTICES = "array<struct<label: string, word: long, base: boolean>>"


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, notices, strictness) for every row of ``docs`` (doc_id, text).

    Words are runs of letters and digits, A-Z as a-z; characters outside ASCII count as letters.  ``notices`` has the
    label of every notice phrase and of every licence named after an identifier tag, with the number of the word where
    it starts (from 0).  ``strictness`` is that of the strictest statement, 0 without any.  A null text counts as
    empty.  Repeated rows are scanned one by one; an empty table gives no rows; other columns are ignored.
    """
    notice = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("base", pa.bool_())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], notice),
                pa.array([f[2] for f in found], pa.float64())], names=["doc_id", "n_words", "notices", "strictness"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id long, n_words long, notices {NOTICES}, strictness double")
