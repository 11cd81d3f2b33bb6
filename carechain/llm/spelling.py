"""Spelling variants: words one letter apart, grouped under the most common spelling.

Two words that differ by one letter share either their first or their last half.  Words are therefore
dealt to places by both halves, and each place is searched with a bit-sliced index: for every position and
letter one bitset over the words of the place.  All words walk through the index at once.  After each letter,
bitsets hold the words that agree so far, and those that agree but for one letter replaced, added or missing;
an added or missing letter shifts the positions looked up from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
PLACE_WORDS = 2048        # most words of one place on each side of a comparison
TILE_CELLS = 1 << 15      # letters searched at once
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in the texts of ``docs``, A-Z as a-z; null has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def _bits(rows: np.ndarray) -> np.ndarray:
    """Boolean rows as rows of 64-bit words."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    out = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    out[..., :packed.shape[-1]] = packed
    return out.view(np.uint64)


def near_words(letters: np.ndarray, lengths: np.ndarray, half: np.ndarray, by_end: np.ndarray, place: np.ndarray,
               asks: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j): word ``i`` asks, word ``j`` is held at the same place and is one letter away.

    ``letters`` has a row per word, filled up with zeros.  ``half`` is the length of the half that the words of
    a place share, at their end where ``by_end`` is set.  A pair that shares several places is found at one.
    """
    _, coded = np.unique(letters, return_inverse=True)
    coded = coded.reshape(letters.shape)
    own, other = np.flatnonzero(asks), np.flatnonzero(held)
    own = own[np.argsort(-lengths[own], kind="stable")]
    width, kinds = letters.shape[1], int(coded.max()) + 1
    index = np.zeros((width + 2, kinds, -(-len(other) // 64)), np.uint64)   # by position + 1, letter
    for p in range(width):
        index[p + 1] = _bits((coded[other, p][None, :] == np.arange(kinds)[:, None]) & (lengths[other] > p))
    longer_than = _bits(lengths[other][None, :] > np.arange(width + 1)[:, None])
    of_length = _bits(lengths[other][None, :] == np.arange(width + 3)[:, None] - 1)   # by length + 1
    places, at = np.unique(place, return_inverse=True)
    same = _bits(at[other][None, :] == np.arange(len(places))[:, None])[at[own]]

    query, size, shared = coded[own], lengths[own], half[own]
    found = np.zeros_like(same)
    agree = same
    swapped, added, missing = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
    seen = np.zeros_like(same)    # words that share the first half as well: found at that place
    for i in range(width + 1):
        done = int(np.searchsorted(-size, -i, side="right"))   # queries of at least i letters
        agree, swapped, added, missing = agree[:done], swapped[:done], added[:done], missing[:done]
        first = np.flatnonzero((shared[:done] == i) & by_end[own[:done]])
        seen[first] = agree[first]
        going = int(np.searchsorted(-size, -i, side="left"))   # those with a letter left
        last = slice(going, done)
        found[last] = (swapped[last] & of_length[i + 1]) | ((added[last] | agree[last]) & of_length[i + 2]) | (missing[last] & of_length[i])
        if not going:
            break
        letter = query[:going, i]
        before, here, after = index[i][letter], index[i + 1][letter], index[i + 2][letter]
        agree, swapped, added, missing = agree[:going], swapped[:going], added[:going], missing[:going]
        swapped = (swapped & here) | (agree & ~here & longer_than[i])
        added = (added | agree) & after
        missing = (missing & before) | agree
        agree = agree & here
    found &= ~seen
    # Two words that are both too long for this half share a longer one.
    long = np.flatnonzero(size == 2 * shared + 2)
    found[long] &= ~of_length[size[long] + 1]
    rows, words = np.nonzero(found)
    bits = np.unpackbits(found[rows, words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, bit = np.nonzero(bits)
    return own[rows[pair]], other[words[pair] * 64 + bit]


def _places(words: DataFrame, most: int) -> DataFrame:
    """(half, place, by_end, word, n, asks, held): where words that may be one letter apart meet.

    At a place of more than ``most`` words, these are dealt into blocks, and each two blocks meet at a place of their own.
    """
    halves = words.select("word", "n", F.explode(F.expr("array_distinct(array(int(length(word) div 2), int((length(word) - 1) div 2)))")).alias("half"))
    keyed = halves.select("*", F.posexplode(F.array(F.expr("left(word, half)"), F.expr("right(word, half)")))).select(
        "half", (F.col("pos") == 1).alias("by_end"), F.xxhash64("half", "pos", "col").alias("key"), "word", "n")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = keyed.join(sizes, "key").withColumn("blocks", F.ceil(F.col("size") / most).cast("int"))
    mine = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    meetings = F.flatten(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.when(
        b == mine, F.array(F.struct(mine.alias("a"), mine.alias("b"), F.lit(True).alias("asks"), F.lit(True).alias("held")))).otherwise(F.array(
            F.struct(mine.alias("a"), b.alias("b"), F.lit(True).alias("asks"), F.lit(False).alias("held")),
            F.struct(b.alias("a"), mine.alias("b"), F.lit(False).alias("asks"), F.lit(True).alias("held"))))))
    return met.select("half", "by_end", "key", "word", "n", F.explode(meetings).alias("m")).select(
        "half", F.xxhash64("key", "m.a", "m.b").alias("place"), "by_end", "word", "n", "m.asks", "m.held")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and tile: how many words are near, and the most frequent of them."""

    def tile(half, place, by_end, word, n, asks, held):
        lengths = np.array([len(w) for w in word])
        letters = np.array(word, dtype=f"U{lengths.max()}")
        order = np.argsort(letters)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        a, b = near_words(letters.view(np.uint32).reshape(len(word), -1), lengths, half, by_end, place, asks, held)
        if not len(a):
            return
        best = np.lexsort((rank[b], -n[b], a))
        a, b = a[best], b[best]
        starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        yield pa.RecordBatch.from_arrays([
            pa.array([word[i] for i in a[starts]], pa.string()), pa.array(np.diff(np.append(starts, len(a)))),
            pa.array(n[b[starts]]), pa.array([word[i] for i in b[starts]], pa.string())], names=["word", "n_near", "form_n", "form"])

    rest = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(c) for c in ("half", "place", "by_end", "word", "n", "asks", "held")]
        rows = [c.to_pylist() if k == 3 else c.to_numpy(zero_copy_only=False) for k, c in enumerate(columns)]
        if rest is not None:
            rows = [r + x if isinstance(r, list) else np.concatenate([r, x]) for r, x in zip(rest, rows)]
        edges = np.append(np.flatnonzero(np.diff(rows[1])) + 1, len(rows[1]))
        at = 0
        for k, edge in enumerate(edges[:-1]):
            # The words of a tile have about the same length: they are sorted by their halves.
            if edge > at and (edges[k + 1] - at) * (2 * int(rows[0][edge]) + 2) > TILE_CELLS:
                yield from tile(*[r[at:edge] for r in rows])
                at = edge
        rest = [r[at:] for r in rows]
    if rest is not None:
        yield from tile(*rest)


def variant_forms(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, place_words: int = PLACE_WORDS) -> DataFrame:
    """Group the spellings in ``words``, which has a row with a ``word`` for every occurrence.

    Counts distinct words of at least ``least_length`` code points that occur ``least_count`` times or
    more.  Two are near when one letter replaced, added or removed turns one into the other.  Returns (word, form,
    root, n, n_near, form_n): the occurrences, the number of near words, and the most frequent near word with its
    occurrences if that is at least twice as frequent, the first in code-point order on ties.  ``root`` is where
    following the forms ends, the word itself if it has none.  Null words are left out; an empty table gives no
    rows; other columns are ignored.
    """
    known = cut_lineage(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(
        (F.col("n") >= least_count) & (F.length("word") >= least_length)))
    placed = _places(known, place_words).repartition("place").sortWithinPartitions("half", "place")
    near = placed.mapInArrow(_search, "word string, n_near long, form_n long, form string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    chosen = F.col("best.rank") <= -2 * F.col("n")
    forms = cut_lineage(known.join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.rank")).alias("form_n")))
    # Frequencies double from form to form, so chains are short; every round halves what is left of them.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
