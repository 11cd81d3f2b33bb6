"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and labels every position with a language.
A document's probabilities are the mean over the positions of its letters.  Training runs here in
numpy, by backpropagation through time on words drawn from the counts of all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.llm import text

UNKNOWN = "und"
WINDOW = 32            # bytes read at once; longer words are read in several windows
DOCUMENTS_PER_LANGUAGE = 400
TEXT_WEIGHT = 1_000_000_000
DRAWN_WORDS = 200_000  # training examples, drawn from the words of all training documents
CACHED_WORDS = 150_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedReader:
    """One direction of the network: states (length, words, hidden) from byte codes (length, words)."""

    def __init__(self, hidden: int, random: np.random.Generator):
        self.w = random.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)      # bytes to gates
        self.u = random.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)
        self.b = np.zeros(3 * hidden, np.float32)

    def forward(self, codes: np.ndarray, inside: np.ndarray, keep: bool = False):
        h = self.u.shape[0]
        state = np.zeros((codes.shape[1], h), np.float32)
        states, saved = np.empty((*codes.shape, h), np.float32), []
        for t in range(len(codes)):
            x, g = self.w[codes[t]] + self.b, state @ self.u
            gates = _sigmoid(x[:, :2 * h] + g[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(x[:, 2 * h:] + reset * g[:, 2 * h:])
            new = fresh + update * (state - fresh)
            new *= inside[t][:, None]   # padding keeps the state at zero
            if keep:
                saved.append((state, update, reset, fresh, g[:, 2 * h:]))
            states[t] = state = new
        return states, saved

    def backward(self, codes, inside, saved, d_states) -> list[np.ndarray]:
        """Gradients of w, u and b from those of the states."""
        h = self.u.shape[0]
        dw, du, db = np.zeros_like(self.w), np.zeros_like(self.u), np.zeros_like(self.b)
        carried = np.zeros_like(d_states[0])
        for t in range(len(codes) - 1, -1, -1):
            state, update, reset, fresh, g = saved[t]
            d = (d_states[t] + carried) * inside[t][:, None]
            d_fresh = d * (1 - update) * (1 - fresh * fresh)
            d_update = d * (state - fresh) * update * (1 - update)
            d_reset = d_fresh * g * reset * (1 - reset)
            d_x = np.concatenate([d_update, d_reset, d_fresh], axis=1)
            d_g = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            np.add.at(dw, codes[t], d_x)
            du += state.T @ d_g
            db += d_x.sum(axis=0)
            carried = d * update + d_g @ self.u.T
        return [dw, du, db]


class ByteTagger:
    """Labels every byte of a word; ``labels`` are the languages learned."""

    def __init__(self, labels: list[str], hidden: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        self.labels = labels
        self.readers = [GatedReader(hidden, random), GatedReader(hidden, random)]
        self.out = random.normal(0, 0.3, (2 * hidden, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def _states(self, codes, inside, keep=False):
        ahead, a = self.readers[0].forward(codes, inside, keep)
        back, b = self.readers[1].forward(codes[::-1], inside[::-1], keep)
        return np.concatenate([ahead, back[::-1]], axis=2), a, b

    def positions(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Probabilities (length, words, labels) at every position."""
        scores = self._states(codes, inside)[0] @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def fit(self, words: list[bytes], labels: np.ndarray, weights: np.ndarray, steps: int = 350, batch: int = 384, rate: float = 0.01,
            seed: int = 11) -> None:
        """Adam on the cross-entropy of all positions; a word is drawn as often as its weight says."""
        random, shares = np.random.default_rng(seed), np.cumsum(weights)
        values = [self.out, self.bias, *(x for r in self.readers for x in (r.w, r.u, r.b))]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            chosen = np.searchsorted(shares, random.integers(shares[-1], size=batch), side="right")
            codes, inside = pack([words[i] for i in chosen])
            states, a, b = self._states(codes, inside, keep=True)
            scores = states @ self.out + self.bias
            scores = np.exp(scores - scores.max(axis=2, keepdims=True))
            d = scores / scores.sum(axis=2, keepdims=True)
            d[:, np.arange(batch), labels[chosen]] -= 1
            d *= inside[:, :, None] / inside.sum()
            d_states = d @ self.out.T
            h = d_states.shape[2] // 2
            slopes = [np.tensordot(states, d, ([0, 1], [0, 1])), d.sum(axis=(0, 1)),
                      *self.readers[0].backward(codes, inside, a, d_states[:, :, :h]),
                      *self.readers[1].backward(codes[::-1], inside[::-1], b, d_states[::-1, :, h:])]
            pace = rate * min(1, 3 * (1 - step / (steps + 1)))
            for v, g, m, s in zip(values, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)


def pack(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes (length, words), lower-cased and zero-padded, and which positions are inside."""
    lengths = np.array([len(w) for w in words])
    codes = np.zeros((lengths.max(), len(words)), np.uint8)
    inside = np.arange(len(codes))[:, None] < lengths
    codes.T[inside.T] = np.frombuffer(b"".join(words), np.uint8)
    return _LOWER[codes], inside.astype(np.float32)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of letters of at most ``WINDOW`` bytes, and each text's first span."""
    found = text.split_words(data, offsets, text.NOT_LETTERS)
    pieces = -(-(found.ends - found.starts) // WINDOW)
    first = np.concatenate([[0], np.cumsum(pieces)])
    number = np.arange(first[-1]) - np.repeat(first[:-1], pieces)
    starts = np.repeat(found.starts, pieces) + WINDOW * number
    return starts, np.minimum(starts + WINDOW, np.repeat(found.ends, pieces)), first[found.first]


class _Pooler:
    """Sums of position probabilities by word, computed once for each different word."""

    def __init__(self, model: ByteTagger):
        self.model, self.known = model, np.zeros(0, np.uint64)
        self.sums = np.zeros((0, len(model.labels)), np.float32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys, at, back = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known, self.sums = self.known[:0], self.sums[:0]
        new = np.flatnonzero(~np.isin(keys, self.known, assume_unique=True))
        if len(new):
            order = new[np.argsort((ends - starts)[at[new]], kind="stable")]  # words of like length together
            sums = np.empty((len(order), self.sums.shape[1]), np.float32)
            for k in range(0, len(order), 1024):
                words = [data[a:b].tobytes() for a, b in zip(starts[at[order[k:k + 1024]]], ends[at[order[k:k + 1024]]])]
                codes, inside = pack(words)
                sums[k:k + 1024] = (self.model.positions(codes, inside) * inside[:, :, None]).sum(axis=0)
            known = np.concatenate([self.known, keys[order]])
            sorted_ = np.argsort(known)
            self.known, self.sums = known[sorted_], np.concatenate([self.sums, sums])[sorted_]
        return self.sums[np.searchsorted(self.known, keys)][back]


def _weighed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of many texts by language (lang, word, weight); the weights of one text add up to about ``TEXT_WEIGHT``."""
    for batch in batches:
        for row, data, offsets in text.slices(batch.column(1)):
            starts, ends, first = windows(data, offsets)
            langs = batch.column(0).slice(row, len(offsets) - 1).dictionary_encode()
            counts = np.diff(first)
            lang = np.repeat(langs.indices.to_numpy(), counts)
            keys = text.span_hashes(data, starts, ends) + text.mixed(lang.astype(np.uint64))
            _, at, back = np.unique(keys, return_index=True, return_inverse=True)
            weights = np.bincount(back, np.repeat(TEXT_WEIGHT // np.maximum(counts, 1) + 1, counts), len(at)).astype(np.int64)
            words = [data[x:y].tobytes().lower() for x, y in zip(starts[at], ends[at])]
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[at])), pa.array(words, pa.binary()), pa.array(weights)],
                                             names=["lang", "word", "weight"])


def train(docs: DataFrame, usable: Column, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteTagger:
    """Learn the languages in ``lang`` from all ``usable`` rows of ``docs`` (doc_id, text, lang).

    Every text is read as a whole and counts the same, however long.  Languages have the same say from
    ``documents_per_language`` documents on.  The words of all texts are counted first; about ``DRAWN_WORDS`` training
    examples are then drawn from these counts, each word as often as its weight says.
    """
    labelled = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}   # one row per language
    share = F.lit(0.0)
    for lang, count in counts.items():
        say = min(count, documents_per_language) / sum(min(c, documents_per_language) for c in counts.values())
        share = F.when(F.col("lang") == F.lit(lang), F.lit(say / count)).otherwise(share)
    even = F.pmod(F.xxhash64("word", "lang"), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.mapInArrow(_weighed_words, "lang string, word binary, weight long").groupBy("lang", "word").agg(F.sum("weight").alias("weight")).select(
        "lang", "word", F.floor(F.col("weight") / TEXT_WEIGHT * share * DRAWN_WORDS + even).alias("copies")).filter("copies > 0").orderBy("word", "lang").collect()
    names = sorted({r["lang"] for r in rows}) or [UNKNOWN]
    model = ByteTagger(names)
    if len(names) > 1:
        model.fit([bytes(r["word"]) for r in rows], np.array([names.index(r["lang"]) for r in rows]), np.array([r["copies"] for r in rows]))
    return model


def _labelled(batch: pa.RecordBatch, text_at: int, letters_at: int, pooled: _Pooler) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of a batch with the place of each row's language in the labels (-1: none) and its score."""
    for row, data, offsets in text.slices(batch.column(text_at)):
        starts, ends, first = windows(data, offsets)
        each = pooled(data, starts, ends)
        sums = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0, dtype=np.float64)])
        share = sums[first[1:]] - sums[first[:-1]]
        total = share.sum(axis=1)
        part = batch.slice(row, len(share))
        lettered = part.column(letters_at).to_numpy(zero_copy_only=False).astype(bool) & (total > 0)
        yield part, np.where(lettered, share.argmax(axis=1), -1), np.where(lettered, share.max(axis=1) / np.maximum(total, 1e-9), 0.0)


HAS_LETTERS = r"\p{L}"


def predict(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is a learned language, or ``und`` with score 0 when the text is null or has no letter.
    ``score`` is the language's mean probability over all letters of the text.  Repeated rows are
    labelled one by one; other columns are ignored.
    """
    return _predictions(docs, model, "doc_id", "long")


def _predictions(docs: DataFrame, model: ByteTagger, kept: str, kind: str) -> DataFrame:
    """(``kept``, lang_pred, score) for every row of ``docs``, with the column ``kept`` cast to ``kind``."""
    names = [*model.labels, UNKNOWN]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooled = _Pooler(model)
        for batch in batches:
            for part, best, score in _labelled(batch, 1, 2, pooled):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([names[i] for i in best], pa.string()), pa.array(np.clip(score, 0, 1))],
                                                 names=[kept, "lang_pred", "score"])

    letters = F.coalesce(F.rlike("text", F.lit(HAS_LETTERS)), F.lit(False))
    return docs.select(F.col(kept).cast(kind), F.col("text").cast("string"), letters).mapInArrow(
        rows, f"{kept} {kind}, lang_pred string, score double")


def least_score(docs: DataFrame, model: ByteTagger, held_out: Column) -> float:
    """A score that texts in a learned language reach, from all labelled rows the model hasn't seen.

    Half way between the score of a pure guess and the lowest one among the held-out texts that are recognised rightly.
    """
    if len(model.labels) < 2:
        return 0.0
    labelled = docs.filter(held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    right = _predictions(labelled, model, "lang", "string").filter("lang_pred = lang")
    guess = 1 / len(model.labels)
    return (guess + (right.agg(F.min("score")).first()[0] or guess)) / 2


def drop_unknown(docs: DataFrame, model: ByteTagger, least_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` with a recognised language of at least ``least_score``, with all their columns.

    The texts stay where they are: nothing is shuffled.
    """
    at = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooled = _Pooler(model)
        for batch in batches:
            last = batch.num_columns - 1
            for part, best, score in _labelled(batch, at, last, pooled):
                yield part.select(range(last)).filter(pa.array((best >= 0) & (score >= least_score)))

    letters = F.coalesce(F.rlike("text", F.lit(HAS_LETTERS)), F.lit(False))
    return docs.select("*", letters).mapInArrow(rows, docs.schema)
