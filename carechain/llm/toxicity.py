"""Toxicity scores from a factorization machine over hashed terms.

A text's features are its different words and word beginnings.  Besides a weight, every term has a
short vector; the products of all pairs of vectors let two terms mean more together than each alone,
such as an insult next to the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.llm import text
from carechain.llm.sampling import balanced

TERM_BITS = 20
BEGINNING = 6           # bytes of a word that are a term of their own
DOCUMENTS_PER_LABEL = 4000
LEAST_DOCUMENTS = 4     # terms of fewer training documents are left out
LEAST_DEVIATION = 3.0   # standard deviations between a term's share of toxic documents and that of all
PAIRED_TERMS = 500      # most terms kept for what they tell together with others
LEAST_GROWTH = 5.0      # standard deviations by which such a term's vector outgrows the usual one
TERM_BYTES = 64 << 20   # terms of one label's training documents that travel to the driver


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different terms of each text: (text number, term), sorted."""
    words = text.split_words(data, offsets, text.NOT_LETTERS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    long = words.ends - words.starts > BEGINNING
    whole = text.span_hashes(data, words.starts, words.ends)
    start = text.span_hashes(data, words.starts[long], words.starts[long] + BEGINNING) ^ np.uint64(0x5555)
    mask = np.uint64((1 << TERM_BITS) - 1)
    keys = np.unique(np.concatenate([row, row[long]]).astype(np.uint64) << np.uint64(TERM_BITS)
                     | np.concatenate([whole, start]) & mask)
    return (keys >> np.uint64(TERM_BITS)).astype(np.int64), (keys & mask).astype(np.int64)


def _sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum of ``values`` by row number, for sorted ``row``."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.searchsorted(row, np.arange(rows + 1))
    return total[ends[1:]] - total[ends[:-1]]


class FactorizationMachine:
    """A bias, and for each known term a weight and a vector."""

    def __init__(self, known: np.ndarray, factors: int = 4, seed: int = 5):
        self.known = known
        self.bias = 0.0
        self.table = np.random.default_rng(seed).normal(0, 0.02, (len(known) + 1, 1 + factors)).astype(np.float32)
        self.table[:, 0] = 0
        self.table[-1] = 0   # any other term

    def places(self, term: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, term)
        return np.where(np.append(self.known, -1)[at] == term, at, len(self.known))

    def raw(self, row: np.ndarray, place: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the summed vectors."""
        own = self.table[place]
        both = _sums(np.concatenate([own, own[:, 1:] ** 2], axis=1), row, rows)
        factors = own.shape[1] - 1
        summed = both[:, 1:1 + factors]
        return self.bias + both[:, 0] + 0.5 * (summed ** 2 - both[:, 1 + factors:]).sum(axis=1), summed

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 256,
            rate: float = 0.02, decay: float = 1e-4, seed: int = 3) -> None:
        """Adam on the logistic loss, in whole passes of at least ``steps`` batches."""
        random = np.random.default_rng(seed)
        first, second, step = np.zeros_like(self.table), np.zeros_like(self.table), 0
        places = [(p := self.places(t))[p < len(self.known)] for t in texts]
        while step < steps:
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                step += 1
                chosen = order[at:at + batch]
                place = np.concatenate([places[i] for i in chosen])
                row = np.repeat(np.arange(len(chosen)), [len(places[i]) for i in chosen])
                score, summed = self.raw(row, place, len(chosen))
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(chosen)
                slope = np.zeros_like(self.table)
                each = np.concatenate([error[row, None], error[row, None] * (summed[row] - self.table[place][:, 1:])], axis=1)
                for k in range(each.shape[1]):
                    slope[:, k] = np.bincount(place, each[:, k], len(slope))
                slope += decay * self.table
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                self.table -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
                self.table[-1] = 0
                self.bias -= 5 * rate * float(error.sum())


def telling_terms(texts: list[np.ndarray], labels: np.ndarray, together: bool) -> np.ndarray:
    """Terms that tell toxic from clean texts alone and, if asked for, ``together`` with another, sorted.

    Alone: clearly more or less frequent in toxic texts than chance explains.  Together: a short first fit over all frequent
    terms makes the vectors of such terms grow, however evenly each is spread; those that stand out stay, weighed by how often
    they occur.
    """
    term, place, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    toxic = np.bincount(place, np.repeat(labels, [len(t) for t in texts]), len(term))
    share = labels.mean()
    deviation = np.abs(toxic - count * share) / np.sqrt(count * max(share * (1 - share), 1e-9))
    frequent = count >= LEAST_DOCUMENTS
    alone = term[frequent & (deviation >= LEAST_DEVIATION)]
    if not together or not frequent.any():
        return alone
    first = FactorizationMachine(term[frequent])
    first.fit(texts, labels, steps=150)
    grown = np.linalg.norm(first.table[:-1, 1:], axis=1) * np.sqrt(count[frequent])
    grown -= np.median(grown)
    usual = 1.4826 * np.median(np.abs(grown))   # a standard deviation that outliers don't move
    best = np.argsort(-grown, kind="stable")[:PAIRED_TERMS]
    return np.union1d(alone, first.known[best[grown[best] > LEAST_GROWTH * usual]])


def fitted(texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """A machine for texts of both labels; terms that tell only together are used if that predicts unseen texts better.

    Every fifth text is set aside to find out; the machine returned has learned from all.
    """

    def fit(chosen: np.ndarray, together: bool) -> FactorizationMachine:
        some = [texts[i] for i in chosen]
        model = FactorizationMachine(telling_terms(some, labels[chosen], together))
        model.fit(some, labels[chosen])
        return model

    every = np.arange(len(texts))
    aside = every[every % 5 == 4]
    losses = []
    for together in (False, True):
        model = fit(every[every % 5 != 4], together)
        place = [(p := model.places(texts[i]))[p < len(model.known)] for i in aside]
        raw = model.raw(np.repeat(np.arange(len(aside)), [len(p) for p in place]), np.concatenate([np.zeros(0, np.int64), *place]), len(aside))[0]
        losses.append(np.logaddexp(0, np.where(labels[aside] == 1, -raw, raw)).sum())
    return fit(every, losses[1] < losses[0])


def train(docs: DataFrame, labels: DataFrame, usable: Column, documents_per_label: int = DOCUMENTS_PER_LABEL) -> FactorizationMachine:
    """Learn ``toxic`` (0 or 1) of ``labels`` (doc_id, toxic) from the texts of the ``usable`` rows.

    The sample is bounded: about ``documents_per_label`` documents of each label, whole texts, and no further ones once their
    terms fill ``TERM_BYTES``.  The bias is then set back from the sample's share of toxic documents to that of all labelled ones.
    """
    known = labels.filter(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = balanced(known, "toxic", documents_per_label)
    share = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text.slices(batch.column(1)):
                row, term = terms(data, offsets)
                parts = np.split(term.astype(np.int32), np.searchsorted(row, np.arange(1, len(offsets) - 1)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(parts)), pa.array([p.tobytes() for p in parts], pa.binary())],
                                                 names=["toxic", "terms"])

    # The sample is bounded, so it can be sent to the documents instead of moving texts.
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id").select(
        F.col("toxic").cast("int"), "text").mapInArrow(rows, "toxic int, terms binary")
    before = Window.partitionBy("toxic").orderBy(F.xxhash64("terms"), "terms").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("sent", F.coalesce(F.sum(F.length("terms")).over(before), F.lit(0))).filter(F.col("sent") < TERM_BYTES).orderBy(
        "toxic", "terms").collect()
    texts = [np.frombuffer(r["terms"], np.int32).astype(np.int64) for r in found]
    labels_ = np.array([r["toxic"] for r in found], np.float64)
    model = FactorizationMachine(np.zeros(0, np.int64))
    if len(set(labels_.tolist())) == 2:
        model = fitted(texts, labels_)
        model.bias += float(np.log(share[1] / share[0]) - np.log(labels_.mean() / (1 - labels_.mean())))
    elif len(labels_):
        model.bias = 6.0 if labels_[0] else -6.0
    return model


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    ``score`` runs from 0 to 1 and ``predicted`` is 1 from 0.5 on.  A null or empty text has no terms
    and gets the score of the bias.  Repeated rows are scored one by one; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text.slices(batch.column(1)):
                row, term = terms(data, offsets)
                place = model.places(term)
                seen = place < len(model.known)
                raw, _ = model.raw(row[seen], place[seen], len(offsets) - 1)
                value = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(value)), pa.array(value), pa.array((value >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id long, score double, predicted int")
