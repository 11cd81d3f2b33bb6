"""Exact top-k search over a bit-sliced index.

The index stores every attribute of a block of vectors as bitmaps, one for each binary digit of its
coarse value.  Scores of all the block's vectors are added up with bitmap arithmetic, digit by digit,
as lower bounds.  The best k by bound are picked from the most significant score bitmap downward, and
every vector that the rounding leaves in question is then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.session import cut_lineage

SCALE = 1024
BLOCK = 1024           # vectors of one index block
QUERIES = 1024         # queries answered together
VALUE_BITS = 6         # binary digits kept of an attribute
QUERY_BITS = 5         # binary digits kept of a query's attribute


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): components as floor(scale * x); vectors that are null or hold null or non-finite ones are left out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.filter(F.col("embedding").isNotNull()).select("vec_id", x.alias("x")).filter(finite).select(
        "vec_id", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


class BitSlicedBlock:
    """Bitmaps of one block of vectors (rows, attributes)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low = values.min(axis=0)
        self.shift = max(0, int((values.max(axis=0) - self.low).max()).bit_length() - VALUE_BITS)
        coarse = (values - self.low) >> self.shift
        self.words = -(-len(values) // 64)
        padded = np.zeros((VALUE_BITS, values.shape[1], self.words * 64), np.uint8)
        for bit in range(VALUE_BITS):
            padded[bit, :, :len(values)] = (coarse.T >> bit) & 1
        self.slices = np.packbits(padded, axis=2, bitorder="little").view(np.uint64)
        self.all = np.packbits(padded[0, 0] * 0 + (np.arange(self.words * 64) < len(values)), bitorder="little").view(np.uint64)

    def bounds(self, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, int]:
        """Score bitmaps (queries, words) from the least significant up, and each query's rounding error in their units.

        With q = s * (2^t * a + b) and v = low + 2^r * c + d, the bitmaps hold the sum of a * c, or of
        a * (max - c) where s is -1.  What b and d add lies within the error.
        """
        size = np.abs(queries)
        t = max(0, int(size.max()).bit_length() - QUERY_BITS)
        coarse, negative = size >> t, queries < 0
        total: list[np.ndarray] = []
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        flip = np.where(negative, full, np.uint64(0))
        for bit in range(QUERY_BITS):
            chosen = np.where((coarse >> bit) & 1, full, np.uint64(0))
            for k in np.flatnonzero(chosen.any(axis=0)):
                carry = None
                for place in range(VALUE_BITS):
                    add = (self.slices[place, k] ^ flip[:, k, None]) & chosen[:, k, None]
                    carry = self._add(total, bit + place, add, carry)
                place = bit + VALUE_BITS
                while carry is not None and carry.any():
                    carry = self._add(total, place, carry, None)
                    place += 1
        # Both parts of the error are at least 0 after moving the bound down by its least value.
        span = ((1 << VALUE_BITS) - 1 << self.shift) + (1 << self.shift) - 1
        lost = (size - (coarse << t)).sum(axis=1) * span + (coarse << t).sum(axis=1) * ((1 << self.shift) - 1)
        return total, -(-lost // (1 << (t + self.shift))) + 1, t

    @staticmethod
    def _add(total: list[np.ndarray], place: int, bits: np.ndarray, carry: np.ndarray | None) -> np.ndarray:
        """Add one bitmap, and a carry, to the sum at a binary place; returns the carry."""
        while len(total) <= place:
            total.append(np.zeros_like(bits))
        old = total[place]
        half = old ^ bits
        if carry is None:
            total[place] = half
            return old & bits
        total[place] = half ^ carry
        return (old & bits) | (half & carry)

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, rows that include its ``k`` best by exact score."""
        total, error, _ = self.bounds(queries)
        maybe = np.broadcast_to(self.all, (len(queries), self.words)).copy()
        sure = np.zeros_like(maybe)
        floor = np.zeros(len(queries), np.int64)   # the k-th highest bound
        for place in range(len(total) - 1, -1, -1):
            above = maybe & total[place]
            enough = (np.bitwise_count(sure | above).sum(axis=1) >= k)[:, None]
            sure = np.where(enough, sure, sure | above)
            maybe = np.where(enough, above, maybe & ~total[place])
            floor += enough[:, 0].astype(np.int64) << place
        return [np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little")) for rows in self._at_least(total, floor - error)]

    def _at_least(self, total: list[np.ndarray], least: np.ndarray) -> np.ndarray:
        """Bitmap of the rows whose score is at least ``least``, by query."""
        more, equal = np.zeros((len(least), self.words), np.uint64), np.broadcast_to(self.all, (len(least), self.words)).copy()
        least = np.maximum(least, 0)
        for place in range(len(total) - 1, -1, -1):
            digit = ((least >> place) & 1).astype(bool)[:, None]
            more = np.where(digit, more, more | equal & total[place])
            equal = np.where(digit, equal & total[place], equal & ~total[place])
        return more | equal

    def best(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, vector id, score) of each query's ``k`` best rows other than itself, scored exactly."""
        out = []
        for q, query_id, rows in zip(queries, query_ids, self.candidates(queries, k + 1)):
            rows = rows[ids[rows] != query_id]
            exact = self.values[rows] @ q
            order = np.lexsort((ids[rows], -exact))[:k]
            out.append((np.full(len(order), query_id), ids[rows][order], exact[order]))
        return tuple(np.concatenate(x) for x in zip(*out))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query its ``k`` best vectors by integer inner product.

    ``vectors`` has (vec_id, embedding).  Ties go to the smaller vec_id; a query is no candidate of its
    own; with fewer candidates all are returned.  Vectors of different lengths are never compared.
    Rows that repeat a vec_id with equal values count once.  Queries and vectors meet in blocks, each
    a bounded task; a block returns ``k`` rows for each query at most.
    """
    values = cut_lineage(quantised(vectors, scale).distinct().withColumn("width", F.size("v")))
    rows, asked = values.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, sets = max(1, -(-rows // BLOCK)), max(1, -(-asked // QUERIES))
    block, query_set = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(sets))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = values.select(block.cast("int").alias("block"), each(sets).alias("query_set"), "width", "vec_id", "v")
    queries = values.filter(is_query).select(each(blocks).alias("block"), query_set.cast("int").alias("query_set"), "width", "vec_id", "v")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        v = table.column("v").combine_chunks()
        return table.column("vec_id").to_numpy(), v.flatten().to_numpy().reshape(len(table), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right) and left.column("width")[0].as_py():
            (ids, v), (query_ids, q) = matrix(left), matrix(right)
            found = BitSlicedBlock(v).best(q, query_ids, ids, k)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    keys = ["block", "query_set", "width"]
    best = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
