"""Which sets to compare so that no similar pair is missed: a prefix filter over shingles.

All shingles have one order, rare ones first.  Two sets that are similar enough share a shingle among the
first few of each, so only sets that meet at such a shingle are compared.  Where very many meet, they are
dealt into blocks, and every block meets every other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.llm.components import components
from carechain.llm.sources import materialise
from carechain.session import cut_lineage

CELL_BITS = 20   # shingles are counted by their first bits; any order is right, a good one is faster


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur in ``sets``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            total += np.bincount(shingles >> np.uint32(32 - CELL_BITS), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    found = sets.select("shingles").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << CELL_BITS, dtype=np.int64)
    total[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return total


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, doc_id, component_id): the rarest shingles of every set, one of which any similar set shares."""
    frequency = _frequencies(sets)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = []
            for packed in batch.column(2).to_pylist():
                own = np.frombuffer(packed, np.uint32)
                order = np.lexsort((own, frequency[own >> np.uint32(32 - CELL_BITS)]))
                firsts.append(own[order[:len(own) + 1 + -percent * len(own) // 100]])
            if firsts:
                row = np.repeat(np.arange(len(firsts)), [len(f) for f in firsts])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(firsts).astype(np.int64)), batch.column(0).take(pa.array(row)),
                                                  batch.column(1).take(pa.array(row))], names=["shingle", "doc_id", "component_id"])

    return sets.select("doc_id", "component_id", "shingles").mapInArrow(rows, "shingle long, doc_id long, component_id long")


def _blocks(crowd: DataFrame, most: int) -> DataFrame:
    """Places of at most about ``most`` documents in which all of a family meet, but for those of one component.

    ``crowd`` has (doc_id, component_id, first); documents with a common ``first`` are one family.
    """
    family = components(crowd.select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))).select(
        F.col("id").alias("doc_id"), F.col("component_id").alias("family"))
    members = cut_lineage(crowd.select("doc_id", "component_id").distinct().join(family, "doc_id", "left").withColumn(
        "family", F.coalesce("family", "doc_id")))
    # A large component has blocks of its own, which need not meet each other.
    half = most // 2
    owners = members.groupBy("family", "component_id").agg(F.count(F.lit(1)).alias("n")).withColumn("large", F.col("n") >= half).withColumn(
        "owner", F.when(F.col("large"), F.col("component_id")).otherwise(0))
    pools = owners.groupBy("family", "large", "owner").agg(F.ceil(F.sum("n") / half).alias("n_blocks"))
    owned = owners.select("family", "component_id", "large", "owner").join(pools, ["family", "large", "owner"])
    name = F.xxhash64("family", "large", "owner", "block").alias("block")
    dealt = members.join(owned, ["family", "component_id"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks")).select(
        "doc_id", "component_id", name)
    blocks = cut_lineage(pools.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))).select(
        "family", "large", "owner", name))
    a, b = blocks.alias("a"), blocks.alias("b")
    meetings = a.join(b, F.col("a.family") == F.col("b.family")).filter(
        (F.col("a.block") <= F.col("b.block")) & ~(F.col("a.large") & F.col("b.large") & (F.col("a.owner") == F.col("b.owner"))))
    places = meetings.select(F.xxhash64("a.block", "b.block").alias("place"), F.explode(F.array_distinct(F.array("a.block", "b.block"))).alias("block"))
    return places.join(dealt, "block").select("place", "doc_id", "component_id")


def meeting_places(sets: DataFrame, percent: int, most: int) -> DataFrame:
    """(place, doc_id, component_id): every two similar sets of different components share a place.

    ``sets`` has (doc_id, component_id, shingles), the shingles as packed 32-bit values.  Sets are similar
    from a Jaccard similarity of ``percent`` on.  A place has at most about ``most`` documents.
    """
    rows = materialise(_prefixes(sets, percent), "prefixes")
    check = [F.sum(F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(1 << 32))).alias(f"check_{k}") for k in (1, 2)]
    shared = rows.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.min("component_id").alias("low"),
        F.max("component_id").alias("high"), *check).filter("low < high")
    # Shingles of the same documents ask for the same comparisons, so one of them is enough.
    shared = shared.groupBy("n", "first", "check_1", "check_2").agg(F.min("shingle").alias("shingle"))
    part = F.xxhash64("shingle").alias("part")
    met = cut_lineage(rows.select("*", part).join(shared.select("shingle", "n", "first", part), ["part", "shingle"]))
    few = met.filter(F.col("n") <= most).select(F.col("part").alias("place"), "doc_id", "component_id")
    crowd = met.filter(F.col("n") > most).select("doc_id", "component_id", "first")
    return few if crowd.isEmpty() else few.unionByName(_blocks(crowd, most))
