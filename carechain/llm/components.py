"""Connected components of a graph: in one task while its links fit there, else by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.session import cut_lineage

LOCAL_LINKS = 1 << 18   # links that one task may join: some 50 MB, under a second


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links read, each id pointing to a smaller one until the smallest is found."""
    toward: dict[int, int] = {}

    def lowest(x: int) -> int:
        while (y := toward.setdefault(x, x)) != x:
            toward[x] = toward[y]
            x = y
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = lowest(a), lowest(b)
            toward[max(a, b)] = min(a, b)
    found = [(x, low) for x in list(toward) if (low := lowest(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["id", "component_id"])


def _toward(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Join each edge with the lowest neighbour of its source; a hub's edges may be split over tasks."""
    part = F.xxhash64("src").alias("part")
    return edges.select("*", part).join(lowest.select("*", part), ["part", "src"]).drop("part")


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (src > dst)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    wide = _toward(both, lowest).filter(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("low").alias("dst")).filter("src != dst").distinct()
    wide = cut_lineage(wide)
    lowest = wide.groupBy("src").agg(F.min("dst").alias("low"))
    moved = _toward(wide, lowest).filter(F.col("dst") > F.col("low")).select(
        F.col("dst").alias("src"), F.col("low").alias("dst"))
    return cut_lineage(moved.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct())


def components(edges: DataFrame, local_links: int = LOCAL_LINKS) -> DataFrame:
    """(id, component_id) for every id that ``edges`` (src, dst) links to a smaller one.

    ``component_id`` is the smallest id reachable.  Ids that are not returned are their own
    component.  Edges may point either way, repeat and link an id with itself.  Beyond ``local_links``
    different edges the work is spread over all tasks, in rounds whose number grows with the logarithm of the
    longest path.
    """
    current = cut_lineage(edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    if current.count() <= local_links:
        return cut_lineage(current.coalesce(1).mapInArrow(_joined, "id long, component_id long"))
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("src", "dst"), F.lit(1 << 31)))).first()
        if tuple(seen) == state or not seen[0]:
            return current.select(F.col("src").alias("id"), F.col("dst").alias("component_id"))
        state = tuple(seen)
        current = _contract(current)
