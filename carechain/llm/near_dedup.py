"""Near-duplicate documents with an LSH forest over word shingles.

Every document gets several MinHash sequences.  Each sequence orders all documents, so documents
with a long common prefix of hash values lie next to each other.  A sweep over each sorted order cuts
it into neighbourhoods: documents that share the shortest useful prefix, or a longer one where many
do.  Within a neighbourhood, documents are linked after comparing their full shingle sets.

A first round uses a few orders.  Neighbourhoods that are one component by then are left out of the
second round, which looks through all the other orders.

Where more documents share a prefix than can be compared at once, or a sweep ends within them, the
forest alone could miss a link.  These documents go through an exact join as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.llm import prefix_filter, slots, text
from carechain.llm.components import components
from carechain.llm.sources import materialise
from carechain.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
ORDERS = 24           # sorted signature orders
FIRST_ORDERS = 4      # orders of the first round
DEPTH = 10            # hash values an order sorts by, two bytes each
LEAST_DEPTH = 5       # common values that make two documents neighbours
NEIGHBOURHOOD = 512   # most documents compared with each other at once

_random = np.random.default_rng(19970611)
_FACTORS = (_random.integers(1 << 32, size=(ORDERS * DEPTH, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _random.integers(1 << 32, size=(ORDERS * DEPTH, 1), dtype=np.uint64).astype(np.uint32)
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def _shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of ``words`` words; of the whole sequence when it is shorter."""
    n = max(1, len(hashes) - words + 1) if len(hashes) else 0
    length = min(words, len(hashes))
    out = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        out = out * _FOLD + hashes[k:k + n]
    return np.unique(text.mixed(out))


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values of a shingle set, two bytes for each of ``ORDERS * DEPTH`` functions."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(shingles), 512):
        np.minimum(low, (shingles[None, at:at + 512] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16).tobytes()


SHINGLED = "doc_id long, n_shingles long, set_key binary, signature binary, shingles binary"


def shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """Shingle count, set digest, signature and packed shingle hashes of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text.slices(batch.column(1)):
                found = text.split_words(data, offsets)
                hashes = text.span_hashes(found.data, found.starts, found.ends)
                sets = [_shingles(hashes[a:b], words) for a, b in zip(found.first[:-1], found.first[1:])]
                packed = [np.unique((s >> np.uint64(32)).astype(np.uint32)) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(p) if len(p) else None for p in packed], pa.binary()),
                    pa.array([p.tobytes() for p in packed], pa.binary())],
                    names=["doc_id", "n_shingles", "set_key", "signature", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, SHINGLED)


def _cut(keys: np.ndarray, low: int, high: int, depth: int) -> list[tuple[int, int]]:
    """Cut sorted rows ``low`` to ``high``, equal in their first ``depth`` values, into neighbourhoods.

    A region with too many rows is cut where the next value changes; small neighbours are then put
    together again, so that a document left alone at the deeper level keeps its nearest ones.
    """
    if high - low <= NEIGHBOURHOOD:
        return [(low, high)]
    if depth == keys.shape[1]:
        return [(at, min(at + NEIGHBOURHOOD, high)) for at in range(low, high, NEIGHBOURHOOD)]
    edges = [low, *(low + 1 + np.flatnonzero(keys[low + 1:high, depth] != keys[low:high - 1, depth])).tolist(), high]
    out: list[tuple[int, int]] = []
    for a, b in zip(edges[:-1], edges[1:]):
        for piece in _cut(keys, a, b, depth + 1):
            if out and piece[1] - out[-1][0] <= NEIGHBOURHOOD:
                out[-1] = (out[-1][0], piece[1])
            else:
                out.append(piece)
    return out


PLACED = ["place", "doc_id", "component_id"]


def neighbourhoods(signed: DataFrame, orders: range) -> DataFrame:
    """(place, doc_id, component_id): the documents to compare, from a sweep over each of the sorted ``orders``.

    ``signed`` has (doc_id, component_id, signature).  A neighbourhood of one component is left out.
    Documents whose region was cut, so that not all of it is compared, come once more with a null place.
    """
    width = 2 * DEPTH
    order = F.explode(F.sequence(F.lit(orders.start), F.lit(orders.stop - 1))).alias("order")
    placed = signed.select("doc_id", "component_id", "signature", order).select(
        "order", F.expr(f"substring(signature, order * {width} + 1, {width})").alias("key"), "doc_id", "component_id")
    # Sorting by doc_id last splits equal signatures over several ranges as well.
    ranged = placed.repartitionByRange("order", "key", "doc_id").sortWithinPartitions("order", "key", "doc_id").select(
        "*", F.spark_partition_id().alias("range_no"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, begun = 0, None, True   # begun: the first region held may have earlier rows elsewhere

        def emit(order, keys, ids, parts, done):
            """Neighbourhoods of the rows held; unless ``done``, the last region stays for later."""
            nonlocal place, begun
            same = (keys[1:, :LEAST_DEPTH] == keys[:-1, :LEAST_DEPTH]).all(axis=1) & (order[1:] == order[:-1])
            edges = [0, *(np.flatnonzero(~same) + 1).tolist(), len(ids)]
            keep = len(ids) if done or len(ids) - edges[-2] > 8 * NEIGHBOURHOOD else edges[-2]
            places, members, of, cut = [], [], [], []
            for a, b in zip(edges[:-1], edges[1:]):
                if b > keep:
                    continue
                open_ended = (begun and a == 0) or b == len(ids)
                if open_ended or (b - a > NEIGHBOURHOOD and (parts[a:b] != parts[a]).any()):
                    cut.append(np.arange(a, b))
                if b - a < 2:
                    continue
                pieces = _cut(keys, a, b, LEAST_DEPTH)
                for low, high in pieces:
                    low = max(a, low - 1)  # one shared document keeps the pieces of a region connected
                    if high - low > 1 and (parts[low:high] != parts[low]).any():
                        places.append(np.full(high - low, place))
                        members.append(ids[low:high])
                        of.append(parts[low:high])
                        place += 1
            if keep:
                begun = keep == len(ids)
            found = []
            if places:
                found.append(pa.RecordBatch.from_arrays([pa.array(np.concatenate(places) + base), pa.array(np.concatenate(members)),
                                                         pa.array(np.concatenate(of))], names=PLACED))
            if cut:
                rows = np.concatenate(cut)
                found.append(pa.RecordBatch.from_arrays([pa.nulls(len(rows), pa.int64()), pa.array(ids[rows]), pa.array(parts[rows])], names=PLACED))
            return keep, found

        base = 0
        for batch in batches:
            if not len(batch):
                continue
            base = int(batch.column(4)[0].as_py()) << 40
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, DEPTH)
            rows = [batch.column(0).to_numpy(), keys, batch.column(2).to_numpy(), batch.column(3).to_numpy()]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            keep, found = emit(*held, done=False)
            held = [x[keep:] for x in held]
            yield from found
        if held is not None and len(held[0]):
            _, found = emit(*held, done=True)
            yield from found

    return ranged.mapInArrow(sweep, "place long, doc_id long, component_id long")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (a, b) that connect all documents whose sets are similar enough, at most one per document.

    ``group`` has the component that each document is known to be in.

    A document is compared with the others at once: its intersection sizes are sums over a mask.
    Comparisons within a component already found are skipped, as they cannot connect anything new.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    group = group.copy()
    mask = np.zeros(terms.max() + 1, dtype=np.int64)
    links = []
    for i in range(len(ids) - 1):
        if (group[i:] == group[i]).all():
            break
        own = terms[starts[i]:starts[i] + sizes[i]]
        rest = starts[i + 1]
        mask[own] = 1
        common = np.add.reduceat(mask[terms[rest:]], starts[i + 1:] - rest)
        mask[own] = 0
        for j in np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:] - common)) + i + 1:
            if group[i] != group[j]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _sets(wanted: DataFrame, shingled: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the ``wanted`` documents and a few others."""
    buckets = slots.bucket_count(wanted.count())
    members = slots.with_membership(shingled.select("doc_id", "shingles"), F.col("doc_id"),
                                    slots.build_filter(wanted, F.col("doc_id"), buckets), buckets, "wanted")
    return members.filter("wanted").select("doc_id", "shingles")


def _links(places: DataFrame, shingled: DataFrame, percent: int) -> DataFrame:
    """Compare the full shingle sets within each of the stored ``places``: (src, dst) per link."""
    places = places.filter("place IS NOT NULL")
    sets = _sets(places.select("doc_id").distinct(), shingled)

    def compare(table: pa.Table) -> pa.Table:
        ids, group = table.column("doc_id").to_numpy(), table.column("component_id").to_numpy()
        # The largest component comes last: once only its documents are left, nothing new can be found.
        _, place, size = np.unique(group, return_inverse=True, return_counts=True)
        order = np.lexsort((ids, place, size[place]))
        packed = table.column("shingles").to_pylist()
        links = link_sets(ids[order], [np.frombuffer(packed[i], np.uint32) for i in order], group[order], percent)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return places.join(sets, "doc_id").groupBy("place").applyInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Words are runs without white space, A-Z counting as a-z.  Documents are linked when their sets of
    ``words``-word shingles have a Jaccard similarity of at least ``percent``; a shorter text is one
    shingle, and a text without words (or null) has none and is linked with nothing.
    ``component_id`` is the smallest doc_id reachable over links; only that document is kept.
    Equal sets are one class, represented by its smallest doc_id, so copies are never compared.
    Repeated rows share their result; an empty table gives no rows; other columns are ignored.
    """
    shingled = materialise(shingle_table(docs, words), "shingled")
    part = F.xxhash64("set_key").alias("part")
    classes = cut_lineage(shingled.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    alone = classes.select("doc_id", F.col("doc_id").alias("component_id"), "signature")

    def labelled(links: DataFrame) -> DataFrame:
        return classes.join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"), "signature")

    first_places = cut_lineage(neighbourhoods(alone, range(FIRST_ORDERS)))
    links = cut_lineage(_links(first_places, shingled, percent))
    places = cut_lineage(neighbourhoods(labelled(links), range(FIRST_ORDERS, ORDERS)))
    links = cut_lineage(links.unionByName(_links(places, shingled, percent)))
    cut = cut_lineage(first_places.unionByName(places).filter("place IS NULL").select("doc_id").distinct())
    if not cut.isEmpty():
        crowded = labelled(links).join(cut, "doc_id").select("doc_id", "component_id").join(_sets(cut, shingled), "doc_id")
        exact = cut_lineage(prefix_filter.meeting_places(crowded, percent, NEIGHBOURHOOD))
        links = links.unionByName(_links(exact, shingled, percent))
    found = components(links)

    class_component = classes.select("set_key", "doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component_id", "doc_id").alias("component_id"), part)
    component = F.coalesce("component_id", "doc_id")
    return shingled.select("doc_id", "n_shingles", "set_key", part).join(class_component, ["part", "set_key"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay, one for each group, with all their columns.

    Rows are told apart by doc_id and text together: rows that share an id but not their text are
    judged one by one, and rows without an id take part like any other.  Rows that repeat both share
    their verdict.
    """
    row = F.xxhash64("doc_id", "text")
    judged = near_duplicates(docs.select(row.alias("doc_id"), "text"), words, percent)
    return docs.join(judged.filter(~F.col("kept")).select(F.col("doc_id").alias("_row")), row == F.col("_row"), "left_anti")
