"""Common beginnings of conversations, from Z-fast tries.

Every task builds a trie of the conversations it reads.  A node stands for a whole edge of turns without a
branch, and a hash table finds it by one of the edge's depths: the one divisible by the largest power of two.
That lets a binary search over these depths locate where a conversation leaves the trie, in as many lookups as
its length has bits.  At the end the edges are expanded to one row per depth, and rows of the same beginning
from different tasks are added up.  So a beginning that very many conversations share costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.llm.sources import materialise
from carechain.session import cut_lineage

HASH = 16                 # bytes that name a node: a hash of all turns up to it
TRIE_NODES = 100_000      # a task expands its trie and starts a new one beyond this size
WORD = r"[^\x20\x09-\x0D]+"


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge and its lower end: the turns from depth ``above`` + 1 to ``depth`` of ``path``."""

    __slots__ = ("path", "words", "above", "depth", "count", "lowest", "children")

    def __init__(self, path: bytes, words: list[int], above: int, depth: int):
        self.path, self.words, self.above, self.depth = path, words, above, depth
        self.count, self.lowest, self.children = 0, None, {}


def _prefix(path: bytes, depth: int) -> bytes:
    return path[(depth - 1) * HASH:depth * HASH] if depth else b""


class ZFastTrie:
    """A trie over paths, each given as the hashes of all its prefixes, one after the other."""

    def __init__(self):
        self.root = Node(b"", [], 0, 0)
        self.handles: dict[bytes, Node] = {}

    def _handle(self, node: Node) -> bytes:
        return _prefix(node.path, fattest(node.above, node.depth))

    def locate(self, path: bytes) -> tuple[Node, Node | None]:
        """The deepest node whose whole path begins ``path``, and the child whose edge ``path`` leaves, if any."""
        node, low, high = self.root, 0, len(path) // HASH
        while low < high:
            fat = fattest(low, high)
            found = self.handles.get(_prefix(path, fat))
            if found is None:
                high = fat - 1
            elif _prefix(path, found.depth) == _prefix(found.path, found.depth):
                node, low = found, found.depth
            else:   # the path leaves this edge, so it contains all of the node above
                high = found.above
        return node, node.children.get(_prefix(path, node.depth + 1))

    def insert(self, path: bytes, words: list[int], count: int, lowest: int) -> None:
        """Add ``count`` equal paths; ``lowest`` is the smallest id among them."""
        length = len(path) // HASH
        node, left = self.locate(path)
        if left is not None:   # split the edge where the paths part
            same, differs = node.depth + 1, min(length, left.depth) + 1
            while differs - same > 1:
                middle = (same + differs) // 2
                if _prefix(path, middle) == _prefix(left.path, middle):
                    same = middle
                else:
                    differs = middle
            del self.handles[self._handle(left)]
            upper = Node(left.path, left.words, node.depth, same)
            left.above = same
            node.children[_prefix(path, node.depth + 1)] = upper
            upper.children[_prefix(left.path, same + 1)] = left
            self.handles[self._handle(upper)], self.handles[self._handle(left)] = upper, left
            node = upper
        if length > node.depth:
            leaf = Node(path, words, node.depth, length)
            node.children[_prefix(path, node.depth + 1)] = leaf
            self.handles[self._handle(leaf)] = leaf
            node = leaf
        node.count += count
        node.lowest = lowest if node.lowest is None else min(node.lowest, lowest)

    def expanded(self) -> Iterator[tuple]:
        """(node, above, depth, words, count, lowest) for every depth of every edge.

        ``above`` holds the nodes 1, 2, 4, ... levels up.
        """
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):   # children first, so counts are complete
            for child in node.children.values():
                node.count += child.count
                node.lowest = child.lowest if node.lowest is None else min(node.lowest, child.lowest)
            for depth in range(node.above + 1, node.depth + 1) if node.depth else [0]:
                ups = [_prefix(node.path, depth - (1 << k)) or bytes(HASH) for k in range(depth.bit_length())]
                yield _prefix(node.path, depth) or bytes(HASH), b"".join(ups), depth, node.words[depth - 1] if depth else 0, node.count, node.lowest


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, words): the hashes of all beginnings of every conversation, and the words of its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.regexp_count(text, F.lit(WORD)).alias("words"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, path, words, last, done = None, bytearray(), [], b"", []

        def batch_of(done):
            return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int32())))],
                                              names=["conv_id", "path", "words"])

        for batch in batches:
            for conv_id, count, digest in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "words", "digest")]):
                if conv_id != current:
                    if current is not None:
                        done.append((current, bytes(path), words))
                    current, path, words, last = conv_id, bytearray(), [], b""
                if digest is not None:
                    last = hashlib.blake2b(last + digest, digest_size=HASH).digest()
                    path += last
                    words.append(count)
            if done:
                yield batch_of(done)
                done = []
        if current is not None:
            yield batch_of([(current, bytes(path), words)])

    ordered = rows.filter("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    return ordered.mapInArrow(chain, "conv_id long, path binary, words array<int>")


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expanded nodes of the tries over the paths read."""
    names = ["node", "ups", "depth", "words", "n", "conv_id"]
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def rows(trie):
        held = []
        for row in trie.expanded():
            held.append(row)
            if len(held) == 8192:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names=names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names=names)

    trie, used = ZFastTrie(), False
    for batch in batches:
        together: dict[bytes, list] = {}   # equal conversations of a batch are inserted at once
        for conv_id, path, words in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "path", "words")]):
            known = together.setdefault(path, [words, 0, conv_id])
            known[1], known[2] = known[1] + 1, min(known[2], conv_id)
        for path, (words, count, lowest) in together.items():
            trie.insert(path, words, count, lowest)
            used = True
        if len(trie.handles) > TRIE_NODES:
            yield from rows(trie)
            trie, used = ZFastTrie(), False
    if used:
        yield from rows(trie)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids at each node, written in decimal with commas between; ids come sorted by node and value."""
    current, state, done = None, None, []
    for batch in batches:
        for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != current:
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(str(conv_id).encode())
            else:
                state.update(b",%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
            done = []
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def conversation_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning (the first ``depth`` turns) of the conversations in ``turns``.

    ``turns`` has (conv_id, turn, role, text), ordered by turn, null first; turns are equal when role and text are,
    null counting as empty.  Repeated rows are turns of their own.  ``conversations`` may name ids (conv_id) that have
    no turns; they count for the root, the beginning without turns.  Rows without a conv_id are left out, other columns
    ignored, and no conversations give no rows.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256): the smallest
    conversation that starts so, and the one of the beginning a turn shorter (null for the root); how many start so;
    the beginnings a turn longer; those that nothing continues, here or further on; the words stored once instead of
    for every conversation, here and further on; and a digest of the ids that end here.
    """
    paths = materialise(_paths(turns, conversations), "conversation-paths")
    key = ["node", "ups", "depth", "words"]
    nodes = cut_lineage(paths.mapInArrow(_beginnings, "node binary, ups binary, depth long, words long, n long, conv_id long").groupBy(*key).agg(
        F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id")).withColumn("parent", F.expr(f"nullif(substring(ups, 1, {HASH}), X'')")))

    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    sums = nodes.join(children, "node", "left").select(
        "node", "ups", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    # Sums over the next 1, 2, 4, ... levels: each round adds those of the nodes that far below.
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for k in range(deepest.bit_length()):
        below = sums.filter(F.length("ups") > k * HASH).groupBy(F.expr(f"substring(ups, {k * HASH + 1}, {HASH})").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
        sums = cut_lineage(sums.join(below, "node", "left").select(
            "node", "ups", "n_children", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens")))

    last = F.when(F.length("path") > 0, F.expr(f"substring(path, -{HASH}, {HASH})")).otherwise(F.lit(bytes(HASH)))
    ends = paths.select(last.alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _id_digests, "node binary, ends_sha256 string")
    # The extra key lets the many children of one node be split over tasks.
    part = F.xxhash64("parent").alias("part")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).select("*", part)
    return (nodes.select("node", "conv_id", "depth", "n_convs", "parent", part).join(parents, ["part", "parent"], "left")
            .join(sums.drop("ups"), "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
