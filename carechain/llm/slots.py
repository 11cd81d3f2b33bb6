"""Bitmap membership filters in DataFrame form.

A filter is a table of 4 KB bitmaps, one per bucket of hash values.  Its size is bounded by
``max_bytes``, so it can be broadcast; a fuller filter only lets more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 32768  # bits of one bitmap, fixed by bitmap_construct_agg
DEFAULT_MAX_BYTES = 256 * 1024 * 1024


def bucket_count(rows: int, bits_per_row: int = 16, max_bytes: int = DEFAULT_MAX_BYTES) -> int:
    """Number of bitmaps for ``rows`` keys, within ``max_bytes``."""
    return max(1, min(-(-rows * bits_per_row // BITS), max_bytes * 8 // BITS))


def slot_columns(key: Column, buckets: int) -> list[Column]:
    """The bucket of a key and its two bit positions in the bucket's bitmap."""
    return [F.pmod(F.xxhash64(key), F.lit(buckets)).alias("slot_bucket"),
            F.pmod(F.xxhash64(key, F.lit(1)), F.lit(BITS)).alias("slot_a"),
            F.pmod(F.xxhash64(key, F.lit(2)), F.lit(BITS)).alias("slot_b")]


def build_filter(keys: DataFrame, key: Column, buckets: int, at_least: int = 1) -> DataFrame:
    """Bitmaps of the positions that ``at_least`` rows of ``keys`` set."""
    slots = keys.select(*slot_columns(key, buckets)).select(
        "slot_bucket", F.explode(F.array("slot_a", "slot_b")).alias("slot"))
    used = slots.groupBy("slot_bucket", "slot").count().filter(F.col("count") >= at_least)
    return used.groupBy("slot_bucket").agg(F.bitmap_construct_agg("slot").alias("slot_bits"))


def _bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("getbit", byte, F.pmod(position, F.lit(8)).cast("int")) == 1, F.lit(False))


def with_membership(rows: DataFrame, key: Column, slot_filter: DataFrame, buckets: int, name: str) -> DataFrame:
    """Add the boolean ``name``: True for every key in the filter and for a few others."""
    kept = [F.col(c) for c in rows.columns]
    return (rows.select(*kept, *slot_columns(key, buckets))
            .join(F.broadcast(slot_filter), "slot_bucket", "left")
            .select(*kept, (_bit(F.col("slot_bits"), F.col("slot_a"))
                            & _bit(F.col("slot_bits"), F.col("slot_b"))).alias(name)))
