"""Exact deduplication of texts with a two-pass membership filter.

The first pass marks the hash positions that more than one row sets.  The second pass tests every
row against that bounded filter: rows whose positions nobody else set are unique and pass straight
through, and only the possibly repeated ones are shuffled to find their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.llm import slots
from carechain.session import cut_lineage


def _digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", ""), 256)


def duplicate_groups(docs: DataFrame, max_filter_bytes: int = slots.DEFAULT_MAX_BYTES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of equal texts and whether it stays.

    Texts are equal when they match after deleting space, tab, line feed, vertical tab, form feed
    and carriage return.  The row with the longest original text stays, then the smallest doc_id.
    A null text counts as empty.  Rows that repeat a doc_id stand for the same document: each
    counts in ``group_size`` and shares the verdict.  An empty table gives no rows; other columns
    are ignored.
    """
    digests = cut_lineage(docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_code_points"), _digest(F.col("text")).alias("text_sha256")))

    key = F.col("text_sha256")
    buckets = slots.bucket_count(digests.count(), max_bytes=max_filter_bytes)
    repeated_slots = slots.build_filter(digests, key, buckets, at_least=2)
    tested = slots.with_membership(digests, key, repeated_slots, buckets, "maybe_repeated")

    unique = tested.filter(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    repeated = tested.filter("maybe_repeated").select("doc_id", "n_code_points", "text_sha256")
    # The extra join key keeps the aggregate's own partitioning from being reused, so that a large
    # group's rows can be split over tasks when they meet their result.
    part = F.xxhash64("text_sha256").alias("part")
    groups = repeated.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_code_points")).alias("rank"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count(F.lit(1)).alias("group_size")).select("*", part)
    grouped = repeated.select("doc_id", "text_sha256", part).join(groups, ["part", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256")
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of rows that repeat both doc_id and text, one stays.  Rows that share a doc_id but differ in text
    are judged one by one.  Rows without a doc_id all stay.
    """
    groups = duplicate_groups(docs)
    dropped = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("_known_id"), F.col("text_sha256").alias("_known_text"))
    repeated = cut_lineage(groups.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id", "text_sha256").count().filter("count > 1").select(
        F.col("doc_id").alias("_known_id"), F.col("text_sha256").alias("_known_text")))
    same = (F.col("doc_id") == F.col("_known_id")) & (_digest(F.col("text")) == F.col("_known_text"))
    if repeated.isEmpty():
        return docs.join(dropped, same, "left_anti")
    once = docs.join(repeated, same, "left_semi").withColumn("_known_text", _digest(F.col("text"))).dropDuplicates(["doc_id", "_known_text"])
    return docs.join(dropped.unionByName(repeated), same, "left_anti").unionByName(once.drop("_known_text"))
