"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of a key written as text, modulo ``divisor``: a split that never depends on the table's order."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def balanced(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if fewer), chosen by a hash of doc_id."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # one row per label
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_label / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return rows.filter(draw < share)
