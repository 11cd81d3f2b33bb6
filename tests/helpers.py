"""Comparison helpers: Spark results against DuckDB SQL or plain Python models."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(r) for r in duck(folder).execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    return Counter(left) == Counter(right)


def diff(left: list[tuple], right: list[tuple], n: int = 5):
    a, b = Counter(left), Counter(right)
    return list((a - b).items())[:n], list((b - a).items())[:n]


def make_snapshot(spark, **rows):
    """A snapshot built from small row lists; tables not given are empty."""
    from carechain.sources.tables import SCHEMAS, Snapshot

    return Snapshot(**{name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS})


def user(name, user_type=None, hospital=None, manager=None, business=None):
    """An app_user row; the credentials are made up for the test."""
    return (name, f"{name}@example.test", "0" * 40, "F", "L", user_type, hospital, manager, business)
