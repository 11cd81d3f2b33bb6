"""Reading the corpus tables from a folder of ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carechain.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ...)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and continue from the stored rows.

    Later steps then read only the columns they need, and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
