"""The ten operational tables, the call log, and how they are read and written.

A ``Snapshot`` bundles one immutable DataFrame per table.  Change operators
never mutate it: they return the next snapshot, which a caller may write to a
new folder with ``write_snapshot`` (Parquet tables cannot be updated in place
and a table must not be overwritten while it is being read).
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carechain.session import at_once

S = T.StringType()
DEC = T.DecimalType(18, 4)

SCHEMAS: dict[str, T.StructType] = {
    "business": T.StructType([
        T.StructField("name", S), T.StructField("business_type", S),
        T.StructField("address_street", S), T.StructField("address_city", S),
        T.StructField("address_state", S), T.StructField("address_zip", S),
        T.StructField("max_doctors", T.IntegerType()), T.StructField("budget", DEC),
        T.StructField("catalog_capacity", T.IntegerType()),
    ]),
    "inventory": T.StructType([
        T.StructField("owner", S), T.StructField("address_street", S),
        T.StructField("address_city", S), T.StructField("address_state", S),
        T.StructField("address_zip", S),
    ]),
    "product": T.StructType([
        T.StructField("id", S), T.StructField("name_color", S), T.StructField("name_type", S),
    ]),
    "catalog_item": T.StructType([
        T.StructField("manufacturer", S), T.StructField("product_id", S), T.StructField("price", DEC),
    ]),
    "stock": T.StructType([
        T.StructField("inventory_business", S), T.StructField("product_id", S),
        T.StructField("quantity", T.LongType()),
    ]),
    "purchase": T.StructType([
        T.StructField("id", S), T.StructField("hospital", S), T.StructField("purchase_date", T.DateType()),
    ]),
    "purchase_item": T.StructType([
        T.StructField("transaction_id", S), T.StructField("manufacturer", S),
        T.StructField("product_id", S), T.StructField("quantity", T.LongType()),
    ]),
    "app_user": T.StructType([
        T.StructField("username", S), T.StructField("email", S), T.StructField("password", S),
        T.StructField("fname", S), T.StructField("lname", S), T.StructField("user_type", S),
        T.StructField("doctor_hospital", S), T.StructField("doctor_manager", S),
        T.StructField("admin_business", S),
    ]),
    "usage_log": T.StructType([
        T.StructField("id", S), T.StructField("doctor", S),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]),
    "usage_log_entry": T.StructType([
        T.StructField("usage_log_id", S), T.StructField("product_id", S),
        T.StructField("quantity", T.LongType()),
    ]),
}

CALL_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("called_at", T.TimestampNTZType()),
    T.StructField("proc_name", S), T.StructField("args", T.ArrayType(S)),
])

TABLE_NAMES = tuple(SCHEMAS)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns, in order, with their declared types."""
    schema = CALL_LOG_SCHEMA if name == "call_log" else SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table, ``<path>/<name>.parquet``, with its declared column types."""
    return conform(spark.read.parquet(f"{path}/{name}.parquet"), name)


@dataclass(frozen=True)
class Snapshot:
    """One consistent state of the ten tables."""

    business: DataFrame
    inventory: DataFrame
    product: DataFrame
    catalog_item: DataFrame
    stock: DataFrame
    purchase: DataFrame
    purchase_item: DataFrame
    app_user: DataFrame
    usage_log: DataFrame
    usage_log_entry: DataFrame
    # Tables that only gained rows since they were read: (stored table, new rows).
    added: dict[str, tuple[DataFrame, DataFrame]] = field(default_factory=dict)

    def replace(self, **tables: DataFrame) -> "Snapshot":
        """The next snapshot; replaced tables are put back into their declared column order and types."""
        added = {name: rows for name, rows in self.added.items() if name not in tables}
        return dataclasses.replace(self, added=added, **{name: conform(df, name) for name, df in tables.items()})

    def append(self, **rows: DataFrame) -> "Snapshot":
        """The next snapshot with more rows; ``write_snapshot`` then stores these rows alone."""
        tables, added = {}, dict(self.added)
        for name, new in rows.items():
            stored, earlier = added.get(name, (getattr(self, name), None))
            new = conform(new, name)
            new = earlier.unionByName(new) if earlier is not None else new
            tables[name], added[name] = stored.unionByName(new), (stored, new)
        return dataclasses.replace(self, added=added, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Lazily read all ten tables from a folder of ``<table>.parquet`` files."""
    return Snapshot(**{name: read_table(spark, path, name) for name in TABLE_NAMES})


def load_call_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "call_log")


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_snapshot(snapshot: Snapshot, path: str, only: tuple[str, ...] | None = None) -> Snapshot:
    """Write the tables (all, or those in ``only``) to ``<path>/<table>.parquet``.

    A table that only gained rows is not copied: its new rows go to
    ``<path>/<table>.added.parquet``.  Returns a snapshot that reads the written
    rows back from the files (with the stored table before them, where rows were
    added), so that later work starts from stored data rather than the lineage.
    """
    spark = snapshot.business.sparkSession

    def write(name: str) -> DataFrame:
        if name in snapshot.added:
            stored, new = snapshot.added[name]
            target = f"{path}/{name}.added.parquet"
            write_table(new, target)
            return stored.unionByName(conform(spark.read.parquet(target), name))
        write_table(getattr(snapshot, name), f"{path}/{name}.parquet")
        return read_table(spark, path, name)

    names = only or TABLE_NAMES
    return snapshot.replace(**dict(zip(names, at_once(spark, *[partial(write, name) for name in names]))))
