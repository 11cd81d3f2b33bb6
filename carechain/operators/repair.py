"""Bring a snapshot to full referential integrity.

Tables are repaired from parents to children, so a row that lost its parent takes the rows that hang on it along, and no
table is looked at twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.functions.columns import is_admin, is_doctor
from carechain.session import scratch_path
from carechain.sources.tables import SCHEMAS, Snapshot, read_table, write_table

# References by table, parents first: child columns and the parent they name.
REFERENCES: dict[str, list[tuple[tuple[str, ...], str]]] = {
    "business": [], "product": [],
    "inventory": [(("owner",), "business")],
    "catalog_item": [(("manufacturer",), "manufacturer"), (("product_id",), "product")],
    "stock": [(("inventory_business",), "inventory"), (("product_id",), "product")],
    "purchase": [(("hospital",), "hospital")],
    "purchase_item": [(("transaction_id",), "purchase"), (("manufacturer", "product_id"), "catalog_item")],
    "app_user": [(("doctor_hospital",), "hospital"), (("doctor_manager",), "doctor"), (("admin_business",), "business")],
    "usage_log": [(("doctor",), "doctor")],
    "usage_log_entry": [(("usage_log_id",), "usage_log"), (("product_id",), "product")],
}
KEYS = {"business": ["name"], "product": ["id"], "inventory": ["owner"], "catalog_item": ["manufacturer", "product_id"], "purchase": ["id"], "usage_log": ["id"]}


def _parents(s: Snapshot, parent: str, columns: tuple[str, ...]) -> DataFrame:
    """Keys of a parent, under the child's column names."""
    kinds = {"hospital": "Hospital", "manufacturer": "Manufacturer"}
    if parent in kinds:
        rows, key = s.business.filter(F.col("business_type") == kinds[parent]), ["name"]
    elif parent == "doctor":
        rows, key = s.app_user.filter(is_doctor("user_type")), ["username"]
    else:
        rows, key = getattr(s, parent), KEYS[parent]
    return rows.select(*[F.col(k).alias(c) for k, c in zip(key, columns)])


def _with_orphans(s: Snapshot, table: str) -> tuple[DataFrame, dict[str, Column]]:
    """A table with flags for its references, and for each the condition that it points nowhere.

    Only distinct references are compared with the parents.  Those without one are stored, so that their size is known:
    while they are few, the rows themselves are never shuffled.
    """
    rows, orphan = getattr(s, table), {}
    for k, (columns, parent) in enumerate(REFERENCES[table]):
        given = getattr(s, table).select(*columns).dropna().distinct()
        folder = scratch_path(rows.sparkSession, "missing-parents")
        write_table(given.join(_parents(s, parent, columns), list(columns), "left_anti"), folder)
        missing = rows.sparkSession.read.parquet(folder).withColumn(f"_missing_{k}", F.lit(True))
        rows = rows.join(missing, list(columns), "left")
        orphan[f"{','.join(columns)} to {parent}"] = F.col(f"_missing_{k}").isNotNull()
    return rows, orphan


def repair_references(s: Snapshot, out_dir: str) -> tuple[Snapshot, DataFrame]:
    """Write the ten repaired tables to ``out_dir`` and the removed rows to ``out_dir``/quarantine.

    A reference of a user that points nowhere is cleared; in other tables the row is removed, kept in quarantine with the
    ``failed_reference``.  Returns the repaired snapshot and (table_name, kept_rows, quarantined_rows, cleared_values).
    """
    spark = s.business.sparkSession
    counts = []
    for table in REFERENCES:
        rows, orphan = _with_orphans(s, table)
        names = SCHEMAS[table].names
        cleared = 0
        if table == "app_user":
            # A role column means something only where the role is held.
            holds = {"doctor_hospital": is_doctor("user_type"), "doctor_manager": is_doctor("user_type"), "admin_business": is_admin("user_type")}
            lost = {columns[0]: holds[columns[0]] & o for (columns, _), o in zip(REFERENCES[table], orphan.values())}
            cleared = rows.agg(F.sum(reduce(lambda a, b: a + b, [c.cast("long") for c in lost.values()]))).first()[0] or 0
            write_table(rows.select(*[F.when(~lost[c], F.col(c)).alias(c) if c in lost else F.col(c) for c in names]), f"{out_dir}/{table}.parquet")
        elif orphan:
            failed = F.coalesce(*[F.when(o, F.lit(name)) for name, o in orphan.items()])
            judged = rows.select(*names, failed.alias("failed_reference"))
            write_table(judged.filter("failed_reference IS NULL").drop("failed_reference"), f"{out_dir}/{table}.parquet")
            write_table(judged.filter("failed_reference IS NOT NULL"), f"{out_dir}/quarantine/{table}.parquet")
        else:
            write_table(rows, f"{out_dir}/{table}.parquet")
        s = s.replace(**{table: read_table(spark, out_dir, table)})
        removed = spark.read.parquet(f"{out_dir}/quarantine/{table}.parquet").count() if orphan and table != "app_user" else 0
        counts.append((table, getattr(s, table).count(), removed, int(cleared)))
    return s, spark.createDataFrame(counts, "table_name string, kept_rows long, quarantined_rows long, cleared_values long")
