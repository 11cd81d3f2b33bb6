"""Shared fact plans that several reports start from.

Purchase lines store no price: money is always the current catalog price
times the stored quantity.  Every stored line row counts, repeated rows
included.  The joins are left to Catalyst and adaptive execution: the catalog
is lookup data of bounded size, so its join becomes a broadcast whenever its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and a sort-merge join
otherwise; no broadcast is forced on a table that could grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.functions.columns import is_doctor
from carechain.sources.tables import Snapshot


def priced_lines(s: Snapshot) -> DataFrame:
    """Purchase lines with their header and current catalog price.

    Lines whose purchase or catalog listing is missing are dropped.
    Columns: transaction_id, hospital, purchase_date, manufacturer,
    product_id, quantity, price, amount (price x quantity, exact).
    """
    lines = s.purchase_item
    headers = s.purchase.select(
        F.col("id").alias("transaction_id"), "hospital", "purchase_date")
    listings = s.catalog_item.select("manufacturer", "product_id", "price")
    return (lines.join(headers, "transaction_id")
            .join(listings, ["manufacturer", "product_id"])
            .select("transaction_id", "hospital", "purchase_date", "manufacturer", "product_id",
                    "quantity", "price",
                    (F.col("price") * F.col("quantity")).cast("decimal(38,4)").alias("amount")))


def doctors(s: Snapshot) -> DataFrame:
    """Users holding the doctor role: username, doctor_hospital, doctor_manager."""
    return (s.app_user.filter(is_doctor("user_type"))
            .select("username", "doctor_hospital", "doctor_manager"))


def doctor_usage(s: Snapshot) -> DataFrame:
    """Usage entries of logs written by doctors, with the doctor's current hospital.

    Columns: usage_log_id, doctor, logged_at, doctor_hospital, doctor_manager,
    product_id, quantity.  Logs by non-doctors or unknown users drop out.
    """
    logs = s.usage_log.join(
        doctors(s).withColumnRenamed("username", "doctor"), "doctor")
    entries = s.usage_log_entry
    return (logs.join(entries, logs["id"] == entries["usage_log_id"])
            .select("usage_log_id", "doctor", "logged_at", "doctor_hospital", "doctor_manager",
                    "product_id", "quantity"))
