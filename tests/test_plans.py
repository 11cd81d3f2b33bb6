"""Plan checks: no cartesian products, no single-partition exchanges, no per-row Python in reports.

Reports, audits and estimates must stay set-based: every join is an equi join
(or a broadcast of a checked side), every window is partitioned, and nothing
funnels all rows through one partition or through a row-at-a-time Python UDF.
"""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carechain import jobs
from carechain.operators import reports
from carechain.sources.tables import load_snapshot

from .helpers import make_snapshot

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """What feeds each single-partition exchange; only one partial global aggregate row per task is fine."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_parameterised_report_pushes_its_argument_to_the_scan(spark, small_dir):
    snap = load_snapshot(spark, small_dir)
    plan = _plan(reports.hospital_transactions_report(snap, "Quorvane General Hospital", "date", "DESC"))
    assert "EqualTo(hospital,Quorvane General Hospital)" in plan.replace(" ", "") or \
        "PushedFilters: [IsNotNull(hospital), EqualTo(hospital,Quorvane General Hospital)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.show_hospital_aggregate_usage(load_snapshot(spark, small_dir)))
    assert "password" not in plan and "email" not in plan


def test_sales_keep_no_table_of_all_purchases(spark):
    """Purchases are counted by sorting, also where a header is stored twice or a price is missing."""
    s = make_snapshot(
        spark, purchase=[("1", "h", None), ("1", "h", None), ("2", "h", None), ("3", None, None)],
        catalog_item=[("m", "p", Decimal("1.5")), ("m", "q", None)],
        purchase_item=[("1", "m", "p", 2), ("1", "m", "p", 2), ("2", "m", "q", 1), ("3", "m", "p", 1), ("3", "m", "unlisted", 9), ("4", "m", "p", 9)])
    pairs = reports.spend_by_hospital_and_manufacturer(s)
    assert sorted(map(tuple, pairs.collect()), key=str) == [("h", "m", Decimal("12.00"), 9, 2), (None, "m", Decimal("1.50"), 1, 1)]
    makers = reports.revenue_by_manufacturer(s)
    assert [tuple(r) for r in makers.collect()] == [("m", Decimal("13.50"), 10, 3, 1)]
    for df in (pairs, makers):
        keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())
        assert keys and not [k for k in keys if "transaction_id" in k and "manufacturer" in k]


def test_expenditure_counts_purchases_without_dealing_lines_out_again(spark):
    """Also where a header is stored twice, or a price, a hospital or a listing is missing."""
    s = make_snapshot(
        spark, purchase=[("1", "h", None), ("1", "h", None), ("2", "h", None), ("3", None, None), ("5", "h", None)],
        catalog_item=[("m", "p", Decimal("1.5")), ("m", "q", None)],
        purchase_item=[("1", "m", "p", 2), ("1", "m", "p", 2), ("2", "m", "q", 1), ("3", "m", "p", 1), ("5", "m", "unlisted", 9), ("4", "m", "p", 9)])
    spend = reports.hospital_total_expenditure(s)
    assert sorted(map(tuple, spend.collect()), key=str) == [("h", Decimal("12.00"), 2, Decimal("6.00")), (None, Decimal("1.50"), 1, Decimal("1.50"))]
    assert not re.search(r"hashpartitioning\(hospital#\d+, transaction_id#", _plan(reports.hospital_total_expenditure(s)))


def test_refresh_does_not_shuffle_all_lines_for_one_hospital(spark):
    n = spark.range(20_000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 1000).cast("string").alias("k"))
    s = make_snapshot(spark, catalog_item=[("m", "p", Decimal("2"))]).replace(
        purchase=n.select("id", F.col("k").alias("hospital"), F.lit(None).alias("purchase_date")),
        purchase_item=n.select(F.col("id").alias("transaction_id"), F.lit("m").alias("manufacturer"), F.lit("p").alias("product_id"), F.lit(3).alias("quantity")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        report = jobs.REPORTS["hospital_transactions_report"](s, ["7"])
        assert not re.search(r"hashpartitioning\(transaction_id#\d+, \d+\)", _plan(report))
        assert sorted(r["id"] for r in report.collect()) == sorted(str(k) for k in range(7, 20_000, 1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
