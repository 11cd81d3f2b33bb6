"""Savings and reconciliation against DuckDB, and repaired snapshots against their laws."""

import os
from decimal import Decimal

import pytest

from carechain import jobs
from carechain.operators import repair, sourcing
from carechain.sources.tables import load_snapshot
from tests.helpers import diff, duck_rows, make_snapshot, same_rows, spark_rows, user


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["sourcing_savings", "hospital_stock_reconciliation"])
def test_equal_sql(spark, small_dir, folder, name):
    path = os.path.join(os.path.dirname(small_dir), folder)
    got, expected = spark_rows(getattr(jobs, name)(spark, path)), duck_rows(path, getattr(sourcing, f"{name.upper()}_SQL"))
    assert same_rows(got, expected), diff(got, expected)


def test_offers_by_quantity(spark):
    price = Decimal
    s = make_snapshot(
        spark, catalog_item=[(m, "p", price(p)) for m, p in (("a", 9), ("b", 5), ("c", 7), ("d", 3), ("e", 0), ("f", 5))],
        stock=[("a", "p", 1000), ("b", "p", 100), ("c", "p", 50), ("d", "p", 8), ("e", "p", 5000), ("f", "p", 100)],
        purchase=[("1", None, None)], purchase_item=[("1", "a", "p", q) for q in (1, 8, 9, 100, 101, 1000, 1001, 1001)])
    row = sourcing.sourcing_savings(s).first()
    assert (row["hospital"], row["units"]) == (None, 3221)
    assert row["best_cost"] == 3 * 9 + 5 * 109 + 9 * (101 + 1000 + 2002) and row["saving"] == row["current_cost"] - row["best_cost"]
    offers = {(r["above"], r["up_to"], r["best"]) for r in sourcing.best_offers(s).collect()}
    assert offers == {(None, 8, 3), (8, 100, 5), (100, 1000, 9)}


def test_rows_stay_in_place_where_few_lost_their_parent(spark, medium_dir):
    """With parents too many to broadcast, purchase lines are still judged without a shuffle."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40000")
    try:
        rows, orphan = repair._with_orphans(load_snapshot(spark, medium_dir), "purchase_item")
        plan = rows.select(*orphan.values())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
