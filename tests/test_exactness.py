"""Results that must not depend on the size of numbers, the length of chains or earlier runs."""

import glob
import hashlib
import os
from decimal import Decimal as D

import pyarrow.parquet as pq

from carechain import jobs
from carechain.operators import graphs, loads, reports
from carechain.sources.call_log import parse_call_log, requests
from carechain.sources.tables import CALL_LOG_SCHEMA, write_snapshot

from .helpers import make_snapshot

BIG = 2 ** 53
ADDRESS = ("1 Oak St", "Atlanta", "Georgia", "30301")


def _calls(spark, proc, *arg_lists, first=1):
    return spark.createDataFrame([(first + i, None, proc, list(a)) for i, a in enumerate(arg_lists)], CALL_LOG_SCHEMA)


def _verdicts(out):
    return [r["applied"] for r in out.orderBy("seq").collect()]


def test_an_oversized_price_refuses_only_its_call(spark):
    s = make_snapshot(spark, business=[("M", "Manufacturer", *ADDRESS, None, None, 9)], product=[("P1", "a", "b"), ("P2", "a", "b")])
    reqs = requests(_calls(spark, "add_catalog_item", ("M", "P1", "1" * 21), ("M", "P2", "2.5")), "add_catalog_item")
    after, out = loads.add_catalog_item(s, reqs)
    assert _verdicts(out) == [False, True]
    assert [tuple(r) for r in after.catalog_item.collect()] == [("M", "P2", D("2.5"))]


def test_numbers_are_judged_as_text(spark):
    calls = _calls(spark, "charge_hospital", ("H", "1" * 30), ("H", "1e3"))
    assert [r["well_formed"] for r in parse_call_log(calls).orderBy("seq").collect()] == [True, False]


def test_listing_without_price_is_listed(spark):
    s = make_snapshot(spark, business=[("M", "Manufacturer", *ADDRESS, None, None, 9)],
                      catalog_item=[("M", "P1", None), ("M", "P2", D("2"))], stock=[("M", "P1", 3), ("M", "P2", 4), ("M", "P3", 5)])
    assert tuple(reports.manufacturer_stock_value(s).first()) == ("M", 12, D("8.00"), 5)


def test_no_password_is_written(spark, tmp_path):
    # Made-up passwords: one in a good call, one in a call with too many arguments.
    calls = _calls(spark, "update_user_password", ("u", "made-up-secret-1"), ("u", "made-up-secret-2", "x"))
    calls.write.parquet(str(tmp_path / "in" / "call_log.parquet"))
    jobs.parse_call_log(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    files = glob.glob(str(tmp_path / "out" / "**" / "*.parquet"), recursive=True)
    rows = [r for f in files for r in pq.ParquetFile(f).read().to_pylist()]
    assert len(rows) == 2 and "made-up-secret" not in str(rows)


def test_refresh_replaces_the_same_tables(spark, small_dir, tmp_path):
    target = str(tmp_path / "reports")
    for _ in range(2):
        counts = dict(map(tuple, jobs.refresh_report_tables(spark, small_dir, target).collect()))
    assert len(os.listdir(target)) == 12
    stored = spark.read.parquet(f"{target}/get_user_types_result").collect()
    assert sorted(stored) == sorted(jobs.get_user_types(spark, small_dir).collect())
    assert counts["get_user_types"] == len(stored)


def test_rows_appended_twice_are_stored_together(spark, tmp_path):
    s = make_snapshot(spark, product=[("P1", "a", "b")])
    more = [spark.createDataFrame([(name, "a", "b")], s.product.schema) for name in ("P2", "P3")]
    twice = s.append(product=more[0]).append(product=more[1])
    stored = write_snapshot(twice, str(tmp_path / "a"), only=("product",))
    assert sorted(r["id"] for r in stored.product.collect()) == ["P1", "P2", "P3"]
    # A table that also changes otherwise is written whole.
    changed = twice.replace(product=twice.product.filter("id != 'P1'"))
    write_snapshot(changed, str(tmp_path / "b"), only=("product",))
    assert os.listdir(tmp_path / "b") == ["product.parquet"]


def test_requests_hold_no_password(spark):
    # A made-up password.
    reqs = requests(_calls(spark, "update_user_password", ("u", "made-up-secret")), "update_user_password")
    assert reqs.first()["new_password"] == hashlib.sha1(b"made-up-secret").hexdigest()


def test_long_supply_chain_is_one_component(spark):
    # Hospital k buys from makers k and k + 1, so the network is one long path.
    n = 40
    heads = [(f"T{k}", f"H{k:02}", None) for k in range(n)]
    lines = [(f"T{k}", f"M{k + d:02}", "P", 1) for k in range(n) for d in (0, 1)]
    got = graphs.supply_network_components(make_snapshot(spark, purchase=heads, purchase_item=lines)).collect()
    assert len(got) == 2 * n + 1 and {r["component"] for r in got} == {"H00"}
