"""The interleaved replay against a plain model that applies the calls one at a time."""

import datetime as dt
import random
import threading
from collections import Counter

import pyarrow.parquet as pq
import pytest

from carechain import replays
from carechain.operators import replay as steps
from carechain.operators.replay import LAST, change_calls, price_history, replay
from carechain.sources.tables import CALL_LOG_SCHEMA, SCHEMAS, load_call_log, load_snapshot
from tests.helpers import make_snapshot
from tests.serial_model import TABLES, FullModel, load

CHANGES_NOTHING = {"batch_update_catalog_item", "delete_zero_inventory"}


class ReplayModel(FullModel):
    """The serial model, where a repricing or a clean-up applies only if it finds something to work on."""

    def batch_update_catalog_item(self, args):
        done = super().batch_update_catalog_item(args)
        return done and any(r["manufacturer"] == args[0] for r in self.t["catalog_item"])

    def delete_zero_inventory(self, args):
        sites = len(self.t["inventory"])
        return super().delete_zero_inventory(args) and len(self.t["inventory"]) < sites


def serial(tables, calls):
    model = ReplayModel(tables)
    verdicts = {}
    for seq, (proc, args) in sorted(calls.items()):
        verdicts[seq] = (proc, bool(getattr(model, proc, lambda a: False)(args)))
    return model, verdicts


def rows(table, records):
    return Counter(tuple(r[f.name] for f in SCHEMAS[table].fields) for r in records)


def check(snapshot, outcomes, tables, calls):
    model, verdicts = serial(tables, calls)
    got = {r["seq"]: (r["proc_name"], r["applied"]) for r in outcomes.collect()}
    assert {k: (got.get(k), v) for k, v in verdicts.items() if got.get(k) != v} == {} and len(got) == len(verdicts)
    for name in TABLES:
        found, expected = rows(name, [r.asDict() for r in getattr(snapshot, name).collect()]), rows(name, model.t[name])
        assert (name, found - expected, expected - found) == (name, Counter(), Counter())


def captured(folder):
    from carechain.sources.call_log import REPORTS
    return {r["seq"]: (r["proc_name"], r["args"]) for r in pq.read_table(f"{folder}/call_log.parquet").to_pylist() if r["proc_name"] not in REPORTS}


def test_captured_calls(spark, small_dir):
    done = replay(load_snapshot(spark, small_dir), change_calls(load_call_log(spark, small_dir)))
    check(done.snapshot, done.outcomes, load(small_dir), captured(small_dir))


def _contended(seed, n=350):
    """Made-up calls over few names, so that nearly every call depends on earlier ones of other procedures."""
    rng = random.Random(seed)
    biz, items = ["H1", "H2", "M1", "M2", "X"], ["p1", "p2", "p3", "p4"]
    people, ids = ["u1", "u2", "u3", "u4"], ["1", "2", "3", "4"]
    b, p, u, i = (lambda x: lambda: rng.choice([*x, *x, *x, None]))(biz), lambda: rng.choice(items), lambda: rng.choice(people), lambda: rng.choice(ids)
    n_ = lambda: rng.choice(["1", "2", " 3", "+5", "-2", "x", "0", "40"])
    kinds = {
        "add_business": lambda: [b(), "s", "c", "t", "z", rng.choice(["Hospital", "Manufacturer", "Shop"]), "5", rng.choice(["50", "200.55555", "x", None]), "9", "a", "b", "c", "d"],
        "delete_business": lambda: [b()], "add_product": lambda: [p(), "red", None], "delete_product": lambda: [p()],
        "rename_product_id": lambda: [p(), p()], "add_catalog_item": lambda: [b(), p(), rng.choice(["2.5", "1", None, "0", "y"])],
        "delete_catalog_item": lambda: [b(), p()], "batch_update_catalog_item": lambda: [b(), rng.choice(["1.1", "0.33333", "1", "-1", "q"])],
        "add_user": lambda: [u(), "e", "pw", "f", "l", rng.choice(["Doctor", "Admin", "Doctor-Admin", None]), b(), b()], "delete_user": lambda: [u()],
        "update_business_address": lambda: [b(), "1", None, "3", "4"], "update_business_admin": lambda: [u(), b()],
        "update_doctor_manager": lambda: [u(), u()], "update_user_password": lambda: [u(), rng.choice(["new", None])],
        "add_usage_log": lambda: [i(), rng.choice([*people, None]), rng.choice(["2022-01-01 10:00:00", "no", None])],
        "add_transaction": lambda: [i(), b(), rng.choice(["2022-01-01", "no", None])], "create_zero_inventory": lambda: [b(), p()],
        "delete_zero_inventory": lambda: rng.choice([[], [], ["extra"]]), "no_such_procedure": lambda: ["x"],
    }
    frequent = {
        "add_transaction_item": lambda: [i(), p(), rng.choice(["M1", "M2", "X"]), n_()], "add_usage_log_entry": lambda: [i(), p(), n_()],
        "add_subtract_inventory": lambda: [p(), b(), n_()], "move_inventory": lambda: [b(), b(), p(), n_()], "charge_hospital": lambda: [b(), rng.choice(["10", "-7.77777", "x", "60"])],
    }
    calls = {}
    for k in range(n):
        name = rng.choice(list(frequent)) if rng.random() < 0.6 else rng.choice(list(kinds))
        calls[k * 7 - 100] = (name, {**kinds, **frequent}[name]())
    opening = {
        "business": [("H1", "Hospital", *"abcd", 5, 300, None), ("H2", "Hospital", *"abcd", 5, None, None), ("M1", "Manufacturer", *"abcd", None, None, 5), ("X", None, *"abcd", None, None, None)],
        "inventory": [(o, *"abcd") for o in ("H1", "H2", "M1")], "product": [("p1", "red", "x"), ("p2", None, "y")],
        "catalog_item": [("M1", "p1", 3), ("M1", "p2", None)], "stock": [("M1", "p1", 60), ("M1", "p2", 0), ("H1", "p1", 9), ("H2", "p2", 0), ("X", "p1", 4)],
        "purchase": [("1", "H1", None), ("2", "H2", None), ("3", None, None)], "purchase_item": [("1", "M1", "p1", 2), ("1", "M2", "p2", 1), ("2", "M1", "p2", 5)],
        "app_user": [("u1", "e", "0", "f", "l", "Doctor-Admin", "H1", "u2", "H1"), ("u2", "e", "0", "f", "l", "Doctor", "H1", None, None), ("u3", "e", "0", "f", "l", "Admin", None, None, "H1")],
        "usage_log": [("1", "u1", None), ("2", "u3", None), ("4", None, None)], "usage_log_entry": [("1", "p1", 1), ("2", "p2", 3), ("4", "p1", 1)],
    }
    return opening, calls


@pytest.mark.parametrize("seed", range(4))
def test_contended_calls(spark, seed):
    from decimal import Decimal
    opening, calls = _contended(seed)
    for name, column in (("business", 7), ("catalog_item", 2)):
        opening[name] = [tuple(Decimal(v) if k == column and v is not None else v for k, v in enumerate(r)) for r in opening[name]]
    tables = {name: [dict(zip(SCHEMAS[name].names, r)) for r in opening[name]] for name in TABLES}
    delivered = [(seq, dt.datetime(2022, 1, 1), *call) for seq, call in calls.items()]
    random.Random(seed).shuffle(delivered)
    log = spark.createDataFrame(delivered + delivered[:40], CALL_LOG_SCHEMA)
    done = replay(make_snapshot(spark, **opening), change_calls(log))
    check(done.snapshot, done.outcomes, tables, calls)


def test_each_round_of_the_accounts_is_stored_once(spark, monkeypatch):
    """A purchase that the budget refuses leaves the stock for the next one, and a clean-up then finds the site empty."""
    stored = []
    monkeypatch.setattr(steps, "_cut", lambda df, cut=steps._cut: stored.append(1) or cut(df))
    buy = lambda seq, cost: [(seq, 0, "/H", "", "pay", cost, 9), (seq, 1, "/M", "/p", "sell", "4", 9), (seq, 2, "/H", "/p", "receive", "4", 9)]
    legs = spark.createDataFrame(buy(1, "50") + buy(2, "10"), "seq long, leg int, site string, item string, op string, amount string, segment long")
    openings = spark.createDataFrame([("/H", "", "30", None, None, None), ("/M", "/p", "4", None, None, None), ("/H", None, "0", 0, LAST, 9), ("/M", None, "4", 1, LAST, 9)],
                                     "site string, item string, amount string, stored long, until long, segment long")
    events = steps.settle_accounts(legs, openings).collect()
    assert {(r["seq"], r["ok"] and r["now"]) for r in events if r["event"] == "leg" and r["leg"] == 0} == {(1, False), (2, True)}
    assert [(r["site"], r["seq"]) for r in events if r["event"] == "wiped"] == [("/M", 9)]
    assert {(r["site"], r["item"]): r["value"] for r in events if r["event"] == "closing"} == {("/H", ""): 20, ("/H", "/p"): 4, ("/M", "/p"): None}
    assert len(stored) <= 3


def test_stops_and_restarts(spark, small_dir, tmp_path, monkeypatch):
    out, calls = str(tmp_path), captured(small_dir)
    write, done = replays.write_snapshot, []

    def stopped(snapshot, folder):   # the third range ends in the middle of its tables
        done.append(folder)
        if len(done) == 3:
            write(snapshot, folder, ("business", "stock"))
            raise InterruptedError
        return write(snapshot, folder)

    monkeypatch.setattr(replays, "write_snapshot", stopped)
    with pytest.raises(InterruptedError):
        replays.replay_call_log(spark, small_dir, out, calls_per_commit=len(calls) // 3)
    assert len(replays.committed(spark, out)) == 2
    replays.replay_call_log(spark, small_dir, out)
    snapshot, outcomes = replays.current_state(spark, small_dir, out)
    check(snapshot, outcomes, load(small_dir), calls)
    assert len(done) == 4


def test_calls_that_arrive_late(spark, small_dir, tmp_path):
    """The call log in two files, the second with earlier, later and repeated calls."""
    import os
    import shutil
    folder = str(tmp_path / "tables")
    os.makedirs(f"{folder}/call_log.parquet")
    for name in TABLES:
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    log = pq.read_table(f"{small_dir}/call_log.parquet").sort_by("seq")
    third = log.num_rows // 3
    pq.write_table(log.slice(third, third), f"{folder}/call_log.parquet/a.parquet")
    out = str(tmp_path / "out")
    replays.stream_apply_call_log(spark, folder, out)
    pq.write_table(log, f"{folder}/call_log.parquet/b.parquet")
    got = replays.stream_apply_call_log(spark, folder, out)
    check(replays.current_state(spark, folder, out)[0], got, load(small_dir), captured(small_dir))


def test_ledgers_and_verdicts(spark, small_dir):
    tables, calls = load(small_dir), captured(small_dir)
    model, verdicts = serial(tables, calls)
    budgets = replays.hospital_budget_ledger(spark, small_dir).collect()
    assert {r["name"]: r["closing_budget"] for r in budgets} == {b["name"]: b["budget"] for b in model.t["business"] if b["business_type"] == "Hospital"}
    assert all(r["closing_budget"] is None or r["closing_budget"] == r["opening_budget"] - r["charged"] - r["spent"] for r in budgets)
    charged = sum(r["charged"] for r in budgets), sum(r["spent"] for r in budgets)
    assert charged[1] > 0 and charged[0] != 0

    stock = {(r["inventory_business"], r["product_id"]): r for r in replays.stock_ledger(spark, small_dir).collect()}
    closing = {(r["inventory_business"], r["product_id"]): r["quantity"] for r in model.t["stock"]}
    assert {k: r["closing_quantity"] for k, r in stock.items() if r["closing_quantity"] is not None} == closing
    assert sum(r["opening_quantity"] or 0 for r in stock.values()) == sum(r["quantity"] for r in tables["stock"])

    alone = {}
    for proc in {p for p, _ in calls.values()}:
        alone |= serial(tables, {k: c for k, c in calls.items() if c[0] == proc})[1]
    got = {r["seq"]: tuple(r)[1:] for r in replays.replay_verdict_changes(spark, small_dir).collect()}
    assert got == {k: (proc, ok, alone[k][1], ok != alone[k][1]) for k, (proc, ok) in verdicts.items()}


@pytest.mark.parametrize("seed", [1, 8])
def test_price_periods(spark, seed):
    from decimal import Decimal
    opening, calls = _contended(seed, 900)
    procedures = ("add_business", "delete_business", "add_product", "delete_product", "rename_product_id", "add_catalog_item", "delete_catalog_item", "batch_update_catalog_item")
    calls = {k: c for k, c in calls.items() if c[0] in procedures}
    for name, column in (("business", 7), ("catalog_item", 2)):
        opening[name] = [tuple(Decimal(v) if k == column and v is not None else v for k, v in enumerate(r)) for r in opening[name]]
    model = ReplayModel({name: [dict(zip(SCHEMAS[name].names, r)) for r in opening[name]] for name in TABLES})
    listed = lambda: {(r["manufacturer"], r["product_id"]): r["price"] for r in model.t["catalog_item"]}
    since, expected = {k: (v, None) for k, v in listed().items()}, []
    for seq, (proc, args) in sorted(calls.items()):
        getattr(model, proc)(args)
        now = listed()
        for k in [k for k, (v, _) in since.items() if k not in now or now[k] != v]:
            expected.append((*k, *since.pop(k), seq))
        since |= {k: (v, seq) for k, v in now.items() if k not in since}
    expected += [(*k, *v, None) for k, v in since.items()]
    log = spark.createDataFrame([(seq, dt.datetime(2022, 1, 1) + dt.timedelta(seconds=seq), *c) for seq, c in calls.items()], CALL_LOG_SCHEMA)
    got = price_history(make_snapshot(spark, **opening), change_calls(log)).collect()
    assert Counter((r["manufacturer"], r["product_id"], r["price"], r["from_seq"], r["to_seq"]) for r in got) == Counter(expected)
    assert all((r["to_seq"] is None) == (r["to_time"] is None) for r in got)


def test_products_and_businesses_are_followed_side_by_side(spark, monkeypatch):
    """Each waits for the other to begin, which never happens if one runs after the other."""
    both = threading.Barrier(2, timeout=30)

    def meet(step):
        def run(*args):
            both.wait()
            return step(*args)
        return run

    monkeypatch.setattr(steps, "product_periods", meet(steps.product_periods))
    monkeypatch.setattr(steps, "business_periods", meet(steps.business_periods))
    calls = spark.createDataFrame([(1, None, "add_product", ["p", "red", "gauze"]), (2, None, "delete_business", ["h"]), (3, None, "delete_business", ["h"])],
                                  CALL_LOG_SCHEMA)
    done = steps.replay(make_snapshot(spark, business=[("h", "Hospital", None, None, None, None, 1, None, None)]), steps.change_calls(calls))
    assert sorted(map(tuple, done.outcomes.collect())) == [(1, "add_product", True), (2, "delete_business", True), (3, "delete_business", False)]


def test_each_procedure_alone_is_a_job_of_its_own(spark, small_dir, monkeypatch):
    """No plan holds the work of several procedures."""
    stored, cut = [], replays.cut_lineage

    def watch(df):
        stored.append(set(df.columns))
        return cut(df)

    monkeypatch.setattr(replays, "cut_lineage", watch)
    monkeypatch.setattr(replays, "ALONE", {name: replays.ALONE[name] for name in ("add_product", "update_business_address")})
    calls = [(1, "add_product", False), (2, "update_business_address", True)]
    monkeypatch.setattr(replays, "replay_call_log", lambda spark, path: spark.createDataFrame(calls, replays.OUTCOMES))
    assert {r["seq"] for r in replays.replay_verdict_changes(spark, small_dir).collect()} == {1, 2}
    assert len([columns for columns in stored if "applied" in columns]) == 2
