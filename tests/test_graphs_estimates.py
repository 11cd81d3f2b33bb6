"""Graph walks and estimates against brute-force versions on small built rows and real tables."""

import math
from collections import defaultdict

import pyarrow.parquet as pq

from carechain.operators import graphs
from carechain.sources.tables import load_snapshot

from .helpers import make_snapshot, user


def _closure(edges):
    """Breadth-first shortest depths from every manager."""
    kids = defaultdict(set)
    for m, d in edges:
        kids[m].add(d)
    out = {}
    for m in list(kids):
        frontier, depth, seen = {m}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for x in frontier:
                for y in kids.get(x, ()):
                    if y not in seen:
                        seen[y] = depth
                        nxt.add(y)
            frontier = nxt
        for y, dpt in seen.items():
            out[(m, y)] = dpt
    return out


def _hierarchy(spark):
    rows = [
        user("a", "Doctor", "H1"), user("b", "Doctor", "H1", "a"), user("c", "Doctor-Admin", "H2", "b"),
        user("d", "Doctor", "H1", "c"), user("e", "Admin", None, "a"),      # not a doctor: no edge
        user("x", "Doctor", "H3", "y"), user("y", "Doctor", "H3", "z"), user("z", "Doctor", "H3", "x"),
        user("t", "Doctor", "H3", "x"), user("s", "Doctor", None, "ghost"),  # manager unknown
        user("p", "Doctor", "H4", "q"), user("q", "Doctor", "H4", "p"), user("lonely", None),
    ]
    return make_snapshot(spark, app_user=rows), rows


def test_manager_chain_closure_small(spark):
    snap, rows = _hierarchy(spark)
    got = {(r["manager"], r["subordinate"]): r["depth"] for r in graphs.manager_chain_closure(snap).collect()}
    edges = [(r[7], r[0]) for r in rows if r[5] and "Doctor" in r[5] and r[7] is not None]
    assert got == _closure(edges)
    assert got[("x", "x")] == 3 and got[("a", "d")] == 3


def test_manager_cycles_small(spark):
    snap, _ = _hierarchy(spark)
    got = sorted(tuple(r) for r in graphs.manager_cycles(snap).collect())
    assert got == [("p", 2, "p"), ("q", 2, "p"), ("x", 3, "x"), ("y", 3, "x"), ("z", 3, "x")]


def test_manager_cycles_large(spark):
    folder = f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.1"
    users = pq.read_table(f"{folder}/app_user.parquet").to_pylist()
    docs = {u["username"] for u in users if u["user_type"] and "Doctor" in u["user_type"]}
    f = {u["username"]: u["doctor_manager"] for u in users
         if u["username"] in docs and u["doctor_manager"] in docs}
    want = {}
    for x in f:
        path, y = [], x
        while y in f and y not in path:
            path.append(y)
            y = f[y]
        if y == x:
            want[x] = (len(path), min(path))
    got = {r["username"]: (r["cycle_length"], r["cycle_min"])
           for r in graphs.manager_cycles(load_snapshot(spark, folder)).collect()}
    assert got == want and len(want) > 0


def test_supply_network_components(spark, medium_dir):
    got = {r["name"]: r["component"] for r in graphs.supply_network_components(
        load_snapshot(spark, medium_dir)).collect()}
    heads = {p["id"]: p["hospital"] for p in pq.read_table(f"{medium_dir}/purchase.parquet").to_pylist()}
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            v = parent[v]
        return v

    for line in pq.read_table(f"{medium_dir}/purchase_item.parquet").to_pylist():
        h = heads.get(line["transaction_id"])
        if h is not None:
            a, b = find(h), find(line["manufacturer"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    assert got == want


def test_supply_network_stores_its_pairs_once(spark, monkeypatch):
    """A dense network and a chain: after the pairs themselves only small tables are stored."""
    stored = []
    cut = graphs._cut
    monkeypatch.setattr(graphs, "_cut", lambda df: (out := cut(df), stored.append(out.count()))[0])
    sales = [(f"h{i:02}", f"m{j:02}") for i in range(12) for j in range(12)]
    sales += [pair for i in range(9) for pair in ((f"x{i}", f"y{i}"), (f"x{i + 1}", f"y{i}"))] + [("z", "z")]
    s = make_snapshot(spark, purchase=[(str(k), h, None) for k, (h, _) in enumerate(sales)],
                      purchase_item=[(str(k), m, "p", 1) for k, (_, m) in enumerate(sales)])
    got = {r["name"]: r["component"] for r in graphs.supply_network_components(s).collect()}
    assert got == {name: {"h": "h00", "m": "h00", "x": "x0", "y": "x0", "z": "z"}[name[0]] for pair in sales for name in pair}
    assert stored[0] == len(sales) and max(stored[1:]) < len(sales) / 2


def _one_sketch_at_a_time(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct(" in line and "Aggregate(" in line]
    return sketches and all("SortAggregate(" in line for line in sketches)
