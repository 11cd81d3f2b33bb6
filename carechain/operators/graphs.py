"""Graph walks over the manager hierarchy and the purchase network.

All three are iterative joins over edge DataFrames; each round's result is
checkpointed to the shared checkpoint folder, so a long loop neither grows
its lineage nor loses work when an executor goes away.

* ``manager_chain_closure``: breadth-first expansion, one join per level.
* ``manager_cycles``: pointer jumping (doubling) on the doctor-to-manager
  function, about log2(n) joins.
* ``supply_network_components``: every name joins its smallest neighbour, then
  minimum-label propagation over the links that are left, each label then
  replaced by its own label, so that the distance a label travels grows with
  every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.functions.columns import is_doctor
from carechain.session import cut_lineage as _cut
from carechain.sources.tables import Snapshot


# Levels of a reporting chain that are stored one by one before they are put together.
LEVELS_PER_TABLE = 16


def _reporting_edges(s: Snapshot) -> DataFrame:
    """(manager, subordinate) for each doctor with a manager."""
    return (s.app_user.filter(is_doctor("user_type") & F.col("doctor_manager").isNotNull())
            .select(F.col("doctor_manager").alias("manager"), F.col("username").alias("subordinate")))


def manager_chain_closure(s: Snapshot) -> DataFrame:
    """Every (manager, subordinate) pair joined by a reporting chain, with its shortest depth.

    Level k+1 is level k joined to the direct reports of its subordinates,
    minus the pairs already found; the walk stops when a level adds nothing,
    so a cycle ends it (a doctor on a cycle reaches itself).
    """
    edges = _cut(_reporting_edges(s))
    found = _cut(edges.withColumn("depth", F.lit(1)))
    frontier = found
    depth = 1
    while True:
        step = (frontier.select("manager", F.col("subordinate").alias("via"))
                .join(edges.select(F.col("manager").alias("via"), "subordinate"), "via")
                .select("manager", "subordinate").distinct()
                .join(found.select("manager", "subordinate"), ["manager", "subordinate"], "left_anti"))
        depth += 1
        frontier = _cut(step.withColumn("depth", F.lit(depth)))
        if frontier.isEmpty():
            break
        found = found.unionByName(frontier)
        if depth % LEVELS_PER_TABLE == 0:
            found = _cut(found)
    return found.select("manager", "subordinate", F.col("depth").cast("int").alias("depth"))


def manager_cycles(s: Snapshot) -> DataFrame:
    """Doctors on a manager cycle, with the cycle's length and smallest username.

    Each doctor points to at most one manager, so the graph is a function f.
    After K doubling rounds (2^K >= number of doctors) the K-th pointer of
    every doctor that never runs off the graph lies on a cycle, and every
    cycle member is such a pointer; the running minimum carried along covers
    the whole cycle.
    """
    docs = s.app_user.filter(is_doctor("user_type"))
    nodes = docs.select(F.col("username").alias("x"))
    ptr = (docs.filter(F.col("doctor_manager").isNotNull())
           .select(F.col("username").alias("x"), F.col("doctor_manager").alias("y"))
           .join(nodes.select(F.col("x").alias("y")), "y", "left_semi")
           .withColumn("mn", F.col("x")))
    ptr = _cut(ptr)
    n = ptr.count()
    rounds = max(1, math.ceil(math.log2(n + 1)))
    for _ in range(rounds):
        ahead = ptr.select(F.col("x").alias("y"), F.col("y").alias("y2"), F.col("mn").alias("mn2"))
        ptr = _cut(ptr.join(ahead, "y").select("x", F.col("y2").alias("y"), F.least("mn", "mn2").alias("mn")))
    on_cycle = ptr.select(F.col("y").alias("x")).distinct()
    members = ptr.join(on_cycle, "x", "left_semi").select(F.col("x").alias("username"),
                                                         F.col("mn").alias("cycle_min"))
    sizes = members.groupBy("cycle_min").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return members.join(sizes, "cycle_min").select("username", "cycle_length", "cycle_min")


def supply_network_components(s: Snapshot) -> DataFrame:
    """Each hospital or manufacturer linked by purchases, labelled by the smallest name in its component."""
    heads = s.purchase.filter(F.col("hospital").isNotNull()).select(
        F.col("id").alias("transaction_id"), F.col("hospital").alias("a"))
    pairs = (s.purchase_item.select("transaction_id", F.col("manufacturer").alias("b"))
             .join(heads, "transaction_id").select("a", "b").distinct())
    pairs = _cut(pairs)
    # Every name first joins its smallest neighbour; links between those neighbours, mostly far fewer, keep groups together.
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = _cut(both.groupBy(F.col("a").alias("name")).agg(F.min("b").alias("b")).select("name", F.least("name", "b").alias("near")))
    links = _cut(pairs.join(first.select(F.col("name").alias("a"), F.col("near").alias("near_a")), "a")
                 .join(first.select(F.col("name").alias("b"), F.col("near").alias("near_b")), "b")
                 .filter("near_a != near_b").select(F.col("near_a").alias("a"), F.col("near_b").alias("b")).distinct())
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = _cut(first.select(F.col("near").alias("name")).distinct().withColumn("component", F.col("name")))
    while True:
        offered = (edges.join(labels.select(F.col("name").alias("b"), F.col("component").alias("c")), "b")
                   .groupBy(F.col("a").alias("name")).agg(F.min("c").alias("offer")))
        lower = labels.join(offered, "name", "left").select(
            "name", F.col("component").alias("old"), F.least("component", "offer").alias("near"))
        ahead = labels.select(F.col("name").alias("near"), F.col("component").alias("far"))
        nxt = _cut(lower.join(ahead, "near").select(
            "name", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("old")).alias("changed")))
        changed = nxt.filter("changed").count()
        labels = nxt.select("name", "component")
        if changed == 0:
            break
    return first.join(labels.withColumnRenamed("name", "near"), "near").select("name", "component")
