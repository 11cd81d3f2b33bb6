"""Jobs that need the whole call log in call order, as ``job(spark, path)`` over a folder of ``<table>.parquet``.

``replay_call_log`` applies the log in ranges of seqs.  Every range writes a complete set of tables and the outcomes of
its calls, and then adds a line to the ``commits`` table; a run that was stopped goes on after the last such line.  The
tables before a range stay, so a call that arrives late goes back to the tables before it and on from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from carechain.operators import cascades, ledger, loads, updates
from carechain.operators.replay import FIRST, LAST, change_calls, price_history, replay
from carechain.session import cut_lineage, scratch_path
from carechain.sources import call_log
from carechain.sources.tables import Snapshot, load_call_log, load_snapshot, write_snapshot
from carechain.streaming.running import table_stream

COMMIT = "number long, after_seq long, until_seq long, folder string"
OUTCOMES = "seq long, proc_name string, applied boolean"


def committed(spark: SparkSession, out_dir: str) -> list:
    """The ranges that make up the current state, in order: one row per range, not per call."""
    try:
        rows = spark.read.schema(COMMIT).parquet(f"{out_dir}/commits").orderBy("number").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    current = []
    for row in rows:   # a range that starts earlier replaces those after its start
        current = [c for c in current if c["until_seq"] <= row["after_seq"]] + [row]
    return current


def apply_in_order(spark: SparkSession, path: str, calls: DataFrame, out_dir: str, calls_per_commit: int | None = None,
                   changed_from: int = LAST) -> None:
    """Bring the tables in ``out_dir`` up to the last of ``calls``, starting from those in ``path``.

    Ranges committed before are kept as far as they end before ``changed_from``.  ``calls_per_commit`` is about how many
    calls one range has; by default one range takes all.
    """
    while True:
        done = committed(spark, out_dir)
        number = done[-1]["number"] + 1 if done else 0
        done = [c for c in done if c["until_seq"] < changed_from]
        after = done[-1]["until_seq"] if done else FIRST
        left = calls.filter(F.col("seq") > after)
        count, last = left.agg(F.count(F.lit(1)), F.max("seq")).first()
        if not count:
            return
        until = last if not calls_per_commit or count <= calls_per_commit else left.agg(
            F.percentile_approx("seq", calls_per_commit / count)).first()[0]
        folder = f"{out_dir}/tables-{uuid.uuid4().hex}"
        result = replay(load_snapshot(spark, done[-1]["folder"] if done else path), left.filter(F.col("seq") <= until))
        write_snapshot(result.snapshot, folder)
        result.outcomes.write.parquet(f"{folder}/outcomes.parquet")
        spark.createDataFrame([(number, after, until, folder)], COMMIT).coalesce(1).write.mode("append").parquet(f"{out_dir}/commits")
        changed_from = LAST


def current_state(spark: SparkSession, path: str, out_dir: str) -> tuple[Snapshot, DataFrame]:
    """The tables after the last committed range, and the outcomes of all calls so far."""
    done = committed(spark, out_dir)
    if not done:
        return load_snapshot(spark, path), spark.createDataFrame([], OUTCOMES)
    return load_snapshot(spark, done[-1]["folder"]), spark.read.schema(OUTCOMES).parquet(*[f"{c['folder']}/outcomes.parquet" for c in done])


def replay_call_log(spark: SparkSession, path: str, out_dir: str | None = None, calls_per_commit: int | None = None) -> DataFrame:
    """Apply the whole call log in call order; the outcome (seq, proc_name, applied) of every change call.

    Give ``out_dir`` to go on after a stop: committed ranges are not applied again.
    """
    out_dir = out_dir or scratch_path(spark, "replay")
    apply_in_order(spark, path, change_calls(load_call_log(spark, path)), out_dir, calls_per_commit)
    return current_state(spark, path, out_dir)[1]


def stream_apply_call_log(spark: SparkSession, path: str, out_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Apply calls as they arrive, each in its place in call order; the outcome of every change call so far.

    A micro-batch stores its calls, goes back to the tables before the earliest new one, and replays from there.  Give
    ``out_dir`` to go on after a stop; a micro-batch that is run again finds its calls stored and changes nothing.
    """
    out_dir = out_dir or scratch_path(spark, "stream-replay")
    store = f"{out_dir}/calls"

    def apply(batch: DataFrame, number: int) -> None:
        change_calls(batch).write.mode("overwrite").parquet(f"{store}/batch={number:012d}")
        stored = spark.read.parquet(store).dropDuplicates(["seq"])
        known = current_state(spark, path, out_dir)[1].select("seq")
        first = stored.join(known, "seq", "left_anti").agg(F.min("seq")).first()[0]
        if first is not None:
            apply_in_order(spark, path, stored.drop("batch"), out_dir, changed_from=first)

    query = (table_stream(spark, path, "call_log", files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_state(spark, path, out_dir)[1]


def hospital_budget_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What every hospital's budget was, what charges and purchases took from it, and what is left after all calls.

    A hospital that was deleted and registered again counts from its last registration.
    """
    done = replay(load_snapshot(spark, path), change_calls(load_call_log(spark, path)))
    taken = done.payments.join(done.outcomes.select("seq", "proc_name"), "seq").groupBy(F.col("hospital").alias("key"))
    charge = F.col("proc_name") == "charge_hospital"
    taken = taken.agg(F.sum(F.when(charge, F.col("amount"))).alias("charged"), F.sum(F.when(~charge, F.col("amount"))).alias("spent"))
    hospitals = done.businesses.filter((F.col("to_seq") == LAST) & F.col("alive") & (F.col("business_type") == "Hospital"))
    closing = done.snapshot.business.select("name", F.col("budget").alias("closing_budget"))

    def total(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("decimal(38,4)").alias(column)

    return hospitals.select("name", "key", F.col("budget").alias("opening_budget")).join(taken, "key", "left").join(closing, "name").select(
        "name", "opening_budget", total("charged"), total("spent"), "closing_budget")


def stock_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Stock of every site and product before and after all calls, under the product's last id."""
    s = load_snapshot(spark, path)
    done = replay(s, change_calls(load_call_log(spark, path)))
    last_ids = done.products.filter((F.col("from_seq") > FIRST) | (F.col("to_seq") < LAST)).groupBy("key").agg(
        F.max_by("name", "to_seq").alias("last_id"), F.max("to_seq").alias("ends"))
    key = ["inventory_business", "product_id"]
    # Two products can have had the same last id, one after the other: the later one counts.
    opening = s.stock.withColumn("key", F.concat(F.lit("/"), "product_id")).join(last_ids, "key", "left").groupBy(
        "inventory_business", F.coalesce("last_id", "product_id").alias("product_id")).agg(
        F.max_by("quantity", F.coalesce("ends", F.lit(LAST))).alias("opening_quantity"))
    closing = done.snapshot.stock.select(*key, F.col("quantity").alias("closing_quantity"))
    change = F.coalesce("closing_quantity", F.lit(0)) - F.coalesce("opening_quantity", F.lit(0))
    return opening.join(closing, key, "full").select(*key, "opening_quantity", "closing_quantity", change.alias("net_change"))


def catalog_price_history(spark: SparkSession, path: str) -> DataFrame:
    """Since when and until when every listing had which price."""
    return price_history(load_snapshot(spark, path), change_calls(load_call_log(spark, path)))


# The operator that applies one procedure's calls by themselves.
ALONE = {
    "create_zero_inventory": loads.create_zero_inventory, "add_usage_log": loads.add_usage_log, "add_usage_log_entry": ledger.add_usage_log_entry,
    "add_business": loads.add_business, "add_transaction": loads.add_transaction, "add_transaction_item": ledger.add_transaction_item,
    "add_user": loads.add_user, "add_catalog_item": loads.add_catalog_item, "add_product": loads.add_product,
    "delete_product": cascades.delete_product, "delete_business": cascades.delete_business, "delete_user": cascades.delete_user,
    "delete_catalog_item": cascades.delete_catalog_item, "add_subtract_inventory": ledger.add_subtract_inventory,
    "move_inventory": ledger.move_inventory, "rename_product_id": cascades.rename_product_id, "update_business_address": updates.update_business_address,
    "charge_hospital": ledger.charge_hospital, "update_business_admin": updates.update_business_admin,
    "update_doctor_manager": updates.update_doctor_manager, "update_user_password": updates.update_user_password,
}


def replay_verdict_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every change call, judged in the full replay and among the calls of its own procedure alone."""
    s, log = load_snapshot(spark, path), load_call_log(spark, path)
    full = replay_call_log(spark, path)

    def requests(name: str) -> DataFrame:
        return cut_lineage(call_log.requests(log, name))

    repriced = requests("batch_update_catalog_item").filter("factor_ok").join(s.catalog_item, "manufacturer", "left_semi").select("seq", F.lit(True).alias("applied"))
    # Only the first clean-up finds anything when nothing else happens.
    doomed = cascades.zero_sites(s).join(s.inventory, "owner", "left_semi").limit(1).count()
    cleaned = requests("delete_zero_inventory").filter("shape_ok").agg(F.min("seq").alias("seq")).filter(F.lit(bool(doomed))).withColumn("applied", F.lit(True))
    alone = repriced.unionByName(cleaned)
    for name, operator in ALONE.items():
        # Each procedure is a job of its own: one plan of them all would fill the memory of Spark's driver.
        alone = alone.unionByName(cut_lineage(operator(s, requests(name))[1].filter("applied")))
    return full.join(alone.withColumnRenamed("applied", "batch"), "seq", "left").select(
        "seq", "proc_name", F.col("applied").alias("replay_applied"), F.coalesce("batch", F.lit(False)).alias("batch_applied"),
        (F.col("applied") != F.coalesce("batch", F.lit(False))).alias("changed"))
