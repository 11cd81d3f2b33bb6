"""Runnable jobs: each reads the tables from a folder and returns its result.

Every job has the signature ``job(spark, path)``, where ``path`` holds one
``<table>.parquet`` per table.  Parameterised reports answer the latest call
of that report captured in ``call_log`` (the arguments of its largest seq);
a report that was never called returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carechain.functions.columns import is_admin, is_doctor
from carechain.operators import audits, cascades, estimates, forecasts, graphs, ledger, loads, repair, reports, sourcing, updates
from carechain.session import cut_lineage, scratch_path, shared_folder
from carechain.sources import call_log
from carechain.sources.tables import load_call_log, load_snapshot, write_snapshot
from carechain.streaming import running


def latest_call_args(spark: SparkSession, path: str, proc_name: str) -> list | None:
    """Arguments of the latest captured call of ``proc_name``, or None if never called.

    Only one row (the arguments of the largest seq) reaches the Spark driver.
    """
    row = (load_call_log(spark, path).filter(F.col("proc_name") == proc_name)
           .agg(F.max_by("args", "seq").alias("a")).first())
    if row is None or row["a"] is None:
        return None
    return list(row["a"])


def _arg(args: list | None, i: int):
    return args[i] if args is not None and i < len(args) else None


def _parameterised(spark, path, proc_name, build) -> DataFrame:
    snapshot = load_snapshot(spark, path)
    args = latest_call_args(spark, path, proc_name)
    out = build(snapshot, args)
    return out if args is not None else out.filter(F.lit(False))


# ------------------------------------------------------------------ reports

def hospital_transactions_report(spark: SparkSession, path: str) -> DataFrame:
    return _parameterised(spark, path, "hospital_transactions_report", lambda s, a: (
        reports.hospital_transactions_report(s, _arg(a, 0), _arg(a, 1), _arg(a, 2))))


def num_of_admin_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.num_of_admin_list(load_snapshot(spark, path))


def product_usage_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.product_usage_list(load_snapshot(spark, path))


def hospital_total_expenditure(spark: SparkSession, path: str) -> DataFrame:
    return reports.hospital_total_expenditure(load_snapshot(spark, path))


def manufacturer_catalog_report(spark: SparkSession, path: str) -> DataFrame:
    return _parameterised(spark, path, "manufacturer_catalog_report", lambda s, a: (
        reports.manufacturer_catalog_report(s, _arg(a, 0))))


def doctor_subordinate_usage_log_report(spark: SparkSession, path: str) -> DataFrame:
    return _parameterised(spark, path, "doctor_subordinate_usage_log_report", lambda s, a: (
        reports.doctor_subordinate_usage_log_report(s, _arg(a, 0))))


def explore_product(spark: SparkSession, path: str) -> DataFrame:
    return _parameterised(spark, path, "explore_product", lambda s, a: (
        reports.explore_product(s, _arg(a, 0))))


def show_product_usage(spark: SparkSession, path: str) -> DataFrame:
    return reports.show_product_usage(load_snapshot(spark, path))


def show_hospital_aggregate_usage(spark: SparkSession, path: str) -> DataFrame:
    return reports.show_hospital_aggregate_usage(load_snapshot(spark, path))


def business_search(spark: SparkSession, path: str) -> DataFrame:
    return _parameterised(spark, path, "business_search", lambda s, a: (
        reports.business_search(s, _arg(a, 0), _arg(a, 1))))


def manufacturer_transaction_report(spark: SparkSession, path: str) -> DataFrame:
    return _parameterised(spark, path, "manufacturer_transaction_report", lambda s, a: (
        reports.manufacturer_transaction_report(s, _arg(a, 0))))


def get_user_types(spark: SparkSession, path: str) -> DataFrame:
    return reports.get_user_types(load_snapshot(spark, path))


# ------------------------------------------------------------------ batch reports

def priced_purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    return reports.priced_purchase_lines(load_snapshot(spark, path))


def all_hospital_transactions(spark: SparkSession, path: str) -> DataFrame:
    return reports.all_hospital_transactions(load_snapshot(spark, path))


def all_manufacturer_catalogs(spark: SparkSession, path: str) -> DataFrame:
    return reports.all_manufacturer_catalogs(load_snapshot(spark, path))


def all_manager_subordinate_usage(spark: SparkSession, path: str) -> DataFrame:
    return reports.all_manager_subordinate_usage(load_snapshot(spark, path))


def all_product_offers(spark: SparkSession, path: str) -> DataFrame:
    return reports.all_product_offers(load_snapshot(spark, path))


def all_manufacturer_transactions(spark: SparkSession, path: str) -> DataFrame:
    return reports.all_manufacturer_transactions(load_snapshot(spark, path))


def spend_by_hospital_and_manufacturer(spark: SparkSession, path: str) -> DataFrame:
    return reports.spend_by_hospital_and_manufacturer(load_snapshot(spark, path))


def revenue_by_manufacturer(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by_manufacturer(load_snapshot(spark, path))


def usage_by_hospital_and_product(spark: SparkSession, path: str) -> DataFrame:
    return reports.usage_by_hospital_and_product(load_snapshot(spark, path))


def business_search_batch(spark: SparkSession, path: str) -> DataFrame:
    """Every captured business search answered in one pass."""
    searches = call_log.requests(load_call_log(spark, path), "business_search")
    return reports.business_search_batch(load_snapshot(spark, path), searches)


# ------------------------------------------------------------------ audits

def _audit(fn):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return fn(load_snapshot(spark, path))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


catalog_capacity_violations = _audit(audits.catalog_capacity_violations)
doctor_capacity_violations = _audit(audits.doctor_capacity_violations)
zero_stock_positions = _audit(audits.zero_stock_positions)
empty_purchases = _audit(audits.empty_purchases)
unlisted_purchase_lines = _audit(audits.unlisted_purchase_lines)
repeated_line_keys = _audit(audits.repeated_line_keys)
credential_format_audit = _audit(audits.credential_format_audit)
shared_user_emails = _audit(audits.shared_user_emails)
cross_hospital_managers = _audit(audits.cross_hospital_managers)
buyer_seller_overlap_check = _audit(audits.buyer_seller_overlap_check)
referential_integrity_audit = _audit(audits.referential_integrity_audit)
product_co_purchase_pairs = _audit(audits.product_co_purchase_pairs)
hospital_stock_reconciliation = _audit(sourcing.hospital_stock_reconciliation)
sourcing_savings = _audit(sourcing.sourcing_savings)
product_demand_forecast = _audit(forecasts.product_demand_forecast)


def repair_references(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired tables and the quarantine to ``out_dir`` (default: a new folder under the checkpoint root)."""
    return repair.repair_references(load_snapshot(spark, path), out_dir or scratch_path(spark, "repaired"))[1]


manager_chain_closure = _audit(graphs.manager_chain_closure)
manager_cycles = _audit(graphs.manager_cycles)
supply_network_components = _audit(graphs.supply_network_components)

approx_transaction_count_per_hospital = _audit(estimates.approx_transaction_count_per_hospital)
approx_distinct_products_per_hospital = _audit(estimates.approx_distinct_products_per_hospital)
approx_top_used_products = _audit(estimates.approx_top_used_products)
approx_line_quantity_quantiles = _audit(estimates.approx_line_quantity_quantiles)
stratified_line_sample = _audit(estimates.stratified_line_sample)


# ------------------------------------------------------------------ call log

def parse_call_log(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Validate every distinct call; write one typed request table per procedure and a quarantine.

    The typed tables go to ``<out_dir>/requests/proc_name=<name>`` and the
    malformed calls, with their raw arguments, to ``<out_dir>/quarantine``.
    Passwords are written as digests only;
    ``out_dir`` defaults to a new folder under the checkpoint root.
    """
    log = load_call_log(spark, path)
    out_dir = out_dir or scratch_path(spark, "parsed-calls")
    # The hint gathers a procedure's calls and splits the large ones over several files.
    typed = call_log.typed_calls(log).hint("rebalance", "proc_name")
    typed.write.partitionBy("proc_name").mode("errorifexists").parquet(f"{out_dir}/requests")
    call_log.malformed_calls(log).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return call_log.parse_call_log(log)


def call_log_quality_summary(spark: SparkSession, path: str) -> DataFrame:
    return call_log.call_log_quality_summary(load_call_log(spark, path))


# ------------------------------------------------------------------ bulk changes

def apply_calls(spark: SparkSession, path: str, proc_name: str, operator, write: tuple[str, ...],
                out_dir: str | None = None):
    """Apply the captured calls of one procedure to the snapshot in ``path``.

    The changed tables are written to ``out_dir`` (default: a new folder
    under the checkpoint root) and read back, so the returned snapshot starts
    from stored data.  The call log is read and deduplicated once, however many
    tables change.  Returns (next snapshot, outcomes).
    """
    snapshot = load_snapshot(spark, path)
    reqs = cut_lineage(call_log.requests(load_call_log(spark, path), proc_name))
    nxt, outcome = operator(snapshot, reqs)
    out_dir = out_dir or scratch_path(spark, proc_name)
    written = write_snapshot(nxt, out_dir, only=write)
    outcome.write.mode("errorifexists").parquet(f"{out_dir}/outcomes.parquet")
    return written, spark.read.parquet(f"{out_dir}/outcomes.parquet")


def create_zero_inventory(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "create_zero_inventory", loads.create_zero_inventory, ("stock",))
    return s.stock


def add_usage_log(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "add_usage_log", loads.add_usage_log, ("usage_log",))
    return s.usage_log


def add_usage_log_entry(spark: SparkSession, path: str) -> DataFrame:
    _, out = apply_calls(spark, path, "add_usage_log_entry", ledger.add_usage_log_entry,
                         ("stock", "usage_log_entry"))
    return out


def add_business(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "add_business", loads.add_business, ("business", "inventory"))
    return s.business


def add_transaction(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "add_transaction", loads.add_transaction, ("purchase",))
    return s.purchase


def add_transaction_item(spark: SparkSession, path: str) -> DataFrame:
    _, out = apply_calls(spark, path, "add_transaction_item", ledger.add_transaction_item,
                         ("business", "stock", "purchase_item"))
    return out


def add_user(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "add_user", loads.add_user, ("app_user",))
    return s.app_user


def add_catalog_item(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "add_catalog_item", loads.add_catalog_item, ("catalog_item",))
    return s.catalog_item


def add_product(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "add_product", loads.add_product, ("product",))
    return s.product


def add_subtract_inventory(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "add_subtract_inventory", ledger.add_subtract_inventory, ("stock",))
    return s.stock


def move_inventory(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "move_inventory", ledger.move_inventory, ("stock",))
    return s.stock


def charge_hospital(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "charge_hospital", ledger.charge_hospital, ("business",))
    return s.business.filter(F.col("business_type") == "Hospital").select("name", "budget")


def update_business_address(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "update_business_address", updates.update_business_address, ("business",))
    return s.business.select("name", "address_street", "address_city", "address_state", "address_zip")


def update_business_admin(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "update_business_admin", updates.update_business_admin, ("app_user",))
    return s.app_user.filter(is_admin("user_type")).select("username", "admin_business")


def update_doctor_manager(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "update_doctor_manager", updates.update_doctor_manager, ("app_user",))
    return s.app_user.filter(is_doctor("user_type")).select("username", "doctor_manager")


def update_user_password(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "update_user_password", updates.update_user_password, ("app_user",))
    return s.app_user.select("username", "password")


def batch_update_catalog_item(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "batch_update_catalog_item", updates.batch_update_catalog_item,
                       ("catalog_item",))
    return s.catalog_item


def delete_product(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "delete_product", cascades.delete_product,
                       ("product", "catalog_item", "stock", "purchase_item", "usage_log_entry"))
    return s.product


def delete_zero_inventory(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "delete_zero_inventory", cascades.delete_zero_inventory,
                       ("inventory", "stock"))
    return s.inventory


def delete_business(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "delete_business", cascades.delete_business,
                       ("business", "inventory", "stock", "purchase", "purchase_item", "catalog_item",
                        "app_user", "usage_log", "usage_log_entry"))
    return s.business


def delete_user(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "delete_user", cascades.delete_user,
                       ("app_user", "usage_log", "usage_log_entry"))
    return s.app_user


def delete_catalog_item(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "delete_catalog_item", cascades.delete_catalog_item,
                       ("catalog_item", "purchase_item"))
    return s.catalog_item


def rename_product_id(spark: SparkSession, path: str) -> DataFrame:
    s, _ = apply_calls(spark, path, "rename_product_id", cascades.rename_product_id,
                       ("product", "catalog_item", "stock", "purchase_item", "usage_log_entry"))
    return s.product


def resolve_product_renames(spark: SparkSession, path: str) -> DataFrame:
    """Final id of every product renamed by the captured calls, following chains."""
    snapshot = load_snapshot(spark, path)
    decided = cascades.resolve_renames(snapshot.product, call_log.requests(load_call_log(spark, path),
                                                                           "rename_product_id"))
    return cascades.rename_map(decided).join(
        snapshot.product.select(F.col("id").alias("original_id")), "original_id", "left_semi")


# ------------------------------------------------------------------ streams

def stream_product_usage(spark: SparkSession, path: str) -> DataFrame:
    return running.stream_product_usage(spark, path)


def stream_hospital_usage(spark: SparkSession, path: str) -> DataFrame:
    return running.stream_hospital_usage(spark, path)


def stream_hospital_expenditure(spark: SparkSession, path: str) -> DataFrame:
    return running.stream_hospital_expenditure(spark, path)


def stream_hospital_budgets(spark: SparkSession, path: str) -> DataFrame:
    return running.stream_hospital_budgets(spark, path)


# ------------------------------------------------------------------ report refresh

def _sized(rows: DataFrame) -> DataFrame:
    """``rows`` written out and read back: knowing how few they are, Spark broadcasts them and needn't shuffle what they join."""
    path = scratch_path(rows.sparkSession, "sized")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# How each report is computed from a snapshot and the arguments of its latest call.
REPORTS = {
    "hospital_transactions_report": lambda s, a: reports.hospital_transactions_report(
        s.replace(purchase=_sized(s.purchase.filter(F.col("hospital") == F.lit(_arg(a, 0))))), _arg(a, 0), _arg(a, 1), _arg(a, 2)),
    "num_of_admin_list": lambda s, a: reports.num_of_admin_list(s),
    "product_usage_list": lambda s, a: reports.product_usage_list(s),
    "hospital_total_expenditure": lambda s, a: reports.hospital_total_expenditure(s),
    "manufacturer_catalog_report": lambda s, a: reports.manufacturer_catalog_report(s, _arg(a, 0)),
    "doctor_subordinate_usage_log_report": lambda s, a: reports.doctor_subordinate_usage_log_report(
        s, _arg(a, 0)),
    "explore_product": lambda s, a: reports.explore_product(s, _arg(a, 0)),
    "show_product_usage": lambda s, a: reports.show_product_usage(s),
    "show_hospital_aggregate_usage": lambda s, a: reports.show_hospital_aggregate_usage(s),
    "business_search": lambda s, a: reports.business_search(s, _arg(a, 0), _arg(a, 1)),
    "manufacturer_transaction_report": lambda s, a: reports.manufacturer_transaction_report(s, _arg(a, 0)),
    "get_user_types": lambda s, a: reports.get_user_types(s),
}


def refresh_report_tables(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Recompute the twelve reports and write each to ``<out_dir>/<report>_result``.

    Parameterised reports use the arguments of their latest captured call
    (found for all of them in one pass over the call log) and are empty when
    never called.  ``out_dir`` defaults to ``report-tables`` in the shared
    checkpoint folder; each refresh replaces the tables there.  Returns one row per
    report with the number of rows written.
    """
    out_dir = out_dir or f"{shared_folder(spark)}/carechain/report-tables"
    snapshot = load_snapshot(spark, path)
    parameterised = [name for name, spec in call_log.PROCEDURES.items() if name in REPORTS and spec]
    latest = {r["proc_name"]: list(r["a"]) for r in (
        load_call_log(spark, path).filter(F.col("proc_name").isin(parameterised))
        .groupBy("proc_name").agg(F.max_by("args", "seq").alias("a")).collect())}
    counts = []
    for name, build in REPORTS.items():
        args = latest.get(name)
        out = build(snapshot, args)
        if name in parameterised and args is None:
            out = out.filter(F.lit(False))
        target = f"{out_dir}/{name}_result"
        out.write.mode("overwrite").parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


# ------------------------------------------------------------------ additional reports

def monthly_hospital_spend(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_hospital_spend(load_snapshot(spark, path))


def hospital_budget_utilization(spark: SparkSession, path: str) -> DataFrame:
    return reports.hospital_budget_utilization(load_snapshot(spark, path))


def manufacturer_stock_value(spark: SparkSession, path: str) -> DataFrame:
    return reports.manufacturer_stock_value(load_snapshot(spark, path))
