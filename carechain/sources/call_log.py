"""The captured stream of procedure calls, turned into typed request batches.

``call_log`` rows hold ``seq`` (call order), ``called_at``, ``proc_name`` and
``args`` (the arguments as the caller typed them, in signature order).  Some
rows are delivered twice (identical copies sharing a seq), some arrive late,
and numeric arguments may be NULL, padded with spaces or not numbers at all.

``requests`` gives one row per distinct seq of one procedure, with every
argument under its name and, for typed arguments, ``<name>_value`` (the parsed
value, NULL when it does not parse) and ``<name>_ok`` (whether it parses under
the procedure's rule).  Keys and free text are kept exactly as typed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.functions import columns as C

# Argument kinds:
#   key/text  kept as typed, never checked here
#   int!      integer, never NULL        dec!  decimal, never NULL
#   int       integer or NULL            dec   decimal or NULL
#   date      YYYY-MM-DD or NULL         ts    YYYY-MM-DD HH:MM:SS or NULL
PROCEDURES: dict[str, list[tuple[str, str]]] = {
    # postings and loads
    "add_transaction_item": [("transaction_id", "key"), ("product_id", "key"), ("manufacturer", "key"),
                             ("count", "int!")],
    "add_transaction": [("transaction_id", "key"), ("hospital", "key"), ("date", "date")],
    "add_usage_log": [("usage_log_id", "key"), ("doctor", "key"), ("timestamp", "ts")],
    "add_usage_log_entry": [("usage_log_id", "key"), ("product_id", "key"), ("count", "int!")],
    "create_zero_inventory": [("business", "key"), ("product_id", "key")],
    "add_subtract_inventory": [("product_id", "key"), ("business", "key"), ("delta", "int!")],
    "move_inventory": [("supplier", "key"), ("consumer", "key"), ("product_id", "key"), ("count", "int!")],
    "charge_hospital": [("hospital", "key"), ("amount", "dec!")],
    "batch_update_catalog_item": [("manufacturer", "key"), ("factor", "dec!")],
    # updates
    "update_business_address": [("name", "key"), ("street", "text"), ("city", "text"), ("state", "text"),
                                ("zip", "text")],
    "update_business_admin": [("admin_username", "key"), ("business", "key")],
    "update_doctor_manager": [("doctor_username", "key"), ("manager_username", "key")],
    "update_user_password": [("username", "key"), ("new_password", "text")],
    "rename_product_id": [("product_id", "key"), ("new_product_id", "key")],
    # registrations
    "add_user": [("username", "key"), ("email", "text"), ("password", "text"), ("fname", "text"),
                 ("lname", "text"), ("user_type", "text"), ("managing_business", "key"),
                 ("working_hospital", "key")],
    "add_business": [("name", "key"), ("street", "text"), ("city", "text"), ("state", "text"), ("zip", "text"),
                     ("business_type", "text"), ("max_doctors", "int"), ("budget", "dec"),
                     ("catalog_capacity", "int"), ("inventory_street", "text"), ("inventory_city", "text"),
                     ("inventory_state", "text"), ("inventory_zip", "text")],
    "add_catalog_item": [("manufacturer", "key"), ("product_id", "key"), ("price", "dec")],
    "add_product": [("product_id", "key"), ("color", "text"), ("name_type", "text")],
    # deletes
    "delete_product": [("product_id", "key")],
    "delete_business": [("name", "key")],
    "delete_user": [("username", "key")],
    "delete_catalog_item": [("manufacturer", "key"), ("product_id", "key")],
    "delete_zero_inventory": [],
    # reports
    "hospital_transactions_report": [("hospital", "key"), ("sort_by", "text"), ("sort_direction", "text")],
    "manufacturer_catalog_report": [("manufacturer", "key")],
    "manufacturer_transaction_report": [("manufacturer", "key")],
    "doctor_subordinate_usage_log_report": [("username", "key")],
    "explore_product": [("product_id", "key")],
    "business_search": [("search_parameter", "text"), ("search_value", "text")],
    "num_of_admin_list": [],
    "product_usage_list": [],
    "hospital_total_expenditure": [],
    "show_product_usage": [],
    "show_hospital_aggregate_usage": [],
    "get_user_types": [],
}

REPORTS = (
    "hospital_transactions_report", "num_of_admin_list", "product_usage_list", "hospital_total_expenditure",
    "manufacturer_catalog_report", "doctor_subordinate_usage_log_report", "explore_product",
    "show_product_usage", "show_hospital_aggregate_usage", "business_search",
    "manufacturer_transaction_report", "get_user_types",
)

CHANGE_PROCEDURES = tuple(p for p in PROCEDURES if p not in REPORTS)


def _parsed(kind: str, raw: Column) -> tuple[Column | None, Column | None]:
    """(value, ok) for a typed argument; (None, None) for keys and text."""
    if kind == "int!":
        value, ok = C.integer_value(raw), C.integer_ok(raw)
    elif kind == "int":
        # Capacities are 32-bit columns: a number outside that range does not parse.
        value = C.integer_value(raw, "int")
        ok = C.integer_ok(raw) & value.isNotNull()
    elif kind in ("dec!", "dec"):
        value, ok = C.decimal_value(raw), C.decimal_ok(raw)
    elif kind == "date":
        value, ok = C.date_value(raw), C.date_ok(raw)
    elif kind == "ts":
        value, ok = C.timestamp_value(raw), C.timestamp_ok(raw)
    else:
        return None, None
    if not kind.endswith("!"):
        ok = raw.isNull() | ok
    return value, ok


def _readable(kind: str, raw: Column) -> Column | None:
    """Whether an argument is written as its type asks, however large the number."""
    pattern = {"int!": C.INTEGER_TEXT, "int": C.INTEGER_TEXT, "dec!": C.DECIMAL_TEXT, "dec": C.DECIMAL_TEXT}.get(kind)
    if pattern is None:
        return _parsed(kind, raw)[1]
    ok = F.coalesce(F.trim(raw).rlike(pattern), F.lit(False))
    return ok if kind.endswith("!") else raw.isNull() | ok


# Arguments given in plain text that must only be stored as digests.
SECRET_ARGUMENTS = ("password", "new_password")


def distinct_calls(call_log: DataFrame) -> DataFrame:
    """One row per seq: repeated deliveries are identical copies."""
    return call_log.dropDuplicates(["seq"])


def _well_formed(proc: Column, args: Column) -> Column:
    cases = None
    for name, spec in PROCEDURES.items():
        checks = [F.size(args) == len(spec)]
        for i, (_, kind) in enumerate(spec):
            ok = _readable(kind, F.get(args, i))
            if ok is not None:
                checks.append(ok)
        cond = reduce(lambda a, b: a & b, checks)
        cases = (F.when(proc == name, cond) if cases is None else cases.when(proc == name, cond))
    return F.coalesce(cases.otherwise(F.lit(False)), F.lit(False))


def parse_call_log(call_log: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, called_at, proc_name, n_args, well_formed.

    A call is well formed when its procedure is known, it has that
    procedure's number of arguments, and every typed argument parses.
    """
    calls = distinct_calls(call_log)
    return calls.select("seq", "called_at", "proc_name", F.size("args").cast("int").alias("n_args"),
                        _well_formed(F.col("proc_name"), F.col("args")).alias("well_formed"))


def call_log_quality_summary(call_log: DataFrame) -> DataFrame:
    """Per procedure name: stored rows, distinct calls, repeated deliveries, malformed calls."""
    stored = call_log.groupBy("proc_name").agg(F.count(F.lit(1)).alias("rows"))
    calls = (parse_call_log(call_log).groupBy("proc_name")
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.sum(F.when(~F.col("well_formed"), 1).otherwise(0)).cast("bigint").alias("malformed")))
    return (stored.join(calls, "proc_name")
            .select("proc_name", "rows", "calls", (F.col("rows") - F.col("calls")).alias("repeated_rows"),
                    "malformed"))


def requests(call_log: DataFrame, proc_name: str) -> DataFrame:
    """Typed requests of one procedure, one row per distinct seq.

    Columns: seq, called_at, n_args, shape_ok (the argument count matches),
    each argument by name (text as typed; of a password only its SHA-1
    digest), and ``<name>_value`` and ``<name>_ok`` for typed arguments.  A call with the wrong number of
    arguments gets NULL arguments and ``shape_ok`` false.
    """
    spec = PROCEDURES[proc_name]
    calls = distinct_calls(call_log.filter(F.col("proc_name") == proc_name))
    shape_ok = F.size("args") == len(spec)
    cols = [F.col("seq"), F.col("called_at"), F.size("args").cast("int").alias("n_args"),
            shape_ok.alias("shape_ok")]
    for i, (name, kind) in enumerate(spec):
        raw = F.when(shape_ok, F.get(F.col("args"), i))
        cols.append((C.sha1_hex(raw) if name in SECRET_ARGUMENTS else raw).alias(name))
        value, ok = _parsed(kind, raw)
        if value is not None:
            cols.append(value.alias(f"{name}_value"))
            cols.append((shape_ok & ok).alias(f"{name}_ok"))
    return calls.select(*cols)


def malformed_calls(call_log: DataFrame) -> DataFrame:
    """Calls that are not well formed, with their raw arguments (for quarantine).

    In a malformed call any argument may be the password, so those of the procedures that take one
    are all replaced by their digests.  The same goes for unknown procedures, as their name may be a misspelt one.
    """
    secret = [name for name, spec in PROCEDURES.items() if any(a in SECRET_ARGUMENTS for a, _ in spec)]
    calls = distinct_calls(call_log)
    return (calls.withColumn("well_formed", _well_formed(F.col("proc_name"), F.col("args")))
            .filter(~F.col("well_formed")).drop("well_formed")
            .withColumn("args", F.when(F.col("proc_name").isin(secret) | ~F.col("proc_name").isin(list(PROCEDURES)), F.transform("args", C.sha1_hex)).otherwise(F.col("args"))))


def typed_calls(call_log: DataFrame) -> DataFrame:
    """Every well-formed call, once, with its arguments by name, typed, in one wide table.

    Written partitioned by proc_name, each procedure's partition is its typed
    request table; a column a procedure does not take is NULL there.
    """
    calls = distinct_calls(call_log)
    names: dict[str, str] = {}
    for spec in PROCEDURES.values():
        for name, kind in spec:
            names.setdefault(name, kind)
    proc = F.col("proc_name")
    cols = [F.col("seq"), F.col("called_at"), proc, F.size("args").cast("int").alias("n_args"),
            _well_formed(proc, F.col("args")).alias("well_formed")]
    for name, kind in names.items():
        raw = None
        for p, spec in PROCEDURES.items():
            for i, (n, _) in enumerate(spec):
                if n == name:
                    pick = F.when((proc == p) & (F.size("args") == len(spec)), F.get(F.col("args"), i))
                    raw = pick if raw is None else F.coalesce(raw, pick)
        cols.append((C.sha1_hex(raw) if name in SECRET_ARGUMENTS else raw).alias(name))
        value, _ = _parsed(kind, raw)
        if value is not None:
            cols.append(value.alias(f"{name}_value"))
    return calls.select(*cols).filter("well_formed")


def _duck_ok(kind: str, raw: str) -> str | None:
    t = f"trim({raw})"
    if kind in ("int!", "int"):
        ok = f"(regexp_full_match({t}, '[+-]?[0-9]+'))"
    elif kind in ("dec!", "dec"):
        ok = f"(regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?'))"
    elif kind == "date":
        ok = f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({t} AS DATE) IS NOT NULL)"
    elif kind == "ts":
        ok = (f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
              f"AND TRY_STRPTIME({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
    else:
        return None
    ok = f"coalesce({ok}, false)"
    return ok if kind.endswith("!") else f"({raw} IS NULL OR {ok})"


def _duck_well_formed() -> str:
    cases = []
    for name, spec in PROCEDURES.items():
        checks = [f"len(args) = {len(spec)}"]
        for i, (_, kind) in enumerate(spec):
            ok = _duck_ok(kind, f"args[{i + 1}]")
            if ok:
                checks.append(ok)
        cases.append(f"WHEN proc_name = '{name}' THEN {' AND '.join(checks)}")
    return "CASE " + " ".join(cases) + " ELSE false END"


# DuckDB statement of the validation rule, generated from the same argument table.
PARSE_CALL_LOG_SQL = f"""
SELECT seq, any_value(called_at) AS called_at, any_value(proc_name) AS proc_name,
       CAST(any_value(len(args)) AS INTEGER) AS n_args, any_value({_duck_well_formed()}) AS well_formed
FROM call_log GROUP BY seq
"""

CALL_LOG_QUALITY_SUMMARY_SQL = f"""
WITH c AS ({PARSE_CALL_LOG_SQL}),
r AS (SELECT proc_name, count(*) AS rows FROM call_log GROUP BY proc_name)
SELECT r.proc_name, CAST(r.rows AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS calls,
       CAST(r.rows - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN NOT c.well_formed THEN 1 ELSE 0 END) AS BIGINT) AS malformed
FROM r JOIN c ON c.proc_name = r.proc_name GROUP BY r.proc_name, r.rows
"""
