"""One extreme call never stops a batch: it alone is refused, or its exact result is stored."""

from decimal import Decimal

import datetime as dt

from pyspark.sql import functions as F

from carechain.functions.columns import contains_pattern
from carechain.operators import loads
from carechain.sources import call_log
from carechain.sources.tables import CALL_LOG_SCHEMA
from tests.helpers import make_snapshot

MANY = str(9 * 10 ** 18)


def run(spark, operator, name, args, **tables):
    log = spark.createDataFrame([(k, dt.datetime(2022, 1, 1), name, a) for k, a in enumerate(args)], CALL_LOG_SCHEMA)
    after, out = operator(make_snapshot(spark, **tables), call_log.requests(log, name))
    return after, [r["applied"] for r in out.orderBy("seq").collect()]


def hospital(budget):
    return [("H", "Hospital", *"abcd", 1, Decimal(budget), None)]


def test_budget_beyond_its_column(spark):
    args = ["B", *"abcd", "Hospital", "1", "1" + "0" * 15, None, *"abcd"]
    after, ok = run(spark, loads.add_business, "add_business", [args])
    assert ok == [False] and after.business.isEmpty()


def test_backslash_before_a_line_break(spark):
    table = spark.createDataFrame([("a\nb", "a\\\nb"), ("a\\", "\\"), ("ab", "a\\\nb")], "text string, value string")
    assert [r[0] for r in table.select(contains_pattern("text", "value")).collect()] == [True, True, False]


def test_misspelt_procedure_hides_its_arguments(spark):
    # Made-up call with a password under a procedure name that doesn't exist.
    log = spark.createDataFrame([(1, dt.datetime(2022, 1, 1), "ad_user", ["u", "e", "secret"])], CALL_LOG_SCHEMA)
    assert "secret" not in call_log.malformed_calls(log).select(F.explode("args")).toPandas()["col"].tolist()
