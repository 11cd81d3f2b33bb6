"""Call-log validation against its DuckDB statement, and typed requests on built rows."""

import pytest

from carechain import jobs
from carechain.sources import call_log as CL
from carechain.sources.tables import CALL_LOG_SCHEMA

from .helpers import diff, duck_rows, same_rows, spark_rows


@pytest.mark.parametrize("name,sql", [("parse_call_log", CL.PARSE_CALL_LOG_SQL),
                                      ("call_log_quality_summary", CL.CALL_LOG_QUALITY_SUMMARY_SQL)])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(folder, sql)
    assert same_rows(got, want), diff(got, want)


def test_requests_typed_and_deduplicated(spark):
    rows = [(1, None, "charge_hospital", ["H", " 12.50 "]), (1, None, "charge_hospital", ["H", " 12.50 "]),
            (2, None, "charge_hospital", ["H", "1e3"]), (3, None, "charge_hospital", ["H"]),
            (4, None, "charge_hospital", ["H", None]), (5, None, "add_transaction", ["T1", "H", "2022-02-30"]),
            (6, None, "add_transaction", ["T2", "H", None]), (7, None, "nope", [])]
    log = spark.createDataFrame(rows, CALL_LOG_SCHEMA)
    got = {r["seq"]: (r["amount_ok"], r["amount_value"]) for r in CL.requests(log, "charge_hospital").collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1][0] and str(got[1][1]).startswith("12.5") and got[2] == (False, None)
    assert got[3][0] is False and got[4][0] is False
    wf = {r["seq"]: r["well_formed"] for r in CL.parse_call_log(log).collect()}
    assert wf == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False}
