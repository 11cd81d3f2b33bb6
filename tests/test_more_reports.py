"""Additional reports against their DuckDB statements, on three datasets."""

import pytest

from carechain import jobs
from carechain.operators import reports as R

from .helpers import diff, duck_rows, same_rows, spark_rows

CASES = [("monthly_hospital_spend", R.MONTHLY_HOSPITAL_SPEND_SQL),
         ("hospital_budget_utilization", R.HOSPITAL_BUDGET_UTILIZATION_SQL),
         ("manufacturer_stock_value", R.MANUFACTURER_STOCK_VALUE_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(folder, sql)
    assert same_rows(got, want), diff(got, want)
