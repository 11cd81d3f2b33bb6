"""Usage forecasts against a plain model, and against the mean as the predictor to beat."""

import datetime as dt
from collections import defaultdict

import pytest

from carechain.operators.forecasts import product_demand_forecast
from carechain.sources.tables import load_snapshot
from tests.helpers import duck_rows, make_snapshot


def _snapshot(spark, use):
    """One log per month from January 2020 on, with the units of each product in it."""
    months = max(len(v) for v in use.values())
    at = [dt.datetime(2020 + m // 12, m % 12 + 1, 15) for m in range(months)]
    entries = [(str(m), p, q) for p, v in use.items() for m, q in enumerate(v) if q is not None]
    return make_snapshot(spark, usage_log=[(str(m), None, t) for m, t in enumerate(at)] + [("undated", None, None)],
                         usage_log_entry=[*entries, ("undated", "a", 1000), ("missing", "a", 1000), ("undated", "never", 1)])


def _predictions(spark, use):
    return {r["product_id"]: tuple(r)[1:] for r in product_demand_forecast(_snapshot(spark, use)).collect()}


def test_levels_jumps_and_trends(spark):
    use = {"a": [10] * 24, "late": [None] * 20 + [6, None, 6, None], "jump": [5] * 12 + [50] * 12, "rising": list(range(0, 240, 10)),
           "returned": [None] * 23 + [-4], "noise": [4, 6] * 12}
    got = _predictions(spark, use)
    assert set(got) == set(use)
    assert got["a"] == pytest.approx((10, 10, 10))
    assert got["returned"] == pytest.approx((-4, 0, -4 / 24), abs=1.0)
    assert got["late"][0] == 0 and 0 < got["late"][2] < 6
    assert got["noise"] == pytest.approx((6, 5, 5), abs=0.1)            # the mean, no running after the last month
    assert got["jump"][2] == pytest.approx(50, abs=8)                   # the mean would be 27.5
    assert got["rising"][2] == pytest.approx(240, abs=30)               # the mean would be 115


def test_last_month_never_reaches_the_backtest(spark):
    use = {"a": [3, 9, 1, 7, 4, 8], "b": [1, 2, 3, 4, 5, 6], "c": [2, None, None, None, None, 5]}
    before = _predictions(spark, use)
    after = _predictions(spark, {p: [*v[:-1], v[-1] + 100_000] for p, v in use.items()})
    for p in use:
        assert after[p][0] == before[p][0] + 100_000 and after[p][1] == before[p][1] and after[p][2] > before[p][2]


def test_one_month_and_no_month(spark):
    assert _predictions(spark, {"a": [7]}) == {"a": (7, 0.0, 7.0)}
    assert product_demand_forecast(make_snapshot(spark, usage_log_entry=[("1", "a", 1)])).count() == 0


def test_errors_on_stored_usage(spark, medium_dir):
    use = defaultdict(dict)
    for product, month, units in duck_rows(medium_dir, """
            SELECT product_id, year(logged_at) * 12 + month(logged_at), sum(quantity) FROM usage_log_entry
            JOIN usage_log ON id = usage_log_id WHERE logged_at IS NOT NULL GROUP BY ALL"""):
        use[product][month] = int(units)
    (first, last), = duck_rows(medium_dir, "SELECT min(year(logged_at) * 12 + month(logged_at)), max(year(logged_at) * 12 + month(logged_at)) FROM usage_log")
    got = {r["product_id"]: r for r in product_demand_forecast(load_snapshot(spark, medium_dir)).collect()}
    assert {p: r["actual"] for p, r in got.items()} == {p: u.get(last, 0) for p, u in use.items()}
    means = {p: sum(n for m, n in u.items() if m < last) / (last - first) for p, u in use.items()}
    error = sum((r["backtest"] - r["actual"]) ** 2 for r in got.values())
    assert error <= 1.1 * sum((means[p] - r["actual"]) ** 2 for p, r in got.items())
