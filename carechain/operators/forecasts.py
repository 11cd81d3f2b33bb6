"""Forecasts of monthly product usage by exponential smoothing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.sources.tables import Snapshot

# (weight of a new month in the level, weight of a change of level in the trend).  A weight of 0 gives every month the
# same say, so that model is the plain mean.
MODELS = ((0.0, 0.0), (0.1, 0.0), (0.3, 0.0), (0.3, 0.1))
# The others replace the mean only if their squared errors so far are this much smaller: most usage is noise around a level.
CLEARLY_BETTER = 0.9


def _month(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at)


def _smoothed(level_weight: float, trend_weight: float) -> Callable[[Column, Column], Column]:
    """One month's step of a model: correct level and trend by the error of its own prediction."""

    def step(state: Column, used: Column) -> Column:
        error = used - (state["level"] + state["trend"])
        months = state["months"] + 1
        trend = state["trend"] + F.when(months > 1, error * (level_weight * trend_weight)).otherwise(0.0)
        level = state["level"] + state["trend"] + error * F.greatest(F.lit(level_weight), 1 / months)
        errors = state["errors"] + F.when(months > 1, error * error).otherwise(0.0)
        return F.struct(level.alias("level"), trend.alias("trend"), months.alias("months"), errors.alias("errors"))

    return step


def _outcome(place: int) -> Callable[[Column], Column]:
    """A model's errors, its place among the models (which settles ties) and its prediction."""
    share = 1.0 if place else CLEARLY_BETTER
    return lambda end: F.struct((end["errors"] * share).alias("errors"), F.lit(place).alias("place"), (end["level"] + end["trend"]).alias("predicted"))


def next_month(history: Column) -> Column:
    """Prediction for the month after ``history`` (array of double, one value per month, may be empty).

    Every model predicts each month from those before it; the one with the least squared errors predicts the next.
    """
    start = F.struct(*[F.lit(0.0).alias(k) for k in ("level", "trend", "months", "errors")])
    outcomes = [F.aggregate(history, start, _smoothed(*weights), _outcome(place)) for place, weights in enumerate(MODELS)]
    return F.array_min(F.array(*outcomes))["predicted"]


def product_demand_forecast(s: Snapshot) -> DataFrame:
    """Units of every product used in the last recorded month, as predicted without it, and predicted for the month after.

    Months run from the first to the last with any usage log; a month without entries counts as 0.  Usage is summed by
    month before the months of a product meet, so a task holds one number per month for a product, however often it is used.
    Products without a dated entry are left out.
    """
    first, last = s.usage_log.agg(F.min(_month(F.col("logged_at"))), F.max(_month(F.col("logged_at")))).first()
    if last is None:
        first = last = 0
    logs = s.usage_log.filter("logged_at IS NOT NULL").select(F.col("id").alias("usage_log_id"), _month(F.col("logged_at")).alias("month"))
    monthly = s.usage_log_entry.join(logs, "usage_log_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    products = monthly.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("month", "units"))).alias("months"))

    def with_gap(entry: Column, at: Column) -> Column:
        """A month's units and a 0 for each month up to the next one with entries."""
        following = F.coalesce(F.get("months", at + 1)["month"], F.lit(last + 1))
        return F.concat(F.array(entry["units"]), F.array_repeat(F.lit(0).cast("long"), following - entry["month"] - 1))

    series = products.select("product_id", F.concat(
        F.array_repeat(F.lit(0).cast("long"), F.col("months")[0]["month"] - first), F.flatten(F.transform("months", with_gap))).alias("units"))
    history = F.col("units").cast("array<double>")
    return series.select("product_id", F.element_at("units", -1).alias("actual"),
                         next_month(F.slice(history, 1, last - first)).alias("backtest"), next_month(history).alias("forecast"))
