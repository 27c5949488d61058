"""Forecast a year of monthly visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, when

from starmart.analytics.visits import count_visits_per_period
from starmart.functions.numbers import count_or_zero
from starmart.scratch import materialize_with_metrics

_MONTHS = range(1, 13)


def forecast_visits(
    businesses: DataFrame,
    checkins: DataFrame,
    year: int,
    trend_years: int = 3,
    trend_damping: float = 0.5,
    prior_weight: int = 2000,
) -> DataFrame:
    """Return ``forecast_visits``, based on earlier years, and ``actual_visits`` per state and month of ``year``.

    The annual forecast is the previous year's total plus the damped mean growth over ``trend_years``. It is
    allocated to months by the state's seasonality, smoothed toward the pooled seasonality of all states with
    a pseudo-count of ``prior_weight`` visits. This stabilizes the forecast for states with few visits.
    """
    monthly = (
        count_visits_per_period(checkins, "month")
        .join(businesses.select("business_id", "state").dropna(), "business_id")
        .groupBy(
            "state",
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
        )
        .agg(F.sum("visit_count").alias("visits"))
    )
    is_past = col("year") < year
    monthly_totals = array(
        *(_sum_visits_if(is_past & (col("month") == month)) for month in _MONTHS)
    )
    monthly, metrics = materialize_with_metrics(monthly, pooled=monthly_totals)
    pooled_counts = [visits + 1 for visits in metrics["pooled"]]
    pooled_share = lit([visits / sum(pooled_counts) for visits in pooled_counts])[
        col("month") - 1
    ]

    month_spine = (
        monthly.where(is_past)
        .select("state")
        .distinct()
        .withColumn("month", explode(lit(list(_MONTHS))))
    )
    state_months = (
        monthly.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("state", "month")
        .agg(
            _sum_visits_if(col("year") == year).alias("actual_visits"),
            _sum_visits_if(is_past).alias("past"),
            _sum_visits_if(col("year") == year - 1).alias("last_year"),
            _sum_visits_if(col("year") == year - 1 - trend_years).alias("base_year"),
        )
    )
    past_total, last_year_total, base_year_total = (
        F.sum(name).over(Window.partitionBy("state"))
        for name in ("past", "last_year", "base_year")
    )
    annual_forecast = greatest(
        last_year_total
        + trend_damping * (last_year_total - base_year_total) / trend_years,
        lit(0.0),
    )
    seasonal_share = (col("past") + prior_weight * pooled_share) / (
        past_total + prior_weight
    )
    forecasts = state_months.withColumns(
        {
            "forecast_visits": annual_forecast * seasonal_share,
            "has_past": past_total > 0,
        }
    )
    return forecasts.where("has_past").select(
        "state", "month", "actual_visits", "forecast_visits"
    )


def _sum_visits_if(condition: Column) -> Column:
    return count_or_zero(F.sum(when(condition, col("visits"))))
