"""Baseline forecasts for benchmarking the trained models, and forecast totals for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import adjust_count
from tidewater.operators.keyed import broadcast_if_small
from tidewater.plans.breaches.features import LABEL, filter_labelled, filter_unlabelled
from tidewater.sources.literal import create_dataframe

_TOTAL_COLUMNS = ["row_count", "unscored_count", "total_victims"]


def seasonal_mean_forecast(reports: DataFrame) -> DataFrame:
    """Return unlabelled reports with `estimate` set to the mean count for their sector and calendar month, if any."""
    history = filter_labelled(reports).filter("sector IS NOT NULL")
    means = history.groupBy("sector", "month").agg(F.avg(LABEL).alias("estimate"))
    return filter_unlabelled(reports).join(
        broadcast_if_small(means), ["sector", "month"], "left"
    )


def expanding_mean_backtest(reports: DataFrame) -> DataFrame:
    """Return labelled reports with their sector's mean over prior years as `estimate`, dropping those without one."""
    history = filter_labelled(reports).filter("sector IS NOT NULL")
    yearly = history.groupBy("sector", "year").agg(
        F.expr(f"sum(double({LABEL})) AS total"), F.expr("count(*) AS n")
    )
    prior_years_window = "OVER (PARTITION BY sector ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    means = yearly.selectExpr(
        "sector",
        "year",
        f"sum(total) {prior_years_window} / sum(n) {prior_years_window} AS estimate",
    )
    return history.join(
        broadcast_if_small(means.filter("estimate IS NOT NULL")), ["sector", "year"]
    )


def monthly_totals(scored: DataFrame) -> DataFrame:
    """Convert each `estimate` to a conservative integer count, and sum per yyyy-MM `period` and overall ('all')."""
    forecasts = scored.select(
        "year", "month", adjust_count(F.col("estimate")).alias("forecast")
    )
    monthly = forecasts.groupBy("year", "month").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(forecast IS NULL) AS unscored_count"),
        F.expr("coalesce(sum(forecast), 0) AS total_victims"),
    )
    periods = monthly.selectExpr(
        "explode(array(format_string('%04d-%02d', year, month), 'all')) AS period",
        *_TOTAL_COLUMNS,
    )
    with_default_total = periods.union(
        create_dataframe(scored.sparkSession, [("all", 0, 0, 0)], periods.schema)
    )
    return with_default_total.groupBy("period").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _TOTAL_COLUMNS)
    )
