"""Forecast each product's daily units for the coming week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.arithmetic import to_fixed_point
from tillbook.operators.frames import project, summarize
from tillbook.sources.scratch import materialize
from tillbook.warehouse import open_tables

HALF_LIFE_DAYS = 28
DAYS_PER_WEEK = 7

_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
_WEIGHTED_UNITS = f"double(sum({to_fixed_point(f'units * pow({_DAILY_DECAY}D, -day)')}) FILTER (WHERE day < 0))"


def forecast_week(lines: DataFrame, first_day: date) -> DataFrame:
    """Return daily forecast and actual units for the week starting ``first_day``, for each product sold before it.

    Most products' sales are too sparse to estimate weekly seasonality, so the forecast is top-down:
    total units are forecast per weekday, then allocated by each product's recent share of sales. Both
    are exponentially weighted averages over the days before ``first_day``, with a four-week half-life.
    """
    with_day_offset = project(
        lines, "product_id", "quantity", day=f"datediff(order_date, DATE '{first_day}')"
    )
    sales = materialize(
        summarize(
            with_day_offset.filter(f"day < {DAYS_PER_WEEK}"),
            "product_id",
            "day",
            units="sum(quantity)",
        )
    )
    factors = ", ".join(
        f"{factor}D" for factor in _compute_weekday_factors(sales.filter("day < 0"))
    )

    actuals = ", ".join(
        f"sum(IF(day = {day}, units, 0))" for day in range(DAYS_PER_WEEK)
    )
    products = summarize(
        sales, "product_id", level=_WEIGHTED_UNITS, actuals=f"array({actuals})"
    )
    return project(
        products.filter("level IS NOT NULL").selectExpr(
            "*", "posexplode(actuals) AS (day, units)"
        ),
        "product_id",
        forecast_date=f"DATE '{first_day}' + day",
        actual_units="units",
        forecast_units=f"level * array({factors})[day]",
    )


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return each forecast day's seasonal factor: the expected units per weighted unit of historical sales."""
    rows = summarize(
        project(history, "*", weekday=f"pmod(day, {DAYS_PER_WEEK})"),
        "weekday",
        weighted=_WEIGHTED_UNITS,
        earliest="min(day)",
    ).collect()
    weighted_units = {row.weekday: row.weighted for row in rows}
    total = sum(sorted(weighted_units.values()))
    if not total:
        return [0.0] * DAYS_PER_WEEK
    weights = [0.0] * DAYS_PER_WEEK
    for day in range(min(row.earliest for row in rows), 0):
        weights[day % DAYS_PER_WEEK] += _DAILY_DECAY**-day
    # Fall back to the daily average for weekdays that the history is too short to cover.
    return [
        weighted_units.get(day, 0) / total / weight if weight else 1 / sum(weights)
        for day, weight in enumerate(weights)
    ]


def product_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 4, 27)
) -> DataFrame:
    """Return forecast and actual units per product for the week starting ``first_day``, for inventory planning."""
    return forecast_week(open_tables(spark, data_dir).table("dated_lines"), first_day)
