"""Forecast daily consumer orders per state.

A state's forecast is the network's expected orders times the state's share. The network's weekly
seasonality and trend are estimated with medians, so they are robust to sale days and outages. Each
state's share is adjusted for its latest week and weekday pattern, with shrinkage at low volumes.
The full history is used, with exponentially decaying weights for older days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    lead,
    lit,
    log1p,
    percentile,
    pmod,
    sequence,
)

from lanemart.functions.logic import total, sum_where, zero_if_null
from lanemart.functions.numbers import ratio
from lanemart.operators.calendars import resolve_reporting_day
from lanemart.operators.frames import sum_by_keys
from lanemart.operators.marts import ORDERS
from lanemart.scratch import materialize

_STATE_COLUMN = "delivery_state_code"
_GROWTH_LAG_WEEKS = 4
_HALF_LIFE_DAYS = 28
# Shrinkage prior: a share adjustment gets half weight at this many expected orders.
_PRIOR_ORDERS = 400


def backtest_demand(district_mart: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the mart's last ``horizon_days`` from the preceding days and join the actuals.

    ``naive_orders`` is a seasonal naive baseline that repeats the last week before the forecast.
    """
    daily_orders = materialize(
        district_mart.groupBy(_STATE_COLUMN, "order_date").agg(
            F.sum(ORDERS).alias("orders")
        )
    )
    series = daily_orders.dropna(subset=_STATE_COLUMN)
    forecast = forecast_demand(
        series,
        date_sub(resolve_reporting_day(daily_orders), horizon_days),
        horizon_days,
    )
    actuals = series.toDF(_STATE_COLUMN, "forecast_date", "actual_orders")
    return forecast.join(actuals, [_STATE_COLUMN, "forecast_date"], "left").select(
        _STATE_COLUMN,
        "forecast_date",
        zero_if_null("actual_orders").alias("actual_orders"),
        "naive_orders",
        "forecast_orders",
    )


def forecast_demand(series: DataFrame, origin: Column, horizon_days: int) -> DataFrame:
    """Forecast each state's ``orders`` for ``horizon_days`` after ``origin`` from data up to it."""
    history = series.withColumn("age", datediff(origin, "order_date")).filter(
        "age >= 0"
    )
    network_daily = materialize(_network_daily_orders(history))
    log_growth = _estimate_daily_log_growth(network_daily)
    detrended_orders = col("orders") * exp(log_growth * col("age"))
    levels = network_daily.groupBy("weekday").agg(
        _recency_weighted_median(detrended_orders).alias("level")
    )

    days_ahead = col("days_ahead")
    weekday_horizons = sequence(7 - col("weekday"), lit(horizon_days + 7), lit(7))
    expected_orders = zero_if_null(
        col("level") * col("share") * exp(log_growth * days_ahead)
    )
    return (
        _state_shares(history)
        .join(levels, "weekday", "left")
        .withColumn("days_ahead", explode(weekday_horizons))
        .filter(days_ahead <= horizon_days)
        .select(
            _STATE_COLUMN,
            date_add(origin, days_ahead).alias("forecast_date"),
            col("own_last_week").alias("naive_orders"),
            F.round(expected_orders, 6).alias("forecast_orders"),
        )
    )


def _weekday_offset() -> Column:
    """Return the day of the week as an offset of 0 to 6 days before the forecast origin."""
    return pmod("age", 7).alias("weekday")


def _network_daily_orders(history: DataFrame) -> DataFrame:
    """Sum network-wide orders per day since the start of the history, filling gaps with 0."""
    all_ages = history.agg(explode(sequence(lit(0), F.max("age"))).alias("age"))
    return sum_by_keys(["age"], history.select("age", "orders"), all_ages).select(
        "*", _weekday_offset()
    )


def _estimate_daily_log_growth(network_daily: DataFrame) -> float:
    """Estimate the network's daily log growth rate using a recency-weighted median."""
    weekday_window = Window.partitionBy("weekday").orderBy("age")
    lagged_orders = lead("orders", _GROWTH_LAG_WEEKS).over(weekday_window)
    changes = network_daily.withColumn("change", log1p("orders") - log1p(lagged_orders))
    median_change = changes.agg(_recency_weighted_median(col("change"))).first()[0]
    return (median_change or 0.0) / (7 * _GROWTH_LAG_WEEKS)


def _recency_weight() -> Column:
    return F.pow(0.5, col("age") / _HALF_LIFE_DAYS)


def _recency_weighted_median(value: Column) -> Column:
    """Return an aggregate expression for the median of ``value``, weighting days by recency."""
    return percentile(value, 0.5, ceil(_recency_weight() * 1e9))


def _state_shares(history: DataFrame) -> DataFrame:
    """Estimate each state's ``share`` of the network's orders by weekday."""
    all_weekdays = explode(sequence(lit(0), lit(6))).alias("weekday")
    state_totals = sum_by_keys(
        [_STATE_COLUMN, "weekday"],
        history.groupBy(_STATE_COLUMN, _weekday_offset()).agg(
            *_recent_order_aggs("own")
        ),
        history.select(_STATE_COLUMN).distinct().select(_STATE_COLUMN, all_weekdays),
    )
    network_totals = history.groupBy(_weekday_offset()).agg(*_recent_order_aggs("all"))

    def sum_over_weekdays(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(_STATE_COLUMN))

    base_share = ratio(
        sum_over_weekdays("own_weighted"), sum_over_weekdays("all_weighted")
    )

    def compute_adjustment(state_orders: Column, network_orders: Column) -> Column:
        return (state_orders + _PRIOR_ORDERS) / (
            base_share * network_orders + _PRIOR_ORDERS
        )

    last_week_factor = compute_adjustment(
        sum_over_weekdays("own_last_week"), sum_over_weekdays("all_last_week")
    )
    weekday_factor = compute_adjustment(col("own_weighted"), col("all_weighted"))
    return state_totals.join(network_totals, "weekday", "left").withColumn(
        "share", base_share * last_week_factor * weekday_factor
    )


def _recent_order_aggs(prefix: str) -> list[Column]:
    """Return aggregate expressions for last week's orders and recency-weighted total orders."""
    return [
        sum_where(col("age") < 7, "orders").alias(f"{prefix}_last_week"),
        total(col("orders") * _recency_weight()).alias(f"{prefix}_weighted"),
    ]
