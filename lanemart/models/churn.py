"""Predict seller churn: which active sellers will have no orders next month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    datediff,
    dayofmonth,
    lag,
    last_day,
    lead,
    log1p,
    trunc,
    when,
)

from lanemart.functions.logic import zero_if_null
from lanemart.functions.times import month_start
from lanemart.models.classifier import train_classifier, with_probability
from lanemart.operators.calendars import resolve_reporting_day
from lanemart.scratch import materialize

_FEATURES = (
    "log_orders",
    "log_previous_orders",
    "silent_weeks",
    "log_missed_orders",
    "is_new",
)


def predict_seller_churn(b2c_fact: DataFrame, models_dir: str) -> DataFrame:
    """Predict ``churn_probability`` for the sellers active in the latest two months.

    The model is trained on the preceding months and saved in ``models_dir``. The ``churned``
    label is known for the earlier of the two months, so that month can be used for evaluation.
    """
    seller_months = materialize(build_seller_month_features(b2c_fact))
    latest_month = trunc(
        resolve_reporting_day(
            seller_months.withColumn("order_date", col("month_start"))
        ),
        "month",
    )
    month = col("month_start")
    examples = seller_months.dropna(subset="provider_key").withColumn(
        "churned", when(month < latest_month, ~col("sells_next_month"))
    )
    is_held_out = month >= add_months(latest_month, -1)
    model_path = train_classifier(
        examples.filter(~is_held_out), models_dir, "churned", _FEATURES
    )
    scored = with_probability(
        examples.filter(is_held_out), model_path, "churn_probability"
    )
    return scored.select(
        "provider_key", month, "order_count", "churned", "churn_probability"
    )


def build_seller_month_features(b2c_fact: DataFrame) -> DataFrame:
    """Build one row per seller and active month, with point-in-time features as of month end."""
    activity = b2c_fact.groupBy("provider_key", month_start()).agg(
        count_distinct("order_date", "network_order_id").alias("order_count"),
        F.max("order_date").alias("last_sale"),
    )
    month = col("month_start")
    orders = col("order_count")
    seller_window = Window.partitionBy("provider_key").orderBy(month)
    previous_month = lag(month).over(seller_window)
    sold_last_month = previous_month == add_months(month, -1)
    previous_orders = when(sold_last_month, lag(orders).over(seller_window))
    inactive_days = datediff(last_day(month), "last_sale")
    return activity.withColumns(
        {
            "log_orders": log1p(orders),
            "log_previous_orders": log1p(zero_if_null(previous_orders)),
            "silent_weeks": inactive_days / 7,
            # Expected orders between the last sale and month end, at the seller's daily rate so far.
            "log_missed_orders": log1p(
                inactive_days * orders / dayofmonth("last_sale")
            ),
            "is_new": previous_month.isNull().cast("double"),
            "sells_next_month": lead(month)
            .over(seller_window)
            .eqNullSafe(add_months(month, 1)),
        }
    )
