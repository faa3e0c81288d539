"""Predict consumer order cancellations from features available when the order is placed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    floor,
    hour,
    isnull,
    log1p,
)

from lanemart.feeds import B2C
from lanemart.functions.labels import is_cancelled
from lanemart.functions.logic import first_matching_label
from lanemart.functions.text import trimmed
from lanemart.functions.times import parse_time
from lanemart.models.classifier import (
    CATEGORY_BUCKETS,
    train_classifier,
    with_probability,
)
from lanemart.operators.facts import clean_retail_lines
from lanemart.operators.geography import add_geography
from lanemart.operators.joins import Lookup
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize

_NUMERIC_FEATURES = ("log_items",)
_CATEGORICAL_FEATURES = (
    "seller_np",
    "provider_key",
    "category",
    "time_of_day",
    "reach",
)
# A provider or app needs a few hundred orders before its own rate outweighs the prior.
_PRIOR_PRECISION = 10.0


def build_order_features(
    b2c_lines: DataFrame, postal: Lookup, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one row per day and order, with its features and the ``is_cancelled`` label.

    Order size is measured in distinct items. The line count would leak the label, because
    a line is resent whenever its status changes.
    """
    orders = (
        clean_retail_lines(b2c_lines, B2C, rules)
        .dropna(subset="network_order_id")
        .groupBy("order_date", "network_order_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("seller_np", "provider_key", "category")
            ),
            *(trimmed(F.max(name)).alias(name) for name in B2C.pincodes.values()),
            bool_or(is_cancelled(col("order_status"))).alias("is_cancelled"),
            hour(parse_time(F.min("created_at"))).alias("hour"),
            log1p(approx_count_distinct("item_id", rsd=0.15)).alias("log_items"),
        )
    )
    reach_conditions = {
        "masked buyer": isnull("delivery_pincode"),
        "other state": col("delivery_state_code") != col("seller_state_code"),
        "same district": col("delivery_district") == col("seller_district"),
        "same state": col("delivery_state_code") == col("seller_state_code"),
    }
    return (
        add_geography(orders, B2C, postal)
        .withColumn(
            "reach", first_matching_label(reach_conditions, otherwise="unknown")
        )
        .withColumn("time_of_day", floor(col("hour") / 2).cast("string"))
        .select(
            "order_date",
            "network_order_id",
            "is_cancelled",
            *_NUMERIC_FEATURES,
            *_CATEGORICAL_FEATURES,
        )
    )


def train_cancellation_model(
    orders: DataFrame, models_dir: str, category_buckets: int = CATEGORY_BUCKETS
) -> str:
    """Train on `build_order_features` rows, save the model in ``models_dir`` and return its path."""
    model_args = (
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
        _PRIOR_PRECISION,
        category_buckets,
    )
    return train_classifier(orders, models_dir, "is_cancelled", *model_args)


def score_cancellations(orders: DataFrame, model_path: str) -> DataFrame:
    """Predict ``cancel_probability`` for each `build_order_features` row with the saved model."""
    scored = with_probability(orders, model_path, "cancel_probability")
    return scored.select(
        "order_date", "network_order_id", "is_cancelled", "cancel_probability"
    )


def train_and_score(orders: DataFrame, cutoff_date: date, models_dir: str) -> DataFrame:
    """Train on the orders before ``cutoff_date`` and score the rest with the saved model."""
    orders = materialize(orders)
    is_held_out = col("order_date") >= cutoff_date
    model_path = train_cancellation_model(orders.filter(~is_held_out), models_dir)
    return score_cancellations(orders.filter(is_held_out), model_path)
