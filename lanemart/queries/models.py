"""Machine learning queries. Models are trained on earlier dates and applied to later ones.

``learn_before`` is the training cutoff and defaults to the last monthly publication date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanemart.feeds import B2C, CATALOG
from lanemart.models import (
    assortment,
    cancellation,
    churn,
    demand,
    imputation,
    segments,
)
from lanemart.operators import marts
from lanemart.queries.inputs import Inputs, get_last_publication_time
from lanemart.rules import DEFAULT_RULES, Rules


def cancellation_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    learn_before: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train and save a B2C cancellation model, then score orders from the cutoff onward."""
    inputs = Inputs(spark, data_dir, target, rules)
    features_df = cancellation.build_order_features(
        inputs.lines(B2C), inputs.postal, rules=rules
    )
    model_path = f"{inputs.warehouse.root}/models/cancellation"
    return cancellation.train_and_score(
        features_df, _resolve_training_cutoff(learn_before), model_path
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest a two-week forecast of daily orders per state against the latest two weeks."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return demand.backtest_demand(marts.district_daily(inputs.fact(B2C)))


def district_segments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster delivery districts into four segments by their order category mix."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return segments.segment_districts(marts.category_daily(inputs.fact(B2C)))


def sub_category_imputation(
    spark: SparkSession,
    data_dir: str,
    learn_before: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Impute missing sub-categories for order lines."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return imputation.impute_sub_categories(
        inputs.lines(B2C), _resolve_training_cutoff(learn_before), rules=rules
    )


def district_imputation(
    spark: SparkSession,
    data_dir: str,
    learn_before: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Impute delivery districts for order lines with a masked or unknown pincode."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return imputation.impute_districts(
        inputs.lines(B2C),
        inputs.postal,
        _resolve_training_cutoff(learn_before),
        rules=rules,
    )


def seller_churn_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a seller churn model and score sellers from the latest two months."""
    inputs = Inputs(spark, data_dir, target, rules)
    return churn.predict_seller_churn(
        inputs.unlocated(B2C), f"{inputs.warehouse.root}/models/churn"
    )


def assortment_recommendations(
    spark: SparkSession, data_dir: str, learn_before: date | None = None
) -> DataFrame:
    """Recommend three sub-categories for each seller to list next."""
    return assortment.recommend_assortment(
        Inputs(spark, data_dir).lines(CATALOG), _resolve_training_cutoff(learn_before)
    )


def _resolve_training_cutoff(learn_before: date | None) -> date:
    return learn_before or get_last_publication_time().date()
