"""Impute missing sub-categories and delivery districts for order lines.

Both models use the highest-priority rule whose feature values appear in the training data and
predict the most frequent label for those values. The learned state is just a lookup table,
regardless of the number of items.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from lanemart.feeds import B2C
from lanemart.functions.keys import retail_provider_key
from lanemart.functions.labels import is_classified
from lanemart.functions.logic import all_of
from lanemart.functions.pincodes import unmasked_pincode
from lanemart.functions.text import normalize_text, trimmed
from lanemart.operators.geography import add_side_geography
from lanemart.operators.joins import Lookup
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize


class ImputationRule(NamedTuple):
    """String feature columns that predict a label backed by at least ``min_lines`` training lines."""

    columns: tuple[str, ...]
    min_lines: int = 1


_SUB_CATEGORY_RULES = (
    ImputationRule(("provider_key", "item_id")),
    ImputationRule(("item_id", "category")),
    ImputationRule(("provider_key", "category")),
    ImputationRule(("category",)),
    ImputationRule(("provider_key",)),
    ImputationRule(()),
)
_DISTRICT_RULES = (
    # Most deliveries are local, so the seller's district disambiguates cities with the same name.
    ImputationRule(("city", "seller_state_code", "seller_district"), min_lines=5),
    ImputationRule(("city",)),
    ImputationRule(("seller_state_code", "seller_district")),
    ImputationRule(("delivery_city",)),
    ImputationRule(()),
)


def impute_sub_categories(
    b2c_lines: DataFrame, training_cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict a sub-category for each group of lines outside the training set.

    This covers unlabelled lines, plus labelled lines from ``training_cutoff`` onwards, which serve
    as a holdout set for measuring accuracy.
    """
    is_labelled = is_classified(col("sub_category"))
    lines = filter_valid_lines(b2c_lines, B2C, rules).withColumn(
        "provider_key", retail_provider_key()
    )
    keys = ("provider_key", "item_id", "category", "sub_category")
    counts = _count_lines(
        lines, keys, is_labelled & (col("order_date") < training_cutoff)
    )
    predicted = predict_labels(counts, ["sub_category"], _SUB_CATEGORY_RULES)
    return predicted.select(
        *keys, "line_count", is_labelled.alias("is_labelled"), "predicted_sub_category"
    )


def impute_districts(
    b2c_lines: DataFrame,
    postal: Lookup,
    training_cutoff: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict a delivery district for each group of lines outside the training set.

    This covers lines without a usable pincode, plus geocoded lines from ``training_cutoff`` onwards.
    """
    to_pincode = trimmed(col("delivery_pincode"))
    lines = filter_valid_lines(b2c_lines, B2C, rules).withColumn(
        "to_pincode", to_pincode
    )
    label_cols = ("state_code", "district")
    is_geocoded = all_of(col(f"delivery_{name}").isNotNull() for name in label_cols)
    geocoded = add_side_geography(lines, postal, "delivery", "to_pincode").withColumns(
        {name: when(is_geocoded, col(f"delivery_{name}")) for name in label_cols}
    )
    keys = ("delivery_city", "seller_pincode", *label_cols)
    counts = _count_lines(
        geocoded, keys, is_geocoded & (col("order_date") < training_cutoff)
    ).withColumns(
        {
            # Apps mask cities the same way they mask pincodes.
            "city": normalize_text(unmasked_pincode(col("delivery_city"))),
            "from_pincode": trimmed(col("seller_pincode")),
        }
    )
    with_seller = add_side_geography(counts, postal, "seller", "from_pincode")
    predicted = predict_labels(with_seller, label_cols, _DISTRICT_RULES)
    return predicted.select(
        *keys, "line_count", "predicted_state_code", "predicted_district"
    )


def predict_labels(
    counts: DataFrame, label_cols: Sequence[str], rules: Sequence[ImputationRule]
) -> DataFrame:
    """Return the non-training rows with a ``predicted_`` column for each of ``label_cols``.

    ``counts`` must have distinct rows with ``is_training`` and ``line_count`` columns. The first
    rule with a match in the training data is used, and ties go to the smallest label.
    """
    join_keys = ["clue", "values"]
    most_frequent = F.min(
        struct((-col("lines")).alias("rarity"), struct(*label_cols).alias("label"))
    )
    min_lines = array(*(lit(rule.min_lines) for rule in rules))[col("clue")]
    label_lookup = materialize(
        _explode_by_rule(counts.filter("is_training"), rules)
        .groupBy(*join_keys, *label_cols)
        .agg(F.sum("line_count").alias("lines"))
        .filter(col("lines") >= min_lines)
        .groupBy(*join_keys)
        .agg(most_frequent["label"].alias("label"))
    )
    inference_rows = _explode_by_rule(counts.filter("NOT is_training"), rules)
    best_label = F.min(when(col("label").isNotNull(), struct("clue", "label")))["label"]
    return (
        Lookup.measured(label_lookup)
        .attach_to(inference_rows, join_keys)
        .groupBy(*counts.columns)
        .agg(*(best_label[name].alias(f"predicted_{name}") for name in label_cols))
    )


def _count_lines(
    lines: DataFrame, keys: Sequence[str], is_training: Column
) -> DataFrame:
    grouped = lines.groupBy(*keys, is_training.alias("is_training"))
    return materialize(grouped.agg(count("*").alias("line_count")))


def _explode_by_rule(df: DataFrame, rules: Sequence[ImputationRule]) -> DataFrame:
    """Emit each row once per rule whose feature columns are all non-null."""
    entries = (
        when(
            all_of(col(name).isNotNull() for name in rule.columns),
            struct(
                lit(rank).alias("clue"),
                array(*rule.columns).cast("array<string>").alias("values"),
            ),
        )
        for rank, rule in enumerate(rules)
    )
    return df.select("*", inline(array(*entries))).dropna(subset="clue")
