"""Market basket analysis of sub-categories that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    product,
    size,
    sort_array,
)

from lanemart.functions.labels import is_classified
from lanemart.functions.numbers import ratio
from lanemart.operators.joins import Lookup
from lanemart.scratch import materialize

_BASKET_KEYS = ("network_order_id", "order_date")


def frequent_baskets(
    b2c_fact: DataFrame, min_support: Fraction = Fraction(2, 1000), min_baskets: int = 2
) -> DataFrame:
    """Find itemsets of two or more sub-categories that meet ``min_support`` and ``min_baskets``.

    A basket holds the classified sub-categories of one order on one day. ``lift`` is the ratio of
    an itemset's observed support to its expected support if its items were independent.
    """
    basket_items = materialize(
        b2c_fact.dropna(subset="network_order_id")
        .filter(is_classified(col("sub_category")))
        .select(*_BASKET_KEYS, "sub_category")
    )
    total_baskets = basket_items.select(*_BASKET_KEYS).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    # Infrequent sub-categories cannot appear in a frequent itemset. Pruning them caps basket size
    # at the number of frequent items, which is bounded by the support threshold.
    item_counts = (
        basket_items.groupBy("sub_category").count().filter(col("count") >= min_count)
    )
    frequent_items = Lookup.measured(materialize(item_counts))
    baskets = materialize(
        frequent_items.attach_to(basket_items, ["sub_category"], "inner")
        .groupBy(*_BASKET_KEYS)
        .agg(collect_set("sub_category").alias("items"))
        .filter(size("items") >= 2)
        .select("items")
    )

    exploded = _mine_frequent_itemsets(baskets, min_count).withColumn(
        "sub_category", explode("items")
    )
    support = ratio("freq", lit(total_baskets))
    return (
        frequent_items.attach_to(exploded, ["sub_category"], "inner")
        .groupBy("items", "freq")
        .agg(product(ratio("count", lit(total_baskets))).alias("by_chance"))
        .select(
            sort_array("items").alias("sub_categories"),
            size("items").alias("set_size"),
            col("freq").alias("basket_count"),
            support.alias("support"),
            ratio(support, "by_chance").alias("lift"),
        )
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    # FP-growth takes a fractional threshold. Subtract 0.5 so that it rounds up to the exact count.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count))
