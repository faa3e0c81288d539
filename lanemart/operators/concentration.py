"""Measure how concentrated orders are among the top providers.

Running totals are computed over the providers' *distinct order counts*, not over the providers.
For n orders there are at most sqrt(2n) such counts, so the window stays small at any scale, and
tied providers share the same running total by construction.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, lit

from lanemart.functions.logic import sum_where
from lanemart.functions.numbers import ratio
from lanemart.functions.periods import Period
from lanemart.functions.times import month_start
from lanemart.operators.calendars import filter_month_to_date
from lanemart.operators.joins import Lookup
from lanemart.scratch import materialize

TOP_SHARE = Decimal("0.8")
_PERCENTAGE_COLUMN = "percentage_of_providers_meeting_80p"


def provider_running_orders(
    b2c_fact: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return month-to-date orders per provider, with a running total by descending order count."""
    month_df = filter_month_to_date(b2c_fact, as_of).withColumn(
        "month_start", month_start()
    )
    providers = materialize(_provider_orders(month_df, ["month_start"]))
    distribution = Lookup.measured(
        _cumulative_order_distribution(providers, ["month_start"])
    )
    ranked = distribution.attach_to(
        providers, ["month_start", "provider_orders"], "inner"
    )
    return ranked.select("provider_key", "provider_orders", "running_orders")


def seller_concentration(
    b2c_fact: DataFrame, as_of: date | None = None, share: Decimal = TOP_SHARE
) -> DataFrame:
    """Compute the percentage of providers that account for ``share`` of month-to-date orders."""
    month_df = filter_month_to_date(b2c_fact, as_of).withColumn(
        "month_start", month_start()
    )
    period = Period(col("first_day"), col("last_day"))
    metrics = _compute_concentration(month_df, ["month_start"], share)
    return metrics.select(
        period.label(" - ").alias("current_period"), _PERCENTAGE_COLUMN
    )


def concentration_history(b2c_fact: DataFrame, share: Decimal = TOP_SHARE) -> DataFrame:
    """Compute `seller_concentration` for every month and category."""
    group_cols = {
        "month_start": month_start(),
        "category": col("consolidated_categories"),
    }
    metrics = _compute_concentration(
        b2c_fact.withColumns(group_cols), list(group_cols), share
    )
    return metrics.select(
        *group_cols,
        "order_count",
        "provider_count",
        "top_providers",
        _PERCENTAGE_COLUMN
    )


def _provider_orders(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    orders = count_distinct("network_order_id").alias("provider_orders")
    return df.groupBy(*keys, "provider_key").agg(orders)


def _cumulative_order_distribution(
    providers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct order count, with the total orders of providers at or above it."""
    histogram = providers.groupBy(*keys, "provider_orders").agg(
        count("*").alias("providers"), count("provider_key").alias("named_providers")
    )
    window = Window.partitionBy(*keys).orderBy(desc("provider_orders"))
    bin_orders = col("provider_orders") * col("providers")
    return histogram.withColumn("running_orders", F.sum(bin_orders).over(window))


def _compute_concentration(
    df: DataFrame, keys: Sequence[str], share: Decimal
) -> DataFrame:
    """Count the providers whose running total is within ``share`` of each group's orders.

    The provider that crosses the threshold is excluded. Rows with a null provider are ranked as a
    single provider but are excluded from the total provider count.
    """
    totals = df.groupBy(*keys).agg(
        count_distinct("network_order_id").alias("order_count"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )
    within_share = col("running_orders") <= col("order_count") * lit(share)
    counts = (
        _cumulative_order_distribution(_provider_orders(df, keys), keys)
        .join(totals, list(keys))
        .groupBy(*totals.columns)
        .agg(
            F.sum("named_providers").alias("provider_count"),
            sum_where(within_share, "providers").alias("top_providers"),
        )
    )
    percentage = ratio(100 * col("top_providers"), "provider_count")
    return counts.withColumn(_PERCENTAGE_COLUMN, coalesce(percentage, lit(0.0)))
