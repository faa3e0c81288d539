"""Data quality checks for raw feeds: completeness, regressions, freshness and volume anomalies."""

from calendar import monthrange
from collections.abc import Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    rank,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from lanemart.feeds import B2C, Feed
from lanemart.functions.labels import CANCELLED
from lanemart.functions.logic import any_of, first_matching_label, total
from lanemart.functions.numbers import ratio
from lanemart.functions.times import month_start
from lanemart.operators.calendars import cross_join_calendar
from lanemart.operators.frames import sum_by_keys, union_labelled
from lanemart.operators.screening import filter_dated_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize
from lanemart.tables import DEFECT_COUNTERS

FRESHNESS_LAG = timedelta(weeks=4)

# For each defect counter: the column to check, then any placeholder substrings treated as missing.
_CHECKS = {
    "null_fulfilment_id": ("fulfillment_id",),
    "null_net_tran_id": ("network_transaction_id",),
    "null_qty": ("qty",),
    "null_itm_fulfilment_id": ("item_fulfillment_id",),
    "null_del_pc": ("delivery_pincode", "XXX"),
    "null_created_date_time": ("created_at",),
    "null_domain": ("domain",),
    "null_del_cty": ("delivery_city", "XXX"),
    "null_cans_code": ("cancellation_code", "Item Out of Stock", "std:011"),
    "null_cans_dt_time": ("cancelled_at",),
    "null_ord_stats": ("order_status",),
    "null_fulfil_status": ("fulfillment_status",),
    "null_itm_cat": ("sub_category",),
    "null_cat_cons": ("category",),
    "null_sell_pincode": ("seller_pincode", "XXXX"),
    "null_prov_id": ("provider_id",),
    "null_itm_id": ("item_id",),
    "null_sell_np": ("seller_np",),
    "null_net_ord_id": ("network_order_id",),
    "null_sell_cty": ("seller_city",),
}
# These counters apply only to cancelled lines.
_CANCELLATION_COUNTERS = ("null_cans_code", "null_cans_dt_time")


def count_defects(b2c_lines: DataFrame) -> DataFrame:
    """Count defects by order date and seller app in a batch or streaming DataFrame of B2C lines.

    All counts are line-level. Test traffic is included and values are checked without cleaning.
    """
    is_cancelled = col("order_status") == CANCELLED

    def is_defect(counter: str) -> Column:
        column, *placeholders = _CHECKS[counter]
        value = col(column)
        is_missing = any_of([value.isNull(), *map(value.contains, placeholders)])
        return (
            is_cancelled & is_missing
            if counter in _CANCELLATION_COUNTERS
            else is_missing
        )

    return (
        filter_dated_lines(b2c_lines, B2C)
        .groupBy(col("order_date").alias("ord_date"), "seller_np")
        .agg(
            *(
                count_if(is_defect(counter)).alias(counter)
                for counter in DEFECT_COUNTERS
            ),
            F.count("*").alias("total_orders"),
            count_if(is_cancelled).alias("total_canceled_orders"),
        )
    )


def build_quality_report(
    b2c_lines: DataFrame, run_date: date, days: int | None = 1
) -> DataFrame:
    """Run `count_defects` on the ``days`` days before ``run_date``, or all earlier days if None."""
    start_date = None if days is None else run_date - timedelta(days=days)
    lines_in_range = b2c_lines.filter(
        B2C.between(start_date, run_date - timedelta(days=1))
    )
    return count_defects(lines_in_range).select(lit(run_date).alias("curr_date"), "*")


def build_quality_scorecard(report: DataFrame) -> DataFrame:
    """Compute monthly defect rates per seller app and rule, with ranks and network-wide rates."""

    def build_rule_totals(counter: str) -> Column:
        denominator_col = (
            "total_canceled_orders"
            if counter in _CANCELLATION_COUNTERS
            else "total_orders"
        )
        return struct(
            lit(counter).alias("rule_name"),
            F.sum(counter).alias("defects"),
            F.sum(denominator_col).alias("checked_lines"),
        )

    by_rule = (
        report.groupBy(month_start("ord_date"), "seller_np")
        .agg(array(*map(build_rule_totals, DEFECT_COUNTERS)).alias("rules"))
        .select("month_start", "seller_np", inline("rules"))
    )
    network_window = Window.partitionBy("month_start", "rule_name")
    network_totals = (
        F.sum(name).over(network_window) for name in ("defects", "checked_lines")
    )
    return by_rule.withColumns(
        {
            "defect_rate": ratio("defects", "checked_lines"),
            "network_rate": ratio(*network_totals),
            "defect_rank": rank().over(network_window.orderBy(desc("defects"))),
        }
    )


def detect_quality_regressions(
    report: DataFrame,
    baseline_days: int = 28,
    min_defects: int = 3,
    min_baseline_lines: int = 20,
    min_increase: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Find days when an app's defect rate for a rule rose sharply above its rolling baseline."""
    baseline_window = (
        Window.partitionBy("seller_np")
        .orderBy(unix_date("ord_date"))
        .rangeBetween(-baseline_days, -1)
    )
    rule_structs = (
        struct(
            lit(counter).alias("rule_name"),
            col(counter).alias("defects"),
            col("total_orders").alias("line_count"),
            F.sum(counter).over(baseline_window).alias("baseline_defects"),
        )
        for counter in DEFECT_COUNTERS
    )
    daily = report.withColumns(
        {
            "rules": array(*rule_structs),
            "baseline_lines": F.sum("total_orders").over(baseline_window),
        }
    )
    candidates = daily.select(
        "ord_date", "seller_np", inline("rules"), "baseline_lines"
    ).filter(
        (col("defects") >= min_defects) & (col("baseline_lines") >= min_baseline_lines)
    )

    # Cross-multiply to compare rates exactly. Use decimals, as the products can overflow 64 bits.
    def multiply(left: str, right: str) -> Column:
        return col(left).cast("decimal(17,0)") * col(right).cast("decimal(17,0)")

    numerator = multiply("defects", "baseline_lines") - multiply(
        "baseline_defects", "line_count"
    )
    denominator = multiply("line_count", "baseline_lines")
    regressions = candidates.filter(
        numerator * min_increase.denominator >= denominator * min_increase.numerator
    )
    increase = ratio("defects", "line_count") - ratio(
        "baseline_defects", "baseline_lines"
    )
    return regressions.withColumn("rate_increase", increase)


def compute_source_freshness(
    lines_by_feed: Mapping[Feed, DataFrame], run_date: date
) -> DataFrame:
    """Check whether each feed has lines in the calendar month of ``run_date`` minus four weeks.

    Returns one row per feed. Inputs may be pre-aggregated to ``order_date`` and ``line_count``.
    """
    start_date = (run_date - FRESHNESS_LAG).replace(day=1)
    end_date = start_date.replace(day=monthrange(start_date.year, start_date.month)[1])

    def check_freshness(feed: Feed) -> DataFrame:
        df = lines_by_feed[feed]
        if feed.time_column in df.columns:
            in_month = feed.between(start_date, end_date) & feed.has_day()
            count = F.count("*")
        else:
            in_month = col("order_date").between(start_date, end_date)
            count = total("line_count")
        return df.filter(in_month).agg(
            lit(start_date).alias("month_start"),
            count.alias("line_count"),
            (count > 0).alias("is_fresh"),
        )

    return union_labelled(
        "feed", {feed.name: check_freshness(feed) for feed in lines_by_feed}
    )


def detect_volume_anomalies(
    lines_by_feed: Mapping[Feed, DataFrame],
    rules: Rules = DEFAULT_RULES,
    baseline_days: int = 14,
    min_baseline: float = 5,
    drop_ratio: float = 0.25,
    spike_ratio: float = 3,
) -> DataFrame:
    """Classify each app's daily line count against the rolling median of the preceding days.

    From an app's first day onward, every day on which its feed has lines gets a row, so an
    outage appears as a drop to zero.
    """

    def count_daily_lines(feed: Feed) -> DataFrame:
        dated_lines = filter_dated_lines(
            lines_by_feed[feed].filter(feed.between(first=rules.start_day)), feed
        )
        app_lines = dated_lines.select(
            col(feed.app_column).alias("app"), "order_date"
        ).dropna()
        return app_lines.groupBy("app", "order_date").agg(
            F.count("*").alias("line_count")
        )

    volumes = materialize(
        union_labelled(
            "feed", {feed.name: count_daily_lines(feed) for feed in lines_by_feed}
        )
    )

    def build_date_spine(feed: Feed) -> DataFrame:
        feed_volumes = volumes.filter(col("feed") == feed.name)
        apps = feed_volumes.groupBy("feed", "app").agg(
            F.min("order_date").alias("first_day")
        )
        date_spine = cross_join_calendar(apps, feed_volumes, "order_date")
        return date_spine.filter("order_date >= first_day").drop("first_day")

    series = sum_by_keys(
        ["feed", "app", "order_date"], volumes, *map(build_date_spine, lines_by_feed)
    )
    baseline_window = (
        Window.partitionBy("feed", "app")
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    recent_counts = col("recent")
    count = col("line_count")
    baseline = col("baseline")
    median = (
        recent_counts[(baseline_days - 1) // 2] + recent_counts[baseline_days // 2]
    ) / 2
    verdict_conditions = {
        "unrated": baseline.isNull() | (baseline < min_baseline),
        "drop": count < baseline * drop_ratio,
        "spike": count > baseline * spike_ratio,
    }
    return (
        series.withColumn(
            "recent", sort_array(collect_list(count).over(baseline_window))
        )
        .withColumn("baseline", when(size(recent_counts) == baseline_days, median))
        .withColumn(
            "verdict", first_matching_label(verdict_conditions, otherwise="normal")
        )
        .drop("recent")
    )
