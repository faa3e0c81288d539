"""Data quality checks for source feeds and audits of downstream tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lanemart.feeds import ALL_FEEDS, B2C, ORDER_FEEDS, Feed
from lanemart.operators import audit, marts, postal, quality, screening
from lanemart.operators.frames import sort_nulls_last, union_labelled
from lanemart.plans.quality import (
    append_quality_report,
    check_freshness,
    quarantine_exclusions,
)
from lanemart.queries.inputs import Inputs, get_last_publication_time
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.scratch import materialize


def quality_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write counts of missing and masked fields for all dates before ``run_date``."""
    inputs = Inputs(spark, data_dir, target)
    return append_quality_report(
        inputs.source, inputs.warehouse, run_date or date.today(), None
    )


def quality_scorecard(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compare monthly defect rates per seller app and rule with network-wide rates."""
    lines_df = Inputs(spark, data_dir).lines(B2C)
    report_df = quality.build_quality_report(
        lines_df, run_date or date.today(), days=None
    )
    return quality.build_quality_scorecard(report_df)


def quality_regressions(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Detect dates on which a seller app's field completeness dropped sharply."""
    lines_df = Inputs(spark, data_dir).lines(B2C)
    report_df = quality.build_quality_report(
        lines_df, run_date or date.today(), days=None
    )
    return quality.detect_quality_regressions(report_df)


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Check whether each order feed has data in the month of ``run_date`` minus four weeks."""
    return check_freshness(
        Inputs(spark, data_dir).source, run_date or date.today(), required=False
    )


def source_dates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the dates with data for each feed, from its start date onward, oldest first."""
    inputs = Inputs(spark, data_dir, rules=rules)

    def count_daily_lines(feed: Feed) -> DataFrame:
        return screening.count_lines_per_day(
            inputs.lines(feed, (rules.first_day_of(feed), None)), feed
        )

    daily_counts_df = union_labelled(
        "feed", {feed.name: count_daily_lines(feed) for feed in ALL_FEEDS}
    )
    return sort_nulls_last(daily_counts_df, "order_date", "feed")


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed timestamps and quantities in the order feeds that would fail a strict load."""
    inputs = Inputs(spark, data_dir)
    malformed_by_feed = {
        f.name: screening.find_malformed_values(inputs.lines(f), f) for f in ORDER_FEEDS
    }
    return union_labelled("feed", malformed_by_feed)


def postal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected rows from the postal and correction sheets, with rejection reasons."""
    source = Inputs(spark, data_dir).source
    rejected_by_sheet = {
        "postal": postal.get_rejected_postal_rows(source.postal_sheet()),
        "corrections": postal.get_rejected_corrections(source.correction_sheet()),
    }
    return union_labelled("sheet", rejected_by_sheet)


def volume_anomalies(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily line counts per app, flagging sharp drops and spikes."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return quality.detect_volume_anomalies(
        {feed: inputs.lines(feed) for feed in ORDER_FEEDS}, rules=rules
    )


def exclusion_funnel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine excluded lines and count exclusions per app and rule."""
    inputs = Inputs(spark, data_dir, target, rules)
    return quarantine_exclusions(inputs.source, inputs.warehouse, rules=rules)


def enrichment_fanout(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find dates on which joining the unvalidated postal sheet would fan out fact rows."""
    inputs = Inputs(spark, data_dir, rules=rules)
    facts_by_feed = {feed: inputs.unlocated(feed) for feed in ORDER_FEEDS}
    return audit.enrichment_fanout(facts_by_feed, inputs.source.postal_sheet())


def unmatched_pincodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return fact table pincodes that fail the geography lookup, with the reason."""
    inputs = Inputs(spark, data_dir, rules=rules)
    facts_by_feed = {feed: inputs.unlocated(feed) for feed in ORDER_FEEDS}
    return audit.unmatched_pincodes(facts_by_feed, inputs.source.postal_sheet())


def mart_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile monthly totals in the B2C marts with the fact table."""
    inputs = Inputs(spark, data_dir, rules=rules)
    fact_df = materialize(inputs.fact(B2C).select(*marts.CONSUMER_MART_INPUT))
    daily_marts = {
        "district_daily": materialize(marts.district_daily(fact_df)),
        "category_daily": marts.category_daily(fact_df),
        "sub_category_daily": marts.sub_category_daily(fact_df),
    }
    monthly_df = marts.district_monthly({B2C: daily_marts["district_daily"]})
    return audit.mart_reconciliation(fact_df, daily_marts, monthly_df)


def inconsistent_orders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find orders whose lines have conflicting dates, providers, statuses or delivery pincodes."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return audit.inconsistent_orders(inputs.lines(B2C), rules=rules)


def order_categories(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the source categories reported for each order and sub-category."""
    inputs = Inputs(spark, data_dir, rules=rules)
    return audit.order_categories(inputs.lines(B2C), rules=rules)


def restatement_report(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return daily metrics that late-arriving data has changed since publication."""
    inputs = Inputs(spark, data_dir, rules=rules)
    published_at = published_at or get_last_publication_time()
    return audit.restatement_report(
        inputs.lines(B2C), inputs.postal, published_at, rules=rules
    )
