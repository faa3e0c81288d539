"""Helpers for the dates a table covers. Cardinality is bounded by the calendar, not by row count."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, from_json, lit, trunc

from lanemart.functions.periods import Period


def list_days(df: DataFrame, column: str = "order_date") -> list[date]:
    """Return the distinct non-null days in ``column`` in ascending order."""
    days = df.select(column).filter(col(column).isNotNull()).distinct()
    return sorted(day for (day,) in days.collect())


def create_days_df(spark: SparkSession, days: Collection[date]) -> DataFrame:
    """Create a DataFrame with one ``order_date`` row for each of ``days``."""
    days_array = from_json(
        lit(json.dumps([day.isoformat() for day in days])), "array<date>"
    )
    return spark.range(1, numPartitions=1).select(
        explode(days_array).alias("order_date")
    )


def get_latest_day(df: DataFrame) -> date | None:
    """Return the latest ``order_date``, or None if ``df`` is empty."""
    return df.agg(F.max("order_date")).first()[0]


def resolve_reporting_day(df: DataFrame, as_of: date | None = None) -> Column:
    """Return ``as_of`` as a date literal, defaulting to the latest day in ``df``.

    A literal allows predicate pushdown, so a report reads only the days it needs.
    """
    return lit(as_of or get_latest_day(df)).cast("date")


def filter_month_to_date(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter to rows from the start of the month through the day from `resolve_reporting_day`."""
    day = resolve_reporting_day(df, as_of)
    return df.filter(Period(trunc(day, "month"), day).contains())


def cross_join_calendar(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Cross join ``df`` with the distinct ``date_col`` values in ``calendar``.

    Reports use this to zero-fill the days on which a key had no rows.
    """
    days = calendar.agg(collect_set(date_col)).scalar()
    return (
        df.withColumn("_days", days)
        .withColumn(date_col, explode("_days"))
        .drop("_days")
    )
