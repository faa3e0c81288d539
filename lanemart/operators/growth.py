"""Month-to-date and week-to-date growth.

Each report reads only the dates in its periods and sums all periods in one aggregation. Periods
may overlap. ``as_of`` defaults to the latest date in the mart.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    unix_date,
)

from lanemart.functions.labels import is_classified
from lanemart.functions.logic import any_of, sum_where
from lanemart.functions.numbers import growth_percent, whole_growth_percent
from lanemart.functions.periods import Period, growth_periods, month_periods
from lanemart.operators.calendars import get_latest_day, resolve_reporting_day
from lanemart.operators.marts import ORDERS
from lanemart.scratch import materialize

_DISTRICT_KEYS = ("delivery_state", "delivery_district")
# Maps each measure of the district report to its source column in the mart.
_MEASURES = {
    "demand": ORDERS,
    "intrastate": "intrastate_orders",
    "intradistrict": "intradistrict_orders",
}
_PERIOD_LABELS = {
    "current_mtd": "current_period",
    "prev_mtd": "prev_period",
    "current_wtd": "current_wtd_period",
    "prev_wtd": "prev_wtd_period",
}


def district_growth(
    district_mart: DataFrame, as_of: date | None = None, clamp: bool = False
) -> DataFrame:
    """Compute growth in total, intra-state and intra-district orders per delivery district."""
    periods = growth_periods(resolve_reporting_day(district_mart, as_of), clamp)
    derived_columns = {
        _PERIOD_LABELS[name]: period.label(" to ") for name, period in periods.items()
    }
    for period_type, prefix in (("mtd", ""), ("wtd", "wtd_")):
        for measure in _MEASURES:
            current, previous = _current_and_previous(period_type, measure)
            gain_col = f"{prefix}{'total' if measure == 'demand' else measure}_gain"
            derived_columns[gain_col] = current - previous
            derived_columns[f"{gain_col}_percent"] = growth_percent(current, previous)
    return period_totals(district_mart, _DISTRICT_KEYS, periods, _MEASURES).withColumns(
        derived_columns
    )


def sub_category_growth(
    sub_category_mart: DataFrame, as_of: date | None = None, clamp: bool = False
) -> DataFrame:
    """Compute month-to-date order growth per classified sub-category, as a whole percentage."""
    periods = month_periods(resolve_reporting_day(sub_category_mart, as_of), clamp)
    current, previous = _current_and_previous("mtd")
    return _sub_category_demand(sub_category_mart, [], periods).withColumns(
        {
            "gain": current - previous,
            "gain_percent": whole_growth_percent(current, previous),
        }
        | {
            _PERIOD_LABELS[name]: period.label(" - ")
            for name, period in periods.items()
        }
    )


def period_bounds(mart: DataFrame, clamp: bool = False) -> DataFrame:
    """Return the bounds of the four growth periods and the number of days with data in each.

    A period with fewer days of data than its counterpart biases the comparison.
    """
    periods = growth_periods(resolve_reporting_day(mart), clamp)
    period_structs = (
        struct(
            lit(name).alias("period"),
            period.first.alias("first_day"),
            period.last.alias("last_day"),
            period.contains().alias("inside"),
        )
        for name, period in periods.items()
    )
    period_days = (
        mart.select("order_date").distinct().select(inline(array(*period_structs)))
    )
    return period_days.groupBy("period", "first_day", "last_day").agg(
        count_if("inside").alias("order_days")
    )


def sort_district_growth(report: DataFrame) -> DataFrame:
    """Sort a `district_growth` report into its published order."""
    gain_columns = (
        "total_gain_percent",
        "intrastate_gain_percent",
        "intradistrict_gain_percent",
    )
    return report.orderBy(
        *map(desc, gain_columns), *map(asc_nulls_last, _DISTRICT_KEYS)
    )


def sort_sub_category_growth(report: DataFrame) -> DataFrame:
    """Sort a `sub_category_growth` report into its published order."""
    return report.orderBy(desc("gain_percent"), "sub_category")


def top_growth_districts(
    district_mart: DataFrame,
    sub_category_mart: DataFrame,
    as_of: date | None = None,
    top_n: int = 3,
    order_threshold: int = 500,
) -> DataFrame:
    """Return each state's fastest-growing districts, each with its top-gaining sub-category.

    Districts with at least ``order_threshold`` orders this month rank first, since a few orders can
    inflate a small district's growth rate. Districts with no previous-period orders are excluded.
    """
    as_of = as_of or get_latest_day(district_mart)
    periods = month_periods(lit(as_of).cast("date"))
    current, previous = _current_and_previous("mtd")

    rank_window = Window.partitionBy("delivery_state").orderBy(
        desc("meets_threshold"),
        desc("total_gain_percent"),
        current.desc(),
        "delivery_district",
    )
    top_districts = (
        period_totals(
            district_mart.dropna(subset=_DISTRICT_KEYS), _DISTRICT_KEYS, periods
        )
        .filter(previous > 0)
        .withColumn("meets_threshold", current >= order_threshold)
        .withColumn("total_gain_percent", growth_percent(current, previous))
        .withColumn("growth_rank", row_number().over(rank_window))
        .filter(col("growth_rank") <= top_n)
    )
    top_gainer = F.min(struct((previous - current).alias("loss"), "sub_category"))
    top_sub_categories = (
        _sub_category_demand(sub_category_mart, _DISTRICT_KEYS, periods)
        .groupBy(*_DISTRICT_KEYS)
        .agg(
            top_gainer["sub_category"].alias("top_sub_category"),
            (-top_gainer["loss"]).alias("sub_category_gain"),
        )
    )
    return top_districts.join(top_sub_categories, list(_DISTRICT_KEYS), "left").select(
        "delivery_state",
        "growth_rank",
        "delivery_district",
        "meets_threshold",
        current,
        previous,
        "total_gain_percent",
        "top_sub_category",
        "sub_category_gain",
    )


def growth_history(district_mart: DataFrame, clamp: bool = False) -> DataFrame:
    """Compute each district's order growth as of every date in the mart.

    A calendar table maps each order date to the report dates it contributes to (about two months'
    worth), so one join and one aggregation produce all the reports.
    """
    daily_orders = materialize(
        district_mart.groupBy("order_date", *_DISTRICT_KEYS).agg(
            F.sum(ORDERS).alias(ORDERS)
        )
    )
    periods = growth_periods(col("as_of"), clamp)
    calendar = (
        daily_orders.select(col("order_date").alias("as_of"))
        .distinct()
        .withColumn("order_date", explode(_date_range_from(periods["prev_mtd"].first)))
        .withColumns({name: period.contains() for name, period in periods.items()})
        .filter(any_of(map(col, periods)))
    )
    demand = (
        daily_orders.join(calendar, "order_date")
        .groupBy("as_of", *_DISTRICT_KEYS)
        .agg(
            *(sum_where(col(name), ORDERS).alias(f"{name}_demand") for name in periods)
        )
    )
    return demand.withColumns(
        {
            "total_gain_percent": growth_percent(*_current_and_previous("mtd")),
            "wtd_total_gain_percent": growth_percent(*_current_and_previous("wtd")),
        }
    )


def period_totals(
    mart: DataFrame,
    keys: Sequence[str],
    periods: Mapping[str, Period],
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum each measure per period as ``{period}_{measure}``, for keys with rows in any period."""
    period_filters = {name: period.contains() for name, period in periods.items()}
    sums = [
        sum_where(period_filters[period], column).alias(f"{period}_{measure}")
        for period in periods
        for measure, column in (measures or {"demand": ORDERS}).items()
    ]
    return mart.filter(any_of(period_filters.values())).groupBy(*keys).agg(*sums)


def _sub_category_demand(
    mart: DataFrame, keys: Sequence[str], periods: Mapping[str, Period]
) -> DataFrame:
    classified_df = mart.filter(is_classified(col("sub_category")))
    return period_totals(classified_df, [*keys, "sub_category"], periods)


def _current_and_previous(
    period_type: str, measure: str = "demand"
) -> tuple[Column, Column]:
    return col(f"current_{period_type}_{measure}"), col(f"prev_{period_type}_{measure}")


def _date_range_from(start_date: Column) -> Column:
    return transform(
        sequence(unix_date(start_date), unix_date("as_of")), date_from_unix_date
    )
