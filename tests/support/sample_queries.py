"""Query arguments pinned to the sample feeds' end dates and the dates in each query's SQL."""

import inspect
from datetime import date, datetime

_JULY = datetime(2024, 7, 1)
_DEFAULT_ARGUMENTS = {
    "run_at": datetime(2024, 8, 1, 6),
    "run_date": date(2024, 8, 1),
    "first_load_at": _JULY,
    "published_at": _JULY,
    "merge_from": _JULY.date(),
    "learn_before": _JULY.date(),
    "stops": (datetime(2024, 4, 1), _JULY),
    "fail_if_stale": False,
}
