"""Column expressions: product names, UTC calendar parts, rates and flags."""

from clicklake.functions.columns import (
    activity_bucket,
    calendar_features,
    category_leaf,
    day_of_week,
    exact_avg,
    is_type,
    is_weekend,
    percent_rate,
    split_flag,
    utc_date,
    utc_hour,
    valid_event,
)

__all__ = [
    "activity_bucket",
    "calendar_features",
    "category_leaf",
    "day_of_week",
    "exact_avg",
    "is_type",
    "is_weekend",
    "percent_rate",
    "split_flag",
    "utc_date",
    "utc_hour",
    "valid_event",
]
