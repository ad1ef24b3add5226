"""Column-level helpers: time arithmetic, null/NaN handling, feature names."""

from cohortlab.functions.columns import (
    code_text,
    feature_name,
    floor_days_between,
    has_number,
    hours_between,
    micros_between,
    nan_to_null,
    safe_ratio,
    utc_clock,
)

__all__ = [
    "code_text",
    "feature_name",
    "floor_days_between",
    "has_number",
    "hours_between",
    "micros_between",
    "nan_to_null",
    "safe_ratio",
    "utc_clock",
]
