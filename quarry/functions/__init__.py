"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from quarry.functions.columns import (
    WEEKDAY_NAMES,
    WEEKDAY_SHORT_NAMES,
    band_label,
    capped_band,
    client_address,
    contains_ignore_case,
    hour_slot_label,
    indicator,
    percent_range,
    strip_white_space,
    utc_date,
    utc_hour,
    utc_weekday,
    utc_weekday_short,
)

__all__ = [
    "WEEKDAY_NAMES",
    "WEEKDAY_SHORT_NAMES",
    "band_label",
    "capped_band",
    "client_address",
    "contains_ignore_case",
    "hour_slot_label",
    "indicator",
    "percent_range",
    "strip_white_space",
    "utc_date",
    "utc_hour",
    "utc_weekday",
    "utc_weekday_short",
]
