"""Column functions shared by the pipelines."""

from pitlane.functions.columns import (
    format_day_month_year,
    full_name,
    instant,
    parse_json,
    parse_timestamp,
    position_points,
    rescored_points,
    split_part,
    timestamp_or_midnight,
    when_true,
)

__all__ = [
    "format_day_month_year",
    "full_name",
    "instant",
    "parse_json",
    "parse_timestamp",
    "position_points",
    "rescored_points",
    "split_part",
    "timestamp_or_midnight",
    "when_true",
]
