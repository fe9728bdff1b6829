"""Column functions: parsing, calendar, geography and tolerant JSON scalars."""

from pedalflow.functions.clock import (
    day_of_week,
    duration_minutes,
    duration_seconds,
    hour_bucket,
    hour_of_day,
    is_weekend,
    month_start,
    int_div,
    mean_hundredths,
    rounded_hundredths,
)
from pedalflow.functions.geo import classify_city, haversine_km
from pedalflow.functions.parsing import (
    blank_to_null,
    parse_trip_time,
    parse_weather_time,
    to_double,
)
from pedalflow.functions.status import (
    is_json,
    json_scalar_texts,
    safe_long,
    tolerant_flag,
    with_json_scalars,
)

__all__ = [
    "blank_to_null",
    "classify_city",
    "day_of_week",
    "duration_minutes",
    "duration_seconds",
    "haversine_km",
    "hour_bucket",
    "hour_of_day",
    "is_weekend",
    "is_json",
    "json_scalar_texts",
    "int_div",
    "mean_hundredths",
    "month_start",
    "parse_trip_time",
    "parse_weather_time",
    "rounded_hundredths",
    "safe_long",
    "to_double",
    "tolerant_flag",
    "with_json_scalars",
]
