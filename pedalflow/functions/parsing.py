"""Text to typed values, with failures becoming NULL instead of errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip times are wall-clock text 'yyyy-MM-dd HH:mm:ss' with an optional
# fraction.
TRIP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# The text up to microseconds; timestamps hold no further digits.
TRIP_TIME_LENGTH = 26
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Weather hours are ISO text such as 2025-05-01T08:00; unpadded fields parse too.
WEATHER_TIME_FORMAT = "yyyy-M-d'T'H:m"


def blank_to_null(c: Column) -> Column:
    """Empty text is NULL; everything else (blank spaces included) is kept."""
    return F.nullif(c, F.lit(""))


def parse_trip_time(c: Column) -> Column:
    """Trip time text to a timestamp, NULL unless it has exactly the trip
    layout and names a real date and time.  The layout is checked with a
    pattern and the value read by Spark's built-in timestamp cast, which is
    faster than a formatter-based parse and gives the same results."""
    return F.when(c.rlike(TRIP_TIME_PATTERN), F.substring(c, 1, TRIP_TIME_LENGTH).try_cast("timestamp"))


def parse_weather_time(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(WEATHER_TIME_FORMAT))


def to_double(c: Column) -> Column:
    """Decimal text as a number; other spellings that a cast would take, such
    as 'NaN', 'Infinity' or '40.7d', are NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
