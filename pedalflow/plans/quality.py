"""Declared data tests: not-null, unique and accepted values.

Each test counts violating rows (for uniqueness: distinct values that occur
more than once); a test passes when the count is 0.  Tests on one table are
computed in a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CITIES = ("nyc", "jc")

# The declared tests: (model, column, test).  Accepted values are the two cities.
DECLARED_TESTS = [
    ("stage_trips", "ride_id", "not_null"),
    ("stage_trips", "city", "accepted_values"),
    ("stage_weather", "weather_hour", "not_null"),
    ("stage_station_status", "station_id", "not_null"),
    ("stage_station_status", "publish_time", "not_null"),
    ("stage_station_info", "station_id", "not_null"),
    ("stage_station_info", "station_id", "unique"),
    ("stage_station_info", "city", "accepted_values"),
    ("mart_station_hourly", "station_id", "not_null"),
    ("mart_station_hourly", "departures", "not_null"),
    ("mart_demand_weather", "departures", "not_null"),
    ("mart_demand_weather", "city", "accepted_values"),
]
RESULT_COLUMNS = ["model", "column_name", "test", "failures", "passed"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return df.dropna(subset=list(columns)).groupBy(*columns).count().filter(F.col("count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str] = CITIES) -> DataFrame:
    """Rows whose non-NULL value is not accepted; NULL passes."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def _violation_count(column: str, test: str) -> Column:
    c = F.col(column)
    if test == "not_null":
        return F.count_if(c.isNull())
    if test == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(*CITIES))
    raise ValueError(test)


def _row(model: str, column: str, test: str, failures: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        failures.cast("bigint").alias("failures"),
    )


def run_declared_tests(models: Mapping[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Run the declared tests on the given models; one result row per test."""
    parts = []
    for model in dict.fromkeys(m for m, _, _ in tests):
        df = models[model]
        row_tests = [(c, t) for m, c, t in tests if m == model and t != "unique"]
        if row_tests:
            aggs = [_violation_count(c, t).alias(f"v{i}") for i, (c, t) in enumerate(row_tests)]
            counted = df.agg(*aggs)
            rows = [_row(model, c, t, F.col(f"v{i}")) for i, (c, t) in enumerate(row_tests)]
            parts.append(counted.select(F.inline(F.array(*rows))))
        for m, c, t in tests:
            if m == model and t == "unique":
                dup = check_unique(df, c).agg(F.count("*").alias("v"))
                parts.append(dup.select(F.inline(F.array(_row(model, c, t, F.col("v"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0).select(*RESULT_COLUMNS)
