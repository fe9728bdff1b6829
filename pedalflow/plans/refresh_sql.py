"""DuckDB statements of the full build's table sizes and the declared tests."""

from pedalflow.plans.hourly_sql import DEMAND_CTE
from pedalflow.plans.status_sql import STAGE_STATUS_CTE, STATION_INFO_CTE

ALL_MODELS_CTE = DEMAND_CTE + "," + STAGE_STATUS_CTE + "," + STATION_INFO_CTE


def _not_null(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, "
        f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS failures FROM {model}"
    )


def _accepted(model: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'accepted_values', "
        f"CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ('nyc', 'jc')) AS BIGINT) FROM {model}"
    )


def _unique(model: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'unique', CAST(count(*) AS BIGINT) FROM "
        f"(SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    )


DATA_QUALITY_TESTS_SQL = (
    "WITH "
    + ALL_MODELS_CTE
    + ",\nresults AS (\n"
    + "\nUNION ALL\n".join(
        [
            _not_null("staged", "ride_id"),
            _accepted("staged", "city"),
            _not_null("stage_weather", "weather_hour"),
            _not_null("stage_station_status", "station_id"),
            _not_null("stage_station_status", "publish_time"),
            _not_null("stage_station_info", "station_id"),
            _unique("stage_station_info", "station_id"),
            _accepted("stage_station_info", "city"),
            _not_null("mart_station_hourly", "station_id"),
            _not_null("mart_station_hourly", "departures"),
            _not_null("mart_demand_weather", "departures"),
            _accepted("mart_demand_weather", "city"),
        ]
    )
    + "\n)\nSELECT replace(model, 'staged', 'stage_trips') AS model, column_name, test, failures, failures = 0 AS passed FROM results\n"
)

REFRESH_ALL_SQL = (
    "WITH "
    + ALL_MODELS_CTE
    + """
SELECT 'trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'weather', count(*) FROM raw_weather
UNION ALL SELECT 'station_info', count(*) FROM raw_station_info
UNION ALL SELECT 'trip_stations', count(*) FROM trip_stations
UNION ALL SELECT 'trips_hourly', count(*) FROM trips_hourly
UNION ALL SELECT 'mart_station_hourly', count(*) FROM mart_station_hourly
UNION ALL SELECT 'mart_demand_weather', count(*) FROM mart_demand_weather
UNION ALL SELECT 'station_status_changes', count(*) FROM changes
"""
)
