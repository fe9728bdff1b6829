"""DuckDB statement of the demand model's training table."""

from pedalflow.plans.hourly_sql import HOURLY_CTE, WEATHER_CTE

DEMAND_TRAINING_TABLE_SQL = (
    "WITH "
    + HOURLY_CTE
    + ","
    + WEATHER_CTE
    + """,
days AS (SELECT DISTINCT city, station_id, activity_date FROM trips_hourly),
totals AS (SELECT city, station_id, activity_date, sum(departures) AS n FROM trips_hourly GROUP BY ALL),
past AS (
  SELECT d.city, d.station_id, d.activity_date, coalesce(sum(t.n), 0) / 168 AS mean
  FROM days d LEFT JOIN totals t ON d.city IS NOT DISTINCT FROM t.city AND d.station_id = t.station_id
    AND t.activity_date BETWEEN d.activity_date - 7 AND d.activity_date - 1
  GROUP BY ALL
),
hours AS (
  SELECT *, activity_date + to_hours(h) AS activity_hour FROM past, (SELECT unnest(range(24)) AS h)
)
SELECT d.city, d.station_id, d.activity_hour, d.activity_date, coalesce(a.departures, 0) AS departures,
       CAST(h AS BIGINT) AS hour_of_day, CAST(dayofweek(d.activity_date) + 1 AS BIGINT) AS day_of_week,
       dayofweek(d.activity_date) IN (0, 6) AS is_weekend,
       coalesce(b.departures, 0) AS departures_1d, coalesce(c.departures, 0) AS departures_7d,
       d.mean AS avg_departures_7d, w.temp_c, w.humidity_pct, w.precip_mm, w.wind_kmh, w.snow_cm
FROM hours d
LEFT JOIN trips_hourly a ON a.city = d.city AND a.station_id = d.station_id AND a.activity_hour = d.activity_hour
LEFT JOIN trips_hourly b ON b.city = d.city AND b.station_id = d.station_id AND b.activity_hour = d.activity_hour - INTERVAL 24 HOUR
LEFT JOIN trips_hourly c ON c.city = d.city AND c.station_id = d.station_id AND c.activity_hour = d.activity_hour - INTERVAL 168 HOUR
LEFT JOIN stage_weather w ON w.city = d.city AND w.weather_hour = d.activity_hour
"""
)
