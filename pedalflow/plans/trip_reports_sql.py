"""DuckDB statements of what the trip reports return (exact reports only)."""

from pedalflow.plans.hourly_sql import DEMAND_CTE, HOURLY_CTE
from pedalflow.plans.trips_sql import CLEAN_TRIPS_CTE


def _with(cte: str, body: str) -> str:
    return "WITH " + cte + body


_DAILY = """,
daily AS (
  SELECT city, station_id, activity_date, CAST(sum(departures) AS BIGINT) AS departures,
         CAST(sum(arrivals) AS BIGINT) AS arrivals, CAST(sum(arrivals) - sum(departures) AS BIGINT) AS net_flow,
         CAST(count(*) AS BIGINT) AS active_hours
  FROM trips_hourly GROUP BY ALL
)
"""

STATION_DAILY_DEMAND_SQL = _with(HOURLY_CTE + _DAILY, "SELECT * FROM daily")

STATION_DAILY_RANK_SQL = _with(
    HOURLY_CTE + _DAILY,
    """
SELECT city, station_id, activity_date, departures,
       CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
       CASE WHEN count(*) OVER (PARTITION BY city, activity_date) > 1
            THEN (rank() OVER w - 1) / (count(*) OVER (PARTITION BY city, activity_date) - 1) ELSE 0.0 END AS percent_rank
FROM daily WINDOW w AS (PARTITION BY city, activity_date ORDER BY departures DESC)
""",
)

STATION_ROLLING_7DAY_DEMAND_SQL = _with(
    HOURLY_CTE + _DAILY,
    """
SELECT a.city, a.station_id, a.activity_date, CAST(sum(b.departures) AS BIGINT) AS departures_7d,
       CAST(sum(b.arrivals) AS BIGINT) AS arrivals_7d, CAST(count(*) AS BIGINT) AS days_active_7d
FROM daily a JOIN daily b ON a.city = b.city AND a.station_id = b.station_id
  AND b.activity_date BETWEEN a.activity_date - INTERVAL 6 DAY AND a.activity_date
GROUP BY a.city, a.station_id, a.activity_date
""",
)

STATION_REBALANCING_NEED_SQL = _with(
    HOURLY_CTE,
    """,
run AS (
  SELECT city, station_id, activity_date,
         sum(arrivals - departures) OVER (PARTITION BY city, station_id, activity_date ORDER BY activity_hour) AS bal
  FROM trips_hourly
),
ends AS (
  SELECT city, station_id, activity_date, sum(arrivals) - sum(departures) AS end_balance
  FROM trips_hourly GROUP BY ALL
)
SELECT city, station_id, activity_date, CAST(greatest(max(bal), 0) AS BIGINT) AS max_surplus,
       CAST(greatest(-min(bal), 0) AS BIGINT) AS max_deficit, CAST(any_value(end_balance) AS BIGINT) AS end_balance
FROM run JOIN ends USING (city, station_id, activity_date) GROUP BY ALL
""",
)

_MONTH = "CAST(date_trunc('month', start_date) AS DATE)"

TOP_START_STATIONS_MONTHLY_SQL = _with(
    CLEAN_TRIPS_CTE,
    f"""
SELECT city, month, CAST(rank AS INTEGER) AS rank, station_id, departures FROM (
  SELECT city, month, station_id, departures,
         row_number() OVER (PARTITION BY city, month ORDER BY departures DESC, station_id) AS rank
  FROM (SELECT city, {_MONTH} AS month, start_station_id AS station_id, CAST(count(*) AS BIGINT) AS departures
        FROM clean GROUP BY ALL)
) WHERE rank <= 10
""",
)

OD_PAIRS_MONTHLY_SQL = _with(
    CLEAN_TRIPS_CTE,
    f"""
SELECT city, {_MONTH} AS month, start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS members,
       avg(trip_duration_sec) AS avg_duration_sec, min(trip_duration_sec) AS min_duration_sec,
       max(trip_duration_sec) AS max_duration_sec
FROM clean GROUP BY ALL
""",
)

TOP_ROUTES_SQL = _with(
    CLEAN_TRIPS_CTE,
    """
SELECT city, CAST(rank AS INTEGER) AS rank, start_station_id, end_station_id, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY trips DESC, start_station_id, end_station_id) AS rank
  FROM (SELECT city, start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trips
        FROM clean WHERE start_station_id <> end_station_id GROUP BY ALL)
) WHERE rank <= 20
""",
)

HOUR_OF_DAY_PROFILE_SQL = _with(
    CLEAN_TRIPS_CTE,
    """,
cal AS (
  SELECT CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind, count(*) AS days
  FROM (SELECT unnest(range(DATE '2024-06-01', DATE '2026-06-01', INTERVAL 1 DAY)) AS d) GROUP BY 1
),
cells AS (
  SELECT c.city, k.day_kind, h.hour_of_day
  FROM (SELECT DISTINCT city FROM staged) c,
       (VALUES ('weekday'), ('weekend')) k(day_kind),
       (SELECT CAST(unnest(range(24)) AS INTEGER) AS hour_of_day) h
),
counts AS (
  SELECT city, CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS day_kind,
         CAST(hour(start_hour) AS INTEGER) AS hour_of_day, count(*) AS departures
  FROM staged GROUP BY ALL
)
SELECT cells.city, cells.day_kind, cells.hour_of_day, CAST(coalesce(departures, 0) AS BIGINT) AS departures,
       CAST(cal.days AS BIGINT) AS days, coalesce(departures, 0) / cal.days AS avg_departures
FROM cells LEFT JOIN counts USING (city, day_kind, hour_of_day) JOIN cal USING (day_kind)
""",
)

RIDER_MIX_MONTHLY_SQL = _with(
    CLEAN_TRIPS_CTE,
    f"""
SELECT city, {_MONTH} AS month, rideable_type, member_casual, CAST(count(*) AS BIGINT) AS trips,
       avg(trip_duration_sec) AS avg_duration_sec
FROM clean GROUP BY ALL
""",
)

WEATHER_DEMAND_BANDS_SQL = _with(
    DEMAND_CTE,
    """
SELECT city,
       CASE WHEN precip_mm IS NULL THEN 'unknown' WHEN precip_mm = 0 THEN 'none'
            WHEN precip_mm < 2.5 THEN 'light' ELSE 'heavy' END AS rain_band,
       CAST(floor(temp_c / 5) * 5 AS INTEGER) AS temp_band,
       CAST(count(*) AS BIGINT) AS station_hours, CAST(sum(departures) AS BIGINT) AS departures,
       sum(departures) / count(*) AS avg_departures
FROM mart_demand_weather GROUP BY ALL
""",
)

WEATHER_MATCH_RATE_SQL = _with(
    DEMAND_CTE,
    """
SELECT city, CAST(date_trunc('month', activity_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE temp_c IS NOT NULL OR humidity_pct IS NOT NULL OR precip_mm IS NOT NULL
                             OR wind_kmh IS NOT NULL OR snow_cm IS NOT NULL) AS BIGINT) AS matched,
       count(*) FILTER (WHERE temp_c IS NOT NULL OR humidity_pct IS NOT NULL OR precip_mm IS NOT NULL
                        OR wind_kmh IS NOT NULL OR snow_cm IS NOT NULL) / count(*) AS match_rate
FROM mart_demand_weather GROUP BY ALL
""",
)

DAILY_SYSTEM_SUMMARY_SQL = _with(
    CLEAN_TRIPS_CTE,
    """
SELECT city, start_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE is_member) AS BIGINT) AS member_trips,
       CAST(count(*) FILTER (WHERE NOT is_member) AS BIGINT) AS casual_trips,
       avg(trip_duration_min) AS avg_duration_min,
       CAST(count(DISTINCT start_station_id) AS BIGINT) AS active_start_stations,
       dayofweek(start_date) IN (0, 6) AS is_weekend
FROM staged GROUP BY city, start_date
""",
)

ROUND_TRIP_SHARE_SQL = _with(
    CLEAN_TRIPS_CTE,
    f"""
SELECT city, {_MONTH} AS month, member_casual, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE start_station_id = end_station_id) AS BIGINT) AS round_trips,
       count(*) FILTER (WHERE start_station_id = end_station_id) / count(*) AS share
FROM clean GROUP BY ALL
""",
)

CROSS_CITY_TRIPS_SQL = _with(
    HOURLY_CTE,
    f"""
SELECT c.city, {_MONTH.replace('start_date', 'c.start_date')} AS month, s.station_city AS from_city,
       e.station_city AS to_city, CAST(count(*) AS BIGINT) AS trips
FROM clean c JOIN trip_stations s ON c.start_station_id = s.station_id
JOIN trip_stations e ON c.end_station_id = e.station_id
WHERE s.station_city <> e.station_city
GROUP BY ALL
""",
)

TRIP_DISTANCE_STATS_SQL = _with(
    CLEAN_TRIPS_CTE,
    """,
dist AS (
  SELECT *, 2 * 6371.0088 * asin(sqrt(
      pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
      + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2))) AS km
  FROM clean WHERE end_lat IS NOT NULL AND end_lng IS NOT NULL AND end_lat <> 0 AND end_lng <> 0
)
SELECT city, member_casual, CAST(count(*) AS BIGINT) AS trips, avg(km) AS avg_km,
       avg(km / (trip_duration_sec / 3600)) AS avg_kmh,
       CAST(count(*) FILTER (WHERE km = 0) AS BIGINT) AS zero_distance
FROM dist GROUP BY ALL
""",
)

DURATION_BY_HOUR_AND_TYPE_SQL = _with(
    CLEAN_TRIPS_CTE,
    """
SELECT city, rideable_type, CAST(hour(start_hour) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips,
       avg(trip_duration_sec) AS avg_sec, CAST(quantile_disc(trip_duration_sec, 0.5) AS BIGINT) AS median_sec,
       max(trip_duration_sec) AS max_sec
FROM staged GROUP BY ALL
""",
)

LATE_LANDED_TRIPS_SQL = _with(
    CLEAN_TRIPS_CTE,
    """,
m AS (
  SELECT city, CAST(date_trunc('month', started_at) AS DATE) AS start_month,
         TRY_CAST(NULLIF(regexp_extract(source_file, '/(?:JC-)?([0-9]{6})[^/]*$', 1), '') AS INTEGER) AS file_month
  FROM clean
)
SELECT city, start_month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE file_month > CAST(strftime(start_month, '%Y%m') AS INTEGER)) AS BIGINT) AS late,
       count(*) FILTER (WHERE file_month > CAST(strftime(start_month, '%Y%m') AS INTEGER)) / count(*) AS late_share
FROM m GROUP BY ALL
""",
)

RIDE_ID_CONFLICTS_SQL = """
SELECT ride_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (rideable_type, started_at, ended_at, start_station_name, start_station_id,
             end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual)) AS BIGINT) AS versions,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM landed_trips WHERE ride_id IS NOT NULL
GROUP BY ride_id
HAVING count(DISTINCT (rideable_type, started_at, ended_at, start_station_name, start_station_id,
             end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual)) >= 2
"""

DEMAND_ANOMALIES_SQL = _with(
    HOURLY_CTE,
    """,
stats AS (
  SELECT city, station_id, hour_of_day, is_weekend, count(*) AS n, sum(departures) AS sx,
         sum(departures * departures) AS sxx
  FROM mart_station_hourly GROUP BY ALL
)
SELECT h.city, h.station_id, h.activity_hour, h.departures, s.sx / s.n AS mean_departures,
       (h.departures - s.sx / s.n) / (sqrt(CAST(s.n * s.sxx - s.sx * s.sx AS DOUBLE)) / s.n) AS z
FROM mart_station_hourly h JOIN stats s USING (city, station_id, hour_of_day, is_weekend)
WHERE s.n >= 8 AND s.n * s.sxx - s.sx * s.sx > 0 AND s.n * h.departures - s.sx > 0
  AND (s.n * h.departures - s.sx) * (s.n * h.departures - s.sx) >= 9 * (s.n * s.sxx - s.sx * s.sx)
""",
)

BIKES_IN_USE_HOURLY_SQL = _with(
    CLEAN_TRIPS_CTE,
    """,
spans AS (
  SELECT ride_id, city, started_at AS s, ended_at AS e,
         unnest(generate_series(date_trunc('hour', started_at), date_trunc('hour', ended_at - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h
  FROM clean
),
starts AS (
  SELECT a.city, a.h, a.ride_id, count(*) AS out
  FROM spans a JOIN spans b ON a.city = b.city AND a.h = b.h AND b.s <= greatest(a.s, a.h) AND b.e > greatest(a.s, a.h)
  GROUP BY ALL
),
peaks AS (SELECT city, h, max(out) AS peak FROM starts GROUP BY ALL)
SELECT city, h AS activity_hour, CAST(count(*) AS BIGINT) AS trips, CAST(any_value(peak) AS BIGINT) AS peak_in_use,
       sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) / 60e6 AS ride_minutes
FROM spans JOIN peaks USING (city, h) GROUP BY ALL
""",
)
