"""DuckDB statements of what the hourly, station and mart queries return.

Queries run over the raw tables registered as views under their own names.
"""

from pedalflow.plans.trips_sql import CLEAN_TRIPS_CTE

# Raw weather rows of every response, before the merge, and after it.
WEATHER_CTE = """
payload AS (
  SELECT city, latitude, longitude, fetched_at,
         json_transform(body, '{"hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"],
             "relative_humidity_2m": ["DOUBLE"], "precipitation": ["DOUBLE"],
             "wind_speed_10m": ["DOUBLE"], "snowfall": ["DOUBLE"]}}').hourly AS h
  FROM weather_payloads
),
unnested AS (
  SELECT city, latitude, longitude, h.time[i] AS time,
         h.temperature_2m[i] AS temperature_2m, h.relative_humidity_2m[i] AS relative_humidity_2m,
         h.precipitation[i] AS precipitation, h.wind_speed_10m[i] AS wind_speed_10m,
         h.snowfall[i] AS snowfall, fetched_at AS ingest_ts, i AS pos
  FROM (SELECT *, unnest(range(1, len(h.time) + 1)) AS i FROM payload WHERE h.time IS NOT NULL)
),
raw_weather AS (
  SELECT city, latitude, longitude, time, temperature_2m, relative_humidity_2m, precipitation,
         wind_speed_10m, snowfall, ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY ingest_ts DESC, pos) AS rn FROM unnested)
  WHERE rn = 1
),
stage_weather AS (
  SELECT city, latitude, longitude,
         date_trunc('hour', try_strptime(time, '%Y-%m-%dT%H:%M')) AS weather_hour,
         temperature_2m AS temp_c, relative_humidity_2m AS humidity_pct, precipitation AS precip_mm,
         wind_speed_10m AS wind_kmh, snowfall AS snow_cm, ingest_ts
  FROM raw_weather
)
"""


def hourly_ctes(staged: str, suffix: str = "") -> str:
    """CTE text for the hourly table, station dimension and station-hour mart
    built from the staged-trips relation ``staged``; names get ``suffix``."""
    return f"""
events{suffix} AS (
  SELECT city, start_station_id AS station_id, date_trunc('hour', started_at) AS activity_hour,
         TRUE AS is_departure, trip_duration_sec, member_casual
  FROM {staged}
  UNION ALL
  SELECT city, end_station_id, date_trunc('hour', ended_at), FALSE, trip_duration_sec, member_casual
  FROM {staged}
),
trips_hourly{suffix} AS (
  SELECT city, station_id, activity_hour, CAST(activity_hour AS DATE) AS activity_date,
         CAST(count(*) FILTER (WHERE is_departure) AS BIGINT) AS departures,
         CAST(count(*) FILTER (WHERE NOT is_departure) AS BIGINT) AS arrivals,
         CASE WHEN count(*) FILTER (WHERE is_departure) > 0 THEN
           ((2 * sum((10 * trip_duration_sec + 3) // 6) FILTER (WHERE is_departure)
             + count(*) FILTER (WHERE is_departure))
            // (2 * count(*) FILTER (WHERE is_departure))) / 100 END AS avg_departure_duration_min,
         CAST(count(*) FILTER (WHERE is_departure AND member_casual = 'member') AS BIGINT) AS member_departures,
         CAST(count(*) FILTER (WHERE is_departure AND member_casual <> 'member') AS BIGINT) AS casual_departures
  FROM events{suffix} WHERE station_id IS NOT NULL
  GROUP BY city, station_id, activity_hour
),
sightings{suffix} AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat,
         start_lng AS lon, started_at AS seen_at FROM {staged}
  UNION ALL
  SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at FROM {staged}
),
trip_stations{suffix} AS (
  SELECT station_id, station_name, lat, lon,
         CASE WHEN lon < -74.02 AND lat > 40.66 THEN 'jc' ELSE 'nyc' END AS station_city
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY seen_at DESC,
            station_name NULLS LAST, lat NULLS LAST, lon NULLS LAST) AS rn
        FROM sightings{suffix} WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
  WHERE rn = 1
),
mart_station_hourly{suffix} AS (
  SELECT h.city, h.station_id, s.station_name, s.lat, s.lon, h.activity_hour, h.activity_date,
         h.departures, h.arrivals, h.avg_departure_duration_min, h.member_departures,
         h.casual_departures, CAST(hour(h.activity_hour) AS BIGINT) AS hour_of_day,
         CAST(dayofweek(h.activity_hour) + 1 AS BIGINT) AS day_of_week,
         dayofweek(h.activity_hour) IN (0, 6) AS is_weekend
  FROM trips_hourly{suffix} h LEFT JOIN trip_stations{suffix} s ON h.station_id = s.station_id
)"""


def demand_cte(station_hourly: str, name: str) -> str:
    """CTE text joining a station-hour mart relation to the staged weather."""
    return f"""
{name} AS (
  SELECT m.city, m.station_id, m.station_name, m.lat, m.lon, m.activity_hour, m.activity_date,
         m.hour_of_day, m.day_of_week, m.is_weekend, m.departures, m.arrivals,
         m.avg_departure_duration_min, m.member_departures, m.casual_departures,
         w.temp_c, w.humidity_pct, w.precip_mm, w.wind_kmh, w.snow_cm
  FROM {station_hourly} m
  LEFT JOIN stage_weather w ON m.city = w.city AND m.activity_hour = w.weather_hour
)"""


HOURLY_CTE = CLEAN_TRIPS_CTE + "," + hourly_ctes("staged") + "\n"

DEMAND_CTE = HOURLY_CTE + "," + WEATHER_CTE + "," + demand_cte("mart_station_hourly", "mart_demand_weather") + "\n"

TRIPS_HOURLY_SQL = "WITH " + HOURLY_CTE + "SELECT * FROM trips_hourly"
TRIP_STATIONS_SQL = "WITH " + HOURLY_CTE + "SELECT * FROM trip_stations"
MART_STATION_HOURLY_SQL = "WITH " + HOURLY_CTE + "SELECT * FROM mart_station_hourly"
MART_DEMAND_WEATHER_SQL = "WITH " + DEMAND_CTE + "SELECT * FROM mart_demand_weather"
LOAD_WEATHER_SQL = "WITH " + WEATHER_CTE + "SELECT * FROM raw_weather"
STAGE_WEATHER_SQL = "WITH " + WEATHER_CTE + "SELECT * FROM stage_weather"
WEATHER_DUPLICATE_HOURS_SQL = (
    "WITH "
    + WEATHER_CTE
    + """
SELECT city, date_trunc('hour', try_strptime(time, '%Y-%m-%dT%H:%M')) AS weather_hour,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT ingest_ts) AS BIGINT) AS responses
FROM unnested
WHERE try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""
)
WEATHER_GAPS_SQL = (
    "WITH "
    + WEATHER_CTE
    + """,
hours AS (SELECT DISTINCT city, weather_hour FROM stage_weather WHERE weather_hour IS NOT NULL),
nxt AS (SELECT city, weather_hour, lead(weather_hour) OVER (PARTITION BY city ORDER BY weather_hour) AS next_hour FROM hours)
SELECT city, weather_hour + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', weather_hour, next_hour) - 1 AS BIGINT) AS hours
FROM nxt WHERE next_hour > weather_hour + INTERVAL 1 HOUR
"""
)

TRIP_STATION_HISTORY_SQL = (
    "WITH "
    + HOURLY_CTE
    + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY seen_at, station_name NULLS LAST,
                                lat NULLS LAST, lon NULLS LAST) AS rn
  FROM sightings WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN rn = 1 OR station_name IS DISTINCT FROM lag(station_name) OVER w THEN 1 ELSE 0 END AS st
  FROM ordered WINDOW w AS (PARTITION BY station_id ORDER BY rn)
),
runs AS (SELECT *, sum(st) OVER (PARTITION BY station_id ORDER BY rn) AS run FROM marked),
versions AS (
  SELECT station_id, run, arg_min_null(station_name, rn) AS station_name, arg_min_null(lat, rn) AS lat,
         arg_min_null(lon, rn) AS lon, min(seen_at) AS valid_from, CAST(count(*) AS BIGINT) AS sightings
  FROM runs GROUP BY station_id, run
)
SELECT station_id, station_name, lat, lon, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY run) AS valid_to, sightings
FROM versions
"""
)

CLEAN_TRIPS_STREAM_SQL = (
    "WITH "
    + CLEAN_TRIPS_CTE
    + """
SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, city, trip_duration_sec, start_date
FROM clean
"""
)

TRIPS_HOURLY_STREAM_SQL = (
    "WITH "
    + HOURLY_CTE
    + """
SELECT city, station_id, activity_hour, departures, arrivals, member_departures, casual_departures
FROM trips_hourly
"""
)

WEATHER_EMPTY_RESPONSES_SQL = """
SELECT city, fetched_at, body FROM weather_payloads
WHERE coalesce(len(json_transform(body, '{"hourly": {"time": ["VARCHAR"]}}').hourly.time), 0) = 0
"""
