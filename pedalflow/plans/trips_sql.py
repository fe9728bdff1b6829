"""DuckDB statements of what the trip queries return.

Each constant is a complete query over the raw tables registered as views
under their own names (``landed_trips``, ``weather_payloads`` ...).  They state
the results independently of the Spark plans and are used by the tests to
check them.  Shared steps are written once as CTE text and spliced in.
"""

# Typed, valid rows of landed_trips with the survivor rank of each ride.
RANKED_TRIPS_CTE = """
landed AS (
  SELECT NULLIF(ride_id, '') AS ride_id, NULLIF(rideable_type, '') AS rideable_type,
         NULLIF(started_at, '') AS started_at, NULLIF(ended_at, '') AS ended_at,
         NULLIF(start_station_name, '') AS start_station_name, NULLIF(start_station_id, '') AS start_station_id,
         NULLIF(end_station_name, '') AS end_station_name, NULLIF(end_station_id, '') AS end_station_id,
         NULLIF(start_lat, '') AS start_lat, NULLIF(start_lng, '') AS start_lng,
         NULLIF(end_lat, '') AS end_lat, NULLIF(end_lng, '') AS end_lng,
         NULLIF(member_casual, '') AS member_casual, source_file, lt AS raw
  FROM landed_trips lt
),
typed AS (
  SELECT ride_id, rideable_type,
         try_strptime(started_at, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS started_at,
         try_strptime(ended_at, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS ended_at,
         start_station_name, start_station_id, end_station_name, end_station_id,
         TRY_CAST(start_lat AS DOUBLE) AS start_lat, TRY_CAST(start_lng AS DOUBLE) AS start_lng,
         TRY_CAST(end_lat AS DOUBLE) AS end_lat, TRY_CAST(end_lng AS DOUBLE) AS end_lng,
         member_casual,
         CASE WHEN contains(source_file, '/trips/jc/') THEN 'jc' ELSE 'nyc' END AS city,
         source_file, raw
  FROM landed
),
timed AS (
  SELECT *, CAST(date_diff('second', started_at, ended_at) AS BIGINT) AS trip_duration_sec FROM typed
),
valid AS (
  SELECT * FROM timed
  WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
    AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL
    AND trip_duration_sec BETWEEN 60 AND 86400
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY ride_id
      ORDER BY started_at, ended_at, rideable_type NULLS LAST, start_station_name NULLS LAST,
               start_station_id NULLS LAST, end_station_name NULLS LAST, end_station_id NULLS LAST,
               start_lat NULLS LAST, start_lng NULLS LAST, end_lat NULLS LAST, end_lng NULLS LAST,
               member_casual NULLS LAST, city NULLS LAST, source_file) AS rn
  FROM valid
)
"""

CLEAN_TRIPS_CTE = (
    RANKED_TRIPS_CTE
    + """,
clean AS (
  SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
         end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
         city, trip_duration_sec, CAST(started_at AS DATE) AS start_date,
         TIMESTAMP '2026-06-01 00:00:00' AS ingest_ts, source_file
  FROM ranked
  WHERE rn = 1 AND CAST(started_at AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2026-05-31'
),
staged AS (
  SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
         end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
         city, trip_duration_sec,
         ((10 * trip_duration_sec + 3) // 6) / 100 AS trip_duration_min,
         date_trunc('hour', started_at) AS start_hour,
         CAST(dayofweek(started_at) + 1 AS BIGINT) AS day_of_week,
         dayofweek(started_at) IN (0, 6) AS is_weekend,
         member_casual = 'member' AS is_member,
         start_date, ingest_ts
  FROM clean
)
"""
)

CLEAN_TRIPS_SQL = (
    "WITH "
    + CLEAN_TRIPS_CTE
    + """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       city, trip_duration_sec, start_date, ingest_ts
FROM clean
"""
)

STAGE_TRIPS_SQL = "WITH " + CLEAN_TRIPS_CTE + "SELECT * FROM staged"

STAGE_TRIPS_SINGLE_DAY_SQL = (
    "WITH "
    + CLEAN_TRIPS_CTE
    + """
SELECT ride_id, city, started_at, ended_at, start_station_id, end_station_id, trip_duration_sec,
       trip_duration_min, start_hour, day_of_week, is_weekend, is_member, start_date
FROM staged WHERE start_date = DATE '2025-05-01'
"""
)

REJECTED_TRIPS_SQL = (
    "WITH "
    + RANKED_TRIPS_CTE
    + """,
rejected AS (
  SELECT raw, CASE
      WHEN ride_id IS NULL OR started_at IS NULL OR ended_at IS NULL OR start_station_id IS NULL
           OR end_station_id IS NULL OR start_lat IS NULL OR start_lng IS NULL THEN 'missing_field'
      ELSE 'duration' END AS reason
  FROM timed
  WHERE ride_id IS NULL OR started_at IS NULL OR ended_at IS NULL OR start_station_id IS NULL
        OR end_station_id IS NULL OR start_lat IS NULL OR start_lng IS NULL
        OR NOT (trip_duration_sec BETWEEN 60 AND 86400)
  UNION ALL
  SELECT raw, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'out_of_scope' END
  FROM ranked
  WHERE rn > 1 OR CAST(started_at AS DATE) NOT BETWEEN DATE '2024-06-01' AND DATE '2026-05-31'
)
SELECT unnest(raw), reason FROM rejected
"""
)
