"""DuckDB statements of what the station information and status queries return."""


def _scalar(doc: str, field: str) -> str:
    """Text of a top-level JSON scalar, NULL for absent, null, object or array."""
    return (
        f"CASE WHEN json_valid({doc}) AND json_type({doc}, '$.{field}') NOT IN ('OBJECT', 'ARRAY', 'NULL') "
        f"THEN json_extract_string({doc}, '$.{field}') END"
    )


def _long(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _flag(text: str) -> str:
    return f"CASE WHEN lower({text}) IN ('1', 'true') THEN 1 WHEN lower({text}) IN ('0', 'false') THEN 0 END::BIGINT"


_COUNTS = ["num_bikes_available", "num_ebikes_available", "num_docks_available", "num_bikes_disabled", "num_docks_disabled"]
_FLAGS = ["is_installed", "is_renting", "is_returning"]
TRACKED = _COUNTS + ["is_renting", "is_returning"]
ORDER = "publish_time, " + ", ".join(f"{c} NULLS FIRST" for c in TRACKED)
REVERSE_ORDER = "publish_time DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in TRACKED)


def typed_status_select(doc: str) -> str:
    cols = [f"{_scalar(doc, 'station_id')} AS station_id"]
    cols += [f"{_long(_scalar(doc, c))} AS {c}" for c in _COUNTS]
    cols += [f"{_flag(_scalar(doc, c))} AS {c}" for c in _FLAGS]
    cols += [f"{_long(_scalar(doc, 'last_reported'))} AS last_reported"]
    return ",\n    ".join(cols)


STAGE_STATUS_CTE = f"""
stage_station_status AS (
  SELECT {typed_status_select('data')},
    {_scalar('data', 'ingest_ts')} AS fetch_ingest_ts_raw,
    publish_time
  FROM status_messages
),
status_rows AS (SELECT * FROM stage_station_status WHERE station_id IS NOT NULL),
changes AS (
  SELECT station_id, publish_time, {', '.join(TRACKED)}
  FROM (
    SELECT *, row_number() OVER w AS rn,
      {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in TRACKED)} AS changed
    FROM status_rows
    WINDOW w AS (PARTITION BY station_id ORDER BY {ORDER})
  ) WHERE rn = 1 OR changed
)
"""

STATION_INFO_CTE = """
usable_info AS (
  SELECT fetched_at, body FROM info_feeds
  WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'
),
info_elements AS (
  SELECT fetched_at, unnest(json_extract(body, '$.data.stations[*]')) AS el,
         generate_subscripts(json_extract(body, '$.data.stations[*]'), 1) AS pos
  FROM usable_info
),
info_flat AS (
  SELECT json_extract_string(el, '$.station_id') AS station_id,
         json_extract_string(el, '$.name') AS name,
         TRY_CAST(json_extract_string(el, '$.lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract_string(el, '$.lon') AS DOUBLE) AS lon,
         CASE WHEN regexp_full_match(json_extract_string(el, '$.capacity'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.capacity') AS BIGINT) END AS capacity,
         json_extract_string(el, '$.region_id') AS region_id,
         fetched_at AS ingest_ts, pos
  FROM info_elements
),
raw_station_info AS (
  SELECT station_id, name, lat, lon, capacity, region_id, ingest_ts FROM info_flat
  WHERE ingest_ts = (SELECT max(fetched_at) FROM usable_info)
),
stage_station_info AS (
  SELECT station_id, name, lat, lon, capacity, region_id,
         CASE WHEN lon < -74.02 AND lat > 40.66 THEN 'jc' ELSE 'nyc' END AS city, ingest_ts
  FROM raw_station_info
)
"""

STAGE_STATION_STATUS_SQL = "WITH " + STAGE_STATUS_CTE + "SELECT * FROM stage_station_status"
STATION_STATUS_CHANGES_SQL = "WITH " + STAGE_STATUS_CTE + "SELECT * FROM changes"
LOAD_STATION_INFO_SQL = "WITH " + STATION_INFO_CTE + "SELECT * FROM raw_station_info"
STAGE_STATION_INFO_SQL = "WITH " + STATION_INFO_CTE + "SELECT * FROM stage_station_info"

STATION_LATEST_STATUS_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + f"""
SELECT station_id, publish_time, {', '.join(_COUNTS)}, is_installed, is_renting, is_returning, last_reported
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {REVERSE_ORDER}) AS rn FROM status_rows)
WHERE rn = 1
"""
)

STATUS_PARSE_FAILURES_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + f"""
SELECT message_id, publish_time, data,
       CASE WHEN NOT json_valid(data) THEN 'malformed' ELSE 'no_station_id' END AS reason
FROM status_messages
WHERE NOT json_valid(data) OR ({_scalar('data', 'station_id')}) IS NULL
"""
)

STATION_CAPACITY_MISMATCH_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + ","
    + STATION_INFO_CTE
    + """,
cap AS (
  SELECT station_id, max(capacity) AS capacity FROM stage_station_info
  WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(capacity) = 1
)
SELECT s.station_id, s.publish_time, c.capacity,
       s.num_bikes_available + s.num_docks_available + s.num_bikes_disabled + s.num_docks_disabled AS reported,
       s.num_bikes_available + s.num_docks_available + s.num_bikes_disabled + s.num_docks_disabled - c.capacity AS diff
FROM status_rows s JOIN cap c USING (station_id)
WHERE s.num_bikes_available IS NOT NULL AND s.num_docks_available IS NOT NULL
  AND s.num_bikes_disabled IS NOT NULL AND s.num_docks_disabled IS NOT NULL
  AND s.num_bikes_available + s.num_docks_available + s.num_bikes_disabled + s.num_docks_disabled <> c.capacity
"""
)

STALE_STATION_REPORTS_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + """
SELECT station_id, CAST(count(*) AS BIGINT) AS snapshots,
       CAST(count(*) FILTER (WHERE epoch(date_trunc('second', publish_time))::BIGINT - last_reported > 3600) AS BIGINT) AS stale,
       max(epoch(date_trunc('second', publish_time))::BIGINT - last_reported) AS max_lag_sec
FROM status_rows WHERE last_reported IS NOT NULL
GROUP BY station_id
HAVING count(*) FILTER (WHERE epoch(date_trunc('second', publish_time))::BIGINT - last_reported > 3600) > 0
"""
)

STATION_AVAILABILITY_HOURLY_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + f""",
ranked AS (
  SELECT *, date_trunc('hour', publish_time) AS hour,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', publish_time) ORDER BY {REVERSE_ORDER}) AS rn
  FROM status_rows
)
SELECT station_id, hour, CAST(count(*) AS BIGINT) AS snapshots,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes,
       min(num_docks_available) AS min_docks, max(num_docks_available) AS max_docks,
       max(num_bikes_available) FILTER (WHERE rn = 1) AS last_bikes,
       max(num_docks_available) FILTER (WHERE rn = 1) AS last_docks
FROM ranked GROUP BY station_id, hour
"""
)

STATUS_CHANGE_RATE_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + """,
polled AS (SELECT station_id, CAST(publish_time AS DATE) AS day, count(*) AS snapshots FROM status_rows GROUP BY ALL),
changed AS (SELECT station_id, CAST(publish_time AS DATE) AS day, count(*) AS changes FROM changes GROUP BY ALL)
SELECT p.station_id, p.day, CAST(p.snapshots AS BIGINT) AS snapshots,
       CAST(coalesce(c.changes, 0) AS BIGINT) AS changes,
       coalesce(c.changes, 0) / p.snapshots AS change_ratio
FROM polled p LEFT JOIN changed c USING (station_id, day)
"""
)

SYSTEM_AVAILABILITY_TIMELINE_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + f""",
slotted AS (
  SELECT *, to_timestamp((epoch(date_trunc('second', publish_time))::BIGINT // 300) * 300)::TIMESTAMP AS slot
  FROM status_rows
),
last_in_slot AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slot, station_id ORDER BY {REVERSE_ORDER}) AS rn FROM slotted)
  WHERE rn = 1
)
SELECT slot, CAST(count(*) AS BIGINT) AS stations,
       CAST(sum(num_bikes_available) AS BIGINT) AS bikes,
       CAST(sum(num_ebikes_available) AS BIGINT) AS ebikes,
       CAST(sum(num_docks_available) AS BIGINT) AS docks,
       CAST(count(*) FILTER (WHERE is_renting = 0) AS BIGINT) AS not_renting
FROM last_in_slot GROUP BY slot
"""
)

STATION_OUTAGE_INTERVALS_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + f""",
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {ORDER}) AS seq FROM changes
),
outages AS (
  SELECT o.station_id, k.kind, o.publish_time AS started,
         (SELECT min(n.publish_time) FROM ordered n
          WHERE n.station_id = o.station_id AND n.seq > o.seq
            AND coalesce(CASE WHEN k.kind = 'renting' THEN n.is_renting ELSE n.is_returning END, 1) <> 0) AS ended
  FROM ordered o
  CROSS JOIN (VALUES ('renting'), ('returning')) k(kind)
  LEFT JOIN ordered p ON p.station_id = o.station_id AND p.seq = o.seq - 1
  WHERE coalesce(CASE WHEN k.kind = 'renting' THEN o.is_renting ELSE o.is_returning END, 1) = 0
    AND coalesce(CASE WHEN k.kind = 'renting' THEN p.is_renting ELSE p.is_returning END, 1) <> 0
)
SELECT station_id, kind, started, ended,
       (epoch_us(ended) - epoch_us(started)) / 60000000.0 AS minutes
FROM outages
"""
)

DAILY_SEGMENTS_CTE = (
    STAGE_STATUS_CTE
    + f""",
latest AS (SELECT station_id, max(publish_time) AS last_seen FROM status_rows GROUP BY station_id),
spans AS (
  SELECT c.station_id, c.publish_time AS s,
         coalesce(lead(c.publish_time) OVER (PARTITION BY c.station_id ORDER BY {ORDER.replace('publish_time', 'c.publish_time')}), l.last_seen) AS e,
         c.num_bikes_available, c.num_docks_available
  FROM changes c LEFT JOIN latest l USING (station_id)
),
days AS (
  SELECT *, unnest(range(CAST(s AS DATE), CAST(e AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM spans
),
seg AS (
  SELECT station_id, day, num_bikes_available, num_docks_available,
         (epoch_us(least(e, day::TIMESTAMP + INTERVAL 1 DAY)) - epoch_us(greatest(s, day::TIMESTAMP))) / 60000000.0 AS m
  FROM days
  WHERE least(e, day::TIMESTAMP + INTERVAL 1 DAY) > greatest(s, day::TIMESTAMP) OR (s = e AND day = CAST(s AS DATE))
)
"""
)

STATION_EMPTY_FULL_MINUTES_SQL = (
    "WITH "
    + DAILY_SEGMENTS_CTE
    + """
SELECT station_id, day, sum(m) AS observed_min,
       sum(CASE WHEN num_bikes_available = 0 THEN m ELSE 0.0 END) AS empty_min,
       sum(CASE WHEN num_docks_available = 0 THEN m ELSE 0.0 END) AS full_min
FROM seg GROUP BY station_id, day
"""
)

STATION_DAILY_AVAILABILITY_SQL = (
    "WITH "
    + DAILY_SEGMENTS_CTE
    + """
SELECT station_id, day, sum(m) AS observed_min,
       CASE WHEN sum(m) FILTER (WHERE num_bikes_available IS NOT NULL) > 0
            THEN sum(m * num_bikes_available) / sum(m) FILTER (WHERE num_bikes_available IS NOT NULL) END AS avg_bikes,
       CASE WHEN sum(m) FILTER (WHERE num_docks_available IS NOT NULL) > 0
            THEN sum(m * num_docks_available) / sum(m) FILTER (WHERE num_docks_available IS NOT NULL) END AS avg_docks
FROM seg GROUP BY station_id, day
"""
)

FEED_STATION_COVERAGE_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + ","
    + STATION_INFO_CTE
    + """,
s AS (SELECT station_id, count(*) AS snapshots FROM status_rows GROUP BY station_id),
i AS (SELECT station_id, count(*) AS info_rows FROM stage_station_info WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT coalesce(s.station_id, i.station_id) AS station_id, s.station_id IS NOT NULL AS in_status,
       i.station_id IS NOT NULL AS in_info, CAST(coalesce(snapshots, 0) AS BIGINT) AS snapshots,
       CAST(coalesce(info_rows, 0) AS BIGINT) AS info_rows
FROM s FULL OUTER JOIN i ON s.station_id = i.station_id
"""
)

STATION_INFO_HISTORY_SQL = (
    "WITH "
    + STATION_INFO_CTE
    + """,
seq AS (
  SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS seq,
         lead(fetched_at) OVER (ORDER BY fetched_at) AS next_fetched_at
  FROM (SELECT DISTINCT fetched_at FROM usable_info)
),
listing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, ingest_ts ORDER BY pos) AS k
                 FROM info_flat WHERE station_id IS NOT NULL) WHERE k = 1
),
rows AS (
  SELECT l.station_id, l.name, l.lat, l.lon, l.capacity, l.region_id, l.ingest_ts AS fetched_at, q.seq, q.next_fetched_at
  FROM listing l JOIN seq q ON l.ingest_ts = q.fetched_at
),
marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
       OR name IS DISTINCT FROM lag(name) OVER w OR lat IS DISTINCT FROM lag(lat) OVER w
       OR lon IS DISTINCT FROM lag(lon) OVER w OR capacity IS DISTINCT FROM lag(capacity) OVER w
       OR region_id IS DISTINCT FROM lag(region_id) OVER w THEN 1 ELSE 0 END AS st
  FROM rows WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)
),
runs AS (SELECT *, sum(st) OVER (PARTITION BY station_id ORDER BY fetched_at) AS run FROM marked)
SELECT station_id, arg_min_null(name, fetched_at) AS name, arg_min_null(lat, fetched_at) AS lat,
       arg_min_null(lon, fetched_at) AS lon, arg_min_null(capacity, fetched_at) AS capacity,
       arg_min_null(region_id, fetched_at) AS region_id, min(fetched_at) AS valid_from,
       arg_max_null(next_fetched_at, fetched_at) AS valid_to, arg_max_null(next_fetched_at, fetched_at) IS NULL AS is_current
FROM runs GROUP BY station_id, run
"""
)

STATUS_FEED_EXPLODE_SQL = f"""
WITH feeds AS (
  SELECT * FROM status_feeds WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'
),
el AS (SELECT file_path, modified_at, body, unnest(json_extract(body, '$.data.stations[*]')) AS st FROM feeds)
SELECT file_path, {_long(_scalar('body', 'last_updated'))} AS feed_last_updated, modified_at AS publish_time,
    {typed_status_select('st')}
FROM el WHERE json_type(st) = 'OBJECT'
"""

STATION_LATEST_STATUS_STREAM_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + f"""
SELECT station_id, publish_time, num_bikes_available, num_docks_available, is_renting, is_returning
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {REVERSE_ORDER}) AS rn FROM status_rows)
WHERE rn = 1
"""
)

STATION_INFO_FAILED_LOADS_SQL = """
SELECT fetched_at, body FROM info_feeds
WHERE NOT coalesce(json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY', FALSE)
"""

STATUS_FEED_EMPTY_FILES_SQL = """
WITH usable AS (
  SELECT file_path, unnest(json_extract(body, '$.data.stations[*]')) AS st FROM status_feeds
  WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'
),
produced AS (SELECT DISTINCT file_path FROM usable WHERE json_type(st) = 'OBJECT')
SELECT file_path, modified_at FROM status_feeds WHERE file_path NOT IN (SELECT file_path FROM produced)
"""

STATUS_FEED_EMPTY_FILE_REASONS_SQL = (
    STATUS_FEED_EMPTY_FILES_SQL.replace(
        "SELECT file_path, modified_at FROM",
        """SELECT file_path, modified_at,
  CASE WHEN NOT coalesce(json_valid(body), false) THEN 'unparseable'
       WHEN json_type(body, '$.data.stations') IS DISTINCT FROM 'ARRAY' THEN 'no_stations_array'
       ELSE 'no_object_elements' END AS reason
FROM""",
    )
)

BACKFILL_STATUS_CHANGES_SQL = (
    "WITH "
    + STAGE_STATUS_CTE
    + ", landed AS ("
    + STATUS_FEED_EXPLODE_SQL
    + f"""),
snapshots AS (
  SELECT station_id, publish_time, {', '.join(TRACKED)} FROM status_rows
  UNION ALL
  SELECT station_id, publish_time, {', '.join(TRACKED)} FROM landed WHERE station_id IS NOT NULL
),
restated AS (
  SELECT station_id, publish_time, {', '.join(TRACKED)}
  FROM (
    SELECT *, row_number() OVER w AS rn,
      {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in TRACKED)} AS changed
    FROM snapshots
    WINDOW w AS (PARTITION BY station_id ORDER BY {ORDER})
  ) WHERE rn = 1 OR changed
)
SELECT 'add' AS action, * FROM (SELECT * FROM restated EXCEPT ALL SELECT * FROM changes)
UNION ALL
SELECT 'remove', * FROM (SELECT * FROM changes EXCEPT ALL SELECT * FROM restated)
"""
)
