"""DuckDB statements of what the queries on linked stations return."""

from pedalflow.plans.hourly_sql import HOURLY_CTE
from pedalflow.plans.status_sql import STATION_AVAILABILITY_HOURLY_SQL

CROSSWALK_CTE = """
linked_elements AS (
  SELECT fetched_at, unnest(json_extract(body, '$.data.stations[*]')) AS el FROM linked_info_feeds
  WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'
),
linked_fields AS (
  SELECT fetched_at, el ->> '$.station_id' AS feed_station_id, el ->> '$.short_name' AS short_name,
         el ->> '$.legacy_id' AS legacy_id, el ->> '$.capacity' AS capacity
  FROM linked_elements WHERE json_type(el) = 'OBJECT'
),
latest_elements AS (
  SELECT * FROM linked_fields WHERE feed_station_id IS NOT NULL
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed_station_id)
),
trip_ids AS (SELECT start_station_id AS id FROM clean UNION SELECT end_station_id FROM clean),
links AS (
  SELECT feed_station_id, short_name IN (SELECT id FROM trip_ids) IS TRUE AS named, short_name, legacy_id, capacity
  FROM latest_elements
  WHERE short_name IN (SELECT id FROM trip_ids) OR legacy_id IN (SELECT id FROM trip_ids)
),
pairs AS (
  SELECT feed_station_id, CASE WHEN named THEN short_name ELSE legacy_id END AS trip_station_id,
         CASE WHEN bool_or(named) THEN 'short_name' ELSE 'legacy_id' END AS linked_by,
         max(CASE WHEN regexp_full_match(capacity, '[+-]?[0-9]+') THEN TRY_CAST(capacity AS BIGINT) END) AS capacity
  FROM links GROUP BY 1, 2
),
crosswalk AS (
  SELECT *, count(*) OVER (PARTITION BY feed_station_id) = 1 AND count(*) OVER (PARTITION BY trip_station_id) = 1 AS one_to_one
  FROM pairs
)
"""

STATION_ID_CROSSWALK_SQL = "WITH " + HOURLY_CTE + "," + CROSSWALK_CTE + "SELECT * FROM crosswalk"

MART_DEMAND_AVAILABILITY_SQL = (
    "WITH "
    + HOURLY_CTE
    + ","
    + CROSSWALK_CTE
    + f""",
unique_links AS (SELECT feed_station_id, trip_station_id, capacity FROM crosswalk WHERE one_to_one),
demand AS (
  SELECT station_id, activity_hour, sum(departures) AS departures, sum(arrivals) AS arrivals FROM trips_hourly GROUP BY ALL
),
offered AS (
  SELECT trip_station_id AS station_id, hour AS activity_hour, snapshots, min_bikes, max_bikes, min_docks, max_docks
  FROM ({STATION_AVAILABILITY_HOURLY_SQL}) a JOIN unique_links l ON a.station_id = l.feed_station_id
)
SELECT station_id, activity_hour, CAST(activity_hour AS DATE) AS activity_date,
       CAST(coalesce(departures, 0) AS BIGINT) AS departures, CAST(coalesce(arrivals, 0) AS BIGINT) AS arrivals,
       feed_station_id, capacity, coalesce(snapshots, 0) AS snapshots, min_bikes, max_bikes, min_docks, max_docks
FROM demand FULL JOIN offered USING (station_id, activity_hour)
LEFT JOIN unique_links ON trip_station_id = station_id
"""
)
