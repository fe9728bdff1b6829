"""DuckDB statements of what the queries on station stock return."""

from pedalflow.plans.linked_stations_sql import CROSSWALK_CTE
from pedalflow.plans.status_sql import DAILY_SEGMENTS_CTE, REVERSE_ORDER, STATION_EMPTY_FULL_MINUTES_SQL, STATION_INFO_CTE
from pedalflow.plans.trips_sql import CLEAN_TRIPS_CTE

LINKED_CTE = CLEAN_TRIPS_CTE + "," + CROSSWALK_CTE + "," + DAILY_SEGMENTS_CTE + """,
unique_links AS (SELECT feed_station_id, trip_station_id FROM crosswalk WHERE one_to_one)"""

OPERATOR_BIKE_MOVES_SQL = (
    "WITH "
    + LINKED_CTE
    + f""",
stock AS (
  SELECT trip_station_id AS station_id, feed_station_id, publish_time, num_bikes_available + num_bikes_disabled AS stock
  FROM status_rows JOIN unique_links ON station_id = feed_station_id
  WHERE num_bikes_available IS NOT NULL AND num_bikes_disabled IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_station_id, publish_time ORDER BY {REVERSE_ORDER}) = 1
),
steps AS (
  SELECT station_id, feed_station_id, lag(publish_time) OVER w AS from_time, publish_time AS to_time, stock - lag(stock) OVER w AS stock_change
  FROM stock WINDOW w AS (PARTITION BY station_id ORDER BY publish_time)
),
departed AS (
  SELECT station_id, to_time, count(*) AS n FROM steps JOIN clean ON start_station_id = station_id AND started_at > from_time AND started_at <= to_time
  GROUP BY ALL
),
arrived AS (
  SELECT station_id, to_time, count(*) AS n FROM steps JOIN clean ON end_station_id = station_id AND ended_at > from_time AND ended_at <= to_time
  GROUP BY ALL
)
SELECT station_id, feed_station_id, from_time, to_time, stock_change, coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals,
       stock_change - coalesce(a.n, 0) + coalesce(d.n, 0) AS moved
FROM steps LEFT JOIN departed d USING (station_id, to_time) LEFT JOIN arrived a USING (station_id, to_time)
WHERE from_time IS NOT NULL AND stock_change - coalesce(a.n, 0) + coalesce(d.n, 0) <> 0
"""
)

LOST_DEPARTURES_HOURLY_SQL = (
    "WITH "
    + LINKED_CTE
    + """,
ranges AS (
  SELECT trip_station_id AS station_id, min(publish_time) AS a, max(publish_time) AS b
  FROM status_rows JOIN unique_links ON station_id = feed_station_id GROUP BY ALL
),
hours AS (
  SELECT station_id, unnest(range(date_trunc('hour', a), b + INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour, a, b FROM ranges
),
empties AS (
  SELECT h.station_id, h.hour, sum(epoch_us(least(s.e, h.hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s.s, h.hour))) AS us
  FROM hours h JOIN unique_links l ON l.trip_station_id = h.station_id
  JOIN spans s ON s.station_id = l.feed_station_id AND s.num_bikes_available = 0 AND s.s < h.hour + INTERVAL 1 HOUR AND s.e > h.hour AND s.e > s.s
  GROUP BY ALL
),
departed AS (
  SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, count(*) AS n FROM clean GROUP BY ALL
),
rated AS (
  SELECT h.station_id, h.hour, h.hour >= a AND h.hour + INTERVAL 1 HOUR <= b AS whole, coalesce(us, 0) AS us, coalesce(n, 0) AS departures,
         hour(h.hour) AS hour_of_day, dayofweek(h.hour) IN (0, 6) AS is_weekend
  FROM hours h LEFT JOIN empties e ON e.station_id = h.station_id AND e.hour = h.hour
  LEFT JOIN departed d ON d.station_id = h.station_id AND d.hour = h.hour
),
usual AS (
  SELECT station_id, hour_of_day, is_weekend, count(*) AS normal_hours, avg(departures) AS usual_departures
  FROM rated WHERE whole AND us = 0 GROUP BY ALL
)
SELECT station_id, hour AS activity_hour, us / 60000000.0 AS empty_min, departures, coalesce(normal_hours, 0) AS normal_hours,
       usual_departures, usual_departures * us / 3600000000.0 AS lost_departures
FROM rated LEFT JOIN usual USING (station_id, hour_of_day, is_weekend) WHERE us > 0
"""
)

STRANDED_MINUTES_DAILY_SQL = (
    "WITH "
    + DAILY_SEGMENTS_CTE
    + ","
    + STATION_INFO_CTE
    + f""",
places AS (SELECT station_id, radians(lat) AS lat, radians(lon) AS lon FROM stage_station_info WHERE station_id || lat || lon IS NOT NULL),
near AS (
  SELECT DISTINCT a.station_id, b.station_id AS other FROM places a JOIN places b ON a.station_id <> b.station_id
    AND 2 * 6371.0088 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) <= 0.5
),
minutes AS ({STATION_EMPTY_FULL_MINUTES_SQL}),
own AS (
  SELECT station_id, day, greatest(s, day::TIMESTAMP) AS a, least(e, day::TIMESTAMP + INTERVAL 1 DAY) AS b FROM days
  WHERE num_bikes_available = 0 AND least(e, day::TIMESTAMP + INTERVAL 1 DAY) > greatest(s, day::TIMESTAMP)
),
offered AS (
  SELECT o.station_id, o.day, o.a AS own_a, greatest(o.a, s.s) AS a, least(o.b, s.e) AS b
  FROM own o JOIN near n USING (station_id) JOIN spans s ON s.station_id = n.other AND s.num_bikes_available > 0 AND s.s < o.b AND s.e > o.a AND s.e > s.s
),
reached AS (
  SELECT *, max(b) OVER (PARTITION BY station_id, day, own_a ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM offered
),
covered AS (
  SELECT station_id, day, sum(greatest(0, epoch_us(b) - epoch_us(greatest(a, coalesce(until, a))))) / 60000000.0 AS m FROM reached GROUP BY ALL
)
SELECT m.station_id, m.day, (SELECT count(*) FROM near n WHERE n.station_id = m.station_id) AS neighbours, m.empty_min,
       m.empty_min - coalesce(c.m, 0) AS stranded_min
FROM minutes m LEFT JOIN covered c USING (station_id, day)
"""
)
