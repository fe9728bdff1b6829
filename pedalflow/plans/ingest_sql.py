"""DuckDB statement of which archives are selected from the listing."""

ARCHIVE_SELECT_SQL = r"""
SELECT key, CAST(regexp_extract(key, '^(JC-)?([0-9]{6})-', 2) AS INTEGER) AS yyyymm,
       CASE WHEN starts_with(key, 'JC-') THEN 'jc' ELSE 'nyc' END AS city
FROM trip_archives
WHERE regexp_full_match(key, '(JC-)?[0-9]{6}-bikeshare-tripdata(\.csv)?\.zip')
  AND CAST(regexp_extract(key, '^(JC-)?([0-9]{6})-', 2) AS INTEGER) BETWEEN 202406 AND 209912
ORDER BY key
"""
