"""Station information and status models checked against DuckDB statements."""

from __future__ import annotations

import pytest

from pedalflow.plans import stations, status, status_sql
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = {
    "load_station_info": (stations.load_station_info_table, status_sql.LOAD_STATION_INFO_SQL),
    "stage_station_info": (stations.stage_station_info_view, status_sql.STAGE_STATION_INFO_SQL),
    "station_info_history": (stations.station_info_history_table, status_sql.STATION_INFO_HISTORY_SQL),
    "stage_station_status": (status.stage_station_status_view, status_sql.STAGE_STATION_STATUS_SQL),
    "station_status_changes": (status.station_status_changes_table, status_sql.STATION_STATUS_CHANGES_SQL),
    "station_latest_status": (status.station_latest_status_report, status_sql.STATION_LATEST_STATUS_SQL),
    "status_parse_failures": (status.status_parse_failures_table, status_sql.STATUS_PARSE_FAILURES_SQL),
    "station_capacity_mismatch": (status.station_capacity_mismatch_report, status_sql.STATION_CAPACITY_MISMATCH_SQL),
    "stale_station_reports": (status.stale_station_reports_report, status_sql.STALE_STATION_REPORTS_SQL),
    "station_availability_hourly": (status.station_availability_hourly_report, status_sql.STATION_AVAILABILITY_HOURLY_SQL),
    "status_change_rate": (status.status_change_rate_report, status_sql.STATUS_CHANGE_RATE_SQL),
    "system_availability_timeline": (status.system_availability_timeline_report, status_sql.SYSTEM_AVAILABILITY_TIMELINE_SQL),
    "station_outage_intervals": (status.station_outage_intervals_report, status_sql.STATION_OUTAGE_INTERVALS_SQL),
    "station_empty_full_minutes": (status.station_empty_full_minutes_report, status_sql.STATION_EMPTY_FULL_MINUTES_SQL),
    "feed_station_coverage": (status.feed_station_coverage_report, status_sql.FEED_STATION_COVERAGE_SQL),
    "station_daily_availability": (status.station_daily_availability_report, status_sql.STATION_DAILY_AVAILABILITY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    build, sql = CASES[name]
    src = sf_dir(folder)
    assert_same(build(spark, src), duck(src), sql, digits=8)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_status_feed_explode(spark, folder):
    src = sf_dir(folder)
    assert_same(status.status_feed_explode_report(spark, src), duck(src), status_sql.STATUS_FEED_EXPLODE_SQL)
