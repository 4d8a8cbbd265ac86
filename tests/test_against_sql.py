"""Jobs compared with DuckDB statements of the same result, on every sample."""

import os

import duckdb
import pytest

from wardstone import jobs
from wardstone.plans import analysis, members

CASES = [
    ("extract_reporting_areas", members.REPORTING_AREA_MEMBERS_SQL),
    ("extract_locations", members.LOCATION_MEMBERS_SQL),
    ("extract_dates", members.OBSERVED_DATES_SQL),
    ("extract_calendar_days", members.CALENDAR_DAYS_SQL),
    ("shooting_incidents_by_district", analysis.SHOOTING_BY_DISTRICT_SQL),
    ("late_arrival_report", analysis.LATE_ARRIVALS_SQL),
    ("location_conflict_report", analysis.LOCATION_CONFLICTS_SQL),
    ("district_weekday_hour_counts", analysis.DISTRICT_WEEKDAY_HOUR_SQL),
    ("observed_periods", analysis.OBSERVED_PERIODS_SQL),
    ("harbor_incident_rollup", analysis.HARBOR_ROLLUP_SQL),
    ("lake_record_changes", analysis.LAKE_RECORD_CHANGES_SQL),
    ("validate_staging_rules", analysis.STAGING_RULES_SQL),
]


def _duck(data_dir, sql):
    con = duckdb.connect()
    for table in ("lake_reports", "harbor_reports", "city_roster"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, sample, name, sql):
    data_dir = os.path.join(data_root, sample)
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect()), key=repr)
    want = sorted((tuple(r) for r in _duck(data_dir, sql)), key=repr)
    assert got == want



@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_shared_codes_match_sql(spark, data_root, sample):
    data_dir = os.path.join(data_root, sample)
    got = sorted(tuple(r) for r in jobs.shared_code_report(spark, data_dir).collect())
    assert got == sorted(tuple(r) for r in _duck(data_dir, analysis.SHARED_CODES_SQL))
    assert got
