"""The common incident table and its analyses, compared with DuckDB statements and small cases."""

import os

import duckdb
import pytest

from wardstone import jobs
from wardstone.plans import incidents
from wardstone.sources.store import TableStore

ANALYSES = [
    ("weekly_crime_analysis", incidents.WEEKLY_ANALYSIS_SQL, 6),
    ("dashboard_cube", incidents.DASHBOARD_CUBE_SQL, 6),
    ("year_over_year_by_code", incidents.YEAR_OVER_YEAR_SQL, 5),
    ("repeat_incidents_by_code", incidents.REPEAT_INCIDENTS_SQL, 4),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_analyses_match_sql(spark, data_root, sample, tmp_path):
    folder = os.path.join(data_root, sample)
    jobs.conformed_incidents(spark, folder).write.parquet(str(tmp_path / "incidents"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incidents AS SELECT * FROM read_parquet('{tmp_path}/incidents/*.parquet')")
    for name, sql, columns in ANALYSES:
        got = sorted((tuple(r)[:columns] for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
        assert got and got == sorted(con.execute(sql).fetchall(), key=repr), name


def test_each_offense_and_record_counts_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    offenses, records = con.execute(f"""
        SELECT (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_id) FROM '{folder}/harbor_reports.parquet')),
               (SELECT count(DISTINCT id) FROM '{folder}/lake_reports.parquet')""").fetchone()
    counts = dict(jobs.conformed_incidents(spark, folder).groupBy("city_id").count().collect())
    assert counts == {1: offenses, 2: records}


def test_repeats_need_another_case_within_the_limit(spark):
    # made-up incidents: (case, time)
    rows = [("a", "2023-01-01 00:00:00"), ("a", "2023-01-02 00:00:00"), ("b", "2023-01-15 00:00:00"),
            ("b", "2023-01-16 00:00:01"), ("c", "2023-01-30 00:00:02"), ("d", "2023-01-30 00:00:02")]
    table = spark.createDataFrame([(1, "D", "S", "X", *r) for r in rows],
                                  "city_id int, district string, street string, crime_code string, case_number string, t string")
    found = incidents.repeat_incidents(table.selectExpr("*", "CAST(t AS timestamp_ntz) AS occurred_at")).first()
    # only the first "b" is within 14 days of an "a"; "c" and "d" come too late and at the same time
    assert (found.incidents, found.repeats) == (6, 1)


def test_constraints_hold_and_lost_rows_are_stored(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    checks = jobs.check_declared_constraints(spark, folder).collect()
    assert len(checks) == 21
    assert all(r.violations == 0 for r in checks if r.rule in ("primary_key", "unique", "not_null"))
    keyed = jobs.key_lake_incidents(spark, folder, root=str(tmp_path))
    assert keyed.count() + TableStore(spark, str(tmp_path)).read("lake_removed").count() == jobs.stage_lake_feed(
        spark, folder).count()


def test_later_location_list_leaves_rows_unplaced(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    moved = con.execute(f"""
        SELECT count(*) FROM '{folder}/harbor_reports.parquet' h
        WHERE EXISTS (SELECT 1 FROM '{folder}/location_updates.parquet' u
                      WHERE coalesce(u.district, '') = coalesce(h.district, '') AND coalesce(u.street, '') = coalesce(h.street, ''))
        AND NOT EXISTS (SELECT 1 FROM '{folder}/location_updates.parquet' u
                        WHERE coalesce(u.district, '') = coalesce(h.district, '') AND coalesce(u.street, '') = coalesce(h.street, '')
                        AND coalesce(u.ward, 0) = 0 AND coalesce(u.community_area, 0) = 0)""").fetchone()[0]
    assert jobs.location_orphan_report(spark, folder).count() == moved > 0


def test_latest_records_rerun_changes_nothing(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    first = jobs.upsert_latest_lake_records(spark, folder, root=str(tmp_path)).collect()
    versions = TableStore(spark, str(tmp_path)).versions("lake_latest")
    assert sorted(jobs.upsert_latest_lake_records(spark, folder, root=str(tmp_path)).collect(), key=repr) == sorted(
        first, key=repr)
    assert TableStore(spark, str(tmp_path)).versions("lake_latest") == versions == [1, 2]
