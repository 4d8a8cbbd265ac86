"""Loads notice changed input, repeat without effect and set incomplete rows aside."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from wardstone import jobs
from wardstone.functions.expressions import parse_iso_clock, parse_us_clock
from wardstone.plans.build import build_for
from wardstone.plans.facts import LAKE_FACT, MONTH, unseen_rows
from wardstone.plans.warehouse import input_key, yearly_loads
from wardstone.session import scratch_dir
from wardstone.sources.csv_io import read_csv, write_csv
from wardstone.sources.store import TableStore


def test_changed_files_are_noticed_behind_a_uri(spark, data_root, tmp_path):
    folder = f"file://{tmp_path}/feeds"
    shutil.copytree(f"{data_root}/sf0.001", tmp_path / "feeds", copy_function=shutil.copyfile)
    before, key = build_for(spark, folder).lake_raw.count(), input_key(spark, folder)
    (tmp_path / "feeds/lake_reports.parquet").touch()
    assert input_key(spark, folder) == key  # the same rows
    shutil.copyfile(f"{data_root}/odd/lake_reports.parquet", tmp_path / "feeds/lake_reports.parquet")
    spark.catalog.clearCache()
    rows = spark.read.parquet(f"{data_root}/odd/lake_reports.parquet").count()
    assert rows != before and build_for(spark, folder).lake_raw.count() == rows
    assert input_key(spark, folder) != key


def test_calendar_days_load_only_once(spark, data_root):
    days = jobs.load_calendar_day_table(spark, f"{data_root}/odd")
    assert days.count() == days.distinct().count()


def test_incomplete_harbor_rows_are_set_aside(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    fact = jobs.load_harbor_incident_fact_quarantined(spark, folder, root=str(tmp_path))
    rest = TableStore(spark, str(tmp_path)).read("harbor_fact_set_aside")
    staged = build_for(spark, folder).harbor.count()
    assert rest.count() > 0 and fact.count() + rest.count() == staged
    assert fact.select("crime_id").intersect(rest.select("record_id")).count() == 0
    assert fact.where("crime_type_id IS NULL OR date_id IS NULL OR loc_id IS NULL OR ra_id IS NULL").count() == 0


def test_clock_text_with_surplus_seconds_or_lines_is_malformed(spark):
    # made-up clock texts
    rows = spark.createDataFrame([("2023-01-02 10:15:60", "01/02/2023 10:15:60 AM"),
                                  ("2023-01-02 10:15:00\n", "01/02/2023 10:15:00 AM\n")], "iso string, us string")
    assert rows.where(parse_iso_clock(F.col("iso")).isNotNull() | parse_us_clock(F.col("us")).isNotNull()).count() == 0


def test_text_like_the_null_marker_survives_csv(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\\N"), (2, None), (3, "\\\\N"), (4, ""), (5, "N")], "id int, text string")
    write_csv(rows, str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out"), rows.schema).collect()) == sorted(rows.collect())


@pytest.mark.parametrize("job", ["full_warehouse_load", "export_staging_files"])
def test_feeds_are_written_once(spark, data_root, tmp_path, job):
    shutil.copytree(f"{data_root}/sf0.001", tmp_path / "feeds", copy_function=shutil.copyfile)
    scratch = Path(urlparse(scratch_dir(spark, "any")).path).parent
    before = set(scratch.glob("*_staging-*"))
    assert getattr(jobs, job)(spark, str(tmp_path / "feeds")).count() > 0
    assert set(scratch.glob("*_staging-*")) == before


def test_yearly_loads_report_on_all_batches(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    first = yearly_loads(spark, folder, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    harbor, lake = (store.read(t).where("crime_type_id IS NOT NULL") for t in ("harbor_keyed", "lake_keyed"))
    assert store.read("harbor_keyed").count() == build_for(spark, folder).harbor.count()
    assert lake.join(store.read("lake_staging"), "staging_id", "left_anti").count() > 0  # rows of the earlier batch
    profile = store.read("weekday_profile").dropDuplicates(["city_id", "day_id"])
    totals = dict(profile.groupBy("city_id").sum("crime_total_count_per_day").collect())
    assert totals == {1: harbor.count(), 2: lake.where("day_of_week IS NOT NULL").count()}
    assert len(store.current_paths("lake_fact")) == 2
    fact = store.read("lake_fact")
    assert ", ".join(f"{name} {kind}" for name, kind in fact.dtypes) == f"{LAKE_FACT}, {MONTH} int"
    assert store.row_count("lake_fact") == fact.count() and fact.where(f"{MONTH} IS NULL").isEmpty()
    again = yearly_loads(spark, folder, str(tmp_path)).where("load_no = 2")
    assert sorted(again.collect()) == sorted(first.where("load_no = 2").collect())


def test_other_months_are_not_read_when_rows_are_added(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch in ([(1, 10, 202301), (2, 20, 202302)], [(3, None, None), (4, 21, 202302)]):
        rows = spark.createDataFrame(batch, f"crime_id long, date_id long, {MONTH} int")
        store.publish("fact", rows, append=True, partition_by=[MONTH])
    known = store.read("fact")
    assert known.count() == store.row_count("fact") == 4 and known.columns == ["crime_id", "date_id", MONTH]
    for file in tmp_path.glob(f"fact/*/{MONTH}=202301/*.parquet"):
        file.write_bytes(b"no longer a table")
    new = spark.createDataFrame([(2, 20, 202302), (4, 22, 202302), (3, None, None)], known.schema)
    assert [tuple(r) for r in unseen_rows(new, known, ["crime_id", "date_id"]).collect()] == [(4, 22, 202302)]


def test_rows_of_one_batch_are_read_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for key, batch in (("a", [(1, 202301)]), ("b", [(2, 202301), (3, None)]), ("none", [])):
        rows = spark.createDataFrame(batch, f"crime_id long, {MONTH} int")
        store.publish("fact", rows, key, append=True, partition_by=[MONTH])
    found = {key: sorted(r.crime_id for r in store.read_batch("fact", key).collect()) for key in ("a", "b", "none")}
    assert found == {"a": [1], "b": [2, 3], "none": []} and store.read_batch("fact", "c") is None


def test_lake_records_are_added_without_a_copy(spark, data_root, tmp_path):
    scratch = Path(urlparse(scratch_dir(spark, "any")).path).parent
    before = set(scratch.glob("batch-*"))
    yearly_loads(spark, f"{data_root}/sf0.001", str(tmp_path))
    copies = [spark.read.parquet(str(path)).columns for path in set(scratch.glob("batch-*")) - before]
    assert not [columns for columns in copies if "location_description" in columns]


def test_counted_incidents_leave_their_texts_behind(spark, data_root, tmp_path):
    shutil.copytree(f"{data_root}/sf0.001", tmp_path / "feeds", copy_function=shutil.copyfile)
    scratch = Path(urlparse(scratch_dir(spark, "any")).path).parent
    before = set(scratch.glob("build-*"))
    assert jobs.arrest_domestic_rates_by_type(spark, str(tmp_path / "feeds")).count() > 0
    for path in set(scratch.glob("build-*")) - before:
        assert "case_number" not in spark.read.parquet(str(path)).columns
    build = build_for(spark, str(tmp_path / "feeds"))
    columns = ["crime_type_id", "date_id", "loc_id", "arrest", "domestic"]
    counted = build.lake_counted.select(columns)
    assert sorted(counted.collect()) == sorted(build.lake_fact.select(columns).collect())
