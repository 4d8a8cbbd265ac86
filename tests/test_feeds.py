"""Staging, member extraction, keys and loads on the odd sample (nulls, repeats, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from wardstone import jobs
from wardstone.plans.build import build_for


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_staging_keeps_every_row_in_source_order(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/lake_reports.parquet")
    staged = jobs.stage_lake_feed(spark, odd_dir)
    assert staged.count() == raw.count()
    ids = [r.staging_id for r in staged.select("staging_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    b = build_for(spark, odd_dir)
    order = b.lake.orderBy("staging_id").select("file_year").collect()
    years = [r.file_year for r in order]
    assert years == sorted(years)


def test_staged_lake_matches_its_raw_rows(spark, odd_dir):
    b = build_for(spark, odd_dir)
    raw = b.lake_raw.select("_source_file", "_source_row", "id", "ward", "arrest", "date")
    staged = b.lake.select("_source_file", "_source_row", F.col("id").alias("sid"), F.col("ward").alias("sward"),
                           "arrest", F.col("date").alias("ts"))
    joined = raw.join(staged.withColumnRenamed("arrest", "a01"), ["_source_file", "_source_row"])
    assert joined.where("id <> sid").count() == 0
    assert joined.where("sward <> coalesce(ward, 0)").count() == 0
    assert joined.where("a01 <> cast(arrest as int)").count() == 0


def test_key_lookups_preserve_row_counts(spark, odd_dir):
    b = build_for(spark, odd_dir)
    assert b.lake_keyed_all.count() == b.lake.count()
    assert b.harbor_keyed.count() == b.harbor.count()
    surplus = jobs.audit_duplicate_keys(spark, odd_dir).where("check_name = 'lake_fact_key'").first()
    assert b.lake_keyed.count() == b.lake.count() - surplus.surplus_rows


def test_reloading_changes_nothing(spark, odd_dir):
    first = dict(jobs.full_warehouse_load(spark, odd_dir).collect())
    again = dict(jobs.warehouse_reload(spark, odd_dir).collect())
    resumed = dict(jobs.resume_interrupted_load(spark, odd_dir, stop_after=5).collect())
    assert first == again == resumed
    assert first["day"] == 7 and first["time"] == 24


def test_csv_export_round_trips(spark, odd_dir):
    back = jobs.export_staging_files(spark, odd_dir)
    staged = build_for(spark, odd_dir).lake.select(*back.columns)
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def test_stream_staging_restarts_without_repeats(spark, odd_dir, tmp_path):
    root = str(tmp_path / "stream")
    first = jobs.stream_stage_lake_feed(spark, odd_dir, root=root)
    n = first.count()
    again = jobs.stream_stage_lake_feed(spark, odd_dir, root=root)
    assert again.count() == n == build_for(spark, odd_dir).lake.count()
    assert again.select("staging_id").distinct().count() == n


def test_stream_latest_equals_batch_merge(spark, odd_dir, tmp_path):
    root = str(tmp_path / "latest")
    streamed = jobs.stream_latest_lake_records(spark, odd_dir, root=root)
    batch = jobs.upsert_latest_lake_records(spark, odd_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    restarted = jobs.stream_latest_lake_records(spark, odd_dir, root=root)
    assert restarted.exceptAll(batch).count() == 0 and batch.exceptAll(restarted).count() == 0


def test_streamed_counts_equal_batch_counts(spark, odd_dir, tmp_path):
    hourly = jobs.stream_hourly_counts(spark, odd_dir, root=str(tmp_path / "hourly"))
    b = build_for(spark, odd_dir)
    occ = (b.harbor.select(F.lit(1).alias("city_id"), F.col("occurred_on_date").alias("t"))
           .unionByName(b.lake.select(F.lit(2).alias("city_id"), F.col("date").alias("t"))).where("t is not null"))
    batch = occ.groupBy("city_id", F.date_trunc("hour", "t").alias("window_start")).count()
    got = {(r.city_id, r.window_start): r.incidents for r in hourly.collect()}
    want = {(r.city_id, r.window_start): r["count"] for r in batch.collect()}
    assert got == want


def test_approximations_within_five_percent(spark, odd_dir):
    b = build_for(spark, odd_dir)
    est = {(r.city_id, r.crime_description): r.distinct_locations
           for r in jobs.approx_distinct_locations_per_type(spark, odd_dir).collect()}
    exact_lake = (b.lake.groupBy("crime_description")
                  .agg(F.count_distinct(F.coalesce("district", F.lit("")), F.coalesce("block", F.lit("")),
                                        "ward", "community_area").alias("n")).collect())
    for r in exact_lake:
        assert abs(est[(2, r.crime_description)] - r.n) <= 0.05 * r.n


def test_no_python_in_the_plans(spark, odd_dir):
    for name in ("weekday_profile", "key_lake_incidents", "cross_city_type_ranking", "common_measures_lake"):
        plan = getattr(jobs, name)(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_load_staging_numbers_csv_rows_in_file_order(spark, tmp_path):
    from wardstone.sources.csv_io import load_staging, write_csv
    # made-up rows for the test
    rows = [(i, f"code {i % 7:03d}", None if i % 5 == 0 else f" text {i} ") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, code string, note string").coalesce(1)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    staged = load_staging(spark, path, df.schema, id_col="staging_id").collect()
    assert sorted((r.staging_id, r.n, r.note) for r in staged) == [(i + 1, i, rows[i][2]) for i in range(500)]


def test_yearly_loads_never_change_old_ids(spark, odd_dir):
    b = build_for(spark, odd_dir)
    for name, key in (("crime_type", ["crime_code", "crime_description", "effective_date"]),
                      ("location", ["loc_id"]), ("date", ["year", "month", "day"]),
                      ("reporting_area", ["code"])):
        first, second = b.yearly_states(name)
        id_col = first.columns[0]
        kept = first.select(*key, id_col).join(second.select(*key, F.col(id_col).alias("_later")), key)
        assert kept.where(F.col(id_col) != F.col("_later")).count() == 0
        assert kept.count() == first.count()


def test_hourly_observed_average_divides_by_the_period(spark, odd_dir):
    from decimal import ROUND_HALF_UP, Decimal
    periods = {r.city_id: r.span_days for r in jobs.observed_periods(spark, odd_dir).collect()}
    for r in jobs.hourly_profile_observed_average(spark, odd_dir).collect():
        want = (Decimal(r.total_crime_count) / Decimal(periods[r.city_id])).quantize(
            Decimal("0.00001"), rounding=ROUND_HALF_UP)
        assert r.avg_crimes_per_hour == want
