"""Key lookups, facts and the monthly re-key on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardstone.operators.quality import LoadRefused
from wardstone.plans import dimensions as dims
from wardstone.plans import facts, summaries

END = dt.date(9999, 12, 31)


def _lake_row(staging_id, code, desc, district="001", block="1XX A ST", ward=1, area=1):
    return (staging_id, staging_id + 100, f"C{staging_id}", code, desc, district, block, ward, area,
            2024, 1, 2, 2024, 1, 3, 0, 0, "PLACE", "Monday", 10)


LAKE_COLS = ("staging_id long, id long, case_number string, iucr string, crime_description string, "
             "district string, block string, ward int, community_area int, year int, month int, day int, "
             "updated_year int, updated_month int, updated_day int, arrest int, domestic int, "
             "location_description string, day_of_week string, hour int")


def _dims(spark):
    dates = spark.createDataFrame([(1, 2024, 1, 2), (2, 2024, 1, 3)], dims.DATE_SCHEMA)
    locs = spark.createDataFrame([(1, "001", 1, 1, "1XX A ST"), (2, "", 0, 0, "")], dims.LOCATION_SCHEMA)
    return dates, locs


def test_type_lookup_takes_highest_id_of_any_status(spark):
    types = spark.createDataFrame([(1, "10", "a", dt.date(2023, 1, 1), dt.date(2024, 1, 1), "Expired"),
                                   (2, "10", "b", dt.date(2024, 1, 1), dt.date(2024, 1, 1), "Expired"),
                                   (3, "10", "a", dt.date(2024, 1, 1), END, "Current")], dims.CRIME_TYPE_SCHEMA)
    dates, locs = _dims(spark)
    lake = spark.createDataFrame([_lake_row(1, "10", "a")], LAKE_COLS)
    keyed = facts.lake_lookups(lake, types, dates, locs).collect()
    assert [(r.crime_type_id, r.date_id, r.updated_on_id, r.loc_id) for r in keyed] == [(3, 1, 2, 1)]


def test_lake_dedup_keeps_lowest_staging_id(spark):
    types = spark.createDataFrame([(1, "10", "a", dt.date(2024, 1, 1), END, "Current")], dims.CRIME_TYPE_SCHEMA)
    dates, locs = _dims(spark)
    lake = spark.createDataFrame([_lake_row(i, "10", "a") for i in (3, 1, 2)] + [_lake_row(4, "99", "zz")],
                                 LAKE_COLS)
    keyed = facts.dedupe_lake(facts.lake_lookups(lake, types, dates, locs))
    assert sorted(r.staging_id for r in keyed.collect()) == [1, 4]
    fact = facts.lake_fact(keyed).collect()
    assert [(r.crime_id, r.crime_count) for r in fact] == [(101, 1)]


HARBOR_COLS = ("staging_id long, record_id long, offense_code string, offense_description string, "
               "district string, street string, reporting_area string, year int, month int, day int, "
               "incident_number string, shooting int, day_of_week string, hour int")


def test_harbor_blanks_missing_text_and_refuses_orphans(spark):
    types = spark.createDataFrame([(1, "00111", "X", dt.date(2024, 1, 1), END, "Current")], dims.CRIME_TYPE_SCHEMA)
    dates, locs = _dims(spark)
    areas = spark.createDataFrame([(1, "")], dims.REPORTING_AREA_SCHEMA)
    harbor = spark.createDataFrame([(1, 11, "00111", "X", None, None, None, 2024, 1, 2, "I1", None, "Tuesday", 3)],
                                   HARBOR_COLS)
    keyed = facts.harbor_lookups(harbor, types, dates, locs, areas)
    row = keyed.first()
    assert (row.crime_type_id, row.date_id, row.loc_id, row.ra_id) == (1, 1, 2, 1)
    fact = facts.harbor_fact(keyed).first()
    assert (fact.crime_id, fact.shooting) == (11, None)
    unknown = harbor.withColumn("offense_code", F.lit("99999"))
    with pytest.raises(LoadRefused, match="crime_type_id: 1"):
        facts.harbor_fact(facts.harbor_lookups(unknown, types, dates, locs, areas))


def test_month_rekey_does_not_reaggregate(spark):
    dates = spark.createDataFrame([(1, 2024, 1, 2), (2, 2024, 1, 3)], dims.DATE_SCHEMA)
    months = dims.load_months(dims.empty(spark, "month"), dates)
    common = spark.createDataFrame(
        [(1, d, 1, 1, 1, 1, None, None) for d in (1, 2)],
        "crime_type_id long, date_id long, loc_id long, city_id int, total_crime_count int, "
        "crime_type_count int, city_crime_ratio decimal(10,5), crime_frequency decimal(10,5)")
    rows = summaries.rekey_to_month(common, dates, months).collect()
    assert len(rows) == 2 and {r.month_id for r in rows} == {1}


def test_first_write_wins(spark):
    cols = ("crime_type_id long, date_id long, loc_id long, city_id int, total_crime_count int, "
            "crime_type_count int, city_crime_ratio decimal(10,5), crime_frequency decimal(10,5)")
    existing = spark.createDataFrame([(1, 1, 1, 1, 5, 5, None, None)], cols)
    incoming = spark.createDataFrame([(1, 1, 1, 1, 9, 9, None, None), (2, 1, 1, 1, 1, 1, None, None)], cols)
    merged = {r.crime_type_id: r.total_crime_count for r in summaries.merge_common(existing, incoming).collect()}
    assert merged == {1: 5, 2: 1}


def test_lookups_broadcast_the_dimensions(spark, small_dir):
    from wardstone.plans.build import build_for
    b = build_for(spark, small_dir)
    keyed_all = facts.lake_lookups(b.lake, b.crime_types, b.dates, b.locations)
    text = keyed_all._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_batch_filter_reaches_the_scan(spark, small_dir):
    from wardstone.plans import members
    from wardstone.plans.build import build_for
    batch = members.lake_batch(build_for(spark, small_dir).lake, 2023).select("iucr")
    text = batch._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_year), EqualTo(file_year,2023)]" in text
    assert "ReadSchema: struct<iucr:string,file_year:int>" in text
