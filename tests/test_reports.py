"""Reports and audits on small tables whose results were worked out by hand; each has a tie."""

import datetime as dt
from decimal import Decimal

import pytest

from wardstone.functions.expressions import WEEKDAYS
from wardstone.operators import quality
from wardstone.plans import analysis, approx, members, reports, summaries
from wardstone.plans import dimensions as dims

HARBOR, LAKE = summaries.HARBOR_CITY, summaries.LAKE_CITY
END = dt.date(9999, 12, 31)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


@pytest.fixture(scope="module")
def types(spark):
    # Two members share a description: reports count by description.
    names = [(1, "10", "THEFT"), (2, "20", "ARSON"), (3, "10", "THEFT"), (4, "385", "FRAUD"), (5, "038", "NOISE")]
    return spark.createDataFrame([(i, code, name, dt.date(2023, 1, 1), END, "Current") for i, code, name in names],
                                 dims.CRIME_TYPE_SCHEMA)


@pytest.fixture(scope="module")
def days(spark):
    return spark.createDataFrame(list(enumerate(WEEKDAYS, start=1)), "day_id int, day_of_week string")


def test_hotspots_name_the_most_common_description(spark, types):
    # At location 1 theft (by two members) and arson tie; locations 2 and 3 tie for the last place.
    incidents = spark.createDataFrame(
        [(1, 1), (1, 3), (1, 2), (1, 2), (1, 4), (2, 4), (2, 1), (3, 2), (3, 2), (4, 1), (5, 99)],
        "loc_id long, crime_type_id long")
    places = spark.createDataFrame([(1, "A", 1, 1, "ELM"), (2, "C", 1, 1, "OAK"), (3, "B", 1, 1, "OAK"),
                                    (4, "A", 1, 1, "ASH"), (5, "A", 1, 1, "FIR")], dims.LOCATION_SCHEMA)
    found = reports.location_hotspots(incidents, types, places, ["district", "street"], k=2)
    assert rows(found) == [(1, "A", "ELM", "A_ELM", "ARSON", 5), (3, "B", "OAK", "B_OAK", "ARSON", 2)]
    every = reports.location_hotspots(incidents, types, places, ["district", "street"])
    assert rows(every, "loc_id", "most_common_crime_type") == [(1, "ARSON"), (3, "ARSON"), (2, "FRAUD"), (4, "THEFT")]


def test_weekday_reports(spark, types, days):
    # Monday in the harbor city: two types tie.  The lake city has no Monday, the harbor city no Sunday.
    incidents = spark.createDataFrame(
        [(HARBOR, 1, 1), (HARBOR, 1, 1), (HARBOR, 1, 2), (HARBOR, 1, 2), (HARBOR, 1, 4),
         (HARBOR, 3, 2), (LAKE, 3, 1), (LAKE, 3, 1), (LAKE, 3, 2), (LAKE, 7, 99)],
        "city_id int, day_id int, crime_type_id long")
    profile = summaries.weekday_profile(incidents, {HARBOR: 2, LAKE: 3})
    detail = reports.weekday_detail(profile, days, types)
    assert detail.columns == [*profile.columns, "day_of_week", "crime_description"]
    assert sorted(rows(detail, "city_id", "day_of_week", "crime_description", "most_common_crime_count"), key=str) == sorted(
        [(HARBOR, "Monday", "THEFT", 2), (HARBOR, "Monday", "ARSON", 2), (HARBOR, "Wednesday", "ARSON", 1),
         (LAKE, "Wednesday", "THEFT", 2), (LAKE, "Sunday", None, 1)], key=str)
    share = reports.weekday_by_city(profile, days, "most_common_crime_percentage")
    assert rows(share) == [("Monday", Decimal("0.40000"), None), ("Wednesday", Decimal("1.00000"), Decimal("0.66667")),
                           ("Sunday", None, Decimal("1.00000"))]
    # Five incidents on two Mondays make 2, not 2.5: the average is cut.
    average = reports.weekday_by_city(profile, days, "avg_crimes_per_day")
    assert rows(average) == [("Monday", 2, None), ("Wednesday", 0, 1), ("Sunday", None, 0)]
    observed = spark.createDataFrame([(HARBOR, 1, 2), (HARBOR, 3, 3), (LAKE, 3, 2), (LAKE, 7, 1)],
                                     "city_id int, day_id int, weekdays long")
    exact = reports.weekday_by_city(summaries.weekday_profile(incidents, observed_days=observed), days, "avg_crimes_per_day")
    assert rows(exact) == [("Monday", Decimal("2.50"), None), ("Wednesday", Decimal("0.33"), Decimal("1.50")),
                           ("Sunday", None, Decimal("1.00"))]


def test_hourly_reports(spark):
    harbor = spark.createDataFrame([(0, 1), (0, 2), (23, 1), (24, 1), (None, 1), (5, None)], "hour int, crime_type_id long")
    lake = spark.createDataFrame([(0, 1), (0, 1), (0, 2)], "hour int, crime_type_id long")
    incidents = summaries.hourly_incidents(harbor, lake)
    assert sorted(rows(incidents)) == sorted([(HARBOR, 1, 1), (HARBOR, 1, 2), (HARBOR, 24, 1), (LAKE, 1, 1), (LAKE, 1, 1), (LAKE, 1, 2)])
    profile = summaries.hourly_profile(incidents, {HARBOR: 4, LAKE: 4})
    assert rows(reports.hourly_detail(profile), "time_id", "most_common_crime", "total_crime_count", "avg_crimes_per_hour") == [
        (1, 1, 2, Decimal("0.50000")), (1, 2, 2, Decimal("0.50000")), (24, 1, 1, Decimal("0.25000"))]
    assert rows(reports.hourly_share_by_city(profile)) == [
        (1, Decimal("0.50000"), Decimal("0.66667")), (24, Decimal("1.00000"), None)]


def test_types_by_prefix_and_id(types):
    assert rows(reports.types_by_code_prefix(types), "crime_type_id") == [(4,)]
    assert rows(reports.types_by_code_prefix(types, "10"), "crime_type_id") == [(1,), (3,)]
    assert rows(reports.types_by_id(types, (5, 2, 77)), "crime_type_id") == [(2,), (5,)]


def test_leading_types_of_each_city(spark, types):
    harbor = spark.createDataFrame([(1,), (3,), (2,), (2,), (4,)], "crime_type_id long")
    lake = spark.createDataFrame([(1,), (5,), (5,), (99,)], "crime_type_id long")
    cities = spark.createDataFrame([(HARBOR, 1, "Harbor"), (LAKE, 2, "Lake")], "city_id int, original_id int, current_name string")
    assert rows(reports.cross_city_true_topk(harbor, lake, types, cities, k=1)) == [
        ("Harbor", "ARSON", 2, 0, 1), ("Harbor", "THEFT", 2, 1, 1), ("Lake", "NOISE", 2, 0, 1)]


def test_first_description_of_each_code(spark):
    lake = spark.createDataFrame([(3, "10", "later"), (1, "10", "first"), (2, None, "none"), (4, "010", "own")],
                                 "staging_id long, iucr string, crime_description string")
    harbor = spark.createDataFrame([(2, "10", "second"), (1, "10", "harbor")],
                                   "staging_id long, offense_code string, offense_description string")
    assert sorted(rows(members.extract_crime_types(lake, harbor))) == [
        ("harbor", "10", "harbor", 2), ("lake", "010", "own", 1), ("lake", "10", "first", 1)]


def test_orphans_and_missing_members(spark):
    lake = spark.createDataFrame([(1, 1, None, 1), (None, 1, None, 1)],
                                 "crime_type_id long, date_id long, updated_on_id long, loc_id long")
    harbor = spark.createDataFrame([(1, 7, 1, None), (9, 7, 1, 1), (9, 1, 1, 1)],
                                   "crime_type_id long, date_id long, loc_id long, ra_id long")
    found = {(feed, key): n for feed, key, n in rows(analysis.orphan_counts(lake, harbor))}
    assert len(found) == 8 and {k: n for k, n in found.items() if n} == {
        ("lake", "crime_type"): 1, ("lake", "updated_on"): 2, ("harbor", "reporting_area"): 1}
    ids = spark.createDataFrame([(1,), (1,), (None,), (7,)], "id long")  # a repeated member counts once
    checks = {"lake": (lake, {"crime_type_id": ids, "updated_on_id": ids}),
              "harbor": (harbor, {"crime_type_id": ids, "date_id": ids, "ra_id": ids}),
              "none": (lake.limit(0), {"date_id": ids})}
    assert rows(analysis.foreign_key_audit(checks)) == [
        ("lake", "crime_type_id", 0, 1), ("lake", "updated_on_id", 0, 2), ("harbor", "crime_type_id", 2, 0),
        ("harbor", "date_id", 0, 0), ("harbor", "ra_id", 0, 1), ("none", "date_id", 0, 0)]
    assert rows(quality.count_missing_refs(harbor, {"date_id": ids.limit(0)})) == [("date_id", 3, 0)]


def test_codes_with_several_descriptions(spark):
    types = spark.createDataFrame(
        [(1, "10", "A", None, None, "Expired"), (2, "10", "B", None, None, "Current"), (3, "20", "A", None, None, "Expired"),
         (4, "20", "B", None, None, "Current"), (5, "30", "A", None, None, "Current"), (6, "30", "A", None, None, "Expired")],
        dims.CRIME_TYPE_SCHEMA)
    lake = spark.createDataFrame([("10",), ("10",), ("20",)], "iucr string")
    harbor = spark.createDataFrame([("10",), ("30",)], "offense_code string")
    assert sorted(rows(analysis.code_collisions(types, lake, harbor))) == [("10", 2, 1, "both"), ("20", 2, 1, "lake")]


def test_counts_by_type_and_month(spark, types):
    dates = spark.createDataFrame([(1, 2023, 12, 31), (2, 2024, 1, 1), (3, 2024, 1, 2)], dims.DATE_SCHEMA)
    harbor = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (None, 1), (2, None)], "date_id long, crime_type_id long")
    lake = spark.createDataFrame([(2, 1, 1, 0), (2, 2, 0, 0), (3, 2, 1, 1)],
                                 "date_id long, crime_type_id long, arrest int, domestic int")
    assert sorted(rows(analysis.monthly_counts(harbor, lake, dates, types))) == sorted([
        (HARBOR, 2023, 12, 1, 1, Decimal("0.33333")), (HARBOR, 2024, 1, 2, 1, Decimal("0.66667")),
        (LAKE, 2024, 1, 3, 2, Decimal("1.00000"))])
    assert sorted(rows(analysis.arrest_domestic_rates(lake, types))) == [
        ("ARSON", 2, 1, 1, 0.5, 0.5), ("THEFT", 1, 1, 0, 1.0, 0.0)]


def test_lost_and_late_rows(spark):
    start = dt.datetime(2024, 1, 1)
    lake = spark.createDataFrame(
        [(1, "A", start, start + dt.timedelta(days=30)), (2, "A", start, start + dt.timedelta(days=30, hours=12)),
         (3, "B", start, start), (4, "B", None, start)],
        "staging_id long, crime_description string, date timestamp, updated_on timestamp")
    kept = spark.createDataFrame([(1,), (3,)], "staging_id long")
    assert sorted(rows(analysis.dedupe_loss(lake, kept))) == [("A", 2, 1, 1), ("B", 2, 1, 1)]
    assert sorted(rows(analysis.update_lag(lake))) == [("A", 2, 30.25, 30.5, 1), ("B", 1, 0.0, 0.0, 0)]


def test_daily_quantiles(spark):
    def feed(column, counts):
        return spark.createDataFrame([(dt.datetime(2024, 1, day, 12),) for day, n in enumerate(counts, 1) for _ in range(n)]
                                     + [(None,)], f"{column} timestamp")
    found = approx.daily_count_quantiles(feed("date", range(1, 11)), feed("occurred_on_date", [4, 4, 4]))
    assert sorted(rows(found)) == sorted([(LAKE, 10, 5.0, 9.0), (HARBOR, 3, 4.0, 4.0)])
