import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardstone.operators import scd
from wardstone.operators.numbering import number_rows
from wardstone.operators.quality import LoadRefused, duplicate_key_stats
from wardstone.plans import dimensions as dims
from wardstone.plans import reports, summaries

AS_OF = dt.date(2024, 1, 1)
END = dt.date(9999, 12, 31)


def _types(spark, rows):
    return spark.createDataFrame(rows, dims.CRIME_TYPE_SCHEMA)


def _staged(spark, rows):
    return spark.createDataFrame(rows, "crime_code string, crime_description string, feed_order int")


def test_number_rows_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    for parts in (1, 3, 8, None):
        got = number_rows(df, ["k"], "n", start=10, partitions=parts).collect()
        assert sorted((r.k, r.n) for r in got) == [(k, k + 11) for k in range(5000)]


def test_number_by_position_follows_groups_then_position(spark):
    from wardstone.operators.numbering import number_by_position
    rows = [(g, f, p) for g in (2024, 2023) for f in ("b", "a") for p in range(0, 700, 3)]
    df = spark.createDataFrame(rows, "g int, f string, p long").repartition(5)
    got = number_by_position(df, ["g", "f"], "p", "n", start=100, block=64).collect()
    ordered = sorted(rows)
    assert sorted((r.g, r.f, r.p, r.n) for r in got) == [(*k, 101 + i) for i, k in enumerate(ordered)]


def test_scd2_replay_and_merge_follow_the_golden_case(spark):
    current = _types(spark, [(1, "10", "a", dt.date(2023, 1, 1), END, "Current"),
                             (2, "20", "b", dt.date(2023, 1, 1), END, "Current"),
                             (3, "40", "e", dt.date(2023, 1, 1), END, "Current")])
    staged = _staged(spark, [("10", "a", 1), ("20", "c", 1), ("30", "d", 1)])
    for result in (scd.scd2_replay(current, staged, "crime_code", "crime_description", "feed_order", AS_OF,
                                   "crime_type_id"),
                   scd.scd2_merge(current, staged, "crime_code", "crime_description", AS_OF, "crime_type_id")):
        rows = {(r.crime_code, r.crime_description): r for r in result.collect()}
        assert len(rows) == 5
        assert rows[("20", "b")].status == "Expired" and rows[("20", "b")].expiration_date == AS_OF
        assert rows[("20", "c")].status == "Current" and rows[("20", "c")].effective_date == AS_OF
        assert rows[("30", "d")].status == "Current"
        assert rows[("10", "a")].crime_type_id == 1 and rows[("10", "a")].status == "Current"
        assert rows[("40", "e")].expiration_date == END
        assert {rows[("20", "c")].crime_type_id, rows[("30", "d")].crime_type_id} == {4, 5}


def test_two_descriptions_in_one_batch(spark):
    empty = dims.empty(spark, "crime_type")
    staged = _staged(spark, [("10", "a", 1), ("10", "b", 2)])
    replay = {r.crime_description: r for r in scd.scd2_replay(
        empty, staged, "crime_code", "crime_description", "feed_order", AS_OF, "crime_type_id").collect()}
    assert replay["a"].status == "Expired" and replay["b"].status == "Current"
    assert replay["a"].crime_type_id < replay["b"].crime_type_id
    merged = scd.scd2_merge(empty, staged, "crime_code", "crime_description", AS_OF, "crime_type_id")
    assert {r.status for r in merged.collect()} == {"Current"}


def test_scd1_keeps_exact_variants_and_overwrites_others(spark):
    dim = spark.createDataFrame([(1, "D1", 1, 5, "ELM ST")], dims.LOCATION_SCHEMA)
    staged = spark.createDataFrame([("D1", "ELM ST", 3, 0), ("D1", "ELM ST", 2, 9), ("D2", "OAK", 1, 1)],
                                   "district string, street string, ward int, community_area int")
    rows = sorted(tuple(r) for r in scd.scd1_upsert(dim, staged, ["street", "district"],
                                                    ["ward", "community_area"], "loc_id").collect())
    assert rows == [(1, "D1", 2, 9, "ELM ST"), (2, "D2", 1, 1, "OAK")]
    again = scd.scd1_upsert(spark.createDataFrame(rows, dims.LOCATION_SCHEMA), staged.where("street = 'OAK'"),
                            ["street", "district"], ["ward", "community_area"], "loc_id")
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_scd3_rename(spark):
    roster = spark.createDataFrame([(3, "New York", 1, dt.date(2023, 1, 1)), (3, "New Jersey", 2, dt.date(2024, 1, 1)),
                                    (1, "Harborview", 1, dt.date(2023, 1, 1))],
                                   "original_id int, city_name string, batch int, listed_on date")
    rows = {r.original_id: r for r in dims.load_cities(dims.empty(spark, "city"), roster).collect()}
    assert rows[1].city_id == 1 and rows[3].city_id == 2
    assert (rows[3].current_name, rows[3].city_name_2024, rows[3].city_name_2025) == ("New Jersey", "New York", None)


def test_repeated_reporting_area_is_refused(spark):
    staged = spark.createDataFrame([(" ",), ("",)], "code string")
    dim = dims.load_reporting_areas(dims.empty(spark, "reporting_area"), staged)
    assert sorted(r.code for r in dim.collect()) == ["", " "]
    with pytest.raises(LoadRefused):
        dims.load_reporting_areas(dim, spark.createDataFrame([("1",), ("1",)], "code string"))


def test_duplicate_key_stats(spark):
    df = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, None), (5, None)], "staging_id int, k int")
    assert tuple(duplicate_key_stats(df, ["k"]).first()) == (2, 3, 3)
    assert tuple(duplicate_key_stats(df.limit(0), ["k"]).first()) == (0, 0, 0)


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "crime_type_id long, date_id long, loc_id long")


SIX = [("A", 1, 1)] * 3 + [("B", 1, 1), ("A", 1, 2), ("A", 2, 1)]


def test_common_measures_both_formulas(spark):
    ids = {"A": 1, "B": 2}
    keyed = _keyed(spark, [(ids[t], d, l) for t, d, l in SIX])
    harbor = {(r.crime_type_id, r.date_id, r.loc_id): r for r in summaries.common_measures_harbor(keyed).collect()}
    lake = {(r.crime_type_id, r.date_id, r.loc_id): r for r in summaries.common_measures_lake(keyed).collect()}
    expect_harbor = {(1, 1, 1): (2, 3, "0.50000", "1.50000"), (2, 1, 1): (2, 1, "0.16667", "0.50000"),
                     (1, 1, 2): (1, 1, "0.16667", "1.00000"), (1, 2, 1): (1, 1, "0.16667", "1.00000")}
    expect_lake = {(1, 1, 1): (4, 3, "0.75000", "0.80000"), (2, 1, 1): (4, 1, "0.25000", "0.20000"),
                   (1, 1, 2): (1, 1, "1.00000", "0.80000"), (1, 2, 1): (1, 1, "1.00000", "1.00000")}
    for got, expect in ((harbor, expect_harbor), (lake, expect_lake)):
        assert set(got) == set(expect)
        for k, (total, count, ratio, freq) in expect.items():
            r = got[k]
            assert (r.total_crime_count, r.crime_type_count) == (total, count)
            assert (r.city_crime_ratio, r.crime_frequency) == (Decimal(ratio), Decimal(freq))


def test_profiles_keep_ties(spark):
    rows = [(c, 1, t) for c in (1, 2, 3) for t, n in ((10, 80), (11, 80), (12, 37)) for _ in range(n)]
    inc = spark.createDataFrame(rows, "city_id int, day_id int, crime_type_id long")
    week = summaries.weekday_profile(inc).collect()
    assert len(week) == 6
    avg = {r.city_id: r.avg_crimes_per_day for r in week}
    assert avg == {1: Decimal("1.00"), 2: Decimal("4.00"), 3: Decimal("1.00")}
    assert {r.most_common_crime_percentage for r in week} == {Decimal("0.40609")}
    hourly = summaries.hourly_profile(inc.withColumnRenamed("day_id", "time_id")).collect()
    avg = {r.city_id: r.avg_crimes_per_hour for r in hourly}
    assert avg == {1: Decimal("0.28509"), 2: Decimal("0.59697"), 3: None}
    share = reports.hourly_share_by_city(summaries.hourly_profile(inc.withColumnRenamed("day_id", "time_id")))
    assert [r.hour for r in share.collect()] == [1]


def test_top_types_rank_before_threshold(spark):
    types = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "crime_type_id long, crime_description string")
    inc = spark.createDataFrame([(1,)] * 50 + [(2,)] * 30 + [(3,)] * 20, "crime_type_id long")
    got = [tuple(r) for r in reports.top_types(inc, types, min_total=30).collect()]
    assert got == [("x", 50, Decimal("50.00"), 1)]


def test_cross_city_ranking_multiplies_the_two_facts(spark):
    types = spark.createDataFrame([(1, "x")], "crime_type_id long, crime_description string")
    cities = spark.createDataFrame([(1, "Harborview"), (2, "Lakeport")], "city_id int, current_name string")
    harbor = spark.createDataFrame([(1,)] * 2, "crime_type_id long")
    lake = spark.createDataFrame([(1,)] * 3, "crime_type_id long")
    got = reports.cross_city_ranking(harbor, lake, types, cities).collect()
    assert [(r.total_harbor, r.total_lake) for r in got] == [(6, 6), (6, 6)]
    only_harbor = spark.createDataFrame([(i,) for i in range(1, 8) for _ in range(i)], "crime_type_id long")
    seven = spark.createDataFrame([(i, f"t{i}") for i in range(1, 8)], "crime_type_id long, crime_description string")
    rows = reports.cross_city_ranking(only_harbor, lake.limit(0), seven, cities).collect()
    assert len(rows) == 7 and {r.lake_rank for r in rows} == {1}


def test_hot_keys_aggregate_before_the_shuffle(spark):
    from wardstone.plans import facts
    # made-up keyed rows: one key combination (all NULL) holds a third of the rows
    rows = [(i, None, None, None, None) if i % 3 == 0 else (i, i % 11, i % 7, i % 5, i % 13) for i in range(3000)]
    keyed = spark.createDataFrame(rows, "staging_id long, crime_type_id long, date_id long, updated_on_id long, "
                                        "loc_id long")
    for c in facts.LAKE_CARRY:
        keyed = keyed.withColumn(c, F.lit(None).cast("string"))
    deduped = facts.dedupe_lake(keyed)
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan
    survivors = {r.staging_id for r in deduped.collect()}
    assert 0 in survivors and 3 not in survivors
