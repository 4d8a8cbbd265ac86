"""Typed loads of text files, numbering by position, and lookups of single members."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wardstone.operators.lookup import scalar_lookup
from wardstone.operators.numbering import number_by_position, rows_with_ids
from wardstone.plans import handoff, staging
from wardstone.plans.build import build_for
from wardstone.sources import csv_io
from wardstone.sources.csv_io import load_checked, read_loaded
from wardstone.sources.feeds import SOURCE_FILE, SOURCE_ROW
from wardstone.sources.store import TableStore


def test_rows_that_break_a_type_or_a_rule_are_set_aside(spark, tmp_path):
    # made-up file
    (tmp_path / "types.csv").write_text('feed,crime_code,crime_description\n'
                                        'lake,0110,"a, ""b"" "\nlake,"",\\N\nharbor,12345678901,\\\\N\nharbor,02,x,too many\n')
    store = TableStore(spark, f"{tmp_path}/store")
    kinds = handoff.layout("crime_type")
    assert load_checked(store, "crime_type", f"{tmp_path}/types.csv", kinds, handoff.rules("crime_type")) == (4, 3)
    assert [tuple(r) for r in read_loaded(store, "crime_type", kinds).collect()] == [("lake", "0110", 'a, "b" ')]
    aside = {(r.crime_code, r.crime_description): [tuple(b) for b in r.broken]
             for r in read_loaded(store, "crime_type", kinds, rejected=True).collect()}
    assert aside == {("", None): [("not_null", "crime_description")], ("12345678901", "\\N"): [("max_length", "crime_code")],
                     ("02", "x"): [("unreadable", None)]}
    (tmp_path / "dates.csv").write_text("year,month,day\n2024,1,31\n2024,January,1\n")
    assert load_checked(store, "date", f"{tmp_path}/dates.csv", handoff.layout("date"), []) == (2, 1)
    bad = read_loaded(store, "date", handoff.layout("date"), rejected=True).first()
    assert bad.line.strip() == "2024,January,1" and bad.broken[0].rule == "unreadable"


def test_large_exports_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(25).coalesce(1).selectExpr("id", "concat('line\\n', id) AS text")
    back = csv_io.export_csv(TableStore(spark, str(tmp_path)), "rows", rows)
    assert len(back.inputFiles()) == 3
    assert sorted(map(tuple, back.collect())) == [(k, f"line\n{k}") for k in range(25)]


def test_handed_over_tables_come_back_whole(spark, data_root, tmp_path):
    build, store = build_for(spark, f"{data_root}/odd"), TableStore(spark, str(tmp_path))
    counts = {r.table_name: r for r in handoff.load_handoff(build, store).collect()}
    for name, rows in handoff.handed_over(build).items():
        kinds = handoff.layout(name)
        good, bad = read_loaded(store, name, kinds), read_loaded(store, name, kinds, rejected=True)
        assert good.dtypes == rows.dtypes
        assert (counts[name].file_rows, counts[name].loaded_rows, counts[name].rejected_rows) == (
            rows.count(), good.count(), bad.count())
        back = good.unionByName(bad.select(good.columns))
        assert rows.exceptAll(back).isEmpty() and back.exceptAll(rows).isEmpty()
    assert counts["lake"].rejected_rows == build.lake.where(
        F.greatest(*[F.coalesce(v, F.lit(False)) for _, _, v in handoff.rules("lake")])).count() > 0


def test_whole_files_are_numbered_in_place(spark, small_dir):
    raw = build_for(spark, small_dir).harbor_raw
    numbered = number_by_position(staging.harbor_values(raw), [SOURCE_FILE], SOURCE_ROW, "n")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and " Exchange" not in plan.replace("BroadcastExchange", "")
    assert numbered.where(F.col("n") != F.col(SOURCE_ROW) + 1).isEmpty() and numbered.count() == raw.count()


def test_numbering_of_groups_with_and_without_gaps(spark):
    rows = [("a", k) for k in range(3, 40)] + [("b", k) for k in range(0, 300, 7)] + [("c", 5)]
    for held in (rows, rows[:37], rows[37:80]):
        got = number_by_position(spark.createDataFrame(held[::-1], "g string, p long"), ["g"], "p", "n", 10, block=16)
        assert sorted((r.n, r.g, r.p) for r in got.collect()) == [(k + 11, *r) for k, r in enumerate(held)]


def test_rows_of_mixed_files_are_numbered_in_place(spark, small_dir):
    raw = build_for(spark, small_dir).lake_raw
    numbered = number_by_position(staging.lake_values(raw), ["file_year", SOURCE_FILE], SOURCE_ROW, "n")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and " Exchange" not in plan.replace("BroadcastExchange", "")
    held = sorted((r.file_year, r[SOURCE_FILE], r[SOURCE_ROW], r.n) for r in numbered.collect())
    assert [r[3] for r in held] == list(range(1, raw.count() + 1))


def test_rows_are_picked_by_id_in_place(spark):
    rows = spark.range(100_000).withColumn("text", F.lit("x"))
    ids = spark.range(0, 100_000, 7)
    picked, rest = (rows_with_ids(rows, ids, "id", present) for present in (True, False))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Exchange ") == 1 and plan.index("BroadcastExchange") < plan.index(" Exchange ")  # only the ids'
    assert {r.id for r in picked.collect()} == set(range(0, 100_000, 7))
    assert rest.count() == 100_000 - ids.count() and rest.where("id % 7 = 0").isEmpty()


def test_scalar_lookup(spark):
    months = spark.createDataFrame([(2024, 1, 7), (2024, 2, 8), (2024, 2, 9)], "year int, month int, month_id long")
    dates = spark.createDataFrame([(1, 2024, 1), (2, 2024, 3), (3, None, 1), (4, 2024, 2)], "date_id long, year int, month int")
    found = scalar_lookup(dates.where("date_id < 4"), months, ["year", "month"], "month_id")
    assert {(r.date_id, r.month_id) for r in found.collect()} == {(1, 7), (2, None), (3, None)}
    with pytest.raises(PySparkException, match="several members give month_id for year, month = 2024, 2"):
        scalar_lookup(dates, months, ["year", "month"], "month_id").collect()
