import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardstone.functions.expressions import (
    parse_iso_clock, parse_us_clock, ratio_half_up, strip_whitespace, truncated_quotient, weekday_name,
)


def test_us_clock_strict(spark):
    rows = [("01/02/2024 12:05:00 AM",), ("02/30/2024 01:05:00 PM",), ("13/01/2023 10:00:00 AM",),
            ("2024-03-05 10:00:00",), ("",), (None,), ("03/10/2024 02:30:00 AM",), ("01/02/2024 12:05:00 PM",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_us_clock(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 1, 2, 0, 5), None, None, None, None, None,
                   dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 1, 2, 12, 5)]


def test_iso_clock_ignores_offset(spark):
    rows = [("2024-03-05 10:00:00+00",), ("2024-02-30 25:61:00",), ("2024-03-10 02:30:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_iso_clock(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 3, 5, 10), None, dt.datetime(2024, 3, 10, 2, 30)]


def test_weekday_and_strip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), " \tMonday   ")], "t timestamp_ntz, s string")
    row = df.select(weekday_name(F.col("t")), strip_whitespace(F.col("s"))).first()
    assert tuple(row) == ("Monday", "Monday")


def test_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 64), (1, 200001), (80, 197), (197, 691), (197, 330), (3, 6), (5, 0)],
                               "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 5)).collect()]
    assert got == [Decimal("0.01563"), Decimal("0.00000"), Decimal("0.40609"), Decimal("0.28509"),
                   Decimal("0.59697"), Decimal("0.50000"), None]
    pct = df.select(ratio_half_up(F.col("n"), F.col("d"), 2, factor=100)).first()[0]
    assert pct == Decimal("1.56")


def test_truncated_average(spark):
    df = spark.createDataFrame([(197, 99), (197, 47), (98, 99)], "n long, d long")
    got = [r[0] for r in df.select(truncated_quotient(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("1.00"), Decimal("4.00"), Decimal("0.00")]
