"""Aggregate facts: common measures, weekday and hourly profiles.

All measures are computed from grouped counts, never from incident-grain
windows.  Windows only run over already aggregated rows partitioned by keys
whose groups are bounded by the type vocabulary (e.g. types at one date and
location); grand totals are one-row aggregates joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstone.functions.expressions import ratio_half_up, truncated_quotient
from wardstone.operators.lookup import scalar_lookup
from wardstone.session import write_and_read

HARBOR_CITY = 1
LAKE_CITY = 2
COMMON_KEYS = ["crime_type_id", "date_id", "loc_id"]
COMMON_COLUMNS = ["crime_type_id", "date_id", "loc_id", "city_id", "total_crime_count",
                  "crime_type_count", "city_crime_ratio", "crime_frequency"]

# Divisors of the weekday average (truncated) and of the hourly average.
WEEKDAY_DIVISORS = {HARBOR_CITY: 99, LAKE_CITY: 47}
WEEKDAY_DEFAULT_DIVISOR = 100
HOURLY_DIVISORS = {HARBOR_CITY: 691, LAKE_CITY: 330}


def _divisor(city: str, divisors: Mapping[int, int], default: int | None):
    expr = None
    for city_id, value in divisors.items():
        cond = F.col(city) == F.lit(city_id)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def common_measures_harbor(keyed: DataFrame, city_id: int = HARBOR_CITY) -> DataFrame:
    """Harbor formulas: the total counts distinct types at (date, loc), NULL type included.

    ratio = type count / all keyed rows; frequency = type count / total.
    """
    groups = write_and_read(keyed.groupBy(*COMMON_KEYS).agg(F.count(F.lit(1)).alias("crime_type_count")),
                            "common_groups")
    types_here = F.count(F.lit(1)).over(Window.partitionBy("date_id", "loc_id"))
    all_rows = keyed.agg(F.count(F.lit(1)).alias("_n"))
    joined = (groups.dropna(subset=["date_id", "loc_id"]).withColumn("total_crime_count", types_here)
              .dropna(subset=["crime_type_id"]).crossJoin(F.broadcast(all_rows)))
    return joined.select(
        "crime_type_id", "date_id", "loc_id", F.lit(city_id).alias("city_id"),
        F.col("total_crime_count").cast("int"), F.col("crime_type_count").cast("int"),
        ratio_half_up(F.col("crime_type_count"), F.col("_n"), 5).alias("city_crime_ratio"),
        ratio_half_up(F.col("crime_type_count"), F.col("total_crime_count"), 5).alias("crime_frequency"))


def common_measures_uniform(keyed: DataFrame, city_id: int) -> DataFrame:
    """One formula for any city, on rows whose three keys are all present.

    total = n(date, loc); ratio = n(type, date, loc) / n(date, loc);
    frequency = n(date, type) / n(date).
    """
    complete = keyed.dropna(subset=COMMON_KEYS)
    # The grouped counts feed all measures; writing them once means the incidents are scanned and
    # shuffled once.  Counts per type and day are few, and written for the planner to broadcast them.
    groups = write_and_read(complete.groupBy(*COMMON_KEYS).agg(F.count(F.lit(1)).alias("crime_type_count")),
                            "common_groups")
    at_place = F.sum("crime_type_count").over(Window.partitionBy("date_id", "loc_id"))
    type_day = groups.groupBy("date_id", "crime_type_id").agg(F.sum("crime_type_count").alias("_n_dt"))
    type_day = write_and_read(type_day.withColumn("_n_d", F.sum("_n_dt").over(Window.partitionBy("date_id"))), "type_days")
    joined = groups.withColumn("total_crime_count", at_place).join(type_day, ["date_id", "crime_type_id"])
    return joined.select(
        "crime_type_id", "date_id", "loc_id", F.lit(city_id).alias("city_id"),
        F.col("total_crime_count").cast("int"), F.col("crime_type_count").cast("int"),
        ratio_half_up(F.col("crime_type_count"), F.col("total_crime_count"), 5).alias("city_crime_ratio"),
        ratio_half_up(F.col("_n_dt"), F.col("_n_d"), 5).alias("crime_frequency"))


def common_measures_lake(keyed: DataFrame, city_id: int = LAKE_CITY) -> DataFrame:
    """Lake formulas (the uniform ones) over the deduplicated keyed records."""
    return common_measures_uniform(keyed, city_id)


def merge_common(existing: DataFrame | None, *measures: DataFrame) -> DataFrame:
    """First write wins: keys already in ``existing`` keep their measures."""
    keys = [*COMMON_KEYS, "city_id"]
    incoming = measures[0].select(*COMMON_COLUMNS)
    for more in measures[1:]:
        incoming = incoming.unionByName(more.select(*COMMON_COLUMNS))
    if existing is None:
        return incoming
    new = incoming.join(existing.select(*keys), keys, "left_anti")
    return existing.select(*COMMON_COLUMNS).unionByName(new)


def rekey_to_month(common: DataFrame, dates: DataFrame, months: DataFrame) -> DataFrame:
    """Replaces date_id by the month's id; rows are not re-aggregated.

    A date or month that the dimensions hold twice stops the load.
    """
    month_of_date = scalar_lookup(dates, months, ["year", "month"], "month_id")
    return (scalar_lookup(common, month_of_date, ["date_id"], "month_id")
            .select("crime_type_id", "loc_id", "city_id", "total_crime_count", "crime_type_count",
                    "city_crime_ratio", "crime_frequency", "month_id"))


def _top_types(incidents: DataFrame, group: list[str]) -> DataFrame:
    """Per group: total rows, and every type tied for the largest count."""
    counts = incidents.groupBy(*group, "crime_type_id").agg(F.count(F.lit(1)).alias("_count"))
    in_group = Window.partitionBy(*group)
    return (counts.withColumn("_total", F.sum("_count").over(in_group))
            .withColumn("_best", F.max("_count").over(in_group))
            .where(F.col("_count") == F.col("_best")))


def weekday_incidents(keyed_harbor: DataFrame, keyed_lake: DataFrame, days: DataFrame) -> DataFrame:
    """(city_id, day_id, crime_type_id) per typed incident on a known weekday."""
    both = (keyed_harbor.select(F.lit(HARBOR_CITY).alias("city_id"), "day_of_week", "crime_type_id")
            .unionByName(keyed_lake.select(F.lit(LAKE_CITY).alias("city_id"), "day_of_week",
                                           "crime_type_id")))
    return (both.where(F.col("crime_type_id").isNotNull())
            .join(F.broadcast(days), "day_of_week")
            .select("city_id", "day_id", "crime_type_id"))


def weekday_profile(incidents: DataFrame, divisors: Mapping[int, int] = WEEKDAY_DIVISORS,
                    default_divisor: int = WEEKDAY_DEFAULT_DIVISOR,
                    observed_days: DataFrame | None = None) -> DataFrame:
    """Per (city, weekday): total, truncated daily average, each tied top type.

    With ``observed_days`` (city_id, day_id, weekdays) the average is instead
    total / weekdays, rounded half-up to two places.
    """
    top = _top_types(incidents, ["city_id", "day_id"])
    if observed_days is None:
        average = truncated_quotient(F.col("_total"), _divisor("city_id", divisors, default_divisor), 2)
    else:
        top = top.join(F.broadcast(observed_days), ["city_id", "day_id"], "left")
        average = ratio_half_up(F.col("_total"), F.col("weekdays"), 2)
    return top.select(
        F.col("city_id").cast("int"), F.col("day_id").cast("int"),
        average.alias("avg_crimes_per_day"),
        F.col("_total").cast("int").alias("crime_total_count_per_day"),
        F.col("crime_type_id").alias("most_common_crime_type"),
        F.col("_count").cast("int").alias("most_common_crime_count"),
        ratio_half_up(F.col("_count"), F.col("_total"), 5).alias("most_common_crime_percentage"))


def hourly_incidents(keyed_harbor: DataFrame, keyed_lake: DataFrame) -> DataFrame:
    """(city_id, time_id, crime_type_id) per typed incident with an hour 0-23."""
    both = (keyed_harbor.select(F.lit(HARBOR_CITY).alias("city_id"), "hour", "crime_type_id")
            .unionByName(keyed_lake.select(F.lit(LAKE_CITY).alias("city_id"), "hour", "crime_type_id")))
    return (both.where(F.col("crime_type_id").isNotNull() & F.col("hour").between(0, 23))
            .select("city_id", (F.col("hour") + 1).alias("time_id"), "crime_type_id"))


def hourly_profile(incidents: DataFrame, divisors: Mapping[int, int] = HOURLY_DIVISORS,
                   observed_days: DataFrame | None = None) -> DataFrame:
    """Per (city, hour): total, average per hour, each tied top type and share.

    With ``observed_days`` (city_id, span_days) the average divides by the
    days of each city's observed period instead of the fixed divisors.
    """
    top = _top_types(incidents, ["city_id", "time_id"])
    if observed_days is None:
        divisor = _divisor("city_id", divisors, None)
    else:
        top = top.join(F.broadcast(observed_days.select("city_id", "span_days")), "city_id", "left")
        divisor = F.col("span_days")
    return top.select(
        F.col("city_id").cast("int"), F.col("time_id").cast("int"),
        F.col("_total").cast("int").alias("total_crime_count"),
        ratio_half_up(F.col("_total"), divisor, 5).alias("avg_crimes_per_hour"),
        F.col("crime_type_id").alias("most_common_crime"),
        F.col("_count").cast("int").alias("most_crime_type_count"),
        ratio_half_up(F.col("_count"), F.col("_total"), 5).alias("common_crime_percentage"))
