"""The warehouse's dimensions and how each batch is merged into them.

* crime_type     - type 2 history of each code's description
* location       - type 1 members keyed on (street, district)
* city           - type 3: current name and the name it replaced
* date, month    - insert-only observed calendar dates and their months
* reporting_area - insert-only harbor reporting-area codes
* calendar_day   - insert-only dated weekdays, separate from the day dimension
* day, time      - fixed seeds: seven weekdays and 24 hours
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstone.functions.expressions import WEEKDAYS
from wardstone.operators import scd
from wardstone.operators.quality import require_unique
from wardstone.plans import members
from wardstone.session import write_and_read

CRIME_TYPE_SCHEMA = T.StructType([
    T.StructField("crime_type_id", T.LongType()),
    T.StructField("crime_code", T.StringType()),
    T.StructField("crime_description", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("expiration_date", T.DateType()),
    T.StructField("status", T.StringType()),
])
LOCATION_SCHEMA = T.StructType([
    T.StructField("loc_id", T.LongType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("street", T.StringType()),
])
CITY_SCHEMA = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("original_id", T.IntegerType()),
    T.StructField("current_name", T.StringType()),
    T.StructField("city_name_2025", T.StringType()),
    T.StructField("city_name_2024", T.StringType()),
])
DATE_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])
MONTH_SCHEMA = T.StructType([
    T.StructField("month_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
REPORTING_AREA_SCHEMA = T.StructType([
    T.StructField("ra_id", T.LongType()),
    T.StructField("code", T.StringType()),
])
CALENDAR_DAY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
])

SCHEMAS = {
    "crime_type": CRIME_TYPE_SCHEMA,
    "location": LOCATION_SCHEMA,
    "city": CITY_SCHEMA,
    "date": DATE_SCHEMA,
    "month": MONTH_SCHEMA,
    "reporting_area": REPORTING_AREA_SCHEMA,
    "calendar_day": CALENDAR_DAY_SCHEMA,
}

# Yearly batches and the date each one is applied on.
YEARLY_BATCHES = [(2023, dt.date(2024, 1, 1)), (2024, dt.date(2025, 1, 1))]
# A full load applies all rows as one batch on this date.
FULL_LOAD_AS_OF = dt.date(2025, 1, 1)


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def day_dimension(spark: SparkSession) -> DataFrame:
    """Seven weekdays, Monday = 1 to Sunday = 7."""
    rows = [(i, name) for i, name in enumerate(WEEKDAYS, start=1)]
    return spark.createDataFrame(rows, "day_id int, day_of_week string")


def time_dimension(spark: SparkSession) -> DataFrame:
    """Hours 0-23 with time_id = hour + 1."""
    return spark.range(24).select((F.col("id") + 1).cast("int").alias("time_id"),
                                  F.col("id").cast("int").alias("hour"))


def load_crime_types(dim: DataFrame, lake: DataFrame, harbor: DataFrame, as_of: dt.date,
                     setwise: bool = False) -> DataFrame:
    """Merges one batch's crime types (lake members before harbor members)."""
    # Merging reads the members several times; written, they are taken from the incidents once.
    staged = write_and_read(members.extract_crime_types(lake, harbor), "members")
    if setwise:
        return scd.scd2_merge(dim, staged, "crime_code", "crime_description", as_of, "crime_type_id")
    return scd.scd2_replay(dim, staged, "crime_code", "crime_description", "feed_order", as_of,
                           "crime_type_id")


def load_locations(dim: DataFrame, lake: DataFrame, harbor: DataFrame) -> DataFrame:
    return merge_locations(dim, write_and_read(members.extract_locations(lake, harbor), "members"))


def merge_locations(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Merges distinct staged locations, overwriting ward and area in place."""
    merged = scd.scd1_upsert(dim, staged, ["street", "district"], ["ward", "community_area"], "loc_id")
    return merged.select(*LOCATION_SCHEMA.fieldNames())


def load_dates(dim: DataFrame, lake: DataFrame, harbor: DataFrame) -> DataFrame:
    staged = members.extract_dates(lake, harbor)
    return scd.insert_missing(dim, staged, ["year", "month", "day"], "date_id")


def load_months(dim: DataFrame, dates: DataFrame) -> DataFrame:
    """Months are the distinct (year, month) pairs of the date dimension."""
    staged = dates.select("year", "month").distinct()
    return scd.insert_missing(dim, staged, ["year", "month"], "month_id")


def load_reporting_areas(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Merges staged area codes (column ``code``); a batch with a repeated code is refused."""
    require_unique(staged, ["code"], "reporting_area")
    return scd.insert_missing(dim, staged, ["code"], "ra_id")


def load_calendar_days(dim: DataFrame, lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Adds dated weekdays not already present (all four columns compared)."""
    keys = ["year", "month", "day", "day_of_week"]
    staged = members.extract_calendar_days(lake, harbor)
    same = reduce(and_, [staged[k].eqNullSafe(dim[k]) for k in keys])  # a missing weekday equals a missing one
    new = staged.join(dim, same, "left_anti")
    return dim.unionByName(new.select(*keys))


def load_cities(dim: DataFrame, roster: DataFrame) -> DataFrame:
    """Applies roster batches in order as type 3 renames."""
    return scd.scd3_rename(dim, roster, "original_id", "city_name", "batch", "city_id",
                           "current_name", "city_name_2024")
