"""Readers for the raw incident feeds, with declared schemas and source order.

Each reader keeps only the columns the warehouse uses, so the Parquet scan
prunes the rest, and adds the row's position in its file (``_metadata``), which
is the only stable notion of "file order" a distributed scan has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lake city export: one row per exported record version.
LAKE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("updated_on", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("file_year", T.IntegerType()),
])

# Harbor city export: one row per offense of an incident.
HARBOR_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("incident_number", T.StringType()),
    T.StructField("offense_code", T.StringType()),
    T.StructField("offense_description", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("reporting_area", T.StringType()),
    T.StructField("shooting", T.IntegerType()),
    T.StructField("occurred_on_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("ucr_part", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
])

# City names as listed in successive load batches.
ROSTER_SCHEMA = T.StructType([
    T.StructField("original_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
])

LAKE_TABLE = "lake_reports"
HARBOR_TABLE = "harbor_reports"
ROSTER_TABLE = "city_roster"

# Columns holding a row's place in its input files.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _with_position(df: DataFrame) -> DataFrame:
    return df.withColumns({
        SOURCE_FILE: F.col("_metadata.file_path"),
        SOURCE_ROW: F.col("_metadata.row_index"),
    })


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The lake export with its declared schema and each row's file position."""
    return _with_position(spark.read.schema(LAKE_SCHEMA).parquet(path))


def read_harbor(spark: SparkSession, path: str) -> DataFrame:
    """The harbor export with its declared schema and each row's file position."""
    return _with_position(spark.read.schema(HARBOR_SCHEMA).parquet(path))


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROSTER_SCHEMA).parquet(path)
