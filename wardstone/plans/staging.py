"""Staging: typed, numbered copies of both raw feeds.

Staging keeps every raw row (nothing is dropped or deduplicated), parses the
occurrence text into wall-clock timestamps, derives date parts, turns flags
into 0/1 and numbers rows in source order.  Rows stay in the task that read them,
also in files that mix extract years (see :func:`number_by_position`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.functions.expressions import (
    concat_label, parse_iso_clock, parse_us_clock, strip_whitespace, weekday_name, zero_if_null,
)
from wardstone.operators.numbering import number_by_position
from wardstone.session import write_and_read
from wardstone.sources.feeds import SOURCE_FILE, SOURCE_ROW

LAKE_STAGING_COLUMNS = [
    "staging_id", "id", "case_number", "date", "year", "month", "day", "day_of_week", "hour",
    "block", "iucr", "primary_type", "description", "crime_description", "location_description",
    "arrest", "domestic", "beat", "district", "ward", "community_area", "fbi_code",
    "updated_on", "updated_year", "updated_month", "updated_day",
]

HARBOR_STAGING_COLUMNS = [
    "staging_id", "record_id", "incident_number", "offense_code", "offense_description",
    "district", "reporting_area", "shooting", "occurred_on_date", "year", "month",
    "day_of_week", "hour", "street", "day",
]

# Extra columns kept next to the staged values for audits and merges.
LAKE_EXTRA = ["file_year", "raw_date", "raw_updated_on", SOURCE_FILE, SOURCE_ROW]
HARBOR_EXTRA = ["raw_occurred", SOURCE_FILE, SOURCE_ROW]

# Lake source order: the 2023 extract, then the 2024 extract, then file position.
LAKE_SOURCE_ORDER = ["file_year", SOURCE_FILE, SOURCE_ROW]
HARBOR_SOURCE_ORDER = [SOURCE_FILE, SOURCE_ROW]


def lake_values(raw: DataFrame) -> DataFrame:
    """Per-row staging of lake records, without the staging number.

    Timestamps are parsed in one projection and their parts derived in the
    next, so each text is parsed once per row.
    """
    parsed = raw.select(
        "*",
        parse_us_clock(F.col("date")).alias("_occurred"),
        parse_us_clock(F.col("updated_on")).alias("_updated"),
    )
    occurred, updated = F.col("_occurred"), F.col("_updated")
    return parsed.select(
        F.col("id"),
        F.col("case_number"),
        occurred.alias("date"),
        F.year(occurred).alias("year"),
        F.month(occurred).alias("month"),
        F.dayofmonth(occurred).alias("day"),
        weekday_name(occurred).alias("day_of_week"),
        F.hour(occurred).alias("hour"),
        F.col("block"),
        F.col("iucr"),
        F.col("primary_type"),
        F.col("description"),
        concat_label(F.col("primary_type"), F.col("description"), sep=": ").alias("crime_description"),
        F.col("location_description"),
        F.col("arrest").cast("int").alias("arrest"),
        F.col("domestic").cast("int").alias("domestic"),
        F.col("beat"),
        F.col("district"),
        zero_if_null(F.col("ward")).cast("int").alias("ward"),
        zero_if_null(F.col("community_area")).cast("int").alias("community_area"),
        F.col("fbi_code"),
        updated.alias("updated_on"),
        F.year(updated).alias("updated_year"),
        F.month(updated).alias("updated_month"),
        F.dayofmonth(updated).alias("updated_day"),
        F.col("file_year"),
        F.col("date").alias("raw_date"),
        F.col("updated_on").alias("raw_updated_on"),
        F.col(SOURCE_FILE),
        F.col(SOURCE_ROW),
    )


def harbor_values(raw: DataFrame) -> DataFrame:
    """Per-row staging of harbor rows, without the staging number."""
    parsed = raw.select("*", parse_iso_clock(F.col("occurred_on_date")).alias("_occurred"))
    occurred = F.col("_occurred")
    return parsed.select(
        F.col("_id").alias("record_id"),
        F.col("incident_number"),
        F.col("offense_code"),
        F.col("offense_description"),
        F.col("district"),
        F.col("reporting_area"),
        F.col("shooting"),
        occurred.alias("occurred_on_date"),
        F.col("year"),
        F.col("month"),
        strip_whitespace(F.col("day_of_week")).alias("day_of_week"),
        F.col("hour"),
        F.col("street"),
        F.dayofmonth(occurred).alias("day"),
        F.col("occurred_on_date").alias("raw_occurred"),
        F.col(SOURCE_FILE),
        F.col(SOURCE_ROW),
    )


def numbered_lake(raw: DataFrame) -> DataFrame:
    """All lake rows, staged and numbered 1..N in lake source order, for the caller to write.

    Appending the 2024 extract after the 2023 one is expressed as the leading
    ``file_year`` term of the ordering, so the table is scanned once.
    Returns the staging columns followed by :data:`LAKE_EXTRA`.
    """
    staged = number_by_position(lake_values(raw), ["file_year", SOURCE_FILE], SOURCE_ROW, "staging_id")
    return staged.select(*LAKE_STAGING_COLUMNS, *LAKE_EXTRA)


def numbered_harbor(raw: DataFrame) -> DataFrame:
    """All harbor rows, staged and numbered 1..N in file order, for the caller to write."""
    staged = number_by_position(harbor_values(raw), [SOURCE_FILE], SOURCE_ROW, "staging_id")
    return staged.select(*HARBOR_STAGING_COLUMNS, *HARBOR_EXTRA)


def stage_lake(raw: DataFrame) -> DataFrame:
    """The rows of :func:`numbered_lake`, written once."""
    return write_and_read(numbered_lake(raw), "lake_staging")


def stage_harbor(raw: DataFrame) -> DataFrame:
    """The rows of :func:`numbered_harbor`, written once."""
    return write_and_read(numbered_harbor(raw), "harbor_staging")
