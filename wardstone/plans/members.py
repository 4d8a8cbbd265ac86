"""Dimension members extracted from the staged feeds.

Every extraction is a distinct or a grouped ``min_by`` over staged rows, both
of which aggregate partially before the shuffle, so a hot code or a hot date
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.functions.expressions import blank_if_null, zero_if_null


def lake_batch(lake: DataFrame, batch: int | None) -> DataFrame:
    """Lake rows of one yearly extract (all rows when ``batch`` is None)."""
    return lake if batch is None else lake.where(F.col("file_year") == F.lit(batch))


def harbor_batch(harbor: DataFrame, batch: int | None) -> DataFrame:
    """Harbor rows whose given year is ``batch`` (all rows when None)."""
    return harbor if batch is None else harbor.where(F.col("year") == F.lit(batch))


def extract_crime_types(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Each code's first description per feed; ``feed_order`` puts lake first.

    Columns: feed, crime_code, crime_description, feed_order.
    """
    lake_types = (_first_descriptions(lake, "iucr", "crime_description")
                  .select(F.lit("lake").alias("feed"), "crime_code", "crime_description",
                          F.lit(1).alias("feed_order")))
    harbor_types = (_first_descriptions(harbor, "offense_code", "offense_description")
                    .select(F.lit("harbor").alias("feed"), "crime_code", "crime_description",
                            F.lit(2).alias("feed_order")))
    return lake_types.unionByName(harbor_types)


def _first_descriptions(staged: DataFrame, code: str, description: str) -> DataFrame:
    """Each code's description in its first row.

    Rows are first reduced to one per code and description: a number is kept by hash, while keeping a text would
    sort all rows.
    """
    return (staged.where(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("crime_code"), F.col(description).alias("crime_description"))
            .agg(F.min("staging_id").alias("_first"))
            .groupBy("crime_code").agg(F.min_by("crime_description", "_first").alias("crime_description")))


def extract_dates(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Distinct (year, month, day) of every parsed occurrence or update."""
    parts = [
        lake.select(F.col("year"), F.col("month"), F.col("day")),
        lake.select(F.col("updated_year").alias("year"), F.col("updated_month").alias("month"),
                    F.col("updated_day").alias("day")),
        harbor.select(F.year("occurred_on_date").alias("year"),
                      F.month("occurred_on_date").alias("month"), F.col("day")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.where(F.col("day").isNotNull()).distinct()


def location_candidates(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Location tuples of every staged row, before deduplication."""
    lake_locs = lake.select(blank_if_null(F.col("district")).alias("district"),
                            blank_if_null(F.col("block")).alias("street"),
                            F.col("ward").cast("int").alias("ward"),
                            F.col("community_area").cast("int").alias("community_area"))
    harbor_locs = harbor.select(blank_if_null(F.col("district")).alias("district"),
                                blank_if_null(F.col("street")).alias("street"),
                                F.lit(0).alias("ward"), F.lit(0).alias("community_area"))
    return lake_locs.unionByName(harbor_locs)


def extract_locations(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Distinct (district, street, ward, community_area), blanks for missing."""
    return location_candidates(lake, harbor).distinct()


def listed_locations(updates: DataFrame) -> DataFrame:
    """Distinct locations of a later list, blanks and zeros for missing values."""
    return updates.select(*[blank_if_null(F.col(c)).alias(c) for c in ("district", "street")],
                          *[zero_if_null(F.col(c)).cast("int").alias(c) for c in ("ward", "community_area")]).distinct()


def extract_reporting_areas(harbor: DataFrame) -> DataFrame:
    """Distinct harbor reporting-area codes, '' for missing, never trimmed."""
    return harbor.select(blank_if_null(F.col("reporting_area")).alias("code")).distinct()


def extract_calendar_days(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Distinct dated weekdays; harbor year, month and weekday are trusted."""
    lake_days = (lake.where(F.col("date").isNotNull())
                 .select("year", "month", "day", "day_of_week"))
    harbor_days = (harbor.where(F.col("occurred_on_date").isNotNull())
                   .select("year", "month", "day", "day_of_week"))
    return lake_days.unionByName(harbor_days).distinct()


# DuckDB statements over the raw tables that state the same members; the
# tests compare each extraction with its statement.
LAKE_OCCURRED_SQL = (r"CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)') "
                     r"THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END")
LAKE_UPDATED_SQL = LAKE_OCCURRED_SQL.replace("date", "updated_on")
HARBOR_OCCURRED_SQL = (r"CASE WHEN regexp_full_match(occurred_on_date, "
                       r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}(:?\d{2})?)?') "
                       r"THEN try_strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S') END")

REPORTING_AREA_MEMBERS_SQL = "SELECT DISTINCT coalesce(reporting_area, '') AS code FROM harbor_reports"

LOCATION_MEMBERS_SQL = """
SELECT coalesce(district, '') AS district, coalesce(block, '') AS street,
       coalesce(ward, 0) AS ward, coalesce(community_area, 0) AS community_area
FROM lake_reports
UNION
SELECT coalesce(district, ''), coalesce(street, ''), 0, 0 FROM harbor_reports
"""

OBSERVED_DATES_SQL = f"""
WITH t AS (
  SELECT {LAKE_OCCURRED_SQL} AS ts FROM lake_reports
  UNION ALL SELECT {LAKE_UPDATED_SQL} FROM lake_reports
  UNION ALL SELECT {HARBOR_OCCURRED_SQL} FROM harbor_reports)
SELECT DISTINCT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day
FROM t WHERE ts IS NOT NULL
"""

CALENDAR_DAYS_SQL = f"""
WITH l AS (SELECT {LAKE_OCCURRED_SQL} AS ts FROM lake_reports),
     h AS (SELECT year, month, day_of_week, {HARBOR_OCCURRED_SQL} AS ts FROM harbor_reports)
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day,
       dayname(ts) AS day_of_week
FROM l WHERE ts IS NOT NULL
UNION
SELECT year, month, CAST(day(ts) AS INT), regexp_replace(day_of_week, '^\\s+|\\s+$', '', 'g')
FROM h WHERE ts IS NOT NULL
"""
