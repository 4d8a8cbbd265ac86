"""Hands both cleaned feeds and their members over as text files, and loads these into typed staging tables.

A consumer may only see the files, so each staging table is loaded from its
file alone, with declared column types.  Rows that don't fit a type or break a
rule are set aside with the reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from wardstone.operators.quality import is_missing, too_long
from wardstone.plans import analysis, members
from wardstone.plans.build import Build
from wardstone.plans.staging import HARBOR_STAGING_COLUMNS, LAKE_STAGING_COLUMNS
from wardstone.sources.csv_io import load_checked, write_csv
from wardstone.sources.store import TableStore

# Declared column types of the staging tables.
LAYOUTS = {
    "crime_type": "feed string, crime_code string, crime_description string",
    "date": "year int, month int, day int",
    "location": "district string, street string, ward int, community_area int",
    "reporting_area": "code string",
    "calendar_day": "year int, month int, day int, day_of_week string",
    "lake": "staging_id bigint, id bigint, case_number string, date timestamp_ntz, year int, month int, day int, "
            "day_of_week string, hour int, block string, iucr string, primary_type string, description string, "
            "crime_description string, location_description string, arrest int, domestic int, beat string, "
            "district string, ward int, community_area int, fbi_code string, updated_on timestamp_ntz, "
            "updated_year int, updated_month int, updated_day int",
    "harbor": "staging_id bigint, record_id bigint, incident_number string, offense_code string, "
              "offense_description string, district string, reporting_area string, shooting int, "
              "occurred_on_date timestamp_ntz, year int, month int, day_of_week string, hour int, street string, day int",
}


def layout(name: str) -> T.StructType:
    return T.StructType.fromDDL(LAYOUTS[name])


def rules(name: str) -> list[tuple[str, str, Column]]:
    """Rule, column and violation for the rows of one staging table; NULL passes length rules."""
    lengths = {"crime_type": [("crime_code", 10), ("crime_description", 255)], "location": [("district", 50), ("street", 100)],
               "reporting_area": [("code", 50)], "calendar_day": [("day_of_week", 10)]}
    if name == "lake":
        return analysis.lake_rules()
    if name == "harbor":
        return analysis.harbor_rules()
    required = ["crime_code", "crime_description"] if name == "crime_type" else []
    return [*[("not_null", c, is_missing(c)) for c in required],
            *[("max_length", c, too_long(c, n)) for c, n in lengths.get(name, [])]]


def handed_over(build: Build) -> dict[str, DataFrame]:
    """The content of each file."""
    lake, harbor = build.lake, build.harbor
    return {"crime_type": members.extract_crime_types(lake, harbor).drop("feed_order"),
            "date": members.extract_dates(lake, harbor), "location": members.extract_locations(lake, harbor),
            "reporting_area": members.extract_reporting_areas(harbor),
            "calendar_day": members.extract_calendar_days(lake, harbor),
            "lake": lake.select(*LAKE_STAGING_COLUMNS), "harbor": harbor.select(*HARBOR_STAGING_COLUMNS)}


def load_handoff(build: Build, store: TableStore) -> DataFrame:
    """Writes all files, loads them and counts each one's rows: in the file, loaded and set aside."""
    counts = []
    for name, rows in handed_over(build).items():
        path = store.publish_with(f"{name}_file", lambda p, rows=rows: write_csv(rows, p))
        total, rejected = load_checked(store, name, path, layout(name), rules(name))
        counts.append((name, total, total - rejected, rejected))
    return build.spark.createDataFrame(
        counts, "table_name string, file_rows bigint, loaded_rows bigint, rejected_rows bigint")
