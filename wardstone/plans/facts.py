"""Surrogate-key resolution and the two incident facts.

Each lookup (:func:`wardstone.operators.lookup.lookup_key`) reduces its
dimension to one row per match key, then left-joins it, so the staged row
count never changes and a miss stays NULL.  Dimensions are small,
materialised tables, so the planner broadcasts them after checking their
size; the incident side never shuffles for a lookup.  The lake deduplication
shuffles only keys and staging ids: it is a grouped ``min`` that aggregates
partially on the map side, so a hot key combination (e.g. all rows with a NULL
key) never lands in one task, and the rows are then picked where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.functions.expressions import blank_if_null
from wardstone.operators.lookup import lookup_key, scalar_lookup
from wardstone.operators.numbering import rows_with_ids
from wardstone.operators.quality import LoadRefused

LAKE_KEYS = ["crime_type_id", "date_id", "updated_on_id", "loc_id"]
HARBOR_KEYS = ["crime_type_id", "date_id", "loc_id", "ra_id"]

# Declared columns of the stored facts; values are cast to these types on insert.
LAKE_FACT = (
    "crime_type_id bigint, date_id bigint, updated_on bigint, loc_id bigint, crime_id bigint, case_number string, "
    "crime_count int, arrest int, domestic int, location_description string")
HARBOR_FACT = (
    "harbor_crime_id bigint, crime_type_id bigint, date_id bigint, loc_id bigint, ra_id bigint, crime_id bigint, "
    "incident_number string, crime_count int, shooting int")
# Stored incidents are partitioned by the month of their date, written as 202401.
MONTH = "month_no"

# Staged lake columns carried through the deduplication for later summaries.
LAKE_CARRY = ["id", "case_number", "crime_description", "arrest", "domestic",
              "location_description", "day_of_week", "hour", "district"]


def lake_lookups(lake: DataFrame, crime_types: DataFrame, dates: DataFrame,
                 locations: DataFrame, carry: Sequence[str] = LAKE_CARRY) -> DataFrame:
    """Every staged lake row with its four keys (NULL where nothing matches).

    Locations too many to be broadcast make the rows move for their lookup: ``carry`` names what they take along.
    """
    keyed = lookup_key(lake, crime_types, {"crime_code": "iucr", "crime_description": "crime_description"},
                       "crime_type_id")
    keyed = lookup_key(keyed, dates, {"year": "year", "month": "month", "day": "day"}, "date_id")
    keyed = lookup_key(keyed, dates, {"year": "updated_year", "month": "updated_month", "day": "updated_day"},
                       "date_id", alias="updated_on_id")
    keyed = lookup_key(keyed, locations, {
        "district": blank_if_null(F.col("district")), "street": blank_if_null(F.col("block")),
        "ward": "ward", "community_area": "community_area"}, "loc_id")
    return keyed.select("staging_id", *LAKE_KEYS, *carry)


def dedupe_lake(keyed: DataFrame) -> DataFrame:
    """Keeps the lowest staging id per combination of the four keys (NULLs equal)."""
    first = keyed.groupBy(*LAKE_KEYS).agg(F.min("staging_id").alias("staging_id"))
    return rows_with_ids(keyed, first, "staging_id")


def harbor_lookups(harbor: DataFrame, crime_types: DataFrame, dates: DataFrame,
                   locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Every staged harbor row with its four keys; nothing dropped or merged."""
    blanked = harbor.withColumns({
        "district": blank_if_null(F.col("district")),
        "street": blank_if_null(F.col("street")),
        "reporting_area": blank_if_null(F.col("reporting_area")),
    })
    keyed = lookup_key(blanked, crime_types,
                       {"crime_code": "offense_code", "crime_description": "offense_description"},
                       "crime_type_id")
    keyed = lookup_key(keyed, dates, {"year": "year", "month": "month", "day": "day"}, "date_id")
    unplaced = locations.where((F.col("ward") == 0) & (F.col("community_area") == 0))
    keyed = lookup_key(keyed, unplaced, {"district": "district", "street": "street"}, "loc_id")
    keyed = lookup_key(keyed, areas, {"code": "reporting_area"}, "ra_id")
    return keyed.select("staging_id", "record_id", *HARBOR_KEYS, "incident_number", "shooting",
                        "offense_description", "day_of_week", "hour", "year", "month", "district")


def lake_fact(keyed: DataFrame) -> DataFrame:
    """Lake incident fact: deduplicated keyed records with all four keys."""
    complete = keyed.dropna(subset=LAKE_KEYS)
    return complete.select(
        "crime_type_id", "date_id", F.col("updated_on_id").alias("updated_on"), "loc_id",
        F.col("id").alias("crime_id"), "case_number", F.lit(1).alias("crime_count"),
        "arrest", "domestic", "location_description")


def missing_key_counts(keyed: DataFrame, keys: list[str]) -> dict[str, int]:
    row = keyed.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys]).first()
    return {k: int(row[k]) for k in keys}


def harbor_fact(keyed: DataFrame) -> DataFrame:
    """Harbor incident fact from every keyed row; refuses the load on any miss."""
    missing = missing_key_counts(keyed, HARBOR_KEYS)
    if any(missing.values()):
        detail = ", ".join(f"{k}: {n}" for k, n in missing.items())
        raise LoadRefused(f"harbor fact refused, rows lacking a key - {detail}")
    return _harbor_columns(keyed)


def harbor_fact_and_rest(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact from rows with all four keys, and the other rows' ids with the keys that each lacks."""
    lacking = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in HARBOR_KEYS]))
    rest = keyed.select("record_id", lacking.alias("missing_keys")).where(F.size("missing_keys") > 0)
    return _harbor_columns(keyed.dropna(subset=HARBOR_KEYS)), rest


def _harbor_columns(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        F.col("staging_id").alias("harbor_crime_id"), *HARBOR_KEYS,
        F.col("record_id").alias("crime_id"), "incident_number",
        F.lit(1).alias("crime_count"), "shooting")


def with_month(incidents: DataFrame, dates: DataFrame) -> DataFrame:
    """Adds the month of each incident's ``date_id``; NULL without a date."""
    months = dates.select("date_id", (F.col("year") * 100 + F.col("month")).alias(MONTH))
    return scalar_lookup(incidents.drop(MONTH), months, ["date_id"], MONTH)


def unseen_rows(new: DataFrame, known: DataFrame, keys: list[str], dated: DataFrame | None = None) -> DataFrame:
    """Rows of ``new`` whose ``keys`` (NULLs equal) are not in ``known`` yet.

    Equal keys have equal dates, so only the months that ``new`` holds are read from ``known``.  ``dated`` has at
    least these months, if they are cheaper to find there.
    """
    months = [r[0] for r in (new if dated is None else dated).select(MONTH).distinct().collect()]
    there = F.col(MONTH).isin([m for m in months if m is not None])
    if None in months:
        there = there | F.col(MONTH).isNull()
    held = known.where(there).select(*[F.col(k).alias(f"known_{k}") for k in keys])
    return new.join(held, reduce(and_, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]), "left_anti")
