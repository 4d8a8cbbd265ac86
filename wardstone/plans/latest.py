"""Latest version of each lake record, merged by update time.

The surviving row of an id is the one with the latest parsed ``updated_on``
(unparsable times lose), ties going to the later row in lake source order
(2024 extract after 2023, then file position).  The choice is a ``max`` over
a struct whose leading fields encode that order, so it is associative: the
same function merges a stored table with newly arrived rows, in any order,
and aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.sources.feeds import SOURCE_FILE, SOURCE_ROW
from wardstone.sources.store import TableStore

TABLE = "lake_latest"

LATEST_COLUMNS = ["id", "case_number", "date", "iucr", "crime_description", "arrest", "domestic",
                  "district", "block", "ward", "community_area", "updated_on"]
_ORDER = ["_has_update", "updated_on", "file_year", SOURCE_FILE, SOURCE_ROW]


def version_rows(staged: DataFrame) -> DataFrame:
    """Staged lake rows as mergeable versions: id, versions = 1, and a ranked struct."""
    best = F.struct(F.col("updated_on").isNotNull().alias("_has_update"), "updated_on", "file_year",
                    SOURCE_FILE, SOURCE_ROW, *[c for c in LATEST_COLUMNS if c not in ("id", "updated_on")])
    return staged.select("id", F.lit(1).cast("long").alias("versions"), best.alias("_best"))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Combines version rows (from staging or earlier merges) into one per id."""
    return versions.groupBy("id").agg(F.sum("versions").alias("versions"), F.max("_best").alias("_best"))


def flatten(merged: DataFrame) -> DataFrame:
    return merged.select("id", *[F.col(f"_best.{c}") for c in LATEST_COLUMNS if c != "id"], "versions")


def latest_records(staged: DataFrame) -> DataFrame:
    """One row per lake id: its latest version and how many rows carried the id."""
    return flatten(merge_versions(version_rows(staged))).select(*LATEST_COLUMNS, "versions")


def merge_extract(store: TableStore, staged: DataFrame, batch_key: str) -> None:
    """Merges one extract into the stored table, unless the table has absorbed it already."""
    if store.batch_applied(TABLE, batch_key):
        return
    known, new = store.read(TABLE), version_rows(staged)
    store.publish(TABLE, merge_versions(new if known is None else known.unionByName(new)), batch_key)
