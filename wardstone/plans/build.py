"""Lazily built warehouse state for one set of input tables.

A :class:`Build` stages both feeds once, materialises them (the staging
tables), merges every dimension from all rows as one batch, keys the
incidents and exposes each fact and summary as a DataFrame.  Each expensive
piece is computed on first use and cut from its lineage by writing it to
the shared folder, so later jobs in the same session reuse it instead of re-reading
the raw feeds.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstone.operators.quality import LoadRefused
from wardstone.plans import dimensions as dims
from wardstone.plans import facts, incidents, members, staging, summaries
from wardstone.session import write_and_read
from wardstone.sources import feeds


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared folder and continues from the written table."""
    return write_and_read(df, "build")


class Build:
    """Warehouse state derived from the three raw tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.lake_path = feeds.table_path(data_dir, feeds.LAKE_TABLE)
        self.harbor_path = feeds.table_path(data_dir, feeds.HARBOR_TABLE)
        self.roster_path = feeds.table_path(data_dir, feeds.ROSTER_TABLE)

    # ---- raw feeds and staging -------------------------------------------------
    @cached_property
    def lake_raw(self) -> DataFrame:
        return feeds.read_lake(self.spark, self.lake_path)

    @cached_property
    def harbor_raw(self) -> DataFrame:
        return feeds.read_harbor(self.spark, self.harbor_path)

    @cached_property
    def roster(self) -> DataFrame:
        return feeds.read_roster(self.spark, self.roster_path)

    @cached_property
    def lake(self) -> DataFrame:
        """Staged lake rows plus file_year and raw text (see staging.LAKE_EXTRA)."""
        return staging.stage_lake(self.lake_raw)

    @cached_property
    def harbor(self) -> DataFrame:
        return staging.stage_harbor(self.harbor_raw)

    @cached_property
    def incidents(self) -> DataFrame:
        """Both cities' incidents in a common layout, written once."""
        return materialize(incidents.conformed_incidents(self.harbor_raw, self.lake))

    # ---- dimensions of the full load ---------------------------------------------
    @cached_property
    def crime_types(self) -> DataFrame:
        return materialize(dims.load_crime_types(dims.empty(self.spark, "crime_type"), self.lake,
                                                 self.harbor, dims.FULL_LOAD_AS_OF))

    @cached_property
    def locations(self) -> DataFrame:
        return materialize(dims.load_locations(dims.empty(self.spark, "location"), self.lake, self.harbor))

    @cached_property
    def dates(self) -> DataFrame:
        return materialize(dims.load_dates(dims.empty(self.spark, "date"), self.lake, self.harbor))

    @cached_property
    def months(self) -> DataFrame:
        return materialize(dims.load_months(dims.empty(self.spark, "month"), self.dates))

    @cached_property
    def reporting_areas(self) -> DataFrame:
        return materialize(dims.load_reporting_areas(dims.empty(self.spark, "reporting_area"),
                                                      members.extract_reporting_areas(self.harbor)))

    @cached_property
    def calendar_days(self) -> DataFrame:
        return materialize(dims.load_calendar_days(dims.empty(self.spark, "calendar_day"),
                                                   self.lake, self.harbor))

    @cached_property
    def cities(self) -> DataFrame:
        return materialize(dims.load_cities(dims.empty(self.spark, "city"), self.roster))

    @cached_property
    def days(self) -> DataFrame:
        return dims.day_dimension(self.spark)

    @cached_property
    def times(self) -> DataFrame:
        return dims.time_dimension(self.spark)

    # ---- keyed incidents and facts --------------------------------------------
    @cached_property
    def lake_keyed_all(self) -> DataFrame:
        """Every staged lake row with its keys, before deduplication."""
        return materialize(facts.lake_lookups(self.lake, self.crime_types, self.dates, self.locations))

    @cached_property
    def lake_keyed(self) -> DataFrame:
        return materialize(facts.dedupe_lake(self.lake_keyed_all))

    @cached_property
    def harbor_keyed(self) -> DataFrame:
        return materialize(facts.harbor_lookups(self.harbor, self.crime_types, self.dates,
                                                self.locations, self.reporting_areas))

    @cached_property
    def lake_fact(self) -> DataFrame:
        return facts.lake_fact(self.lake_keyed)

    @cached_property
    def lake_counted(self) -> DataFrame:
        """The lake fact's rows with their keys and flags only, for reports that count incidents.

        With too many locations to broadcast, every row moves for its lookup; here no text of its own goes with it.
        """
        if "lake_keyed" in self.__dict__:  # built already, with all columns
            return self.lake_fact
        keyed = materialize(facts.lake_lookups(self.lake, self.crime_types, self.dates, self.locations,
                                               carry=["arrest", "domestic"]))
        return materialize(facts.dedupe_lake(keyed).dropna(subset=facts.LAKE_KEYS))

    def harbor_fact(self) -> DataFrame:
        """Raises :class:`LoadRefused` when a harbor row lacks a key."""
        return facts.harbor_fact(self.harbor_keyed)

    def harbor_fact_or_none(self) -> DataFrame | None:
        try:
            return self.harbor_fact()
        except LoadRefused:
            return None

    @cached_property
    def harbor_typed(self) -> DataFrame:
        """Keyed harbor rows with a crime type (the harbor incidents of reports)."""
        return self.harbor_keyed.where(F.col("crime_type_id").isNotNull())

    # ---- summaries -----------------------------------------------------------
    @cached_property
    def common_harbor(self) -> DataFrame:
        return summaries.common_measures_harbor(self.harbor_keyed)

    @cached_property
    def common_lake(self) -> DataFrame:
        return summaries.common_measures_lake(self.lake_keyed)

    @cached_property
    def common_fact(self) -> DataFrame:
        return materialize(summaries.merge_common(None, self.common_harbor, self.common_lake))

    @cached_property
    def common_monthly(self) -> DataFrame:
        return summaries.rekey_to_month(self.common_fact, self.dates, self.months)

    @cached_property
    def weekday_incidents(self) -> DataFrame:
        return summaries.weekday_incidents(self.harbor_keyed, self.lake_keyed, self.days)

    @cached_property
    def weekday_profile(self) -> DataFrame:
        return materialize(summaries.weekday_profile(self.weekday_incidents))

    @cached_property
    def hourly_profile(self) -> DataFrame:
        return materialize(summaries.hourly_profile(
            summaries.hourly_incidents(self.harbor_keyed, self.lake_keyed)))

    # ---- yearly loads ----------------------------------------------------------
    def yearly_states(self, name: str) -> list[DataFrame]:
        """Dimension ``name`` after each yearly batch, starting from empty (computed once)."""
        if name not in self._yearly:
            self._yearly[name] = self._replay_yearly(name)
        return self._yearly[name]

    @cached_property
    def _yearly(self) -> dict[str, list[DataFrame]]:
        return {}

    def _replay_yearly(self, name: str) -> list[DataFrame]:
        state = dims.empty(self.spark, "crime_type" if name == "crime_type_setwise" else name)
        dates = dims.empty(self.spark, "date")
        states = []
        for batch, as_of in dims.YEARLY_BATCHES:
            lake = members.lake_batch(self.lake, batch)
            harbor = members.harbor_batch(self.harbor, batch)
            if name == "crime_type":
                state = dims.load_crime_types(state, lake, harbor, as_of)
            elif name == "crime_type_setwise":
                state = dims.load_crime_types(state, lake, harbor, as_of, setwise=True)
            elif name == "location":
                state = dims.load_locations(state, lake, harbor)
            elif name == "date":
                state = dims.load_dates(state, lake, harbor)
            elif name == "month":
                dates = materialize(dims.load_dates(dates, lake, harbor))
                state = dims.load_months(state, dates)
            elif name == "reporting_area":
                state = dims.load_reporting_areas(state, members.extract_reporting_areas(harbor))
            elif name == "calendar_day":
                state = dims.load_calendar_days(state, lake, harbor)
            else:
                raise ValueError(f"no yearly load for {name}")
            state = materialize(state)
            states.append(state)
        return states


_BUILDS: dict[tuple, Build] = {}
_LOCK = threading.Lock()


INPUT_TABLES = (feeds.LAKE_TABLE, feeds.HARBOR_TABLE, feeds.ROSTER_TABLE)


def input_files(spark: SparkSession, data_dir: str) -> tuple:
    """Path, size and time of every input file, as Spark lists them in whatever store they are.

    The files' contents are not read.
    """
    paths = [feeds.table_path(data_dir, table) for table in INPUT_TABLES]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", F.unix_micros("modificationTime")))
    return tuple(sorted(map(tuple, files.collect())))


def input_checksum(spark: SparkSession, data_dir: str) -> tuple:
    """Row count and checksum of each input table: equal for equal rows, whatever their files look like."""
    sums = []
    for table in INPUT_TABLES:
        rows = spark.read.parquet(feeds.table_path(data_dir, table))
        found = rows.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)))).first()
        sums.append((table, *found))
    return tuple(sums)


def build_for(spark: SparkSession, data_dir: str) -> Build:
    """The session's :class:`Build` for ``data_dir``, reused while the inputs are unchanged."""
    key = (id(spark), data_dir.rstrip("/"), input_files(spark, data_dir))
    with _LOCK:
        found = _BUILDS.get(key)
        if found is None:
            found = Build(spark, data_dir)
            _BUILDS[key] = found
    return found
