"""The whole load, from raw feeds to stored warehouse tables and reports.

Every table is written as a complete new version in a :class:`TableStore`
and becomes visible atomically.  A load is a sequence of named steps; a step
finished by an earlier attempt of the same run is skipped, so a restarted
load resumes where it stopped and ends with the same tables and ids.
Dimension versions record which input batch they absorbed, so rerunning a
load over its own output merges nothing twice: ids stay, no dimension gains
a version, facts and profiles are rebuilt rather than appended, and the
common fact keeps its first-written measures.  Yearly loads append each
batch's incidents to those of earlier batches and build profiles and reports
from all of them.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstone.operators.quality import LoadRefused
from wardstone.plans import analysis, facts, reports, staging, summaries
from wardstone.plans import dimensions as dims
from wardstone.plans import members as mem
from wardstone.plans.build import Build, input_checksum
from wardstone.session import write_and_read
from wardstone.sources.store import TableStore

# Stored tables whose row counts a load reports, in load order.
COUNTED_TABLES = ["crime_type", "location", "date", "month", "reporting_area", "calendar_day", "day",
                  "time", "city", "lake_fact", "harbor_fact", "common_fact", "common_fact_monthly",
                  "weekday_profile", "hourly_profile"]


class LoadInterrupted(RuntimeError):
    """Raised when a load is asked to stop after a number of steps."""


def input_key(spark: SparkSession, data_dir: str) -> str:
    """Names the rows of an input folder: changed rows give another key, rewritten files of the same rows don't."""
    return hashlib.sha1(repr((data_dir.rstrip("/"), input_checksum(spark, data_dir))).encode()).hexdigest()[:12]


class WarehouseLoad:
    """One load of ``data_dir`` (all rows, or one yearly batch) into ``root``.

    ``rows`` is the :func:`input_key` of the folder, which the caller has taken once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str, run_key: str, rows: str,
                 batch: int | None = None, as_of: dt.date = dims.FULL_LOAD_AS_OF,
                 stop_after: int | None = None):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.build = Build(spark, data_dir)
        self.run_key = run_key
        self.batch = batch
        self.as_of = as_of
        self.stop_after = stop_after
        self.batch_key = f"{'all' if batch is None else batch}-{rows}"
        self.executed = 0
        self.harbor_refused: str | None = None

    # ---- step runner -------------------------------------------------------------
    def step(self, name: str, compute, merges_batch: bool = False) -> DataFrame | None:
        if self.store.step_done(self.run_key, name):
            return self.store.read(name)
        if self.stop_after is not None and self.executed >= self.stop_after:
            raise LoadInterrupted(f"stopped before {name}")
        if merges_batch and self.store.batch_applied(name, self.batch_key):
            out = self.store.read(name)
        else:
            df = compute()
            out = None if df is None else self.store.publish(
                name, df, self.batch_key if merges_batch else None)
        self.store.mark_done(self.run_key, name)
        self.executed += 1
        return out

    def append_step(self, name: str, compute, keys: list[str], dates: DataFrame,
                    schema: str | None = None, source: DataFrame | None = None) -> DataFrame | None:
        """A table of incidents, partitioned by month.

        A full load rebuilds it; a yearly batch adds its rows with unseen ``keys`` to the months they belong to.
        ``schema`` has the declared types of a fact.  ``source`` is the stored table that the rows are picked from;
        without one they are written first, so that their months are known.
        """
        if self.store.step_done(self.run_key, name):
            return self.store.read(name)
        yearly = self.batch is not None
        if not (yearly and self.store.batch_applied(name, self.batch_key)):
            if self.stop_after is not None and self.executed >= self.stop_after:
                raise LoadInterrupted(f"stopped before {name}")
            new = compute()
            if new is not None:
                new, known = facts.with_month(new, dates), self.store.read(name) if yearly else None
                if known is not None:
                    if source is None:
                        new = write_and_read(new, "batch")
                    new = facts.unseen_rows(new, known, keys, None if source is None else facts.with_month(source, dates))
                declared = schema and f"{schema}, {facts.MONTH} int"
                self.store.publish(name, new, self.batch_key if yearly else None, declared, yearly, [facts.MONTH])
            self.executed += 1
        self.store.mark_done(self.run_key, name)
        return self.store.read(name)

    def current(self, name: str) -> DataFrame:
        found = self.store.read(name)
        return found if found is not None else dims.empty(self.spark, name)

    # ---- the load ------------------------------------------------------------------
    def run(self) -> DataFrame:
        b, spark = self.build, self.spark
        # Each feed is parsed once, straight into its stored table, which all later steps read.
        lake = self.step("lake_staging", lambda: mem.lake_batch(staging.numbered_lake(b.lake_raw), self.batch))
        harbor = self.step("harbor_staging", lambda: mem.harbor_batch(
            staging.numbered_harbor(b.harbor_raw), self.batch))
        self.step("staging_rule_violations", lambda: analysis.staging_rule_violations(lake, harbor))

        crime_types = self.step("crime_type", lambda: dims.load_crime_types(
            self.current("crime_type"), lake, harbor, self.as_of), merges_batch=True)
        locations = self.step("location", lambda: dims.load_locations(
            self.current("location"), lake, harbor), merges_batch=True)
        dates = self.step("date", lambda: dims.load_dates(self.current("date"), lake, harbor),
                          merges_batch=True)
        months = self.step("month", lambda: dims.load_months(self.current("month"), dates),
                           merges_batch=True)
        areas = self.step("reporting_area", lambda: dims.load_reporting_areas(
            self.current("reporting_area"), mem.extract_reporting_areas(harbor)), merges_batch=True)
        self.step("calendar_day", lambda: dims.load_calendar_days(
            self.current("calendar_day"), lake, harbor), merges_batch=True)
        days = self.step("day", lambda: dims.day_dimension(spark), merges_batch=True)
        self.step("time", lambda: dims.time_dimension(spark), merges_batch=True)
        cities = self.step("city", lambda: dims.load_cities(self.current("city"), b.roster),
                           merges_batch=True)

        lake_all = self.step("lake_lookups", lambda: facts.lake_lookups(lake, crime_types, dates, locations))
        lake_keyed = self.append_step("lake_keyed", lambda: facts.dedupe_lake(lake_all), facts.LAKE_KEYS, dates,
                                      source=lake_all)
        harbor_keyed = self.append_step("harbor_keyed", lambda: facts.harbor_lookups(
            harbor, crime_types, dates, locations, areas), ["record_id"], dates)
        harbor_new = mem.harbor_batch(harbor_keyed, self.batch)
        self.step("audit_orphans", lambda: analysis.orphan_counts(lake_all, harbor_new))

        # Earlier batches' records are in the fact already.
        lake_new = lake_keyed if self.batch is None else self.store.read_batch("lake_keyed", self.batch_key)
        lake_fact = self.append_step("lake_fact", lambda: facts.lake_fact(lake_new),
                                     ["crime_type_id", "date_id", "updated_on", "loc_id"], dates, facts.LAKE_FACT,
                                     source=lake_new)
        self.append_step("harbor_fact", lambda: self._harbor_fact(harbor_new), ["crime_id"], dates,
                         facts.HARBOR_FACT)
        common = self.step("common_fact", lambda: summaries.merge_common(
            self.store.read("common_fact"), summaries.common_measures_harbor(harbor_keyed),
            summaries.common_measures_lake(lake_keyed)))
        self.step("common_fact_monthly", lambda: summaries.rekey_to_month(common, dates, months))
        weekday = self.step("weekday_profile", lambda: summaries.weekday_profile(
            summaries.weekday_incidents(harbor_keyed, lake_keyed, days)))
        hourly = self.step("hourly_profile", lambda: summaries.hourly_profile(
            summaries.hourly_incidents(harbor_keyed, lake_keyed)))

        harbor_typed = harbor_keyed.where(F.col("crime_type_id").isNotNull())
        report_jobs = {
            "report_cross_city_ranking": lambda: reports.cross_city_ranking(
                harbor_typed, lake_fact, crime_types, cities),
            "report_top_types_lake": lambda: reports.top_types(lake_fact, crime_types, 10000),
            "report_top_types_harbor": lambda: reports.top_types(harbor_typed, crime_types, 1000),
            "report_hotspots_lake": lambda: reports.location_hotspots(
                lake_fact, crime_types, locations, ["district", "ward", "community_area", "street"]),
            "report_hotspots_harbor": lambda: reports.location_hotspots(
                harbor_typed.where(F.col("loc_id").isNotNull()), crime_types, locations,
                ["district", "street"]),
            "report_weekday_detail": lambda: reports.weekday_detail(weekday, days, crime_types),
            "report_weekday_share": lambda: reports.weekday_by_city(
                weekday, days, "most_common_crime_percentage"),
            "report_weekday_average": lambda: reports.weekday_by_city(weekday, days, "avg_crimes_per_day"),
            "report_hourly_detail": lambda: reports.hourly_detail(hourly),
            "report_hourly_share": lambda: reports.hourly_share_by_city(hourly),
            "report_types_by_code_prefix": lambda: reports.types_by_code_prefix(crime_types),
            "report_types_by_id": lambda: reports.types_by_id(crime_types),
        }
        for name, compute in report_jobs.items():
            self.step(name, compute)
        return self.counts()

    def _harbor_fact(self, keyed: DataFrame) -> DataFrame | None:
        try:
            return facts.harbor_fact(keyed)
        except LoadRefused as refused:
            self.harbor_refused = str(refused)
            return None

    def counts(self) -> DataFrame:
        rows = [(name, self.store.row_count(name)) for name in COUNTED_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def full_load(spark: SparkSession, data_dir: str, root: str, run_key: str | None = None,
              stop_after: int | None = None, rows: str | None = None) -> DataFrame:
    """Loads all rows of ``data_dir`` into the store at ``root`` as one batch.

    ``rows`` is the :func:`input_key` of the folder, if the caller has taken it already.
    """
    rows = rows or input_key(spark, data_dir)
    return WarehouseLoad(spark, data_dir, root, run_key or f"full-{rows}", rows, stop_after=stop_after).run()


def yearly_loads(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Loads batch 2023, then batch 2024; returns the row counts after each."""
    out, rows = None, input_key(spark, data_dir)
    for load_no, (batch, as_of) in enumerate(dims.YEARLY_BATCHES, start=1):
        counts = WarehouseLoad(spark, data_dir, root, f"yearly-{batch}-{rows}", rows,
                               batch=batch, as_of=as_of).run()
        counts = counts.select(F.lit(load_no).alias("load_no"), F.lit(batch).alias("batch"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out
