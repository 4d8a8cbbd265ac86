"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables ``lake_reports``, ``harbor_reports`` and
``city_roster`` as Parquet.  Jobs share one lazily built warehouse state per
session and input folder (:func:`wardstone.plans.build.build_for`), so running
many of them re-reads nothing that is already staged or keyed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstone.operators.numbering import rows_with_ids
from wardstone.plans import analysis, handoff, incidents, patterns, reports, staging, summaries
from wardstone.plans import members as mem
from wardstone.plans.build import build_for
from wardstone.plans.facts import HARBOR_FACT, HARBOR_KEYS, LAKE_KEYS
from wardstone.plans.staging import HARBOR_STAGING_COLUMNS, LAKE_STAGING_COLUMNS
from wardstone.session import scratch_dir
from wardstone.sources.feeds import HARBOR_TABLE, LAKE_TABLE, table_path
from wardstone.sources.store import TableStore


def _published(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    return TableStore(spark, scratch_dir(spark, "tables")).publish(name, table)


# ---- staging and members -------------------------------------------------------
def stage_lake_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake staging table: every exported row, typed and numbered in source order.

    The staged rows are written once as a Parquet table under the shared root
    (see :func:`wardstone.plans.staging.stage_lake`); this reads that table.
    """
    return build_for(spark, data_dir).lake.select(*LAKE_STAGING_COLUMNS)


def stage_harbor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbor staging table: every row, occurrence parsed, weekday stripped."""
    return build_for(spark, data_dir).harbor.select(*HARBOR_STAGING_COLUMNS)


def extract_crime_types(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """First description of each code in each feed; lake members first."""
    b = build_for(spark, data_dir)
    return (mem.extract_crime_types(mem.lake_batch(b.lake, batch), mem.harbor_batch(b.harbor, batch))
            .orderBy("feed_order", "crime_code").select("feed", "crime_code", "crime_description"))


def extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return mem.extract_dates(b.lake, b.harbor)


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return mem.extract_locations(b.lake, b.harbor)


def extract_reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return mem.extract_reporting_areas(build_for(spark, data_dir).harbor)


def extract_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return mem.extract_calendar_days(b.lake, b.harbor)


def load_handoff_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Both feeds and their members as seven text files, loaded into typed staging tables in ``root``.

    Returns how many rows each file held, and how many were loaded or set aside.
    """
    return handoff.load_handoff(build_for(spark, data_dir), TableStore(spark, root or scratch_dir(spark, "handoff")))


# ---- dimensions -------------------------------------------------------------------
def load_crime_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 crime types after the 2023 and 2024 loads, one version per change."""
    return build_for(spark, data_dir).yearly_states("crime_type")[-1]


def merge_crime_types_setwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same yearly loads applied set-wise, as a single merge statement would."""
    return build_for(spark, data_dir).yearly_states("crime_type_setwise")[-1]


def load_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).yearly_states("location")[-1]


def load_city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).cities


def load_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed dates loaded twice; the second load adds nothing."""
    from wardstone.plans import dimensions as dims
    b = build_for(spark, data_dir)
    return dims.load_dates(b.dates, b.lake, b.harbor)


def load_month_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardstone.plans import dimensions as dims
    b = build_for(spark, data_dir)
    return dims.load_months(b.months, b.dates)


def load_reporting_area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardstone.plans import dimensions as dims
    b = build_for(spark, data_dir)
    return dims.load_reporting_areas(b.reporting_areas, mem.extract_reporting_areas(b.harbor))


def load_calendar_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardstone.plans import dimensions as dims
    b = build_for(spark, data_dir)
    return dims.load_calendar_days(b.calendar_days, b.lake, b.harbor)


# ---- keys and facts ---------------------------------------------------------------
def key_lake_incidents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keyed lake records, one for each key combination.

    The rows that the deduplication removes are stored as ``lake_removed`` in ``root``.
    """
    b = build_for(spark, data_dir)
    removed = rows_with_ids(b.lake_keyed_all, b.lake_keyed, "staging_id", present=False).select("staging_id", "id", *LAKE_KEYS)
    TableStore(spark, root or scratch_dir(spark, "tables")).publish("lake_removed", removed)
    return b.lake_keyed.select("staging_id", "id", *LAKE_KEYS)


def key_harbor_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).harbor_keyed.select("staging_id", "record_id", *HARBOR_KEYS)


def load_lake_incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the fact table and returns it."""
    return TableStore(spark, scratch_dir(spark, "facts")).publish("lake_fact", build_for(spark, data_dir).lake_fact)


def load_harbor_incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the fact table; raises when any harbor row lacks a key, and writes nothing then."""
    return TableStore(spark, scratch_dir(spark, "facts")).publish("harbor_fact",
                                                                  build_for(spark, data_dir).harbor_fact())


def load_harbor_incident_fact_quarantined(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Loads the harbor rows that have all four keys.

    The other rows are stored as ``harbor_fact_set_aside``, each with the keys
    that it lacks, so a few bad rows never hold up a load.
    """
    from wardstone.plans import facts
    store = TableStore(spark, root or scratch_dir(spark, "facts"))
    fact, rest = facts.harbor_fact_and_rest(build_for(spark, data_dir).harbor_keyed)
    store.publish("harbor_fact_set_aside", rest)
    return store.publish("harbor_fact", fact, schema=HARBOR_FACT)


# ---- audits ---------------------------------------------------------------------------
def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.orphan_counts(b.lake_keyed_all, b.harbor_keyed)


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.duplicate_key_audit(b.lake_keyed_all, b.lake_keyed, b.harbor_keyed)


def validate_staging_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per staging rule, counted on the raw feeds before anything is written."""
    b = build_for(spark, data_dir)
    return analysis.staging_rule_violations(staging.lake_values(b.lake_raw), staging.harbor_values(b.harbor_raw))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the rows that break a rule, with the rule and its column."""
    b = build_for(spark, data_dir)
    return _published(spark, "quarantine", analysis.quarantine(b.lake, b.harbor))


def check_fact_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the facts that no member of their dimension has, and missing keys."""
    b = build_for(spark, data_dir)
    types, dates = b.crime_types.select("crime_type_id"), b.dates.select("date_id")
    shared = {"crime_type_id": types, "date_id": dates, "loc_id": b.locations.select("loc_id")}
    return analysis.foreign_key_audit({
        "lake_fact": (b.lake_fact, shared | {"updated_on": dates}),
        "harbor_keyed": (b.harbor_keyed, shared | {"ra_id": b.reporting_areas.select("ra_id")}),
        "common_fact": (b.common_fact, shared | {"city_id": b.cities.select("city_id")})})


def audit_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and distinct natural keys of each dimension around each yearly load."""
    b = build_for(spark, data_dir)
    natural = {"crime_type": ["crime_code"], "location": ["street", "district"],
               "date": ["year", "month", "day"], "month": ["year", "month"],
               "reporting_area": ["code"], "calendar_day": ["year", "month", "day", "day_of_week"]}
    rows = None
    for name, keys in natural.items():
        for load_no, state in enumerate(b.yearly_states(name), start=1):
            row = state.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(F.struct(*keys)).alias("distinct_keys")).select(
                F.lit(name).alias("table_name"), F.lit(load_no).alias("load_no"),
                F.col("row_count").cast("long"), F.col("distinct_keys").cast("long"))
            rows = row if rows is None else rows.unionByName(row)
    zeros = spark.createDataFrame([(n, 0, 0, 0) for n in natural],
                                  "table_name string, load_no int, row_count long, distinct_keys long")
    return zeros.unionByName(rows)


def check_declared_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the warehouse tables that break a declared key, required column or text length."""
    from wardstone.plans import facts
    b = build_for(spark, data_dir)
    harbor_fact, _ = facts.harbor_fact_and_rest(b.harbor_keyed)
    return analysis.constraint_violations({
        "location": b.locations, "crime_type": b.crime_types, "reporting_area": b.reporting_areas, "city": b.cities,
        "date": b.dates, "month": b.months, "harbor_fact": harbor_fact, "lake_fact": b.lake_fact,
        "common_fact": b.common_fact})


def code_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.code_collisions(b.yearly_states("crime_type")[-1], b.lake, b.harbor)


def shared_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes both feeds use, with each feed's row count and distinct descriptions."""
    b = build_for(spark, data_dir)
    return analysis.shared_codes(b.lake, b.harbor)


def location_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.location_conflicts(mem.extract_locations(b.lake, b.harbor))


# ---- common fact and profiles ---------------------------------------------------------
def common_measures_harbor(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).common_harbor


def common_measures_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).common_lake


def common_measures_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return (summaries.common_measures_uniform(b.harbor_keyed, summaries.HARBOR_CITY)
            .unionByName(summaries.common_measures_uniform(b.lake_keyed, summaries.LAKE_CITY)))


def load_common_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).common_fact


def rekey_common_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the common fact by month beside the daily one and returns it."""
    return _published(spark, "common_fact_monthly", build_for(spark, data_dir).common_monthly)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).weekday_profile


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).hourly_profile


def observed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.observed_periods(b.lake, b.harbor)


def weekday_profile_observed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    observed = analysis.weekdays_observed(analysis.observed_periods(b.lake, b.harbor))
    return summaries.weekday_profile(b.weekday_incidents, observed_days=observed)


def hourly_profile_observed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly profile whose average divides by each city's observed days, not fixed constants."""
    b = build_for(spark, data_dir)
    periods = analysis.observed_periods(b.lake, b.harbor)
    return summaries.hourly_profile(summaries.hourly_incidents(b.harbor_keyed, b.lake_keyed),
                                    observed_days=periods)


# ---- reports ------------------------------------------------------------------------
def cross_city_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.cross_city_ranking(b.harbor_typed, b.lake_counted, b.crime_types, b.cities)


def cross_city_true_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.cross_city_true_topk(b.harbor_typed, b.lake_counted, b.crime_types, b.cities)


def top_types_lake(spark: SparkSession, data_dir: str, min_total: int = 10000) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.top_types(b.lake_counted, b.crime_types, min_total)


def top_types_harbor(spark: SparkSession, data_dir: str, min_total: int = 1000) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.top_types(b.harbor_typed, b.crime_types, min_total)


def location_hotspots_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.location_hotspots(b.lake_counted, b.crime_types, b.locations,
                                     ["district", "ward", "community_area", "street"])


def location_hotspots_harbor(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    placed = b.harbor_typed.where(F.col("loc_id").isNotNull())
    return reports.location_hotspots(placed, b.crime_types, b.locations, ["district", "street"])


def weekday_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.weekday_detail(b.weekday_profile, b.days, b.crime_types)


def weekday_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.weekday_by_city(b.weekday_profile, b.days, "most_common_crime_percentage")


def weekday_average_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return reports.weekday_by_city(b.weekday_profile, b.days, "avg_crimes_per_day")


def hourly_detail_report(spark: SparkSession, data_dir: str, city_id: int = 1) -> DataFrame:
    return reports.hourly_detail(build_for(spark, data_dir).hourly_profile, city_id)


def hourly_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_share_by_city(build_for(spark, data_dir).hourly_profile)


def types_by_code_prefix(spark: SparkSession, data_dir: str, prefix: str = "38") -> DataFrame:
    return reports.types_by_code_prefix(build_for(spark, data_dir).yearly_states("crime_type")[-1], prefix)


def types_by_id(spark: SparkSession, data_dir: str,
                ids: Sequence[int] = (820, 476, 483)) -> DataFrame:
    return reports.types_by_id(build_for(spark, data_dir).yearly_states("crime_type")[-1], ids)


# ---- analyses -----------------------------------------------------------------------
def dedupe_loss_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.dedupe_loss(b.lake, b.lake_keyed)


def lake_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.lake_record_changes(build_for(spark, data_dir).lake_raw)


def monthly_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.monthly_counts(b.harbor_keyed, b.lake_counted, b.dates, b.crime_types)


def arrest_domestic_rates_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.arrest_domestic_rates(b.lake_counted, b.crime_types)


def shooting_incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.shooting_by_district(build_for(spark, data_dir).harbor)


def district_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_for(spark, data_dir)
    return analysis.district_weekday_hour(b.lake, b.harbor)


def update_lag_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.update_lag(build_for(spark, data_dir).lake)


def harbor_incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.harbor_rollup(build_for(spark, data_dir).harbor)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.late_arrivals(build_for(spark, data_dir).lake)


def upsert_latest_lake_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merges each yearly extract into a stored table keyed by record id; a rerun on ``root`` changes nothing."""
    from wardstone.plans import latest
    from wardstone.plans.dimensions import YEARLY_BATCHES
    store = TableStore(spark, root or scratch_dir(spark, "latest"))
    lake = build_for(spark, data_dir).lake
    for year, _ in YEARLY_BATCHES:
        latest.merge_extract(store, mem.lake_batch(lake, year), f"extract-{year}")
    return latest.flatten(store.read(latest.TABLE)).select(*latest.LATEST_COLUMNS, "versions")


def conformed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cities' incidents in one written table, each offense or record once."""
    return build_for(spark, data_dir).incidents


def weekly_crime_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns each city's weekly incidents, their change and the most common crimes."""
    return _published(spark, "weekly_crimes", incidents.weekly_analysis(build_for(spark, data_dir).incidents))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the incident counts at every level of district, month and crime."""
    return _published(spark, "dashboard_cube", incidents.dashboard_cube(build_for(spark, data_dir).incidents))


def year_over_year_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.year_over_year(build_for(spark, data_dir).incidents)


def repeat_incidents_by_code(spark: SparkSession, data_dir: str, days: int = incidents.REPEAT_DAYS) -> DataFrame:
    return incidents.repeat_incidents(build_for(spark, data_dir).incidents, days)


def location_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbor rows without a location member after the later list ``location_updates`` is loaded too."""
    from wardstone.plans import dimensions as dims
    b = build_for(spark, data_dir)
    listed = spark.read.parquet(f"{data_dir.rstrip('/')}/location_updates.parquet")
    locations = dims.merge_locations(b.yearly_states("location")[-1], mem.listed_locations(listed))
    columns = [c for c in HARBOR_STAGING_COLUMNS if c not in ("staging_id", "day")]
    columns.insert(columns.index("day_of_week"), "day")
    return analysis.unplaced_rows(b.harbor, locations).select(*columns)


# ---- whole loads -------------------------------------------------------------------
def full_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole load into a new warehouse folder; returns each table's row count."""
    from wardstone.plans.warehouse import full_load
    return full_load(spark, data_dir, scratch_dir(spark, "warehouse"))


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads once, then reruns the load over its own output; returns the second run's counts."""
    from wardstone.plans.warehouse import full_load, input_key
    root, rows = scratch_dir(spark, "warehouse"), input_key(spark, data_dir)
    full_load(spark, data_dir, root, run_key="first", rows=rows)
    return full_load(spark, data_dir, root, run_key="second", rows=rows)


def resume_interrupted_load(spark: SparkSession, data_dir: str, stop_after: int = 12) -> DataFrame:
    """Stops a load after ``stop_after`` steps, restarts it, and returns the finished counts."""
    from wardstone.plans.warehouse import LoadInterrupted, full_load
    root = scratch_dir(spark, "warehouse")
    try:
        full_load(spark, data_dir, root, run_key="resumable", stop_after=stop_after)
    except LoadInterrupted:
        pass
    return full_load(spark, data_dir, root, run_key="resumable")


def yearly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the 2023 batch, then the 2024 batch; row counts after each load."""
    from wardstone.plans.warehouse import yearly_loads
    return yearly_loads(spark, data_dir, scratch_dir(spark, "warehouse"))


def export_staging_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes both staging sets as headed CSV hand-off files; returns the lake export read back."""
    from wardstone.sources.csv_io import export_csv
    b = build_for(spark, data_dir)
    store = TableStore(spark, root or scratch_dir(spark, "exports"))
    # The rows go straight into the text files, without a staged copy beside them.
    export_csv(store, "harbor_staging_csv", staging.numbered_harbor(b.harbor_raw).select(*HARBOR_STAGING_COLUMNS))
    return export_csv(store, "lake_staging_csv", staging.numbered_lake(b.lake_raw).select(*LAKE_STAGING_COLUMNS))


# ---- estimates ---------------------------------------------------------------------
def approx_distinct_locations_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardstone.plans.approx import distinct_locations_per_type
    b = build_for(spark, data_dir)
    return distinct_locations_per_type(b.lake, b.harbor)


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardstone.plans.approx import daily_count_quantiles
    b = build_for(spark, data_dir)
    return daily_count_quantiles(b.lake, b.harbor)


# ---- streams -------------------------------------------------------------------------
def _pattern(data_dir: str, table: str) -> str:
    """Glob of the arriving extract files of ``table`` (``<table>*.parquet``)."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def stream_stage_lake_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stages lake extracts as they arrive; a rerun on the same root continues where it stopped."""
    from wardstone.streaming.streams import stream_stage_lake
    return stream_stage_lake(spark, _pattern(data_dir, "lake_reports"), root or scratch_dir(spark, "stream"))


def stream_latest_lake_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from wardstone.streaming.streams import stream_latest_lake
    return stream_latest_lake(spark, _pattern(data_dir, "lake_reports"), root or scratch_dir(spark, "stream"))


def stream_hourly_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from wardstone.streaming import streams
    return streams.stream_hourly_counts(spark, _pattern(data_dir, "harbor_reports"),
                                        _pattern(data_dir, "lake_reports"), root or scratch_dir(spark, "stream"))


def stream_daily_type_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from wardstone.streaming import streams
    return streams.stream_daily_type_counts(spark, _pattern(data_dir, "harbor_reports"),
                                            _pattern(data_dir, "lake_reports"),
                                            root or scratch_dir(spark, "stream"))


def stream_quarantine_bad_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from wardstone.streaming import streams
    return streams.stream_quarantine(spark, _pattern(data_dir, "harbor_reports"),
                                     _pattern(data_dir, "lake_reports"), root or scratch_dir(spark, "stream"))


# ---- patterns -----------------------------------------------------------------------
def incident_types_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident under the name that its crime had in its city and year."""
    b = build_for(spark, data_dir)
    return _published(spark, "types_in_force", patterns.types_in_force(b.incidents, b.lake, b.harbor))


def crime_hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of the map where incidents crowd, across street and district borders."""
    b = build_for(spark, data_dir)
    return patterns.hotspot_areas(patterns.incident_positions(b.harbor_raw, b.lake_raw))


def street_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbor street spellings that are probably variants or typing errors of another one."""
    return patterns.street_corrections(incidents.harbor_incidents(build_for(spark, data_dir).harbor_raw))


def unusual_crime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's incidents of each crime, and whether they stand out from the weekday's usual level."""
    return patterns.unusual_days(build_for(spark, data_dir).incidents)


def offenses_reported_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenses that occur together in one harbor incident."""
    return patterns.offenses_together(build_for(spark, data_dir).harbor_raw)


def compare_offense_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cities month by month, over groups of offenses that both have."""
    return _published(spark, "offense_groups", patterns.compare_offense_groups(build_for(spark, data_dir).incidents))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and oddly formatted values in every column of both raw feeds."""
    lake, harbor = (patterns.profile_columns(spark.read.parquet(table_path(data_dir, t)), t) for t in (LAKE_TABLE, HARBOR_TABLE))
    return _published(spark, "feed_profile", lake.unionByName(harbor))


def forecast_district_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's expected daily incidents for four weeks, and a trial of the method on the last four."""
    return _published(spark, "forecast", patterns.forecast_districts(build_for(spark, data_dir).incidents))
