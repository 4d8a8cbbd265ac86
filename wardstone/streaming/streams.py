"""Structured Streaming versions of staging, upserts, counts and quarantine.

Each stream reads arriving Parquet extract files and hands every micro-batch
to ``foreachBatch``.  A batch's output is written to a fresh folder and then
committed with a marker that is named for the batch id (see
:class:`wardstone.sources.store.TableStore`); a batch replayed after a crash
finds its marker and writes nothing, and a batch that failed halfway left no
marker, so its partial folder is never read.  Together with the query's
checkpoint this gives exactly-once results across stops and restarts.

Counts keep no watermark: late rows, even months late, update their window,
and the state holds one small row per (city, window), which grows with the
covered time span, not with the data volume.  The latest-record upsert keeps
one state row per record id in the state store and emits only changed ids.
From time to time these changes are merged, so that reading the result does not
go through all batches since the stream began.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstone.operators.numbering import number_by_position
from wardstone.plans import analysis, latest, staging
from wardstone.plans.summaries import HARBOR_CITY, LAKE_CITY
from wardstone.sources.feeds import HARBOR_SCHEMA, LAKE_SCHEMA, SOURCE_FILE, SOURCE_ROW
from wardstone.sources.store import TableStore

# Bits left for row numbers inside one micro-batch of a streamed staging id.
BATCH_SHIFT = 40
# Batches of changes that are read one by one before they are merged into one table.
MERGE_AFTER = 20


def read_stream(spark: SparkSession, pattern: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Arriving Parquet files matching ``pattern``, with each row's file position."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
            .withColumns({SOURCE_FILE: F.col("_metadata.file_path"), SOURCE_ROW: F.col("_metadata.row_index")}))


def run_until_caught_up(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Processes everything available now, then stops; rerunning continues after it."""
    query = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


def _append_once(store: TableStore, name: str, batch_id: int, df: DataFrame) -> None:
    store.publish_version(name, batch_id + 1, df)


def read_appended(store: TableStore, name: str, schema) -> DataFrame:
    paths = store.committed_paths(name)
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*paths)


def _stage_lake_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    start = F.lit(batch_id).cast("long") * F.lit(1 << BATCH_SHIFT)
    return number_by_position(staging.lake_values(batch), ["file_year", SOURCE_FILE], SOURCE_ROW,
                              "staging_id", start=start)


def _stage_harbor_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    start = F.lit(batch_id).cast("long") * F.lit(1 << BATCH_SHIFT)
    return number_by_position(staging.harbor_values(batch), [SOURCE_FILE], SOURCE_ROW, "staging_id",
                              start=start)


def stream_stage_lake(spark: SparkSession, pattern: str, root: str) -> DataFrame:
    """Stages arriving lake extracts into an append-only table; returns the table."""
    store = TableStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_once(store, "lake_staging", batch_id,
                     _stage_lake_batch(batch, batch_id).select(*staging.LAKE_STAGING_COLUMNS))

    run_until_caught_up(read_stream(spark, pattern, LAKE_SCHEMA), f"{root}/_checkpoint", handle)
    paths = store.committed_paths("lake_staging")
    return spark.read.parquet(*paths).select(*staging.LAKE_STAGING_COLUMNS)


def stream_latest_lake(spark: SparkSession, pattern: str, root: str) -> DataFrame:
    """Merges each arriving lake row by id into a table of latest versions.

    The merge is a streaming aggregation keyed by id (``max`` over the
    ranked struct, ``sum`` of versions), so the state store holds one row per
    id and each micro-batch emits only the ids it changed.
    """
    arrived = latest.version_rows(staging.lake_values(read_stream(spark, pattern, LAKE_SCHEMA)))
    merged = latest.merge_versions(arrived)
    final = _running_aggregate(spark, merged, ["id"], ["versions", "_best"], root)
    return latest.flatten(final).select(*latest.LATEST_COLUMNS, "versions")


def _occurrences(spark: SparkSession, harbor_pattern: str, lake_pattern: str) -> DataFrame:
    harbor = staging.harbor_values(read_stream(spark, harbor_pattern, HARBOR_SCHEMA)).select(
        F.lit(HARBOR_CITY).alias("city_id"), F.col("occurred_on_date").alias("occurred"),
        F.col("offense_description").alias("crime_description"))
    lake = staging.lake_values(read_stream(spark, lake_pattern, LAKE_SCHEMA)).select(
        F.lit(LAKE_CITY).alias("city_id"), F.col("date").alias("occurred"), "crime_description")
    return harbor.unionByName(lake).where(F.col("occurred").isNotNull())


def _running_aggregate(spark: SparkSession, aggregated: DataFrame, keys: list[str], values: list[str],
                       root: str) -> DataFrame:
    """Runs an updating streaming aggregate; each key's final value is its latest update.

    Every micro-batch appends the rows it changed, tagged with the batch id;
    reading takes, per key, the values of the last batch that touched it.
    """
    store = TableStore(spark, root)
    schema = T.StructType([*aggregated.schema.fields, T.StructField("_batch", T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_once(store, "updates", batch_id, batch.withColumn("_batch", F.lit(batch_id).cast("long")))

    def latest_of(updates: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*values, "_batch"), "_batch").alias("_last")
        return updates.groupBy(*keys).agg(last).select(*keys, "_last.*").select(schema.fieldNames())

    run_until_caught_up(aggregated, f"{root}/_checkpoint", handle, output_mode="update")
    merged = max(store.versions("merged"), default=0)  # numbered like the last batch in it
    paths = store.committed_paths("merged", merged - 1) + store.committed_paths("updates", merged)
    if not paths:
        return spark.createDataFrame([], schema).drop("_batch")
    found = latest_of(spark.read.schema(schema).parquet(*paths))
    if len(paths) > MERGE_AFTER:
        merged = store.versions("updates")[-1]
        store.publish_version("merged", merged, found)
        found = spark.read.schema(schema).parquet(*store.committed_paths("merged", merged - 1))
    return found.drop("_batch")


def _running_counts(spark: SparkSession, counts: DataFrame, keys: list[str], root: str) -> DataFrame:
    return _running_aggregate(spark, counts, keys, ["incidents"], root)


def stream_hourly_counts(spark: SparkSession, harbor_pattern: str, lake_pattern: str, root: str) -> DataFrame:
    occ = _occurrences(spark, harbor_pattern, lake_pattern)
    counts = (occ.groupBy("city_id", F.window("occurred", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("incidents"))
              .select("city_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "incidents"))
    return _running_counts(spark, counts, ["city_id", "window_start", "window_end"], root)


def stream_daily_type_counts(spark: SparkSession, harbor_pattern: str, lake_pattern: str,
                             root: str) -> DataFrame:
    occ = _occurrences(spark, harbor_pattern, lake_pattern)
    counts = (occ.groupBy("city_id", F.to_date("occurred").alias("occurrence_date"), "crime_description")
              .agg(F.count(F.lit(1)).alias("incidents")))
    return _running_counts(spark, counts, ["city_id", "occurrence_date", "crime_description"], root)


QUARANTINE_SCHEMA = "feed string, row_id bigint, source_position bigint, rule string, column_name string"


def stream_quarantine(spark: SparkSession, harbor_pattern: str, lake_pattern: str, root: str) -> DataFrame:
    """Routes rows breaking a staging rule to a quarantine table; clean rows go on to staging."""
    store = TableStore(spark, root)

    def route(staged: DataFrame, batch_id: int, feed: str, rules, columns) -> None:
        staged = staged.persist()
        bad = rules(staged)
        _append_once(store, f"quarantine_{feed}", batch_id, bad)
        flagged = bad.select(F.col("source_position").alias("staging_id")).distinct()
        _append_once(store, f"{feed}_clean", batch_id,
                     staged.join(flagged, "staging_id", "left_anti").select(*columns))
        staged.unpersist()

    def lake_batch(batch: DataFrame, batch_id: int) -> None:
        route(_stage_lake_batch(batch, batch_id), batch_id, "lake", analysis.quarantine_lake,
              staging.LAKE_STAGING_COLUMNS)

    def harbor_batch(batch: DataFrame, batch_id: int) -> None:
        route(_stage_harbor_batch(batch, batch_id), batch_id, "harbor", analysis.quarantine_harbor,
              staging.HARBOR_STAGING_COLUMNS)

    run_until_caught_up(read_stream(spark, lake_pattern, LAKE_SCHEMA), f"{root}/_checkpoint_lake", lake_batch)
    run_until_caught_up(read_stream(spark, harbor_pattern, HARBOR_SCHEMA), f"{root}/_checkpoint_harbor",
                        harbor_batch)
    schema = T.StructType.fromDDL(QUARANTINE_SCHEMA)
    return read_appended(store, "quarantine_lake", schema).unionByName(
        read_appended(store, "quarantine_harbor", schema))
