"""Sketch-based estimates that stay cheap at any scale.

Distinct locations use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so a 5% error bound is five standard deviations
away.  Daily-count quantiles use ``percentile_approx`` over the per-day counts
(one row per city and date) with an accuracy of 10,000, i.e. a rank error of
at most 0.01% of the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.functions.expressions import blank_if_null
from wardstone.plans.summaries import HARBOR_CITY, LAKE_CITY


def distinct_locations_per_type(lake: DataFrame, harbor: DataFrame, rsd: float = 0.01) -> DataFrame:
    harbor_rows = harbor.select(
        F.lit(HARBOR_CITY).alias("city_id"), F.col("offense_description").alias("crime_description"),
        F.struct(blank_if_null(F.col("district")).alias("d"), blank_if_null(F.col("street")).alias("s"))
        .alias("loc"))
    lake_rows = lake.select(
        F.lit(LAKE_CITY).alias("city_id"), "crime_description",
        F.struct(blank_if_null(F.col("district")).alias("d"), blank_if_null(F.col("block")).alias("s"),
                 F.col("ward").alias("w"), F.col("community_area").alias("a")).alias("loc"))
    loc_hash = F.xxhash64(F.to_json(F.col("loc")))
    both = harbor_rows.select("city_id", "crime_description", loc_hash.alias("h")).unionByName(
        lake_rows.select("city_id", "crime_description", loc_hash.alias("h")))
    return (both.groupBy("city_id", "crime_description")
            .agg(F.approx_count_distinct("h", rsd).cast("double").alias("distinct_locations")))


def daily_count_quantiles(lake: DataFrame, harbor: DataFrame, accuracy: int = 10000) -> DataFrame:
    days = (harbor.select(F.lit(HARBOR_CITY).alias("city_id"), F.to_date("occurred_on_date").alias("d"))
            .unionByName(lake.select(F.lit(LAKE_CITY).alias("city_id"), F.to_date("date").alias("d")))
            .where(F.col("d").isNotNull())
            .groupBy("city_id", "d").agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (days.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select(F.col("city_id").cast("int"), "days", F.col("_q")[0].cast("double").alias("p50_daily"),
                    F.col("_q")[1].cast("double").alias("p90_daily")))
