"""The comparative reports.

Reports aggregate first and rank afterwards, so every window or sort runs
over one row per description, location or weekday - never over incidents.
Top-k cuts use ``orderBy(...).limit(k)``, which Spark plans as a distributed
take-ordered, with explicit tie-breaks so the result is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstone.functions.expressions import WEEKDAYS, concat_label, ratio_half_up, weekday_number
from wardstone.plans.summaries import HARBOR_CITY, LAKE_CITY


def _descriptions(crime_types: DataFrame) -> DataFrame:
    return crime_types.select("crime_type_id", "crime_description")


def top_types(incidents: DataFrame, crime_types: DataFrame, min_total: int, k: int = 10) -> DataFrame:
    """Leading descriptions with share (0-100, two places) and rank.

    Rank and share are computed over all descriptions before the strict
    ``> min_total`` threshold; then the ``k`` best ranks are kept, ties at
    the cut going to the smaller description.
    """
    totals = (incidents.join(_descriptions(crime_types), "crime_type_id")
              .groupBy(F.col("crime_description").alias("crime_type"))
              .agg(F.count(F.lit(1)).alias("total_crime_count")))
    # One row per description (a bounded vocabulary): the rank and the grand
    # total share one single-partition window.
    ranked = (totals.withColumn("_grand", F.sum("total_crime_count").over(Window.partitionBy()))
              .withColumn("crime_rank", F.rank().over(Window.orderBy(F.desc("total_crime_count"))).cast("int"))
              .withColumn("percentage_contribution",
                          ratio_half_up(F.col("total_crime_count"), F.col("_grand"), 2, factor=100)))
    return (ranked.where(F.col("total_crime_count") > F.lit(min_total))
            .orderBy("crime_rank", "crime_type").limit(k)
            .select("crime_type", F.col("total_crime_count").cast("long"), "percentage_contribution",
                    "crime_rank"))


def location_hotspots(incidents: DataFrame, crime_types: DataFrame, locations: DataFrame,
                      label_cols: Sequence[str], k: int = 10) -> DataFrame:
    """Busiest locations with their most common description.

    ``label_cols`` are joined with '_' into the location label.  Ties on the
    most common description go to the smaller text; ties at the cut go to the
    smaller label, then the smaller loc_id.
    """
    per_type = (incidents.join(_descriptions(crime_types), "crime_type_id")
                .groupBy("loc_id", "crime_description").agg(F.count(F.lit(1)).alias("_n")))
    best_first = Window.partitionBy("loc_id").orderBy(F.desc("_n"), F.asc("crime_description"))
    per_loc = (per_type.withColumn("total_crimes", F.sum("_n").over(Window.partitionBy("loc_id")))
               .withColumn("_rn", F.row_number().over(best_first))
               .where(F.col("_rn") == 1)
               .select("loc_id", F.col("crime_description").alias("most_common_crime_type"),
                       F.col("total_crimes").cast("long")))
    label = concat_label(*[F.col(c) for c in label_cols], sep="_").alias("location")
    return (per_loc.join(locations, "loc_id")
            .select("loc_id", *label_cols, label, "most_common_crime_type", "total_crimes")
            .orderBy(F.desc("total_crimes"), "location", "loc_id").limit(k))


def _type_counts(incidents: DataFrame, name: str) -> DataFrame:
    return incidents.groupBy("crime_type_id").agg(F.count(F.lit(1)).alias(name))


def cross_city_ranking(harbor: DataFrame, lake: DataFrame, crime_types: DataFrame,
                       cities: DataFrame, k: int = 5) -> DataFrame:
    """Joins each type member to both incident facts at once, as the warehouse's ranking defines.

    Joining one member to both facts multiplies the rows: a member with h
    harbor and l lake rows contributes h x l to both totals.  The products are
    computed from per-type counts instead of materialising the pairs.
    """
    h = _type_counts(harbor, "_h")
    lk = _type_counts(lake, "_l")
    per_type = (crime_types.select("crime_type_id", "crime_description")
                .join(h, "crime_type_id", "left").join(lk, "crime_type_id", "left")
                .fillna(0, subset=["_h", "_l"]))
    both = F.col("_h") * F.col("_l")
    harbor_rows = (per_type.where(F.col("_h") > 0).groupBy("crime_description").agg(
        F.sum(F.col("_h") * F.greatest(F.col("_l"), F.lit(1))).alias("total_harbor"),
        F.sum(F.when(F.col("_l") > 0, both)).alias("total_lake"))
        .withColumn("city_id", F.lit(HARBOR_CITY)))
    lake_rows = (per_type.where(F.col("_l") > 0).groupBy("crime_description").agg(
        F.sum(F.when(F.col("_h") > 0, both)).alias("total_harbor"),
        F.sum(F.col("_l") * F.greatest(F.col("_h"), F.lit(1))).alias("total_lake"))
        .withColumn("city_id", F.lit(LAKE_CITY)))
    rows = (harbor_rows.unionByName(lake_rows)
            .join(cities.select("city_id", "current_name"), "city_id"))
    in_city = Window.partitionBy("current_name")
    ranked = (rows
              .withColumn("harbor_rank", F.rank().over(in_city.orderBy(F.desc_nulls_last("total_harbor"))))
              .withColumn("lake_rank", F.rank().over(in_city.orderBy(F.desc_nulls_last("total_lake")))))
    return (ranked.where((F.col("harbor_rank") <= k) | (F.col("lake_rank") <= k))
            .select("crime_description", "current_name",
                    F.col("total_harbor").cast("long"), F.col("total_lake").cast("long"),
                    F.col("harbor_rank").cast("int"), F.col("lake_rank").cast("int"))
            .orderBy("current_name", "harbor_rank", "lake_rank", "crime_description"))


def cross_city_true_topk(harbor: DataFrame, lake: DataFrame, crime_types: DataFrame,
                         cities: DataFrame, k: int = 5) -> DataFrame:
    """Per city, its k leading descriptions counted once, with the other city's count."""
    desc = _descriptions(crime_types)
    h = harbor.join(desc, "crime_type_id").groupBy("crime_description").agg(F.count(F.lit(1)).alias("_h"))
    lk = lake.join(desc, "crime_type_id").groupBy("crime_description").agg(F.count(F.lit(1)).alias("_l"))
    both = h.join(lk, "crime_description", "full").fillna(0, subset=["_h", "_l"])
    rows = (both.where(F.col("_h") > 0).select(F.lit(HARBOR_CITY).alias("city_id"), "crime_description",
                                               F.col("_h").alias("city_total"), F.col("_l").alias("other_total"))
            .unionByName(both.where(F.col("_l") > 0).select(
                F.lit(LAKE_CITY).alias("city_id"), "crime_description",
                F.col("_l").alias("city_total"), F.col("_h").alias("other_total"))))
    ranked = rows.withColumn("city_rank", F.rank().over(
        Window.partitionBy("city_id").orderBy(F.desc("city_total"))))
    return (ranked.where(F.col("city_rank") <= k)
            .join(cities.select("city_id", "current_name"), "city_id")
            .select("current_name", "crime_description", F.col("city_total").cast("long"),
                    F.col("other_total").cast("long"), F.col("city_rank").cast("int"))
            .orderBy("current_name", "city_rank", "crime_description"))


def weekday_detail(profile: DataFrame, days: DataFrame, crime_types: DataFrame) -> DataFrame:
    """The weekday profile with the weekday name and the top type's description."""
    return (profile.join(F.broadcast(days), "day_id", "left")
            .join(_descriptions(crime_types).withColumnRenamed("crime_type_id", "most_common_crime_type"),
                  "most_common_crime_type", "left")
            .select(*profile.columns, "day_of_week", "crime_description"))


def _side_by_side(rows: DataFrame, group: str, value: str) -> DataFrame:
    return rows.groupBy(group).agg(
        F.max(F.when(F.col("city_id") == HARBOR_CITY, F.col(value))).alias("harbor"),
        F.max(F.when(F.col("city_id") == LAKE_CITY, F.col(value))).alias("lake"))


def weekday_by_city(profile: DataFrame, days: DataFrame, value: str) -> DataFrame:
    """One row per weekday present, both cities' ``value`` side by side, Monday first."""
    named = profile.join(F.broadcast(days), "day_id")
    pivot = _side_by_side(named, "day_of_week", value)
    order = F.coalesce(weekday_number(F.col("day_of_week")), F.lit(len(WEEKDAYS) + 1))
    return pivot.orderBy(order, "day_of_week").select("day_of_week", "harbor", "lake")


def hourly_share_by_city(profile: DataFrame) -> DataFrame:
    """Top-type share per time_id (labelled ``hour``; midnight shows as 1)."""
    pivot = _side_by_side(profile, "time_id", "common_crime_percentage")
    return pivot.select(F.col("time_id").cast("int").alias("hour"), "harbor", "lake").orderBy("hour")


def hourly_detail(profile: DataFrame, city_id: int = HARBOR_CITY) -> DataFrame:
    return profile.where(F.col("city_id") == F.lit(city_id)).orderBy("time_id", "most_common_crime")


def types_by_code_prefix(crime_types: DataFrame, prefix: str = "38") -> DataFrame:
    return (crime_types.where(F.col("crime_code").startswith(prefix))
            .orderBy("crime_code", "effective_date", "crime_type_id"))


def types_by_id(crime_types: DataFrame, ids: Sequence[int] = (820, 476, 483)) -> DataFrame:
    return crime_types.where(F.col("crime_type_id").isin(list(ids))).orderBy("crime_type_id")
