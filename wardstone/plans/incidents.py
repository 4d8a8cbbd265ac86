"""Both cities' incidents in one layout, and the analyses built on them.

Every analysis groups first and works on the counts, so a hot street, crime or
week aggregates before it is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstone.functions.expressions import blank_if_null, parse_iso_clock, ratio_half_up
from wardstone.plans.latest import latest_records
from wardstone.plans.summaries import HARBOR_CITY, LAKE_CITY
from wardstone.session import write_and_read
from wardstone.sources.feeds import HARBOR_SCHEMA

REPEAT_DAYS = 14


def harbor_incidents(harbor_raw: DataFrame) -> DataFrame:
    """One row per harbor offense, in the layout of both cities' incidents.

    Rows that differ only in ``_id`` are exported copies of one offense, which keeps its lowest id.
    """
    values = [name for name in HARBOR_SCHEMA.fieldNames() if name != "_id"]
    offenses = harbor_raw.groupBy(*values).agg(F.min("_id").alias("source_id"))
    return offenses.select(
        F.lit(HARBOR_CITY).alias("city_id"), "source_id", F.col("incident_number").alias("case_number"),
        parse_iso_clock(F.col("occurred_on_date")).alias("occurred_at"), F.col("offense_code").alias("crime_code"),
        F.col("offense_description").alias("crime_description"), "district", "street")


def conformed_incidents(harbor_raw: DataFrame, lake: DataFrame) -> DataFrame:
    """One row per harbor offense and per lake record, in a common layout.

    A lake record counts in its latest version.  Rows whose occurrence does
    not parse stay, with a NULL time.
    """
    records = latest_records(lake).select(
        F.lit(LAKE_CITY).alias("city_id"), F.col("id").alias("source_id"), "case_number",
        F.col("date").alias("occurred_at"), F.col("iucr").alias("crime_code"), "crime_description", "district",
        F.col("block").alias("street"))
    return harbor_incidents(harbor_raw).unionByName(records)


def weekly_analysis(incidents: DataFrame) -> DataFrame:
    """Incidents per city and week (Monday to Sunday), the change from the week before, and all top crimes."""
    counts = write_and_read(
        incidents.where("occurred_at IS NOT NULL AND crime_description IS NOT NULL")
        .groupBy("city_id", F.trunc(F.to_date("occurred_at"), "week").alias("week_start"), "crime_description")
        .agg(F.count(F.lit(1)).alias("n")), "weekly-counts")
    weeks = counts.groupBy("city_id", "week_start").agg(F.sum("n").alias("incidents"), F.max("n").alias("most"))
    in_order = Window.partitionBy("city_id").orderBy("week_start")  # one row a week
    follows = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    before = F.when(follows, F.lag("incidents").over(in_order)).otherwise(0)
    weeks = weeks.withColumn("change", F.col("incidents") - before)
    return (counts.join(weeks, ["city_id", "week_start"]).where("n = most")
            .select("city_id", "week_start", "incidents", "change",
                    F.col("crime_description").alias("most_common_crime"), F.col("n").alias("most_common_count"),
                    ratio_half_up(F.col("n"), F.col("incidents"), 5).alias("most_common_share")))


def dashboard_cube(incidents: DataFrame) -> DataFrame:
    """Incidents and active days of each city at every level of district, month and crime.

    NULL means "all".  The days of a month are kept as bits, which merge at
    any level; a level without months adds up its months' days.
    """
    day = F.expr("shiftleft(1L, dayofmonth(occurred_at))")
    cells = (incidents.where("occurred_at IS NOT NULL")
             .select("city_id", blank_if_null(F.col("district")).alias("district"),
                     F.trunc(F.to_date("occurred_at"), "month").alias("month"),
                     blank_if_null(F.col("crime_description")).alias("crime_description"), day.alias("days"))
             .groupBy("city_id", "month", "district", "crime_description")
             .agg(F.count(F.lit(1)).alias("incidents"), F.bit_or("days").alias("days")))
    always = ["city_id", "month"]
    levels = [always, [*always, "district"], [*always, "crime_description"], [*always, "district", "crime_description"]]
    monthly = write_and_read(
        cells.groupingSets([[F.col(c) for c in level] for level in levels], *always, "district", "crime_description")
        .agg(F.sum("incidents").alias("incidents"), F.bit_count(F.bit_or("days")).cast("long").alias("active_days")),
        "monthly-cube")
    whole = (monthly.groupBy("city_id", "district", "crime_description")
             .agg(F.sum("incidents").alias("incidents"), F.sum("active_days").alias("active_days"))
             .withColumn("month", F.lit(None).cast("date")))
    return monthly.unionByName(whole).select("city_id", "district", "month", "crime_description", "incidents",
                                             "active_days")


def year_over_year(incidents: DataFrame, year: int = 2024) -> DataFrame:
    """Each code's incidents in ``year`` and the year before, up to the day that the city's data reach in ``year``."""
    day = F.month("occurred_at") * 100 + F.dayofmonth("occurred_at")
    daily = write_and_read(
        incidents.where(F.year("occurred_at").isin(year - 1, year))
        .groupBy("city_id", "crime_code", "crime_description", F.year("occurred_at").alias("year"), day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n")), "daily-counts")
    reach = daily.where(F.col("year") == year).groupBy("city_id").agg(F.max("day").alias("last_day"))

    def counted(of: int) -> Column:
        return F.sum(F.when(F.col("year") == of, F.col("n")).otherwise(0))

    old, new = f"incidents_{year - 1}", f"incidents_{year}"
    described = (daily.join(reach, "city_id").where("day <= last_day")
                 .groupBy("city_id", "crime_code", "crime_description")
                 .agg(counted(year - 1).alias(old), counted(year).alias(new)))
    usual = F.when(F.col("crime_description").isNotNull(),
                   F.struct((-F.col(old) - F.col(new)).alias("rank"), "crime_description"))
    codes = (described.groupBy("city_id", "crime_code")
             .agg(F.min(usual)["crime_description"].alias("crime_description"),
                  F.sum(old).alias(old), F.sum(new).alias(new))
             .withColumn("change", F.col(new) - F.col(old)))
    size = ratio_half_up(F.abs("change"), F.col(old), 2, factor=100)
    return codes.withColumn("change_percent", F.when(F.col("change") < 0, -size).otherwise(size).cast("decimal(10,2)"))


def repeat_incidents(incidents: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """How many incidents follow another case of the same crime at the same place within ``days`` days.

    No pairs are built.  Time is cut into blocks of ``days`` days, and each row
    also goes to the next block, moved by one block.  There, the other cases
    within reach are the block's own earlier rows and the moved rows that are
    not yet out of date; both are running minima and maxima of case numbers.
    A busy place is thus spread over its blocks.
    """
    length = days * 86400
    key = ["city_id", "district", "street", "crime_code"]
    second = (F.datediff(F.to_date("occurred_at"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
              + F.hour("occurred_at") * 3600 + F.minute("occurred_at") * 60 + F.second("occurred_at"))
    rows = (incidents.dropna(subset=["occurred_at", *key])
            .groupBy(*key, blank_if_null(F.col("case_number")).alias("case"), second.alias("at"))
            .agg(F.count(F.lit(1)).alias("n")))
    block = F.col("at") - F.pmod("at", F.lit(length))
    spread = rows.select(*key, "case", "n", F.inline(F.array(
        F.struct(block.alias("block"), F.col("at").alias("at"), F.lit(True).alias("own")),
        F.struct((block + length).alias("block"), (F.col("at") + length).alias("at"), F.lit(False).alias("own")))))
    in_block = Window.partitionBy(*key, "block")
    earlier = in_block.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    in_reach = in_block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, moved = F.when(F.col("own"), F.col("case")), F.when(~F.col("own"), F.col("case"))
    others = [F.min(own).over(earlier), F.max(own).over(earlier), F.min(moved).over(in_reach),
              F.max(moved).over(in_reach)]
    repeat = reduce(or_, [F.coalesce(other != F.col("case"), F.lit(False)) for other in others])
    return (spread.withColumn("repeat", repeat).where("own").groupBy("city_id", "crime_code")
            .agg(F.sum("n").alias("incidents"), F.sum(F.when(F.col("repeat"), F.col("n")).otherwise(0)).alias("repeats"))
            .withColumn("repeat_share", ratio_half_up(F.col("repeats"), F.col("incidents"), 5)))


# DuckDB statements of the analyses over a table ``incidents`` in the common layout.
WEEKLY_ANALYSIS_SQL = """
WITH c AS (SELECT city_id, CAST(date_trunc('week', occurred_at) AS DATE) AS week_start, crime_description, count(*) AS n
           FROM incidents WHERE occurred_at IS NOT NULL AND crime_description IS NOT NULL GROUP BY ALL),
     w AS (SELECT city_id, week_start, sum(n) AS incidents, max(n) AS most FROM c GROUP BY ALL)
SELECT c.city_id, c.week_start, CAST(w.incidents AS BIGINT), CAST(w.incidents - coalesce(p.incidents, 0) AS BIGINT),
       c.crime_description, c.n
FROM c JOIN w ON c.city_id = w.city_id AND c.week_start = w.week_start AND c.n = w.most
LEFT JOIN w p ON p.city_id = w.city_id AND p.week_start = w.week_start - 7
"""

DASHBOARD_CUBE_SQL = """
WITH i AS (SELECT city_id, coalesce(district, '') AS district, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
                  coalesce(crime_description, '') AS crime, CAST(occurred_at AS DATE) AS day
           FROM incidents WHERE occurred_at IS NOT NULL)
SELECT city_id, district, month, crime, count(*), count(DISTINCT day) FROM i GROUP BY city_id, CUBE (district, month, crime)
"""

YEAR_OVER_YEAR_SQL = """
WITH i AS (SELECT *, year(occurred_at) AS y, month(occurred_at) * 100 + day(occurred_at) AS d FROM incidents),
     r AS (SELECT city_id, max(d) AS last_day FROM i WHERE y = 2024 GROUP BY city_id),
     k AS (SELECT i.* FROM i JOIN r USING (city_id) WHERE y IN (2023, 2024) AND d <= last_day),
     n AS (SELECT city_id, crime_code, crime_description, count(*) AS n FROM k WHERE crime_description IS NOT NULL
           GROUP BY ALL),
     t AS (SELECT *, row_number() OVER (PARTITION BY city_id, crime_code ORDER BY n DESC, crime_description) AS place
           FROM n)
SELECT k.city_id, k.crime_code, any_value(t.crime_description), count(*) FILTER (y = 2023), count(*) FILTER (y = 2024)
FROM k LEFT JOIN t ON t.city_id = k.city_id AND t.crime_code IS NOT DISTINCT FROM k.crime_code AND t.place = 1
GROUP BY k.city_id, k.crime_code
"""

REPEAT_INCIDENTS_SQL = """
WITH i AS (SELECT * FROM incidents WHERE occurred_at IS NOT NULL AND district IS NOT NULL AND street IS NOT NULL
           AND crime_code IS NOT NULL),
     r AS (SELECT i.city_id, i.crime_code, EXISTS (
             SELECT 1 FROM i e WHERE e.city_id = i.city_id AND e.district = i.district AND e.street = i.street
             AND e.crime_code = i.crime_code AND e.case_number <> i.case_number
             AND e.occurred_at < i.occurred_at AND e.occurred_at >= i.occurred_at - INTERVAL 14 DAY) AS repeated
           FROM i)
SELECT city_id, crime_code, count(*), count(*) FILTER (repeated) FROM r GROUP BY city_id, crime_code
"""
