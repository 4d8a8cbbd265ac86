"""Patterns in both cities' incidents: names over time, places, spellings, days and offenses that stand out.

Each analysis groups incidents first.  What follows works on tables that are
bounded by a vocabulary or a map: codes, streets, days or cells.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstone.functions.expressions import concat_label, parse_us_clock, ratio_half_up
from wardstone.plans import members
from wardstone.plans.summaries import HARBOR_CITY, LAKE_CITY
from wardstone.session import write_and_read
from wardstone.sources.feeds import HARBOR_SCHEMA, SOURCE_FILE, SOURCE_ROW

_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


# ---- crime names ------------------------------------------------------------------
def types_in_force(incidents: DataFrame, lake: DataFrame, harbor: DataFrame, years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Every incident with the name that its city used for the code in that year.

    Names are those extracted from each yearly batch.  A code that one batch
    lacks keeps its name from the other one.
    """
    old, new = (members.extract_crime_types(members.lake_batch(lake, y), members.harbor_batch(harbor, y))
                .withColumn("year", F.lit(y)) for y in years)
    city = F.when(F.col("feed") == "harbor", HARBOR_CITY).otherwise(LAKE_CITY)

    def name(year: int) -> Column:  # in a struct, since a name may be NULL where there is one
        return F.max(F.when(F.col("year") == year, F.struct("crime_description")))

    names = old.unionByName(new).groupBy(city.alias("city_id"), "crime_code").agg(*[name(y).alias(f"in_{y}") for y in years])
    names = write_and_read(names, "names")
    first, last = (F.col(f"in_{y}") for y in years)
    in_force = F.when(F.year("occurred_at") <= years[0], F.coalesce(first, last)).when(
        F.col("occurred_at").isNotNull(), F.coalesce(last, first))
    return incidents.join(names, ["city_id", "crime_code"], "left").select(
        "city_id", "source_id", "crime_code", F.col("crime_description").alias("recorded_name"),
        in_force["crime_description"].alias("name_in_force"))


# ---- hotspot areas ------------------------------------------------------------------
def incident_positions(harbor_raw: DataFrame, lake_raw: DataFrame) -> DataFrame:
    """City, latitude, longitude and crime of each offense and of each lake record's latest version."""
    offenses = harbor_raw.select([c for c in HARBOR_SCHEMA.fieldNames() if c != "_id"]).distinct()
    harbor = offenses.where("NOT (lat = -1 AND long = -1)").select(
        F.lit(HARBOR_CITY).alias("city_id"), "lat", F.col("long").alias("lon"), F.col("offense_description").alias("crime"))
    updated = parse_us_clock(F.col("updated_on"))
    newest = F.struct(updated.isNotNull().alias("known"), updated.alias("updated"), "file_year", SOURCE_FILE, SOURCE_ROW)
    what = F.struct(F.lit(LAKE_CITY).alias("city_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                    concat_label(F.col("primary_type"), F.col("description"), sep=": ").alias("crime"))
    lake = lake_raw.groupBy("id").agg(F.max_by(what, newest).alias("last")).select("last.*")
    return harbor.unionByName(lake).where("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")


def hotspot_areas(positions: DataFrame, size: str = "0.005", times: int = 5) -> DataFrame:
    """Areas of touching cells that hold at least ``times`` the mean incidents of their city's cells.

    Positions are rounded down as decimal numbers to cells of ``size`` degrees.
    """
    edge = Decimal(size)

    def cell(degrees: str) -> Column:
        return F.floor(F.col(degrees).cast("decimal(28,18)") / F.lit(edge)).cast("int")

    crimes = write_and_read(positions.groupBy("city_id", cell("lat").alias("y"), cell("lon").alias("x"), "crime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")), "cells")
    cells = crimes.groupBy("city_id", "y", "x").agg(*[F.sum(c).alias(c) for c in ("n", "lat", "lon")])
    usual = cells.groupBy("city_id").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("cells"))
    hot = write_and_read(cells.join(usual, "city_id").where(F.col("n") * F.col("cells") >= times * F.col("all"))
                         .select("city_id", "y", "x", "n", "lat", "lon"), "hot")
    # Every hot cell takes over the southernmost, then westernmost cell that its neighbours know, until none changes.
    areas, before = hot.select("city_id", "y", "x", F.struct("y", "x").alias("area")), None
    beside = F.array(*[F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x"))
                       for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    while True:
        heard = areas.select("city_id", "area", F.inline(beside)).groupBy("city_id", "y", "x").agg(F.min("area").alias("area"))
        areas = write_and_read(hot.select("city_id", "y", "x").join(heard, ["city_id", "y", "x"]), "areas")
        now = areas.agg(F.sum("area.y"), F.sum("area.x"), F.count_distinct("city_id", "area")).first()
        if now == before:
            break
        before = now
    named = crimes.where("crime IS NOT NULL").join(areas, ["city_id", "y", "x"]).groupBy("city_id", "area", "crime").agg(
        F.sum("n").alias("n")).groupBy("city_id", "area").agg(F.min_by("crime", F.struct(-F.col("n"), "crime")).alias("most"))
    total = areas.join(hot, ["city_id", "y", "x"]).groupBy("city_id", "area").agg(
        F.count(F.lit(1)).alias("cells"), *[F.sum(c).alias(c) for c in ("n", "lat", "lon")])
    corner = [(F.col(f"area.{c}") * F.lit(edge)).cast("decimal(8,3)").alias(name) for c, name in (("y", "south"), ("x", "west"))]
    return total.join(named, ["city_id", "area"], "left").select(
        "city_id", *corner, "cells", F.col("n").alias("incidents"), (F.col("lat") / F.col("n")).alias("center_lat"),
        (F.col("lon") / F.col("n")).alias("center_lon"), F.col("most").alias("most_common_crime"))


# ---- street spellings ---------------------------------------------------------------
def street_corrections(incidents: DataFrame, times: int = 10) -> DataFrame:
    """Harbor street spellings with a likelier one in their district.

    Spellings that differ only in case or spaces are variants of the most
    frequent of them.  One wrong character makes a spelling an error for a
    street with the same last word and at least ``times`` the incidents (see
    :func:`_best_neighbour`).
    """
    plain = F.regexp_replace(F.trim(F.translate("street", _SMALL, _CAPITAL)), " +", " ")
    spelled = write_and_read(
        incidents.where((F.col("city_id") == HARBOR_CITY) & F.col("district").isNotNull() & F.col("street").isNotNull())
        .groupBy("district", "street").agg(F.count(F.lit(1)).alias("incidents")).withColumn("plain", plain), "spellings")
    # The best spelling of each plain form: most incidents, then first in byte order.
    order = F.struct((-F.col("incidents")).alias("less"), "street")
    best = write_and_read(spelled.groupBy("district", "plain").agg(F.min(order).alias("best")), "best")
    near = _best_neighbour(best)
    found = spelled.join(best, ["district", "plain"]).join(near, ["district", "plain"], "left")
    suggested = F.when(F.col("best.street") != F.col("street"), F.col("best")).when(
        -F.col("near.less") >= times * F.col("incidents"), F.col("near"))
    return found.withColumn("s", suggested).where("s IS NOT NULL").select(
        "district", "street", "incidents", F.col("s.street").alias("suggested_street"), (-F.col("s.less")).alias("suggested_incidents"))


def _best_neighbour(best: DataFrame) -> DataFrame:
    """For each ``plain`` street, the least ``best`` of those in its district that one character separates from it.

    Both have the same last word.  Streets that differ in one place are equal
    without that place; a street with one character more is equal to the other
    without it.  So each street is listed under what is left when any one
    character is taken away, and under itself.  A group needs only its two
    least members to serve all others: no pairs are built, however many
    streets are alike.
    """
    whole = best.select("district", "plain", "best", F.substring_index("plain", " ", -1).alias("word"))
    left = whole.where(F.length("plain") > 0).withColumn("at", F.explode(F.sequence(F.lit(1), F.length("plain")))).withColumn(
        "part", F.concat(F.expr("substring(plain, 1, at - 1)"), F.expr("substring(plain, at + 1)")))
    group = ["district", "word", "part"]
    # One character replaced: the least member, or for that one the next.
    in_order = Window.partitionBy(*group, "at").orderBy("best", "plain")
    replaced = left.select("district", "plain", F.when(F.row_number().over(in_order) > 1, F.first("best").over(in_order)).otherwise(
        F.lead("best").over(in_order)).alias("near"))
    # One character more or less: a street and those that become equal to it.
    named = whole.select("district", "word", F.col("plain").alias("part"), F.col("best").alias("shorter"))
    pairs = left.join(named, group)
    longer = pairs.select("district", "plain", F.col("shorter").alias("near"))
    shorter = pairs.select("district", F.col("part").alias("plain"), F.col("best").alias("near"))
    return (replaced.unionByName(longer).unionByName(shorter).where("near IS NOT NULL")
            .groupBy("district", "plain").agg(F.min("near").alias("near")))


# ---- unusual days -------------------------------------------------------------------
def unusual_days(incidents: DataFrame, weeks: int = 13, times: int = 5) -> DataFrame:
    """Every day's incidents of each crime beside their median on that weekday in the ``weeks`` weeks before."""
    daily = write_and_read(incidents.where("occurred_at IS NOT NULL AND crime_code IS NOT NULL").groupBy(
        "city_id", "crime_code", F.to_date("occurred_at").alias("day")).agg(F.count(F.lit(1)).alias("n")), "daily")
    spans = daily.groupBy("city_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = daily.select("city_id", "crime_code").distinct().join(spans, "city_id").select(
        "city_id", "crime_code", "first", F.explode(F.sequence("first", "last")).alias("day"))
    counts = grid.join(daily, ["city_id", "crime_code", "day"], "left").withColumn("incidents", F.coalesce("n", F.lit(0)))
    # A day is a weekday's n-th occurrence, so earlier weeks are the rows before it.
    earlier = Window.partitionBy("city_id", "crime_code", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    middle = weeks // 2
    usual = F.array_sort("before")[middle]
    spread = F.array_sort(F.transform("before", lambda n: F.abs(n - F.col("usual"))))[middle]
    return (counts.withColumn("before", F.collect_list("incidents").over(earlier))
            .where(F.datediff("day", "first") >= 7 * weeks).withColumn("usual", usual).withColumn("spread", spread)
            .select("city_id", "crime_code", "day", "incidents", "usual", "spread",
                    (F.abs(F.col("incidents") - F.col("usual")) > times * F.greatest("spread", F.lit(1))).alias("unusual")))


UNUSUAL_DAYS_SQL = """
WITH i AS (SELECT city_id, crime_code, CAST(occurred_at AS DATE) AS day FROM incidents
           WHERE occurred_at IS NOT NULL AND crime_code IS NOT NULL),
     s AS (SELECT city_id, min(day) AS first, max(day) AS last FROM i GROUP BY city_id),
     g AS (SELECT c.*, s.first, CAST(unnest(generate_series(s.first, s.last, INTERVAL 1 DAY)) AS DATE) AS day
           FROM (SELECT DISTINCT city_id, crime_code FROM i) c JOIN s USING (city_id)),
     n AS (SELECT g.city_id, g.crime_code, g.day, g.first, count(i.day) AS n
           FROM g LEFT JOIN i ON i.city_id = g.city_id AND i.crime_code = g.crime_code AND i.day = g.day GROUP BY ALL),
     b AS (SELECT a.city_id, a.crime_code, a.day, a.n, list(p.n) AS before, median(p.n) AS usual
           FROM n a JOIN n p ON p.city_id = a.city_id AND p.crime_code = a.crime_code
             AND p.day < a.day AND p.day >= a.day - 91 AND (a.day - p.day) % 7 = 0
           WHERE a.day - a.first >= 91 GROUP BY ALL),
     d AS (SELECT *, list_median(list_transform(before, lambda x: abs(x - usual))) AS spread FROM b)
SELECT city_id, crime_code, day, n, CAST(usual AS BIGINT), CAST(spread AS BIGINT), abs(n - usual) > 5 * greatest(spread, 1)
FROM d
"""


# ---- offenses of one incident ---------------------------------------------------------
def offenses_together(harbor_raw: DataFrame) -> DataFrame:
    """Pairs of offense codes that one harbor incident holds, with how much more often than chance (``lift``).

    An incident's codes are distinct, so their list is bounded by the vocabulary of codes.
    """
    held = write_and_read(harbor_raw.groupBy("incident_number").agg(F.collect_set("offense_code").alias("codes")), "codes")
    single = held.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    pairs = (held.where(F.size("codes") > 1).select("codes", F.explode("codes").alias("offense_code"))
             .select("offense_code", F.explode("codes").alias("other_code")).where("offense_code <> other_code")
             .groupBy("offense_code", "other_code").agg(F.count(F.lit(1)).alias("together")))
    single = write_and_read(single, "single")
    every = F.lit(held.count())
    return (pairs.join(single.select(F.col("code").alias("offense_code"), F.col("n").alias("incidents")), "offense_code")
            .join(single.select(F.col("code").alias("other_code"), F.col("n").alias("others")), "other_code")
            .select("offense_code", "other_code", "incidents", "together",
                    ratio_half_up(F.col("together"), F.col("incidents"), 5).alias("share"),
                    ((F.col("together") * every).cast("double") / (F.col("incidents") * F.col("others"))).alias("lift")))


OFFENSES_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT incident_number, offense_code FROM harbor_reports),
     n AS (SELECT offense_code, count(*) AS n FROM h GROUP BY offense_code),
     p AS (SELECT a.offense_code, b.offense_code AS other_code, count(*) AS together
           FROM h a JOIN h b USING (incident_number) WHERE a.offense_code <> b.offense_code GROUP BY ALL)
SELECT p.offense_code, p.other_code, a.n, p.together,
       p.together * (SELECT count(DISTINCT incident_number) FROM h) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.offense_code = p.offense_code JOIN n b ON b.offense_code = p.other_code
"""


# ---- offense groups of both cities ------------------------------------------------------
# How crime descriptions of each group begin, in either city.
OFFENSE_GROUPS = {
    "theft": ["THEFT", "LARCENY"],
    "vehicle theft": ["VEHICLE THEFT", "AUTO THEFT"],
    "burglary": ["BURGLARY"],
    "robbery": ["ROBBERY"],
    "assault": ["ASSAULT", "BATTERY"],
    "damage": ["VANDALISM", "GRAFFITI", "PROPERTY DAMAGE"],
    "fraud": ["FRAUD"],
    "drugs": ["DRUGS", "NARCOTICS", "CONTROLLED SUBSTANCE"],
    "weapons": ["WEAPONS", "FIREARM"],
    "trespass": ["TRESPASS"],
}


def compare_offense_groups(incidents: DataFrame) -> DataFrame:
    """Each month's incidents of both cities by offense group, with the group's share of its city's month."""
    crime, group = F.translate("crime_description", _SMALL, _CAPITAL), F.lit("other")
    for name, beginnings in OFFENSE_GROUPS.items():
        group = F.when(F.regexp_like(crime, F.lit(f"^({'|'.join(beginnings)})")), name).otherwise(group)
    month = F.trunc(F.to_date("occurred_at"), "month")
    columns = {"harbor": HARBOR_CITY, "lake": LAKE_CITY}
    counts = incidents.where("occurred_at IS NOT NULL AND crime_description IS NOT NULL").groupBy(
        month.alias("month"), group.alias("offense_group")).agg(
        *[F.count_if(F.col("city_id") == city).alias(f"{name}_incidents") for name, city in columns.items()])
    of_month = Window.partitionBy("month")  # one row for each group
    shares = [ratio_half_up(F.col(f"{c}_incidents"), F.nullif(F.sum(f"{c}_incidents").over(of_month), F.lit(0)), 5).alias(f"{c}_share")
              for c in columns]
    return counts.select("month", "offense_group", "harbor_incidents", "lake_incidents", *shares)


# ---- column profiles --------------------------------------------------------------------
def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """Missing, blank, padded and oddly formatted values of every column, and a row ``*`` for whole rows.

    Equal values are counted before anything else, so a frequent value costs one row.
    """
    texts = [c for c, kind in table.dtypes if kind == "string"]
    values = write_and_read(table.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(c in texts).alias("is_text"), F.col(c).cast("string").alias("value"))
        for c in table.columns]))).groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n")), "values")
    n, value, is_text = F.col("n"), F.col("value"), F.col("is_text")
    blank = F.trim(value) == ""

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Z]+", "A"), "[a-z]+", "a")
    forms = values.where(is_text & value.isNotNull()).groupBy("column_name", form.alias("form")).agg(F.sum("n").alias("n")).groupBy(
        "column_name").agg(F.min_by("form", F.struct(-F.col("n"), "form")).alias("usual_format"),
                           (F.sum("n") - F.max("n")).alias("off_format"))
    columns = values.groupBy("column_name", "is_text").agg(
        F.sum("n").alias("total_rows"), rows(value.isNull()).alias("missing"), F.count("value").alias("distinct_values"),
        rows(blank).alias("blank"), rows(~blank & (F.trim(value) != value)).alias("padded")).join(forms, "column_name", "left")
    whole = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("total_rows"), F.count(F.lit(1)).alias("distinct_values")).select(
        F.lit("*").alias("column_name"), "total_rows", F.lit(0).cast("long").alias("missing"), "distinct_values")
    text_only = [F.when(is_text, F.col(c)).alias(c) for c in ("blank", "padded", "usual_format")]
    out = columns.select("column_name", "total_rows", "missing", "distinct_values", *text_only,
                         F.when(is_text, F.coalesce("off_format", F.lit(0))).alias("off_format"))
    return out.unionByName(whole, allowMissingColumns=True).select(F.lit(name).alias("table_name"), "*")


# ---- forecast -----------------------------------------------------------------------------
def forecast_districts(incidents: DataFrame, ahead: int = 28, weeks: int = 13) -> DataFrame:
    """Expected incidents of each district for the next ``ahead`` days, and for the last ones as a trial.

    The forecast is the district's daily mean over the latest ``weeks`` weeks,
    times how busy that weekday is in the whole city.  Days of the trial are
    forecast from what was known before it began.  A district without rows in
    those weeks gets 0.
    """
    day = F.to_date("occurred_at")
    daily = write_and_read(incidents.where("occurred_at IS NOT NULL AND district IS NOT NULL").groupBy(
        "city_id", "district", day.alias("day")).agg(F.count(F.lit(1)).alias("n")), "daily")
    spans = daily.groupBy("city_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    learned = spans.select("*", F.explode(F.array(F.lit(ahead), F.lit(0))).alias("held_back")).withColumn(
        "until", F.date_sub("last", F.col("held_back"))).withColumn(
        "since", F.greatest(F.col("first"), F.date_sub("until", 7 * weeks - 1)))
    known = daily.join(learned, "city_id").where("day BETWEEN since AND until")
    days = F.datediff("until", "since") + 1
    means = known.groupBy("city_id", "held_back", "district").agg((F.sum("n") / F.first(days)).alias("mean"))
    # How often each weekday occurs in the span: full weeks, and one more near its end.
    more = F.when(F.pmod(F.datediff("until", "day"), F.lit(7)) < F.pmod(days, F.lit(7)), 1).otherwise(0)
    weekday = F.dayofweek("day").alias("weekday")
    busy = known.groupBy("city_id", "held_back", weekday).agg(
        (F.sum("n") / F.first(F.floor(days / 7) + more)).alias("usual"), F.first(days).alias("days"))
    whole = known.groupBy("city_id", "held_back").agg((F.sum("n") / F.first(days)).alias("level"))
    factors = busy.join(whole, ["city_id", "held_back"]).select(
        "city_id", "held_back", "weekday", (F.col("usual") / F.col("level")).alias("factor"))
    grid = daily.select("city_id", "district").distinct().join(spans, "city_id").select(
        "city_id", "district", "last", F.explode(F.sequence(F.date_sub("last", ahead - 1), F.date_add("last", ahead))).alias("day"))
    grid = grid.select("*", weekday, F.when(F.col("day") > F.col("last"), 0).otherwise(ahead).alias("held_back"))
    return (grid.join(daily, ["city_id", "district", "day"], "left").join(means, ["city_id", "held_back", "district"], "left")
            .join(factors, ["city_id", "held_back", "weekday"], "left").select(
        "city_id", "district", "day", (F.coalesce("mean", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
        F.when(F.col("held_back") > 0, F.coalesce("n", F.lit(0))).alias("actual")))
