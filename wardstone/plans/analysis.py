"""Audits and analyses over the staged feeds, keys and facts.

Each function is one or two grouped aggregates; results are small tables of
counts keyed by a description, district, city or check name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstone.functions.expressions import blank_if_null, ratio_half_up
from wardstone.operators import quality
from wardstone.plans.facts import HARBOR_KEYS, LAKE_KEYS
from wardstone.plans.summaries import COMMON_KEYS, HARBOR_CITY, LAKE_CITY

# Staged text columns and their length limits (characters).
LAKE_LENGTHS = [("case_number", 50), ("block", 100), ("iucr", 10), ("primary_type", 100),
                ("description", 255), ("crime_description", 255), ("location_description", 255),
                ("beat", 10), ("district", 10), ("fbi_code", 10)]
HARBOR_LENGTHS = [("incident_number", 50), ("offense_code", 10), ("offense_description", 255),
                  ("district", 10), ("reporting_area", 10), ("day_of_week", 10), ("street", 255)]
HARBOR_REQUIRED = ["incident_number", "offense_code", "year", "month"]


def orphan_counts(lake_keyed_all: DataFrame, harbor_keyed: DataFrame) -> DataFrame:
    """Staged rows whose lookup found no member, per feed and key (eight rows)."""
    lake_names = {"crime_type_id": "crime_type", "date_id": "date", "updated_on_id": "updated_on",
                  "loc_id": "location"}
    harbor_names = {"crime_type_id": "crime_type", "date_id": "date", "loc_id": "location",
                    "ra_id": "reporting_area"}
    rules = [("lake", lake_names[k], k, F.col(k).isNull()) for k in LAKE_KEYS]
    lake = quality.rule_counts(lake_keyed_all, rules)
    rules = [("harbor", harbor_names[k], k, F.col(k).isNull()) for k in HARBOR_KEYS]
    harbor = quality.rule_counts(harbor_keyed, rules)
    return (lake.unionByName(harbor)
            .select(F.col("table_name").alias("feed"), F.col("rule").alias("key_name"),
                    F.col("violations").alias("orphan_rows")))


def duplicate_key_audit(lake_keyed_all: DataFrame, lake_keyed: DataFrame,
                        harbor_keyed: DataFrame) -> DataFrame:
    checks = [
        ("lake_fact_key", quality.duplicate_key_stats(lake_keyed_all, LAKE_KEYS)),
        ("lake_common_key", quality.duplicate_key_stats(lake_keyed.dropna(subset=COMMON_KEYS), COMMON_KEYS)),
        ("harbor_common_key", quality.duplicate_key_stats(harbor_keyed.dropna(subset=COMMON_KEYS),
                                                          COMMON_KEYS)),
    ]
    out = None
    for name, stats in checks:
        row = stats.select(F.lit(name).alias("check_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def _in_ranges() -> list[tuple[str, str, Column]]:
    return [("range", c, quality.out_of_range(c, lo, hi)) for c, lo, hi in (("month", 1, 12), ("day", 1, 31), ("hour", 0, 23))]


def lake_rules() -> list[tuple[str, str, Column]]:
    """Rule, column and violation for staged lake rows."""
    return [("max_length", c, quality.too_long(c, n)) for c, n in [*LAKE_LENGTHS, ("day_of_week", 10)]] + _in_ranges()


def harbor_rules() -> list[tuple[str, str, Column]]:
    """Rule, column and violation for staged harbor rows."""
    return [*[("not_null", c, quality.is_missing(c)) for c in ("record_id", *HARBOR_REQUIRED)],
            *[("max_length", c, quality.too_long(c, n)) for c, n in HARBOR_LENGTHS], *_in_ranges()]


def staging_rule_violations(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Rows breaking each staging rule (not_null, max_length, range); zeros kept."""
    return quality.rule_counts(lake, [("lake", *rule) for rule in lake_rules()]).unionByName(
        quality.rule_counts(harbor, [("harbor", *rule) for rule in harbor_rules()]))


def _broken(df: DataFrame, feed: str, row_id: str, position: str,
            rules: list[tuple[str, str, object]]) -> DataFrame:
    entries = F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, cond in rules])
    return (df.select(F.lit(feed).alias("feed"), F.col(row_id).cast("long").alias("row_id"),
                      F.col(position).cast("long").alias("source_position"),
                      F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_b"))
            .select("feed", "row_id", "source_position", "_b.rule", "_b.column_name"))


def quarantine_lake(lake: DataFrame, position: str = "staging_id") -> DataFrame:
    """Staged lake rows breaking a parse or length rule, one row per rule and column."""
    rules = [("bad_timestamp", "date", F.col("date").isNull()),
             ("bad_timestamp", "updated_on", F.col("updated_on").isNull())]
    rules += [("too_long", c, F.coalesce(quality.too_long(c, n), F.lit(False))) for c, n in LAKE_LENGTHS]
    return _broken(lake, "lake", "id", position, rules)


def quarantine_harbor(harbor: DataFrame, position: str = "staging_id") -> DataFrame:
    """Staged harbor rows breaking a parse, length or required-value rule."""
    rules = [("bad_timestamp", "occurred_on_date", F.col("occurred_on_date").isNull())]
    rules += [("too_long", c, F.coalesce(quality.too_long(c, n), F.lit(False))) for c, n in HARBOR_LENGTHS]
    rules += [("missing_required", c, F.col(c).isNull()) for c in HARBOR_REQUIRED]
    return _broken(harbor, "harbor", "record_id", position, rules)


def quarantine(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """One row per (feed, source row, broken rule, column) of both feeds."""
    return quarantine_lake(lake).unionByName(quarantine_harbor(harbor))


def foreign_key_audit(checks: dict[str, tuple[DataFrame, dict[str, DataFrame]]]) -> DataFrame:
    """(fact, key_column, missing_keys, null_keys) for each fact and the dimension ids of its key columns."""
    return reduce(DataFrame.unionByName, [
        quality.count_missing_refs(fact, members).select(F.lit(name).alias("fact"), "*")
        for name, (fact, members) in checks.items()])


# Declared constraints of the warehouse tables: (table, columns), or (table, column, characters).
PRIMARY_KEYS = [
    ("location", ["loc_id"]), ("crime_type", ["crime_type_id"]), ("reporting_area", ["ra_id"]), ("city", ["city_id"]),
    ("date", ["date_id"]), ("month", ["month_id"]), ("harbor_fact", ["harbor_crime_id"]),
    ("lake_fact", ["crime_type_id", "date_id", "updated_on", "loc_id"]),
    ("common_fact", ["crime_type_id", "date_id", "loc_id", "city_id"])]
UNIQUE_COLUMNS = [("reporting_area", ["code"])]
REQUIRED_COLUMNS = [("crime_type", "crime_code"), ("crime_type", "crime_description")]
TEXT_LENGTHS = [
    ("location", "district", 50), ("location", "street", 100), ("crime_type", "crime_code", 10),
    ("crime_type", "crime_description", 255), ("reporting_area", "code", 50), ("city", "current_name", 100),
    ("lake_fact", "case_number", 50), ("lake_fact", "location_description", 255), ("harbor_fact", "incident_number", 50)]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared constraint, zeros kept.

    A key's violations are the rows beyond its distinct values that hold no NULL.
    """
    rows = []
    for rule, keys in (("primary_key", PRIMARY_KEYS), ("unique", UNIQUE_COLUMNS)):
        for table, columns in keys:
            repeated = F.count(F.lit(1)) - F.count_distinct(*columns)
            rows.append(tables[table].agg(repeated.alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                F.lit(",".join(columns)).alias("column_name"), "violations"))
    rules = [(t, "not_null", c, quality.is_missing(c)) for t, c in REQUIRED_COLUMNS]
    rules += [(t, "max_length", c, quality.too_long(c, n)) for t, c, n in TEXT_LENGTHS]
    for table in dict.fromkeys(r[0] for r in rules):
        rows.append(quality.rule_counts(tables[table], [r for r in rules if r[0] == table]))
    return reduce(DataFrame.unionByName, rows)


def unplaced_rows(harbor: DataFrame, locations: DataFrame) -> DataFrame:
    """Harbor rows whose district and street have no member with ward 0 and area 0; NULL text counts as empty."""
    places = (locations.where("ward = 0 AND community_area = 0")
              .select(F.col("district").alias("_district"), F.col("street").alias("_street")))
    same = ((blank_if_null(harbor["district"]) == F.col("_district"))
            & (blank_if_null(harbor["street"]) == F.col("_street")))
    return harbor.join(places, same, "left_anti")


def code_collisions(crime_types: DataFrame, lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Codes with more than one distinct description in the dimension."""
    per_code = (crime_types.groupBy("crime_code").agg(
        F.count_distinct("crime_description").alias("descriptions"),
        F.count_if(F.col("status") == "Current").cast("long").alias("current_rows"))
        .where(F.col("descriptions") > 1))
    in_lake = lake.select(F.col("iucr").alias("crime_code")).distinct().withColumn("_l", F.lit(True))
    in_harbor = harbor.select(F.col("offense_code").alias("crime_code")).distinct().withColumn("_h", F.lit(True))
    joined = per_code.join(in_lake, "crime_code", "left").join(in_harbor, "crime_code", "left")
    feeds = (F.when(F.col("_l") & F.col("_h"), F.lit("both"))
             .when(F.col("_l"), F.lit("lake")).when(F.col("_h"), F.lit("harbor")))
    return joined.select("crime_code", F.col("descriptions").cast("long"), "current_rows",
                         feeds.alias("feeds"))


def location_conflicts(locations: DataFrame) -> DataFrame:
    """(district, street) pairs with several (ward, area) variants and the lowest one."""
    return (locations.groupBy("district", "street")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.min(F.struct("ward", "community_area")).alias("_low"))
            .where(F.col("variants") > 1)
            .select("district", "street", F.col("variants").cast("long"),
                    F.col("_low.ward").alias("min_ward"),
                    F.col("_low.community_area").alias("min_community_area")))


def observed_periods(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Each city's first and last occurrence date, distinct days and span."""
    both = (harbor.select(F.lit(HARBOR_CITY).alias("city_id"), F.to_date("occurred_on_date").alias("d"))
            .unionByName(lake.select(F.lit(LAKE_CITY).alias("city_id"), F.to_date("date").alias("d"))))
    per_city = (both.where(F.col("d").isNotNull()).groupBy("city_id")
                .agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"),
                     F.count_distinct("d").alias("days")))
    span = F.datediff("last_date", "first_date") + 1
    return per_city.select(F.col("city_id").cast("int"), "first_date", "last_date",
                           F.col("days").cast("long"), span.cast("int").alias("span_days"),
                           F.floor(span / 7).cast("int").alias("weeks"))


def weekdays_observed(periods: DataFrame) -> DataFrame:
    """(city_id, day_id, weekdays): dates of each weekday in each city's period."""
    dates = periods.select("city_id", F.explode(F.sequence("first_date", "last_date")).alias("d"))
    return (dates.groupBy("city_id", ((F.dayofweek("d") + 5) % 7 + 1).alias("day_id"))
            .agg(F.count(F.lit(1)).alias("weekdays")))


def dedupe_loss(lake: DataFrame, lake_keyed: DataFrame) -> DataFrame:
    kept = lake_keyed.select("staging_id").withColumn("_kept", F.lit(1))
    return (lake.select("staging_id", "crime_description").join(kept, "staging_id", "left")
            .groupBy("crime_description")
            .agg(F.count(F.lit(1)).alias("staged_rows"), F.count("_kept").alias("kept_rows"))
            .select("crime_description", "staged_rows", "kept_rows",
                    (F.col("staged_rows") - F.col("kept_rows")).alias("lost_rows")))


def lake_record_changes(raw: DataFrame) -> DataFrame:
    """Per lake id with at least two distinct exported rows (file_year ignored)."""
    from wardstone.functions.expressions import parse_us_clock
    from wardstone.sources.feeds import LAKE_SCHEMA
    value_cols = [c for c in LAKE_SCHEMA.fieldNames() if c != "file_year"]
    versions = (raw.groupBy(*value_cols)
                .agg(F.min("file_year").alias("_fy_min"), F.max("file_year").alias("_fy_max")))
    updated = parse_us_clock(F.col("updated_on"))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(updated).alias("first_updated"), F.max(updated).alias("last_updated"),
        (F.count_distinct("arrest") > 1).alias("arrest_changed"),
        (F.count_distinct("iucr") > 1).alias("code_changed"),
        (F.min("_fy_min") < F.max("_fy_max")).alias("in_both_extracts"))
    return per_id.where(F.col("versions") >= 2)


def late_arrivals(lake: DataFrame) -> DataFrame:
    occ_year = F.year("date")
    arrival = (F.when(occ_year.isNull(), F.lit("unknown"))
               .when(F.col("file_year") == occ_year, F.lit("on_time"))
               .when(F.col("file_year") > occ_year, F.lit("late"))
               .otherwise(F.lit("early")))
    return (lake.groupBy(occ_year.alias("occurrence_year"), arrival.alias("arrival"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(LAKE_CITY).alias("city_id"), "occurrence_year", "arrival", "rows"))


def monthly_counts(harbor_keyed: DataFrame, lake_fact: DataFrame, dates: DataFrame,
                   crime_types: DataFrame) -> DataFrame:
    both = (harbor_keyed.select(F.lit(HARBOR_CITY).alias("city_id"), "date_id", "crime_type_id")
            .unionByName(lake_fact.select(F.lit(LAKE_CITY).alias("city_id"), "date_id", "crime_type_id"))
            .dropna(subset=["date_id", "crime_type_id"]))
    desc = crime_types.select("crime_type_id", "crime_description")
    per_month = (both.join(dates.select("date_id", "year", "month"), "date_id")
                 .join(desc, "crime_type_id", "left")
                 .groupBy("city_id", "year", "month")
                 .agg(F.count(F.lit(1)).alias("incidents"),
                      F.count_distinct("crime_description").alias("crime_types")))
    return (per_month.withColumn("_city", F.sum("incidents").over(Window.partitionBy("city_id")))
            .select(F.col("city_id").cast("int"), "year", "month", F.col("incidents").cast("long"),
                    F.col("crime_types").cast("long"),
                    ratio_half_up(F.col("incidents"), F.col("_city"), 5).alias("share")))


def arrest_domestic_rates(lake_fact: DataFrame, crime_types: DataFrame) -> DataFrame:
    return (lake_fact.join(crime_types.select("crime_type_id", "crime_description"), "crime_type_id")
            .groupBy("crime_description")
            .agg(F.count(F.lit(1)).alias("incidents"), F.sum("arrest").cast("long").alias("arrests"),
                 F.sum("domestic").cast("long").alias("domestic"))
            .withColumn("arrest_rate", F.col("arrests") / F.col("incidents"))
            .withColumn("domestic_rate", F.col("domestic") / F.col("incidents")))


def shooting_by_district(harbor: DataFrame) -> DataFrame:
    """Incidents counted once per district; an incident shoots if any row has shooting = 1.

    Rows are first reduced to one per (district, incident), so the distinct
    counts below never hold a whole district's incidents in a set.
    """
    per_incident = (harbor.groupBy(blank_if_null(F.col("district")).alias("district"), "incident_number")
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         F.max(F.when(F.col("shooting") == 1, 1).otherwise(0)).alias("_shot")))
    return (per_incident.groupBy("district")
            .agg(F.count("incident_number").alias("incidents"), F.sum("_rows").cast("long").alias("offense_rows"),
                 F.sum(F.when(F.col("incident_number").isNotNull(), F.col("_shot")).otherwise(0))
                 .cast("long").alias("shooting_incidents")))


def district_weekday_hour(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    both = (harbor.select(F.lit(HARBOR_CITY).alias("city_id"), blank_if_null(F.col("district")).alias("district"),
                          "day_of_week", "hour")
            .unionByName(lake.select(F.lit(LAKE_CITY).alias("city_id"),
                                     blank_if_null(F.col("district")).alias("district"), "day_of_week", "hour")))
    return (both.where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
            .groupBy("city_id", "district", "day_of_week", "hour")
            .agg(F.count(F.lit(1)).alias("incidents")))


def update_lag(lake: DataFrame) -> DataFrame:
    lag = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("updated_on")) / F.lit(86_400_000_000.0)
    both = lake.where(F.col("date").isNotNull() & F.col("updated_on").isNotNull())
    return (both.groupBy("crime_description")
            .agg(F.count(F.lit(1)).alias("records"), F.avg(lag).alias("avg_lag_days"),
                 F.max(lag).alias("max_lag_days"),
                 F.count_if(lag > F.lit(30.0)).cast("long").alias("late_records")))


def harbor_rollup(harbor: DataFrame) -> DataFrame:
    """One row per incident; repeated_rows counts re-exported copies."""
    value_cols = ["incident_number", "offense_code", "offense_description", "district", "reporting_area",
                  "shooting", "occurred_on_date", "year", "month", "day_of_week", "hour", "street", "day"]
    copies = (harbor.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("_copies"))
              .groupBy("incident_number").agg(F.sum(F.col("_copies") - 1).alias("repeated_rows")))
    per_incident = harbor.groupBy("incident_number").agg(
        F.count(F.lit(1)).alias("offense_rows"),
        F.count_distinct("offense_code").alias("distinct_offenses"),
        F.min("occurred_on_date").alias("first_occurred"),
        F.max(F.when(F.col("shooting") == 1, 1).otherwise(0)).alias("any_shooting"))
    return (per_incident.join(copies, "incident_number", "left")
            .select("incident_number", F.col("offense_rows").cast("long"),
                    F.col("distinct_offenses").cast("long"),
                    F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
                    "first_occurred", F.col("any_shooting").cast("int")))


# DuckDB statements over the raw tables that state the same results; the
# tests compare each analysis with its statement.
SHOOTING_BY_DISTRICT_SQL = """
SELECT coalesce(district, '') AS district,
       count(DISTINCT incident_number) AS incidents,
       count(*) AS offense_rows,
       count(DISTINCT CASE WHEN shooting = 1 THEN incident_number END) AS shooting_incidents
FROM harbor_reports GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
WITH s AS (
  SELECT file_year, CAST(year(CASE WHEN regexp_full_match(date,
           '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} (AM|PM)')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) AS INT) AS occurrence_year
  FROM lake_reports)
SELECT 2 AS city_id, occurrence_year,
       CASE WHEN occurrence_year IS NULL THEN 'unknown' WHEN file_year = occurrence_year THEN 'on_time'
            WHEN file_year > occurrence_year THEN 'late' ELSE 'early' END AS arrival,
       count(*) AS rows
FROM s GROUP BY ALL
"""

LOCATION_CONFLICTS_SQL = """
WITH m AS (
  SELECT coalesce(district, '') AS district, coalesce(block, '') AS street,
         coalesce(ward, 0) AS ward, coalesce(community_area, 0) AS community_area FROM lake_reports
  UNION
  SELECT coalesce(district, ''), coalesce(street, ''), 0, 0 FROM harbor_reports)
SELECT district, street, count(*) AS variants,
       arg_min(ward, (ward, community_area)) AS min_ward,
       arg_min(community_area, (ward, community_area)) AS min_community_area
FROM m GROUP BY district, street HAVING count(*) > 1
"""

DISTRICT_WEEKDAY_HOUR_SQL = """
WITH h AS (
  SELECT 1 AS city_id, coalesce(district, '') AS district,
         regexp_replace(day_of_week, '^\\s+|\\s+$', '', 'g') AS day_of_week, hour FROM harbor_reports),
l AS (
  SELECT 2 AS city_id, coalesce(district, '') AS district, dayname(ts) AS day_of_week,
         CAST(hour(ts) AS INT) AS hour
  FROM (SELECT district, CASE WHEN regexp_full_match(date,
          '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} (AM|PM)')
        THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM lake_reports))
SELECT city_id, district, day_of_week, hour, count(*) AS incidents
FROM (SELECT * FROM h UNION ALL SELECT * FROM l)
WHERE day_of_week IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
"""

OBSERVED_PERIODS_SQL = """
WITH d AS (
  SELECT 1 AS city_id, CAST((CASE WHEN regexp_full_match(occurred_on_date,
           '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}([+-]\\d{2}(:?\\d{2})?)?')
         THEN try_strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS DATE) AS d
  FROM harbor_reports
  UNION ALL
  SELECT 2, CAST((CASE WHEN regexp_full_match(date, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} (AM|PM)')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) AS DATE)
  FROM lake_reports)
SELECT city_id, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS days,
       CAST(max(d) - min(d) + 1 AS INT) AS span_days, CAST((max(d) - min(d) + 1) // 7 AS INT) AS weeks
FROM d WHERE d IS NOT NULL GROUP BY city_id
"""

HARBOR_ROLLUP_SQL = """
WITH s AS (
  SELECT incident_number, offense_code, offense_description, district, reporting_area, shooting, year, month,
         regexp_replace(day_of_week, '^\\s+|\\s+$', '', 'g') AS day_of_week, hour, street,
         CASE WHEN regexp_full_match(occurred_on_date,
           '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}([+-]\\d{2}(:?\\d{2})?)?')
         THEN try_strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S') END AS occurred
  FROM harbor_reports)
SELECT incident_number, count(*) AS offense_rows, count(DISTINCT offense_code) AS distinct_offenses,
       count(*) - count(DISTINCT (offense_code, offense_description, district, reporting_area, shooting,
                                  occurred, year, month, day_of_week, hour, street)) AS repeated_rows,
       min(occurred) AS first_occurred,
       CAST(max(CASE WHEN shooting = 1 THEN 1 ELSE 0 END) AS INT) AS any_shooting
FROM s GROUP BY incident_number
"""

LAKE_RECORD_CHANGES_SQL = """
WITH v AS (
  SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic,
         beat, district, ward, community_area, fbi_code, year, updated_on, latitude, longitude,
         min(file_year) AS fy_min, max(file_year) AS fy_max
  FROM lake_reports GROUP BY ALL),
p AS (
  SELECT *, CASE WHEN regexp_full_match(updated_on, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} (AM|PM)')
              THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END AS upd FROM v)
SELECT id, count(*) AS versions, min(upd) AS first_updated, max(upd) AS last_updated,
       count(DISTINCT arrest) > 1 AS arrest_changed, count(DISTINCT iucr) > 1 AS code_changed,
       min(fy_min) < max(fy_max) AS in_both_extracts
FROM p GROUP BY id HAVING count(*) >= 2
"""


def _rule_sql(table: str, source: str, rule: str, column: str, violation: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {violation}) AS violations FROM {source}")


_LAKE_STAGED_SQL = """(SELECT *, primary_type || ': ' || description AS crime_description,
    dayname(ts) AS day_of_week, month(ts) AS month, day(ts) AS day, hour(ts) AS hour
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} (AM|PM)')
          THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM lake_reports))"""
_HARBOR_STAGED_SQL = """(SELECT _id AS record_id, incident_number, offense_code, offense_description, district,
    reporting_area, year, month, hour, street, regexp_replace(day_of_week, '^\\s+|\\s+$', '', 'g') AS day_of_week,
    day(CASE WHEN regexp_full_match(occurred_on_date,
          '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}([+-]\\d{2}(:?\\d{2})?)?')
        THEN try_strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS day
  FROM harbor_reports)"""

STAGING_RULES_SQL = "\nUNION ALL\n".join(
    [_rule_sql("lake", _LAKE_STAGED_SQL, "max_length", c, f"length({c}) > {n}")
     for c, n in LAKE_LENGTHS + [("day_of_week", 10)]]
    + [_rule_sql("lake", _LAKE_STAGED_SQL, "range", c, f"{c} NOT BETWEEN {lo} AND {hi}")
       for c, lo, hi in (("month", 1, 12), ("day", 1, 31), ("hour", 0, 23))]
    + [_rule_sql("harbor", _HARBOR_STAGED_SQL, "not_null", c, f"{c} IS NULL")
       for c in ("record_id", *HARBOR_REQUIRED)]
    + [_rule_sql("harbor", _HARBOR_STAGED_SQL, "max_length", c, f"length({c}) > {n}") for c, n in HARBOR_LENGTHS]
    + [_rule_sql("harbor", _HARBOR_STAGED_SQL, "range", c, f"{c} NOT BETWEEN {lo} AND {hi}")
       for c, lo, hi in (("month", 1, 12), ("day", 1, 31), ("hour", 0, 23))])


def shared_codes(lake: DataFrame, harbor: DataFrame) -> DataFrame:
    """Codes used by both feeds (exact text), with each feed's rows and descriptions.

    Type codes are not scoped by city, so a shared code merges two cities'
    categories in the type dimension; this lists where that happens.
    """
    per_feed = (lake.select(F.lit("lake").alias("feed"), F.col("iucr").alias("crime_code"), "crime_description")
                .unionByName(harbor.select(F.lit("harbor").alias("feed"), F.col("offense_code").alias("crime_code"),
                                           F.col("offense_description").alias("crime_description")))
                .where(F.col("crime_code").isNotNull())
                .groupBy("crime_code", "feed")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("crime_description").alias("descriptions"),
                     F.min("crime_description").alias("first_description")))
    shared = (per_feed.groupBy("crime_code").agg(F.count(F.lit(1)).alias("_feeds"))
              .where(F.col("_feeds") > 1).select("crime_code"))
    return per_feed.join(shared, "crime_code", "left_semi").select(
        "crime_code", "feed", "rows", F.col("descriptions").cast("long"), "first_description")


SHARED_CODES_SQL = """
WITH f AS (
  SELECT iucr AS crime_code, 'lake' AS feed, primary_type || ': ' || description AS d FROM lake_reports
  UNION ALL SELECT offense_code, 'harbor', offense_description FROM harbor_reports),
g AS (SELECT crime_code, feed, count(*) AS rows, count(DISTINCT d) AS descriptions, min(d) AS first_description
      FROM f WHERE crime_code IS NOT NULL GROUP BY ALL)
SELECT * FROM g WHERE crime_code IN (SELECT crime_code FROM g GROUP BY crime_code HAVING count(*) > 1)
"""
