"""Patterns in incidents, compared with SQL and with plain Python over small samples."""

import collections
import datetime as dt
import math
import re
import shutil
from decimal import Decimal
from fractions import Fraction

import duckdb
import pytest

from wardstone import jobs
from wardstone.plans import members, patterns
from wardstone.plans.build import build_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def incidents(spark, folder):
    return [r.asDict() for r in jobs.conformed_incidents(spark, folder).collect()]


def test_names_in_force(spark, folder, incidents):
    b, names = build_for(spark, folder), {}
    for year in (2023, 2024):
        found = members.extract_crime_types(members.lake_batch(b.lake, year), members.harbor_batch(b.harbor, year)).collect()
        names[year] = {(1 if r.feed == "harbor" else 2, r.crime_code): r.crime_description for r in found}
    want = {}
    for i in incidents:
        key, at = (i["city_id"], i["crime_code"]), i["occurred_at"]
        first, other = (2023, 2024) if at and at.year <= 2023 else (2024, 2023)
        name = names[first][key] if key in names[first] else names[other].get(key)
        want[i["city_id"], i["source_id"]] = (i["crime_code"], i["crime_description"], name if at else None)
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.incident_types_in_force(spark, folder).collect()} == want


def test_unusual_days_match_sql(spark, folder, tmp_path):
    jobs.conformed_incidents(spark, folder).write.parquet(str(tmp_path / "incidents"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incidents AS SELECT * FROM read_parquet('{tmp_path}/incidents/*.parquet')")
    assert sorted(map(tuple, jobs.unusual_crime_days(spark, folder).collect())) == sorted(
        con.execute(patterns.UNUSUAL_DAYS_SQL).fetchall())


def test_a_planted_spike_is_unusual(spark):
    # made-up incidents: two a day, and once twenty
    start = dt.datetime(2023, 1, 1, 12)
    rows = [(1, "X", start + dt.timedelta(days=d)) for d in range(120) for _ in range(20 if d == 110 else 2)]
    table = spark.createDataFrame(rows, "city_id int, crime_code string, occurred_at timestamp_ntz")
    found = patterns.unusual_days(table).collect()
    assert len(found) == 29 and [r.day for r in found if r.unusual] == [dt.date(2023, 4, 21)]


def test_offenses_together_match_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW harbor_reports AS SELECT * FROM read_parquet('{folder}/harbor_reports.parquet')")
    want = {r[:2]: r[2:] for r in con.execute(patterns.OFFENSES_TOGETHER_SQL).fetchall()}
    found = jobs.offenses_reported_together(spark, folder).collect()
    assert {(r.offense_code, r.other_code): (r.incidents, r.together) for r in found} == {k: v[:2] for k, v in want.items()}
    for r in found:
        assert r.lift == pytest.approx(want[r.offense_code, r.other_code][2])
        assert abs(r.share - Decimal(r.together) / r.incidents) <= Decimal("0.000005")


def test_offense_groups(spark, folder, incidents):
    counts = collections.Counter()
    for i in incidents:
        if i["occurred_at"] and i["crime_description"] is not None:
            crime = i["crime_description"].upper()
            group = next((g for g, starts in patterns.OFFENSE_GROUPS.items() if crime.startswith(tuple(starts))), "other")
            counts[i["occurred_at"].date().replace(day=1), group, i["city_id"]] += 1
    found = {(r.month, r.offense_group): r for r in jobs.compare_offense_groups(spark, folder).collect()}
    assert set(found) == {k[:2] for k in counts}
    for (month, group), r in found.items():
        for city, n, share in ((1, r.harbor_incidents, r.harbor_share), (2, r.lake_incidents, r.lake_share)):
            whole = sum(v for k, v in counts.items() if k[0] == month and k[2] == city)
            assert n == counts[month, group, city]
            assert share == (Decimal(math.floor(Fraction(n, whole) * 100000 + Fraction(1, 2))) / 100000 if whole else None)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[at:] == b[at + 1:] or (len(a) == len(b) and a[at + 1:] == b[at + 1:]))


def corrections(rows):
    """For each spelling the best other one, by comparing all spellings of a district."""
    counts = collections.Counter(r for r in rows if None not in r)
    plain = {k: re.sub(" +", " ", k[1].upper().strip(" ")) for k in counts}
    out = {}
    for a, n in counts.items():
        better = [(1, -counts[b], b[1]) for b in counts if b[0] == a[0] and b != a and plain[a] == plain[b]
                  and (-counts[b], b[1].encode()) < (-n, a[1].encode())]
        better += [(2, -counts[b], b[1]) for b in counts if b[0] == a[0] and one_edit(plain[a], plain[b])
                   and plain[a].split(" ")[-1] == plain[b].split(" ")[-1] and counts[b] >= 10 * n]
        if better:
            out[a] = (n, min(better)[2], -min(better)[1])
    return out


def test_street_corrections(spark, folder, incidents):
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.street_spelling_corrections(spark, folder).collect()}
    assert found == corrections([(i["district"], i["street"]) for i in incidents if i["city_id"] == 1])


def test_planted_typing_errors(spark):
    # made-up streets
    streets = ["OAK ST"] * 30 + ["OAKK ST", "Oak  st", "OK ST", " OAK ST", "OAK CT", "AOK ST", ""] + ["ELM ST"] * 9 + ["ELN ST"]
    table = spark.createDataFrame([(1, "D", s) for s in streets], "city_id int, district string, street string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in patterns.street_corrections(table).collect()}
    assert found == corrections([("D", s) for s in streets])
    assert {s for _, s in found} == {"OAKK ST", "Oak  st", "OK ST", " OAK ST"}


def test_street_corrections_read_the_harbor_feed_alone(spark, folder, tmp_path):
    copy = shutil.copytree(folder, tmp_path / "copy")
    jobs.street_spelling_corrections(spark, str(copy)).collect()
    assert not {"lake", "incidents"} & set(vars(build_for(spark, str(copy))))


def test_many_streets_that_differ_in_one_place(spark):
    # made-up streets
    streets = [f"OAK {chr(0x4E00 + k)} ST" for k in range(300)] + ["OAK  ST", "OAK \u4E05 ST"] * 10 + ["OAK \u4E09 ST"] * 9
    table = spark.createDataFrame([(1, "D", s) for s in streets], "city_id int, district string, street string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in patterns.street_corrections(table).collect()}
    assert found == corrections([("D", s) for s in streets]) and len(found) > 290


def test_hotspot_areas(spark, folder):
    rows = [tuple(r) for r in patterns.incident_positions(*(getattr(build_for(spark, folder), f) for f in (
        "harbor_raw", "lake_raw"))).collect()]
    # made-up crowd on both sides of a cell's border, beside an edge that no binary fraction hits
    rows += [(1, 42.315, -71.1801, "planted")] * 300 + [(1, 42.3149999, -71.185, "planted")] * 300 + [(3, 1.0, 1.0, None)]
    cells = collections.defaultdict(list)
    for city, lat, lon, crime in rows:
        cells[city, math.floor(Decimal(repr(lat)) * 200), math.floor(Decimal(repr(lon)) * 200)].append((lat, lon, crime))
    hot = {c for c, held in cells.items() if len(held) * sum(k[0] == c[0] for k in cells) >= 5 * sum(r[0] == c[0] for r in rows)}
    want = {}
    while hot:
        area, edge = set(), [min(hot)]
        while edge:
            city, y, x = edge.pop()
            if (city, y, x) in hot:
                hot.remove((city, y, x))
                area.add((city, y, x))
                edge += [(city, y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
        inside = [i for c in area for i in cells[c]]
        crimes = collections.Counter(i[2] for i in inside if i[2] is not None)
        want[min(area)] = (len(area), len(inside), min(crimes, key=lambda k: (-crimes[k], k.encode()), default=None),
                           sum(i[0] for i in inside) / len(inside), sum(i[1] for i in inside) / len(inside))
    found = patterns.hotspot_areas(spark.createDataFrame(rows, "city_id int, lat double, lon double, crime string")).collect()
    got = {(r.city_id, int(r.south * 200), int(r.west * 200)): (r.cells, r.incidents, r.most_common_crime, r.center_lat, r.center_lon)
           for r in found}
    assert set(got) == set(want) and len(want) > 0
    for key, values in want.items():
        assert got[key][:3] == values[:3] and got[key][3:] == pytest.approx(values[3:])


def test_column_profiles(spark, folder):
    for table in ("lake_reports", "harbor_reports"):
        raw = spark.read.parquet(f"{folder}/{table}.parquet")
        rows = [tuple(r) for r in raw.collect()]
        found = {r.column_name: tuple(r)[2:] for r in jobs.profile_feed_columns(spark, folder).where(f"table_name = '{table}'").collect()}
        assert found.pop("*") == (len(rows), 0, len(set(rows)), None, None, None, None)
        assert set(found) == set(raw.columns)
        for k, (name, kind) in enumerate(raw.dtypes):
            values = [r[k] for r in rows if r[k] is not None]
            want = (len(rows), len(rows) - len(values), len(set(values)))
            if kind == "string":
                forms = collections.Counter(re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "9", v))) for v in values)
                usual = min(forms, key=lambda f: (-forms[f], f.encode()), default=None)
                want += (sum(not v.strip(" ") for v in values), sum(v.strip(" ") not in ("", v) for v in values), usual,
                         len(values) - forms[usual])
            else:
                want += (None,) * 4
            assert found[name] == want, name


def test_forecasts(spark, data_root):
    """Forecasts beat the same weekday of the week before, and don't see the days that they are tried on."""
    table = jobs.conformed_incidents(spark, f"{data_root}/sf0.01")
    found = patterns.forecast_districts(table).collect()
    counts = collections.Counter((r.city_id, r.district, r.occurred_at.date()) for r in table.where(
        "occurred_at IS NOT NULL AND district IS NOT NULL").collect())
    last = {c: max(k[2] for k in counts if k[0] == c) for c in (1, 2)}
    assert len(found) == 56 * len({k[:2] for k in counts}) and all(r.forecast >= 0 for r in found)
    ours = naive = 0
    for r in found:
        if r.day > last[r.city_id]:
            assert r.actual is None
            continue
        assert r.actual == counts[r.city_id, r.district, r.day]
        before = r.day - dt.timedelta(days=7 * ((r.day - last[r.city_id] + dt.timedelta(days=27)).days // 7 + 1))
        ours += (r.forecast - r.actual) ** 2
        naive += (counts[r.city_id, r.district, before] - r.actual) ** 2
    assert ours <= 0.7 * naive
    for c in last:
        ahead, actual = (sum(v for r in found if r.city_id == c and (r.actual is None) == new and (v := r.forecast if new else r.actual))
                         for new in (True, False))
        assert actual / 2 <= ahead <= 2 * actual
    mixed = table.withColumn("district", patterns.F.expr(
        f"CASE WHEN occurred_at > '{max(last.values()) - dt.timedelta(days=20)}' THEN 'A' ELSE district END"))
    trial = {tuple(r)[:4] for r in found if r.actual is not None}
    assert trial <= {tuple(r)[:4] for r in patterns.forecast_districts(mixed).collect()}
