"""The curve over a whole cube, and the balance and pruning of shards."""

import zlib

import pytest
from pyspark.sql import functions as F

from wardstone.llm import sharding


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_cube(spark, dimensions, bits):
    axes = [F.shiftright("id", bits * k).bitwiseAND((1 << bits) - 1).cast("int").alias(f"c{k}") for k in range(dimensions)]
    points = spark.range(1 << dimensions * bits).select(*axes)
    index = sharding.curve_index([F.col(f"c{k}") for k in range(dimensions)], bits)
    path = sorted((r["index"], tuple(r)[:-1]) for r in points.withColumn("index", index).collect())
    assert [i for i, _ in path] == list(range(1 << dimensions * bits))
    assert {sum(abs(x - y) for x, y in zip(a, b, strict=True)) for (_, a), (_, b) in zip(path, path[1:], strict=False)} == {1}


TEXTS = [None, "", "é", *[f"some text {k}" * (1 + k * k % 90) for k in range(400)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ["en", "de", None][k % 3], f"site{k % 11}", 0, "x") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, size string")


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced(docs, balance):
    rows = sharding.assign_shards(docs, 7, balance).collect()
    raw = [(t or "").encode() for t in TEXTS]
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in enumerate(raw)}
    held = [[r for r in rows if r.shard == s] for s in range(7)]
    assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held)
    loads = [sum(r["size"] if balance == "bytes" else 1 for r in h) for h in held]
    assert max(loads) - min(loads) <= (2 * max(map(len, raw)) if balance == "bytes" else 1)


def test_odd_tables(spark, docs):
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    same = docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                       F.lit(None).cast("string").alias("lang"), F.lit("a").alias("source"))
    assert sorted((r.shard, r.slot) for r in sharding.assign_shards(same.limit(5), 2).collect()) == [
        (0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]


def test_filters_need_few_files(spark, docs, tmp_path):
    path = f"{tmp_path}/shards"
    sharding.write_shards(docs.drop("shard"), path, 16)
    written = spark.read.parquet(path)
    assert set(written.columns) == {*docs.columns, "_shard"} - {"shard"} and written.count() == len(TEXTS)
    ranges = written.groupBy("_shard").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("source", "lang") for f in (F.min, F.max)])
    needed = ranges.where("'site3' BETWEEN min_source AND max_source AND 'de' BETWEEN min_lang AND max_lang")
    assert 0 < needed.count() <= 8
