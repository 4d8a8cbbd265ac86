"""Streams that stop midway, and files that arrive between runs."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from wardstone.plans import latest, staging
from wardstone.sources.feeds import SOURCE_FILE, SOURCE_ROW
from wardstone.sources.store import TableStore
from wardstone.streaming import streams


@pytest.mark.parametrize("merge_after", [1, 20])
def test_latest_records_after_a_crash_and_new_files(spark, data_root, tmp_path, monkeypatch, merge_after):
    monkeypatch.setattr(streams, "MERGE_AFTER", merge_after)
    raw = spark.read.parquet(f"{data_root}/odd/lake_reports.parquet")
    arriving, root = f"{tmp_path}/arrived-*", f"{tmp_path}/stream"

    def arrive(number):
        raw.where(F.pmod(F.xxhash64("id", "updated_on"), F.lit(4)) == number).coalesce(1).write.parquet(
            f"{tmp_path}/arrived-{number}")

    def check(found):
        so_far = spark.read.parquet(arriving).withColumns(
            {SOURCE_FILE: F.col("_metadata.file_path"), SOURCE_ROW: F.col("_metadata.row_index")})
        want = latest.latest_records(staging.lake_values(so_far))
        assert found.columns == want.columns and found.count() == want.count() > 0
        assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0

    arrive(0)
    check(streams.stream_latest_lake(spark, arriving, root))
    arrive(1)
    write = TableStore._write_text

    def fail(store, path, text):
        raise OSError("the batch is written, its marker is not")

    monkeypatch.setattr(TableStore, "_write_text", fail)
    with pytest.raises(StreamingQueryException):
        streams.stream_latest_lake(spark, arriving, root)
    monkeypatch.setattr(TableStore, "_write_text", write)
    check(streams.stream_latest_lake(spark, arriving, root))
    arrive(2)
    arrive(3)
    check(streams.stream_latest_lake(spark, arriving, root))
    check(streams.stream_latest_lake(spark, arriving, root))  # nothing new
    merged = TableStore(spark, root).versions("merged")
    assert merged == ([2, 3] if merge_after == 1 else [])


def test_a_version_is_written_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for rows in (3, 5):
        store.publish_version("counts", 1, spark.range(rows))
    store.publish_version("counts", 2, spark.range(7))
    assert [spark.read.parquet(p).count() for p in store.committed_paths("counts")] == [3, 7]
    assert len(store.committed_paths("counts", after=1)) == 1
