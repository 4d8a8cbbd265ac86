"""Reading the corpus tables and handing texts to tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstone.session import write_and_read


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ``benchmark``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


# Rows with a few numbers each that are sent to every executor: at most about 20 MB.
BROADCAST_ROWS = 300_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Marks a written table of ids for broadcasting if it is small enough; a larger one is shuffled.

    Joining texts with a broadcast table leaves the texts where they are.
    """
    return F.broadcast(ids) if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else ids


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, with all its columns, but for the rows whose ``doc_id`` is in ``dropped``.

    Rows without ``doc_id`` stay.
    """
    dropped = broadcast_if_small(write_and_read(dropped.select("doc_id"), "dropped"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _give_back_memory() -> None:
    """Returns freed memory to the system; Python workers live on and would hold an earlier task's beside the next one's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Runs ``function`` over the Arrow batches of each partition.

    ``function`` yields dictionaries of columns; they are turned into batches
    of ``schema`` here, so that a task's columns always have the declared types.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType, _parse_datatype_string

    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches):
        _give_back_memory()
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array)
                 else columns[f.name].cast(f.type) for f in arrow], schema=arrow)
            del columns
        _give_back_memory()

    return df.mapInArrow(run, struct)
