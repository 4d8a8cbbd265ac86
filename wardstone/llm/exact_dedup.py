"""Exact duplicates, found with counting quotient filters.

Each partition counts its documents' 64-bit fingerprints in counting quotient
filters: a fingerprint's high bits choose the quotient, whose run holds the
sorted remainders (the low bits) with their counts.  Filters of all partitions
merge without loss, run by run.  Only fingerprints counted more than once go
on to the byte check, which compares the SHA-256 of the whole normalised text,
so texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.llm.tables import map_batches, without
from wardstone.llm.words import slices, text_buffer
from wardstone.session import write_and_read

# 4096 quotients: one run of a merged filter stays below 100 MB for 20 billion documents.
QUOTIENT_BITS = 12
# Fingerprints counted in one filter before the next one of the same partition is begun.
FILTER_CAPACITY = 4_000_000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, SHA-256 of the text with A-Z lowered, and its first 64 bits as the fingerprint."""

    def digest(batches):
        for batch in slices(batches):
            data, at = text_buffer(batch.column("text"))
            raw = data.tobytes().lower()  # of bytes: lowers A-Z only
            found = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield {"doc_id": batch.column("doc_id"), "digest": found,
                   "fingerprint": np.frombuffer(b"".join(found), np.int64)[::4]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), digest,
                       "doc_id long, digest binary, fingerprint long")


def _filter_rows(fingerprints: list[np.ndarray]):
    """One counting quotient filter, a row for each quotient in use."""
    values, counts = np.unique(np.concatenate(fingerprints).view(np.uint64), return_counts=True)
    shift = np.uint64(64 - QUOTIENT_BITS)
    quotients, starts = np.unique(values >> shift, return_index=True)
    offsets = pa.array([*starts, len(values)], pa.int32())
    remainders = (values & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    return {"quotient": quotients.astype(np.int32),
            "remainders": pa.ListArray.from_arrays(offsets, pa.array(remainders)),
            "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))}


def partition_filters(digests: DataFrame) -> DataFrame:
    """The counting quotient filters of each partition."""

    def build(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch.column("fingerprint").to_numpy())
            size += len(batch)
            if size >= FILTER_CAPACITY:
                yield _filter_rows(held)
                held, size = [], 0
        if size:
            yield _filter_rows(held)

    return map_batches(digests.select("fingerprint"), build,
                       "quotient int, remainders array<long>, counts array<long>")


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Merges filters run by run and returns the fingerprints with a count above one."""

    def merge(table: pa.Table) -> pa.Table:
        remainders = table.column("remainders").combine_chunks().flatten().to_numpy()
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        order = np.argsort(remainders, kind="stable")  # the runs are sorted: this merges them
        remainders, counts = remainders[order], counts[order]
        starts = np.flatnonzero(np.concatenate(([True], remainders[1:] != remainders[:-1])))
        repeated = remainders[starts[np.add.reduceat(counts, starts) > 1]].astype(np.uint64)
        quotient = np.uint64(table.column("quotient")[0].as_py())
        whole = (quotient << np.uint64(64 - QUOTIENT_BITS)) | repeated
        return pa.table({"fingerprint": whole.view(np.int64)})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when they are identical after lowering A-Z; NULL counts as
    the empty text.  The row with the largest ``doc_id`` stays.  Returns one
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``.  Rows that repeat a ``doc_id`` count separately in
    ``group_size`` and share one decision; a row without ``doc_id`` is kept
    only if its whole group has none.  An empty table gives no rows.
    """
    digests = write_and_read(text_digests(docs), "digests")
    repeated = repeated_fingerprints(partition_filters(digests))
    # Equal texts have equal digests: grouping by digest aggregates before the shuffle, however large a group.
    groups = (digests.join(repeated, "fingerprint")
              .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    size = F.coalesce("group_size", F.lit(1))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, "digest", "left")
            .select("doc_id", keep.alias("keep_id"), size.cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies that :func:`exact_duplicates` rejects; all columns stay."""
    dropped = exact_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id")
    return without(docs, dropped)
