"""Dimension maintenance as set operations: insert-only and types 1, 2 and 3.

Each function takes the dimension's current state and a staged batch and
returns the dimension's complete next state; callers publish it as a new
version.  Existing surrogate ids never change; new members are numbered after
the largest id in use, in natural-key order, with :func:`number_rows`.
Windows are partitioned by the natural key, whose groups hold a handful of
versions, never incident-sized data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstone.operators.numbering import max_id, number_rows

OPEN_END = dt.date(9999, 12, 31)
CURRENT = "Current"
EXPIRED = "Expired"


def _append_new(dim: DataFrame, new: DataFrame, id_col: str, order: Sequence[str],
                columns: Sequence[str], id_type: str = "long") -> DataFrame:
    start = max_id(dim, id_col)
    numbered = number_rows(new, list(order), id_col, start=start)
    numbered = numbered.withColumn(id_col, F.col(id_col).cast(id_type))
    return dim.select(*columns).unionByName(numbered.select(*columns))


def insert_missing(dim: DataFrame, staged: DataFrame, keys: Sequence[str], id_col: str,
                   order: Sequence[str] | None = None, id_type: str = "long") -> DataFrame:
    """Insert-only load: staged members whose keys are unseen get new ids.

    The batch is not deduplicated; callers pass distinct members.
    """
    columns = [id_col, *[c for c in dim.columns if c != id_col]]
    new = staged.join(dim.select(*keys), list(keys), "left_anti")
    return _append_new(dim, new, id_col, order or keys, columns, id_type)


def scd2_replay(dim: DataFrame, staged: DataFrame, key: str, attr: str, seq: str,
                as_of: dt.date, id_col: str) -> DataFrame:
    """Type 2 history that keeps every change inside one batch.

    For each staged key the sequence is: its Current value (if any), then its
    staged values ordered by ``seq``; an entry equal to the one before it is
    dropped.  Every entry after the Current one becomes a version effective
    ``as_of``; all but the last are Expired on ``as_of`` and the last is Current
    until 9999-12-31.  Unstaged keys are untouched.
    """
    as_of_lit = F.lit(as_of)
    current = (dim.where(F.col("status") == CURRENT)
               .select(key, attr, F.lit(0).alias("_seq"), F.col(id_col).alias("_old_id")))
    steps = staged.select(key, attr, F.col(seq).cast("int").alias("_seq"),
                          F.lit(None).cast("long").alias("_old_id"))
    anchored = current.join(steps.select(key).distinct(), key, "left_semi").unionByName(steps)
    by_key = Window.partitionBy(key).orderBy("_seq")
    kept = (anchored.withColumn("_prev", F.lag(attr).over(by_key))
            .withColumn("_rn", F.row_number().over(by_key))
            .where((F.col("_rn") == 1) | ~F.col(attr).eqNullSafe(F.col("_prev"))))
    kept = kept.withColumn("_last", F.lead("_seq").over(by_key).isNull())
    expire = (kept.where((F.col("_seq") == 0) & ~F.col("_last"))
              .select(F.col("_old_id").alias(id_col), F.lit(True).alias("_expire")))
    new = (kept.where(F.col("_seq") > 0)
           .select(key, attr, "_seq",
                   as_of_lit.alias("effective_date"),
                   F.when(F.col("_last"), F.lit(OPEN_END)).otherwise(as_of_lit).alias("expiration_date"),
                   F.when(F.col("_last"), F.lit(CURRENT)).otherwise(F.lit(EXPIRED)).alias("status")))
    updated = (dim.join(expire, id_col, "left")
               .withColumn("expiration_date",
                           F.when(F.col("_expire"), as_of_lit).otherwise(F.col("expiration_date")))
               .withColumn("status", F.when(F.col("_expire"), F.lit(EXPIRED)).otherwise(F.col("status")))
               .drop("_expire"))
    columns = [id_col, key, attr, "effective_date", "expiration_date", "status"]
    return _append_new(updated, new, id_col, [key, "_seq"], columns)


def scd2_merge(dim: DataFrame, staged: DataFrame, key: str, attr: str,
               as_of: dt.date, id_col: str) -> DataFrame:
    """Type 2 applied set-wise, as one merge statement would.

    First every Current row whose key is staged with any different value is
    Expired on ``as_of``.  Then every staged (key, value) whose key has no
    remaining Current row is inserted as Current.  A key staged with two
    values therefore ends with both Current.
    """
    as_of_lit = F.lit(as_of)
    pairs = staged.select(key, attr).distinct()
    current = dim.where(F.col("status") == CURRENT)
    c, s = current.alias("c"), pairs.alias("s")
    expire = (c.join(s, (F.col(f"c.{key}") == F.col(f"s.{key}"))
                     & ~F.col(f"c.{attr}").eqNullSafe(F.col(f"s.{attr}")), "left_semi")
              .select(F.col(id_col), F.lit(True).alias("_expire")))
    updated = (dim.join(expire, id_col, "left")
               .withColumn("expiration_date",
                           F.when(F.col("_expire"), as_of_lit).otherwise(F.col("expiration_date")))
               .withColumn("status", F.when(F.col("_expire"), F.lit(EXPIRED)).otherwise(F.col("status")))
               .drop("_expire"))
    still_current = updated.where(F.col("status") == CURRENT).select(key)
    new = (pairs.join(still_current, key, "left_anti")
           .withColumns({"effective_date": as_of_lit, "expiration_date": F.lit(OPEN_END),
                         "status": F.lit(CURRENT)}))
    columns = [id_col, key, attr, "effective_date", "expiration_date", "status"]
    return _append_new(updated, new, id_col, [key, attr], columns)


def scd1_upsert(dim: DataFrame, staged: DataFrame, match: Sequence[str], attrs: Sequence[str],
                id_col: str) -> DataFrame:
    """Type 1: overwrite attributes in place, keyed on ``match``.

    A staged member whose match key is unknown is inserted, every variant of
    it.  An existing row whose match key is staged but whose exact values are
    not takes the lowest staged variant (ordered by ``attrs``), keeping its
    id.  Rows whose exact values are staged, or whose key is not staged, stay.
    """
    match, attrs = list(match), list(attrs)
    members = staged.select(*match, *attrs).distinct()
    lowest = (members.groupBy(*match)
              .agg(F.min(F.struct(*attrs)).alias("_low")))
    exact = members.withColumn("_exact", F.lit(True))
    joined = (dim.join(exact, match + attrs, "left")
              .join(lowest, match, "left"))
    overwrite = F.col("_low").isNotNull() & F.col("_exact").isNull()
    updated = joined.select(
        *[F.col(c) for c in dim.columns if c not in attrs],
        *[F.when(overwrite, F.col(f"_low.{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
    )
    new = members.join(dim.select(*match), match, "left_anti")
    columns = dim.columns
    return _append_new(updated, new, id_col, match + attrs, columns)


def scd3_rename(dim: DataFrame, batches: DataFrame, key: str, name: str, batch: str,
                id_col: str, current: str, previous: str, id_type: str = "int") -> DataFrame:
    """Type 3: current name plus the name it replaced, over ordered batches.

    Per key the sequence is its current name, then its names by ``batch``;
    repeats of the previous entry are dropped.  The last entry becomes the
    current name and the one before it, if this load made a change, the
    previous name.  New keys are numbered by first batch, then key.
    """
    existing = dim.select(F.col(key), F.col(current).alias("_name"), F.lit(0).alias("_seq"))
    listed = batches.select(F.col(key), F.col(name).alias("_name"),
                            F.col(batch).cast("int").alias("_seq")).distinct()
    by_key = Window.partitionBy(key).orderBy("_seq")
    seq = (existing.unionByName(listed)
           .withColumn("_prev", F.lag("_name").over(by_key))
           .where(F.col("_prev").isNull() | (F.col("_name") != F.col("_prev")))
           .withColumn("_back", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_seq")))))
    summary = seq.groupBy(key).agg(
        F.max(F.when(F.col("_back") == 1, F.col("_name"))).alias("_current"),
        F.max(F.when(F.col("_back") == 2, F.col("_name"))).alias("_previous"),
        F.min("_seq").alias("_first"),
    )
    others = [c for c in dim.columns if c not in (id_col, key, current, previous)]
    known = (dim.join(summary, key, "left")
             .select(F.col(id_col), F.col(key),
                     F.coalesce(F.col("_current"), F.col(current)).alias(current),
                     *[F.col(c) for c in others],
                     F.coalesce(F.col("_previous"), F.col(previous)).alias(previous)))
    new = (summary.join(dim.select(key), key, "left_anti")
           .select(F.col(key), F.col("_current").alias(current), "_first",
                   *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in others],
                   F.col("_previous").alias(previous)))
    columns = dim.columns
    return _append_new(known.select(*columns), new, id_col, ["_first", key], columns, id_type)
