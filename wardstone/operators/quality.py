"""Data-quality checks: orphans, duplicate keys, row rules and foreign keys.

Every check is one aggregate over the data (partial aggregation before the
shuffle) returning a small table of counts, so checks can run before a load
and be stored next to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LoadRefused(RuntimeError):
    """A batch broke a rule that refuses the whole load."""


def duplicate_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: duplicate_groups, surplus_rows, max_rows over ``keys`` (NULLs equal).

    All three are 0 for an empty input.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("max_rows"),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raises :class:`LoadRefused` when some key value repeats."""
    repeated = find_duplicate_keys(df, keys).limit(1).count()
    if repeated:
        raise LoadRefused(f"{what}: staged keys {list(keys)} are not unique")


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Counts rows breaking each rule in one pass.

    ``rules`` holds (table_name, rule, column_name, violation) where
    ``violation`` is a boolean column; NULL counts as no violation.
    Returns table_name, rule, column_name, violations.
    """
    aggs = [F.count_if(F.coalesce(v, F.lit(False))).alias(f"_r{i}") for i, (_, _, _, v) in enumerate(rules)]
    counted = df.agg(*aggs)
    stacked = F.stack(F.lit(len(rules)), *[
        x for i, (t, r, c, _) in enumerate(rules)
        for x in (F.lit(t), F.lit(r), F.lit(c), F.col(f"_r{i}"))
    ]).alias("table_name", "rule", "column_name", "violations")
    return counted.select(stacked).withColumn("violations", F.col("violations").cast("long"))


def too_long(col: str, limit: int) -> Column:
    """Character length above ``limit``; NULL never breaks a length rule."""
    return F.char_length(F.col(col)) > F.lit(limit)


def out_of_range(col: str, low: int, high: int) -> Column:
    return ~F.col(col).between(low, high)


def is_missing(col: str) -> Column:
    return F.col(col).isNull()


def count_missing_refs(fact: DataFrame, members: Mapping[str, DataFrame]) -> DataFrame:
    """Per key column of ``fact``: rows whose key has no member, and rows without a key.

    ``members`` maps each key column to the ids of its dimension (one column,
    repeats allowed).  The fact is read once, and its keys are counted by value
    before they are looked up, so a busy key reaches the join as one row.
    Returns key_column, missing_keys, null_keys; zeros are kept.
    """
    keys = fact.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("key")) for c in members])).alias("k"))
    counted = keys.groupBy("k.key_column", "k.key").agg(F.count(F.lit(1)).alias("rows"))
    known = reduce(DataFrame.unionByName, [
        ids.select(F.lit(c).alias("key_column"), F.col(ids.columns[0]).cast("long").alias("key")).distinct()
        for c, ids in members.items()]).withColumn("known", F.lit(True))
    looked_up = counted.join(known, ["key_column", "key"], "left")

    def rows(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("key_column") == column) & condition, F.col("rows"))), F.lit(0))

    absent = F.col("key").isNull()
    totals = looked_up.agg(*[total for c in members for total in (
        rows(c, ~absent & F.col("known").isNull()).alias(f"missing {c}"), rows(c, absent).alias(f"null {c}"))])
    return totals.select(F.stack(F.lit(len(members)), *[
        x for c in members for x in (F.lit(c), F.col(f"missing {c}"), F.col(f"null {c}"))
    ]).alias("key_column", "missing_keys", "null_keys"))
