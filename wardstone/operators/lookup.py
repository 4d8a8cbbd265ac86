"""Surrogate-key lookup: stamp a dimension's id on every row that matches it.

The dimension is first reduced to one row per match key (the highest id
wins when several members share it), then left-joined, so the row count of
the input never changes and a miss - or a NULL input - stays NULL.  The
dimension side is a small materialised table; the planner broadcasts it after
checking its size and otherwise falls back to a shuffle join with skew
handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(df: DataFrame, dim: DataFrame, on: Mapping[str, str | Column], key: str,
               alias: str | None = None) -> DataFrame:
    """Adds ``alias`` (default ``key``): the id of the member whose columns equal ``on``.

    ``on`` maps dimension columns to the input's column names or expressions.
    Text compares exactly; NULL never matches.
    """
    out = alias or key
    prefix = f"__{out}_"
    members = (dim.groupBy(*on.keys()).agg(F.max(key).alias(out))
               .select(*[F.col(c).alias(prefix + c) for c in on], F.col(out)))
    cond = None
    for dim_col, value in on.items():
        left = F.col(value) if isinstance(value, str) else value
        term = left == F.col(prefix + dim_col)
        cond = term if cond is None else cond & term
    return df.join(members, cond, "left").drop(*[prefix + c for c in on])


def scalar_lookup(df: DataFrame, other: DataFrame, on: Sequence[str], value: str) -> DataFrame:
    """Adds ``value`` of the one row of ``other`` with the same ``on`` columns, or NULL if there is none.

    A row that finds several members stops the job with an error, instead of
    being multiplied; members that no row asks for may repeat.
    """
    members = other.groupBy(*on).agg(F.first(value).alias("__value"), F.count(F.lit(1)).alias("__members"))
    message = F.concat(F.lit(f"several members give {value} for {', '.join(on)} = "),
                       F.concat_ws(", ", *[F.col(c).cast("string") for c in on]))
    one = F.when(F.col("__members") > 1, F.raise_error(message).cast(other.schema[value].dataType)).otherwise(F.col("__value"))
    return df.join(members, list(on), "left").select(*[df[c] for c in df.columns], one.alias(value))
