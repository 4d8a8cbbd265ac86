"""Dense, repeatable row numbers.

A global ``row_number()`` without a partition moves every row into one task.
Here rows are range-partitioned on the ordering key, numbered inside each
partition, written once, and then shifted by the row counts of all earlier
partitions.  Only one small table of per-partition counts (at most one row per
shuffle partition) is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstone.session import write_and_read

_POS = "__pos"
_PART = "__part"
_OFFSET = "__offset"
_BLOCK = "__block"
_BITS = "__bits"
_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[str | Column], id_col: str,
                start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Adds ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order (unique over the rows) for the numbers to
    be repeatable.  ``start`` may be a literal or a column expression such as
    a multiple of a micro-batch id.  Without ``partitions`` Spark chooses how
    many tasks share the rows.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranges.sortWithinPartitions(*order).withColumn(_POS, F.monotonically_increasing_id())
    # Fix partition boundaries and in-partition positions once, so the counts
    # below and the numbers agree even if a task is retried.
    ordered = write_and_read(ordered, "numbered")
    part = F.shiftright(F.col(_POS), 33)
    counts = ordered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    return (ordered.join(F.broadcast(offsets), part == F.col(_PART))
            .withColumn(id_col, (base + F.col(_OFFSET) + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)) + 1)
                        .cast("long"))
            .drop(_POS, _PART, _OFFSET))


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest id in use (0 for an empty or missing table); a single aggregate."""
    if df is None:
        return 0
    row = df.agg(F.max(id_col)).first()
    return int(row[0]) if row and row[0] is not None else 0


def number_by_position(df: DataFrame, groups: Sequence[str], position: str, id_col: str,
                       start: int | Column = 0, block: int = 1 << 13) -> DataFrame:
    """Dense ids in the order of ``groups`` then ``position``, without moving a row.

    ``(groups, position)`` must be unique, as a file and a row index within it
    are.  A small table holds how many rows come before each group.  In a group
    without gaps, such as a whole file, a row's position then gives its number.
    A group with gaps is cut into blocks of ``block`` consecutive positions (at
    most 32,768).  Every task gets the rows before each block and the block's
    positions, one bit each, and counts the bits up to a row's own.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    spans = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"), F.min(position).alias("__first"),
                                    F.max(position).alias("__last"))
    before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    gaps = F.col("__last") - F.col("__first") + 1 > F.col("__n")
    # Written, so that its size is known and the planner can broadcast it.
    spans = write_and_read(spans.select(*groups, "__first", gaps.alias("__gaps"),
                                        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET)), "spans")
    whole = (df.join(spans.where("NOT __gaps"), groups)
             .withColumn(id_col, (base + F.col(_OFFSET) + F.col(position) - F.col("__first") + 1).cast("long"))
             .select(*df.columns, id_col))
    mixed = spans.where("__gaps")
    if mixed.isEmpty():
        return whole
    earlier = Window.partitionBy(*groups).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    marks = _position_bits(df, groups, position, block).join(F.broadcast(mixed), groups).select(
        *groups, _BLOCK, _BITS, (F.col(_OFFSET) + F.coalesce(F.sum(F.bitmap_count(_BITS)).over(earlier), F.lit(0))).alias(_OFFSET))
    bit = F.pmod(F.col(position), F.lit(block)).cast("int")
    up_to_row = F.pow(F.lit(2), bit % 8 + 1).cast("int") - 1
    inside = (F.bitmap_count(F.substring(_BITS, F.lit(1), F.shiftright(bit, 3)))
              + F.bit_count(_byte_with(bit).bitwiseAND(up_to_row)))
    dealt = (df.withColumn(_BLOCK, _block_of(position, block))
             .join(F.broadcast(write_and_read(marks, "positions")), [*groups, _BLOCK])
             .withColumn(id_col, (base + F.col(_OFFSET) + inside).cast("long"))
             .select(*df.columns, id_col))
    return dealt if spans.where("NOT __gaps").isEmpty() else whole.unionByName(dealt)


def rows_with_ids(df: DataFrame, ids: DataFrame, id_col: str, present: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``id_col`` is in ``ids`` (is not, with ``present`` off).

    For dense ids from 0 on.  Every task gets them as one bit each, so that the
    rows of ``df``, however wide, stay where they are.
    """
    block = 1 << 15
    marks = F.broadcast(_position_bits(ids, [], id_col, block))
    bit = F.pmod(F.col(id_col), F.lit(block)).cast("int")
    held = F.coalesce(F.getbit(_byte_with(bit), bit % 8) == 1, F.lit(False))
    return (df.withColumn(_BLOCK, _block_of(id_col, block)).join(marks, _BLOCK, "left")
            .where(held if present else ~held).select(*df.columns))


def _block_of(position: str, block: int) -> Column:
    return F.call_function("div", F.col(position).cast("long"), F.lit(block).cast("long"))


def _position_bits(df: DataFrame, groups: Sequence[str], position: str, block: int) -> DataFrame:
    """The positions that each block of each group holds, one bit each."""
    bits = F.bitmap_construct_agg(F.pmod(F.col(position), F.lit(block)).cast("long"))
    return df.groupBy(*groups, _block_of(position, block).alias(_BLOCK)).agg(
        F.substring(bits, F.lit(1), F.lit(-(-block // 8))).alias(_BITS))


def _byte_with(bit: Column) -> Column:
    """The byte that holds ``bit``, as a number."""
    return F.conv(F.hex(F.substring(_BITS, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
