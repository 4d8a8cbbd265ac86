"""Shards along a Hilbert curve, so that filters on several columns at once skip most files.

Source, language and length of a document are quantised into cells of equal
share and give a point in a cube.  The Hilbert curve runs through the cube's
cells so that neighbours on the curve are neighbours in the cube.  Documents are
sorted by their place on the curve and cut into runs: each run covers a small
range of every column, and the minima and maxima that Parquet keeps for each
file rule most files out.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstone.session import write_and_read

# Each dimension is cut into 2 ** BITS cells.
BITS = 5


@cache
def curve_steps(dimensions: int) -> list[int]:
    """How the curve continues inside a cell, for every way in which it may run through it.

    A curve enters a cube at one corner and leaves along one axis: corner
    times axis number the ways.  The entry for a way and a half of each
    dimension (one bit each) holds the way inside that part, shifted by
    ``dimensions`` bits, and the part's place along the curve.
    """
    n, corners = dimensions, 1 << dimensions

    def turned(value: int, by: int) -> int:  # rotates the n lowest bits to the left
        by %= n
        return (value << by | value >> (n - by)) & (corners - 1)

    def gray(value: int) -> int:
        return value ^ value >> 1

    places = {gray(k): k for k in range(corners)}
    steps = []
    for way in range(corners * n):
        corner, axis = divmod(way, n)
        for part in range(corners):
            place = places[turned(part ^ corner, -axis - 1)]
            enter = gray((place - 1) // 2 * 2) if place else 0
            odd = place if place % 2 else max(place - 1, 0)
            ahead = (~odd & odd + 1).bit_length() - 1  # its trailing ones: the axis on which this part is left
            inner = (corner ^ turned(enter, axis + 1)) * n + (axis + ahead + 1) % n
            steps.append(inner << n | place)
    return steps


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point, whose coordinates have ``bits`` bits each."""
    n = len(cells)
    steps = F.array(*map(F.lit, curve_steps(n)))

    def descend(state: Column, level: Column) -> Column:
        part = F.lit(0)
        for k, cell in enumerate(cells):
            part = part + F.call_function("shiftleft", F.call_function("shiftright", cell, level).bitwiseAND(1), F.lit(k))
        step = F.get(steps, F.shiftleft(state["way"], n) + part)
        return F.struct(F.shiftright(step, n).alias("way"),
                        (F.shiftleft(state["index"], n) + step.bitwiseAND((1 << n) - 1)).alias("index"))

    start = F.struct(F.lit(0).alias("way"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.array(*[F.lit(b) for b in range(bits - 1, -1, -1)]), start, descend, lambda s: s["index"])


def _in_order(column: str, beginning: int) -> Column:
    """A number in the order of a text column: its next seven bytes after the beginning that all values share."""
    following = F.substring(F.col(column).cast("binary"), beginning + 1, 7)
    return F.conv(F.hex(F.rpad(following, 7, F.lit(b"\x00"))), 16, 10).cast("long")


def quantised(rows: DataFrame, columns: list[str], bits: int = BITS) -> DataFrame:
    """Adds ``cell0``, ``cell1`` and so on: the cell (0 to 2 ** bits - 1) of each column's value; for NULL the first.

    Cells hold about equal shares of all rows, as far as frequent values allow.
    """
    texts = [c for c, kind in rows.dtypes if c in columns and kind == "string"]
    ends = rows.agg(*[f(c).alias(f"{f.__name__} {c}") for c in texts for f in (F.min, F.max)], F.count(F.lit(1))).first()
    values = {}
    for c in columns:
        values[c] = F.col(c).cast("double")
        if c in texts:
            low, high = ((ends[f"{f} {c}"] or "").encode() for f in ("min", "max"))
            shared = next((k for k, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
            values[c] = _in_order(c, shared)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(v, shares).alias(c) for c, v in values.items()]).first()
    # Cells are columns of their own, so that no row is compared with the cuts more than once.
    valued = rows.select("*", *[v.alias(f"value{k}") for k, v in enumerate(values.values())])
    return valued.select(*rows.columns, *[
        F.coalesce(sum([(F.col(f"value{k}") > cut).cast("int") for cut in cuts[c] or []], F.lit(0)), F.lit(0)).alias(f"cell{k}")
        for k, c in enumerate(columns)])


def assign_shards(docs: DataFrame, shards: int = 16, balance: str = "rows") -> DataFrame:
    """The shard of every document (from 0 on) and its ``slot`` there (from 0 on, without gaps).

    With ``balance`` as ``rows``, shards differ by one row at most; with
    ``bytes``, by about the size of one document.  Documents of one cell follow
    each other by the checksum of their text and then by ``doc_id``, so equal
    texts stay together.  Returns ``doc_id``, ``size`` (bytes of the text, plus
    1), ``text_crc32``, ``shard`` and ``slot`` for each row.  NULL counts as
    the empty text; an empty table gives no rows.
    """
    if balance not in ("rows", "bytes"):
        raise ValueError(f"balance must be rows or bytes, not {balance}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = write_and_read(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    order = ["place", "text_crc32", "doc_id"]
    placed = write_and_read(quantised(rows, ["source", "lang", "size"]).select(
        "doc_id", "size", "text_crc32", curve_index(list(map(F.col, ("cell0", "cell1", "cell2")))).alias("place")), "placed")
    placed = write_and_read(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "sorted")
    weight = F.col("size") if balance == "bytes" else F.lit(1).cast("long")
    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy(part).agg(F.sum(weight).alias("weight"), F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    # One row for each partition: small enough for one task and for a broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.coalesce(F.sum("weight").over(earlier), F.lit(0)).alias("weight_before"),
                         F.sum("weight").over(Window.partitionBy()).alias("whole"))
    ranked = placed.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("rank", F.col("at") + F.col("shift"))
    if balance == "rows":
        before = F.col("rank")
    else:
        inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        before = F.col("weight_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    ranked = write_and_read(ranked.select("doc_id", "size", "text_crc32", "rank", F.call_function(
        "div", before * shards, F.col("whole")).cast("int").alias("shard")), "ranked")
    firsts = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    return ranked.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, balance: str = "bytes") -> None:
    """Writes ``docs`` with all columns as one folder of Parquet files for each shard, in curve order.

    ``doc_id`` must be unique; rows without it are left out.
    """
    places = assign_shards(docs, shards, balance).select("doc_id", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    order = ["_shard", "_slot"]
    (docs.join(places, "doc_id").repartitionByRange(*order).sortWithinPartitions(*order).drop("_slot")
     .write.partitionBy("_shard").parquet(path))
