"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.session import write_and_read


def _linked_to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them.

    ``upwards``: only larger neighbours of each node move (seen from both ends
    of an edge), else only smaller ones, together with the node itself.
    """
    if upwards:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a`` and ``b``).

    Larger and smaller neighbours are linked to the smallest one in turn until
    only stars are left.  Every step is written to the shared folder, and a
    step's work is in proportion to the edges, however long a chain is.
    """
    edges = write_and_read(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .where("a > b").distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = write_and_read(_linked_to_smallest(_linked_to_smallest(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
