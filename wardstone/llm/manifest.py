"""A Merkle tree over a dataset, which proves what every row held when the manifest was made.

Each source has its own tree over its rows in order of ``doc_id``, and the roots
of the sources are the leaves of one more tree.  Nodes are labelled with the
interval of leaf ranks that they cover.  A node lies under another one exactly
if its interval lies within the other's, so ancestors are attached by joins on
the level's bucket of ranks, and the siblings of a node are what its parent
covers besides the node's own interval.

Trees are climbed down from their roots.  A parent has at most ``FANOUT``
children, so no join has a hot key, however large one source is, and only the
last join touches all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstone.operators.numbering import number_rows
from wardstone.session import write_and_read

# Nodes that are hashed into one parent.
FANOUT = 16
# The tree over the roots of all sources; sources have the numbers from 0 on.
TOP = -1


@dataclass(frozen=True)
class Manifest:
    """What is kept of a dataset.

    ``leaves`` has a row for each document: ``source``, ``doc_id``, ``digest``,
    the ``tree`` of its source with its ``size``, and its rank as ``low`` and
    ``high``.  ``nodes`` has all inner nodes with their ``level`` and ``children``.
    """

    leaves: DataFrame
    nodes: DataFrame

    def save(self, path: str) -> None:
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/nodes"))


def row_digests(docs: DataFrame) -> DataFrame:
    """``source``, ``doc_id`` and the SHA-256 of each row.

    A field goes in as its number of bytes, a colon and its text, or as ``-`` if it is NULL.
    """
    texts = [F.col(f).cast("string") for f in ("doc_id", "source", "lang", "n_chars", "text")]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return docs.select(F.col("source").cast("string"), F.col("doc_id").cast("long"),
                       F.sha2(F.concat(*fields), 256).alias("digest"))


def _plant(digests: DataFrame) -> DataFrame:
    """Numbers the rows of each source by ``doc_id`` (equal ones by digest) and the sources by name, from 0 on."""
    order = ["source", "doc_id", "digest"]
    rows = write_and_read(digests, "digests").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = write_and_read(rows.withColumn("at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("at", 33)
    # Where each source begins in each partition, and how many of its rows earlier partitions hold.
    runs = write_and_read(rows.groupBy("source", part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")), "runs")
    trees = number_rows(runs.select("source").distinct(), ["source"], "tree", start=-1)
    whole = Window.partitionBy("source")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("*", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(whole).alias("size")).alias("runs")
    runs = runs.join(trees.alias("trees"), F.expr("runs.source <=> trees.source")).select(
        F.col("runs.source").alias("of"), "part", "shift", "size", "tree")
    # A source is dealt out by partition here, so that a large one stays spread.
    placed = rows.join(write_and_read(runs, "runs"), F.col("source").eqNullSafe(F.col("of")) & (part == F.col("part")))
    rank = F.col("at") + F.col("shift")
    return placed.select("tree", "size", rank.alias("low"), rank.alias("high"), "digest", "source", "doc_id")


def _grow(nodes: DataFrame) -> DataFrame:
    """All inner nodes over the given leaves; a tree that has come down to one node grows no further."""
    spark = nodes.sparkSession
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = [spark.createDataFrame([], "tree long, size long, level int, low long, high long, digest string, "
                                        "children array<struct<low:long,high:long,digest:string>>")]
    width = 1
    while width < largest:
        grown = nodes.where(F.col("size") > width).groupBy(
            "tree", "size", F.floor(F.col("low") / (width * FANOUT))).agg(
            F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
        width *= FANOUT
        nodes = write_and_read(grown.select(
            "tree", "size", F.lit(len(levels)).alias("level"), F.col("children")[0]["low"].alias("low"),
            F.element_at("children", -1)["high"].alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "nodes")
        levels.append(nodes)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionAll(level)
    return out


def _is_root() -> Column:
    return (F.col("low") == 0) & (F.col("high") == F.col("size") - 1)


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of a table with ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.

    NULL is a value like others, also as a source, which then comes first.
    Rows that repeat a ``doc_id`` are leaves of their own.  Further columns
    don't count.  The manifest of an empty table is empty.
    """
    leaves = write_and_read(_plant(row_digests(docs)), "leaves")
    nodes = write_and_read(_grow(leaves), "nodes")
    roots = write_and_read(_roots(Manifest(leaves, nodes)), "roots")
    return Manifest(leaves, write_and_read(nodes.unionAll(_grow(roots)), "nodes"))


def _roots(manifest: Manifest) -> DataFrame:
    """The roots of all sources, as leaves of the tree above them."""
    columns = ["tree", "digest"]
    roots = manifest.nodes.where(_is_root() & (F.col("tree") != TOP)).select(columns).unionAll(
        manifest.leaves.where("size = 1").select(columns))
    return roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(roots.count()).cast("long").alias("size"),
                        F.col("tree").alias("low"), F.col("tree").alias("high"), "digest")


def _attach(leaves: DataFrame, nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Adds the ``path`` of every leaf to the top, and what ``above`` says of its tree.

    ``path`` has the siblings before and after it on each level from the leaf
    up.  ``above`` has ``tree``, ``path`` (above the tree's root) and ``roots``.
    """
    height = nodes.agg(F.max("level")).first()[0] or 0
    parents = None
    for level in range(height, -1, -1):
        own = nodes.where(F.col("level") == level) if level else leaves
        width = FANOUT ** level
        placed = own.where(F.col("size") <= width).join(above, "tree")
        if parents is not None:
            bucket = width * FANOUT
            over = parents.select(
                "tree", F.floor(F.col("low") / bucket).alias("bucket"), F.col("low").alias("from"),
                F.col("high").alias("to"), F.col("children").alias("covered"), "path", "roots")
            inside = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
            step = F.struct(*[F.array_join(F.filter("covered", other)["digest"], "").alias(side) for side, other in (
                ("before", lambda c: c["high"] < F.col("low")), ("after", lambda c: c["low"] > F.col("high")))])
            below = own.where(F.col("size") > width).withColumn("bucket", F.floor(F.col("low") / bucket)).join(
                over, ["tree", "bucket"]).where(inside)
            placed = placed.unionByName(below.withColumn("path", F.concat(F.array(step), "path")).select(placed.columns))
        parents = placed
    return parents


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The leaves with their ``path`` to the root, ``subroot`` (of the source) and ``root``.

    ``leaves`` are those of the manifest, with further columns if needed.
    """
    sources = _roots(manifest)
    top = manifest.nodes.where(F.col("tree") == TOP)
    summit = top.where(_is_root()).select("digest").unionAll(sources.where("size = 1").select("digest"))
    path = F.expr("CAST(array() AS array<struct<before:string,after:string>>)")
    above = summit.select(F.lit(TOP).cast("long").alias("tree"), path.alias("path"), F.col("digest").alias("roots"))
    above = _attach(sources, top, above).select(
        F.col("low").alias("tree"), "path", F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    proved = _attach(leaves or manifest.leaves, manifest.nodes.where(F.col("tree") != TOP), write_and_read(above, "above"))
    return proved.select("*", "roots.*").drop("roots")


def folded(digest: str, path: str = "path") -> Column:
    """The root that a leaf leads to: its digest is hashed with its siblings, level by level."""
    return F.aggregate(path, F.col(digest), lambda now, step: F.sha2(F.concat(step["before"], now, step["after"]), 256))


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """Adds ``copy``, which tells rows of one source and ``doc_id`` apart: 0, 1, ... in order of their digests."""
    key = ["source", "doc_id"]
    repeated = write_and_read(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), "repeated")
    if repeated.isEmpty():
        return rows.withColumn("copy", F.lit(0).cast("long"))
    same = F.expr("r.source <=> k.source AND r.doc_id <=> k.doc_id")
    several = number_rows(rows.alias("r").join(repeated.alias("k"), same, "left_semi"), [*key, "digest"], "copy")
    first = several.groupBy(key).agg(F.min("copy").alias("first"))
    several = several.alias("r").join(first.alias("k"), same).select("r.*", "first").withColumn(
        "copy", F.col("copy") - F.col("first")).drop("first")
    return rows.alias("r").join(repeated.alias("k"), same, "left_anti").withColumn(
        "copy", F.lit(0).cast("long")).unionByName(several)


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Checks the rows of ``docs`` as they are now against the manifest.

    Returns one row for each leaf: the columns of :func:`prove`,
    ``folded_root`` (the root that the row leads to today) and ``verified``
    (it is the manifest's root).  A row that is gone has no ``folded_root``
    and isn't verified.  A row that the manifest doesn't know under its source
    and ``doc_id`` comes with these two only.
    """
    now = _numbered_copies(write_and_read(row_digests(docs), "digests"))
    now = now.withColumnsRenamed({"source": "in_source", "doc_id": "id", "digest": "now", "copy": "nth"})
    same = F.expr("source <=> in_source AND doc_id <=> id AND copy = nth")
    both = write_and_read(_numbered_copies(manifest.leaves).join(now, same, "full"), "both")
    known = prove(manifest, both.where("digest IS NOT NULL").select(*manifest.leaves.columns, "now"))
    checked = known.withColumn("folded_root", F.when(F.col("now").isNotNull(), folded("now")))
    checked = checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
    unknown = both.where("digest IS NULL").select(F.col("in_source").alias("source"), F.col("id").alias("doc_id"),
                                                  F.lit(False).alias("verified"))
    return checked.unionByName(unknown, allowMissingColumns=True)
