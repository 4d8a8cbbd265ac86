"""Near duplicates by the Jaccard similarity of word shingles, with a grouped prefix join.

Shingles are ordered from rare to common.  Two documents that are similar
enough must then share some of their first (rarest) shingles.  Documents with
the same prefix and the same number of shingles are collapsed into one group.
Pairs of groups are filtered by their sizes and by how many shingles their
prefixes share; shingles that very many groups share link these without forming
pairs.  Linked groups are expanded into their members, and every member's whole
shingle set is verified.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstone.llm.components import connected_components
from wardstone.llm.tables import broadcast_if_small, map_batches, without
from wardstone.llm.words import mix, shingles, slices, text_buffer, word_hashes
from wardstone.session import write_and_read

# Slots in which words are counted to tell rare from common ones (512 kB in every task).
SLOTS = 1 << 16
# Groups that share a shingle are paired up to this number; more of them are linked to the smallest one instead.
PAIRED = 16
# Distinct texts verified together, and their bytes; larger clusters are split into blocks that meet in pairs.
BLOCK = 1000
BLOCK_BYTES = 4 << 20


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _sets(texts: pa.Array, words: int):
    hashes, at = word_hashes(*text_buffer(texts))
    for first, last in zip(at[:-1], at[1:], strict=True):
        yield np.unique(shingles(hashes[first:last], words))


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """How many words fall into each slot, over the whole table."""
    def count(batches):
        counts = np.zeros(SLOTS, np.int64)
        for batch in slices(batches):
            counts += np.bincount(_slots(word_hashes(*text_buffer(batch.column("text")))[0]), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield {"slot": used.astype(np.int32), "n": counts[used]}

    rows = map_batches(texts.select("text"), count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    out = np.zeros(SLOTS, np.int64)
    found = rows.toPandas()
    out[found["slot"]] = found["n"]
    return out


def _needed(n: np.ndarray | int, percent: int):
    """Shingles that a set of ``n`` must share with any similar one."""
    return -(-n * percent // 100)


def _common(n, percent: int):
    """Shingles that the prefixes of two similar documents share at least, if each has ``n`` or more."""
    return (n - _needed(n, percent)) // 2 + 2


def signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document: ``n`` shingles, a hash of the whole set, its prefix (rarest shingles first) and its bytes.

    A shingle is as rare as its rarest word.
    """
    rank = np.minimum(1024 * np.log2(word_frequencies(texts) + 1.0), 2 ** 15 - 1).astype(np.uint64)

    def sign(batches):
        for batch in slices(batches):
            n, whole, prefixes = [], [], []
            data, offsets = text_buffer(batch.column("text"))
            hashes, at = word_hashes(data, offsets)
            ranks = rank[_slots(hashes)]
            for first, last in zip(at[:-1], at[1:], strict=True):
                found, place = np.unique(shingles(hashes[first:last], words), return_index=True)
                rarest = ranks[first:last]
                for k in range(1, min(words, last - first)):
                    rarest = np.minimum(rarest[:-1], ranks[first + k:last])
                # The rank in the high bits puts rare shingles first; ties are ordered by hash.
                ordered = (rarest[place] << np.uint64(48)) | (found & np.uint64(2 ** 48 - 1))
                most = len(found)
                size = min(most, most - _needed(most, percent) + _common(most, percent))
                prefixes.append(np.sort(ordered)[:size].view(np.int64))
                n.append(len(found))
                whole.append(int(mix(np.array([mix(found).sum() + np.uint64(len(found))]))[0].view(np.int64)))
            groups = [_group(size, prefix) for size, prefix in zip(n, prefixes, strict=True)]
            yield {"doc_id": batch.column("doc_id"), "n": n, "whole": whole, "group": groups, "prefix": prefixes,
                   "size": np.diff(offsets)}

    return map_batches(texts, sign, "doc_id long, n long, whole long, group long, prefix array<long>, size long")


def _group(size: int, prefix: np.ndarray) -> int:
    """One number for documents with the same prefix and number of shingles."""
    place = np.arange(1, len(prefix) + 1, dtype=np.uint64)
    total = mix(prefix.view(np.uint64) + mix(place)).sum() + np.uint64(size)
    return int(mix(np.array([total]))[0].view(np.int64))


def _least_shared(n: Column, percent: int) -> Column:
    """Prefix shingles that a group of ``n`` shares at least with any similar one, whose size may be smaller."""
    smaller = F.floor(n * percent / 100)
    needed = F.ceil(smaller * percent / 100)
    return F.greatest(F.least(F.floor((smaller - needed) / 2) + 2, smaller), F.lit(1))


def similar_groups(hits: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (``a`` and ``b``) of similar size that may share enough shingles.

    ``hits`` has ``shingle``, ``group`` and the group's ``n``, with few groups
    for each shingle.  ``common`` is how many shingles the group has besides,
    any of which a pair may share too.  Versions of one text share most of their
    shingles, so shingles with the same groups are counted first and paired once.
    """
    lists = hits.groupBy("shingle").agg(F.array_sort(F.collect_list(F.struct("group", "n", "common"))).alias("groups"))
    pairs = (lists.groupBy("groups").agg(F.count(F.lit(1)).alias("shared"))
             .select("groups", "shared", F.posexplode("groups").alias("at", "one"))
             .select("one", "shared", F.explode(F.slice("groups", F.col("at") + 2, F.size("groups"))).alias("other"))
             .select(F.col("one.group").alias("a"), F.col("other.group").alias("b"), "shared",
                     F.least("one.n", "other.n").alias("n"), F.greatest("one.n", "other.n").alias("larger"),
                     F.least("one.common", "other.common").alias("common"))
             .where(F.col("n") * 100 >= F.col("larger") * percent))
    needed = F.ceil(F.col("n") * percent / 100)
    least = F.least(F.floor((F.col("n") - needed) / 2) + 2, needed)
    return (pairs.groupBy("a", "b", "n", "common").agg(F.sum("shared").alias("shared"))
            .where(F.col("shared") + F.col("common") >= least).select("a", "b"))


def crowded_groups(common: DataFrame, percent: int) -> DataFrame:
    """Links (``a`` and ``b``) between groups that may be similar though they share no rare shingle.

    ``common`` has the shingles that many groups share.  Such groups must share
    ``_least_shared`` of these, so a group with fewer is left out, and of the
    others' shingles all but so many, the rarest first, are enough to meet by.
    """
    least = _least_shared(F.col("n"), percent)
    met = (common.where(F.col("common") >= least).groupBy("group", "n", "common")
           .agg(F.array_sort(F.collect_list(F.struct("groups", "shingle"))).alias("found"))
           .select("group", "n", F.explode(F.slice("found", F.lit(1), (F.col("common") - least + 1).cast("int"))).alias("hit")))
    # Similar documents also have similar sizes: their bands are equal or neighbours.
    band = F.floor(F.log("n") / math.log(100 / percent + 1e-9)).cast("int")
    met = write_and_read(met.select("group", "hit.shingle", F.explode(F.array(band, band + 1)).alias("band")), "crowded")
    hubs = met.groupBy("shingle", "band").agg(F.min("group").alias("hub"))
    return met.join(hubs, ["shingle", "band"]).select(F.col("group").alias("a"), F.col("hub").alias("b"))


def candidate_clusters(groups: DataFrame, percent: int) -> DataFrame:
    """``group`` and ``cluster``: similar documents are always in groups of one cluster.

    ``groups`` has one row for each group, with ``group``, ``n`` and ``prefix``.
    """
    # One shuffle by shingle serves for counting and for finding its groups.
    index = groups.select("group", "n", F.explode("prefix").alias("shingle"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    hits = write_and_read(index.withColumn("groups", sharing).where("groups > 1"), "hits")
    able = (hits.groupBy("group", "n").agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("groups") > PAIRED).alias("common"))
            .where(F.col("hits") >= _least_shared(F.col("n"), percent)).select("group", "common"))
    hits = write_and_read(hits.join(able, "group"), "hits")
    pairs = similar_groups(hits.where(F.col("groups") <= PAIRED), percent)
    links = crowded_groups(hits.where(F.col("groups") > PAIRED), percent)
    return connected_components(pairs.unionAll(links)).select(
        F.col("node").alias("group"), F.col("component").alias("cluster"))


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, though not every single one of them.

    Each set looks only for similar ones that no link has reached yet, so a
    large group of similar sets takes few steps.
    """
    sizes = np.array(list(map(len, sets)))
    every, index = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(index, kind="stable")
    owners, starts = owner[order], np.concatenate(([0], np.cumsum(np.bincount(index, minlength=len(every)))))
    first = np.concatenate(([0], np.cumsum(sizes)))
    waiting, links = np.ones(len(sets), bool), []
    for seed in range(len(sets)):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached and waiting.any():
            a = reached.pop()
            own = index[first[a]:first[a + 1]]
            lengths = starts[own + 1] - starts[own]
            places = np.repeat(starts[own] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
            common = np.bincount(owners[places + np.arange(len(places))], minlength=len(sets))
            near = np.flatnonzero(waiting & (100 * common >= percent * (sizes[a] + sizes - common)))
            waiting[near] = False
            links += [(a, int(b)) for b in near]
            reached += near.tolist()
    return links


def blocks_of(members: DataFrame) -> DataFrame:
    """``members`` (``cluster``, ``doc_id``, ``size`` in bytes) with the number of blocks of their cluster."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"))
    return members.join(blocks, "cluster").select("cluster", "doc_id", "blocks")


def verified_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar texts of a cluster; ``texts`` has ``cluster``, ``blocks``, ``doc_id`` and ``text``."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Every block meets every other one, and itself.
    pairs = texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "text")

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        found = _links(list(_sets(pa.array(rows["text"]), words)), percent) if len(rows) > 1 else []
        return pd.DataFrame({"a": [ids[a] for a, _ in found], "b": [ids[b] for _, b in found]}, dtype="int64")

    # Without this the blocks of a cluster would stay where the cluster's rows were joined, in one task.
    return pairs.repartition("cluster", "i", "j").groupBy("cluster", "i", "j").applyInPandas(verify, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are connected by similar texts.

    A document's set holds its distinct shingles of ``words`` words (A-Z
    lowered, cut at ASCII white space); a shorter text gives one shingle.  Two
    documents are linked if their sets' Jaccard similarity is at least
    ``percent`` per cent.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    lead to.  NULL and texts without words have no shingles and no links.  Rows
    that repeat a ``doc_id`` are linked if their texts are; rows without one
    get no ``component_id`` unless a linked row has one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = write_and_read(signatures(texts, words, percent), "signatures")
    # Documents with equal sets are one from here on, named by the smallest id.
    sets = write_and_read(signed.where("n > 0").groupBy("whole").agg(
        F.min("doc_id").alias("first"), F.min("group").alias("group"), F.max("size").alias("size")), "sets")
    groups = signed.where("n > 0").dropDuplicates(["group"]).select("group", "n", "prefix")
    # Different sets of one group may be similar too, also if the group meets no other.
    crowded = sets.where("first IS NOT NULL").groupBy("group").count().where("count > 1").select("group")
    clusters = candidate_clusters(groups, percent).join(crowded, "group", "full").select(
        "group", F.coalesce("cluster", "group").alias("cluster"))
    members = sets.where("first IS NOT NULL").join(clusters, "group").select(
        "cluster", F.col("first").alias("doc_id"), "size")
    members = broadcast_if_small(write_and_read(blocks_of(write_and_read(members, "members")), "members"))
    links = verified_links(texts.where("doc_id IS NOT NULL").join(members, "doc_id"), words, percent)
    components = connected_components(links)
    named = sets.join(components, F.col("first") == F.col("node"), "left").select(
        "whole", F.coalesce("component", "first").alias("component"))
    return (signed.select("doc_id", "n", F.when(F.col("n") > 0, F.col("whole")).alias("whole"))
            .join(named, "whole", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document (the smallest ``doc_id``) of each group; all columns stay."""
    dropped = near_duplicates(docs, words, percent).where("component_id <> doc_id").select("doc_id")
    return without(docs, dropped)
