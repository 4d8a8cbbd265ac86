"""Spelling variants: words that differ from a much more frequent one by a single letter.

Two words that are one edit apart are found with asymmetric chunks.  The shorter
word is cut into two disjoint chunks; the edit can touch only one of them.  The
other one stands in the longer word as a positional gram, at its own place or
one letter further on.  Grams that stand anywhere else can't meet a chunk, so
they are not even listed, and an equi-join on length, place and chunk finds
every pair.  What is left of both words is then verified.

Chunks that many words share are cut once more: the rest of the word gives two
chunks again, one of which survives the edit.  A crowd thus shrinks until few
words are compared with each other, however common its first chunk is.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstone.llm.tables import map_batches
from wardstone.llm.words import slices
from wardstone.session import write_and_read

LETTERS = r"[a-zÀ-ÿ]"
# Distinct words counted in a task before they are handed on.
HELD_WORDS = 200_000
# Words that may share a chunk before the rest of them is cut again.
CROWD = 64


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts.

    Words are maximal runs of Latin letters with A-Z lowered, at least
    ``shortest`` letters long; those that occur less than ``least`` times are
    left out.  NULL and empty texts have no words.
    """
    def count(batches):
        find = re.compile(f"{LETTERS}{{{shortest},}}").findall
        held: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                held.update(find((text or "").encode().lower().decode()))  # of bytes: lowers A-Z only
            if len(held) >= HELD_WORDS:
                yield {"word": list(held), "n": list(held.values())}
                held.clear()
        yield {"word": list(held), "n": list(held.values())}

    counts = map_batches(docs.select(F.col("text").cast("string")), count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _cut(rows: DataFrame) -> DataFrame:
    """Both chunks of every row's ``rest``, each with what it leaves of the rest.

    ``size`` is the length of the shorter word's rest.  ``longer`` marks words
    with one letter more: behind that letter their chunk stands one place on.
    ``moved`` tells that such a chunk was used, see :func:`near_words`.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    shift = F.col("longer").cast("int")
    rest, size = F.col("rest"), F.col("size")

    def part(place: str, chunk: Column, left: Column, length: Column, moved: Column) -> Column:
        return F.struct(F.xxhash64("key", F.lit(place), size, chunk).alias("key"), left.alias("rest"),
                        length.alias("size"), moved.alias("moved"))

    before = part("before", F.substr(rest, F.lit(1), half), F.substr(rest, half + 1), size - half, F.col("moved"))
    behind = part("behind", F.substr(rest, half + shift + 1), F.substr(rest, F.lit(1), half + shift), half, F.lit(True))
    return rows.select("word", "n", "longer", F.explode(F.array(before, behind)).alias("c")).select(
        "word", "n", "longer", "c.*")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has ``word`` (unique, at least two letters) and ``n``.  Returns
    each pair once: ``a``, ``n_a``, ``b``, ``n_b``.
    """
    rows = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("longer")).select(
        "word", "n", "longer", F.lit(0).cast("long").alias("key"), F.col("word").alias("rest"),
        (F.length("word") - F.col("longer").cast("int")).alias("size"), F.lit(False).alias("moved"))
    found = []
    while True:
        rows = write_and_read(_cut(rows), "chunks")
        crowds = rows.groupBy("key").agg(F.count(F.lit(1)).alias("crowd"), F.max("size").alias("left")).where(
            (F.col("crowd") > CROWD) & (F.col("left") > 1)).select("key")
        crowds = write_and_read(crowds, "crowds")
        few = rows.join(crowds, "key", "left_anti")
        a = few.where("NOT longer").select("key", "moved", F.col("word").alias("a"), F.col("n").alias("n_a"),
                                           F.col("rest").alias("rest_a"))
        b = few.select("key", "longer", F.col("word").alias("b"), F.col("n").alias("n_b"),
                       F.col("rest").alias("rest_b"))
        # Words of one length meet in both orders.  A letter inserted next to its like (aab, aaab) leaves both chunks
        # whole: such a pair counts only where the chunk before the letter was used.
        once = F.when(F.col("longer"), ~(F.col("moved") & F.startswith("rest_b", "rest_a"))).otherwise(
            F.col("a") < F.col("b"))
        found.append(a.join(b, "key").where(once & (F.levenshtein("rest_a", "rest_b", 1) == 1))
                     .select("a", "n_a", "b", "n_b"))
        if crowds.isEmpty():
            break
        rows = rows.join(crowds, "key", "left_semi")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    return pairs


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The more frequent form that each word is probably a variant of.

    ``words`` has ``word`` and ``n``, as :func:`count_words` returns them.  A
    word's ``form`` is its most frequent near word (ties: the smallest in
    code-point order), if that is at least ``ratio`` times as frequent; else
    NULL.  Returns ``word``, ``form``, ``root`` (the form's form and so on; the
    word itself if it has none), ``n``, ``n_near`` (near words) and
    ``form_n``.  An empty table gives no rows.
    """
    words = write_and_read(words.select("word", "n"), "words")
    pairs = near_words(words)
    near = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), (-F.col("n_b")).alias("less"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), (-F.col("n_a")).alias("less"), F.col("a").alias("near")))).alias("p"))
    best = near.groupBy("p.word").agg(F.count(F.lit(1)).alias("n_near"),
                                      F.min(F.struct("p.less", "p.near")).alias("best"))
    likely = -F.col("best.less") >= ratio * F.col("n")
    out = write_and_read(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    steps = out.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step leads to a word at least `ratio` times as frequent; doubling the steps soon reaches every end.
    while True:
        steps = write_and_read(steps, "roots")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return out.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
