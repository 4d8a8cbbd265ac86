"""Benchmark questions hidden in documents, also with other numbers and names.

Windows of a few words are hash-joined between documents and benchmark items,
once as they are and once as templates, in which numbers, names and units of
measure are typed placeholders.  Where windows of an item stand in a document in
their order, the names behind the placeholders are compared: windows count if
each name of the item is kept or replaced as in most of the copy.  That is how a
question with changed parameters looks, while chance matches rarely do.  Numbers
and units may change freely, since one number can play two roles.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.llm.tables import map_batches, without
from wardstone.llm.words import ALPHANUMERIC, _hash_words, find_words, shingles, slices, text_buffer
from wardstone.session import write_and_read

# Words in a window; shorter items are one window.
WINDOW = 8
# Templates of fewer words are too common to tell; such items are found word for word.
SHORTEST = 5
# Items of fewer words occur in any text by chance; they count where they are a sentence of their own.
PHRASE = 3
# Share of a template window's words that must be words and not placeholders.
LITERAL = 0.6
# Share of an item's windows (all of them word for word, or those that make a template) from which a document counts as contaminated.
LEAKED = 0.5
# Item windows looked up in one pass over the documents (16 MB); a larger benchmark takes more passes.
WINDOWS_PER_PASS = 2_000_000

UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "yards", "mile", "miles", "mg", "g", "kg", "grams",
         "kilograms", "tons", "pounds", "lb", "ounces", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes",
         "hours", "days", "weeks", "months", "years", "mph", "kmh", "percent", "dollars", "euros", "cents", "degrees"]


def _hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_buffer(pa.array(words))
    return _hash_words(data, offsets[:-1], offsets[1:])


_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))
_UNIT_HASHES = np.sort(_hashes_of(UNITS))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_SMALL = np.isin(np.arange(256), np.arange(97, 123))
_SENTENCE_ENDS = np.isin(np.arange(256), list(b'.!?:\n"'))


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words of all texts, the words as they are, which begin a sentence, and where each text's words start."""
    templates, words, openings, places = [], [], [], []
    for part, starts, ends, at in find_words(data, offsets, ALPHANUMERIC):
        if not len(starts):
            continue
        hashes = _hash_words(part, starts, ends)
        raw = data[at:at + len(part)]
        first, second = raw[starts], raw[np.minimum(starts + 1, len(raw) - 1)]
        number = _DIGITS[first]
        stops = np.concatenate(([0], np.cumsum(_SENTENCE_ENDS[raw])))
        before = np.concatenate(([0], ends[:-1]))
        new_text = np.isin(starts + at, offsets)
        opening = (stops[starts] > stops[before]) | new_text
        opening[0] = True
        name = _CAPITALS[first] & _SMALL[second] & (ends - starts > 1) & ~opening
        after_number = np.concatenate(([False], number[:-1])) & ~new_text
        unit = after_number & np.isin(hashes, _UNIT_HASHES)
        # 1,250.75 is one number: its later parts are added to the first.
        touching = number & after_number & (starts - before == 1) & np.isin(raw[starts - 1], list(b".,"))
        kept = np.flatnonzero(~touching)
        later = np.arange(len(starts)) - kept[np.cumsum(~touching) - 1]
        templates.append(np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], hashes)[kept])
        words.append(np.add.reduceat(hashes * (2 * later + 1).astype(np.uint64), kept))
        openings.append(opening[kept])
        places.append((starts + at)[kept])
    if not templates:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(len(offsets), np.int64)
    return (*map(np.concatenate, (templates, words, openings)), np.searchsorted(np.concatenate(places), offsets))


def windows(template: np.ndarray, words: np.ndarray, opening: np.ndarray, at: np.ndarray,
            size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` words that lie in one text: first word, hash, and two flags.

    The flags tell whether the window has enough plain words for a template,
    and whether the hash is that of its words as they are.  A window with
    placeholders and enough plain words is returned both ways.
    """
    n = len(template) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, bool)
    hidden = np.concatenate(([0], np.cumsum(template <= _UNIT)))
    hidden = hidden[size:] - hidden[:-size]
    text = np.searchsorted(at, np.arange(len(template)), "right")
    whole = text[:n] == text[size - 1:]
    if size < PHRASE:
        whole &= opening[:n] & np.append(opening, True)[size:]
    plain = (size - hidden >= LITERAL * size) & (size >= SHORTEST)
    same, alike = np.flatnonzero(whole), np.flatnonzero(whole & plain & (hidden > 0))
    first = np.concatenate((same, alike))
    hashes = np.concatenate((shingles(words, size)[same], shingles(template, size)[alike]))
    return first, hashes, plain[first], np.arange(len(first)) < len(same)


_WINDOW_COLUMNS = "place int, window long, hidden array<long>"


def _describe(texts: pa.Array, sizes: list[int], wanted: np.ndarray | None = None):
    """Row number, place, hash and hidden names of the windows of ``texts`` (only those in ``wanted``, if given).

    Windows of words as they are hide nothing: their ``hidden`` is empty.
    """
    template, words, opening, at = template_words(*text_buffer(texts))
    names = np.where(template == _NAME, words, np.uint64(0)).view(np.int64)
    for size in sizes:
        found = windows(template, words, opening, at, size)
        if wanted is not None:
            near = np.minimum(np.searchsorted(wanted, found[1]), len(wanted) - 1)
            found = [x[wanted[near] == found[1]] for x in found]
        first, hashes, plain, same = found
        row = np.searchsorted(at, first, "right") - 1
        # Several texts may start at the same word if some are empty: the last of them holds it.
        yield row, {"place": (first - at[row]).astype(np.int32), "window": hashes.view(np.int64), "plain": plain,
                    "hidden": [names[i:i if s else i + size] for i, s in zip(first, same, strict=True)]
                    }, np.diff(at)[row], size


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of every benchmark item, with their ``size`` and their number per item.

    ``of`` counts all windows, ``of_plain`` those with enough plain words for a template.
    """
    def describe(batches):
        for batch in slices(batches):
            ids = batch.column("item_id").to_numpy(zero_copy_only=False)
            for row, columns, length, size in _describe(batch.column("text"), list(range(1, WINDOW + 1))):
                fits = np.minimum(length, WINDOW) == size
                yield {"item_id": ids[row][fits], "size": np.full(fits.sum(), size, np.int32)} | {
                    k: v[fits] if isinstance(v, np.ndarray) else [x for x, f in zip(v, fits, strict=True) if f]
                    for k, v in columns.items()}

    rows = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    found = write_and_read(map_batches(rows, describe, f"item_id long, size int, plain boolean, {_WINDOW_COLUMNS}"),
                           "item-windows")
    numbers = found.groupBy("item_id").agg(
        F.countDistinct("place").alias("of"), F.countDistinct(F.when(F.col("plain"), F.col("place"))).alias("of_plain"))
    return found.join(numbers, "item_id")


def _windows_in(docs: DataFrame, sizes: list[int], wanted: np.ndarray) -> DataFrame:
    def look_up(batches):
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, columns, _, _ in _describe(batch.column("text"), sizes, wanted):
                if len(row):
                    yield {"doc_id": ids[row]} | columns

    return map_batches(docs, look_up, f"doc_id long, {_WINDOW_COLUMNS}")


def _as_usual(changed: list[dict]) -> list[int]:
    """Places of the windows that replace every name as most windows of the copy do."""
    counts = Counter((x["item_hidden"], x["hidden"]) for window in changed for x in window["names"])
    usual = dict(sorted(counts, key=lambda names: (counts[names], names)))  # the most frequent one comes last
    return [window["item_place"] for window in changed
            if all(usual[x["item_hidden"]] == x["hidden"] for x in window["names"])]


def _with_usual_names(copies: DataFrame) -> DataFrame:
    """Adds the places of those ``changed`` windows to ``alike`` that replace names as usual in their copy."""
    def add(batches):
        for batch in batches:
            changed = batch.column("changed").to_pylist()
            yield {name: batch.column(name) for name in ("doc_id", "item_id", "of", "of_plain", "same")} | {
                "alike": [a + _as_usual(c) for a, c in zip(batch.column("alike").to_pylist(), changed, strict=True)]}

    return map_batches(copies, add, "doc_id long, item_id long, of long, of_plain long, same array<int>, "
                                    "alike array<int>")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items, literally or with other numbers, names and units.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's windows found in
    the document, at least ``LEAKED``: of all windows word for word, or of those
    with enough plain words in either way, whichever is more) and ``literal`` (no value was changed).
    NULL and empty texts match nothing; rows without an id are left out; rows
    that repeat an id are taken together.
    """
    items = write_and_read(item_windows(benchmark), "items")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = items.select("window").distinct()
    passes = -(-known.count() // WINDOWS_PER_PASS)
    found = None
    for k in range(passes):
        part = known.where(F.pmod("window", F.lit(passes)) == k).toPandas()["window"].to_numpy()
        rows = _windows_in(texts, sizes, np.sort(part.view(np.uint64)))
        found = rows if found is None else found.unionAll(rows)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, literal boolean")
    theirs = items.select("item_id", "of", "of_plain", "plain", "window", F.col("place").alias("item_place"),
                          F.col("hidden").alias("item_hidden"))
    # Windows of one copy of an item are shifted by the same number of words.
    pairs = found.join(theirs, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    names = F.filter(F.arrays_zip("item_hidden", "hidden"), lambda x: x["item_hidden"] != x["hidden"])
    pairs = pairs.withColumn("names", names)
    copies = _with_usual_names(
        pairs.groupBy("doc_id", "item_id", "shift")
        .agg(F.max("of").alias("of"), F.max("of_plain").alias("of_plain"),
             F.collect_set(F.when(F.size("hidden") == 0, F.col("item_place"))).alias("same"),
             F.collect_set(F.when(F.expr("plain AND size(names) = 0"), F.col("item_place"))).alias("alike"),
             F.collect_set(F.when(F.size("names") > 0, F.struct("item_place", "names"))).alias("changed")))
    literal = F.size(F.array_except("alike", "same")) == 0

    def share(places: str, of: str):
        return F.try_divide(F.size(F.array_distinct(F.flatten(F.collect_list(places)))), F.max(of))

    return (copies.groupBy("doc_id", "item_id")
            .agg(F.greatest(share("same", "of"), share("alike", "of_plain")).alias("share"),
                 F.min(literal).alias("literal")).where(F.col("share") >= LEAKED))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item; all columns stay."""
    leaking = find_leaks(docs, benchmark).select("doc_id").distinct()
    return without(docs, leaking)
