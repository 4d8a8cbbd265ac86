"""Licence notices, found through a positional index of rare words.

Each licence template is indexed by the rarest words of its key phrase (those in
the fewest documents) and their places.  Where several of them stand in a document at the
same distances as in the template, the template is laid over the document at
that place, and counts as found if its mandatory key phrase stands there.
Everything runs inside Spark's own functions; apart from the word statistics
no row leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label, wording of the usual notice, and the phrase that must be present.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("lgpl", "licensed under the gnu lesser general public license version 3", "lesser general public license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4"),
]
# Phrases that name a licence wherever they stand.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
# Words of each template in the index, and how many of them must agree on a place.
RARE_WORDS = 3
AGREEING = 2


def text_words(text: str) -> Column:
    """The text's words in order: runs of digits, letters and non-ASCII characters, lowered."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))),
                                     r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of ``vocabulary`` occurs; ``words`` has an array column ``words``."""
    found = words.select(F.explode(F.array_intersect(_strings(vocabulary), "words")).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _stands_at(phrase: list[str], start: Column) -> Column:
    """Whether the words of ``phrase`` stand consecutively from ``start`` (counted from 0) on."""
    return (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, len(phrase)) == _strings(phrase))


def _places(word: str) -> Column:
    return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["place"])


def _less(places: Column, offset: int) -> Column:
    return F.transform(places, lambda place: place - offset)


def _phrase_places(label: str, phrase: list[str]) -> Column:
    """Every place of a phrase, with its label."""
    starts = F.filter(_places(phrase[0]), lambda at: _stands_at(phrase, at))
    return F.transform(starts, lambda at: F.struct(F.lit(label).alias("label"), at.alias("start")))


def _fits(label: str, notice: str, key: str, rare: list[str]) -> Column:
    """Where a template lies over the document, each time with the share of its words that stand there."""
    words, key_words = notice.split(), key.split()
    key_at = next(i for i in range(len(words)) if words[i:i + len(key_words)] == key_words)
    place = {w: i for i, w in reversed(list(enumerate(words)))} | {
        w: key_at + i for i, w in reversed(list(enumerate(key_words)))}
    starts = F.array_distinct(F.flatten(F.array(*[_less(_places(w), place[w]) for w in rare])))

    def share_of(start: Column, some: list[str]) -> Column:
        return sum((F.when(F.get("words", start + place[w]) == w, 1.0).otherwise(0.0) for w in some),
                   F.lit(0.0)) / len(some)

    agreeing = min(AGREEING, len(rare)) / len(rare) - 1e-9
    found = F.filter(starts, lambda at: (share_of(at, rare) >= agreeing) & _stands_at(key_words, at + key_at))
    return F.transform(found, lambda at: F.struct(F.lit(label).alias("label"), at.alias("start"),
                                                  share_of(at, list(dict.fromkeys(words))).alias("fit")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices and licence phrases in each whole text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` (label
    and first word's number for every place of a phrase of ``PHRASES``) and
    ``notices`` (label, start and fit, 0 to 1, of every template found; a start
    may be negative if a text begins within a notice).  NULL and empty texts
    have no words and empty arrays.
    """
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_words("text").alias("words"))
    vocabulary = sorted({w for _, _, key in TEMPLATES for w in key.split()})
    frequency = document_frequencies(words, vocabulary)
    rare = [sorted(dict.fromkeys(key.split()), key=lambda w: (frequency.get(w, 0), w))[:RARE_WORDS]
            for _, _, key in TEMPLATES]
    indexed = sorted({w for some in rare for w in some} | {phrase.split()[0] for _, phrase in PHRASES})
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place")))
    hits = words.withColumn("hits", F.when(
        F.arrays_overlap("words", _strings(indexed)),
        F.filter(numbered, lambda h: F.array_contains(_strings(indexed), h["word"]))))
    phrases = F.flatten(F.array(*[_phrase_places(label, phrase.split()) for label, phrase in PHRASES]))
    notices = F.flatten(F.array(*[_fits(*template, some) for template, some in zip(TEMPLATES, rare, strict=True)]))
    return hits.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(phrases, F.array().cast("array<struct<label:string,start:int>>")).alias("phrases"),
        F.coalesce(notices, F.array().cast("array<struct<label:string,start:int,fit:double>>")).alias("notices"))
