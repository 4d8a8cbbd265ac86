"""Turns raw documents into training text, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with all their columns; the last one returns the encoded texts.  :func:`run`
writes every stage's result to the shared folder and reads it again for the
next one, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstone.llm import decontamination, exact_dedup, language_id, near_duplicates, sentencepiece_lattice
from wardstone.llm.jobs import default_piece_model
from wardstone.llm.tables import read, without
from wardstone.session import write_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any text in a language: NULL, empty, or without a letter."""
    languages = language_id.identify_languages(docs, language_id.learn_languages(docs))
    return without(docs, languages.where(languages.lang_pred == language_id.UNKNOWN))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group linked by at least 80 per cent equal shingles of five words."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return sentencepiece_lattice.encode_texts(docs, default_piece_model())


STAGES = [
    ("languages", keep_known_languages),
    ("exact_duplicates", keep_one_copy),
    ("near_duplicates", keep_one_version),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the whole ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
