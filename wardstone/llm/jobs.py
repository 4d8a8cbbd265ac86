"""The operators applied to whole corpus tables: one ``job(spark, data_dir)`` each, returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstone.llm import (backoff_model, decontamination, exact_dedup, language_id, licences, near_duplicates,
                           personal_data, quality, sentencepiece_lattice, sharding, toxicity)
from wardstone.llm.learning import remainder
from wardstone.llm.tables import read


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs = read(spark, data_dir, "documents")
    fold = remainder("doc_id", 3)
    model = language_id.learn_languages(docs.where(fold != 1))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (fold == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of them is held out from learning."""
    labels = read(spark, data_dir, "labels").where(remainder("doc_id", 5) != 0)
    model = quality.learn_quality(labels, read(spark, data_dir, "documents"))
    return quality.score_quality(read(spark, data_dir, "documents"), model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out from learning."""
    labels = read(spark, data_dir, "labels").where(remainder("doc_id", 3) != 1)
    model = toxicity.learn_toxicity(labels, read(spark, data_dir, "documents"))
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the labels they give it."""
    starts = F.transform("phrases", lambda p: p["start"])
    labels = F.transform("phrases", lambda p: p["label"])
    more = F.transform("notices", lambda n: n["label"])

    def joined(values: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    return licences.scan_licences(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, more)).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["fit"])), F.lit(0.0)).alias("score"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    base = ["email", "ip", "card", "phone"]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id", *map(count, base), F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they hold."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 per cent equal shingles of three words."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=3, percent=90)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document; a tenth of them is held out from learning."""
    return backoff_model.score_texts(read(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        (remainder("doc_id", 10) == 0).alias("held_out")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, in 16 shards along the curve with equally many rows."""
    return sharding.assign_shards(read(spark, data_dir, "documents"), shards=16, balance="rows").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def default_piece_model() -> str:
    """The piece model in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, each checked by decoding it."""
    return sentencepiece_lattice.encode_texts(read(spark, data_dir, "documents"), model_path or default_piece_model())
