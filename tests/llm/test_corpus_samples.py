"""Held-out accuracy and exact round trips on the sample tables."""

import os

import pytest
import sentencepiece

from wardstone.llm import jobs
from wardstone.llm.sentencepiece_lattice import PieceTable, encode_texts
from wardstone.llm.tables import read


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_held_out(spark, folder):
    found = jobs.document_languages(spark, folder).where("held_out").join(read(spark, folder, "documents"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.99 * found.count()


def test_quality_held_out(spark, folder):
    found = jobs.document_quality(spark, folder).where("held_out").join(read(spark, folder, "labels"), "doc_id")
    assert found.where("predicted = quality").count() >= 0.97 * found.count()


def test_toxicity_held_out(spark, folder):
    found = jobs.document_toxicity(spark, folder).where("held_out").join(read(spark, folder, "labels"), "doc_id")
    assert found.where("predicted = 1 AND toxic = 0").count() <= 0.01 * found.count()
    assert found.where("predicted = 1 AND toxic = 1").count() >= 0.5 * found.where("toxic = 1").count()


def test_history_helps_on_held_out_texts(spark, folder):
    sums = jobs.text_probabilities(spark, folder).where("held_out").groupBy().sum("score", "base_score").first()
    assert sums[0] > sums[1]


def test_pieces_equal_those_of_the_models_own_encoder(spark, folder):
    path = jobs.default_piece_model()
    own, table = sentencepiece.SentencePieceProcessor(model_file=path), PieceTable.load(path)
    for text in ["", "  two  spaces ", "tab\there\n\nnew", "emoji \U0001F600 ok", "x" * 300, "Word,word.WORD!!", "ÉÉ é"]:
        assert table.encode(text) == own.encode(text) and table.decode(table.encode(text)) == text
    found = jobs.encoded_documents(spark, folder).join(read(spark, folder, "documents"), "doc_id").collect()
    assert all(r.round_trip and r.ids == own.encode(r.text) for r in found)


def test_odd_texts_are_encoded(spark):
    rows = [(1, None), (1, ""), (None, " "), (2, "\t" * 30_000), (3, "é漢\U0001F600" * 20_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, ids int, piece string")
    found = encode_texts(docs, jobs.default_piece_model())
    assert all(r.round_trip and r.n_pieces == len(r.ids) for r in found.collect())
    assert found.where("n_pieces = 0").count() == 2 and encode_texts(docs.limit(0), jobs.default_piece_model()).count() == 0
