"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier on byte trigrams is
learned for each bit of the code; a text belongs to the language whose
codeword has the smallest loss against the classifiers' outputs, each weighted
by how reliable it is for that language.  A classifier that errs is outvoted by
the others.  Texts whose two nearest codewords are about equally near are
flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.llm.learning import fit_logistic, labelled_sample
from wardstone.llm.tables import map_batches
from wardstone.llm.words import _LOWER, CHUNK_BYTES, slices, text_buffer

# Texts learned from, for each language.
TEXTS_PER_LANGUAGE = 300
SLOTS = 1 << 13
UNKNOWN = "und"
# A best probability below this flags a text as ambiguous.
CLEAR = 0.6
_SCALE = 40.0


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1: all distinct splits for up to 6 languages, well separated random ones beyond."""
    if n < 2:
        return np.zeros((n, 0), dtype=int)
    if n <= 6:
        splits = [bits for bits in itertools.product((1, -1), repeat=n) if bits[0] == 1 and -1 in bits]
        return np.array(splits, dtype=int).reshape(-1, n).T
    length = 8 * int(np.ceil(np.log2(n)))
    random = np.random.default_rng(n)
    draws = (random.choice((1, -1), size=(n, length)) for _ in range(100))
    return max(draws, key=lambda code: -np.max(code @ code.T - length * np.eye(n, dtype=int)))


def _trigram_slots(data: np.ndarray, offsets: np.ndarray, at: int, to: int) -> np.ndarray:
    """The slot of the trigram that starts at each byte; SLOTS where a text ends before its third byte."""
    part = np.zeros(to - at + 2, np.uint32)
    there = data[at:to + 2]
    part[:len(there)] = _LOWER[there]
    slots = (part[:-2] * 40503 + part[1:-1] * 10007 + part[2:] * 257) * np.uint32(2654435761) >> np.uint32(19)
    for back in (1, 2):
        ends = offsets[1:] - back
        slots[ends[(ends >= at) & (ends < to)] - at] = SLOTS
    return slots


def trigram_means(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text, the mean over its trigrams of each column of ``weights`` (``SLOTS`` rows)."""
    weights = np.vstack([weights, np.zeros((1, weights.shape[1]))])
    out = np.zeros((len(offsets) - 1, weights.shape[1]))
    for at in range(0, len(data), CHUNK_BYTES):
        to = min(len(data), at + CHUNK_BYTES)
        slots = _trigram_slots(data, offsets, at, to)
        starts = np.clip(offsets[:-1], at, to)
        rows = np.flatnonzero(np.clip(offsets[1:], at, to) > starts)
        for bit in range(weights.shape[1]):
            out[rows, bit] += np.add.reduceat(weights[slots, bit], starts[rows] - at)
    return out / np.maximum(np.diff(offsets) - 2, 1)[:, None]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # SLOTS x bits
    bias: np.ndarray
    reliability: np.ndarray  # languages x bits, each row sums to 1

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Of each language for each text: the smaller the codeword's loss, the larger."""
        data, offsets = text_buffer(texts)
        outputs = _SCALE * trigram_means(data, offsets, self.weights) + self.bias
        loss = np.stack([np.logaddexp(0, -outputs * code) @ share
                         for code, share in zip(self.code, self.reliability, strict=True)], axis=1)
        near = np.exp(-2 * (loss - loss.min(axis=1, keepdims=True)))
        return near / near.sum(axis=1, keepdims=True)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fits one classifier for each bit, each in a task of its own, on a bounded sample.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  At most about
    ``TEXTS_PER_LANGUAGE`` texts of each language are used.
    """
    sample, counts = labelled_sample(labelled.where(F.length("text") > 0), "lang", TEXTS_PER_LANGUAGE)
    languages = sorted(counts)
    code = codewords(len(languages))
    if code.size == 0:
        return LanguageModel(languages, np.ones((len(languages), 1)), np.zeros((SLOTS, 1)), np.zeros(1),
                             np.ones((len(languages), 1)))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        bit = int(rows["bit"].iloc[0])
        features = np.zeros((len(rows), SLOTS + 1))
        for row, text in enumerate(rows["text"]):
            data, offsets = text_buffer(pa.array([text]))
            slots = _trigram_slots(data, offsets, 0, len(data))
            features[row] = np.bincount(slots, minlength=SLOTS + 1) / max(len(data) - 2, 1)
        features = _SCALE * features
        features[:, SLOTS] = 1  # the constant
        language = np.searchsorted(languages, rows["lang"].to_numpy(dtype=str))
        sign = code[language, bit]
        share = 1 / np.bincount(language, minlength=len(languages))[language] / len(set(language))
        weights = fit_logistic(features, (sign + 1) / 2, share, ridge=1e-4)
        right = (features @ weights * sign > 0).astype(float)
        reliable = [right[language == k].mean() if (language == k).any() else 0.5 for k in range(len(languages))]
        return pd.DataFrame({"bit": [bit], "weights": [weights], "reliable": [reliable]})

    texts = sample.select("text", F.col("lang").cast("string").alias("lang"),
                          F.explode(F.sequence(F.lit(0), F.lit(code.shape[1] - 1))).alias("bit"))
    bits = texts.groupBy("bit").applyInPandas(fit, "bit int, weights array<double>, reliable array<double>")
    fitted = sorted(bits.collect())
    weights = np.array([row.weights for row in fitted]).T
    reliable = np.array([row.reliable for row in fitted]).T + 1e-6
    return LanguageModel(languages, code, weights[:SLOTS], weights[SLOTS],
                         reliable / reliable.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row.

    The whole text counts.  ``lang_pred`` is ``und`` (score 0) if the text is
    NULL or has no letter, or if no language was learned.  Equal scores go to
    the language first in the alphabet.
    """
    def predict(batches):
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in slices(batches):
            known = np.array(batch.column("has_letter").fill_null(False).to_pylist(), dtype=bool)
            if model.languages:
                chance = model.probabilities(batch.column("text"))
                best, score = chance.argmax(axis=1), chance.max(axis=1)
            else:
                best, score, known = np.zeros(len(batch), int), np.zeros(len(batch)), known & False
            yield {"doc_id": batch.column("doc_id"),
                   "lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()),
                   "score": np.where(known, score, 0.0), "ambiguous": known & (score < CLEAR)}

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.col("text").cast("string").rlike(r"\p{L}").alias("has_letter"))
    return map_batches(rows, predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
