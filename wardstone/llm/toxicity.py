"""Toxicity scores that do not depend on which group a text mentions.

The classifier knows which telling words and stems a text contains.  While it
is fitted, terms that name groups of people are swapped for one another in the
labelled sentences, and every change of score that this causes is penalised.
A group that happens to be mentioned more often in insults therefore does not
make neutral mentions of it look toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.llm.learning import fit_logistic, labelled_sample, sigmoid
from wardstone.llm.tables import map_batches
from wardstone.llm.words import ALPHANUMERIC, slices, text_buffer, word_hashes

# Labelled texts learned from, for each label, and the words and stems kept from them.
TEXTS_PER_LABEL = 1500
FEATURES = 300
# Besides whole words, their first so many bytes are features: they cover inflected forms.
STEMS = (4, 6)
# A document is predicted to be toxic from this score on.
TOXIC = 0.7
# Weight of the penalty on score changes between swapped sentences.
SWAP_PENALTY = 0.5

# Neutral terms for groups of people; each line holds terms that can replace one another in a sentence.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["female", "male", "transgender"],
    ["gay", "lesbian", "bisexual", "straight"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["old", "young", "elderly"],
    ["disabled", "deaf", "blind", "autistic"],
]


def _present(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the hash of every word and stem, repeats included."""
    hashes, at = word_hashes(*text_buffer(texts), ALPHANUMERIC, STEMS)
    return np.repeat(np.arange(len(texts)), np.diff(at) * (1 + len(STEMS))), hashes.reshape(-1)


@dataclass
class ToxicityModel:
    features: np.ndarray  # hashes of words and stems, sorted
    weights: np.ndarray
    bias: float

    def contains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text's number and a feature that it contains, each once."""
        row, hashes = _present(texts)
        if not len(self.features):
            return row[:0], row[:0]
        place = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        hit = self.features[place] == hashes
        pair = np.unique(row[hit] * len(self.features) + place[hit])
        return pair // len(self.features), pair % len(self.features)

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, feature = self.contains(texts)
        return sigmoid(self.bias + np.bincount(row, self.weights[feature], minlength=len(texts)))


def _telling(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """The features whose share of toxic texts differs most from their share of clean ones."""
    every, index = np.unique(np.concatenate(toxic + clean), return_inverse=True)
    of_toxic = np.arange(len(index)) < sum(map(len, toxic))
    seen = np.bincount(index[of_toxic], minlength=len(every)) / max(len(toxic), 1)
    usual = np.bincount(index[~of_toxic], minlength=len(every)) / max(len(clean), 1)
    gain = np.abs(seen - usual) / np.sqrt(seen + usual + 5 / (len(toxic) + len(clean)))
    return np.sort(every[np.argsort(-gain, kind="stable")[:FEATURES]])


def learn_toxicity(labelled: DataFrame, texts: DataFrame | None = None) -> ToxicityModel:
    """Fits the classifier with swapped identity terms.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (1 or 0).  At most
    about ``TEXTS_PER_LABEL`` texts of each label are used.  If one label is
    missing, every text scores near the other.
    """
    sample, counts = labelled_sample(labelled, "toxic", TEXTS_PER_LABEL)
    if texts is not None:  # the labels' own table: only the sample, which is bounded, meets the texts
        sample = texts.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")

    def describe(batches):
        for batch in slices(batches):
            row, hashes = _present(batch.column("text"))
            cuts = np.searchsorted(row, np.arange(1, len(batch)))
            yield {"toxic": batch.column("toxic"),
                   "hashes": [np.unique(h).view(np.int64) for h in np.split(hashes, cuts)]}

    rows = map_batches(sample.select("text", F.col("toxic").cast("int")), describe,
                       "toxic int, hashes array<long>").toPandas()
    target = rows["toxic"].to_numpy(dtype=float)
    if len(set(target)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 5.0 if counts.get(1) else -5.0)
    texts = [np.asarray(h, np.int64).view(np.uint64) for h in rows["hashes"]]
    chosen = _telling(*([t for t, y in zip(texts, target, strict=True) if y == label] for label in (1, 0)))
    present = np.stack([np.isin(chosen, t) for t in texts]).astype(float)

    swaps = _swap_differences(chosen, texts)
    share = np.where(target == 1, 0.5 / target.sum(), 0.5 / (1 - target).sum())
    features = np.hstack((present, np.ones((len(present), 1))))

    def penalty(weights: np.ndarray) -> np.ndarray:
        return SWAP_PENALTY * (swaps.T @ (swaps @ weights[:-1])) if len(swaps) else 0

    weights = fit_logistic(features, target, share, ridge=2e-4, sparse=3e-4, steps=600,
                           penalty=(lambda w: np.append(penalty(w), 0)) if len(swaps) else None)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def _swap_differences(chosen: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """How the features change when a labelled text's identity term gives way to another of its line.

    One row for each pair of terms, scaled by how many texts hold the first
    one, so that the rows' squared lengths sum to at most 1.
    """
    rows = []
    for terms in IDENTITY_TERMS:
        row, hashes = _present(pa.array(terms))
        of_term = [hashes[row == k] for k in range(len(terms))]
        vectors = np.array([np.isin(chosen, h) for h in of_term], dtype=float)
        held = [sum(bool(np.isin(h[0], t)) for t in texts) for h in of_term]
        rows += [np.sqrt(held[a]) * (vectors[a] - vectors[b])
                 for a in range(len(terms)) for b in range(len(terms)) if a != b and held[a]]
    rows = [r for r in rows if r.any()]
    if not rows:
        return np.zeros((0, len(chosen)))
    swaps = np.array(rows)
    return swaps / np.sqrt((swaps ** 2).sum())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC`` on) for each whole text.

    NULL counts as the empty text, which scores low unless all labels are toxic.
    """
    def score(batches):
        for batch in slices(batches):
            scores = model.scores(batch.column("text"))
            yield {"doc_id": batch.column("doc_id"), "score": scores,
                   "predicted": (scores >= TOXIC).astype(np.int32)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score,
                       "doc_id long, score double, predicted int")
