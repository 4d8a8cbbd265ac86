"""Document quality, learned from pairs by the Bradley-Terry model.

The chance that one document is preferred to another is the logistic function
of the difference of their scores.  Scores are linear in a text's features, so
pairs of a good and a bad document teach them through a logistic loss on
feature differences.  A quantile of the learned scores then separates the share
of documents that the labels call bad.  Every labelled text is in a pair and in
the quantile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstone.llm.learning import sigmoid
from wardstone.llm.tables import map_batches
from wardstone.llm.words import NOT_SPACE, slices, text_buffer, word_hashes
from wardstone.operators.numbering import number_rows
from wardstone.session import write_and_read

# Few texts are paired several times, to make at least this many pairs.
PAIRS = 40_000
# A document is predicted to be good from this score on.
GOOD = 0.3

_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of punctuation marks, capitals, digits and spaces, word lengths and repetition, one row per text."""
    data, offsets = text_buffer(texts)
    size = np.maximum(np.diff(offsets), 1)
    hashes, at = word_hashes(data, offsets)
    out = np.zeros((len(offsets) - 1, len(_MARKS) + 8))
    for row, (a, b, i, j) in enumerate(zip(offsets[:-1], offsets[1:], at[:-1], at[1:], strict=True)):
        if a == b:
            continue
        seen = np.bincount(data[a:b], minlength=256)
        words = hashes[i:j]
        n = max(len(words), 1)
        out[row, :len(_MARKS)] = seen[_MARKS]
        out[row, len(_MARKS):] = (
            seen[65:91].sum(), seen[48:58].sum(), seen[~NOT_SPACE].sum(), seen[:32].sum() - seen[9:14].sum(),
            size[row] * len(np.unique(words)) / n, size[row] * (words[1:] == words[:-1]).mean() if n > 1 else 0,
            size[row] * min(1.0, n / size[row] * 4), size[row] / np.sqrt(n))
    # Square roots keep a mark that is rare but telling from drowning in common ones.
    return np.sqrt(out / size[:, None])


@dataclass
class QualityModel:
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    threshold: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1, and GOOD exactly at the quantile that separates bad documents."""
        latent = (text_features(texts) - self.centre) / self.spread @ self.weights
        return sigmoid(latent - self.threshold + np.log(GOOD / (1 - GOOD)))


def learn_quality(labelled: DataFrame, texts: DataFrame | None = None) -> QualityModel:
    """Fits document scores to preference pairs of all labelled texts.

    ``labelled`` has ``doc_id``, ``quality`` (1 good, 0 bad) and ``text``,
    unless ``texts`` holds the texts by ``doc_id``.  If one label is missing
    there are no pairs: every document then scores 1 (no bad example), or 0 (no
    good one).
    """
    labelled = labelled.withColumn("quality", F.col("quality").cast("int")).where("quality IN (0, 1)")
    if texts is None:
        rows = _described(labelled)
    else:  # texts stay where they are; their features, which are short, meet the labels
        rows = _described(texts.withColumn("quality", F.lit(None).cast("int"))).drop("quality").join(
            labelled.select("doc_id", "quality"), "doc_id")
    rows = write_and_read(rows, "described")
    counts = {r[0]: r[1] for r in rows.groupBy("quality").count().collect()}
    width = len(_MARKS) + 8
    if len(counts) < 2:
        return QualityModel(np.zeros(width), np.zeros(width), np.ones(width), np.inf if 0 in counts else -np.inf)
    moments = rows.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("m")).first().m
    centre, spread = moments["mean"].toArray(), moments["std"].toArray() + 1e-3
    fit = LogisticRegression(regParam=1e-3, fitIntercept=False, standardization=False, family="binomial")
    weights = fit.fit(_pairs(rows, counts, spread)).coefficients.toArray()
    # As many documents score below the threshold as are labelled bad.
    scores = rows.select(F.aggregate(F.zip_with("features", _numbers(weights / spread), lambda x, w: x * w), F.lit(0.0),
                                     lambda total, x: total + x).alias("latent"))
    edge = number_rows(scores, ["latent"], "place").where(F.col("place").isin(counts[0], counts[0] + 1))
    return QualityModel(weights, centre, spread, edge.agg(F.avg("latent")).first()[0] - float(centre / spread @ weights))


def _numbers(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _described(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` and the features of each text."""
    def describe(batches):
        for batch in slices(batches):
            yield {"doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                   "features": list(text_features(batch.column("text")).astype(np.float32))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "quality", F.col("text").cast("string")), describe,
                       "doc_id long, quality int, features array<float>")


def _pairs(rows: DataFrame, counts: dict[int, int], spread: np.ndarray) -> DataFrame:
    """Feature differences of good and bad texts, with ``label`` 1 where the good one comes first.

    Texts are dealt in the order of a hash.  Each text of the more frequent
    label meets the next ones of the other label, which go round.
    """
    few, many = sorted(counts, key=lambda label: (counts[label], label))
    placed = number_rows(rows, ["quality", F.xxhash64("doc_id")], "place").withColumn(
        "place", F.col("place") - 1 - F.col("quality") * counts[0])
    times = -(-PAIRS // counts[many])
    each = placed.where(F.col("quality") == many).select(
        F.explode(F.sequence("place", F.col("place") + max(times, 1) - 1)).alias("turn"), F.col("features").alias("one"))
    other = placed.where(F.col("quality") == few).select(F.col("place").alias("met"), F.col("features").alias("other"))
    first = F.col("turn") % 2
    side = (2 * first - 1) * (1 if many == 1 else -1)
    apart = F.zip_with("one", "other", lambda a, b: (a - b) * side)
    return each.withColumn("met", F.col("turn") % counts[few]).join(other, "met").select(
        first.cast("double").alias("label"),
        array_to_vector(F.zip_with(apart, _numbers(spread), lambda x, s: x / s)).alias("features"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``GOOD`` on) for each whole text.

    NULL counts as the empty text, which gets a score like any other.
    """
    def score(batches):
        for batch in slices(batches):
            scores = model.scores(batch.column("text"))
            yield {"doc_id": batch.column("doc_id"), "score": scores,
                   "predicted": (scores >= GOOD).astype(np.int32)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score,
                       "doc_id long, score double, predicted int")
