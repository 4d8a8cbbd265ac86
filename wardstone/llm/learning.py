"""Bounded labelled samples and logistic fitting, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def remainder(doc_id: str | Column, divisor: int) -> Column:
    """``crc32`` of the id written as text, modulo ``divisor``: splits documents into stable folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")),
                  F.lit(divisor))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label (all of them if there are fewer), and each label's row count.

    A row's hash decides whether it is in, so the sample is repeatable and
    needs no sorting.  Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0), counts
    limit = F.create_map(*[F.lit(x) for k, n in sorted(counts.items())
                           for x in (k, int(_STEPS * min(1.0, per_label / n)))])
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < limit[F.col(label)]), counts


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float, steps: int = 300,
                 penalty: Callable[[np.ndarray], np.ndarray] | None = None, sparse: float = 0.0) -> np.ndarray:
    """Weights of a logistic model, by accelerated gradient descent.

    ``weight`` gives each row's share of the loss (it should sum to 1),
    ``ridge`` the quadratic penalty, ``penalty`` the gradient of a further
    quadratic penalty with a curvature of at most 1.  ``sparse`` penalises
    absolute weights, except the last one, and so sets most of them to zero.
    """
    # The squared length of the longest row bounds the curvature of the loss.
    rate = 1 / (0.25 * float((weight * (features ** 2).sum(axis=1)).sum()) + ridge + (penalty is not None))
    now = ahead = np.zeros(features.shape[1])
    for step in range(steps):
        error = (sigmoid(features @ ahead) - target) * weight
        gradient = features.T @ error + ridge * ahead + (penalty(ahead) if penalty else 0)
        after = ahead - rate * gradient
        if sparse:
            after[:-1] = np.sign(after[:-1]) * np.maximum(np.abs(after[:-1]) - rate * sparse, 0)
        ahead = after + step / (step + 3) * (after - now)
        now = after
    return now
