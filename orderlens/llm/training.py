"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the test fold: crc32 of its id as text, modulo `folds`, is 0."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """At most `most_rows` labelled training documents: text, label (int).

    Rows are chosen by a hash of their id, so every run takes the same ones.
    The test fold is never among them.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__label")
        .limit(most_rows)
    )
    return cut_lineage(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))  # at most most_rows ids
        .select("text", F.col("__label").alias("label"))
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Probabilities for the weights of `fit_logistic`."""
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
