"""Small helpers for models that are fitted on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``; the same in every run."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, rows: int) -> DataFrame:
    """``(key, text, label)`` of at most ``rows`` labelled documents, those with the smallest hashes of their ids.

    Only ids and labels of the sample travel to the documents.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_id"))
        .agg(F.max(F.col(label)).cast("int").alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    )
    return docs.select(F.col(key), F.col(text)).join(F.broadcast(chosen), F.col(key) == F.col("_id")).drop("_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last one is the intercept, which is not shrunk."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    shrink = np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink), x.T @ (y - p) - shrink * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
