"""Learning from labelled documents: a bounded sample and a logistic model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_run_dir


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_rows: int) -> DataFrame:
    """doc_id, text and ``label`` of about ``max_rows`` labelled documents for
    which ``usable`` holds, chosen by a hash of the id; fewer if there are fewer.
    Labels other than 0 and 1 are left out, null texts are empty.

    The ids go to every task, as ``max_rows`` bounds them, and the sample is stored, so
    that each pass over it reads these texts only."""
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .filter(usable & F.col("label").isin(0, 1)))
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))
    path = new_run_dir(docs.sparkSession, "labelled")
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


class Logistic:
    """Logistic regression on a few standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3):
        x, y = np.asarray(features, float), np.asarray(labels, float)
        n = len(y)
        self.mean = x.mean(axis=0) if n else np.zeros(x.shape[1])
        self.scale = x.std(axis=0) + 1e-9 if n else np.ones(x.shape[1])
        x = self._standard(x)
        # One made-up row of each label keeps the weights finite.
        x, y = np.vstack([x, np.zeros((2, x.shape[1]))]), np.append(y, [0, 1])
        x[-2:, 0] = 1
        self.weights = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            gradient = x.T @ (y - p) - ridge * n * self.weights
            curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * (n + 1) * np.eye(len(self.weights))
            self.weights += np.clip(np.linalg.solve(curve, gradient), -2, 2)

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(x), 1)), np.clip((x - self.mean) / self.scale, -8, 8)])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._standard(np.asarray(features, float)) @ self.weights, -30, 30)))
