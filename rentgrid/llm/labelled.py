"""A bounded, repeatable sample of labelled texts, and calibration of scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.tables import fold, text_bytes


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int,
                    doc_id: str = "doc_id", text: str = "text") -> pd.DataFrame:
    """Up to ``per_class`` texts (as bytes) of each label, 0 and 1, outside the held-out
    fold, in an order that a hash of the id fixes. Only ids are sorted; the texts are then
    picked by a broadcast of at most twice ``per_class`` of them."""
    usable = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1) & (fold("id", folds) != held_out)).distinct()
    order = F.xxhash64("id")
    picked = usable.where("label = 0").orderBy(order, "id").limit(per_class).unionByName(
        usable.where("label = 1").orderBy(order, "id").limit(per_class))
    rows = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("text")).join(F.broadcast(picked), "id").toPandas()
    return rows.assign(order=pd.util.hash_array(rows["id"].to_numpy(np.int64))).sort_values(["order", "id", "text"], ignore_index=True)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, label: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Weights, then the intercept, of a logistic model by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ weights)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)),
                                   x.T @ (label - p) - ridge * weights)
    return weights
