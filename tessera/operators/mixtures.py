"""Latent Dirichlet allocation over short dense count vectors, by variational Bayes.

Spark's own estimator works through one document at a time, which takes most of a day for ten million
short vectors.  Here each task works on thousands of documents at once, and a round returns one
small matrix from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 100
CHANGE = 1e-3
AT_ONCE = 2048  # documents that fit the processor's cache


def _expected(x: np.ndarray) -> np.ndarray:
    """exp(E[log p]) for each row of Dirichlet parameters."""
    def digamma(a: np.ndarray) -> np.ndarray:
        far = 1 / (a + 6)
        square = far * far
        near = sum(1 / (a + i) for i in range(6))
        return -np.log(far) - far / 2 - square * (1 / 12 - square * (1 / 120 - square / 252)) - near
    return np.exp(digamma(x) - digamma(x.sum(axis=1, keepdims=True)))


def _mixtures(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Dirichlet parameters of each document's topics; each row stops by itself, so equal rows get equal results."""
    return np.concatenate([_few_mixtures(counts[i:i + AT_ONCE], topics) for i in range(0, max(len(counts), 1), AT_ONCE)])


def _few_mixtures(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    prior = 1 / len(topics)
    found = np.ones((len(counts), len(topics)))
    going = np.arange(len(counts))
    for _ in range(STEPS):
        shares, held = _expected(found[going]), counts[going]
        new = prior + shares * ((held / (shares @ topics + 1e-100)) @ topics.T)
        moved = np.abs(new - found[going]).mean(axis=1)
        found[going] = new
        going = going[moved >= CHANGE]
        if not len(going):
            break
    return found


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("float64")


def fit_topics(vectors: DataFrame, k: int, rounds: int, seed: int) -> np.ndarray | None:
    """Topics over the places of the arrays in column ``v``, one row each; None without rows.  Every round reads every row."""
    vectors = vectors.select("v").persist(StorageLevel.MEMORY_AND_DISK)
    first = vectors.first()
    if first is None:
        return None
    weights = np.random.default_rng(seed).gamma(100, 0.01, (k, len(first.v)))
    for _ in range(rounds):
        topics = _expected(weights)

        def count(batches: Iterator[pd.DataFrame], topics: np.ndarray = topics) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(topics)
            for batch in batches:
                if len(batch):
                    held = _rows(batch["v"])
                    shares = _expected(_mixtures(held, topics))
                    total += shares.T @ (held / (shares @ topics + 1e-100))
            yield pd.DataFrame({"at": np.arange(total.size), "n": (total * topics).ravel()})

        sums = vectors.mapInPandas(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").collect()
        weights = 1 / k + np.array([row.n for row in sums]).reshape(k, -1)
    vectors.unpersist()
    return _expected(weights)


def topic_shares(vector: Column, topics: np.ndarray) -> Column:
    """Each array's distribution over the topics; without counts all are as likely."""
    @F.pandas_udf("array<double>")
    def shares(vectors: pd.Series) -> pd.Series:
        found = _mixtures(_rows(vectors), topics) if len(vectors) else np.empty((0, len(topics)))
        return pd.Series(list(found / found.sum(axis=1, keepdims=True)), dtype="object")
    return shares(vector)
