"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another, and each model sees what the earlier ones say about the
document. While training, that is what models trained on the other folds say, so that a later model learns
how far to trust an earlier one on new texts. A model's features are the words and word beginnings that
go with its category clearly more often than without it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.llm.decontamination import words

BEGINNING = 6


def features(text: bytes | None) -> set[bytes]:
    """A text's distinct words, and with a mark its words' beginnings."""
    found = set(words(text))
    return found | {b"^" + w[:BEGINNING] for w in found}


@dataclass
class Linear:
    """Logistic regression over present features and the log odds of earlier categories."""

    weights: dict[bytes, float]
    earlier: np.ndarray
    bias: float

    def log_odds(self, found: set[bytes], before: list[float]) -> float:
        return self.bias + sum(self.weights[f] for f in self.weights.keys() & found) + float(self.earlier @ np.array(before))


@dataclass
class Sample:
    """Texts as pairs ``(rows, columns)`` of a text's number and the number in ``names`` of a feature it has."""

    rows: np.ndarray
    columns: np.ndarray
    names: list[bytes]

    @classmethod
    def of(cls, texts: Iterator[Iterable[bytes]]) -> Sample:
        numbers: dict[bytes, int] = {}
        columns = [np.array([numbers.setdefault(f, len(numbers)) for f in map(bytes, found)], np.int32) for found in texts]
        sizes = [len(c) for c in columns]
        return cls(np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.zeros(0, np.int32), *columns]), list(numbers))

    def log_odds(self, weights: np.ndarray, before: np.ndarray, earlier: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(before)) + before @ earlier + bias


def _fit(sample: Sample, before: np.ndarray, y: np.ndarray, used: np.ndarray, least_z: float = 4.0, steps: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of all features, of the earlier log odds, and the bias, learned from the ``used`` texts.

    Only features whose share differs between the classes by ``least_z`` standard errors get a weight."""
    n1, n0, size = max(1, int(y[used].sum())), max(1, int((1 - y[used]).sum())), len(sample.names)
    with_it = np.bincount(sample.columns, (y * used)[sample.rows], size)
    seen = np.bincount(sample.columns, used[sample.rows].astype(float), size)
    p = (seen + 1) / (n0 + n1 + 2)
    z = (with_it / n1 - (seen - with_it) / n0) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
    chosen = np.flatnonzero((np.abs(z) >= least_z) & (seen >= 3))
    number = np.full(size, -1)
    number[chosen] = np.arange(len(chosen))
    here = (number[sample.columns] >= 0) & used[sample.rows]
    rows, columns, k = sample.rows[here], number[sample.columns[here]], len(chosen)
    theta = np.zeros(k + before.shape[1] + 1)
    theta[-1], pace = np.log(n1 / n0), np.full(len(theta), 1e-8)
    for _ in range(steps):
        odds = np.bincount(rows, theta[columns], len(y)) + before @ theta[k:-1] + theta[-1]
        error = (1 / (1 + np.exp(-odds)) - y) * used / used.sum()
        gradient = np.r_[np.bincount(columns, error[rows], k), before.T @ error, error.sum()] + 1e-4 * np.r_[theta[:-1], 0]
        pace += gradient**2
        theta -= 0.3 * gradient / np.sqrt(pace)
    weights = np.zeros(size)
    weights[chosen] = theta[:k]
    return weights, theta[k:-1].copy(), float(theta[-1])


def train_chain(sample: Sample, labels: np.ndarray, folds: int = 3) -> list[Linear]:
    """One model per column of 0/1 ``labels``, in their order."""
    before, models = np.zeros((len(labels), 0)), []
    fold = np.arange(len(labels)) % folds
    for y in labels.T:
        weights, earlier, bias = _fit(sample, before, y, fold >= 0)
        models.append(Linear({sample.names[i]: float(weights[i]) for i in np.flatnonzero(weights)}, earlier, bias))
        held_out = np.zeros(len(labels))
        for k in set(fold.tolist()) if len(labels) > folds else ():
            weights, earlier, bias = _fit(sample, before, y, fold != k)
            odds = sample.log_odds(weights, before, earlier, bias)
            held_out[fold == k] = np.clip(odds, -9, 9)[fold == k]
        before = np.c_[before, held_out]
    return models


def train(labelled: DataFrame, categories: list[str], max_texts: int = 4000) -> list[Linear]:
    """The chain for the 0/1 columns ``categories`` of ``labelled``, which also has ``text``.

    The sample is bounded: about ``max_texts`` rows, drawn by a hash of the text. Rows without a text or
    with an unknown label are left out; without any row the models know nothing and say one half.
    """
    labelled = labelled.where(" and ".join(f"`{c}` is not null" for c in ["text", *categories]))
    share = max_texts / max(max_texts, labelled.count())
    drawn = labelled.where(F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1_000_000)) < share * 1_000_000)
    rows = drawn.select(_features(F.col("text").cast("binary")).alias("found"), F.array(*(F.col(c).cast("double") for c in categories)))
    labels: list[list[float]] = []

    def texts() -> Iterator[Iterable[bytes]]:
        for found, values in rows.toLocalIterator():
            labels.append(values)
            yield found

    sample = Sample.of(texts())
    if not labels:
        return [Linear({}, np.zeros(i), 0.0) for i in range(len(categories))]
    return train_chain(sample, np.array(labels))


def _features(text: Column) -> Column:
    @F.pandas_udf("array<binary>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(features(t)) for t in texts], dtype=object)

    return found(text)


def category_probabilities(text: Column, chain: list[Linear]) -> Column:
    """Array with the probability of each category in the chain's order, from the whole text. A null or
    empty text has no features."""

    @F.pandas_udf("array<double>")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            results = []
            for t in texts:
                found, odds = features(t), []
                for model in chain:
                    odds.append(float(np.clip(model.log_odds(found, odds), -9, 9)))
                results.append([1 / (1 + np.exp(-o)) for o in odds])
            yield pd.Series(results, dtype=object)

    return predict(text.cast("binary"))
