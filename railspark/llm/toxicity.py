"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another. The model of each category
sees the words of the text and the probabilities of all earlier categories.
For training, those probabilities come from models that were fitted without
the row's own fold, so that later models learn from honest predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import let, small_batches

FEATURES = 1 << 18
STEM_LETTERS = 4


def word_features(text: Column) -> Column:
    """Feature numbers of a text's distinct words of letters and of their stems."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+")

    def numbered(w: Column) -> Column:
        stems = F.transform(w, lambda x: F.xxhash64(F.substring(x, 1, STEM_LETTERS), F.lit("stem")))
        hashes = F.concat(F.transform(w, lambda x: F.xxhash64(x)), stems)
        return F.array_distinct(F.transform(hashes, lambda h: F.pmod(h, F.lit(FEATURES)).cast("int")))

    return let(found, numbered)


class SparseRows:
    """Rows of feature numbers, laid end to end."""

    def __init__(self, rows: Sequence[np.ndarray]):
        self.sizes = np.array([len(r) for r in rows], dtype=np.int64)
        self.flat = np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int32)

    def only(self, kept: np.ndarray) -> SparseRows:
        """The same rows with only the features where ``kept`` is true."""
        inside = kept[self.flat]
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        out = SparseRows([])
        out.sizes = np.bincount(owner[inside], minlength=len(self.sizes))
        out.flat = self.flat[inside]
        return out

    def dot(self, weights: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.bincount(owner, weights[self.flat], len(self.sizes))

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.flat, np.repeat(values, self.sizes), FEATURES)


class LinearModel:
    """Logistic regression on sparse word features and a few dense columns."""

    def __init__(self, extras: int):
        self.weights = np.zeros(FEATURES)
        self.dense = np.zeros(extras + 1)

    def predict(self, rows: SparseRows, extras: np.ndarray) -> np.ndarray:
        raised = rows.dot(self.weights) + extras @ self.dense[1:] + self.dense[0]
        return 1 / (1 + np.exp(-np.clip(raised, -30, 30)))

    def fit(self, rows: SparseRows, extras: np.ndarray, y: np.ndarray, steps: int = 150) -> LinearModel:
        """Fit on the telling features with full-batch gradient steps of adaptive size (Adam)."""
        rows = rows.only(telling(rows, y))
        columns = np.column_stack([np.ones(len(y)), extras])
        parts = [self.weights, self.dense]
        mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, steps + 1):
            errors = (self.predict(rows, extras) - y) / max(len(y), 1)
            for k, gradient in enumerate((rows.back(errors), columns.T @ errors)):
                mean[k] += 0.1 * (gradient - mean[k])
                square[k] += 0.01 * (gradient**2 - square[k])
                size = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                parts[k] -= 0.1 * mean[k] / (1 - 0.9**step) / size
        return self


def telling(rows: SparseRows, y: np.ndarray, deviations: float = 4.0, least: int = 3) -> np.ndarray:
    """Features in ``least`` rows or more whose share of positive rows is far from the average.

    Far means ``deviations`` standard deviations of a draw at random. The many
    rare words that carry no signal would otherwise drown the few that do.
    """
    if not len(y):
        return np.zeros(FEATURES, bool)
    base = y.mean()
    seen, positive = rows.back(np.ones(len(y))), rows.back(y)
    spread = np.sqrt(seen * base * (1 - base))
    return (seen >= least) & (np.abs(positive - seen * base) > deviations * spread)


class ToxicityChain:
    """A fitted chain: one linear model per category, in chain order.

    A chain that is not ``trained`` saw no labelled row and takes no text for toxic.
    """

    def __init__(self, categories: Sequence[str], models: Sequence[LinearModel], trained: bool = True):
        self.categories = list(categories)
        self.models = list(models)
        self.trained = trained

    def is_toxic(self, threshold: float = 0.5) -> Column:
        """Whether the probability in the last category, a column of ``transform``, reaches ``threshold``."""
        return F.lit(self.trained) & (F.col(f"p_{self.categories[-1]}") >= threshold)

    def predict(self, rows: SparseRows) -> np.ndarray:
        """One column of probabilities for each category."""
        found = np.zeros((len(rows.sizes), 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(rows, found)])
        return found

    def probabilities(self, text: Column) -> Column:
        """The text's probability in each category, in chain order.

        NULL and empty texts are scored like a text without any known word.
        """
        predict = self.predict

        @F.pandas_udf("array<double>")
        def scored(features: pd.Series) -> pd.Series:
            return pd.Series(list(predict(SparseRows(features.tolist()))))

        return scored(word_features(text))

    def transform(self, docs: DataFrame) -> DataFrame:
        """``docs`` with one probability column ``p_<category>`` for each category.

        Columns of ``docs`` named like a probability column are replaced.
        """
        names = [f"p_{c}" for c in self.categories]
        kept = small_batches(docs).drop(*names)
        found = "_".join(["probabilities", *kept.columns])
        scored = kept.withColumn(found, self.probabilities(F.col("text")))
        return scored.withColumns({n: F.col(found)[i] for i, n in enumerate(names)}).drop(found)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("quality", "toxic"),
    max_labelled: int = 8_000,
    folds: int = 3,
) -> ToxicityChain:
    """Fit the chain on at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; rows with a
    NULL among them are left out. The sample is the rows with the smallest
    hash of ``doc_id``, the same ones on every run. Its feature numbers, and
    no texts, go to the driver. Without labelled rows every probability is 0.5.
    """
    usable = labels.select("doc_id", *[F.col(c).cast("double").alias(f"_y_{c}") for c in categories])
    sample = (
        usable.dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = word_features(F.col("text")).alias("_features")
    table = chosen.select("doc_id", features, *[f"_y_{c}" for c in categories]).toPandas().sort_values("doc_id")
    listed = table["_features"].tolist()
    rows, fold = SparseRows(listed), np.arange(len(listed)) % folds
    extras, models = np.zeros((len(listed), 0)), []
    for category in categories:
        y = table[f"_y_{category}"].to_numpy(float)
        models.append(LinearModel(extras.shape[1]).fit(rows, extras, y))
        if category != categories[-1]:
            honest = np.zeros(len(y))
            for k in range(folds):
                inside, outside = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
                model = LinearModel(extras.shape[1])
                model.fit(SparseRows([listed[i] for i in outside]), extras[outside], y[outside])
                honest[inside] = model.predict(SparseRows([listed[i] for i in inside]), extras[inside])
            extras = np.column_stack([extras, honest])
    return ToxicityChain(categories, models, trained=bool(listed))


def without_toxic(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """The documents whose probability in the chain's last category is below ``threshold``.

    All columns stay as they are, whatever their names. A chain fitted without
    labelled rows can't tell, so all documents stay.
    """
    if not chain.trained:
        return docs
    return small_batches(docs).filter(chain.probabilities(F.col("text"))[len(chain.categories) - 1] < threshold)
