"""Classify document quality using regularised quadratic discriminant analysis (QDA)."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from riskweir.llm.batches import map_texts
from riskweir.llm.columns import ColumnBuilder, text_or_empty

# Byte classes whose frequencies are used as features: uppercase, digits, punctuation and symbols.
BYTE_KINDS = (string.ascii_uppercase, string.digits, ".,", "!#$%&*<>^`{|}~\\")
N_STATISTICS = 6 + len(BYTE_KINDS)

_BYTE_KIND_MASKS = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in BYTE_KINDS],
    float,
)
_MOMENT_SCHEMA = "label long, cell long, value double"


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, Cholesky factor of the covariance, and class prior."""

    mean: np.ndarray
    factor: np.ndarray
    prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis_sq = (
            np.linalg.solve(self.factor, (features - self.mean).T) ** 2
        ).sum(axis=0)
        return (
            np.log(self.prior) - np.log(np.diag(self.factor)).sum() - mahalanobis_sq / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A binary QDA model with one Gaussian each for bad and good documents."""

    bad: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature vector."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def text_statistics(text: bytes) -> np.ndarray:
    """Compute variance-stabilised features: log lengths, then arcsine square roots of ratios.

    The lengths are words per text, bytes per word and words per line. The ratios are the fractions
    of duplicate words, word bigrams and lines, and of bytes in each byte class.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = (
        len(words),
        len(text) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    )
    totals = np.array([len(words), max(len(words) - 1, 0), len(lines)])
    n_distinct = len(set(words)), len(set(pairwise(words))), len(set(lines))
    byte_class_counts = _BYTE_KIND_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = np.append(
        (totals - n_distinct) / np.maximum(totals, 1),
        byte_class_counts / max(len(text), 1),
    )
    return np.append(np.log1p(lengths), np.arcsin(np.sqrt(ratios)))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` feature vector for each full text (all zeros if null or empty)."""
    builder = ColumnBuilder(documents)
    features = map_texts(text_statistics, "array<double>", text_or_empty())
    return builder.finish(statistics=builder.once(features))


def fit_discriminant(
    training_df: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit a QDA model on the ``statistics`` of all rows labelled 0 or 1, including duplicates.

    Each covariance is shrunk towards the pooled covariance by ``pooling``, then towards the overall
    variances by ``shrinkage``, so it can be factorised even if a feature is constant. Priors use
    add-one smoothing. If either class has no rows, the model always predicts the prior. Null
    statistics are treated as those of an empty text.
    """
    sums = np.zeros((2, (N_STATISTICS + 1) ** 2))
    samples = training_df.select(
        col(label_col).try_cast("double").alias("label"), _statistics()
    )
    partial_sums = samples.filter("label IN (0, 1)").mapInArrow(
        _moments, _MOMENT_SCHEMA
    )
    for label, cell, total in (
        partial_sums.groupBy("label", "cell").sum("value").collect()
    ):
        sums[label, cell] = total
    moments = sums.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1)

    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        standard_normal = np.zeros(N_STATISTICS), np.eye(N_STATISTICS)
        return Discriminant(*(Gaussian(*standard_normal, prior) for prior in priors))
    means, covariances = map(np.array, zip(*map(_mean_and_covariance, moments)))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-6)
    covariances = (1 - pooling) * covariances + pooling * pooled
    factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * variances)
    return Discriminant(*map(Gaussian, means, factors, priors))


def score_quality(features_df: DataFrame, model: Discriminant) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, computed only from each row's ``statistics``.

    Null statistics (e.g. from an outer join) are treated as those of an empty text.
    """

    @arrow_udf("double")
    def predict_proba(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(_as_matrix(statistics)))

    builder = ColumnBuilder(features_df)
    return builder.finish(score=builder.once(predict_proba(_statistics())))


def _statistics() -> Column:
    return coalesce("statistics", lit(text_statistics(b"").tolist())).alias(
        "statistics"
    )


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of ``[1, *statistics]`` for each batch and class."""
    for batch in batches:
        design_matrix = np.insert(_as_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            values = (class_rows.T @ class_rows).ravel()
            labels = np.full(len(values), label)
            cells = np.arange(len(values))
            yield pa.record_batch({"label": labels, "cell": cells, "value": values})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
