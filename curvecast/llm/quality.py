"""Text quality by regularised quadratic discriminant analysis over document statistics.

Each class is a normal distribution of the transformed statistics, its
covariance shrunk towards the pooled one and towards a multiple of the identity.
A document's value is the difference of the two log densities, computed from
Mahalanobis distances with Cholesky factors that are kept with the model; a
logistic curve fitted to the labelled rows turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.calibration import fit_logistic, sigmoid
from curvecast.llm.letters import MARK, character_classes, code_points

STATISTICS = ("characters", "words", "word_length", "letters", "capitals", "digits", "marks", "distinct_words", "distinct_lines",
              "line_words", "sentence_ends", "repeated_marks")
LOGS, ROOTS = [0, 1, 2, 9, 10], [4, 5, 6, 11]  # statistics taken by logarithm and by square root


def statistics(texts: list[str]) -> np.ndarray:
    """Transformed statistics of whole texts, one row each; nothing divides by zero for empty ones."""
    points = code_points(texts)
    kinds = character_classes()[points]
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    counts = np.bincount(owner * 6 + kinds, minlength=6 * len(texts)).reshape(-1, 6)
    again = np.flatnonzero((kinds[1:] == MARK) & (points[1:] == points[:-1]))
    repeated = np.bincount(owner[again], minlength=len(texts))
    rows = []
    for text, (_, lower, upper, digits, _, marks), same in zip(texts, counts.tolist(), repeated.tolist()):
        words, lines, n = text.split(), text.split("\n"), max(len(text), 1)
        count = max(len(words), 1)
        rows.append((len(text), len(words), (lower + upper + digits + marks) / count, (lower + upper) / n, upper / n, digits / n, marks / n,
                     len(set(words)) / count, len(set(lines)) / len(lines), len(words) / len(lines), sum(map(text.count, ".!?")) / count, same / count))
    x = np.array(rows, float).reshape(-1, len(STATISTICS))
    x[:, LOGS] = np.log1p(x[:, LOGS])
    x[:, ROOTS] = np.sqrt(x[:, ROOTS])
    return x


def document_statistics(text: Column) -> Column:
    """The statistics of a text column as an array; a null text counts as empty."""
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        parts = [statistics(texts[i:i + 256].fillna("").tolist()) for i in range(0, len(texts), 256)]
        return pd.Series([row for part in parts for row in part], dtype=object)

    return measure(text)


@dataclass
class QualityModel:
    means: np.ndarray  # one row a class
    factors: list[np.ndarray]  # inverse Cholesky factors of the covariances
    offset: float  # difference of the log determinants and of the class shares
    scale: np.ndarray  # of the logistic curve

    def value(self, x: np.ndarray) -> np.ndarray:
        """Log density ratio of class 1 to class 0 for rows of statistics."""
        far = [(((x - m) @ f.T) ** 2).sum(1) for m, f in zip(self.means, self.factors)]
        return (far[0] - far[1]) / 2 + self.offset

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(squash(self.value(x)) * self.scale[0] + self.scale[1])


def squash(value: np.ndarray) -> np.ndarray:
    """Far values carry no more certainty than moderate ones."""
    return np.sign(value) * np.log1p(np.abs(value))


def class_moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of outer products of the statistics for each label, over all rows."""
    k = len(STATISTICS)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for label, part in batch.groupby("label"):
                x = np.column_stack([np.ones(len(part)), np.stack(part.statistics)])
                sums[label] = sums.get(label, 0) + x.T @ x
        for label, m in sums.items():
            yield pd.DataFrame({"label": int(label), "i": np.arange(m.size), "total": m.ravel()})

    table = rows.mapInPandas(add, "label int, i int, total double").groupBy("label", "i").agg(F.sum("total").alias("total")).toPandas()
    found = {}
    for label, part in table.groupby("label"):
        m = part.sort_values("i").total.to_numpy().reshape(k + 1, k + 1)
        found[int(label)] = (m[0, 0], m[0, 1:], m[1:, 1:])
    return found


def train_quality(rows: DataFrame, shrink: float = 0.1) -> QualityModel | None:
    """Fit both classes from rows of (statistics, label 0 or 1), whatever their number; None if a class is missing."""
    moments = class_moments(rows)
    if set(moments) != {0, 1}:
        return None
    means = np.stack([moments[c][1] / moments[c][0] for c in (0, 1)])
    own = [moments[c][2] / moments[c][0] - np.outer(means[c], means[c]) for c in (0, 1)]
    counts = np.array([moments[c][0] for c in (0, 1)])
    pooled = (own[0] * counts[0] + own[1] * counts[1]) / counts.sum()
    unit = np.diag(np.diag(pooled) + 1e-6)
    covariances = [(1 - 2 * shrink) * s + shrink * pooled + shrink * unit for s in own]
    cholesky = [np.linalg.cholesky(c) for c in covariances]
    half_logs = [np.log(np.diag(c)).sum() for c in cholesky]
    model = QualityModel(means, [np.linalg.inv(c) for c in cholesky], half_logs[0] - half_logs[1] + np.log(counts[1] / counts[0]), np.array([1.0, 0.0]))

    @F.pandas_udf("double")
    def binned(x: pd.Series) -> pd.Series:
        return pd.Series(np.round(squash(model.value(np.stack(x))), 1))

    # Values in steps of a tenth: a bounded table, whatever the number of rows.
    curve = rows.groupBy(binned("statistics").alias("value")).agg(F.avg("label").alias("share"), F.count("*").alias("n")).toPandas()
    model.scale = fit_logistic(curve.value.to_numpy(), curve.share.to_numpy(), curve.n.to_numpy())
    return model


def quality_score(statistics: Column, model: QualityModel | None) -> Column:
    """Score of 0 to 1 for a column of statistics; 0.5 for all without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

    return score(statistics)
