"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics: how much of it is
letters, capitals, digits or symbols, how often its words and lines repeat, how
long its words are.  Good and bad texts get a normal density each, with class
covariances shrunk towards their shared diagonal.  The score is the posterior
probability of the good class, from the difference of the two Mahalanobis
log-densities; the Cholesky factors are computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.batches import map_rows, with_results

SHRINKAGE = 0.1
THRESHOLD = 0.7
#: Flattens scores: statistics are not independent evidence, so densities overstate.
TEMPERATURE = 4.0

_CLASS = np.zeros(256, np.uint8)
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3),
                      (b" \t\r\n\x0b\x0c", 4), (b".,;:'\"!?()-", 5)):
    _CLASS[list(_chars)] = _kind
_CLASS[128:] = 1
_KINDS = _CLASS.tobytes()
FEATURES = ("length", "capitals", "digits", "space", "punctuation", "symbols", "word length", "distinct words",
            "most frequent word", "distinct lines")
#: How much ordinary prose the smoothing of short texts stands for.
PRIOR_CHARS, PRIOR_WORDS = 60, 10


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; NULL counts as empty.

    Shares are logits and counts are logarithms, so the classes are closer to
    normal.  Shares are smoothed towards those of ordinary prose, as if a short
    passage of it had been appended: a text of few words then looks ordinary
    unless it shows otherwise, and an empty one has finite values.
    """
    raw = (text or "").encode()
    size = len(raw)
    kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
    other, _, capitals, digits, space, marks = np.bincount(kinds, minlength=6)[:6]
    words = raw.split()
    n = len(words)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = [x for x in raw.split(b"\n") if x.strip()]

    def logit(part: int, whole: int, usual: float, weight: int = PRIOR_CHARS) -> float:
        share = (part + usual * weight) / (whole + weight)
        return float(np.log(share / (1 - share)))

    # The number of different words grows as a power of the word count, so
    # word variety is measured against that power.
    return np.array([
        np.log(size + PRIOR_CHARS), logit(capitals, size, 0.02), logit(digits, size, 0.002), logit(space, size, 0.16),
        logit(marks, size, 0.03), logit(other, size, 0.002),
        np.log((size - space + 5 * PRIOR_WORDS) / (n + PRIOR_WORDS)),
        np.log((len(counts) + PRIOR_WORDS) / (n + PRIOR_WORDS) ** 0.8),
        logit(max(counts.values(), default=0), n, 0.06, PRIOR_WORDS), logit(len(set(lines)), len(lines), 0.95, 2),
    ])


@dataclass
class QualityModel:
    """Per class: prior, mean and the inverse of the covariance's Cholesky factor."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def from_moments(cls, n: np.ndarray, total: np.ndarray, outer: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
        """``n``, ``total`` and ``outer`` are the row count, sum and sum of outer
        products of each class."""
        d = total.shape[1]
        means = total / np.maximum(n, 1)[:, None]
        scatter = outer - n[:, None, None] * means[:, :, None] * means[:, None, :]
        shared = np.diag(np.diag(scatter.sum(0)) / max(n.sum(), 1) + 1e-4)
        factors, log_dets = [], []
        for c in (0, 1):
            own = scatter[c] / max(n[c], 1)
            weight = shrinkage + (1 - shrinkage) * d / (d + n[c])  # few rows: mostly the shared spread
            lower = np.linalg.cholesky((1 - weight) * own + weight * shared)
            factors.append(np.linalg.inv(lower))
            log_dets.append(2 * np.log(np.diag(lower)).sum())
        return cls((n + 1) / (n.sum() + 2), means, np.array(factors), np.array(log_dets))

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of the good class per row of ``stats``."""
        density = []
        for c in (0, 1):
            z = (stats - self.means[c]) @ self.factors[c].T
            density.append(-0.5 * ((z * z).sum(axis=1) + self.log_dets[c]))
        gap = (density[1] - density[0]) / TEMPERATURE + np.log(self.priors[1] / self.priors[0])
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def measure(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with the ``statistics`` of every row's whole text."""
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def of(texts, *others):
        for text, *rest in zip(texts, *others):
            yield *rest, statistics(text).tolist()

    return map_rows(docs.select(text_col, *keep), of, f"{kept}, statistics array<double>")


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on every text with label 0 or 1; see :func:`fit`."""
    return fit(measure(labelled.filter(F.col(label_col).isin(0, 1)), text_col, (label_col,)), label_col, shrinkage)


def fit(measured: DataFrame, label_col: str = "quality", shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on the ``statistics`` of every row with label 0 or 1.

    Tasks reduce their rows to class moments, which Spark adds up; only the
    sums reach the driver.  Rows with another or no label are ignored.  With
    rows of one class or none the model is flat towards what it has seen.
    """
    d = len(FEATURES)

    def moments(labels, stats):
        x, y = np.array(stats), np.array(labels)
        for c in (0, 1):
            own = x[y == c]
            if len(own):
                yield c, [float(len(own)), *own.sum(0).tolist(), *(own.T @ own).ravel().tolist()]

    rows = measured.filter(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int"), "statistics")
    width = 1 + d + d * d
    sums = map_rows(rows, moments, "class int, m array<double>").groupBy("class").agg(
        *(F.sum(F.col("m")[i]).alias(f"m{i}") for i in range(width)))
    total = np.zeros((2, width))
    for row in sums.collect():
        total[row[0]] = row[1:]
    if not total[:, 0].all():  # a class without rows looks like the other one, so only the priors speak
        total[total[:, 0] == 0, 1:] = 0
        empty = total[:, 0] == 0
        if not empty.all():
            seen = total[~empty][0]
            model = QualityModel.from_moments(*_split(np.array([seen, seen]), d), shrinkage)
            model.priors = (total[:, 0] + 1) / (total[:, 0].sum() + 2)
            return model
    return QualityModel.from_moments(*_split(total, d), shrinkage)


def _split(total: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return total[:, 0], total[:, 1:1 + d], total[:, 1 + d:].reshape(2, d, d)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
          threshold: float = THRESHOLD) -> DataFrame:
    """``keep`` columns with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)
    for every row's whole text; NULL and empty texts are scored like any other."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def of(texts):
        for s in held.value.score(np.array([statistics(t) for t in texts])).tolist():
            yield s, int(s >= threshold)

    return with_results(docs, text_col, of, "score double, predicted int", keep)
