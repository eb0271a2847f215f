"""Ordered logit: one set of weights and increasing thresholds between the classes.

P(class <= j) = 1 / (1 + exp(w.x - c_j)).  The unpenalized likelihood is maximized by damped
Newton steps.  Each step is one pass over the rows that sums the loss, its gradient and its
Hessian per task; these are as small as the number of terms, whatever the number of rows.

Some data have no unique finite optimum: columns that depend on each other, or rows that a
weighting separates by class, so that growing weights always fit better.  With every step the
Hessian then loses a constant share in some direction, until it counts as singular next to
that of the start, which the fit reports as no model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SINGULAR = 1e-12  # smallest eigenvalue of a Hessian, scaled by that of the start, that still counts as definite


@dataclass
class OrderedLogit:
    """Weights, thresholds and the inverse Hessian of the loss, in that order of terms."""
    columns: list[str]
    labels: list[int]
    weights: np.ndarray
    thresholds: np.ndarray
    covariance: np.ndarray

    def predict(self) -> Column:
        """The most probable class; ties go to the earlier one."""
        up_to = [1 / (1 + F.exp(self._index() - F.lit(float(c)))) for c in self.thresholds] + [F.lit(1.0)]
        shares = [up_to[0], *(b - a for a, b in zip(up_to, up_to[1:]))]
        best = F.greatest(*shares)
        return F.coalesce(*(F.when(s == best, F.lit(lab)) for s, lab in zip(shares, self.labels)))

    def _index(self) -> Column:
        return sum((F.col(c) * F.lit(float(w)) for c, w in zip(self.columns, self.weights)), F.lit(0.0))


def _logistic(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _row_terms(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian summed over rows with features x and class positions y.

    With u and v the upper and lower threshold of a row's class, less its index, its share is
    s(u) s(-v) (1 - exp(v - u)), a form without cancellation.
    """
    n, p, k = len(x), x.shape[1], len(c) + 1
    bounds = np.r_[-np.inf, c, np.inf]
    index = x @ w
    u, v = bounds[y + 1] - index, bounds[y] - index
    width = (bounds[1:] - bounds[:-1])[y]
    ratio = 1 / np.expm1(np.minimum(width, 700.0)) * np.isfinite(width)
    loss = np.logaddexp(0, -u) + np.logaddexp(0, v) - np.log1p(-np.exp(-width))
    from_u, from_v = _logistic(-u) + ratio, -_logistic(v) - ratio
    bend = ratio * (1 + ratio)
    curve_u, curve_v = _logistic(u) * _logistic(-u) + bend, _logistic(v) * _logistic(-v) + bend

    # Derivatives of u and v: -x for the weights, one for the class's own thresholds.
    upper = np.hstack([-x, (y[:, None] == np.arange(k - 1)).astype(float)])
    lower = np.hstack([-x, (y[:, None] - 1 == np.arange(k - 1)).astype(float)])
    gradient = -(from_u @ upper + from_v @ lower)
    mixed = (upper * bend[:, None]).T @ lower
    hessian = (upper * curve_u[:, None]).T @ upper + (lower * curve_v[:, None]).T @ lower - mixed - mixed.T
    return float(loss.sum()), gradient, hessian


def _terms(rows: DataFrame, columns: list[str], w: np.ndarray, c: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    size = len(w) + len(c)

    def partial(batches):
        total = np.zeros(1 + size + size * size)
        for b in batches:
            if len(b):
                loss, gradient, hessian = _row_terms(b[columns].to_numpy(float), b["_y"].to_numpy(), w, c)
                total += np.r_[loss, gradient, hessian.ravel()]
        yield pd.DataFrame({"slot": np.arange(len(total)), "value": total})

    sums = rows.mapInPandas(partial, "slot long, value double").groupBy("slot").agg(F.sum("value"))
    total = np.zeros(1 + size + size * size)
    for slot, value in sums.collect():
        total[slot] = value
    return total[0], total[1:1 + size], total[1 + size:].reshape(size, size)


def _definite(hessian: np.ndarray, scale: np.ndarray) -> bool:
    return bool((scale > 0).all() and np.linalg.eigvalsh(hessian / np.outer(scale, scale))[0] > SINGULAR)


def fit_ordered_logit(df: DataFrame, columns: list[str], label: str, labels: list[int], tol: float = 1e-9) -> OrderedLogit | None:
    """The maximum-likelihood fit on complete rows; None if a label is absent or no unique finite optimum exists.

    Columns should be of similar scale.  The fit ends when a Newton step moves no term by more
    than `tol`, relative to the largest.
    """
    counts = dict(df.groupBy(label).count().collect())
    if any(not counts.get(lab) for lab in labels):
        return None
    place = F.coalesce(*(F.when(F.col(label) == lab, F.lit(i)) for i, lab in enumerate(labels)))
    data = df.select(*columns, place.alias("_y")).where("_y IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    p, share = len(columns), np.cumsum([counts[lab] for lab in labels]) / sum(counts[lab] for lab in labels)
    theta = np.r_[np.zeros(p), np.log(share[:-1] / (1 - share[:-1]))]  # the optimum without weights
    try:
        loss, gradient, hessian = _terms(data, columns, theta[:p], theta[p:])
        scale = np.sqrt(np.diag(hessian))
        while _definite(hessian, scale):
            step = -np.linalg.solve(hessian, gradient)
            if np.abs(step).max() <= tol * max(1.0, np.abs(theta).max()):
                return OrderedLogit(list(columns), labels, theta[:p], theta[p:], np.linalg.inv(hessian))
            slope, size = float(gradient @ step), 1.0
            while True:
                new = theta + size * step
                if (np.diff(new[p:]) > 0).all():
                    terms = _terms(data, columns, new[:p], new[p:])
                    if terms[0] <= loss + 1e-4 * size * slope + 1e-12 * abs(loss):
                        break
                size /= 2
                if size < 1e-10:
                    raise ArithmeticError("no Newton step lowers the ordered logit's loss")
            theta, (loss, gradient, hessian) = new, terms
        return None
    finally:
        data.unpersist()
