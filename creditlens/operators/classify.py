"""Classifiers of rating classes: linear discriminant analysis and the penalized
multinomial logit.

LDA is fitted from one grouped moments pass (per-class counts, means and
scatter); the p x p solve runs on the driver.  The logit is fitted by damped
Newton steps, as Spark's own IRLS solver fits generalized linear models: each
step is one pass over the cached rows that sums the log-loss, its gradient and
its Hessian (K(p+1) numbers and their pairwise products, formed per task with
numpy and merged by a grouped sum); the K(p+1)-sized solve runs on the driver.
The ridge penalty keeps the Hessian well conditioned, so about ten passes reach
the optimum where a first-order method needs hundreds.  Both models score rows
with column expressions built from their coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.moments import grouped_moments, pooled


def _linear(cols: list[str], w: np.ndarray, b: float) -> Column:
    out = F.lit(float(b))
    for c, v in zip(cols, w):
        out = out + F.col(c) * F.lit(float(v))
    return out


def argmax_label(scores: list[Column], labels: list[int]) -> Column:
    """Label of the largest score; ties go to the earlier (lower) label."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    out = None
    for s, lab in zip(scores, labels):
        out = F.when(s == top, F.lit(lab)) if out is None else out.when(s == top, F.lit(lab))
    return out.cast("int")


def whitening(cov: np.ndarray) -> np.ndarray:
    """Directions, as columns, in which `cov` is the identity; without those where it has no variance.

    Their product with their own transpose is the inverse of `cov`, or its pseudo-inverse when
    columns are constant or depend on each other.  Scaling first keeps the test for variance
    independent of the columns' units.
    """
    scale = np.sqrt(np.diag(cov))
    scale = np.where(scale > 0, scale, 1.0)
    values, vectors = np.linalg.eigh(cov / np.outer(scale, scale))
    kept = values > 1e-12 * len(values)
    return vectors[:, kept] / np.sqrt(values[kept]) / scale[:, None]


@dataclass
class LdaModel:
    columns: list[str]
    labels: list[int]
    counts: np.ndarray
    means: np.ndarray          # K x p class means
    grand_mean: np.ndarray
    within_cov: np.ndarray     # pooled within-class covariance, divisor n - K
    between: np.ndarray        # between-class scatter sum_k n_k (mu_k - mu)(mu_k - mu)^T
    coef: np.ndarray           # K x p
    const: np.ndarray          # K

    @property
    def n(self) -> int:
        return int(self.counts.sum())

    def scores(self) -> list[Column]:
        return [_linear(self.columns, self.coef[k], self.const[k]) for k in range(len(self.labels))]

    def predict(self) -> Column:
        return argmax_label(self.scores(), self.labels)

    def axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Eigenvalues of Sigma^-1 B (descending, first min(K-1, p)) and axes with unit
        pooled within-class variance, each signed so the first class's mean is >= 0."""
        white = whitening(self.within_cov)
        w, u = np.linalg.eigh(white.T @ self.between @ white)
        order = np.argsort(-w, kind="stable")
        keep = min(len(self.labels) - 1, white.shape[1])
        w, u = w[order][:keep], u[:, order][:, :keep]
        vec = white @ u
        first = (self.means[0] - self.grand_mean) @ vec
        vec = vec * np.where(first < 0, -1.0, 1.0)
        return w, vec

    def project(self, m: int) -> list[Column]:
        _, vec = self.axes()
        out = []
        for j in range(m):
            if j < vec.shape[1]:
                out.append(_linear(self.columns, vec[:, j], -float(self.grand_mean @ vec[:, j])))
            else:
                out.append(F.lit(None).cast("double"))
        return out


def fit_lda(df: DataFrame, columns: list[str], label: str) -> LdaModel:
    """Priors n_k/n, pooled within-class covariance (n - K), w_k, b_k from class moments."""
    groups = grouped_moments(df, columns, label)
    labels = sorted(groups)
    total = pooled(groups)
    n, k = total.n, len(labels)
    within = sum(groups[c].scatter for c in labels) / (n - k)
    counts = np.array([groups[c].n for c in labels], dtype=float)
    means = np.vstack([groups[c].mean for c in labels])
    mu = total.mean
    between = sum(groups[c].n * np.outer(groups[c].mean - mu, groups[c].mean - mu) for c in labels)
    white = whitening(within)
    coef = (means - mu) @ white @ white.T
    const = np.log(counts / n) - 0.5 * np.einsum("kp,kp->k", means + mu, coef)
    return LdaModel(list(columns), labels, counts, means, mu, within, between, coef, const)


@dataclass
class LogitModel:
    columns: list[str]
    labels: list[int]
    coef: np.ndarray     # K x p
    const: np.ndarray    # K, centred to sum 0
    iterations: int

    def scores(self) -> list[Column]:
        return [_linear(self.columns, self.coef[k], self.const[k]) for k in range(len(self.labels))]

    def predict(self) -> Column:
        return argmax_label(self.scores(), self.labels)

    def probabilities(self, all_labels: list[int]) -> Column:
        """Softmax probabilities in `all_labels` order (0 for labels not trained on)."""
        s = self.scores()
        top = F.greatest(*s) if len(s) > 1 else s[0]
        e = [F.exp(x - top) for x in s]
        total = e[0]
        for x in e[1:]:
            total = total + x
        by_label = dict(zip(self.labels, e))
        return F.array(*[(by_label[lab] / total) if lab in by_label else F.lit(0.0) for lab in all_labels])


def _loss_terms(rows: DataFrame, columns: list[str], k: int, theta: np.ndarray):
    """Multinomial log-loss, gradient and Hessian at `theta`, summed over `rows`.

    `theta` holds, per class, the p weights then the intercept.  Rows carry the
    features and `_y`, the class position.  Returns (loss, gradient, Hessian).
    """
    d = len(columns) + 1
    size = k * d
    upper = np.triu_indices(size)
    params = theta.reshape(k, d)

    def partial(batches):
        loss = 0.0
        grad = np.zeros((k, d))
        hess = np.zeros((size, size))
        for b in batches:
            if len(b) == 0:
                continue
            x = np.hstack([b[columns].to_numpy(dtype=float), np.ones((len(b), 1))])
            y = b["_y"].to_numpy().astype(int)
            rows_idx = np.arange(len(y))
            s = x @ params.T
            top = s.max(axis=1, keepdims=True)
            e = np.exp(s - top)
            z = e.sum(axis=1, keepdims=True)
            prob = e / z
            loss += float((np.log(z[:, 0]) + top[:, 0] - s[rows_idx, y]).sum())
            resid = prob.copy()
            resid[rows_idx, y] -= 1.0
            grad += resid.T @ x
            for a in range(k):
                for c in range(a, k):
                    weight = prob[:, a] * ((1.0 if a == c else 0.0) - prob[:, c])
                    hess[a * d:(a + 1) * d, c * d:(c + 1) * d] += (x * weight[:, None]).T @ x
        values = np.concatenate([[loss], grad.ravel(), hess[upper]])
        yield pd.DataFrame({"slot": np.arange(len(values), dtype="int32"), "value": values})

    merged = (rows.mapInPandas(partial, "slot int, value double")
              .groupBy("slot").agg(F.sum("value").alias("value")).collect())
    values = np.zeros(1 + size + len(upper[0]))
    for r in merged:
        values[r["slot"]] = r["value"]
    hess = np.zeros((size, size))
    hess[upper] = values[1 + size:]
    hess = hess + np.triu(hess, 1).T
    return float(values[0]), values[1:1 + size], hess


def fit_logit(df: DataFrame, columns: list[str], label: str, c: float = 1.0,
              max_iter: int = 100, tol: float = 1e-10) -> LogitModel:
    """Multinomial logit minimizing total log-loss + ||W||^2 / (2C), intercepts free.

    Intercepts are identified by fixing the last class's at 0 while fitting and
    centring them to sum 0 afterwards (only their differences matter).  Each
    Newton step is damped by halving until the objective decreases enough
    (Armijo); the fit stops when half the Newton decrement falls below
    `tol` * max(1, objective) and raises if `max_iter` steps do not get there.  Rows must
    be complete.
    """
    labels = sorted(r[0] for r in df.select(label).distinct().collect())
    k, p = len(labels), len(columns)
    d = p + 1
    code = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    data = df.select(*[F.col(col).cast("double").alias(col) for col in columns],
                     code[F.col(label)].alias("_y")).persist(StorageLevel.MEMORY_AND_DISK)
    weights = np.array([j % d < p for j in range(k * d)])
    free = np.arange(k * d) != k * d - 1

    def objective(theta):
        loss, grad, hess = _loss_terms(data, columns, k, theta)
        penalty = theta * weights / c
        return (loss + 0.5 * float(theta @ penalty), grad + penalty,
                hess + np.diag(weights / c))

    theta = np.zeros(k * d)
    value, grad, hess = objective(theta)
    steps = 0
    for _ in range(max_iter):
        step = np.zeros(k * d)
        step[free] = -np.linalg.solve(hess[np.ix_(free, free)], grad[free])
        decrement = -float(grad @ step)
        if decrement / 2 <= tol * max(1.0, abs(value)):
            break
        # Sums over partitions carry rounding of about 1e-12 of the objective, so the
        # sufficient-decrease test allows that much; otherwise steps near the optimum
        # could be halved on noise, one pass over the rows per halving.
        slack = 1e-12 * max(1.0, abs(value))
        t = 1.0
        while True:
            cand = theta + t * step
            cand_value, cand_grad, cand_hess = objective(cand)
            if cand_value <= value - 1e-4 * t * decrement + slack:
                break
            t /= 2
            if t < 1e-10:
                raise ArithmeticError("no Newton step lowers the logit's objective")
        theta, value, grad, hess = cand, cand_value, cand_grad, cand_hess
        steps += 1
    else:
        raise ArithmeticError(f"the logit did not converge within {max_iter} steps")
    data.unpersist()
    params = theta.reshape(k, d)
    const = params[:, p] - params[:, p].mean()
    return LogitModel(list(columns), labels, params[:, :p].copy(), const, steps)
