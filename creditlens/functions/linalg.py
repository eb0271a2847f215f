"""Finishing steps on p x p matrices (p is the number of ratios, about 20).

These run on the driver over the output of the Spark moments pass; nothing here
touches data rows.
"""

from __future__ import annotations

import numpy as np

from creditlens.functions.distributions import chi2_sf


def orient(columns: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Sign each column so its entries sum positive; if the sum is ~0, so that its
    first non-negligible entry is positive."""
    out = np.array(columns, dtype=float, copy=True)
    for k in range(out.shape[1]):
        v = out[:, k]
        s = v.sum()
        if abs(s) <= tol * max(1.0, np.abs(v).sum()):
            nz = np.flatnonzero(np.abs(v) > tol)
            s = v[nz[0]] if len(nz) else 1.0
        if s < 0:
            out[:, k] = -v
    return out


def eigh_desc(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in descending order and oriented unit eigenvectors of a symmetric matrix."""
    w, v = np.linalg.eigh(r)
    order = np.argsort(-w, kind="stable")
    return w[order], orient(v[:, order])


def kaiser_count(eigenvalues: np.ndarray) -> int:
    """Number of eigenvalues above 1, at least 1."""
    return max(1, int(np.sum(eigenvalues > 1.0)))


def orthomax(loadings: np.ndarray, gamma: float, normalize: bool, tol: float = 1e-14,
             max_iter: int = 10000) -> np.ndarray:
    """Orthogonal rotation maximizing the orthomax criterion (gamma 1: varimax, 0: quartimax).

    Kaiser row normalization divides each row by the square root of its communality
    before rotating and scales it back afterwards.  The iteration is the standard
    SVD update of the rotation matrix, run to a relative gain below `tol`.
    """
    a = np.array(loadings, dtype=float)
    p, m = a.shape
    if m < 2:
        return a
    h = np.sqrt((a * a).sum(axis=1))
    if normalize:
        a = a / np.where(h > 0, h, 1.0)[:, None]
    rot = np.eye(m)
    crit = 0.0
    for _ in range(max_iter):
        b = a @ rot
        g = a.T @ (b ** 3 - (gamma / p) * b @ np.diag((b * b).sum(axis=0)))
        u, s, vt = np.linalg.svd(g)
        rot = u @ vt
        new = s.sum()
        if new <= crit * (1.0 + tol):
            break
        crit = new
    else:
        raise ArithmeticError(f"rotation did not settle within {max_iter} steps")
    b = a @ rot
    if normalize:
        b = b * h[:, None]
    return b


def order_and_orient(loadings: np.ndarray) -> np.ndarray:
    """Factors by descending sum of squared loadings, each signed to sum positive."""
    ss = (loadings ** 2).sum(axis=0)
    order = np.argsort(-ss, kind="stable")
    return orient(loadings[:, order])


def varimax(loadings: np.ndarray) -> np.ndarray:
    return order_and_orient(orthomax(loadings, 1.0, True))


def quartimax(loadings: np.ndarray) -> np.ndarray:
    return order_and_orient(orthomax(loadings, 0.0, False))


def principal_loadings(eigenvalues: np.ndarray, vectors: np.ndarray, m: int) -> np.ndarray:
    """First m unit eigenvectors times the root of their eigenvalues."""
    return vectors[:, :m] * np.sqrt(np.maximum(eigenvalues[:m], 0.0))


def _bounded_least_squares(a: np.ndarray, b: np.ndarray, top: float) -> np.ndarray:
    """The x with x'x <= top that minimizes x'ax - 2b'x, for a positive semi-definite `a`."""
    w, v = np.linalg.eigh(a)
    w, c = np.maximum(w, 1e-12 * max(w[-1], 1e-300)), v.T @ b
    shift = 0.0
    while True:
        x = c / (w + shift)
        size = float(np.sqrt(x @ x))
        if size <= np.sqrt(top) * (1 + 1e-14):
            return v @ x
        # Newton's step for 1/|x| = 1/sqrt(top) approaches the multiplier from below.
        step = size * size / float((x * x / (w + shift)).sum()) * (size / np.sqrt(top) - 1)
        if shift + step == shift:
            return v @ x * (np.sqrt(top) / size)
        shift += step


def minres(r: np.ndarray, m: int, lo: float = 0.005, tol: float = 1e-10, max_iter: int = 200000) -> np.ndarray:
    """Common-factor loadings minimizing the off-diagonal residuals of R.

    Each variable's uniqueness stays at `lo` or above.  One row of loadings at a time is
    replaced by its best value given the others, a small least-squares problem inside a
    ball, until no row moves.  The start is one principal-axes step from the squared
    multiple correlations.
    """
    start = r.copy()
    np.fill_diagonal(start, 1.0 - 1.0 / np.diag(np.linalg.pinv(r)))
    w, v = eigh_desc(start)
    loads = principal_loadings(w, v, m)
    rows = np.arange(len(r))
    for _ in range(max_iter):
        before = loads.copy()
        for i in rows:
            others = loads[rows != i]
            loads[i] = _bounded_least_squares(others.T @ others, others.T @ r[rows != i, i], 1.0 - lo)
        if np.abs(loads - before).max() < tol:
            return loads
    raise ArithmeticError(f"minimum residual loadings did not settle within {max_iter} sweeps")


def partial_correlations(r: np.ndarray) -> np.ndarray:
    """a_ij = -S_ij / sqrt(S_ii S_jj) with S the pseudo-inverse of R."""
    s = np.linalg.pinv(r)
    d = np.sqrt(np.abs(np.diag(s)))
    return -s / np.outer(d, d)


def kmo(r: np.ndarray) -> tuple[float, np.ndarray]:
    """Overall and per-variable Kaiser-Meyer-Olkin measures (off-diagonal sums only)."""
    a = partial_correlations(r)
    r2 = r ** 2
    a2 = a ** 2
    np.fill_diagonal(r2, 0.0)
    np.fill_diagonal(a2, 0.0)
    overall = r2.sum() / (r2.sum() + a2.sum())
    per = r2.sum(axis=1) / (r2.sum(axis=1) + a2.sum(axis=1))
    return float(overall), per


def bartlett(r: np.ndarray, n: int) -> tuple[float, int, float]:
    """Bartlett's sphericity test: chi-square, degrees of freedom, upper-tail p-value."""
    p = r.shape[0]
    sign, logdet = np.linalg.slogdet(r)
    chi2 = -(n - 1 - (2 * p + 5) / 6.0) * logdet if sign > 0 else float("inf")
    df = p * (p - 1) // 2
    return float(chi2), df, float(chi2_sf(chi2, df)) if np.isfinite(chi2) else 0.0


def kmo_grade(value: float) -> str:
    """Verbal grade of a KMO value (inclusive lower bounds 0.9, 0.8, 0.7, 0.6)."""
    for bound, name in [(0.9, "excellent"), (0.8, "good"), (0.7, "adequate"), (0.6, "mediocre")]:
        if value >= bound:
            return name
    return "unacceptable"
