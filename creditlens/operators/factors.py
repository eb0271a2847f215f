"""Principal components and factor models fitted from one moments pass.

`fit_factor_model` runs the Spark moments pass over complete rows and finishes
eigen-decomposition, rotation and score weights on the p x p correlation
matrix.  Scores are projections: z-scores times a fixed weight vector, applied
to every row as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import linalg
from creditlens.operators.moments import Moments, complete_moments


@dataclass
class FactorModel:
    """Fitted principal-component / factor structure of a set of columns."""
    columns: list[str]
    moments: Moments
    corr: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray
    m: int
    loadings: np.ndarray = field(repr=False)
    varimax: np.ndarray = field(repr=False)

    @property
    def n(self) -> int:
        return self.moments.n

    @property
    def p(self) -> int:
        return len(self.columns)

    def z(self, i: int) -> Column:
        sd = self.moments.std_pop[i]
        sd = sd if sd > 0 else 1.0
        return (F.col(self.columns[i]) - F.lit(float(self.moments.mean[i]))) / F.lit(float(sd))

    def projection(self, weights: np.ndarray) -> Column:
        """sum_j z_j * weights_j as one column expression."""
        terms = [self.z(i) * F.lit(float(w)) for i, w in enumerate(weights)]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def score_weights(self, loadings: np.ndarray) -> np.ndarray:
        """Regression factor-score weights R^-1 L (p x m)."""
        return np.linalg.pinv(self.corr) @ loadings

    def composite_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Varimax factor weights (variance shares) and the folded p-vector R^-1 L w."""
        ss = (self.varimax ** 2).sum(axis=0)
        w = ss / ss.sum()
        return w, self.score_weights(self.varimax) @ w


def fit_factor_model(df: DataFrame, columns: list[str], m: int | None = None) -> FactorModel:
    """Moments pass over complete rows of `df`, then eigenpairs, Kaiser m and varimax."""
    mom = complete_moments(df, columns)
    r = mom.corr()
    w, v = linalg.eigh_desc(r)
    k = m or linalg.kaiser_count(w)
    load = linalg.principal_loadings(w, v, k)
    return FactorModel(list(columns), mom, r, w, v, k, load, linalg.varimax(load))


def loadings_frame(spark, columns: list[str], loadings: np.ndarray, name: str = "factor") -> DataFrame:
    """Long table (factor, column, loading) of a p x m loading matrix."""
    rows = [(k + 1, c, float(loadings[i, k])) for k in range(loadings.shape[1])
            for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, f"{name} int, column string, loading double")


def noise_eigenvalues(spark: SparkSession, n: int, p: int, reps: int, seed: int = 42) -> DataFrame:
    """Correlation eigenvalues of `reps` tables of n rows and p columns of standard normal noise.

    The scatter matrix of such a table has a Wishart distribution with n - 1 degrees of
    freedom.  It is drawn directly, as the product of a triangular matrix of normals and
    chi values (Bartlett's decomposition), so the cost does not depend on n.  Each replicate
    has its own seed.  Returns rows (rep, component, eigenvalue).
    """
    if n <= p:
        raise ValueError(f"{n} rows are too few for {p} columns")

    def draw(batches):
        for b in batches:
            for rep in b["id"]:
                rng = np.random.default_rng([seed, int(rep)])
                root = np.tril(rng.standard_normal((p, p)), -1) + np.diag(np.sqrt(rng.chisquare(n - 1 - np.arange(p))))
                scatter = root @ root.T
                d = np.sqrt(np.diag(scatter))
                yield pd.DataFrame({"rep": int(rep), "component": np.arange(1, p + 1, dtype="int32"),
                                    "eigenvalue": np.linalg.eigvalsh(scatter / np.outer(d, d))[::-1]})

    return spark.range(reps).mapInPandas(draw, "rep int, component int, eigenvalue double")
