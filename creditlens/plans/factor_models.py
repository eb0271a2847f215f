"""Factor analysis of the twenty ratios: adequacy tests, principal components,
rotated factors, factor scores and the composite factor score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import linalg
from creditlens.operators.factors import (FactorModel, fit_factor_model, loadings_frame,
                                          noise_eigenvalues)
from creditlens.plans.common import current, staged_current
from creditlens.schema import FIRM_YEAR, K_COLUMNS


def fitted(spark: SparkSession, root: str) -> tuple[DataFrame, FactorModel]:
    """Complete current filings and the factor model of their k1..k20."""
    # The moments take two passes and every query then scores the rows again.
    rows = staged_current(spark, root, [*FIRM_YEAR, *K_COLUMNS], complete=True)
    return rows, fit_factor_model(rows, K_COLUMNS)


def factorability_test(spark: SparkSession, root: str) -> DataFrame:
    """Bartlett's sphericity test and overall KMO with its verdict."""
    _, fm = fitted(spark, root)
    chi2, df, p_value = linalg.bartlett(fm.corr, fm.n)
    kmo, _ = linalg.kmo(fm.corr)
    row = (fm.n, fm.p, chi2, df, p_value, kmo, linalg.kmo_grade(kmo), bool(p_value < 0.05 and kmo >= 0.6))
    return spark.createDataFrame([row], "n bigint, p int, chi2 double, df int, p_value double, kmo double, "
                                        "kmo_grade string, suitable boolean")


def kmo_per_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Sampling adequacy of each ratio."""
    _, fm = fitted(spark, root)
    _, per = linalg.kmo(fm.corr)
    return spark.createDataFrame([(c, float(v)) for c, v in zip(K_COLUMNS, per)], "column string, kmo double")


def pca_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalues of R with shares, cumulative shares and both retention rules."""
    _, fm = fitted(spark, root)
    w = fm.eigenvalues
    share = w / fm.p
    cum = np.cumsum(share)
    first70 = int(np.argmax(cum >= 0.7)) if np.any(cum >= 0.7) else len(w) - 1
    rows = [(k + 1, float(w[k]), float(share[k]), float(cum[k]), bool(w[k] > 1 or k == 0), bool(k <= first70))
            for k in range(len(w))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, share double, cumulative_share double, "
                                       "kaiser boolean, within_70 boolean")


def _rank_abs(loadings: np.ndarray) -> np.ndarray:
    """Rank of |loading| within each factor, 1 = largest, ties by column order."""
    ranks = np.zeros(loadings.shape, dtype=int)
    for k in range(loadings.shape[1]):
        order = sorted(range(loadings.shape[0]), key=lambda i: (-abs(loadings[i, k]), i))
        for pos, i in enumerate(order):
            ranks[i, k] = pos + 1
    return ranks


def pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings of the Kaiser-retained components with each ratio's rank inside them."""
    _, fm = fitted(spark, root)
    ranks = _rank_abs(fm.loadings)
    rows = [(k + 1, c, float(fm.loadings[i, k]), int(ranks[i, k]))
            for k in range(fm.m) for i, c in enumerate(K_COLUMNS)]
    return spark.createDataFrame(rows, "component int, column string, loading double, abs_rank int")


def pca_component_scores(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of each complete firm-year on the first two principal components."""
    rows, fm = fitted(spark, root)
    return rows.select(*FIRM_YEAR, fm.projection(fm.vectors[:, 0]).alias("pc1"),
                       fm.projection(fm.vectors[:, 1]).alias("pc2"))


def parallel_analysis(spark: SparkSession, root: str, reps: int = 500, seed: int = 42) -> DataFrame:
    """Observed eigenvalues against the 95th percentile of same-shaped noise eigenvalues."""
    _, fm = fitted(spark, root)
    noise = noise_eigenvalues(spark, fm.n, fm.p, reps, seed)
    q95 = noise.groupBy("component").agg(F.percentile("eigenvalue", 0.95).alias("noise_q95")).collect()
    q = {r["component"]: float(r["noise_q95"]) for r in q95}
    above = [bool(fm.eigenvalues[k] > q[k + 1]) for k in range(fm.p)]
    m = max(linalg.kaiser_count(fm.eigenvalues), sum(above))
    out = [(k + 1, float(fm.eigenvalues[k]), q[k + 1], above[k], m) for k in range(fm.p)]
    return spark.createDataFrame(out, "component int, eigenvalue double, noise_q95 double, above boolean, m int")


def varimax_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Varimax-rotated principal factor loadings."""
    _, fm = fitted(spark, root)
    return loadings_frame(spark, K_COLUMNS, fm.varimax)


def quartimax_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Quartimax-rotated principal factor loadings."""
    _, fm = fitted(spark, root)
    return loadings_frame(spark, K_COLUMNS, linalg.quartimax(fm.loadings))


def minres_communalities(spark: SparkSession, root: str) -> DataFrame:
    """Communalities and uniquenesses of the minimum-residual common-factor model."""
    _, fm = fitted(spark, root)
    load = linalg.minres(fm.corr, fm.m)
    h2 = (load ** 2).sum(axis=1)
    return spark.createDataFrame([(c, float(h), float(1 - h)) for c, h in zip(K_COLUMNS, h2)],
                                 "column string, communality double, uniqueness double")


def factor_variance_table(spark: SparkSession, root: str) -> DataFrame:
    """Sums of squared loadings per factor, before and after varimax."""
    _, fm = fitted(spark, root)
    rows = []
    for name, load in [("none", fm.loadings), ("varimax", fm.varimax)]:
        ss = (load ** 2).sum(axis=0)
        cum = np.cumsum(ss / fm.p)
        rows += [(name, k + 1, float(ss[k]), float(ss[k] / fm.p), float(cum[k])) for k in range(fm.m)]
    return spark.createDataFrame(rows, "rotation string, factor int, ss_loadings double, share double, "
                                       "cumulative_share double")


def communalities(spark: SparkSession, root: str) -> DataFrame:
    """Share of each ratio's variance explained by the retained factors, largest first."""
    _, fm = fitted(spark, root)
    h2 = (fm.loadings ** 2).sum(axis=1)
    order = sorted(range(fm.p), key=lambda i: (-h2[i], i))
    rank = {i: pos + 1 for pos, i in enumerate(order)}
    return spark.createDataFrame([(c, float(h2[i]), rank[i]) for i, c in enumerate(K_COLUMNS)],
                                 "column string, communality double, rank int")


def salient_loadings(spark: SparkSession, root: str, threshold: float = 0.4) -> DataFrame:
    """Varimax loadings with |loading| above 0.4, with sign and rank inside the factor."""
    _, fm = fitted(spark, root)
    ranks = _rank_abs(fm.varimax)
    rows = [(k + 1, c, float(fm.varimax[i, k]), "+" if fm.varimax[i, k] >= 0 else "-", int(ranks[i, k]))
            for k in range(fm.m) for i, c in enumerate(K_COLUMNS) if abs(fm.varimax[i, k]) > threshold]
    return spark.createDataFrame(rows, "factor int, column string, loading double, sign string, rank int")


def factor_scores(spark: SparkSession, root: str) -> DataFrame:
    """Regression scores of every complete firm-year on each varimax factor."""
    rows, fm = fitted(spark, root)
    weights = fm.score_weights(fm.varimax)
    cells = F.array(*[F.struct(F.lit(k + 1).alias("factor"), fm.projection(weights[:, k]).alias("score"))
                      for k in range(fm.m)])
    return rows.select(*FIRM_YEAR, F.inline(cells))


def factor_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Composite factor score of every current filing; NULL for incomplete rows."""
    rows, fm = fitted(spark, root)
    _, folded = fm.composite_weights()
    complete = F.lit(True)
    for c in K_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return current(spark, root, K_COLUMNS).select(
        *FIRM_YEAR, F.when(complete, fm.projection(folded)).alias("score"))


def factor_model_report(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Loadings and factor weights of the composite factor score, as two small tables."""
    _, fm = fitted(spark, root)
    w, _ = fm.composite_weights()
    weights = spark.createDataFrame([(k + 1, float(v)) for k, v in enumerate(w)], "factor int, weight double")
    return loadings_frame(spark, K_COLUMNS, fm.varimax), weights


def factor_model_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary: sample, KMO, Bartlett p, factors, variance explained, score range."""
    rows, fm = fitted(spark, root)
    before = current(spark, root, []).count()
    kmo, _ = linalg.kmo(fm.corr)
    _, _, p_value = linalg.bartlett(fm.corr, fm.n)
    _, folded = fm.composite_weights()
    s = rows.select(fm.projection(folded).alias("s")).agg(
        F.min("s").alias("lo"), F.max("s").alias("hi"), F.avg("s").alias("mean")).first()
    explained = float(fm.eigenvalues[:fm.m].sum() / fm.p)
    quality = "high" if kmo >= 0.7 and p_value < 0.05 else "low"
    row = (before, fm.n, kmo, p_value, fm.m, explained, s["lo"], s["hi"], s["mean"], quality)
    return spark.createDataFrame([row], "rows_before bigint, rows_after bigint, kmo double, bartlett_p double, "
                                        "m int, variance_explained double, score_min double, score_max double, "
                                        "score_mean double, quality string")
