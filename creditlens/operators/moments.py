"""The moments pass: counts, means and centred cross-products in two Spark passes.

Pass one computes the column means; pass two sums products of values centred
on those means.  Centring first keeps the classical two-pass precision (raw
sums of squares lose digits on large values such as headcounts with unit
errors).  Both passes are plain aggregates with partial (map-side) combining,
so they scale with the row count; their results are p x p numbers that the
factor, discriminant and correlation steps finish on the driver.

The p(p+1)/2 pairwise sums are formed per partition with numpy matrix products
(Arrow batches via `mapInPandas`) and merged by a grouped sum, instead of one
aggregate with thousands of expressions that code generation cannot compile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """n, mean vector and centred scatter matrix (sum of outer products) of complete rows."""
    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def cov_pop(self) -> np.ndarray:
        return self.scatter / self.n

    @property
    def std_pop(self) -> np.ndarray:
        return np.sqrt(np.diag(self.scatter) / self.n)

    def corr(self) -> np.ndarray:
        d = np.sqrt(np.diag(self.scatter))
        with np.errstate(invalid="ignore", divide="ignore"):
            r = self.scatter / np.outer(d, d)
        np.fill_diagonal(r, 1.0)
        return r


def _upper_pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


PARTIAL_FIELDS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def cross_partials(df: DataFrame, columns: list[str], centre: list[float],
                   by: str | None = None) -> DataFrame:
    """Pairwise sums over rows where both columns are present, merged across partitions.

    Each partition turns its rows into p x p matrices with numpy (values centred on
    `centre`, missing values masked) and emits one row per pair (i <= j) and group;
    a grouped sum merges the partitions.  Output columns: [by,] ia, ib, n, sa, sb,
    saa, sbb, sab, where sa sums column i over rows with both i and j present.
    """
    p = len(columns)
    ia, ib = np.triu_indices(p)
    c = np.asarray(centre, dtype=float)
    key_type = df.schema[by].dataType.simpleString() if by else None
    schema = (f"{by} {key_type}, " if by else "") + \
        "ia int, ib int, n double, sa double, sb double, saa double, sbb double, sab double"

    def partial(batches):
        acc: dict = {}
        for b in batches:
            groups = b.groupby(by, sort=False) if by else [(None, b)]
            for key, part in groups:
                x = part[columns].to_numpy(dtype=float) - c
                m = ~np.isnan(x)
                x0 = np.where(m, x, 0.0)
                mf = m.astype(float)
                mats = (mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0)
                if key in acc:
                    acc[key] = tuple(a + d for a, d in zip(acc[key], mats))
                else:
                    acc[key] = mats
        for key, (nn, sa, saa, sab) in acc.items():
            out = {"ia": ia.astype("int32"), "ib": ib.astype("int32"), "n": nn[ia, ib],
                   "sa": sa[ia, ib], "sb": sa[ib, ia], "saa": saa[ia, ib], "sbb": saa[ib, ia],
                   "sab": sab[ia, ib]}
            frame = pd.DataFrame(out)
            if by:
                frame.insert(0, by, key)
            yield frame

    keys = [by] if by else []
    parts = df.select(*keys, *[F.col(x).cast("double") for x in columns]).mapInPandas(partial, schema)
    return parts.groupBy(*keys, "ia", "ib").agg(*[F.sum(f).alias(f) for f in PARTIAL_FIELDS])


def _means(df: DataFrame, columns: list[str]) -> list[float]:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(columns))]


def _to_moments(rows, columns: list[str], centre: list[float]) -> Moments:
    p = len(columns)
    n = np.zeros((p, p))
    sa = np.zeros((p, p))
    sab = np.zeros((p, p))
    for r in rows:
        i, j = r["ia"], r["ib"]
        n[i, j] = n[j, i] = r["n"]
        sa[i, j], sa[j, i] = r["sa"], r["sb"]
        sab[i, j] = sab[j, i] = r["sab"]
    count = int(round(n[0, 0]))
    if count == 0:
        raise ValueError("no complete rows")
    means = np.diag(sa) / count
    scatter = sab - np.outer(means, means) * count
    return Moments(tuple(columns), count, np.asarray(centre) + means, scatter)


def complete_moments(df: DataFrame, columns: list[str]) -> Moments:
    """Moments of rows complete on `columns` (the caller drops incomplete rows)."""
    centre = _means(df, columns)
    return _to_moments(cross_partials(df, columns, centre).collect(), columns, centre)


def grouped_moments(df: DataFrame, columns: list[str], by: str) -> dict:
    """Per-class moments of complete rows: {label: Moments}, classes sorted by label."""
    centre = _means(df, columns)
    rows = cross_partials(df, columns, centre, by).collect()
    labels = sorted({r[by] for r in rows})
    return {k: _to_moments([r for r in rows if r[by] == k], columns, centre) for k in labels}


def pooled(groups: dict) -> Moments:
    """Total moments of the union of classes (Chan et al. merge of class moments)."""
    labels = list(groups)
    n = sum(groups[k].n for k in labels)
    mean = sum(groups[k].n * groups[k].mean for k in labels) / n
    scatter = sum(groups[k].scatter + groups[k].n * np.outer(groups[k].mean - mean, groups[k].mean - mean)
                  for k in labels)
    return Moments(groups[labels[0]].columns, n, mean, scatter)


def pairwise_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per unordered pair (i <= j), over rows where both are present: n, means, centred sums.

    Long rows `ratio_a, ratio_b, ia, ib, n, mean_a, mean_b, sxx, syy, sxy` with a the
    earlier column.  Values are centred on each column's overall mean first and
    corrected to the pair's own means afterwards.
    """
    centre = _means(df, columns)
    parts = cross_partials(df, columns, centre)
    names = F.array(*[F.lit(c) for c in columns])
    cen = F.array(*[F.lit(v) for v in centre])
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    return parts.select(
        names[F.col("ia")].alias("ratio_a"), names[F.col("ib")].alias("ratio_b"), "ia", "ib",
        n.cast("bigint").alias("n"),
        (cen[F.col("ia")] + F.try_divide(sa, n)).alias("mean_a"),
        (cen[F.col("ib")] + F.try_divide(sb, n)).alias("mean_b"),
        (F.col("saa") - F.coalesce(F.try_divide(sa * sa, n), F.lit(0.0))).alias("sxx"),
        (F.col("sbb") - F.coalesce(F.try_divide(sb * sb, n), F.lit(0.0))).alias("syy"),
        (F.col("sab") - F.coalesce(F.try_divide(sa * sb, n), F.lit(0.0))).alias("sxy"),
        F.col("saa").alias("_raa"), F.col("sbb").alias("_rbb"))


# Relative size below which a centred sum of squares counts as zero (a constant column).
_CONSTANT_TOL = 1e-12


def is_constant(sxx: Column, raw: Column) -> Column:
    return sxx <= F.lit(_CONSTANT_TOL) * raw
