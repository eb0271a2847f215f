"""Correlation operators: Pearson matrices under three missing-value policies,
significance tests, strong pairs, trend lines and 2-D densities.

All matrices come from one pairwise moments aggregate (see `moments`); the
p(p+1)/2 result rows are finished with column expressions, and p-values with an
Arrow UDF over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.udfs import t_test_p
from creditlens.operators.moments import is_constant, pairwise_moments


def _pearson(min_n: int = 2):
    n = F.col("n")
    const = is_constant(F.col("sxx"), F.col("_raa")) | is_constant(F.col("syy"), F.col("_rbb"))
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    r = F.when(F.col("ia") == F.col("ib"), F.lit(1.0)).otherwise(r)
    return F.when((n >= min_n) & ~const, r)


def correlation_pairs(df: DataFrame, columns: list[str], min_n: int = 2) -> DataFrame:
    """Unordered pairs (diagonal included): ratio_a, ratio_b, ia, ib, n, r and the moments."""
    return pairwise_moments(df, columns).withColumn("r", _pearson(min_n))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """All ordered pairs with n and r over rows where both columns are present."""
    pairs = correlation_pairs(df, columns).select("ratio_a", "ratio_b", "ia", "ib", "n", "r")
    mirrored = pairs.where(F.col("ia") != F.col("ib")).select(
        F.col("ratio_b").alias("ratio_a"), F.col("ratio_a").alias("ratio_b"),
        F.col("ib").alias("ia"), F.col("ia").alias("ib"), "n", "r")
    return pairs.unionByName(mirrored)


def mean_filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each NULL by its column's mean of present values."""
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    return df.fillna({c: float(v) for c, v in means.items() if v is not None})


def strength(r) -> F.Column:
    """'strong' at |r| >= 0.7, 'moderate' at >= 0.3, else 'weak'."""
    a = F.abs(r)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(a >= 0.7, "strong") \
        .when(a >= 0.3, "moderate").otherwise("weak")


def correlation_tests(df: DataFrame, columns: list[str], alpha: float = 0.05) -> DataFrame:
    """Each unordered pair once (a before b): n, r, t, two-sided p on n - 2 df, verdicts."""
    pairs = correlation_pairs(df, columns, min_n=3).where(F.col("ia") < F.col("ib"))
    r, n = F.col("r"), F.col("n").cast("double")
    inf = F.lit(float("inf"))
    t = F.when(F.abs(r) >= 1, F.signum(r) * inf).otherwise(r * F.sqrt((n - 2) / (1 - r * r)))
    tested = pairs.withColumn("t", F.when(r.isNotNull(), t))
    p = F.when(F.col("t").isNull(), F.lit(None).cast("double")) \
        .when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_test_p(F.col("t"), n - 2))
    return tested.select(
        "ratio_a", "ratio_b", "ia", "ib", "n", "r", "t", p.alias("p_value")
    ).withColumn("significant", F.col("p_value") < alpha).withColumn("strength", strength(F.col("r")))


def ranked_pairs(tests: DataFrame, min_abs_r: float, inclusive: bool, alpha: float,
                 top: int | None = None) -> DataFrame:
    """Significant pairs past an |r| threshold, strongest first; ties by k order of a, b."""
    a = F.abs(F.col("r"))
    keep = (a >= min_abs_r) if inclusive else (a > min_abs_r)
    chosen = tests.where(keep & (F.col("p_value") < alpha))
    # Rows are ratio pairs (at most p(p-1)/2): an unpartitioned window is fine.
    w = Window.orderBy(a.desc(), F.col("ia"), F.col("ib"))
    out = chosen.withColumn("rank", F.row_number().over(w).cast("int"))
    return out.where(F.col("rank") <= top) if top else out


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares y = intercept + slope x over rows with both present, with the x range."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = F.var_pop(x) > 0
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.when(fit, F.regr_slope(y, x)).alias("slope"),
        F.when(fit, F.regr_intercept(y, x)).alias("intercept"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"),
    ).select(F.lit(x).alias("x"), F.lit(y).alias("y"), "n",
             F.when(F.col("n") >= 2, F.col("slope")).alias("slope"),
             F.when(F.col("n") >= 2, F.col("intercept")).alias("intercept"), "x_min", "x_max")


def pair_density(df: DataFrame, x: str, y: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Counts on a bins x bins grid over each axis's [min, max], left-closed, last bin closed."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    st = rows.agg(F.min(x).alias("xa"), F.max(x).alias("xb"),
                  F.min(y).alias("ya"), F.max(y).alias("yb")).first()

    def axis(col, lo, hi):
        if lo is None:
            return F.lit(None).cast("int")
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        guess = F.least(F.greatest(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)).cast("int") + 1,
                                   F.lit(1)), F.lit(bins))
        edge_lo = F.lit(lo) + (guess - 1) * F.lit(w)
        edge_hi = F.lit(lo) + guess * F.lit(w)
        return (F.when((F.col(col) < edge_lo) & (guess > 1), guess - 1)
                .when((F.col(col) >= edge_hi) & (guess < bins), guess + 1).otherwise(guess))

    keys = [by] if by else []
    cells = rows.select(*keys, axis(x, st["xa"], st["xb"]).alias("x_bin"),
                        axis(y, st["ya"], st["yb"]).alias("y_bin"))
    return cells.groupBy(*keys, "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def score_correlations(df: DataFrame, columns: list[str], score: str = "score") -> DataFrame:
    """Pearson r of each column with the score, over rows where both are present."""
    pairs = correlation_pairs(df, columns + [score])
    j = len(columns)
    return pairs.where((F.col("ib") == j) & (F.col("ia") < j)).select(
        F.col("ratio_a").alias("column"), "ia", "r")
