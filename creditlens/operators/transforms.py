"""Column transforms: scaling, composite scores, clipping, binning and grading.

Fitted parameters (means, standard deviations, bounds, quantile edges) are
model-sized: they are computed by one Spark aggregate, read back as numbers and
applied to every row as literals, so scoring is a plain projection that stays in
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.quantiles import collect_quantiles, melt


@dataclass(frozen=True)
class Scaler:
    """Per-column centre and scale; a zero scale is replaced by 1."""
    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def z(self, column: str, source: Column | None = None) -> Column:
        i = self.columns.index(column)
        x = F.col(column) if source is None else source
        return (x - F.lit(self.means[i])) / F.lit(self.stds[i])

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace (or add, with a suffix) each column by its z-score."""
        return df.withColumns({f"{c}{suffix}": self.z(c) for c in self.columns})

    def inverse(self, column: str, z: Column) -> Column:
        i = self.columns.index(column)
        return z * F.lit(self.stds[i]) + F.lit(self.means[i])


def fit_scaler(df: DataFrame, columns: list[str], ddof: int = 0) -> Scaler:
    """Mean and standard deviation (divisor n - ddof) of each column's non-NULL values."""
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    # One aggregate grouped by column over the melted rows (one result row per
    # column) rather than a wide aggregate whose generated code grows with p.
    fitted = {r["column"]: (r["m"], r["s"]) for r in melt(df, columns).groupBy("column").agg(
        F.avg("value").alias("m"), std("value").alias("s")).collect()}
    means, stds = [], []
    for c in columns:
        m, s = fitted.get(c, (None, None))
        means.append(float(m) if m is not None else 0.0)
        stds.append(float(s) if s not in (None, 0.0) and s == s else 1.0)
    return Scaler(tuple(columns), tuple(means), tuple(stds))


def row_mean(columns: list[str], skip_nulls: bool = False) -> Column:
    """Mean across columns; NULLs either make the result NULL or are skipped."""
    if not skip_nulls:
        total = F.col(columns[0])
        for c in columns[1:]:
            total = total + F.col(c)
        return total / F.lit(float(len(columns)))
    s = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in columns), F.lit(0.0))
    n = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    return F.try_divide(s, n.cast("double"))


def weighted_sum(weights: dict[str, float]) -> Column:
    """Dot product of each row with a fixed weight vector."""
    terms = [F.col(c) * F.lit(float(w)) for c, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def equal_weight_score(df: DataFrame, columns: list[str], ddof: int = 0,
                       name: str = "score") -> tuple[DataFrame, Scaler]:
    """Mean of the population z-scores of `columns` (rows should be complete)."""
    scaler = fit_scaler(df, columns, ddof)
    zs = [scaler.z(c) for c in columns]
    total = zs[0]
    for z in zs[1:]:
        total = total + z
    return df.withColumn(name, total / F.lit(float(len(columns)))), scaler


def censor(x: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return out


def inverse_scale(x: Column, lo: float, hi: float) -> Column:
    """(hi - x) / (hi - lo): turns a lower-is-better ratio into a 0..1 higher-is-better one."""
    return (F.lit(float(hi)) - x) / F.lit(float(hi - lo))


def min_max(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def minmax_scale(x: Column, lo: float, hi: float, top: float = 1.0) -> Column:
    """top * (x - lo) / (hi - lo); 0 when the range is empty."""
    if hi is None or lo is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return F.lit(float(top)) * (x - F.lit(lo)) / F.lit(float(hi - lo))


def t_score(x: Column, mean: float, sd: float | None) -> Column:
    """50 + 10 z with the sample std, clipped to [0, 100]; 50 for a degenerate std."""
    if sd is None or sd != sd or sd == 0:
        return F.when(x.isNotNull(), F.lit(50.0))
    return censor(F.lit(50.0) + F.lit(10.0) * (x - F.lit(mean)) / F.lit(sd), 0.0, 100.0)


def cut(x: Column, edges: list[float], labels: list) -> Column:
    """Right-closed bins (e_{i-1}, e_i]; values outside all bins are NULL."""
    out = None
    for i, lab in enumerate(labels):
        cond = (x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1]))
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out


def grade_by_edges(x: Column, inner_edges: list[float]) -> Column:
    """Grade 1 (lowest) .. len(inner_edges) + 1 with right-closed inner edges."""
    out = None
    for i, e in enumerate(inner_edges):
        cond = x <= F.lit(float(e))
        out = F.when(cond, F.lit(i + 1)) if out is None else out.when(cond, F.lit(i + 1))
    out = F.lit(len(inner_edges) + 1) if out is None else out.otherwise(F.lit(len(inner_edges) + 1))
    return F.when(x.isNotNull(), out).cast("int")


def quantile_edges(df: DataFrame, column: str, grades: int) -> list[float]:
    """Interpolated inner edges q_{1/g}, ..., q_{(g-1)/g} of a column."""
    probs = [i / grades for i in range(1, grades)]
    return [float(v) for v in collect_quantiles(df, column, probs)]


def quantile_grade(df: DataFrame, column: str, grades: int, name: str = "grade",
                   strict: bool = False) -> DataFrame:
    """Grades 1 (lowest) .. `grades` by interpolated, right-closed quantile edges."""
    edges = quantile_edges(df, column, grades)
    if strict and len(set(edges)) < len(edges):
        raise ValueError(f"repeated quantile edges for {column}: {edges}")
    return df.withColumn(name, grade_by_edges(F.col(column), edges))


# Expert rule rating: (rating, k1 lower bound, k5 lower bound, k15 lower bound);
# first matching rule wins, comparisons strict, otherwise rating 4.
RATING_RULES = [(1, 1.5, 0.3, 15.0), (2, 1.0, 0.2, 10.0), (3, 0.0, 0.1, 5.0)]
DEFAULT_RATING = 4


def rule_rating(k1: str = "k1", k5: str = "k5", k15: str = "k15") -> Column:
    """Rule rating from liquidity (k1), liabilities cover (k5) and receivables turnover (k15).

    A NULL in a compared value makes that rule fail, so the row falls through.
    """
    out = None
    for rating, a, b, c in RATING_RULES:
        cond = F.coalesce((F.col(k1) > a) & (F.col(k5) > b) & (F.col(k15) > c), F.lit(False))
        out = F.when(cond, F.lit(rating)) if out is None else out.when(cond, F.lit(rating))
    return out.otherwise(F.lit(DEFAULT_RATING)).cast("int")


def fixed_point_text(x: Column, digits: int = 2, blank_below: float | None = None) -> Column:
    """Half-away-from-zero rounding as text with exactly `digits` decimals; '-0.00' -> '0.00'."""
    rounded = F.round(x, digits) + F.lit(0.0)
    text = F.format_string(f"%.{digits}f", rounded)
    text = F.when(text == F.lit("-" + "0." + "0" * digits), F.lit("0." + "0" * digits)).otherwise(text)
    if blank_below is not None:
        text = F.when(F.abs(x) < F.lit(blank_below), F.lit("")).otherwise(text)
    return F.when(x.isNotNull(), text)
