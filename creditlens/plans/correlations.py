"""Correlation analyses of the ratios: matrices, tests, strong pairs, trend lines,
score drivers, scatter densities and a printable table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import correlation as C
from creditlens.operators import transforms as T
from creditlens.operators.prepare import high_cardinality
from creditlens.operators.profile import profile
from creditlens.plans.common import (COMPLETE_CTE, CURRENT_FILINGS_CTE, LATEST_RATINGS_CTE,
                                     complete_current, current)
from creditlens.plans.scores import SCORED_CTE, scored_rows
from creditlens.schema import K_COLUMNS, MEASURE_COLUMNS, k_number
from creditlens.session import cut_lineage
from creditlens.sources.tables import Tables


def _grid_sql() -> str:
    cols = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(K_COLUMNS))
    return (f"cols AS (SELECT * FROM (VALUES {cols}) t(c, kn)), "
            "grid AS (SELECT a.c AS ratio_a, a.kn AS ka, b.c AS ratio_b, b.kn AS kb FROM cols a CROSS JOIN cols b)")


def _pairs_sql(source: str) -> str:
    return (f"long AS (UNPIVOT (SELECT firm_id, fiscal_year, {', '.join(K_COLUMNS)} FROM {source}) "
            f"ON {', '.join(K_COLUMNS)} INTO NAME c VALUE v), "
            "pairs AS (SELECT a.c AS ratio_a, b.c AS ratio_b, a.v AS va, b.v AS vb "
            "FROM long a JOIN long b USING (firm_id, fiscal_year)), "
            "stats AS (SELECT ratio_a, ratio_b, count(*) AS n, var_pop(va) AS xa, var_pop(vb) AS xb, "
            "corr(va, vb) AS rr FROM pairs GROUP BY ALL)")


_R_SQL = ("CASE WHEN coalesce(s.n, 0) < 2 OR s.xa = 0 OR s.xb = 0 THEN NULL "
          "WHEN g.ratio_a = g.ratio_b THEN 1.0 ELSE greatest(-1.0, least(1.0, s.rr)) END")


def ratio_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of k1..k20, all ordered pairs."""
    return C.correlation_matrix(current(spark, root, K_COLUMNS), K_COLUMNS).select("ratio_a", "ratio_b", "n", "r")


RATIO_CORRELATIONS_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_grid_sql()}, {_pairs_sql("current")}
SELECT g.ratio_a, g.ratio_b, coalesce(s.n, 0) AS n, {_R_SQL} AS r
FROM grid g LEFT JOIN stats s USING (ratio_a, ratio_b)"""


def correlation_listwise(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix on complete rows only, and on mean-filled values."""
    rows = current(spark, root, K_COLUMNS)
    listwise = C.correlation_matrix(complete_current(spark, root, K_COLUMNS), K_COLUMNS)
    filled = C.correlation_matrix(C.mean_filled(rows, K_COLUMNS), K_COLUMNS)
    return (listwise.select(F.lit("listwise").alias("policy"), "ratio_a", "ratio_b", "r")
            .unionByName(filled.select(F.lit("mean_filled").alias("policy"), "ratio_a", "ratio_b", "r")))


CORRELATION_LISTWISE_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {COMPLETE_CTE},
filled AS (SELECT firm_id, fiscal_year, {", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in K_COLUMNS)} FROM current),
{_grid_sql()}, {_pairs_sql("complete")},
{_pairs_sql("filled").replace("long AS", "long2 AS").replace("FROM long a JOIN long b", "FROM long2 a JOIN long2 b").replace("pairs AS", "pairs2 AS").replace("stats AS", "stats2 AS").replace("FROM pairs GROUP", "FROM pairs2 GROUP")}
SELECT 'listwise' AS policy, g.ratio_a, g.ratio_b, {_R_SQL} AS r FROM grid g LEFT JOIN stats s USING (ratio_a, ratio_b)
UNION ALL
SELECT 'mean_filled', g.ratio_a, g.ratio_b, {_R_SQL} FROM grid g LEFT JOIN stats2 s USING (ratio_a, ratio_b)"""


def correlation_tests(spark: SparkSession, root: str) -> DataFrame:
    """t-test and strength of every unordered ratio pair."""
    return C.correlation_tests(current(spark, root, K_COLUMNS), K_COLUMNS).drop("ia", "ib")


def strong_ratio_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Significant pairs with |r| > 0.7, strongest first."""
    tests = C.correlation_tests(current(spark, root, K_COLUMNS), K_COLUMNS)
    return C.ranked_pairs(tests, 0.7, inclusive=False, alpha=0.05).select(
        "rank", "ratio_a", "ratio_b", "r", "p_value")


def correlation_screen(spark: SparkSession, root: str) -> DataFrame:
    """The ten strongest significant correlations among the continuous ratios."""
    rows = current(spark, root, K_COLUMNS)
    kept = [r["column"] for r in high_cardinality(rows, K_COLUMNS, 10).where("kept").collect()]
    kept.sort(key=k_number)
    tests = C.correlation_tests(rows, kept)
    return C.ranked_pairs(tests, 0.3, inclusive=True, alpha=0.05, top=10).select(
        "rank", "ratio_a", "ratio_b", "r", "p_value", "n")


def run_correlation_screen(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the full profile and pairwise correlation tables, return the top-ten screen."""
    rows = current(spark, root, MEASURE_COLUMNS)
    profile(rows, MEASURE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/profile")
    C.correlation_tests(rows, K_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/correlations")
    return correlation_screen(spark, root)


TREND_PAIRS = [("k1", "k3"), ("k1", "k2"), ("k19", "k20")]


def liquidity_trend_line(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares lines k3 on k1, k2 on k1 and k20 on k19."""
    rows = cut_lineage(current(spark, root, sorted({c for pair in TREND_PAIRS for c in pair})))
    out = None
    for x, y in TREND_PAIRS:
        line = C.trend_line(rows, x, y)
        out = line if out is None else out.unionByName(line)
    return out


LIQUIDITY_TREND_LINE_SQL = f"""WITH {CURRENT_FILINGS_CTE}
{" UNION ALL ".join(f'''SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
  CASE WHEN count(*) < 2 OR var_pop({x}) = 0 THEN NULL ELSE regr_slope({y}, {x}) END AS slope,
  CASE WHEN count(*) < 2 OR var_pop({x}) = 0 THEN NULL ELSE regr_intercept({y}, {x}) END AS intercept,
  min({x}) AS x_min, max({x}) AS x_max FROM current WHERE {x} IS NOT NULL AND {y} IS NOT NULL''' for x, y in TREND_PAIRS)}"""


def score_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each ratio with the equal-weight score, most negative first."""
    rows = scored_rows(spark, root)
    corr = C.score_correlations(rows, K_COLUMNS, "score")
    # Twenty result rows: an unpartitioned window over aggregated rows.
    w = Window.orderBy(F.col("r").asc_nulls_last(), "ia")
    return corr.select("column", "r", F.row_number().over(w).cast("int").alias("rank"))


SCORE_DRIVERS_SQL = f"""WITH {SCORED_CTE},
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {i + 1} AS kn, CASE WHEN var_pop({c}) = 0 THEN NULL ELSE corr({c}, score) END AS r FROM scored" for i, c in enumerate(K_COLUMNS))})
SELECT "column", r, CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, kn) AS INT) AS rank FROM c"""


def pair_density(spark: SparkSession, root: str) -> DataFrame:
    """20 x 20 counts of k1 against k8, overall rating 0 and per analyst rating."""
    from creditlens.operators.curation import latest_ratings
    rows = current(spark, root, ["k1", "k8"]).where(F.col("k1").isNotNull() & F.col("k8").isNotNull())
    labels = latest_ratings(Tables(spark, root).analyst_ratings).select("firm_id", "fiscal_year", "rating")
    rated = rows.join(labels, ["firm_id", "fiscal_year"], "left").withColumn(
        "rating", F.coalesce(F.col("rating"), F.lit(0)))
    return C.pair_density(rated, "k1", "k8", 20, by="rating")


def _axis_sql(c: str) -> str:
    lo = f"(CASE WHEN {c}a = {c}b THEN {c}a - 0.5 ELSE {c}a END)"
    hi = f"(CASE WHEN {c}a = {c}b THEN {c}b + 0.5 ELSE {c}b END)"
    return lo, hi


PAIR_DENSITY_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {LATEST_RATINGS_CTE},
r AS (SELECT c.k1, c.k8, coalesce(l.rating, 0) AS rating FROM current c LEFT JOIN latest l USING (firm_id, fiscal_year)
      WHERE c.k1 IS NOT NULL AND c.k8 IS NOT NULL),
st AS (SELECT min(k1) AS xa, max(k1) AS xb, min(k8) AS ya, max(k8) AS yb FROM r),
e AS (SELECT CASE WHEN xa = xb THEN xa - 0.5 ELSE xa END AS xl, CASE WHEN xa = xb THEN xb + 0.5 ELSE xb END AS xh,
             CASE WHEN ya = yb THEN ya - 0.5 ELSE ya END AS yl, CASE WHEN ya = yb THEN yb + 0.5 ELSE yb END AS yh FROM st),
b AS (SELECT unnest(range(1, 21)) AS bin),
xe AS (SELECT bin, xl + (bin - 1) * ((xh - xl) / 20) AS lo, CASE WHEN bin = 20 THEN xh ELSE xl + bin * ((xh - xl) / 20) END AS hi FROM b, e),
ye AS (SELECT bin, yl + (bin - 1) * ((yh - yl) / 20) AS lo, CASE WHEN bin = 20 THEN yh ELSE yl + bin * ((yh - yl) / 20) END AS hi FROM b, e)
SELECT rating, xe.bin AS x_bin, ye.bin AS y_bin, count(*) AS count
FROM r JOIN xe ON r.k1 >= xe.lo AND (r.k1 < xe.hi OR (xe.bin = 20 AND r.k1 <= xe.hi))
       JOIN ye ON r.k8 >= ye.lo AND (r.k8 < ye.hi OR (ye.bin = 20 AND r.k8 <= ye.hi))
GROUP BY ALL"""


def correlation_report_text(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlations as two-decimal text, |r| < 0.3 blanked."""
    m = C.correlation_matrix(current(spark, root, K_COLUMNS), K_COLUMNS)
    return m.select("ratio_a", "ratio_b", T.fixed_point_text(F.col("r"), 2, 0.3).alias("cell"))
