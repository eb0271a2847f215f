"""Reports on composite scores: their distribution, their spread per rating, and other weightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import linalg
from creditlens.operators import transforms as T
from creditlens.operators.factors import FactorModel
from creditlens.operators.profile import box_stats
from creditlens.operators.quantiles import collect_quantiles
from creditlens.plans.common import COMPLETE_CTE, CURRENT_FILINGS_CTE, LATEST_RATINGS_CTE, labelled
from creditlens.plans.factor_models import fitted
from creditlens.plans.scores import SCORED_CTE, _z_sql, scored_rows
from creditlens.schema import FIRM_YEAR, K_COLUMNS
from creditlens.session import cut_lineage

ROTATED_COMPONENTS = 5


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of the equal-weight score on its 0..1000 scale, with the mean and median.

    There is one bin for every 15 firm-years, at least 1 and at most 20.
    """
    rows = scored_rows(spark, root)
    lo, hi = T.min_max(rows, "score")
    scores = cut_lineage(rows.select(T.minmax_scale(F.col("score"), lo, hi, 1000.0).alias("score")))
    total = scores.agg(F.count("*").alias("n"), F.avg("score").alias("mean")).first()
    bins = max(1, min(20, total["n"] // 15))
    edges = [1000.0 * i / bins for i in range(bins + 1)]
    place = sum(((F.col("score") >= e).cast("int") for e in edges[1:-1]), F.lit(1))
    counts = {r[0]: r[1] for r in scores.groupBy(place).count().collect()}
    median = collect_quantiles(scores, "score", [0.5])[0]
    out = [(b + 1, edges[b], edges[b + 1], counts.get(b + 1, 0), total["mean"], median) for b in range(bins)]
    return spark.createDataFrame(out if total["n"] else [], "bin int, lo double, hi double, count bigint, "
                                                            "mean_score double, median_score double")


SCORE_DISTRIBUTION_SQL = f"""WITH {SCORED_CTE},
s AS (SELECT CASE WHEN max(score) OVER () = min(score) OVER () THEN 0
             ELSE 1000 * (score - min(score) OVER ()) / (max(score) OVER () - min(score) OVER ()) END AS x FROM scored),
t AS (SELECT greatest(1, least(20, count(*) // 15)) AS bins, avg(x) AS mean_score, quantile_cont(x, 0.5) AS median_score
      FROM s HAVING count(*) > 0),
b AS (SELECT t.*, unnest(range(1, bins + 1)) AS bin FROM t)
SELECT CAST(bin AS INT) AS bin, 1000.0 * (bin - 1) / bins AS lo, 1000.0 * bin / bins AS hi,
  (SELECT count(*) FROM s WHERE least(floor(x * bins / 1000) + 1, bins) = bin) AS count, mean_score, median_score FROM b"""


def rating_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the equal-weight score and every ratio per analyst rating."""
    scored, _ = T.equal_weight_score(labelled(spark, root), K_COLUMNS)
    rows = cut_lineage(scored.select("rating", "score", *K_COLUMNS))
    return box_stats(rows, ["score", *K_COLUMNS], keys=["rating"]).select(
        "rating", "column", "rows", "q1", "median", "q3", "whisker_lo", "whisker_hi",
        (F.col("outliers_lo") + F.col("outliers_hi")).alias("outliers"))


RATING_BOX_STATS_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {COMPLETE_CTE}, {LATEST_RATINGS_CTE},
lab AS (SELECT c.*, l.rating FROM complete c JOIN latest l USING (firm_id, fiscal_year)), {_z_sql("lab")},
v AS (UNPIVOT (SELECT rating, score, {", ".join(K_COLUMNS)} FROM scored)
      ON score, {", ".join(K_COLUMNS)} INTO NAME "column" VALUE x),
q AS (SELECT rating, "column", count(*) AS rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT rating, "column", rows, q1, median, q3,
  min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (rating, "column") GROUP BY ALL"""


def component_weights(fm: FactorModel) -> dict[str, list[float]]:
    """Weight of each principal component in the two composites.

    'all' weights every component by its share of the variance; 'rotated' weights the first
    five by the shares that their quartimax-rotated loadings explain.
    """
    loadings = linalg.principal_loadings(fm.eigenvalues, fm.vectors, ROTATED_COMPONENTS)
    rotated = (linalg.quartimax(loadings) ** 2).sum(axis=0)
    return {"all": (fm.eigenvalues / fm.p).tolist(), "rotated": (rotated / fm.p).tolist()}


def _composites(rows: DataFrame, fm: FactorModel) -> DataFrame:
    return rows.select(*FIRM_YEAR, *[fm.projection(fm.vectors[:, :len(w)] @ w).alias(f"score_{name}")
                                     for name, w in component_weights(fm).items()])


def component_score_weightings(spark: SparkSession, root: str) -> DataFrame:
    """Composite scores of complete firm-years under both component weightings."""
    return _composites(*fitted(spark, root))


def run_component_scores(spark: SparkSession, root: str, out_dir: str) -> dict[str, list[float]]:
    """Write both composite scores as a table and return the two sets of weights."""
    rows, fm = fitted(spark, root)
    _composites(rows, fm).write.mode("overwrite").parquet(f"{out_dir}/component_scores")
    return component_weights(fm)
