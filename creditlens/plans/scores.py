"""Equal-weight composite scores and simple ratings built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import transforms as T
from creditlens.operators.prepare import hampel_bounds
from creditlens.operators.quantiles import melt
from creditlens.plans.common import (COMPLETE_CTE, CURRENT_FILINGS_CTE, LATEST_RATINGS_CTE,
                                     current, staged_current)
from creditlens.schema import FIRM_YEAR, K_COLUMNS
from creditlens.sources.tables import Tables


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete current filings with the equal-weight score (mean of population z-scores)."""
    rows = staged_current(spark, root, [*FIRM_YEAR, *K_COLUMNS], complete=True)
    scored, _ = T.equal_weight_score(rows, K_COLUMNS)
    return scored


def graded_rows(spark: SparkSession, root: str, grades: int = 4) -> DataFrame:
    """Scored rows with quantile grades 1 (lowest) .. `grades`."""
    return T.quantile_grade(scored_rows(spark, root), "score", grades)


def _z_sql(source: str = "complete") -> str:
    zs = [f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1 "
          f"ELSE stddev_pop({c}) OVER () END" for c in K_COLUMNS]
    return f"scored AS (SELECT *, ({' + '.join(zs)}) / 20.0 AS score FROM {source})"


SCORED_CTE = f"{CURRENT_FILINGS_CTE}, {COMPLETE_CTE}, {_z_sql()}"
QUARTILE_GRADE_CTE = """edges AS (SELECT quantile_cont(score, 0.25) AS e1, quantile_cont(score, 0.5) AS e2,
                          quantile_cont(score, 0.75) AS e3 FROM scored),
graded AS (SELECT s.*, CASE WHEN score <= e1 THEN 1 WHEN score <= e2 THEN 2 WHEN score <= e3 THEN 3 ELSE 4 END
           AS grade FROM scored s, edges)"""


def standardized_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Z-score of every present ratio cell, by the column's population mean and std."""
    rows = current(spark, root, K_COLUMNS)
    scaler = T.fit_scaler(rows, K_COLUMNS, ddof=0)
    long = melt(scaler.transform(rows), K_COLUMNS, FIRM_YEAR, value="z")
    return long.where(F.col("z").isNotNull())


STANDARDIZED_RATIOS_SQL = f"""WITH {CURRENT_FILINGS_CTE},
long AS (UNPIVOT (SELECT firm_id, fiscal_year, {", ".join(K_COLUMNS)} FROM current)
         ON {", ".join(K_COLUMNS)} INTO NAME "column" VALUE value)
SELECT firm_id, fiscal_year, "column", (value - avg(value) OVER w) /
  CASE WHEN stddev_pop(value) OVER w = 0 THEN 1 ELSE stddev_pop(value) OVER w END AS z
FROM long WINDOW w AS (PARTITION BY "column")"""


def equal_weight_grades(spark: SparkSession, root: str) -> DataFrame:
    """Rows and score range per quartile grade of the equal-weight score."""
    return graded_rows(spark, root).groupBy("grade").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


EQUAL_WEIGHT_GRADES_SQL = f"""WITH {SCORED_CTE}, {QUARTILE_GRADE_CTE}
SELECT grade, count(*) AS rows, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM graded GROUP BY grade"""


def rating_monotonicity(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per analyst rating and whether it never rises with the rating number."""
    labels = Tables(spark, root).analyst_ratings
    from creditlens.operators.curation import with_latest_rating
    rows = with_latest_rating(scored_rows(spark, root), labels)
    per = rows.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                     F.avg("score").alias("mean_score"))
    # At most four aggregated rows: unpartitioned windows are fine here.
    nxt = F.lead("mean_score").over(Window.orderBy("rating"))
    step_ok = F.coalesce(nxt <= F.col("mean_score"), F.lit(True))
    return (per.withColumn("_ok", step_ok)
            .withColumn("holds", F.min(F.col("_ok").cast("int")).over(Window.partitionBy()) == 1)
            .drop("_ok"))


RATING_MONOTONICITY_SQL = f"""WITH {SCORED_CTE}, {LATEST_RATINGS_CTE},
per AS (SELECT rating, count(*) AS rows, avg(score) AS mean_score FROM scored JOIN latest USING (firm_id, fiscal_year)
        GROUP BY rating),
steps AS (SELECT *, coalesce(lead(mean_score) OVER (ORDER BY rating) <= mean_score, true) AS ok FROM per)
SELECT rating, rows, mean_score, bool_and(ok) OVER () AS holds FROM steps"""


def top_borrowers(spark: SparkSession, root: str, year: int = 2011, k: int = 10) -> DataFrame:
    """The ten best-scored firms of the latest fiscal year with grade and headline ratios."""
    firms = Tables(spark, root).firms.select("firm_id", F.trim("firm_name").alias("firm_name"))
    rows = graded_rows(spark, root).where(F.col("fiscal_year") == year)
    # Top-k: Spark plans this as TakeOrderedAndProject (a bounded heap per task).
    top = rows.orderBy(F.col("score").desc(), F.col("firm_id")).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("firm_id"))
    return (top.join(firms, "firm_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "firm_id", "firm_name", "score",
                    "grade", "k1", "k8", "k19"))


TOP_BORROWERS_SQL = f"""WITH {SCORED_CTE}, {QUARTILE_GRADE_CTE}
SELECT CAST(row_number() OVER (ORDER BY score DESC, firm_id) AS INT) AS rank, g.firm_id, trim(f.firm_name) AS firm_name,
  score, grade, k1, k8, k19
FROM graded g LEFT JOIN firms f USING (firm_id) WHERE fiscal_year = 2011 ORDER BY score DESC, g.firm_id LIMIT 10"""


def overdue_share_score(spark: SparkSession, root: str) -> DataFrame:
    """Hampel-screened, clipped overdue payables share turned into a 0..1 score."""
    rows = current(spark, root, ["k7"]).where(F.col("k7").isNotNull())
    b = hampel_bounds(rows, ["k7"]).first()
    kept = rows.where(F.col("k7").between(float(b["lower"]), float(b["upper"])))
    clipped = T.censor(F.col("k7"), 0.0, 0.3)
    return kept.select(*FIRM_YEAR, "k7", clipped.alias("k7_clipped"),
                       T.inverse_scale(clipped, 0.0, 0.3).alias("k7_score"))


OVERDUE_SHARE_SCORE_SQL = f"""WITH {CURRENT_FILINGS_CTE},
m AS (SELECT quantile_cont(k7, 0.5) AS med FROM current),
d AS (SELECT med, quantile_cont(abs(k7 - med), 0.5) AS mad FROM current, m GROUP BY med),
k AS (SELECT firm_id, fiscal_year, k7, least(greatest(k7, 0), 0.3) AS k7_clipped FROM current, d
      WHERE k7 BETWEEN med - 6.4 * mad AND med + 6.4 * mad)
SELECT *, (0.3 - k7_clipped) / 0.3 AS k7_score FROM k"""


def score_rescaling(spark: SparkSession, root: str) -> DataFrame:
    """The equal-weight score on a 0..1000 scale and as a T-score."""
    rows = scored_rows(spark, root)
    st = rows.agg(F.min("score").alias("lo"), F.max("score").alias("hi"),
                  F.avg("score").alias("m"), F.stddev_samp("score").alias("s")).first()
    return rows.select(*FIRM_YEAR, "score",
                       T.minmax_scale(F.col("score"), st["lo"], st["hi"], 1000.0).alias("score_1000"),
                       T.t_score(F.col("score"), st["m"], st["s"]).alias("t_score"))


SCORE_RESCALING_SQL = f"""WITH {SCORED_CTE},
st AS (SELECT min(score) AS lo, max(score) AS hi, avg(score) AS m, stddev_samp(score) AS s FROM scored)
SELECT firm_id, fiscal_year, score,
  CASE WHEN hi = lo THEN 0 ELSE 1000 * (score - lo) / (hi - lo) END AS score_1000,
  CASE WHEN s IS NULL OR s = 0 THEN 50 ELSE least(greatest(50 + 10 * (score - m) / s, 0), 100) END AS t_score
FROM scored, st"""

BAND_LABELS = ["low", "below average", "above average", "high"]


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Quartile bands of the 0..1 rescaled equal-weight score."""
    rows = scored_rows(spark, root)
    lo, hi = T.min_max(rows, "score")
    scaled = rows.select(*FIRM_YEAR, T.minmax_scale(F.col("score"), lo, hi).alias("score01"))
    q = T.quantile_edges(scaled, "score01", 4)
    return scaled.withColumn("band", T.cut(F.col("score01"), [-0.1, *q, 1.1], BAND_LABELS))


SCORE_BANDS_SQL = f"""WITH {SCORED_CTE},
st AS (SELECT min(score) AS lo, max(score) AS hi FROM scored),
s1 AS (SELECT firm_id, fiscal_year, CASE WHEN hi = lo THEN 0 ELSE (score - lo) / (hi - lo) END AS score01 FROM scored, st),
q AS (SELECT quantile_cont(score01, 0.25) AS a, quantile_cont(score01, 0.5) AS b, quantile_cont(score01, 0.75) AS c FROM s1)
SELECT firm_id, fiscal_year, score01,
  CASE WHEN score01 > -0.1 AND score01 <= a THEN 'low' WHEN score01 > a AND score01 <= b THEN 'below average'
       WHEN score01 > b AND score01 <= c THEN 'above average' WHEN score01 > c AND score01 <= 1.1 THEN 'high' END AS band
FROM s1, q"""


def rule_based_rating(spark: SparkSession, root: str) -> DataFrame:
    """Expert rule rating of every current filing."""
    return current(spark, root, ["k1", "k5", "k15"]).select(*FIRM_YEAR, T.rule_rating().alias("rating"))


RULE_RATING_SQL_EXPR = """CASE WHEN k1 > 1.5 AND k5 > 0.3 AND k15 > 15 THEN 1
  WHEN k1 > 1 AND k5 > 0.2 AND k15 > 10 THEN 2 WHEN k1 > 0 AND k5 > 0.1 AND k15 > 5 THEN 3 ELSE 4 END"""

RULE_BASED_RATING_SQL = f"""WITH {CURRENT_FILINGS_CTE}
SELECT firm_id, fiscal_year, CAST({RULE_RATING_SQL_EXPR} AS INT) AS rating FROM current"""
