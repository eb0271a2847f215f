"""How well the expert rule rating reproduces the analyst ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import evaluate as E
from creditlens.operators.transforms import rule_rating
from creditlens.plans.common import CURRENT_FILINGS_CTE, LATEST_RATINGS_CTE, labelled
from creditlens.plans.scores import RULE_RATING_SQL_EXPR
from creditlens.schema import RATINGS


def rule_vs_analyst(spark: SparkSession, root: str) -> DataFrame:
    """Current filings with a latest analyst rating: actual and rule-predicted rating."""
    rows = labelled(spark, root, complete=False, columns=["k1", "k5", "k15"])
    return rows.select(F.col("rating").alias("actual"), rule_rating().alias("predicted"))


EVAL_CTE = f"""{CURRENT_FILINGS_CTE}, {LATEST_RATINGS_CTE},
ev AS (SELECT l.rating AS actual, CAST({RULE_RATING_SQL_EXPR} AS INT) AS predicted
       FROM current c JOIN latest l USING (firm_id, fiscal_year))"""


def rule_rating_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of rule rating against analyst rating, with row totals and percentages."""
    return E.confusion_matrix(rule_vs_analyst(spark, root), "actual", "predicted", RATINGS)


RULE_RATING_CONFUSION_SQL = f"""WITH {EVAL_CTE},
g AS (SELECT a.actual, p.predicted FROM (SELECT unnest([1,2,3,4]) AS actual) a, (SELECT unnest([1,2,3,4]) AS predicted) p),
c AS (SELECT actual, predicted, count(*) AS count FROM ev GROUP BY ALL),
x AS (SELECT g.actual, g.predicted, coalesce(c.count, 0) AS count FROM g LEFT JOIN c USING (actual, predicted))
SELECT actual, predicted, count, sum(count) OVER (PARTITION BY actual) AS row_total,
  CASE WHEN sum(count) OVER (PARTITION BY actual) > 0 THEN 100.0 * count / sum(count) OVER (PARTITION BY actual) ELSE 0 END AS row_pct
FROM x"""


def rule_rating_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Overall hit rate and error of the rule rating."""
    return E.accuracy(rule_vs_analyst(spark, root), "actual", "predicted")


RULE_RATING_ACCURACY_SQL = f"""WITH {EVAL_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE actual = predicted) AS correct,
  count(*) FILTER (WHERE actual = predicted) / nullif(count(*), 0) AS accuracy,
  1 - count(*) FILTER (WHERE actual = predicted) / nullif(count(*), 0) AS error FROM ev"""


def rule_rating_class_errors(spark: SparkSession, root: str) -> DataFrame:
    """Prior and conditional error rate of each analyst rating under the rule rating."""
    return E.class_errors(rule_vs_analyst(spark, root), "actual", "predicted", RATINGS)


RULE_RATING_CLASS_ERRORS_SQL = f"""WITH {EVAL_CTE}, d AS (SELECT unnest([1,2,3,4]) AS rating),
c AS (SELECT actual AS rating, count(*) AS rows, count(*) FILTER (WHERE actual <> predicted) AS wrong FROM ev GROUP BY 1)
SELECT rating, coalesce(rows, 0) AS rows, coalesce(coalesce(rows, 0) / nullif(sum(coalesce(rows, 0)) OVER (), 0), 0) AS prior,
  CASE WHEN coalesce(rows, 0) > 0 THEN wrong / rows ELSE 0 END AS error_rate
FROM d LEFT JOIN c USING (rating)"""


def rule_rating_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per rating with the three summary rows."""
    return E.classification_report(rule_vs_analyst(spark, root), "actual", "predicted")


def rule_rating_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows by rule-minus-analyst distance from -3 to 3."""
    return E.deviations(rule_vs_analyst(spark, root), "actual", "predicted", 3)


RULE_RATING_DEVIATIONS_SQL = f"""WITH {EVAL_CTE}, d AS (SELECT unnest(range(-3, 4)) AS deviation),
c AS (SELECT predicted - actual AS deviation, count(*) AS count FROM ev GROUP BY 1)
SELECT CAST(d.deviation AS INT) AS deviation, coalesce(c.count, 0) AS count,
  coalesce(100.0 * coalesce(c.count, 0) / nullif(sum(coalesce(c.count, 0)) OVER (), 0), 0) AS pct
FROM d LEFT JOIN c USING (deviation)"""


def rule_rating_deviation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact and within-one shares, mean and median deviation, and the verdict."""
    return E.deviation_summary(rule_vs_analyst(spark, root), "actual", "predicted")


RULE_RATING_DEVIATION_SUMMARY_SQL = f"""WITH {EVAL_CTE}
SELECT avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS exact_share,
  avg(CASE WHEN abs(predicted - actual) <= 1 THEN 1.0 ELSE 0.0 END) AS within_one_share,
  avg(predicted - actual) AS mean_deviation, quantile_cont(predicted - actual, 0.5) AS median_deviation,
  avg(CASE WHEN abs(predicted - actual) <= 1 THEN 1.0 ELSE 0.0 END) > 0.95 AS good FROM ev"""


def rule_rating_deviation_bands(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of rule-rating misses in five bands."""
    return E.deviation_bands(rule_vs_analyst(spark, root), "actual", "predicted")


RULE_RATING_DEVIATION_BANDS_SQL = f"""WITH {EVAL_CTE},
b AS (SELECT CASE WHEN predicted - actual <= -2 THEN '<=-2' WHEN predicted - actual = -1 THEN '-1'
                  WHEN predicted - actual = 0 THEN '0' WHEN predicted - actual = 1 THEN '+1' ELSE '>=+2' END AS band FROM ev)
SELECT band, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY band"""


def rule_rating_best_worst(spark: SparkSession, root: str) -> DataFrame:
    """The analyst rating the rule recognizes best and the one it recognizes worst."""
    return E.best_worst(rule_vs_analyst(spark, root), "actual", "predicted")


RULE_RATING_BEST_WORST_SQL = f"""WITH {EVAL_CTE},
r AS (SELECT actual AS rating, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS recall FROM ev GROUP BY 1)
SELECT * FROM (SELECT 'best' AS which, rating, recall FROM r ORDER BY recall DESC, rating LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'worst', rating, recall FROM r ORDER BY recall, rating LIMIT 1)"""
