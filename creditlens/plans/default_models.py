"""Models of ratings and defaults that a lender reports on: ordered logit and default probabilities."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import transforms as T
from creditlens.operators.classify import fit_logit
from creditlens.operators.curation import complete_rows, with_latest_rating
from creditlens.operators.evaluate import confusion_matrix
from creditlens.operators.ordinal import OrderedLogit, fit_ordered_logit
from creditlens.plans.common import current, staged_current
from creditlens.plans.discrimination import following_defaults
from creditlens.schema import FIRM_YEAR, K_COLUMNS, RATINGS
from creditlens.session import checkpoint_root, cut_lineage
from creditlens.sources.tables import Tables

ORDERED_RATIOS = ["k1", "k6", "k7", "k9", "k10", "k13", "k18"]
LAST_TRAINING_YEAR = 2009


def _fit_ratings(spark: SparkSession, root: str) -> tuple[DataFrame, OrderedLogit | None]:
    """Standardized rated firm-years, and the ordered logit of their rating."""
    rows = complete_rows(current(spark, root, ORDERED_RATIOS), ORDERED_RATIOS)
    rated = cut_lineage(with_latest_rating(rows, Tables(spark, root).analyst_ratings).select(*ORDERED_RATIOS, "rating"))
    z = T.fit_scaler(rated, ORDERED_RATIOS).transform(rated)
    return z, fit_ordered_logit(z, ORDERED_RATIOS, "rating", RATINGS)


def ordered_logit_job(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of the ordered logit; no rows if the data have no unique finite optimum."""
    _, model = _fit_ratings(spark, root)
    rows = []
    if model:
        names = [*model.columns, *(f"c{j}" for j in RATINGS[:-1])]
        for name, value, variance in zip(names, [*model.weights, *model.thresholds], model.covariance.diagonal()):
            error = math.sqrt(variance)
            rows.append((name, float(value), error, float(value / error), math.erfc(abs(value / error) / math.sqrt(2))))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z_stat double, p_value double")


def predicted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per actual rating, the percentage of rows for which the ordered logit predicts each rating."""
    z, model = _fit_ratings(spark, root)
    if model is None:
        raise ValueError("the ordered logit has no unique finite optimum on these ratings")
    return confusion_matrix(z.withColumn("predicted", model.predict()), "rating", "predicted", RATINGS)


def _fit_default_model(spark: SparkSession, train: DataFrame) -> DataFrame:
    """One row per term: the ratio's training mean, std and weight, and the intercept.

    If all training rows have the same outcome, the weights are zero and the intercept infinite.
    """
    scaler = T.fit_scaler(train, K_COLUMNS)
    outcomes = [r[0] for r in train.select("defaulted").distinct().collect()]
    if len(outcomes) == 2:
        rows = scaler.transform(train).withColumn("outcome", F.col("defaulted").cast("int"))
        # Two classes share the weights evenly, so this penalty is half the square of their difference.
        model = fit_logit(rows, K_COLUMNS, "outcome", c=0.5, tol=1e-15)
        weights, constant = model.coef[1] - model.coef[0], float(model.const[1] - model.const[0])
    else:
        weights, constant = [0.0] * len(K_COLUMNS), math.inf if outcomes == [True] else -math.inf
    terms = [(c, m, s, float(w)) for c, m, s, w in zip(K_COLUMNS, scaler.means, scaler.stds, weights)]
    return spark.createDataFrame([*terms, ("intercept", 0.0, 1.0, constant)], "term string, mean double, std double, weight double")


def score_defaults(rows: DataFrame, model: DataFrame) -> DataFrame:
    """`rows` with the default probability `pd` by a saved model of ratios and an intercept."""
    terms = {r["term"]: r for r in model.collect()}
    index = F.lit(terms.pop("intercept")["weight"])
    for c, t in terms.items():
        index = index + (F.col(c) - F.lit(t["mean"])) / F.lit(t["std"]) * F.lit(t["weight"])
    return rows.withColumn("pd", 1 / (1 + F.exp(-index)))


def run_default_model(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Fit on fiscal years up to 2009, save the model and all scored filings; return the report.

    The report has the actual and predicted default rate of the training and the test rows.
    """
    defaults = following_defaults(Tables(spark, root).default_events).withColumn("defaulted", F.lit(True))
    rows = cut_lineage(staged_current(spark, root, [*FIRM_YEAR, *K_COLUMNS], complete=True).join(defaults, FIRM_YEAR, "left").select(
        *FIRM_YEAR, *K_COLUMNS, F.when(F.col("fiscal_year") <= LAST_TRAINING_YEAR, "train").otherwise("test").alias("split"),
        F.coalesce("defaulted", F.lit(False)).alias("defaulted")))
    _fit_default_model(spark, rows.where("split = 'train'")).write.mode("overwrite").parquet(f"{out_dir}/model")
    scored = score_defaults(rows, spark.read.parquet(f"{out_dir}/model"))
    scored.select(*FIRM_YEAR, "split", "defaulted", "pd").write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored").groupBy("split").agg(
        F.count("*").alias("rows"), F.avg(F.col("defaulted").cast("double")).alias("actual_rate"), F.avg("pd").alias("predicted_rate"))


def default_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Default probability of every complete current filing, from the table that the job writes."""
    out_dir = f"{checkpoint_root(spark)}/default-model-{uuid.uuid4().hex}"
    run_default_model(spark, root, out_dir)
    return spark.read.parquet(f"{out_dir}/scored")
