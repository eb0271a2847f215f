"""Discriminant and logit classifiers of analyst ratings, and the rating job that
clusters, splits, trains and reports errors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import evaluate as E
from creditlens.operators import transforms as T
from creditlens.operators.classify import fit_lda, fit_logit
from creditlens.operators.sampling import stratified_split
from creditlens.plans.common import complete_current, labelled
from creditlens.schema import FIRM_YEAR, K_COLUMNS, RATINGS
from creditlens.session import cut_lineage


def _coef_frame(spark, labels, coef, const) -> DataFrame:
    rows = []
    for k, lab in enumerate(labels):
        rows += [(int(lab), c, float(coef[k, i])) for i, c in enumerate(K_COLUMNS)]
        rows.append((int(lab), "const", float(const[k])))
    return spark.createDataFrame(rows, "rating int, term string, coefficient double")


def lda_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant classification functions for analyst ratings."""
    model = fit_lda(labelled(spark, root), K_COLUMNS, "rating")
    return _coef_frame(spark, model.labels, model.coef, model.const)


def lda_resubstitution_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per-rating error of the discriminant model on its own training rows."""
    rows = labelled(spark, root)
    model = fit_lda(rows, K_COLUMNS, "rating")
    scored = rows.select("rating", model.predict().alias("predicted"))
    per = scored.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                       F.count_if(F.col("rating") == F.col("predicted")).cast("bigint").alias("correct"))
    n = float(model.n)
    return per.select("rating", "rows", (F.col("rows") / n).alias("prior"), "correct",
                      (1 - F.col("correct") / F.col("rows")).alias("error_rate"))


def lda_discriminant_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of labelled firm-years on up to three discriminant axes."""
    rows = labelled(spark, root)
    model = fit_lda(rows, K_COLUMNS, "rating")
    ld = model.project(3)
    return rows.select(*FIRM_YEAR, "rating", *[c.alias(f"ld{j + 1}") for j, c in enumerate(ld)])


def lda_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share of between-class separation per discriminant axis and the running total."""
    model = fit_lda(labelled(spark, root), K_COLUMNS, "rating")
    w, _ = model.axes()
    share = w / w.sum()
    cum = np.cumsum(share)
    return spark.createDataFrame([(j + 1, float(w[j]), float(share[j]), float(cum[j])) for j in range(len(w))],
                                 "axis int, eigenvalue double, share double, cumulative_share double")


def standardized_labelled(spark: SparkSession, root: str) -> tuple[DataFrame, T.Scaler]:
    """Labelled complete rows with z-scores from the training rows' population moments."""
    rows = labelled(spark, root)
    scaler = T.fit_scaler(rows, K_COLUMNS, ddof=0)
    return scaler.transform(rows), scaler


def logit_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Penalized multinomial logit of analyst ratings on z-scores: coefficient table."""
    rows, _ = standardized_labelled(spark, root)
    model = fit_logit(rows, K_COLUMNS, "rating")
    return _coef_frame(spark, model.labels, model.coef, model.const)


def logit_class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Rating probabilities and predicted rating of every complete firm-year."""
    rows, scaler = standardized_labelled(spark, root)
    model = fit_logit(rows, K_COLUMNS, "rating")
    scored = scaler.transform(complete_current(spark, root))
    return scored.select(*FIRM_YEAR, model.probabilities(RATINGS).alias("probabilities"),
                         model.predict().alias("predicted"))


def lda_vs_logit_class_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per-rating training error of the discriminant model and the logit side by side."""
    rows = labelled(spark, root)
    lda = fit_lda(rows, K_COLUMNS, "rating")
    scaler = T.fit_scaler(rows, K_COLUMNS, ddof=0)
    logit = fit_logit(scaler.transform(rows), K_COLUMNS, "rating")
    with_lda = rows.select("rating", *K_COLUMNS, lda.predict().alias("lda"))
    both = scaler.transform(with_lda).select("rating", "lda", logit.predict().alias("logit"))
    return both.groupBy("rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        (1 - F.avg((F.col("lda") == F.col("rating")).cast("double"))).alias("lda_error"),
        (1 - F.avg((F.col("logit") == F.col("rating")).cast("double"))).alias("logit_error"))


def compare_rating_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and within-one share of the rule rating, the score grade and LDA."""
    rows = labelled(spark, root)
    lda = fit_lda(rows, K_COLUMNS, "rating")
    scored, _ = T.equal_weight_score(rows, K_COLUMNS)
    graded = T.quantile_grade(scored, "score", 4)
    preds = graded.select("rating", T.rule_rating().alias("rule"),
                          (5 - F.col("grade")).alias("score_grade"), lda.predict().alias("lda"))
    return E.model_comparison(preds, "rating", {"rule": "rule", "score_grade": "score_grade", "lda": "lda"})


def holdout_class_errors(train: DataFrame, test: DataFrame, label: str = "rating") -> DataFrame:
    """Per-class error of LDA and logit fitted on `train`, on train and on `test` rows."""
    lda = fit_lda(train, K_COLUMNS, label)
    scaler = T.fit_scaler(train, K_COLUMNS, ddof=0)
    logit = fit_logit(scaler.transform(train), K_COLUMNS, label)
    out = None
    for split, rows in [("train", train), ("holdout", test)]:
        scored = scaler.transform(rows.select(label, *K_COLUMNS, lda.predict().alias("_lda")))
        scored = scored.select(label, "_lda", logit.predict().alias("_logit"))
        per = scored.groupBy(F.col(label).alias("rating")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            (1 - F.avg((F.col("_lda") == F.col(label)).cast("double"))).alias("lda_error"),
            (1 - F.avg((F.col("_logit") == F.col(label)).cast("double"))).alias("logit_error"))
        per = per.withColumn("split", F.lit(split))
        out = per if out is None else out.unionByName(per)
    return out.select("split", "rating", "rows", "lda_error", "logit_error")


def train_holdout_class_errors(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per-rating LDA and logit errors on training rows against a stratified 20% holdout."""
    rows = labelled(spark, root)
    # Both models and both evaluations read the split: write it once.
    split = cut_lineage(stratified_split(rows, "rating", FIRM_YEAR, 0.2, seed))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "holdout").drop("split")
    return holdout_class_errors(train, test)


LAST_TRAINING_YEAR = 2009


def out_of_time_class_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per-rating error of the discriminant model on later fiscal years than it was trained on.

    Priors come from the training rows; ratings that they lack are left out.
    """
    rows = labelled(spark, root)
    trained = F.col("fiscal_year") <= LAST_TRAINING_YEAR
    lda = fit_lda(rows.where(trained), K_COLUMNS, "rating")
    wrong = (lda.predict() != F.col("rating")).cast("double")
    errors = (rows.select("rating", trained.alias("trained"), wrong.alias("wrong")).groupBy("rating").agg(
        F.count_if("trained").alias("train_rows"), F.avg(F.when(F.col("trained"), F.col("wrong"))).alias("train_error"),
        F.count_if(~F.col("trained")).alias("test_rows"), F.avg(F.when(~F.col("trained"), F.col("wrong"))).alias("test_error"))
        .where("train_rows > 0"))
    total = errors.agg(F.sum("train_rows").alias("total"))  # one row
    return errors.crossJoin(F.broadcast(total)).select(
        "rating", (F.col("train_rows") / F.col("total")).alias("prior"), "train_rows", "train_error", "test_rows", "test_error")
