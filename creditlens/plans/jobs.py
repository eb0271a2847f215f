"""End-to-end jobs: score and grade firms, composite factor score, rating classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import linalg
from creditlens.operators import transforms as T
from creditlens.operators.curation import complete_rows
from creditlens.operators.factors import fit_factor_model
from creditlens.operators.prepare import require_rows, top_variance
from creditlens.operators.sampling import stratified_split
from creditlens.plans.classifiers import holdout_class_errors
from creditlens.plans.common import staged_current
from creditlens.plans.factor_models import factor_model_report, factor_score_job
from creditlens.plans.ratings import Z_COLUMNS, RatingModel, fit_ratings, standardized_complete
from creditlens.schema import FIRM_YEAR, K_COLUMNS, k_number
from creditlens.session import cut_lineage
from creditlens.sources.export import csv_sink, stage_table


def pca_score_model(rows: DataFrame, features: list[str]) -> dict:
    """Weighted principal-component score of complete rows on `features`.

    Components with eigenvalue > 1 (at least one) are kept; each oriented unit
    eigenvector is weighted by its share of the kept eigenvalues.
    """
    fm = fit_factor_model(rows, features)
    m = linalg.kaiser_count(fm.eigenvalues)
    lam = fm.eigenvalues[:m]
    weights = lam / lam.sum()
    folded = fm.vectors[:, :m] @ weights
    return {"model": fm, "m": m, "weights": weights, "folded": folded}


def score_and_grade(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    # About nine passes follow (variances, count, moments, range, grade edges, scores).
    rows = staged_current(spark, root, [*FIRM_YEAR, *K_COLUMNS])
    top = top_variance(rows, K_COLUMNS, 12).collect()
    features = sorted((r["column"] for r in top), key=k_number)
    scored_rows = complete_rows(rows, features)
    require_rows(scored_rows, 10)
    fit = pca_score_model(scored_rows, features)
    raw = fit["model"].projection(fit["folded"])
    lo_hi = scored_rows.select(raw.alias("raw")).agg(F.min("raw").alias("lo"), F.max("raw").alias("hi")).first()
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    scored = rows.select(*FIRM_YEAR, *features, F.when(complete, T.minmax_scale(raw, lo_hi["lo"], lo_hi["hi"], 1000.0))
                         .alias("score"))
    edges = T.quantile_edges(scored, "score", 5)
    graded = scored.withColumn("grade", T.grade_by_edges(F.col("score"), edges))
    return graded, {"features": features, "components": fit["m"], "weights": fit["weights"].tolist()}


def score_and_grade_firms(spark: SparkSession, root: str) -> DataFrame:
    """Weighted principal-component score (0..1000) and quintile grade of every current filing."""
    graded, _ = score_and_grade(spark, root)
    return graded.select(*FIRM_YEAR, "score", "grade")


def run_score_and_grade(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write the graded table as CSV with a UTF-8 BOM, stage it as parquet, report the model."""
    graded, report = score_and_grade(spark, root)
    csv_sink(graded, f"{out_dir}/scored_csv", bom=True)
    stage_table(graded, f"{out_dir}/graded")
    return report


def run_factor_score(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the composite factor score table; return loadings and weights for the report."""
    factor_score_job(spark, root).write.mode("overwrite").parquet(f"{out_dir}/factor_scores")
    return factor_model_report(spark, root)


def _rated_firms(spark: SparkSession, root: str) -> tuple[DataFrame, RatingModel]:
    """Complete firm-years with their k-means rating, written once, and the rating model."""
    rated, model = fit_ratings(cut_lineage(standardized_complete(spark, root)[0]))
    return cut_lineage(rated), model


def _classifier_errors(rated: DataFrame, holdout: float, seed: int) -> DataFrame:
    data = rated.select(*FIRM_YEAR, *K_COLUMNS, "rating")
    split = cut_lineage(stratified_split(data, "rating", FIRM_YEAR, holdout, seed))
    return holdout_class_errors(split.where("split = 'train'").drop("split"),
                                split.where("split = 'holdout'").drop("split"))


def rating_classifier_job(spark: SparkSession, root: str, holdout: float = 0.1, seed: int = 42) -> DataFrame:
    """Cluster into four ordered ratings, hold out 10% per rating, train LDA and logit,
    and report per-rating errors on the training rows and on the holdout."""
    return _classifier_errors(_rated_firms(spark, root)[0], holdout, seed)


def run_rating_classifier(spark: SparkSession, root: str, out_dir: str, holdout: float = 0.1, seed: int = 42) -> dict:
    """Stage the rated table, then report iterations, inertia and the error table."""
    rated, model = _rated_firms(spark, root)
    stage_table(rated.select(*FIRM_YEAR, *K_COLUMNS, *Z_COLUMNS, "rating", "distance"), f"{out_dir}/rated")
    errors = _classifier_errors(rated, holdout, seed)
    return {"iterations": model.iterations, "inertia": model.inertia,
            "errors": [r.asDict() for r in errors.collect()], "centres": model.centres.tolist()}
