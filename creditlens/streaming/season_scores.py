"""Scores of the newest season's filings as they arrive, by a model fixed on earlier years.

The model is fitted once and saved apart from the stream, so restarts and later batches score
alike.  The stream keeps the winning report of each firm in its checkpointed state.  Every
micro-batch writes the firms it changed under its own number, a replayed one over itself, and
readers merge these files by the same precedence.  So late corrections replace earlier scores
in any order of arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators import transforms as T
from creditlens.operators.curation import clean_filing_values, complete_rows, current_filings, filing_precedence
from creditlens.schema import K_COLUMNS, LAST_FISCAL_YEAR
from creditlens.session import checkpoint_root, cut_lineage

RESULT = ["filing_id", "revision", "submitted_at", "score", "grade"]


def save_score_model(deliveries: DataFrame, path: str, season: int = LAST_FISCAL_YEAR) -> None:
    """Fit on the complete current filings before `season`: means, stds and the quartiles of the score."""
    rows = cut_lineage(complete_rows(current_filings(deliveries.where(F.col("fiscal_year") < season), K_COLUMNS), K_COLUMNS))
    scored, scaler = T.equal_weight_score(rows, K_COLUMNS)
    model = [(list(scaler.means), list(scaler.stds), T.quantile_edges(scored, "score", 4))]
    (rows.sparkSession.createDataFrame(model, "means array<double>, stds array<double>, quartiles array<double>")
     .coalesce(1).write.mode("overwrite").parquet(path))


def score_season(deliveries: DataFrame, model: DataFrame, season: int = LAST_FISCAL_YEAR) -> DataFrame:
    """Per firm with a report of `season`: the winning one, its score and grade, null if it lacks a ratio."""
    fit = model.first()
    scaler = T.Scaler(tuple(K_COLUMNS), tuple(fit["means"]), tuple(fit["stds"]))
    rows = scaler.transform(clean_filing_values(deliveries.where(F.col("fiscal_year") == season)))
    rows = rows.withColumn("score", T.row_mean(K_COLUMNS))
    rows = rows.withColumn("grade", T.grade_by_edges(F.col("score"), fit["quartiles"]))
    return rows.groupBy("firm_id").agg(F.max_by(F.struct(*RESULT), filing_precedence()).alias("w")).select("firm_id", "w.*")


def start_score_stream(spark: SparkSession, source: str, schema, model_path: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score all deliveries available under `source` into `target`, going on from `checkpoint`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return (score_season(reader.parquet(source), spark.read.parquet(model_path)).writeStream.outputMode("update")
            .foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    """The newest score of every firm."""
    newest = F.max_by(F.struct("filing_id", "score", "grade"), filing_precedence()).alias("w")
    return spark.read.parquet(target).groupBy("firm_id").agg(newest).select("firm_id", "w.*")


def run_season_scores(spark: SparkSession, deliveries: DataFrame, source: str) -> DataFrame:
    """Fit the model on `deliveries`, score the stream under `source` and return the target table."""
    base = f"{checkpoint_root(spark)}/season-scores-{uuid.uuid4().hex}"
    save_score_model(deliveries, f"{base}/model")
    start_score_stream(spark, source, deliveries.schema, f"{base}/model", f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return read_scores(spark, f"{base}/table")
