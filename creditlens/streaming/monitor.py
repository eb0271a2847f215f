"""Running quality monitor of the delivery stream: per measure, distinct
deliveries, missing values and the mean of present values.

Repeated deliveries (same filing_id) are dropped with streaming deduplication,
whose seen-id state lives in the checkpoint, so replays after a restart are not
counted twice.  Per-measure sums are a streaming aggregate in complete mode;
each micro-batch overwrites the small result table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.schema import MEASURE_COLUMNS
from creditlens.session import checkpoint_root


def measure_stats(deliveries: DataFrame) -> DataFrame:
    """Rows, missing (NULL or NaN) and sum/count of present values per measure."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in MEASURE_COLUMNS])
    long = deliveries.select(F.inline(cells))
    missing = F.col("v").isNull() | F.isnan(F.col("v"))
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
        F.sum(F.when(~missing, F.col("v"))).alias("total"), F.count_if(~missing).alias("present"))


def finish(stats: DataFrame) -> DataFrame:
    return stats.select("column", F.col("rows").cast("bigint"), F.col("missing").cast("bigint"),
                        (F.col("missing") / F.col("rows")).alias("missing_share"),
                        F.when(F.col("present") > 0, F.col("total") / F.col("present")).alias("mean"))


def start_monitor_stream(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, glob: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stats = measure_stats(reader.parquet(source).dropDuplicates(["filing_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (stats.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_monitor(spark: SparkSession, target: str) -> DataFrame:
    return finish(spark.read.parquet(target))


def run_monitor(spark: SparkSession, source: str, schema, work: str | None = None,
                glob: str | None = None) -> DataFrame:
    base = work or f"{checkpoint_root(spark)}/ratio_monitor-{uuid.uuid4().hex}"
    q = start_monitor_stream(spark, source, schema, f"{base}/table", f"{base}/checkpoint", glob=glob)
    q.awaitTermination()
    return read_monitor(spark, f"{base}/table")
