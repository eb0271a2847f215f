"""Keep the current filings table up to date from a stream of deliveries.

The stream is reduced with a keyed streaming aggregate -- `max_by` of the
report by (revision, submitted_at, filing_id) per firm-year -- whose state lives
in the checkpoint, so stops, restarts, replays and late rows (even years late)
give the same result as one batch over all rows.  In update mode each
micro-batch emits only the firm-years it changed; `foreachBatch` writes them
under `batch_id=<n>` with overwrite, so a replayed batch rewrites the same files.
Reading the table merges the batch files by key with the same `max_by`, which
is associative, so the newest write of a key wins by precedence, not by order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.curation import filing_precedence
from creditlens.schema import FIRM_YEAR, FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR
from creditlens.session import checkpoint_root

UPSERT_COLUMNS = ["firm_id", "fiscal_year", "filing_id", "revision", "submitted_at"]


def winners(deliveries: DataFrame) -> DataFrame:
    """Per firm-year of valid years, the winning report's id, revision and arrival."""
    valid = deliveries.where(F.col("fiscal_year").between(FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR))
    w = F.max_by(F.struct("filing_id", "revision", "submitted_at"), filing_precedence()).alias("w")
    return valid.groupBy(*FIRM_YEAR).agg(w).select(*FIRM_YEAR, "w.filing_id", "w.revision", "w.submitted_at")


def start_upsert_stream(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from parquet deliveries under `source` into `target`."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = winners(reader.parquet(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current table: batch files merged by key with the same precedence."""
    rows = spark.read.parquet(target).drop("batch_id")
    w = F.max_by(F.struct("filing_id", "revision", "submitted_at"), filing_precedence()).alias("w")
    return rows.groupBy(*FIRM_YEAR).agg(w).select(*FIRM_YEAR, "w.filing_id", "w.revision", "w.submitted_at")


def compact(spark: SparkSession, target: str, out: str) -> None:
    """Write the merged table once, e.g. to hand it to batch jobs."""
    read_upserted(spark, target).write.mode("overwrite").parquet(out)


def run_upsert(spark: SparkSession, source: str, schema, work: str | None = None,
               glob: str | None = None) -> DataFrame:
    """Run the stream over everything available under `source` and return the table."""
    base = work or f"{checkpoint_root(spark)}/filing_upsert-{uuid.uuid4().hex}"
    q = start_upsert_stream(spark, source, schema, f"{base}/table", f"{base}/checkpoint", glob=glob)
    q.awaitTermination()
    return read_upserted(spark, f"{base}/table")
