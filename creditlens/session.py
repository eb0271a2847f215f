"""Spark session helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Runtime SQL settings applied to any session the library reads tables with.
# Constraint propagation is off: the curated plans carry twenty not-NULL
# predicates under wide projections, and inferring constraints over them took
# the optimizer over a minute per query while adding no useful filter.
RUNTIME_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
}


# Settings the library relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small sides, skew splitting, partition coalescing) and cleanup of
# checkpoint files no longer referenced.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints cut lineage between passes; let Spark delete a checkpoint's files once
    # the DataFrame that wrote them is gone, so the shared folder does not fill up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **RUNTIME_CONF,
}


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the library's runtime SQL settings on an existing session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "creditlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs that cut lineage, keep streaming state or stage tables write below
    this folder.  It must be set by whoever runs the job, to a path that all
    executors share.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet below spark.checkpoint.dir and read it back.

    Later passes read only the columns they need instead of recomputing the plan, and a
    lost executor costs a re-read rather than a recomputation from the sources.
    """
    path = f"{checkpoint_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Narrow rows that a broadcast may hold: a few megabytes.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast if it has at most `rows` rows, else unchanged.

    Meant for staged tables of fitted values: counting them is cheap, and joining them by
    broadcast keeps the large side where it was read.
    """
    return F.broadcast(df) if df.count() <= rows else df
