"""Writers: CSV export for downstream tools and parquet staging between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creditlens.sources.filing_lines import MISSING_TOKENS

BOM = "﻿"


def csv_sink(df: DataFrame, path: str, bom: bool = False) -> None:
    """Write CSV part files with a header and no index; optionally UTF-8 with a BOM.

    Spark's writer has no BOM option, so the first header name carries U+FEFF:
    every part file then starts with the BOM bytes followed by the header.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with a header, missing-value tokens as NULL; a missing path is an error.

    Without a schema, columns that hold only numbers become double and the others stay text.
    """
    reader = spark.read.option("header", True)
    if schema:
        wanted = StructType.fromDDL(schema)
        raw = reader.schema(StructType([StructField(f.name, StringType()) for f in wanted])).csv(path)
        types = {f.name: f.dataType for f in wanted}
    else:
        raw, types = reader.csv(path), {}
    raw = raw.withColumns({c: F.when(~F.trim(f"`{c}`").isin(MISSING_TOKENS), F.col(f"`{c}`")) for c in raw.columns})
    if not schema and raw.columns:
        numeric = raw.agg(*[(F.count(f"`{c}`") == F.count(F.col(f"`{c}`").try_cast("double"))).alias(c)
                            for c in raw.columns]).first()
        types = {c: "double" if numeric[c] else "string" for c in raw.columns}
    return raw.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in raw.columns])


def stage_table(df: DataFrame, path: str) -> None:
    """Hand a table to the next job as parquet (overwriting a previous run)."""
    df.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
