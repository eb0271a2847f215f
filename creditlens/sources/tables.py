"""Access to the parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.session import apply_runtime_conf

TABLE_NAMES = ("ratio_filings", "firms", "filing_lines", "analyst_ratings",
               "sectors", "ratio_catalog")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables under one folder: `Tables(spark, root).firms`."""

    def __init__(self, spark: SparkSession, root: str):
        apply_runtime_conf(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
