"""Exact stratified samples of labelled firm-years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators.curation import latest_ratings
from creditlens.operators.sampling import stratified_sample as exact_sample
from creditlens.operators.sampling import stratified_split
from creditlens.plans.common import labelled
from creditlens.schema import FIRM_YEAR
from creditlens.sources.tables import Tables


def stratified_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """An exact ten-percent sample of each analyst rating class."""
    labels = latest_ratings(Tables(spark, root).analyst_ratings).select(*FIRM_YEAR, "rating")
    return exact_sample(labels, "rating", FIRM_YEAR, 1, 10, seed)


def holdout_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labelled complete firm-years split into training rows and a stratified 20% holdout."""
    rows = labelled(spark, root).select(*FIRM_YEAR, "rating")
    return stratified_split(rows, "rating", FIRM_YEAR, 0.2, seed)
