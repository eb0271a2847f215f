"""Inputs shared by the query functions, and the SQL that states them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators.curation import complete_rows, current_filings, with_latest_rating
from creditlens.schema import FIRM_YEAR, K_COLUMNS, MEASURE_COLUMNS
from creditlens.session import cut_lineage
from creditlens.sources.tables import Tables


def current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Current filings of the delivered ratio_filings under `root`.

    `columns` limits the filing columns kept (and read) besides the key.
    """
    return current_filings(Tables(spark, root).ratio_filings, columns)


def staged_current(spark: SparkSession, root: str, columns: list[str],
                   complete: bool = False) -> DataFrame:
    """Current filings narrowed to `columns`, written once under spark.checkpoint.dir.

    For analyses that pass over the curated rows several times (each exact
    quantile makes three passes, a Hampel screen two rounds of them, a score
    grade fits a scaler and then quantile edges): every pass then reads the
    written columns instead of repeating the deduplicating shuffle of the
    deliveries, and a lost executor costs a re-read, not a re-curation.
    """
    rows = complete_current(spark, root, columns) if complete else current(spark, root, columns)
    return cut_lineage(rows.select(*columns))


def complete_current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Current filings with all of k1..k20 present: the rows the models use."""
    keep = None if columns is None else list(dict.fromkeys([*columns, *K_COLUMNS]))
    return complete_rows(current(spark, root, keep), K_COLUMNS)


def labelled(spark: SparkSession, root: str, complete: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Current filings joined to their latest analyst rating.

    Without `complete`, `columns` limits the filing columns kept (and read) besides the key.

    The complete rows (key, k1..k20, rating) feed the classifiers, which pass
    over them many times (moments, scaler, one pass per Newton step, scoring),
    so they are written once under spark.checkpoint.dir.
    """
    ratings = Tables(spark, root).analyst_ratings
    if complete:
        rows = with_latest_rating(complete_current(spark, root, K_COLUMNS), ratings)
        return cut_lineage(rows.select(*FIRM_YEAR, *K_COLUMNS, "rating"))
    return with_latest_rating(current(spark, root, columns), ratings)


def sql_is_nan(c: str) -> str:
    """DuckDB test for NaN that also holds on parquet columns (`isnan` may be folded away)."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def _nan_null(c: str) -> str:
    return f"CASE WHEN {sql_is_nan(c)} THEN NULL ELSE {c} END AS {c}"


# Current filings: valid years, exact copies once, highest revision, then latest
# arrival, then largest delivery id per firm-year; NaN as NULL; channel normalised.
CURRENT_FILINGS_CTE = f"""
current AS (
  SELECT firm_id, fiscal_year, filing_id, revision, submitted_at, sector_id,
         lower(trim(channel)) AS channel, {", ".join(_nan_null(c) for c in MEASURE_COLUMNS)}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY firm_id, fiscal_year
                                 ORDER BY revision DESC, submitted_at DESC, filing_id DESC) AS _rn
    FROM (SELECT DISTINCT * FROM ratio_filings WHERE fiscal_year BETWEEN 2005 AND 2011)
  ) WHERE _rn = 1
)"""

# Latest analyst rating per firm-year: the non-NULL rating with the latest rated_at,
# then the largest rating_id, with the count of all rating rows of the firm-year.
LATEST_RATINGS_CTE = """
latest AS (
  SELECT firm_id, fiscal_year, rating, rating_id, rated_at, n_ratings FROM (
    SELECT *, count(*) OVER (PARTITION BY firm_id, fiscal_year) AS n_ratings,
           row_number() OVER (PARTITION BY firm_id, fiscal_year
                              ORDER BY (rating IS NULL), rated_at DESC, rating_id DESC) AS _rn
    FROM analyst_ratings
  ) WHERE _rn = 1 AND rating IS NOT NULL
)"""

COMPLETE_CTE = "complete AS (SELECT * FROM current WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in K_COLUMNS) + ")"
