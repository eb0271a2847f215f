"""Curated tables: current filings, latest analyst ratings and rule breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators.curation import latest_ratings, rule_breaks
from creditlens.plans.common import CURRENT_FILINGS_CTE, LATEST_RATINGS_CTE, current, sql_is_nan
from creditlens.sources.tables import Tables


def curate_filings(spark: SparkSession, root: str) -> DataFrame:
    """The current filings table: one validated row per firm and fiscal year."""
    return current(spark, root)


CURATE_FILINGS_SQL = f"WITH {CURRENT_FILINGS_CTE} SELECT * FROM current"


def latest_analyst_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The one analyst rating in force per firm and fiscal year."""
    return latest_ratings(Tables(spark, root).analyst_ratings)


LATEST_ANALYST_RATINGS_SQL = f"WITH {LATEST_RATINGS_CTE} SELECT * FROM latest"


def invalid_filings(spark: SparkSession, root: str) -> DataFrame:
    """Every broken validation rule per delivered filing."""
    t = Tables(spark, root)
    return rule_breaks(t.ratio_filings, t.firms, t.sectors)


INVALID_FILINGS_SQL = f"""
WITH f AS (SELECT DISTINCT filing_id, firm_id, fiscal_year, sector_id, empl_num, k8 FROM ratio_filings),
b AS (
  SELECT filing_id, 'year' AS rule, firm_id, fiscal_year FROM f WHERE fiscal_year NOT BETWEEN 2005 AND 2011
  UNION ALL SELECT filing_id, 'negative_headcount', firm_id, fiscal_year FROM f
    WHERE empl_num < 0 AND NOT {sql_is_nan('empl_num')}
  UNION ALL SELECT filing_id, 'equity_share', firm_id, fiscal_year FROM f
    WHERE (k8 < 0 OR k8 > 1) AND NOT {sql_is_nan('k8')}
  UNION ALL SELECT filing_id, 'no_firm', firm_id, fiscal_year FROM f
    WHERE firm_id NOT IN (SELECT firm_id FROM firms)
  UNION ALL SELECT filing_id, 'unknown_sector', firm_id, fiscal_year FROM f
    WHERE sector_id IS NOT NULL AND sector_id NOT IN (SELECT sector_id FROM sectors)
)
SELECT DISTINCT * FROM b
"""
