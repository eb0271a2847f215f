"""Streaming views of the deliveries: the upserted current table, the ratio monitor and the newest season's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.plans.common import COMPLETE_CTE, CURRENT_FILINGS_CTE, sql_is_nan
from creditlens.schema import K_COLUMNS, MEASURE_COLUMNS
from creditlens.sources.tables import Tables
from creditlens.streaming.monitor import run_monitor
from creditlens.streaming.season_scores import run_season_scores
from creditlens.streaming.upsert import run_upsert


def _deliveries(root: str) -> str:
    """The table's own path, be it one file or a folder of part files.

    Spark takes a plain path for a folder; as a pattern (in braces) it may also be a file.
    """
    return f"{root.rstrip('/')}/{{ratio_filings.parquet}}"


def stream_filing_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the upsert stream over all delivered filings and return the current table."""
    schema = Tables(spark, root).ratio_filings.schema
    return run_upsert(spark, _deliveries(root), schema)


def stream_ratio_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Run the ratio monitor stream over all deliveries and return its result."""
    schema = Tables(spark, root).ratio_filings.schema
    return run_monitor(spark, _deliveries(root), schema)


def stream_new_season_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and grade of each firm's filing of the newest year, by a model of the years before."""
    return run_season_scores(spark, Tables(spark, root).ratio_filings, _deliveries(root))


STREAM_FILING_UPSERT_SQL = f"""WITH {CURRENT_FILINGS_CTE}
SELECT firm_id, fiscal_year, filing_id, revision, submitted_at FROM current"""

STREAM_RATIO_MONITOR_SQL = "WITH d AS (SELECT DISTINCT * FROM ratio_filings) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL OR {sql_is_nan(c)}) AS missing,
  count(*) FILTER (WHERE {c} IS NULL OR {sql_is_nan(c)}) / count(*) AS missing_share,
  avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT {sql_is_nan(c)}) AS mean FROM d""" for c in MEASURE_COLUMNS)

_SCORE = " + ".join(f"(c.{c} - m.{c}) / s.{c}" for c in K_COLUMNS)
STREAM_NEW_SEASON_SCORES_SQL = f"""
WITH {CURRENT_FILINGS_CTE}, {COMPLETE_CTE},
base AS (SELECT * FROM complete WHERE fiscal_year < 2011),
m AS (SELECT {", ".join(f"avg({c}) AS {c}" for c in K_COLUMNS)} FROM base),
s AS (SELECT {", ".join(f"coalesce(nullif(stddev_pop({c}), 0), 1) AS {c}" for c in K_COLUMNS)} FROM base),
q AS (SELECT quantile_cont(score, [0.25, 0.5, 0.75]) AS e FROM (SELECT ({_SCORE}) / 20 AS score FROM base c, m, s)),
scored AS (SELECT firm_id, filing_id, ({_SCORE}) / 20 AS score FROM current c, m, s WHERE fiscal_year = 2011)
SELECT firm_id, filing_id, score, CASE WHEN score <= e[1] THEN 1 WHEN score <= e[2] THEN 2 WHEN score <= e[3] THEN 3
       WHEN score IS NOT NULL THEN 4 END AS grade FROM scored, q"""
