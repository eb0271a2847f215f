"""Whether new fiscal years still follow the distribution that models were trained on."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.quantiles import long_quantiles, melt
from creditlens.plans.common import CURRENT_FILINGS_CTE, staged_current
from creditlens.schema import MEASURE_COLUMNS
from creditlens.session import cut_lineage

LAST_BASE_YEAR = 2009
NEW_YEARS = [2010, 2011]
PARTS = 10
LEAST_SHARE = 0.0001


def stability(rows: DataFrame, columns: list[str], period: str, base: str, others: list[str]) -> DataFrame:
    """Population stability index of each column, per value of `period` in `others` against `base`.

    Bins are the deciles of the base, closed on the right, and one for missing values.  A share
    below 0.0001 counts as that.  The index is null if a period has no rows or the base no values.
    """
    probs = [i / PARTS for i in range(1, PARTS)]
    edges = cut_lineage(
        long_quantiles(rows.where(F.col(period) == base), columns, probs).groupBy("column")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("prob", "value"))), lambda x: x["value"]).alias("edges")))
    above = reduce(add, ((F.col("value") > F.col("edges")[i]).cast("int") for i in range(PARTS - 1)))
    values = melt(rows, columns, [period]).join(F.broadcast(edges), "column", "left")  # a row per column
    # A few rows per column and period, from which all shares follow.
    counts = cut_lineage(values.groupBy(
        "column", period, F.when(F.col("value").isNotNull(), above).otherwise(PARTS).alias("bin")).count())

    spark = rows.sparkSession
    wanted = spark.createDataFrame([(c, p, i) for c in columns for p in others for i in range(PARTS + 1)],
                                   f"column string, {period} string, bin int")
    sizes = counts.where(F.col("column") == columns[0]).groupBy(period).agg(F.sum("count").alias("rows"))
    known = counts.where(F.col(period) == base).select("column", "bin", F.col("count").alias("base_count"))
    bins = (wanted.join(counts, ["column", period, "bin"], "left").join(known, ["column", "bin"], "left")
            .join(sizes, period, "left").join(edges.select("column", F.lit(True).alias("known")), "column", "left")
            .crossJoin(F.broadcast(sizes.where(F.col(period) == base).agg(F.sum("rows").alias("base_rows")))))
    a, b = (F.greatest(F.coalesce(F.try_divide(n, total), F.lit(0.0)), F.lit(LEAST_SHARE))
            for n, total in (("count", "rows"), ("base_count", "base_rows")))
    missing = F.sum(F.when(F.col("bin") == PARTS, F.coalesce("count", F.lit(0))))
    return bins.groupBy("column", period).agg(
        F.coalesce(F.max("rows"), F.lit(0)).alias("rows"), F.try_divide(missing, F.max("rows")).alias("missing_share"),
        F.when(F.max("known") & (F.max("rows") > 0), F.sum((a - b) * F.ln(a / b))).alias("psi"))


def ratio_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stability index of every measure for the fiscal years 2010 and 2011 against those up to 2009."""
    rows = staged_current(spark, root, ["fiscal_year", *MEASURE_COLUMNS])
    period = F.when(F.col("fiscal_year") <= LAST_BASE_YEAR, "base").otherwise(F.col("fiscal_year").cast("string"))
    found = stability(rows.withColumn("period", period), MEASURE_COLUMNS, "period", "base", [str(y) for y in NEW_YEARS])
    return found.select("column", F.col("period").cast("int").alias("fiscal_year"), "rows", "missing_share", "psi")


RATIO_DRIFT_SQL = f"""
WITH {CURRENT_FILINGS_CTE},
long AS (SELECT * FROM (SELECT CASE WHEN fiscal_year <= 2009 THEN 0 ELSE fiscal_year END AS fiscal_year,
           {", ".join(MEASURE_COLUMNS)} FROM current) UNPIVOT INCLUDE NULLS (value FOR "column" IN ({", ".join(MEASURE_COLUMNS)}))),
e AS (SELECT "column", quantile_cont(value, [{", ".join(str(i / 10) for i in range(1, 10))}]) AS e FROM long WHERE fiscal_year = 0
      GROUP BY "column"),
placed AS (SELECT "column", fiscal_year, CASE WHEN value IS NULL THEN 10 ELSE len(list_filter(e, lambda x: x < value)) END AS bin
           FROM long JOIN e USING ("column")),
c AS (SELECT "column", fiscal_year, bin, count(*) AS n FROM placed GROUP BY ALL),
t AS (SELECT fiscal_year, count(*) AS rows FROM long WHERE "column" = 'k1' GROUP BY ALL),
grid AS (SELECT "column", y AS fiscal_year, bin FROM (SELECT DISTINCT "column" FROM e), (VALUES (2010), (2011)) v(y), range(11) r(bin)),
s AS (SELECT g."column", g.fiscal_year, g.bin, coalesce(t.rows, 0) AS rows, coalesce(n.n, 0) / t.rows AS share,
             greatest(coalesce(n.n, 0) / t.rows, 0.0001) AS a, greatest(coalesce(b.n, 0) / t0.rows, 0.0001) AS b
      FROM grid g LEFT JOIN t ON t.fiscal_year = g.fiscal_year LEFT JOIN t t0 ON t0.fiscal_year = 0
      LEFT JOIN c n ON n."column" = g."column" AND n.fiscal_year = g.fiscal_year AND n.bin = g.bin
      LEFT JOIN c b ON b."column" = g."column" AND b.fiscal_year = 0 AND b.bin = g.bin)
SELECT s."column", fiscal_year, rows, max(share) FILTER (bin = 10) AS missing_share,
       CASE WHEN any_value(e.e) IS NOT NULL THEN sum((a - b) * ln(a / b)) END AS psi
FROM s JOIN e USING ("column") GROUP BY ALL
"""
