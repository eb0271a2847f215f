"""Borrowers over time: firms that re-registered, and defaults after a rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.schema import FIRM_YEAR, FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR, RATINGS
from creditlens.sources.tables import Tables

HORIZONS = [1, 2, 3]


def linked_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Firms with the same registry number as one borrower, with its reporting history.

    White space in numbers doesn't matter; a firm without a number is a borrower of its own.
    """
    t = Tables(spark, root)
    number = F.regexp_replace("reg_no", r"\s", "")
    firms = t.firms.select("firm_id", F.when(number != "", number).alias("number"),
                           F.when(number != "", F.lit(None)).otherwise(F.col("firm_id")).alias("alone"))
    years = (t.ratio_filings.where(F.col("fiscal_year").between(FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR))
             .select(*FIRM_YEAR).distinct())
    reports = (firms.join(years, "firm_id", "left").groupBy("number", "alone", "fiscal_year")
               .agg(F.collect_set("firm_id").alias("ids")))
    return (reports.groupBy("number", "alone").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("firm_ids"),
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
        F.count("fiscal_year").alias("years"),
        F.count_if(F.col("fiscal_year").isNotNull() & (F.size("ids") > 1)).alias("overlap_years"))
        .select(F.get("firm_ids", F.lit(0)).alias("borrower_id"), "firm_ids", "first_year", "last_year", "years",
                "overlap_years"))


LINKED_BORROWERS_SQL = r"""
WITH f AS (SELECT firm_id, regexp_replace(reg_no, '\s', '', 'g') AS number FROM firms),
b AS (SELECT firm_id, min(firm_id) OVER (PARTITION BY number, CASE WHEN number = '' THEN firm_id END) AS borrower_id FROM f),
y AS (SELECT borrower_id, fiscal_year, count(DISTINCT firm_id) AS firms FROM b JOIN ratio_filings USING (firm_id)
      WHERE fiscal_year BETWEEN 2005 AND 2011 GROUP BY ALL),
h AS (SELECT borrower_id, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year, count(*) AS years,
             count(*) FILTER (firms > 1) AS overlap_years FROM y GROUP BY ALL)
SELECT borrower_id, list(firm_id ORDER BY firm_id) AS firm_ids, first_year, last_year, coalesce(years, 0) AS years,
       coalesce(overlap_years, 0) AS overlap_years
FROM b LEFT JOIN h USING (borrower_id) GROUP BY ALL
"""


def rating_default_study(spark: SparkSession, root: str) -> DataFrame:
    """Share of firm-years of each rating that default within one, two and three years of the review."""
    t = Tables(spark, root)
    reviews = (t.rating_reviews.where("rating IS NOT NULL").groupBy(*FIRM_YEAR)
               .agg(F.max_by(F.struct("rating", "reviewed_at"), F.struct("reviewed_at", "review_id")).alias("x"))
               .select(*FIRM_YEAR, "x.*"))
    next_default = (reviews.join(t.default_events.select("firm_id", "defaulted_at"), "firm_id")
                    .where("defaulted_at > reviewed_at").groupBy(*FIRM_YEAR).agg(F.min("defaulted_at").alias("defaulted_at")))
    micros = F.unix_micros("defaulted_at") - F.unix_micros("reviewed_at")
    year = 365 * 86_400_000_000
    counts = (reviews.join(next_default, FIRM_YEAR, "left").groupBy("rating").agg(
        F.count("*").alias("n"), F.array(*[F.count_if(micros <= h * year) for h in HORIZONS]).alias("within")))
    grid = spark.createDataFrame([(r, h) for r in RATINGS for h in HORIZONS], "rating int, horizon int")
    n, defaulted = F.coalesce("n", F.lit(0)).cast("long"), F.coalesce(F.get("within", F.col("horizon") - 1), F.lit(0)).cast("long")
    return grid.join(counts, "rating", "left").select(
        "rating", "horizon", n.alias("firm_years"), defaulted.alias("defaulted"),
        F.when(n > 0, defaulted / n).alias("default_rate"))


RATING_DEFAULT_STUDY_SQL = """
WITH r AS (SELECT * FROM rating_reviews WHERE rating IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY firm_id, fiscal_year ORDER BY reviewed_at DESC, review_id DESC) = 1),
g AS (SELECT CAST(x AS INT) AS rating, CAST(h AS INT) AS horizon FROM range(1, 5) a(x), range(1, 4) b(h)),
d AS (SELECT g.rating, horizon, r.firm_id, EXISTS (SELECT 1 FROM default_events e WHERE e.firm_id = r.firm_id
        AND e.defaulted_at > r.reviewed_at AND e.defaulted_at <= r.reviewed_at + to_hours(horizon * 365 * 24)) AS hit
      FROM g LEFT JOIN r ON r.rating = g.rating)
SELECT rating, horizon, count(firm_id) AS firm_years, count(firm_id) FILTER (hit) AS defaulted,
       count(firm_id) FILTER (hit) / nullif(count(firm_id), 0) AS default_rate
FROM d GROUP BY rating, horizon
"""
