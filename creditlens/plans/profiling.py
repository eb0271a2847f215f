"""Profiles of the delivered and current filings: shape, missing values, distinct
counts, moments, quantiles, histograms, box plots and group summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import prepare, profile
from creditlens.operators.curation import complete_rows, latest_ratings
from creditlens.operators.quantiles import long_quantiles, melt
from creditlens.plans.common import (COMPLETE_CTE, CURRENT_FILINGS_CTE, LATEST_RATINGS_CTE,
                                     current, labelled, sql_is_nan, staged_current)
from creditlens.schema import K_COLUMNS, MEASURE_COLUMNS, RATINGS
from creditlens.session import cut_lineage
from creditlens.sources.tables import Tables

# ---------------------------------------------------------------- SQL helpers


def _cols_values(columns: list[str]) -> str:
    rows = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(columns))
    return f'cols AS (SELECT * FROM (VALUES {rows}) t("column", pos))'


def _long_cte(columns: list[str], source: str = "current", keys: str = "") -> str:
    on = ", ".join(columns)
    keep = f"{keys}, " if keys else ""
    return (f'long AS (UNPIVOT (SELECT {keep}{on} FROM {source}) ON {on} '
            f'INTO NAME "column" VALUE value)')


# ---------------------------------------------------------------- delivered table


def table_info(spark: SparkSession, root: str) -> DataFrame:
    """Each column of ratio_filings: position, type, present values, row count."""
    return profile.table_info(Tables(spark, root).ratio_filings)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing (NULL or NaN) values per column of ratio_filings and in total."""
    return profile.null_counts(Tables(spark, root).ratio_filings)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every column, flagging low-cardinality ones."""
    counts = profile.approx_distinct_counts(Tables(spark, root).ratio_filings)
    return counts.withColumn("low_cardinality", F.col("approx_distinct") <= 10)


def ratio_feature_list(spark: SparkSession, root: str) -> DataFrame:
    """Numeric k<digits> columns of ratio_filings with their numbered report names."""
    return prepare.ratio_features(Tables(spark, root).ratio_filings)


# ---------------------------------------------------------------- current filings


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Measures that hold at most one value (NULL counted as a value)."""
    return prepare.constant_columns(current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS)


CONSTANT_COLUMNS_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(MEASURE_COLUMNS)}
SELECT "column", d AS distinct_values, d <= 1 AS constant FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS d FROM current" for c in MEASURE_COLUMNS)})"""


def high_cardinality_columns(spark: SparkSession, root: str) -> DataFrame:
    """Measures with more than ten distinct non-NULL values."""
    return prepare.high_cardinality(current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS)


HIGH_CARDINALITY_COLUMNS_SQL = f"""WITH {CURRENT_FILINGS_CTE}
SELECT "column", d AS distinct_values, d > 10 AS kept FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS d FROM current" for c in MEASURE_COLUMNS)})"""


def top_variance_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve ratios with the largest raw sample variance."""
    return prepare.top_variance(current(spark, root, K_COLUMNS), K_COLUMNS, 12)


TOP_VARIANCE_FEATURES_SQL = f"""WITH {CURRENT_FILINGS_CTE}, v AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {i + 1} AS kn, var_samp({c}) AS variance FROM current" for i, c in enumerate(K_COLUMNS))})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY variance DESC NULLS LAST, kn) AS INT) AS rank,
  "column", variance FROM v) WHERE rank <= 12"""


def complete_case_count(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years that survive listwise deletion on k1..k20."""
    return prepare.complete_case_summary(current(spark, root, K_COLUMNS), K_COLUMNS, 10)


COMPLETE_CASE_COUNT_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {COMPLETE_CTE}
SELECT b AS rows_before, a AS rows_after, b - a AS rows_lost, (b - a) / b AS share_lost, a >= 10 AS enough
FROM (SELECT (SELECT count(*) FROM current) AS b, (SELECT count(*) FROM complete) AS a)"""


def median_imputation(spark: SparkSession, root: str) -> DataFrame:
    """The median that fills each missing ratio cell."""
    return prepare.median_fill_cells(
        staged_current(spark, root, ["firm_id", "fiscal_year", *K_COLUMNS]), K_COLUMNS,
        ["firm_id", "fiscal_year"])


MEDIAN_IMPUTATION_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(K_COLUMNS)},
med AS (SELECT "column", quantile_cont(value, 0.5) AS m FROM long GROUP BY 1),
miss AS (UNPIVOT (SELECT firm_id, fiscal_year, {", ".join(f"{c} IS NULL AS {c}" for c in K_COLUMNS)} FROM current)
         ON {", ".join(K_COLUMNS)} INTO NAME "column" VALUE missing)
SELECT firm_id, fiscal_year, "column", m AS value FROM miss JOIN med USING ("column") WHERE missing"""


def quantile_trim(spark: SparkSession, root: str) -> DataFrame:
    """99th-percentile cut of every measure with the counts it keeps and removes."""
    return prepare.quantile_trim_counts(staged_current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS, 0.99)


QUANTILE_TRIM_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(MEASURE_COLUMNS)},
t AS (SELECT "column", quantile_cont(value, 0.99) AS threshold FROM long GROUP BY 1)
SELECT "column", threshold, count(*) FILTER (WHERE value <= threshold) AS kept,
       count(*) FILTER (WHERE value > threshold) AS removed
FROM long JOIN t USING ("column") GROUP BY "column", threshold"""


def hampel_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Median +- 6.4 MAD screen of every measure."""
    return prepare.hampel_bounds(staged_current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS, 6.4)


HAMPEL_BOUNDS_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(MEASURE_COLUMNS)},
m AS (SELECT "column", quantile_cont(value, 0.5) AS median FROM long GROUP BY 1),
d AS (SELECT "column", median, quantile_cont(abs(value - median), 0.5) AS mad
      FROM long JOIN m USING ("column") GROUP BY 1, 2),
b AS (SELECT *, median - 6.4 * mad AS lower, median + 6.4 * mad AS upper FROM d)
SELECT "column", median, mad, lower, upper,
       count(*) FILTER (WHERE value BETWEEN lower AND upper) AS kept,
       count(*) FILTER (WHERE NOT value BETWEEN lower AND upper) AS removed,
       count(*) FILTER (WHERE NOT value BETWEEN lower AND upper) / count(*) AS removed_share
FROM long JOIN b USING ("column") GROUP BY ALL"""


def ratio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spread and interpolated quantiles of every measure."""
    return profile.profile(staged_current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS).drop("position")


RATIO_PROFILE_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(MEASURE_COLUMNS)}, {_cols_values(MEASURE_COLUMNS)}
SELECT c."column", count(value) AS count, min(value) AS min, max(value) AS max, max(value) - min(value) AS range,
  avg(value) AS mean, var_samp(value) AS variance, stddev_samp(value) AS std,
  quantile_cont(value, 0.01) AS q01, quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.25) AS q25,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.95) AS q95,
  quantile_cont(value, 0.99) AS q99, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM cols c LEFT JOIN long l USING ("column") GROUP BY c."column\""""


LOWER_PROBS = [0.01, 0.05, 0.95, 0.99]


def lower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Tail quantiles as observed values (lower order statistic)."""
    return profile.lower_quantiles(staged_current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS, LOWER_PROBS)


LOWER_QUANTILES_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(MEASURE_COLUMNS)}, {_cols_values(MEASURE_COLUMNS)},
probs AS (SELECT CAST(unnest([{", ".join(map(str, LOWER_PROBS))}]) AS DOUBLE) AS prob),
r AS (SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS pos,
             count(*) OVER (PARTITION BY "column") AS n FROM long)
SELECT c."column", p.prob, r.value FROM cols c CROSS JOIN probs p
LEFT JOIN r ON r."column" = c."column" AND r.pos = CAST(floor((r.n - 1) * p.prob) AS BIGINT)"""


def shape_stats(spark: SparkSession, root: str) -> DataFrame:
    """Skewness, excess kurtosis and symmetry verdict of every measure."""
    return profile.shape_stats(current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS)


SHAPE_STATS_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(MEASURE_COLUMNS)}, {_cols_values(MEASURE_COLUMNS)},
s AS (SELECT c."column", count(value) AS n, var_pop(value) AS m2, skewness(value) AS g, kurtosis(value) AS k
      FROM cols c LEFT JOIN long l USING ("column") GROUP BY 1),
t AS (SELECT "column", n,
        CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0 ELSE g END AS skewness,
        CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0 ELSE k END AS kurtosis FROM s)
SELECT *, CASE WHEN skewness IS NULL THEN NULL WHEN abs(skewness) < 0.2 THEN 'symmetric'
               WHEN skewness >= 0.2 THEN 'right' ELSE 'left' END AS shape FROM t"""


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every measure."""
    return profile.box_stats(staged_current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS).drop("rows")


BOX_STATS_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {_long_cte(MEASURE_COLUMNS)},
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT "column", q1, median, q3, min(value) FILTER (WHERE value >= flo) AS whisker_lo,
  max(value) FILTER (WHERE value <= fhi) AS whisker_hi, count(*) FILTER (WHERE value < flo) AS outliers_lo,
  count(*) FILTER (WHERE value > fhi) AS outliers_hi
FROM long JOIN f USING ("column") GROUP BY "column", q1, median, q3"""


def approx_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch percentiles of every measure (rank error at most n / 10000)."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    return profile.approx_quantiles(current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS, probs, 10000)


# ---------------------------------------------------------------- histograms


def _histogram_sql(columns: list[str], bins: str, source: str = "current", keys: str = "",
                   with_bins: bool = False) -> str:
    """Equal-width histogram stated as a range join of values onto bin edges."""
    gk = f"{keys}, " if keys else ""
    return f"""{_long_cte(columns, source, keys)},
s AS (SELECT {gk}"column", min(value) AS mn, max(value) AS mx, count(*) AS n FROM long GROUP BY ALL),
b AS (SELECT {gk}"column", CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0, {bins} AS bins FROM s),
g AS (SELECT {gk}"column", bins, bin, lo0 + (bin - 1) * ((hi0 - lo0) / bins) AS lo,
             CASE WHEN bin = bins THEN hi0 ELSE lo0 + bin * ((hi0 - lo0) / bins) END AS hi
      FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM b))
SELECT {"".join(f"g.{k.strip()}, " for k in keys.split(",") if k.strip())}g."column", {"g.bins, " if with_bins else ""}g.bin, g.lo, g.hi, count(l.value) AS count
FROM g LEFT JOIN long l ON {" AND ".join([f"l.{k.strip()} = g.{k.strip()}" for k in keys.split(",") if k.strip()] + ['l."column" = g."column"'])}
  AND l.value >= g.lo AND (l.value < g.hi OR (g.bin = g.bins AND l.value <= g.hi))
GROUP BY ALL"""


def ratio_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histograms of every measure."""
    return profile.histograms(current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS, 20).drop("bins")


RATIO_HISTOGRAMS_SQL = f"WITH {CURRENT_FILINGS_CTE}, {_histogram_sql(MEASURE_COLUMNS, '20')}"


def ratio_histograms_auto(spark: SparkSession, root: str) -> DataFrame:
    """Histograms with Sturges' bin count per measure."""
    return profile.histograms(current(spark, root, MEASURE_COLUMNS), MEASURE_COLUMNS,
                              bins_from_n=profile.sturges_bins)


RATIO_HISTOGRAMS_AUTO_SQL = (f"WITH {CURRENT_FILINGS_CTE}, "
                             + _histogram_sql(MEASURE_COLUMNS, "greatest(length(bin(n)), 1)",
                                              with_bins=True))

BY_RATING_COLUMNS = ["k1", "k3", "k19"]


def histograms_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per analyst rating, twenty-bin histograms of k1, k3 and k19 over the class's range."""
    rows = cut_lineage(labelled(spark, root, complete=False, columns=BY_RATING_COLUMNS)
                       .select("rating", *BY_RATING_COLUMNS))
    return profile.histograms(rows, BY_RATING_COLUMNS, 20, keys=["rating"]).drop("bins")


HISTOGRAMS_BY_RATING_SQL = (f"WITH {CURRENT_FILINGS_CTE}, {LATEST_RATINGS_CTE}, "
                            "lab AS (SELECT c.*, l.rating FROM current c JOIN latest l USING (firm_id, fiscal_year)), "
                            + _histogram_sql(BY_RATING_COLUMNS, "20", "lab", "rating"))


# ---------------------------------------------------------------- ratings and sectors


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years per analyst rating 1..4 and their share."""
    lab = latest_ratings(Tables(spark, root).analyst_ratings)
    counts = lab.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    domain = spark.createDataFrame([(r,) for r in RATINGS], "rating int")
    # Four result rows: an unpartitioned window over aggregated rows only.
    from pyspark.sql import Window
    total = F.sum("count").over(Window.partitionBy())
    return (domain.join(counts, "rating", "left")
            .select("rating", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .withColumn("share", F.coalesce(F.try_divide(F.col("count").cast("double"), total), F.lit(0.0))))


RATING_DISTRIBUTION_SQL = f"""WITH {LATEST_RATINGS_CTE}, d AS (SELECT unnest([1, 2, 3, 4]) AS rating),
c AS (SELECT rating, count(*) AS count FROM latest GROUP BY 1)
SELECT d.rating, coalesce(c.count, 0) AS count,
  coalesce(coalesce(c.count, 0) / nullif(sum(coalesce(c.count, 0)) OVER (), 0), 0) AS share
FROM d LEFT JOIN c USING (rating)"""


def rating_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and median of every measure per analyst rating."""
    rows = cut_lineage(labelled(spark, root, complete=False, columns=MEASURE_COLUMNS)
                       .select("rating", *MEASURE_COLUMNS))
    long = melt(rows, MEASURE_COLUMNS, ["rating"])
    stats = long.groupBy("rating", "column").agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    med = long_quantiles(rows, MEASURE_COLUMNS, [0.5], ["rating"]).select(
        "rating", "column", F.col("value").alias("median"))
    return stats.join(med, ["rating", "column"], "left").select(
        "rating", "column", F.col("n").cast("bigint"), "mean", "median")


RATING_FEATURE_MEANS_SQL = f"""WITH {CURRENT_FILINGS_CTE}, {LATEST_RATINGS_CTE},
lab AS (SELECT c.*, l.rating FROM current c JOIN latest l USING (firm_id, fiscal_year)),
ratings AS (SELECT DISTINCT rating FROM lab), {_cols_values(MEASURE_COLUMNS)},
{_long_cte(MEASURE_COLUMNS, "lab", "rating")}
SELECT r.rating, c."column", count(l.value) AS n, avg(l.value) AS mean, quantile_cont(l.value, 0.5) AS median
FROM ratings r CROSS JOIN cols c LEFT JOIN long l ON l.rating = r.rating AND l."column" = c."column"
GROUP BY ALL"""


def _sector_of_filing(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Current filings with the effective sector: own sector_id, else the firm's."""
    t = Tables(spark, root)
    firms = t.firms.select("firm_id", F.col("sector_id").alias("_firm_sector"))
    rows = current(spark, root, ["sector_id", *columns]).join(firms, "firm_id", "left")
    return rows.withColumn("_sector", F.coalesce("sector_id", "_firm_sector"))


def employment_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Headcount per industry section and its share of all headcount."""
    # sectors is a fixed 34-row reference table, so broadcasting it is safe.
    sectors = F.broadcast(Tables(spark, root).sectors)
    rows = _sector_of_filing(spark, root, ["empl_num"])
    sec = sectors.select(F.col("sector_id").alias("_sector"),
                         F.coalesce("parent_id", "sector_id").alias("section_id"))
    codes = sectors.select(F.col("sector_id").alias("section_id"), F.col("sector_code").alias("section_code"))
    head = F.when(F.col("empl_num") >= 0, F.col("empl_num"))
    per = (rows.join(sec, "_sector", "left").groupBy("section_id")
           .agg(F.count(F.lit(1)).alias("filings"), F.coalesce(F.sum(head), F.lit(0.0)).alias("employees")))
    from pyspark.sql import Window
    total = F.sum("employees").over(Window.partitionBy())
    return (per.join(codes, "section_id", "left")
            .select(F.col("section_id").cast("int"), "section_code", F.col("filings").cast("bigint"),
                    "employees", F.try_divide(F.col("employees"), total).alias("share")))


EMPLOYMENT_BY_SECTOR_SQL = f"""WITH {CURRENT_FILINGS_CTE},
s AS (SELECT c.*, coalesce(c.sector_id, f.sector_id) AS sid FROM current c LEFT JOIN firms f USING (firm_id)),
t AS (SELECT s.*, coalesce(x.parent_id, x.sector_id) AS section_id FROM s LEFT JOIN sectors x ON x.sector_id = s.sid),
g AS (SELECT section_id, count(*) AS filings, coalesce(sum(CASE WHEN empl_num >= 0 THEN empl_num END), 0) AS employees
      FROM t GROUP BY 1)
SELECT g.section_id, y.sector_code AS section_code, filings, employees, employees / sum(employees) OVER () AS share
FROM g LEFT JOIN sectors y ON y.sector_id = g.section_id"""

MEDIAN_COLUMNS = ["k1", "k8", "k15", "k19"]


def sector_ratio_medians(spark: SparkSession, root: str) -> DataFrame:
    """Filings and medians of k1, k8, k15 and k19 per non-financial sector."""
    sectors = F.broadcast(Tables(spark, root).sectors.select(
        F.col("sector_id").alias("_sector"), F.col("sector_id").alias("sid"), "sector_code", "is_financial"))
    rows = (_sector_of_filing(spark, root, MEDIAN_COLUMNS).join(sectors, "_sector", "left")
            .where(~F.coalesce(F.col("is_financial"), F.lit(False)))
            .select(F.col("sid").alias("_sid"), "sector_code", *MEDIAN_COLUMNS))
    rows = cut_lineage(rows)
    counts = rows.groupBy("_sid").agg(F.count(F.lit(1)).alias("filings"), F.first("sector_code").alias("sector_code"))
    med = long_quantiles(rows, MEDIAN_COLUMNS, [0.5], ["_sid"])
    wide = med.groupBy("_sid").agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"{c}_median")
                                     for c in MEDIAN_COLUMNS])
    # The unknown sector is a NULL key: join null-safely.
    wide = wide.withColumnRenamed("_sid", "_wsid")
    return (counts.join(wide, counts._sid.eqNullSafe(wide._wsid), "left")
            .select(F.col("_sid").cast("int").alias("sector_id"), "sector_code",
                    F.col("filings").cast("bigint"), *[f"{c}_median" for c in MEDIAN_COLUMNS]))


SECTOR_RATIO_MEDIANS_SQL = f"""WITH {CURRENT_FILINGS_CTE},
s AS (SELECT c.*, coalesce(c.sector_id, f.sector_id) AS sid0 FROM current c LEFT JOIN firms f USING (firm_id)),
t AS (SELECT s.*, x.sector_id AS sid, x.sector_code, x.is_financial FROM s LEFT JOIN sectors x ON x.sector_id = s.sid0)
SELECT sid AS sector_id, any_value(sector_code) AS sector_code, count(*) AS filings,
  {", ".join(f"quantile_cont({c}, 0.5) AS {c}_median" for c in MEDIAN_COLUMNS)}
FROM t WHERE NOT coalesce(is_financial, false) GROUP BY sid"""
