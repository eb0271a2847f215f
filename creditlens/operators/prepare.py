"""Feature selection and cleaning: which ratio columns feed the models, and how
missing values and outliers are handled."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditlens.operators.profile import distinct_counts
from creditlens.operators.quantiles import exact_median, long_quantiles, melt
from creditlens.session import broadcast_if_small, cut_lineage
from creditlens.schema import k_number

RATIO_NAME = re.compile(r"^k[0-9]+$", re.IGNORECASE)


def ratio_features(df: DataFrame) -> DataFrame:
    """Numeric columns named k<digits> (any case), numbered K1_n, K2_n, ... in table order."""
    chosen = [f.name for f in df.schema.fields
              if isinstance(f.dataType, NumericType) and RATIO_NAME.match(f.name)]
    rows = [(c, i + 1, f"K{i + 1}_n") for i, c in enumerate(chosen)]
    return df.sparkSession.createDataFrame(rows, "column string, position int, new_name string")


def rename_features(df: DataFrame, columns: list[str], pattern: str = "K{i}_n") -> DataFrame:
    """Rename `columns` to numbered names, counting from 1."""
    return df.withColumnsRenamed({c: pattern.format(i=i + 1) for i, c in enumerate(columns)})


def constant_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns holding at most one value, NULL counted as a value when present."""
    counts = distinct_counts(df, columns, null_is_value=True)
    return counts.select("column", "distinct_values", (F.col("distinct_values") <= 1).alias("constant"))


def high_cardinality(df: DataFrame, columns: list[str], above: int = 10) -> DataFrame:
    """Columns with more than `above` distinct non-NULL values."""
    counts = distinct_counts(df, columns, null_is_value=False)
    return counts.select("column", "distinct_values", (F.col("distinct_values") > above).alias("kept"))


def top_variance(df: DataFrame, columns: list[str], k: int = 12) -> DataFrame:
    """The k columns with the largest sample variance; ties go to the lower k number."""
    row = df.agg(*[F.var_samp(c).alias(c) for c in columns])
    long = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(k_number(c)).alias("_kn"),
                 F.col(c).alias("variance")) for c in columns])))
    # Unpartitioned window over p aggregated rows only.
    w = Window.orderBy(F.col("variance").desc_nulls_last(), "_kn")
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "column", "variance"))


def complete_case_summary(df: DataFrame, columns: list[str], min_rows: int = 10) -> DataFrame:
    """Rows before and after listwise deletion on `columns`, and whether enough remain."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    row = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(complete).alias("rows_after"))
    return row.select(
        F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_lost"),
        F.try_divide((F.col("rows_before") - F.col("rows_after")).cast("double"),
                     F.col("rows_before")).alias("share_lost"),
        (F.col("rows_after") >= min_rows).alias("enough"))


def require_rows(df: DataFrame, min_rows: int = 10) -> int:
    """Stop a modelling job when fewer than `min_rows` complete rows remain."""
    n = df.count()
    if n < min_rows:
        raise ValueError(f"only {n} complete rows; at least {min_rows} are needed")
    return n


def median_fill_cells(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """One row per missing cell with the column median that fills it."""
    medians = cut_lineage(long_quantiles(df, columns, [0.5]).select("column", F.col("value").alias("median")))
    missing = melt(df, columns, keys).where(F.col("value").isNull())
    return missing.join(broadcast_if_small(medians), "column").select(*keys, "column", F.col("median").alias("value"))


def impute(df: DataFrame, columns: list[str], how: str = "median") -> DataFrame:
    """Fill NULLs with the column median, mean or 0; fitted values become literals."""
    if how == "zero":
        return df.fillna(0.0, subset=columns)
    if how == "mean":
        means = df.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    else:
        rows = long_quantiles(df, columns, [0.5]).collect()
        means = {r["column"]: r["value"] for r in rows}
    fill = {c: float(v) for c, v in means.items() if v is not None}
    return df.fillna(fill)


def quantile_trim_counts(df: DataFrame, columns: list[str], upper: float = 0.99) -> DataFrame:
    """Per column: the interpolated upper quantile and counts kept (<=) and removed (>)."""
    thr = cut_lineage(long_quantiles(df, columns, [upper]).select("column", F.col("value").alias("threshold")))
    long = melt(df, columns).where(F.col("value").isNotNull())
    x = F.col("value")
    counts = long.join(broadcast_if_small(thr), "column").groupBy("column").agg(
        F.count_if(x <= F.col("threshold")).alias("kept"),
        F.count_if(x > F.col("threshold")).alias("removed"))
    return thr.join(counts, "column").select(
        "column", "threshold", F.col("kept").cast("bigint"), F.col("removed").cast("bigint"))


def _fitted(frame: DataFrame, name: str) -> dict[str, float | None]:
    """Per-column values of a `column, value` frame (one row per column)."""
    return {r["column"]: r["value"] for r in frame.select("column", "value").collect()}


def _per_column(values: dict[str, float | None]):
    """A literal map column -> fitted value, looked up by the `column` of each row."""
    pairs = [x for c, v in values.items() if v is not None for x in (F.lit(c), F.lit(float(v)))]
    return F.create_map(*pairs)[F.col("column")] if pairs else F.lit(None).cast("double")


def hampel_bounds(df: DataFrame, columns: list[str], factor: float = 6.4) -> DataFrame:
    """Median +- factor * MAD per column (MAD unscaled), with kept and removed counts.

    The medians and then the MADs are fitted (one value per column) and enter
    the next pass as constants, so each pass is one scan of `df`.
    """
    long = melt(df, columns).where(F.col("value").isNotNull())
    med = _fitted(exact_median(long, "value", ["column"]), "median")
    m = _per_column(med)
    dev = long.select("column", F.abs(F.col("value") - m).alias("dev"))
    mad = _fitted(exact_median(dev, "dev", ["column"]), "mad")
    d = _per_column(mad)
    lower, upper = m - F.lit(factor) * d, m + F.lit(factor) * d
    x = F.col("value")
    inside = x.between(lower, upper)
    counts = long.groupBy("column").agg(F.count_if(inside).alias("kept"), F.count_if(~inside).alias("removed"))
    return counts.select(
        "column", m.alias("median"), d.alias("mad"), lower.alias("lower"), upper.alias("upper"),
        F.col("kept").cast("bigint"), F.col("removed").cast("bigint"),
        (F.col("removed") / (F.col("kept") + F.col("removed"))).alias("removed_share"))


def hampel_filter(df: DataFrame, column: str, factor: float = 6.4) -> DataFrame:
    """Rows whose `column` lies within median +- factor * MAD; NULL rows drop out."""
    bounds = hampel_bounds(df, [column], factor).first()
    return df.where(F.col(column).between(float(bounds["lower"]), float(bounds["upper"])))
