"""Column profiles: shape of a table, missing values, moments, quantiles, histograms.

Results are long tables, one row per column (and bin or probability), so their
shape does not depend on how many columns are profiled.  Per-column aggregates
are computed in one `agg` over the wide rows and turned long with `inline`;
quantiles go through the exact, bounded-memory operator in `quantiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from creditlens.operators.quantiles import long_quantiles, melt
from creditlens.session import broadcast_if_small, cut_lineage


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def present(df: DataFrame, column: str) -> Column:
    """True where the value is neither NULL nor NaN."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) if _is_floating(df, column) else c.isNotNull()


def table_info(df: DataFrame) -> DataFrame:
    """Each column's name, 1-based position, Spark type, present-value count and row count."""
    aggs = [F.count_if(present(df, c)).alias(f"non_null__{c}") for c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    cells = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"`non_null__{f.name}`").cast("bigint").alias("non_null"),
                      F.col("_rows").cast("bigint").alias("total_rows"))
             for i, f in enumerate(df.schema.fields)]
    return row.select(F.inline(F.array(*cells)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) values per column and a TOTAL row over all cells."""
    columns = df.columns
    aggs = [F.count_if(~present(df, c)).alias(f"missing__{c}") for c in columns]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    total = sum((F.col(f"`missing__{c}`") for c in columns), F.lit(0))
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"`missing__{c}`").alias("missing"),
                      F.col("_rows").alias("_den")) for c in columns]
    cells.append(F.struct(F.lit("TOTAL").alias("column"), total.alias("missing"),
                          (F.col("_rows") * len(columns)).alias("_den")))
    return row.select(F.inline(F.array(*cells))).select(
        "column", F.col("missing").cast("bigint"),
        F.try_divide(F.col("missing").cast("double"), F.col("_den")).alias("share"),
        (F.col("missing") > 0).alias("has_missing"))


def distinct_counts(df: DataFrame, columns: list[str], null_is_value: bool) -> DataFrame:
    """Exact number of distinct values per column; NULL counts as one value if asked.

    Only (column, value) pairs are shuffled, after each task has dropped its repeats.
    """
    kind = "double" if all(_is_floating(df, c) for c in columns) else "string"
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value")) for c in columns])
    values = df.select(F.inline(pairs)).distinct()
    per = values.groupBy("column").agg(F.count("*" if null_is_value else "value").alias("n"))
    grid = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return F.broadcast(grid).join(per, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).cast("bigint").alias("distinct_values"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of present (non-NULL, non-NaN) values per column.

    Each row emits one (column, 64-bit hash of the value) pair per column, and one
    sketch per column is kept by an aggregate grouped by column name.  A sketch's
    registers are aggregation buffer fields (about 2,700 words at rsd 0.01), so one
    sketch per column in a single wide aggregate would generate code for tens of
    thousands of fields.  Equal values hash equally and distinct ones collide with
    negligible probability, so the estimate is of the same distinct count.
    """
    columns = df.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.when(present(df, c), F.xxhash64(F.col(c))).alias("h")) for c in columns])
    per = (df.select(F.inline(pairs)).groupBy("column")
           .agg(F.approx_count_distinct("h", rsd).alias("approx_distinct")))
    grid = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return F.broadcast(grid).join(per, "column", "left").select(
        "column", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles per column: rank error at most n / accuracy."""
    aggs = [F.percentile_approx(F.col(c), probs, accuracy).alias(f"q__{c}") for c in columns]
    row = df.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("prob"),
                      F.col(f"`q__{c}`")[i].cast("double").alias("value"))
             for c in columns for i, q in enumerate(probs)]
    return row.select(F.inline(F.array(*cells)))


def _per_column_agg(df: DataFrame, columns: list[str], aggs: list[Column]) -> DataFrame:
    """`aggs` of `value` per column of the melted rows, with the column's 1-based position.

    One small aggregate grouped by column name (partial on the map side, one
    group per column) instead of one wide aggregate with an expression per
    column and statistic: the wide form's generated code grows past what the
    JIT compiles, and runs several times slower.
    """
    positions = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i + 1))])
    per = melt(df, columns).groupBy("column").agg(*aggs)
    # Columns with no rows at all still get their row (with NULL statistics).
    grid = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return F.broadcast(grid).join(per, "column", "left").withColumn("position", positions[F.col("column")])


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, min, max, range, mean, sample variance and std per column (NULLs skipped)."""
    x = F.col("value")
    out = _per_column_agg(df, columns, [
        F.count(x).alias("count"), F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean"),
        F.var_samp(x).alias("variance"), F.stddev_samp(x).alias("std")])
    return out.select("column", "position", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      "min", "max", "mean", "variance", "std", (F.col("max") - F.col("min")).alias("range"))


PROFILE_PROBS = {"q01": 0.01, "q05": 0.05, "q25": 0.25, "median": 0.5,
                 "q75": 0.75, "q95": 0.95, "q99": 0.99}


def wide_quantiles(df: DataFrame, columns: list[str], named_probs: dict[str, float],
                   keys: list[str] | None = None, method: str = "linear") -> DataFrame:
    """Exact quantiles as one row per (keys, column), one output column per name."""
    keys = list(keys or [])
    long = long_quantiles(df, columns, list(named_probs.values()), keys, method)
    pick = [F.max(F.when(F.col("prob") == F.lit(float(q)), F.col("value"))).alias(name)
            for name, q in named_probs.items()]
    return long.groupBy(*keys, "column").agg(*pick)


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Descriptive profile per column: moments plus interpolated quantiles and IQR."""
    base = moments(df, columns)
    qs = wide_quantiles(df, columns, PROFILE_PROBS)
    out = base.join(qs, "column", "left")
    return out.select("position", "column", "count", "min", "max", "range", "mean", "variance",
                      "std", *PROFILE_PROBS.keys(), (F.col("q75") - F.col("q25")).alias("iqr"))


def lower_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Order statistic at 0-based position floor((n - 1) * prob) per column and prob."""
    found = long_quantiles(df, columns, probs, method="lower").select("column", "prob", "value")
    grid = df.sparkSession.createDataFrame(
        [(c, float(q)) for c in columns for q in probs], "column string, prob double")
    return grid.join(found, ["column", "prob"], "left")


def shape_stats(df: DataFrame, columns: list[str], symmetric_below: float = 0.2) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per column, with a symmetry verdict."""
    x = F.col("value")
    raw = _per_column_agg(df, columns, [
        F.count(x).alias("n"), F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"),
        F.var_pop(x).alias("m2")]).withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    n = F.col("n").cast("double")
    const = F.col("m2") == 0
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double")).when(const, F.lit(0.0))
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(F.col("n") < 4, F.lit(None).cast("double")).when(const, F.lit(0.0))
            .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    out = raw.select("column", "n", skew.alias("skewness"), kurt.alias("kurtosis"))
    shape = (F.when(F.col("skewness").isNull(), F.lit(None).cast("string"))
             .when(F.abs("skewness") < symmetric_below, "symmetric")
             .when(F.col("skewness") >= symmetric_below, "right").otherwise("left"))
    return out.withColumn("shape", shape)


def histogram_long(long: DataFrame, keys: list[str], bins=20, bins_from_n=None) -> DataFrame:
    """Equal-width, left-closed bins over each group's own [min, max]; the last bin holds max.

    `long` has `keys..., value`.  `bins` is fixed, or `bins_from_n(n_column)` gives a
    Column per group.  Empty bins are kept with count 0.
    """
    values = long.where(F.col("value").isNotNull())
    stats = values.groupBy(*keys).agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                                      F.count("value").alias("_n"))
    const = F.col("_min") == F.col("_max")
    nb = bins_from_n(F.col("_n")) if bins_from_n else F.lit(int(bins))
    bounds = cut_lineage(stats.select(
        *keys,
        F.when(const, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(const, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        F.greatest(nb.cast("int"), F.lit(1)).alias("bins")))
    width = (F.col("_hi") - F.col("_lo")) / F.col("bins")
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("_lo")) / width).cast("int") + 1,
                               F.lit(1)), F.col("bins"))
    # Settle values that rounding put next to their bin, using the edges as reported.
    edge_lo = F.col("_lo") + (F.col("_b0") - 1) * width
    edge_hi = F.col("_lo") + F.col("_b0") * width
    bin_of = (F.when((F.col("value") < edge_lo) & (F.col("_b0") > 1), F.col("_b0") - 1)
              .when((F.col("value") >= edge_hi) & (F.col("_b0") < F.col("bins")), F.col("_b0") + 1)
              .otherwise(F.col("_b0")))
    binned = (values.join(broadcast_if_small(bounds), keys).withColumn("_b0", guess)
              .select(*keys, bin_of.alias("bin")))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    domain = bounds.select(*keys, "bins", "_lo", "_hi",
                           F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.col("bins")
    return (domain.join(counts, [*keys, "bin"], "left")
            .select(*keys, "bins", "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
                    F.when(F.col("bin") == F.col("bins"), F.col("_hi"))
                    .otherwise(F.col("_lo") + F.col("bin") * w).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def histograms(df: DataFrame, columns: list[str], bins=20, keys: list[str] | None = None,
               bins_from_n=None) -> DataFrame:
    """Histogram of every column (per group of `keys`), as `keys..., column, bins, bin, lo, hi, count`."""
    keys = list(keys or [])
    return histogram_long(melt(df, columns, keys), keys + ["column"], bins, bins_from_n)


def sturges_bins(n: Column) -> Column:
    """Number of binary digits of n (1 + floor(log2 n)), exact on integers; at least 1."""
    return F.greatest(F.length(F.bin(n.cast("long"))), F.lit(1))


def box_stats(df: DataFrame, columns: list[str], whisker: float = 1.5, keys: list[str] | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the 1.5 IQR fences) and outlier counts.

    One row per column, or per group of `keys` (without NULLs) and column.
    """
    group = [*(keys or []), "column"]
    qs = wide_quantiles(df, columns, {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    iqr = F.col("q3") - F.col("q1")
    fences = cut_lineage(qs.select(*group, "q1", "median", "q3",
                                   (F.col("q1") - whisker * iqr).alias("_flo"),
                                   (F.col("q3") + whisker * iqr).alias("_fhi")))
    long = melt(df, columns, keys).where(F.col("value").isNotNull())
    x = F.col("value")
    agg = long.join(broadcast_if_small(fences), group).groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.min(F.when(x >= F.col("_flo"), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.col("_fhi"), x)).alias("whisker_hi"),
        F.count_if(x < F.col("_flo")).alias("outliers_lo"),
        F.count_if(x > F.col("_fhi")).alias("outliers_hi"))
    return fences.join(agg, group).select(
        *group, "rows", "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.col("outliers_lo").cast("bigint"), F.col("outliers_hi").cast("bigint"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating-point columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
