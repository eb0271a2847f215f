"""Exact quantiles without gathering a group into one task.

Spark's exact `percentile` merges every distinct value of a group in a single
buffer, so one hot group (or a global quantile over a huge table) lands in one
task.  Here a quantile is found by narrowing:

1. a `percentile_approx` sketch per group gives cut points next to the wanted
   ranks (the sketch has bounded memory per task);
2. one pass sorts every value into the cells between and on the cut points and
   keeps each cell's count, minimum and maximum.  In the narrow cells around the
   wanted ranks -- a sliver of about 8 * n / accuracy rows each -- it also counts
   every value, so the rows are not read again;
3. the counts tell which cell holds a wanted rank.  The first and last value of a
   cell are known, others are found by adding up the counted values in order.  A
   cell that is too large for one task is first cut into cells again, as often as
   needed.

The cut points are a table of one row per group.  It is broadcast after its
rows have been counted, so the values are counted where they are read and no
pass shuffles them by group; with very many groups Spark joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import broadcast_if_small, cut_lineage

# Rows a single window partition may rank; larger cells are cut again first.
MAX_BRACKET_ROWS = 2_000_000
# Cut points, as shares of the rows, for a cell that is cut again.
GRID = [i / 50 for i in range(51)]


def _cells(v: DataFrame, shares: list[float], accuracy: int, near: list[int]) -> tuple[DataFrame, DataFrame]:
    """Cells of the rows `_g, _v, _n` (a value and how often it counts), and the values in the cells `near`.

    A cell has its count, range and number of smaller values: `_g, _n, _lo, _hi, _before`, and
    `_near` if its values are among those returned.
    """
    cuts = cut_lineage(v.groupBy("_g").agg(F.percentile_approx("_v", shares, accuracy).alias("_cuts")))
    place = F.lit(0)
    for i in range(len(shares)):
        cut = F.col("_cuts")[i]
        place = place + (F.col("_v") > cut).cast("int") + (F.col("_v") >= cut).cast("int")
    placed = v.join(broadcast_if_small(cuts), "_g").withColumn("_cell", place)
    single = F.when(F.col("_cell").isin(near), F.col("_v")).alias("_single")
    counted = cut_lineage(placed.groupBy("_g", "_cell", single).agg(
        F.sum("_n").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")))
    cells = counted.groupBy("_g", "_cell").agg(
        F.sum("_n").alias("_n"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.bool_and(F.col("_single").isNotNull()).alias("_near"))
    up_to = F.sum("_n").over(Window.partitionBy("_g").orderBy("_cell"))
    return (cut_lineage(cells.select("_g", "_n", "_lo", "_hi", "_near", (up_to - F.col("_n")).alias("_before"))),
            counted.where("_single IS NOT NULL").select("_g", F.col("_lo").alias("_v"), "_n"))


def _locate(v: DataFrame, cells: DataFrame, near: DataFrame, asked: DataFrame, accuracy: int, max_rows: int) -> DataFrame:
    """The rows of `asked` with `value`, the 0-based order statistic `_r` of their group `_g`."""
    r, first, last = F.col("_r"), F.col("_before"), F.col("_before") + F.col("_n") - 1
    end = F.when((r == first) | (F.col("_lo") == F.col("_hi")), F.col("_lo")).when(r == last, F.col("_hi"))
    hits = cut_lineage(asked.join(cells, "_g").where(r.between(first, last)).withColumn("value", end))
    ends = hits.where("value IS NOT NULL").select(*asked.columns, "value")
    mixed = hits.where("value IS NULL")
    widest, all_near = mixed.agg(F.max("_n"), F.bool_and("_near")).first()
    if widest is None:
        return ends
    cell = F.struct("_g", "_lo").alias("_g")
    # A sketch that missed a rank by more than its accuracy only costs another pass over all rows.
    sliver = ((near if all_near else v).join(broadcast_if_small(mixed.select("_g", "_lo", "_hi").distinct()), "_g")
              .where(F.col("_v").between(F.col("_lo"), F.col("_hi"))).select(cell, "_v", "_n"))
    inner = mixed.select(cell, (r - F.col("_before")).alias("_r"), F.struct(*asked.columns).alias("_asked"))
    if widest > max_rows:
        found = _locate(sliver, *_cells(sliver, GRID, accuracy, []), inner, accuracy, max_rows)
    else:
        up_to = F.sum("_n").over(Window.partitionBy("_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
        found = sliver.select("_g", "_n", up_to.alias("_up_to"), F.col("_v").alias("value")).join(
            broadcast_if_small(inner), "_g").where((r < F.col("_up_to")) & (r >= F.col("_up_to") - F.col("_n")))
    return ends.unionByName(found.select("_asked.*", "value"))


def exact_quantiles(values: DataFrame, value: str, probs: list[float],
                    keys: list[str] | None = None, method: str = "linear",
                    accuracy: int = 10000, max_bracket_rows: int = MAX_BRACKET_ROWS) -> DataFrame:
    """Exact quantiles of `value` per group of `keys`.

    method 'linear' interpolates between order statistics at 0-based position
    (n - 1) * q (type 7); 'lower' takes the order statistic at floor((n - 1) * q).
    NULL values are skipped.  Returns `keys..., prob, n, value` for groups with at
    least one non-NULL value.
    """
    keys = list(keys or [])
    # Group keys travel as one struct so that a NULL group (e.g. an unknown sector) still
    # matches itself in the equi-joins.
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    v = values.select(group.alias("_g"), F.col(value).cast("double").alias("_v"), F.lit(1).alias("_n")).where("_v IS NOT NULL")
    probs = [float(q) for q in probs]
    margin = 4.0 / accuracy
    shares = sorted({min(1.0, max(0.0, q + d)) for q in probs for d in (-margin, margin)})
    # The cell between two cut points has an even number, twice that of the cut points below it.
    around = [2 * i for i in range(1, len(shares))
              if any(q - margin <= shares[i - 1] and shares[i] <= q + margin for q in probs)]
    cells, near = _cells(v, shares, accuracy, around)

    position = (F.col("n") - 1) * F.col("prob")
    share = F.lit(0.0) if method == "lower" else position - F.floor(position)
    asked = (cells.groupBy("_g").agg(F.sum("_n").alias("n"))
             .select("_g", "n", F.explode(F.array(*[F.lit(q) for q in probs])).alias("prob"))
             .select("_g", "n", "prob", share.alias("_share"), F.floor(position).alias("_r0"))
             .select("_g", "n", "prob", "_share", F.explode(F.when(
                 F.col("_share") > 0, F.array(F.col("_r0"), F.col("_r0") + 1)).otherwise(F.array("_r0"))).alias("_r")))
    found = _locate(v, cells, near, asked, accuracy, max_bracket_rows)
    out = found.groupBy("_g", "prob", "n", "_share").agg(F.min("value").alias("_v0"), F.max("value").alias("_v1"))
    between = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_share")
    return out.select(*[F.col("_g")[k].alias(k) for k in keys], "prob", "n",
                      F.when(F.col("_share") > 0, between).otherwise(F.col("_v0")).alias("value"))


def exact_median(values: DataFrame, value: str, keys: list[str] | None = None) -> DataFrame:
    """Median (midpoint of the two middle values for an even count) per group."""
    return exact_quantiles(values, value, [0.5], keys).drop("prob")


def melt(df: DataFrame, columns: list[str], keys: list[str] | None = None,
         name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long: one row per (row, column) with the value cast to double.

    A narrow transformation (no shuffle): each input row emits one row per column.
    """
    keys = list(keys or [])
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                      for c in columns])
    return df.select(*keys, F.inline(pairs))


def long_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                   keys: list[str] | None = None, method: str = "linear") -> DataFrame:
    """Exact quantiles of several columns at once: `keys..., column, prob, n, value`."""
    keys = list(keys or [])
    return exact_quantiles(melt(df, columns, keys), "value", probs, keys + ["column"], method)


def collect_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Exact global quantiles of one column as Python floats (model-sized result)."""
    rows = {r["prob"]: r["value"] for r in exact_quantiles(df, column, probs).collect()}
    return [rows.get(float(q)) for q in probs]
