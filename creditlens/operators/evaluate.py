"""Evaluation of predicted against actual rating classes.

Everything derives from one grouped count per (actual, predicted) pair; the
small results are completed against the full label grid so that empty cells,
classes and deviations appear with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(df: DataFrame, y: str, pred: str) -> DataFrame:
    return df.groupBy(F.col(y).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))


def _grid(spark, labels: list[int]) -> DataFrame:
    return spark.createDataFrame([(a, b) for a in labels for b in labels], "actual int, predicted int")


def confusion_matrix(df: DataFrame, y: str, pred: str, labels: list[int]) -> DataFrame:
    """K x K counts with the row total and row percentage (0 for an empty row)."""
    counts = pair_counts(df, y, pred)
    cells = _grid(df.sparkSession, labels).join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    # K^2 result rows: windows over aggregated rows only.
    total = F.sum("count").over(Window.partitionBy("actual"))
    return cells.withColumn("row_total", total.cast("bigint")).withColumn(
        "row_pct", F.when(F.col("row_total") > 0, 100.0 * F.col("count") / F.col("row_total")).otherwise(0.0))


def accuracy(df: DataFrame, y: str, pred: str) -> DataFrame:
    """Rows, hits, accuracy and error; NULL rates when there are no rows."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(y) == F.col(pred)).alias("correct"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("rows"))
    return row.select(F.col("rows").cast("bigint"), F.col("correct").cast("bigint"),
                      acc.alias("accuracy"), (1 - acc).alias("error"))


def class_errors(df: DataFrame, y: str, pred: str, labels: list[int]) -> DataFrame:
    """Per actual class: rows, prior (share of all rows) and error rate (0 if empty)."""
    per = df.groupBy(F.col(y).alias("rating")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(y) != F.col(pred)).alias("wrong"))
    dom = df.sparkSession.createDataFrame([(k,) for k in labels], "rating int")
    out = dom.join(per, "rating", "left").select(
        "rating", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("wrong", F.lit(0)).alias("wrong"))
    total = F.sum("rows").over(Window.partitionBy())
    return out.select("rating", "rows",
                      F.coalesce(F.try_divide(F.col("rows").cast("double"), total), F.lit(0.0)).alias("prior"),
                      F.when(F.col("rows") > 0, F.col("wrong") / F.col("rows")).otherwise(0.0).alias("error_rate"))


def classification_report(df: DataFrame, y: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per label, then accuracy, macro and weighted means."""
    counts = pair_counts(df, y, pred).cache()
    rows = counts.collect()
    counts.unpersist()
    labels = sorted({r["actual"] for r in rows} | {r["predicted"] for r in rows})
    total = sum(r["count"] for r in rows)
    tp = {k: 0 for k in labels}
    act = {k: 0 for k in labels}
    prd = {k: 0 for k in labels}
    for r in rows:
        act[r["actual"]] += r["count"]
        prd[r["predicted"]] += r["count"]
        if r["actual"] == r["predicted"]:
            tp[r["actual"]] += r["count"]
    out = []
    for k in labels:
        p = tp[k] / prd[k] if prd[k] else 0.0
        rc = tp[k] / act[k] if act[k] else 0.0
        f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
        out.append((str(k), p, rc, f1, act[k]))
    acc = sum(tp.values()) / total if total else 0.0
    out.append(("accuracy", acc, acc, acc, total))
    kk = len(labels)
    out.append(("macro avg", sum(r[1] for r in out[:kk]) / kk, sum(r[2] for r in out[:kk]) / kk,
                sum(r[3] for r in out[:kk]) / kk, total))
    wt = [r[4] / total if total else 0.0 for r in out[:kk]]
    out.append(("weighted avg", sum(w * r[1] for w, r in zip(wt, out)), sum(w * r[2] for w, r in zip(wt, out)),
                sum(w * r[3] for w, r in zip(wt, out)), total))
    return df.sparkSession.createDataFrame(
        out, "label string, precision double, recall double, f1 double, support bigint")


def deviations(df: DataFrame, y: str, pred: str, span: int = 3) -> DataFrame:
    """Count and percent of rows at each predicted - actual distance in -span..span."""
    d = df.select((F.col(pred) - F.col(y)).alias("deviation"))
    counts = d.groupBy("deviation").agg(F.count(F.lit(1)).alias("count"))
    dom = df.sparkSession.range(-span, span + 1).select(F.col("id").cast("int").alias("deviation"))
    out = dom.join(counts, "deviation", "left").select(
        "deviation", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return out.withColumn("pct", F.coalesce(F.try_divide(100.0 * F.col("count"), total), F.lit(0.0)))


def deviation_summary(df: DataFrame, y: str, pred: str, good_above: float = 0.95) -> DataFrame:
    """Exact share, within-one share, mean and median deviation, and the verdict."""
    d, n = F.col("d"), F.col("n")
    counts = (df.groupBy((F.col(pred) - F.col(y)).cast("double").alias("d")).agg(F.count("*").alias("n"))
              .where(d.isNotNull()))  # one row per deviation that occurs
    row = counts.agg((F.sum(F.when(d == 0, n).otherwise(0)) / F.sum(n)).alias("exact_share"),
                     (F.sum(F.when(F.abs(d) <= 1, n).otherwise(0)) / F.sum(n)).alias("within_one_share"),
                     (F.sum(d * n) / F.sum(n)).alias("mean_deviation"),
                     F.percentile(d, 0.5, n).alias("median_deviation"))
    return row.withColumn("good", F.col("within_one_share") > good_above)


BANDS = ["<=-2", "-1", "0", "+1", ">=+2"]


def deviation_bands(df: DataFrame, y: str, pred: str) -> DataFrame:
    """Counts and shares of misses in five bands; empty bands left out."""
    d = F.col(pred) - F.col(y)
    band = (F.when(d <= -2, "<=-2").when(d == -1, "-1").when(d == 0, "0").when(d == 1, "+1")
            .otherwise(">=+2"))
    counts = df.groupBy(band.alias("band")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("count") / total)


def best_worst(df: DataFrame, y: str, pred: str) -> DataFrame:
    """Classes with the highest and lowest recall; ties to the lower rating."""
    per = df.groupBy(F.col(y).alias("rating")).agg(
        F.avg((F.col(y) == F.col(pred)).cast("double")).alias("recall"))
    ends = per.agg(F.min_by(F.struct("rating", "recall"), F.struct(-F.col("recall"), F.col("rating"))).alias("best"),
                   F.min_by(F.struct("rating", "recall"), F.struct(F.col("recall"), F.col("rating"))).alias("worst"))
    return ends.select(F.inline(F.array(*[
        F.struct(F.lit(which).alias("which"), F.col(f"{which}.rating"), F.col(f"{which}.recall"))
        for which in ("best", "worst")])))


def model_comparison(df: DataFrame, y: str, preds: dict[str, str]) -> DataFrame:
    """Accuracy and within-one share of several prediction columns on the same rows."""
    cells = F.array(*[F.struct(F.lit(name).alias("model"), F.col(c).alias("p")) for name, c in preds.items()])
    long = df.select(F.col(y).alias("_y"), F.inline(cells))
    return long.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col("p") == F.col("_y")).cast("double")).alias("accuracy"),
        F.avg((F.abs(F.col("p") - F.col("_y")) <= 1).cast("double")).alias("within_one_share"))
