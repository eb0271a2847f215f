"""k-means rating classes: clusters of standardized firm-years numbered 1 (best) to 4."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import transforms as T
from creditlens.operators.cluster import kmeans_search, nearest
from creditlens.operators.prepare import require_rows
from creditlens.plans.common import complete_current
from creditlens.schema import FIRM_YEAR, K_COLUMNS
from creditlens.session import cut_lineage

Z_COLUMNS = [f"z_{c}" for c in K_COLUMNS]


def standardized_complete(spark: SparkSession, root: str) -> tuple[DataFrame, T.Scaler]:
    """Complete current filings with population z-scores z_k1..z_k20 and their mean."""
    rows = cut_lineage(complete_current(spark, root, K_COLUMNS))
    scaler = T.fit_scaler(rows, K_COLUMNS, ddof=0)
    zs = rows.select(*FIRM_YEAR, *K_COLUMNS, *[scaler.z(c).alias(f"z_{c}") for c in K_COLUMNS])
    return zs.withColumn("avg_z", T.row_mean(Z_COLUMNS)), scaler


@dataclass
class RatingModel:
    centres: np.ndarray          # cluster centres in z units, row r-1 is rating r
    iterations: int
    inertia: float


def fit_ratings(rows: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42) -> tuple[DataFrame, RatingModel]:
    """Cluster z-scored rows into k groups; rating 1 = highest mean average z.

    Returns the rows with `rating` and `distance` (to the cluster mean) and the model.
    """
    require_rows(rows, 10)
    run = kmeans_search(rows, FIRM_YEAR, Z_COLUMNS, [k], n_init, seed)[k]
    idx, _ = nearest(Z_COLUMNS, run.centres)
    labelled = rows.withColumn("_cluster", idx)
    # k aggregated rows: cluster means of the z-scores and of the average z.
    stats = labelled.groupBy("_cluster").agg(F.avg("avg_z").alias("m"),
                                             *[F.avg(c).alias(c) for c in Z_COLUMNS]).collect()
    order = sorted(stats, key=lambda r: (-r["m"], r["_cluster"]))
    rank = {r["_cluster"]: i + 1 for i, r in enumerate(order)}
    means = np.array([[r[c] for c in Z_COLUMNS] for r in order])
    mapping = F.create_map(*[x for c, rk in rank.items() for x in (F.lit(c), F.lit(rk))])
    dist = [sum(((F.col(z) - F.lit(float(means[i, j]))) ** 2 for j, z in enumerate(Z_COLUMNS)), F.lit(0.0))
            for i in range(len(order))]
    rating = mapping[F.col("_cluster")].cast("int")
    d_own = None
    for i in range(len(order)):
        d_own = F.when(rating == i + 1, dist[i]) if d_own is None else d_own.when(rating == i + 1, dist[i])
    out = labelled.withColumn("rating", rating).withColumn("distance", F.sqrt(d_own)).drop("_cluster")
    return out, RatingModel(means, run.iterations, run.inertia)


def kmeans_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means rating classes of complete firm-years with the distance to their centre."""
    rows, _ = standardized_complete(spark, root)
    rated, _ = fit_ratings(cut_lineage(rows))
    return rated.select(*FIRM_YEAR, "rating", "distance")


def kmeans_centres(spark: SparkSession, root: str) -> DataFrame:
    """Centre of each rating class in z units and in original ratio units."""
    rows, _ = standardized_complete(spark, root)
    rated, _ = fit_ratings(cut_lineage(rows))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in K_COLUMNS:
        aggs += [F.avg(f"z_{c}").alias(f"cz_{c}"), F.avg(c).alias(f"c_{c}")]
    per = rated.groupBy("rating").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"cz_{c}").alias("centre_z"),
                               F.col(f"c_{c}").alias("centre")) for c in K_COLUMNS])
    return per.select("rating", F.col("rows").cast("bigint"), F.inline(cells)).select(
        "rating", "column", "rows", "centre_z", "centre")


def kmeans_elbow(spark: SparkSession, root: str, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Best-of-ten k-means++ inertia for k = 1..10 on the z-scored rows."""
    rows, _ = standardized_complete(spark, root)
    rows = cut_lineage(rows)
    n = require_rows(rows, 10)
    best = kmeans_search(rows, FIRM_YEAR, Z_COLUMNS, list(range(2, 11)), n_init, seed)
    out = [(1, float(n * len(K_COLUMNS)))] + [(k, best[k].inertia) for k in range(2, 11)]
    return spark.createDataFrame(out, "k int, inertia double")
