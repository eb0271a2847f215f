"""Exact stratified samples and splits that do not depend on partitioning.

Rows are ordered by a seeded 64-bit hash of their key.  Instead of ranking
each class in one window (one task per class), rows are counted per class and
hash bucket (the top bits of the hash); whole buckets below the quota boundary
are taken, and only the one boundary bucket per class is ranked.  Bucket bits
are chosen so a boundary bucket holds about a thousand rows.

The boundary bucket is found in two levels so that no count table grows with
the data on the driver: counts per class and coarse bucket (at most 2^12 per
class) locate the boundary coarse bucket, then counts of the fine buckets inside
it alone locate the boundary bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_hash(keys: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def round_half_even_share(n: int, num: int, den: int) -> int:
    """round(n * num / den) with halves to even, in exact integer arithmetic."""
    q, r = divmod(n * num, den)
    if 2 * r > den or (2 * r == den and q % 2 == 1):
        q += 1
    return q


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _boundaries(counts: list, label: str, bucket: str, quotas: dict) -> dict:
    """Per class: (boundary bucket, rows still needed inside it) from bucket counts.

    `quotas` maps each class to the rows to take from the buckets counted; a class
    with nothing to take gets (-1, 0).
    """
    by_class: dict = {}
    for r in counts:
        by_class.setdefault(r[label], []).append((r[bucket], r["_n"]))
    out = {}
    for cls, q in quotas.items():
        out[cls] = (-1, 0)
        if q <= 0:
            continue
        taken = 0
        for b, n in sorted(by_class.get(cls, [])):
            if taken + n >= q:
                out[cls] = (b, q - taken)
                break
            taken += n
    return out


def _lookup(values: dict, label: str) -> Column:
    """A literal class -> value map looked up by the row's class (-1 if absent)."""
    pairs = [x for c, v in values.items() for x in (F.lit(c), F.lit(int(v)))]
    return F.coalesce(F.create_map(*pairs)[F.col(label)], F.lit(-1)) if pairs else F.lit(-1)


def select_exact(df: DataFrame, label: str, keys: list[str], quotas: dict, seed: int,
                 flag: str = "_chosen", bucket_rows: int = 1000, level_bits: int = 12) -> DataFrame:
    """All rows of `df` with `flag` true for exactly quotas[class] rows of each class,
    the ones with the smallest seeded key hash (ties by key)."""
    largest = max(quotas.values()) if quotas else 0
    bits = (min(24, max(0, math.ceil(math.log2(max(1, largest) / float(bucket_rows)))))
            if largest > bucket_rows else 0)
    coarse_bits = min(bits, level_bits)
    fine_bits = bits - coarse_bits
    h = key_hash(keys, seed)
    bucket = F.shiftrightunsigned(h, 64 - bits) if bits else F.lit(0).cast("long")
    rows = df.withColumn("_h", h).withColumn("_bucket", bucket)
    coarse = F.shiftrightunsigned(F.col("_bucket"), fine_bits) if fine_bits else F.col("_bucket")
    # Level 1: counts per class and coarse bucket (at most 2^level_bits rows per class).
    level1 = (rows.groupBy(label, coarse.alias("_coarse")).agg(F.count(F.lit(1)).alias("_n"))
              .collect())
    first = _boundaries(level1, label, "_coarse", quotas)
    if fine_bits:
        # Level 2: fine buckets inside each class's boundary coarse bucket only.
        in_edge = coarse == _lookup({c: b for c, (b, _) in first.items()}, label)
        level2 = (rows.where(in_edge).groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
                  .collect())
        second = _boundaries(level2, label, "_bucket", {c: k for c, (_, k) in first.items()})
        boundary = {c: (second[c] if first[c][0] >= 0 else (-1, 0)) for c in quotas}
    else:
        boundary = first
    b_cls = _lookup({c: b for c, (b, _) in boundary.items()}, label)
    need = _lookup({c: k for c, (_, k) in boundary.items()}, label)
    inside = rows.where(F.col("_bucket") == b_cls)
    rank = F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_h", *keys))
    edge = inside.withColumn(flag, rank <= need)
    rest = rows.where(F.col("_bucket") != b_cls).withColumn(flag, F.col("_bucket") < b_cls)
    return rest.unionByName(edge).drop("_h", "_bucket")


def stratified_sample(df: DataFrame, label: str, keys: list[str], num: int = 1, den: int = 10,
                      seed: int = 42) -> DataFrame:
    """Exactly round(n_k * num / den) rows of each class (halves to even), no replacement."""
    quotas = {c: round_half_even_share(n, num, den) for c, n in class_counts(df, label).items()}
    return select_exact(df, label, keys, quotas, seed).where("_chosen").drop("_chosen")


def holdout_quotas(counts: dict, num: int = 1, den: int = 5) -> dict:
    """Holdout H = ceil(n * num / den) shared by floor quotas plus largest remainders
    (ties: larger class, then lower label)."""
    n = sum(counts.values())
    total = -(-n * num // den)
    base = {c: (k * num) // den for c, k in counts.items()}
    rem = {c: (k * num) % den for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], -counts[c], c))[:max(0, left)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, keys: list[str], test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Every row with split 'holdout' or 'train'; the holdout has exact class quotas."""
    frac = float(test_size)
    den = 10 ** max(1, len(repr(frac).split(".")[-1]))
    num = round(frac * den)
    g = math.gcd(num, den)
    quotas = holdout_quotas(class_counts(df, label), num // g, den // g)
    picked = select_exact(df, label, keys, quotas, seed)
    return picked.withColumn("split", F.when(F.col("_chosen"), "holdout").otherwise("train")).drop("_chosen")
