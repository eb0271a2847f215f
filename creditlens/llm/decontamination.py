"""Benchmark passages inside documents, by SimHash over item-sized windows.

A document leaks an item if some window of the item's length has a weighted similarity of
0.8 or more with it: shared 5-word shingles, counted as often as they occur, over all
shingles of either.  Such a window shares a shingle with the item, so fingerprints are only
taken of windows that line up with one.  Window and item fingerprints are compared through
a multi-index: 64 bits in 21 blocks, of which at least one is equal whenever 20 bits or
fewer differ, so no pair within the radius is missed.  Similar windows differ in about 10
bits.  Every candidate is then verified by its exact similarity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.expressions import let, shingles_of, words_of
from creditlens.llm.runs import stage

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 20


def _majority_bit(grams: Column, b: int) -> Column:
    """Bit b of the SimHash: set if more than half of the hashes have it."""
    ones = F.aggregate(grams, F.lit(0).cast("long"), lambda n, g: n + F.shiftright(g, b).bitwiseAND(F.lit(1)))
    return F.when(2 * ones > F.size(grams), F.lit(1 << b if b < 63 else -1 << 63)).otherwise(F.lit(0)).cast("long")


def _simhash(grams: Column) -> Column:
    """Bitwise majority of the shingle hashes."""
    return reduce(Column.bitwiseOR, (_majority_bit(grams, b) for b in range(64)))


def _blocks(fp: Column) -> Column:
    """(block number, bits) for each of the RADIUS + 1 blocks."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.shiftright(fp, lo).bitwiseAND(F.lit((1 << hi - lo) - 1)) * 32 + i
                     for i, (lo, hi) in enumerate(zip(edges, edges[1:]))))


def _similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles, both counted as often as they occur."""
    def often(x: Column, g: Column) -> Column:
        return F.size(F.filter(x, lambda y: y == g))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, g: n + F.least(often(a, g), often(b, g)))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (doc_id, item_id, start, n_words, similarity): the best window of each leaked item.

    `start` is the window's first word, counted from 0.  Letter case is ignored.  Null and
    empty texts leak nothing; items under 5 words can't be told from ordinary prose and are
    ignored; repeated items are reported under each of their ids; rows that repeat an id
    are one document, and rows without an id are not reported.  Other columns are ignored.
    """
    grams = shingles_of(words_of(F.lower("text")), SHINGLE)
    known = stage(items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
                  .select("item_id", grams.alias("item")).where(F.size("item") > 0)
                  .withColumns({"size": F.size("item"), "item_fp": _simhash(F.col("item"))}))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    marks = known.select("size", F.posexplode("item").alias("i", "gram")).distinct()
    places = (rows.where("doc_id is not null").select("doc_id", F.posexplode(grams).alias("p", "gram"))
              .join(marks, "gram").select("doc_id", F.greatest(F.col("p") - F.col("i"), F.lit(0)).alias("start"), "size")
              .distinct())
    windows = (rows.join(places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("at")), "doc_id")
               .select("doc_id", let(grams, lambda g: F.transform("at", lambda w: F.struct(
                   w["start"].alias("start"), w["size"].alias("size"),
                   F.slice(g, w["start"] + 1, w["size"]).alias("window")))).alias("w"))
               .select("doc_id", F.inline("w")).where(F.size("window") > 0))
    hashed = windows.withColumn("fp", _simhash(F.col("window")))
    pairs = (hashed.withColumn("block", F.explode(_blocks(F.col("fp"))))
             .join(known.withColumn("block", F.explode(_blocks(F.col("item_fp")))), ["size", "block"])
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
             .withColumn("similarity", _similarity(F.col("window"), F.col("item"))).where(F.col("similarity") >= SIMILARITY))
    best = pairs.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        "similarity", (-F.col("start")).alias("before"), "size")).alias("b"))
    return best.select("doc_id", "item_id", (-F.col("b.before")).cast("long").alias("start"),
                       (F.col("b.size") + SHINGLE - 1).cast("long").alias("n_words"), "b.similarity")
