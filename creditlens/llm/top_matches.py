"""Exact top-k search by inner product, by distributed histogram selection.

Queries meet all vectors in blocks of bounded size.  No pass keeps or shuffles scores: every
task scores its own vectors and counts, per query, how many scores fall into each of up to
512 equal ranges.  The summed histograms tell which range holds the k-th highest score.  That
range is divided again until it is a single integer, so the k-th score is exact however the
scores are distributed.  A last pass keeps the scores from there on, and a final sort settles
ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.runs import new_folder, stage
from creditlens.operators.running import running_totals

BITS = 9  # a range is divided into up to 2**BITS parts at once
BLOCK_BYTES = 1 << 24  # queries compared in one round, as 64-bit components
SLICE = 256  # queries scored at once against a batch of vectors

Batches = Iterator[pa.RecordBatch]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of `width` components; shorter vectors end in zeros, longer ones are cut."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, kept = np.repeat(np.arange(len(sizes)), sizes), place < width
    out[row[kept], place[kept]] = values[kept]
    return out


class _Block:
    """Some queries, with the range of scores that each one's k-th highest is known to lie in."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, bits: int):
        self.ids, self.lowest, self.exact = ids, -(1 << bits), bits <= 53
        self.vectors = vectors.astype(np.float64 if self.exact else np.int64)
        self.low = np.full(len(ids), self.lowest)
        self.need = np.full(len(ids), k)  # of the scores inside the range

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First query, vector ids and scores of each slice; a query's own row scores below all others."""
        ids, other = batch.column(0).to_numpy(), _matrix(batch.column(1), self.vectors.shape[1])
        own = np.flatnonzero(np.isin(ids, self.ids))
        for start in range(0, len(self.ids), SLICE):
            part = slice(start, start + SLICE)
            found = (self.vectors[part] @ other.astype(self.vectors.dtype).T).astype(np.int64)
            row, col = np.nonzero(self.ids[part, None] == ids[own])
            found[row, own[col]] = self.lowest - 1
            yield start, ids, found

    def histograms(self, batches: Batches, bins: int, shift: int) -> Batches:
        """Rows (query, need, bin, n): this task's scores in each of `bins` ranges of 2**shift from a query's low end."""
        counts = np.zeros((len(self.ids), bins + 2), np.int64)  # the first and last hold all other scores
        for batch in batches:
            for start, _, found in self.scores(batch):
                rows = np.arange(len(found))[:, None]
                place = np.clip(((found - self.low[start:start + SLICE, None]) >> shift) + 1, 0, bins + 1)
                counts[start:start + SLICE] += np.bincount(
                    (place + rows * (bins + 2)).ravel(), minlength=len(found) * (bins + 2)).reshape(len(found), -1)
        query, place = np.nonzero(counts[:, 1:-1])
        yield pa.record_batch([pa.array(query), pa.array(self.need[query]), pa.array(place), pa.array(counts[query, place + 1])],
                              names=["query", "need", "bin", "n"])

    def narrow(self, vectors: DataFrame, bins: int, shift: int) -> None:
        """Move each query to the range that holds its k-th highest score.

        A query with fewer than k scores stays at the lowest range and so keeps them all.
        """
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        counts = vectors.mapInArrow(lambda b: self.histograms(b, bins, shift), "query long, need long, bin long, n long")
        total = counts.groupBy("query", "need", "bin").agg(F.sum("n").alias("n")).withColumn("total", F.sum("n").over(down))
        chosen = total.where("total >= need").groupBy("query").agg(F.max_by(F.struct("bin", F.col("total") - F.col("n")), "bin").alias("x"))
        for r in chosen.select("query", "x.*").collect():
            self.low[r[0]] += r[1] << shift
            self.need[r[0]] -= r[2]

    def matches(self, batches: Batches) -> Batches:
        """Rows (query_id, vec_id, score) from each query's k-th highest score on.

        Of the scores that equal it, a batch passes on no more than the query still needs.
        """
        for batch in batches:
            for start, ids, found in self.scores(batch):
                low, need = self.low[start:start + SLICE], self.need[start:start + SLICE]
                query, place = np.nonzero(found > low[:, None])
                tied, at = np.nonzero(found == low[:, None])
                order = np.lexsort((ids[at], tied))
                tied, at = tied[order], at[order]
                first = np.arange(len(tied)) - np.searchsorted(tied, tied) < need[tied]
                query, place = np.r_[query, tied[first]], np.r_[place, at[first]]
                yield pa.record_batch([pa.array(self.ids[start + query]), pa.array(ids[place]), pa.array(found[query, place])],
                                      names=["query_id", "vec_id", "score"])


def _largest(vectors: DataFrame) -> tuple[int, int]:
    """The largest squared length and the largest number of components."""
    square: Column = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    row = vectors.agg(F.max(square), F.max(F.size("vector"))).first()
    return int(row[0] or 0), row[1] or 0


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the `k` rows of `vectors` with the highest inner product, without its own.

    Both tables have (vec_id long, vector array<long>).  Columns: query_id, rank from 1, vec_id,
    score; ties go to the smaller vec_id.  A query with fewer than k other rows gets them all.

    Rows without an id, without a vector or with a null component take no part.  Components that
    one of two vectors lacks count as zero.  Repeated rows of `vectors` are ranked one by one; a
    repeated query counts once, with its least vector.  Other columns are ignored; an empty table
    gives an empty result.  Vectors so long that scores exceed 62 bits raise a ValueError.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(
            "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")

    vectors = stage(usable(vectors))
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.lit(1).alias("one"))
    asked = stage(running_totals(asked, [], ["vec_id"], {"number": "one"}))
    (length, width), (others, _) = _largest(asked), _largest(vectors)
    bits = max(length, others).bit_length() + 1
    if bits > 62:
        raise ValueError("inner products of these vectors don't fit a 64-bit number")
    size = max(1, BLOCK_BYTES // (8 * max(width, 1)))
    path, kind = new_folder(vectors.sparkSession), "query_id long, vec_id long, score long"
    for start in range(0, max(1, asked.count()), size):
        rows = asked.where(F.col("number").between(start + 1, start + size)).select("vec_id", "vector").toArrow()
        block = _Block(rows.column(0).to_numpy(), _matrix(rows.column(1).combine_chunks(), width), k, bits)
        shift = bits + 1
        while shift > 0:
            part = min(shift, BITS)
            shift -= part
            block.narrow(vectors, 1 << part, shift)
        vectors.mapInArrow(block.matches, kind).write.mode("append").parquet(path)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = vectors.sparkSession.read.schema(kind).parquet(path)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
