"""Near-duplicate groups by SimHash, found with meet-in-the-middle ball hashing.

A fingerprint is the bitwise majority over the XXH64 hashes of a text's word shingles.
Two fingerprints x and y link when they differ in at most `radius` = 3 bits.  Half the
radius is one flipped bit on either side, with one bit to spare for the odd distance:

1. Every distinct fingerprint emits its one-bit variants with one of three bit blocks
   masked out.  Of three differing bits at least one lies in some block, the other two
   meet half way, so every linked pair shares a variant.  Fingerprints whose variants
   meet no other fingerprint have no link and are done.
2. The colliding ones emit whole variants: fingerprints of even weight flip one bit, those
   of odd weight one bit or two within the same half (two of three bits always share a
   half).  Fingerprints that meet at a point are linked exactly if their flips add up to
   at most 3, so each point links its members to the one nearest to it.  That gives at
   most one edge per emitted row, never all pairs, and no point can gather more than
   1 + 64 + 2016 fingerprints, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.runs import record_batch, stage, whole_runs

RADIUS = 3
SEED = 42
BLOCKS = ((0, 21), (21, 42), (42, 64))
SLICE = 1 << 16  # shingles whose bits are added up at once

_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of `text` as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while part := b"".join([xxhash.xxh64_digest(g, SEED) for g in islice(grams, SLICE)]):
        ones += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (doc_id, fp) for every row; a null text counts as empty."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary()).to_pylist()
            yield pa.record_batch([b.column(0), pa.array([fingerprint(t, shingle) for t in texts], pa.int64())],
                                  names=["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hash_texts, "doc_id long, fp long")


def _masked_variants() -> list[tuple[np.uint64, np.ndarray]]:
    """For each block: the mask of the kept bits, and the flips (none or one kept bit)."""
    out = []
    for lo, hi in BLOCKS:
        kept = np.r_[_BIT[:lo], _BIT[hi:]]
        out.append((np.bitwise_or.reduce(kept), np.r_[np.uint64(0), kept]))
    return out


def _points() -> tuple[np.ndarray, np.ndarray]:
    """Flips of 0 and 1 bits, and flips of 2 bits within the same half."""
    two = [_BIT[i] | _BIT[j] for i in range(64) for j in range(i + 1, 64) if i // 32 == j // 32]
    return np.r_[np.uint64(0), _BIT], np.array(two, np.uint64)


VARIANTS = pa.schema([("key", pa.int64()), ("flips", pa.int8()), ("fp", pa.int64())])
STEP = 4096  # fingerprints expanded at once


def _emit_masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        fps = b.column(0).to_numpy().view(np.uint64)
        for part in (fps[i:i + STEP] for i in range(0, len(fps), STEP)):
            for keep, flips in _masked_variants():
                keys = ((part & keep)[:, None] ^ flips).ravel().view(np.int64)
                yield record_batch(VARIANTS, keys, np.zeros(len(keys), np.int8),
                                   np.repeat(part, len(flips)).view(np.int64))


def _colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints that share a masked variant with another one.

    Where just two meet, their distance is checked at once.
    """
    for table, starts in whole_runs(batches, "key"):
        fp = table.column("fp").to_numpy()
        sizes = np.diff(np.r_[starts, len(fp)])
        two = starts[sizes == 2]
        near = two[np.bitwise_count((fp[two] ^ fp[two + 1]).view(np.uint64)) <= RADIUS]
        found = np.r_[fp[np.repeat(sizes > 2, sizes)], fp[near], fp[near + 1]]
        yield pa.record_batch([pa.array(np.unique(found))], names=["fp"])


def _emit_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    short, two = _points()
    for b in batches:
        fps = b.column(0).to_numpy().view(np.uint64)
        odd = np.bitwise_count(fps) % 2 == 1
        for own, flips in ((fps, short), (fps[odd], two)):
            for part in (own[i:i + STEP] for i in range(0, len(own), STEP)):
                keys = (part[:, None] ^ flips).ravel().view(np.int64)
                yield record_batch(VARIANTS, keys, np.tile(np.bitwise_count(flips).astype(np.int8), len(part)),
                                   np.repeat(part, len(flips)).view(np.int64))


def _point_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints that meet at a point to the one nearest to it."""
    for table, starts in whole_runs(batches, "key"):
        fp, flips = table.column("fp").to_numpy(), table.column("flips").to_numpy()
        first = np.repeat(starts, np.diff(np.r_[starts, len(fp)]))
        link = (fp != fp[first]) & (flips + flips[first] <= RADIUS)
        yield pa.record_batch([pa.array(fp[link]), pa.array(fp[first][link])], names=["a", "b"])


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints of column fp within 3 bits of each other."""
    kind = "key long, flips byte, fp long"
    masked = fps.select("fp").distinct().mapInArrow(_emit_masked, kind)
    near = masked.repartition("key").sortWithinPartitions("key").mapInArrow(_colliding, "fp long").distinct()
    points = near.mapInArrow(_emit_points, kind)
    return (points.repartition("key").sortWithinPartitions("key", "flips", "fp")
            .mapInArrow(_point_links, "a long, b long"))


def simhash_groups(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate group of every document: columns (doc_id, fp, component_id).

    component_id is the smallest doc_id among the documents reachable through links
    between fingerprints that differ in at most 3 bits.  Texts that are null, empty or
    without words have fingerprint 0 and link like any other.  Repeated rows and repeated
    ids keep their rows; rows with a null id are grouped but never name a group.  Other
    columns are ignored; an empty table gives an empty result.
    """
    fps = stage(fingerprints(docs, shingle, id_col, text_col))
    roots = connected_components(fingerprint_links(fps))
    classes = fps.groupBy("fp").agg(F.min("doc_id").alias("least"))
    rooted = stage(classes.join(roots, F.col("fp") == F.col("node"), "left")
                   .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    named = stage(rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
                  .select("fp", "component_id"))
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")
