"""Removal of long byte strings that occur more than once in a corpus.

Comparing every 400-byte string with all others would shuffle the corpus 400 times over.
Instead each string is named by the least hash among its 128-byte parts.  Equal strings
have the same name wherever they start, and neighbouring strings mostly share theirs, so a
text falls into few pieces: the bytes of consecutive strings with one name.

1. Names that occur once in the corpus can't belong to a repeated string and are done.
2. Pieces with the other names meet by name.  Equal pieces from many places travel once per
   batch.  Pieces that differ are searched with a run-length compressed index, which is made
   for such repetitive text.
3. The repeated spans go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.repeated_passages import HOLDER, HOLDERS, _holders, _shared_keys
from creditlens.llm.run_index import repeated_spans
from creditlens.llm.runs import record_batch, whole_runs

WINDOW = 400
PART = 128  # a power of two
STRETCH = 1 << 22  # bytes of a text that are hashed at once
INDEX_BYTES = 1 << 20  # pieces are gathered up to this size before they are indexed

_PLACE = np.uint64(2**24 - 1)
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def _part_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the PART bytes from each position."""
    out, size, factor = _BYTES[data], 1, _FACTOR
    while size < PART:
        out = out[:-size] * np.uint64(factor) + out[size:]
        size, factor = 2 * size, factor * factor % 2**64
    out ^= out >> np.uint64(31)
    return out * np.uint64(_FACTOR)


def _pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, start and end of each piece of `text`."""
    found = []
    for base in range(0, max(len(text) - WINDOW + 1, 0), STRETCH):
        data = np.frombuffer(text, np.uint8, min(len(text) - base, STRETCH + WINDOW - 1), base)
        parts = _part_hashes(data)
        least = (parts & ~_PLACE) | np.arange(len(parts), dtype=np.uint64)
        size, width = 1, WINDOW - PART + 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        found.append((parts[place[first]].view(np.int64), base + first,
                      base + np.r_[first[1:], len(place)] + WINDOW - 1))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _name_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        names = [_pieces(t)[0] for t in _texts(b)]
        rows = b.column("row").to_pylist()
        yield from _holders(np.concatenate(names), np.repeat(np.array(rows, np.int64), [len(n) for n in names]), earlier=False)
        for row, own in zip(rows, names):  # names that one text has twice are shared, too
            values, count = np.unique(own, return_counts=True)
            if (count > 1).any():
                again = values[count > 1]
                yield record_batch(HOLDERS, np.full(len(again), 1 + row % 1021), again, np.full(len(again), row))


PIECES = pa.schema([("key", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()), ("rows", pa.list_(pa.int64())),
                    ("piece", pa.binary())])


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with shared names, once per batch, with their number and the texts they are from."""
    for b in batches:
        found: dict[tuple[int, int], list] = {}
        for row, text, keys in zip(b.column("row").to_pylist(), _texts(b), b.column("keys")):
            names, starts, ends = _pieces(text)
            keep = np.isin(names, keys.values.to_numpy())
            for name, s, e in zip(names[keep].tolist(), starts[keep].tolist(), ends[keep].tolist()):
                piece = text[s:e]
                own = found.setdefault((name, xxhash.xxh3_64_intdigest(piece) - 2**63), [0, set(), piece])
                own[0] += 1
                own[1].add(row)
        if found:
            yield record_batch(PIECES, *zip(*((k, d, n, list(r), p) for (k, d), (n, r, p) in found.items())))


SPANS = pa.schema([("row", pa.int64()), ("digest", pa.int64()), ("starts", pa.list_(pa.int32())),
                   ("ends", pa.list_(pa.int32()))])


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of each piece, for every text that has it."""
    waiting: list[tuple[int, bool, list[int], bytes]] = []

    def search() -> Iterator[pa.RecordBatch]:
        spans = repeated_spans([piece for *_, piece in waiting], WINDOW) if len(waiting) > 1 else []
        for (digest, _, rows, _), (starts, ends) in zip(waiting, spans):
            if len(starts):
                yield from whole(digest, rows, starts.tolist(), ends.tolist())
        waiting.clear()

    def whole(digest: int, rows: list[int], starts: list[int], ends: list[int]) -> Iterator[pa.RecordBatch]:
        yield record_batch(SPANS, rows, [digest] * len(rows), [starts] * len(rows), [ends] * len(rows))

    size = 0
    for table, runs in whole_runs(batches, "key"):
        digest = table.column("digest").to_numpy()
        copies, rows, pieces = (table.column(c).to_pylist() for c in ("copies", "rows", "piece"))
        for a, b in zip(runs.tolist(), [*runs[1:].tolist(), len(digest)]):
            same = np.flatnonzero(np.r_[True, digest[a + 1:b] != digest[a:b - 1]]) + a
            for i, j in zip(same.tolist(), [*same[1:].tolist(), b]):
                holders = [r for some in rows[i:j] for r in some]
                if sum(copies[i:j]) > 1:
                    yield from whole(int(digest[i]), holders, [0], [len(pieces[i])])
                    holders = []
                if len(same) > 1:  # others may have parts of it
                    waiting.append((int(digest[i]), False, holders, pieces[i]))
                    size += len(pieces[i])
            if size >= INDEX_BYTES:
                yield from search()
                size = 0
    yield from search()


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        removed, spans, kept = [], [], []
        for text, found in zip(_texts(b), b.column("found").to_pylist()):
            if found:
                known = {f["digest"]: (f["starts"], f["ends"]) for f in found}
                edges = np.zeros(len(text) + 1, np.int64)
                _, starts, ends = _pieces(text)
                for s, e in zip(starts.tolist(), ends.tolist()):
                    for low, high in zip(*known.get(xxhash.xxh3_64_intdigest(text[s:e]) - 2**63, ((), ()))):
                        edges[s + low] += 1
                        edges[s + high] -= 1
                out = np.cumsum(edges[:-1]) > 0
                removed.append(int(out.sum()))
                spans.append(int(out[0]) + int((out[1:] & ~out[:-1]).sum()))
                text = np.frombuffer(text, np.uint8)[~out].tobytes()
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text)
        yield pa.record_batch([b.column("doc_id"), b.column("n_bytes"), pa.array(removed, pa.int64()),
                               pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte covered by a 400-byte string that also starts anywhere else.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept) for every row; `kept` is binary, as a
    cut may fall inside a character.  Strings are judged on the input, and all their places
    lose them.  Null texts count as empty; texts under 400 bytes stay whole.  Rows equal in
    id and text are one document that was delivered twice; they keep what occurs nowhere
    else.  Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(F.col(id_col), text).alias("row"))
    texts = rows.select("row", "text")
    names = _shared_keys(texts.mapInArrow(_name_rows, HOLDER), earlier=False)
    pieces = (texts.join(names.withColumnRenamed("doc_id", "row"), "row").select("row", "text", "keys")
              .mapInArrow(_piece_rows, "key long, digest long, copies long, rows array<long>, piece binary"))
    spans = (pieces.repartition("key").sortWithinPartitions("key", "digest")
             .mapInArrow(_span_rows, "row long, digest long, starts array<int>, ends array<int>"))
    found = spans.groupBy("row").agg(F.collect_list(F.struct("digest", "starts", "ends")).alias("found"))
    return (rows.join(found, "row", "left")
            .select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), "found")
            .mapInArrow(_cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
