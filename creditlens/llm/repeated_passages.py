"""Removal of word passages that an earlier document already has, by difference-cover anchors.

A passage is a window of 13 consecutive words.  Hashing every window would shuffle a row
per word; instead 7-word anchors are hashed at positions whose remainder modulo 7 is 0, 1
or 3.  Those remainders form a difference cover: for any two start positions there is one
shift below 7 that brings both onto a covered remainder.  So two equal windows, wherever
they start, share an anchor at the same place inside the window.

Documents with an anchor that another document has too are read again, their windows
around such anchors are extended to the full 13 words, and these are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.runs import record_batch, whole_runs

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
LONG_WORD = 64  # bytes; longer words are hashed one by one
SLICE = 1 << 20  # bytes of text whose words are held at a time
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
ANCHOR_BITS = 40  # of an anchor's hash

# The key's and the document's changing bytes stand side by side, which takes less room in a compressed shuffle.
HOLDERS = pa.schema([("spread", pa.int32()), ("key", pa.int64()), ("doc_id", pa.int64())])
HOLDER = "spread int, key long, doc_id long"


_COVERED = np.isin(np.arange(PERIOD), COVER)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about SLICE bytes of text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
    cuts = [0, *(np.flatnonzero(ends[1:] != ends[:-1]) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


@dataclass
class _Words:
    """Hashes of the words of several texts, text after text."""
    hashes: np.ndarray
    text: np.ndarray  # number of each word's text
    first: np.ndarray  # each text's first word, and the number of all words

    def whole(self, size: int) -> np.ndarray:
        """Whether the `size` words from each word on belong to one text."""
        return np.arange(len(self.text)) + size <= self.first[self.text + 1]


def _words(texts: list[bytes]) -> _Words:
    """Words are read eight bytes at a time, all words at once."""
    joined = b"\n".join([b"", *texts, b"\n" * 8])
    space = IS_SPACE[np.frombuffer(joined, np.uint8)]
    start, end = (np.flatnonzero(x) + 1 for x in (space[:-1] & ~space[1:], ~space[:-1] & space[1:]))
    eight, size = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,)), end - start
    hashes = _mix((eight[start] & _LOW_BYTES[np.minimum(size, 8)]) ^ (size.astype(np.uint64) * _FACTOR))
    rest = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    for done in range(8, LONG_WORD, 8):
        rest = rest[size[rest] > done]
        more = eight[start[rest] + done] & _LOW_BYTES[np.minimum(size[rest] - done, 8)]
        hashes[rest] = _mix(hashes[rest] * _FACTOR + more)
    for i in np.flatnonzero(size > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(joined[start[i]:end[i]])
    first = np.searchsorted(start, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    return _Words(hashes, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def _span_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive entries of `words`."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    out = words[:n].copy()
    for i in range(1, size):
        out *= _FACTOR
        out += words[i:i + n]
    out ^= out >> np.uint64(29)
    return (out * _FACTOR).view(np.int64)


def _anchor_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all spans of anchor length.

    An anchor only nominates windows, so its upper bits do and make the shuffle smaller.
    """
    return _span_hashes(words, ANCHOR) & -(1 << (64 - ANCHOR_BITS))


def _anchors(words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the anchors at covered positions."""
    places = np.flatnonzero(_COVERED[(np.arange(len(words.text)) - words.first[words.text]) % PERIOD] & words.whole(ANCHOR))
    return places, _anchor_hashes(words.hashes)[places]


def _holders(key: np.ndarray, doc: np.ndarray, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Rows (spread, key, doc_id) of one batch, once for each key and document.

    Keys that several documents of the batch hold are settled here: only the smallest
    document's row still has to meet other batches (spread 0); the others are known to
    share the key and get a positive `spread`, so a key that is everywhere travels as
    one row per batch.  With `earlier` false, the smallest one is known to share it, too.
    """
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    ties = np.flatnonzero(np.r_[False, same] | np.r_[same, False])[:len(key)]
    tied = order[ties]
    order[ties] = tied[np.lexsort((doc[tied], key[tied]))]

    sorted_doc = doc[order]
    first = np.r_[True, ~same][:len(key)]
    fresh = first | np.r_[True, sorted_doc[1:] != sorted_doc[:-1]][:len(key)]
    spread = np.full(len(key), -1, np.int32)  # in the order of the input: equal ids in a row compress well in the shuffle
    spread[order[fresh]] = np.where(first, 0, 1 + sorted_doc % 1021)[fresh]
    kept = spread >= 0
    yield record_batch(HOLDERS, spread[kept], key[kept], doc[kept])
    if not earlier:
        order, first = order[fresh], first[fresh]
        shared = order[first & np.r_[~first[1:], False][:len(first)]]
        yield record_batch(HOLDERS, 1 + doc[shared] % 1021, key[shared], doc[shared])


def _shared_keys(holders: DataFrame, earlier: bool) -> DataFrame:
    """Per document the keys that another document (with `earlier`: a smaller id) holds, too."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, "key"):
            key, spread, doc = (table.column(c).to_numpy() for c in ("key", "spread", "doc_id"))
            sizes = np.diff(np.r_[starts, len(key)])
            # Documents still open at a key are sorted in front, smallest first.
            least = np.repeat(doc[starts], sizes)
            most = np.repeat(np.maximum.reduceat(np.where(spread == 0, doc, np.iinfo(np.int64).min), starts), sizes)
            keep = (spread > 0) | (doc > least) | (not earlier) & (most > least)
            yield pa.record_batch([pa.array(doc[keep]), pa.array(key[keep])], names=["doc_id", "key"])

    rows = (holders.repartition("key", "spread").sortWithinPartitions("key", "spread", "doc_id")
            .mapInArrow(scan, "doc_id long, key long"))
    return rows.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = []
        for part in _slices(b.filter(pc.is_valid(b.column("doc_id")))):
            words = _words(_texts(part))
            places, keys = _anchors(words)
            text = words.text[places]
            long = np.diff(words.first)[text] >= WINDOW
            found.append((keys[long], part.column("doc_id").to_numpy()[text[long]]))
        if found:
            yield from _holders(*map(np.concatenate, zip(*found)), earlier=False)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = []
        for part in _slices(b.filter(pc.is_valid(b.column("keys")))):
            words = _words(_texts(part))
            places, keys = _anchors(words)
            # Whoever has an anchor that is shared is among those that share it, so one set does for all texts.
            hit = pc.is_in(pa.array(keys), value_set=part.column("keys").flatten()).to_numpy(zero_copy_only=False)
            hits = np.zeros(len(words.text) + 1, np.int64)
            hits[places[hit] + 1] = 1
            hits = np.cumsum(hits)
            starts = np.flatnonzero(words.whole(WINDOW))
            starts = starts[hits[starts + PERIOD] > hits[starts]]  # the anchors inside a window start 0 to 6 words after it
            found.append((_span_hashes(words.hashes, WINDOW)[starts], part.column("doc_id").to_numpy()[words.text[starts]]))
        if found:
            yield from _holders(*map(np.concatenate, zip(*found)), earlier=True)


def _repeated_words(texts: list[bytes], earlier: pa.Array) -> tuple[_Words, np.ndarray]:
    """The words of `texts`, and which of them lie in windows that `earlier` lists for their text."""
    words = _words(texts)
    starts = np.flatnonzero(words.whole(WINDOW))

    def own(keys: np.ndarray, text: np.ndarray) -> pa.Array:  # equal for equal keys of one text only
        return pa.array(keys.view(np.uint64) + text.astype(np.uint64) * _FACTOR)

    listed = own(earlier.flatten().to_numpy(), pc.list_parent_indices(earlier).to_numpy())
    hit = pc.is_in(own(_span_hashes(words.hashes, WINDOW)[starts], words.text[starts]), value_set=listed)
    starts = starts[hit.to_numpy(zero_copy_only=False)]
    edges = np.zeros(len(words.text) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return words, np.cumsum(edges[:-1]) > 0


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for part in _slices(b):
            totals, removed, kept = [], [], []
            texts, listed = _texts(part), part.column("keys").is_valid().to_pylist()
            words, out = _repeated_words([t if some else b"" for t, some in zip(texts, listed)], part.column("keys"))
            for text, low, high in zip(texts, words.first.tolist(), words.first[1:].tolist()):
                own = text.split()
                totals.append(len(own))
                if out[low:high].any():
                    own = list(compress(own, (~out[low:high]).tolist()))
                removed.append(totals[-1] - len(own))
                kept.append(b" ".join(own))
            yield pa.record_batch([part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the words inside 13-word windows that a document with a smaller id has, too.

    Returns (doc_id, n_words, n_removed, kept_text) for every row; kept words are joined by
    one space.  Windows are judged on the input, so what goes does not depend on order.
    Words are separated by ASCII white space and compared byte by byte.  Null and empty
    texts have no words; texts under 13 words stay whole.  Rows that repeat an id are not
    earlier than each other, and rows with a null id neither lose words nor count as
    earlier.  Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    anchors = _shared_keys(rows.mapInArrow(_anchor_rows, HOLDER), earlier=False)
    # Both joins keep all documents on the left, so Spark shuffles their texts once for the two.
    windows = (rows.join(anchors, "doc_id", "left").select("doc_id", "text", "keys")
               .mapInArrow(_window_rows, HOLDER))
    return (rows.join(_shared_keys(windows, earlier=True), "doc_id", "left").select("doc_id", "text", "keys")
            .mapInArrow(_cut_rows, "doc_id long, n_words long, n_removed long, kept_text string"))
