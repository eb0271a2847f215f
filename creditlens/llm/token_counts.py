"""Exact SentencePiece token counts of whole texts, huge ones in overlapping chunks.

A long text is encoded chunk by chunk, each chunk starting inside the one before it.  Two
neighbouring encodings are spliced at a boundary that both of them have inside the overlap
and that is proven stable: no piece of the vocabulary has a space after another character,
so between a character and a following space every encoding of any surrounding text ends a
token, and merges on one side never depend on the other.  If the overlap has no such place
(a very long word), it is doubled until one is found or the text ends.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 18
OVERLAP = 1 << 10

_STABLE = re.compile(r"[^ ▁](?=[ ▁])")


def load_model(path: str) -> bytes:
    """The model file, read once by the caller and shipped to the tasks (a few hundred KB)."""
    with open(path, "rb") as f:
        return f.read()


def require_stable_spaces(sp: spm.SentencePieceProcessor) -> None:
    """Raise if some piece has a space behind another character: no boundary is then proven."""
    for i in range(sp.vocab_size()):
        if re.search("[^▁]▁", sp.id_to_piece(i)):
            raise ValueError("this vocabulary merges across spaces; texts can't be spliced there")


def _starts(sp: spm.SentencePieceProcessor, text: str) -> list[int]:
    """Offset of each token of `text`, in bytes."""
    return [p.begin for p in sp.encode(text, return_type="proto").pieces]


def _splice(text: str, left: int, end: int, ours: tuple[int, list[int]],
            theirs: tuple[int, list[int]]) -> tuple[int, int] | None:
    """Tokens that two encodings have before a stable boundary they share in text[left:end]."""
    for m in _STABLE.finditer(text, left, end):
        before = []
        for base, starts in (ours, theirs):
            offset = len(text[base:m.end()].encode())
            i = bisect_left(starts, offset)
            if i < len(starts) and starts[i] == offset:
                before.append(i)
        if len(before) == 2:
            return before[0], before[1]
    return None


def count_tokens(sp: spm.SentencePieceProcessor, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of `text`, equal to that of encoding it in one piece."""
    if len(text) <= chunk:
        return len(sp.encode(text, num_threads=1))
    total, counted = 0, 0  # tokens before the current chunk's splice, in all and in this chunk
    base, end, width = 0, chunk, overlap
    starts = _starts(sp, text[:end])
    while end < len(text):
        left = end - width
        if left <= base:  # nothing stable in the whole chunk: encode a longer one from its start
            end, width = min(len(text), 2 * end - base), overlap
            starts = _starts(sp, text[base:end])
            continue
        right = min(len(text), end + chunk)
        follow = _starts(sp, text[left:right])
        if found := _splice(text, left, end, (base, starts), (left, follow)):
            total += found[0] - counted
            base, end, width, starts, counted = left, right, overlap, follow, found[1]
        else:
            width *= 2
    return total + len(starts) - counted


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Columns (doc_id, n_bytes, n_tokens, over_limit) for every row of `docs`.

    Counts are those of the model's own encoding without begin, end or other added tokens.
    A null text counts as empty (no bytes, no tokens); repeated rows and null ids are kept,
    other columns are ignored, and an empty table gives an empty result.
    """
    require_stable_spaces(spm.SentencePieceProcessor(model_proto=model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = spm.SentencePieceProcessor(model_proto=model)
        for b in batches:
            texts = b.column(1).to_pylist()
            yield pa.record_batch([b.column(0), b.column(2),
                                   pa.array([count_tokens(sp, t) if t else 0 for t in texts], pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, kind).withColumn("over_limit", F.col("n_tokens") > limit)
