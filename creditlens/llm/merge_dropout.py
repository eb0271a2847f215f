"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

BPE keeps an agenda of neighbouring symbols whose joined text is a piece, and always takes
the one with the best score, leftmost first.  With merge-dropout each candidate taken from
the agenda is skipped with a given probability, so a model sees several segmentations of
the same words.  Here the decision is a keyed hash: a rerun gives the same tokens on any
cluster, and another seed gives others.  The seed, the document, the word's place in it and
the candidate's place in the word decide the skip, so every occurrence of a word is drawn
and merged on its own.  With probability 0 the tokens are those of the SentencePiece
library, and common words are merged once per batch.

No piece has a space behind another character, so words never influence each other.  The
words of many documents are merged side by side: numpy arrays with a row per word take
one agenda step for all rows at once.  Very long words go through a heap of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.token_counts import require_stable_spaces

LONG_WORD = 48
BATCH_CHARS = 1 << 22

_NONE = np.int32(2**31 - 1)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_SPACE, _LOWER_BLOCK = 0x20, 0x2581


class Merges:
    """What the encoder needs from a model: symbols of characters, merges and their order."""

    def __init__(self, model: bytes):
        sp = spm.SentencePieceProcessor(model_proto=model)
        require_stable_spaces(sp)
        self.size = n = sp.vocab_size()
        pieces = {sp.id_to_piece(i): i for i in range(n)
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.texts = [b""] * n
        for piece, i in pieces.items():
            self.texts[i] = piece.replace("▁", " ").encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            self.texts[i] = bytes([b])
        # A character outside the vocabulary is a symbol of its own, above the piece ids.
        self.symbols = n + np.arange(0x110000, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1 and piece != "▁":
                self.symbols[ord(piece)] = i
        self.symbols[_SPACE] = space = pieces["▁"]
        scores = np.array([sp.get_score(i) for i in range(n)])
        self.order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        def symbol(text: str) -> int | None:
            if len(text) == 1:
                return space if text == "▁" else int(self.symbols[ord(text)])
            return pieces.get(text)

        joined = {(a << 21) + b: i for piece, i in pieces.items() for k in range(1, len(piece))
                  if (a := symbol(piece[:k])) is not None and (b := symbol(piece[k:])) is not None}
        self._index(joined)

    def _index(self, joined: dict[int, int]) -> None:
        """A table with two possible slots for each pair of symbols."""
        self.bits = 64 - max(4, (8 * len(joined)).bit_length())
        self.keys = np.full(1 << (64 - self.bits), -1, np.int64)
        self.joined = np.full(len(self.keys), -1, np.int32)
        for key, value in joined.items():
            slots = self._slots(np.array([key]))
            at, moves = int(slots[0][0]), 0
            while key != -1:
                old = int(self.keys[at]), int(self.joined[at])
                self.keys[at], self.joined[at] = key, value
                key, value = old
                if key != -1:
                    one, two = (int(s[0]) for s in self._slots(np.array([key])))
                    at, moves = (two if at == one else one), moves + 1
                    if moves > 500:
                        raise ValueError("the merge table can't be indexed")

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, shift = keys.view(np.uint64), np.uint64(self.bits)
        return (k * _A) >> shift, (k * _B) >> shift

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols make together, or -1."""
        keys = (left << 21) + right
        one, two = self._slots(keys)
        return np.where(self.keys[one] == keys, self.joined[one],
                        np.where(self.keys[two] == keys, self.joined[two], -1))


def _skipped(key: np.ndarray, left: np.ndarray, right: np.ndarray, end: np.ndarray, limit: np.uint64) -> np.ndarray:
    """Whether the candidate text[left:right] + text[right:end] is dropped."""
    h = key + left.astype(np.uint64) * _A + right.astype(np.uint64) * _B + end.astype(np.uint64) * _C
    h ^= h >> np.uint64(32)
    h *= _B
    h ^= h >> np.uint64(29)
    return h * _A < limit


def _merge_words(merges: Merges, symbols: np.ndarray, key: np.ndarray, limit: np.uint64) -> np.ndarray:
    """Final symbols of words of equal length, a row per word; merged places are -1."""
    count, width = symbols.shape
    out, rows = symbols.copy(), np.arange(count)
    sym = symbols.copy()
    after = np.tile(np.arange(1, width + 2, dtype=np.int8), (count, 1))
    before = np.tile(np.arange(-1, width, dtype=np.int8), (count, 1))
    best = np.full((count, width), _NONE, np.int32)
    made = np.full((count, width), -1, np.int32)

    def consider(r, left, right):
        piece = merges.join(sym[r, left], sym[r, right])
        drop = _skipped(key[r], left, right, after[r, right], limit)
        made[r, left] = piece
        best[r, left] = np.where((piece >= 0) & ~drop, merges.order[piece] * 64 + left, _NONE)

    r, c = np.divmod(np.arange(count * (width - 1)), max(width - 1, 1))
    consider(r, c, c + 1)
    while len(sym):
        top = best.min(axis=1)
        r = np.flatnonzero(top != _NONE)
        if 2 * len(r) < len(sym) or not len(r):  # finished words leave
            out[rows] = sym
            sym, after, before, best, made, top = (x[r] for x in (sym, after, before, best, made, top))
            rows, key = rows[r], key[r]
            r = np.arange(len(r))
            if not len(r):
                break
        i = top[r] & 63
        j = after[r, i]
        k = after[r, j]
        sym[r, i], sym[r, j] = made[r, i], -1
        best[r, i] = best[r, j] = _NONE
        after[r, i] = k
        inner = k < width
        before[r[inner], k[inner]] = i[inner]
        consider(r[inner], i[inner], k[inner])
        h = before[r, i]
        inner = h >= 0
        consider(r[inner], h[inner], i[inner])
    return out


def _merge_long_word(merges: Merges, symbols: np.ndarray, key: np.ndarray, limit: np.uint64) -> np.ndarray:
    """The same for one word of any length, with a heap as the agenda."""
    n = len(symbols)
    sym, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def consider(left: np.ndarray, right: np.ndarray) -> None:
        ends = np.array([after[x] for x in right.tolist()])
        pieces = merges.join(np.array([sym[x] for x in left.tolist()]), np.array([sym[x] for x in right.tolist()]))
        drop = _skipped(key, left, right, ends, limit)
        for a, b, e, piece, out in zip(left.tolist(), right.tolist(), ends.tolist(), pieces.tolist(), drop.tolist()):
            if piece >= 0 and not out:
                heapq.heappush(agenda, (int(merges.order[piece]), a, b, e, piece))

    if n > 1:
        consider(np.arange(n - 1), np.arange(1, n))
    while agenda:
        _, a, b, end, piece = heapq.heappop(agenda)
        if sym[a] < 0 or sym[b] < 0 or after[a] != b or after[b] != end:
            continue  # one of the two has been merged meanwhile
        sym[a], sym[b], after[a] = piece, -1, end
        if end < n:
            before[end] = a
            consider(np.array([a]), np.array([end]))
        if before[a] >= 0:
            consider(np.array([before[a]]), np.array([a]))
    return np.array(sym)


def _word_keys(symbols: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row's word and draw."""
    key = draw.copy()
    for column in symbols.T:
        key = (key ^ column.astype(np.uint64)) * _A
        key ^= key >> np.uint64(31)
    return key


def _merge_distinct(merges: Merges, symbols: np.ndarray) -> np.ndarray:
    """`_merge_words` without dropout, run once for all rows with the same word."""
    key, limit = _word_keys(symbols, np.zeros(len(symbols), np.uint64)), np.uint64(0)
    _, first, own = np.unique(key, return_index=True, return_inverse=True)
    if not np.array_equal(symbols[first][own], symbols):  # two words share a key
        return _merge_words(merges, symbols, key, limit)
    return _merge_words(merges, symbols[first], key[first], limit)[own]


def encode_texts(merges: Merges, texts: list[str], keys: np.ndarray, dropout: float, seed: int = 0,
                 long_word: int = LONG_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one after another, and how many each text has.

    `keys` has a 64-bit number for each text; it, a word's place and `seed` make the word's draw.
    """
    limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
    lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    codes = np.frombuffer("".join([" " + t for t in texts if t]).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    sym = merges.symbols[codes]
    space = codes == _SPACE
    head = space & ~np.r_[False, space[:-1]][:len(space)]
    head[starts[lengths > 0]] = True
    words = np.flatnonzero(head)
    sizes = np.diff(np.r_[words, len(codes)])
    doc = np.repeat(np.arange(len(texts)), lengths)[words]
    seeded = keys.view(np.uint64) + np.uint64(seed * int(_C) % 2**64)
    draw = (seeded[doc] + (words - starts[doc]).astype(np.uint64) * _A) * _B
    draw ^= draw >> np.uint64(32)
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        if 1 < size <= long_word:
            places = words[own][:, None] + np.arange(size)
            word = sym[places]
            sym[places] = (_merge_words(merges, word, _word_keys(word, draw[own]), limit) if limit
                           else _merge_distinct(merges, word))
        elif size > long_word:
            for w in own.tolist():
                place = slice(words[w], words[w] + size)
                key = _word_keys(sym[place][None, :], draw[w:w + 1])
                sym[place] = _merge_long_word(merges, sym[place], key, limit)
    kept = np.flatnonzero(sym >= 0)
    ids, doc = sym[kept], np.repeat(np.arange(len(texts)), lengths)[kept]
    strange = ids >= merges.size  # characters without a piece become their bytes
    point = ids[strange] - merges.size
    spread = np.ones(len(ids), np.int64)
    spread[strange] = 1 + (point > 0x7F).astype(np.int64) + (point > 0x7FF) + (point > 0xFFFF)
    out = np.repeat(ids, spread)
    raw = point.astype(np.uint32).tobytes().decode("utf-32-le").encode()
    out[np.repeat(strange, spread)] = merges.byte_ids[np.frombuffer(raw, np.uint8)]
    return out.astype(np.int32), np.bincount(np.repeat(doc, spread), minlength=len(texts))


def decode_ids(merges: Merges, ids: list[int]) -> str:
    """The text that `ids` encode, whatever merges were dropped."""
    return b"".join(map(merges.texts.__getitem__, ids))[1:].decode("utf-8", "replace")


def encode_with_dropout(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (doc_id, token_ids, n_tokens, lossless) for every row of `docs`.

    `lossless` says that decoding the tokens gave the text back.  A null or empty text has
    no tokens.  Rows that repeat an id and a text get the same tokens.  Other columns are
    ignored; an empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(model)
        for batch in batches:
            if not batch.num_rows:
                continue
            part_of = np.cumsum(batch.column(3).to_numpy()) // BATCH_CHARS
            cuts = np.flatnonzero(np.r_[True, part_of[1:] != part_of[:-1]])
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
                part = batch.slice(a, b - a)
                texts = part.column(1).to_pylist()
                ids, counts = encode_texts(merges, texts, part.column(2).to_numpy(), dropout, seed)
                ends = np.r_[0, np.cumsum(counts)]
                whole = [decode_ids(merges, ids[s:e].tolist()) == t for s, e, t in zip(ends, ends[1:], texts)]
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                                       pa.array(counts, pa.int64()), pa.array(whole, pa.bool_())],
                                      names=["doc_id", "token_ids", "n_tokens", "lossless"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.xxhash64(F.lit(seed), F.col(id_col), text).alias("key"),
                       F.length(text).cast("long").alias("size"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, n_tokens long, lossless boolean")
