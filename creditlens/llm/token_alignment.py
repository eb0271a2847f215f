"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both encodings of a text cover the same bytes.  Where a token of each ends, the text is cut,
and the tokens between two cuts form a group.  Every pair of tokens in a group is a link.

A very long document is encoded in chunks of its bytes by many tasks.  Each tokenizer may only
be interrupted where its own encoding can't depend on what lies on the other side, so a
chunk's two token lists cover slightly different bytes.  What a chunk knows is a `Fragment`:
an open head up to the first common end, the closed groups behind it, and an open tail.
Joining neighbouring fragments is associative: the tail of one and the head of the next are
aligned again, all else is kept.  So the fragments of a document are joined as a tree.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece as spm
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.runs import stage
from creditlens.llm.token_counts import require_stable_spaces

CHUNK = 1 << 15  # characters that one task encodes at once
FAN = 16  # fragments joined in one step of the tree
PAIRS_AT_ONCE = 1 << 22  # rows of the pair table that a task looks up at once

_ID = 20  # bits of a token id, below the place where the token ends
_IDS = (1 << _ID) - 1

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# These splits always end between a letter and a sentence mark, and before common white space.
_A_STABLE = re.compile(r"(?<=[A-Za-z])(?=[.,;:!?])|(?<=\S)(?=[ \t\n])")
# No piece has a space behind another character.
_B_STABLE = re.compile(r"(?<=[^ ])(?= .)", re.S)

Batches = Iterator[pa.RecordBatch]


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), from the contents of their files."""

    def __init__(self, a_json: str, b_model: bytes):
        letters, kept = _byte_letters(), json.loads(a_json)
        names = {token: i for token, i in kept["model"]["vocab"].items() if i not in {t["id"] for t in kept["added_tokens"]}}
        merged = [names["".join(m if isinstance(m, list) else m.split(" "))] for m in kept["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("this vocabulary's ids don't follow the order of its merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in names.items()}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = spm.SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        self.a_size, self.b_size = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(x) for x in self.b_bytes])
        self.a_size[list(ranks.values())] = [len(x) for x in ranks]

    def fragments(self, rows: list[tuple[str, int, str, int]]) -> Iterator[tuple[Fragment, bool]]:
        """For (text for A, its first byte, text for B, its first byte): the fragment, and whether all bytes are covered.

        A text for B begins with a space, which the model itself puts before what it encodes.
        """
        a_ids = (self.a.encode_ordinary(r[0]) for r in rows)
        b_ids = self.b.encode([r[2][1:] for r in rows], num_threads=1)
        for (_, a_from, b_text, b_from), a, b in zip(rows, a_ids, b_ids):
            # A merges the text's own bytes, so only B may write others.
            covered = b"".join(map(self.b_bytes.__getitem__, b)) == b_text.encode()
            yield align(_tokens(a, self.a_size, a_from), _tokens(b, self.b_size, b_from)), covered


@lru_cache(maxsize=1)
def _loaded(a_json: str, b_model: bytes) -> TokenizerPair:
    return TokenizerPair(a_json, b_model)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _tokens(ids: list[int], sizes: np.ndarray, start: int) -> np.ndarray:
    """Each token as the byte where it ends, above its id."""
    ids = np.array(ids, np.int64)
    return (np.cumsum(sizes[ids]) + start << _ID) | ids


@dataclass
class Groups:
    """Closed groups: their text, counts, and how often each pair of ids is linked."""
    text: str
    n_groups: int
    n_a: int
    n_b: int
    n_links: int
    pairs: np.ndarray  # sorted, A's id above B's
    times: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        if not self.n_groups or not other.n_groups:
            return self if self.n_groups else other
        pairs, times = _summed(np.r_[self.pairs, other.pairs], np.r_[self.times, other.times])
        return Groups(f"{self.text};{other.text}", self.n_groups + other.n_groups, self.n_a + other.n_a,
                      self.n_b + other.n_b, self.n_links + other.n_links, pairs, times)


@dataclass
class Fragment:
    """Aligned tokens of a range of bytes.  Without a common end (`cut`), all of them are in the head."""
    head: tuple[np.ndarray, np.ndarray]
    groups: Groups
    tail: tuple[np.ndarray, np.ndarray]
    cut: bool


_NONE = np.zeros(0, np.int64)
NO_GROUPS = Groups("", 0, 0, 0, 0, _NONE, _NONE)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, times, len(keys)).astype(np.int64)


@lru_cache(maxsize=None)
def _written(bits: int) -> np.ndarray:
    """Every id of so many bits as text, followed by each of the three marks."""
    return np.array([[f"{i}{mark}" for i in range(1 << bits)] for mark in ",|;"], object)


def _distinct(group: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each id once per group: groups, ids, how often each occurs, and the new group sizes."""
    keys, times = np.unique(group << _ID | ids, return_counts=True)
    return keys >> _ID, keys & _IDS, times, np.bincount(keys >> _ID, minlength=n)


def closed_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Groups:
    """Groups of the tokens a and b, given how many of each belong to every group."""
    if not len(a_sizes):
        return NO_GROUPS
    n_groups, n_links = len(a_sizes), int(a_sizes @ b_sizes)
    number, a_ends, b_ends = np.arange(n_groups), np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_group, b_group, a, b = np.repeat(number, a_sizes), np.repeat(number, b_sizes), a & _IDS, b & _IDS

    # A group's tokens of B stand behind those of A, so each token moves by the other side's tokens before it.
    marks, ids = np.zeros(len(a) + len(b), np.int8), np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + (b_ends - b_sizes)[a_group]] = a
    ids[np.arange(len(b)) + a_ends[b_group]] = b
    marks[a_ends + b_ends - b_sizes - 1], marks[a_ends + b_ends - 1] = 1, 2
    text = "".join(_written(max(16, int(ids.max()).bit_length()))[marks, ids])
    counts = n_groups, len(a), len(b), n_links

    a_times = b_times = None
    if n_links > 8 * len(ids):  # in long groups, ids that repeat are paired once and counted
        a_group, a, a_times, a_sizes = _distinct(a_group, a, n_groups)
        b_group, b, b_times, b_sizes = _distinct(b_group, b, n_groups)
    partners = b_sizes[a_group]
    first = np.cumsum(partners) - partners - (np.cumsum(b_sizes) - b_sizes)[a_group]
    theirs = np.arange(partners.sum()) - np.repeat(first, partners)
    pairs = np.repeat(a << _ID, partners) | b[theirs]
    if a_times is None:
        return Groups(text[:-1], *counts, *np.unique(pairs, return_counts=True))
    return Groups(text[:-1], *counts, *_summed(pairs, np.repeat(a_times, partners) * b_times[theirs]))


def align(a: np.ndarray, b: np.ndarray) -> Fragment:
    """The fragment of two token lists."""
    common = np.intersect1d(a >> _ID, b >> _ID, assume_unique=True)
    if not len(common):
        return Fragment((a, b), NO_GROUPS, (_NONE, _NONE), False)
    i, j = (np.searchsorted(x, common + 1 << _ID) for x in (a, b))
    groups = closed_groups(a[i[0]:i[-1]], b[j[0]:j[-1]], i[1:] - i[:-1], j[1:] - j[:-1])
    return Fragment((a[:i[0]], b[:j[0]]), groups, (a[i[-1]:], b[j[-1]:]), True)


def _one_group(tokens: tuple[np.ndarray, np.ndarray]) -> Groups:
    return closed_groups(*tokens, *(np.array([len(t)]) for t in tokens))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ones."""
    seam = align(*(np.r_[x, y] for x, y in zip(left.tail if left.cut else left.head, right.head)))
    if not seam.cut:
        return Fragment(left.head, left.groups, seam.head, True) if left.cut else seam
    tail = right.tail if right.cut else seam.tail
    if not left.cut:
        return Fragment(seam.head, seam.groups + right.groups, tail, True)
    return Fragment(left.head, left.groups + _one_group(seam.head) + seam.groups + right.groups, tail, True)


def chunks(text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
    """The parts of `text` that A and B encode at a time, each with the byte where it begins."""
    starts, bytes_before = [0, 0], [0, 0]
    for nominal in range(size, len(text) + size, size):
        part = []
        for side, stable in enumerate((_A_STABLE, _B_STABLE)):
            found = stable.search(text, nominal) if nominal < len(text) else None
            own = text[starts[side]:found.start() if found else len(text)]
            part += [own, bytes_before[side]]
            starts[side] += len(own)
            bytes_before[side] += len(own.encode())
        if part[0] or part[2]:
            yield tuple(part)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_SUMMARY = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()),
                      ("pairs", pa.binary()), ("times", pa.binary())])
_OPEN = ["head_a", "head_b", "tail_a", "tail_b"]
_FRAGMENT = pa.schema([("row", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("covered", pa.bool_()),
                       ("cut", pa.bool_()), *((c, pa.binary()) for c in [*_OPEN, "pairs", "times"]),
                       *((c, pa.int64()) for c in _COUNTS), ("text", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _summary(doc_id: int | None, found: Fragment, covered: bool) -> dict:
    """A document's result row but for corpus-wide counts; all zero unless both encodings cover its bytes."""
    groups = _one_group(found.head) + found.groups if covered else NO_GROUPS
    return {"doc_id": doc_id, **{c: getattr(groups, c) for c in _COUNTS},
            "groups_sha256": hashlib.sha256(groups.text.encode()).hexdigest() if covered else "",
            "pairs": groups.pairs.tobytes(), "times": groups.times.tobytes()}


def _fragment_row(row: int, part: int, doc_id: int | None, found: Fragment, covered: bool) -> dict:
    tokens = zip(_OPEN, (*found.head, *found.tail))
    return {"row": row, "part": part, "doc_id": doc_id, "covered": covered, "cut": found.cut,
            **{c: t.tobytes() for c, t in tokens}, **{c: getattr(found.groups, c) for c in _COUNTS},
            "pairs": found.groups.pairs.tobytes(), "times": found.groups.times.tobytes(), "text": found.groups.text}


def _fragment(r: dict) -> Fragment:
    a, b, c, d, pairs, times = (np.frombuffer(r[x], np.int64) for x in [*_OPEN, "pairs", "times"])
    return Fragment((a, b), Groups(r["text"], r["n_groups"], r["n_a"], r["n_b"], r["n_links"], pairs, times), (c, d), r["cut"])


def _joined(table: pa.Table) -> pa.Table:
    """Up to FAN neighbouring fragments of a document as one."""
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    one = _fragment_row(rows[0]["row"], rows[0]["part"] // FAN, rows[0]["doc_id"], reduce(join, map(_fragment, rows)),
                        all(r["covered"] for r in rows))
    return pa.Table.from_batches([_batch([one], _FRAGMENT)])


def _summaries(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Per row of (doc_id, text): its counts, the digest of its groups and its linked pairs."""
    def encode_whole(batches: Batches) -> Batches:
        pair = _loaded(a_json, b_model)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [" " + t for t in part.column(1).to_pylist()]
                found = pair.fragments([(t, 0, t, 0) for t in texts])
                yield _batch([_summary(d, f, ok and len(t) > 1) for d, t, (f, ok) in zip(part.column(0).to_pylist(), texts, found)],
                             _SUMMARY)

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                parts = [(row, i, doc_id, *c) for i, c in enumerate(chunks(" " + text, CHUNK))]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*parts), kinds)], names=names)

    def encode_parts(batches: Batches) -> Batches:
        pair = _loaded(a_json, b_model)
        for batch in batches:
            for part in (batch.slice(i, 20) for i in range(0, batch.num_rows, 20)):
                row, number, doc_id, *text = (c.to_pylist() for c in part.columns)
                found = pair.fragments(list(zip(*text)))
                yield _batch([_fragment_row(*r, *f) for *r, f in zip(row, number, doc_id, found)], _FRAGMENT)

    def finish(batches: Batches) -> Batches:
        for batch in batches:
            for r in batch.to_pylist():
                yield _batch([_summary(r["doc_id"], _fragment(r), r["covered"])], _SUMMARY)

    names = ["row", "part", "doc_id", "a_text", "a_from", "b_text", "b_from"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    long = docs.where(F.length("text") > CHUNK).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = stage(long.mapInArrow(cut, _ddl(pa.schema(zip(names, kinds)))))
    fragments = parts.repartition("row", "part").mapInArrow(encode_parts, _ddl(_FRAGMENT))
    left = parts.agg(F.max("part")).first()[0] or 0
    while left:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(_joined, _ddl(_FRAGMENT))
        left //= FAN
    whole = docs.where(F.length("text") <= CHUNK).mapInArrow(encode_whole, _ddl(_SUMMARY))
    return whole.union(fragments.mapInArrow(finish, _ddl(_SUMMARY)))


def _pair_counts(rows: DataFrame) -> DataFrame:
    """Rows (a, pair, docs, best): how many documents link two ids, and whether that is the most for A's id."""
    def count(batches: Batches) -> Batches:
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            yield pa.record_batch([pa.array(x) for x in np.unique(pairs, return_counts=True)], names=["pair", "docs"])

    counts = stage(rows.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", _ID)))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))  # no more rows than A has ids
    return stage(counts.join(F.broadcast(most), "a").select("a", "pair", "docs", (F.col("docs") == F.col("most")).alias("best")))


def _with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add what the pairs in `counts` contribute to n_best and count_sum of each row."""
    table = counts.select("pair", "docs", "best").toArrow().sort_by("pair")
    known, docs, best = (table.column(c).to_numpy() for c in ("pair", "docs", "best"))

    def look_up(batches: Batches) -> Batches:
        for batch in batches:
            added = []
            for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int64)
                place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                times = np.where(known[place] == pairs, times, 0) if len(known) else times[:0]
                added.append((int(times @ best[place]), int(times @ docs[place])) if len(times) else (0, 0))
            for name, extra in zip(("n_best", "count_sum"), np.array(added, np.int64).reshape(-1, 2).T):
                i = batch.schema.get_field_index(name)
                batch = batch.set_column(i, name, pa.array(batch.column(i).to_numpy() + extra))
            yield batch

    return rows.mapInArrow(look_up, rows.schema)


def align_tokens(docs: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Alignment of tokenizer A (byte-level BPE) with B (SentencePiece) over every text, led by a space.

    Columns: doc_id; n_a, n_b, n_groups, n_links; n_best, the links whose pair of ids occurs in
    more documents than any other pair with the same A id, or as many; count_sum, the sum of
    these document counts over all links; groups_sha256, a digest of `a1,a2|b1;a3|b2,b3`.

    A text that is null or empty, or that one of the encodings doesn't reproduce, has no tokens:
    its counts are zero and its digest is an empty string.  Repeated rows count as documents of
    their own.  Other columns are ignored; an empty table gives an empty result.
    """
    require_stable_spaces(spm.SentencePieceProcessor(model_proto=b_model))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = stage(_summaries(texts, a_json, b_model))
    counts = _pair_counts(rows)
    sizes = counts.groupBy("a").count().orderBy("a").collect()  # no more rows than A has ids
    ends, total = [], 0
    for a, n in sizes:
        if not ends or total + n > PAIRS_AT_ONCE:
            ends, total = [*ends, a], 0
        total += n
    zero = F.lit(0).cast("long")
    rows = rows.select("*", zero.alias("n_best"), zero.alias("count_sum"))
    for i, low in enumerate(ends):
        own = counts.where(F.col("a") >= low)
        rows = _with_counts(rows, own.where(F.col("a") < ends[i + 1]) if i + 1 < len(ends) else own)
        if i + 1 < len(ends):
            rows = stage(rows)
    return rows.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")
