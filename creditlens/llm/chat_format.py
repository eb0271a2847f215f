"""Chat transcripts rebuilt from event logs and rendered for training.

A log has one row per event: `message` opens a message, `delta` appends streamed text to
one, `edit` replaces its text, `regenerate` empties it so that later deltas start afresh.
Events are partitioned by conversation and sorted by message and sequence number, so a
task folds a stream of rows and holds one message at a time, however long a conversation.

Each message becomes one segment, `### role: text</turn>` and a line end.  A backslash
inside every `##` and `</` of a text keeps it from looking like a mark of the template, and
`read_back` takes it out again.  The loss mask covers the text of assistant messages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GUARDED = re.compile(r"\\|(?<=#)#|(?<=<)/")
_GUARD = re.compile(r"\\(.)", re.S)
_SEGMENT = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.S)

SEGMENTS = "conv_id long, position long, segment string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _GUARDED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _GUARD.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message's segment and the span of it, in code points, under the loss mask."""
    head = "### " + escape(role).replace(":", "\\:") + ": "
    body = escape(text)
    end = len(head) + len(body) if role == "assistant" else len(head)
    return head + body + "</turn>\n", len(head), end


def events_of_turns(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as an event log."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                        F.lit(None).cast("long").alias("target"), "role", "text")


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """Final (conversation, role, text) of each message, from sorted events."""
    now, parts = None, []
    for b in batches:
        for conv, slot, kind, role, text in zip(*(b.column(c).to_pylist() for c in range(5))):
            if now is None or kind == "message" or now[:2] != (conv, slot):
                if now:
                    yield now[0], now[2], "".join(parts)
                now, parts = (conv, slot, role), []
            elif kind in ("edit", "regenerate"):
                parts = []
            if kind != "regenerate":
                parts.append(text)
    if now:
        yield now[0], now[2], "".join(parts)


def format_conversations(events: DataFrame) -> DataFrame:
    """One rendered segment per final message, numbered by position in its conversation.

    `events` has (conv_id, seq, kind, target, role, text); `target` is the sequence number of
    the message that a delta, edit or regeneration changes.  Null texts and roles count as
    empty.  Messages with equal sequence numbers all stay, ordered by role and text; a change
    whose message is missing opens one; rows without a conversation form one of their own.
    Other columns are ignored; an empty log gives an empty result.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last, position = [], object(), 0
        for conv, role, text in _messages(batches):
            position = position + 1 if conv == last else 0
            last = conv
            rows.append((conv, position, *render(role, text)))
            if len(rows) == 2000:
                yield _segments(rows)
                rows = []
        if rows:
            yield _segments(rows)

    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "role"))
    slot = F.coalesce("target", "seq").cast("long").alias("slot")
    log = events.select(F.col("conv_id").cast("long").alias("conv_id"), slot, "kind", role, text, "seq")
    return (log.repartition("conv_id").sortWithinPartitions("conv_id", "slot", "seq", "role", "text")
            .drop("seq").mapInArrow(fold, SEGMENTS))


def _segments(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "position", "segment", "loss_start", "loss_end"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_back(segments: DataFrame) -> DataFrame:
    """Parse rendered segments into digests of each conversation's turns and masked text."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, last = [], object()
        for b in batches:
            for conv, _, segment, start, end in zip(*(c.to_pylist() for c in b.columns)):
                if conv != last:
                    last = conv
                    done.append([conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                role, text = map(unescape, _SEGMENT.fullmatch(segment).groups())
                loss = unescape(segment[start:end])
                own = done[-1]
                own[1] += 1
                own[2].update(f"{role}\n{text}\n".encode())
                own[3] += len(loss)
                own[4].update(loss.encode())
                own[5] += len(segment)
            if len(done) > 1:
                yield _digests(done[:-1])
                done = done[-1:]
        if done:
            yield _digests(done)

    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        fold, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long"))


def _digests(rows: list[list]) -> pa.RecordBatch:
    conv, turns, text, chars, loss, total = zip(*rows)
    return pa.record_batch([pa.array(conv, pa.int64()), pa.array(turns), pa.array([h.hexdigest() for h in text]),
                            pa.array(chars), pa.array([h.hexdigest() for h in loss]), pa.array(total)],
                           names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
