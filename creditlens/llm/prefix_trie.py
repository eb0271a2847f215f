"""Prefix trie of conversations, found by fixed-length blocks of turns.

Conversations that begin alike can share the computed state of what they have in common.
Every turn gets a key for the whole conversation up to it: the sum of hashes of each turn
with its position, so keys are running totals and a very long conversation is no large task.

Conversations are grouped by the digests of successive blocks of `BLOCK` turns first.  Where
all that share a beginning also share the next block, the block is one step for all its
turns.  Only where they diverge are they grouped again by every turn of the block.

Sums over a node's subtree need no walk up or down the trie.  A node belongs to its smallest
member, and from some turn on a conversation owns all nodes on its path.  So a subtree's
leaves, children and shared text are plain sums over the node's members, each of which knows
the turn from which it owns its path and the text it shares before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.runs import stage
from creditlens.operators.running import running_totals

BLOCK = 4
ID_RANGE = 1 << 16  # conversation ids listed in one row

_NO_ENDS = hashlib.sha256().hexdigest()


def _folded(total: Column) -> Column:
    return F.pmod(total, F.lit(1 << 62).cast("decimal(20,0)")).cast("long")


def _keyed_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, depth, chars, before, key, parent): each turn's place, text length and prefix keys."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    light = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("chars"), F.lit(1).alias("one"))
    placed = running_totals(light, ["conv_id"], ["turn", "a", "b"], {"depth": "one"})
    hashed = placed.select("conv_id", "depth", "chars", *(
        F.xxhash64("depth", c).cast("decimal(20,0)").alias(c) for c in ("a", "b")))
    sums = running_totals(hashed, ["conv_id"], ["depth"], {"sum_a": "a", "sum_b": "b", "up_to": "chars"})
    return sums.select(
        "conv_id", "depth", "chars", (F.col("up_to") - F.col("chars")).alias("before"),
        F.struct(_folded(F.col("sum_a")).alias("a"), _folded(F.col("sum_b")).alias("b")).alias("key"),
        F.struct(_folded(F.col("sum_a") - F.col("a")).alias("a"), _folded(F.col("sum_b") - F.col("b")).alias("b")).alias("parent"))


def _steps(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, run): the turns of each conversation, cut where some conversation may leave it.

    A run is a whole block where all conversations with the same beginning share the block,
    and a single turn elsewhere.
    """
    blocks = stage(turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "key", "parent", "chars", "before"))).alias("turns"))
        .select("conv_id", "turns", F.get("turns", F.lit(0))["parent"].alias("start"),
                F.element_at("turns", -1)["key"].alias("end")))
    shared = blocks.groupBy("start").agg((F.min("end") == F.max("end")).alias("together"))
    turn_by_turn = F.transform("turns", lambda t: F.array(t))
    return blocks.join(shared, "start").select("conv_id", F.explode(
        F.when(F.col("together"), F.array("turns")).otherwise(turn_by_turn)).alias("run"))


def _ids_digest(ends: DataFrame) -> DataFrame:
    """Rows (key, ends_sha256): digest of the comma-joined conv_ids of each key, in ascending order.

    Ids are joined by ranges first, so only a few texts of a key that very many
    conversations end at are hashed in sequence.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == now:
                    state.update(b",")
                else:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        if now:
            yield _digests([(*now, state.hexdigest())])

    texts = ends.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_join(
        F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    rows = texts.select("key.a", "key.b", "range", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "range")
    return rows.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                           names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Columns: conv_id, the smallest conversation that begins so; depth, its number of turns;
    parent_conv_id, the same of the beginning one turn shorter; n_convs, n_children, n_leaves;
    saved_tokens, the code points that conversations below share with an earlier one; and
    ends_sha256, a digest of the ids that end here.  Depth 0 stands for all conversations.

    Turns are taken by number, null first; of equal numbers any order that depends on role and
    text alone is kept.  Null roles and texts count as empty.  Repeated rows are turns of their
    own.  Rows without a conv_id take no part.  `conversations` may name conversations without
    turns.  Other columns are ignored; an empty table gives an empty result.
    """
    keyed = stage(_keyed_turns(turns))
    lengths = keyed.groupBy("conv_id").agg(F.max("depth").alias("n_turns"), F.sum("chars").alias("chars"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        lengths = ids.join(lengths, "conv_id", "full").select(
            "conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"), F.coalesce("chars", F.lit(0)).alias("chars"))
    lengths = stage(lengths)

    last = F.element_at("run", -1)
    steps = stage(_steps(keyed).join(lengths.drop("chars"), "conv_id").select(
        "conv_id", "run", "n_turns", F.get("run", F.lit(0))["depth"].alias("first"), last["depth"].alias("last"),
        last["key"].alias("key")))
    owners = steps.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("first").alias("first"), F.min(F.get("run", F.lit(0))["before"]).alias("before"),
        F.max(F.col("last") < F.col("n_turns")).alias("goes_on"))
    owned = owners.groupBy("conv_id").agg(F.min("first").alias("own_from"), F.min("before").alias("shared"),
                                          F.max(~F.col("goes_on")).alias("leaf"))
    members = stage(lengths.join(owned, "conv_id", "left").select(
        "conv_id", "n_turns", F.coalesce("own_from", F.col("n_turns") + 1).alias("own_from"),
        F.coalesce("shared", "chars").alias("shared"), F.coalesce("leaf", F.lit(False)).alias("leaf")))

    own_from, later = F.col("own_from"), F.col("own_from") > F.col("first")
    groups = steps.join(members.drop("n_turns"), "conv_id").groupBy("key").agg(
        F.min(F.struct("conv_id", "own_from")).alias("owner"), F.count("*").alias("n_convs"), F.any_value("run").alias("run"),
        F.count_if((F.col("last") < F.col("n_turns")) & (own_from <= F.col("last") + 1)).alias("n_next"),
        F.count_if("leaf").alias("n_leaves"), F.sum(F.when(later, F.col("shared")).otherwise(0)).alias("shared"),
        F.count_if(later).alias("later"))
    nodes = stage(groups.select("*", F.posexplode("run").alias("place", "turn")).select(
        "turn.key", "turn.parent", "turn.depth", "owner.conv_id", "owner.own_from", "n_convs",
        F.when(F.col("place") + 1 < F.size("run"), 1).otherwise(F.col("n_next")).alias("n_children"), "n_leaves",
        (F.col("shared") - F.col("later") * F.col("turn.before")).alias("saved_tokens")))

    # A conversation's first own node is the only one whose parent belongs to another.
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("own_from < depth").withColumn("parent_conv_id", F.col("conv_id"))
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                      F.count_if((F.col("n_turns") > 0) & (own_from <= 1)).alias("n_children"),
                      F.greatest(F.count_if("leaf"), F.lit(1)).alias("n_leaves"), F.sum("shared").alias("saved_tokens"))
    top = stage(top.where("n_convs > 0"))
    first = nodes.where("own_from = depth AND depth = 1").withColumn("parent_conv_id", top.select("conv_id").scalar())
    branches = nodes.where("own_from = depth AND depth > 1").join(parents, "parent")
    root_key = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("key")
    root = top.select("*", root_key, F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"))

    ends = steps.where("last = n_turns").select("key", "conv_id").union(
        members.where("n_turns = 0").select(root_key, "conv_id"))
    columns = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = inner.select(columns).union(first.select(columns)).union(branches.select(columns)).union(root.select(columns))
    return found.join(_ids_digest(ends), "key", "left").select(
        "conv_id", *(F.col(c).cast("long").alias(c) for c in columns[2:]),
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
