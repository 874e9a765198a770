"""A trie of conversations that begin alike, with what sharing their openings would save.

A node stands for one sequence of first turns. It is identified by a 128-bit digest that
combines the digests of its turns, so all prefixes of a conversation come from one running
sum, and the parent's digest from the node's own.

Figures of whole subtrees are summed in shards. A shard holds the turns of some
conversations: it gives each distinct prefix in it a slot in flat arrays, adds what each
node brings, and passes the sums from slot to parent slot, deepest nodes first. What the
shards found for the same node is then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize, ship_package

#: Longer conversations are summed in segments of this many turns.
SEGMENT_TURNS = 4096
#: Turns in a shard, about.
SHARD_TURNS = 500_000
#: A node with more than this share of all nodes as its children is joined by broadcast.
_HEAVY = 1 / 200
_IDS_IN_CHUNK = 4096
_NODE = ["a", "b"]
_PARENT = ["parent_a", "parent_b"]


def _prefixes(turns: DataFrame, segment: int) -> DataFrame:
    """One row per turn: (conv_id, depth, chars) and the digests of the prefix it ends and of that prefix's parent."""
    digest = lambda seed: F.xxhash64(F.lit(seed), "position", F.lit(seed), "role", "text")
    rows = turns.select(
        "conv_id", (F.col("position") + 1).cast("long").alias("depth"), F.char_length("text").cast("long").alias("chars"),
        digest(1).alias("own_a"), digest(2).alias("own_b"), F.floor(F.col("position") / segment).alias("segment"),
    )
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({k: F.bit_xor(f"own_{k}").over(so_far) for k in _NODE})
    # Later segments also hold all turns of the earlier ones.
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, 0)
    full = rows.where(F.col("depth") % segment == 0).select(
        "conv_id", (F.col("segment") + 1).alias("segment"), *[F.bit_xor(k).over(earlier).alias(f"before_{k}") for k in _NODE]
    )
    whole = lambda k: F.col(k).bitwiseXOR(F.coalesce(f"before_{k}", F.lit(0).cast("long")))
    return rows.join(full, ["conv_id", "segment"], "left").select(
        "conv_id", "segment", "depth", "chars", *[whole(k).alias(k) for k in _NODE],
        *[whole(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k in _NODE],
    )


def _subtree_sums(batches: Iterator[pd.DataFrame], segment: int) -> Iterator[pd.DataFrame]:
    """Sum ``leaves`` and ``saved`` of a shard's rows over subtrees, as far up as their segments reach."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    key = np.dtype([("a", "i8"), ("b", "i8")])
    digests = np.empty(len(rows), key)
    digests["a"], digests["b"] = rows["a"], rows["b"]
    # Distinct digests get the slots 0 to n-1: a perfect hash without gaps.
    nodes, first, slot = np.unique(digests, return_index=True, return_inverse=True)
    depth = rows["depth"].to_numpy()[first]
    if (depth[slot] != rows["depth"].to_numpy()).any():
        raise ValueError("two different openings have the same digest")
    parents = np.empty(len(nodes), key)
    parents["a"], parents["b"] = rows["parent_a"].to_numpy()[first], rows["parent_b"].to_numpy()[first]
    parent_slot = np.minimum(np.searchsorted(nodes, parents), len(nodes) - 1)
    inside = (nodes[parent_slot] == parents) & ((depth - 1) % segment != 0)
    sums = {}
    for name in ("leaves", "saved"):
        sums[name] = np.zeros(len(nodes), np.int64)
        np.add.at(sums[name], slot, rows[name].to_numpy(np.int64))
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        level = level[inside[level]]
        for values in sums.values():
            np.add.at(values, parent_slot[level], values[level])
    yield pd.DataFrame({"a": nodes["a"], "b": nodes["b"], **sums})


def _hash_of_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which arrive in order, in chunks."""
    node, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) != node:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(last: DataFrame) -> DataFrame:
    """Hash of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in chunks before the shuffle, so even a node that ends a large part of
    all conversations sends few rows to the task that hashes them one after the other.
    """
    chunks = last.groupBy(*_NODE, F.floor(F.col("conv_id") / _IDS_IN_CHUNK).alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    return chunks.repartition(*_NODE).sortWithinPartitions(*_NODE, "chunk").mapInPandas(
        _hash_of_ids, "a long, b long, ends_sha256 string"
    )


def _with_parents(nodes: DataFrame, parents: DataFrame, count: int) -> DataFrame:
    """Add each node's ``parent_conv_id``. Nodes with very many children, of which there are
    at most ``1 / _HEAVY``, are joined by broadcast, so their children stay where they are."""
    keyed = parents.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    heavy = F.col("n_children") > count * _HEAVY
    by_broadcast = nodes.join(F.broadcast(keyed.where(heavy).drop("n_children")), _PARENT, "left").where("parent_conv_id IS NOT NULL")
    few = keyed.where(~heavy).drop("n_children")
    others = nodes.join(F.broadcast(keyed.where(heavy)), _PARENT, "left_anti")
    return by_broadcast.unionByName(others.join(few, _PARENT))


def build_prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, segment: int = SEGMENT_TURNS) -> DataFrame:
    """One row per distinct opening (sequence of first turns) of the conversations.

    ``turns`` holds (conv_id, position, role, text): whole-number ids, and positions from 0
    on without gaps or repeats, as ``number_turns`` gives them; role and text are not NULL.
    ``conv_ids`` may list further conversations, which have no turns. Other columns are ignored.

    Returns ``conv_id`` (the smallest id of the node's conversations), ``depth`` (turns; the
    root has 0), ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (characters that the
    subtree's conversations need not repeat) and ``ends_sha256`` (hash of the ids that end
    here). Without any conversation the result is empty.
    """
    ship_package()
    paths = materialize(_prefixes(turns, segment), "conversation-prefixes")
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *_NODE)).alias("last")).select(
        "conv_id", *[F.col(f"last.{k}").alias(k) for k in _NODE])
    if conv_ids is not None:
        silent = conv_ids.select("conv_id").where("conv_id IS NOT NULL").distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(k) for k in _NODE]))
    last = materialize(last, "conversation-ends")

    root = last.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(k) for k in _NODE], F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
        *[F.lit(None).cast("long").alias(k) for k in _PARENT], F.lit(0).cast("long").alias("chars"),
    )
    below = paths.groupBy(*_NODE, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.min(k).alias(k) for k in _PARENT], F.min("chars").alias("chars"),
    )
    bare = materialize(below.unionByName(root), "trie-nodes")
    children = bare.where("depth > 0").groupBy(*_PARENT).agg(F.count(F.lit(1)).alias("n_children")).select(
        F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_children")
    nodes = materialize(bare.join(children, _NODE, "left").fillna(0, ["n_children"]), "trie-nodes-with-children")

    # Each node counts once, in the row of its smallest conversation.
    brings = nodes.where("depth > 0").select(
        *_NODE, "conv_id", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    useful = paths.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi")
    weighted = materialize(useful.join(brings, [*_NODE, "conv_id"], "left").fillna(0, ["leaves", "saved"]), "trie-weights")
    shards = max(1, weighted.count() // SHARD_TURNS, int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sums = (
        weighted.unionByName(_from_later_segments(weighted, segment))
        .select("conv_id", "segment", "depth", *_NODE, *_PARENT, "leaves", "saved").repartition(shards, "conv_id", "segment")
        .drop("conv_id", "segment").mapInPandas(lambda rows: _subtree_sums(rows, segment), "a long, b long, leaves long, saved long")
        .groupBy(*_NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    all_of_it = brings.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")).select(
        *[F.lit(0).cast("long").alias(k) for k in _NODE], F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))

    named = _with_parents(nodes.where("depth > 0"), nodes.where("n_children > 0"), nodes.count()).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType)))
    return named.join(sums.unionByName(all_of_it), _NODE).join(_ends(last), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def _from_later_segments(weighted: DataFrame, segment: int) -> DataFrame:
    """Rows that add to the last turn of each full segment what the conversation's later segments bring."""
    later = Window.partitionBy("conv_id").orderBy(F.col("segment").desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = weighted.where("segment > 0").groupBy("conv_id", "segment").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
    carried = totals.select("conv_id", (F.col("segment") - 1).alias("segment"), F.sum("l").over(later).alias("l"), F.sum("s").over(later).alias("s"))
    ends = weighted.where(F.col("depth") % segment == 0).drop("leaves", "saved")
    return ends.join(carried, ["conv_id", "segment"]).withColumnsRenamed({"l": "leaves", "s": "saved"})
