"""Prefix trie of conversations: which first turns are shared, and what sharing them saves.

Conversations are cut into blocks of a fixed number of turns. Each block's digest
covers all turns up to its end, so conversations are first grouped by whole blocks,
and copies fall together at once. Single turns are compared only within blocks that
follow the same turns but differ; a block without such siblings needs no grouping.

Nodes of the trie are then put in chains: all nodes whose smallest member is one
conversation follow each other. Chains, far fewer than nodes, are what totals over
subtrees are summed along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import ensure_checkpoint_dir

#: Turns in a block.
BLOCK = 8
#: The node before any turn.
ROOT = bytes(16)

_BLOCKS = pa.schema([("conv_id", pa.int64()), ("up", pa.binary()), ("last", pa.binary()), ("depth", pa.int64()),
                     ("ended", pa.bool_()), ("nodes", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])


@dataclass
class Trie:
    """The trie's nodes, and where conversations end.

    ``nodes``: node (binary), conv_id (smallest member), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves and saved_bytes, what its subtree saves if each shared turn is kept once.
    ``ends``: node and conv_id, a row for each conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def _cut(block: int):
    """Return a function that turns sorted turns into blocks, one turn at a time."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, up, at, depth, nodes, sizes = None, ROOT, ROOT, 0, [], []
        for batch in batches:
            made = []
            for conv, role, said, size in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "said", "size")]):
                if nodes and (conv != now or len(nodes) == block):
                    made.append((now, up, at, depth, conv != now, nodes, sizes))
                    up, depth, nodes, sizes = at, depth + block, [], []
                if conv != now:
                    now, up, at, depth = conv, ROOT, ROOT, 0
                at = hashlib.blake2b(at + said + role.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                nodes.append(at)
                sizes.append(size)
            if made:
                yield _batch(made)
        if nodes:
            yield _batch([(now, up, at, depth, True, nodes, sizes)])

    return cut


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _BLOCKS)], schema=_BLOCKS)


def _blocks(turns: DataFrame, block: int) -> DataFrame:
    """Return one row for each block of each conversation.

    ``up`` is the node that the block follows, ``depth`` counts the turns before it, ``nodes`` and
    ``sizes`` have the node after each of its turns and the turn's bytes, ``last`` is the last such
    node. A text travels as a digest, and sorted rows are read one by one, so that a very
    long conversation needs no more memory than a short one.
    """
    text = F.coalesce(turns["text"], F.lit(""))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"), F.coalesce(turns["role"], F.lit("")).alias("role"),
                        F.unhex(F.md5(text)).alias("said"), F.octet_length(text).cast("long").alias("size")).where("conv_id is not null")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "said")
    return ordered.mapInArrow(_cut(block), "conv_id long, up binary, last binary, depth long, ended boolean, nodes array<binary>, sizes array<long>")


def _nodes(blocks: DataFrame) -> DataFrame:
    """Return (node, up, depth, size, conv_id, n_convs) for each distinct beginning of at least one turn."""
    distinct = blocks.groupBy("up", "last", "depth", "nodes", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).checkpoint()
    first = F.col("up") == F.lit(ROOT)  # nearly all conversations part there: one hot key, which needs no lookup
    later = distinct.where(~first)
    siblings = later.groupBy("up").agg((F.count("*") > 1).alias("parted"))
    kinds = later.join(siblings, "up").unionByName(distinct.where(first).withColumn("parted", F.lit(True)))
    before = F.concat(F.array("up"), F.slice("nodes", 1, F.size("nodes") - 1))
    turns = kinds.select("parted", "conv_id", "n_convs", "depth", F.posexplode(F.arrays_zip(F.col("nodes").alias("node"), before.alias("up"), F.col("sizes").alias("size"))))
    turns = turns.select("parted", "conv_id", "n_convs", (F.col("depth") + F.col("pos") + 1).alias("depth"), "col.*")
    refined = turns.where("parted").groupBy("node", "up", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return turns.where("not parted").drop("parted").unionByName(refined)


def _subtree_totals(chains: DataFrame, least: int) -> DataFrame:
    """Add to each chain's ``saved`` and ``leaves`` those of all chains that branch off it, however indirectly.

    Each pass adds what a chain has so far to the chain it points at, then doubles how far it
    points: a few passes, even if conversations branch off each other thousands of times.
    """
    state = chains.select("conv_id", F.col("parent").alias("up"), "saved", "leaves").checkpoint()
    while not state.where("up is not null").isEmpty():
        moving = state.where("up is not null")
        added = moving.groupBy(F.col("up").alias("conv_id")).agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        # the chain of the root, which most point at, points nowhere
        hops = moving.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        hops = moving.where(F.col("up") != least).select("conv_id", "up").join(hops, "up").select("conv_id", "next")
        sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("saved", "leaves")]
        state = state.drop("up").join(added, "conv_id", "left").join(hops, "conv_id", "left").select("conv_id", F.col("next").alias("up"), *sums).checkpoint()
    return state.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> Trie:
    """Build the trie of all beginnings of conversations.

    ``turns`` has conv_id, turn, role and text; a null role or text is read as empty, a null
    turn comes first, and turns of the same number are ordered by role and a digest of the text. Rows
    without conv_id are left out. ``conversations`` may name, by conv_id, more conversations,
    which have no turns and end at the root. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    blocks = _blocks(turns, block).checkpoint()
    ends = blocks.where("ended").select(F.col("last").alias("node"), "conv_id")
    if conversations is not None:
        silent = conversations.select(conversations["conv_id"].cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(F.lit(ROOT).alias("node"), "conv_id")).checkpoint()
    least, n_convs = ends.agg(F.min("conv_id"), F.count("*")).first()
    root = ends.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("up"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), "conv_id", "n_convs")
    nodes = _nodes(blocks).unionByName(root).checkpoint()

    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max("depth").alias("last"), F.min_by("up", "depth").alias("up"),
                                          F.sum((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    at_root = F.col("up") == F.lit(ROOT)
    owners = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent"))
    chains = (chains.where(~at_root).join(owners, "up")
              .unionByName(chains.where(at_root).withColumn("parent", F.lit(least).cast("long")))
              .unionByName(chains.where("up is null").withColumn("parent", F.lit(None).cast("long"))).drop("up").checkpoint())
    place = [F.col("parent").alias("conv_id"), (F.col("first") - 1).alias("depth")]
    branches = chains.where("parent is not null")
    ended = chains.join(branches.select(*place).distinct().withColumnRenamed("depth", "last"), ["conv_id", "last"], "left_anti")
    leaves = ended.select("conv_id", F.lit(1).cast("long").alias("leaves"))
    chains = chains.join(leaves, "conv_id", "left").fillna(0, ["leaves"])
    totals = _subtree_totals(chains, least)
    joined = branches.select("conv_id", *[c.alias(f"at_{n}") for c, n in zip(place, ("conv", "depth"))]).join(totals, "conv_id").groupBy(
        F.col("at_conv").alias("conv_id"), F.col("at_depth").alias("depth")).agg(
        F.count("*").alias("branches"), F.sum("saved").alias("branch_saved"), F.sum("leaves").alias("branch_leaves"))

    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    goes_on = (F.col("depth") < F.col("last")).cast("long")
    result = nodes.join(chains.select("conv_id", "first", "last", "parent", "leaves"), "conv_id").join(joined, ["conv_id", "depth"], "left").fillna(0, ["branches", "branch_saved", "branch_leaves"])
    result = result.select(
        "node", "conv_id", "depth", F.when(F.col("depth") == F.col("first"), F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("branches") + goes_on).alias("n_children"), (F.col("leaves") + F.sum("branch_leaves").over(below)).alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("size") + F.col("branch_saved")).over(below).alias("saved_bytes"))
    return Trie(result, ends)


def member_digests(ends: DataFrame, chunk: int = 4096) -> DataFrame:
    """Return (node, sha256) over the ids of the conversations that end at a node, ascending and joined by commas.

    Ids are joined in ranges first. A digest has to read them in order, so the ranges of a node
    are then read one after the other, never all at once.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / chunk).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    state.update(b",")
                else:
                    done += [(now, state.hexdigest())] if state else []
                    now, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield from _digests(done)
        yield from _digests([(now, state.hexdigest())] if state else [])

    def _digests(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.string()))], names=["node", "sha256"])

    return ranges.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node binary, sha256 string")
