"""Shared beginnings of conversations as a weighted trie.

A node is a sequence of turns with which at least one conversation starts; the root has none.
Conversations with the same turns collapse into one sequence with a weight first, so a
conversation that was copied a million times has one path. Sequences that are proper prefixes of
others end inside the trie; the rest are its leaves. Every figure of a node is then a sum over the
prefixes of the sequences.

Turns are told apart by 128-bit hashes. The hash of a prefix is the exclusive or of its turns'
hashes, each taken with its position, so a running window gives all prefixes of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfledger.llm.mixing import word_count
from shelfledger.sources.storage import run_store

NODE = ["node", "node2"]
#: Ids that are joined into one string before they are digested.
CHUNK = 10_000


class PrefixTrie(NamedTuple):
    """``nodes``: node and node2 (identity), conv_id (smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens. ``ends``: node, node2 and conv_id of every
    conversation, at the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Each non-empty prefix of each conversation, with the words of its last turn."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
            .withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumns({"turn_hash": F.xxhash64("depth", "role", "text"),
                          "turn_hash2": F.xxhash64("text", "depth", "role", F.lit("second"))}))
    return rows.select("conv_id", "depth", word_count(F.col("text")).alias("words"),
                       F.bit_xor("turn_hash").over(so_far).alias("node"), F.bit_xor("turn_hash2").over(so_far).alias("node2"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of conversations given as rows (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds those without turns. ``saved_tokens`` says how many words
    need no second reading when conversations share their beginnings: over a node's subtree, each
    node's words times its conversations but one.

    Null roles and texts count as empty. A null turn number comes first; rows with the same one are
    ordered by role and text. Rows without conv_id are left out. Without conversations there is no
    root either.
    """
    store = run_store(turns.sparkSession, "prefix_trie")
    prefixes = store.keep("prefixes", conversation_prefixes(turns))
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    root = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                                 *[F.lit(0).cast("long").alias(c) for c in NODE])
    prefixes = prefixes.unionByName(root)
    last = F.max(F.struct("depth", *NODE)).alias("last")
    ends = store.keep("ends", prefixes.groupBy("conv_id").agg(last).select("conv_id", "last.*"))
    sequences = store.keep("sequences", ends.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("n_turns"), F.count("*").alias("weight")))

    paths = prefixes.join(sequences.select("conv_id", "n_turns", "weight"), "conv_id")
    inner = paths.where("depth < n_turns").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    up = Window.partitionBy("conv_id").orderBy("depth")
    paths = store.keep("paths", paths.join(leaves, "conv_id", "left")
                       .withColumns({f"parent_{c}": F.lag(c).over(up) for c in NODE}))
    members = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                       ((F.sum("weight") - 1) * F.first("words")).alias("saved"))
    # A node counts on the path of its smallest member only, so once in every node above it.
    down = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    summed = (paths.join(members.select("conv_id", "depth", "saved"), ["conv_id", "depth"], "left")
              .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(down)))
    nodes = store.keep("nodes", summed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        *[F.first(f"parent_{c}").alias(f"parent_{c}") for c in NODE]))
    above = [F.col(f"parent_{c}").alias(c) for c in NODE]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(children, NODE, "left").join(parents, [f"parent_{c}" for c in NODE], "left")
             .select(*NODE, "conv_id", "depth", "parent_conv_id", "n_convs",
                     F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens"))
    return PrefixTrie(nodes, ends.select(*NODE, "conv_id"))


def _by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list]]:
    """Key and rows of a node, as far as they stand together in a batch."""
    for batch in batches:
        rows = list(zip(*(column.to_pylist() for column in batch.columns)))
        start = 0
        for at in range(1, len(rows) + 1):
            if at == len(rows) or rows[at][:2] != rows[start][:2]:
                yield rows[start][:2], rows[start:at]
                start = at


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the decimal conv_ids that end at each node, in ascending order with commas between.

    A node's ids are sorted and joined in many tasks. Only their digest, which is one sequence by
    its nature, is formed by one task, piece by piece.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in _by_node(batches):
            for start in range(0, len(rows), CHUNK):
                part = [r[2] for r in rows[start:start + CHUNK]]
                yield pa.RecordBatch.from_pylist([{"node": key[0], "node2": key[1], "first": part[0], "ids": ",".join(map(str, part))}])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids = None, None
        row = lambda: pa.RecordBatch.from_pylist([{"node": current[0], "node2": current[1], "ends_sha256": ids.hexdigest()}])
        for key, rows in _by_node(batches):
            if key == current:
                ids.update(b",")
            else:
                if current:
                    yield row()
                current, ids = key, hashlib.sha256()
            ids.update(",".join(r[3] for r in rows).encode())
        if current:
            yield row()

    return (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").select(*NODE, "conv_id")
            .mapInArrow(join, "node long, node2 long, first long, ids string")
            .repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest, "node long, node2 long, ends_sha256 string"))


def trie_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes of a trie, each with a digest of the conversations that end there."""
    return (trie.nodes.join(end_digests(trie.ends), NODE, "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop(*NODE))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Shared beginnings of all conversations."""
    return trie_digests(build_trie(spark.read.parquet(f"{folder}/conversations.parquet")))
