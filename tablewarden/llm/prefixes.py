"""Prefix trie of conversations: which openings conversations share, and what that saves.

A node stands for the first turns that conversations have in common; the root, which has
no turn, stands for all of them.  Identical conversations are collapsed into one weighted
sequence with the list of conversations that end there, so that a popular conversation
costs as much as a single one.  Sequences that open no longer one are the leaves.  Each
sequence then adds its weight to all its prefixes.

No text is shuffled: a turn is known by a hash of its place, role and text, and a prefix
by its length and three sums of such hashes (120 bits).  Sums over a subtree need no walk
through the trie either.  They are sums over the sequences below a node, where each node
is counted only with its owner: the sequence with the smallest conversation through it.
Conversations, openings and groups of copies of any size are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.mixing import word_count
from tablewarden.operators.ordered import sequence_within_key
from tablewarden.session import ensure_checkpoint_dir

#: Parts of a prefix's identity: running sums of 40 bits a turn, so that 2**23 turns fit a long.
SUMS = ("h1", "h2", "h3")
#: Conversation ids joined into one text before they are hashed in order.
IDS_A_PIECE = 4096


def _turn_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_pos", "role", "text"), 24)


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, words, _rows``: each turn, with the identity of the prefix that it ends and of the one before."""
    # Turns that share a number are ordered by their content, so that reruns agree.
    empty = F.lit("")
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(0), F.coalesce("role", empty), F.coalesce("text", empty)).alias("role"),
        F.xxhash64(F.lit(1), F.coalesce("role", empty), F.coalesce("text", empty)).alias("text"), word_count(F.col("text")).alias("words"),
    )
    placed = sequence_within_key(hashed, ["conv_id"], ["turn", "role", "text"])
    summed = placed.select("conv_id", F.col("_pos").alias("depth"), "words", *[_turn_hash(i).alias(s) for i, s in enumerate(SUMS)])
    run = sequence_within_key(summed, ["conv_id"], ["depth"], running=list(SUMS))
    before = [(F.col(f"_run_{s}") - F.col(s)).alias(f"_before_{s}") for s in SUMS]
    return run.select("conv_id", "depth", "words", "_rows", *[F.col(f"_run_{s}").alias(s) for s in SUMS], *before)


def collapse(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(sequences, ends, paths)`` of conversations given as ``conv_id, turn, role, text``.

    ``sequences`` has a row for each distinct conversation: ``conv_id``, the smallest that
    reads so; ``weight``, how many do; its ``length``, and ``leaf``, 1 unless a longer one
    opens with it.  ``ends`` maps each ``conv_id`` to its ``sequence``.  ``paths`` has the
    prefixes of each sequence, from the empty one on.  ``conversations`` names all of them
    (``conv_id``) if some have no turn.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    numbered = _numbered_turns(turns).checkpoint()
    whole = numbered.where("depth = _rows").select("conv_id", F.col("depth").alias("length"), *SUMS)
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(whole.select("conv_id"), "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("length", *SUMS)]))
    weighted = whole.groupBy("length", *SUMS).agg(F.min("conv_id").alias("sequence"), F.count(F.lit(1)).alias("weight"))
    # A turn continues the prefix before it.
    continued = numbered.select((F.col("depth") - 1).alias("length"), *[F.col(f"_before_{s}").alias(s) for s in SUMS]).distinct()
    leaves = weighted.join(continued, ["length", *SUMS], "left_anti").withColumn("leaf", F.lit(1))
    others = weighted.join(continued, ["length", *SUMS], "left_semi").withColumn("leaf", F.lit(0))
    sequences = leaves.unionByName(others).checkpoint()
    ends = whole.join(sequences, ["length", *SUMS]).select("conv_id", "sequence")
    sequences = sequences.withColumnRenamed("sequence", "conv_id")
    roots = sequences.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "words", *SUMS)], "weight", "leaf")
    paths = numbered.select("conv_id", "depth", "words", *SUMS).join(sequences.select("conv_id", "weight", "leaf"), "conv_id").unionByName(roots)
    return sequences, ends, paths


def hashed_ends(ends: DataFrame) -> DataFrame:
    """``conv_id, ends_sha256``: for each sequence, the hash of its conversations' ids in ascending order, joined by commas.

    The ids are numbered and joined in pieces by many tasks; only the pieces of one
    sequence pass through one task, one after the other.
    """
    numbered = sequence_within_key(ends.select("sequence", "conv_id"), ["sequence"], ["conv_id"])
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = numbered.groupBy("sequence", F.floor((F.col("_pos") - 1) / IDS_A_PIECE).alias("piece")).agg(joined.alias("ids"))

    kind = ends.schema["sequence"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if sequence != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = sequence, hashlib.sha256(ids.as_buffer())
                else:
                    state.update(b",")
                    state.update(ids.as_buffer())
            yield hashed(done, batch.column(0).type)
        if state:
            yield hashed([(current, state.hexdigest())], batch.column(0).type)

    def hashed(rows: list[tuple[int, str]], ids: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], ids), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "ends_sha256"])

    ordered = pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
    return ordered.mapInArrow(digest, f"conv_id {kind}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversations given as ``conv_id, turn, role, text``.

    Columns: ``conv_id``, the smallest conversation that starts with the node's turns;
    ``depth``, their number, so that the two name the node and its text; ``parent_conv_id``,
    null for the root; ``n_convs``, the conversations that start so; ``n_children``;
    ``n_leaves``, the leaves at or below the node; ``saved_tokens``, the words that needn't be
    processed again if each node at or below it is processed once; ``ends_sha256``, a hash of
    the ids of the conversations that end there (of an empty text if none does).

    Turns are ordered by ``turn``, null first, and by content where they share a number; so
    repeated rows are repeated turns.  A null role or text is empty.  Rows without a
    ``conv_id`` are left out, other columns are ignored, and an empty table has no node.
    """
    sequences, ends, paths = collapse(turns, conversations)
    node = ["depth", *SUMS]
    owned = sequence_within_key(paths, node, ["conv_id"], first=["conv_id"]).withColumnRenamed("_first_conv_id", "owner")
    owned = owned.withColumn("owns", (F.col("conv_id") == F.col("owner")).cast("int"))
    # From its last turn back, a sequence sums up what it adds to the subtree of each of its prefixes.
    steps = owned.select("conv_id", *node, "weight", "leaf", "owner", "owns", (-F.col("depth")).alias("left"), ((F.col("weight") - F.col("owns")) * F.col("words")).alias("saved"))
    below = sequence_within_key(steps, ["conv_id"], ["left"], lag=["owns"], lead=["owner"], running=["saved"])
    digests = sequences.join(hashed_ends(ends), "conv_id").select(F.col("length").alias("depth"), *SUMS, "ends_sha256")
    nodes = below.unionByName(digests, allowMissingColumns=True).groupBy(*node).agg(
        F.min("owner").alias("conv_id"),
        F.min("_lead_owner").alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("_lag_owns"), F.lit(0)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("_run_saved").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
