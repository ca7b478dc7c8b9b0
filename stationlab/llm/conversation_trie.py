"""The prefix trie of a corpus of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns. Conversations are first grouped by
whole blocks of turns: the digest at the end of a block stands for every turn up
to there, so equal blocks fold into one row with their number of conversations.
Only where that number differs from the block before, because conversations end
or part, are the single turns of the sibling blocks grouped as well. Sums over
subtrees become sums over the conversations that pass a node.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

BLOCK_TURNS = 4
NODE = ["depth", "code1", "code2"]
IDS_IN_A_ROW = 1000


def turn_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, 0 included: two digests of those turns stand for them.

    ``parent1`` and ``parent2`` are the digests without the last turn, ``before``
    the characters without it; ``ends`` marks the whole conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Texts stay where they are read; only their digests and lengths are shuffled.
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(1).alias("step"), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("one"),
        F.xxhash64(F.lit(2), role, text).alias("two"), F.char_length(text).cast("long").alias("chars"))
    roots = conversations.filter(F.col("conv_id").isNotNull()).select("conv_id").distinct().select(
        "conv_id", *[F.lit(None if c in ("turn", "role") else 0).cast(rows.schema[c].dataType).alias(c)
                     for c in rows.columns[1:]])
    order = Window.partitionBy("conv_id").orderBy("step", "turn", "role", "one", "two")
    placed = rows.unionByName(roots).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    coded = placed.withColumns({"one": F.xxhash64("depth", "one", "two"), "two": F.xxhash64("two", "one", "depth")})
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return coded.select(
        "conv_id", "depth", F.bit_xor("one").over(so_far).alias("code1"), F.bit_xor("two").over(so_far).alias("code2"),
        "one", "two", (F.sum("chars").over(so_far) - F.col("chars")).alias("before"), "chars",
        F.lead("depth").over(by_depth).isNull().alias("ends")).select(
        "conv_id", *NODE, F.col("code1").bitwiseXOR(F.col("one")).alias("parent1"),
        F.col("code2").bitwiseXOR(F.col("two")).alias("parent2"), "before", "chars", "ends")


def turn_blocks(prefixes: DataFrame, size: int) -> DataFrame:
    """The prefixes of each conversation in blocks of ``size`` turns; ``last`` is the block's last prefix."""
    turn = F.struct(*NODE, "parent1", "parent2", "before", "chars")
    return (prefixes.groupBy("conv_id", F.floor(F.col("depth") / size).alias("block"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.max("ends").cast("long").alias("ended"))
            .withColumn("last", F.element_at("turns", -1)))


def shared_nodes(blocks: DataFrame, *sums: str) -> DataFrame:
    """Every node of the trie with ``n_convs``, its smallest ``conv_id``, and sums over its conversations.

    ``n_ended`` counts the conversations that end there. ``lead_…`` is the smallest
    conversation's own value of each column in ``sums``.
    """
    folded = blocks.groupBy("block", *[F.col(f"last.{c}").alias(c) for c in NODE]).agg(
        F.first("turns").alias("turns"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("ended").alias("n_ended"), *[F.sum(c).alias(c) for c in sums],
        *[F.min_by(c, "conv_id").alias(f"lead_{c}") for c in sums])
    # A block that all conversations of the one before go through has no siblings.
    before = F.lag("n_convs").over(Window.partitionBy("conv_id").orderBy("block"))
    folded = folded.withColumn("alone", F.coalesce(before == F.col("n_convs"), F.lit(False)))
    turns = (folded.withColumnRenamed("depth", "end").drop("code1", "code2").select("*", F.inline("turns"))
             .withColumn("n_ended", F.when(F.col("depth") == F.col("end"), F.col("n_ended")).otherwise(0)))
    columns = [*NODE, "parent1", "parent2", "before", "chars"]
    parted = turns.filter(~F.col("alone")).groupBy(*columns).agg(
        F.min("conv_id").alias("lead"), *[F.sum(c).alias(c) for c in ("n_convs", "n_ended", *sums)],
        *[F.min_by(f"lead_{c}", "conv_id").alias(f"lead_{c}") for c in sums]).withColumnRenamed("lead", "conv_id")
    return parted.unionByName(turns.filter("alone").select(*parted.columns))


def id_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are joined in rows of bounded size first. A task then feeds them to the
    digest one after the other, so it never holds the ids of a node.
    """
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    rows = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_IN_A_ROW).alias("part")).agg(joined.alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids"))
    schema = pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())])

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest())))], schema)

    return rows.mapInArrow(digest, "depth long, code1 long, code2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations``
    lists all ``conv_id``s where some have no turns; otherwise those of ``turns``.
    A node is known by ``conv_id``, the smallest conversation that starts with it,
    and ``depth``, its number of turns; ``parent_conv_id`` names the node one turn
    up. ``n_convs`` conversations start with it, ``n_children`` nodes follow it and
    ``n_leaves`` of those under it, itself included, have none. ``saved_tokens``
    counts the characters of its subtree that need not be computed again:
    each node's last text, once for every conversation but the first.
    ``ends_sha256`` identifies the conversations that consist of exactly these turns.

    Turns are ordered by ``turn``, nulls first, then by role; further ties have a
    fixed order. Null roles and texts count as empty, repeated rows as turns of
    their own. Rows without ``conv_id`` are ignored. No conversations give no rows.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    prefixes = turn_prefixes(turns, ids)
    blocks = materialize(turn_blocks(prefixes, block_turns), "turn-blocks")

    # A conversation leads its nodes from some depth on. Up to there its characters are shared with a smaller one.
    led = shared_nodes(blocks).groupBy("conv_id").agg(
        F.min("before").alias("shared"), F.max((F.col("n_convs") == F.col("n_ended")).cast("long")).alias("leaves"))
    whole = blocks.filter("ended = 1").select("conv_id", (F.col("last.before") + F.col("last.chars")).alias("whole"))
    weights = whole.join(led, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "whole").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    nodes = materialize(shared_nodes(blocks.join(weights, "conv_id"), "shared", "leaves"), "trie-nodes")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("code1").alias("parent1"),
                           F.col("code2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(parents, ["depth", "parent1", "parent2"], "left")
    children = placed.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    ends = blocks.filter("ended = 1").select("conv_id", *[f"last.{c}" for c in NODE])
    saved = F.col("shared") - F.col("lead_shared") - (F.col("n_convs") - 1) * F.col("before")
    return (placed.join(children, ["conv_id", "depth"], "left").join(id_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
