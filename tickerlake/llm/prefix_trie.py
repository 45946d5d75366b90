"""The prefix trie of conversations: which openings they share, and what sharing saves.

Equal conversations are first collapsed to one weighted sequence each, so a conversation that
is copied a million times costs one sequence from then on.  Sequences that open a longer one are
told from leaves by an anti-join, and weights are summed by prefix.

Every node belongs to the sequence of its smallest member.  The nodes that a sequence owns are
the last ones on its path, so a value summed along each sequence from its end, and then by
prefix, counts every node of a subtree once.  Texts are replaced by digests at the start, and
no row holds more than a turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved
from tickerlake.llm.streams import digest_groups

MOST_HOT = 2000   # at most so many nodes are broadcast
LEAST_HOT = 2000  # sequences through a node from which on it may count as hot
IDS_PER_CHUNK = 1 << 16
NODE = ["depth", "node_a", "node_b"]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from the root on: the prefix as two hashes, its last text's size.

    A turn is hashed with its depth, so the hashes of the turns so far, combined in any order,
    stand for the sequence.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(empty("role")).cast("string"), F.lit(":"), empty("role"), empty("text"))))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("is_turn"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"),
        F.length(empty("text")).cast("long").alias("chars"))
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
        F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("is_turn", F.col("turn").asc_nulls_first(), "digest")
    placed = rows.unionByName(roots).withColumn("depth", F.row_number().over(order) - 1)
    along = Window.partitionBy("conv_id").orderBy("depth")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = lambda seed: F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "digest")).otherwise(F.lit(0))
    return placed.select(
        "conv_id", "depth", "chars", F.bit_xor(part(1)).over(so_far).alias("node_a"),
        F.bit_xor(part(2)).over(so_far).alias("node_b"), F.lead("depth").over(along).isNull().alias("is_end"))


def _ends(ends: DataFrame) -> DataFrame:
    """Per sequence the hash of the ids that end there, ascending and joined by commas.

    Ids are first joined within fixed ranges, so the pass that hashes them reads few rows.
    """
    chunks = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
                   .alias("ids")))
    in_order = (chunks.select(F.concat_ws("/", *NODE).alias("node"), "chunk", "ids")
                .repartition("node").sortWithinPartitions("node", "chunk"))
    return digest_groups(in_order.select("node", "ids"), "node", "ids", ",", "ends_sha256")


def _with_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Paths joined to their nodes; nodes on very many paths are broadcast, the others shuffled.

    A node counts as hot from a share of all path rows on that at most MOST_HOT nodes can have.
    """
    rows = nodes.agg(F.sum("n_paths")).first()[0] or 0
    limit = max(LEAST_HOT, rows // MOST_HOT + 1)
    info = nodes.select(*NODE, "owner", "value", "n_paths")
    hot = F.broadcast(info.where(F.col("n_paths") >= limit).drop("n_paths"))
    cold = info.where(F.col("n_paths") < limit).drop("n_paths")
    return paths.join(hot, NODE).unionByName(paths.join(hot, NODE, "left_anti").join(cold, NODE))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of the first turns of some conversation, the empty one included.

    `turns` has conv_id, turn, role and text, and `conversations` lists every conv_id, with or
    without turns.  Turns are taken by turn (null first; equal numbers in an order that depends
    on role and text alone); null roles and texts count as empty.  Rows without a conv_id belong
    to no conversation and are left out.

    conv_id is the smallest member: a conversation that starts with the sequence.  parent_conv_id is
    that of the sequence without its last turn, n_convs counts members, n_children the sequences
    one turn longer, n_leaves those in the subtree that nothing continues.  saved_tokens sums
    over the subtree what storing each node's last text once saves, in characters.
    ends_sha256 hashes the ids of the conversations that end here.
    """
    paths = saved(_paths(turns, conversations))
    ends = paths.where("is_end")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    kept = paths.join(sequences.select("conv_id", "weight"), "conv_id")
    inner = kept.where(~F.col("is_end")).select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    kept = saved(kept.join(leaves, "conv_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0))).drop("is_end"))

    nodes = saved(kept.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.count(F.lit(1)).alias("n_paths"), F.max("chars").alias("chars"))
        .withColumn("value", (F.col("n_convs") - 1) * F.col("chars")))

    path = Window.partitionBy("conv_id").orderBy("depth")
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    owned = F.col("owner") == F.col("conv_id")
    summed = _with_nodes(kept.select("conv_id", *NODE), nodes).select(
        *NODE, F.lag("owner").over(path).alias("parent"),
        F.when(F.lead("owner").over(path) == F.col("conv_id"), 1).otherwise(0).alias("child"),
        F.sum(F.when(owned, F.col("value")).otherwise(0)).over(onward).alias("saved"))
    totals = summed.groupBy(*NODE).agg(F.min("parent").alias("parent_conv_id"), F.sum("child").alias("n_children"),
                                       F.sum("saved").alias("saved_tokens"))
    out = (nodes.join(totals, NODE).withColumn("node", F.concat_ws("/", *NODE))
           .join(_ends(ends.select("conv_id", *NODE)), "node", "left"))
    return out.select(F.col("owner").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id",
                      "n_convs", "n_children", "n_leaves", "saved_tokens",
                      F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
