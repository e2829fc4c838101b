"""A trie of conversations by their turns, with totals of every subtree.

A node stands for the conversations that begin with the same turns. Subtree totals are
rolled up in bands of fixed height: a node adds its values only to the nodes above it in its
band, and the completed totals of the nodes between two bands then pass to the band above.
These nodes form a trie of their own, as many times shallower as a band is high, that is
totalled in the same way. So no node is copied more often than a band is high for each such
level, and the levels grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintbook.llm.cluster import buckets, ship, staged

#: Height of a band.
BAND = 16
#: Conversation ids that are hashed as one piece.
_PIECE = 1000
#: A parent with more than this share of all nodes as children counts as wide; fewer than 1000 can be.
_WIDE = 1000


def _root() -> Column:
    """The node of no turns at all."""
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def _mixed(*values: Column) -> Column:
    """Two 64-bit hashes that together name a value."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _paths(turns: DataFrame) -> DataFrame:
    """Each turn as the node it leads to: (conv_id, depth, node, parent, chars, last).

    A node's name combines the hashes of all turns up to it. Turns are sorted over all tasks;
    a conversation that lies in several of them goes on with what the earlier ones counted.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    rows = staged(turns.repartitionByRange(buckets(turns.sparkSession), *order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
        _mixed(F.col("role"), F.col("text")).alias("turn"), F.char_length("text").cast("bigint").alias("chars")), "turns")
    pieces = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    # At most one conversation goes on from a task into the next, so these tables are as small as the number of tasks.
    cut = pieces.groupBy("conv_id").agg(F.count("*").alias("pieces")).where("pieces > 1").select("conv_id")
    beside = Window.partitionBy("conv_id").orderBy("part")
    before, after = beside.rowsBetween(Window.unboundedPreceding, -1), beside.rowsBetween(1, Window.unboundedFollowing)
    counted = staged(pieces.join(F.broadcast(cut), "conv_id").select(
        "conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(after).isNotNull().alias("more")), "pieces")
    here = Window.partitionBy("conv_id", "part").orderBy("at")
    placed = rows.join(F.broadcast(counted), ["conv_id", "part"], "left").select(
        "conv_id", "part", "at", "chars", (F.row_number().over(here) + F.coalesce("earlier", F.lit(0))).cast("bigint").alias("depth"), "turn",
        (F.lead("at").over(here).isNull() & ~F.coalesce("more", F.lit(False))).alias("last")).withColumn("turn", _mixed(F.col("depth"), F.col("turn")))
    total = placed.join(F.broadcast(counted.select("conv_id", "part")), ["conv_id", "part"]).groupBy("conv_id", "part").agg(
        F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"))
    passed = total.select("conv_id", "part", *[F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(f"{x}0") for x in "ab"])
    node = F.struct(*[F.bit_xor(f"turn.{x}").over(here).bitwiseXOR(F.coalesce(f"{x}0", F.lit(0))).alias(x) for x in "ab"])
    return placed.join(F.broadcast(passed), ["conv_id", "part"], "left").select(
        "conv_id", "depth", "chars", "last", "turn", node.alias("node")).select(
        "conv_id", "depth", "node", F.struct(*[F.col(f"node.{x}").bitwiseXOR(F.col(f"turn.{x}")).alias(x) for x in "ab"]).alias("parent"), "chars", "last")


def _with_trail(paths: DataFrame, band: int) -> DataFrame:
    """Add ``trail``: the nodes above in the same band, the highest first, down to the parent."""
    level = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / band)).orderBy("depth")
    return paths.withColumn("trail", F.collect_list("parent").over(level))


def _subtrees(nodes: DataFrame, paths: DataFrame, deepest: int, band: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree: (top, leaves, saved).

    ``nodes`` has (node, depth, trail, leaves, saved); ``paths`` leads to every node.
    """
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    inside = nodes.select(F.explode(F.array_append("trail", F.col("node"))).alias("top"), "leaves", "saved").groupBy("top").agg(*sums)
    if deepest <= band:
        return inside
    inside = staged(inside, "bands")
    ends = nodes.where((F.col("depth") % band == 0) & (F.col("depth") > 0))
    under = inside.join(ends.select("node", F.col("leaves").alias("l"), F.col("saved").alias("s")), F.col("top") == F.col("node")).select(
        "node", (F.col("leaves") - F.col("l")).alias("leaves"), (F.col("saved") - F.col("s")).alias("saved"))
    shallow = paths.where(F.col("depth") % band == 0).select(
        "conv_id", (F.col("depth") / band).cast("bigint").alias("depth"), "node", F.col("trail")[0].alias("parent"))
    shallow = _with_trail(shallow, band)
    tops = shallow.groupBy("node").agg(F.max("depth").alias("depth"), F.any_value("trail").alias("trail")).join(under, "node")
    below = _subtrees(staged(tops, "tops"), shallow, deepest // band, band)
    passed = ends.select("node", "trail").join(below, F.col("node") == F.col("top")).select(F.explode("trail").alias("top"), "leaves", "saved")
    return inside.unionByName(passed).groupBy("top").agg(*sums)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's (conv_id, node) ids, ascending and comma-joined.

    The ids of a node may be many: tasks first join them into pieces, which are then hashed in order.
    """
    ship()
    names = ["a", "b", "first", "ids"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = []
            node = None
            for a, b, conv in zip(*(x.to_pylist() for x in batch.columns)):
                if (a, b) != node or len(out[-1][3]) == _PIECE:
                    node = a, b
                    out.append([a, b, conv, []])
                out[-1][3].append(str(conv))
            yield pa.record_batch([pa.array([x[i] for x in out], pa.int64()) for i in range(3)] + [pa.array([",".join(x[3]) for x in out], pa.string())], names=names)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pa.record_batch([pa.array([x[i] for x in out], pa.string() if i == 2 else pa.int64()) for i in range(3)], names=["a", "b", "ends_sha256"])
        if node:
            yield pa.record_batch([[node[0]], [node[1]], [state.hexdigest()]], names=["a", "b", "ends_sha256"])

    order = ["a", "b", "conv_id"]
    joined = ends.select("node.a", "node.b", "conv_id").repartitionByRange(buckets(ends.sparkSession), *order).sortWithinPartitions(*order).mapInArrow(
        pieces, "a bigint, b bigint, first bigint, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digests, "a bigint, b bigint, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns, all but the digest bigint: conv_id, the smallest conversation that begins so; depth, the
    turns in the beginning, 0 for the root; parent_conv_id, the same of the node above, null for the
    root; n_convs, the conversations that begin so; n_children; n_leaves, the nodes without
    children in its subtree; saved_tokens, the characters that storing each node's last turn
    once saves in the subtree; ends_sha256, a digest of the ids of conversations that end here.

    Turns are ordered by number, null first, equal ones by role and text; repeated rows are turns of
    their own. A null role or text is empty. Rows without a conv_id are left out. ``conversations``
    may list ids (conv_id) that count even if they have no turns. Without any conversation there is no
    row. Other columns are not read.
    """
    paths = staged(_with_trail(_paths(turns), band), "paths")
    members = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))).distinct()
    members = members.join(paths.where("depth = 1").select("conv_id", F.lit(True).alias("speaks")), "conv_id", "left")
    silent = members.where("speaks is null")
    found = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.count_if("last").alias("ends"), F.any_value("trail").alias("trail"))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("speaks").isNull()).alias("ends")).where("n_convs > 0").select(
        _root().alias("node"), "conv_id", F.lit(0).cast("bigint").alias("depth"), "n_convs", F.lit(0).cast("bigint").alias("chars"), "ends",
        F.array().cast(found.schema["trail"].dataType).alias("trail"))
    nodes = staged(found.unionByName(root).withColumn("leaves", (F.col("ends") == F.col("n_convs")).cast("bigint")).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes")
    count, deepest = nodes.agg(F.count("*"), F.coalesce(F.max("depth"), F.lit(0))).first()

    totals = _subtrees(nodes.select("node", "depth", "trail", "leaves", "saved"), paths, deepest, band)
    parent = F.element_at("trail", -1)
    children = nodes.where("depth > 0").groupBy(parent.alias("above")).agg(F.count("*").alias("n_children"))
    digests = _member_digests(paths.where("last").select("node", "conv_id").unionByName(silent.select(_root().alias("node"), "conv_id")))
    full = staged(
        nodes.select("node", "conv_id", "depth", "n_convs", F.when(F.col("depth") > 0, parent).alias("parent"))
        .join(children, F.col("node") == F.col("above"), "left").drop("above")
        .join(totals, F.col("node") == F.col("top")).drop("top").join(digests, "node", "left"), "trie")

    # Parents with very many children are looked up apart, so that no task gets all of these.
    wide = full.where(F.col("n_children") > count / _WIDE).select(F.col("node").alias("parent"), F.col("conv_id").alias("wide_id"))
    above = full.where("n_children > 0").select(F.col("node").alias("key"), F.col("conv_id").alias("above_id"))
    known = full.join(F.broadcast(wide), "parent", "left").withColumn("key", F.when(F.col("wide_id").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(F.col("node")))
    return known.join(above, "key", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("wide_id", "above_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), F.col("leaves").cast("bigint").alias("n_leaves"),
        F.col("saved").cast("bigint").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
