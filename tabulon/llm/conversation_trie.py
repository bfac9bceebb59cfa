"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share a node per turn, which shows how much text a
model has to read only once. Subtree totals come from parallel tree contraction. Every round first
rakes the leaves, adding them to their parents, and then compresses chains of only children by
cutting out nodes that are not neighbours. The tree is gone after a number of rounds that grows with
the logarithm of its depth. Putting the cut nodes back in reverse order gives their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.skew import join_hot_keys
from tabulon.session import fresh_dir

NODE = "struct<depth:int,a:bigint,b:bigint>"
TOTALS = ("leaves", "saved")
#: Conversation ids whose digest text is joined in one row: 2 ** ID_BITS neighbouring ones.
ID_BITS = 12


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("int").alias("depth"), a.alias("a"), b.alias("b"))


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, node, parent, bytes, ends) for every prefix of every conversation.

    A node's id is its depth and the exclusive or of its turns' hashes, each salted with the turn's
    position, so ids of parents need no lookup.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    steps = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    hashed = steps.select(
        "conv_id", "turn", "role", "text", at.alias("depth"),
        F.lead(F.lit(True), 1, False).over(order).alias("goes_on")).select(
        "*", F.xxhash64("depth", "role", "text").alias("x"),
        F.xxhash64(F.lit(1), "depth", "role", "text").alias("y"))
    walked = hashed.select("*", F.bit_xor("x").over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)).alias("a"), F.bit_xor("y").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("b"))
    inner = walked.select(
        "conv_id", _node(F.col("depth"), F.col("a"), F.col("b")).alias("node"),
        _node(F.col("depth") - 1, F.col("a").bitwiseXOR(F.col("x")),
              F.col("b").bitwiseXOR(F.col("y"))).alias("parent"),
        F.octet_length("text").cast("bigint").alias("bytes"), (~F.col("goes_on")).alias("ends"))
    told = turns.select("conv_id", F.lit(True).alias("told")).unionByName(
        conversations.select("conv_id", F.lit(False).alias("told")))
    none = F.lit(0).cast("bigint")
    tops = told.groupBy("conv_id").agg(F.max("told").alias("told")).select(
        "conv_id", _node(none, none, none).alias("node"), F.lit(None).cast(NODE).alias("parent"),
        none.alias("bytes"), (~F.col("told")).alias("ends"))
    return inner.unionByName(tops)


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the comma-joined, ascending conv_ids of each node.

    Ids are joined in blocks first, and a task reads a node's blocks one after the other, so no
    group is held as a whole.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: dict, held: hashlib._Hash) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([node["depth"]], pa.int32()), pa.array([node["a"]], pa.int64()),
                 pa.array([node["b"]], pa.int64()), pa.array([held.hexdigest()])],
                names=["depth", "a", "b", "ends_sha256"])

        node, held = None, None
        for batch in batches:
            for now, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(),
                                strict=True):
                if now != node:
                    if held is not None:
                        yield row(node, held)
                    node, held = now, hashlib.sha256(ids.encode())
                else:
                    held.update(b"," + ids.encode())
        if held is not None:
            yield row(node, held)

    return blocks.repartition("node").sortWithinPartitions("node", "block").select(
        "node", "ids").mapInArrow(digest, "depth int, a bigint, b bigint, ends_sha256 string").select(
        F.struct("depth", "a", "b").alias("node"), "ends_sha256")


def _rank(node: Column) -> Column:
    """Order in which chain nodes are cut: odd depths first, then odd multiples of 2, 4 and so on.
    So half of any chain goes in a round, never two neighbours."""
    depth = node["depth"]
    return F.struct(depth.bitwiseAND(-depth), depth)


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over every node's subtree, its top included.

    ``tree`` is (node, parent, kids, leaves, saved) with the number of each node's children and its
    own values; a root's parent is NULL. Returns (node, leaves, saved).
    """
    spark = tree.sparkSession
    folder = fresh_dir(spark, "tree_contraction")
    rounds = []

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # What nodes cut out between a node and its present parent still have to pass on.
    live = tree.select("*", *[F.lit(0).cast("bigint").alias(f"extra_{t}") for t in TOTALS])
    while True:
        leaf = F.col("kids") == 0
        below = live.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("over")).agg(
            *[F.sum(F.when(leaf, F.col(t) + F.col(f"extra_{t}")).otherwise(0)).alias(f"raked_{t}")
              for t in TOTALS],
            *[F.sum(F.when(leaf, 0).otherwise(F.col(f"extra_{t}"))).alias(f"under_{t}") for t in TOTALS],
            F.count_if(leaf).alias("raked"), F.min(F.when(~leaf, F.col("node"))).alias("child"))
        joined = live.join(below, F.col("node") == F.col("over"), "left")
        kids = F.col("kids") - F.coalesce("raked", F.lit(0))
        top = F.col("parent.depth") == 0
        cut = ((kids == 1) & F.col("parent").isNotNull() & (_rank(F.col("node")) < _rank(F.col("child")))
               & (top | (_rank(F.col("node")) < _rank(F.col("parent")))))
        step = stored(joined.select(
            "node", "parent", "child", leaf.alias("leaf"), F.coalesce(cut, F.lit(False)).alias("cut"),
            kids.alias("kids"), *[(F.col(t) + F.coalesce(f"raked_{t}", F.lit(0))).alias(t)
                                  for t in TOTALS],
            *[f"{part}_{t}" for part in ("extra", "under") for t in TOTALS]),
            f"step_{len(rounds)}")
        rounds.append(step)
        rest = step.filter("not leaf and not cut")
        if rest.isEmpty():
            break
        moved = step.filter("cut").select(
            F.col("child").alias("node"), F.col("parent").alias("new_parent"),
            *[(F.col(t) + F.col(f"extra_{t}")).alias(f"passed_{t}") for t in TOTALS])
        live = stored(rest.join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "kids", *TOTALS,
            *[(F.col(f"extra_{t}") + F.coalesce(f"passed_{t}", F.lit(0))).alias(f"extra_{t}")
              for t in TOTALS]), f"live_{len(rounds)}")

    known = rounds[-1].select("node", *TOTALS)
    for number, step in reversed(list(enumerate(rounds[:-1]))):
        back = stored(step.filter("cut").join(
            known.select(F.col("node").alias("child"), *[F.col(t).alias(f"all_{t}") for t in TOTALS]),
            "child").select("node", *[(F.col(t) + F.col(f"under_{t}") + F.col(f"all_{t}")).alias(t)
                                      for t in TOTALS]), f"back_{number}")
        known = known.unionByName(step.filter("leaf").select("node", *TOTALS)).unionByName(back)
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turn, role, text).

    A node stands for a sequence of (role, text) turns; the root, at depth 0, for the empty one. Its
    members are the conversations that begin with it. Returns conv_id, the smallest member; depth;
    parent_conv_id, that of the parent (NULL for the root); n_convs, its members; n_children;
    n_leaves, the childless nodes of its subtree; saved_bytes, the UTF-8 bytes that its subtree does
    not repeat, which is (n_convs - 1) times the node's last text, summed up; and ends_sha256, the
    SHA-256 of the comma-joined ascending conv_ids of members without further turns.

    Turns are taken by ``turn``, NULL first, then by role and text. NULL roles and texts count as
    empty, repeated rows as repeated turns. ``conversations`` may name conversations without turns.
    Rows without a conv_id are left out, and no conversations give no rows.
    """
    spark = turns.sparkSession
    folder = fresh_dir(spark, "conversation_trie")
    named = turns if conversations is None else conversations
    prefixes(turns.filter(F.col("conv_id").isNotNull()),
             named.filter(F.col("conv_id").isNotNull())).write.parquet(f"{folder}/prefixes")
    walked = spark.read.parquet(f"{folder}/prefixes")
    nodes = walked.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"))
    children = nodes.groupBy(F.col("parent").alias("over")).count()
    nodes.join(children, F.col("node") == F.col("over"), "left").select(
        "node", "parent", "conv_id", "n_convs", "bytes",
        F.coalesce("count", F.lit(0)).alias("kids")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    totals = subtree_totals(nodes.select(
        "node", "parent", "kids", (F.col("kids") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = join_hot_keys(nodes.filter(F.col("parent").isNotNull()), parents, "parent",
                           nodes.count()).unionByName(
        nodes.filter(F.col("parent").isNull()).withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    ends = end_digests(walked.filter("ends").select("node", "conv_id"))
    return linked.join(totals, "node").join(ends, "node", "left").select(
        "conv_id", F.col("node.depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
        F.col("kids").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
