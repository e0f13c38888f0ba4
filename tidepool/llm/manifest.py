"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf.  Up to 16 neighbours at a time are joined into one node,
first within a group of rows, then over the groups' roots.  A row's proof, the
nodes beside its path, shows without the other rows whether it has changed.

A leaf's rank, written in digits of base 16, is its path.  Grouping the digits
away one after another, last first, nests the nodes of a block of 4096 leaves
in one struct, and exploding that struct gives all its proofs.  The roots of
the blocks are folded in the same way until one node is left, so no row ever
holds more than one block, however large a group is.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.stages import Stages
from tidepool.session import table_path

#: Nodes joined into one; a hexadecimal digit of the rank.
FAN_OUT = 16

#: Names of the rank's last digits, the last one first; together they number the leaves of a block.
DIGITS = ("d0", "d1", "d2")

#: Leaves of a block.
BLOCK = FAN_OUT ** len(DIGITS)

#: Characters of a digest.
WIDTH = 64


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def number_rows(stages: Stages, df: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the rank from 0 within each ``tree``, nulls first.

    Rows are sorted by range over all tasks, so a tree with most of the rows is
    numbered in parallel: a row's place in its task, plus the rows of its tree
    in the tasks before.
    """
    by = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    placed = stages.keep(
        df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_task", F.struct(tree, F.shiftright("_place", 33).alias("task")))
    counts = placed.groupBy("_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(f"_task.{tree}").orderBy("_task.task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    return placed.join(starts, "_task").withColumn("at", F.col("_place") + F.col("_start")).drop("_task", "_place", "_start")


def _nest(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (tree, at, node, item): its own node, and all below it nested.

    ``joined`` holds the digests that a node was made from, in order.  It is
    null where a tree has a single node left: that one is the root as it is.
    """
    digit = {d: F.pmod(F.floor(F.col("at") / FAN_OUT**i), F.lit(FAN_OUT)).cast("int") for i, d in enumerate(DIGITS)}
    level = nodes.select("tree", F.floor(F.col("at") / BLOCK).alias("block"), "node", "item", *(c.alias(d) for d, c in digit.items()))
    level = level.repartition("tree", "block")  # all groupings below keep to this partitioning
    inner = ["item"]
    for i, own in enumerate(DIGITS):
        left = DIGITS[i + 1 :]
        kids = F.sort_array(F.collect_list(F.struct(F.col(own).alias("digit"), "node", *inner)))
        level = level.groupBy("tree", "block", *left).agg(kids.alias("kids"))
        single = F.size("kids") == 1
        for d in ("block", *left):
            single &= F.col(d) == 0
        joined = F.when(~single, F.array_join(F.transform("kids", lambda k: k["node"]), ""))
        level = level.withColumn("joined", joined)
        level = level.withColumn("node", F.coalesce(F.sha2("joined", 256), F.col("kids")[0]["node"]))
        inner = ["joined", "kids"]
    return level


def fold(stages: Stages, nodes: DataFrame) -> list[DataFrame]:
    """Fold each tree's nodes up to its root; the blocks of every round, leaves first."""
    rounds = []
    while True:
        rounds.append(stages.keep(_nest(nodes)))
        if not rounds[-1].agg(F.max("block")).first()[0]:
            return rounds
        nodes = rounds[-1].select("tree", F.col("block").alias("at"), "node", F.lit(None).cast("int").alias("item"))


def _beside(parent: Column, kid: Column) -> Column:
    """The digests left and right of a node among those joined with it."""
    at = kid["digit"] * WIDTH
    sides = F.struct(
        F.substring(parent["joined"], F.lit(1), at).alias("left"),
        F.substring(parent["joined"], at + WIDTH + 1, F.lit(FAN_OUT * WIDTH)).alias("right"),
    )
    return F.when(parent["joined"].isNotNull(), F.array(sides)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))


def unfold(rounds: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its path: what stands left and right of it, level by level.

    ``roots`` has the path above each tree's root and any columns to hand
    down.  Only blocks are joined with what stands above them; leaves come out
    of their block's struct.
    """
    above = roots.withColumn("block", F.lit(0).cast("long"))
    carried = [c for c in above.columns if c not in ("tree", "block", "path")]
    for blocks in reversed(rounds):

        def below(parent: Column, path: Column, depth: int) -> Column:
            def step(kid: Column) -> Column:
                here = F.concat(_beside(parent, kid), path)
                number = parent["number"] * FAN_OUT + kid["digit"]
                if depth == 1:
                    return F.struct(number.alias("block"), kid["node"].alias("node"), kid["item"].alias("item"), here.alias("path"))
                return below(F.struct(kid["joined"].alias("joined"), kid["kids"].alias("kids"), number.alias("number")), here, depth - 1)

            found = F.transform(parent["kids"], step)
            return found if depth == 1 else F.flatten(found)

        top = F.struct("joined", "kids", F.col("block").alias("number"))
        leaves = blocks.drop("node").join(above, ["tree", "block"]).select(
            "tree", *carried, F.explode(below(top, F.col("path"), len(DIGITS))).alias("leaf")
        )
        above = leaves.select("tree", *carried, "leaf.*")
        if blocks is not rounds[0]:
            above = above.drop("node", "item")
    return above.drop("block")


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", received: dict[str, Column] | None = None,
) -> DataFrame:
    """Digests, roots and proofs of all rows, and a check of the rows as received.

    columns: those that a leaf covers, in order.  received: how values look
    where the rows are checked, by column; those that aren't named are the same.

    Rows are ordered by id within a group, null ids first; rows with equal ids
    by their digests, so the result doesn't depend on the order of the input.
    Null is a group of its own, before all others.  A row alone in its group is
    that group's root, and an empty table has no rows and no root.  Columns that
    aren't named play no part.

    Returns ``id_col``, ``leaf``, ``subroot`` of the group, ``root``, ``path``
    (digests left and right, from the leaf up) and ``folded_root``, worked out
    from the received row and its path.
    """
    stages = Stages(docs.sparkSession, "manifest")
    received = received or {}
    leaves = stages.keep(docs.select(
        F.struct(F.col(group_col).alias("group")).alias("tree"),
        F.col(id_col).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("node"),
        row_digest([received.get(c, F.col(c)) for c in columns]).alias("received"),
    ))
    leaves = number_rows(stages, leaves, "tree", ["id", "node", "received"])
    groups = fold(stages, leaves.select("tree", "at", "node", F.struct("id", "received").alias("item")))

    subroots = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("item"), "node")
    tops = fold(stages, number_rows(stages, subroots, "tree", ["item"]))
    empty_path = F.array().cast("array<struct<left:string,right:string>>")
    above = unfold(tops, tops[-1].select("tree", F.col("node").alias("root"), empty_path.alias("path")))
    above = above.select(F.col("item").alias("tree"), "root", F.col("node").alias("subroot"), "path")

    folded = F.aggregate("path", F.col("item.received"), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
    return unfold(groups, above).select(
        F.col("item.id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root")
    )


def proof_digest(path: Column) -> Column:
    """Digest of a proof's nodes, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every fifth one lost its capitals."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = dataset_manifest(
        spark.read.parquet(table_path(root, "documents")),
        ["doc_id", "source", "lang", "n_chars", "text"],
        received={"text": F.when(changed, lowered).otherwise(F.col("text"))},
    )
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
