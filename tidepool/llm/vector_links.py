"""Near-duplicate vectors by a neighbour graph that improves itself.

Every vector keeps a list of its nearest neighbours so far.  The first lists
come from groups on the same side of random planes.  Then neighbours of
neighbours meet: all vectors in one list are compared, and who is closer
enters the other's list.  Vectors that are linked, directly or over others
that they meet with, are bound together at once, also when a list is full.  Lists that are full of such
vectors get twice the room for the next round, which has new planes.  An audit
compares some vectors with all others.  The search ends when the audit is
content and a round with new planes has joined nothing more.

Bound vectors form components.  Within each one, every pair is compared in
double precision, block by block, which enlarges full lists to all links.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.stages import Stages
from tidepool.session import table_path

#: Neighbours kept per vector at first, sets of planes per round, and vectors compared at once.
NEIGHBOURS, TREES, BLOCK = 10, 8, 128

#: Vectors audited, and the share of a vector's bonds that must be found on average.
AUDITED, RECALL = 200, 0.99

_FOUND = "node long, other long, near float, bond boolean"


def _matrix(column: pd.Series | np.ndarray, kind=np.float32) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1).astype(kind)


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the smallest row reachable over them."""
    least = np.arange(len(linked))
    while True:
        following = np.minimum(least, np.where(linked, least[None, :], len(least)).min(axis=1))
        following = following[following]
        if (following == least).all():
            return least
        least = following


def _meet(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare all vectors of each cell; rows: cell, node, worst, room, vector.

    Most cells are small, so they are slices of plain arrays: a table for each
    would take longer than its comparisons.
    """
    rows = rows.drop_duplicates(["cell", "node"]).sort_values(["cell", "node"])
    cells, nodes, worsts, rooms, vectors = (rows[c].to_numpy() for c in ("cell", "node", "worst", "room", "vector"))
    borders = np.flatnonzero(np.diff(cells)) + 1
    out = [(nodes[:0], nodes[:0], worsts[:0], np.zeros(0, bool))]
    for begin, end in itertools.pairwise([0, *borders, len(rows)]):
        if end - begin < 2:
            continue
        node, worst, room = nodes[begin:end], worsts[begin:end], rooms[begin:end]
        exact = _matrix(vectors[begin:end], np.float64)
        x = exact.astype(np.float32)
        near = x @ x.T
        np.fill_diagonal(near, -2)
        best = np.argsort(-near, axis=1)[:, : room.max()]
        values = np.take_along_axis(near, best, axis=1)
        closer = (values > worst[:, None]) & (np.arange(best.shape[1]) < room[:, None])
        out.append((node[np.nonzero(closer)[0]], node[best[closer]], values[closer], np.zeros(closer.sum(), bool)))
        linked = near >= threshold
        a, b = np.nonzero(np.abs(near - threshold) < 1e-5)  # too close for single precision
        if len(a):
            linked[a, b] = np.einsum("ij,ij->i", exact[a], exact[b]) >= threshold
        if linked.any():
            first = _smallest_reachable(linked)
            a = np.flatnonzero(first < np.arange(len(node)))
            out.append((node[a], node[first[a]], near[a, first[a]], np.ones(len(a), bool)))
    return pd.DataFrame(dict(zip(("node", "other", "near", "bond"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def _count_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between two blocks of vectors, counting equal vectors each."""
    left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
    out = []
    for one, two in ((left, right), (right, left)):
        if not len(one) or not len(two):
            continue
        y, many = _matrix(two["vector"], np.float64), two["copies"].to_numpy()
        for at in range(0, len(one), 1024):
            part = one.iloc[at : at + 1024]
            linked = _matrix(part["vector"], np.float64) @ y.T >= threshold
            linked &= part["root"].to_numpy()[:, None] == two["root"].to_numpy()[None, :]
            linked &= part["node"].to_numpy()[:, None] != two["node"].to_numpy()[None, :]
            out.append(pd.DataFrame({"node": part["node"].to_numpy(), "links": linked @ many}))
        if (rows["i"] == rows["j"]).all():
            break
    return pd.concat(out) if out else pd.DataFrame({"node": [], "links": []})


def link_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns a row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is the row itself).  A row links with nothing if
    its id or label is null or its vector is null, empty, zero or not finite.
    Vectors of different lengths never link.  Ids are whole numbers; rows that
    repeat an id and vector count as one vector.  Other columns are not read.
    """
    spark = df.sparkSession
    stages = Stages(spark, "vector_links")
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("raw"))

    @F.pandas_udf("binary")
    def unit(raw: pd.Series) -> pd.Series:
        def one(values):
            if values is None or not len(values):
                return None
            x = np.array([np.nan if v is None else v for v in values], np.float64)
            size = np.abs(x).max()
            if not np.isfinite(size) or size == 0:
                return None
            x = x / size  # so that squares neither vanish nor overflow
            return (x / np.sqrt(x @ x)).tobytes()

        return raw.map(one)

    units = stages.keep(rows.where("id is not null and label is not null").select("id", "label", unit("raw").alias("vector")).where("vector is not null"))
    nodes = units.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count_distinct("id").alias("copies"))
    nodes = stages.keep(nodes.withColumn("key", F.xxhash64("label", "vector")))  # an id may come with several vectors
    owners = units.join(nodes.select("label", "vector", "node"), ["label", "vector"]).select("id", "node")
    count = nodes.count()
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(largest / (BLOCK / 2))))
    cells = max(1, count // 2000)
    vectors = nodes.select("node", "vector")

    def met(placed: DataFrame, members: DataFrame, on: list[str]) -> DataFrame:
        """Neighbours and bonds found in groups; placed: group, node; members: node, worst, room, vector.

        The vectors are large, so they join the groups last, when these have got their parts.
        """
        sized = placed.join(placed.groupBy("group").agg(F.count("*").alias("size")), "group")
        part = F.pmod(F.xxhash64("node", "group"), F.ceil(F.col("size") / BLOCK))  # large groups meet in parts
        cell = F.xxhash64("group", part)
        return (
            sized.select(cell.alias("cell"), *on).join(members, on).select("cell", "node", "worst", "room", "vector")
            .groupBy(F.pmod("cell", F.lit(8 * cells)).alias("slot"))
            .applyInPandas(lambda rows: _meet(rows, threshold), _FOUND)
        )

    def planes(turn: int) -> DataFrame:
        """Every node once per set of planes, grouped by its side of each."""

        @F.pandas_udf("array<long>")
        def sides(vector: pd.Series) -> pd.Series:
            out, normals = [], {}
            for x in vector:
                x = np.frombuffer(x)
                if len(x) not in normals:
                    normals[len(x)] = np.random.default_rng(turn).standard_normal((len(x), TREES * bits)) if bits else np.zeros((len(x), 0))
                side = (x @ normals[len(x)] > 0).reshape(TREES, bits)
                out.append((side @ (1 << np.arange(bits))).astype(np.int64) if bits else np.zeros(1, np.int64))
            return pd.Series(out)

        placed = nodes.select("node", "key", "label", F.octet_length("vector").alias("length"), F.posexplode(sides("vector")).alias("tree", "side"))
        return placed.select(F.xxhash64("label", "length", "tree", "side").alias("group"), "node", "key")

    def nearest(found: DataFrame, lists: DataFrame | None) -> DataFrame:
        """The best neighbours of every node, from those found and its list so far."""
        seen = found.where("not bond").select("node", "other", "near", F.lit(NEIGHBOURS).alias("room"))
        if lists is not None:
            seen = seen.union(lists.select("node", F.explode("list").alias("n"), "room").select("node", "n.other", "n.near", "room"))
        top = F.slice(F.sort_array(F.collect_set(F.struct("near", "other")), asc=False), F.lit(1), F.max("room"))
        return seen.groupBy("node").agg(top.alias("list"), F.max("room").alias("room"))

    # A little over the threshold, so that rounding can't ask for bonds that single precision doesn't see.
    audited = _audit(nodes, threshold + 1e-6, AUDITED / max(1, count), stages)
    unlisted = nodes.select("node", "key", F.lit(-2.0).cast("float").alias("worst"), F.lit(NEIGHBOURS).alias("room"), "vector")
    bonds, lists, bound = None, None, -1
    for turn in itertools.count():
        placed = stages.keep(planes(turn))
        found = stages.keep(met(placed, unlisted, ["node", "key"]))
        first = stages.keep(nearest(found, lists))
        # Neighbours of neighbours: all that have, or are in, one vector's list.
        pairs = first.select("node", F.explode("list.other").alias("other"))
        worst = first.select("node", "room", F.when(F.size("list") < F.col("room"), -2.0).otherwise(F.element_at("list.near", -1)).cast("float").alias("worst"))
        around = pairs.select(F.col("node").alias("group"), F.col("other").alias("node")).union(pairs.select(F.col("other").alias("group"), "node"))
        around = around.union(first.select(F.col("node").alias("group"), "node")).distinct()
        joined = stages.keep(met(around, worst.join(vectors, "node"), ["node"]))
        new = found.union(joined).where("bond").select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()
        old = [x for x in (bonds, lists) if x is not None]
        bonds = stages.keep(new if bonds is None else bonds.union(new).distinct())
        full = (F.size("list") >= F.col("room")) & (F.element_at("list.near", -1) >= threshold)
        lists = stages.keep(nearest(joined, first).withColumn("room", F.when(full, 2 * F.col("room")).otherwise(F.col("room"))))
        stages.drop(placed, found, first, joined, *old)
        roots = components(bonds, stages)
        before, bound = bound, roots.count()
        if not bits or (bound == before and _recall(audited, roots) >= RECALL):  # without planes, all have met
            break

    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("root").agg(F.count("*").alias("size")).where("size > 1")
    members = placed.join(sizes, "root")
    large, blocks = F.col("size") > 4 * BLOCK, F.ceil(F.col("size") / (4 * BLOCK)).cast("int")
    members = stages.keep(members.select(
        "node", "root", "copies", "vector",
        F.when(large, F.col("root")).otherwise(-1 - F.pmod(F.xxhash64("root"), F.lit(8 * cells))).alias("cell"),
        F.when(large, blocks).otherwise(1).alias("blocks"),
        F.when(large, F.pmod(F.xxhash64("node"), blocks).cast("int")).otherwise(0).alias("block"),
    ))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sided = members.select("*", other).select(
        "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "root", "copies", "vector",
        F.explode(F.when(F.col("block") == F.col("other"), F.array(F.lit(0), F.lit(1)))
                  .otherwise(F.array((F.col("block") > F.col("other")).cast("int")))).alias("side"),
    )
    counted = sided.groupBy("cell", "i", "j").applyInPandas(lambda rows: _count_links(rows, threshold), "node long, links long")
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    # The smallest id of a component is that of a node, because a node is the smallest of its equals.
    result = (
        owners.distinct().join(nodes.select("node", "copies"), "node").join(links, "node", "left").join(roots, "node", "left")
        .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    )
    joined = rows.select("id").join(result, "id", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _audit(nodes: DataFrame, threshold: float, share: float, stages: Stages) -> DataFrame:
    """Links of a bounded sample of vectors, found by comparing them with all others."""
    asked = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < int(min(1.0, share) * 1_000_003))
    queries = nodes.sparkSession.sparkContext.broadcast([(r.node, r.label, r.vector) for r in asked.select("node", "label", "vector").collect()])

    def compare(batches):
        for rows in batches:
            out = []
            for label, group in rows.groupby("label"):
                ours = [(n, v) for n, at, v in queries.value if at == label]
                for width in {len(v) for _, v in ours}:
                    q = [(n, v) for n, v in ours if len(v) == width]
                    same = group[group["vector"].map(len) == width]
                    if len(same):
                        a, b = np.nonzero(_matrix(pd.Series([v for _, v in q]), np.float64) @ _matrix(same["vector"], np.float64).T >= threshold)
                        out.append(pd.DataFrame({"a": np.array([n for n, _ in q])[a], "b": same["node"].to_numpy()[b]}))
            yield pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})

    return stages.keep(nodes.select("node", "label", "vector").mapInPandas(compare, "a long, b long").where("a <> b"))


def _recall(audited: DataFrame, roots: DataFrame) -> float:
    """Share of a vector's links whose two ends are in one component, on average over the audited vectors."""
    a, b = (roots.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
    both = audited.join(a, "a", "left").join(b, "b", "left")
    same = F.coalesce("root_a", "a") == F.coalesce("root_b", "b")
    found = both.groupBy("a").agg(F.avg(same.cast("double")).alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if found is None else found


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of the stored embeddings."""
    return link_vectors(spark.read.parquet(table_path(root, "embeddings")))
