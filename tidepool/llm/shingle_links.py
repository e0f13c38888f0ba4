"""Documents whose sets of word shingles are nearly equal, found exactly.

The hashed shingles of a set fall into segments, as many as two similar sets
can differ in plus one, so that one segment must agree.  Sets meet where a
segment's content is equal.  How many segments there are depends on the set's
size band.  Where segments would be too small to tell sets apart, fewer ones
are used and each also stands for its content with one shingle left out; the
cheaper of the two ways is chosen per band.

Sets that meet are first compared by their sizes and by parities of groups of
shingles, which show most pairs to be too different.  The others are checked on
the whole sets, for which their texts are read again.

Equal sets count as one.  In a group of sets that share a segment, all are
first compared with one member, then with a few others at random.

Segments of common passages bring many sets together that are not similar.  So
members that are still in different components are compared only if they also
share one of their rarest shingles: similar sets have most shingles in common,
so they can't differ in all of the rarest ones.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.stages import Stages
from tidepool.llm.words import mix, run_hashes, text_buffer, word_spans
from tidepool.session import table_path


#: Rounds in which near copies that are still apart meet in small random cells, and
#: members of a cell.  They save comparisons; what they miss is compared after them.
MIXING, MIXED = 2, 8

#: Parts in which segments, or shingles, are brought together, one after another; each needs its share of the disk.
PARTS = 3

#: Longs that hold the parities of a set.
SKETCH = 8


class Band(NamedTuple):
    """How sets of one range of sizes are cut into segments."""

    low: int
    high: int
    segments: int
    spare: int  # agreeing segments beyond the first; as many empty ones may be left out
    deletions: bool  # segments also match with one shingle left out


def _differ_smaller(size: int, percent: int) -> int:
    """Most shingles in which a set of this size can differ from a larger similar one."""
    return size * (100 - percent) // percent


def _high(low: int) -> int:
    return 2 * low


def _plan(low: int, high: int, percent: int) -> Band:
    most = 2 * high * (100 - percent) // (100 + percent)
    spare = 0
    while True:  # room for segments that happen to be empty
        used = min(_differ_smaller(low, percent), most) + 1 + spare
        empty = used * math.exp(-low / (most + 1 + spare)) if most else 0
        if empty + 3 * math.sqrt(empty) <= spare or spare > most:
            break
        spare += 1
    # A shingle that many texts share brings two sets together if nothing else is in its segment in either.
    exact = (most + 1 + spare) * (1 + 20 * math.exp(-2 * low / (most + 1 + spare)))
    halves = (most + 2) // 2
    deleted = (high + halves) * (1 + 20 * math.exp(-2 * low / halves))
    if most and deleted < exact:
        return Band(low, high, halves, 0, True)
    return Band(low, high, most + 1, spare, False)


_plans: dict[tuple[int, int], Band] = {}


def _band(number: int, percent: int) -> Band:
    if (number, percent) not in _plans:
        low = 1
        for _ in range(number):
            low = _high(low) + 1
        _plans[number, percent] = _plan(low, _high(low), percent)
    return _plans[number, percent]


def band_number(size: int) -> int:
    number, low = 0, 1
    while size > _high(low):
        low = _high(low) + 1
        number += 1
    return number


def _segment_keys(shingles: np.ndarray, number: int, percent: int) -> np.ndarray:
    band = _band(number, percent)
    total = band.segments + band.spare
    salt = np.uint64(number * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    value = mix(shingles ^ salt)
    at = ((value >> np.uint64(32)) % np.uint64(total)).astype(np.int64)
    size = np.bincount(at, minlength=total)
    content = np.bincount(at, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), total).astype(np.uint64)
    content += np.bincount(at, (value >> np.uint64(32)).astype(np.float64), total).astype(np.uint64) << np.uint64(32)
    place = mix(np.arange(1, total + 1, dtype=np.uint64) + salt)
    if band.deletions:
        return mix(np.concatenate([content, content[at] - value]) + np.concatenate([place, place[at]]))
    used = min(_differ_smaller(len(shingles), percent) + 1, band.segments) + band.spare
    keys, empty = mix(content + place)[:used], size[:used] == 0
    if empty.sum() <= band.spare:
        return keys[~empty]
    # Too many empty segments: these meet only those of other sets in the same position.
    return np.concatenate([keys[~empty], mix(keys[empty] + np.uint64(1))])


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if they are similar enough.

    Two sets meet in the band of the larger one, so a set near the top of its
    band has keys in the next one too.
    """
    number = band_number(len(shingles))
    keys = [_segment_keys(shingles, number, percent)]
    if len(shingles) * 100 // percent >= _band(number + 1, percent).low:
        keys.append(_segment_keys(shingles, number + 1, percent))
    return np.unique(np.concatenate(keys))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Distinct hashed shingles of each text; A-Z count as a-z.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    data, offsets = text_buffer(texts)
    _, _, hashes, starts = word_spans(data, offsets, fold=True)
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        yield np.unique(run_hashes(hashes[begin:end], max(1, min(words, end - begin))))


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parities(shingles: np.ndarray, longs: int = SKETCH) -> np.ndarray:
    """For each of ``longs`` * 64 groups of hashes, whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their parities differ.
    """
    odd = np.bincount((mix(shingles) >> np.uint64(32)).astype(np.int64) % (longs * 64), minlength=longs * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def outline_longs(size: int) -> int:
    """Longs that the parities of a set need so that they still tell it from others; a power of two."""
    return max(SKETCH, 1 << max(0, size - 1).bit_length() >> 6)


def outlines(shingles: np.ndarray) -> np.ndarray | None:
    """Parities of a large set, once as long as it needs and once twice as long.

    Similar sets are of similar size, so one of both is as long as one of the
    other set's.  None where the short parities are enough.
    """
    longs = outline_longs(len(shingles))
    return None if longs == SKETCH else np.concatenate([parities(shingles, longs), parities(shingles, 2 * longs)])


def _may_be_similar(percent: int) -> Column:
    """Whether the outlines of two sets (size, outlines) leave room for the similarity."""
    short = {n: F.size(f"outlines_{n}") / 3 for n in "ab"}  # longs of the shorter one of a set's two

    def outline(name: str, longs: Column) -> Column:
        mine = short[name].cast("int")
        return F.when(mine == longs, F.slice(f"outlines_{name}", F.lit(1), mine)).otherwise(F.slice(f"outlines_{name}", mine + 1, 2 * mine))

    longs = F.greatest(short["a"], short["b"]).cast("int")
    apart = F.zip_with(outline("a", longs), outline("b", longs), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(apart, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))
    room = differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    small = F.col("outlines_a").isNull() | F.col("outlines_b").isNull()
    return F.when(small, True).otherwise(room)


def rarest_shared(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, of those that sets of other components have too.

    sets: ``node``, its ``size``, and a row for each ``shingle`` that several
    components have, with how often it was ``seen``.  Other columns are kept.

    Shingles are ordered by how often they were seen; those of one component
    only come first.  ``left`` is how many shingles of the set there are from
    this one on.  Two similar sets share a shingle from which on both have at
    least as many left as they have in common.
    """
    enough = sets.groupBy("node").agg(F.count("*").alias("shared"), F.first("size").alias("size"))
    enough = enough.where(F.col("shared") * 100 >= F.col("size") * percent).select("node")
    # Equal rows count once: a text may be stored several times.
    left = F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("seen"), "shingle"))
    ranked = sets.join(enough, "node", "left_semi").withColumn("left", left)
    return ranked.where(F.col("left") * 100 >= F.col("size") * percent)


def share_rare(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that share a shingle with enough others left.

    rare: from rarest_shared(), with each set's ``root`` and one root, ``main``, for each shingle.
    """
    # The smaller one of two similar sets has a larger share in common.
    early = rare.where(F.col("left") * (100 + percent) >= F.col("size") * 2 * percent)
    outside = F.col("root") != F.col("main")

    def meet(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        a, b = (d.select("shingle", *(F.col(c).alias(f"{c}_{n}") for c in ("node", "root", "size", "left"))) for d, n in ((smaller, "a"), (larger, "b")))
        in_order = F.struct("size_a", "node_a") < F.struct("size_b", "node_b")
        enough = F.least("left_a", "left_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
        return a.join(b, "shingle").where(in_order & enough & (F.col("root_a") != F.col("root_b"))).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    # One of two sets that are apart is always outside the shingle's main component.
    return meet(early, rare.where(outside)).union(meet(early.where(outside), rare.where(~outside))).distinct()


def link_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group whole texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns a row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links.  A text that is
    null or has no word has no shingles, links with nothing and is its own
    component.  Rows with a null id link with nothing and have a null
    component.  Rows that share an id are compared each with its own text.
    Other columns are not read.
    """
    stages = Stages(df.sparkSession, "shingle_links")
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1), words))
                named = [len(s) > 0 and i.is_valid for s, i in zip(sets, part.column(0), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_key(s) if ok else None for s, ok in zip(sets, named, strict=True)], pa.int64()),
                     *(pa.array([f(s) if ok else None for s, ok in zip(sets, named, strict=True)], pa.list_(pa.int64()))
                       for f in (lambda s: segment_keys(s, percent).view(np.int64), parities, outlines))],
                    ["id", "n_shingles", "node", "segments", "parities", "outlines"],
                )

    columns = f"id {id_type}, n_shingles long, node long, segments array<long>, parities array<long>, outlines array<long>"
    described = stages.keep(source.mapInArrow(describe, columns))
    # One text stands for all that have the same set.
    sketch = [f"p{i}" for i in range(SKETCH)]
    chosen = stages.keep(described.where("node is not null").groupBy("node").agg(F.min("id").alias("id")))
    standing = stages.keep(described.join(chosen, ["node", "id"]))  # every part below reads it twice
    everything, described = described, stages.keep(described.select("id", "n_shingles", "node"))
    stages.drop(everything, chosen)
    columns = ["node", "id", F.col("n_shingles").alias("size"), "outlines", *(F.col("parities")[i].alias(p) for i, p in enumerate(sketch))]
    nodes = stages.keep(standing.select(*columns).dropDuplicates(["node"]))  # an id may be repeated
    met = standing.select("node", F.explode("segments").alias("segment"))
    parts = []
    for part in range(PARTS):
        some = met.where(F.pmod("segment", F.lit(PARTS)) == part)
        # Most segments occur once, so totals per task before the shuffle would only take space.
        shared = some.repartition("segment").groupBy("segment").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
        shared = stages.keep(shared.select("segment", "first"))  # its shuffle files go before the next ones come
        parts.append(stages.keep(some.join(shared, "segment").distinct()))
        stages.drop(shared)
    members = stages.keep(functools.reduce(DataFrame.union, parts))
    stages.drop(standing, *parts)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [
                    (node, s.view(np.int64)) for node, s in zip(part.column(0).to_pylist(), shingle_sets(part.column(1), words), strict=True)
                    if len(s) and _set_key(s) == node  # an id may stand for several texts
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["node", "shingles"]
                )

    differ = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in sketch), F.lit(0))
    may_link = (differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)) & (
        F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    )

    def described_as(name: str, columns: list[str]) -> list[Column]:
        return [F.col(c).alias(f"{c}_{name}") for c in columns]

    def similar(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) whose whole sets are similar; only their texts are read again."""
        pairs = stages.keep(
            pairs.join(nodes.select(F.col("node").alias("a"), *described_as("a", ["size", "outlines"])), "a")
            .join(nodes.select(F.col("node").alias("b"), *described_as("b", ["size", "outlines"])), "b")
            .where(_may_be_similar(percent)).select("a", "b")
        )
        needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        needed = stages.keep(nodes.select("node", "id").join(needed, "node", "left_semi"))
        texts = source.join(needed, "id").select("node", "text")
        sets = stages.keep(texts.mapInArrow(whole_sets, "node long, shingles array<long>").dropDuplicates(["node"]))
        common = F.size(F.array_intersect("left", "right"))
        found = stages.keep(
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .where(common * 100 >= (F.size("left") + F.size("right") - common) * percent).select("a", "b")
        )
        stages.drop(pairs, needed, sets)
        return found

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each part of a text's set; ``before`` counts the shingles of the parts before it."""
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                out = []
                for node, root, s in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), shingle_sets(rows.column(2), words), strict=True):
                    if len(s) and _set_key(s) == node:  # an id may stand for several texts
                        part, before = s % np.uint64(PARTS), 0
                        for number in range(PARTS):
                            some = s[part == number]
                            out.append((node, root, len(s), number, before, some.view(np.int64)))
                            before += len(some)
                columns = list(zip(*out, strict=True)) or [()] * 6
                types = [pa.int64()] * 5 + [pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["node", "root", "size", "part", "before", "shingles"]
                )

    def rare_meetings(placed: DataFrame) -> DataFrame:
        """Pairs of members that are apart and share some of their rarest shingles."""
        apart = stages.keep(placed.select("node", "root").distinct().join(nodes.select("node", "id"), "node"))
        texts = source.join(apart, "id").select("node", "root", "text")
        sets = stages.keep(texts.mapInArrow(in_parts, "node long, root long, size long, part long, before long, shingles array<long>"))
        whole = Window.partitionBy("shingle")
        shared = []
        for number in range(PARTS):
            some = sets.where(F.col("part") == number)
            if shared:  # a set with too many shingles of its own so far is similar to none
                known = functools.reduce(DataFrame.union, shared).groupBy("node").agg(F.count("*").alias("shared"))
                alone = F.col("before") - F.coalesce("shared", F.lit(0))
                some = some.join(known, "node", "left").where(alone * 100 <= F.col("size") * (100 - percent))
            single = some.select("node", "root", "size", F.explode("shingles").alias("shingle"))
            seen = single.select("*", F.count("*").over(whole).alias("seen"), F.min("root").over(whole).alias("main"), F.max("root").over(whole).alias("high"))
            shared.append(stages.keep(seen.where("main < high").drop("high")))
        rare = stages.keep(rarest_shared(functools.reduce(DataFrame.union, shared), percent))
        pairs = stages.keep(share_rare(rare, percent))
        stages.drop(apart, sets, rare, *shared)
        return pairs

    firsts, others = (nodes.select(F.col("node").alias(n), *described_as(n, ["size", *sketch])) for n in "ab")
    to_first = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    roots = components(similar(to_first.join(firsts, "a").join(others, "b").where(may_link).select("a", "b")), stages)

    # Members of one segment that are still apart.
    measured = stages.keep(members.drop("first").join(nodes.drop("id", "outlines"), "node"))

    def still_apart(roots: DataFrame) -> DataFrame:
        placed = measured.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = placed.groupBy("segment").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"))
        return stages.keep(placed.join(apart.where("low < high").select("segment", "members"), "segment"))

    def side(placed: DataFrame, name: str, *keys: str) -> DataFrame:
        return placed.select("segment", *keys, F.col("node").alias(name), *described_as(name, ["root", "size", *sketch]))

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where(may_link).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def linked(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        more = similar(pairs)
        return roots if more.isEmpty() else components(more.union(roots.select("node", "root")), stages)

    # In a large group of near copies a few comparisons each join most of them up.
    placed = still_apart(roots)
    for turn in range(MIXING):
        if placed.isEmpty():
            break
        cells = F.pow(F.lit(2), F.ceil(F.log2(F.ceil(F.col("members") / MIXED)))).cast("long")
        mixed = placed.withColumn("cell", F.pmod(F.xxhash64("node", F.lit(turn)), cells))
        meetings = side(mixed, "a", "cell").join(side(mixed, "b", "cell"), ["segment", "cell"]).where("root_a < root_b")
        roots = linked(ordered(meetings), roots)
        before, placed = placed, still_apart(roots)
        stages.drop(before)

    # Whatever is apart now and may be similar is compared.
    stages.drop(members, measured)
    if not placed.isEmpty():
        meetings = rare_meetings(placed)
        roots = linked(meetings.join(firsts, "a").join(others, "b").where(may_link).select("a", "b"), roots)
    stages.drop(nodes, placed)
    placed = described.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored documents that share 90 % of their three-word shingles."""
    return link_documents(spark.read.parquet(table_path(root, "documents")), words=3, percent=90)
