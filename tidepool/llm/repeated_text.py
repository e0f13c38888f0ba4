"""Passages that occur earlier in the corpus, found with a partitioned suffix tree.

A suffix is a text from one of its words on.  The tree is grown from the top,
a level at a time, and each level is a grouping that Spark spreads over tasks:

1.  Suffixes with the same first words share a node.  Only one suffix in
    about eight is entered: in every window the one whose prefix has the
    smallest hash, so equal windows enter the same ones.
2.  Nodes with a single suffix are leaves and end there.  The windows below
    all others go down to the full window length, where suffixes that still
    share a node repeat each other.

The earliest suffix of such a node stays, the others mark their words.
Texts that are equal as a whole are recognised first and go no further.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.stages import Stages
from tidepool.llm.words import run_hashes, text_buffer, word_spans
from tidepool.session import table_path


def _smallest(x: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The smallest (or largest) of every ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        x = pick(x[:-have], x[have:])
        have *= 2
    return pick(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


def _entered(words: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix that stands for each window, and the prefixes of all entered suffixes."""
    if len(words) < window:
        none = np.zeros(0, np.uint64)
        return none, none
    prefixes = run_hashes(words, prefix)
    width = window - prefix + 1
    least = _smallest(prefixes, width)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return least, prefixes[_smallest(padded, width, np.maximum) == prefixes]


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_buffer(column)
    _, _, hashes, starts = word_spans(data, offsets)
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        yield hashes[begin:end]


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.view(np.int64) for a in arrays], pa.list_(pa.int64()))


def find_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Windows of ``window`` words that also start earlier in the corpus.

    Earlier means in a text with a smaller id, or before it in the same text.
    Returns a row for each text that has such windows: ``id``, ``whole`` (all
    words are covered, because an earlier text is equal) and ``starts``, the
    first words of the windows otherwise.  Texts that are null or shorter
    than a window, and rows with a null id, have none.  Ids should be unique;
    equal texts under one id leave each other alone.
    """
    stages = Stages(df.sparkSession, "repeated_text")
    prefix = max(1, window * 3 // 10)
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    id_type = source.schema["id"].dataType.simpleString()

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = list(_texts(part.column(1)))
                keep = np.array([len(t) >= window for t in texts], bool)
                once, twice, keys = [], [], []
                for words in itertools.compress(texts, keep):
                    values, counts = np.unique(_entered(words, window, prefix)[1], return_counts=True)
                    once.append(values)
                    twice.append(values[counts > 1])
                    keys.append(int(run_hashes(words, len(words)).view(np.int64)[0]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).filter(pa.array(keep)), pa.array(keys, pa.int64()), _longs(once), _longs(twice)],
                    ["id", "text_key", "prefixes", "twice"],
                )

    entered = stages.keep(source.mapInArrow(enter, f"id {id_type}, text_key long, prefixes array<long>, twice array<long>"))
    firsts = entered.groupBy("text_key").agg(F.min("id").alias("first"))
    copies = entered.select("id", "text_key").join(firsts, "text_key").where("id > first").select("id").distinct()
    copies = stages.keep(copies)

    # Top level: prefixes that several different texts have, or one text twice.
    holders = entered.select(F.explode("prefixes").alias("prefix"), "text_key").union(
        entered.select(F.explode("twice"), F.col("text_key") + 1)
    )
    inner = holders.groupBy("prefix").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a <> b").select("prefix")
    inner = stages.keep(inner)
    below = (
        entered.join(copies, "id", "left_anti").select("id", F.explode("prefixes").alias("prefix"))
        .join(inner, "prefix", "left_semi").groupBy("id").agg(F.collect_set("prefix").alias("inner"))
    )
    below = stages.keep(below)
    stages.drop(entered, inner)

    # Full depth: the windows below these nodes.
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids, nodes, starts = [], [], []
                for i, (words, chosen) in enumerate(zip(_texts(part.column(1)), part.column(2), strict=True)):
                    least, _ = _entered(words, window, prefix)
                    wanted = chosen.values.to_numpy(zero_copy_only=False).view(np.uint64)
                    start = np.flatnonzero(np.isin(least, wanted))
                    ids.append(np.full(len(start), i))
                    nodes.append(run_hashes(words, window)[start] if len(start) else np.zeros(0, np.uint64))
                    starts.append(start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(nodes).view(np.int64)),
                     pa.array(np.concatenate(starts).astype(np.int32))],
                    ["id", "node", "start"],
                )

    suffixes = stages.keep(source.join(below, "id").mapInArrow(descend, f"id {id_type}, node long, start int"))
    # Written first: a plain join of two tables is one whose frequent keys Spark can split.
    earliest = stages.keep(
        suffixes.groupBy("node").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("node", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"))
    )
    repeats = (
        suffixes.join(earliest, "node").where("id <> first_id or start <> first_start")
        .groupBy("id").agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )
    whole = copies.select("id", F.lit(True).alias("whole"), F.lit(None).cast("array<int>").alias("starts"))
    found = stages.keep(repeats.select("id", F.lit(False).alias("whole"), "starts").union(whole))
    stages.drop(suffixes, earliest, below, copies)
    return found


def remove_repeats(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, keep_layout: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every text without the words that find_repeats() marks.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``.  The kept
    words are joined by single spaces, or keep the white space around them
    with ``keep_layout``.  A null text has no words and an empty ``kept``.
    Other columns are handed on only if ``carry`` names them.
    """
    found = find_repeats(df, id_col, text_col, window)
    carried = F.struct(F.lit(0).alias("none"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry)))
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), carried.alias("carried"))
    carried_type = source.schema["carried"].dataType.simpleString()
    id_type = source.schema["id"].dataType.simpleString()

    def cut(text: str, whole: bool | None, starts) -> tuple[int, int, str]:
        data = text.encode()
        words = data.split()  # bytes split at exactly the white space that ends a word
        if whole:
            return len(words), len(words), ""
        if starts is None:
            return len(words), 0, text if keep_layout else b" ".join(words).decode()
        change = np.zeros(len(words) + 1, np.int64)
        at = np.asarray(starts)
        at = at[at + window <= len(words)]
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        kept = np.cumsum(change)[:-1] == 0
        if not keep_layout:
            out = b" ".join(itertools.compress(words, kept))
        else:
            begin, _, _, _ = word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
            edges = np.append(begin, len(data))  # a word goes with the white space after it
            turn = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
            out = b"".join(data[edges[a] : edges[b]] for a, b in turn.reshape(-1, 2))
        return len(words), int(len(words) - kept.sum()), out.decode()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [cut(t or "", w, s) for t, w, s in zip(*(c.to_pylist() for c in part.columns[1:4]), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.string()), part.column(4)],
                    ["id", "n_words", "n_removed", "kept", "carried"],
                )

    joined = source.join(found, "id", "left").select("id", "text", "whole", "starts", "carried")
    cut_texts = joined.mapInArrow(apply, f"id {id_type}, n_words long, n_removed long, kept string, carried {carried_type}")
    return cut_texts.select(
        F.col("id").alias(id_col), "n_words", "n_removed", "kept", *(F.col(f"carried.c{i}").alias(c) for i, c in enumerate(carry))
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those removed as repeats, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(table_path(root, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
