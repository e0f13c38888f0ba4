"""How two tokenizers cut the same texts: which tokens of one meet which of the other.

Corpora repeat themselves, so equal texts are brought together by their full
text, and each distinct one is encoded and aligned once.  Links between token
ids are counted over the corpus with every text weighted by its copies, and
the measures go back to all documents that have the text.

Both token lists spell the same bytes.  The ends of all tokens cut these into
segments, each inside one token of either list: a segment is a link.  Where
tokens of both lists end, a group of tokens that belong together ends.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.copies import look_up
from tidepool.llm.stages import Stages
from tidepool.llm.vocabularies import ByteVocabulary, PieceVocabulary
from tidepool.session import table_path

#: Bytes of text aligned in one step.
BYTES_AT_ONCE = 1 << 22

#: Linked id pairs sent to the tasks at once, 16 bytes each.  If a corpus has
#: more, they go in several blocks, and each block passes over all tokens.
PAIRS_AT_ONCE = 6_000_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass
class Alignment:
    """The links of several texts in a row.

    a, b: the linked tokens, by position.  text: the first link of each text,
    and the end.  group_a, group_b: the group of every token.
    """

    a: np.ndarray
    b: np.ndarray
    text: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray, text_ends: np.ndarray) -> Alignment:
    """Align two token lists that spell the same bytes, given the tokens' lengths.

    text_ends: where each text ends, in bytes; both lists have a token end there.
    """
    end_a, end_b = (np.zeros(int(text_ends[-1]) + 1, dtype=bool) for _ in range(2))
    end_a[np.cumsum(a_sizes)] = True
    end_b[np.cumsum(b_sizes)] = True
    ends = np.flatnonzero(end_a | end_b)
    end_a, end_b = end_a[ends], end_b[ends]
    both = end_a & end_b
    group = np.cumsum(both) - both
    return Alignment(
        np.cumsum(end_a) - end_a, np.cumsum(end_b) - end_b,
        np.concatenate([[0], np.searchsorted(ends, text_ends, "right")]), group[end_a], group[end_b],
    )


class Aligner:
    """Two vocabularies and what a task needs to compare their tokens."""

    def __init__(self, first: ByteVocabulary, second: PieceVocabulary):
        self.first, self.second = first, second
        self.ready = False

    def prepare(self) -> Aligner:
        """Work out the tables that lookups need, once per process."""
        if not self.ready:
            self.sizes = [np.array([len(t) for t in v.tokens]) for v in (self.first, self.second)]
            names = [[str(i).encode() for i in range(len(v.tokens))] for v in (self.first, self.second)]
            # Each id with what may follow it; two blocks of as many as there are ids, for either list.
            self.written = [n + mark for ids, marks in zip(names, (b",|", b",;"), strict=True)
                            for mark in (marks[:1], marks[1:]) for n in ids]
            self.ready = True
        return self

    def __getstate__(self) -> dict:
        return {"first": self.first, "second": self.second, "ready": False}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text with a space before it; None if the second model changes the text."""
        spaced = " " + text
        b = self.second.encoder.encode(text, num_threads=1)
        if b"".join(map(self.second.tokens.__getitem__, b)) != spaced.encode():
            return None
        return np.array(self.first.encoder.encode_ordinary(spaced), "<u4"), np.array(b, "<u4")

    def align(self, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, Alignment]:
        """All ids of several texts, one list after the other, and their links."""
        lengths = np.array([len(x) for x in a])
        ids_a, ids_b = np.concatenate(a), np.concatenate(b)
        sizes = self.sizes[0][ids_a]
        return ids_a, ids_b, align(sizes, self.sizes[1][ids_b], np.cumsum(sizes)[np.cumsum(lengths) - 1])

    def pairs(self, ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> np.ndarray:
        """One number for each link's two ids."""
        return ids_a[found.a].astype(np.int64) * len(self.second.tokens) + ids_b[found.b]

    def write_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> list[bytes]:
        """All tokens group by group, each id followed by its mark."""
        groups = np.arange(int(found.group_a[-1]) + 1)
        last_a, last_b = (np.searchsorted(g, groups, "right") for g in (found.group_a, found.group_b))
        first_b = np.concatenate([[0], last_b[:-1]])
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        marked_a, marked_b = ids_a.astype(np.int64), ids_b.astype(np.int64) + 2 * len(self.first.tokens)
        marked_a[last_a - 1] += len(self.first.tokens)
        marked_b[last_b - 1] += len(self.second.tokens)
        codes[np.arange(len(ids_a)) + first_b[found.group_a]] = marked_a
        codes[np.arange(len(ids_b)) + last_a[found.group_b]] = marked_b
        return list(map(self.written.__getitem__, codes.tolist()))


def _in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Stored tokens of a few texts at a time, as arrays."""
    for batch in batches:
        sizes = np.cumsum([len(x) for x in batch.column("a").to_pylist()])  # about a byte of text for every byte of ids
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
            part = batch.slice(begin, end - begin)
            yield part, *([np.frombuffer(x, "<u4") for x in part.column(c).to_pylist()] for c in "ab")
            begin = end


def encode_distinct(texts: DataFrame, aligner) -> DataFrame:
    """Tokens of distinct texts (text_key, copies, text) by both vocabularies."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = aligner.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [encoder.encode(t) for t in batch.column("text").to_pylist()]
                kept = batch.drop_columns("text").filter(pa.array([f is not None for f in found]))
                a, b = ([f[i].tobytes() for f in found if f is not None] for i in (0, 1))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["text_key", "copies", "a", "b"])

    return texts.select("text_key", "copies", "text").mapInArrow(encode, "text_key binary, copies long, a binary, b binary")


def count_links(tokens: DataFrame, aligner) -> DataFrame:
    """How many links of the corpus hold each pair of ids, copies of a text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = aligner.value.prepare()
        held, held_n = [], []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            place, pairs = pd.factorize(np.concatenate(held))
            return pairs, np.bincount(place, np.concatenate(held_n), len(pairs))

        def out(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

        for part, a, b in _in_steps(batches):
            ids_a, ids_b, found = encoder.align(a, b)
            held.append(encoder.pairs(ids_a, ids_b, found))
            held_n.append(np.repeat(part.column("copies").to_numpy().astype(float), np.diff(found.text)))
            pairs, n = merged()
            held, held_n = [pairs], [n]
            if len(pairs) > PAIRS_AT_ONCE // 4:
                yield out(pairs, n)
                held, held_n = [], []
        if held:
            yield out(held[0], held_n[0])

    return tokens.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def measure(tokens: DataFrame, aligner, pairs: DataFrame, block: int, blocks: int) -> DataFrame:
    """Measures of every text, as far as one block of the id pairs gives them."""
    table = pairs.where(F.col("b") % blocks == block).select("pair", (F.col("n") * 2 + F.col("best").cast("int")).alias("value")).toArrow()
    known = pairs.sparkSession.sparkContext.broadcast({c: table.column(c).to_numpy() for c in table.column_names})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found_pairs = aligner.value.prepare(), known.value
        if "index" not in found_pairs:  # kept with the broadcast value for the process's later tasks
            found_pairs["index"] = pd.Index(found_pairs["pair"])
        for part, a, b in _in_steps(batches):
            ids_a, ids_b, found = encoder.align(a, b)
            pair = encoder.pairs(ids_a, ids_b, found)
            inside = np.flatnonzero(ids_b[found.b] % blocks == block)
            value = np.zeros(len(pair), np.int64)
            value[inside] = found_pairs["value"][found_pairs["index"].get_indexer(pair[inside])]
            starts = found.text[:-1]
            sums = [np.add.reduceat(value & 1, starts), np.add.reduceat(value >> 1, starts)]
            if block == 0:
                n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
                last = found.group_a[np.cumsum(n_a) - 1]
                written, ends = encoder.write_groups(ids_a, ids_b, found), np.cumsum(n_a + n_b)
                digests = [hashlib.sha256(b"".join(written[e - n : e])[:-1]).hexdigest() for e, n in zip(ends, n_a + n_b, strict=True)]
                counts = [n_a, n_b, np.diff(last, prepend=-1), np.diff(found.text)]
            else:
                counts, digests = [np.zeros(len(a), np.int64)] * 4, [None] * len(a)
            yield pa.RecordBatch.from_arrays(
                [part.column("text_key"), part.column("copies"), *(pa.array(c.astype(np.int64)) for c in counts + sums), pa.array(digests, pa.string())],
                ["text_key", "copies", *COUNTS, "groups_sha256"],
            )

    schema = ", ".join(["text_key binary", "copies long", *(f"{c} long" for c in COUNTS), "groups_sha256 string"])
    return tokens.mapInArrow(look_up, schema)


def align_texts(
    docs: DataFrame, first: ByteVocabulary, second: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Measures of how two vocabularies cut every whole text, with a space before it.

    Returns ``id_col`` and ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its second id,
    ties included), ``count_sum`` (how often the links' pairs occur in the
    corpus, added up) and ``groups_sha256``, a digest of the grouped ids.

    Null and empty texts, and texts that the second model changes, have no
    tokens: their measures are 0 and the digest is empty.  Every row comes back,
    repeated ids and null ids too.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "token_alignment")
    aligner = spark.sparkContext.broadcast(Aligner(first, second))
    text = F.col(text_col).cast("string")
    texts = docs.select(text.alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    tokens = stages.keep(encode_distinct(texts.withColumn("text_key", F.unhex(F.sha2("text", 256))), aligner))
    pairs = stages.keep(count_links(tokens, aligner))
    of_b = pairs.withColumn("b", F.col("pair") % len(second.tokens))
    best = F.col("n") == F.max("n").over(Window.partitionBy("b"))  # a token has at most as many partners as the vocabulary has ids
    pairs, n_pairs = of_b.withColumn("best", best), pairs.count()
    blocks = max(1, math.ceil(n_pairs / PAIRS_AT_ONCE))
    parts = [measure(tokens, aligner, pairs, block, blocks) for block in range(blocks)]
    measures = parts[0]
    for part in parts[1:]:
        measures = measures.unionByName(part)
    sums = [F.sum(c).alias(c) for c in COUNTS]
    measures = stages.keep(measures.groupBy("text_key", "copies").agg(*sums, F.max("groups_sha256").alias("groups_sha256")))
    keyed = docs.select(F.col(id_col), F.when(text != "", F.unhex(F.sha2(text, 256))).alias("text_key"))
    return look_up(keyed, measures, "text_key", docs.count()).select(
        id_col, *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Align the byte-level tokens of every document with its word pieces."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return align_texts(docs, ByteVocabulary.from_folder(), PieceVocabulary.from_folder())
