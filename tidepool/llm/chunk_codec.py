"""Byte-level BPE that encodes passages shared by several documents once.

A rolling hash cuts texts into chunks wherever the last characters have a
certain hash, so a passage is cut in the same places in every document that
has it.  Chunks that occur more than once are brought together, encoded once,
and handed back to their documents.  All other text is encoded where it is.

A cut may fall inside a word, so the tokens around it are wrong at first.
They are encoded again from the last place before the cut to the first place
after it where every encoding has a border; there the new tokens must agree
with those on both sides.
"""

from __future__ import annotations

import array
import functools
import itertools
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidepool.llm.copies import look_up
from tidepool.llm.stages import Stages
from tidepool.llm.vocabularies import ByteVocabulary, joined_tokens
from tidepool.llm.words import WHITE_SPACE, mix
from tidepool.session import small_batches, table_path

#: Least length of a chunk, in characters; shorter texts are encoded where they are.
LEAST = 256

#: A cut comes about every 2**CUT_BITS characters after the least length.
CUT_BITS = 9

#: Texts cut at once.
ROWS = 100

#: Bits of the filter that tells shared chunks, 8 MB.  Where a corpus has so many
#: shared chunks that it fills up, more chunks travel than need to, and results stay the same.
FILTER_BITS = 1 << 26

#: Bits in one of Spark's bitmaps.
BITMAP = 8 * 4096

#: Bytes of a shared chunk's ids that may go to all tasks.
LIGHT = 8192

SPACE, WORD, MARK, BLANK = 1, 2, 4, 8


def _kinds() -> np.ndarray:
    """What is certain of a character, by code point.

    SPACE: may follow a border.  BLANK: any white space.  WORD: letters and
    digits of common scripts.  MARK: common punctuation.
    """
    kind = np.zeros(0x110000, np.uint8)
    for low, high in ("az", "AZ", "09", "ぁゖ", "ァヺ", "一龥", "가힣"):
        kind[ord(low) : ord(high) + 1] = WORD
    for mark in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~、。！，：；？":
        kind[ord(mark)] = MARK
    blank = re.compile(f"[{WHITE_SPACE}]")
    for point in range(0x3001):
        if blank.match(chr(point)):
            kind[point] = BLANK
    for space in " \t\n\r":
        kind[ord(space)] |= SPACE
    return kind


class Chunker:
    """Cuts texts by their content."""

    def __init__(self, least: int = LEAST, cut_bits: int = CUT_BITS):
        self.least, self.cut_bits = least, cut_bits
        self.kinds = _kinds()
        self.hashes = mix(np.arange(1, 1 + (1 << 16), dtype=np.uint64)).astype(np.uint32)

    def cuts(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text its cuts, each with the nearest certain borders: (border before, cut, border after).

        A chunk reaches from the border after its first cut to the border
        before its last one at least, so what is encoded again never overlaps.
        """
        lengths = np.array([len(t) for t in texts])
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        long = np.flatnonzero(lengths >= 2 * self.least)
        if not len(long):
            return out
        points = np.frombuffer("".join(texts[i] for i in long).encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum(lengths[long])])
        value = self.hashes[points & 0xFFFF]
        for step in (1, 2, 4, 8, 16):  # doubles the number of characters that count
            value[step:] += value[:-step] << np.uint32(step)
        kind = self.kinds[points]
        border = (kind[1:] & SPACE > 0) & (kind[:-1] & BLANK == 0) | (kind[1:] == MARK) & (kind[:-1] == WORD)
        border = np.concatenate([[True], border, [True]])
        border[starts] = True
        border = np.flatnonzero(border)
        cut = np.flatnonzero(value >> np.uint32(32 - self.cut_bits) == 0) + 1
        cut = cut[cut < len(points)]
        before = border[np.searchsorted(border, cut, "right") - 1]
        after = border[np.searchsorted(border, cut)]
        owner = np.searchsorted(starts, cut, "right") - 1
        last, reach, text = 0, 0, -1
        for i, low, at, high in zip(owner.tolist(), before.tolist(), cut.tolist(), after.tolist(), strict=True):
            if i != text:
                text, start = i, int(starts[i])
                last = reach = start
                end = int(starts[i + 1])
            if at - last >= self.least and end - at >= self.least and low >= reach:
                out[long[i]].append((low - start, at - start, high - start))
                last, reach = at, high
        return out


def pack(ids: list[int]) -> bytes:
    packed = array.array("I", ids)  # much faster than NumPy with lists
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def chunk_key(chunk: str) -> int:
    return xxhash.xxh3_64_intdigest(chunk.encode())


class ChunkEncoder:
    """What a task needs to cut and encode texts."""

    def __init__(self, vocabulary: ByteVocabulary, least: int, cut_bits: int, shared: np.ndarray | None = None):
        self.vocabulary, self.least, self.cut_bits, self.shared = vocabulary, least, cut_bits, shared

    @functools.cached_property
    def chunker(self) -> Chunker:
        return Chunker(self.least, self.cut_bits)

    def encode(self, text: str) -> bytes:
        return pack(self.vocabulary.encoder.encode_ordinary(text))

    def segments(self, text: str) -> list[str]:
        """Plain text and special tokens in turn, plain text first and last."""
        if not any(map(text.__contains__, self.vocabulary.special)):
            return [text]
        return re.split("(" + "|".join(map(re.escape, sorted(self.vocabulary.special, key=len, reverse=True))) + ")", text)

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text with no shared chunk."""
        parts = self.segments(text)
        return b"".join(self._special(p) if i % 2 else self.encode(p) for i, p in enumerate(parts))

    def _special(self, token: str) -> bytes:
        return pack([self.vocabulary.special[token]])

    def chunks(self, texts: list[str]) -> Iterator[list[tuple[str, list[tuple[int, int, int]], list[int]]]]:
        """For each text its plain segments with their cuts and the keys of their chunks; short segments have none."""
        segments = [self.segments(t) for t in texts]
        found = iter(self.chunker.cuts([p for parts in segments for p in parts]))
        for parts in segments:
            out = []
            for part in parts:
                cuts = next(found)
                at = [0, *(c[1] for c in cuts), len(part)]
                out.append((part, cuts, [chunk_key(part[a:b]) for a, b in itertools.pairwise(at)] if len(part) >= self.least else []))
            yield out

    def is_shared(self, key: int) -> bool:
        bit = key % (8 * len(self.shared))
        return bool(self.shared[bit >> 3] >> (bit & 7) & 1)

    def parts(self, segments: list[tuple[str, list[tuple[int, int, int]], list[int]]]) -> Iterator[dict]:
        """A text with shared chunks in parts: shared chunks as text, all between them as ids.

        ``left``, ``right`` and ``again`` hold the ids around the cut before a
        part: of what the part before ends with, of what this one begins with,
        and of both together.
        """
        for i, (text, cuts, keys) in enumerate(segments):
            if i % 2:
                yield {"ids": self._special(text)}
                continue
            flags = [self.is_shared(k) for k in keys] or [False]
            begin, joint = 0, None
            for n, cut in enumerate([*cuts, None]):
                end = cut[1] if cut else len(text)
                if cut and not flags[n] and not flags[n + 1]:
                    continue  # nothing shared on either side: no need to cut
                part = {"chunk": text[begin:end]} if flags[n] else {"ids": self.encode(text[begin:end])}
                if joint and joint[0] < joint[2]:
                    low, at, high = joint
                    part |= {"left": self.encode(text[low:at]), "right": self.encode(text[at:high]), "again": self.encode(text[low:high])}
                yield part
                begin, joint = end, cut


def join_parts(parts: list[dict]) -> bytes:
    """The ids of a text from those of its parts."""
    out = bytearray()
    for part in parts:
        ids, again = part["ids"], part["again"]
        if again is not None:
            left, right = part["left"], part["right"]
            if not out.endswith(left) or not ids.startswith(right):
                raise ValueError("the tokens around a cut don't agree with those beside them")
            del out[len(out) - len(left) :]
            out += again
            ids = ids[len(right) :]
        out += ids
    return bytes(out)


def _shared_chunks(docs: DataFrame, encoder: ChunkEncoder, filter_bits: int) -> np.ndarray:
    """A filter with a bit set for every chunk that occurs more than once."""
    task = docs.sparkSession.sparkContext.broadcast(encoder)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                texts = [t or "" for t in batch.column("text").slice(at, ROWS).to_pylist()]
                found = [k for parts in task.value.chunks(texts) for _, _, keys in parts for k in keys]
                key, n = np.unique(np.array(found, np.uint64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = docs.select("text").mapInArrow(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    bit = counts.where("n > 1").select(F.pmod("key", F.lit(filter_bits)).alias("bit"))
    maps = bit.groupBy(F.floor(F.col("bit") / BITMAP).alias("at")).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP).alias("bits"))
    shared = np.zeros(filter_bits // 8, np.uint8)
    for row in maps.toLocalIterator():  # filter_bits / BITMAP rows at most
        shared[row.at * BITMAP // 8 :][: BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return shared


def encode_texts(
    docs: DataFrame, vocabulary: ByteVocabulary, id_col: str = "doc_id", text_col: str = "text",
    least: int = LEAST, cut_bits: int = CUT_BITS, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Token ids of every whole text; special tokens in a text get their own ids.

    Returns ``id_col`` and ``token_ids``, the ids as packed little-endian
    unsigned 32-bit integers.  A null or empty text has no tokens.  Every row
    comes back, null and repeated ids too; an empty table gives no rows.
    Other columns are not read.

    least, cut_bits, filter_bits: see LEAST, CUT_BITS and FILTER_BITS.  They
    decide what is encoded where, not the ids.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    shared = _shared_chunks(docs, ChunkEncoder(vocabulary, least, cut_bits), filter_bits)
    task = spark.sparkContext.broadcast(ChunkEncoder(vocabulary, least, cut_bits, shared))

    def has_shared(segments: list) -> bool:
        return any(task.value.is_shared(k) for _, _, keys in segments for k in keys)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                own = [not has_shared(s) for s in task.value.chunks(texts)]
                ids = [task.value.encode_whole(t) for t, o in zip(texts, own, strict=True) if o]
                yield pa.RecordBatch.from_arrays([rows.column("id").filter(pa.array(own)), pa.array(ids, pa.binary())], ["id", "token_ids"])

    alone = docs.mapInArrow(whole, f"id {id_type}, token_ids binary")
    if not shared.any():
        return alone.withColumnRenamed("id", id_col)

    columns = {"ids": pa.binary(), "chunk": pa.string(), "left": pa.binary(), "right": pa.binary(), "again": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                owner, place, parts = [], [], []
                for i, segments in enumerate(task.value.chunks([t or "" for t in rows.column("text").to_pylist()])):
                    if has_shared(segments):
                        found = list(task.value.parts(segments))
                        owner += [i] * len(found)
                        place += range(len(found))
                        parts += found
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row").take(pa.array(owner, pa.int64())), rows.column("id").take(pa.array(owner, pa.int64())),
                     pa.array(place, pa.int32()), *(pa.array([p.get(c) for p in parts], t) for c, t in columns.items())],
                    ["row", "id", "place", *columns],
                )

    stages = Stages(spark, "chunk_codec")
    schema = f"row long, id {id_type}, place int, ids binary, chunk string, left binary, right binary, again binary"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    parts = stages.keep(numbered.mapInArrow(cut, schema).withColumn("chunk_key", F.unhex(F.sha2("chunk", 256))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [task.value.encode(t) for t in batch.column("chunk").to_pylist()]
            yield batch.drop_columns("chunk").append_column("shared_ids", pa.array(ids, pa.binary()))

    chunks = parts.where("chunk_key is not null").groupBy("chunk_key").agg(F.count("*").alias("copies"), F.first("chunk").alias("chunk"))
    encoded = stages.keep(chunks.mapInArrow(encode, "chunk_key binary, copies long, shared_ids binary"))
    found = look_up(parts.drop("chunk"), encoded, "chunk_key", parts.count(), F.octet_length("shared_ids") <= LIGHT)
    part = F.struct("place", F.coalesce("ids", "shared_ids").alias("ids"), "left", "right", "again")
    texts = found.groupBy("row").agg(F.first("id").alias("id"), F.collect_list(part).alias("parts"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = [join_parts(sorted(p, key=lambda part: part["place"])) for p in rows.column("parts").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(ids, pa.binary())], ["id", "token_ids"])

    together = texts.select("id", "parts").mapInArrow(join, f"id {id_type}, token_ids binary")
    return alone.unionByName(together).withColumnRenamed("id", id_col)


def decode_ids(df: DataFrame, vocabulary: ByteVocabulary, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for, special tokens included; null ids give null."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = pa.array(shared.value.tokens, pa.binary())
        for ids in batches:
            yield ids.map(lambda x: None if x is None else joined_tokens(tokens, x).decode("utf-8", "replace"))

    return df.withColumn(to, decode.asNondeterministic()(F.col(ids_col)))  # decoded once, however often the column is used


def _written(ids: bytes) -> str:
    numbers = pa.array(np.frombuffer(ids, "<u4")).cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays([0, len(numbers)], numbers), ",")[0].as_py()


@F.pandas_udf(StringType())
def written_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Packed ids as decimal numbers with commas between them."""
    for ids in batches:
        yield ids.map(_written)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    vocabulary = ByteVocabulary.from_folder()
    encoded = encode_texts(spark.read.parquet(table_path(root, "documents")), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(written_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
