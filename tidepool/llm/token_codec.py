"""Byte-level BPE: token ids of texts and texts of token ids.

A piece of text is encoded through its byte prefixes.  Every prefix has
exactly one last token in its BPE encoding, so one stored token per prefix is
the whole encoding, read backwards.  The last token of the next prefix is the
vocabulary entry that ends there and forms a valid pair with the last token of
the prefix before it.  Appending bytes therefore leaves everything stored as
it is, and an edit is re-encoded only until the stored tokens agree again.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.vocabularies import joined_tokens
from tidepool.llm.words import WHITE_SPACE
from tidepool.session import small_batches, table_path

def _split_pattern(letter: str, number: str, other: str) -> str:
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"


#: How texts split into pieces that are encoded separately.
SPLIT_PATTERN = _split_pattern(r"\p{L}", r"\p{N}", rf"[^{WHITE_SPACE}\p{{L}}\p{{N}}]")

#: The same for texts whose only numbers are decimal digits; the standard
#: library's matcher is several times faster but knows no other number classes.
_PLAIN_PATTERN = _split_pattern(r"[^\W\d_]", r"\d", rf"(?:[^\w{WHITE_SPACE}]|_)")
_RARE_NUMBER = r"[\p{Nl}\p{No}]"

#: Entries kept per worker in each memory of pieces and token pairs; 200 bytes each, roughly.
MEMORY = 600_000

#: Characters of a text split at once; a longer one never has a list of all its pieces.
TEXT_AT_ONCE = 2_000_000


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual vocabulary in ``folder``, or in $TOKENIZER_DIR if not given."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


class PrefixEncoder:
    """Encodes pieces of text with a byte-level BPE vocabulary.

    memory: a dictionary that keeps what was worked out, so that later
    encoders given the same one start from it.
    """

    def __init__(self, ranks: dict[bytes, int], memory: dict | None = None):
        memory = {} if memory is None else memory
        if "halves" not in memory:
            memory |= {"tokens": {r: t for t, r in ranks.items()}, "pairs": {}, "pieces": {}, "halves": {}}
            memory["longest"] = max(map(len, ranks), default=0)
        self.ranks = ranks
        self.tokens: dict[int, bytes] = memory["tokens"]
        self.longest: int = memory["longest"]
        self._pairs: dict[int, bool] = memory["pairs"]
        self._halves: dict[int, tuple[int, int] | None] = memory["halves"]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; None for a single byte."""
        if token not in self._halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                merged = [self._merge(a, b) for a, b in itertools.pairwise(parts)]
                best = min((r for r in merged if r is not None and r != token), default=None)
                if best is None:
                    break
                at = merged.index(best)
                parts[at : at + 2] = [best]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def _merge(self, left: int, right: int) -> int | None:
        return self.ranks.get(self.tokens[left] + self.tokens[right])

    def _fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when encoded side by side.

        Undo the merges inside both, latest first.  If the parts that face
        each other would have merged before the undone merge, they don't fit.
        """
        limit = len(self.tokens) + len(self.ranks) + 2
        while True:
            joined = self._merge(left, right)
            if joined is not None and joined < limit:
                return False
            a, b = self.halves(left), self.halves(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                limit, left = left, a[1]
            else:  # at equal rank the merge further left comes first
                limit, right = right + 1, b[0]

    def extend(self, last: list[int], piece: bytes) -> list[int]:
        """Add the last tokens of the prefixes of piece that ``last`` lacks.

        last[i] is the last token of the encoding of piece[:i + 1].
        """
        find, longest, pairs = self.ranks.get, self.longest, self._pairs
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - longest), end):
                token = find(piece[start:end])
                if token is None:
                    continue
                if start:
                    key = last[start - 1] << 32 | token
                    fits = pairs.get(key)
                    if fits is None:
                        if len(pairs) >= MEMORY:
                            pairs.clear()
                        fits = pairs[key] = self._fits(last[start - 1], token)
                    if not fits:
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")
        return last

    def edit(self, last: list[int], piece: bytes, start: int, removed: int, added: bytes) -> tuple[bytes, list[int]]:
        """Replace ``removed`` bytes at ``start``; re-encode only near the edit."""
        new = piece[:start] + added + piece[start + removed :]
        out, agreed = last[:start], 0
        shift = len(added) - removed
        while len(out) < len(new):
            end = len(out) + 1
            self.extend(out, new[:end])
            old = end - shift - 1
            settled = end > start + len(added) and out[-1] == last[old]
            agreed = agreed + 1 if settled else 0
            if agreed >= self.longest:  # what follows depends on nothing older
                out += last[old + 1 :]
        return new, out

    def ids(self, last: list[int]) -> list[int]:
        """The whole encoding, read backwards from the last prefix."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self.ids(self.extend([], piece))


class TextEncoder:
    """Packed token ids of whole texts, piece by piece."""

    def __init__(self, ranks: dict[bytes, int], memory: dict | None = None):
        memory = {} if memory is None else memory
        self.encoder = PrefixEncoder(ranks, memory)
        self.pieces: dict[str, bytes] = memory["pieces"]
        self.exact = regex.compile(SPLIT_PATTERN)
        self.plain = re.compile(_PLAIN_PATTERN)
        self.rare = regex.compile(_RARE_NUMBER)

    def _pack(self, parts: list[str]) -> bytes:
        try:
            return b"".join(map(self.pieces.__getitem__, parts))
        except KeyError:
            pass
        if len(self.pieces) >= MEMORY:
            self.pieces.clear()
        for part in {p for p in parts if p not in self.pieces}:
            self.pieces[part] = np.array(self.encoder.encode(part.encode()), "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, parts))

    def encode(self, text: str) -> bytes:
        pattern = self.plain if text.isascii() or not self.rare.search(text) else self.exact
        if len(text) <= TEXT_AT_ONCE:
            return self._pack(pattern.findall(text))
        found = (m.group() for m in pattern.finditer(text))
        return b"".join(self._pack(list(part)) for part in itertools.batched(found, TEXT_AT_ONCE // 8))


def encode_texts(
    df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``id_col`` and ``token_ids``, the ids as packed little-endian
    unsigned 32-bit integers.  A null or empty text has no tokens.  Rows keep
    their ids whatever these are: null, repeated or not.  Other columns are
    not read.  Texts stay where they are; nothing is shuffled.
    """
    small_batches(df.sparkSession)
    # A worker keeps a broadcast value from task to task, and with it the memory.
    shared = df.sparkSession.sparkContext.broadcast((ranks, {}))
    source = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    key = source.schema[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], [key.name, "token_ids"])

    return source.mapInArrow(encode, f"`{key.name}` {key.dataType.simpleString()}, token_ids binary")


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give null."""
    small_batches(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = {rank: token for token, rank in vocabulary.value.items()}
        tokens = pa.array([known.get(i) for i in range(max(known, default=-1) + 1)], pa.binary())
        for ids in batches:
            yield ids.map(lambda x: None if x is None else joined_tokens(tokens, x))

    decode = decode.asNondeterministic()  # decoded once, however often the column is used
    return df.withColumn(to, decode(F.col(ids_col)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = default_ranks()
    encoded = encode_texts(spark.read.parquet(table_path(root, "documents")), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
