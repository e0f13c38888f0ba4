"""Token counts of texts for a tokenizer that lower-cases words.

A text's count is the sum over its words of each word's number of tokens, so
no text is tokenized as a whole.  The lengths of the most frequent words are
found once on a bounded sample and broadcast as one compact table; a worker
encodes the words it misses and remembers them.  No word is ever shuffled,
and the sample decides only speed, never a count.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import WHITE_SPACE
from tidepool.session import table_path

#: Rows read to find frequent words, and how many of these are broadcast.
SAMPLE_ROWS = 2_000
FREQUENT_WORDS = 100_000

#: Words remembered per worker.
MEMORY = 1_500_000

#: Characters counted at once in a very long text.
TEXT_AT_ONCE = 2_000_000

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|" + rf"[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
#: The same for texts whose only numbers are decimal digits.
_PLAIN_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|" + rf"(?:[^\w{WHITE_SPACE}]|_)+"
_RARE_NUMBER = r"[\p{Nl}\p{No}]"


class WordLengths:
    """Counts tokens with a tokenizer file; ``known`` holds lengths by word."""

    def __init__(self, definition: str, known: dict[str, int]):
        from tokenizers import Tokenizer, normalizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t.content for t in self.library.get_added_tokens_decoder().values() if t.special]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.library.normalizer = normalizers.Sequence([])  # words arrive normalized
        self.known = known
        self.exact, self.plain, self.rare = regex.compile(_WORDS), re.compile(_PLAIN_WORDS), regex.compile(_RARE_NUMBER)

    def words(self, text: str) -> list[str]:
        """The words of a text without special strings, composed and in lower case."""
        if not text.isascii():
            # Letter by letter: a final capital sigma becomes an ordinary small one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        pattern = self.plain if text.isascii() or not self.rare.search(text) else self.exact
        return pattern.findall(text.lower())

    def _count(self, words: list[str]) -> int:
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            new = list({w for w in words if w not in known})
        if len(known) + len(new) > MEMORY:
            known.clear()
            new = list(set(words))
        for word, encoding in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = len(encoding)
        return sum(map(known.__getitem__, words))

    def _parts(self, text: str) -> Iterator[str]:
        """Stretches between special strings; long ones cut at white space."""
        for part in self.special.split(text):
            while len(part) > TEXT_AT_ONCE:
                cut = re.compile(r"\s").search(part, TEXT_AT_ONCE)
                if not cut:
                    break
                yield part[: cut.end()]
                part = part[cut.end() :]
            yield part

    def count(self, text: str) -> int:
        specials = len(self.special.findall(text)) if "<" in text else 0
        if not specials and len(text) <= TEXT_AT_ONCE:
            return self._count(self.words(text))
        return specials + sum(self._count(self.words(part)) for part in self._parts(text))


def frequent_words(df: DataFrame, definition: str, text_col: str = "text", rows: int = SAMPLE_ROWS) -> tuple[str, bytes]:
    """The most frequent words of a bounded sample of rows, and their lengths.

    Each task hands on only its most frequent words, so what reaches the
    driver is bounded too.  Returned as one string and one byte per word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, seen = WordLengths(definition, {}), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part in lengths._parts(text or ""):
                    seen.update(w for w in lengths.words(part) if len(w) <= 40)
        top = [w for w, _ in seen.most_common(FREQUENT_WORDS)]
        lengths._count(top)
        yield pa.RecordBatch.from_arrays(
            [pa.array(top, pa.string()), pa.array([lengths.known[w] for w in top], pa.int32())], ["word", "length"]
        )

    sample = df.select(F.col(text_col).cast("string")).limit(rows)
    found = sample.mapInArrow(count, "word string, length int").collect()
    return "\n".join(r.word for r in found), np.array([r.length for r in found], np.uint8).tobytes()


def count_tokens(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every whole text, without begin or end tokens.

    Returns ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.  Null and empty
    texts have none of either.  Special strings inside a text count as one
    token each.  Ids may be null or repeated; other columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, *frequent_words(df, definition, text_col), {}))
    source = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    key = source.schema[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, words, sizes, memory = shared.value
        if not memory:  # a worker keeps the value, and with it the memory, from task to task
            memory.update(zip(words.split("\n"), sizes, strict=False) if words else ())
        lengths = WordLengths(text, memory)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array([lengths.count(t) for t in texts], pa.int64())],
                    [key.name, "n_bytes", "n_tokens"],
                )

    return source.mapInArrow(count, f"`{key.name}` {key.dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens per document, and whether these are more than a model's window holds.

    tokenizer_path: a tokenizers JSON file; the word vocabulary in
    $TOKENIZER_DIR if not given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    counts = count_tokens(spark.read.parquet(table_path(root, "documents")), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
