"""Texts that contain evaluation items, word for word or paraphrased.

The longest common subsequence of an item and a stretch of a text must hold
most of the item, or a good part of it together with the item's answer.  A
match that lacks few enough words still holds some of the item's rarest ones,
so texts are read word by word only where those stand together, and no match
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import text_buffer, word_spans
from tidepool.session import table_path

#: Groups of hashed words, to pass over most words of a text at once.
VOCABULARY = 1 << 15

#: Words on both sides of a match, besides the item's length, where its answer may stand.
MARGIN = 24

#: Items searched for in one pass over the texts.  A larger set takes more passes.
ITEMS_PER_PASS = 5_000

#: Rare words that must stand together before a text is read, as a share of the
#: item's length.  It changes the work, not the result.
NEEDED = 0.1

#: Share of an item's words, in order, that counts as a copy, and that counts
#: as a paraphrase if the answer is there too.
COPY, PARAPHRASE = 0.75, 0.55


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(texts)
    _, _, hashes, starts = word_spans(data, offsets, fold=True, marks=False)
    return hashes, starts


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % VOCABULARY


def common_subsequence(item: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; item: bits of its positions by word."""
    full = (1 << length) - 1
    row = full
    for word in words:
        if bits := item.get(word):
            step = row & bits
            row = ((row + step) | (row - step)) & full
    return length - row.bit_count()


def _positions(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


def find_items(
    df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
) -> DataFrame:
    """Pairs of a text and an evaluation item that it contains.

    Returns ``id_col``, ``item_id``, ``overlap`` (share of the item's words
    found in order) and ``kind`` (copy or paraphrase), a row per pair; rows
    that repeat an id or an item repeat their pairs once.  An item's answer
    is ``answer_col``, or its last quarter if that isn't given.  Null and
    empty texts contain nothing, and items without words are in no text.
    """
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    wanted = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"), answer.alias("answer"))
    texts = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    item_type, key = wanted.schema["item_id"].dataType.simpleString(), texts.schema[0]

    found = None
    rows = wanted.toLocalIterator()
    while block := [r for _, r in zip(range(ITEMS_PER_PASS), rows, strict=False)]:
        part = texts.mapInArrow(_search(texts.sparkSession, block, key.name, item_type), f"`{key.name}` {key.dataType.simpleString()}, item_id {item_type}, overlap double, kind string")
        found = part if found is None else found.union(part)
    if found is None:
        found = texts.where("false").select(F.col(id_col), F.lit(None).cast(item_type).alias("item_id"), F.lit(0.0).alias("overlap"), F.lit("").alias("kind"))
    return found.groupBy(id_col, "item_id").agg(F.max("overlap").alias("overlap"), F.min("kind").alias("kind"))


class RareWords:
    """The rarest words of every item, to find where a text may contain it.

    A match may lack some of an item's words.  Of the rarest ones, more are
    listed than it may lack, so ``needed`` of them are in every match.
    """

    def __init__(self, hashes: np.ndarray, starts: np.ndarray):
        length = np.diff(starts)
        owner = np.repeat(np.arange(len(length)), length)
        words, word = np.unique(hashes, return_inverse=True)
        spread = np.bincount(np.unique(word * len(length) + owner) // max(1, len(length)), minlength=len(words))
        least = np.ceil(PARAPHRASE * length - 1e-9).astype(np.int64)
        self.needed = np.maximum(1, np.minimum(least, np.ceil(NEEDED * length).astype(np.int64)))
        self.stretch = length + length // 4
        order = np.lexsort((spread[word], owner))
        rare = order[np.arange(len(order)) - starts[owner] < (length - least + self.needed)[owner]]
        pairs = np.unique(word[rare] * len(length) + owner[rare])
        self.items = pairs % max(1, len(length))
        self.words, self.first, self.count = np.unique(words[pairs // max(1, len(length))], return_index=True, return_counts=True)
        self.seen = np.zeros(VOCABULARY, bool)
        self.seen[_buckets(self.words)] = True

    def places(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and word from which on enough rare words stand together, in this order."""
        at = np.flatnonzero(self.seen[_buckets(hashes)])
        word = np.searchsorted(self.words, hashes[at])
        known = self.words[np.minimum(word, len(self.words) - 1)] == hashes[at] if len(self.words) else np.zeros(0, bool)
        at, word = at[known], word[known]
        count = self.count[word]
        item = self.items[np.arange(count.sum()) + np.repeat(self.first[word] - np.cumsum(count) + count, count)]
        item, at = np.divmod(np.sort(item * len(hashes) + np.repeat(at, count)), max(1, len(hashes)))
        last = np.arange(len(at)) + self.needed[item] - 1
        inside = last < len(at)
        item_of, begin, last = item[inside], at[inside], last[inside]
        text = np.searchsorted(starts, begin, "right") - 1
        near = (item[last] == item_of) & (at[last] < np.minimum(begin + self.stretch[item_of], starts[text + 1]))
        text, item, begin = text[near], item_of[near], begin[near]
        order = np.lexsort((begin, item, text))
        return text[order], item[order], begin[order]


def best_match(words: np.ndarray, places: list[int], item: tuple) -> tuple[float, str]:
    """Highest share of an item in a stretch of words that includes one of the places, and its kind."""
    _, length, bits, answer_length, answer_bits = item
    stretch = length + length // 4  # an item's words must stand together
    best, done = (0.0, ""), 0
    for place in places:
        begin, done = max(done, place - stretch + 1), place + 1
        near = words[begin : place + stretch].tolist()
        counts = list(accumulate((w in bits for w in near), initial=0))
        for i in range(done - begin):
            if near[i] not in bits or counts[min(i + stretch, len(near))] - counts[i] < PARAPHRASE * length - 1e-9:
                continue
            share = common_subsequence(bits, length, near[i : i + stretch]) / length
            if share <= best[0] or share < PARAPHRASE:
                continue
            if share >= COPY:
                best = share, "copy"
                continue
            around = words[max(0, begin + i - length - MARGIN) : begin + i + 2 * length + MARGIN].tolist()
            if common_subsequence(answer_bits, answer_length, around) >= 0.8 * answer_length:
                best = share, "paraphrase"
    return best


def _search(spark: SparkSession, block: list, key: str, item_type: str):
    hashes, starts = _words(pa.array([r.text for r in block], pa.string()))
    answers, at = _words(pa.array([r.answer for r in block], pa.string()))
    known = []
    for i, row in enumerate(block):
        words = hashes[starts[i] : starts[i + 1]].tolist()
        answer = answers[at[i] : at[i + 1]].tolist() or words[-max(1, len(words) // 4) :]
        known.append((row.item_id, len(words), _positions(words), len(answer), _positions(answer)))
    shared = spark.sparkContext.broadcast((RareWords(hashes, starts), known))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, known = shared.value
        for batch in batches:
            out: list[tuple[int, int, float, str]] = []
            for row in range(0, batch.num_rows, 200):
                hashes, starts = _words(batch.column(1).slice(row, 200))
                text, item, begin = rare.places(hashes, starts)
                change = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
                for i, j in zip(change, np.append(change, len(text))[1:], strict=True):
                    words = hashes[starts[text[i]] : starts[text[i] + 1]]
                    share, kind = best_match(words, (begin[i:j] - starts[text[i]]).tolist(), known[item[i]])
                    if kind:
                        out.append((row + int(text[i]), known[item[i]][0], share, kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([x[0] for x in out], pa.int64())), pa.array([x[1] for x in out]).cast(wanted_type),
                 pa.array([x[2] for x in out], pa.float64()), pa.array([x[3] for x in out], pa.string())],
                [key, "item_id", "overlap", "kind"],
            )

    wanted_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
    return search


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that contain a benchmark item, with the item."""
    return find_items(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
