"""Quality of a text: gradient-boosted trees over statistics of the document.

Each text becomes some twenty numbers: shares of kinds of characters, lengths
of words and lines, and how much repeats.  Trees are grown on histograms of
these numbers and stored as flat arrays, so that a whole batch of texts walks
all trees at once with numpy.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.languages import fold
from tidepool.llm.words import bounded_sample, run_hashes, text_buffer, word_spans
from tidepool.session import table_path

#: Labelled rows used for training, at most.
TRAIN_ROWS = 12_000

BINS, DEPTH, TREES = 64, 4, 80

_GROUPS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "beyond_ascii": range(128, 256),
    "space": (32, 9), "line_end": (10, 13), "stop": b".?,;:", "shout": b"!", "bar": b"|", "sign": b"#$%&*@^~+=<>/\\_",
    "bracket": b"()[]{}", "quote": b"\"'`",
}
_KINDS = np.zeros((256, len(_GROUPS)))
for _i, _bytes in enumerate(_GROUPS.values()):
    _KINDS[list(_bytes), _i] = 1
FEATURES = len(_GROUPS) + 9


def _repeated(hashes: np.ndarray) -> float:
    return 1 - len(np.unique(hashes)) / len(hashes) if len(hashes) else 0.0


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a null or empty text has only zeros."""
    data, offsets = text_buffer(texts)
    start, end, hashes, words = word_spans(data, offsets)
    out = np.zeros((len(texts), FEATURES))
    for i in range(len(texts)):
        part, a, b = data[offsets[i] : offsets[i + 1]], words[i], words[i + 1]
        if not len(part):
            continue
        row = out[i]
        row[: len(_GROUPS)] = np.bincount(part, minlength=256) @ _KINDS / len(part)
        if b == a:
            continue
        length = end[a:b] - start[a:b]
        last = data[end[a:b] - 1]
        signed = _KINDS[last, 7:10].any(1)
        lines = 1 + np.count_nonzero(part == 10)
        row[len(_GROUPS) :] = (
            np.log1p(b - a), length.mean(), length.std(), length.max(), (b - a) / lines, _repeated(hashes[a:b]),
            _repeated(run_hashes(hashes[a:b], 3)), signed.mean(), np.mean(length == 1),
        )
    return out


def train(x: np.ndarray, y: np.ndarray, rate: float = 0.15, least: float = 5.0, damping: float = 1.0) -> dict:
    """Grow trees for the log-odds of y = 1.

    Every tree is complete to DEPTH; node i has the children 2i + 1 and
    2i + 2.  A node that gains nothing sends all rows to its left child.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], 1)
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    inner = 2**DEPTH - 1
    feature, border = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    score = np.full(len(y), base)
    flat = binned + np.arange(x.shape[1]) * BINS
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            right = np.zeros(len(rows), bool)
            if len(rows) > 1:
                size = x.shape[1] * BINS
                sums = [
                    np.bincount(flat[rows].ravel(), np.repeat(v[rows], x.shape[1]), size).reshape(-1, BINS).cumsum(1)
                    for v in (g, h)
                ]
                total = g[rows].sum(), h[rows].sum()
                gain = sums[0] ** 2 / (sums[1] + damping) + (total[0] - sums[0]) ** 2 / (total[1] - sums[1] + damping)
                gain[(sums[1] < least * 0.05) | (total[1] - sums[1] < least * 0.05)] = 0
                f, cut = divmod(int(gain.argmax()), BINS)
                if gain[f, cut] > total[0] ** 2 / (total[1] + damping) + 1e-6 and cut < len(edges[f]):
                    feature[tree, i], border[tree, i] = f, edges[f][cut]
                    right = binned[rows, f] > cut
            node[rows] = 2 * i + 1 + right
        leaf = node - inner
        value[tree] = -rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + damping)
        score += value[tree][leaf]
    return {"base": base, "feature": feature, "border": border, "value": value}


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    trees = np.arange(len(model["feature"]))
    node = np.zeros((len(x), len(trees)), np.int64)
    rows = np.arange(len(x))[:, None]
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[rows, model["feature"][trees, node]] > model["border"][trees, node])
    return 1 / (1 + np.exp(-model["base"] - model["value"][trees, node - model["feature"].shape[1]].sum(1)))


def fit_quality(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAIN_ROWS) -> dict | None:
    """Train on at most about ``rows`` labelled texts; None if there are none.

    labels: ``id_col`` and a label of 0 or 1; rows with a null in either are
    left out.  The sampled labels are few by that bound and are broadcast.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
    sample = F.broadcast(bounded_sample(known, rows, "_id"))
    texts = df.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(sample, "_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch.column(0))
            yield pa.RecordBatch.from_pydict({"x": [r.tobytes() for r in x], "label": batch.column(1)})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = sorted((x, y) for b in batches for x, y in zip(*(c.to_pylist() for c in b.columns), strict=True))
        if data:
            model = train(np.array([np.frombuffer(x) for x, _ in data]), np.array([y for _, y in data]))
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    found = (
        texts.select("_text", "_label").mapInArrow(features, "x binary, label double")
        .repartition(1).mapInArrow(fit, "model binary").collect()
    )
    return pickle.loads(found[0].model) if found else None


def score_quality(df: DataFrame, model: dict | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each whole text is of good quality.

    Returns ``id_col`` and ``score``.  Null and empty texts are scored by
    their statistics, which are all zero; without a model every score is 0.5.
    Ids may be null or repeated; other columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    source = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    key = source.schema[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = predict(shared.value, statistics(part.column(1))) if shared.value else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], [key.name, "score"])

    return source.mapInArrow(score, f"`{key.name}` {key.dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; labels of fold 1 of 3 are never learned from."""
    documents = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = fit_quality(documents, labels.where(fold("doc_id", 3) != 1))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
