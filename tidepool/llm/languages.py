"""Language of a text: multinomial logistic regression on character n-grams.

Features are runs of one to three letters, hashed, weighted by log frequency
and inverse document frequency and scaled to length one.  The weights are
trained with the follow-the-regularised-leader method under an elastic-net
penalty, which leaves most of them zero.  A temperature fitted on rows kept
out of training makes the scores honest probabilities.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import bounded_sample
from tidepool.session import table_path

#: Labelled rows used for training, at most.
TRAIN_ROWS = 4_000

#: What a text without any letter gets.
UNDETERMINED = "und"

_BITS = 16
_STEP = 200_000  # characters hashed at a time
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed run of one to three letters occurs; None without letters.

    Everything but letters counts as one blank, so runs show where words
    start and end.
    """
    total, any_letter = np.zeros(1 << _BITS, np.int64), False
    for begin in range(0, len(text), _STEP):
        part = text[begin : begin + _STEP + 2].lower()
        code = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), np.uint32)
        letter = ((code >= 97) & (code <= 122)) | (code >= 0xAA)
        if code.max() >= 0xAA:  # beyond Latin letters without marks, ask for each character
            kinds, at = np.unique(code, return_inverse=True)
            letter = np.array([chr(c).isalpha() for c in kinds])[at]
        any_letter = any_letter or bool(letter.any())
        code = np.where(letter, code, np.uint32(32))
        code = code[np.append(True, (code[1:] != 32) | (code[:-1] != 32))]
        runs, key = [], np.zeros(len(code), np.uint32)
        for n in range(3):
            if n >= len(code):
                break
            key = (key[: len(code) - n] ^ code[n:]) * _FACTORS[n]
            key = key ^ (key >> np.uint32(15))
            runs.append(key >> np.uint32(32 - _BITS))
        total += np.bincount(np.concatenate(runs), minlength=1 << _BITS)
    return total if any_letter else None


def _scaled(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf[at]
    return x / max(np.sqrt(x @ x), 1e-12)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], alpha=0.5, beta=1.0, l1=0.02, l2=0.02, rounds=3) -> dict:
    """Fit weights, inverse document frequencies and the temperature.

    rows: language, hashed runs and their counts.
    """
    order = np.random.default_rng(7).permutation(len(rows))
    names = sorted({r[0] for r in rows})
    seen = np.bincount(np.concatenate([r[1] for r in rows]), minlength=1 << _BITS)
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    data = [(names.index(rows[i][0]), rows[i][1], _scaled(*rows[i][1:], idf)) for i in order]
    apart = len(data) // 5 if len(data) >= 50 else 0
    z, n = np.zeros((2, 1 << _BITS, len(names)))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(rounds):
        for label, at, x in data[apart:]:
            w = weights(at)
            p = _softmax(x @ w)
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    held = [(label, x @ w[at]) for label, at, x in data[:apart]]

    def loss(t: float) -> float:
        return -sum(np.log(_softmax(s / t)[label] + 1e-12) for label, s in held)

    return {"names": names, "weights": w * idf[:, None], "idf": idf, "temperature": min(np.geomspace(0.05, 5, 41), key=loss)}


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def predict(model: dict, text: str | None) -> tuple[str, float]:
    counts = ngram_counts(text) if text else None
    if counts is None or not model["names"]:
        return UNDETERMINED, 0.0
    at = np.flatnonzero(counts)
    x = np.log1p(counts[at])
    scale = np.sqrt(np.square(x * model["idf"][at]).sum())
    p = _softmax(x @ model["weights"][at] / scale / model["temperature"])
    return model["names"][int(p.argmax())], float(p.max())


def fit_languages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", rows: int = TRAIN_ROWS) -> dict:
    """Train on a sample of at most about ``rows`` labelled texts.

    Rows without a label, text or letter teach nothing; without any such row
    every prediction is ``und``.  Texts are turned to features where they
    lie; one task trains on the features, whose size is bounded.
    """
    labelled = df.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sample = bounded_sample(labelled, rows, id_col).select(F.col(label_col).cast("string"), F.col(text_col).cast("string"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (counts := ngram_counts(text)) is not None:
                    at = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict(
                        {"label": [label], "at": [at.astype("<i4").tobytes()], "counts": [counts[at].astype("<i8").tobytes()]}
                    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = [
            (label, np.frombuffer(at, "<i4"), np.frombuffer(counts, "<i8"))
            for batch in batches for label, at, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        ]
        if data:
            data.sort(key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))  # the same model from any order of arrival
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(data))]})

    rows_in = sample.mapInArrow(features, "label string, at binary, counts binary").repartition(1)
    found = rows_in.mapInArrow(fit, "model binary").collect()
    return pickle.loads(found[0].model) if found else {"names": []}


def detect_languages(df: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and probability of every whole text.

    Returns ``id_col``, ``lang_pred`` and ``score``.  A text that is null or
    has no letter gets ``und`` and score 0.  Ids may be null or repeated;
    other columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    source = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    key = source.schema[0]

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(shared.value, t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [key.name, "lang_pred", "score"],
            )

    return source.mapInArrow(detect, f"`{key.name}` {key.dataType.simpleString()}, lang_pred string, score double")


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold number of a row, from the id's text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is never learned from."""
    documents = spark.read.parquet(table_path(root, "documents"))
    model = fit_languages(documents.where(fold("doc_id", 4) != 2))
    found = detect_languages(documents, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
