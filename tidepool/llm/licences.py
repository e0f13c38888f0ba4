"""Licence notices in texts: a trained paragraph classifier and known notices.

A paragraph is a line.  Logistic regression on hashed words and word pairs
tells licence families from each other and from ordinary text.  A family is
reported only if a known notice of it has much the same words; what looks like
a notice but matches none is reported as ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.languages import _softmax, train
from tidepool.llm.words import bounded_sample, run_hashes, text_buffer, word_spans
from tidepool.session import table_path

#: Texts whose lines teach what ordinary text is, at most, and lines of each.
ORDINARY_ROWS, LINES_PER_TEXT = 1_000, 3

#: Least probability of the predicted family, and least share of words in
#: common with one of its notices.
CONFIDENT, ALIKE = 0.5, 0.5

ORDINARY, UNKNOWN = "none", "unknown"

#: Notices by family, as projects commonly write them.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
}

_WORD = re.compile(r"[^\W\d_]+|\d+")
_CUE = re.compile(r"(?i)licen[sc]|copyright|spdx")
_BITS = 16


def _words(line: str) -> list[str]:
    return ["#" if w[0].isdigit() else w for w in _WORD.findall(line.lower())]


def _shares(words: list[str], notice: list[str]) -> tuple[float, float]:
    """Share of all their words that a line and a notice have in common, and of the notice's."""
    line, known = set(words), set(notice)
    return len(line & known) / len(line | known), len(line & known) / len(known)


def _like_notice(words: list[str]) -> bool:
    """Whether a line is a known notice or a wrapped part of one."""
    for notice in (_words(n) for notices in NOTICES.values() for n in notices):
        alike, inside = _shares(words, notice)
        if alike >= ALIKE or inside >= 0.9 or len(set(words) & set(notice)) >= max(5, 0.75 * len(set(words))):
            return True
    return False


def cue_words() -> set[str]:
    """Words of which every line that is much like a notice has one.

    Such a line has at least half of the notice's words, so more than half of
    them are cues: those found anyway, then the longest.
    """
    cues = set()
    for notice in (set(_words(n)) for notices in NOTICES.values() for n in notices):
        cues |= set(sorted(notice, key=lambda w: (_CUE.search(w) is None, -len(w), w))[: len(notice) // 2 + 1])
    return cues


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a line, and their counts."""
    data, offsets = text_buffer(pa.array([" ".join(words)]))
    hashes = word_spans(data, offsets)[2]
    both = np.concatenate([hashes, run_hashes(hashes, 2)]) >> np.uint64(64 - _BITS)
    return np.unique(both.astype(np.int64), return_counts=True)


def fit_notices(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = ORDINARY_ROWS) -> dict:
    """Train on the known notices, worn in many ways, and on lines of a bounded sample of texts."""
    sample = bounded_sample(df.where(F.col(text_col).isNotNull()), rows, id_col)
    lines = F.filter(F.split(F.col(text_col).cast("string"), "\n"), lambda x: ~x.rlike(_CUE.pattern))
    picked = sample.select(F.explode(F.slice(lines, 1, LINES_PER_TEXT)).alias("line")).select(F.substring("line", 1, 500).alias("line"))
    ordinary = sorted(r.line for r in picked.collect() if not _like_notice(_words(r.line)))
    rng = np.random.default_rng(3)
    data = [(ORDINARY, *_features(words)) for line in ordinary if (words := _words(line))]
    for family, notices in NOTICES.items():
        for notice in notices:
            words = _words(notice)
            for worn in range(40):
                kept = [w for w in words if rng.random() > 0.1 * (worn > 0)] or words
                before, after = (_words(str(rng.choice(ordinary)))[:4] if ordinary and worn % 3 == 2 else [] for _ in range(2))
                data.append((family, *_features(before + kept + after)))
    return train(data) | {"cues": cue_words()}


def classify(model: dict, line: str) -> tuple[str, float]:
    """Licence family of a line, ``unknown`` or ``none``, and its probability."""
    words = _words(line)
    if not words:
        return ORDINARY, 1.0
    at, counts = _features(words)
    x = np.log1p(counts)
    scale = np.sqrt(np.square(x * model["idf"][at]).sum())
    p = _softmax(x @ model["weights"][at] / scale / model["temperature"])
    family, score = model["names"][int(p.argmax())], float(p.max())
    if family == ORDINARY:
        return family, score
    alike, inside = map(max, zip(*(_shares(words, _words(n)) for n in NOTICES[family]), strict=True))
    if score >= CONFIDENT and (alike >= ALIKE or inside >= 0.9):
        return family, score
    return (UNKNOWN, 1 - float(p[model["names"].index(ORDINARY)]) if ORDINARY in model["names"] else score) if _CUE.search(line) else (ORDINARY, score)


def find_notices(df: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every whole text.

    Returns a row per input row: ``id_col``, ``families`` (sorted, without
    repeats), ``n_notices`` (lines that are one) and ``score``, the highest
    probability.  Null and empty texts have none.  Ids may be null or
    repeated; other columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    source = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    key = source.schema[0]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        cue = re.compile(rf"(?i)licen[sc]|copyright|spdx|(?<![^\W\d_])(?:{'|'.join(sorted(map(re.escape, model['cues'])))})(?![^\W\d_])")
        known: dict[str, tuple[str, float]] = {}
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text, found, at = text or "", [], 0
                while hit := cue.search(text, at):  # only lines with a telling word are classified
                    end = text.find("\n", hit.end())
                    end = len(text) if end < 0 else end
                    line = text[text.rfind("\n", 0, hit.start()) + 1 : end]
                    if line not in known:
                        if len(known) > 50_000:
                            known.clear()
                        known[line] = classify(model, line)
                    if known[line][0] != ORDINARY:
                        found.append(known[line])
                    at = end
                rows.append((sorted({f[0] for f in found}), len(found), max((f[1] for f in found), default=0.0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.string())), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.float64())],
                [key.name, "families", "n_notices", "score"],
            )

    return source.mapInArrow(find, f"`{key.name}` {key.dataType.simpleString()}, families array<string>, n_notices long, score double")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence families named in every stored document."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return find_notices(documents, fit_notices(documents))
