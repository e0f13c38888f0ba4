"""Ordered partial updates of JSON documents, folded in parallel.

A request sets every field of its document; its ``errorData`` replaces the
stored one unless both are JSON objects, in which case they merge key by
key, recursively, the newer value winning.

To fold requests in groups, a partial result must remember, at every depth,
whether it merges into what came before or replaces it.  So each value goes
with a mark: ``True`` where it replaces, otherwise a dictionary of the marks
of its keys, in which a key without a mark merges.  Combining two marked
values is associative, so a document's requests can be folded per time chunk
first and the chunk results in order after; no Python worker ever holds a
document's full history.  Fields other than ``errorData`` are simply the
newest request's, which Spark computes with ``max_by``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deep_merge(old, new):
    """Merge ``new`` into ``old``: objects key by key, recursively; any
    other pair takes ``new``."""
    if isinstance(old, dict) and isinstance(new, dict):
        out = dict(old)
        for k, v in new.items():
            out[k] = deep_merge(out[k], v) if k in out else v
        return out
    return new


def marked(value) -> tuple[bool | dict, object]:
    """One request's value: objects merge, anything else replaces."""
    if not isinstance(value, dict):
        return True, value
    return {k: mark for k, v in value.items() if (mark := marked(v)[0])}, value


def fold_pair(old: tuple[bool | dict, object], new: tuple[bool | dict, object]) -> tuple[bool | dict, object]:
    """Fold a newer marked value onto an older one."""
    old_mark, old_value = old
    new_mark, new_value = new
    if new_mark is True:
        return new
    if not isinstance(old_value, dict):
        return True, new_value
    marks = {} if old_mark is True else dict(old_mark)
    out = dict(old_value)
    for key, value in new_value.items():
        pair = (new_mark.get(key, {}), value)
        if key in out:
            pair = fold_pair((True if old_mark is True else old_mark.get(key, {}), out[key]), pair)
        out[key] = pair[1]
        marks[key] = pair[0]
    return (True if old_mark is True else {k: m for k, m in marks.items() if m}), out


def _text(value) -> str | None:
    return None if value is None else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _value(text: str | None):
    return None if text is None else json.loads(text)


def _fold_sorted(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str,
                 flag_col: str | None) -> DataFrame:
    """One ``(keys, _abs, _val)`` row per key: the fold of the key's values
    in ``order_cols`` order.  Rows are hash-partitioned by ``keys`` and
    sorted within each partition, so a task streams through its keys one
    after another and holds only the current key's accumulator."""
    laid = df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)
    # Keys travel as text: pandas would turn whole numbers with nulls among them into floats.
    laid = laid.select(*(F.col(k).cast("string").alias(k) for k in keys), *(c for c in df.columns if c not in keys))
    cols = keys + [value_col] + ([flag_col] if flag_col else [])

    def run(batches):
        current, acc = None, None
        out: list[dict] = []

        def emit():
            out.append({**dict(zip(keys, current)), "_abs": json.dumps(acc[0]), "_val": _text(acc[1])})

        for pdf in batches:
            for row in pdf[cols].itertuples(index=False, name=None):
                key = row[: len(keys)]
                text = row[len(keys)]
                elem = (json.loads(row[-1]), _value(text)) if flag_col else marked(_value(text))
                if key != current:
                    if current is not None:
                        emit()
                    current, acc = key, elem
                else:
                    acc = fold_pair(acc, elem)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=keys + ["_abs", "_val"])
                out = []
        if current is not None:
            emit()
        if out:
            yield pd.DataFrame(out, columns=keys + ["_abs", "_val"])

    folded = laid.mapInPandas(run, ", ".join(f"`{k}` string" for k in keys) + ", _abs string, _val string")
    return folded.select(*(F.col(k).cast(df.schema[k].dataType).alias(k) for k in keys), "_abs", "_val")


def fold_json_states(requests: DataFrame, doc_keys: list[str], order_cols: list[str], value_col: str,
                     chunk: F.Column) -> DataFrame:
    """Per document the folded ``(_abs, _val)`` state of its JSON updates in
    ``order_cols`` order; ``_abs`` holds the marks of what replaces earlier
    values, so the state can be folded onto a stored one later with
    ``combine_states``.

    ``chunk`` must be non-decreasing in ``order_cols`` within a document
    (for example the hour of the request time).  Documents are folded per
    chunk first and the chunk results after, so one hot document is spread
    over as many tasks as it has chunks.
    """
    base = requests.select(*doc_keys, chunk.alias("_chunk"), *order_cols, F.col(value_col).alias("_json"))
    partial = _fold_sorted(base, doc_keys + ["_chunk"], list(order_cols), "_json", None)
    return _fold_sorted(partial, list(doc_keys), ["_chunk"], "_val", "_abs")


def fold_json_updates(requests: DataFrame, doc_keys: list[str], order_cols: list[str], value_col: str,
                      chunk: F.Column) -> DataFrame:
    """Fold each document's ``value_col`` JSON updates in order; returns
    ``doc_keys`` plus ``error_json`` (the folded value as JSON text, null
    for JSON null).  See ``fold_json_states``."""
    return fold_json_states(requests, doc_keys, order_cols, value_col, chunk).select(
        *doc_keys, F.col("_val").alias("error_json"))


def combine_states(rows: DataFrame, old_abs: str, old_val: str, new_abs: str, new_val: str) -> DataFrame:
    """Fold a newer state onto an older one, row by row (one row per
    document): ``(_abs, _val)`` columns are added.  A missing older state
    (null ``old_abs``) leaves the newer one as it is."""

    @F.pandas_udf("_abs string, _val string")
    def combine(oa: pd.Series, ov: pd.Series, na: pd.Series, nv: pd.Series) -> pd.DataFrame:
        out = []
        for old_mark, old, new_mark, new in zip(oa, ov, na, nv):
            state = (json.loads(new_mark), _value(new))
            if old_mark is not None:
                state = fold_pair((json.loads(old_mark), _value(old)), state)
            out.append((json.dumps(state[0]), _text(state[1])))
        return pd.DataFrame(out, columns=["_abs", "_val"], dtype=object)

    return rows.withColumn("_state", combine(old_abs, old_val, new_abs, new_val)).select(*rows.columns, "_state.*")
