"""User-defined functions: per-task mappers, scalar functions, aggregates
with partial states, and table functions.

Built-in expressions are always preferred; these exist for code that the
user supplies.  Each one moves Arrow batches, never single rows, and none
holds a whole key group in one Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------- rich map


def rich_map(
    df: DataFrame,
    schema: T.StructType | str,
    mapper: Callable[[Any, pd.DataFrame], pd.DataFrame],
    open_resource: Callable[[], Any] = lambda: None,
    close_resource: Callable[[Any], None] = lambda r: None,
) -> DataFrame:
    """Run ``mapper(resource, batch)`` over every Arrow batch of a task.

    ``open_resource`` runs once per task before the first batch (even for
    an empty partition), ``close_resource`` once after the last batch or
    when the task fails, like ``open``/``close`` of a rich function.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield mapper(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


_INT32_TEXT = r"[+-]?[0-9]+"


def parse_lines_frame(batch: pd.DataFrame, strict: bool) -> pd.DataFrame:
    """Vectorised pandas parse of ``seq, line`` into ``seq, date, host, port``
    with the same rules as the built-in parser; invalid lines are dropped,
    or raise in strict mode."""
    line = batch["line"].astype("string")
    only_seps = line.str.fullmatch(",+").fillna(False)
    stripped = line.str.replace(r",+$", "", regex=True)
    parts = stripped.str.split(",", n=3, expand=True)
    for i in range(4):
        if i not in parts.columns:
            parts[i] = pd.NA
    port_text = parts[2]
    has3 = port_text.notna() & ~only_seps
    digits = port_text.str.fullmatch(_INT32_TEXT).fillna(False) & has3
    value = pd.to_numeric(port_text.where(digits), errors="coerce")
    fits = digits & value.between(-(2**31), 2**31 - 1)
    if strict and not fits.all():
        bad = batch.loc[~fits, "seq"].iloc[0]
        raise ValueError(f"invalid access line at seq {bad}")
    out = pd.DataFrame(
        {
            "seq": batch["seq"],
            "date": parts[0],
            "host": parts[1],
            "port": value,
        }
    )[fits.to_numpy()]
    return out.astype({"seq": "int64", "port": "int32"})


def parse_with_task_resource(lines: DataFrame, strict: bool = False,
                             open_resource: Callable[[], Any] | None = None,
                             close_resource: Callable[[Any], None] | None = None) -> DataFrame:
    """Parse access lines in a per-task mapper with set-up and tear-down."""
    opener = open_resource or (lambda: {"rows": 0})
    closer = close_resource or (lambda r: None)

    def mapper(resource: Any, batch: pd.DataFrame) -> pd.DataFrame:
        out = parse_lines_frame(batch, strict)
        if isinstance(resource, dict):
            resource["rows"] = resource.get("rows", 0) + len(out)
        return out

    return rich_map(
        lines.select("seq", "line"),
        "seq long, date string, host string, port int",
        mapper,
        opener,
        closer,
    )


# ---------------------------------------------------------------- scalar


def java_hash_python(text: str | None, factor: int) -> int | None:
    """The 31-based UTF-16 string hash times ``factor``, wrapped to int32."""
    if text is None:
        return None
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + (data[i] << 8 | data[i + 1])) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def register_hash_function(spark: SparkSession, name: str = "hashCode", factor: int | None = None,
                           param: str = "spark.tidepool.hashcode_factor"):
    """Register a scalar function by name.  Its factor is read once, at
    set-up, from the job parameters (a session setting), default 12."""
    if factor is None:
        factor = int(spark.conf.get(param, "12"))

    @F.pandas_udf(T.IntegerType())
    def hash_code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda s: java_hash_python(s, factor)).astype("Int32")

    spark.udf.register(name, hash_code)
    return hash_code


# ---------------------------------------------------------------- aggregate


def partial_average_states(df: DataFrame, key: str, value: str) -> DataFrame:
    """``createAccumulator``/``accumulate`` per task: one ``(key, sum, count)``
    state per key and partition, so the merge step sees few rows per key."""

    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for b in batches:
            g = b.dropna(subset=[value]).groupby(key, dropna=False)[value].agg(["sum", "count"])
            for k, row in g.iterrows():
                s, c = acc.get(k, (0.0, 0))
                acc[k] = (s + float(row["sum"]), c + int(row["count"]))
            for k in b[key].drop_duplicates():
                acc.setdefault(k, (0.0, 0))
        if not acc:
            return
        yield pd.DataFrame(
            {key: list(acc.keys()), "acc_sum": [v[0] for v in acc.values()], "acc_count": [v[1] for v in acc.values()]}
        )

    return df.select(key, value).mapInPandas(accumulate, f"{key} string, acc_sum double, acc_count long")


def register_average_aggregate(spark: SparkSession, name: str = "avgTemp"):
    """Register ``name(acc_sum, acc_count)``: merges partial states and
    returns ``sum / count``, null when the count is 0."""

    @F.pandas_udf(T.DoubleType())
    def merge_average(sums: pd.Series, counts: pd.Series) -> float:
        n = counts.sum()
        return float(sums.sum() / n) if n else None

    spark.udf.register(name, merge_average)
    return merge_average


# ---------------------------------------------------------------- table function


def register_split_function(spark: SparkSession, name: str = "split_words", sep: str = "#"):
    """Register a table function ``name(s)`` → ``(word, length)`` rows,
    cutting at ``sep`` with trailing empty pieces dropped."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string, length: int")
    class SplitWords:
        def eval(self, s: str | None):
            if s is None:
                return
            pieces = s.split(sep)
            while pieces and pieces[-1] == "" and len(pieces) > 1:
                pieces.pop()
            if s != "" and all(p == "" for p in pieces):
                return
            for p in pieces:
                yield p, len(p)

    spark.udtf.register(name, SplitWords)
    return SplitWords


# ---------------------------------------------------------------- table aggregate


def top_n_table_aggregate(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """A table aggregate that emits ``n`` rows ``(key, value, rank)`` per key:
    the highest values, equal values filling several places.

    Like an accumulator with ``merge`` and ``emitValue``: each task keeps at
    most ``n`` values per key (the partial state), the states are shuffled
    by key, and the final step merges at most ``n`` values per task and
    emits the ranked rows, so no key's full history meets in one worker.
    """
    key_type = df.schema[key].dataType.simpleString()

    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for b in batches:
            b = b.dropna(subset=[value])
            parts.append(b.sort_values(value, ascending=False, kind="stable").groupby(key, dropna=False).head(n))
            if sum(len(p) for p in parts) > 100_000:
                merged = pd.concat(parts)
                parts = [merged.sort_values(value, ascending=False, kind="stable").groupby(key, dropna=False).head(n)]
        if parts:
            merged = pd.concat(parts)
            yield merged.sort_values(value, ascending=False, kind="stable").groupby(key, dropna=False).head(n)[
                [key, value]]

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        top = pdf.sort_values(value, ascending=False, kind="stable").head(n).reset_index(drop=True)
        top["rank"] = range(1, len(top) + 1)
        return top[[key, value, "rank"]]

    state_schema = f"{key} {key_type}, {value} double"
    partial = df.select(key, F.col(value).cast("double").alias(value)).mapInPandas(accumulate, state_schema)
    return partial.groupBy(key).applyInPandas(emit, f"{state_schema}, rank int")
