"""The highest values of each key as they change, row by row.

A key's state is its highest values so far.  States of neighbouring stretches
of rows merge into the highest values of both, so each stretch is worked on by
itself, starting from what all stretches before it merge to.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_NONE = -np.inf


def register_top_changes(spark: SparkSession, name: str = "top_changes") -> None:
    """Register a table aggregate ``name(TABLE(rows) PARTITION BY ... ORDER BY seq)``.

    Its rows are ``seq, key, value, before``.  ``before`` holds the state to
    start from, highest value first, on a partition's first row, which has no
    value and no seq.  For each rank whose value a row changes, the aggregate
    returns the new value (``is_add``) and withdraws the old one, if any.
    """

    @F.arrow_udtf(returnType="seq long, key string, rank int, is_add boolean, value double")
    class TopChanges:
        def __init__(self) -> None:
            self.top: list[float] = []

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            if rows.num_rows and not rows.column("seq")[0].is_valid:
                self.top = [_NONE if v is None else v for v in rows.column("before")[0].as_py()]
                rows = rows.slice(1)
            challenger = rows.column("value").to_numpy(zero_copy_only=False)
            out = []
            for rank in range(len(self.top) if rows.num_rows else 0):
                held = np.maximum.accumulate(np.concatenate([[self.top[rank]], challenger]))
                old, new = held[:-1], held[1:]
                changed = np.flatnonzero(new > old)
                withdrawn = changed[old[changed] > _NONE]
                out += [(changed, rank, True, new), (withdrawn, rank, False, old)]
                self.top[rank] = float(held[-1])
                challenger = np.minimum(old, challenger)  # whoever loses this rank may take the next one
            for at, rank, is_add, value in out:
                if len(at):
                    yield pa.table({
                        "seq": rows.column("seq").take(pa.array(at)), "key": rows.column("key").take(pa.array(at)),
                        "rank": pa.array(np.full(len(at), rank + 1, np.int32)), "is_add": pa.array([is_add] * len(at)),
                        "value": pa.array(value[at]),
                    })

    spark.udtf.register(name, TopChanges)


def _states_before(tops: DataFrame, n: int) -> DataFrame:
    """For each key and stretch, the ``n`` highest values of all stretches before it."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        held: list[float] = []
        before = []
        for values in group.sort_values("bucket")["values"]:
            before.append(held + [None] * (n - len(held)))
            held = heapq.nlargest(n, [*held, *values])
        return group.sort_values("bucket")[["key", "bucket"]].assign(before=before)

    return tops.groupBy("key").applyInPandas(merge, "key string, bucket long, before array<double>")


def top_changes(rows: DataFrame, key: str, value: str, seq: str, bucket: Column, n: int = 2) -> DataFrame:
    """Every change in the ``n`` highest values of each key, in ``seq`` order.

    Equal values may fill several ranks.  Null values are ignored; ``seq`` is
    unique.  bucket: the stretch a row belongs to, a number that never falls
    in ``seq`` (see ``scan.order_buckets``).  Returns ``seq`` of the row that
    caused the change, ``key``, ``rank``, ``is_add`` and ``value``.
    """
    spark = rows.sparkSession
    register_top_changes(spark)
    rows = rows.where(F.col(value).isNotNull()).select(
        F.col(seq).alias("seq"), F.col(key).alias("key"), F.col(value).cast("double").alias("value"), bucket.cast("long").alias("bucket")
    )
    place = F.row_number().over(Window.partitionBy("key", "bucket").orderBy(F.desc("value")))
    tops = rows.withColumn("place", place).where(F.col("place") <= n).groupBy("key", "bucket").agg(F.collect_list("value").alias("values"))
    starts = _states_before(tops, n).select(
        F.lit(None).cast("long").alias("seq"), "key", F.lit(None).cast("double").alias("value"), "bucket", "before"
    )
    table = starts.unionByName(rows, allowMissingColumns=True)
    return spark.sql("SELECT * FROM top_changes(TABLE({rows}) PARTITION BY (key, bucket) ORDER BY seq)", rows=table)
