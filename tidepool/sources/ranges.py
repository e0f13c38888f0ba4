"""Parallel range reads of a table keyed by a numeric id.

``range_predicates`` cuts ``[lo, hi]`` into ``n`` strides the way a
partitioned JDBC read does: the first range also takes nulls and values
below ``lo``, the last takes values above ``hi``, so every row lands in
exactly one range whatever the bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lo: int, hi: int, n: int) -> list[str]:
    if n < 1:
        raise ValueError("need at least one range")
    if n == 1 or hi <= lo:
        return ["1 = 1"]
    stride = max(1, (hi - lo) // n + 1)
    bounds = [lo + stride * i for i in range(1, n)]
    bounds = [b for b in bounds if b <= hi]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for a, b in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {a} AND {column} < {b}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int, n: int,
                     properties: dict | None = None) -> DataFrame:
    """A JDBC table read by ``n`` tasks, one per id range."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, n), properties=properties or {})


def scan_in_ranges(df: DataFrame, column: str, lo: int, hi: int, n: int) -> DataFrame:
    """A stored table read as ``n`` range scans; each filter reaches the
    file scan, so a range reads only the row groups its ids can be in."""
    return reduce(DataFrame.unionAll, [df.where(p) for p in range_predicates(column, lo, hi, n)])
