"""Data placement: key partitioning, rule-based placement, rebalancing and
keeping a result for reuse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_by(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Hash-partition rows by ``keys`` so equal keys share a partition
    (nulls together).  Grouping and joining on the same keys afterwards
    reuse this partitioning instead of shuffling again."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def place_by(df: DataFrame, target: Column, n: int) -> DataFrame:
    """Put every row in the partition number computed by ``target``, which
    must lie in ``[0, n)``; out-of-range targets fail instead of wrapping."""
    checked = F.when((target >= 0) & (target < n), target.cast("int")).otherwise(
        F.raise_error(F.lit(f"partition target outside [0, {n})")).cast("int"))
    return df.repartitionById(n, checked)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round-robin).  Spark sorts
    rows before a round-robin shuffle, so a retried task sends every row to
    the same partition as the first attempt."""
    return df.repartition(n)


def with_partition_id(df: DataFrame, name: str = "part") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def cache_reuse(df: DataFrame) -> DataFrame:
    """Keep a result for later jobs in memory, spilling to disk; a lost
    block is recomputed from the plan."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
