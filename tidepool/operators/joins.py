"""Joins beyond plain equi-joins: range lookup
(IP blocks), interval joins, window joins and versioned (as-of) lookups.

All are equi-joins on a key or bucket, so Spark broadcasts a lookup table
whose size in bytes allows it and shuffles it otherwise, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def range_lookup(df: DataFrame, key: Column, ranges: DataFrame, lo: str = "ip_lo", hi: str = "ip_hi",
                 bucket_bits: int = 16, how: str = "left") -> DataFrame:
    """Attach the row of ``ranges`` whose ``[lo, hi]`` holds ``key``.

    A pure range condition is a nested-loop join, so both sides get an
    equality key: the key's high bits (``key >> bucket_bits``).  Each range
    is copied into every bucket it spans, and the join keeps pairs with
    ``lo <= key <= hi``.  Ranges must be disjoint for one match per row.
    """
    buckets = ranges.withColumn(
        "_b", F.explode(F.sequence(F.shiftright(F.col(lo), bucket_bits), F.shiftright(F.col(hi), bucket_bits)))
    )
    buckets = buckets.alias("_r")
    left = df.withColumn("_k", key).withColumn("_b", F.shiftright(F.col("_k"), bucket_bits)).alias("_l")
    cond = (F.col("_l._b") == F.col("_r._b")) & F.col("_l._k").between(F.col(f"_r.{lo}"), F.col(f"_r.{hi}"))
    joined = left.join(buckets, cond, how)
    keep = [F.col(f"_l.{c}") for c in df.columns] + [F.col("_l._k")] + [
        F.col(f"_r.{c}") for c in ranges.columns if c not in (lo, hi)
    ]
    return joined.select(*keep)


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
                  lower_us: int, upper_us: int, bucket_us: int, how: str = "inner") -> DataFrame:
    """Pairs with equal ``keys`` and ``left_ts + lower <= right_ts <= left_ts + upper``
    (both bounds included, in microseconds).

    The time condition alone cannot be hashed, so the right side is
    bucketed by time and each left row is copied into the buckets its
    interval touches; the join is then an equi-join on keys and bucket.
    Columns of the two sides must not clash except for ``keys``.
    """
    lt = F.unix_micros(F.col(left_ts))
    l = left.withColumn(
        "_b", F.explode(F.sequence(F.floor((lt + lower_us) / bucket_us), F.floor((lt + upper_us) / bucket_us)))
    ).alias("_a")
    r = right.withColumn("_b", F.floor(F.unix_micros(F.col(right_ts)) / bucket_us)).alias("_c")
    cond = F.col("_a._b") == F.col("_c._b")
    for k in keys:
        cond = cond & (F.col(f"_a.{k}") == F.col(f"_c.{k}"))
    gap = F.unix_micros(F.col(f"_c.{right_ts}")) - F.unix_micros(F.col(f"_a.{left_ts}"))
    cond = cond & gap.between(lower_us, upper_us)
    out = l.join(r, cond, how)
    cols = [F.col(f"_a.{c}") for c in left.columns] + [F.col(f"_c.{c}") for c in right.columns if c not in keys]
    return out.select(*cols)


def version_intervals(versions: DataFrame, key: str, valid_from: str, version: str) -> DataFrame:
    """Give each version of a (small) versioned table the end of its
    validity: the next version's start for the same key, or null.  Of
    versions with the same start, the greatest is in force and the others
    end as they begin."""
    w = Window.partitionBy(key).orderBy(valid_from, version)
    return versions.withColumn("_valid_to", F.lead(valid_from).over(w))
