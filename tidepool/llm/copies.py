"""Results that were worked out once, given to all rows that share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that more than one in this many rows ask for go to all tasks.  There can't be more of them than this.
COMMON = 10_000


def look_up(rows: DataFrame, values: DataFrame, key: str, total: int, light: Column | None = None) -> DataFrame:
    """Left join of ``rows`` with ``values``, one row per key, however often a key is asked for.

    values: the key, ``copies`` (how many of the ``total`` rows ask for it) and
    the columns to add.  light: which values are small enough for a broadcast;
    all, if not given.

    Rows with a common key stay where they are.  The others meet their value in
    a shuffle, in which rows without a partner are spread by their own hash.
    """
    added = [c for c in values.columns if c not in (key, "copies")]
    common = F.col("copies") * COMMON > total
    if light is not None:
        common &= light
    few = values.where(common).select(key, F.lit(True).alias("_found"), *(F.col(c).alias(f"_{c}") for c in added))
    rest = values.where(~common).select(F.col(key).alias("_key"), *added)
    seen = rows.join(F.broadcast(few), key, "left")
    alone = F.col(key).isNull() | F.col("_found").isNotNull()
    spread = F.when(alone, F.xxhash64(*rows.columns).cast("string").cast("binary")).otherwise(F.col(key))
    joined = seen.withColumn("_own", spread).join(rest, F.col("_own") == F.col("_key"), "left")
    return joined.select(*rows.columns, *(F.coalesce(c, f"_{c}").alias(c) for c in added))
