"""Distinct counts with a fixed memory bound per group.

A theta sketch keeps at most ``2 ** log_entries`` hashes per group.  It is
exact below that many distinct values and has a relative standard error of
about ``1 / sqrt(2 ** log_entries)`` above.  Sketches are built on the map
side, so a group's shuffled state doesn't grow with its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approximate_distinct(df: DataFrame, group_cols: list[str], value: str, log_entries: int = 12,
                         name: str = "estimate") -> DataFrame:
    """Estimated number of distinct non-null values per group; groups without any are left out."""
    sketch = F.theta_sketch_agg(value, log_entries)
    return df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.theta_sketch_estimate(sketch).cast("double").alias(name))
