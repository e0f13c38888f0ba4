"""Connected components of a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import Stages


def components(links: DataFrame, stages: Stages) -> DataFrame:
    """``node`` and ``root`` for every node of the links (a, b) but the roots.

    The root is the smallest node of its component.  Two steps alternate until
    nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours.  Long chains halve each time, and no
    step gathers the neighbours of a node in one place.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stages.keep(pairs), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = stages.keep(smaller.union(least.select("a", "m")).distinct())
        stages.drop(current)
        current = following
