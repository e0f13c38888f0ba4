"""Steps that follow each other in time, with anything in between.

How far a key gets depends only on the step it has reached before, so any
stretch of its events is summed up by one small state: for every step that a
key can enter with, the step it leaves with.  States of neighbouring stretches
combine by looking one up in the other.  A key with a large part of all events
is therefore worked on by many tasks, one stretch each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def steps_reached(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, steps: Sequence[Column],
) -> DataFrame:
    """How many of ``steps`` each key has gone through one after another.

    steps: conditions on an event; each must be met later than the one before,
    in ``order``, which is unique within a key.  One event counts for one step
    at most.  bucket: the stretch an event belongs to, a number that never
    falls in ``order`` (see ``scan.order_buckets``).

    Returns the keys and ``reached`` for every key with an event that meets any
    condition.  Events that meet none are not sent on.
    """
    met = [F.coalesce(s, F.lit(False)) for s in steps]
    hits = events.select(*keys, bucket.alias("_bucket"), F.struct(*order, F.array(*met).alias("met")).alias("_event"))
    hits = hits.where(F.array_contains("_event.met", True))
    entered = F.array(*(F.lit(i) for i in range(len(steps) + 1)))

    def advance(reached: Column, event: Column) -> Column:
        return F.transform(reached, lambda r: F.when(F.coalesce(F.get(event["met"], r), F.lit(False)), r + 1).otherwise(r))

    stretches = hits.groupBy(*keys, "_bucket").agg(F.sort_array(F.collect_list("_event")).alias("_events"))
    states = stretches.select(*keys, F.struct("_bucket", F.aggregate("_events", entered, advance).alias("state")).alias("_stretch"))
    in_order = states.groupBy(*keys).agg(F.sort_array(F.collect_list("_stretch")).alias("_stretches"))
    return in_order.select(*keys, F.aggregate("_stretches", F.lit(0), lambda r, s: F.get(s["state"], r)).alias("reached"))
