"""Running aggregates that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(o)`` running sum sends every row
of a key to one task, so a key with a third of the data becomes a third of
the job on one core.  Associative aggregates (sum, count, min, max, first,
last) can instead be computed in two levels:

1. cut each key's order range into buckets (a function of the order value,
   so ties stay together) and run the window per ``(key, bucket)``;
2. aggregate each ``(key, bucket)`` to one row, take an exclusive prefix
   over the buckets of the key (a small table: keys × buckets), and fold
   that offset into every row of the bucket.

The bucket totals are tiny compared with the rows, the row-level work is
split across buckets, and the result equals the one-task window exactly
(up to floating-point association for sums of non-integral doubles).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUPPORTED = ("sum", "count", "min", "max", "first", "last")


ROWS_PER_BUCKET = "spark.tidepool.scan.rowsPerBucket"


#: Shares of the rows between which a table's order values count as evenly spread:
#: 32 equal ones, and narrow ones at both ends for clocks that are far off.
QUANTILES = sorted({i / 32 for i in range(33)} | {1e-4, 1e-3, 1 - 1e-3, 1 - 1e-4})


def _cells(df: DataFrame, col: str | Column, rows_per_bucket: int | None) -> list[tuple[int, int, int]]:
    """Ranges of an integer order column as (start, end, buckets to cut it into).

    Empty if the whole table fits into one bucket.  At most one row of
    quantiles reaches the driver.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET, "1000000"))
    c = F.col(col) if isinstance(col, str) else col
    rows = df.agg(F.count(c)).first()[0]
    if rows <= rows_per_bucket:
        return []
    borders = df.agg(F.percentile_approx(c.cast("bigint"), QUANTILES, 100_000)).first()[0]
    return [
        (low, high, max(1, math.ceil(rows * (upto - share) / rows_per_bucket)))
        for low, high, share, upto in zip(borders[:-1], borders[1:], QUANTILES[:-1], QUANTILES[1:], strict=True)
        if low < high
    ]


def order_buckets(df: DataFrame, col: str | Column, rows_per_bucket: int | None = None) -> Callable[[Column], Column]:
    """A function from order values (positions, ids, epoch times) to bucket
    numbers that never fall as the value rises.

    A bucket holds about ``rows_per_bucket`` rows of the whole table at most
    (default: the session setting ``spark.tidepool.scan.rowsPerBucket``, else
    one million), however unevenly the values are spread; equal values stay
    together.  So no bucket of any key, however hot, is larger.
    """
    pieces, first = [], 0
    for low, high, cells in _cells(df, col, rows_per_bucket):
        pieces.append((low, -(-(high - low) // cells), first))
        first += cells

    def number(value: Column, among: list[tuple[int, int, int]]) -> Column:
        if len(among) == 1:
            low, width, first = among[0]
            return F.floor((value - low) / width) + first
        half = len(among) // 2
        return F.when(value < among[half][0], number(value, among[:half])).otherwise(number(value, among[half:]))

    if pieces:
        return lambda value: number(value, pieces)
    # Not a plain constant: Spark would fold it out of the join of the bucket totals, which then has no key.
    return lambda value: F.coalesce(value.cast("bigint") * 0, F.lit(0).cast("bigint"))


def bucket_width(df: DataFrame, col: str | Column, minimum: int, rows_per_bucket: int | None = None) -> int:
    """One width for all buckets of an integer order column, for frames that
    reach into the bucket before (``with_time_halo``).

    Where values lie densest a bucket holds about ``rows_per_bucket`` rows;
    elsewhere it holds fewer.  Never less than ``minimum``.
    """
    ranges = _cells(df, col, rows_per_bucket)
    if not ranges:
        return max(minimum, 1 << 62)
    return max(minimum, min(-(-(high - low) // cells) for low, high, cells in ranges))


def _keyed(value: str, order: Sequence[str]) -> Column:
    """``first``/``last`` compare (order, value) structs; rows whose value is
    null take no part, so the result is the first or last non-null value."""
    return F.when(F.col(value).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(value).alias("_v")))


def _local_expr(fn: str, value: str, order: Sequence[str], w: Window) -> Column:
    if fn == "sum":
        return F.sum(value).over(w)
    if fn == "count":
        return F.count(value if value != "*" else F.lit(1)).over(w)
    if fn == "min":
        return F.min(value).over(w)
    if fn == "max":
        return F.max(value).over(w)
    key = _keyed(value, order)
    if fn == "first":
        return F.min(key).over(w)
    return F.max(key).over(w)


def _total_expr(fn: str, value: str, order: Sequence[str]) -> Column:
    if fn == "sum":
        return F.sum(value)
    if fn == "count":
        return F.count(value if value != "*" else F.lit(1))
    if fn == "min":
        return F.min(value)
    if fn == "max":
        return F.max(value)
    key = _keyed(value, order)
    return F.min(key) if fn == "first" else F.max(key)


def _offset_expr(fn: str, name: str, w: Window) -> Column:
    if fn in ("sum", "count"):
        return F.sum(name).over(w)
    if fn in ("min", "first"):
        return F.min(name).over(w)
    return F.max(name).over(w)


def _combine(fn: str, local: Column, offset: Column) -> Column:
    if fn == "sum":
        # A null local sum with a non-null offset keeps the offset, like SUM.
        return F.when(local.isNull(), offset).when(offset.isNull(), local).otherwise(local + offset)
    if fn == "count":
        return local + F.coalesce(offset, F.lit(0))
    if fn in ("min", "first"):
        return F.least(local, offset)
    return F.greatest(local, offset)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    aggs: dict[str, tuple[str, str]],
    frame: str = "rows",
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``(fn, column)`` with ``fn`` in
    ``SUPPORTED``; ``first``/``last`` give the non-null value at the
    smallest or largest order.  ``bucket`` must be non-decreasing in ``order`` (for
    ``frame="range"`` a function of the first order column only).
    ``frame="rows"`` counts rows up to the current one (order must be
    unique within a key); ``frame="range"`` includes every row whose order
    equals the current one.  ``exclusive`` leaves the current row out
    (rows frame only).

    ``bucket=None`` is for tables in which no key can have many rows: one
    window per key, so scans that follow one another share a single shuffle.
    """
    for fn, _ in aggs.values():
        if fn not in SUPPORTED:
            raise ValueError(f"unsupported running aggregate {fn!r}")
    keys = list(keys)
    order = list(order)
    w = Window.partitionBy(*keys) if bucket is None else Window.partitionBy("_kb")
    w = w.orderBy(*order)
    if frame == "range":
        if exclusive:
            raise ValueError("exclusive frames need frame='rows'")
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)

    if bucket is None:
        for name, (fn, value) in aggs.items():
            val = _local_expr(fn, value, order, w)
            df = df.withColumn(name, val.getField("_v") if fn in ("first", "last") else val)
        return df

    # One struct column holds the key and the bucket.  Struct equality treats
    # null fields as equal, so a null key is one key, and the window, the
    # bucket totals and the join all hash the same column: the rows are
    # shuffled once and the join reuses that partitioning.
    data = df.withColumn("_bucket", bucket).withColumn("_kb", F.struct(*[F.col(k) for k in keys], F.col("_bucket")))
    local = data
    for name, (fn, value) in aggs.items():
        local = local.withColumn(f"_loc_{name}", _local_expr(fn, value, order, w))

    totals = data.groupBy("_kb").agg(
        *[_total_expr(fn, value, order).alias(f"_tot_{name}") for name, (fn, value) in aggs.items()]
    )
    key_fields = [F.col(f"_kb.{k}") for k in keys]
    wb = Window.partitionBy(*key_fields) if keys else Window.partitionBy(F.lit(0))
    wb = wb.orderBy(F.col("_kb._bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_kb",
        *[_offset_expr(fn, f"_tot_{name}", wb).alias(f"_off_{name}") for name, (fn, value) in aggs.items()],
    )
    out = local.join(offsets, "_kb", "left")
    for name, (fn, value) in aggs.items():
        val = _combine(fn, F.col(f"_loc_{name}"), F.col(f"_off_{name}"))
        if fn in ("first", "last"):
            val = val.getField("_v")
        out = out.withColumn(name, val)
    return out.drop("_kb", "_bucket", *[f"_loc_{n}" for n in aggs], *[f"_off_{n}" for n in aggs])


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, name: str = "rn") -> DataFrame:
    """A 1-based row number per key in ``order`` (unique within a key),
    computed without putting a whole key in one task."""
    return running(df.withColumn("_one", F.lit(1)), keys, order, bucket, {name: ("count", "_one")}).drop("_one")


def with_row_halo(df: DataFrame, keys: Sequence[str], rn: str, block_size: int,
                  before: int = 0, after: int = 0) -> DataFrame:
    """Assign rows to blocks of consecutive row numbers per key and copy the
    ``before`` rows preceding and ``after`` rows following each block into
    it, flagged ``_halo``.  A window over ``(key, _block)`` then sees every
    neighbour a bounded ``rows`` frame needs; drop the halo rows after."""
    if before >= block_size or after >= block_size:
        raise ValueError("halo must be smaller than the block")
    blk = F.floor((F.col(rn) - 1) / block_size)
    pos = F.pmod(F.col(rn) - 1, F.lit(block_size))
    targets = F.array(F.struct(blk.alias("b"), F.lit(False).alias("h")))
    if before:
        targets = F.when(pos >= block_size - before,
                         F.array_union(targets, F.array(F.struct((blk + 1).alias("b"), F.lit(True).alias("h"))))
                         ).otherwise(targets)
    if after:
        targets = F.when(pos < after,
                         F.array_union(targets, F.array(F.struct((blk - 1).alias("b"), F.lit(True).alias("h"))))
                         ).otherwise(targets)
    return (
        df.withColumn("_halo_target", F.explode(targets))
        .withColumn("_block", F.col("_halo_target.b"))
        .withColumn("_halo", F.col("_halo_target.h"))
        .drop("_halo_target")
    )


def with_time_halo(df: DataFrame, time_col: Column, bucket_width: int, span: int) -> DataFrame:
    """Assign rows to buckets of ``bucket_width`` on a numeric time and copy
    each row into the following buckets whose start lies within ``span``
    after it (flagged ``_halo``), so a range frame reaching ``span`` back
    sees all its rows inside one ``(key, _block)`` partition."""
    b = F.floor(time_col / bucket_width)
    reach = F.floor((time_col + span) / bucket_width)
    return (
        df.withColumn("_block", F.explode(F.sequence(b, F.greatest(b, reach))))
        .withColumn("_halo", F.col("_block") != b)
    )
