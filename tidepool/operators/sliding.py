"""A caller's own aggregate over the rows just before each row.

The aggregate adds the value that enters the frame and retracts the one that
leaves it, so a row costs one step however long the frame is.
"""

from __future__ import annotations

import bisect
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tidepool.operators import scan


class Retractable(Protocol):
    """An aggregate from which single values can be taken out again."""

    def add(self, value: float) -> None: ...

    def retract(self, value: float) -> None: ...

    def result(self) -> float: ...


class RunningMedian:
    """The median of the values held; of an even number, the mean of the middle two."""

    def __init__(self) -> None:
        self.held: list[float] = []

    def add(self, value: float) -> None:
        bisect.insort(self.held, value)

    def retract(self, value: float) -> None:
        del self.held[bisect.bisect_left(self.held, value)]

    def result(self) -> float:
        middle = len(self.held) // 2
        return (self.held[middle] + self.held[~middle]) / 2


def over_rows_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, size: int,
    aggregate: Callable[[], Retractable], name: str, block: int = 65536,
) -> DataFrame:
    """Add ``aggregate`` over the ``size`` rows before each row of its key, itself left out.

    Rows with fewer rows before them are left out of the result.  ``order`` is
    unique within a key, and ``value`` neither null nor NaN.  ``bucket`` is as
    for ``scan.running``.  A key's rows are cut into blocks of ``block`` rows
    that also hold the ``size`` rows before them, so tasks share a hot key.
    """
    rows = scan.with_row_halo(scan.row_numbers(df, keys, order, bucket, "_rn"), keys, "_rn", block, before=size)
    place = [*keys, "_block"]
    rows = rows.repartition(*place).sortWithinPartitions(*place, "_rn")
    columns = df.columns

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, frame = None, aggregate(), deque()
        for batch in batches:
            results = []
            places = zip(*(batch.column(c).to_pylist() for c in place), strict=True)
            for where, number, halo in zip(places, batch.column(value).to_pylist(), batch.column("_halo").to_pylist(), strict=True):
                if where != current:
                    current, state, frame = where, aggregate(), deque()
                results.append(state.result() if len(frame) == size and not halo else None)
                frame.append(number)
                state.add(number)
                if len(frame) > size:
                    state.retract(frame.popleft())
            found = pa.array(results, pa.float64())
            full = pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), found], [*columns, name])
            yield full.filter(found.is_valid())

    return rows.mapInArrow(slide, StructType([*df.schema.fields, StructField(name, DoubleType())]))
