"""Writers for external stores: document indices, key-value hashes and
message topics.

The DataFrame shapes the requests.  All requests for one document lie in one
partition, in their order.  ``write_requests`` has Spark write them as JSON
lines to a folder, from which a store can load them.  ``deliver`` sends them to
a live store from the executors, in bulks that are flushed by size or by age
and retried with exponential backoff, and has Spark log what was sent.  It
delivers at least once: a retried bulk may send a request again, so requests
must be idempotent or ordered upserts.

A live store is reached through a transport object created on the executor,
with ``send(bulk)`` and ``close()``, and optionally ``abort()``, called instead
of ``close()`` on failure.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


class LogOnly:
    """A transport for stores that load the delivery log instead of taking requests."""

    def send(self, bulk: list[dict]) -> None:
        pass

    def close(self) -> None:
        pass


class BulkSender:
    """Buffers requests and sends them in bulks with retries.

    A timer sends a bulk that has waited ``flush_interval_s``, also when no
    further request comes.  If that fails, the next call raises the error.
    """

    def __init__(self, transport: Any, bulk_actions: int = 1000, flush_interval_s: float = 5.0,
                 max_retries: int = 5, backoff_s: float = 1.0, sleep: Callable[[float], None] = time.sleep):
        self.transport = transport
        self.bulk_actions = bulk_actions
        self.flush_interval_s = flush_interval_s
        self.max_retries = max_retries
        self.backoff_s = backoff_s
        self.sleep = sleep
        self.buffer: list[dict] = []
        self.lock = threading.Lock()
        self.timer: threading.Timer | None = None
        self.failure: Exception | None = None

    def add(self, request: dict) -> None:
        with self.lock:
            if self.failure:
                raise self.failure
            self.buffer.append(request)
            if len(self.buffer) >= self.bulk_actions:
                self._send()
            elif self.timer is None:
                self.timer = threading.Timer(self.flush_interval_s, self._send_aged)
                self.timer.daemon = True
                self.timer.start()

    def flush(self) -> None:
        with self.lock:
            if self.failure:
                raise self.failure
            self._send()

    def discard(self) -> None:
        """Forget what is buffered."""
        with self.lock:
            self.buffer = []
            self._send()

    def _send_aged(self) -> None:
        with self.lock:
            try:
                self._send()
            except Exception as error:
                self.failure = error

    def _send(self) -> None:
        if self.timer is not None:
            self.timer.cancel()
            self.timer = None
        bulk, self.buffer = self.buffer, []
        delay = self.backoff_s
        for attempt in range(self.max_retries + 1 if bulk else 0):
            try:
                self.transport.send(bulk)
                break
            except Exception:
                if attempt == self.max_retries:
                    raise
                self.sleep(delay)
                delay *= 2


def _laid_out(requests: DataFrame, group_cols: list[str], order_cols: list[str], partitions: int | None) -> DataFrame:
    """Each group in one partition and in order; without groups, rows stay where they are."""
    if not group_cols:
        return requests
    placed = requests.repartition(partitions, *group_cols) if partitions else requests.repartition(*group_cols)
    return placed.sortWithinPartitions(*group_cols, *order_cols)


def write_requests(
    requests: DataFrame, path: str, group_cols: list[str], order_cols: list[str], partitions: int | None = None, mode: str = "append"
) -> None:
    """Add every request to a folder of JSON lines, nulls included.

    A group of ``group_cols`` lies in one file, in ``order_cols`` order.
    Later calls add to the folder, unless ``mode`` is ``overwrite``.
    """
    (_laid_out(requests, group_cols, order_cols, partitions).write.mode(mode)
     .option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def deliver(
    requests: DataFrame,
    log: str,
    group_cols: list[str],
    order_cols: list[str],
    make_transport: Callable[[], Any] = LogOnly,
    partitions: int | None = None,
    **sender_args: Any,
) -> None:
    """Send every request and add those sent to the folder ``log`` as JSON lines.

    One task sends all requests of a group of ``group_cols``, in ``order_cols``
    order, so a document's requests never race.  ``sender_args`` go to
    ``BulkSender``.  A retried task sends its requests again, but the log
    keeps one row for each.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = make_transport()
        sender = BulkSender(transport, **sender_args)
        try:
            for batch in batches:
                for request in batch.to_pylist():
                    sender.add(request)
                sender.flush()
                yield batch
        except BaseException:
            sender.discard()
            getattr(transport, "abort", transport.close)()
            raise
        transport.close()

    placed = _laid_out(requests, group_cols, order_cols, partitions)
    write_requests(placed.mapInArrow(send_partition, requests.schema), log, [], [])
