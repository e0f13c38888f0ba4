"""The event warehouse holds each event once, however the stream is cut and however often it is loaded."""

import datetime

from tidepool.sinks.files import deliver_batches
from tidepool.streaming.warehouse import EventWarehouse

EVENT = (
    "event_id long, arrival_ts timestamp, ts timestamp, user_id long, event_type string, is_new boolean, os string, "
    "channel string, ip string, category string, product string, amount decimal(12,2)"
)
DAY = datetime.datetime(2026, 3, 1, 12)


def _event(number: int, ip: str | None = None, days: int | None = 0) -> tuple:
    ts = None if days is None else DAY + datetime.timedelta(days=days)
    return (number, DAY, ts, 1, " View ", None, None, None, ip, None, None, None)


def _ranges(spark):
    return spark.createDataFrame([(256, 511, "north", "one", "x")], "ip_lo long, ip_hi long, province string, carrier string, city string")


def _rows(table):
    return sorted((r.event_id, r.day.day, r.event_type, r.province, r.carrier) for r in table.collect())


def test_events_come_once_over_batches_restarts_and_reloads(spark, scratch):
    landing, folder = f"{scratch}/landing", f"{scratch}/warehouse"
    warehouse = EventWarehouse(spark, folder, _ranges(spark))
    batches = [
        [_event(1, "0.0.1.0"), _event(1, "0.0.1.0"), _event(2, " 0.0.2.0 "), _event(3, days=None)],
        [_event(1, "0.0.1.0"), _event(4, " 0.0.1.255 ", days=3), _event(3, days=None)],
        [_event(5, "0.0.1", days=1), _event(4, " 0.0.1.255 ", days=3), _event(6, days=None)],
    ]
    for rows in batches:  # each run stops when its input is used up, and the next goes on from the checkpoint
        spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(EVENT).parquet(landing)
        deliver_batches(stream, warehouse.load, f"{scratch}/checkpoint")
    want = [(1, 1, "view", "north", "one"), (2, 1, "view", None, None), (4, 4, "view", "north", "one"), (5, 2, "view", None, None)]
    assert _rows(warehouse.read()) == want
    assert sorted(r.event_id for r in warehouse.read_quarantine().collect()) == [3, 6]

    warehouse.load(spark.createDataFrame(batches[2], EVENT), 2)  # the last batch once more, as after a failure
    warehouse.load(spark.createDataFrame(sum(batches, []), EVENT), 3)  # and everything again as new input
    assert _rows(warehouse.read()) == want
    assert sorted(r.event_id for r in warehouse.read_quarantine().collect()) == [3, 6]
