"""Table aggregate, keyed-state profile stream, generator, placement, text streams."""

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tidepool.operators.layout import place_by, with_partition_id
from tidepool.operators.udfs import top_n_table_aggregate
from tidepool.plans import behaviour, sensors
from tidepool.sources.streams import generate_access_log, stream_text_lines
from tidepool.streaming.state import profile_stream


def test_table_aggregate_equals_ranked_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    readings = spark.read.parquet(f"{root}/sensor_readings.parquet").dropDuplicates(["seq"]).repartition(5)
    got = rows_of(top_n_table_aggregate(readings, "id", "temperature", 2))
    assert got == rows_of(sensors.sensor_top2_temperatures(spark, root))


def test_profile_stream_equals_batch_profile(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    events = spark.read.parquet(f"{root}/behaviour_events.parquet")
    folder = os.path.join(scratch, "events")
    # Three arrival batches by event_id ranges (event_id rises with arrival), so users span batches.
    bounds = events.agg(F.min("event_id"), F.max("event_id")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    for i in range(3):
        lo = bounds[0] + i * step
        events.where((F.col("event_id") >= lo) & (F.col("event_id") < lo + step)).coalesce(1).write.parquet(
            os.path.join(folder, f"b{i}"))
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    latest = {}

    def collect(batch, batch_id):
        for r in batch.collect():
            latest[r.user_id] = r

    q = (profile_stream(stream).writeStream.outputMode("update").foreachBatch(collect)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    want = {r.user_id: r for r in behaviour.user_state_profile(spark, root).collect()}
    assert set(latest) == set(want)
    for uid, w in want.items():
        g = latest[uid]
        assert (g.last_type, list(g.recent), g.events, g.spend, dict(g.by_type)) == \
            (w.last_type, list(w.recent), w.events, w.spend, dict(w.by_type))
        assert (g.mean_purchase is None) == (w.mean_purchase is None)
        if w.mean_purchase is not None:
            assert abs(g.mean_purchase - w.mean_purchase) < 1e-9


def test_generator_does_not_depend_on_task_count(spark):
    a = rows_of(generate_access_log(spark, 200, ["a.example", "b.example", "c.example"], seed=3, tasks=1))
    b = rows_of(generate_access_log(spark, 200, ["a.example", "b.example", "c.example"], seed=3, tasks=7))
    assert a == b and len(a) == 200
    assert all(1 <= r[3] < 65535 for r in a)
    assert {r[2] for r in a if r[0] % 3 == 1} == {"b.example"}


def test_placement_rejects_targets_out_of_range(spark):
    df = spark.range(10)
    placed = with_partition_id(place_by(df, F.col("id") % 4, 4))
    assert all(r.part == r.id % 4 for r in placed.collect())
    with pytest.raises(Exception):
        place_by(df, F.col("id"), 4).collect()


def test_text_folder_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "2026", "x"))
    with open(os.path.join(landing, "2026", "x", "a.txt"), "w") as fh:
        fh.write("hello world\nhello\n")
    rows = []

    def collect(batch, batch_id):
        rows.extend(r.value for r in batch.collect())

    q = (stream_text_lines(spark, landing).writeStream.foreachBatch(collect)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(rows) == ["hello", "hello world"]


def _stream_batches(spark, folder, frames, schema):
    for i, rows in enumerate(frames):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def _drain(df, scratch):
    out = []

    def collect(batch, batch_id):
        out.extend(tuple(r) for r in batch.collect())

    q = (df.writeStream.outputMode("append").foreachBatch(collect)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def test_running_totals_stream_carries_state(spark, scratch):
    from tidepool.streaming.state import running_totals_stream

    schema = "seq long, date string, host string, port int"
    frames = [[(1, "d1", "imooc.com", 2000), (2, "d1", "a.com", 6000)],
              [(4, "d1", "imooc.com", 4000), (3, "d1", "b.com", 5000)],
              [(5, "d1", "a.com", 1000), (6, "d2", "a.com", 1), (7, "d2", None, None)]]
    got = sorted(_drain(running_totals_stream(_stream_batches(spark, os.path.join(scratch, "in"), frames, schema)),
                        scratch))
    assert got == [(1, "d1", "imooc.com", 2000), (2, "d1", "a.com", 6000), (3, "d1", "b.com", 5000),
                   (4, "d1", "imooc.com", 6000), (5, "d1", "a.com", 7000), (6, "d1", "a.com", 7001),
                   (7, "d2", None, 0)]


def test_average_changelog_stream_matches_batch(spark, scratch, data_dir):
    from tidepool.streaming.state import average_changelog_stream

    root = os.path.join(data_dir, "sf0.001")
    readings = spark.read.parquet(f"{root}/sensor_readings.parquet").dropDuplicates(["seq"])
    bounds = readings.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    folder = os.path.join(scratch, "in")
    for i in range(3):
        lo = bounds[0] + i * step
        readings.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.parquet(
            os.path.join(folder, f"b{i}"))
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    got = sorted(_drain(average_changelog_stream(stream), scratch), key=repr)
    want = sorted((tuple(r) for r in sensors.sensor_average_changelog(spark, root).collect()), key=repr)
    assert got == want


def test_count_windows_stream_matches_batch_when_arrival_is_in_time_order(spark, scratch, data_dir):
    from tidepool.streaming.state import count_windows_stream

    root = os.path.join(data_dir, "sf0.001")
    readings = spark.read.parquet(f"{root}/sensor_readings.parquet").dropDuplicates(["seq"])
    bounds = readings.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    folder = os.path.join(scratch, "in")
    for i in range(3):
        lo = bounds[0] + i * step
        readings.where((F.col("timestamp") >= lo) & (F.col("timestamp") < lo + step)).coalesce(1).write.parquet(
            os.path.join(folder, f"b{i}"))
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    got = sorted(_drain(count_windows_stream(stream), scratch), key=repr)
    want = sorted((tuple(r) for r in sensors.sensor_count_windows(spark, root).collect()), key=repr)
    assert got == want


def test_event_time_running_frame_on_stream_equals_batch(spark, scratch, data_dir):
    from tidepool.streaming.state import running_over_event_time_stream

    root = os.path.join(data_dir, "sf0.001")
    readings = spark.read.parquet(f"{root}/sensor_readings.parquet").dropDuplicates(["seq"])
    bounds = readings.agg(F.min("seq"), F.max("seq"), F.max("timestamp")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    folder = os.path.join(scratch, "in")
    for i in range(3):
        lo = bounds[0] + i * step
        readings.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.parquet(
            os.path.join(folder, f"b{i}"))
    # A reading far in the future moves the watermark past every real reading; it is left out below.
    ids = [r.id for r in readings.select("id").distinct().collect()]
    flush = [(10**12 + i, sid, bounds[2] + 10**9, None) for i, sid in enumerate(ids)]
    spark.createDataFrame(flush, readings.schema).coalesce(1).write.parquet(os.path.join(folder, "b3"))
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    got = sorted((r for r in _drain(running_over_event_time_stream(stream), scratch) if r[0] < 10**12), key=repr)
    want = sorted((tuple(r) for r in sensors.over_unbounded_rows(spark, root).collect()), key=repr)
    assert got == want


def test_over_frames_on_stream_equal_batch(spark, scratch, data_dir):
    from tidepool.streaming.state import over_frames_stream

    root = os.path.join(data_dir, "sf0.01")
    readings = spark.read.parquet(f"{root}/sensor_readings.parquet")
    bounds = readings.agg(F.min("seq"), F.max("seq"), F.max("timestamp")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    folder = os.path.join(scratch, "in")
    for i in range(3):
        lo = bounds[0] + i * step
        readings.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.parquet(
            os.path.join(folder, f"b{i}"))
    # A reading far in the future moves the watermark past every real reading; it is left out below.
    ids = [r.id for r in readings.select("id").distinct().collect()]
    flush = [(10**12 + i, sid, bounds[2] + 10**9, None) for i, sid in enumerate(ids)]
    spark.createDataFrame(flush, readings.schema).coalesce(1).write.parquet(os.path.join(folder, "b3"))
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    rows = [r for r in _drain(over_frames_stream(stream), scratch) if r[0] < 10**12]
    frames = {"range_all": sensors.over_unbounded_range, "rows_all": sensors.over_unbounded_rows,
              "range_span": sensors.over_bounded_range, "rows_k": sensors.over_bounded_rows}
    for i, (name, fn) in enumerate(frames.items()):
        got = sorted(((r[0], r[1], r[2], r[3 + 2 * i], r[4 + 2 * i]) for r in rows), key=repr)
        want = sorted((tuple(r) for r in fn(spark, root).collect()), key=repr)
        assert got == want, name


class _State:
    """Keyed state of one key, kept in memory."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_many_users_share_a_call():
    """One call takes a group of users, carries their profiles on and returns those that changed."""
    from tidepool.streaming.state import _update_profiles

    def events(*rows):  # made up for the test
        return pd.DataFrame(rows, columns=["user_id", "ts_us", "event_id", "event_type", "cents"])

    state = _State()
    first = next(_update_profiles((0,), iter([events((1, 5, 1, "view", None), (2, 6, 2, "purchase", 250))]), state))
    assert sorted(first["user_id"]) == [1, 2]
    later = next(_update_profiles((0,), iter([events((2, 4, 3, None, 50))]), state))
    assert later.to_dict("records") == [{
        "user_id": 2, "last_type": "purchase", "recent": ["purchase", None], "events": 2, "spend": Decimal("3"),
        "mean_purchase": 2.5, "by_type": {"purchase": 1, "null": 1}}]


def test_changelog_messages_leave_in_parts(monkeypatch):
    """A sensor's messages never stand in memory all at once, and parts and batches don't change them."""
    from tidepool.streaming import state as states

    temperatures = [None, 1.0, 1.0, 4.0, None, 2.0, 2.0, 8.0]  # made up for the test
    want = [(1, True, None), (2, False, None), (3, True, 1.0), (4, False, 1.0), (5, True, 2.0), (6, False, 2.0),
            (7, True, 3.0)]
    monkeypatch.setattr(states, "READINGS", 2, raising=False)
    state, parts = _State(), []
    for rows in (range(3), range(3, 8)):
        batch = pd.DataFrame({"seq": rows, "temperature": [temperatures[i] for i in rows]})[::-1]
        parts += states._average_changelog(("s",), iter([batch]), state)
    got = [(n, add, None if pd.isna(t) else t) for p in parts for n, add, t in zip(p["change_no"], p["is_add"], p["avg_temp"])]
    assert len(parts) > 2
    assert got == want
