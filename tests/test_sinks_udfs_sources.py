"""Writers, user functions and readers."""

import json
import os
import time
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators import udfs
from tidepool.sinks.delivery import BulkSender, deliver, write_requests
from tidepool.sources.ranges import range_predicates
from tidepool.sources.tables import read_delimited, read_sequence, read_text_lines


class FlakyTransport:
    def __init__(self, failures):
        self.failures = failures
        self.sent = []

    def send(self, bulk):
        if self.failures:
            self.failures -= 1
            raise OSError("store unavailable")
        self.sent.extend(bulk)

    def close(self):
        pass


def test_bulk_sender_retries_with_backoff():
    waits = []
    t = FlakyTransport(2)
    sender = BulkSender(t, bulk_actions=2, max_retries=5, backoff_s=1.0, sleep=waits.append)
    for i in range(3):
        sender.add({"i": i})
    sender.flush()
    assert [r["i"] for r in t.sent] == [0, 1, 2] and waits == [1.0, 2.0]
    with pytest.raises(OSError):
        BulkSender(FlakyTransport(9), bulk_actions=1, max_retries=2, sleep=lambda s: None).add({"i": 0})


def test_a_waiting_bulk_is_sent_by_age():
    t = FlakyTransport(0)
    sender = BulkSender(t, flush_interval_s=0.05)
    sender.add({"i": 1})
    deadline = time.monotonic() + 10
    while not t.sent and time.monotonic() < deadline:
        time.sleep(0.01)
    assert t.sent == [{"i": 1}]


def test_a_late_failure_reaches_the_caller():
    sender = BulkSender(FlakyTransport(9), flush_interval_s=0.01, max_retries=1, sleep=lambda s: None)
    sender.add({"i": 1})
    deadline = time.monotonic() + 10
    while sender.failure is None and time.monotonic() < deadline:
        time.sleep(0.01)
    with pytest.raises(OSError):
        sender.flush()


def test_delivery_keeps_order_and_long_ids(spark, scratch):
    sent, log = os.path.join(scratch, "sent"), os.path.join(scratch, "log")
    os.makedirs(sent)

    class FileTransport:
        def __init__(self):
            self.file = open(os.path.join(sent, uuid.uuid4().hex), "w")

        def send(self, bulk):
            self.file.writelines(json.dumps(r) + "\n" for r in bulk)

        def close(self):
            self.file.close()

    rows = [("d1", 3, None), ("d2", 1, None), ("d1", 1, 9007199254740993), ("d1", 2, None), ("d2", 2, 5)]
    df = spark.createDataFrame(rows, "doc string, pos long, tenant long").repartition(3)
    deliver(df, log, ["doc"], ["pos"], FileTransport, partitions=2, bulk_actions=2)
    got = {}
    for name in os.listdir(sent):
        for line in open(os.path.join(sent, name)):
            r = json.loads(line)
            got.setdefault(r["doc"], []).append((r["pos"], r["tenant"]))
    assert got == {"d1": [(1, 9007199254740993), (2, None), (3, None)], "d2": [(1, None), (2, 5)]}
    assert sorted(map(tuple, spark.read.schema(df.schema).json(log).collect()), key=repr) == sorted(rows, key=repr)


def test_later_requests_add_to_the_store_folder(spark, scratch):
    df = spark.range(10).withColumn("empty", F.lit(None).cast("string"))
    for _ in range(2):
        write_requests(df, os.path.join(scratch, "store"), [], [])
    assert spark.read.json(os.path.join(scratch, "store")).count() == 20


def test_rich_map_opens_and_closes_once_per_task(spark, scratch):
    marks = os.path.join(scratch, "marks")
    os.makedirs(marks)

    def opener():
        import uuid

        name = os.path.join(marks, uuid.uuid4().hex)
        open(name + ".open", "w").close()
        return name

    def closer(name):
        open(name + ".close", "w").close()

    lines = spark.createDataFrame([(i, f"d,h,{i}") for i in range(10)] + [(99, "bad")], "seq long, line string") \
        .repartition(3)
    out = udfs.parse_with_task_resource(lines, open_resource=opener, close_resource=closer)
    assert sorted(r.port for r in out.collect()) == list(range(10))
    files = os.listdir(marks)
    assert len([f for f in files if f.endswith(".open")]) == len([f for f in files if f.endswith(".close")]) == 3
    with pytest.raises(Exception):
        udfs.parse_with_task_resource(lines, strict=True).collect()


def test_parse_frame_rules():
    batch = pd.DataFrame({"seq": [1, 2, 3, 4, 5], "line": ["d,h,1", "d,h, 1", ",,,", "d,h,+7,x", "d,h,99999999999"]})
    out = udfs.parse_lines_frame(batch, strict=False)
    assert list(out["seq"]) == [1, 4] and list(out["port"]) == [1, 7]


def test_registered_functions(spark):
    udfs.register_hash_function(spark, "hash31", factor=31)
    udfs.register_split_function(spark, "split_words", "#")
    udfs.register_average_aggregate(spark, "avgTemp")
    assert spark.sql("SELECT hash31('sensor_1') AS h").first().h == 470860948
    words = spark.sql(
        "SELECT s, word, length FROM VALUES ('hello#world'), ('a##b#'), ('#') AS t(s), LATERAL split_words(s)"
    ).collect()
    assert sorted((r.s, r.word) for r in words) == sorted(
        [("hello#world", "hello"), ("hello#world", "world"), ("a##b#", "a"), ("a##b#", ""), ("a##b#", "b")])
    states = spark.createDataFrame([("a", 10.0, 1), ("a", 20.0, 1), ("b", 0.0, 0)], "id string, s double, c long")
    states.createOrReplaceTempView("states")
    got = {r.id: r.v for r in spark.sql("SELECT id, avgTemp(s, c) AS v FROM states GROUP BY id").collect()}
    assert got == {"a": 15.0, "b": None}


def test_text_folder_reader_descends_into_folders(spark, scratch):
    os.makedirs(os.path.join(scratch, "w", "1"))
    with open(os.path.join(scratch, "w", "top.txt"), "w") as fh:
        fh.write("pk,stream\n\npk\n")
    with open(os.path.join(scratch, "w", "1", "a.txt"), "w") as fh:
        fh.write("a,b")
    rows = sorted((os.path.basename(r.path), r.line_no, r.value) for r in read_text_lines(spark, os.path.join(scratch, "w")).collect())
    assert rows == [("a.txt", 1, "a,b"), ("top.txt", 1, "pk,stream"), ("top.txt", 2, ""), ("top.txt", 3, "pk")]


def test_sequence_and_ranges(spark):
    assert read_sequence(spark, 1, 20, 4).where(F.col("n") % 2 == 0).agg(F.sum("n")).first()[0] == 110
    preds = range_predicates("id", 1, 100, 4)
    df = spark.range(-5, 120).withColumnRenamed("id", "id").union(spark.createDataFrame([(None,)], "id long"))
    counts = [df.where(p).count() for p in preds]
    assert sum(counts) == df.count()


def test_people_files_with_explicit_schema(spark, scratch):
    path = os.path.join(scratch, "people.csv")
    with open(path, "w") as fh:
        fh.write("name;age;job\nJorge;30;Developer\nBob;32;Developer\n")
    got = [tuple(r) for r in read_delimited(spark, path).collect()]
    assert got == [("Jorge", 30, "Developer"), ("Bob", 32, "Developer")]


def test_stream_table_watches_a_table_folder(spark, scratch):
    from tidepool.sources.tables import stream_table

    spark.createDataFrame([(1, "a")], "id long, v string").write.parquet(os.path.join(scratch, "t.parquet"))
    got = []

    def collect(batch, batch_id):
        got.extend(tuple(r) for r in batch.collect())

    q = (stream_table(spark, scratch, "t").writeStream.foreachBatch(collect)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert got == [(1, "a")]


def test_topic_folder_round_trip_and_cached_reuse(spark, scratch):
    from tidepool.operators.layout import cache_reuse
    from tidepool.sinks.topic import write_topic_folder
    from tidepool.sources.streams import stream_topic_folder

    msgs = spark.createDataFrame([(None, "20.5"), (None, None)], "key string, value string")
    write_topic_folder(msgs, os.path.join(scratch, "topic"), "sensor")
    back = spark.read.parquet(os.path.join(scratch, "topic"))
    assert sorted(((r.topic, r.value) for r in back.collect()), key=repr) == [("sensor", "20.5"), ("sensor", None)]
    kept = cache_reuse(back)
    assert kept.count() == 2 and kept.storageLevel.useDisk
    kept.unpersist()
    folder = os.path.join(scratch, "records")
    import datetime

    t = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    spark.createDataFrame([(0, 5, t, None, b"x")], "partition int, offset long, timestamp timestamp, key binary, "
                                                  "value binary").write.parquet(os.path.join(folder, "f1"))
    got = []
    q = (stream_topic_folder(spark, folder + "/*").writeStream
         .foreachBatch(lambda b, i: got.extend((r.partition, r.offset) for r in b.collect()))
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert got == [(0, 5)]
