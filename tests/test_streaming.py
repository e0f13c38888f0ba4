"""Streams equal batch, survive a restart, and apply watermarks."""

import os

from pyspark.sql import functions as F


def _write_lines(spark, folder, name, rows):
    spark.createDataFrame(rows, "path string, line_no long, value string").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(folder, name))


def _split_topic(spark, root, folder, key):
    topic = spark.read.parquet(f"{root}/tenant_topic.parquet")
    for i, cond in enumerate(key):
        topic.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    return spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def test_late_rows_side_stream(spark, scratch):
    from tidepool.streaming.state import late_readings_stream

    folder = os.path.join(scratch, "readings")
    schema = "seq long, id string, timestamp long, temperature double"
    seq = 0
    for i, secs in enumerate([[1, 4], [9], [2], [12], [13], [3]]):
        rows = []
        for s in secs:
            seq += 1
            rows.append((seq, "k", s * 1000, None))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    late = []

    def collect(batch, batch_id):
        late.extend(r.seq for r in batch.collect())

    q = (late_readings_stream(stream).writeStream.outputMode("append").foreachBatch(collect)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert late == [7]


def test_sequence_streams_equal_batch(spark, data_dir, scratch):
    import datetime

    from tidepool.plans import behaviour
    from tidepool.streaming.state import sequence_matches_stream

    root = os.path.join(data_dir, "sf0.01")
    events = spark.read.parquet(f"{root}/behaviour_events.parquet")
    bounds = events.agg(F.min("event_id"), F.max("event_id"), F.max("ts")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    folder = os.path.join(scratch, "events")
    for i in range(3):
        lo = bounds[0] + i * step
        events.where((F.col("event_id") >= lo) & (F.col("event_id") < lo + step)).coalesce(1).write.parquet(
            os.path.join(folder, f"b{i}"))
    # Made-up events far after the data move the watermark past every real event.
    users = events.select("user_id").where("user_id is not null").distinct()
    flush = users.select("user_id", F.lit(10**15).alias("event_id")) \
        .withColumn("event_id", F.col("event_id") + F.col("user_id")) \
        .withColumn("ts", F.lit(bounds[2] + datetime.timedelta(days=30))).withColumn("event_type", F.lit("flush"))
    full = flush.select(*[F.col(c) if c in flush.columns else F.lit(None).cast(t).alias(c)
                          for c, t in [(f.name, f.dataType.simpleString()) for f in events.schema.fields]])
    full.coalesce(1).write.parquet(os.path.join(folder, "b3"))
    logins = F.lower(F.trim("event_type")).isin("login_ok", "login_fail", "flush")
    cases = [
        (events.schema, ["login_fail"] * 3, 60_000_000, logins, behaviour.login_failure_alerts),
        (events.schema, ["view", "cart", "purchase"], 30 * 60_000_000, F.lit(True),
         behaviour.view_cart_purchase_sequences),
    ]
    for n, (schema, pattern, limit, cond, batch_fn) in enumerate(cases):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*").where(cond)
        got = []

        def collect(batch, batch_id):
            got.extend(tuple(r) for r in batch.collect())

        q = (sequence_matches_stream(stream, pattern, limit, delay="3 days").writeStream.outputMode("append")
             .foreachBatch(collect).option("checkpointLocation", os.path.join(scratch, f"ckpt{n}"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        assert sorted(got) == sorted(tuple(r) for r in batch_fn(spark, root).collect())
