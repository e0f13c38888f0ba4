"""Sensor-reading jobs: hashes, averages, top-N, gates, event-time windows,
OVER frames, count windows, changelogs and store writers.

Readings repeated with the same ``seq`` are copies and count once.  Event
time is ``timestamp`` in epoch milliseconds.  Per-sensor running frames go
through ``operators.scan`` so that the hot sensor is split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.hashing import scaled_hash
from tidepool.functions.strings import double_text
from tidepool.operators import scan
from tidepool.operators.sliding import RunningMedian, over_rows_before
from tidepool.operators.tops import top_changes
from tidepool.operators.udfs import partial_average_states, register_average_aggregate, top_n_table_aggregate
from tidepool.session import table_path, work_dir
from tidepool.sinks.delivery import write_requests
from tidepool.sinks.files import read_result, write_result
from tidepool.sources.tables import inline_table, read_table



def _readings(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Distinct readings (one per seq), optionally only those matching
    ``where``; copies are identical, so the condition is applied first."""
    readings = read_table(spark, root, "sensor_readings")
    if where is not None:
        readings = readings.where(where)
    return readings.dropDuplicates(["seq"])


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def _time_bucket(spark: SparkSession, root: str):
    """Buckets of event time of the stored readings (``scan.order_buckets``)."""
    return scan.order_buckets(_raw(spark, root), "timestamp")(F.col("timestamp"))


# ------------------------------------------------------------------ hashes


def sensor_id_hash(spark: SparkSession, root: str, factor: int = 12) -> DataFrame:
    """Each distinct id with its 31-based string hash times ``factor``."""
    ids = read_table(spark, root, "sensor_readings").select("id").distinct()
    return ids.select("id", scaled_hash(F.col("id"), factor).alias("hash_value"))


def register_hash_sql_function(spark: SparkSession, name: str = "hashCode",
                               param: str = "spark.tidepool.hashcode_factor") -> int:
    """Register ``name(s)`` as a SQL function; its factor is read once from
    the job parameters (a session setting, default 12).  A SQL function is
    inlined by the optimizer, so it runs as generated JVM code."""
    factor = int(spark.conf.get(param, "12")) % 4294967296
    f_hi, f_lo = factor // 65536, factor % 65536
    units = ("transform(sequence(0, greatest(length(hex(encode(s, 'UTF-16BE'))) DIV 4 - 1, 0)), "
             "i -> CAST(conv(substring(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT))")
    h = (f"pmod(aggregate(CASE WHEN length(s) = 0 THEN array() ELSE {units} END, CAST(0 AS BIGINT), "
         f"(h, u) -> pmod(h * 31 + u, 4294967296)), 4294967296)")
    scaled = f"pmod({h} * {f_lo} + pmod({h} * {f_hi}, 65536) * 65536, 4294967296)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
        f"CAST(CASE WHEN {scaled} >= 2147483648 THEN {scaled} - 4294967296 ELSE {scaled} END AS INT)"
    )
    return factor


def sensor_view_sql_hash(spark: SparkSession, root: str, factor: int = 31) -> DataFrame:
    """Readings as the view ``sensor`` (renamed fields plus processing time)
    queried in SQL with the registered ``hashCode`` function."""
    spark.conf.set("spark.tidepool.hashcode_factor", str(factor))
    register_hash_sql_function(spark, "hashCode")
    read_table(spark, root, "sensor_readings").select(
        "id", F.col("timestamp").alias("ts"), "temperature", F.current_timestamp().alias("pt")
    ).createOrReplaceTempView("sensor")
    return spark.sql("SELECT id, hashCode(id) AS hash_value FROM sensor")


# ------------------------------------------------------------------ aggregates


def sensor_sql_average(spark: SparkSession, root: str) -> DataFrame:
    """Average temperature per sensor through a view and a registered
    aggregate.  Each task accumulates a partial state per sensor; the named
    aggregate merges the states, so no sensor is gathered in one worker."""
    states = partial_average_states(_readings(spark, root), "id", "temperature")
    states.createOrReplaceTempView("sensor_average_states")
    register_average_aggregate(spark, "avgTemp")
    return spark.sql(
        "SELECT id, avgTemp(acc_sum, acc_count) AS avg_temp FROM sensor_average_states GROUP BY id"
    )


def sensor_top2_temperatures(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` highest temperatures per sensor; equal values may fill
    several places.  ``row_number() <= n`` is planned as a group limit that
    runs before the shuffle, so each task sends at most ``n`` rows per id."""
    w = Window.partitionBy("id").orderBy(F.desc("temperature"), F.asc("seq"))
    return (
        _readings(spark, root)
        .where(F.col("temperature").isNotNull())
        .select("id", "temperature", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
    )


def sensor_top2_table_aggregate(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` highest temperatures per sensor through a table aggregate
    of the caller's own, which keeps at most ``n`` values per sensor and task."""
    return top_n_table_aggregate(_readings(spark, root), "id", "temperature", n)


def sensor_minute_stats(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    """Incrementally reduced statistics per sensor and minute window."""
    r = _readings(spark, root).withColumn("ts", F.timestamp_millis("timestamp"))
    return (
        r.groupBy("id", F.window("ts", size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.sum("temperature").alias("sum_temp"),
            F.max_by("temperature", F.struct("timestamp", "seq")).alias("last_temp"),
        )
        .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "cnt", "min_temp", "max_temp", "sum_temp", "last_temp")
    )


def sensor_hourly_median(spark: SparkSession, root: str) -> DataFrame:
    """All readings of each sensor and hour, in time order, and their median."""
    r = _readings(spark, root, F.col("temperature").isNotNull()).withColumn(
        "ts", F.timestamp_millis("timestamp")
    )
    return (
        r.groupBy("id", F.window("ts", "1 hour").alias("w"))
        .agg(
            F.array_sort(F.collect_list(F.struct("timestamp", "seq", "temperature"))).alias("_r"),
            F.percentile("temperature", 0.5).alias("median"),
        )
        .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                F.transform("_r", lambda x: x["temperature"]).alias("temps"), "median")
    )


# ------------------------------------------------------------------ gate


def gate_readings(readings: DataFrame, commands: DataFrame, bucket: Callable[[Column], Column]) -> DataFrame:
    """Readings that arrive while their sensor's gate is open.

    Each command opens its sensor's gate at ``ts`` and closes it at
    ``ts + duration``; every close acts.  Opens, closes and readings are
    merged in time order (close, open, reading at equal times) and a reading
    passes when the last gate event before it is an open — a running
    "last value" per sensor, computed split into time buckets
    (``bucket`` of epoch microseconds).  Readings never change the gate, so a stream of readings
    can be checked batch by batch against the command table.
    """
    cmds = commands.where(F.col("duration_ms") > 0)
    open_us = F.unix_micros("ts")
    none = [F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("timestamp"),
            F.lit(None).cast("double").alias("temperature")]
    gates = cmds.select("id", open_us.alias("t_us"), F.lit(1).alias("kind"), F.lit(True).alias("flag"), *none) \
        .unionByName(cmds.select("id", (open_us + F.col("duration_ms") * 1000).alias("t_us"), F.lit(0).alias("kind"),
                                 F.lit(False).alias("flag"), *none))
    reads = readings.select(
        "id", (F.col("timestamp") * 1000).alias("t_us"), F.lit(2).alias("kind"),
        F.lit(None).cast("boolean").alias("flag"), "seq", "timestamp", "temperature",
    )
    merged = gates.unionByName(reads).withColumn("_tie", F.coalesce("seq", F.lit(-1)))
    state = scan.running(
        merged, keys=["id"], order=["t_us", "kind", "_tie"], bucket=bucket(F.col("t_us")),
        aggs={"open": ("last", "flag")},
    )
    return state.where((F.col("kind") == 2) & F.col("open")).select("seq", "id", "timestamp", "temperature")


def sensor_switch_gate(spark: SparkSession, root: str) -> DataFrame:
    """Readings that pass their sensor's switch gate (see ``gate_readings``)."""
    bucket = scan.order_buckets(_raw(spark, root), F.col("timestamp") * 1000)
    return gate_readings(_readings(spark, root), read_table(spark, root, "switch_commands"), bucket)


# ------------------------------------------------------------------ event-time windows with lateness


def tag_late_readings(readings: DataFrame, size_ms: int = 5000, disorder_ms: int = 3000,
                      lateness_ms: int = 3000, bucket: Column | None = None) -> DataFrame:
    """Mark each reading late or on time.

    Readings arrive in ``seq`` order; the watermark before a reading is the
    largest timestamp seen so far minus ``disorder_ms``, and a reading whose
    window ended at least ``lateness_ms`` before that watermark is late.
    The running maximum over all readings is computed per seq bucket and
    combined with the bucket prefixes, so no task sees the whole stream.
    """
    if bucket is None:
        bucket = scan.order_buckets(readings, "seq")(F.col("seq"))
    m = scan.running(readings, keys=[], order=["seq"], bucket=bucket,
                     aggs={"_m": ("max", "timestamp")}, exclusive=True)
    start = F.floor(F.col("timestamp") / size_ms) * size_ms
    return m.withColumn("_start", start).withColumn(
        "late", F.coalesce(F.col("_m") - disorder_ms >= F.col("_start") + size_ms + lateness_ms, F.lit(False))
    )


def _window_cols(size_ms: int):
    return [F.timestamp_millis("_start").alias("window_start"),
            F.timestamp_millis(F.col("_start") + size_ms).alias("window_end")]


def sensor_window_count(spark: SparkSession, root: str, size_ms: int = 5000, disorder_ms: int = 3000,
                        lateness_ms: int = 3000) -> DataFrame:
    """Readings per sensor and 5-second window, late readings dropped."""
    tagged = tag_late_readings(_readings(spark, root), size_ms, disorder_ms, lateness_ms,
                               scan.order_buckets(_raw(spark, root), "seq")(F.col("seq")))
    return (
        tagged.where(~F.col("late"))
        .groupBy("id", "_start")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("id", *_window_cols(size_ms), "cnt")
    )


def late_rows_side_output(spark: SparkSession, root: str, size_ms: int = 5000, disorder_ms: int = 3000,
                          lateness_ms: int = 3000) -> DataFrame:
    """The readings the windowed count drops, written as their own output
    next to the counts in one pass over the tagged readings."""
    out = work_dir(spark, "late_rows_side_output")
    tagged = tag_late_readings(_readings(spark, root), size_ms, disorder_ms, lateness_ms,
                               scan.order_buckets(_raw(spark, root), "seq")(F.col("seq")))
    status = F.when(F.col("late"), "late").otherwise("counted").alias("status")
    tagged = tagged.select("seq", "id", "timestamp", "temperature", "_start", status)
    write_result(tagged, f"{out}/tagged", partition_by=["status"])
    tagged_back = read_result(spark, f"{out}/tagged", tagged.schema)
    counts = tagged_back.where(F.col("status") == "counted").groupBy("id", "_start").agg(F.count(F.lit(1)).alias("cnt")) \
        .select("id", *_window_cols(size_ms), "cnt")
    write_result(counts, f"{out}/counts")
    return tagged_back.where(F.col("status") == "late").select(
        "seq", "id", "timestamp", "temperature", F.timestamp_millis("_start").alias("window_start")
    )


# ------------------------------------------------------------------ OVER frames


def _frame_out(df: DataFrame) -> DataFrame:
    return df.select("seq", "id", "timestamp", "sum_temp", "min_temp")


def over_unbounded_range(spark: SparkSession, root: str) -> DataFrame:
    """Sum and minimum from the first reading up to each reading's time, ties included."""
    r = _readings(spark, root)
    return _frame_out(scan.running(r, ["id"], ["timestamp"], _time_bucket(spark, root),
                                   {"sum_temp": ("sum", "temperature"), "min_temp": ("min", "temperature")},
                                   frame="range"))


def over_unbounded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sum and minimum over all earlier readings and itself in (time, seq) order."""
    r = _readings(spark, root)
    return _frame_out(scan.running(r, ["id"], ["timestamp", "seq"], _time_bucket(spark, root),
                                   {"sum_temp": ("sum", "temperature"), "min_temp": ("min", "temperature")}))


def over_bounded_range(spark: SparkSession, root: str, span: int = 60_000) -> DataFrame:
    """Sum and minimum over the preceding ``span`` ms of event time, both
    ends included.  Rows are bucketed by event time (buckets sized to the
    table, never narrower than ``span``) and copied into the next bucket
    when they fall within ``span`` of it, so each bucket is one independent
    window partition."""
    readings = _readings(spark, root)
    width = scan.bucket_width(_raw(spark, root), "timestamp", minimum=span)
    r = scan.with_time_halo(readings, F.col("timestamp"), width, span)
    w = Window.partitionBy("id", "_block").orderBy("timestamp").rangeBetween(-span, 0)
    return _frame_out(
        r.withColumn("sum_temp", F.sum("temperature").over(w))
        .withColumn("min_temp", F.min("temperature").over(w))
        .where(~F.col("_halo"))
    )


def over_bounded_rows(spark: SparkSession, root: str, k: int = 10, block: int = 4096) -> DataFrame:
    """Sum and minimum over each reading and the ``k`` readings before it in
    (time, seq) order, computed in blocks of row numbers with a halo."""
    readings = _readings(spark, root)
    r = scan.row_numbers(readings, ["id"], ["timestamp", "seq"], _time_bucket(spark, root))
    h = scan.with_row_halo(r, ["id"], "rn", block, before=k)
    w = Window.partitionBy("id", "_block").orderBy("rn").rowsBetween(-k, 0)
    return _frame_out(
        h.withColumn("sum_temp", F.sum("temperature").over(w))
        .withColumn("min_temp", F.min("temperature").over(w))
        .where(~F.col("_halo"))
    )


# ------------------------------------------------------------------ count windows and changelog


def sensor_count_windows(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Consecutive blocks of ``size`` readings per sensor in (time, seq)
    order; only full blocks give a row."""
    readings = _readings(spark, root)
    r = scan.row_numbers(readings, ["id"], ["timestamp", "seq"], _time_bucket(spark, root))
    return (
        r.withColumn("block", F.floor((F.col("rn") - 1) / size) + 1)
        .groupBy("id", "block")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("seq", "rn").alias("first_seq"),
            F.max_by("seq", "rn").alias("last_seq"),
            F.sum("temperature").alias("sum_temp"),
        )
        .where(F.col("_n") == size)
        .select("id", F.col("block").cast("bigint").alias("block"), "first_seq", "last_seq", "sum_temp")
    )


def sensor_average_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The running average per sensor as a retract changelog.

    After each reading (in seq order) the average of the sensor's non-null
    temperatures is compared with the one before it; a change emits a
    retraction of the old row and an addition of the new one.  The running
    sums come from the bucketed scan; the message numbers from a second
    scan over the per-reading message counts.
    """
    r = _readings(spark, root).withColumn("_has", F.col("temperature").isNotNull().cast("bigint")) \
        .withColumn("_one", F.lit(1))
    bucket = scan.order_buckets(_raw(spark, root), "seq")(F.col("seq"))
    s = scan.running(r, ["id"], ["seq"], bucket,
                     {"_sum": ("sum", "temperature"), "_cnt": ("sum", "_has"), "_rn": ("count", "_one")})
    avg = F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt"))
    s = s.withColumn("_avg", avg).withColumn("_bk", bucket)
    # The previous average is the previous row's own, which may be in an earlier bucket.
    in_bucket, over_buckets = Window.partitionBy("id", "_bk").orderBy("seq"), Window.partitionBy("id").orderBy("_bk")
    ends = s.groupBy("id", "_bk").agg(F.max_by("_avg", "seq").alias("_end"))
    ends = ends.select("id", "_bk", F.lag("_end").over(over_buckets).alias("_before"))
    s = s.withColumn("_at", F.row_number().over(in_bucket)).withColumn("_lag", F.lag("_avg").over(in_bucket))
    s = s.join(ends, ["id", "_bk"]).withColumn("_prev", F.when(F.col("_at") == 1, F.col("_before")).otherwise(F.col("_lag")))
    s = s.withColumn(
        "_msgs",
        F.when(F.col("_rn") == 1, 1).when(~F.col("_avg").eqNullSafe(F.col("_prev")), 2).otherwise(0).cast("bigint"),
    ).where(F.col("_msgs") > 0)
    numbered = scan.running(s, ["id"], ["seq"], bucket, {"_upto": ("sum", "_msgs")})
    before = F.col("_upto") - F.col("_msgs")
    first = F.array(F.struct((before + 1).alias("change_no"), F.lit(True).alias("is_add"), F.col("_avg").alias("avg_temp")))
    change = F.array(
        F.struct((before + 1).alias("change_no"), F.lit(False).alias("is_add"), F.col("_prev").alias("avg_temp")),
        F.struct((before + 2).alias("change_no"), F.lit(True).alias("is_add"), F.col("_avg").alias("avg_temp")),
    )
    return numbered.select("id", F.explode(F.when(F.col("_msgs") == 1, first).otherwise(change)).alias("m")).select(
        "id", F.col("m.change_no").cast("bigint").alias("change_no"), "m.is_add", "m.avg_temp"
    )


def sensor_top2_changelog(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Every change in each sensor's ``n`` highest temperatures as a retract changelog.

    Readings count in seq order.  Added rows minus withdrawn ones leave the
    sensor's highest temperatures.
    """
    bucket = scan.order_buckets(_raw(spark, root), "seq")(F.col("seq"))
    changes = top_changes(_readings(spark, root), "id", "temperature", "seq", bucket, n)
    return changes.select("seq", F.col("key").alias("id"), "rank", "is_add", F.col("value").alias("temperature"))


def sensor_spikes(spark: SparkSession, root: str, before: int = 20, limit: float = 20.0) -> DataFrame:
    """Readings more than ``limit`` degrees off the median of the sensor's ``before`` readings just before them.

    Earlier spikes stay among those readings.  A reading with fewer before it
    isn't judged; one without a temperature is ignored.
    """
    readings = _readings(spark, root, F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    judged = over_rows_before(
        readings.select("seq", "id", "timestamp", F.col("temperature").cast("double").alias("temperature")),
        ["id"], ["timestamp", "seq"], _time_bucket(spark, root), "temperature", before, RunningMedian, "typical",
    )
    return judged.where(F.abs(F.col("temperature") - F.col("typical")) > limit).select("seq", "id", "temperature", "typical")


def inline_control_table(spark: SparkSession, root: str, rows: list[tuple] | None = None) -> DataFrame:
    """A control table of ``(id, duration_ms)`` pairs: the caller's literal
    rows, or the stored switch commands if none are given."""
    if rows is not None:
        return inline_table(spark, rows, "id string, duration_ms bigint")
    return spark.read.parquet(table_path(root, "switch_commands")).select("id", F.col("duration_ms").cast("bigint"))


# ------------------------------------------------------------------ writers


def _reading_text(r: DataFrame) -> DataFrame:
    return r.withColumn(
        "_text",
        F.concat(F.lit("SensorReading("), F.coalesce("id", F.lit("null")), F.lit(","),
                 F.coalesce(F.col("timestamp").cast("string"), F.lit("null")), F.lit(","),
                 F.coalesce(double_text(F.col("temperature")), F.lit("null")), F.lit(")")),
    )


def append_sensor_documents(spark: SparkSession, root: str, index: str = "sensor") -> DataFrame:
    """Every reading (replays included) appended to ``index`` as a new
    document ``{"data": text}`` without an id."""
    r = _reading_text(read_table(spark, root, "sensor_readings"))
    docs = r.select("seq", F.lit(index).alias("index"), F.to_json(F.struct(F.col("_text").alias("data"))).alias("doc"))
    out = work_dir(spark, "append_sensor_documents")
    write_requests(docs.withColumn("op", F.lit("index")), f"{out}/store", group_cols=[], order_cols=[])
    return spark.read.schema("seq long, index string, doc string, op string").json(f"{out}/store").drop("op")


def sensor_values_to_topic(spark: SparkSession, root: str, topic: str = "sensor") -> DataFrame:
    """Two reading streams (``sensor_1`` and the rest) united and published
    as text messages: the temperature in shortest form, no key."""
    all_r = read_table(spark, root, "sensor_readings")
    hot = all_r.where(F.col("id") == "sensor_1")
    rest = all_r.where(~F.col("id").eqNullSafe(F.lit("sensor_1")))
    msgs = hot.unionByName(rest).select(
        "seq", F.lit(None).cast("string").alias("key"), double_text(F.col("temperature")).alias("value"),
        F.lit(topic).alias("topic"),
    )
    out = work_dir(spark, "sensor_values_to_topic")
    write_result(msgs, f"{out}/topic", partition_by=["topic"])
    return read_result(spark, f"{out}/topic", msgs.schema).select("seq", "value")


def latest_sensor_value_hash(spark: SparkSession, root: str, hash_name: str = "sensor") -> DataFrame:
    """The final state of the hash after writing every non-null temperature
    in seq order: the last write per field wins.

    A hash field keeps only its last write, so the writes are first reduced
    to the newest per field (a map-side combined aggregate, which the hot
    sensor cannot skew) and only those ``HSET`` requests are sent."""
    r = read_table(spark, root, "sensor_readings").where(F.col("temperature").isNotNull())
    writes = r.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"),
                      double_text(F.col("temperature")).alias("value"), "seq")
    final = writes.groupBy("hash", "field").agg(F.max_by("value", "seq").alias("value"))
    out = work_dir(spark, "latest_sensor_value_hash")
    write_requests(final, f"{out}/store", group_cols=[], order_cols=[])
    return spark.read.schema("hash string, field string, value string").json(f"{out}/store")


# Result SQL for DuckDB over the same tables; the tests compare each job with it.

_DISTINCT_READINGS = "(SELECT DISTINCT * FROM sensor_readings)"

SENSOR_SQL_AVERAGE_SQL = f"SELECT id, AVG(temperature) AS avg_temp FROM {_DISTINCT_READINGS} r GROUP BY id"

SENSOR_TOP2_TEMPERATURES_SQL = f"""
SELECT id, temperature, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rank
  FROM {_DISTINCT_READINGS} r WHERE temperature IS NOT NULL) t
WHERE rank <= 2
"""

SENSOR_TOP2_TABLE_AGGREGATE_SQL = SENSOR_TOP2_TEMPERATURES_SQL

SENSOR_MINUTE_STATS_SQL = f"""
SELECT id, make_timestamp(CAST(floor(timestamp / 60000) * 60000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(timestamp / 60000) * 60000000 + 60000000 AS BIGINT)) AS window_end,
       COUNT(*) AS cnt, MIN(temperature) AS min_temp, MAX(temperature) AS max_temp,
       SUM(temperature) AS sum_temp, arg_max_null(temperature, (timestamp, seq)) AS last_temp
FROM {_DISTINCT_READINGS} r GROUP BY id, floor(timestamp / 60000)
"""

SENSOR_WINDOW_COUNT_SQL = f"""
WITH r AS (
  SELECT *, MAX(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         CAST(floor(timestamp / 5000) * 5000 AS BIGINT) AS s
  FROM {_DISTINCT_READINGS} d
)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       COUNT(*) AS cnt
FROM r WHERE m IS NULL OR m - 3000 < s + 5000 + 3000
GROUP BY id, s
"""

LATE_ROWS_SIDE_OUTPUT_SQL = f"""
WITH r AS (
  SELECT *, MAX(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         CAST(floor(timestamp / 5000) * 5000 AS BIGINT) AS s
  FROM {_DISTINCT_READINGS} d
)
SELECT seq, id, timestamp, temperature, make_timestamp(s * 1000) AS window_start
FROM r WHERE m - 3000 >= s + 5000 + 3000
"""

OVER_UNBOUNDED_RANGE_SQL = f"""
SELECT seq, id, timestamp,
       SUM(temperature) OVER (PARTITION BY id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_temp,
       MIN(temperature) OVER (PARTITION BY id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temp
FROM {_DISTINCT_READINGS} r
"""

OVER_UNBOUNDED_ROWS_SQL = f"""
SELECT seq, id, timestamp,
       SUM(temperature) OVER (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_temp,
       MIN(temperature) OVER (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temp
FROM {_DISTINCT_READINGS} r
"""

OVER_BOUNDED_RANGE_SQL = f"""
SELECT seq, id, timestamp,
       SUM(temperature) OVER (PARTITION BY id ORDER BY timestamp RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW) AS sum_temp,
       MIN(temperature) OVER (PARTITION BY id ORDER BY timestamp RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW) AS min_temp
FROM {_DISTINCT_READINGS} r
"""

OVER_BOUNDED_ROWS_SQL = f"""
SELECT seq, id, timestamp,
       SUM(temperature) OVER (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS sum_temp,
       MIN(temperature) OVER (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS min_temp
FROM {_DISTINCT_READINGS} r
"""

SENSOR_COUNT_WINDOWS_SQL = f"""
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp, seq) AS rn FROM {_DISTINCT_READINGS} r
)
SELECT id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS block, arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
       SUM(temperature) AS sum_temp
FROM n GROUP BY id, (rn - 1) // 5 HAVING COUNT(*) = 5
"""

SENSOR_SWITCH_GATE_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_READINGS} d),
c AS (SELECT id, epoch_us(ts) AS t, duration_ms FROM switch_commands WHERE duration_ms > 0),
e AS (
  SELECT id, t AS t_us, 1 AS kind, TRUE AS flag, NULL::BIGINT AS seq FROM c
  UNION ALL SELECT id, t + duration_ms * 1000, 0, FALSE, NULL FROM c
  UNION ALL SELECT id, timestamp * 1000, 2, NULL, seq FROM r
), s AS (
  SELECT *, last_value(flag IGNORE NULLS) OVER (PARTITION BY id ORDER BY t_us, kind, COALESCE(seq, -1)
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
  FROM e
)
SELECT r.seq, r.id, r.timestamp, r.temperature FROM s JOIN r USING (seq) WHERE s.kind = 2 AND s.open
"""

SENSOR_AVERAGE_CHANGELOG_SQL = f"""
WITH a AS (
  SELECT id, seq, row_number() OVER w AS rn,
         SUM(temperature) OVER w / NULLIF(COUNT(temperature) OVER w, 0) AS avg
  FROM {_DISTINCT_READINGS} r
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), b AS (
  SELECT *, lag(avg) OVER (PARTITION BY id ORDER BY seq) AS prev FROM a
), m AS (
  SELECT *, CASE WHEN rn = 1 THEN 1 WHEN avg IS DISTINCT FROM prev THEN 2 ELSE 0 END AS msgs FROM b
), n AS (
  SELECT *, SUM(msgs) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - msgs AS before
  FROM m WHERE msgs > 0
)
SELECT id, CAST(before + 1 AS BIGINT) AS change_no, TRUE AS is_add, avg AS avg_temp FROM n WHERE msgs = 1
UNION ALL SELECT id, CAST(before + 1 AS BIGINT), FALSE, prev FROM n WHERE msgs = 2
UNION ALL SELECT id, CAST(before + 2 AS BIGINT), TRUE, avg FROM n WHERE msgs = 2
"""

SENSOR_HOURLY_MEDIAN_SQL = f"""
SELECT id, make_timestamp(CAST(floor(timestamp / 3600000) * 3600000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(timestamp / 3600000) * 3600000000 + 3600000000 AS BIGINT)) AS window_end,
       list(temperature ORDER BY timestamp, seq) AS temps, median(temperature) AS median
FROM {_DISTINCT_READINGS} r WHERE temperature IS NOT NULL GROUP BY id, floor(timestamp / 3600000)
"""

SENSOR_VALUES_TO_TOPIC_SQL = """
SELECT seq, CAST(temperature AS VARCHAR) AS value FROM sensor_readings
"""

LATEST_SENSOR_VALUE_HASH_SQL = """
SELECT 'sensor' AS hash, id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id
"""

APPEND_SENSOR_DOCUMENTS_SQL = """
SELECT seq, 'sensor' AS index,
       to_json({'data': 'SensorReading(' || id || ',' || CAST(timestamp AS VARCHAR) || ',' ||
                COALESCE(CAST(temperature AS VARCHAR), 'null') || ')'}) AS doc
FROM sensor_readings
"""

INLINE_CONTROL_TABLE_SQL = "SELECT id, CAST(duration_ms AS BIGINT) AS duration_ms FROM switch_commands"

SENSOR_TOP2_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT seq, id, temperature AS t FROM sensor_readings WHERE temperature IS NOT NULL),
a AS (SELECT *, MAX(t) OVER w AS old1 FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
b AS (SELECT *, CASE WHEN old1 IS NOT NULL THEN LEAST(t, old1) END AS second FROM a),
c AS (SELECT *, MAX(second) OVER w AS old2 FROM b WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (SELECT seq, id, 1 AS rank, old1 AS old, GREATEST(t, old1) AS new FROM c
      UNION ALL SELECT seq, id, 2, old2, GREATEST(second, old2) FROM c)
SELECT seq, id, rank, TRUE AS is_add, new AS temperature FROM s WHERE new IS DISTINCT FROM old
UNION ALL SELECT seq, id, rank, FALSE, old FROM s WHERE new IS DISTINCT FROM old AND old IS NOT NULL
"""

SENSOR_SPIKES_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_READINGS} r WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
m AS (SELECT *, MEDIAN(temperature) OVER w AS typical, COUNT(*) OVER w AS n FROM r
      WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT seq, id, temperature, typical FROM m WHERE n = 20 AND ABS(temperature - typical) > 20
"""
