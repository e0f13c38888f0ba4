"""Tenant alarm topic jobs: decode, derive keys, encode, stamp, upsert into
daily document indices, bulk delivery, summaries and the resumable ingest.

The topic is read as records with a message broker's layout
(``partition, offset, timestamp, key, value``); a record repeated with the
same ``(partition, offset)`` is a replay.  A document is identified by its
daily index (``kafka-to-es`` plus the UTC day of ``dateTime``) and the
tenant id as text (``null`` when missing).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.messages import decode_messages, encode_document
from tidepool.operators import scan
from tidepool.operators.documents import fold_json_updates
from tidepool.session import work_dir
from tidepool.sinks.delivery import LogOnly, deliver
from tidepool.sinks.files import read_result, write_result
from tidepool.sources.tables import read_table

INDEX_PREFIX = "kafka-to-es"
HOUR_US = 3_600_000_000


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tenant_topic")


def decoded(spark: SparkSession, root: str, strict: bool = False, distinct: bool = False) -> DataFrame:
    topic = _topic(spark, root)
    if distinct:
        topic = topic.dropDuplicates(["partition", "offset"])
    return decode_messages(topic, strict=strict)


def decode_tenant_messages(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every record decoded into a typed message, or kept aside with null
    message columns and ``ok = false``.  Written once, partitioned by
    ``ok``, so the quarantine is a folder of its own."""
    out = work_dir(spark, "decode_tenant_messages")
    d = decoded(spark, root, strict).withColumn("status", F.when(F.col("ok"), "ok").otherwise("quarantine"))
    write_result(d.drop("timestamp"), out, partition_by=["status"])
    return read_result(spark, out, d.drop("timestamp").schema).select(
        F.col("partition").cast("int").alias("partition"), "offset", "tenant_id", "tenant_name", "dp_name",
        "dp_address", "date_time", "error_data", "ok",
    )


def _day_text(millis: Column) -> Column:
    return F.date_format(F.timestamp_millis(millis), "yyyy-MM-dd")


def derive_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Day text, second text and milliseconds since midnight (UTC) of each
    message's epoch-millisecond time."""
    d = decoded(spark, root).where(F.col("ok") & F.col("date_time").isNotNull())
    return d.select(
        "partition", "offset", "date_time",
        _day_text(F.col("date_time")).alias("day"),
        F.date_format(F.timestamp_millis("date_time"), "yyyy-MM-dd HH:mm:ss").alias("second_text"),
        F.pmod(F.col("date_time"), F.lit(86_400_000)).alias("ms_of_day"),
    )


def encode_tenant_documents(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages as JSON documents that keep every key, nulls included."""
    d = decoded(spark, root).where(F.col("ok"))
    return d.select(
        "partition", "offset",
        encode_document(F.col("tenant_id"), F.col("tenant_name"), F.col("dp_name"), F.col("dp_address"),
                        F.col("date_time"), F.col("error_data")).alias("doc"),
    )


def stamp(clock: Column | None = None) -> Column:
    """``tenantName`` followed by the clock (default: processing time) as
    ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    clock = clock if clock is not None else F.current_timestamp()
    return F.concat(F.lit("tenantName"), F.date_format(clock, "yyyy-MM-dd HH:mm:ss"))


def stamp_tenant_name(spark: SparkSession, root: str, clock: Column | None = None) -> DataFrame:
    """Valid messages with the tenant name overwritten by the stamp."""
    d = decoded(spark, root).where(F.col("ok"))
    return d.select("partition", "offset", "tenant_id", stamp(clock).alias("tenant_name"), "date_time")


def upsert_requests(messages: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Decoded, valid messages with ``dateTime`` → upsert requests keyed by
    ``(index_name, doc_id)``."""
    return messages.where(F.col("ok") & F.col("date_time").isNotNull()).select(
        F.concat(F.lit(prefix), _day_text(F.col("date_time"))).alias("index_name"),
        F.coalesce(F.col("tenant_id").cast("string"), F.lit("null")).alias("doc_id"),
        "partition", "offset", "timestamp", "tenant_id", "tenant_name", "dp_name", "dp_address", "date_time",
        "error_data",
    )


def apply_upserts(requests: DataFrame) -> DataFrame:
    """The documents that result from applying every request in
    ``(timestamp, partition, offset)`` order: the newest request's fields,
    with ``errorData`` objects merged recursively."""
    keys = ["index_name", "doc_id"]
    order = F.struct("timestamp", "partition", "offset")
    latest = requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.max_by(F.struct("tenant_id", "tenant_name", "dp_name", "dp_address", "date_time"), order).alias("_l"),
    )
    errors = fold_json_updates(requests, keys, ["timestamp", "partition", "offset"], "error_data",
                               F.floor(F.unix_micros("timestamp") / HOUR_US))
    return latest.join(errors, keys).select(
        *keys, "requests", "_l.tenant_id", "_l.tenant_name", "_l.dp_name", "_l.dp_address", "_l.date_time",
        F.col("error_json").alias("error_data"),
    )


def upsert_daily_index(spark: SparkSession, root: str) -> DataFrame:
    """Document state per daily index and tenant after all requests."""
    docs = apply_upserts(upsert_requests(decoded(spark, root, distinct=True)))
    return docs.select("index_name", "doc_id", "requests", "tenant_name", "dp_name", "dp_address", "date_time",
                       "error_data")


def bulk_document_requests(spark: SparkSession, root: str, make_transport: Callable[[], Any] = LogOnly) -> DataFrame:
    """Deliver every upsert request, one writer per document, in order,
    in bulks of 1000 or every 5 seconds, with retries; returns the delivery
    log, one row per request, with each request's position within its
    document.  ``make_transport`` connects to a live store."""
    reqs = upsert_requests(decoded(spark, root, distinct=True))
    micros = F.unix_micros("timestamp")
    numbered = scan.row_numbers(reqs, ["index_name", "doc_id"], ["timestamp", "partition", "offset"],
                                scan.order_buckets(_topic(spark, root), micros)(micros), name="pos")
    log = numbered.select("index_name", "doc_id", "partition", "offset", "pos",
                          F.to_json(F.struct("tenant_id", "tenant_name", "dp_name", "dp_address", "date_time",
                                             "error_data"), {"ignoreNullFields": "false"}).alias("doc"))
    out = work_dir(spark, "bulk_document_requests")
    deliver(log, f"{out}/log", ["index_name", "doc_id"], ["pos"], make_transport, flush_interval_s=5.0, max_retries=5, backoff_s=1.0)
    delivered = spark.read.schema(
        "index_name string, doc_id string, partition int, offset long, pos long, doc string"
    ).json(f"{out}/log")
    return delivered.dropDuplicates(["partition", "offset"]).select("index_name", "doc_id", "partition", "offset", "pos")


def tenant_alarm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, devices, error messages and error-code counts per tenant and day."""
    d = decoded(spark, root, distinct=True).where(F.col("ok") & F.col("date_time").isNotNull())
    v = F.try_parse_json("error_data")
    code = F.variant_get(v, "$.code", "variant")
    is_int = F.coalesce(F.schema_of_variant(code).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))
    rows = d.select(
        F.to_date(F.timestamp_millis("date_time")).alias("day"), "tenant_id", "dp_name",
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_obj"),
        F.when(is_int, F.variant_get(v, "$.code", "bigint")).alias("_code"),
    )
    by_code = rows.groupBy("day", "tenant_id", "_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_obj"), F.lit(1))).alias("_errors"),
    )
    devices = rows.groupBy("day", "tenant_id").agg(F.countDistinct("dp_name").alias("devices"))
    per_day = by_code.groupBy("day", "tenant_id").agg(
        F.sum("_n").alias("messages"),
        F.sum("_errors").alias("errors"),
        F.map_from_entries(F.filter(F.collect_list(F.struct("_code", "_n")), lambda x: x["_code"].isNotNull())).alias(
            "codes"),
    )
    cond = F.col("a.day").eqNullSafe(F.col("b.day")) & F.col("a.tenant_id").eqNullSafe(F.col("b.tenant_id"))
    return per_day.alias("a").join(devices.alias("b"), cond).select(
        "a.day", "a.tenant_id", F.col("a.messages").cast("bigint").alias("messages"), "b.devices",
        F.col("a.errors").cast("bigint").alias("errors"), "a.codes",
    )


# Result SQL for DuckDB over the same tables; the tests compare each job with it.

DECODED_SQL = """
WITH t AS (SELECT partition, "offset", "timestamp", try(decode(value)) AS s FROM tenant_topic),
j AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM t)
SELECT partition, "offset", "timestamp",
  CASE WHEN json_type(js, '$.tenantId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(js, '$.tenantId') AS BIGINT)
       WHEN json_type(js, '$.tenantId') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.tenantId'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(js, '$.tenantId') AS BIGINT) END AS tenant_id,
  json_extract_string(js, '$.tenantName') AS tenant_name,
  json_extract_string(js, '$.dpName') AS dp_name,
  json_extract_string(js, '$.dpAddress') AS dp_address,
  CASE WHEN json_type(js, '$.dateTime') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(js, '$.dateTime') AS BIGINT)
       WHEN json_type(js, '$.dateTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.dateTime'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(js, '$.dateTime') AS BIGINT) END AS date_time,
  CASE WHEN json_type(js, '$.errorData') <> 'NULL' THEN CAST(json_extract(js, '$.errorData') AS VARCHAR) END AS error_data,
  js IS NOT NULL AS ok
FROM j
"""

DECODE_TENANT_MESSAGES_SQL = f"""
SELECT partition, "offset", tenant_id, tenant_name, dp_name, dp_address, date_time, error_data, ok
FROM ({DECODED_SQL})
"""

DERIVE_TIME_KEYS_SQL = f"""
SELECT partition, "offset", date_time,
       strftime(make_timestamp(date_time * 1000), '%Y-%m-%d') AS day,
       strftime(make_timestamp(date_time * 1000), '%Y-%m-%d %H:%M:%S') AS second_text,
       CAST(((date_time % 86400000) + 86400000) % 86400000 AS BIGINT) AS ms_of_day
FROM ({DECODED_SQL}) WHERE ok AND date_time IS NOT NULL
"""

TENANT_ALARM_SUMMARY_SQL = f"""
WITH d AS (
  SELECT *, CAST(make_timestamp(date_time * 1000) AS DATE) AS day,
         json_type(error_data) = 'OBJECT' AS obj,
         CASE WHEN json_type(error_data, '$.code') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(error_data, '$.code') AS BIGINT) END AS code
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM ({DECODED_SQL})) x
  WHERE ok AND date_time IS NOT NULL
), c AS (
  SELECT day, tenant_id, code, COUNT(*) AS n FROM d WHERE code IS NOT NULL GROUP BY ALL
)
SELECT d.day, d.tenant_id, COUNT(*) AS messages, COUNT(DISTINCT dp_name) AS devices,
       COUNT(*) FILTER (WHERE obj) AS errors,
       COALESCE((SELECT MAP(list(c.code ORDER BY c.code), list(c.n ORDER BY c.code)) FROM c
                 WHERE c.day = d.day AND c.tenant_id IS NOT DISTINCT FROM d.tenant_id), MAP()) AS codes
FROM d GROUP BY d.day, d.tenant_id
"""

BULK_DOCUMENT_REQUESTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (partition, "offset") * FROM ({DECODED_SQL}) x)
SELECT 'kafka-to-es' || strftime(make_timestamp(date_time * 1000), '%Y-%m-%d') AS index_name,
       COALESCE(CAST(tenant_id AS VARCHAR), 'null') AS doc_id, partition, "offset",
       row_number() OVER (PARTITION BY 'kafka-to-es' || strftime(make_timestamp(date_time * 1000), '%Y-%m-%d'),
                          COALESCE(CAST(tenant_id AS VARCHAR), 'null') ORDER BY "timestamp", partition, "offset") AS pos
FROM d WHERE ok AND date_time IS NOT NULL
"""

ENCODE_TENANT_DOCUMENTS_SQL = f"""
SELECT partition, "offset",
       CAST(json_object('tenantId', tenant_id, 'tenantName', tenant_name, 'dpName', dp_name, 'dpAddress', dp_address,
                        'dateTime', date_time, 'errorData', json(error_data)) AS VARCHAR) AS doc
FROM ({DECODED_SQL}) WHERE ok
"""
