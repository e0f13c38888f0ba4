"""Access-log jobs: parsing, running totals, layout and rendering.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, plus its own parameters.  Jobs that must leave files behind write
them under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidepool.operators import scan
from tidepool.operators.layout import cache_reuse, key_by, place_by, rebalance, with_partition_id
from tidepool.operators.records import (
    explode_fields,
    lines_as_maps,
    nest_with_key,
    parse_access_lines,
    render_record,
)
from tidepool.session import work_dir
from tidepool.sinks.tables import KeyedTable
from tidepool.sinks.files import batch_folder_sink, deliver_batches, read_result, write_result
from tidepool.sources.ranges import range_predicates, scan_in_ranges
from tidepool.sources.tables import read_sequence, read_table, stream_table


def _parsed_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return parse_access_lines(read_table(spark, root, "access_lines"), "line", strict=strict)


def _written_parse(spark: SparkSession, root: str, name: str, strict: bool = False) -> tuple[DataFrame, str]:
    """Parse the lines once and write valid rows and the quarantine in one
    pass, partitioned by status; later stages read the written table, which
    also cuts the lineage."""
    out = work_dir(spark, name)
    parsed = _parsed_lines(spark, root, strict).withColumn(
        "status", F.when(F.col("error").isNull(), "ok").otherwise("quarantine")
    )
    write_result(parsed, f"{out}/parsed", partition_by=["status"])
    return read_result(spark, f"{out}/parsed", parsed.schema), out


def _split_parse(spark: SparkSession, root: str, name: str, strict: bool = False) -> tuple[DataFrame, DataFrame, str]:
    """The written records, the lines set aside, and their folder."""
    table, out = _written_parse(spark, root, name, strict)
    ok = table.where(F.col("status") == "ok").drop("status", "error")
    bad = table.where(F.col("status") == "quarantine").select("seq", "error")
    return ok, bad, out


def parse_access_log(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every access line as a typed record or a quarantined line with its
    reason.  Lenient by default; ``strict`` fails on the first bad line."""
    table, _ = _written_parse(spark, root, "parse_access_log", strict)
    return table.select(
        "seq", "date", "host", F.col("port").cast("int").alias("port"), "error"
    )


def access_log_as_map(spark: SparkSession, root: str) -> DataFrame:
    """Each line with three or more fields as a text dictionary."""
    return lines_as_maps(read_table(spark, root, "access_lines"))


def split_access_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each line flattened into its comma-separated fields."""
    return explode_fields(read_table(spark, root, "access_lines"))


def access_log_running_total(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Per host, the running total of the measure in line order, keeping
    the host's first date.  Bad lines go to a quarantine folder; totals are
    written as result files."""
    ok, _bad, out = _split_parse(spark, root, "access_log_running_total", strict)
    totals = scan.running(
        ok,
        keys=["host"],
        order=["seq"],
        bucket=scan.order_buckets(ok, "seq")(F.col("seq")),
        aggs={"port_total": ("sum", "port"), "first_date": ("first", "date")},
    ).select("seq", F.col("first_date").alias("date"), "host", F.col("port_total").cast("bigint").alias("port_total"))
    write_result(totals, f"{out}/totals")
    return read_result(spark, f"{out}/totals", totals.schema)


def access_log_port_filter(spark: SparkSession, root: str, threshold: int = 3000) -> DataFrame:
    """Valid records whose measure is at least ``threshold``, written as
    result files; bad lines go to the quarantine."""
    ok, _bad, out = _split_parse(spark, root, "access_log_port_filter")
    kept = ok.where(F.col("port") >= threshold).select("seq", "date", "host", "port")
    write_result(kept, f"{out}/kept")
    return read_result(spark, f"{out}/kept", kept.schema)


def rich_map_task_setup(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Parse lines with a per-task mapper that opens a resource before its
    first row and closes it after the last row or on failure."""
    from tidepool.operators.udfs import parse_with_task_resource

    return parse_with_task_resource(read_table(spark, root, "access_lines"), strict=strict)


def _access_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def above_host_average(spark: SparkSession, root: str) -> DataFrame:
    """Log rows whose measure exceeds their host's average.

    These rows feed both the averages and the comparison, so they are
    kept after the first use instead of being read twice."""
    log = _access_log(spark, root).where(F.col("host").isNotNull() & F.col("port").isNotNull())
    kept = cache_reuse(log.select("id", "host", "port"))
    averages = kept.groupBy("host").agg(F.avg("port").alias("mean_port"))
    return kept.join(averages, "host").where(F.col("port") > F.col("mean_port")).select("id", "host", "port", "mean_port")


def rolling_port_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per host (null is one host), the running sum of the measure in id
    order, null measures counted as 0, as a 64-bit total."""
    log = _access_log(spark, root).select("id", "host", F.coalesce("port", F.lit(0)).cast("bigint").alias("port"))
    bucket = scan.order_buckets(log, "id")(F.col("id"))
    return scan.running(
        log, keys=["host"], order=["id"], bucket=bucket, aggs={"port_total": ("sum", "port")}
    ).select("id", "host", "port_total")


def jdbc_access_log_scan(spark: SparkSession, root: str, ranges: int = 4) -> DataFrame:
    """The relational access log read in ``ranges`` id ranges that cover
    every row once; a null measure becomes 0, as a JDBC ``getInt`` gives."""
    log = _access_log(spark, root)
    bounds = log.agg(F.min("id"), F.max("id")).collect()[0]
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    return scan_in_ranges(log, "id", lo, hi, ranges).select(
        "id", "date", "host", F.coalesce("port", F.lit(0)).cast("int").alias("port")
    )


def key_by_host(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Hash-partition records by host into ``n`` partitions and report the
    partition holding each row."""
    return with_partition_id(key_by(_access_log(spark, root).select("id", "host"), ["host"], n))


def route_hosts_to_partitions(spark: SparkSession, root: str, first: str = "www.shop.example",
                              second: str = "api.shop.example", n: int = 4) -> DataFrame:
    """Place rows by a fixed rule: ``first`` host in partition 0, ``second``
    in 1, everything else (null included) in 3."""
    if n < 4:
        raise ValueError("the host rule needs at least 4 partitions")
    target = F.when(F.col("host") == first, 0).when(F.col("host") == second, 1).otherwise(3)
    return with_partition_id(place_by(_access_log(spark, root).select("id", "host"), target, n))


def rebalance_partitions(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """Spread the (skewed) event table round-robin over ``n`` partitions."""
    return with_partition_id(rebalance(read_table(spark, root, "behaviour_events").select("event_id"), n))


def _lines_side(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_lines(spark, root).where(F.col("error").isNull())


def union_access_streams(spark: SparkSession, root: str) -> DataFrame:
    """The table and the parsed lines merged into one stream of records,
    duplicates kept."""
    table = _access_log(spark, root).select(
        F.lit("table").alias("src"), F.col("id").alias("rid"), "date", "host", "port"
    )
    lines = _lines_side(spark, root).select(
        F.lit("lines").alias("src"), F.col("seq").alias("rid"), "date", "host", "port"
    )
    return table.unionByName(lines)


def connect_co_map_render(spark: SparkSession, root: str) -> DataFrame:
    """Two record types mapped to one text type: table rows rendered as
    records, parsed lines tagged ``otherType`` and rendered as a pair."""
    side1 = _access_log(spark, root).select(
        F.lit(1).alias("side"), F.col("id").alias("rid"),
        render_record("SimpleLogDemo", F.col("date"), F.col("host"), F.col("port")).alias("text"),
    )
    side2 = _lines_side(spark, root).select(
        F.lit(2).alias("side"), F.col("seq").alias("rid"),
        F.concat(F.lit("otherType(otherType,"),
                 render_record("SimpleLogDemo", F.col("date"), F.col("host"), F.col("port")), F.lit(")")).alias("text"),
    )
    return side1.unionByName(side2)


def render_access_records(spark: SparkSession, root: str, name: str = "SimpleLogDemo") -> DataFrame:
    """``host : Name(date=..., host=..., port=...)`` per record."""
    return _access_log(spark, root).select(
        "id",
        F.concat(F.coalesce("host", F.lit("null")), F.lit(" : "),
                 render_record(name, F.col("date"), F.col("host"), F.col("port"))).alias("line"),
    )


def nest_access_by_host(spark: SparkSession, root: str, key_field: str = "host") -> DataFrame:
    """Each record paired with a key (the host, or a constant text) and the
    record nested."""
    key = F.col("host") if key_field == "host" else F.lit(key_field)
    return nest_with_key(_access_log(spark, root), key)


def filter_even_sequence(spark: SparkSession, root: str, lo: int = 1, hi: int | None = None,
                         tasks: int | None = None) -> DataFrame:
    """Even integers of ``lo..hi``; ``hi`` defaults to the access table's
    row count, so the sequence grows with the data."""
    if hi is None:
        hi = _access_log(spark, root).count()
    return read_sequence(spark, lo, hi, tasks).where(F.pmod("n", F.lit(2)) == 0)


def write_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the access table as result files (twice, with overwrite) and
    return what the folder holds."""
    out = work_dir(spark, "write_result_files")
    log = _access_log(spark, root)
    write_result(log, out)
    write_result(log, out)
    return read_result(spark, out, log.schema).select("id", "date", "host", "port")


def custom_sink_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Stream the access table into a user sink function, one call per
    committed micro-batch, and return what the sink received."""
    out = work_dir(spark, "custom_sink_delivery")
    stream = stream_table(spark, root, "access_log")
    deliver_batches(stream, batch_folder_sink(f"{out}/delivered"), f"{out}/checkpoint")
    return read_result(spark, f"{out}/delivered", stream.schema.add("batch_id", IntegerType()))


def idempotent_sql_table_write(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Hourly per-host totals merged batch by batch into a keyed table; the
    last batch is delivered twice to show a replay changes nothing."""
    log = _access_log(spark, root)
    hour = F.date_trunc("hour", F.try_to_timestamp(F.col("date"), F.lit("yyyyMMddHHmm")))
    rows = log.select("id", "host", hour.alias("hour"), F.coalesce("port", F.lit(0)).cast("bigint").alias("port")) \
        .where(F.col("hour").isNotNull())
    bounds = log.agg(F.min("id"), F.max("id")).collect()[0]
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    table = KeyedTable(spark, work_dir(spark, "idempotent_sql_table_write"), keys=["host", "hour"],
                       measures=["port_sum", "records"])
    preds = range_predicates("id", lo, hi, batches)
    for batch_id, pred in enumerate(preds + preds[-1:]):
        batch = rows.where(pred).groupBy("host", "hour").agg(
            F.sum("port").alias("port_sum"), F.count(F.lit(1)).alias("records")
        )
        table.merge(batch, batch_id=min(batch_id, len(preds) - 1))
    return table.read()


# Result SQL for DuckDB over the same tables; the tests compare each job with it.

PARSED_ACCESS_LINES_SQL = """
WITH f AS (
  SELECT seq, line,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              WHEN line = '' THEN ['']
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM access_lines
), p AS (
  SELECT seq, f,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
              THEN TRY_CAST(f[3] AS DECIMAL(38,0)) END AS pv
  FROM f
)
SELECT seq,
       CASE WHEN pv BETWEEN -2147483648 AND 2147483647 THEN f[1] END AS date,
       CASE WHEN pv BETWEEN -2147483648 AND 2147483647 THEN f[2] END AS host,
       CASE WHEN pv BETWEEN -2147483648 AND 2147483647 THEN CAST(pv AS INTEGER) END AS port,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN pv IS NULL OR pv NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_port' END AS error
FROM p
"""

PARSE_ACCESS_LOG_SQL = PARSED_ACCESS_LINES_SQL

ACCESS_LOG_RUNNING_TOTAL_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LINES_SQL})
SELECT seq,
       first_value(date) OVER (PARTITION BY host ORDER BY seq) AS date,
       host,
       CAST(SUM(port) OVER (PARTITION BY host ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS port_total
FROM parsed WHERE error IS NULL
"""

ACCESS_LOG_PORT_FILTER_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LINES_SQL})
SELECT seq, date, host, port FROM parsed WHERE error IS NULL AND port >= 3000
"""

ABOVE_HOST_AVERAGE_SQL = """
SELECT id, host, port, mean_port FROM (
  SELECT id, host, port, avg(port) OVER (PARTITION BY host) AS mean_port FROM access_log WHERE host IS NOT NULL AND port IS NOT NULL) t
WHERE port > mean_port
"""

ROLLING_PORT_SUM_SQL = """
SELECT id, host,
       CAST(SUM(COALESCE(port, 0)) OVER (PARTITION BY host ORDER BY id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS port_total
FROM access_log
"""

JDBC_ACCESS_LOG_SCAN_SQL = """
SELECT id, date, host, CAST(COALESCE(port, 0) AS INTEGER) AS port FROM access_log
"""

UNION_ACCESS_STREAMS_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LINES_SQL})
SELECT 'table' AS src, id AS rid, date, host, port FROM access_log
UNION ALL
SELECT 'lines' AS src, seq AS rid, date, host, port FROM parsed WHERE error IS NULL
"""

CONNECT_CO_MAP_RENDER_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LINES_SQL})
SELECT 1 AS side, id AS rid,
       'SimpleLogDemo(date=' || COALESCE(date, 'null') || ', host=' || COALESCE(host, 'null') ||
       ', port=' || COALESCE(CAST(port AS VARCHAR), 'null') || ')' AS text
FROM access_log
UNION ALL
SELECT 2 AS side, seq AS rid,
       'otherType(otherType,SimpleLogDemo(date=' || date || ', host=' || host || ', port=' ||
       CAST(port AS VARCHAR) || '))' AS text
FROM parsed WHERE error IS NULL
"""

RENDER_ACCESS_RECORDS_SQL = """
SELECT id,
       COALESCE(host, 'null') || ' : SimpleLogDemo(date=' || COALESCE(date, 'null') || ', host=' ||
       COALESCE(host, 'null') || ', port=' || COALESCE(CAST(port AS VARCHAR), 'null') || ')' AS line
FROM access_log
"""

FILTER_EVEN_SEQUENCE_SQL = """
SELECT n FROM range(1, (SELECT COUNT(*) FROM access_log) + 1) t(n) WHERE n % 2 = 0
"""

WRITE_RESULT_FILES_SQL = "SELECT id, date, host, port FROM access_log"

IDEMPOTENT_SQL_TABLE_WRITE_SQL = """
WITH r AS (
  SELECT host,
         to_timestamp(floor(epoch(strptime(date, '%Y%m%d%H%M')::TIMESTAMP) / 3600) * 3600) AS hour,
         COALESCE(port, 0) AS port
  FROM access_log
  WHERE date IS NOT NULL AND try_strptime(date, '%Y%m%d%H%M') IS NOT NULL
)
SELECT host, hour, CAST(SUM(port) AS BIGINT) AS port_sum, COUNT(*) AS records FROM r GROUP BY host, hour
"""

ACCESS_LOG_AS_MAP_SQL = """
WITH f AS (
  SELECT seq,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              WHEN line = '' THEN ['']
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM access_lines
)
SELECT seq, MAP(['date', 'host', 'port'], [f[1], f[2], f[3]]) AS record FROM f WHERE len(f) >= 3
"""

SPLIT_ACCESS_FIELDS_SQL = """
WITH f AS (
  SELECT seq,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              WHEN line = '' THEN ['']
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM access_lines
)
SELECT seq, CAST(i AS INTEGER) AS pos, f[i] AS field FROM f, range(1, len(f) + 1) r(i)
"""


NEST_ACCESS_BY_HOST_SQL = """
SELECT id, host AS key, {'date': date, 'host': host, 'port': port} AS record FROM access_log
"""
