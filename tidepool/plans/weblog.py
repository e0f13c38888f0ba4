"""Web server log jobs: page traffic and flows, visitors by province, and what visitors searched for."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.network import ipv4_to_number
from tidepool.operators import scan
from tidepool.operators.joins import range_lookup
from tidepool.session import work_dir
from tidepool.sinks.files import read_result, write_result
from tidepool.sources.tables import read_table

# Combined log layout: client, identity, user, [time], "METHOD target PROTOCOL", status, bytes, then
# optional referrer and agent.
COMBINED_LOG = (
    r'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)( .*)?\z'
)


def parse_server_log(lines: DataFrame) -> DataFrame:
    """Combined-format lines → ``client, ts (UTC), method, target, path,
    status, bytes`` and ``valid``."""
    ok = F.col("line").rlike(COMBINED_LOG)

    def g(i: int):
        return F.regexp_extract("line", COMBINED_LOG, i)

    ts = F.try_to_timestamp(g(4), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    target = g(6)
    return lines.select(
        "seq", "host",
        F.when(ok, g(1)).alias("client"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, g(5)).alias("method"),
        F.when(ok, target).alias("target"),
        F.when(ok, F.split(target, r"\?", 2)[0]).alias("path"),
        F.when(ok, g(8).cast("int")).alias("status"),
        (ok & ts.isNotNull()).alias("valid"),
    )


def _parsed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parse once, write valid lines and the invalid ones (counted apart)
    in one pass, and continue from the written table."""
    out = work_dir(spark, name)
    parsed = parse_server_log(read_table(spark, root, "server_log")).withColumn(
        "status_group", F.when(F.col("valid"), "valid").otherwise("invalid"))
    write_result(parsed, f"{out}/parsed", partition_by=["status_group"])
    table = read_result(spark, f"{out}/parsed", parsed.schema)
    write_result(table.where(F.col("status_group") == "invalid").agg(F.count(F.lit(1)).alias("invalid_lines")),
                 f"{out}/report")
    return table.where(F.col("status_group") == "valid")


def _page_views(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Successful GET requests."""
    return _parsed(spark, root, name).where((F.upper("method") == "GET") & F.col("status").isin(200, 304))


def page_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Successful GET requests per path and UTC hour; the invalid-line
    count is written next to the result."""
    v = _page_views(spark, root, "page_traffic")
    return v.groupBy(F.date_trunc("hour", "ts").alias("window_start"), "path").agg(F.count(F.lit(1)).alias("views"))


def web_visitors_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct clients per UTC day and province of the client address."""
    v = _parsed(spark, root, "web_visitors_by_province")
    located = range_lookup(v, ipv4_to_number(F.col("client")), read_table(spark, root, "ip_ranges"))
    return located.groupBy(F.to_date("ts").alias("day"), "province").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("client").alias("clients"))


def page_moves(views: DataFrame, bucket: Column, gap_minutes: int = 30) -> DataFrame:
    """How often visitors went from one page to another.

    views: ``client``, ``ts``, ``seq`` and ``path``.  A visit starts with a
    move from null and ends with one to null; a longer pause than
    ``gap_minutes`` ends it.  ``bucket`` is as for ``scan.running``.
    """
    seen = views.select("client", "ts", "seq", "path", F.struct("ts", "path").alias("view"))
    seen = scan.running(seen, ["client"], ["ts", "seq"], bucket, {"before": ("last", "view")}, exclusive=True)
    same_visit = F.unix_micros("ts") - F.unix_micros("before.ts") <= gap_minutes * 60_000_000
    into = seen.groupBy(F.when(same_visit, F.col("before.path")).alias("came"), F.col("path").alias("went")).agg(F.count("*").alias("n"))

    def move(from_path: Column, to_path: Column, moves: Column) -> Column:
        return F.struct(from_path.alias("from_path"), to_path.alias("to_path"), moves.alias("moves"))

    # Of the views of a page, those that no move leaves are the last of their visit.
    came, went, n, nowhere = F.col("came"), F.col("went"), F.col("n"), F.lit(None).cast("string")
    counted = F.array(move(came, went, n), move(went, nowhere, n), move(came, nowhere, -n))
    moves = into.select(F.inline(counted)).where("from_path is not null or to_path is not null")
    return moves.groupBy("from_path", "to_path").agg(F.sum("moves").alias("moves")).where("moves > 0")


def site_page_flows(spark: SparkSession, root: str) -> DataFrame:
    """Where visits begin, which page follows which, and where visits end."""
    views = _page_views(spark, root, "site_page_flows")
    time = F.unix_micros("ts")
    return page_moves(views, scan.order_buckets(views, time)(time))


_ESCAPES = re.compile(rb"%([0-9A-Fa-f]{2})")


def decode_term(text: str) -> str:
    """A name or value of a query string as it was typed; one with a broken escape or invalid UTF-8 as it was sent."""
    raw = text.replace("+", " ").encode()
    if raw.count(b"%") != len(_ESCAPES.findall(raw)):
        return text
    try:
        return _ESCAPES.sub(lambda m: bytes.fromhex(m[1].decode()), raw).decode()
    except UnicodeDecodeError:
        return text


def register_query_terms(spark: SparkSession, name: str = "query_terms") -> None:
    """Register a table function ``name(TABLE(requests))`` that splits query strings.

    requests: ``day, path, client, query``.  Returns one row per piece between
    ``&``, with its decoded name and value; empty pieces give none.  It takes
    whole Arrow batches and decodes each distinct piece of a batch once.
    """

    @F.arrow_udtf(returnType="day date, path string, client string, name string, value string")
    class QueryTerms:
        def eval(self, requests: pa.RecordBatch) -> Iterator[pa.Table]:
            split = pc.split_pattern(requests.column("query"), "&")
            pieces, owner = pc.list_flatten(split), pc.list_parent_indices(split)
            filled = pc.not_equal(pieces, "")
            pieces, owner = pieces.filter(filled).dictionary_encode(), owner.filter(filled)
            terms = [tuple(map(decode_term, piece.partition("=")[::2])) for piece in pieces.dictionary.to_pylist()]
            columns = {c: requests.column(c).take(owner) for c in ("day", "path", "client")}
            for i, column in enumerate(("name", "value")):
                columns[column] = pa.array([t[i] for t in terms], pa.string()).take(pieces.indices)
            yield pa.table(columns)

    spark.udtf.register(name, QueryTerms)


def search_and_campaign_terms(spark: SparkSession, root: str) -> DataFrame:
    """How often each name and value came in query strings, per UTC day and path, and from how many clients."""
    lines = parse_server_log(read_table(spark, root, "server_log"))
    at = F.instr("target", "?")
    requests = lines.where(F.col("valid") & (at > 0)).select(
        F.to_date("ts").alias("day"), "path", "client", F.expr("substring(target, instr(target, '?') + 1)").alias("query")
    )
    register_query_terms(spark)
    return spark.sql(
        "SELECT day, path, name, value, count(*) AS uses, count(DISTINCT client) AS clients "
        "FROM query_terms(TABLE({requests})) GROUP BY day, path, name, value", requests=requests
    )


# Result SQL for DuckDB over the same tables; the tests compare each job with it.

PARSED_SERVER_LOG_SQL = """
WITH m AS (
  SELECT seq, regexp_extract(line, '^(\\S+) (\\S+) (\\S+) \\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\\] "(\\S+) (\\S+) (\\S+)" ([0-9]{3}) ([0-9]+|-)( .*)?$',
         ['client', 'ident', 'usr', 'tm', 'method', 'target', 'proto', 'status', 'bytes', 'rest']) AS m
  FROM server_log
)
SELECT seq, m.client AS client, try_strptime(m.tm, '%d/%b/%Y:%H:%M:%S %z') AS ts, m.method AS method,
       split_part(m.target, '?', 1) AS path, CAST(m.status AS INTEGER) AS status
FROM m WHERE m.client <> '' AND try_strptime(m.tm, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""

PAGE_TRAFFIC_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, path, COUNT(*) AS views
FROM ({PARSED_SERVER_LOG_SQL}) WHERE upper(method) = 'GET' AND status IN (200, 304) GROUP BY 1, path
"""

WEB_VISITORS_BY_PROVINCE_SQL = f"""
WITH v AS ({PARSED_SERVER_LOG_SQL}),
n AS (SELECT v.*, CASE WHEN regexp_full_match(trim(client), '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
      AND list_bool_and(list_transform(string_split(trim(client), '.'), lambda x: CAST(x AS INTEGER) <= 255))
      THEN list_reduce(list_transform(string_split(trim(client), '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
      END AS ip_num FROM v)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, r.province, COUNT(*) AS requests, COUNT(DISTINCT client) AS clients
FROM n LEFT JOIN ip_ranges r ON n.ip_num BETWEEN r.ip_lo AND r.ip_hi GROUP BY 1, r.province
"""

SITE_PAGE_FLOWS_SQL = f"""
WITH v AS (SELECT * FROM ({PARSED_SERVER_LOG_SQL}) WHERE upper(method) = 'GET' AND status IN (200, 304)),
p AS (SELECT *, LAG(ts) OVER w AS before, LAG(path) OVER w AS came, LEAD(ts) OVER w AS after FROM v
      WINDOW w AS (PARTITION BY client ORDER BY ts, seq)),
m AS (SELECT CASE WHEN ts <= before + INTERVAL 30 MINUTE THEN came END AS from_path, path AS to_path FROM p
      UNION ALL SELECT path, NULL FROM p WHERE after IS NULL OR after > ts + INTERVAL 30 MINUTE)
SELECT from_path, to_path, COUNT(*) AS moves FROM m GROUP BY ALL
"""
