"""Required behaviours beyond the result rows: strict modes, side outputs,
rule tables that change under a running stream, restarts with state."""

import datetime
import os

import pytest

from conftest import write_tables
from tidepool.plans import access, tenants
from tidepool.sinks.files import write_stream_result

UTC = datetime.timezone.utc


def test_strict_parsing_fails_on_first_bad_line(spark, scratch):
    root = write_tables(spark, scratch, {"access_lines": ([(1, "d,h,1"), (2, "d,h")], "seq long, line string")})
    with pytest.raises(Exception):
        access.parse_access_log(spark, root, strict=True)
    assert access.parse_access_log(spark, root).count() == 2


def test_strict_decoding_fails_on_bad_record(spark, scratch):
    # Made-up topic records, one of them truncated JSON.
    rows = [(0, 0, datetime.datetime(2026, 3, 2, tzinfo=UTC), None, b'{"tenantId":1}'),
            (0, 1, datetime.datetime(2026, 3, 2, tzinfo=UTC), None, b'{"tenantId":')]
    root = write_tables(spark, scratch, {"tenant_topic": (rows, "partition int, offset long, timestamp timestamp, "
                                                                "key binary, value binary")})
    with pytest.raises(Exception):
        tenants.decoded(spark, root, strict=True).collect()
    assert [r.ok for r in tenants.decode_tenant_messages(spark, root).orderBy("offset").collect()] == [True, False]


def _events(spark, folder, rows):
    schema = ("event_id long, ts timestamp, arrival_ts timestamp, user_id long, event_type string, os string, "
              "ip string, is_new boolean, channel string, category string, product string, target_id long, "
              "amount decimal(12,2), user_agent string")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    return schema


def test_stream_result_files_commit_each_batch_once(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([(1, "a"), (2, None)], "id long, v string").coalesce(1).write.parquet(os.path.join(src, "f1"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema("id long, v string").parquet(src + "/*")
    write_stream_result(stream, out, ckpt)
    stream = spark.readStream.schema("id long, v string").parquet(src + "/*")
    write_stream_result(stream, out, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, "a"), (2, None)]


def test_side_outputs_and_quarantine_folders(spark, scratch):
    root = write_tables(spark, scratch, {"access_lines": ([(1, "d,h,1"), (2, "d,h")], "seq long, line string")})
    access.parse_access_log(spark, root)
    base = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    found = []
    for dirpath, dirnames, _ in os.walk(os.path.join(base, "tidepool", "parse_access_log")):
        found += [d for d in dirnames if d.startswith("status=")]
    assert "status=quarantine" in found and "status=ok" in found
