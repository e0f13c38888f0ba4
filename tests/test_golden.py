"""Worked cases with small tables built by the tests, odd rows included.

All names, hosts and values below are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from conftest import rows_of, write_tables
from tidepool.functions.hashing import scaled_hash, string_hash31
from tidepool.functions.network import ipv4_to_number
from tidepool.plans import access, behaviour, orders, sensors, tenants

UTC = datetime.timezone.utc


def ts(sec: float) -> datetime.datetime:
    return datetime.datetime(2026, 3, 2, tzinfo=UTC) + datetime.timedelta(seconds=sec)


def test_string_hash_matches_known_values(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_2",), ("",)], "id string")
    got = {r.id: (r.h, r.h31, r.h12) for r in df.select(
        "id", string_hash31(F.col("id")).alias("h"), scaled_hash(F.col("id"), 31).alias("h31"),
        scaled_hash(F.col("id"), 12).alias("h12")).collect()}
    assert got["sensor_1"][1:] == (470860948, -2034488560)
    assert got["sensor_2"][1:] == (470860979, -2034488548)
    assert got[""] == (0, 0, 0)


def test_ipv4_parsing(spark):
    cases = {"1.2.3.4": 16909060, " 10.0.0.1 ": 167772161, "256.1.1.1": None, "1.2.3": None,
             "unknown": None, "-": None, "2001:db8::1": None, "255.255.255.255": 4294967295}
    df = spark.createDataFrame([(k,) for k in cases], "ip string").select("ip", ipv4_to_number(F.col("ip")).alias("n"))
    assert {r.ip: r.n for r in df.collect()} == cases


ACCESS_LINES = [
    (1, "202512120010,imooc.com,2000"),
    (2, "202512120010,a.com,6000"),
    (3, "202512120010,b.com,5000"),
    (4, "202512120010,imooc.com,4000"),
    (5, "202512120010,a.com,1000"),
    (6, "202512120011,a.com,1"),
    (7, "d,h"),
    (8, "d,h,x"),
    (9, "d,h, 1"),
    (10, "d,h,1,extra"),
    (11, ""),
    (12, ",,,"),
]


def test_access_running_total_keeps_first_date(spark, scratch):
    root = write_tables(spark, scratch, {"access_lines": (ACCESS_LINES, "seq long, line string")})
    got = {r.seq: (r.date, r.host, r.port_total) for r in access.access_log_running_total(spark, root).collect()}
    assert got[1] == ("202512120010", "imooc.com", 2000)
    assert got[4] == ("202512120010", "imooc.com", 6000)
    assert got[5] == ("202512120010", "a.com", 7000)
    assert got[6] == ("202512120010", "a.com", 7001)
    assert got[10] == ("d", "h", 1)
    assert set(got) == {1, 2, 3, 4, 5, 6, 10}


def test_parse_access_log_reasons(spark, scratch):
    root = write_tables(spark, scratch, {"access_lines": (ACCESS_LINES, "seq long, line string")})
    got = {r.seq: r.error for r in access.parse_access_log(spark, root).collect()}
    assert got[7] == "too_few_fields" and got[11] == "too_few_fields" and got[12] == "too_few_fields"
    assert got[8] == "bad_port" and got[9] == "bad_port"
    assert got[10] is None and len(got) == len(ACCESS_LINES)
    kept = {r.seq for r in access.access_log_port_filter(spark, root).collect()}
    assert kept == {2, 3, 4}


def _sensor_root(spark, scratch, readings, commands=None):
    tables = {"sensor_readings": (readings, "seq long, id string, timestamp long, temperature double")}
    if commands is not None:
        tables["switch_commands"] = (commands, "command_id long, id string, duration_ms long, ts timestamp")
    return write_tables(spark, scratch, tables)


def test_over_frames(spark, scratch):
    readings = [(1, "s", 0, 1.0), (2, "s", 60_000, 2.0), (3, "s", 60_000, 4.0), (4, "s", 61_000, 8.0),
                (4, "s", 61_000, 8.0)]
    root = _sensor_root(spark, scratch, readings)

    def sums(df):
        return [r.sum_temp for r in sorted(df.collect(), key=lambda r: r.seq)]

    assert sums(sensors.over_unbounded_range(spark, root)) == [1, 7, 7, 15]
    assert sums(sensors.over_unbounded_rows(spark, root)) == [1, 3, 7, 15]
    assert sums(sensors.over_bounded_range(spark, root)) == [1, 7, 7, 14]
    assert sums(sensors.over_bounded_rows(spark, root, k=1)) == [1, 3, 6, 12]


def test_switch_gate_every_close_acts(spark, scratch):
    readings = [(i, "sensor_2", s * 1000, 20.0) for i, s in enumerate([1, 9, 10, 11, 13, 16, 23])]
    commands = [(100 + i, "sensor_2", 10_000, datetime.datetime.fromtimestamp(s, UTC)) for i, s in enumerate([0, 5, 12])]
    commands.append((200, "sensor_2", 0, datetime.datetime.fromtimestamp(14, UTC)))
    commands.append((201, "sensor_2", None, datetime.datetime.fromtimestamp(14, UTC)))
    root = _sensor_root(spark, scratch, readings, commands)
    passed = sorted(r.timestamp // 1000 for r in sensors.sensor_switch_gate(spark, root).collect())
    assert passed == [1, 9, 13]


def test_late_readings_follow_watermark_and_lateness(spark, scratch):
    seconds = [1, 4, 9, 2, 12, 13, 3]
    readings = [(i + 1, "k", s * 1000, None) for i, s in enumerate(seconds)]
    root = _sensor_root(spark, scratch, readings)
    counts = {r.start_ms: r.cnt for r in sensors.sensor_window_count(spark, root).select(
        F.unix_millis("window_start").alias("start_ms"), "cnt").collect()}
    assert counts == {0: 3, 5000: 1, 10000: 2}
    late = [r.seq for r in sensors.late_rows_side_output(spark, root).collect()]
    assert late == [7]


def test_top_two_and_average_and_changelog(spark, scratch):
    readings = [(1, "sensor_1", 1, 30.0), (2, "sensor_1", 2, 30.0), (3, "sensor_1", 3, 15.0),
                (4, "sensor_2", 1, -5.0), (5, "sensor_3", 1, None), (6, "sensor_4", 1, 10.0), (7, "sensor_4", 2, 20.0),
                (7, "sensor_4", 2, 20.0)]
    root = _sensor_root(spark, scratch, readings)
    top = rows_of(sensors.sensor_top2_temperatures(spark, root))
    assert top == sorted([("sensor_1", 30.0, 1), ("sensor_1", 30.0, 2), ("sensor_2", -5.0, 1),
                          ("sensor_4", 20.0, 1), ("sensor_4", 10.0, 2)], key=repr)
    avg = {r.id: r.avg_temp for r in sensors.sensor_sql_average(spark, root).collect()}
    assert avg == {"sensor_1": 25.0, "sensor_2": -5.0, "sensor_3": None, "sensor_4": 15.0}
    log = [(r.change_no, r.is_add, r.avg_temp) for r in sorted(
        sensors.sensor_average_changelog(spark, root).where("id = 'sensor_4'").collect(), key=lambda r: r.change_no)]
    assert log == [(1, True, 10.0), (2, False, 10.0), (3, True, 15.0)]


def test_count_windows_keep_full_blocks(spark, scratch):
    readings = [(i, "s", i * 10, float(i)) for i in range(1, 13)]
    root = _sensor_root(spark, scratch, readings)
    got = rows_of(sensors.sensor_count_windows(spark, root))
    assert got == [("s", 1, 1, 5, 15.0), ("s", 2, 6, 10, 40.0)]


def _events_root(spark, scratch, rows):
    schema = ("event_id long, ts timestamp, arrival_ts timestamp, user_id long, event_type string, os string, "
              "ip string, is_new boolean, channel string, category string, product string, target_id long, "
              "amount decimal(12,2), user_agent string")
    full = [r + (None,) * (14 - len(r)) for r in rows]
    return write_tables(spark, scratch, {"behaviour_events": (full, schema)})


def test_latest_follow_by_event_time(spark, scratch):
    rows = [(1, ts(1000), ts(1), 7, "follow", None, None, None, None, None, None, 9),
            (2, ts(1001), ts(2), 7, "unfollow", None, None, None, None, None, None, 9),
            (3, ts(1002), ts(3), 7, " Follow", None, None, None, None, None, None, 9),
            (4, ts(1004), ts(4), 7, "follow", None, None, None, None, None, None, 9),
            (5, ts(1003), ts(5), 7, "unfollow", None, None, None, None, None, None, 9),
            (5, ts(1003), ts(5), 7, "unfollow", None, None, None, None, None, None, 9)]
    root = _events_root(spark, scratch, rows)
    r = behaviour.latest_follow_status(spark, root).first()
    assert (r.status, r.actions) == ("follow", 5)


def test_login_failures_overlap_and_break(spark, scratch):
    kinds = ["login_fail", "login_fail", "view", "login_fail", "login_fail", "login_ok", "login_fail",
             "login_fail", "login_fail"]
    rows = [(i + 1, ts(i * 10), ts(i * 10), 42, k) for i, k in enumerate(kinds)]
    root = _events_root(spark, scratch, rows)
    got = sorted((r.first_event_id, r.last_event_id) for r in behaviour.login_failure_alerts(spark, root).collect())
    assert got == [(1, 4), (2, 5), (7, 9)]


def test_sessions_split_after_gap(spark, scratch):
    rows = [(1, ts(0), ts(0), 1, "view"), (2, ts(6 * 3600), ts(0), 1, "purchase"),
            (3, ts(12 * 3600 + 1), ts(0), 1, "view"), (4, ts(0), ts(0), None, "view")]
    root = _events_root(spark, scratch, rows)
    got = sorted((r.events, r.purchases) for r in behaviour.user_sessions(spark, root).collect())
    assert got == [(1, 0), (2, 1)]


def test_sessions_go_on_across_time_buckets(spark, scratch):
    # User 1 is active every hour and user 2 every seven; some events are stored twice or have no user, time or type.
    busy = [(i, ts(i * 3600), ts(0), 1, [" Purchase", "view", None][i % 3]) for i in range(60)]
    idle = [(100 + i, ts(i * 7 * 3600), ts(0), 2, "purchase") for i in range(9)]
    odd = [(200, None, ts(0), 1, "view"), (201, ts(5), ts(0), None, "view"), (202, ts(0), ts(0), 1, "purchase")]
    root = _events_root(spark, scratch, busy + idle + odd + busy[:20])
    spark.conf.set("spark.tidepool.scan.rowsPerBucket", "5")
    try:
        sessions = behaviour.user_sessions(spark, root)
        got = sorted((r.user_id, r.events, r.purchases, r.session_end - r.session_start) for r in sessions.collect())
    finally:
        spark.conf.unset("spark.tidepool.scan.rowsPerBucket")
    hours = datetime.timedelta(hours=1)
    assert got == [(1, 61, 21, 65 * hours)] + [(2, 1, 1, 6 * hours)] * 9


def test_sessions_read_and_shuffle_events_once(spark, scratch):
    root = _events_root(spark, scratch, [(1, ts(0), ts(0), 1, "view")])
    plan = behaviour.user_sessions(spark, root)._jdf.queryExecution().executedPlan().toString()
    # Copies removed, a user's events of a bucket, a user's parts of sessions.
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning"), plan.count("Join")) == (1, 3, 0)


TOPIC_VALUES = [
    b'{"tenantId":1,"dpName":"a","dateTime":1704067200000,"errorData":{"code":500,"d":{"x":1}}}',
    b'{"tenantId":"1","dpName":"b","dateTime":1704153599999,"unknown":true,"errorData":{"d":{"y":2}}}',
    b'{"tenantId":1,"dpName":"c","dateTime":1704153600000}',
    b'{"dpName":"d","dateTime":1704153600000}',
    b'{"tenantId":1,"dpName":"e"',
    b'{"tenantId":2.5,"dpName":"f","dateTime":"1704153600001"}',
]


def test_tenant_decoding_and_upserts(spark, scratch):
    # Made-up topic records: replays, a truncated message and odd types.
    rows = [(0, i, ts(i), None, v) for i, v in enumerate(TOPIC_VALUES)] + [(0, 0, ts(0), None, TOPIC_VALUES[0])]
    root = write_tables(spark, scratch, {"tenant_topic": (rows, "partition int, offset long, timestamp timestamp, "
                                                                "key binary, value binary")})
    dec = {r.offset: r for r in tenants.decode_tenant_messages(spark, root).collect()}
    assert dec[1].tenant_id == 1 and dec[4].ok is False and dec[4].tenant_id is None
    assert dec[5].tenant_id is None and dec[5].date_time == 1704153600001
    docs = {(r.index_name, r.doc_id): r for r in tenants.upsert_daily_index(spark, root).collect()}
    assert set(docs) == {("kafka-to-es2024-01-01", "1"), ("kafka-to-es2024-01-02", "1"),
                         ("kafka-to-es2024-01-02", "null")}
    first = docs[("kafka-to-es2024-01-01", "1")]
    assert first.requests == 2 and first.dp_name == "b"
    import json
    assert json.loads(first.error_data) == {"code": 500, "d": {"x": 1, "y": 2}}


def test_order_timeouts_and_reconciliation(spark, scratch):
    import decimal
    d = decimal.Decimal
    ev = [(1, 100, 7, "create", d("10.00"), None, ts(0), ts(0)),
          (2, 100, 7, "pay", d("10.00"), "T1", ts(15 * 60), ts(0)),
          (3, 200, 7, "create", d("5.00"), None, ts(0), ts(0)),
          (4, 200, 7, "pay", d("5.00"), "T2", ts(15 * 60 + 1), ts(0)),
          (5, 300, 7, "pay", d("1.00"), "T3", ts(0), ts(0)),
          (6, 400, 7, "create", d("2.00"), None, ts(100), ts(0))]
    rc = [(1, "T1", d("10.00"), "p", ts(16 * 60)), (2, "T2", d("4.00"), "p", ts(16 * 60)),
          (3, "X9", d("1.00"), "p", ts(0))]
    root = write_tables(spark, scratch, {
        "order_events": (ev, "event_id long, order_id long, user_id long, kind string, amount decimal(12,2), "
                             "txn_id string, ts timestamp, arrival_ts timestamp"),
        "pay_receipts": (rc, "receipt_id long, txn_id string, amount decimal(12,2), provider string, ts timestamp")})
    out = {r.order_id: r.paid_ts for r in orders.order_timeouts(spark, root).collect()}
    assert set(out) == {200, 400} and out[400] is None
    status = {r.txn_id: r.status for r in orders.reconcile_payments(spark, root).collect()}
    assert status == {"T1": "matched", "T2": "amount_mismatch", "T3": "missing_receipt", "X9": "unknown_receipt"}


def test_route_hosts_places_rows(spark, scratch):
    rows = [(1, "d", "www.shop.example", 1), (2, "d", "api.shop.example", 2), (3, "d", None, 3),
            (4, "d", "WWW.shop.example", 4)]
    root = write_tables(spark, scratch, {"access_log": (rows, "id long, date string, host string, port int")})
    got = {r.id: r.part for r in access.route_hosts_to_partitions(spark, root).collect()}
    assert got == {1: 0, 2: 1, 3: 3, 4: 3}
    import pytest
    with pytest.raises(ValueError):
        access.route_hosts_to_partitions(spark, root, n=3)


def test_hourly_merge_skips_bad_dates_and_keeps_null_host(spark, scratch):
    rows = [(1, "202603021200", "h", 1), (2, "2026x", "h", 2), (3, None, None, None), (4, "202603021259", None, 5),
            (5, "202603021201", "h", None)]
    root = write_tables(spark, scratch, {"access_log": (rows, "id long, date string, host string, port int")})
    got = rows_of(access.idempotent_sql_table_write(spark, root, batches=2))
    noon = datetime.datetime(2026, 3, 2, 12, 0)
    assert got == sorted([("h", noon, 1, 2), (None, noon, 5, 1)], key=repr)
