"""Frames that retract values, page moves, common buyers and credited channels against plain Python."""

import datetime
import itertools
import random
import statistics
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import write_tables
from tidepool.operators.sliding import RunningMedian, over_rows_before
from tidepool.plans import journeys, sensors
from tidepool.plans.baskets import common_buyers
from tidepool.plans.weblog import page_moves

START = datetime.datetime(2026, 3, 1)


def test_median_of_the_rows_before_whatever_the_blocks(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), float(rng.randrange(9))) for i in range(300)]
    table = spark.createDataFrame(rows, "at long, key string, v double")
    for size, block, width in ((4, 5, 7), (5, 64, 1000)):
        want = {}
        for key in ("a", "b", None):
            mine = [(at, v) for at, k, v in rows if k == key]
            want |= {mine[i][0]: statistics.median(v for _, v in mine[i - size:i]) for i in range(size, len(mine))}
        got = over_rows_before(table, ["key"], ["at"], F.floor(F.col("at") / width), "v", size, RunningMedian, "m", block).collect()
        assert len(got) == len(want)
        assert {r.at: r.m for r in got} == want


def test_spikes_are_judged_from_the_21st_reading_and_only_beyond_the_limit(spark, scratch):
    steady = [(i, "s", i, 10.0) for i in range(20)]
    odd = [(20, "s", 20, 30.0), (21, "s", 21, 30.5), (21, "s", 21, 30.5), (22, "s", 22, float("nan")), (23, "s", 23, None), (24, "s", 24, -11.0)]
    early = [(30 + i, "t", i, 90.0 * i) for i in range(20)]
    root = write_tables(spark, scratch, {"sensor_readings": (steady + odd + early, "seq long, id string, timestamp long, temperature double")})
    got = sorted(map(tuple, sensors.sensor_spikes(spark, root).collect()))
    assert got == [(21, "s", 30.5, 10.0), (24, "s", -11.0, 10.0)]


def test_page_moves_whatever_the_stretches(spark):
    rng = random.Random(4)
    minutes = [0, 30, 60, 91] + [rng.randrange(2000) for _ in range(150)]
    views = [("ab"[i > 3 and i % 2], START + datetime.timedelta(minutes=m), i, rng.choice("xyz")) for i, m in enumerate(minutes)]
    want = Counter()
    for client in "ab":
        last = None
        for _, ts, _, path in sorted(v for v in views if v[0] == client):
            if last and ts - last[0] > datetime.timedelta(minutes=30):
                want[last[1], None] += 1
                last = None
            want[last and last[1], path] += 1
            last = ts, path
        want[last[1], None] += 1
    table = spark.createDataFrame(views, "client string, ts timestamp, seq long, path string")
    for seconds in (600, 10**9):
        got = page_moves(table, F.floor(F.unix_seconds("ts") / seconds)).collect()
        assert {(r.from_path, r.to_path): r.moves for r in got} == want


def test_common_buyers_however_a_user_is_split(spark):
    rng = random.Random(5)
    rows = {(rng.randrange(6), f"p{rng.randrange(12)}") for _ in range(60)} | {(9, f"p{i}") for i in range(12)} | {(10, "alone")}
    want = Counter(
        pair for user in {u for u, _ in rows} for pair in itertools.combinations(sorted(p for u, p in rows if u == user), 2)
    )
    baskets = spark.createDataFrame(sorted(rows), "user_id long, product string")
    for per_task in (1, 5, 1000):
        got = common_buyers(baskets, per_task).collect()
        assert len(got) == len(want)
        assert {(r.product_a, r.product_b): r.users for r in got} == want


def test_purchases_are_credited_to_the_first_and_last_earlier_channel(spark, scratch):
    events = [
        (1, 7, "purchase", "own", "9.00"), (2, 7, " View ", "mail", None), (3, 7, None, "search", None),
        (4, 7, "Purchase", "own", "5.50"), (4, 7, "Purchase", "own", "5.50"), (5, 7, "purchase", None, None), (6, 8, "view", "mail", None),
    ]
    rows = [(e, START + datetime.timedelta(minutes=e), u, kind, channel, amount and Decimal(amount)) for e, u, kind, channel, amount in events]
    schema = "event_id long, ts timestamp, user_id long, event_type string, channel string, amount decimal(12,2)"
    root = write_tables(spark, scratch, {"behaviour_events": (rows, schema)})
    got = {r.channel: tuple(r)[2:] for r in journeys.channel_attribution(spark, root).collect()}
    nine, five, none = Decimal("9.00"), Decimal("5.50"), Decimal("0.00")
    assert got == {None: (1, nine, 1, nine), "mail": (2, five, 0, none), "search": (0, none, 2, five)}
