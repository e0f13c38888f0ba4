"""Step sequences, running highest values and retention against plain Python."""

import datetime
import random

from pyspark.sql import functions as F

from conftest import write_tables
from tidepool.operators.sequences import steps_reached
from tidepool.operators.tops import top_changes
from tidepool.plans import journeys, sensors

READING = "seq long, id string, timestamp long, temperature double"


def test_steps_with_anything_between_whatever_the_stretches(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), i, rng.choice(["view", "cart", "purchase", "click", None])) for i in range(60)]
    rows += [("c", i, kind) for i, kind in enumerate(["purchase", "cart", "view", "cart"])] + [("d", 0, "click")]
    want = {}
    for key, _, kind in sorted(rows, key=lambda r: r[1]):
        done = want.get(key, 0)
        want[key] = done + (done < 3 and kind == ["view", "cart", "purchase"][done])
    del want["d"]  # no event of any step
    events = spark.createDataFrame(rows, "key string, at long, kind string")
    steps = [F.col("kind") == k for k in ("view", "cart", "purchase")]
    for width in (1, 7, 1000):
        got = steps_reached(events, ["key"], ["at"], F.floor(F.col("at") / width), steps)
        assert {r.key: r.reached for r in got.collect()} == want


def test_one_event_takes_one_step(spark):
    """Three failures in a row are three events, although each meets every step."""
    events = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3)], "key string, at long")
    got = steps_reached(events, ["key"], ["at"], F.lit(0), [F.col("at") > 0] * 3).collect()
    assert {r.key: r.reached for r in got} == {"a": 2, "b": 3}


def test_changes_of_the_two_highest(spark, scratch):
    readings = [(1, "s", 0, 20.0), (2, "s", 0, 22.0), (2, "s", 0, 22.0), (3, "s", 0, 22.0), (4, "s", 0, None), (5, "s", 0, -3.0)]
    root = write_tables(spark, scratch, {"sensor_readings": (readings, READING)})
    got = sorted((r.seq, r.rank, r.is_add, r.temperature) for r in sensors.sensor_top2_changelog(spark, root).collect())
    assert got == [(1, 1, True, 20.0), (2, 1, False, 20.0), (2, 1, True, 22.0), (2, 2, True, 20.0), (3, 2, False, 20.0), (3, 2, True, 22.0)]


def test_changes_leave_the_highest_values_whatever_the_stretches(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), rng.choice([None, *range(-9, 9)])) for i in range(200)]
    table = spark.createDataFrame(rows, "seq long, id string, v int")
    results = []
    for n, width in ((3, 1), (3, 40), (3, 1000)):
        changes = top_changes(table, "id", "v", "seq", F.floor(F.col("seq") / width), n).collect()
        results.append(sorted(changes))
        held = {}
        for seq, key, rank, is_add, value in sorted(changes, key=lambda r: (r.seq, r.rank, r.is_add)):
            if is_add:
                held[key, rank] = value
            else:
                assert held.pop((key, rank)) == value
        want = {k: sorted((v for _, i, v in rows if i == k and v is not None), reverse=True)[:n] for k in "ab"}
        assert held == {(k, r): v for k, top in want.items() for r, v in enumerate(top, 1)}
    assert results[0] == results[1] == results[2]


def test_retention_keeps_no_table_and_writes_both_reports(spark, scratch):
    day = [datetime.date(2026, 3, d) for d in range(1, 5)]
    days = spark.createDataFrame([(1, day[0]), (1, day[0]), (1, day[2]), (2, day[0]), (3, day[2]), (3, day[3])], "user_id long, day date")
    journeys.write_retention(days, f"{scratch}/daily", f"{scratch}/cohorts")
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/daily").collect())) == [(day[0], 2), (day[2], 2), (day[3], 1)]
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/cohorts").collect()))
    assert got == [(day[0], day[0], 2, 2, 1.0), (day[0], day[2], 2, 1, 0.5), (day[2], day[2], 1, 1, 1.0), (day[2], day[3], 1, 1, 1.0)]


def test_of_rule_versions_with_one_start_the_greatest_holds(spark):
    from tidepool.plans.behaviour import match_rules

    start = datetime.datetime(2026, 3, 1)
    rules = [(1, v, start, "view", None, None, "tag", f"v{v}") for v in (2, 1)]
    schema = "rule_id long, version int, valid_from timestamp, event_type string, channel string, min_amount double, action string, label string"
    events = spark.createDataFrame([(7, start, "view", "web", None)], "event_id long, ts timestamp, event_type string, channel string, amount double")
    for order in (rules, rules[::-1]):
        got = match_rules(events, spark.createDataFrame(order, schema)).collect()
        assert [(r.version, r.label) for r in got] == [(2, "v2")]
