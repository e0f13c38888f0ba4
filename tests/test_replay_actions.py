"""Replayed batches, rule actions and query strings on small tables made up for the tests."""

import collections
import datetime
import random
import urllib.parse

from pyspark.sql import functions as F

from conftest import write_tables
from tidepool.plans import weblog
from tidepool.plans.sensors import sensor_window_count
from tidepool.streaming import actions

READING = "seq long, id string, timestamp long, temperature double"


def readings(n=40):
    rng = random.Random(8)
    rows = [(i, rng.choice("ab"), i * 2000 - rng.choice([0, 0, 0, 9000, 20000]), None if i % 9 == 0 else 1.0) for i in range(n)]
    return rows + rows[3:6]


def counts(df):
    return sorted((r.id, r.window_start, r.cnt) for r in df.collect())


RULE = "rule_id long, version int, valid_from timestamp, event_type string, channel string, min_amount double, action string, label string"
EVENT = "event_id long, ts timestamp, event_type string, channel string, amount double"
START = datetime.datetime(2026, 3, 1)


def test_changed_rules_apply_without_a_restart_and_no_event_is_lost(spark, scratch):
    rule = (1, 1, START, "view", None, None)
    more = (2, 1, START, "view", "web", None, "alert", "a")
    spark.createDataFrame([(*rule, "tag", "old"), more], RULE).write.parquet(f"{scratch}/rules")
    later = START + datetime.timedelta(hours=1)
    first = [(1, later, " View", "web", None), (1, later, " View", "web", None), (2, None, "view", None, None), (3, later, None, None, None)]
    spark.createDataFrame(first, EVENT).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
    stream = spark.readStream.schema(EVENT).parquet(f"{scratch}/events")
    actions.act_on_events(stream, f"{scratch}/rules", f"{scratch}/out", f"{scratch}/checkpoint")

    spark.createDataFrame([(*rule, "drop", "new"), more], RULE).write.mode("overwrite").parquet(f"{scratch}/rules")
    second = [(1, later, " View", "web", None), (4, later, "view", "web", None), (5, later, "click", "web", None)]
    spark.createDataFrame(second, EVENT).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
    actions.act_on_events(stream, f"{scratch}/rules", f"{scratch}/out", f"{scratch}/checkpoint")

    got = {r.event_id: (r.dropped, r.flags, r.tags, r.alerts) for r in actions.read_decisions(spark, f"{scratch}/out").collect()}
    nothing = (False, [], [], [])
    assert got == {1: (False, [], ["old"], ["a"]), 2: nothing, 3: nothing, 4: (True, [], [], ["a"]), 5: nothing}


def test_query_terms_equal_plain_python(spark, scratch):
    queries = ["q=red+shoes&q=caf%C3%A9", "", "&&", "a", "=b", "x=1=2&x=1=2", "bad=%C3&bad=%zz&bad=100%", "e=%2B+%26", "u=%e2%82%ac?x=%3F", "ü=ö"]
    targets = ["/search?" + q for q in queries] + ["/none", "/a%20b?q=1"]
    lines = [(i, "h", f'10.0.0.{i % 5} - - [02/Mar/2026:23:30:00 -0100] "GET {t} HTTP/1.1" 404 12 "-" "agent"') for i, t in enumerate(targets * 2)]
    lines += [(99, "h", "garbage?q=1")]
    want, clients = collections.Counter(), collections.defaultdict(set)
    for i, target in enumerate(targets * 2):
        path, _, query = target.partition("?")
        for piece in filter(None, query.split("&")):
            term = []
            for part in piece.partition("=")[::2]:
                try:
                    broken = any(len(p) < 2 or not set(p[:2]) <= set("0123456789abcdefABCDEF") for p in part.split("%")[1:])
                    term.append(part if broken else urllib.parse.unquote_plus(part, errors="strict"))
                except UnicodeDecodeError:
                    term.append(part)
            key = (datetime.date(2026, 3, 3), path, *term)
            want[key] += 1
            clients[key].add(i % 5)
    root = write_tables(spark, scratch, {"server_log": (lines, "seq long, host string, line string")})
    got = {tuple(r)[:4]: (r.uses, r.clients) for r in weblog.search_and_campaign_terms(spark, root).collect()}
    assert got == {k: (n, len(clients[k])) for k, n in want.items()}
    assert got[datetime.date(2026, 3, 3), "/search", "q", "café"] == (2, 2)


def test_decisions_don_t_depend_on_how_the_rules_travel(spark, monkeypatch):
    rules = spark.createDataFrame([(3, 1, START, "view", None, 5.0, "flag", "c"), (2, 1, START, "view", None, None, "flag", "b")], RULE)
    events = spark.createDataFrame([(1, START, "view", None, 5.0), (2, START, "view", None, None), (3, START, "other", None, 9.0)], EVENT)
    got = [sorted((r.event_id, r.flags) for r in actions.decide(events, rules).collect())]
    monkeypatch.setattr(actions, "RULES_AT_ONCE", 0)
    got.append(sorted((r.event_id, r.flags) for r in actions.decide(events, rules).collect()))
    assert got[0] == got[1] == [(1, ["b", "c"]), (2, ["b"]), (3, [])]
