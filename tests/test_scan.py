"""The bucketed running scan against a one-task brute force, with a hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.operators import scan


def _brute(rows):
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        for i, (o, _) in enumerate(items):
            frame = items[: i + 1]
            vals = [v for _, v in frame if v is not None]
            out[(k, o)] = (sum(vals) if vals else None, min(vals) if vals else None, len(frame),
                           vals[0] if vals else None)
    return out


@pytest.mark.parametrize("bucketed", [True, False])
@pytest.mark.parametrize("seed", range(6))
def test_running_matches_brute_force(spark, seed, bucketed):
    rnd = random.Random(seed)
    n, width = rnd.randint(1, 400), rnd.randint(1, 50)
    rows, seen = [], set()
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        value = None if rnd.random() < 0.1 else float(rnd.randint(-5, 5))
        o = i * 3 + rnd.randint(0, 2)
        if (key, o) not in seen:
            seen.add((key, o))
            rows.append((key, o, value))
    df = spark.createDataFrame(rows, "k string, o long, v double").repartition(3)
    got = scan.running(df, ["k"], ["o"], F.floor(F.col("o") / width) if bucketed else None,
                       {"s": ("sum", "v"), "m": ("min", "v"), "c": ("count", "o"), "f": ("first", "v")})
    want = _brute(rows)
    for r in got.collect():
        s, m, c, f = want[(r.k, r.o)]
        assert r.c == c and r.m == m and r.f == f
        assert (r.s is None and s is None) or abs(r.s - s) < 1e-9


def test_exclusive_global_max(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r.seq: r.m for r in scan.running(df, [], ["seq"], F.floor(F.col("seq") / 37), {"m": ("max", "t")},
                                             exclusive=True).collect()}
    best = None
    for seq, t in rows:
        assert got[seq] == best
        best = t if best is None else max(best, t)


def test_range_frame_ties_share_result(spark):
    rows = [("k", 1, 1.0), ("k", 1, 2.0), ("k", 2, 3.0), ("k", 5, 4.0)]
    df = spark.createDataFrame(rows, "k string, o long, v double")
    got = sorted((r.o, r.s) for r in scan.running(df, ["k"], ["o"], F.floor(F.col("o") / 2), {"s": ("sum", "v")},
                                                  frame="range").collect())
    assert got == [(1, 3.0), (1, 3.0), (2, 6.0), (5, 10.0)]


def test_row_halo_gives_neighbours(spark):
    rows = [("k", i) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "k string, rn long")
    h = scan.with_row_halo(df, ["k"], "rn", 4, before=2)
    blocks = {}
    for r in h.collect():
        blocks.setdefault(r._block, []).append((r.rn, r._halo))
    for b, members in blocks.items():
        own = sorted(rn for rn, halo in members if not halo)
        halo = sorted(rn for rn, halo in members if halo)
        assert halo == [rn for rn in (own[0] - 2, own[0] - 1) if rn >= 1]


@pytest.mark.parametrize("uneven", [False, True])
def test_buckets_stay_small_with_uneven_times(spark, uneven):
    """Two clocks are far off, and half of the rows may lie in a short burst."""
    times = [-(10**15), 10**16] + [i * 1000 if i % 2 or not uneven else 5_000_000 + i for i in range(20_000)]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    bucket = scan.order_buckets(df, "t", rows_per_bucket=500)
    placed = df.select("t", bucket(F.col("t")).alias("b")).orderBy("t").collect()
    numbers = [r.b for r in placed]
    assert numbers == sorted(numbers)
    assert max(Counter(numbers).values()) <= 1000
    width = scan.bucket_width(df, "t", minimum=10, rows_per_bucket=500)
    assert max(Counter(t // width for t in times).values()) <= 1000


def test_equal_times_and_small_tables_make_one_bucket(spark):
    df = spark.createDataFrame([(7,)] * 50, "t long")
    for rows in (10, 100):
        assert df.select(scan.order_buckets(df, "t", rows)(F.col("t")).alias("b")).distinct().count() == 1
