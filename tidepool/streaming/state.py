"""Custom keyed state on streams: the per-user profile.

``applyInPandasWithState`` keeps one state row per group of users, with for
each user counts by event type, spend, the sum and count of purchase
amounts, and the five most recent events as ``(ts, event_id, type)``
triples.  Recent events are kept by event time, not arrival, so an event that arrives late still lands in
its place; the profile equals the batch profile over the same events once
every event has arrived.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PROFILE_SCHEMA = ("user_id long, last_type string, recent array<string>, events long, spend decimal(22,2), "
                  "mean_purchase double, by_type map<string,bigint>")
STATE_SCHEMA = "profiles string"

#: Groups of users with a common state entry.  A call per user would cost far more than its events.
USER_GROUPS = 1 << 13


def _update_profiles(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                     keep: int = 5) -> Iterator[pd.DataFrame]:
    """Fold new events into the profiles of a group of users; return those
    that changed.  Users have few events each, so a plain loop beats pandas
    calls; amounts travel as integer cents, so sums stay exact."""
    from decimal import Decimal

    profiles = json.loads(state.get[0]) if state.exists else {}
    changed = {}
    for pdf in batches:
        columns = (pdf[c].tolist() for c in ("user_id", "ts_us", "event_id", "event_type", "cents"))
        for user_id, ts_us, event_id, etype, cents in zip(*columns):
            profile = changed.get(user_id)
            if profile is None:
                profile = changed[user_id] = profiles.setdefault(str(user_id), [{}, 0, 0, 0, []])
            by_type, recent = profile[0], profile[4]
            t = "null" if etype is None else etype
            by_type[t] = by_type.get(t, 0) + 1
            if cents is not None and cents == cents:
                profile[1] += int(cents)
                if etype == "purchase":
                    profile[2] += int(cents)
                    profile[3] += 1
            event = [ts_us, event_id, etype]
            if len(recent) < keep or event[:2] > recent[-1][:2]:
                recent.append(event)
                recent.sort(key=lambda e: e[:2], reverse=True)
                del recent[keep:]
    state.update((json.dumps(profiles),))
    yield pd.DataFrame([{
        "user_id": user_id,
        "last_type": recent[0][2],
        "recent": [r[2] for r in recent],
        "events": sum(by_type.values()),
        "spend": Decimal(spend) / 100,
        "mean_purchase": (p_sum / 100) / p_cnt if p_cnt else None,
        "by_type": by_type,
    } for user_id, (by_type, spend, p_sum, p_cnt, recent) in changed.items()])


def profile_stream(events: DataFrame) -> DataFrame:
    """A stream of behaviour events → updated profile rows per user (update
    mode).  Copies of an event (same ``event_id``) are dropped.  There is no
    watermark, so an event counts however late it arrives; the ids seen are
    kept in the state store."""
    e = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .dropDuplicates(["event_id"])
        .select(F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("user_group"), "user_id",
                F.unix_micros("ts").alias("ts_us"), "event_id",
                F.lower(F.trim("event_type")).alias("event_type"),
                (F.col("amount") * 100).cast("long").alias("cents"))
    )
    return e.groupBy("user_group").applyInPandasWithState(
        _update_profiles, PROFILE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


# ------------------------------------------------------------------ running totals in arrival order


def _running_total(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    total, first_date = (int(state.get[0]), state.get[1]) if state.exists else (0, None)
    frames = [b for b in batches]
    pdf = pd.concat(frames).sort_values("seq", kind="stable") if frames else None
    if pdf is None or pdf.empty:
        return
    if first_date is None:
        first_date = pdf["date"].iloc[0]
    totals = total + pdf["port"].fillna(0).astype("int64").cumsum()
    state.update((int(totals.iloc[-1]), first_date))
    yield pd.DataFrame({"seq": pdf["seq"].astype("int64"), "date": first_date, "host": key[0],
                        "port_total": totals.astype("int64")})


def running_totals_stream(records: DataFrame) -> DataFrame:
    """A stream of ``seq, date, host, port`` records → one row per record
    with the host's running total and first date, in arrival (``seq``)
    order within each micro-batch, the total carried across batches in
    keyed state."""
    schema = "seq long, date string, host string, port_total long"
    return records.select("seq", "date", "host", "port").groupBy("host").applyInPandasWithState(
        _running_total, schema, "total long, first_date string", "append", GroupStateTimeout.NoTimeout
    )


# ------------------------------------------------------------------ retract changelog


#: Readings whose messages are made at once.
READINGS = 50_000


def _average_changelog(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Only a sensor's seqs and temperatures are held, as plain arrays; its messages leave in parts."""
    total, count, n_msgs, has_prev, prev = state.get if state.exists else (0.0, 0, 0, False, None)
    frames = [(pdf["seq"].to_numpy("int64"), pdf["temperature"].to_numpy("float64")) for pdf in batches]
    if not frames:
        return
    order = np.argsort(np.concatenate([seq for seq, _ in frames]), kind="stable")
    temperatures = np.concatenate([t for _, t in frames])[order]
    del frames, order
    for at in range(0, len(temperatures), READINGS):
        part = temperatures[at : at + READINGS]
        filled = ~np.isnan(part)
        totals = np.cumsum(np.concatenate([[total], np.where(filled, part, 0.0)]))[1:]
        counts = count + np.cumsum(filled)
        known = counts > 0  # an average is null until a reading has a temperature
        average = np.where(known, totals / np.maximum(counts, 1), np.nan)
        before = np.concatenate([[np.nan if prev is None else prev], average[:-1]])
        known_before = np.concatenate([[prev is not None], known[:-1]])
        changed = (known != known_before) | known & (average != before)
        changed[0] |= not has_prev
        values = np.column_stack([before[changed], average[changed]]).ravel()
        is_add = np.tile([False, True], len(values) // 2)
        if not has_prev:  # nothing to withdraw yet
            values, is_add = values[1:], is_add[1:]
        if len(values):
            yield pd.DataFrame({"id": key[0], "change_no": np.arange(n_msgs + 1, n_msgs + 1 + len(values)),
                                "is_add": is_add, "avg_temp": values})
        total, count, n_msgs = float(totals[-1]), int(counts[-1]), n_msgs + len(values)
        has_prev, prev = True, float(average[-1]) if known[-1] else None
    state.update((total, count, n_msgs, has_prev, prev))


def average_changelog_stream(readings: DataFrame) -> DataFrame:
    """A stream of readings → the per-sensor average as retract and add
    messages, in ``seq`` order within each micro-batch; sums, counts and
    the last emitted average live in keyed state."""
    schema = "id string, change_no long, is_add boolean, avg_temp double"
    state = "s double, c long, n_msgs long, has_prev boolean, prev double"
    return readings.select("id", "seq", "temperature").groupBy("id").applyInPandasWithState(
        _average_changelog, schema, state, "append", GroupStateTimeout.NoTimeout
    )


# ------------------------------------------------------------------ late rows as a side output


def _late_rows(size_ms: int, lateness_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        for pdf in batches:
            start = (pdf["timestamp"] // size_ms) * size_ms
            late = pdf[(wm > 0) & (wm >= start + size_ms + lateness_ms)]
            if len(late):
                yield late.assign(window_start_ms=(late["timestamp"] // size_ms) * size_ms)[
                    ["seq", "id", "timestamp", "temperature", "window_start_ms"]]

    return run


def late_readings_stream(readings: DataFrame, size_ms: int = 5000, disorder: str = "3 seconds",
                         lateness_ms: int = 3000) -> DataFrame:
    """The readings a windowed count drops as too late, as their own stream.

    The rows are watermarked with the disorder bound; a keyed-state
    function without timeouts sees every row, including those the windowed
    count's late filter removes, and compares each row's window end plus
    the allowed lateness with the current watermark."""
    schema = "seq long, id string, timestamp long, temperature double, window_start_ms long"
    return (
        readings.withColumn("ts", F.timestamp_millis("timestamp"))
        .withWatermark("ts", disorder)
        .groupBy("id")
        .applyInPandasWithState(_late_rows(size_ms, lateness_ms), schema, "unused int", "append",
                                GroupStateTimeout.NoTimeout)
        .withColumn("window_start", F.timestamp_millis("window_start_ms"))
        .drop("window_start_ms")
    )


# ------------------------------------------------------------------ count windows


def _count_blocks(size: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        blocks, pending = (int(state.get[0]), json.loads(state.get[1])) if state.exists else (0, [])
        frames = [b for b in batches]
        if frames:
            pdf = pd.concat(frames).sort_values(["timestamp", "seq"], kind="stable")
            pending += [[int(s), None if pd.isna(t) else float(t)] for s, t in zip(pdf["seq"], pdf["temperature"])]
        out = []
        while len(pending) >= size:
            chunk, pending = pending[:size], pending[size:]
            blocks += 1
            temps = [t for _, t in chunk if t is not None]
            out.append((key[0], blocks, chunk[0][0], chunk[-1][0], sum(temps) if temps else None))
        state.update((blocks, json.dumps(pending)))
        if out:
            yield pd.DataFrame(out, columns=["id", "block", "first_seq", "last_seq", "sum_temp"])

    return run


def count_windows_stream(readings: DataFrame, size: int = 5) -> DataFrame:
    """Blocks of ``size`` consecutive readings per sensor on a stream, in
    arrival order across micro-batches (time order within a batch); only
    full blocks are emitted, the rest wait in keyed state."""
    schema = "id string, block long, first_seq long, last_seq long, sum_temp double"
    return readings.select("id", "seq", "timestamp", "temperature").groupBy("id").applyInPandasWithState(
        _count_blocks(size), schema, "blocks long, pending string", "append", GroupStateTimeout.NoTimeout
    )


# ------------------------------------------------------------------ OVER frames in event-time order


def _ordered_running(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        buffered_s, total, count, minimum, last_ts, last_seq = state.get
        buffered = [tuple(x) for x in json.loads(buffered_s)]
    else:
        buffered, total, count, minimum, last_ts, last_seq = [], None, 0, None, None, None
    pending = {(r[0], r[1]) for r in buffered}
    for pdf in batches:
        for seq, ts, temp in zip(pdf["seq"], pdf["timestamp"], pdf["temperature"]):
            row = (int(ts), int(seq), None if pd.isna(temp) else float(temp))
            late = last_ts is not None and (row[0], row[1]) <= (last_ts, last_seq)
            if not late and (row[0], row[1]) not in pending:
                buffered.append(row)
                pending.add((row[0], row[1]))
    wm = state.getCurrentWatermarkMs()
    buffered.sort()
    out = []
    while buffered and buffered[0][0] <= wm:
        ts, seq, temp = buffered.pop(0)
        if temp is not None:
            total = temp if total is None else total + temp
            minimum = temp if minimum is None else min(minimum, temp)
            count += 1
        last_ts, last_seq = ts, seq
        out.append((seq, key[0], ts, total, minimum))
    if buffered:
        state.setTimeoutTimestamp(max(buffered[0][0], wm + 1))
    state.update((json.dumps(buffered), total, count, minimum, last_ts, last_seq))
    if out:
        yield pd.DataFrame(out, columns=["seq", "id", "timestamp", "sum_temp", "min_temp"])


def running_over_event_time_stream(readings: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Per sensor, the sum and minimum over all earlier readings and itself
    in (event time, seq) order, on a stream.

    Readings are held in keyed state until the watermark (``delay`` behind
    the newest event time) passes them, then released in order and folded
    into the running sum and minimum; an event-time timer releases a key's
    readings when no new data comes for it.  A reading older than one
    already released is too late for its place and is not emitted; copies
    of a reading are taken once."""
    schema = "seq long, id string, timestamp long, sum_temp double, min_temp double"
    state = "buffered string, total double, count long, minimum double, last_ts long, last_seq long"
    return (
        readings.withColumn("_ts", F.timestamp_millis("timestamp"))
        .withWatermark("_ts", delay)
        .groupBy("id")
        .applyInPandasWithState(_ordered_running, schema, state, "append", GroupStateTimeout.EventTimeTimeout)
    )


def _over_frames(k: int, span_ms: int):
    """Release buffered readings in (time, seq) order once the watermark
    passes them and compute four frames per reading: unbounded range
    (ties included), unbounded rows, ``span_ms`` range and ``k`` rows."""

    def agg(values):
        vals = [v for v in values if v is not None]
        return (sum(vals), min(vals)) if vals else (None, None)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            buffered_s, tail_s, total, count, minimum, last_ts, last_seq = state.get
            buffered = [tuple(x) for x in json.loads(buffered_s)]
            tail = [tuple(x) for x in json.loads(tail_s)]
        else:
            buffered, tail, total, count, minimum, last_ts, last_seq = [], [], None, 0, None, None, None
        # Copies of a reading (same seq) are taken once: a copy of a buffered
        # reading is skipped, a copy of a released one is behind the order.
        pending = {(r[0], r[1]) for r in buffered}
        for pdf in batches:
            for seq, ts, temp in zip(pdf["seq"], pdf["timestamp"], pdf["temperature"]):
                row = (int(ts), int(seq), None if pd.isna(temp) else float(temp))
                if (row[0], row[1]) in pending:
                    continue
                if last_ts is None or (row[0], row[1]) > (last_ts, last_seq):
                    buffered.append(row)
                    pending.add((row[0], row[1]))
        wm = state.getCurrentWatermarkMs()
        buffered.sort()
        ready = [r for r in buffered if r[0] <= wm]
        buffered = [r for r in buffered if r[0] > wm]
        out = []
        i = 0
        while i < len(ready):
            j = i
            while j < len(ready) and ready[j][0] == ready[i][0]:
                j += 1
            group = ready[i:j]
            # Running totals for the rows frame, row by row; the range frame
            # takes the whole group of equal times at once.
            rows_totals = []
            for ts, seq, temp in group:
                if temp is not None:
                    total = temp if total is None else total + temp
                    minimum = temp if minimum is None else min(minimum, temp)
                    count += 1
                rows_totals.append((total, minimum))
            range_total, range_min = total, minimum
            tail.extend(group)
            # Keep what the bounded frames of this and later groups can need:
            # the last k rows before the group, and rows within the span.
            horizon = group[0][0] - span_ms
            keep_from = max(0, len(tail) - (k + len(group)))
            tail = [r for idx, r in enumerate(tail) if idx >= keep_from or r[0] >= horizon]
            for n, ((ts, seq, temp), (rt, rm)) in enumerate(zip(group, rows_totals)):
                upto = len(tail) - len(group) + n + 1
                last_k = tail[max(0, upto - k - 1):upto]
                in_span = [r[2] for r in tail if ts - span_ms <= r[0] <= ts]
                s_k, m_k = agg([r[2] for r in last_k])
                s_r, m_r = agg(in_span)
                out.append((seq, key[0], ts, range_total, range_min, rt, rm, s_r, m_r, s_k, m_k))
            last_ts, last_seq = group[-1][0], group[-1][1]
            i = j
        if buffered:
            state.setTimeoutTimestamp(max(buffered[0][0], wm + 1))
        state.update((json.dumps(buffered), json.dumps(tail), total, count, minimum, last_ts, last_seq))
        if out:
            yield pd.DataFrame(out, columns=["seq", "id", "timestamp", "sum_range_all", "min_range_all",
                                             "sum_rows_all", "min_rows_all", "sum_range_span", "min_range_span",
                                             "sum_rows_k", "min_rows_k"])

    return run


def over_frames_stream(readings: DataFrame, k: int = 10, span_ms: int = 60_000, delay: str = "1 hour") -> DataFrame:
    """The four OVER frames per sensor on a stream, in event-time order:
    sum and minimum from the first reading up to the reading's time (ties
    included), over all earlier readings and itself, over the preceding
    ``span_ms`` (both ends included) and over it and the ``k`` readings
    before it.  Readings wait in keyed state until the watermark passes
    them; the state keeps only the readings the bounded frames still need."""
    schema = ("seq long, id string, timestamp long, sum_range_all double, min_range_all double, "
              "sum_rows_all double, min_rows_all double, sum_range_span double, min_range_span double, "
              "sum_rows_k double, min_rows_k double")
    state = ("buffered string, tail string, total double, count long, minimum double, last_ts long, "
             "last_seq long")
    return (
        readings.withColumn("_ts", F.timestamp_millis("timestamp"))
        .withWatermark("_ts", delay)
        .groupBy("id")
        .applyInPandasWithState(_over_frames(k, span_ms), schema, state, "append",
                                GroupStateTimeout.EventTimeTimeout)
    )


# ------------------------------------------------------------------ event sequences


def _sequence_matches(pattern: list[str], limit_us: int):
    n = len(pattern)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            buffered_s, tail_s, last_ts, last_id = state.get
            buffered = [tuple(x) for x in json.loads(buffered_s)]
            tail = [tuple(x) for x in json.loads(tail_s)]
        else:
            buffered, tail, last_ts, last_id = [], [], None, None
        pending = {(r[0], r[1]) for r in buffered}
        for pdf in batches:
            for ts_us, event_id, etype in zip(pdf["ts_us"], pdf["event_id"], pdf["event_type"]):
                row = (int(ts_us), int(event_id), etype)
                late = last_ts is not None and (row[0], row[1]) <= (last_ts, last_id)
                if not late and (row[0], row[1]) not in pending:
                    buffered.append(row)
                    pending.add((row[0], row[1]))
        wm_us = state.getCurrentWatermarkMs() * 1000
        buffered.sort()
        out = []
        while buffered and buffered[0][0] <= wm_us:
            row = buffered.pop(0)
            tail = (tail + [row])[-n:]
            last_ts, last_id = row[0], row[1]
            if len(tail) == n and [r[2] for r in tail] == pattern and tail[-1][0] - tail[0][0] <= limit_us:
                out.append((key[0], tail[0][1], tail[-1][1], tail[0][0], tail[-1][0]))
        if buffered:
            state.setTimeoutTimestamp(max(buffered[0][0] // 1000, wm_us // 1000 + 1))
        state.update((json.dumps(buffered), json.dumps(tail), last_ts, last_id))
        if out:
            yield pd.DataFrame(out, columns=["user_id", "first_event_id", "last_event_id", "first_us", "last_us"])

    return run


def sequence_matches_stream(events: DataFrame, pattern: list[str], limit_us: int,
                            delay: str = "1 hour") -> DataFrame:
    """Runs of ``len(pattern)`` consecutive events of a user, in (event
    time, event_id) order, whose types equal ``pattern`` and whose span is
    at most ``limit_us``, on a stream.  Events wait in keyed state until
    the watermark passes them and are matched in order; state keeps only
    the last ``len(pattern)`` released events of each user."""
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withWatermark("ts", delay).select(
        "user_id", "ts", F.unix_micros("ts").alias("ts_us"), "event_id",
        F.lower(F.trim("event_type")).alias("event_type"))
    schema = "user_id long, first_event_id long, last_event_id long, first_us long, last_us long"
    state = "buffered string, tail string, last_ts long, last_id long"
    return (
        e.groupBy("user_id")
        .applyInPandasWithState(_sequence_matches(list(pattern), limit_us), schema, state, "append",
                                GroupStateTimeout.EventTimeTimeout)
        .select("user_id", "first_event_id", "last_event_id", F.timestamp_micros("first_us").alias("first_ts"),
                F.timestamp_micros("last_us").alias("last_ts"))
    )
