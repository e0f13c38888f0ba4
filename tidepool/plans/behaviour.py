"""User-behaviour reports over the app and web event log.

Events repeated with the same ``event_id`` are copies and count once;
``event_type`` is compared trimmed and lower-cased.  Windows are UTC.
Grouped counts use Spark's partial (map-side) aggregation, so the load-test
account that holds a tenth of the rows never lands whole on one task;
per-user ordered work goes through ``operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.network import ipv4_to_number
from tidepool.operators import scan
from tidepool.operators.joins import interval_join, range_lookup, version_intervals
from tidepool.operators.sketch import approximate_distinct
from tidepool.session import work_dir
from tidepool.sinks.files import read_result, write_result, write_split
from tidepool.sources.tables import read_table

HOUR_US = 3_600_000_000


def behaviour_events(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Distinct events with a normalised ``event_type``, optionally only
    those matching ``where``.

    Copies of an event are identical rows, so a row condition gives the
    same result before or after removing copies; it is applied first, where
    its null checks reach the parquet scan and fewer rows are shuffled by
    ``event_id``."""
    events = read_table(spark, root, "behaviour_events").withColumn("event_type", F.lower(F.trim("event_type")))
    if where is not None:
        events = events.where(where)
    return events.dropDuplicates(["event_id"])


def _window_cols(w: str = "w"):
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def _time_bucket(spark: SparkSession, root: str, col: str = "ts"):
    """Buckets of a timestamp column of the stored event table (``scan.order_buckets``)."""
    micros = F.unix_micros(F.col(col))
    return scan.order_buckets(read_table(spark, root, "behaviour_events"), micros)(micros)


# ------------------------------------------------------------------ new-user flag and location


def with_new_user_flag(events: DataFrame) -> DataFrame:
    """Add ``is_new`` (the client's flag, else derived: true on the user's
    first UTC day) and ``derived``.

    The first day per user is a grouped minimum (combined on the map side)
    joined back on ``user_id``.  Adaptive execution broadcasts the per-user
    table when it is small and otherwise splits the partition of a hot user
    (the load-test account) into several tasks, replicating its one-row
    match, so no extra pass is paid when keys are even."""
    first = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).groupBy("user_id").agg(
        F.min(F.to_date("ts")).alias("_first_day")
    )
    e = events.join(first, "user_id", "left")
    derived_flag = F.when(F.col("user_id").isNotNull() & F.col("ts").isNotNull(),
                          F.to_date("ts") == F.col("_first_day"))
    return e.withColumn("derived", F.col("is_new").isNull() & derived_flag.isNotNull()).withColumn(
        "is_new", F.coalesce(F.col("is_new"), derived_flag)
    ).drop("_first_day")


def with_location(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Add ``ip_num`` and the matching block's province, city, carrier,
    lat and lon (all null when the address is invalid or in a gap)."""
    ranges = read_table(spark, root, "ip_ranges")
    return range_lookup(events, ipv4_to_number(F.col("ip")), ranges).withColumnRenamed("_k", "ip_num")


def new_user_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event with its new-or-returning flag."""
    return with_new_user_flag(behaviour_events(spark, root)).select("event_id", "user_id", "is_new", "derived")


def ip_geo_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Province, city, carrier and coordinates of each event's IPv4 address."""
    return with_location(spark, root, behaviour_events(spark, root)).select(
        "event_id", "ip_num", "province", "city", "carrier", "lat", "lon"
    )


def new_users_by_os(spark: SparkSession, root: str) -> DataFrame:
    """New and returning events and users per operating system and overall."""
    e = with_new_user_flag(behaviour_events(spark, root)).where(F.col("is_new").isNotNull())
    g = e.groupingSets([["os", "is_new"], ["is_new"]], "os", "is_new").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"),
        F.grouping_id().alias("_g"),
    )
    return g.select((F.col("_g") != 0).alias("all_os"), "os", "is_new", "events", "users")


def new_users_by_province(spark: SparkSession, root: str) -> DataFrame:
    """New and returning events and users per province of the address."""
    e = with_location(spark, root, with_new_user_flag(behaviour_events(spark, root))).where(
        F.col("is_new").isNotNull()
    )
    return e.groupBy("province", "is_new").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


GROUPINGS = {
    "os": ["os"],
    "all": [],
    "province": ["province"],
    "os_province": ["os", "province"],
    "carrier_province": ["carrier", "province"],
    "carrier": ["carrier"],
}


def multi_dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event counts for six dimension combinations, each split by the
    new-user flag, as one grouping-sets aggregation."""
    e = with_location(spark, root, with_new_user_flag(behaviour_events(spark, root))).where(
        F.col("is_new").isNotNull()
    )
    dims = ["os", "province", "carrier"]
    sets = [cols + ["is_new"] for cols in GROUPINGS.values()]
    g = e.groupingSets(sets, *dims, "is_new").agg(F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_g"))
    # grouping_id sets a bit for every column left out, first column highest.
    label = None
    for name, cols in GROUPINGS.items():
        gid = sum(1 << (len(dims) - i) for i, d in enumerate(dims) if d not in cols)
        cond = F.col("_g") == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return g.select(label.alias("grouping"), "os", "province", "carrier", "is_new", "events")


def periodic_dimension_counts(spark: SparkSession, root: str, period: str = "10 minutes",
                              start: str | None = None, end: str | None = None) -> DataFrame:
    """New and returning events per operating system for every period,
    optionally only for event times in ``[start, end)``."""
    e = with_new_user_flag(behaviour_events(spark, root)).where(
        F.col("ts").isNotNull() & F.col("is_new").isNotNull()
    )
    if start:
        e = e.where(F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end:
        e = e.where(F.col("ts") < F.to_timestamp(F.lit(end)))
    return e.groupBy(F.window("ts", period).alias("w"), "os", "is_new").agg(F.count(F.lit(1)).alias("events")) \
        .select(*_window_cols(), "os", "is_new", "events")


def behaviour_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily events, users, new users, purchases and revenue per province
    and operating system, written partitioned by day."""
    e = with_location(spark, root, with_new_user_flag(behaviour_events(spark, root))).where(F.col("ts").isNotNull())
    purchase = F.col("event_type") == "purchase"
    report = e.groupBy(F.to_date("ts").alias("day"), "province", "os").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("is_new"), F.col("user_id"))).alias("new_users"),
        F.count(F.when(purchase, F.lit(1))).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    out = work_dir(spark, "behaviour_daily_report")
    write_result(report, out, partition_by=["day"])
    return read_result(spark, out, report.schema).select(
        F.col("day").cast("date").alias("day"), "province", "os", "events", "users", "new_users", "purchases", "revenue"
    )


# ------------------------------------------------------------------ windows


def sliding_top_products(spark: SparkSession, root: str, n: int = 3, size: str = "5 minutes",
                         slide: str = "1 minute") -> DataFrame:
    """Top ``n`` (category, product) per event type in sliding windows."""
    e = behaviour_events(spark, root, F.col("ts").isNotNull() & F.col("product").isNotNull())
    counts = e.groupBy(F.window("ts", size, slide).alias("w"), "event_type", "category", "product").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    w = Window.partitionBy("w", "event_type").orderBy(
        F.desc("cnt"), F.asc_nulls_last("product"), F.asc_nulls_last("category")
    )
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        *_window_cols(), "event_type", "rank", "category", "product", "cnt"
    )


def sliding_type_counts(spark: SparkSession, root: str, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Events per type in one-hour windows sliding every quarter hour."""
    e = behaviour_events(spark, root, F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    return e.groupBy(F.window("ts", size, slide).alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    ).select(*_window_cols(), "event_type", "events")


def arrival_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Events per type in hourly windows of arrival time."""
    e = behaviour_events(spark, root, F.col("event_type").isNotNull())
    return e.groupBy(F.window("arrival_ts", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    ).select(*_window_cols(), "event_type", "events")


def hourly_totals_all_keys(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per hour over the whole stream."""
    e = behaviour_events(spark, root, F.col("ts").isNotNull())
    return e.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    ).select(*_window_cols(), "events", "users")


def _visitor_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "behaviour_events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    ).select("user_id", F.window("ts", "1 hour").alias("w"))


def unique_visitors_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per hour (copies change nothing)."""
    return _visitor_rows(spark, root).groupBy("w").agg(F.countDistinct("user_id").alias("uv")).select(
        *_window_cols(), "uv"
    )


def unique_visitors_hourly_approx(spark: SparkSession, root: str, log_entries: int = 12) -> DataFrame:
    """Estimated distinct users per hour from a sketch of fixed size per
    window; exact while a window has fewer users than the sketch entries."""
    return approximate_distinct(_visitor_rows(spark, root), ["w"], "user_id", log_entries, "uv_est").select(*_window_cols(), "uv_est")


def channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour by channel and type, and per hour and type over all channels."""
    e = behaviour_events(spark, root, F.col("ts").isNotNull() & F.col("event_type").isNotNull()) \
        .withColumn("window_start", F.date_trunc("hour", "ts"))
    g = e.groupingSets([["window_start", "channel", "event_type"], ["window_start", "event_type"]],
                       "window_start", "channel", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_g"))
    return g.select("window_start", (F.col("_g") != 0).alias("all_channels"), "channel", "event_type", "events")


# ------------------------------------------------------------------ per-user sequences


def user_sessions(spark: SparkSession, root: str, gap_hours: int = 6) -> DataFrame:
    """Sessions per user that end after ``gap_hours`` without activity.

    Events are first put together within time buckets, so the hot user is
    split across tasks.  What is left are parts of sessions, of which a user
    has one per ``gap_hours`` and bucket at most; those that go on in the next
    bucket are joined by scans over each user's parts."""
    gap = gap_hours * HOUR_US
    e = behaviour_events(spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    e = e.select("user_id", F.unix_micros("ts").alias("_t"), _time_bucket(spark, root).alias("_bucket"),
                 (F.col("event_type") == "purchase").alias("_purchase"))

    def starts(time: str, prev: Column) -> Column:
        return F.when(F.coalesce(F.col(time) - prev > gap, F.lit(True)), F.col(time))

    w = Window.partitionBy("user_id", "_bucket").orderBy("_t")
    parts = e.withColumn("_open", starts("_t", F.lag("_t").over(w))).withColumn("_from", F.max("_open").over(w))
    parts = parts.groupBy("user_id", "_bucket", "_from").agg(
        F.max("_t").alias("_to"), F.count(F.lit(1)).alias("events"), F.count_if("_purchase").alias("purchases")
    )
    prev = scan.running(parts, ["user_id"], ["_from"], None, {"_prev": ("max", "_to")}, exclusive=True)
    opened = prev.withColumn("_open", starts("_from", F.col("_prev")))
    s = scan.running(opened, ["user_id"], ["_from"], None, {"_start": ("max", "_open")})
    return s.groupBy("user_id", "_start").agg(
        F.max("_to").alias("_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    ).select(
        "user_id", F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros(F.col("_end") + gap).alias("session_end"), "events", "purchases",
    )


def _consecutive_matches(events: DataFrame, bucket, pattern: list[str], limit_us: int,
                         block: int = 8192) -> DataFrame:
    """Runs of ``len(pattern)`` consecutive events per user (by ts, event_id)
    whose types equal ``pattern`` and whose span is at most ``limit_us``.

    Row numbers come from the bucketed scan; rows are then cut into blocks
    of consecutive numbers with the next ``len(pattern) - 1`` rows copied in,
    so ``lead`` works inside each block and no user is one task."""
    n = len(pattern)
    e = events.withColumn("_t", F.unix_micros("ts"))
    numbered = scan.row_numbers(e, ["user_id"], ["_t", "event_id"], bucket)
    h = scan.with_row_halo(numbered, ["user_id"], "rn", block, after=n - 1)
    w = Window.partitionBy("user_id", "_block").orderBy("rn")
    cols = {}
    for i in range(1, n):
        cols[f"_type{i}"] = F.lead("event_type", i).over(w)
        cols[f"_rn{i}"] = F.lead("rn", i).over(w)
    last_t = F.lead("_t", n - 1).over(w)
    last_id = F.lead("event_id", n - 1).over(w)
    last_ts = F.lead("ts", n - 1).over(w)
    x = h.select("*", *[c.alias(k) for k, c in cols.items()], last_t.alias("_last_t"),
                 last_id.alias("last_event_id"), last_ts.alias("last_ts"))
    cond = (~F.col("_halo")) & (F.col("event_type") == pattern[0])
    for i in range(1, n):
        cond = cond & (F.col(f"_type{i}") == pattern[i]) & (F.col(f"_rn{i}") == F.col("rn") + i)
    cond = cond & (F.col("_last_t") - F.col("_t") <= limit_us)
    return x.where(cond).select(
        "user_id", F.col("event_id").alias("first_event_id"), "last_event_id",
        F.col("ts").alias("first_ts"), "last_ts",
    )


def login_failure_alerts(spark: SparkSession, root: str, n: int = 3, limit_s: int = 60) -> DataFrame:
    """Every run of ``n`` consecutive failed logins of a user within
    ``limit_s`` seconds; successful logins break runs, other events do not."""
    logins = F.col("event_type").isin("login_ok", "login_fail")
    e = behaviour_events(spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull() & logins)
    return _consecutive_matches(e, _time_bucket(spark, root), ["login_fail"] * n, limit_s * 1_000_000)


def view_cart_purchase_sequences(spark: SparkSession, root: str, limit_minutes: int = 30) -> DataFrame:
    """Consecutive view, cart, purchase events of a user within the limit."""
    e = behaviour_events(spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return _consecutive_matches(e, _time_bucket(spark, root), ["view", "cart", "purchase"],
                                limit_minutes * 60_000_000)


def latest_follow_status(spark: SparkSession, root: str) -> DataFrame:
    """Final follow or unfollow status per (user, target) by event time."""
    e = behaviour_events(
        spark, root, F.col("event_type").isin("follow", "unfollow") & F.col("user_id").isNotNull()
        & F.col("target_id").isNotNull() & F.col("ts").isNotNull()
    )
    latest = F.max(F.struct("ts", "event_id", "event_type"))
    return e.groupBy("user_id", "target_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("actions")).select(
        "user_id", "target_id", F.col("_l.event_type").alias("status"), F.col("_l.ts").alias("status_ts"), "actions"
    )


def user_state_profile(spark: SparkSession, root: str, recent: int = 5) -> DataFrame:
    """Per user: last event type, the last ``recent`` types (newest first),
    event count, spend, mean purchase and counts by type.

    Totals come from a two-level aggregation (user and type, then user);
    the recent types from ``row_number() <= recent``, which is limited per
    task before the shuffle, so neither part gathers a user's events."""
    e = behaviour_events(spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    by_type = e.groupBy("user_id", F.coalesce("event_type", F.lit("null")).alias("_type")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_spend"),
        F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))).alias("_p_sum"),
        F.count(F.when(F.col("event_type") == "purchase", F.col("amount"))).alias("_p_cnt"),
    )
    totals = by_type.groupBy("user_id").agg(
        F.sum("_n").alias("events"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        (F.sum("_p_sum").cast("double") / F.sum("_p_cnt")).alias("mean_purchase"),
        F.map_from_entries(F.collect_list(F.struct("_type", "_n"))).alias("by_type"),
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("event_id"))
    last = e.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= recent).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("_r", "event_type"))).alias("_recent")
    )
    return totals.join(last, "user_id").select(
        "user_id", F.col("_recent")[0]["event_type"].alias("last_type"),
        F.transform("_recent", lambda x: x["event_type"]).alias("recent"),
        "events", "spend", "mean_purchase", "by_type",
    )


def over_arrival_time(spark: SparkSession, root: str, span_s: int = 60, k: int = 10) -> DataFrame:
    """Per user, counts over four frames ordered by arrival time."""
    e = behaviour_events(spark, root, F.col("user_id").isNotNull()).select(
        "event_id", "user_id", F.unix_micros("arrival_ts").alias("_a")
    )
    span = span_s * 1_000_000
    raw = read_table(spark, root, "behaviour_events")
    width = scan.bucket_width(raw, F.unix_micros("arrival_ts"), minimum=span)
    bucket = scan.order_buckets(raw, F.unix_micros("arrival_ts"))(F.col("_a"))
    e = e.withColumn("_one", F.lit(1))
    e = scan.running(e, ["user_id"], ["_a", "event_id"], bucket, {"c_rows_all": ("count", "_one")})
    e = scan.running(e, ["user_id"], ["_a"], bucket, {"c_range_all": ("count", "_one")}, frame="range")
    h = scan.with_time_halo(e, F.col("_a"), width, span)
    w = Window.partitionBy("user_id", "_block").orderBy("_a").rangeBetween(-span, 0)
    h = h.withColumn("c_range_1m", F.count(F.lit(1)).over(w)).where(~F.col("_halo"))
    return h.select(
        "event_id", "user_id", "c_range_all", "c_rows_all", "c_range_1m",
        F.least(F.col("c_rows_all"), F.lit(k + 1)).cast("bigint").alias("c_rows_10"),
    )


# ------------------------------------------------------------------ joins of two streams


def _clicks_and_purchases(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    e = behaviour_events(spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return e.where(F.col("event_type") == "click"), e.where(F.col("event_type") == "purchase")


def window_join_click_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a user's click and purchase in the same UTC day."""
    clicks, purchases = _clicks_and_purchases(spark, root)
    c = clicks.select("user_id", F.window("ts", "1 day").alias("w"), F.col("event_id").alias("click_id"))
    p = purchases.select("user_id", F.window("ts", "1 day").alias("w"), F.col("event_id").alias("purchase_id"))
    return c.join(p, ["user_id", "w"]).select("user_id", *_window_cols(), "click_id", "purchase_id")


def interval_join_view_purchase(spark: SparkSession, root: str, within_hours: int = 1) -> DataFrame:
    """Pairs of a product view and the same user's purchase of that product
    within the following hour, both bounds included."""
    e = behaviour_events(
        spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("product").isNotNull()
    )
    views = e.where(F.col("event_type") == "view").select(
        "user_id", "product", F.col("event_id").alias("view_id"), F.col("ts").alias("view_ts"))
    buys = e.where(F.col("event_type") == "purchase").select(
        "user_id", "product", F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_ts"))
    pairs = interval_join(views, buys, ["user_id", "product"], "view_ts", "purchase_ts", 0,
                          within_hours * HOUR_US, HOUR_US)
    gap_ms = F.floor((F.unix_micros("purchase_ts") - F.unix_micros("view_ts")) / 1000).cast("bigint")
    return pairs.select("view_id", "purchase_id", "user_id", "product", gap_ms.alias("gap_ms"))


def window_cogroup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, purchases and spend per user and UTC day, either side may be empty."""
    clicks, purchases = _clicks_and_purchases(spark, root)
    both = clicks.select("user_id", "ts", F.lit(1).alias("_c"), F.lit(0).alias("_p"),
                         F.lit(None).cast("decimal(12,2)").alias("amount")).unionByName(
        purchases.select("user_id", "ts", F.lit(0).alias("_c"), F.lit(1).alias("_p"), "amount"))
    return both.groupBy("user_id", F.window("ts", "1 day").alias("w")).agg(
        F.sum("_c").cast("bigint").alias("clicks"), F.sum("_p").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
    ).select("user_id", *_window_cols(), "clicks", "purchases", "spend")


def connect_co_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events and order events mapped to one tag type, each row
    to zero or more tags: an event's type, category and product; an order
    event's kind and transaction."""
    e = behaviour_events(spark, root).select(
        F.lit("behaviour").alias("source"), F.col("event_id").alias("ref"), "user_id",
        F.explode(F.filter(F.array("event_type", "category", "product"), lambda x: x.isNotNull())).alias("tag"),
    )
    o = read_table(spark, root, "order_events").select(
        F.lit("order").alias("source"), F.col("event_id").alias("ref"), "user_id",
        F.explode(F.filter(F.array("kind", "txn_id"), lambda x: x.isNotNull())).alias("tag"),
    )
    return e.unionByName(o)


# ------------------------------------------------------------------ routing and rules


def side_outputs_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Route events to named outputs by predicates (a row may match
    several; ``main`` takes the rest), written one folder per output."""
    e = behaviour_events(spark, root)
    rules = {
        "purchase": F.col("event_type") == "purchase",
        "login_fail": F.col("event_type") == "login_fail",
        "late": F.col("ts").isNotNull() & (F.unix_micros("arrival_ts") - F.unix_micros("ts") > 60_000_000),
        "bad_ip": ipv4_to_number(F.col("ip")).isNull(),
    }
    tags = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]),
                    lambda x: x.isNotNull())
    routed = e.select("event_id", tags.alias("_tags")).select(
        "event_id", F.explode(F.when(F.size("_tags") == 0, F.array(F.lit("main"))).otherwise(F.col("_tags"))).alias("tag")
    )
    out = work_dir(spark, "side_outputs_by_rule")
    write_split(routed, out, "tag")
    return read_result(spark, out, routed.schema).select("tag", "event_id")


def match_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Events matched against the rule versions in force at their time.

    Rule versions get validity intervals; the (size-checked, broadcast)
    rule table is joined on event type and interval, and the version's
    channel and minimum amount are then checked."""
    r = version_intervals(rules, "rule_id", "valid_from", "version").select(
        "rule_id", "version", "valid_from", "_valid_to", F.col("event_type").alias("_r_type"),
        F.col("channel").alias("_r_channel"), "min_amount", "action", "label",
    )
    e = events.where(F.col("ts").isNotNull())
    cond = (e["event_type"] == r["_r_type"]) & (e["ts"] >= r["valid_from"]) & (
        r["_valid_to"].isNull() | (e["ts"] < r["_valid_to"]))
    j = e.join(r, cond, "inner").where(
        (F.col("_r_channel").isNull() | (F.col("_r_channel") == F.col("channel")))
        & (F.col("min_amount").isNull() | (F.col("amount").isNotNull() & (F.col("amount") >= F.col("min_amount"))))
    )
    return j.select("event_id", "rule_id", "version", "action", "label")


def apply_versioned_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each event matched against the version of each rule in force at its time."""
    return match_rules(behaviour_events(spark, root), read_table(spark, root, "event_rules"))


# Result SQL for DuckDB over the same tables; the tests compare each job with it.

EVENTS_SQL = """
SELECT * REPLACE (lower(trim(event_type)) AS event_type)
FROM (SELECT DISTINCT ON (event_id) * FROM behaviour_events)
"""

FLAGGED_SQL = f"""
WITH e AS ({EVENTS_SQL}),
fd AS (SELECT user_id, MIN(CAST(timezone('UTC', ts) AS DATE)) AS first_day FROM e
       WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id)
SELECT e.*,
       COALESCE(e.is_new, CASE WHEN e.user_id IS NOT NULL AND e.ts IS NOT NULL
                               THEN CAST(timezone('UTC', e.ts) AS DATE) = fd.first_day END) AS flag,
       e.is_new IS NULL AND e.user_id IS NOT NULL AND e.ts IS NOT NULL AS derived
FROM e LEFT JOIN fd USING (user_id)
"""

IPNUM_SQL = """
CASE WHEN regexp_full_match(trim(ip), '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
      AND list_bool_and(list_transform(string_split(trim(ip), '.'), lambda x: CAST(x AS INTEGER) <= 255))
     THEN list_reduce(list_transform(string_split(trim(ip), '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
END
"""

LOCATED_SQL = f"""
WITH f AS ({FLAGGED_SQL}), n AS (SELECT f.*, {IPNUM_SQL} AS ip_num FROM f)
SELECT n.*, r.province, r.city, r.carrier, r.lat, r.lon
FROM n LEFT JOIN ip_ranges r ON n.ip_num BETWEEN r.ip_lo AND r.ip_hi
"""

NEW_USER_FLAG_SQL = f"SELECT event_id, user_id, flag AS is_new, derived FROM ({FLAGGED_SQL})"

IP_GEO_ENRICH_SQL = f"SELECT event_id, ip_num, province, city, carrier, lat, lon FROM ({LOCATED_SQL})"

NEW_USERS_BY_OS_SQL = f"""
WITH f AS ({FLAGGED_SQL})
SELECT FALSE AS all_os, os, flag AS is_new, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM f WHERE flag IS NOT NULL GROUP BY os, flag
UNION ALL
SELECT TRUE, NULL, flag, COUNT(*), COUNT(DISTINCT user_id) FROM f WHERE flag IS NOT NULL GROUP BY flag
"""

NEW_USERS_BY_PROVINCE_SQL = f"""
SELECT province, flag AS is_new, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM ({LOCATED_SQL}) WHERE flag IS NOT NULL GROUP BY province, flag
"""

MULTI_DIMENSION_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM ({LOCATED_SQL}) WHERE flag IS NOT NULL)
SELECT 'os' AS grouping, os, NULL AS province, NULL AS carrier, flag AS is_new, COUNT(*) AS events FROM l GROUP BY os, flag
UNION ALL SELECT 'all', NULL, NULL, NULL, flag, COUNT(*) FROM l GROUP BY flag
UNION ALL SELECT 'province', NULL, province, NULL, flag, COUNT(*) FROM l GROUP BY province, flag
UNION ALL SELECT 'os_province', os, province, NULL, flag, COUNT(*) FROM l GROUP BY os, province, flag
UNION ALL SELECT 'carrier_province', NULL, province, carrier, flag, COUNT(*) FROM l GROUP BY carrier, province, flag
UNION ALL SELECT 'carrier', NULL, NULL, carrier, flag, COUNT(*) FROM l GROUP BY carrier, flag
"""

PERIODIC_DIMENSION_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(ts) / 600) * 600 + 600) AS window_end,
       os, flag AS is_new, COUNT(*) AS events
FROM ({FLAGGED_SQL}) WHERE ts IS NOT NULL AND flag IS NOT NULL GROUP BY 1, 2, os, flag
"""

BEHAVIOUR_DAILY_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, province, os, COUNT(*) AS events,
       COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT CASE WHEN flag THEN user_id END) AS new_users,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(amount) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS revenue
FROM ({LOCATED_SQL}) WHERE ts IS NOT NULL GROUP BY 1, province, os
"""

SLIDING_TYPE_COUNTS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE ts IS NOT NULL AND event_type IS NOT NULL),
w AS (SELECT e.*, floor(epoch(ts) / 900) * 900 - k * 900 AS s FROM e, range(0, 4) t(k))
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end, event_type, COUNT(*) AS events
FROM w GROUP BY s, event_type
"""

SLIDING_TOP_PRODUCTS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE ts IS NOT NULL AND product IS NOT NULL),
w AS (SELECT e.*, floor(epoch(ts) / 60) * 60 - k * 60 AS s FROM e, range(0, 5) t(k)),
c AS (SELECT s, event_type, category, product, COUNT(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY s, event_type ORDER BY cnt DESC, product ASC NULLS LAST,
                                   category ASC NULLS LAST) AS rank FROM c)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 300) AS window_end, event_type, CAST(rank AS INTEGER) AS rank,
       category, product, cnt
FROM r WHERE rank <= 3
"""

ARRIVAL_TIME_WINDOWS_SQL = f"""
SELECT to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600 + 3600) AS window_end, event_type, COUNT(*) AS events
FROM ({EVENTS_SQL}) WHERE event_type IS NOT NULL GROUP BY 1, 2, event_type
"""

HOURLY_TOTALS_ALL_KEYS_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(ts) / 3600) * 3600 + 3600) AS window_end, COUNT(*) AS events,
       COUNT(DISTINCT user_id) AS users
FROM ({EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(ts) / 3600) * 3600 + 3600) AS window_end, COUNT(DISTINCT user_id) AS uv
FROM behaviour_events WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_STATS_SQL = f"""
WITH e AS (SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start FROM ({EVENTS_SQL})
           WHERE ts IS NOT NULL AND event_type IS NOT NULL)
SELECT window_start, FALSE AS all_channels, channel, event_type, COUNT(*) AS events FROM e GROUP BY ALL
UNION ALL
SELECT window_start, TRUE, NULL, event_type, COUNT(*) FROM e GROUP BY window_start, event_type
"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM e),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 6 HOUR THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM p)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) + INTERVAL 6 HOUR AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, sid
"""

LOGIN_FAILURE_ALERTS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL
           AND event_type IN ('login_ok', 'login_fail')),
l AS (SELECT *, lead(event_type, 1) OVER w AS t1, lead(event_type, 2) OVER w AS t2,
             lead(ts, 2) OVER w AS ts2, lead(event_id, 2) OVER w AS id2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))
SELECT user_id, event_id AS first_event_id, id2 AS last_event_id, ts AS first_ts, ts2 AS last_ts
FROM l WHERE event_type = 'login_fail' AND t1 = 'login_fail' AND t2 = 'login_fail'
  AND ts2 - ts <= INTERVAL 60 SECOND
"""

VIEW_CART_PURCHASE_SEQUENCES_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
l AS (SELECT *, lead(event_type, 1) OVER w AS t1, lead(event_type, 2) OVER w AS t2,
             lead(ts, 2) OVER w AS ts2, lead(event_id, 2) OVER w AS id2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))
SELECT user_id, event_id AS first_event_id, id2 AS last_event_id, ts AS first_ts, ts2 AS last_ts
FROM l WHERE event_type = 'view' AND t1 = 'cart' AND t2 = 'purchase' AND ts2 - ts <= INTERVAL 30 MINUTE
"""

LATEST_FOLLOW_STATUS_SQL = f"""
SELECT user_id, target_id, arg_max(event_type, (ts, event_id)) AS status, MAX(ts) AS status_ts,
       COUNT(*) AS actions
FROM ({EVENTS_SQL}) WHERE event_type IN ('follow', 'unfollow') AND user_id IS NOT NULL
  AND target_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, target_id
"""

OVER_ARRIVAL_TIME_SQL = f"""
SELECT event_id, user_id,
       COUNT(*) OVER (PARTITION BY user_id ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS c_range_all,
       COUNT(*) OVER (PARTITION BY user_id ORDER BY arrival_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS c_rows_all,
       COUNT(*) OVER (PARTITION BY user_id ORDER BY arrival_ts RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND CURRENT ROW)
         AS c_range_1m,
       COUNT(*) OVER (PARTITION BY user_id ORDER BY arrival_ts, event_id ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
         AS c_rows_10
FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL
"""

WINDOW_JOIN_CLICK_PURCHASE_SQL = f"""
WITH e AS (SELECT *, to_timestamp(floor(epoch(ts) / 86400) * 86400) AS d FROM ({EVENTS_SQL})
           WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT c.user_id, c.d AS window_start, c.d + INTERVAL 1 DAY AS window_end, c.event_id AS click_id,
       p.event_id AS purchase_id
FROM e c JOIN e p ON c.user_id = p.user_id AND c.d = p.d
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""

INTERVAL_JOIN_VIEW_PURCHASE_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL AND product IS NOT NULL)
SELECT v.event_id AS view_id, p.event_id AS purchase_id, v.user_id, v.product,
       CAST(floor((epoch_us(p.ts) - epoch_us(v.ts)) / 1000) AS BIGINT) AS gap_ms
FROM e v JOIN e p ON v.user_id = p.user_id AND v.product = p.product
WHERE v.event_type = 'view' AND p.event_type = 'purchase' AND p.ts >= v.ts AND p.ts <= v.ts + INTERVAL 1 HOUR
"""

WINDOW_COGROUP_COUNTS_SQL = f"""
SELECT user_id, to_timestamp(floor(epoch(ts) / 86400) * 86400) AS window_start,
       to_timestamp(floor(epoch(ts) / 86400) * 86400 + 86400) AS window_end,
       COUNT(*) FILTER (WHERE event_type = 'click') AS clicks,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(amount) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS spend
FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('click', 'purchase')
GROUP BY 1, 2, 3
"""

SIDE_OUTPUTS_BY_RULE_SQL = f"""
WITH e AS (SELECT *, {IPNUM_SQL} AS ip_num FROM ({EVENTS_SQL})),
t AS (
  SELECT event_id, 'purchase' AS tag FROM e WHERE event_type = 'purchase'
  UNION ALL SELECT event_id, 'login_fail' FROM e WHERE event_type = 'login_fail'
  UNION ALL SELECT event_id, 'late' FROM e WHERE ts IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(ts) > 60000000
  UNION ALL SELECT event_id, 'bad_ip' FROM e WHERE ip_num IS NULL
)
SELECT tag, event_id FROM t
UNION ALL SELECT 'main', event_id FROM e WHERE event_id NOT IN (SELECT event_id FROM t)
"""

APPLY_VERSIONED_RULES_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE ts IS NOT NULL),
v AS (SELECT e.event_id, r.rule_id, arg_max(r.version, (r.valid_from, r.version)) AS version
      FROM e JOIN event_rules r ON r.valid_from <= e.ts GROUP BY e.event_id, r.rule_id)
SELECT e.event_id, r.rule_id, r.version, r.action, r.label
FROM v JOIN e USING (event_id) JOIN event_rules r ON r.rule_id = v.rule_id AND r.version = v.version
WHERE e.event_type = r.event_type AND (r.channel IS NULL OR r.channel = e.channel)
  AND (r.min_amount IS NULL OR (e.amount IS NOT NULL AND e.amount >= r.min_amount))
"""

USER_STATE_PROFILE_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT user_id, COALESCE(event_type, 'null') AS event_type, COUNT(*) AS n FROM e GROUP BY ALL),
m AS (SELECT user_id, map_from_entries(list((event_type, n))) AS by_type FROM t GROUP BY user_id)
SELECT e.user_id, arg_max_null(event_type, (ts, event_id)) AS last_type,
       (list(event_type ORDER BY ts DESC, event_id DESC))[1:5] AS recent, COUNT(*) AS events,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(22,2)) AS spend,
       AVG(amount) FILTER (WHERE event_type = 'purchase') AS mean_purchase, ANY_VALUE(m.by_type) AS by_type
FROM e JOIN m USING (user_id) GROUP BY e.user_id
"""
