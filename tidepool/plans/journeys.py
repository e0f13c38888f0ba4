"""How users get from looking to buying, what brought them in, and whether they come back."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators.sequences import steps_reached
from tidepool.plans.behaviour import EVENTS_SQL, behaviour_events
from tidepool.session import work_dir
from tidepool.sinks.files import read_result, write_result
from tidepool.sources.tables import read_table


def product_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the users who viewed it, then put it in the cart, then bought it.

    Other events may lie in between, and any time.  A user counts once per
    product and step; a purchase without an earlier view and cart doesn't count.
    """
    kind = F.col("event_type")
    events = behaviour_events(spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("product").isNotNull())
    time = F.unix_micros("ts")
    bucket = scan.order_buckets(read_table(spark, root, "behaviour_events"), time)(time)
    reached = steps_reached(
        events, ["user_id", "product"], ["ts", "event_id"], bucket, [kind == "view", kind == "cart", kind == "purchase"]
    )
    counts = reached.where("reached > 0").groupBy("product").agg(
        *(F.count(F.when(F.col("reached") >= step, 1)).alias(name) for step, name in enumerate(("viewed", "carted", "bought"), 1))
    )
    return counts.withColumn("conversion", F.col("bought") / F.col("viewed"))


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per UTC day, credited to the channels that first and last brought the buyer in.

    The channels are those of the buyer's earlier events other than purchases;
    null stands for purchases without any.  The purchase's own doesn't count.
    """
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    events = behaviour_events(
        spark, root, F.col("user_id").isNotNull() & F.col("ts").isNotNull() & (bought | F.col("channel").isNotNull())
    ).select("user_id", "ts", "event_id", "amount", bought.alias("bought"), F.when(~bought, F.col("channel")).alias("touch"))
    time = F.unix_micros("ts")
    bucket = scan.order_buckets(read_table(spark, root, "behaviour_events"), time)(time)
    touched = scan.running(
        events, ["user_id"], ["ts", "event_id"], bucket, {"first": ("first", "touch"), "last": ("last", "touch")}
    ).where("bought")
    credits = F.explode(F.array(*(F.struct(F.lit(which).alias("which"), F.col(which).alias("channel")) for which in ("first", "last"))))
    credited = touched.select(F.to_date("ts").alias("day"), "amount", credits.alias("c")).select("day", "amount", "c.*")
    totals = []
    for which in ("first", "last"):
        revenue = F.sum(F.when(F.col("which") == which, F.col("amount")))
        totals += [
            F.count_if(F.col("which") == which).alias(f"{which}_purchases"),
            F.coalesce(revenue, F.lit(0)).cast("decimal(22,2)").alias(f"{which}_revenue"),
        ]
    return credited.groupBy("day", "channel").agg(*totals)


def write_retention(days: DataFrame, daily_path: str, cohorts_path: str) -> None:
    """Two reports from one kept result: daily active users, and how many of each day's new users come back.

    days: ``user_id`` and ``day`` of activity.  Each user's distinct days are
    worked out once and kept for both reports.  Spark works out lost parts
    again from the input, and the kept result is released at the end.
    """
    users = days.distinct().groupBy("user_id").agg(F.sort_array(F.collect_list("day")).alias("days"))
    users = users.select("days").persist(StorageLevel.DISK_ONLY)
    try:
        active = users.select(F.col("days")[0].alias("first_day"), F.explode("days").alias("day"))
        write_result(active.groupBy("day").agg(F.count("*").alias("active_users")), daily_path)
        counts = active.groupBy("first_day", "day").agg(F.count("*").alias("active_users"))
        joined = F.max(F.when(F.col("day") == F.col("first_day"), F.col("active_users"))).over(Window.partitionBy("first_day"))
        cohorts = counts.withColumn("cohort_users", joined)
        write_result(cohorts.select(
            "first_day", "day", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
        ), cohorts_path)
    finally:
        users.unpersist()


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's new users are active on that and every later day.

    A user's first day is the first one with an event, whatever the client's
    own flag says.  Daily active users are written beside the result.
    """
    events = read_table(spark, root, "behaviour_events").where("user_id is not null and ts is not null")
    out = work_dir(spark, "user_retention_cohorts")
    write_retention(events.select("user_id", F.to_date("ts").alias("day")), f"{out}/daily", f"{out}/cohorts")
    return read_result(
        spark, f"{out}/cohorts", "first_day date, day date, cohort_users bigint, active_users bigint, retention double"
    )


# Result SQL for DuckDB over the same tables; the tests compare each job with it.

PRODUCT_CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT user_id, product, event_type, (ts, event_id) AS pos FROM ({EVENTS_SQL})
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND product IS NOT NULL),
v AS (SELECT user_id, product, MIN(pos) AS pos FROM e WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT user_id, product, MIN(e.pos) AS pos FROM e JOIN v USING (user_id, product)
      WHERE event_type = 'cart' AND e.pos > v.pos GROUP BY ALL),
b AS (SELECT DISTINCT user_id, product FROM e JOIN c USING (user_id, product) WHERE event_type = 'purchase' AND e.pos > c.pos)
SELECT product, COUNT(*) AS viewed, COUNT(c.user_id) AS carted, COUNT(b.user_id) AS bought,
       COUNT(b.user_id) / COUNT(*) AS conversion
FROM v LEFT JOIN c USING (user_id, product) LEFT JOIN b USING (user_id, product) GROUP BY product
"""

USER_RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM behaviour_events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, MIN(day) OVER (PARTITION BY user_id) AS first_day FROM d),
c AS (SELECT first_day, COUNT(DISTINCT user_id) AS cohort_users FROM f GROUP BY first_day)
SELECT first_day, day, cohort_users, COUNT(*) AS active_users, COUNT(*) / cohort_users AS retention
FROM f JOIN c USING (first_day) GROUP BY first_day, day, cohort_users
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT *, CASE WHEN event_type IS DISTINCT FROM 'purchase' THEN channel END AS touch FROM ({EVENTS_SQL})
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT *, FIRST_VALUE(touch IGNORE NULLS) OVER w AS first, LAST_VALUE(touch IGNORE NULLS) OVER w AS last FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM t WHERE event_type = 'purchase'),
c AS (SELECT day, first AS channel, 1 AS f, 0 AS l, amount FROM p UNION ALL SELECT day, last, 0, 1, amount FROM p)
SELECT day, channel, SUM(f) AS first_purchases, COALESCE(SUM(amount) FILTER (f = 1), 0) AS first_revenue,
       SUM(l) AS last_purchases, COALESCE(SUM(amount) FILTER (l = 1), 0) AS last_revenue
FROM c GROUP BY day, channel
"""
