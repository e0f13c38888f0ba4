"""Carrying out a rule table's actions on a stream of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import version_intervals
from tidepool.plans.behaviour import EVENTS_SQL
from tidepool.session import table_path, work_dir
from tidepool.sources.tables import stream_table

#: Rule versions that are sent to all tasks; a larger table is joined by event type.
RULES_AT_ONCE = 100_000

LABELS = {"flags": "flag", "tags": "tag", "alerts": "alert"}


def decide(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add what the rules make of each event: ``dropped``, ``flags``, ``tags`` and ``alerts``.

    Of each rule the version in force at the event's time counts.  Labels
    stand in the order of their rules.  All rules of an event type travel as
    one value, so events are neither multiplied nor grouped again.
    """
    versions = version_intervals(rules, "rule_id", "valid_from", "version")
    rule = F.struct("rule_id", "valid_from", "_valid_to", "channel", "min_amount", "action", "label")
    by_type = versions.groupBy("event_type").agg(F.sort_array(F.collect_list(rule)).alias("_rules"))
    if rules.count() <= RULES_AT_ONCE:
        by_type = F.broadcast(by_type)

    def applies(r: Column) -> Column:
        return (
            (r["valid_from"] <= F.col("ts")) & (r["_valid_to"].isNull() | (F.col("ts") < r["_valid_to"]))
            & (r["channel"].isNull() | (r["channel"] == F.col("channel")))
            & (r["min_amount"].isNull() | (r["min_amount"] <= F.col("amount")))
        )

    found = events.join(by_type, "event_type", "left")
    none = F.array().cast(by_type.schema["_rules"].dataType)
    found = found.withColumn("_matched", F.coalesce(F.filter("_rules", applies), none))

    def labels_of(action: str) -> Column:
        return F.transform(F.filter("_matched", lambda r: r["action"] == action), lambda r: r["label"])

    labels = {name: labels_of(action) for name, action in LABELS.items()}
    return found.withColumns({"dropped": F.exists("_matched", lambda r: r["action"] == "drop")} | labels).drop("_rules", "_matched")


def act_on_events(events: DataFrame, rules_path: str, out: str, checkpoint: str) -> None:
    """Run the rules over a stream of events, and write dropped and labelled events to outputs of their own.

    The rule table is read again for every micro-batch, so changed rules apply
    without a restart.  A batch that is run again replaces its own output.
    """
    spark = events.sparkSession

    def commit(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"]).withColumn("event_type", F.lower(F.trim("event_type")))
        decided = decide(fresh, spark.read.parquet(rules_path)).select("event_id", *LABELS, "dropped")
        decided.write.mode("overwrite").partitionBy("dropped").parquet(f"{out}/batch_id={batch_id}")

    query = events.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_decisions(spark: SparkSession, out: str) -> DataFrame:
    """Every event once, with ``dropped``; a copy that came in a later batch doesn't count."""
    lists = ", ".join(f"{name} array<string>" for name in LABELS)
    stored = spark.read.schema(f"event_id bigint, {lists}, dropped boolean, batch_id int").parquet(out)
    first = F.min_by(F.struct(*LABELS, "dropped"), "batch_id").alias("first")
    return stored.groupBy("event_id").agg(first).select("event_id", "first.*")


def apply_rule_actions(spark: SparkSession, root: str) -> DataFrame:
    """Events that no rule drops, labelled with the flags, tags and alerts of their rules."""
    base = work_dir(spark, "apply_rule_actions")
    act_on_events(stream_table(spark, root, "behaviour_events"), table_path(root, "event_rules"), f"{base}/decisions", f"{base}/checkpoint")
    return read_decisions(spark, f"{base}/decisions").where("not dropped").drop("dropped")


# Result SQL for DuckDB over the same tables; the tests compare the job with it.

APPLY_RULE_ACTIONS_SQL = f"""
WITH e AS ({EVENTS_SQL}),
v AS (SELECT e.event_id, r.rule_id, arg_max(r.version, (r.valid_from, r.version)) AS version
      FROM e JOIN event_rules r ON r.valid_from <= e.ts GROUP BY e.event_id, r.rule_id),
m AS (SELECT e.event_id, r.* FROM v JOIN e USING (event_id) JOIN event_rules r ON r.rule_id = v.rule_id AND r.version = v.version
      WHERE e.event_type = r.event_type AND (r.channel IS NULL OR r.channel = e.channel)
        AND (r.min_amount IS NULL OR (e.amount IS NOT NULL AND e.amount >= r.min_amount)))
SELECT event_id, coalesce(list(label ORDER BY rule_id) FILTER (action = 'flag'), []) AS flags,
       coalesce(list(label ORDER BY rule_id) FILTER (action = 'tag'), []) AS tags,
       coalesce(list(label ORDER BY rule_id) FILTER (action = 'alert'), []) AS alerts
FROM e LEFT JOIN m USING (event_id) GROUP BY event_id HAVING NOT coalesce(bool_or(action = 'drop'), FALSE)
"""
