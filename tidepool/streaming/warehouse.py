"""Loading a stream of behaviour events into a warehouse table by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.network import ipv4_to_number
from tidepool.operators.joins import range_lookup
from tidepool.plans.behaviour import LOCATED_SQL
from tidepool.session import work_dir
from tidepool.sinks.files import deliver_batches, read_result
from tidepool.sources.tables import read_table, stream_table

COLUMNS = (
    "event_id bigint, ts timestamp, user_id bigint, event_type string, is_new boolean, os string, channel string, "
    "province string, carrier string, category string, product string, amount decimal(12,2)"
)
QUARANTINED = "event_id bigint, arrival_ts timestamp, event_type string"


class EventWarehouse:
    """A table of distinct, located events in folders by batch and day, and a quarantine beside it.

    A batch writes only its own folders, so one that is run again after a
    failure replaces itself.  Copies of an event have the same time, so only
    the stored days that a batch touches are searched for them.
    """

    def __init__(self, spark: SparkSession, folder: str, ranges: DataFrame) -> None:
        self.spark, self.ranges = spark, ranges
        self.events, self.quarantine = f"{folder}/events", f"{folder}/quarantine"

    def load(self, batch: DataFrame, batch_id: int) -> None:
        """Add the events of a batch that no earlier batch has brought."""
        batch = batch.dropDuplicates(["event_id"]).withColumn("event_type", F.lower(F.trim("event_type")))
        timed = batch.where("ts is not null").withColumn("day", F.to_date("ts"))
        lost = batch.where("ts is null").select("event_id", "arrival_ts", "event_type")
        if batch_id:
            earlier = F.col("batch_id") < batch_id
            stored = self.read().where(earlier).join(timed.select("day").distinct(), "day", "left_semi")
            timed = timed.join(stored.select("event_id"), "event_id", "left_anti")
            lost = lost.join(self.read_quarantine().where(earlier).select("event_id"), "event_id", "left_anti")
        located = range_lookup(timed, ipv4_to_number(F.col("ip")), self.ranges.select("ip_lo", "ip_hi", "province", "carrier"))
        names = [column.split()[0] for column in COLUMNS.split(", ")]
        # One day's rows go to few files; Spark splits days that are too large for one task.
        rows = located.select("day", *names).hint("rebalance", "day")
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{self.events}/batch_id={batch_id}")
        lost.write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return read_result(self.spark, self.events, f"{COLUMNS}, batch_id bigint, day date")

    def read_quarantine(self) -> DataFrame:
        """Events without a time."""
        return read_result(self.spark, self.quarantine, f"{QUARANTINED}, batch_id bigint")


def load_event_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table after all stored events have come in as a stream.

    Late events join their own day.  Events without a time are quarantined.
    """
    base = work_dir(spark, "load_event_warehouse")
    warehouse = EventWarehouse(spark, base, read_table(spark, root, "ip_ranges"))
    deliver_batches(stream_table(spark, root, "behaviour_events"), warehouse.load, f"{base}/checkpoint")
    return warehouse.read().select(
        "event_id", "day", "ts", "user_id", "event_type", "is_new", "os", "channel", "province", "carrier", "category", "product", "amount"
    )


# Result SQL for DuckDB over the same tables; the tests compare the job with it.

LOAD_EVENT_WAREHOUSE_SQL = f"""
SELECT event_id, CAST(timezone('UTC', ts) AS DATE) AS day, ts, user_id, event_type, is_new, os, channel, province, carrier,
       category, product, amount
FROM ({LOCATED_SQL}) WHERE ts IS NOT NULL
"""
