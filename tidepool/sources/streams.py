"""Stream sources: text folders, topic folders, a message broker, and a
seeded generator of access records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``folder`` (nested folders included) as a stream
    of ``path, value`` lines."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.input_file_name().alias("path"), "value")


def stream_topic_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as parquet files with the broker's layout."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A Kafka topic as a stream of records with the same layout.  Spark
    keeps the consumed offsets in the query's checkpoint; without one it
    starts at ``starting``.  New partitions are picked up as they appear.
    Needs the Kafka connector on the classpath."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .select("partition", "offset", "timestamp", "key", "value")
    )


def generate_access_log(spark: SparkSession, rows: int, hosts: list[str], seed: int = 0,
                        tasks: int | None = None, start: str = "2026-03-02 00:00:00") -> DataFrame:
    """Seeded access records ``seq, date, host, port`` made on the executors:
    row ``i`` takes host ``i % len(hosts)``, a minute ``i`` after ``start``
    and a port in ``[1, 65535)`` from a hash of ``(i, seed)``.  The same
    arguments give the same rows however the work is split."""
    ids = spark.range(0, rows, 1, tasks) if tasks else spark.range(0, rows)
    host = F.element_at(F.array(*[F.lit(h) for h in hosts]), (F.col("id") % len(hosts) + 1).cast("int"))
    minute = F.to_timestamp(F.lit(start)) + F.make_dt_interval(mins=F.col("id").cast("int"))
    return ids.select(
        F.col("id").alias("seq"),
        F.date_format(minute, "yyyyMMddHHmm").alias("date"),
        host.alias("host"),
        (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(65534)) + 1).cast("int").alias("port"),
    )
