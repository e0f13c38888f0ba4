"""Publishing messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` rows to a Kafka topic (needs the connector)."""
    messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def write_topic_folder(messages: DataFrame, folder: str, topic: str) -> None:
    """Append ``key``/``value`` rows to a folder standing for the topic,
    one sub-folder per topic name."""
    from pyspark.sql import functions as F

    messages.select("key", "value").withColumn("topic", F.lit(topic)).write.mode("append") \
        .partitionBy("topic").parquet(folder)
