"""File sinks: result folders for batch and stream, and side outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 mode: str = "overwrite") -> str:
    """Write a batch result to ``path``; overwrite replaces earlier files,
    so repeating the write never duplicates rows."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_result(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """A written result with the schema that it was written with; a result
    without rows may have left no file to take it from."""
    return spark.read.schema(schema).format(fmt).load(path)


def write_stream_result(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Run a stream into a file sink until its input is drained.  The file
    sink records each batch in its own log, so a batch replayed after a
    failure is committed once."""
    q = (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def write_split(df: DataFrame, path: str, tag_col: str = "tag", fmt: str = "parquet") -> str:
    """Write rows to one sub-folder per value of ``tag_col`` in one pass."""
    df.write.mode("overwrite").format(fmt).partitionBy(tag_col).save(path)
    return path


def deliver_batches(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each committed micro-batch to a user sink function.

    ``foreachBatch`` calls ``sink(batch, batch_id)``; after a failure the
    last batch may be handed over again with the same id, so the sink must
    make a repeated id harmless (for example by overwriting that batch's
    output).
    """
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def batch_folder_sink(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A sink function that writes each batch to ``path/batch_id=<id>``,
    overwriting that folder, so a re-delivered batch replaces itself."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").format(fmt).save(
            f"{path}/batch_id={batch_id}"
        )

    return sink
