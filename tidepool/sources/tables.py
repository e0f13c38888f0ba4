"""Readers for the stored tables and raw inputs.

Tables are parquet, so their schema travels with the data and nothing is
inferred.  Every reader returns a lazy DataFrame: the column selection and
filters that follow reach the parquet scan as ``ReadSchema`` and
``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame.

    Every job computes days, hours and texts of times in UTC, so reading a
    table pins the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of files.

    A table stored as a folder of part files is watched as that folder, so
    files added later are consumed by the next micro-batch; a table stored
    as one file is picked from ``root`` with a glob filter.
    """
    schema = read_table(spark, root, name).schema
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Text files under ``path`` as ``path, line_no, value`` rows.

    ``recursiveFileLookup`` descends into nested folders.  Line numbers are
    1-based positions within a file: the file is read whole by one task
    (``wholetext``) and split into lines there, so numbering needs no
    global ordering or shuffle.
    """
    raw = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .text(path, wholetext=True)
        .select(F.input_file_name().alias("path"), F.col("value").alias("_text"))
    )
    lines = F.split(F.regexp_replace("_text", r"\n\z", ""), "\n", -1)
    return raw.select(
        "path",
        F.posexplode(F.when(F.col("_text") == "", F.array().cast("array<string>")).otherwise(lines)).alias("pos", "value"),
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def read_sequence(spark: SparkSession, lo: int, hi: int, tasks: int | None = None) -> DataFrame:
    """The integers ``lo..hi``, both ends included, split over ``tasks``."""
    if tasks:
        return spark.range(lo, hi + 1, 1, tasks).withColumnRenamed("id", "n")
    return spark.range(lo, hi + 1).withColumnRenamed("id", "n")


def inline_table(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """Literal rows from the caller (a small control table) with a declared schema."""
    return spark.createDataFrame(rows, schema)


PEOPLE_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()), T.StructField("job", T.StringType())]
)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType = PEOPLE_SCHEMA, sep: str = ";") -> DataFrame:
    """Delimited files with a header row, read with an explicit schema."""
    return spark.read.csv(path, schema=schema, sep=sep, header=True, mode="PERMISSIVE")
