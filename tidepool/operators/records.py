"""Access-log records: parsing lines, dictionaries, rendering and nesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.strings import int32_text, show_value, split_dropping_trailing

ACCESS_FIELDS = ["date", "host", "port"]


def parse_access_lines(lines: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """``date,host,port`` lines → ``date, host, port, error``.

    A line is cut at every comma with trailing empty fields dropped.  It is
    valid with at least three fields and a third field that is an optional
    sign and ASCII digits fitting a signed 32-bit integer; extra fields are
    ignored.  Invalid lines keep their other columns, with null fields and
    ``error`` = ``too_few_fields`` or ``bad_port``.  In strict mode the
    first invalid line fails the job.
    """
    fields = split_dropping_trailing(F.col(line_col))
    with_fields = lines.withColumn("_f", fields)
    n = F.size("_f")
    port = int32_text(F.try_element_at("_f", F.lit(3)))
    error = F.when(F.col(line_col).isNull() | (n < 3), F.lit("too_few_fields")).when(port.isNull(), F.lit("bad_port"))
    out = with_fields.withColumn("error", error)
    if strict:
        out = out.withColumn(
            "error",
            F.when(F.col("error").isNull(), F.col("error")).otherwise(
                F.raise_error(F.concat(F.lit("invalid access line: "), F.coalesce(F.col(line_col), F.lit("null"))))
            ),
        )
    valid = F.col("error").isNull()
    return out.select(
        *[c for c in lines.columns if c != line_col],
        F.when(valid, F.col("_f")[0]).alias("date"),
        F.when(valid, F.col("_f")[1]).alias("host"),
        F.when(valid, port).alias("port"),
        "error",
    )


def lines_as_maps(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with at least three fields → ``record`` map of date, host and
    port as untrimmed text; shorter lines give no row."""
    f = split_dropping_trailing(F.col(line_col))
    return (
        lines.withColumn("_f", f)
        .where(F.size("_f") >= 3)
        .select(
            *[c for c in lines.columns if c != line_col],
            F.map_from_arrays(F.array(*[F.lit(x) for x in ACCESS_FIELDS]), F.slice("_f", 1, 3)).alias("record"),
        )
    )


def explode_fields(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """One row per field of each line with its 1-based position ``pos``."""
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        F.posexplode(split_dropping_trailing(F.col(line_col), sep)).alias("_p", "field"),
    ).select(*[c for c in lines.columns if c != line_col], (F.col("_p") + 1).cast("int").alias("pos"), "field")


def render_record(name: str, date: Column, host: Column, port: Column) -> Column:
    """``Name(date=..., host=..., port=...)`` with nulls written ``null``."""
    return F.concat(
        F.lit(f"{name}(date="), show_value(date),
        F.lit(", host="), show_value(host),
        F.lit(", port="), show_value(port),
        F.lit(")"),
    )


def nest_with_key(df: DataFrame, key: Column, fields: list[str] = ACCESS_FIELDS, keep: list[str] = ("id",)) -> DataFrame:
    """Pair each row with a key and the whole record nested as a struct."""
    return df.select(*keep, key.alias("key"), F.struct(*fields).alias("record"))
