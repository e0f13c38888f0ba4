"""Decoding and encoding of tenant alarm messages (JSON) with VARIANT.

A message is a JSON object with ``tenantId`` and ``dateTime`` (longs, also
accepted as quoted integers), ``tenantName``, ``dpName``, ``dpAddress``
(strings) and a free-form ``errorData``.  Unknown fields are ignored.
Parsing goes through ``try_parse_json`` so that one pass classifies every
record and no text is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["tenant_id", "tenant_name", "dp_name", "dp_address", "date_time", "error_data"]

_INTEGER = r"^-?[0-9]+\z"


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def text_is_object(text: Column, v: Column) -> Column:
    """True when ``text`` parsed (``v`` not null) and starts with ``{``:
    the same test as ``is_object`` without building the value's schema."""
    return v.isNotNull() & F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def long_field(v: Column, path: str) -> Column:
    """A long field that may also arrive as a quoted integer; other JSON
    types (decimals, booleans, objects) give null."""
    text = F.try_variant_get(v, path, "string")
    kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return F.when(kind.isin("BIGINT", "STRING") & text.rlike(_INTEGER), text.try_cast("bigint"))


def string_field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def json_field(v: Column, path: str) -> Column:
    """A field as JSON text; null when absent or JSON null."""
    sub = F.variant_get(v, path, "variant")
    return F.when(sub.isNotNull() & ~F.is_variant_null(sub), F.to_json(sub))


def decode_messages(topic: DataFrame, strict: bool = False) -> DataFrame:
    """Topic records → ``partition, offset, timestamp`` plus the message
    columns and ``ok``.  Undecodable records keep their position with null
    message columns and ``ok = false``; in strict mode the first one fails
    the job."""
    # An object that repeats a key is valid; the last value counts.
    topic.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    parsed = topic.select("partition", "offset", "timestamp", text.alias("_t"), F.try_parse_json(text).alias("_v"))
    ok = text_is_object(F.col("_t"), F.col("_v"))
    if strict:
        ok = F.when(ok, ok).otherwise(
            F.raise_error(F.concat(F.lit("undecodable record at partition "), F.col("partition").cast("string"),
                                   F.lit(" offset "), F.col("offset").cast("string"))).cast("boolean"))
    fields = {
        "tenant_id": long_field(F.col("_v"), "$.tenantId"),
        "tenant_name": string_field(F.col("_v"), "$.tenantName"),
        "dp_name": string_field(F.col("_v"), "$.dpName"),
        "dp_address": string_field(F.col("_v"), "$.dpAddress"),
        "date_time": long_field(F.col("_v"), "$.dateTime"),
        "error_data": json_field(F.col("_v"), "$.errorData"),
    }
    decoded = parsed.withColumn("ok", ok).select(
        "partition", "offset", "timestamp",
        *[F.when(F.col("ok"), expr).alias(name) for name, expr in fields.items()],
        "ok",
    )
    # Parsing is the costly step.  Passing the rows through a generator keeps
    # later filters on the decoded columns above it, so the optimizer cannot
    # copy the parse into a pushed-down filter and each text is parsed once.
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def encode_document(tenant_id: Column, tenant_name: Column, dp_name: Column, dp_address: Column,
                    date_time: Column, error_data: Column) -> Column:
    """A message as a JSON document that keeps every key, nulls included."""
    return F.to_json(
        F.struct(
            tenant_id.alias("tenantId"),
            tenant_name.alias("tenantName"),
            dp_name.alias("dpName"),
            dp_address.alias("dpAddress"),
            date_time.alias("dateTime"),
            F.try_parse_json(error_data).alias("errorData"),
        ),
        {"ignoreNullFields": "false"},
    )
