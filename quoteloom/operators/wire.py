"""Confluent wire format: a zero magic byte, a big-endian 32-bit schema ID, then an Avro record."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    substring,
    when,
)

from quoteloom import schemas
from quoteloom.functions.avro_records import decode_fields, encode_fields
from quoteloom.operators.columns import with_column_no_pushdown
from quoteloom.records import Field, Record

_HEADER_BYTES = 5


def _build_header(schema_id: int) -> Column:
    return lit(b"\0" + schema_id.to_bytes(4, "big"))


def encode_payload(schema: Record, schema_id: int) -> Column:
    """Serialize the columns named in ``schema``. The result is null if a required field is null."""
    return concat(_build_header(schema_id), encode_fields(schema.fields))


def _to_typed_column(field: Field) -> Column:
    value = col("_record")[field.column]
    if field.kind == "string":
        value = make_valid_utf8(value.cast("string"))
    return value.alias(field.column)


def decode_records(encoded_df: DataFrame, versions: Mapping[int, Record]) -> DataFrame:
    """Decode each ``payload`` into columns and add ``status``. Supports streaming DataFrames.

    ``versions`` maps schema IDs to versions of one schema; newer versions may only append fields.
    The status is ``ok`` or the first matching error: ``no_payload``, ``bad_header``,
    ``unknown_schema`` or ``bad_record``. On error, all decoded fields are null. Invalid UTF-8 is
    replaced with U+FFFD.
    """
    fields = max((schema.fields for schema in versions.values()), key=len)
    if any(
        schema.fields != fields[: len(schema.fields)] for schema in versions.values()
    ):
        raise ValueError("a newer version of a record may only append fields")
    payload = col("payload")
    size = octet_length(payload)
    header = substring(payload, 1, _HEADER_BYTES)
    field_count = coalesce(
        *(
            when(header == _build_header(schema_id), len(schema.fields))
            for schema_id, schema in versions.items()
        )
    )
    status = (
        when(payload.isNull(), "no_payload")
        .when(
            (size < _HEADER_BYTES) | (substring(payload, 1, 1) != lit(b"\0")),
            "bad_header",
        )
        .when(field_count.isNull(), "unknown_schema")
        .when(col("_record").isNull(), "bad_record")
        .otherwise("ok")
    )
    record = decode_fields(
        substring(payload, _HEADER_BYTES + 1, size), fields, field_count
    )
    return with_column_no_pushdown(encoded_df, "_record", record).select(
        *encoded_df.columns, status.alias("status"), *map(_to_typed_column, fields)
    )


def clear_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out payloads before caching, except on records that may be dead-lettered."""
    rejected_payload = expr("if(status != 'ok' OR record_key IS NULL, payload, NULL)")
    return decoded_df.withColumn("payload", rejected_payload)


def find_undecoded_records(decoded_df: DataFrame) -> DataFrame:
    """Return records that failed to decode, with the raw payload and the status as ``reason``."""
    malformed_df = decoded_df.filter("status != 'ok'")
    return malformed_df.selectExpr(*schemas.ENCODED_LOG.names, "status AS reason")


def find_skipped_records(decoded_df: DataFrame) -> DataFrame:
    """Return records that consumers skip because they failed to decode or have a null key."""
    return decoded_df.filter("status != 'ok' OR record_key IS NULL").selectExpr(
        *schemas.ENCODED_LOG.names, "if(status = 'ok', 'no_key', status) AS reason"
    )
