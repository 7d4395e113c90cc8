"""Decode JSON text into event columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from wiredesk.functions import json_text
from wiredesk.functions.times import from_epoch_seconds, parse_iso_timestamp
from wiredesk.schemas import EVENT_FIELDS


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a regular column's expression into every filter it pushes down, but does not
    inline through a generator.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def with_parsed_json(
    df: DataFrame, text: Column, fields: tuple[str, ...] = EVENT_FIELDS
) -> DataFrame:
    """Add ``posted``, a struct of string fields, or null unless ``text`` is one JSON object.

    Non-string values are converted to compact JSON text.
    """
    schema = f"struct<{','.join(f'{name}:string' for name in fields)}>"
    return with_column_evaluated_once(
        df, "posted", json_text.parse_json_object(text, schema)
    )


def extract_field_text(text: Column, name: str) -> Column:
    """Extract a field of ``posted`` as text without losing numeric precision."""
    return json_text.restore_exact_numbers(text, name, col("posted")[name])


def extract_timestamp(text: Column) -> Column:
    """Parse ``posted.timestamp`` from an ISO-8601 string or integer epoch seconds."""
    value = col("posted.timestamp")
    epoch_timestamp = when(
        ~json_text.is_json_string(text, "timestamp", value), from_epoch_seconds(value)
    )
    return when(value.rlike(r"\A-?\d+\z"), epoch_timestamp).otherwise(
        parse_iso_timestamp(value)
    )


def decode_events(df: DataFrame, text: Column) -> DataFrame:
    """Add the event columns and ``is_object``. Unparseable values are null; no rows are dropped."""
    return with_parsed_json(df, text).select(
        *df.columns,
        *[
            extract_field_text(text, name).alias(name)
            for name in ("id", "headline", "source")
        ],
        extract_timestamp(text).alias("timestamp"),
        col("posted").isNotNull().alias("is_object"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the payloads of topic records."""
    return decode_events(records, json_text.decode_utf8(col("payload")))


def with_fields(
    df: DataFrame, text: Column, schema: StructType, prefix: str = ""
) -> DataFrame:
    """Add extra JSON fields as columns. Supports strings, bigints and structs of these types.

    Nested fields are flattened into columns such as ``origin_hops``. String fields accept any
    value, as compact JSON text if needed. Other fields are null on a type mismatch.
    """
    for field in schema:
        name = prefix + field.name
        value = extract_field_text(text, field.name)
        if field.dataType != StringType():
            is_string = json_text.is_json_string(
                text, field.name, col("posted")[field.name]
            )
            value = when(~is_string, value)
        df = with_parsed_json(df, text, ("id", *{field.name} - {"id"})).withColumn(
            name, value
        )
        if isinstance(field.dataType, StructType):
            df = with_fields(df, col(name), field.dataType, f"{name}_").drop(name)
        elif field.dataType == LongType():
            df = df.withColumn(name, col(name).try_cast("bigint"))
        elif field.dataType != StringType():
            raise ValueError(
                f"The field {name} must be a string, a bigint or a struct."
            )
    return df.drop("posted")


def decode_with_status(records: DataFrame) -> DataFrame:
    """Decode topic records and classify payloads as empty, malformed, incomplete or complete."""
    has_null_field = greatest(*[isnull(name) for name in EVENT_FIELDS])
    status = (
        when(coalesce(length("payload"), lit(0)) == 0, "empty")
        .when(~col("is_object"), "malformed")
        .when(has_null_field, "incomplete")
        .otherwise("complete")
    )
    return decode_records(records).select(
        "partition_id", "record_offset", status.alias("status"), *EVENT_FIELDS
    )


def with_raw_id(records: DataFrame) -> DataFrame:
    """Add each record's unnormalised ``id`` and a ``readable`` flag.

    A payload is readable if it is a single UTF-8 JSON object with an id field, even a null one.
    """
    text = json_text.decode_utf8(col("payload"))
    is_readable = (
        when(col("posted").isNull(), False)
        .when(col("posted.id").isNotNull(), True)
        .otherwise(json_text.has_field(text, "id"))
    )
    return with_parsed_json(records, text, ("id",)).select(
        *records.columns,
        extract_field_text(text, "id").alias("id"),
        is_readable.alias("readable"),
    )


def payload_line() -> Column:
    """Format a readable payload as single-line JSON, preserving unknown fields."""
    return json_text.to_single_line(col("payload").cast("string")).alias("line")
