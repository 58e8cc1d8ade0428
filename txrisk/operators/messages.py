"""Serialization and deserialization between topic messages and typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from txrisk.functions.columns import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    finite_or_null,
    reusable,
)
from txrisk.functions.formats import format_wire_fields
from txrisk.functions.payloads import (
    encode_payload,
    is_mistyped,
    parse_payload,
    parse_spelling,
    payload_record,
)
from txrisk.functions.risk import MISSING_TEXT
from txrisk.schemas import ALERT_SCHEMA, TRANSACTION_SCHEMA, TRANSACTION_FIELDS


def with_record(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed payload as ``record`` (null unless it is a JSON object) and the ``mistyped`` flag."""
    record = payload_record("payload", "_parsed", "_spelling", schema)
    mistyped = is_mistyped("_parsed", "_spelling", schema)
    return (
        messages_df.withColumn("_parsed", parse_payload("payload", schema))
        .withColumn("_spelling", parse_spelling("payload", "_parsed", schema))
        .withColumn(
            "_outcome", struct(record.alias("record"), mistyped.alias("mistyped"))
        )
        .withColumn("_outcome", with_pushdown_barrier("_outcome"))
        .select(*messages_df.columns, "_outcome.*")
    )


def decode_transactions(messages_df: DataFrame) -> DataFrame:
    """Decode each message into an archive row. Malformed payloads yield five null fields; no message is dropped."""
    return with_record(messages_df, TRANSACTION_SCHEMA).select(
        col("message_id").alias("tx_id"), "record.*", "arrival_ts"
    )


def encode_transactions(transactions_df: DataFrame) -> DataFrame:
    """Encode each transaction as a message. ``tx_id`` becomes ``message_id`` and is not part of the payload."""
    payload = encode_payload(*TRANSACTION_FIELDS)
    return transactions_df.select(
        col("tx_id").alias("message_id"), payload.alias("payload")
    )


def events_as_transactions(events_df: DataFrame) -> DataFrame:
    """Convert typed events (``event_id``, ``ts``, ``user_id``, ``value``) to the transaction wire format."""
    return events_df.select(
        col("event_id").alias("tx_id"),
        *format_wire_fields("ts", "user_id"),
        col("value").alias("amount"),
    )


def decode_alerts(messages_df: DataFrame) -> DataFrame:
    """Decode each message into an alert, skipping payloads that are not JSON objects."""
    return normalize_alerts(with_record(messages_df, ALERT_SCHEMA))


def normalize_alerts(parsed_df: DataFrame) -> DataFrame:
    """Extract alerts from messages with a non-null ``record``, converting the producer's null sentinels to null."""

    def sentinel_to_null(field: StructField) -> Column:
        field_path = f"record.{field.name}"
        if field.dataType == StringType():
            return nullif(field_path, lit(MISSING_TEXT))
        return (
            finite_or_null(field_path)
            if field.dataType == DoubleType()
            else col(field_path)
        )

    fields = (sentinel_to_null(field).alias(field.name) for field in ALERT_SCHEMA)
    return parsed_df.filter("record IS NOT NULL").select(
        col("message_id").alias("alert_id"), "arrival_ts", *fields
    )


@reusable
def alert_payload() -> Column:
    """Serialize a scored row as the seven-field alert. Non-finite numbers become null to keep the JSON valid."""

    def normalize_field(field: StructField) -> Column:
        typed_col = col(field.name).cast(field.dataType)
        return (
            finite_or_null(typed_col) if field.dataType == DoubleType() else typed_col
        )

    return encode_payload(
        *(normalize_field(field).alias(field.name) for field in ALERT_SCHEMA)
    )


def encode_alerts(
    alerts_df: DataFrame, message_id: ColumnOrName = "tx_id"
) -> DataFrame:
    """Encode each scored row as an alert message, using ``tx_id`` as the message ID by default."""
    return alerts_df.select(
        as_column(message_id).alias("message_id"),
        "arrival_ts",
        alert_payload().alias("payload"),
    )
