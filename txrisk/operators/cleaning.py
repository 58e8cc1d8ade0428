"""Validate transactions for behavioural feature computation and assign reject reasons to invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from txrisk.functions.columns import with_pushdown_barrier, is_true, is_finite, reusable
from txrisk.functions.payloads import is_blank
from txrisk.functions.times import parse_event_time
from txrisk.operators.messages import with_record
from txrisk.schemas import TRANSACTION_SCHEMA

# Reasons for rejecting a message, in the order they are checked.
REJECT_REASONS = ("corrupt_json", "bad_time", "no_user", "bad_amount")


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``tx_timestamp``, which is null if the ``timestamp`` string cannot be parsed."""
    return transactions.withColumn(
        "tx_timestamp", with_pushdown_barrier(parse_event_time("timestamp"))
    )


@reusable
def is_valid() -> Column:
    """Return whether a row has a user, a finite amount and a ``tx_timestamp``. Never null."""
    return (
        col("user_id").isNotNull()
        & is_true(is_finite("amount"))
        & col("tx_timestamp").isNotNull()
    )


def reject_reason() -> Column:
    """Return the first validation failure of a decoded row, or null if the row is valid."""
    return (
        when(col("tx_timestamp").isNull(), "bad_time")
        .when(col("user_id").isNull(), "no_user")
        .when(~is_true(is_finite("amount")), "bad_amount")
    )


def valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the valid rows with ``tx_timestamp`` added. Late rows, refunds and duplicates are valid."""
    return with_event_time(transactions).filter(is_valid())


def invalid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the rows that :func:`valid_transactions` filters out, with their ``reject_reason``."""
    invalid = with_event_time(transactions).filter(~is_valid())
    return invalid.select(*transactions.columns, reject_reason().alias("reject_reason"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode every message and add ``reject_reason``, keeping the original ``payload`` only for rejected rows.

    An empty payload is treated as a transaction with a missing timestamp, not as corrupt JSON.
    """
    is_corrupt = when(col("record").isNull(), ~is_blank("payload")).otherwise(
        col("mistyped")
    )
    decoded = with_record(messages, TRANSACTION_SCHEMA).select(
        col("message_id").alias("tx_id"),
        "record.*",
        "arrival_ts",
        "payload",
        is_corrupt.alias("_corrupt"),
    )
    return (
        with_event_time(decoded)
        .withColumn(
            "reject_reason",
            when(col("_corrupt"), "corrupt_json").otherwise(reject_reason()),
        )
        .withColumn("payload", when(col("reject_reason").isNotNull(), col("payload")))
        .drop("_corrupt", "tx_timestamp")
    )
