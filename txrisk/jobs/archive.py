"""Batch jobs for the raw archive: publish, clean, upsert and compact."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from txrisk.functions.money import exact_total
from txrisk.functions.times import parse_event_time
from txrisk.operators.cleaning import REJECT_REASONS, validate_messages
from txrisk.operators.footprint import filter_by_id_range
from txrisk.operators.messages import decode_transactions, encode_transactions
from txrisk.schemas import TABLE_SCHEMAS, TRANSACTION_FIELDS
from txrisk.sources.commits import UpsertTable
from txrisk.sources.files import FileSystem
from txrisk.sources.tables import overwrite_table, scan_table, write_partitions
from txrisk.sources.topics import Topic

log = logging.getLogger(__name__)

UNKNOWN_DAY = "unknown"


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table's row count differs from its source's."""


def publish_transactions(transactions: DataFrame, topic: Topic) -> None:
    """Publish each row from the executors as a JSON message with no key."""
    topic.publish(encode_transactions(transactions))


def clean_messages(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid transactions, quarantine the rest with their reject reason and raw payload, and return both.

    Rows go to the ``outcome=valid`` and ``outcome=quarantine`` partitions under ``path``. A single pass parses
    each message once, writes both partitions and counts the reject reasons.
    """
    observation = Observation()
    reject_counts = (
        count_if(col("reject_reason") == reason).alias(reason)
        for reason in REJECT_REASONS
    )
    validated_df = (
        validate_messages(messages)
        .withColumn("outcome", expr("if(reject_reason IS NULL, 'valid', 'quarantine')"))
        .observe(
            observation,
            count_if(isnull("reject_reason")).alias("valid"),
            *reject_counts,
        )
    )
    stored_df = overwrite_table(validated_df, path, partition_by=["outcome"])
    log.info("Messages by outcome: %s", observation.get)
    valid_df = stored_df.filter("outcome = 'valid'").drop(
        "outcome", "reject_reason", "payload"
    )
    return valid_df, stored_df.filter("outcome = 'quarantine'").drop("outcome")


def open_mergeable_archive(spark: SparkSession, path: str) -> UpsertTable:
    """Open an archive that supports upserts. ``merge_action`` records what the first merge did to each row."""
    return UpsertTable(
        spark, path, f"{TABLE_SCHEMAS['tx_archive']}, merge_action string", ["tx_id"]
    )


def import_archive(transactions: DataFrame, archive: UpsertTable) -> None:
    """Load a flat archive as the initial commit of a mergeable archive. No-op if already imported."""
    archive.commit(transactions.withColumn("merge_action", lit("kept")), 0)


def merge_messages(messages: DataFrame, archive: UpsertTable) -> None:
    """Upsert decoded messages on ``tx_id`` in a single atomic commit.

    Messages that are unchanged since a previous merge are skipped, so the job is idempotent.
    """
    record = struct(*TRANSACTION_FIELDS, "arrival_ts")
    in_range_df = filter_by_id_range(archive.read(), messages.select("message_id"))
    existing_df = in_range_df.select(
        "tx_id", col("merge_action").alias("earlier"), record.alias("stored")
    )
    action = expr(
        "CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = 'kept' THEN 'replaced' ELSE earlier END"
    )
    incoming_df = (
        decode_transactions(messages)
        .join(existing_df, "tx_id", "left")
        .withColumn("merge_action", action)
    )
    archive.commit(
        incoming_df.filter(
            (col("earlier") == "kept") | ~record.eqNullSafe(col("stored"))
        )
    )


def compact_by_day(archive: DataFrame, path: str) -> DataFrame:
    """Rewrite the archive partitioned by ``event_day`` and return a DataFrame that reads the new table.

    The data is written to a staging path and swapped in only if its row count matches the source. The previous
    table is renamed to ``<path>.replaced-<id>`` rather than deleted; its owner is responsible for expiring it.
    """
    spark = archive.sparkSession
    path = path.rstrip("/")
    run_id = uuid.uuid4().hex
    fs = FileSystem(spark, path)
    staging_path = f"{path}.pending-{run_id}"
    backup_path = f"{path}.replaced-{run_id}"
    event_day = when(
        parse_event_time("timestamp").isNotNull(), substring_index("timestamp", " ", 1)
    )
    dated_df = archive.withColumn("event_day", event_day.otherwise(UNKNOWN_DAY))
    written = write_partitions(dated_df, staging_path, "event_day").count()
    expected = archive.count()
    if written != expected:
        raise RowCountMismatchError(
            f"{staging_path} got {written} of {expected} rows; {path} was left as it was."
        )
    if fs.exists(path):
        fs.rename(path, backup_path)
        log.info("The earlier table is now %s.", backup_path)
    fs.rename(staging_path, path)
    return scan_table(spark, path, dated_df.schema)


def build_partition_manifest(compacted_df: DataFrame) -> DataFrame:
    """Return the row, user and file counts, total amount and ID range for each partition of a compacted archive."""
    return compacted_df.groupBy("event_day").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        exact_total("amount").alias("total_amount"),
        F.min("tx_id").alias("min_tx_id"),
        F.max("tx_id").alias("max_tx_id"),
        # Each data file has exactly one row with index 0.
        count_if(col("_metadata.row_index") == 0).alias("file_count"),
    )
