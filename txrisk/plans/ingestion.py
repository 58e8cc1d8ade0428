"""Queries that publish transactions to the topic, ingest them into the archive and monitor ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.jobs import archive
from txrisk.operators.audits import find_offset_gaps
from txrisk.operators.messages import events_as_transactions, with_record
from txrisk.schemas import TABLE_SCHEMAS, TRANSACTION_SCHEMA, TRANSACTION_FIELDS
from txrisk.sources.replay import captured_messages, replay_all, replay_topic
from txrisk.sources.tables import read_table, scan_table
from txrisk.sources.topics import FolderTopic, await_all
from txrisk.sources.workspace import new_scratch_path
from txrisk.streaming import ingestion, monitors


def events_to_wire_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the typed event table to wire-format transactions so another system's events can be published."""
    return events_as_transactions(read_table(spark, data_dir, "events"))


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a topic and read back each message's raw text and decoded fields."""
    topic = FolderTopic(new_scratch_path(spark, "transactions"))
    archive.publish_transactions(read_table(spark, data_dir, "tx_archive"), topic)
    return with_record(topic.scan(spark), TRANSACTION_SCHEMA).select(
        col("message_id").alias("tx_id"),
        col("message_key").cast("string"),
        col("payload").cast("string"),
        "record.*",
    )


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topic into a new raw archive, and return the archive."""
    path = new_scratch_path(spark, "archive")
    await_all(
        ingestion.archive_stream(
            spark, replay_all(spark, data_dir, "tx_messages"), path
        )
    )
    return scan_table(spark, path, TABLE_SCHEMAS["tx_archive"])


def resume_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after three runs sharing a checkpoint: part of the topic, the backlog, then no new data."""
    replay = replay_topic(spark, data_dir, "tx_messages")
    path = new_scratch_path(spark, "archive")
    for run_no, release_fraction in enumerate([0.5, 1.0, 1.0], start=1):
        await_all(
            ingestion.archive_stream(
                spark, replay.release(release_fraction).subscription(), path, run_no
            )
        )
    return scan_table(spark, path, f"{TABLE_SCHEMAS['tx_archive']}, run_no int")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages and return both valid and quarantined rows, with ``reject_reason`` set on the latter."""
    output_dir = new_scratch_path(spark, "cleaning")
    messages = captured_messages(spark, data_dir, "tx_messages")
    valid_df, rejected_df = archive.clean_messages(messages, output_dir)
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "tx_id", *TRANSACTION_FIELDS, "reject_reason"
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream's valid transactions against those seen in the preceding 24 hours."""
    path = new_scratch_path(spark, "first-sends")
    await_all(
        ingestion.deduplicate_transactions(
            spark, replay_all(spark, data_dir, "tx_messages"), path
        )
    )
    return ingestion.transaction_table(spark, path).read()


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broker offset ranges missing from the captured topic, which may indicate lost transactions."""
    return find_offset_gaps(read_table(spark, data_dir, "tx_messages"))


def ingestion_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's hourly throughput and lag between event time and arrival time."""
    path = new_scratch_path(spark, "lag")
    await_all(
        monitors.monitor_ingestion_lag(
            spark, replay_all(spark, data_dir, "tx_messages"), path
        )
    )
    return monitors.lag_table(spark, path).read()


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and merchants that account for more than 1% of the stream, using a fixed number of counters."""
    path = new_scratch_path(spark, "heavy-hitters")
    await_all(
        monitors.monitor_heavy_hitters(
            spark, replay_all(spark, data_dir, "tx_messages"), path
        )
    )
    return monitors.heavy_hitter_table(spark, path).latest()
