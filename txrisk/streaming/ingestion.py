"""Streaming jobs that ingest topics into tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import ALLOWED_LATENESS, DAY, MICROS_PER_SECOND
from txrisk.operators.cleaning import valid_transactions
from txrisk.operators.messages import (
    decode_alerts,
    decode_transactions,
    normalize_alerts,
    with_record,
)
from txrisk.schemas import (
    ALERT_SCHEMA,
    ALERT_ROW_SCHEMA,
    TABLE_SCHEMAS,
    TRANSACTION_FIELDS,
)
from txrisk.session import configured, persisted
from txrisk.sources.commits import CommittedTable
from txrisk.sources.topics import Subscription

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def read_transactions(spark: SparkSession, source: Subscription) -> DataFrame:
    """Read the transaction topic as a stream of rows in the archive schema."""
    return decode_transactions(source.messages(spark))


def read_alerts(spark: SparkSession, source: Subscription) -> DataFrame:
    """Read the alert topic as a stream of alerts. Malformed messages are skipped without failing the query."""
    return decode_alerts(source.messages(spark))


def archive_stream(
    spark: SparkSession, source: Subscription, path: str, run_no: int | None = None
) -> StreamingQuery:
    """Append all messages, including malformed and late ones, to a Parquet archive.

    Restarting with the same subscription processes the backlog without data loss or duplicates.
    ``run_no`` adds a column identifying the run that wrote each row.
    """
    df = read_transactions(spark, source)
    return source.append_to(
        df if run_no is None else df.withColumn("run_no", lit(run_no)), path
    )


def alert_table(spark: SparkSession, path: str) -> CommittedTable:
    return CommittedTable(spark, path, ALERT_ROW_SCHEMA)


def quarantine_table(spark: SparkSession, path: str) -> CommittedTable:
    return CommittedTable(
        spark, path, "message_id bigint, arrival_ts timestamp, payload binary"
    )


def store_alerts(
    spark: SparkSession, source: Subscription, path: str, quarantine_path: str
) -> StreamingQuery:
    """Append alerts to a typed table and quarantine messages that cannot be parsed as alerts."""
    alert_sink = alert_table(spark, path)
    quarantine_sink = quarantine_table(spark, quarantine_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            alert_sink.commit(normalize_alerts(batch_df), batch_id)
            quarantine_sink.commit(batch_df.filter("record IS NULL"), batch_id)

    return source.for_each_batch(
        with_record(source.messages(spark), ALERT_SCHEMA), write_batch
    )


def transaction_table(spark: SparkSession, path: str) -> CommittedTable:
    return CommittedTable(spark, path, TABLE_SCHEMAS["tx_archive"])


def dedup_skipped_table(spark: SparkSession, path: str) -> CommittedTable:
    """Return the late-data side table for the :func:`deduplicate_transactions` job that writes to ``path``."""
    return transaction_table(spark, f"{path}/_unjudged")


def deduplicate_transactions(
    spark: SparkSession,
    source: Subscription,
    path: str,
    lookback: int = DAY,
    watermark_delay: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each valid transaction unless a duplicate, kept or dropped, arrived in the prior ``lookback`` seconds.

    ``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate and does not track dropped ones, so this uses an
    aggregation, which also combines duplicates before the shuffle. In each sliding window of twice the lookback,
    only the first occurrence in the second half can be kept, depending on its distance from the last occurrence in
    the first half. State is stored off-heap in RocksDB and evicted as the broker-time watermark advances.

    Broker timestamps may be up to ``watermark_delay`` seconds out of order across batches. Older rows whose window
    has been evicted can no longer be checked for duplicates and are routed to :func:`dedup_skipped_table`.
    """
    sink = transaction_table(spark, path)
    late_sink = dedup_skipped_table(spark, path)
    messages = source.messages(spark)
    in_second_half = unix_seconds("arrival_ts") >= unix_seconds("span.start") + lookback
    windowed_df = (
        valid_transactions(decode_transactions(messages))
        .withWatermark("arrival_ts", f"{watermark_delay} seconds")
        # current_timestamp() is constant within a micro-batch and stable across retries.
        .withColumn("batch", current_timestamp())
        .withColumn(
            "span",
            window("arrival_ts", f"{2 * lookback} seconds", f"{lookback} seconds"),
        )
        .groupBy("span", *TRANSACTION_FIELDS)
        .agg(
            F.min(when(in_second_half, struct("batch", "arrival_ts", "tx_id"))).alias(
                "first"
            ),
            F.max(when(~in_second_half, unix_micros("arrival_ts"))).alias("previous"),
            F.max("batch").alias("batch"),
        )
    )
    is_first = expr(
        f"first.batch = batch AND (previous IS NULL OR unix_micros(first.arrival_ts) - previous > {lookback * MICROS_PER_SECOND})"
    )
    dedup_results = windowed_df.select(
        (unix_seconds("span.start") + lookback).alias("judged_from"),
        when(
            is_first, struct("first.tx_id", *TRANSACTION_FIELDS, "first.arrival_ts")
        ).alias("kept"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.commit(batch_df.filter("kept IS NOT NULL").select("kept.*"), batch_id)
        # Every updated window emits a result, so rows before the earliest one belong to evicted windows.
        late_cutoff = batch_df.agg(F.min("judged_from")).first()[0]
        late_df = batch_df.filter(
            unix_seconds("arrival_ts")
            < (math.inf if late_cutoff is None else late_cutoff)
        )
        late_sink.commit(valid_transactions(decode_transactions(late_df)), batch_id)

    with configured(spark, _ROCKSDB_STATE_STORE_CONFIG):
        return source.for_each_update(
            dedup_results.unionByName(messages, allowMissingColumns=True), write_batch
        )
