"""Streaming jobs that monitor ingestion, heavy hitters and model performance."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import ALLOWED_LATENESS, epoch_seconds
from txrisk.operators.cleaning import with_event_time
from txrisk.operators.curves import curve_areas, curve_points, score_counts
from txrisk.operators.messages import with_record
from txrisk.operators.scores import is_usable
from txrisk.operators.sketches import (
    FREQUENT_VALUES_SCHEMA,
    merge_frequent_values,
    compress_score_counts,
)
from txrisk.schemas import TRANSACTION_SCHEMA
from txrisk.session import persisted
from txrisk.sources.commits import CommittedTable, UpsertTable
from txrisk.sources.topics import Subscription
from txrisk.streaming.ingestion import read_transactions


def lag_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = (
        "hour_start timestamp, message_count bigint, payload_bytes bigint, timed_count bigint, "
        "late_count bigint, mean_lag_seconds double, max_lag_seconds bigint"
    )
    return UpsertTable(spark, path, schema, ["hour_start"])


def monitor_ingestion_lag(
    spark: SparkSession,
    source: Subscription,
    path: str,
    allowed_lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain a table of throughput and event-to-arrival lag per UTC arrival hour.

    Each hour needs only one small state row, so windows are never closed and partitions may lag by any amount.
    """
    parsed_df = with_record(source.messages(spark), TRANSACTION_SCHEMA).select(
        "arrival_ts", "payload", "record.timestamp"
    )
    hourly_metrics = (
        with_event_time(parsed_df)
        .withColumn("lag", epoch_seconds("arrival_ts") - epoch_seconds("tx_timestamp"))
        .groupBy(window("arrival_ts", "1 hour"))
        .agg(
            count("*").alias("message_count"),
            expr("coalesce(sum(octet_length(payload)), 0)").alias("payload_bytes"),
            count("lag").alias("timed_count"),
            count_if(col("lag") > allowed_lateness).alias("late_count"),
            avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return source.for_each_update(hourly_metrics, lag_table(spark, path).upsert)


def heavy_hitter_table(spark: SparkSession, path: str) -> CommittedTable:
    return CommittedTable(spark, path, FREQUENT_VALUES_SCHEMA)


def monitor_heavy_hitters(
    spark: SparkSession,
    source: Subscription,
    path: str,
    share: float = 0.01,
    dimensions: Sequence[str] = ("user_id", "merchant"),
) -> StreamingQuery:
    """After each batch, publish the values that account for more than ``share`` of a dimension's messages.

    Frequencies are underestimated by less than ``share / 5``, and values below ``0.8 * share`` are never reported.
    State is limited to ``5 / share`` counters per dimension, regardless of user and merchant cardinality.
    """
    num_counters = math.ceil(5 / share)
    sketch_table = CommittedTable(
        spark, f"{source.checkpoint}/summaries", FREQUENT_VALUES_SCHEMA
    )
    sink = heavy_hitter_table(spark, path)

    def update_heavy_hitters(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            merged_df = merge_frequent_values(
                sketch_table.latest(before=batch_id), batch_df, dimensions, num_counters
            )
            sketch = sketch_table.snapshot(merged_df, batch_id)
        is_candidate = col("approx_count") > col("stream_count") * (
            share - 1 / num_counters
        )
        sink.snapshot(sketch.filter(is_candidate), batch_id)

    return source.for_each_batch(
        read_transactions(spark, source).select(*dimensions), update_heavy_hitters
    )


def curve_area_table(spark: SparkSession, path: str) -> CommittedTable:
    schema = "model_version bigint, positives bigint, negatives bigint, approx_roc_auc double, approx_pr_auc double"
    return CommittedTable(spark, path, schema)


def monitor_curve_areas(
    spark: SparkSession, source: Subscription, path: str
) -> StreamingQuery:
    """Publish approximate ROC-AUC and PR-AUC per model version after each batch of the score log.

    A bounded sketch of the scores is retained between batches (see :func:`compress_score_counts`), so earlier rows
    are never rescanned. The sketch adapts to dense regions of the score distribution.
    """
    sink = curve_area_table(spark, path)
    keys = ["model_version"]
    sketch_schema = (
        "model_version bigint, threshold double, positives bigint, negatives bigint"
    )
    sketch_table = CommittedTable(
        spark, f"{source.checkpoint}/summaries", sketch_schema
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("positives", "negatives")]

    def publish_auc(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = score_counts(batch_df, keys).unionByName(
            sketch_table.latest(before=batch_id)
        )
        with persisted(
            combined_df.groupBy(*keys, "threshold").agg(*sum_aggs)
        ) as counts:
            sketch = sketch_table.snapshot(
                compress_score_counts(counts, keys), batch_id
            )
        auc_df = curve_areas(curve_points(sketch, keys), keys)
        auc_exprs = (
            f"if(roc_auc IS NULL, NULL, least({name}, 1D)) AS approx_{name}"
            for name in ("roc_auc", "pr_auc")
        )
        sink.snapshot(auc_df.selectExpr("*", *auc_exprs), batch_id)

    return source.for_each_batch(
        source.messages(spark).filter(is_usable()), publish_auc
    )
