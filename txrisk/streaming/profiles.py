"""Streaming job that maintains the current behaviour profile for each user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.money import (
    MONEY_SCHEMA,
    money_parts,
    money_sums,
    rounded_mean,
    to_dollars,
)
from txrisk.functions.times import DAY, HOUR, THIRTY_DAYS, epoch_seconds, period_number
from txrisk.operators.cleaning import valid_transactions
from txrisk.operators.footprint import BatchFootprint, filter_by_key_hashes
from txrisk.session import persisted
from txrisk.sources.commits import UpsertTable
from txrisk.sources.topics import Subscription
from txrisk.streaming.history import UserHistories
from txrisk.streaming.ingestion import read_transactions

# Stored with each profile so that it can be merged exactly with later rows.
INTERNAL_COLUMNS = ("cents", "excess", "last_tx_id")

# History is joined to profiles on user and period to spread a hot user's rows across tasks and reduce skew.
_JOIN_PERIOD = 3 * DAY


def profile_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = (
        "user_id string, tx_count bigint, total_amount double, first_seen timestamp, last_seen timestamp, "
        "last_merchant string, last_location string, user_tx_count_1h bigint, user_avg_amount_30d double, "
        f"{MONEY_SCHEMA}, last_tx_id bigint"
    )
    return UpsertTable(spark, path, schema, ["user_id"])


def upsert_profiles(
    spark: SparkSession, source: Subscription, path: str
) -> StreamingQuery:
    """Upsert the profiles of the users in each batch.

    The ``last_*`` fields are chosen by event time, then ``tx_id``, so a late transaction updates the totals but
    never overwrites newer values, and the final result is independent of arrival order.
    """
    profiles = profile_table(spark, path)
    histories = UserHistories(spark, source.checkpoint)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            histories.add(batch_df, batch_id)
            existing_df = profiles.newest(
                filter_by_key_hashes(
                    profiles.versions(before=batch_id), batch_df, ["user_id"]
                )
            )
            with persisted(_merge_lifetime_stats(batch_df, existing_df)) as user_stats:
                footprint = BatchFootprint(
                    user_stats.select("user_id", col("last_seen").alias("tx_timestamp"))
                )
                history = footprint.with_user_span(
                    histories.behind(footprint, before=batch_id + 1)
                )
                profiles.upsert(
                    user_stats.join(
                        _features_at_last_seen(user_stats, history), "user_id"
                    ),
                    batch_id,
                )

    return source.for_each_batch(
        valid_transactions(read_transactions(spark, source)), upsert_batch
    )


def _merge_lifetime_stats(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge the batch into its users' existing lifetime stats, treating each row as a single-transaction profile."""
    increments = batch_df.withColumns(money_parts("amount")).selectExpr(
        "user_id",
        "1L AS tx_count",
        "cents",
        "excess",
        "tx_timestamp AS first_seen",
        "tx_timestamp AS last_seen",
        "tx_id AS last_tx_id",
        "merchant AS last_merchant",
        "location AS last_location",
    )
    merged_df = (
        increments.unionByName(existing_df.select(*increments.columns))
        .groupBy("user_id")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            *money_sums(),
            F.min("first_seen").alias("first_seen"),
            F.max(
                struct("last_seen", "last_tx_id", "last_merchant", "last_location")
            ).alias("last"),
        )
    )
    return merged_df.select("*", "last.*", to_dollars().alias("total_amount")).drop(
        "last"
    )


def _features_at_last_seen(user_stats: DataFrame, history: DataFrame) -> DataFrame:
    last_period = period_number(epoch_seconds("last_seen"), _JOIN_PERIOD)
    periods = explode(sequence(last_period - THIRTY_DAYS // _JOIN_PERIOD, last_period))
    user_periods = user_stats.select("user_id", "last_seen", periods.alias("period"))
    avg_amount = rounded_mean("cents", "excess", "payments")
    return (
        history.withColumn(
            "period", period_number(epoch_seconds("tx_timestamp"), _JOIN_PERIOD)
        )
        .join(user_periods, ["user_id", "period"])
        .withColumn("age", epoch_seconds("last_seen") - epoch_seconds("tx_timestamp"))
        .filter(col("age") <= THIRTY_DAYS)
        .groupBy("user_id")
        .agg(
            expr(f"sum(payments) FILTER (WHERE age <= {HOUR}) AS user_tx_count_1h"),
            F.sum("cents").alias("cents"),
            expr("sum(excess * payments) AS excess"),
            F.sum("payments").alias("payments"),
        )
        .select("user_id", "user_tx_count_1h", avg_amount.alias("user_avg_amount_30d"))
    )
