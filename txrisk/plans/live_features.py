"""Queries that compute behavioural features on the transaction stream."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.features import refreshable_features
from txrisk.sources.replay import replay_all
from txrisk.sources.tables import read_table
from txrisk.sources.topics import await_all
from txrisk.sources.workspace import new_scratch_path
from txrisk.streaming import features, profiles


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's trailing count and mean amount as of its arrival time."""
    path = new_scratch_path(spark, "live-features")
    await_all(
        features.stream_features(
            spark, replay_all(spark, data_dir, "tx_messages"), path
        )
    )
    return features.feature_table(spark, path).read()


def stream_features_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`stream_features`, but seed user history from the archive so early rows have full 30-day windows."""
    path = new_scratch_path(spark, "live-features")
    archive = read_table(spark, data_dir, "tx_archive")
    await_all(
        features.stream_features(
            spark, replay_all(spark, data_dir, "tx_messages"), path, archive
        )
    )
    return features.feature_table(spark, path).read()


def stream_feature_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact feature table from the stream by updating rows affected by late-arriving transactions."""
    path = new_scratch_path(spark, "features")
    await_all(
        features.stream_feature_corrections(
            spark, replay_all(spark, data_dir, "tx_messages"), path
        )
    )
    return refreshable_features(spark, path).read().drop("row_change")


def stream_behaviour_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five behavioural features for each on-time transaction as of its arrival time."""
    output_dir = new_scratch_path(spark, "live-behaviour")
    source = replay_all(spark, data_dir, "tx_messages")
    await_all(
        features.stream_behaviour_vectors(
            spark, source, f"{output_dir}/vectors", f"{output_dir}/set-aside"
        )
    )
    return features.behaviour_table(spark, f"{output_dir}/vectors").read()


def sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's transaction count, spend and mean amount in one-hour windows sliding every 15 minutes."""
    output_dir = new_scratch_path(spark, "activity")
    source = replay_all(spark, data_dir, "tx_messages")
    await_all(
        features.sliding_activity(
            spark, source, f"{output_dir}/windows", f"{output_dir}/off-time"
        )
    )
    return (
        features.activity_table(spark, f"{output_dir}/windows")
        .read()
        .drop("cents", "excess")
    )


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert behaviour profiles from the stream and return the current profile for each user."""
    path = new_scratch_path(spark, "profiles")
    await_all(
        profiles.upsert_profiles(
            spark, replay_all(spark, data_dir, "tx_messages"), path
        )
    )
    return profiles.profile_table(spark, path).read().drop(*profiles.INTERNAL_COLUMNS)
