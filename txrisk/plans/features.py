"""Batch queries that compute behavioural features, rule flags and labels from the archive."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from txrisk.functions.times import THIRTY_DAYS
from txrisk.jobs import features as jobs
from txrisk.operators import features
from txrisk.operators.anomaly import fit_anomaly_profile, with_anomaly_scores
from txrisk.operators.cleaning import valid_transactions, with_event_time
from txrisk.operators.labels import rule_hit, sweep_rule_thresholds, with_rule_flags
from txrisk.operators.messages import decode_transactions
from txrisk.operators.trailing import bounded_scans
from txrisk.schemas import BEHAVIOUR_FEATURES, PAYMENT_FIELDS, TRAILING_FEATURES
from txrisk.sources.replay import captured_messages
from txrisk.sources.tables import read_table
from txrisk.sources.workspace import new_scratch_path, materialize


def read_valid_payments(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read valid archive rows, selecting the columns required by all features plus ``extra_columns``."""
    return valid_transactions(read_table(spark, data_dir, "tx_archive")).select(
        *PAYMENT_FIELDS, *extra_columns
    )


def suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived transactions that trigger either fraud rule, given the user's trailing features."""
    transactions = with_event_time(read_table(spark, data_dir, "tx_archive")).select(
        *PAYMENT_FIELDS, "merchant", "location"
    )
    return with_rule_flags(features.trailing_features(transactions)).filter(rule_hit())


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with trailing features, rule flags and a noisy label for every archived row."""
    return jobs.build_feature_table(
        read_table(spark, data_dir, "tx_archive"), new_scratch_path(spark, "features")
    )


def trailing_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's transaction count and mean amount over the 1h, 24h, 7d and 30d up to each transaction."""
    return features.trailing_horizons(read_valid_payments(spark, data_dir)).drop(
        "amount"
    )


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's trailing one-hour spend and the time since their previous transaction."""
    return features.user_velocity(read_valid_payments(spark, data_dir)).drop("amount")


def merchant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct merchants in the 24 hours up to each transaction."""
    return features.merchant_diversity(
        read_valid_payments(spark, data_dir, "merchant")
    ).drop("amount")


def approx_merchant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct merchants over a trailing 30-day window.

    The most active users reach thousands of merchants. An approximation would suffice, but the exact count
    costs the same for any window length and is cheaper than merging sketches.
    """
    valid_df = read_valid_payments(spark, data_dir, "merchant")
    return features.merchant_diversity(
        valid_df, THIRTY_DAYS, "approx_merchants_30d"
    ).drop("amount", "merchant")


def geographic_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct locations over 24 hours and flag location changes between their transactions."""
    return features.geographic_variance(
        read_valid_payments(spark, data_dir, "location")
    ).drop("amount")


def merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the merchant's trailing 1h transaction count, 1h total amount and 24h distinct users to each transaction."""
    return features.merchant_activity(
        read_valid_payments(spark, data_dir, "merchant").dropna(subset="merchant")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing features as of each archived row's arrival time to avoid data leakage in training."""
    return jobs.build_point_in_time_table(
        read_table(spark, data_dir, "tx_archive"), new_scratch_path(spark, "features")
    )


def behaviour_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the table of all five behavioural features, quarantining invalid rows."""
    output_dir = new_scratch_path(spark, "behaviour")
    archive = read_table(spark, data_dir, "tx_archive")
    return jobs.build_behaviour_table(
        archive, f"{output_dir}/vectors", f"{output_dir}/quarantine"
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the archive, then upsert the topic's new and late transactions."""
    archive = read_table(spark, data_dir, "tx_archive")
    table = jobs.refreshable_features(spark, new_scratch_path(spark, "features"))
    jobs.initialise_features(archive, table)
    incoming = decode_transactions(captured_messages(spark, data_dir, "tx_messages"))
    jobs.refresh_features(incoming.join(archive, "tx_id", "left_anti"), table)
    return table.read()


def backfill_feature_days(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2025, 2, 15, tzinfo=UTC),
    first_day: date = date(2025, 2, 1),
    last_day: date = date(2025, 2, 21),
) -> DataFrame:
    """Build the daily feature table as of ``built_at``, then backfill ``first_day`` to ``last_day`` inclusive."""
    archive = read_table(spark, data_dir, "tx_archive")
    path = new_scratch_path(spark, "daily-features")
    jobs.build_daily_features(archive.filter(col("arrival_ts") < built_at), path)
    table = jobs.backfill_feature_days(archive, path, first_day, last_day)
    return table.select(
        "tx_id", "user_id", "tx_timestamp", *TRAILING_FEATURES, "backfilled"
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the archive the two rules would flag under each of 36 threshold combinations."""
    return sweep_rule_thresholds(
        features.trailing_features(read_valid_payments(spark, data_dir))
    )


def unsupervised_anomaly_scores(
    spark: SparkSession, data_dir: str, anomaly_fraction: float = 0.01
) -> DataFrame:
    """Compute an anomaly score and its main contributing signal for each valid transaction.

    ``is_anomaly`` flags approximately the top ``anomaly_fraction`` of rows by score. Anomalies without
    ``rule_hit`` are missed by the rules, and therefore also by the labels and the model.
    """
    feature_vectors = features.behaviour_features(
        read_valid_payments(spark, data_dir, "merchant", "location")
    )
    with bounded_scans(read_table(spark, data_dir, "tx_archive")):
        feature_vectors = materialize(
            feature_vectors.select(*PAYMENT_FIELDS, *BEHAVIOUR_FEATURES), "behaviour"
        )
    scored_df = with_rule_flags(
        with_anomaly_scores(feature_vectors, fit_anomaly_profile(feature_vectors))
    )
    threshold = scored_df.agg(
        percentile_approx("anomaly_score", 1 - anomaly_fraction)
    ).first()[0]
    is_anomaly = (col("anomaly_score") > threshold).alias("is_anomaly")
    return scored_df.select(
        *PAYMENT_FIELDS,
        "anomaly_score",
        "main_signal",
        is_anomaly,
        rule_hit().alias("rule_hit"),
    )
