"""Queries that maintain, audit and profile the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.archive import (
    compact_by_day,
    build_partition_manifest,
    import_archive,
    merge_messages,
    open_mergeable_archive,
)
from txrisk.operators.audits import quality_by_day
from txrisk.operators.sketches import (
    amount_quantiles,
    daily_user_sketches,
    distinct_users_by_period,
)
from txrisk.sources.replay import captured_messages
from txrisk.sources.tables import read_table, overwrite_table
from txrisk.sources.workspace import new_scratch_path


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full topic into a copy of the archive by ``tx_id``, as when recovering from a lost checkpoint."""
    archive = open_mergeable_archive(spark, new_scratch_path(spark, "archive"))
    import_archive(read_table(spark, data_dir, "tx_archive"), archive)
    merge_messages(captured_messages(spark, data_dir, "tx_messages"), archive)
    return archive.read()


def compact_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into one partition per event day and return the partition manifest."""
    return build_partition_manifest(
        compact_by_day(
            read_table(spark, data_dir, "tx_archive"), new_scratch_path(spark, "by-day")
        )
    )


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, invalid values, and late, future-dated and duplicate rows per arrival day."""
    return quality_by_day(read_table(spark, data_dir, "tx_archive"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper amount quantiles, per merchant and overall, for setting a high-value threshold."""
    return amount_quantiles(read_table(spark, data_dir, "tx_archive"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's distinct users, monthly and overall, to gauge exposure if it is compromised."""
    daily_sketches = daily_user_sketches(read_table(spark, data_dir, "tx_archive"))
    return distinct_users_by_period(
        overwrite_table(daily_sketches, new_scratch_path(spark, "user-sketches"))
    )
