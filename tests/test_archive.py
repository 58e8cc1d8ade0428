"""Tests for raw archive maintenance and approximate aggregations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests import awkward
from tests.builders import TopicFeeder, make_transaction, make_table
from tests.compare import assert_matches_sql, assert_same_rows
from txrisk.jobs import archive as jobs
from txrisk.plans import archive as plans
from txrisk.plans import archive_sql, ingestion, ingestion_sql
from txrisk.sources.tables import read_table


def test_resumed_archive_matches_uninterrupted_run(spark, awkward_dir):
    archive_df = ingestion.resume_archive(spark, awkward_dir)
    assert_matches_sql(
        archive_df.drop("run_no"), ingestion_sql.ARCHIVE_STREAM, awkward_dir
    )
    run_numbers = [
        row.run_no for row in archive_df.orderBy("arrival_ts", "tx_id").collect()
    ]
    assert run_numbers == sorted(run_numbers) and set(run_numbers) == {1, 2}


def test_merge_is_idempotent(spark, tmp_path):
    feeder = TopicFeeder(spark, tmp_path)
    archive = jobs.open_mergeable_archive(spark, f"{tmp_path}/archive")
    feeder.send(make_transaction(2, 0, 25.0), make_transaction(3, 0, math.nan))
    jobs.import_archive(
        make_table(
            spark, "tx_archive", [make_transaction(1, 0), make_transaction(2, 0)]
        ),
        archive,
    )
    for _ in range(2):
        jobs.merge_messages(feeder.topic.scan(spark), archive)
    assert archive.latest().isEmpty()
    merged_df = archive.read().select("tx_id", "amount", "merge_action")
    assert_same_rows(
        merged_df, [(1, 10.0, "kept"), (2, 25.0, "replaced"), (3, math.nan, "inserted")]
    )


def test_manifest_describes_daily_partitions(spark, awkward_dir):
    manifest_df = plans.compact_archive_by_day(spark, awkward_dir)
    assert_matches_sql(
        manifest_df.drop("file_count"), archive_sql.DAY_MANIFEST, awkward_dir
    )
    assert manifest_df.select("file_count").distinct().collect() == [(1,)]


def test_compaction_replaces_table_only_if_row_counts_match(
    spark, tmp_path, monkeypatch
):
    archive_df = make_table(spark, "tx_archive", awkward.transactions(seed=5, count=30))
    path = f"{tmp_path}/by-day"
    for df in (archive_df.limit(3), archive_df, archive_df):
        assert_same_rows(jobs.compact_by_day(df, path).drop("event_day"), df)

    original_write = jobs.write_partitions
    monkeypatch.setattr(
        jobs, "write_partitions", lambda df, *args: original_write(df.limit(29), *args)
    )
    with pytest.raises(jobs.RowCountMismatchError):
        jobs.compact_by_day(archive_df, path)
    assert_same_rows(spark.read.parquet(path).drop("event_day"), archive_df)


@pytest.mark.parametrize("folder", ["awkward_dir", "larger_sample_dir"])
def test_approx_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for merchant, amount in (
        read_table(spark, data_dir, "tx_archive").select("merchant", "amount").collect()
    ):
        if amount is not None and math.isfinite(amount):
            groups["all", None].append(amount)
            groups["merchant", merchant].append(amount)
    groups.pop(("merchant", None))

    estimates = plans.approx_amount_quantiles(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in estimates),
        [(*group, len(amounts)) for group, amounts in groups.items()],
    )
    for scope, merchant, row_count, *values in estimates:
        amounts = np.sort(groups[scope, merchant])
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            ranks = np.flatnonzero(amounts == value) + 1
            assert np.abs(ranks - quantile * row_count).min() <= 0.002 * row_count + 1


@pytest.mark.parametrize("folder", ["awkward_dir", "larger_sample_dir"])
def test_approx_distinct_users_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users_by_group = defaultdict(list)
    for row in (
        read_table(spark, data_dir, "tx_archive")
        .dropna(subset=["merchant", "user_id"])
        .toArrow()
        .to_pylist()
    ):
        for period in ("all", f"{row['arrival_ts']:%Y-%m}"):
            users_by_group[row["merchant"], period].append(row["user_id"])

    estimates = plans.approx_distinct_users(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in estimates),
        [(*group, len(users)) for group, users in users_by_group.items()],
    )
    for merchant, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(users_by_group[merchant, period])), rel=0.05
        )
