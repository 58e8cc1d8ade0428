"""Tests for streaming jobs across restarts, batch replays and state eviction."""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from tests.awkward import START
from tests.builders import TopicFeeder, make_transaction, reference_margin
from tests.compare import assert_same_rows, run_sql
from txrisk.functions.times import DAY, HOUR
from txrisk.models.registry import ModelRegistry
from txrisk.plans.ingestion import heavy_hitters
from txrisk.plans.ingestion_sql import ARCHIVE_STREAM
from txrisk.plans.scoring import score_stream_placeholders
from txrisk.schemas import TRAILING_FEATURES
from txrisk.session import configured
from txrisk.settings import MAX_COMMITS
from txrisk.sources.commits import CommittedTable
from txrisk.sources.tables import read_table
from txrisk.sources.topics import FolderTopic, await_all
from txrisk.streaming import console, ingestion, monitors, profiles
from txrisk.streaming.incidents import AlertBursts, AlertMatcher


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeeder(spark, tmp_path)


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def model(spark, awkward_dir):
    return ModelRegistry(spark, awkward_dir).load()


def crash_and_restart(start_query: Callable, after_writing: str) -> None:
    """Fail a job after it commits a batch to the given table but before Spark checkpoints it, then restart the job."""
    original_commit = CommittedTable.commit

    def commit_then_fail(table, *args, **kwargs):
        result = original_commit(table, *args, **kwargs)
        if table.path == after_writing:
            raise ConnectionError("made-up failure")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(CommittedTable, "commit", commit_then_fail)
        await_all(start_query())
    await_all(start_query())


def test_placeholder_scores_match_per_row_features(
    spark, awkward_dir, model, tiny_slices
):
    messages = (
        read_table(spark, awkward_dir, "tx_messages")
        .orderBy("arrival_ts", "tx_id")
        .collect()
    )
    scores_by_tx_id = {
        row.tx_id: row
        for row in score_stream_placeholders(spark, awkward_dir).collect()
    }
    batch_counts = Counter()
    for row in (scores_by_tx_id.pop(message.tx_id) for message in messages):
        batch_counts[row.batch_id] += 1
        assert row.user_tx_count_1h == batch_counts[row.batch_id]
        assert row.user_avg_amount_30d == (
            None if row.amount is None else round(row.amount * 0.95, 2)
        )
        assert row.fraud_probability == pytest.approx(
            1 / (1 + math.exp(-reference_margin(model, row)))
        )
    assert len(batch_counts) == 3 and not scores_by_tx_id


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the Parquet scan's output row count. The plan must not contain a shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lag_monitor_counts_message_that_is_months_late(spark, feed, out):
    for event_time in (0, 90 * DAY, 90 * DAY, 5):
        feed.send(make_transaction(1, event_time))
    await_all(monitors.monitor_ingestion_lag(spark, feed.source, out))
    assert monitors.lag_table(spark, out).read().select("message_count").collect() == [
        (2,),
        (2,),
    ]


def test_late_rows_do_not_overwrite_profile_and_replays_are_idempotent(
    spark, feed, out
):
    def start_query():
        return profiles.upsert_profiles(spark, feed.source, out)

    feed.send(make_transaction(1, HOUR, 10.0, merchant="newest"))
    await_all(start_query())
    feed.send(
        make_transaction(2, 0, 20.0, arrives=DAY, merchant="late"),
        make_transaction(3, -1, 60.0, arrives=DAY),
    )
    crash_and_restart(start_query, after_writing=out)
    profile_df = profiles.profile_table(spark, out).read()
    actual_df = profile_df.select(
        "tx_count", "total_amount", "last_merchant", *TRAILING_FEATURES
    )
    assert actual_df.collect() == [(3, 90.0, "newest", 2, 30.0)]


def test_dedup_state_retains_dropped_duplicates_after_restart(spark, feed, out):
    def start_query():
        return ingestion.deduplicate_transactions(spark, feed.source, out)

    feed.send(
        make_transaction(2, 0),
        make_transaction(1, 0),
        make_transaction(3, 0, arrives=DAY),
    )
    await_all(start_query())
    feed.send(
        make_transaction(4, 0, arrives=2 * DAY),
        make_transaction(5, 0, arrives=3 * DAY + 0.001),
    )
    crash_and_restart(start_query, after_writing=out)
    feed.send(
        make_transaction(6, 0, arrives=3 * DAY + 1),
        make_transaction(7, 0, arrives=3 * DAY + 1, merchant=""),
    )
    feed.send(make_transaction(8, 8), make_transaction(9, 3 * DAY + 2))
    feed.send(make_transaction(10, 10), make_transaction(11, 11, None))
    await_all(query := start_query())
    assert_same_rows(
        ingestion.transaction_table(spark, out).read().select("tx_id"),
        [(1,), (5,), (7,), (9,)],
    )
    assert_same_rows(
        ingestion.dedup_skipped_table(spark, out).read().select("tx_id"), [(8,), (10,)]
    )
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_console_shows_latest_50_alerts_and_totals_include_all(
    spark, feed, out, tmp_path
):
    alert_console = console.AlertConsole(spark, out)
    assert alert_console.summary().collect() == [(0, 0.0, 0.0, "$0.00", "0.0%")]
    for alert_ids in (range(1, 41), range(41, 61)):
        feed.send(
            *(
                make_transaction(
                    n, -n, 100.0 * n, arrives=n, fraud_probability=1 - n / 200
                )
                for n in alert_ids
            )
        )
        crash_and_restart(
            lambda: alert_console.follow(feed.source), after_writing=f"{out}/feed"
        )
        totals_path = f"{tmp_path}/totals"
        crash_and_restart(
            lambda: console.running_alert_totals(
                spark, feed.second_source, totals_path
            ),
            after_writing=totals_path,
        )

    assert_same_rows(
        alert_console.summary(), [(50, 177_500.0, 94.5, "$177,500.00", "94.50%")]
    )
    assert [
        row.alert_id for row in alert_console.feed().orderBy("feed_position").collect()
    ] == list(range(60, 10, -1))
    assert_same_rows(
        console.totals_table(spark, totals_path).latest(), [(60, 183_000.0, 99.5)]
    )


def test_undecodable_alerts_are_quarantined_with_their_payload(
    spark, feed, out, tmp_path
):
    # The corrupt payload is synthetic.
    feed.send(make_transaction(1, 0), make_transaction(2, 0, payload=b"\xff oops"))
    await_all(ingestion.store_alerts(spark, feed.source, out, f"{tmp_path}/bad"))
    assert ingestion.alert_table(spark, out).read().select("alert_id").collect() == [
        (1,)
    ]
    quarantined_df = ingestion.quarantine_table(spark, f"{tmp_path}/bad").read()
    assert quarantined_df.select("message_id", "payload").collect() == [
        (2, b"\xff oops")
    ]


def test_open_burst_survives_restart_and_late_alert_is_routed_to_late_table(
    spark, feed, out
):
    bursts = AlertBursts(spark, feed.source, out)
    for arrival_times in ([0, 1800], [3600, 5400.001], [DAY], [DAY - 600, DAY - 601]):
        feed.send(
            *(
                make_transaction(round(arrival_time), 0, arrives=arrival_time)
                for arrival_time in arrival_times
            )
        )
        await_all(bursts.start())
    bursts.finish()
    actual_df = bursts.table.read().select(
        unix_seconds("burst_start") - int(START.timestamp()), "alert_count"
    )
    assert_same_rows(actual_df, [(0, 3), (5400, 1), (DAY - 600, 2)])
    assert bursts.late.read().select("alert_id").collect() == [(DAY - 601,)]


def test_alerts_are_buffered_while_transaction_stream_lags(spark, feed, out, tmp_path):
    tx_feed = TopicFeeder(spark, tmp_path / "payments")
    matcher = AlertMatcher(spark, feed.source, out)
    transactions_df = ingestion.read_transactions(spark, tx_feed.source)
    feed.send(make_transaction(100, 0, arrives=2.5), make_transaction(101, DAY))
    await_all(matcher.start(transactions_df))
    assert matcher.table.read().isEmpty()

    tx_feed.send(
        make_transaction(1, 0),
        make_transaction(2, 0, arrives=1),
        make_transaction(3, 0, arrives=3),
        make_transaction(4, DAY, 99.0),
    )
    await_all(matcher.start(transactions_df))
    assert matcher.table.read().collect() == [(100, 2, 2, 1500)]
    matcher.finish()
    assert_same_rows(matcher.table.read(), [(100, 2, 2, 1500), (101, 0, None, None)])


def test_idle_alert_stream_does_not_rewrite_state_and_late_alert_is_matched_once(
    spark, feed, out, tmp_path
):
    tx_feed = TopicFeeder(spark, tmp_path / "payments")
    matcher = AlertMatcher(spark, feed.source, out)
    transactions_df = ingestion.read_transactions(spark, tx_feed.source)
    for day in range(3):
        tx_feed.send(make_transaction(day, day * DAY))
    with configured(spark, {MAX_COMMITS.key: 1}):
        await_all(matcher.start(transactions_df))
    assert spark.read.parquet(f"{feed.source.checkpoint}/waiting").count() == 3

    feed.send(
        make_transaction(101, DAY, arrives=DAY + 1), make_transaction(102, 2 * DAY)
    )
    feed.send(make_transaction(100, 0, arrives=2))
    await_all(matcher.start(transactions_df))
    matcher.finish()
    assert_same_rows(
        matcher.table.read(), [(100, 1, 0, 2000), (101, 1, 1, 1000), (102, 1, 2, 0)]
    )


def test_alert_is_routed_to_late_table_when_lookback_overlaps_evicted_transactions(
    spark, feed, out, tmp_path
):
    tx_feed = TopicFeeder(spark, tmp_path / "payments")
    matcher = AlertMatcher(spark, feed.source, out)
    transactions_df = ingestion.read_transactions(spark, tx_feed.source)
    for day in range(3):
        tx_feed.send(make_transaction(day, day * DAY))
        feed.send(make_transaction(100 + day, day * DAY))
        if day == 1:
            await_all(matcher.start(transactions_df))
    with configured(spark, {MAX_COMMITS.key: 1}):
        crash_and_restart(
            lambda: AlertMatcher(spark, feed.source, out).start(transactions_df),
            after_writing=out,
        )

    feed.send(
        make_transaction(200, 0, arrives=HOUR),
        make_transaction(201, 0, arrives=HOUR + 1),
        make_transaction(202, DAY, arrives=DAY + 2),
    )
    await_all(matcher.start(transactions_df))
    matcher.finish()
    on_time_matches = [(100 + day, 1, day, 0) for day in range(3)]
    assert_same_rows(
        matcher.table.read(),
        [*on_time_matches, (201, 0, None, None), (202, 1, 1, 2000)],
    )
    assert matcher.late.read().select("alert_id", "user_id", "amount").collect() == [
        (200, "A", 10.0)
    ]


def test_heavy_hitters_are_detected_with_bounded_state(spark, feed, out):
    batches = [
        ["early"] * 90 + ["steady"] * 25 + [f"a{i}" for i in range(85)],
        ["light"] * 25 + ["steady"] * 25 + [f"b{i}" for i in range(150)],
        [""] * 70 + ["steady"] * 25 + [f"c{i}" for i in range(105)] + [None] * 50,
    ]
    for users in batches:
        feed.send(
            *(
                make_transaction(tx_id, 0, user_id=user)
                for tx_id, user in enumerate(users)
            )
        )
    await_all(monitors.monitor_heavy_hitters(spark, feed.source, out, share=0.1))

    exact_counts = Counter(sum(batches, []))
    estimates = monitors.heavy_hitter_table(spark, out).latest().collect()
    assert {row.dimension_value for row in estimates} == {"early", "steady", ""}
    for _, user, estimate, message_count in estimates:
        assert (
            message_count == 600
            and exact_counts[user] - 0.02 * message_count
            <= estimate
            <= exact_counts[user]
        )
    assert (
        spark.read.parquet(f"{feed.source.checkpoint}/summaries/commit=2").count() <= 51
    )


def test_heavy_hitters_match_exact_counts_on_edge_case_data(spark, awkward_dir):
    messages = run_sql(ARCHIVE_STREAM, awkward_dir)
    estimates = {
        row[:2]: row[2:] for row in heavy_hitters(spark, awkward_dir).collect()
    }
    for dimension in ("user_id", "merchant"):
        exact_counts = Counter(messages[dimension].drop_null().to_pylist())
        for value, count in exact_counts.items():
            if count > 0.01 * exact_counts.total():
                assert estimates[dimension, value] == (count, exact_counts.total())
            elif count < 0.005 * exact_counts.total():
                assert (dimension, value) not in estimates
