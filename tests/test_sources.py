"""Tests for committed tables, topics, replays and the shared directory."""

from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from tests.awkward import START, at
from tests.builders import TopicFeeder, make_transaction
from tests.compare import assert_same_rows
from txrisk.session import configured
from txrisk.settings import MAX_COMMITS
from txrisk.sources import topics
from txrisk.sources.commits import CommittedTable, UpsertTable
from txrisk.sources.replay import Replay
from txrisk.sources.tables import literal_table
from txrisk.sources.workspace import materialize, get_shared_dir
from txrisk.streaming.ingestion import archive_stream

KEY_VALUE_SCHEMA = "key int, value string"


def test_commit_is_idempotent_per_commit_id(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for commit_id, value in [(0, "first"), (1, "second"), (1, "replayed")]:
        table.commit(
            literal_table(spark, [(commit_id, value)], KEY_VALUE_SCHEMA), commit_id
        )
    assert_same_rows(table.read(), [(0, "first"), (1, "second")])
    assert table.read(before=1).collect() == [(0, "first")]
    assert table.latest().collect() == [(1, "second")]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.commit(literal_table(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(4).selectExpr(
                "id AS key", "if(id = 3, raise_error('broken'), 'new') AS value"
            )
        )
    assert table.read().collect() == [(1, "old")]


def test_compaction_preserves_upserts(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    with configured(spark, {MAX_COMMITS.key: 3}):
        for commit_id in range(12):
            updates = {commit_id % 5: f"step {commit_id}", 9: f"step {commit_id}"}
            table.upsert(
                literal_table(spark, updates.items(), KEY_VALUE_SCHEMA), commit_id
            )
            expected |= updates
            assert_same_rows(table.read(), expected.items())
    assert len(list(tmp_path.iterdir())) < 12


def test_compaction_does_not_rewrite_large_base_commit(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.commit(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"), -1
    )
    with configured(spark, {MAX_COMMITS.key: 2}):
        for commit_id in range(4):
            table.upsert(
                literal_table(spark, [(7, f"step {commit_id}")], KEY_VALUE_SCHEMA),
                commit_id,
            )
    commit_labels = {
        commit_dir.name.removeprefix("commit=") for commit_dir in tmp_path.iterdir()
    }
    assert commit_labels == {"-1", "0..1", "2", "0..2", "3"}
    assert table.has(0) and not table.has(4)
    assert table.read().count() == 5000 and table.read().filter(
        "key = 7"
    ).collect() == [(7, "step 3")]


def test_table_instance_expires_only_its_own_snapshots(spark, tmp_path):
    df = literal_table(spark, [(1, "value")], KEY_VALUE_SCHEMA)
    CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).snapshot(df, 0)
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with configured(spark, {MAX_COMMITS.key: 1}):
        for commit_id in range(1, 5):
            table.snapshot(df, commit_id)
    assert sorted(commit_dir.name for commit_dir in tmp_path.iterdir()) == [
        "commit=0",
        "commit=3",
        "commit=4",
    ]


def test_replay_emits_batches_in_arrival_order(spark):
    rows = [(row_id, at(row_id * 7 % 10)) for row_id in range(60)]
    source = (
        Replay(literal_table(spark, rows, "id bigint, arrival_ts timestamp"))
        .release()
        .subscription()
    )
    batches = []

    def collect_batch(batch_df, _):
        batches.append(
            [row.id for row in batch_df.orderBy("arrival_ts", "id").collect()]
        )

    topics.await_all(source.for_each_batch(source.messages(spark), collect_batch))
    assert len(batches) == 3
    assert sum(batches, []) == [
        row_id for row_id, _ in sorted(rows, key=lambda row: row[::-1])
    ]


def test_latest_starting_offset_skips_backlog_only_on_first_run(spark, tmp_path):
    feed = TopicFeeder(spark, tmp_path)
    source = topics.Subscription(
        feed.topic, f"{tmp_path}/from-latest", until_caught_up=True
    )
    for tx_id in (1, 2, 3):
        feed.send(make_transaction(tx_id, second=tx_id))
        topics.await_all(archive_stream(spark, source, f"{tmp_path}/archive"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/archive").select("tx_id"), [(2,), (3,)]
    )


def test_address_scheme_determines_topic_type():
    assert topics.topic_from_address(
        "kafka://a:9092,b:9092/payments", 5
    ) == topics.KafkaTopic("a:9092,b:9092", "payments", 5)
    assert topics.topic_from_address("hdfs://lake/payments") == topics.FolderTopic(
        "hdfs://lake/payments"
    )


def test_kafka_reader_and_writer_use_topic_options(spark):
    topic = topics.KafkaTopic("a:9092", "payments", 500)
    session = MagicMock()
    messages_df = MagicMock()
    topic.stream(session, "earliest", "unused")
    topic.publish(messages_df)

    reader = session.readStream.format
    writer = messages_df.select().write.format
    broker_options = {"kafka.bootstrap.servers": "a:9092"}
    assert reader.call_args.args == writer.call_args.args == ("kafka",)
    read_options = {
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert reader().options.call_args.kwargs == broker_options | read_options | {
        "includeHeaders": "true"
    }
    assert writer().options.call_args.kwargs == broker_options | {"topic": "payments"}


def test_kafka_message_id_uses_header_or_falls_back_to_partition_and_offset(spark):
    messages_df = literal_table(
        spark, [(7, b"{}"), (None, b"[]")], "message_id bigint, payload binary"
    )
    sent_df = topics.to_kafka_records(messages_df)
    broker_columns = [
        "binary(NULL) AS key",
        "2 AS partition",
        "5L AS offset",
        f"timestamp '{START}' AS timestamp",
    ]
    received_df = topics.from_kafka_records(sent_df.selectExpr("*", *broker_columns))
    assert received_df.drop("arrival_ts").collect() == [
        (7, None, b"{}"),
        (2 * 2**48 + 5, None, b"[]"),
    ]


def test_materialize_writes_to_configured_shared_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
